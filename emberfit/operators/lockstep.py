"""Network training with gradient synchronization at every step.

This is exact data-parallel training: each step is one Spark job in which every worker computes the gradient of
its own shard at the same parameters. It suits hundreds of large steps. For thousands of small ones, see
``operators.local_steps``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, IntegerType, StructType

from emberfit.network import Layout, Network, adam_update
from emberfit.operators.dealing import (
    SUM_FAN_IN,
    Deal,
    TrainingSet,
    collect_vectors,
    sum_vectors,
    vector_column,
)
from emberfit.operators.scoring import total_loss_and_gradient
from emberfit.operators.shards import consecutive_groups
from emberfit.settings import WORKERS
from emberfit.sources.tables import literal_table
from emberfit.workspace import broadcast

# The minimum amortizes task launch overhead; the maximum caps how much data one task holds.
_MIN_ROWS_PER_TASK = 2_000
_MAX_ROWS_PER_TASK = 250_000

_GRADIENT_SCHEMA = StructType().add("worker", IntegerType()).add("vector", BinaryType())
_LOSS_SCHEMA = "global_step bigint, n_rows bigint, loss double"


def _choose_worker_count(spark: SparkSession, rows_per_step: int) -> int:
    """Choose a worker count for ``rows_per_step`` examples on this cluster. It does not affect the step's result."""
    parallelism = min(
        rows_per_step // _MIN_ROWS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return max(WORKERS, parallelism, rows_per_step // _MAX_ROWS_PER_TASK)


def shard_full_batch(train: TrainingSet) -> Deal:
    """Shard the training set so that every step uses all examples."""
    return Deal(
        train,
        _choose_worker_count(train.rows.sparkSession, train.size),
        lots=1,
        seed=0,
        lasting=True,
    )


def _worker_gradients(
    chunk_df: DataFrame, layout: Layout, broadcast_params: Broadcast
) -> DataFrame:
    """Return one ``vector`` per worker: its summed gradient, followed by its summed loss and row count."""

    def compute_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for worker_key, shard_batches in consecutive_groups(batches, ["worker"]):
            n_rows, loss, gradient = total_loss_and_gradient(
                layout, broadcast_params.value, shard_batches
            )
            vector = np.concatenate([gradient, [loss, n_rows]], dtype=gradient.dtype)
            yield worker_key.append_column("vector", vector_column(vector))

    return chunk_df.mapInArrow(compute_gradients, _GRADIENT_SCHEMA)


def _compute_step_gradients(
    sharding: Deal, layout: Layout, params: np.ndarray, step: int, mode: str
) -> list[np.ndarray]:
    """Run one Spark job and return a gradient vector for each step it covers after ``step``."""
    zero_vector = np.zeros(layout.size + 2, params.dtype)
    with broadcast(sharding.spark, params) as broadcast_params:
        if mode == "sync":
            return [
                sum_vectors(
                    _worker_gradients(sharding.lot(step), layout, broadcast_params),
                    sharding.workers,
                    zero_vector,
                )
            ]
        chunk_index, next_worker = divmod(step, sharding.workers)
        vectors = collect_vectors(
            _worker_gradients(sharding.lot(chunk_index), layout, broadcast_params),
            params.dtype,
        )
        return [
            vectors.get(worker, zero_vector)
            for worker in range(next_worker, sharding.workers)
        ]


def train_in_lockstep(
    network: Network,
    sharding: Deal,
    rate: float,
    last_step: int,
    mode: str = "sync",
    per_rows: int | None = None,
) -> tuple[Network, DataFrame]:
    """Train with Adam up to the absolute ``last_step`` and return the network and per-step losses.

    In ``mode`` 'sync', the workers' gradients are summed into one step. In 'stale', each is applied as a separate
    step in worker order, simulating a few asynchronous workers. Each step uses the gradient of its summed loss,
    or of its mean loss times ``per_rows`` if set. Training runs in the network's own precision.
    """
    if mode not in ("sync", "stale"):
        raise ValueError(f"mode must be 'sync' or 'stale', got {mode!r}")
    if mode == "stale" and sharding.workers > SUM_FAN_IN:
        raise ValueError(
            f"mode 'stale' takes at most {SUM_FAN_IN} workers, got {sharding.workers}"
        )
    layout = network.layout
    state = network.state.copy()
    step = network.step
    losses = []
    while step < last_step:
        for vector in _compute_step_gradients(sharding, layout, state[0], step, mode)[
            : last_step - step
        ]:
            gradient, (loss, n_rows) = np.split(vector, [layout.size])
            step += 1
            adam_update(
                state,
                gradient * (per_rows / n_rows if per_rows and n_rows else 1),
                rate,
                step,
            )
            losses.append((step, int(n_rows), float(loss)))
    return Network(layout, state, step), literal_table(
        sharding.spark, losses, _LOSS_SCHEMA
    )
