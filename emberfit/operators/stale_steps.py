"""Exact simulation of asynchronous training, where every mini-batch updates the network with a stale gradient.

Steps are assigned to workers round-robin. Each worker computes its gradient at the parameters from its own previous
step and applies it to the shared parameters with Adam. Steps are strictly sequential, so more machines cannot speed up
a run, and one Spark job per step would only add overhead. Spark therefore shuffles the epochs and gathers the distinct
examples for each *segment* of steps, and a single task runs the segment from the previous segment's checkpoint.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, inline, lit, posexplode

from emberfit.functions.numeric import integer_divide
from emberfit.network import (
    Layout,
    Network,
    adam_update,
    feature_matrix,
    loss_and_gradient,
)
from emberfit.operators.batching import epoch_batches
from emberfit.operators.dealing import TrainingSet
from emberfit.operators.shards import fold_shards
from emberfit.packing import concat_bytes
from emberfit.settings import (
    BATCH_SIZE,
    CLASSIFIER_LEARNING_RATE,
    WORKERS,
    require_positive,
)
from emberfit.sources.models import parameter_key_columns
from emberfit.sources.saves import Saves

# Per-segment limits: about 160 MB of packed images, and 6 MB of snapshots for the default network.
LEG_EXAMPLES = 200_000
SNAPSHOTS_PER_SEGMENT = 20

_SEGMENT_SCHEMA = """
    step bigint, state binary, views binary, snapshots array<struct<step: bigint, values: binary>>,
    steps array<struct<
        global_step: bigint, worker: int, local_step: bigint, staleness: int, loss: double, snapshot_norm: double>>
"""


@dataclass(frozen=True)
class StaleSettings:
    """Settings for a run of ``last_step`` steps, with a parameter snapshot every ``snapshot_every`` steps."""

    last_step: int
    workers: int = WORKERS
    batch_size: int = BATCH_SIZE
    rate: float = CLASSIFIER_LEARNING_RATE
    snapshot_every: int = 100
    seed: int = 0

    def __post_init__(self):
        require_positive(
            workers=self.workers,
            batch_size=self.batch_size,
            snapshot_every=self.snapshot_every,
        )


def sample_batches(train: TrainingSet, settings: StaleSettings) -> DataFrame:
    """Return the key and ``batch_id`` of each step's examples. Batches continue across epochs, each reshuffled."""
    (key,) = train.key
    epochs = -(-settings.last_step * settings.batch_size // train.size)
    batches = epoch_batches(
        train.rows.select(key),
        key,
        epochs,
        settings.batch_size,
        settings.workers,
        settings.seed,
    )
    return batches.filter(col("batch_id") < settings.last_step).select(key, "batch_id")


def _iter_batches(examples: pa.Table) -> Iterator[pa.RecordBatch]:
    """Rebuild a segment's mini-batches in order from each example's ``batch_ids``. Runs inside a task."""
    (examples,) = examples.combine_chunks().to_batches()
    batch_ids = examples["batch_ids"].flatten().to_numpy()
    row_indices = examples["batch_ids"].value_parent_indices()
    sorted_indices = row_indices.to_numpy()[np.argsort(batch_ids, kind="stable")]
    return map(
        examples.select(["features", "label"]).take,
        np.split(sorted_indices, np.ptp(batch_ids) + 1),
    )


def train_stale_steps(
    start: Network, train: TrainingSet, settings: StaleSettings, legs: Saves
) -> DataFrame:
    """Train in float32, resuming from the last segment committed to ``legs``, and return per-step metrics.

    The columns are ``global_step``, ``worker``, its ``local_step``, the batch ``loss`` at the worker's parameters,
    their ``staleness`` in steps and, on snapshot steps, ``snapshot_norm``: the L2 norm of the shared parameters.
    """
    layout = start.layout
    n_workers = settings.workers
    initial_state = start.state.astype(np.float32)
    initial_checkpoint = {
        "step": 0,
        "state": initial_state.tobytes(),
        "views": initial_state[0].tobytes() * n_workers,
    }

    def run_segment(
        _: int, checkpoint: Mapping | None, examples: Iterator[pa.RecordBatch]
    ) -> dict:
        checkpoint, step_metrics, snapshots = checkpoint or initial_checkpoint, [], []
        state, worker_params = (
            np.frombuffer(checkpoint[field], "f4").reshape(-1, layout.size).copy()
            for field in ("state", "views")
        )
        for step, batch in enumerate(
            _iter_batches(pa.Table.from_batches(examples)), checkpoint["step"] + 1
        ):
            n_local_steps, worker = divmod(step - 1, n_workers)
            x = feature_matrix(batch["features"], layout.inputs, state.dtype)
            loss, gradient = loss_and_gradient(
                layout, worker_params[worker], x, batch["label"].to_numpy()
            )
            adam_update(state, gradient, settings.rate, step)
            worker_params[worker], norm = state[0], None
            if step % settings.snapshot_every == 0:
                snapshots.append((step, state[0].tobytes()))
                norm = np.linalg.norm(state[0].astype(np.float64))
            step_metrics.append(
                (step, worker, n_local_steps + 1, min(step, n_workers) - 1, loss, norm)
            )
        new_checkpoint = {
            "step": step,
            "state": state.tobytes(),
            "views": worker_params.tobytes(),
        }
        return new_checkpoint | {"snapshots": snapshots, "steps": step_metrics}

    if train.size:
        (key,) = train.key
        segment_steps = max(
            1,
            min(
                LEG_EXAMPLES // settings.batch_size,
                SNAPSHOTS_PER_SEGMENT * settings.snapshot_every,
            ),
        )
        grouped = sample_batches(train, settings).groupBy(
            key, integer_divide("batch_id", segment_steps).alias("block")
        )
        blocks = (
            grouped.agg(collect_list("batch_id").alias("batch_ids"))
            .join(train.rows, key)
            .repartition("block")
        )
        fold_shards(
            blocks.withColumn("shard", lit(0)),
            run_segment,
            _SEGMENT_SCHEMA,
            legs,
            order=key,
            tasks=1,
        )
    return legs.read("states", _SEGMENT_SCHEMA).select(inline("steps"))


def read_snapshots(legs: Saves, layout: Layout = Layout()) -> DataFrame:
    """Read the snapshots from a run's committed segments as a parameter table ``step, name, i, j, value``."""

    @arrow_udf("array<float>")
    def unpack(packed: pa.Array) -> pa.Array:
        offsets = np.arange(len(packed) + 1, dtype=np.int32) * layout.size
        return pa.ListArray.from_arrays(offsets, concat_bytes(packed).view(np.float32))

    snapshots = (
        legs.read("states", _SEGMENT_SCHEMA)
        .select(inline("snapshots"))
        .withColumn("values", unpack("values"))
    )
    exploded = snapshots.select("step", posexplode("values").alias("place", "value"))
    return exploded.select("step", *parameter_key_columns(layout, "place"), "value")
