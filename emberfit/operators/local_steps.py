"""Mini-batch network training with local updates and periodic parameter synchronization.

A Spark job per batch of 100 would be dominated by overhead. Instead, each job runs one *round*: every worker copies
the global model, runs several Adam steps on its own shard and returns the parameter delta
(McDonald et al., 2010; Stich, 2019). Shard size is bounded, so more data means more rounds or more workers,
never a larger task. A single task merges the deltas and materializes the global model for the next round's workers
to read. Parameters are therefore collected to the driver only on request, regardless of the number of rounds.

Replicas of an untrained network quickly drift apart and average poorly. Rounds can therefore start short and lengthen
as training stabilizes (Lin et al., 2020), and block momentum can be applied to the mean delta (Chen and Huo, 2016).
Warm-up rounds are measured in global steps, so adding workers does not reduce the number of synchronizations.
"""

import math
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, inline, lit, sequence, size

from emberfit.network import (
    MAX_PARAMETERS,
    Layout,
    Network,
    adam_update,
    example_losses,
    feature_matrix,
    loss_and_gradient,
)
from emberfit.operators.dealing import (
    CACHED_ROWS_PER_WORKER,
    Deal,
    BatchAllocation,
    TrainingSet,
    add_vectors,
    tree_reduce_vectors,
    vector_column,
)
from emberfit.operators.joins import join_to_first_rows
from emberfit.operators.shards import consecutive_groups
from emberfit.settings import BATCH_SIZE, WORKERS, require_positive
from emberfit.workspace import materialize

TRACE_SCHEMA = "model int, global_step bigint, worker int, local_step bigint, staleness bigint, ts timestamp, loss double"
_RESULT_SCHEMA = "worker int, vector binary, records array<struct<model: int, place: bigint, ended_us: bigint, loss: double>>"
_ROUND_STATE_SCHEMA = (
    f"state binary, velocity binary, trace array<struct<{TRACE_SCHEMA}>>"
)
_STEP_RECORDS_TYPE = pa.list_(
    pa.struct(
        {
            "model": pa.int32(),
            "place": pa.int64(),
            "ended_us": pa.int64(),
            "loss": pa.float64(),
        }
    )
)

STEPS_PER_ROUND = 250
FIRST_ROUND_STEPS = 1000
BLOCK_MOMENTUM = 0.3

# A warm-up round may grow to the number of completed steps divided by this value.
_ROUND_GROWTH = 8

# Worker deltas point in the same direction, so their weighted sum must stay below twice their mean to converge.
_MAX_STALE_GAIN = 1.5

# Maps a worker index and its shard size to the row indices of each batch the worker trains on.
_BatchSampler = Callable[[int, int], Sequence[np.ndarray]]


@dataclass(frozen=True)
class RoundSettings:
    """Distributed training settings, applied as given regardless of table or cluster size.

    In ``mode`` 'average', the global model is updated by the mean of the worker deltas. In 'stale', the
    deltas are applied in worker order, each scaled down by the number that precede it (Zhang et al., 2016),
    as when asynchronous workers push to a parameter server. With ``whole_epoch``, a step limit too low to
    cover every example is raised to one epoch, rounded up to an equal number of batches per worker.

    ``first_turn_steps`` enables warm-up: early rounds have that many global steps, and later ones grow to
    ``steps_per_turn`` per worker. ``momentum`` is the fraction of the global velocity carried into the next round.
    """

    workers: int = WORKERS
    batch_size: int = BATCH_SIZE
    steps_per_turn: int = STEPS_PER_ROUND
    mode: str = "average"
    whole_epoch: bool = True
    seed: int = 0
    first_turn_steps: int | None = None
    momentum: float = 0.0

    def __post_init__(self):
        require_positive(
            workers=self.workers,
            batch_size=self.batch_size,
            steps_per_turn=self.steps_per_turn,
        )
        if self.mode not in ("average", "stale"):
            raise ValueError(f"mode must be 'average' or 'stale', got {self.mode!r}")
        if self.steps_per_turn * self.batch_size > CACHED_ROWS_PER_WORKER:
            raise ValueError(
                f"a worker's turn may have at most {CACHED_ROWS_PER_WORKER} examples"
            )

    def deal(self, train: TrainingSet) -> Deal:
        """Split the examples into approximately sized shards that each fit in one round with high probability."""
        capacity = self.steps_per_turn * self.batch_size
        target_shard_size = max(capacity - 6 * math.sqrt(capacity), capacity / 2)
        n_chunks = max(1, math.ceil(train.size / (self.workers * target_shard_size)))
        return Deal(train, self.workers, n_chunks, self.seed)

    def shares(self, train: TrainingSet) -> BatchAllocation:
        """Allocate the fewest batches per worker that cover all examples, in chunks of one full round."""
        return BatchAllocation(
            -(-train.size // (self.workers * self.batch_size)), self.steps_per_turn
        )

    def deal_shares(self, train: TrainingSet, last_step: int) -> Deal:
        """Build exactly sized shards according to ``shares``, limited to those needed to reach ``last_step``."""
        allocation = self.shares(train)
        n_rounds = -(-last_step // (self.steps_per_turn * self.workers))
        long_lived = not self.whole_epoch
        return Deal(
            train,
            self.workers,
            allocation.lots,
            self.seed,
            long_lived,
            used_lots=n_rounds,
            shares=allocation,
        )

    def short_turn(self, step: int) -> int | None:
        """Return the warm-up limit on steps per worker for the round after ``step``, or None without warm-up."""
        return self.first_turn_steps and -(
            -max(self.first_turn_steps, step // _ROUND_GROWTH) // self.workers
        )

    def stay(self, step: int, steps_per_epoch: int) -> range:
        """Return the range of local steps a worker spends on the shard it holds after global ``step``.

        This is one pass over the shard. A worker with only one shard cycles through it for a full round.
        """
        local_steps = step // self.workers
        period = max(steps_per_epoch, self.steps_per_turn)
        first_step = local_steps - local_steps % period % self.steps_per_turn
        return range(
            first_step,
            min(first_step + self.steps_per_turn, (local_steps // period + 1) * period),
        )

    def turn_end(self, step: int, steps_per_epoch: int = 1) -> int:
        """Return the last global step of the round that starts after ``step``."""
        local_end = step // self.workers + (
            self.short_turn(step) or self.steps_per_turn
        )
        return min(local_end, self.stay(step, steps_per_epoch).stop) * self.workers

    def pull(self, worker: int) -> float:
        """Return the aggregation weight of a worker's parameter delta, where 1 corresponds to an unweighted mean."""
        if self.mode == "average":
            return 1.0
        gain = sum(1 / (1 + staleness) for staleness in range(self.workers))
        return self.workers / (1 + worker) * min(1, _MAX_STALE_GAIN / gain)


def _decode_param_matrix(
    column: pa.Array | pa.ChunkedArray, layouts: Sequence[Layout]
) -> np.ndarray:
    """Decode the first value of a binary column into a matrix with one column per network parameter."""
    return np.frombuffer(column[0].as_py(), np.float32).reshape(
        -1, sum(layout.size for layout in layouts)
    )


def _split_by_network(
    matrix: np.ndarray, layouts: Sequence[Layout]
) -> list[np.ndarray]:
    return np.hsplit(matrix, np.cumsum([layout.size for layout in layouts])[:-1])


@dataclass(frozen=True, eq=False)
class RoundState:
    """The global models after ``step`` steps, held in a single ``stored`` row whose columns are collected lazily."""

    stored: DataFrame
    layouts: Sequence[Layout]
    step: int

    @cached_property
    def networks(self) -> list[Network]:
        """The networks, in float32 precision."""
        return [
            Network(*layout_state, self.step)
            for layout_state in zip(self.layouts, self._fetch("state"))
        ]

    @cached_property
    def velocities(self) -> list[np.ndarray]:
        """The block momentum velocity of each network's parameters."""
        return [velocity for (velocity,) in self._fetch("velocity")]

    @cached_property
    def trace(self) -> pa.Table:
        """The round's training trace, with one row per network and step."""
        return self.stored.select(inline("trace")).toArrow()

    def _fetch(self, name: str) -> list[np.ndarray]:
        matrix = _decode_param_matrix(
            self.stored.select(name).toArrow()[name], self.layouts
        )
        return [part.copy() for part in _split_by_network(matrix, self.layouts)]


def _init_round_state(
    spark: SparkSession,
    networks: Sequence[Network],
    velocities: Sequence[np.ndarray] | None = None,
) -> RoundState:
    layouts = [network.layout for network in networks]
    if (n_parameters := sum(layout.size for layout in layouts)) > MAX_PARAMETERS:
        raise ValueError(
            f"the networks have {n_parameters} parameters in all; the limit is {MAX_PARAMETERS}"
        )
    state = np.hstack([network.state for network in networks], dtype=np.float32)
    velocity = np.hstack(velocities or [np.zeros(n_parameters)], dtype=np.float32)
    state_df = spark.createDataFrame(
        pa.table({"state": vector_column(state), "velocity": vector_column(velocity)})
    )
    return RoundState(materialize(state_df), layouts, networks[0].step)


def _run_local_steps(
    layout: Layout,
    state: np.ndarray,
    rate: float,
    shard: pa.Table,
    batches: Sequence[np.ndarray],
    done: int,
) -> Iterator[tuple[int, int, float]]:
    """Update ``state`` in place with one Adam step per batch of a shard. Runs on an executor.

    Yields each step's index, its end time in microseconds and its batch loss at the round's starting parameters.
    """
    x = feature_matrix(shard["features"].combine_chunks(), layout.inputs, state.dtype)
    labels = shard["label"].to_numpy()
    initial_losses = example_losses(layout, state[0], x, labels)
    for batch_index, row_indices in enumerate(batches):
        _, gradient = loss_and_gradient(
            layout, state[0], x[row_indices], labels[row_indices]
        )
        adam_update(state, gradient, rate, done + batch_index + 1)
        yield batch_index, time.time_ns() // 1000, float(
            initial_losses[row_indices].sum()
        )


def _take_turn(
    before: RoundState,
    rates: Sequence[float],
    lot: DataFrame,
    settings: RoundSettings,
    pick: _BatchSampler,
) -> DataFrame:
    """Run one round in float32 and return a materialized row with the new ``state``, ``velocity`` and ``trace``."""
    layouts, step = before.layouts, before.step

    def train_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield a ``vector`` per worker: the state delta weighted by the step count, followed by that count."""
        initial_state = None
        for key, shard_batches in consecutive_groups(record_batches, ["worker"]):
            worker, shard = key["worker"][0].as_py(), pa.Table.from_batches(
                shard_batches
            )
            if initial_state is None:
                initial_state = _decode_param_matrix(shard["state"], layouts)
            batches, local_state = pick(worker, len(shard)), initial_state.copy()
            if not len(batches):
                continue
            records = [
                (model, *record)
                for model, (layout, state, rate) in enumerate(
                    zip(layouts, _split_by_network(local_state, layouts), rates)
                )
                for record in _run_local_steps(
                    layout, state, rate, shard, batches, done=step // settings.workers
                )
            ]
            delta = (local_state - initial_state) * len(batches)
            delta[0] *= settings.pull(worker)
            vector = vector_column(np.append(delta, np.float32(len(batches))))
            yield key.append_column("vector", vector).append_column(
                "records", pa.array([records], _STEP_RECORDS_TYPE)
            )

    def merge_deltas(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Apply the worker deltas to the global state. The global state row has a null worker, so it sorts last."""
        rows = pa.Table.from_batches(record_batches).sort_by("worker")
        initial_state, (velocity,) = (
            _decode_param_matrix(rows[name][-1:], layouts)
            for name in ("state", "velocity")
        )
        total = add_vectors(rows, np.zeros(initial_state.size + 1, np.float32))
        state = initial_state + total[:-1].reshape(initial_state.shape) / max(
            round(total[-1]), 1
        )
        # Clamp Adam's second moments, which rounding errors could make negative.
        np.maximum(state[2], 0, out=state[2])
        state[0], velocity = _apply_block_momentum(
            initial_state[0], state[0], velocity, settings.momentum
        )
        trace = _build_trace(rows, settings.workers, step)
        traces = pa.ListArray.from_arrays([0, len(trace)], trace)
        yield pa.record_batch(
            {
                "state": vector_column(state),
                "velocity": vector_column(velocity),
                "trace": traces,
            }
        )

    # The limit stops Spark's size estimate for this row from compounding with each round's join.
    state_df = before.stored.select("state", "velocity").coalesce(1).limit(1)
    shards_df = join_to_first_rows(
        lot.select("worker", "features", "label"), state_df.select("state")
    )
    deltas_df = tree_reduce_vectors(
        shards_df.mapInArrow(train_partition, _RESULT_SCHEMA),
        settings.workers,
        np.float32,
    )
    combined_df = deltas_df.unionByName(state_df, allowMissingColumns=True).repartition(
        1
    )
    return materialize(combined_df.mapInArrow(merge_deltas, _ROUND_STATE_SCHEMA))


def _get_round_batches(
    settings: RoundSettings, stay: range, steps: range, worker: int, n_rows: int
) -> np.ndarray:
    """Batch a shard for the local steps in ``stay``, reshuffling each pass; return the batches in global ``steps``."""
    rng = np.random.default_rng(
        [settings.seed % 2**64, stay.start // settings.steps_per_turn, worker]
    )
    n_samples = len(stay) * settings.batch_size
    permutations = [rng.permutation(n_rows) for _ in range(-(-n_samples // n_rows))]
    batches = np.concatenate(permutations)[:n_samples].reshape(
        len(stay), settings.batch_size
    )
    global_steps = np.array(stay) * settings.workers + worker
    return batches[(global_steps >= steps.start) & (global_steps < steps.stop)]


def _build_trace(
    results: pa.Table, workers: int, completed_steps: int
) -> pa.StructArray:
    """Build a round's trace from its step records, assigning global steps to workers round-robin."""
    record_lists = results["records"].combine_chunks()
    records = record_lists.flatten()
    worker = (
        results["worker"].combine_chunks().take(pc.list_parent_indices(record_lists))
    )
    batch_index = records.field("place").to_numpy()
    step_offset = (
        worker.to_numpy().astype(np.int64) - completed_steps
    ) % workers + batch_index * workers
    return pa.record_batch(
        {
            "model": records.field("model"),
            "global_step": completed_steps + step_offset + 1,
            "worker": worker,
            "local_step": (completed_steps + step_offset) // workers + 1,
            "staleness": step_offset - batch_index,
            "ts": records.field("ended_us").cast(pa.timestamp("us", "UTC")),
            "loss": records.field("loss"),
        }
    ).to_struct_array()


def _repeat_epochs_for_workers(
    train: TrainingSet, settings: RoundSettings
) -> TrainingSet:
    """Repeat the examples for enough epochs that sharding them together gives every worker about one batch."""
    epochs = -(-settings.workers * settings.batch_size // train.size)
    if epochs == 1:
        return train
    repeated_df = train.rows.withColumn("epoch", explode(sequence(lit(1), lit(epochs))))
    return TrainingSet(repeated_df, [*train.key, "epoch"], epochs * train.size)


def _apply_block_momentum(
    before: np.ndarray, after: np.ndarray, velocity: np.ndarray, momentum: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parameters and velocity after a Nesterov update that uses the round's delta in place of a gradient."""
    velocity = momentum * velocity + (after - before)
    return after + momentum * velocity, velocity


def train_in_rounds(
    networks: Sequence[Network],
    rates: Sequence[float],
    train: TrainingSet,
    settings: RoundSettings,
    last_step: int,
    velocities: Sequence[np.ndarray] | None = None,
) -> Iterator[RoundState]:
    """Train several networks together, each with its own learning rate, and yield their state after every round.

    ``last_step`` is an absolute step count across all workers. Batch selection depends only on the step, so
    resuming from any round's networks and velocities matches an uninterrupted run. The trace follows
    ``TRACE_SCHEMA``: ``loss`` is the batch loss under the global model the worker last fetched, and
    ``staleness`` is the number of earlier steps by other workers that its replica had not seen.
    """
    if not train.size:
        return
    round_state = _init_round_state(train.rows.sparkSession, networks, velocities)
    train = _repeat_epochs_for_workers(train, settings)
    allocation = settings.shares(train)
    if settings.whole_epoch:
        last_step = max(last_step, allocation.per_epoch * settings.workers)
    with settings.deal_shares(train, last_step) as sharding:
        while (step := round_state.step) < last_step:
            shard_steps = settings.stay(step, allocation.per_epoch)
            steps = range(
                step, min(last_step, settings.turn_end(step, allocation.per_epoch))
            )
            chunk_index, sampler = (
                shard_steps.start % allocation.per_epoch // allocation.per_lot,
                partial(_get_round_batches, settings, shard_steps, steps),
            )
            round_state = RoundState(
                _take_turn(
                    round_state, rates, sharding.lot(chunk_index), settings, sampler
                ),
                round_state.layouts,
                steps.stop,
            )
            yield round_state


def train_one_epoch(
    network: Network, rate: float, train: TrainingSet, settings: RoundSettings
) -> Network:
    """Train on every example exactly once, without block momentum. A shard's last batch may be incomplete."""

    def get_sequential_batches(
        batch_slice: slice, worker: int, n_rows: int
    ) -> list[np.ndarray]:
        return np.split(
            np.arange(n_rows), range(settings.batch_size, n_rows, settings.batch_size)
        )[batch_slice]

    if not train.size:
        return network
    round_state, settings = _init_round_state(
        train.rows.sparkSession, [network]
    ), replace(settings, momentum=0.0)
    with settings.deal(train) as sharding:
        max_shard_steps = -(-sharding.largest_hand() // settings.batch_size)
        for chunk_index in range(sharding.lots):
            offset = 0
            while offset < max_shard_steps:
                batch_slice = slice(
                    offset,
                    offset + (settings.short_turn(round_state.step) or max_shard_steps),
                )
                state_df = _take_turn(
                    round_state,
                    [rate],
                    sharding.lot(chunk_index),
                    settings,
                    partial(get_sequential_batches, batch_slice),
                )
                round_state = RoundState(
                    state_df,
                    round_state.layouts,
                    round_state.step + state_df.select(size("trace")).first()[0],
                )
                offset = batch_slice.stop
    return round_state.networks[0]
