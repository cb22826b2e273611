"""Exact mini-batch gradient descent for linear regression, without a Spark job per step.

A single pass aggregates each batch into its moments. Each step is then an affine map, and the parallel scan in
``operators.recurrence`` computes the parameters at every step, regardless of the number of steps.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from emberfit.functions import affine
from emberfit.functions.lines import MOMENTS, Line, gradient_step_map, mse
from emberfit.operators.batching import full_batches, shard_rows, step_schedule
from emberfit.operators.line_moments import group_moments, merge_small_group_moments
from emberfit.operators.recurrence import with_start_points
from emberfit.settings import INITIAL_LINEAR_PARAMS, require_positive
from emberfit.workspace import materialize


@dataclass(frozen=True)
class Batches:
    """The complete batches of all shards (``shard, batch_id, first_id`` and moments) and per-shard batch counts."""

    rows: DataFrame
    counts: dict[int, int]

    @classmethod
    def of(cls, numbered_df: DataFrame, workers: int, batch_size: int) -> "Batches":
        """Shard numbered examples and compute the moments of each complete batch in a single pass."""
        batched_df = full_batches(
            shard_rows(numbered_df, workers), batch_size
        ).withColumnRenamed("row_id", "first_id")
        moments_df = materialize(
            group_moments(batched_df, ["shard", "batch_id"], least=["first_id"])
        )
        return cls(moments_df, dict(moments_df.groupBy("shard").count().collect()))

    @property
    def turns_per_pass(self) -> int:
        """Number of rounds needed to use every batch at least once."""
        return max(self.counts.values(), default=0)

    @property
    def steps_per_pass(self) -> int:
        """Number of steps in one epoch, at one step per shard per round."""
        return len(self.counts) * self.turns_per_pass

    def scheduled(self, last_step: int, from_step: int = 0) -> DataFrame:
        """Return one row per step with its ``global_step``, round index (``turn``) and batch."""
        schedule_df = step_schedule(
            self.rows.sparkSession, self.counts, last_step, from_step
        )
        return schedule_df.join(self.rows, ["shard", "batch_id"])


def _with_step_results(steps_df: DataFrame) -> DataFrame:
    """Replace ``start`` and ``move`` with the pre-update ``loss`` and the post-update ``weight`` and ``bias``."""
    updated = affine.apply_map("start", "move")
    result_columns = {
        "loss": mse(F.col("start.p"), F.col("start.q")),
        "weight": updated["p"],
        "bias": updated["q"],
    }
    return steps_df.withColumns(result_columns).drop("start", "move")


def run_gradient_descent(
    steps_df: DataFrame,
    keys: Sequence[str],
    index_col: str,
    length: int,
    rate: float | str,
    initial_params: Line = INITIAL_LINEAR_PARAMS,
) -> DataFrame:
    """Run one gradient step per row of moments and add ``loss``, ``weight`` and ``bias`` columns.

    Trains a separate model for each ``keys`` group. ``index_col`` orders its steps and must be in ``[0, length)``.
    """
    updates_df = steps_df.withColumn("move", gradient_step_map(rate))
    return _with_step_results(
        with_start_points(
            updates_df, keys, index_col, length, affine.point(*initial_params)
        )
    )


def run_async_gradient_descent(
    steps_df: DataFrame,
    key: str,
    index_col: str,
    rate: float,
    initial_params: Line = INITIAL_LINEAR_PARAMS,
) -> DataFrame:
    """Like ``run_gradient_descent``, but each ``worker`` computes its gradient from stale parameters.

    A worker reads the parameters as of its own previous step, or ``initial_params`` on its first. Every worker's
    snapshot is therefore part of the state, so steps cannot be composed as 2D affine maps. Instead, one task runs
    all steps of a ``key`` sequentially. Each step holds only a few values, but the caller must bound the step count.
    """

    def apply_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = None
        for batch in batches:
            step_params = []
            columns = [
                batch[key],
                batch["worker"],
                *batch["start"].flatten(),
                *batch["move"].flatten(),
            ]
            for row_key, worker, *initial, pp, pq, p0, qp, qq, q0 in zip(
                *(col.to_numpy().tolist() for col in columns)
            ):
                if row_key != current_key:
                    current_key, (weight, bias), snapshots = row_key, initial, {}
                p, q = snapshots.get(worker, initial)
                weight, bias = snapshots[worker] = weight + (
                    pp * p + pq * q + p0 - p
                ), bias + (qp * p + qq * q + q0 - q)
                step_params.append([p, q, weight, bias])
            yield batch.drop_columns(["start", "move"]).append_column(
                "lines", pa.array(step_params)
            )

    updates_df = steps_df.withColumns(
        {"start": affine.point(*initial_params), "move": gradient_step_map(rate)}
    )
    sorted_df = updates_df.repartition(key).sortWithinPartitions(key, index_col)
    trained_df = sorted_df.mapInArrow(
        apply_updates, f"{steps_df.schema.toDDL()}, lines array<double>"
    )
    stale_weight, stale_bias, weight, bias = (F.col("lines")[i] for i in range(4))
    return trained_df.withColumns(
        {"loss": mse(stale_weight, stale_bias), "weight": weight, "bias": bias}
    ).drop("lines")


def train_async(
    batches: Batches,
    rate: float,
    last_step: int,
    initial_params: Line = INITIAL_LINEAR_PARAMS,
    from_step: int = 0,
) -> DataFrame:
    """Simulate asynchronous training of a shared model and return ``global_step, worker, loss, weight, bias``.

    In each round, all workers compute gradients at the same parameters. The gradients are applied sequentially,
    so all but the first are stale. Adding workers raises the effective learning rate; see ``train_sync``.
    ``initial_params`` holds the parameters after ``from_step`` steps, which all workers read at startup.
    """
    is_round_end = f"global_step % {max(len(batches.counts), 1)} = 0"
    cumulative_update = affine.sum_displacements(
        "move", Window.partitionBy("turn").orderBy("global_step")
    )
    steps_df = (
        batches.scheduled(last_step, from_step)
        .withColumn("move", gradient_step_map(rate))
        .select(
            "global_step",
            F.col("shard").alias("worker"),
            *MOMENTS,
            cumulative_update.alias("turn_so_far"),
        )
        # Workers read fixed parameters within a round; the accumulated update is applied at its last step.
        .withColumn("move", expr(f"if({is_round_end}, turn_so_far, {affine.IDENTITY})"))
    )
    snapshots_df = with_start_points(
        steps_df, [], "global_step", last_step + 1, affine.point(*initial_params)
    )
    return _with_step_results(
        snapshots_df.withColumn("move", F.col("turn_so_far"))
    ).drop(*MOMENTS, "turn_so_far")


def train_sync(
    batches: Batches,
    rate: float,
    last_step: int,
    initial_params: Line = INITIAL_LINEAR_PARAMS,
) -> DataFrame:
    """Train a shared model by averaging all workers' gradients and return ``global_step, loss, weight, bias``."""
    rounds_df = merge_small_group_moments(
        batches.scheduled(last_step * len(batches.counts)), ["turn"]
    )
    steps_df = run_gradient_descent(
        rounds_df, [], "turn", last_step, rate, initial_params
    )
    return steps_df.selectExpr("turn + 1 AS global_step", "loss", "weight", "bias")


def train_full_batch(
    examples_df: DataFrame,
    rate: float,
    last_step: int,
    initial_params: Line = INITIAL_LINEAR_PARAMS,
) -> DataFrame:
    """Run full-batch gradient descent and return ``global_step, loss, weight, bias``."""
    require_positive(last_step=last_step)
    steps_df = (
        group_moments(examples_df, [])
        .filter("n_rows > 0")
        .withColumns(
            {"origin": affine.point(*initial_params), "move": gradient_step_map(rate)}
        )
        .withColumn("global_step", expr(f"explode(sequence(1L, {last_step}))"))
        .withColumn("earlier", affine.affine_power("move", "global_step - 1"))
        .withColumn("start", affine.apply_map("origin", "earlier"))
    )
    return _with_step_results(steps_df).select("global_step", "loss", "weight", "bias")
