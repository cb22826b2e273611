"""Train many independent linear models in one job: one per run, dataset, configuration, cluster size or shard."""

import itertools
import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, explode, expr, lit, max_by, when

from emberfit.functions import affine
from emberfit.functions.lines import MOMENTS, Line, gradient_step_map, mse
from emberfit.operators.batching import (
    full_batches,
    sequential_batches,
    shard_rows,
    step_schedule,
)
from emberfit.operators.line_moments import (
    group_moments,
    merge_moments,
    merge_small_group_moments,
)
from emberfit.operators.line_training import Batches, run_gradient_descent
from emberfit.operators.recurrence import compose_transforms
from emberfit.operators.shards import map_shards_in_blocks
from emberfit.settings import (
    DIVERGENCE_THRESHOLD,
    INITIAL_LINEAR_PARAMS,
    VALIDATION_ONE_IN,
    require_positive,
)
from emberfit.sources.tables import literal_table
from emberfit.workspace import materialize

_BATCHES_PER_BLOCK = 256
_HYPERPARAMETER_COLUMNS = ["learning_rate", "batch_size"]


def _within_bounds(weight_col: str = "weight", bias_col: str = "bias") -> Column:
    """Return a condition that is false if either parameter is NaN or exceeds the divergence threshold in magnitude."""
    return (F.abs(weight_col) <= DIVERGENCE_THRESHOLD) & (
        F.abs(bias_col) <= DIVERGENCE_THRESHOLD
    )


def continue_full_batch(
    models_df: DataFrame, rate_col: str, steps_col: str
) -> DataFrame:
    """Update each row's ``weight`` and ``bias`` with full-batch gradient descent on its moments.

    ``rate_col`` and ``steps_col`` hold the learning rate and step count. Both parameters are null if the result diverged.
    """
    trained_df = (
        models_df.withColumns(
            {
                "start": affine.point(col("weight"), col("bias")),
                "move": gradient_step_map(rate_col),
            }
        )
        .withColumn("move", affine.affine_power("move", steps_col))
        .withColumn("line", affine.apply_map("start", "move"))
        .withColumn("line", when(_within_bounds("line.p", "line.q"), col("line")))
    )
    return trained_df.withColumns(
        {"weight": col("line.p"), "bias": col("line.q")}
    ).select(*models_df.columns)


def _train_cyclic_batches(
    batches_df: DataFrame, key: str, rate: float, last_step: int, initial_params: Line
) -> DataFrame:
    """Return each group's parameters (``line``) after cycling its batches, by raising one epoch's map to a power."""
    max_batches = batches_df.agg(F.max("n_batches")).first()[0] or 0
    steps_expr = f"greatest({last_step}, n_batches)"
    # The head is the prefix of batches covered by the final, partial epoch.
    updates_df = batches_df.withColumns(
        {
            "in_head": expr(f"batch_id < {steps_expr} % n_batches"),
            "move": gradient_step_map(rate),
        }
    )
    return (
        compose_transforms(
            updates_df, [key, "n_batches", "in_head"], "batch_id", max_batches
        )
        .groupBy(key, "n_batches")
        .agg(
            expr(
                f"coalesce(first(move) FILTER (WHERE in_head), {affine.IDENTITY}) AS head"
            ),
            expr("first(move) FILTER (WHERE NOT in_head) AS tail"),
        )
        .withColumn("cycle", affine.compose_maps("array(head, tail)"))
        .withColumn(
            "cycles", affine.affine_power("cycle", f"{steps_expr} div n_batches")
        )
        .withColumns(
            {
                "start": affine.point(*initial_params),
                "move": affine.compose_maps("array(cycles, head)"),
            }
        )
        .select(key, affine.apply_map("start", "move").alias("line"))
    )


def train_per_group(
    numbered_df: DataFrame,
    key: str,
    rate: float,
    batch_size: int,
    last_step: int,
    initial_params: Line = INITIAL_LINEAR_PARAMS,
) -> DataFrame:
    """Train one model per ``key``, cycling through its batches for ``last_step`` steps or one epoch if longer.

    Returns ``key, n_rows, n_batches, weight, bias`` and the ``mse`` over all rows in the group. The last three
    are null for groups without a complete batch.
    """
    batched_df = sequential_batches(numbered_df, batch_size).withColumn(
        "n_batches", expr(f"size div {batch_size}")
    )
    moments_df = materialize(group_moments(batched_df, [key, "n_batches", "batch_id"]))
    models_df = _train_cyclic_batches(
        moments_df.filter("batch_id < n_batches"), key, rate, last_step, initial_params
    )
    weight, bias = col("line.p"), col("line.q")
    return (
        merge_moments(moments_df, [key, "n_batches"])
        .join(
            models_df.withColumnRenamed(key, "trained"),
            col(key).eqNullSafe(col("trained")),
            "left",
        )
        .select(
            key,
            "n_rows",
            "n_batches",
            weight.alias("weight"),
            bias.alias("bias"),
            mse(weight, bias).alias("mse"),
        )
    )


def _summarize_outcomes(trained_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return whether each model ever ``diverged`` and, if not, its final ``weight`` and ``bias``."""
    is_stable = bool_and(_within_bounds())
    return trained_df.groupBy(*keys).agg(
        (~is_stable).alias("diverged"),
        when(is_stable, max_by("weight", "turn")).alias("weight"),
        when(is_stable, max_by("bias", "turn")).alias("bias"),
    )


def _cycled_steps(
    sub_batches_df: DataFrame,
    sub_batch_size: int,
    n_train: int,
    batch_size: int,
    last_step: int,
) -> DataFrame:
    """Merge consecutive sub-batches into batches of ``batch_size`` and return the moments for each ``turn``."""
    n_batches = n_train // batch_size
    batches_df = merge_small_group_moments(
        sub_batches_df.withColumn(
            "batch_id", expr(f"part div {batch_size // sub_batch_size}")
        ),
        ["batch_id"],
    )
    schedule_df = step_schedule(
        sub_batches_df.sparkSession,
        {0: n_batches} if n_batches else {},
        max(last_step, n_batches),
    )
    return schedule_df.join(batches_df, "batch_id").select(
        lit(batch_size).alias("batch_size"), "turn", *MOMENTS
    )


def sweep_settings(
    numbered_df: DataFrame,
    rates: Sequence[float],
    batch_sizes: Sequence[int],
    last_step: int,
) -> DataFrame:
    """Grid search learning rates and batch sizes, holding out the first twelfth of the examples for validation.

    Returns ``learning_rate, batch_size, diverged, weight, bias, validation_mse``. The last three are null if
    the configuration diverged at any step or has no complete batch. The examples are aggregated once into
    sub-batches that can be merged into batches of every requested size.
    """
    rates, batch_sizes = sorted(set(map(float, rates))), sorted(set(batch_sizes))
    require_positive(batch_size=batch_sizes[0])
    sub_batch_size = math.gcd(*batch_sizes)
    train_position = f"(position - size div {VALIDATION_ONE_IN})"
    sub_batch_id = expr(
        f"if({train_position} < 0, NULL, {train_position} div {sub_batch_size})"
    )
    sub_batches_df = materialize(
        group_moments(numbered_df.withColumn("part", sub_batch_id), ["part"])
    )
    n_train, *validation_moments = sub_batches_df.selectExpr(
        "zeroifnull(sum(n_rows) FILTER (WHERE part IS NOT NULL))",
        *[f"first({moment}) FILTER (WHERE part IS NULL)" for moment in MOMENTS],
    ).first()

    schedule_dfs = [
        _cycled_steps(sub_batches_df, sub_batch_size, n_train, batch_size, last_step)
        for batch_size in batch_sizes
    ]
    steps_df = reduce(DataFrame.union, schedule_dfs).withColumn(
        "learning_rate", explode(lit(rates))
    )
    trained_df = run_gradient_descent(
        steps_df,
        _HYPERPARAMETER_COLUMNS,
        "turn",
        max(last_step, n_train // batch_sizes[0]),
        "learning_rate",
    )

    grid = list(itertools.product(rates, batch_sizes))
    return (
        literal_table(
            numbered_df.sparkSession, grid, "learning_rate double, batch_size int"
        )
        .join(
            _summarize_outcomes(trained_df, _HYPERPARAMETER_COLUMNS),
            _HYPERPARAMETER_COLUMNS,
            "left",
        )
        .fillna({"diverged": False})
        .withColumns(
            {
                moment: lit(value).cast("double")
                for moment, value in zip(MOMENTS, validation_moments)
            }
        )
        .withColumn("validation_mse", mse(col("weight"), col("bias")))
        .drop(*MOMENTS)
    )


def sweep_workers(
    numbered_df: DataFrame,
    worker_counts: Sequence[int],
    rate: float,
    batch_size: int,
    n_rounds: int,
) -> DataFrame:
    """Train a shared model for each worker count, in both ``mode`` 'stale' and 'sync'.

    Each runs for ``n_rounds`` rounds, or one epoch if longer. Returns ``workers, mode, diverged, weight, bias`` and
    the ``mse`` over all batches. The last three are null if the model had diverged after any round. Worker
    counts for which no shard has a complete batch produce no rows.
    """
    worker_counts = sorted(set(worker_counts))
    require_positive(workers=worker_counts[0])
    sharded_df = shard_rows(
        numbered_df.withColumn("workers", explode(lit(worker_counts))), "workers"
    )
    moments_df = materialize(
        group_moments(
            full_batches(sharded_df, batch_size), ["workers", "shard", "batch_id"]
        )
    )
    batch_counts = moments_df.groupBy("workers", "shard").count().collect()

    def build_rounds(workers: int) -> DataFrame:
        batches = Batches(
            moments_df.filter(f"workers = {workers}"),
            {shard: n for n_workers, shard, n in batch_counts if n_workers == workers},
        )
        steps_df = batches.scheduled(
            max(n_rounds, batches.turns_per_pass) * len(batches.counts)
        )
        return merge_small_group_moments(steps_df, ["workers", "turn"]).withColumn(
            "n_gradients", expr(f"n_rows div {batch_size}")
        )

    # A round's stale gradients are summed while synchronous ones are averaged, which amounts to a higher learning rate.
    rounds_df = reduce(DataFrame.union, map(build_rounds, worker_counts)).selectExpr(
        "*",
        f"stack(2, 'stale', n_gradients * {rate}D, 'sync', {rate}D) AS (mode, turn_rate)",
    )
    trained_df = run_gradient_descent(
        rounds_df,
        ["workers", "mode"],
        "turn",
        max([n_rounds, *(n for *_, n in batch_counts)]),
        "turn_rate",
    )
    return (
        _summarize_outcomes(trained_df, ["workers", "mode"])
        .join(merge_moments(moments_df, ["workers"]), "workers")
        .select(
            "workers",
            "mode",
            "diverged",
            "weight",
            "bias",
            mse(col("weight"), col("bias")).alias("mse"),
        )
    )


def train_per_shard(
    sharded_df: DataFrame,
    rate: float,
    batch_size: int,
    initial_params: Line = INITIAL_LINEAR_PARAMS,
    tasks: int | None = None,
) -> DataFrame:
    """Train one model per shard for a single epoch and return ``shard, n_rows, steps, weight, bias, status``.

    This trainer uses plain NumPy on top of ``map_shards_in_blocks`` and serves as a template for custom trainers.
    """

    def train_block(shard: int, batches: Iterator[pa.RecordBatch]) -> dict:
        block = pa.Table.from_batches(batches)
        examples = np.column_stack(
            [block["x"], np.ones(len(block)), np.negative(block["y"])]
        )
        steps = len(block) // batch_size
        # The residuals are examples @ (weight, bias, 1), so each step is a linear transform of that vector.
        transform = np.eye(3)
        for batch in examples[: steps * batch_size].reshape(steps, batch_size, 3):
            transform[:2] -= (
                rate * 2 / batch_size * (batch[:, :2].T @ batch) @ transform
            )
        return {"n_rows": len(block), "steps": steps, "move": transform.ravel()}

    def combine_blocks(shard: int, batches: Iterator[pa.RecordBatch]) -> dict:
        params = np.array([*initial_params, 1.0])
        n_rows = 0
        steps = 0
        for batch in batches:
            for block in batch.to_pylist():
                params = np.reshape(block["move"], (3, 3)) @ params
                n_rows += block["n_rows"]
                steps += block["steps"]
        status = "trained" if steps else "too_small"
        return {
            "n_rows": n_rows,
            "steps": steps,
            "weight": params[0],
            "bias": params[1],
            "status": status,
        }

    return map_shards_in_blocks(
        sharded_df.select("shard", "position", "x", "y"),
        _BATCHES_PER_BLOCK * batch_size,
        train_block,
        "n_rows bigint, steps bigint, move array<double>",
        combine_blocks,
        "n_rows bigint, steps bigint, weight double, bias double, status string",
        tasks,
    )
