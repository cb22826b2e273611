"""Compute and merge the moments defined in ``functions.lines`` without catastrophic cancellation.

In a single pass, the residual of examples close to a steep line is the difference of two large, nearly equal
numbers. Here a window function first fits each group's slope, and only deviations from that fit are squared and
summed. Examples stay in the partitions that hold their spans; only the aggregated moments are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    pmod,
    regr_slope,
    try_divide,
    xxhash64,
    zeroifnull,
)

from emberfit.functions.lines import moments, predict_linear
from emberfit.operators.ordering import SPAN
from emberfit.workspace import get_shuffle_partitions


def _min_aggregates(columns: Sequence[str]) -> list[Column]:
    return [F.min(column).alias(column) for column in columns]


def small_group_moments(
    examples: DataFrame, keys: Sequence[str], least: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, the moments of ``x, y`` and the minimum of each ``least`` column per group.

    Each group must be small enough for a single task to sort.
    """
    slope_estimate = zeroifnull(regr_slope("y", "x").over(Window.partitionBy(*keys)))
    detrended = examples.select(
        *keys, *least, "x", "y", slope_estimate.alias("guess")
    ).withColumn("y", F.expr("y - guess * x"))
    aggregated = detrended.groupBy(*keys, "guess").agg(
        *moments(), *_min_aggregates(least)
    )
    restored_cols = {
        "mean_y": predict_linear("mean_x", col("guess"), col("mean_y")),
        "slope": F.expr("guess + slope"),
    }
    return aggregated.withColumns(restored_cols).drop("guess")


def merge_small_group_moments(
    partials: DataFrame, keys: Sequence[str], least: Sequence[str] = ()
) -> DataFrame:
    """Merge partial moments into the overall moments of each group. A single task processes each group.

    The pooled residual is the weighted mean of the partials' losses at the pooled fit, a sum of non-negative terms.
    """
    window = Window.partitionBy(*keys or [col("n_rows") > 0])

    def weighted_mean(expr: str) -> Column:
        return F.expr(f"sum(n_rows * ({expr}))").over(window) / F.sum("n_rows").over(
            window
        )

    with_means = partials.withColumns(
        {"centre_x": weighted_mean("mean_x"), "centre_y": weighted_mean("mean_y")}
    )
    with_deviations = with_means.withColumns(
        {"dx": F.expr("mean_x - centre_x"), "dy": F.expr("mean_y - centre_y")}
    )
    pooled_var_x = weighted_mean("var_x + dx * dx")
    pooled_slope = zeroifnull(
        try_divide(weighted_mean("var_x * slope + dx * dy"), pooled_var_x)
    )
    loss = "residual + var_x * pow(tilt - slope, 2) + pow(tilt * dx - dy, 2)"
    return (
        with_deviations.withColumns({"spread": pooled_var_x, "tilt": pooled_slope})
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            first("centre_x").alias("mean_x"),
            first("centre_y").alias("mean_y"),
            first("spread").alias("var_x"),
            first("tilt").alias("slope"),
            F.expr(f"sum(n_rows * ({loss})) / sum(n_rows) AS residual"),
            *_min_aggregates(least),
        )
    )


def _with_hash_spans(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        SPAN,
        pmod(xxhash64(*rows.columns), 4 * get_shuffle_partitions(rows.sparkSession)),
    )


def merge_moments(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``merge_small_group_moments`` in two stages, spreading any number of distinct partials across tasks."""
    return merge_small_group_moments(
        merge_small_group_moments(_with_hash_spans(partials), [SPAN, *keys]), keys
    )


def group_moments(
    examples: DataFrame, keys: Sequence[str], least: Sequence[str] = ()
) -> DataFrame:
    """Compute ``small_group_moments`` for groups of any size. Distinct examples without spans are shuffled once."""
    with_spans = examples if SPAN in examples.columns else _with_hash_spans(examples)
    return merge_small_group_moments(
        small_group_moments(with_spans, [SPAN, *keys], least), keys, least
    )
