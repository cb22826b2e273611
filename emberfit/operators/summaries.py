"""Aggregations shared by several reports. Both aggregate map-side before the shuffle, so hot keys cause no skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, percentile_approx, struct

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def keep_highest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the full row that sorts last by ``order``."""
    value_columns = [column for column in rows.columns if column not in (*keys, *order)]
    max_rows = rows.groupBy(*keys).agg(
        F.max(struct(*order, *value_columns)).alias("highest")
    )
    return max_rows.select(*keys, "highest.*").select(*rows.columns)


def tail_quantiles(
    rows: DataFrame, keys: Sequence[str], value: Column, count_name: str
) -> DataFrame:
    """Return the exact row count and the approximate quantiles ``p50, p90, p99`` of ``value`` for each key."""
    quantiles = percentile_approx(value, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    summary = rows.groupBy(*keys).agg(
        count("*").alias(count_name), quantiles.alias("q")
    )
    return summary.selectExpr(
        *keys, count_name, "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )
