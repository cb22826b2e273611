"""Skew-resistant row numbers, running totals and lags within groups of any size.

A window over a whole group sorts it in one task, and a single dataset or run can make up a third of a table.
Rows are therefore first assigned a ``span``: a range bucket ID that increases with the sort order and splits each
group into ranges of bounded size. A window only ever covers one span of one group. State from preceding spans is
aggregated per span and passed in as one extra *carry* row at the start of the window. With thousands of spans,
these aggregates are recursively bucketed into spans too, so the number of spans is unlimited.

Rows are shuffled once, into equal-sized spans distributed evenly across tasks. Carry rows are co-partitioned with
them, so any number of these operators can be chained without reshuffling the rows. Results never depend on
the span boundaries, and null is treated as a regular group key.
"""

import itertools
import math
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    explode,
    expr,
    first,
    get,
    lag,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from emberfit.functions.numeric import array_literal, integer_divide
from emberfit.sources.tables import literal_table
from emberfit.workspace import materialize, get_shuffle_partitions

SPAN = "span"

_MIN_SPANS = 128
_SPANS_PER_WINDOW = 4096
_DRAW_SPANS_PER_PARTITION = 16
_SAMPLES_PER_SPAN = 32
_SAMPLES_PER_PARTITION = 512
_MOST_COLLECTED_SAMPLES = 1 << 21
_FEWEST_ROWS_PER_PARTITION = 100_000
_MOVING_BLOCK_ROWS = 4096

# Chained operators run in one task, which holds several copies of its rows at once: in the deduplication hash table
# and in each window's sort buffer. For narrow rows this totals 0.5 to 1 KB per row.
_MOST_ROWS_PER_PARTITION = 500_000

# Spark prints literals in every plan description, so longer boundary arrays are read from a one-row table.
_MOST_INLINED_EDGES = 1024

# The bits of ``monotonically_increasing_id`` that hold the row number within a partition.
_ROW_ID_BITS = 33


def _choose_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the session's shuffle partition count, reduced for small tables and increased for large ones."""
    max_useful_partitions = max(
        spark.sparkContext.defaultParallelism, n_rows // _FEWEST_ROWS_PER_PARTITION
    )
    return max(
        min(get_shuffle_partitions(spark), max_useful_partitions),
        -(-n_rows // _MOST_ROWS_PER_PARTITION),
    )


@lru_cache(maxsize=8)
def _balanced_span_ids(spark: SparkSession, partitions: int) -> list[int]:
    """Return ascending span IDs that ``repartition`` hashes evenly across the given number of partitions.

    ``repartitionById`` would also work, but Spark loses that partitioning in a union and would shuffle again.
    """
    spans_per_partition = -(-_MIN_SPANS // partitions)
    candidates = spark.range(
        partitions * (2 * spans_per_partition + 32),
        numPartitions=partitions // 10_000 + 1,
    )
    by_partition = candidates.groupBy(pmod(F.hash("id"), partitions)).agg(
        sort_array(collect_list("id")).alias("ids")
    )
    return sorted(
        by_partition.select(explode(F.slice("ids", 1, spans_per_partition)))
        .toArrow()
        .column(0)
        .to_pylist()
    )


def _compute_span_bounds(
    sort_keys: DataFrame, n_rows: int, n_samples: int, n_spans: int
) -> tuple[list[int], list[float]]:
    """Return the ``group`` and ``value`` bounds that split rows, sorted by both, into up to ``n_spans`` even ranges.

    A boundary that would fall inside a small group is moved to the end of that group.
    """
    sample = sort_keys.sample(fraction=min(1.0, n_samples / max(n_rows, 1)), seed=0)
    if n_samples > _MOST_COLLECTED_SAMPLES:
        ranked, n_sampled = number_rows(sample, sort_keys.columns)
        sample = ranked.filter(
            expr(f"position * {4 * n_spans} % {max(n_sampled, 1)} < {4 * n_spans}")
        ).drop("position")
    groups, values = (column.to_numpy() for column in sample.toArrow().columns)
    order = np.lexsort([values, groups])
    groups, values = groups[order], values[order]
    bound_indices = np.unique(np.arange(n_spans) * len(order) // n_spans)[1:]
    group_sizes = np.searchsorted(
        groups, groups[bound_indices], "right"
    ) - np.searchsorted(groups, groups[bound_indices])
    is_large = 2 * group_sizes > len(order) // n_spans + 1
    return (
        groups[bound_indices].tolist(),
        np.where(is_large, values[bound_indices], math.inf).tolist(),
    )


def _constant_array(spark: SparkSession, values: list, element_type: str) -> Column:
    if len(values) <= _MOST_INLINED_EDGES:
        return array_literal(values, element_type)
    return literal_table(
        spark, [(values,)], f"constants array<{element_type}>"
    ).scalar()


def _with_bucket_index(
    rows: DataFrame, exceeds_bound: Callable[[Column], Column], n_bounds: int
) -> DataFrame:
    """Set ``span`` to the number of boundaries below each row, using a binary search unrolled for codegen."""
    bucket = col(SPAN)
    bucketed = rows.withColumn(SPAN, lit(0))
    for bit in reversed(range(n_bounds.bit_length())):
        bucketed = bucketed.withColumn(
            SPAN,
            bucket
            + when(exceeds_bound(bucket + ((1 << bit) - 1)), 1 << bit).otherwise(0),
        )
    return bucketed


def _with_spans(
    rows: DataFrame, span: Column, count: int, limit: int, **metadata: int
) -> DataFrame:
    """Add the span column, storing the span ``count`` and the exclusive upper ID ``limit`` in its metadata."""
    return rows.withColumn(SPAN, span).withMetadata(
        SPAN, {"count": count, "limit": limit, **metadata}
    )


def distinct_in_spans(
    rows: DataFrame, column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows and bucket them into spans by the quantiles of a non-null numeric or timestamp column.

    The spans work for any grouping that includes ``keys``; small groups are not split. The column should be
    nearly unique within a group, because equal values share a span. A value that fills whole spans is assumed
    to come from heavily duplicated rows, which are deduplicated before the shuffle.
    """
    spark, n_rows = rows.sparkSession, rows.count()
    partitions = _choose_partition_count(spark, n_rows)
    span_ids = _balanced_span_ids(spark, partitions)
    group = F.hash(*keys) if keys else lit(0)
    value = col(column).cast("double")
    n_samples = max(
        _SAMPLES_PER_SPAN * len(span_ids), _SAMPLES_PER_PARTITION * partitions
    )
    groups, values = _compute_span_bounds(
        rows.select(group.alias("group"), value.alias("value")),
        n_rows,
        n_samples,
        len(span_ids),
    )
    if hot_values := {
        bound[1]
        for bound, next_bound in itertools.pairwise(zip(groups, values))
        if bound == next_bound
    }:
        rows = rows.filter(~value.isin(hot_values)).union(
            rows.filter(value.isin(hot_values)).distinct()
        )

    bound_groups = _constant_array(spark, groups, "int")
    bound_values = _constant_array(spark, values, "double")

    def exceeds_bound(index: Column) -> Column:
        exceeds_value = value > get(bound_values, index)
        bound_group = get(bound_groups, index)
        return (
            when(group == bound_group, exceeds_value).otherwise(group > bound_group)
            if keys
            else exceeds_value
        )

    span_id = get(_constant_array(spark, span_ids, "bigint"), col(SPAN))
    bucketed = _with_bucket_index(rows, exceeds_bound, len(values))
    rows_with_spans = _with_spans(
        bucketed, span_id, len(span_ids), span_ids[-1] + 1, partitions=partitions
    )
    return rows_with_spans.repartition(partitions, SPAN).distinct()


def span_partitions(rows: DataFrame) -> int | None:
    """Return the partition count used by ``distinct_in_spans``, or None if the spans were assigned another way."""
    return rows.schema[SPAN].metadata.get("partitions")


def with_draw_spans(rows: DataFrame) -> DataFrame:
    """Add spans for ordering distinct rows by ``draw``, which is uniform on [0, 1) and so needs no sampling."""
    n_spans = max(
        _MIN_SPANS,
        _DRAW_SPANS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession),
    )
    return _with_spans(rows, expr(f"bigint(draw * {n_spans})"), n_spans, n_spans)


def _group_span_window(keys: Sequence[str]) -> WindowSpec:
    # Without keys, all spans form one small group. An always-true key avoids Spark's unpartitioned window warning.
    return Window.partitionBy(*keys or [col(SPAN) >= 0]).orderBy(SPAN)


def _fits_one_window(per_span: DataFrame) -> bool:
    return per_span.schema[SPAN].metadata["count"] <= _SPANS_PER_WINDOW


def _apply_across_spans(
    per_span: DataFrame,
    operator: Callable[..., DataFrame],
    keys: Sequence[str],
    *settings,
) -> DataFrame:
    """Apply an operator to per-span aggregates in span order, bucketing them into higher-level spans."""
    limit = per_span.schema[SPAN].metadata["limit"]
    child_span = f"_span_below_{limit}"
    count = -(-limit // _SPANS_PER_WINDOW)
    rebucketed = _with_spans(
        per_span.withColumnRenamed(SPAN, child_span),
        integer_divide(child_span, _SPANS_PER_WINDOW),
        count,
        count,
    )
    return (
        operator(rebucketed, keys, [child_span], *settings)
        .drop(SPAN)
        .withColumnRenamed(child_span, SPAN)
    )


def _with_carry(
    rows: DataFrame,
    carry: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns within each span of each group, with the carry row sorted first."""
    if partitions := span_partitions(rows):
        # A union of co-partitioned tables preserves their partitioning, so the window needs no shuffle.
        carry = carry.repartition(partitions, SPAN)
    combined = rows.withColumn("_is_carry", lit(False)).unionByName(
        carry.withColumn("_is_carry", lit(True)), allowMissingColumns=True
    )
    window = Window.partitionBy(SPAN, *keys).orderBy(desc("_is_carry"), *order)
    return (
        combined.withColumns(columns(window)).filter("NOT _is_carry").drop("_is_carry")
    )


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amount: str,
    name: str,
    total: str | None = None,
    firsts: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: the sum of the integer expression ``amount`` over the group's preceding rows.

    ``rows`` must have spans. Two group-level aggregates are available at no extra cost: the group's sum, as
    column ``total``, and the first row's value of each column in ``firsts``, as ``first_<column>``.
    """
    rows = rows.withColumn("_amount", expr(f"bigint({amount})"))
    span_window = _group_span_window(keys)
    group_window = span_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_aggs = {
        f"first_{column}": first(column).over(group_window) for column in firsts
    }
    if total:
        group_aggs[total] = F.sum("_amount").over(group_window)

    def running_frame(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum("_amount").over(running_frame(window)) - col("_amount")

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return {name: sum_preceding(window)} | {
            column: first(column).over(running_frame(window)) for column in group_aggs
        }

    span_firsts = [min_by(column, struct(*order)).alias(column) for column in firsts]
    per_span = rows.groupBy(SPAN, *keys).agg(
        F.sum("_amount").alias("_amount"), *span_firsts
    )
    if _fits_one_window(per_span):
        carry = per_span.withColumns(
            {"_amount": sum_preceding(span_window)} | group_aggs
        )
    else:
        carry = _apply_across_spans(
            per_span, with_running_total, keys, "_amount", "_before", total, firsts
        )
        carry = carry.withColumnRenamed("_before", "_amount")
    return _with_carry(rows, carry, keys, order, build_columns).drop("_amount")


def with_position(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str = "position",
    size: str | None = None,
    firsts: Sequence[str] = (),
) -> DataFrame:
    """Add a 0-based row number within each group and, if ``size`` names a column, the group's row count."""
    return with_running_total(rows, keys, order, "1", name, size, firsts)


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>`` from the group's preceding row, or null for its first row. Requires spans."""
    row_struct = struct(*dict.fromkeys([*order, *columns]))
    per_span = rows.groupBy(SPAN, *keys).agg(F.max(row_struct).alias("last"))
    if _fits_one_window(per_span):
        carry = per_span.withColumn(
            "previous_last", lag("last").over(_group_span_window(keys))
        )
    else:
        carry = _apply_across_spans(per_span, with_previous, keys, ["last"])

    def lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {f"previous_{column}": lag(column).over(window) for column in columns}

    return _with_carry(
        rows, carry.select(SPAN, *keys, "previous_last.*"), keys, order, lag_columns
    )


def with_earlier_maximum(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add ``name``: the maximum of ``column`` over the group's preceding rows, ignoring nulls. Requires spans."""

    def max_preceding(window: WindowSpec) -> Column:
        return F.max(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    per_span = rows.groupBy(SPAN, *keys).agg(F.max(column).alias(column))
    if _fits_one_window(per_span):
        carry = per_span.withColumn(column, max_preceding(_group_span_window(keys)))
    else:
        carry = _apply_across_spans(
            per_span, with_earlier_maximum, keys, column, "_earlier"
        )
        carry = carry.drop(column).withColumnRenamed("_earlier", column)
    return _with_carry(
        rows, carry, keys, order, lambda window: {name: max_preceding(window)}
    )


def with_moving_mean(
    rows: DataFrame, keys: Sequence[str], column: str, width: int, name: str
) -> DataFrame:
    """Add the mean of ``column`` over the last ``width`` rows by ``position``; null until the window is full.

    Groups are split into overlapping blocks: the trailing rows of each block are replicated into the next.
    """
    block_rows = max(_MOVING_BLOCK_ROWS, width)
    position = col("position")
    primary_block = integer_divide(position, block_rows)
    blocks = sequence(primary_block, integer_divide(position + (width - 1), block_rows))
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position)
        .rowsBetween(1 - width, Window.currentRow)
    )
    return (
        rows.withColumn("_block", explode(blocks))
        .withColumn(name, when(position >= width - 1, avg(column).over(window)))
        .filter(col("_block") == primary_block)
        .drop("_block")
    )


def exact_median(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return ``n_rows`` and a column's ``median`` per group, averaging the two middle values for an even count.

    Spark's built-in ``median`` collects a group's values in one task; this ranks them across the cluster.
    """
    counts = materialize(rows.groupBy(*keys, column).agg(F.count("*").alias("copies")))
    bucketed = distinct_in_spans(counts, column, keys)
    ranked = with_running_total(bucketed, keys, [column], "copies", "below", "n_rows")
    middle_rows = ranked.filter(
        "below <= n_rows div 2 AND below + copies > (n_rows - 1) div 2"
    )
    return middle_rows.groupBy(*keys, "n_rows").agg(avg(column).alias("median"))


def number_rows(rows: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a global 0-based ``position``, ordered by unique keys of any type. Also returns the row count.

    The table is sorted and checkpointed, so this is best for narrow tables whose row numbers are reused.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    checkpointed = materialize(
        sorted_rows.withColumn("position", monotonically_increasing_id())
    )
    partition_id = expr(f"int(shiftright(position, {_ROW_ID_BITS}))")
    counts = dict(checkpointed.groupBy(partition_id).count().collect())
    partition_sizes = [
        counts.get(index, 0) for index in range(max(counts, default=0) + 1)
    ]
    *offsets, n_rows = itertools.accumulate(partition_sizes, initial=0)
    position = array_literal(offsets, "bigint")[partition_id] + col("position") % (
        1 << _ROW_ID_BITS
    )
    return checkpointed.withColumn("position", position), n_rows
