"""Assemble a stream of individual examples into complete training batches.

State is kept in two persisted tables: the slots received so far for each pending batch, and each run's completed
batches as ranges of batch numbers. State size therefore scales with the number of runs and gaps rather than with input
volume, and a micro-batch only reads and writes state for the keys it contains. Spark's built-in streaming aggregation
would retain every batch's slots indefinitely, because a duplicate can arrive arbitrarily late.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    lag,
    lit,
    shiftright,
    sort_array,
    struct,
    unix_micros,
    when,
)

from emberfit.settings import BATCH_SIZE
from emberfit.sources.keyed_tables import KeyedTable
from emberfit.sources.saves import Saves
from emberfit.streaming.runner import (
    LiveTable,
    StreamOptions,
    rows_matching,
    run_stream,
)
from emberfit.workspace import cached, run_concurrently

_BATCH_KEY = ["run_id", "batch_no"]

# Split ranges into pages of 2^10 batch numbers, so a long run spreads across tasks and lookups can use an equi-join.
_PAGE_KEY = ["run_id", "page"]
_PAGE_BITS = 10
_RANGE_SCHEMA = "run_id bigint, page bigint, first bigint, last bigint"


def _with_page(batches: DataFrame) -> DataFrame:
    return batches.select(
        "run_id", shiftright("batch_no", _PAGE_BITS).alias("page"), "batch_no"
    )


def _merge_adjacent_ranges(ranges: DataFrame) -> DataFrame:
    """Merge adjacent ranges. Ranges never overlap, because each batch completes only once."""
    page_window = Window.partitionBy(*_PAGE_KEY).orderBy("first")
    after_gap = (col("first") - lag("last").over(page_window) > 1).alias("after_gap")
    islands = ranges.select("*", after_gap).withColumn(
        "stretch", count_if("after_gap").over(page_window)
    )
    merged = islands.groupBy(*_PAGE_KEY, "stretch").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return merged.drop("stretch")


class CompletedBatchStore(KeyedTable):
    """Persisted set of a stream's completed batches, stored as inclusive ranges from ``first`` to ``last``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, _RANGE_SCHEMA, _merge_adjacent_ranges, sort_by=_PAGE_KEY
        )

    def add(self, batches: DataFrame, micro_batch_id: int) -> None:
        """Record the batches completed by a micro-batch. No-op if ``micro_batch_id`` is already committed."""
        unit_ranges = _with_page(batches).selectExpr(
            *_PAGE_KEY, "batch_no AS first", "batch_no AS last"
        )
        self.upsert(_merge_adjacent_ranges(unit_ranges), micro_batch_id)

    def among(self, rows: DataFrame) -> DataFrame:
        """Return ``run_id, batch_no`` for each completed batch referenced by ``rows``."""
        batches = _with_page(rows).distinct()
        ranges = self.read(partial(rows_matching, wanted=batches.select(*_PAGE_KEY)))
        return (
            batches.join(ranges, _PAGE_KEY)
            .filter("batch_no BETWEEN first AND last")
            .select(*_BATCH_KEY)
        )


def _rejection_reason(
    is_valid: Column, clock: DataFrame, lateness: str | None
) -> Column:
    """Return a row's rejection reason, or null. ``clock`` holds the maximum ``drawn_at`` of earlier micro-batches."""
    slot_in_range = col("slot").between(0, BATCH_SIZE - 1)
    reason = when(~slot_in_range, "no_such_slot").when(
        ~is_valid.eqNullSafe(True), "not_finite"
    )
    if not lateness:
        return reason
    watermark_us = clock.agg(
        unix_micros(F.max("drawn_at") - lit(lateness).cast("interval"))
    ).first()[0]
    return reason.when(unix_micros("drawn_at") < watermark_us, "late")


def assemble_batches(
    stream: DataFrame,
    is_valid: Column,
    value_cols: Sequence[str],
    sink: Callable[[DataFrame, int], None],
    folder: str,
    options: StreamOptions,
) -> None:
    """Run the stream and pass each batch to ``sink`` once, with the ID of the micro-batch that completed it.

    A batch consists of ``run_id, batch_no`` and its sorted ``slots``, each holding the ``value_cols`` of a row that
    satisfies ``is_valid``. After a failure, ``sink`` is retried with the same ID. It must be idempotent and skip an ID
    it has already committed; otherwise it receives the same batches again. Rejected rows are written to
    ``folder/quarantine`` with a ``verdict`` of 'no_such_slot', 'not_finite' or 'late'.
    """
    spark = stream.sparkSession
    schema = f"run_id bigint, batch_no bigint, slots array<{stream.select('slot', *value_cols).schema.simpleString()}>"
    pending_table = LiveTable(
        spark,
        f"{folder}/gathered",
        schema,
        _BATCH_KEY,
        is_deleted=col("slots").isNull(),
    )
    completed_store = CompletedBatchStore(spark, f"{folder}/finished")
    quarantine = Saves(spark, f"{folder}/quarantine", "load")

    def process_micro_batch(micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        clock = quarantine.read(
            "clock",
            "drawn_at timestamp",
            [micro_batch_id - 1] if micro_batch_id else [],
        )
        flagged_df = micro_batch_df.withColumn(
            "verdict", _rejection_reason(is_valid, clock, options.lateness)
        )
        commit_quarantine = partial(
            quarantine.commit,
            micro_batch_id,
            rows=flagged_df.filter("verdict IS NOT NULL").distinct(),
            clock=micro_batch_df.select("drawn_at")
            .union(clock)
            .agg(F.max("drawn_at").alias("drawn_at")),
        )
        valid_df = flagged_df.filter("verdict IS NULL").select(
            *_BATCH_KEY, "slot", *value_cols
        )
        buffered_df = pending_table.read_matching(
            valid_df.select(*_BATCH_KEY)
        ).selectExpr(*_BATCH_KEY, "inline(slots)", "true AS waited")
        rows = valid_df.unionByName(buffered_df, allowMissingColumns=True)
        if completed_store.segments:
            rows = rows.unionByName(
                completed_store.among(valid_df), allowMissingColumns=True
            )
        # collect_set deduplicates before the shuffle and is bounded by the batch size. A null slot marks a completed batch.
        merged_df = rows.groupBy(*_BATCH_KEY).agg(
            sort_array(collect_set(struct("slot", *value_cols))).alias("slots"),
            expr("every(slot IS NOT NULL) AS was_open"),
            expr("count(waited) > 0 AS waited"),
        )
        with cached(merged_df) as batches:
            completed_df = batches.filter(
                f"was_open AND size(slots) = {BATCH_SIZE}"
            ).select(*_BATCH_KEY, "slots")
            run_concurrently(
                spark, partial(sink, completed_df, micro_batch_id), commit_quarantine
            )
            completed_store.add(completed_df, micro_batch_id)
            is_pending = expr(f"was_open AND size(slots) != {BATCH_SIZE}")
            changed_df = batches.filter(is_pending | col("waited"))
            pending_table.upsert(
                changed_df.select(
                    *_BATCH_KEY, when(is_pending, col("slots")).alias("slots")
                ),
                micro_batch_id,
            )

    run_stream(stream, process_micro_batch, pending_table, folder, options)
