"""Shared streaming utilities: file sources, deduplication and query execution with an idempotent sink."""

from collections.abc import Callable, Container, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from emberfit.operators.joins import join_lookup
from emberfit.operators.summaries import keep_highest
from emberfit.sources import files
from emberfit.sources.keyed_tables import KeyedTable
from emberfit.sources.run_folders import RunFolder, open_run
from emberfit.sources.saves import Saves
from emberfit.sources.tables import SCHEMAS, literal_table, table_path
from emberfit.workspace import force_evaluation, materialize, get_shuffle_partitions

# Keep state on disk rather than on the heap, upload only each micro-batch's changes, and skip the
# read-before-write needed to track row counts. Values already set on the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default Spark skips a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"

_REPORT_INTERVAL_S = 5
_MAX_LISTED_KEYS = 1000


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, rate limit and watermark options for a stream.

    Without a trigger ``interval``, such as '1 minute', a job processes the available input and returns; with one
    it runs until stopped. Micro-batch size is limited by ``files_per_batch`` if set, otherwise ``bytes_per_batch``.

    Without ``lateness``, arbitrarily late rows are accepted, which requires keeping every key in state. With it,
    e.g. '2 days', older keys are evicted and rows behind the watermark are dropped. Jobs that assemble batches
    write those rows to ``quarantine``; other jobs count them per micro-batch in ``late_rows``.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 64 << 30
    lateness: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a file stream reader configured with these options."""
        reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.option("maxBytesPerTrigger", self.bytes_per_batch)


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, options: StreamOptions
) -> DataFrame:
    """Read a table as a stream, using its declared schema."""
    path = table_path(data_dir, table_name)
    if files.is_file(spark, path):
        # A streaming source must be a directory or a glob, so match a single file with a glob.
        path = table_path(data_dir, f"{{{table_name}}}")
    return options.reader(spark).schema(SCHEMAS[table_name]).parquet(path)


def open_stream_run(
    spark: SparkSession,
    output_dir: str | None,
    job_name: str,
    data_dir: str | None,
    settings: dict | None = None,
) -> RunFolder:
    """Call ``open_run`` for a stream. The input keeps growing, so it is identified by its source directory, if any."""
    source = data_dir and files.qualify_path(spark, data_dir)
    return open_run(
        spark, output_dir, job_name, [], {"source": source} | (settings or {})
    )


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], event_time_col: str, options: StreamOptions
) -> DataFrame:
    """Deduplicate a stream, keeping the first row for each key.

    Unlike the batch version, streaming ``dropDuplicates`` shuffles every duplicate. Deduplicating each Arrow
    batch first prevents a hot key from overloading a single task.
    """
    keys = list(keys)

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    locally_deduplicated = stream.mapInArrow(deduplicate_arrow_batches, stream.schema)
    if options.lateness:
        return locally_deduplicated.withWatermark(
            event_time_col, options.lateness
        ).dropDuplicatesWithinWatermark(keys)
    return locally_deduplicated.dropDuplicates(keys)


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _record_late_rows(query: StreamingQuery, store: Saves) -> None:
    for progress in query.recentProgress:
        if n_rows := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            store.commit(
                progress.batchId,
                count=literal_table(store.spark, [(n_rows,)], "n_rows bigint"),
            )


def run_stream(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    committed_ids: Container[int],
    folder: str,
    options: StreamOptions,
) -> None:
    """Run the stream, calling ``sink`` with each micro-batch's new or updated rows and its ID.

    Evaluating the rows also updates the streaming state, so ``sink`` must evaluate them exactly once, either by
    writing them directly or by materializing what it needs. After a failure Spark replays the last micro-batch
    with the same ID, so ``sink`` must commit under that ID, and commit to ``committed_ids`` last.

    Offsets and state are checkpointed in ``folder/state``. The number of state partitions is fixed at the
    shuffle partition count used when the stream first started.
    """

    def write_if_uncommitted(rows: DataFrame, number: int) -> None:
        if number in committed_ids:
            force_evaluation(rows)
        else:
            sink(rows, number)

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/state")
        .trigger(
            **(
                {"processingTime": options.interval}
                if options.interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(write_if_uncommitted)
    )
    spark = stream.sparkSession
    with _default_settings(
        spark,
        _STATE_SETTINGS
        | {"spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark))},
    ):
        query = writer.start()
    late_rows = Saves(spark, f"{folder}/late_rows", "load")
    try:
        while not query.awaitTermination(_REPORT_INTERVAL_S):
            _record_late_rows(query, late_rows)
    finally:
        query.stop()
        _record_late_rows(query, late_rows)


def rows_matching(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the stored rows that match a key in ``wanted``, whose columns must be the files' sort columns.

    Min/max bounds, plus an IN filter on the first column if it has few values, are pushed down for page skipping.
    """
    keys = materialize(wanted.distinct())
    bounds = keys.agg(
        *[array(F.min(col_name), F.max(col_name)) for col_name in keys.columns]
    ).first()
    for col_name, (low, high) in zip(keys.columns, bounds):
        rows = rows.filter(col(col_name).between(low, high))
    leading_col = keys.columns[0]
    leading_values = [
        row[0] for row in keys.select(leading_col).distinct().take(_MAX_LISTED_KEYS + 1)
    ]
    if len(leading_values) <= _MAX_LISTED_KEYS:
        rows = rows.filter(col(leading_col).isin(leading_values))
    return join_lookup(rows, keys, keys.columns)


class LiveTable:
    """A persisted table in which each micro-batch upserts or deletes rows by key."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        is_deleted: Column | None = None,
    ):
        keep_latest = partial(keep_highest, keys=keys, order=["load"])
        self._table = KeyedTable(
            spark, folder, f"{schema}, load bigint", keep_latest, keys, is_deleted
        )

    def __contains__(self, number: int) -> bool:
        return number in self._table

    def upsert(self, rows: DataFrame, number: int) -> None:
        """Upsert the rows of micro-batch ``number``. No-op if it is already committed."""
        self._table.upsert(rows.withColumn("load", lit(number).cast("bigint")), number)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._table.read().drop("load")

    def read_matching(self, wanted: DataFrame) -> DataFrame:
        """Return the latest row for each key matching ``wanted``, whose columns must be a prefix of the key columns."""
        return self._table.read(partial(rows_matching, wanted=wanted)).drop("load")
