"""Corpus table schemas and readers, and DataFrame helpers shared by most text operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    struct,
    transform,
    xxhash64,
)

from emberfit.sources import files
from emberfit.sources.tables import table_path
from emberfit.workspace import new_scratch_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Composite key that distinguishes rows even when the id is null or shared by different texts.
ROW_KEY = ("doc_id", "digest")

_SMALL_FILE_BYTES = 256 << 20
_MAX_BROADCAST_KEYS = 1_000_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Like ``read``, but repartition a single small file across all cores so it is not processed by one task."""
    df = read(spark, data_dir, name)
    if not files.is_file(spark, table_path(data_dir, name)):
        return df
    metadata = df.select("_metadata.file_size").first()
    if metadata is None or metadata.file_size > _SMALL_FILE_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])


def id_column() -> Column:
    """Return the document id as a 64-bit integer."""
    return col("doc_id").cast("bigint")


def text_column() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def digest_column() -> Column:
    """Return a hash of the document id and text."""
    return xxhash64(id_column(), text_column())


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``."""
    return docs.select(id_column().alias("doc_id"), text_column().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns and ``text``."""
    return texts(docs).select("doc_id", digest_column().alias("digest"), "text")


def held_out(num_folds: int, fold: int = 2) -> Column:
    """Check whether a document is in the holdout fold, based on the CRC-32 of its id. False for a null id."""
    return (crc32(id_column().cast("string")) % num_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def join_as_struct(
    docs: DataFrame, lookup_df: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """Join a table with one row per ``ROW_KEY`` to the documents as the struct column ``name``."""
    struct_col = col(name)
    join_condition = id_column().eqNullSafe(struct_col["doc_id"]) & (
        digest_column() == struct_col["digest"]
    )
    return docs.join(lookup_df.select(struct("*").alias(name)), join_condition, how)


def filter_by_keys(docs: DataFrame, keys: DataFrame, keep: bool) -> DataFrame:
    """Keep or drop documents listed in a materialized ``ROW_KEY`` table, broadcast if small to avoid a shuffle."""
    keys = keys.select(*ROW_KEY)
    if keys.count() <= _MAX_BROADCAST_KEYS:
        keys = broadcast(keys)
    return join_as_struct(
        docs,
        keys,
        unique_column_name(docs, "key"),
        "left_semi" if keep else "left_anti",
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as an action ends, rather than at the next garbage collection.

    The setting is session-wide. Only a context that enabled it disables it again, so concurrent contexts
    leave the original value in place.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP).lower() == "false"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP, "false")


def settle(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Truncate lineage by writing compressed Parquet to the shared directory, and clean up upstream shuffle files."""
    path = new_scratch_path(rows.sparkSession, "settled")
    with freeing_shuffles(rows.sparkSession):
        rows.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
