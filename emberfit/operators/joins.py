"""Join a large, possibly skewed table to a lookup table that may itself be too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from emberfit.functions.numeric import array_literal
from emberfit.workspace import materialize, get_shuffle_partitions

BROADCAST_BYTES = 64 << 20
_SALT_BUCKETS_PER_PARTITION = 4
_MAX_SALT_BUCKETS = 1 << 14

# The bits of ``monotonically_increasing_id`` that count rows within a partition.
_ROW_ID_BITS = 33


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Perform an inner or left join without sending all rows of a hot key to one task.

    ``lookup`` must have only scalar columns. It is broadcast if its estimated size is at most ``broadcast_bytes``.
    Otherwise this falls back to ``join_salted``.
    """
    lookup = materialize(lookup)
    if _size_in_bytes(lookup) <= broadcast_bytes:
        return rows.join(broadcast(lookup), list(keys), how)
    return join_salted(rows, lookup, keys, how)


def join_salted(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left shuffle join, salting each hot key of ``rows``, including null, into even buckets.

    Lookup rows are replicated to every salt bucket of their key. A key's bucket count is proportional to its row
    count, so wide lookup rows are replicated only where needed. ``rows`` is evaluated twice, first to count keys.
    """
    key_hash = xxhash64(*[col(key).cast(rows.schema[key].dataType) for key in keys])
    n_buckets = _salt_bucket_count(rows, key_hash)
    salted_rows = rows.withColumn("_salt", pmod(F.hash(*rows.columns), n_buckets))
    salted_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), n_buckets - 1)))
    return salted_rows.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def join_to_first_rows(rows: DataFrame, single_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table to the first row of each partition, and nulls to all other rows.

    Each task reads ``single_row`` directly, whereas a broadcast would pass through the driver. ``rows`` is not
    shuffled, and its order is preserved.
    """
    is_first = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("bigint"), _ROW_ID_BITS
    )
    exploded = single_row.withColumn("_is_first", explode(lit([True, False])))
    lookup = exploded.withColumns(
        {name: when(col("_is_first"), col(name)) for name in single_row.columns}
    )
    flagged = rows.withColumn("_is_first", is_first)
    return flagged.join(lookup.hint("shuffle_replicate_nl"), "_is_first").drop(
        "_is_first"
    )


def _salt_bucket_count(rows: DataFrame, key_hash: Column) -> Column:
    """Return each key's salt bucket count. Collects at most ``_MAX_SALT_BUCKETS`` key counts plus the grand total."""
    n_buckets = min(
        _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession),
        _MAX_SALT_BUCKETS,
    )
    counts = rows.select(key_hash.alias("key")).rollup("key").count()
    top_counts = dict(counts.orderBy(desc("count"), "key").take(n_buckets + 1))
    rows_per_bucket = top_counts.pop(None, 0) // n_buckets + 1
    hot_keys = {
        key: -(-count // rows_per_bucket)
        for key, count in top_counts.items()
        if count > rows_per_bucket
    }
    if not hot_keys:
        return lit(1)
    bucket_map = map_from_arrays(
        array_literal(list(hot_keys), "bigint"),
        array_literal(list(hot_keys.values()), "int"),
    )
    return when(key_hash.isin(list(hot_keys)), bucket_map[key_hash]).otherwise(1)


def _size_in_bytes(df: DataFrame) -> int:
    fixed_size = lit(8 * (len(df.columns) + 1))
    variable_sizes = [
        zeroifnull(octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    return df.agg(F.sum(sum(variable_sizes, fixed_size))).first()[0] or 0
