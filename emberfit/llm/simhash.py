"""Near-duplicate detection with SimHash, using an exact search for all pairs within a Hamming distance.

Two fingerprints that differ in at most ``d`` bits match on at least one of any ``d + 1`` disjoint bit blocks. The
distinct fingerprints are therefore grouped once per block, and any group too large for one task is split recursively
on its remaining bits. Within each group, a Gray-order index finds the close pairs. Each task emits only a spanning
forest of its pairs, and the forests are merged into connected components across the cluster.
"""

import itertools
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    isnull,
    lit,
    struct,
    when,
)

from emberfit.llm import arrays, corpus
from emberfit.llm.components import connected_components, union_components
from emberfit.llm.gray_index import GrayIndex
from emberfit.operators.joins import join_lookup
from emberfit.settings import require_positive
from emberfit.workspace import materialize

_SEED = 42
_BITS = 64
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash of UTF-8 text as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Only A-Z are lowercased. Text shorter than ``shingle_words`` is one shingle, and text without words hashes to zero.
    """
    words = text.lower().split()
    shifted = [
        itertools.islice(words, shift, None)
        for shift in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(b" ".join, zip(*shifted)),
            itertools.repeat(_SEED),
        ),
        "<u8",
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``digest`` and ``fingerprint`` for each row."""
    require_positive(shingle_words=shingle_words)

    def compute_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            values = [
                fingerprint(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(values, pa.int64())
            )

    return corpus.select_keyed_texts(docs).mapInArrow(
        compute_fingerprints, "doc_id bigint, digest bigint, fingerprint bigint"
    )


def _refine_masks(fixed_mask: int, n_blocks: int) -> list[int]:
    """Split the free bits of the signed ``fixed_mask`` into disjoint blocks and return the mask extended by each."""
    free_bits = [
        -(1 << bit) if bit == _BITS - 1 else 1 << bit
        for bit in range(_BITS)
        if not fixed_mask >> bit & 1
    ]
    return [fixed_mask + sum(free_bits[block::n_blocks]) for block in range(n_blocks)]


def _bounded_groups(
    distinct_df: DataFrame, max_distance: int, group_limit: int
) -> DataFrame:
    """Group fingerprints by their bits under the ``fixed`` mask, so that every close pair shares a group."""
    pending, masks, finished = (
        distinct_df.withColumn("fixed", lit(0).cast("bigint")),
        [0],
        [],
    )
    while masks:
        refined_masks = [
            when(
                col("fixed") == mask,
                lit(_refine_masks(mask, max_distance + 1)).cast("array<bigint>"),
            )
            for mask in masks
        ]
        grouped = pending.select(
            "fingerprint", explode(coalesce(*refined_masks)).alias("fixed")
        )
        grouped = grouped.withColumn(
            "shared", col("fingerprint").bitwiseAND(col("fixed"))
        )
        n_free_bits = _BITS - bit_count("fixed")
        splittable = grouped.filter(
            n_free_bits > max(max_distance, group_limit.bit_length() - 1)
        )
        oversized = materialize(
            splittable.groupBy("fixed", "shared")
            .count()
            .filter(col("count") > group_limit)
        )
        if masks := [
            row.fixed for row in oversized.select("fixed").distinct().collect()
        ]:
            joined = materialize(
                join_lookup(grouped, oversized, ["fixed", "shared"], "left")
            )
            grouped = joined.filter("count IS NULL").drop("count")
            pending = joined.filter("count IS NOT NULL").distinct()
        finished.append(grouped)
    return reduce(DataFrame.unionByName, finished)


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and group ids in chunks that never split a group. Input must be sorted by group."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [
                buffer,
                [batch[name].to_numpy() for name in ("fixed", "shared", "fingerprint")],
            ]
        )
        is_group_start = arrays.run_start_mask(buffer[0]) | arrays.run_start_mask(
            buffer[1]
        )
        if last_start := np.flatnonzero(is_group_start).max(initial=0):
            yield buffer[2, :last_start], np.cumsum(is_group_start[:last_start]) - 1
            buffer = buffer[:, last_start:]
    if buffer.size:
        yield buffer[2], np.zeros(buffer.shape[1], np.int64)


def _spanning_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for values, group_ids in _iter_complete_groups(batches):
        index = GrayIndex(values.view(np.uint64), group_ids)
        nodes, node_indices = np.unique(
            index.fingerprints.view(np.int64), return_inverse=True
        )
        roots = np.arange(len(nodes))
        for left, right in index.close_pairs(max_distance):
            union_components(roots, node_indices[left], node_indices[right])
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
        )


def with_cluster(
    rows: DataFrame, max_distance: int = 3, group_limit: int = 1 << 16
) -> DataFrame:
    """Add ``cluster``: the smallest fingerprint in the connected component of each row's ``fingerprint``.

    ``group_limit`` is the maximum number of fingerprints indexed in one tree. It does not affect the results.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(
            f"max_distance must be from 0 to {_BITS - 1}, got {max_distance}"
        )
    require_positive(group_limit=group_limit)
    groups = _bounded_groups(
        rows.select("fingerprint").distinct(), max_distance, group_limit
    )
    sorted_groups = groups.repartition("fixed", "shared").sortWithinPartitions(
        "fixed", "shared"
    )
    edges = sorted_groups.mapInArrow(
        partial(_spanning_edges, max_distance=max_distance), "node bigint, root bigint"
    )
    roots = connected_components(edges).select(
        col("node").alias("fingerprint"), col("root").alias("cluster")
    )
    return join_lookup(rows, roots, ["fingerprint"], "left").withColumn(
        "cluster", coalesce("cluster", "fingerprint")
    )


def _with_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, plus the representative row's key if its cluster has multiple rows."""
    rows = materialize(
        with_cluster(corpus.settle(fingerprints(docs, shingle_words)), max_distance)
    )
    min_key = F.min(struct(isnull("doc_id"), *corpus.ROW_KEY)).alias("first")
    dup_clusters = (
        rows.groupBy("cluster")
        .agg(min_key, count("*").alias("size"))
        .filter("size > 1")
    )
    representatives = dup_clusters.selectExpr(
        "cluster", "first.doc_id AS keeper_id", "first.digest AS keeper_digest"
    )
    return join_lookup(rows, representatives, ["cluster"], "left")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Texts are not truncated. Null
    and empty texts have fingerprint zero and are matched like any other. Duplicate rows each get the same result.
    Rows with a null id are included, but a component of only such rows has a null id. Empty input returns no rows.
    """
    rows = _with_representative(docs, shingle_words, max_distance)
    return rows.select(
        "doc_id", "fingerprint", coalesce("keeper_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``near_duplicates``.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text, and arbitrarily
    if both id and hash are equal.
    """
    clustered = _with_representative(docs, shingle_words, max_distance).filter(
        "keeper_digest IS NOT NULL"
    )
    is_kept = expr("doc_id <=> keeper_id AND digest = keeper_digest").alias("stays")
    dup_keys = corpus.settle(
        clustered.groupBy(*corpus.ROW_KEY, is_kept)
        .count()
        .filter("NOT stays OR count > 1")
    )
    unique_docs = corpus.filter_by_keys(docs, dup_keys, keep=False)
    tied_keys = dup_keys.filter("stays")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = corpus.filter_by_keys(docs, tied_keys, keep=True)
    deduped = tied_docs.groupBy(corpus.id_column(), corpus.digest_column()).agg(
        first(struct("*")).alias("row")
    )
    return unique_docs.union(deduped.select("row.*"))
