"""Merkle manifests for datasets: a root hash that commits to every row, with compact per-row inclusion proofs.

All hashes are SHA-256, encoded and concatenated as lowercase hex strings. A row's *leaf* is the hash of its fields,
each encoded as '-' if null and otherwise as its UTF-8 byte length, ':' and its value. Each source has a tree over its
leaves, ordered by ``doc_id``: each group of ``fan_out`` consecutive nodes (the last may be smaller) is hashed into a
parent until one node remains. A top tree over these *subroots*, ordered by source, produces the *root*. A change in one
source therefore does not affect the subroots of the others.

A manifest is a directory containing the ``leaves`` and ``nodes`` tables and a ``summary``, which is written last.
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    when,
)

from emberfit.llm import corpus
from emberfit.llm.multiproof import TOP_TREE, Multiproof
from emberfit.operators.joins import join_lookup, join_salted
from emberfit.operators.ordering import number_rows
from emberfit.operators.shards import consecutive_groups
from emberfit.sources.tables import literal_table, write_table
from emberfit.workspace import new_scratch_path, get_shuffle_partitions

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16
PARTITION_LEAVES = 4096

# A node is identified by its tree, its level and its ``index`` among the ``width`` nodes of that level.
_NODE_KEY = ["tree", "level", "index"]
_NODES_SCHEMA = "tree bigint, level int, index bigint, width bigint, hash string"
_LEAVES_SCHEMA = "position bigint, tree bigint, index bigint, width bigint, leaf string, source string, doc_id bigint"
_SUMMARY_SCHEMA = (
    "root string, n_leaves bigint, n_sources bigint, fan_out int, fields array<string>"
)
_POSITION_COLUMNS = ["position", "tree", "index", "width", "leaf"]
_PROOF_SCHEMA = "subroot string, proof array<struct<left: string, right: string>>"
_PROOF_BATCH_SIZE = 512


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. ``root`` is null for an empty dataset."""

    leaves: DataFrame
    nodes: DataFrame
    root: str | None
    n_leaves: int
    n_sources: int
    fan_out: int
    fields: Sequence[str]


def _length_prefixed(name: str) -> Column:
    value = col(f"`{name}`").cast("string")
    return coalesce(
        concat(octet_length(value).cast("string"), lit(":"), value), lit("-")
    )


def leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """Return a column expression for a row's leaf hash."""
    return sha2(concat(*map(_length_prefixed, fields)), 256)


def _build_indexed_leaves(
    docs: DataFrame, fields: Sequence[str]
) -> tuple[DataFrame, int, int]:
    """Return the ``leaves`` table, the leaf count and the source count. Rows are hashed first to avoid sorting text."""
    # A non-null join key that preserves the sort order of the source, nulls first.
    source_key = coalesce(
        concat(lit("+"), col("source").cast("string")), lit("")
    ).alias("key")
    hashed = docs.select(
        source_key, corpus.id_column().alias("doc_id"), leaf_hash(fields).alias("leaf")
    )
    # A unique row id avoids skew by letting the sort spread heavily duplicated rows across tasks.
    materialized = corpus.settle(
        hashed.withColumn("row", monotonically_increasing_id())
    )
    numbered, n_leaves = number_rows(materialized, materialized.columns)
    source_ranges = numbered.groupBy("key").agg(
        F.min("position").alias("first"), count("*").alias("width")
    )
    trees, n_sources = number_rows(source_ranges, ["first"])
    leaves = join_lookup(
        numbered, trees.withColumnRenamed("position", "tree"), ["key"]
    ).selectExpr(
        "position",
        "tree",
        "position - first AS index",
        "width",
        "leaf",
        "if(key = '', NULL, substring(key, 2)) AS source",
        "doc_id",
    )
    return leaves, n_leaves, n_sources


def _leaf_nodes(leaves: DataFrame) -> DataFrame:
    return leaves.selectExpr("tree", "0 AS level", "index", "width", "leaf AS hash")


def _parent_nodes(nodes: DataFrame, fan_out: int) -> DataFrame:
    child_hashes = sort_array(collect_list(struct("index", "hash")))["hash"]
    parent_keys = [
        "level + 1 AS level",
        f"index div {fan_out} AS parent",
        f"(width - 1) div {fan_out} + 1 AS width",
    ]
    parents = nodes.groupBy("tree", *map(expr, parent_keys)).agg(
        sha2(array_join(child_hashes, ""), 256).alias("hash")
    )
    return parents.withColumnRenamed("parent", "index")


def _write_tree_levels(nodes: DataFrame, fan_out: int, path: str) -> DataFrame:
    """Write all levels above the level-0 ``nodes``, one job per level, and return the root of each tree."""
    roots = nodes.filter("width = 1")
    max_width = nodes.agg(F.max("width")).first()[0] or 0
    for level in itertools.takewhile(
        lambda level: fan_out**level < max_width, itertools.count()
    ):
        nodes = write_table(
            _parent_nodes(nodes.filter("width > 1"), fan_out), f"{path}-{level + 1}"
        )
        roots = roots.union(nodes.filter("width = 1"))
    return roots


def write_manifest(
    docs: DataFrame,
    path: str | None = None,
    fields: Sequence[str] = FIELDS,
    fan_out: int = FAN_OUT,
) -> Manifest:
    """Hash the ``fields`` of every row and write the trees to a new directory at ``path``. Other columns are ignored.

    Null is a separate source and sorts first; other sources sort bytewise. Null and empty values hash differently,
    and long values are not truncated. Null ids sort first, ties on id are broken by leaf hash, and each duplicate row
    gets its own leaf. The result is independent of input order and partitioning.
    """
    if fan_out < 2:
        raise ValueError(f"fan_out must be at least 2, got {fan_out}")
    spark = docs.sparkSession
    path = path or new_scratch_path(spark, "manifest")
    leaves, n_leaves, n_sources = _build_indexed_leaves(docs, fields)
    subroots = _write_tree_levels(
        _leaf_nodes(write_table(leaves, f"{path}/leaves")),
        fan_out,
        f"{path}/nodes/sources",
    )
    top_leaves = subroots.selectExpr(
        f"{TOP_TREE}L AS tree",
        "0 AS level",
        "tree AS index",
        f"{n_sources}L AS width",
        "hash",
    )
    root_row = _write_tree_levels(
        write_table(top_leaves, f"{path}/nodes/top-0"), fan_out, f"{path}/nodes/top"
    ).first()
    summary = (
        root_row and root_row["hash"],
        n_leaves,
        n_sources,
        fan_out,
        list(fields),
    )
    write_table(literal_table(spark, [summary], _SUMMARY_SCHEMA), f"{path}/summary")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a stored manifest. Raises an error if an interrupted write left it without a summary."""
    (summary,) = spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{path}/summary").take(1)
    leaves = spark.read.schema(_LEAVES_SCHEMA).parquet(f"{path}/leaves")
    nodes = spark.read.schema(_NODES_SCHEMA).parquet(
        f"{path}/nodes", recursiveFileLookup=True
    )
    return Manifest(leaves, nodes.union(_leaf_nodes(leaves)), *summary)


def _repartition_and_sort(rows: DataFrame) -> DataFrame:
    # Proofs are much larger than their leaves, so set the partition count to stop AQE from coalescing by input size.
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), "partition"
    ).sortWithinPartitions("partition")


def _with_partition(leaves: DataFrame, partition_leaves: int) -> DataFrame:
    return leaves.withColumn("partition", expr(f"position div {partition_leaves}"))


def build_multiproofs(
    manifest: Manifest, leaves: DataFrame, partition_leaves: int = PARTITION_LEAVES
) -> DataFrame:
    """Return, per ``partition``, the proof nodes that cannot be derived from the given subset of manifest leaves.

    Each partition covers ``partition_leaves`` consecutive leaf positions. A full partition only needs nodes along its
    two boundaries, so the node count grows with tree height rather than partition size.
    """
    n_sources = manifest.n_sources
    fan_out = manifest.fan_out

    def find_missing_nodes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, group_batches in consecutive_groups(batches, ["partition"]):
            missing = Multiproof(
                pa.Table.from_batches(group_batches), n_sources, fan_out
            ).missing()
            yield missing.append_column(
                "partition", pa.repeat(key["partition"][0], len(missing))
            )

    positions = _repartition_and_sort(
        _with_partition(leaves, partition_leaves).select(
            "partition", "tree", "index", "width"
        )
    )
    node_keys = corpus.settle(
        positions.mapInArrow(
            find_missing_nodes, "tree bigint, level int, index bigint, partition bigint"
        )
    )
    return join_salted(node_keys, manifest.nodes.drop("width"), _NODE_KEY)


def with_proofs(
    manifest: Manifest,
    leaves: DataFrame | None = None,
    partition_leaves: int = PARTITION_LEAVES,
) -> DataFrame:
    """Add ``subroot`` and ``proof`` columns to the given rows of ``manifest.leaves`` (all rows by default).

    A proof has one step per level from leaf to root, holding the sibling hashes ``left`` and ``right`` of the node on
    the path. Each partition fetches its multiproof once and derives the other nodes, so proofs are never shuffled.
    Extra columns on ``leaves`` are preserved.
    """
    leaves = manifest.leaves if leaves is None else leaves.drop("subroot", "proof")
    n_sources = manifest.n_sources
    fan_out = manifest.fan_out
    columns = leaves.columns

    def expand_proofs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group_batches in consecutive_groups(batches, ["partition"]):
            group = pa.Table.from_batches(group_batches)
            local_leaves, siblings = (
                pa.Table.from_struct_array(group[name].drop_null())
                for name in ("own", "fetched")
            )
            multiproof = Multiproof(local_leaves, n_sources, fan_out)
            multiproof.derive(local_leaves, siblings)
            for batch in local_leaves.combine_chunks().to_batches(_PROOF_BATCH_SIZE):
                yield pa.record_batch(
                    [*batch.columns, *multiproof.expand(batch)],
                    [*columns, "subroot", "proof"],
                )

    leaf_rows = _with_partition(
        leaves.select("position", struct("*").alias("own")), partition_leaves
    ).drop("position")
    node_struct = struct(*_NODE_KEY, "hash").alias("fetched")
    node_rows = build_multiproofs(manifest, leaves, partition_leaves).select(
        "partition", node_struct
    )
    combined = _repartition_and_sort(
        leaf_rows.unionByName(node_rows, allowMissingColumns=True)
    )
    return combined.mapInArrow(
        expand_proofs, f"{leaves.schema.toDDL()}, {_PROOF_SCHEMA}"
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof. Verification requires only the row, its proof and the root."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def _first_position_by_key(leaves: DataFrame, key: Column, name: str) -> DataFrame:
    return leaves.groupBy(key).agg(F.min(struct(*_POSITION_COLUMNS)).alias(name))


def verify(
    manifest: Manifest, docs: DataFrame, partition_leaves: int = PARTITION_LEAVES
) -> DataFrame:
    """Verify each row against a manifest, returning ``doc_id, leaf, subroot, proof, root, folded_root, verified``.

    Each row is matched to a manifest leaf by hash, falling back to the first leaf with the same id. ``leaf``,
    ``subroot`` and ``proof`` come from the manifest. ``folded_root`` is computed from the row's current contents and
    that proof, and ``verified`` is true if it equals ``root``. Rows whose id is not in the manifest get only ``root``
    and fail verification. Null is treated as a regular id, duplicate rows each get the same result, and empty input
    returns no rows.
    """
    hashed = docs.select(
        corpus.id_column().alias("doc_id"), leaf_hash(manifest.fields).alias("shown")
    )
    deduplicated = corpus.settle(
        hashed.groupBy("doc_id", "shown").agg(count("*").alias("copies"))
    )
    leaves_by_hash = _first_position_by_key(
        manifest.leaves, col("leaf").alias("shown"), "same_hash"
    )
    leaves_by_id = _first_position_by_key(
        manifest.leaves, _length_prefixed("doc_id").alias("id"), "same_id"
    )
    joined = join_salted(
        deduplicated.withColumn("id", _length_prefixed("doc_id")),
        leaves_by_id,
        ["id"],
        "left",
    )
    best_match = coalesce("same_hash", "same_id").alias("place")
    resolved = joined.join(leaves_by_hash, "shown", "left").select(
        *deduplicated.columns, best_match
    )
    resolved = corpus.settle(resolved.select(*deduplicated.columns, "place.*"))

    proofs = with_proofs(
        manifest, resolved.filter("position IS NOT NULL"), partition_leaves
    )
    with_roots = proofs.unionByName(
        resolved.filter("position IS NULL"), allowMissingColumns=True
    ).withColumns(
        {
            "root": lit(manifest.root).cast("string"),
            "folded_root": compute_root_from_proof(col("shown"), col("proof")),
        }
    )
    exploded = with_roots.withColumn("copy", explode(sequence(lit(1), "copies")))
    verified = expr("coalesce(folded_root = root, false) AS verified")
    return exploded.select(
        "doc_id", "leaf", "subroot", "proof", "root", "folded_root", verified
    )


def subroots(manifest: Manifest) -> DataFrame:
    """Return the ``tree`` id, ``n_leaves`` and ``subroot`` hash of each ``source``."""
    sources = manifest.leaves.filter("index = 0").selectExpr(
        "tree", "source", "width AS n_leaves"
    )
    hashes = manifest.nodes.filter(f"tree = {TOP_TREE} AND level = 0").selectExpr(
        "index AS tree", "hash AS subroot"
    )
    return sources.join(hashes, "tree")


def _leaves_of_changed_sources(manifest: Manifest, other: Manifest) -> DataFrame:
    sources, other_sources = (
        subroots(m).withColumn("source", _length_prefixed("source"))
        for m in (manifest, other)
    )
    changed = sources.join(
        other_sources, ["source", "n_leaves", "subroot"], "left_anti"
    )
    return join_lookup(manifest.leaves, changed.select("tree"), ["tree"])


def diff_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Return each ``doc_id`` whose rows differ between two manifests, with ``n_removed``, ``n_added`` and ``change``.

    ``change`` is 'removed', 'added', or 'changed' if the id has both removed and added rows. Unlike ``verify``, this
    detects deleted rows and extra duplicates. Sources with matching subroots are pruned before any leaves are shuffled.
    Null is treated as a regular id, either manifest may be empty, and identical manifests return no rows.
    """
    if list(old.fields) != list(new.fields):
        raise ValueError(
            f"the manifests cover different fields: {old.fields} and {new.fields}"
        )
    old_leaves = _leaves_of_changed_sources(old, new).selectExpr(
        "doc_id", "leaf", "-1 AS gain"
    )
    new_leaves = _leaves_of_changed_sources(new, old).selectExpr(
        "doc_id", "leaf", "1 AS gain"
    )
    deltas = (
        old_leaves.union(new_leaves)
        .groupBy("doc_id", "leaf")
        .agg(F.sum("gain").alias("gain"))
        .filter("gain != 0")
    )
    counts = map(
        expr,
        ["sum(greatest(-gain, 0)) AS n_removed", "sum(greatest(gain, 0)) AS n_added"],
    )
    change_type = (
        when(col("n_added") == 0, "removed")
        .when(col("n_removed") == 0, "added")
        .otherwise("changed")
    )
    return deltas.groupBy("doc_id").agg(*counts).withColumn("change", change_type)
