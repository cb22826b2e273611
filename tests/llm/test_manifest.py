"""Test that manifests and proofs match an in-memory Merkle tree and detect every changed row."""

import dataclasses
import hashlib
import itertools

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from emberfit.llm import corpus, jobs, manifest
from emberfit.llm.manifest import (
    FIELDS,
    compute_root_from_proof,
    build_multiproofs,
    with_proofs,
    read_manifest,
    verify,
    write_manifest,
)
from emberfit.llm.multiproof import TOP_TREE
from emberfit.sources.tables import literal_table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import made_up

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
SOURCES = [None, "", "-", "Z", "a", "é", "￿", "🙂"]


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_by_hand(row: tuple) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root and the inclusion proof for each leaf."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for pos, proof in zip(positions, proofs):
            siblings, offset = sibling_groups[pos // fan_out], pos % fan_out
            proof.append(
                {
                    "left": "".join(siblings[:offset]),
                    "right": "".join(siblings[offset + 1 :]),
                }
            )
        positions, nodes = [pos // fan_out for pos in positions], [
            sha256(*siblings) for siblings in sibling_groups
        ]
    return nodes[0], proofs


def reference_manifest(
    rows: list[tuple], fan_out: int = 16
) -> tuple[str | None, list[tuple]]:
    """Given rows of ``FIELDS``, return the root and each row's (id, leaf, subroot, proof) in manifest order."""
    if not rows:
        return None, []

    def sort_key(row: tuple) -> tuple:
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            leaf_by_hand(row),
        )

    source_groups = [
        list(source_rows)
        for _, source_rows in itertools.groupby(
            sorted(rows, key=sort_key), lambda row: row[1]
        )
    ]
    subtrees = [
        reference_merkle_tree(list(map(leaf_by_hand, source_rows)), fan_out)
        for source_rows in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return root, [
        (row[0], leaf_by_hand(row), subroot, leaf_proof + subroot_proof)
        for source_rows, (subroot, leaf_proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(source_rows, leaf_proofs)
    ]


def reference_root_from_proof(node_hash: str, proof: list[dict]) -> str:
    for step in proof:
        node_hash = sha256(step["left"], node_hash, step["right"])
    return node_hash


def make_documents_df(spark, rows: list[tuple]):
    conflicting_columns = [
        *made_up.CONFLICTING_COLUMNS,
        "leaf",
        "position",
        "shown",
        "tree",
    ]
    return literal_table(spark, rows, SCHEMA).selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in conflicting_columns]
    )


def make_skewed_rows(rows: list[tuple]) -> list[tuple]:
    """Spread the edge-case rows over small sources and add a hot source where about a third of the rows are identical."""
    edge_case_rows = [
        (
            doc_id,
            SOURCES[(doc_id or 0) % 8],
            text and "en",
            len(text or "") or None,
            text,
        )
        for doc_id, text in rows
    ]
    hot_rows = [
        (min(n, 1080), "hot", None, 0, f"Text {min(n, 1080)}")
        for n in range(1000, 1130)
    ]
    return edge_case_rows + hot_rows + [(7, "alone", None, None, None)] if rows else []


@pytest.mark.parametrize("fan_out, partition_leaves", [(16, 4096), (3, 7)])
def test_proofs_match_reference_tree(spark, rows, fan_out, partition_leaves):
    root, expected = reference_manifest(make_skewed_rows(rows), fan_out)
    doc_manifest = write_manifest(
        make_documents_df(spark, make_skewed_rows(rows)), fan_out=fan_out
    )
    assert (doc_manifest.root, doc_manifest.n_leaves) == (root, len(expected))
    proofs = (
        with_proofs(doc_manifest, partition_leaves=partition_leaves)
        .toArrow()
        .sort_by("position")
    )
    assert (
        collect_rows(proofs.select(["doc_id", "leaf", "subroot", "proof"])) == expected
    )
    report = verify(
        doc_manifest, make_documents_df(spark, make_skewed_rows(rows)), partition_leaves
    )
    assert_same_rows(
        report.select("doc_id", "leaf", "verified"),
        [(*row[:2], True) for row in expected],
    )


def test_single_row_root_equals_leaf_hash(spark):
    row = (1, "web", "en", 2, "é!")
    report = verify(
        write_manifest(make_documents_df(spark, [row])), make_documents_df(spark, [row])
    )
    leaf = sha256("1:1", "3:web", "2:en", "1:2", "3:é!")
    assert collect_rows(report) == [(1, leaf, leaf, [], leaf, leaf, True)]


def test_multiproof_omits_nodes_computable_within_partition(spark):
    rows = [(n, "ab"[n // 8], None, None, None) for n in range(10)]
    doc_manifest = write_manifest(make_documents_df(spark, rows), fan_out=2)
    assert build_multiproofs(doc_manifest, doc_manifest.leaves).isEmpty()

    selected_leaves = doc_manifest.leaves.filter("doc_id IN (0, 1, 3)")
    assert_same_rows(
        build_multiproofs(doc_manifest, selected_leaves).select(
            "tree", "level", "index"
        ),
        [(0, 0, 2), (0, 2, 1), (TOP_TREE, 0, 1)],
    )
    root, expected = reference_manifest(rows, 2)
    proofs = with_proofs(doc_manifest, selected_leaves).select(
        "doc_id", "proof", compute_root_from_proof(col("leaf"), col("proof"))
    )
    assert_same_rows(proofs, [(n, expected[n][3], root) for n in (0, 1, 3)])


def test_changed_and_unknown_rows_fail_against_a_stored_manifest(spark, output_dir):
    rows = [(n or None, f"s{n % 3}", "en", 1, "A") for n in range(40)]
    write_manifest(make_documents_df(spark, rows), output_dir)
    changed_rows = [
        (None, "s0", "en", 1, "a"),
        (1, "s2", "en", 1, "A"),
        (2, "s2", None, 1, "A"),
        (3, "s0", "e", 1, "nA"),
    ]
    rows_to_verify = [*changed_rows, changed_rows[0], *rows[4:]]
    root, entries = reference_manifest(rows)
    entries_by_id = {doc_id: (leaf, proof) for doc_id, leaf, _, proof in entries}
    expected = [
        (
            row[0],
            entries_by_id[row[0]][0],
            root,
            reference_root_from_proof(leaf_by_hand(row), entries_by_id[row[0]][1]),
            row in rows,
        )
        for row in rows_to_verify
    ]
    report = verify(
        read_manifest(spark, output_dir),
        make_documents_df(spark, [*rows_to_verify, (99, "s0", "en", 1, "A")]),
    )
    assert_same_rows(
        report.drop("subroot", "proof"), [*expected, (99, None, root, None, False)]
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_manifest(make_documents_df(spark, changed_rows), output_dir)


def test_diff_reports_removed_added_changed_and_duplicated_rows(spark):
    rows = [(n or None, SOURCES[n % 4], "en", 1, "A") for n in range(40)]
    edited = (None, None, "en", 1, "a")
    moved = (1, None, "en", 1, "A")
    added = (99, "new", None, None, None)
    updated_rows = [edited, moved, added, *rows[3:], rows[4], rows[4]]
    before, after, empty = (
        write_manifest(make_documents_df(spark, snapshot))
        for snapshot in (rows, updated_rows, [])
    )
    expected = [
        (None, 1, 1, "changed"),
        (1, 1, 1, "changed"),
        (2, 1, 0, "removed"),
        (4, 0, 2, "added"),
    ]
    assert_same_rows(
        manifest.diff_manifests(before, after), [*expected, (99, 0, 1, "added")]
    )
    assert_same_rows(
        manifest.diff_manifests(before, empty),
        [(row[0], 1, 0, "removed") for row in rows],
    )
    assert manifest.diff_manifests(after, after).isEmpty()

    changed_sources = (
        manifest._leaves_of_changed_sources(before, after).select("source").distinct()
    )
    assert_same_rows(changed_sources, [(source,) for source in SOURCES[:3]])
    with pytest.raises(ValueError, match="different fields"):
        manifest.diff_manifests(before, dataclasses.replace(after, fields=["text"]))


def test_jobs_record_verify_and_diff_sample_manifest(spark, sample_dir, output_dir):
    root, expected = reference_manifest(
        made_up.read_rows(sample_dir, "documents", *FIELDS)
    )
    proofs = jobs.record_manifest(spark, sample_dir, output_dir)
    assert_same_rows(
        proofs.select("doc_id", "leaf", "subroot", "proof", "root"),
        [(*row, root) for row in expected],
    )
    verified = jobs.verify_documents(spark, sample_dir, output_dir).filter("verified")
    assert verified.count() == corpus.read(spark, sample_dir, "documents").count()
    assert jobs.list_changed_documents(spark, sample_dir, output_dir).isEmpty()
