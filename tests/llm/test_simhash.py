"""Tests for SimHash fingerprints and connected components against brute-force reference implementations."""

import re

import numpy as np
import pytest
import xxhash

from emberfit.llm import gray_index, jobs, simhash
from emberfit.llm.components import connected_components
from emberfit.sources.tables import literal_table
from tests.comparing import assert_same_rows, collect_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def compute_reachability(fingerprints: np.ndarray, max_distance: int = 3) -> np.ndarray:
    """Return the reachability matrix of the graph linking fingerprints within the given Hamming distance."""
    reachable = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    while (
        (expanded := reachable.astype(np.float32) @ reachable > 0) != reachable
    ).any():
        reachable = expanded
    return reachable


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    groups = [
        [rows[i][0] for i in np.flatnonzero(mask)]
        for mask in compute_reachability(fingerprints)
    ]
    min_ids = [
        min((doc_id for doc_id in group if doc_id is not None), default=None)
        for group in groups
    ]
    return [
        (row[0], *values)
        for row, *values in zip(rows, fingerprints.view(np.int64).tolist(), min_ids)
    ]


def make_random_walk_fingerprints() -> np.ndarray:
    """Generate fingerprints from random walks (up to four bit flips per step), a dense cluster and isolated points."""
    rng = np.random.default_rng(0)
    flips = np.bitwise_or.reduce(
        np.uint64(1) << rng.integers(0, 64, (600, 3), np.uint64), axis=1
    )
    flips[:300:25] ^= np.uint64(1 << 40)
    walks = np.bitwise_xor.accumulate(flips[:300])
    dense_cluster = ~flips[300:]
    return np.unique(
        np.concatenate([walks, dense_cluster, rng.integers(0, 2**64, 200, np.uint64)])
    )


def test_gray_rank_inverts_gray_code():
    ranks = np.random.default_rng(0).integers(0, 2**64, 100, np.uint64)
    np.testing.assert_array_equal(
        gray_index.gray_rank(ranks ^ ranks >> np.uint64(1)), ranks
    )


@pytest.mark.parametrize("distance", [0, 3, 7])
def test_index_finds_each_close_pair_within_group_once(distance, monkeypatch):
    monkeypatch.setattr(gray_index, "_VISITS_AT_ONCE", 500)
    values = make_random_walk_fingerprints()
    index = gray_index.GrayIndex(values, (values % 3).astype(int))
    pairs = [
        pair
        for left, right in index.close_pairs(distance)
        for pair in zip(left.tolist(), right.tolist())
    ]
    ordered = index.fingerprints
    is_close = (np.bitwise_count(ordered[:, None] ^ ordered) <= distance) & (
        ordered[:, None] % 3 == ordered % 3
    )
    assert sorted(pairs) == [
        tuple(pair) for pair in np.argwhere(np.triu(is_close, 1)).tolist()
    ]


def test_splitting_oversized_groups_preserves_clusters(spark):
    values = make_random_walk_fingerprints()
    signed = values.view(np.int64)
    df = literal_table(
        spark, [(value,) for value in signed.tolist()], "fingerprint bigint"
    )
    assert (
        simhash._bounded_groups(df, 3, 100)
        .groupBy("fixed", "shared")
        .count()
        .filter("count > 100")
        .isEmpty()
    )
    expected = [
        (int(value), int(signed[mask].min()))
        for value, mask in zip(signed, compute_reachability(values))
    ]
    assert_same_rows(simhash.with_cluster(df, group_limit=100), expected)


def test_connected_components_on_shuffled_chain_and_star(spark):
    chain = np.random.default_rng(0).permutation(40).tolist()
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (999, leaf) for leaf in range(100, 140)
    ]
    roots_df = connected_components(
        literal_table(spark, edges, "node bigint, root bigint")
    )
    assert_same_rows(
        roots_df,
        [(node, 0) for node in range(1, 40)]
        + [(node, 100) for node in [*range(101, 140), 999]],
    )


def test_edge_case_rows_match_brute_force(docs, rows):
    assert_same_rows(simhash.near_duplicates(docs), brute_force_clusters(rows))


def test_keeps_one_row_per_cluster(docs, rows):
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {
        row
        for row, (doc_id, _, component) in zip(rows, brute_force_clusters(rows))
        if doc_id == component
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_job_on_sample_data(spark, sample_dir, sample_rows):
    expected = [
        (doc_id, f"{value % 2**64:016x}", component)
        for doc_id, value, component in brute_force_clusters(sample_rows)
    ]
    assert sorted(
        collect_rows(jobs.group_near_duplicates(spark, sample_dir))
    ) == sorted(expected)
