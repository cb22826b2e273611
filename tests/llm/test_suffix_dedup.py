"""Tests for suffix array deduplication against a brute-force index of all sliding windows."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from emberfit.llm import arrays, corpus, jobs, suffix_dedup, suffix_sorting
from emberfit.llm.suffix_dedup import PartitionConfig, deduplicate_bytes, remove_repeats
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm import made_up


def brute_force_deduplicate(rows: list[tuple], length: int = 50) -> list[tuple]:
    """Return the document ID, original byte size, removed spans and remaining bytes for each row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - length + 1):
            min_id_by_window.setdefault(data[start : start + length], doc_id)
    results = []
    for doc_id, data in encoded:
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[start : start + length]] < doc_id
            ):
                removed[start : start + length] = True
        boundaries = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "end": end} for start, end in boundaries]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                np.frombuffer(data, np.uint8)[~removed].tobytes(),
            )
        )
    return results


@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"ab" * 9, b"\xff" * 20]), min_size=1, max_size=40
    ),
    st.integers(1, 70),
)
def test_suffix_array_is_sorted_to_given_depth(parts, depth):
    text = b"".join(parts)
    suffixes = suffix_sorting.build_suffix_array(np.frombuffer(text, np.uint8), depth)
    prefixes = [text[start : start + depth].ljust(depth, b"\0") for start in suffixes]
    assert sorted(suffixes) == list(range(len(text))) and prefixes == sorted(prefixes)


def test_updates_from_earlier_buckets_do_not_split_equal_windows(monkeypatch):
    monkeypatch.setattr(suffix_sorting, "_SUFFIXES_REFINED_TOGETHER", 1)
    rng = random.Random(0)
    texts = [b"".join(rng.choices([b"abcabc", b"abd" * 3], k=12)) for _ in range(30)]
    offsets = arrays.lengths_to_offsets(np.array([len(text) for text in texts]))
    positions = suffix_sorting.later_occurrences(
        np.frombuffer(b"".join(texts), np.uint8), offsets, np.arange(30), 50
    )
    assert sorted(positions) == [
        offsets[n] + start
        for n, text in enumerate(texts)
        for start in range(len(text) - 49)
        if any(text[start : start + 50] in earlier for earlier in texts[:n])
    ]


def test_edge_case_rows_match_brute_force(docs, rows):
    assert_same_rows(deduplicate_bytes(docs), brute_force_deduplicate(rows))


@pytest.mark.parametrize("length", [11, 50])
def test_hot_anchors_and_small_buckets_do_not_affect_results(spark, length):
    line = made_up.generate_text(20, 0)
    rows = [
        (
            n,
            f"{made_up.generate_text(6, n % 70)} {line[: 35 + n % 30]} {made_up.generate_text(6, -n)}",
        )
        for n in range(1, 150)
    ]
    rows += [
        (200, "b" * 49),
        (201, "b" * 49),
        (202, "c" * 50),
        (203, "c" * 25),
        (204, "c" * 25),
        (205, "c" * 51),
    ]
    docs = made_up.make_documents_df(spark, rows)
    assert len(
        suffix_dedup._estimate_hot_slots(
            corpus.select_keyed_texts(docs).selectExpr("*", "0 AS start"),
            length,
            crowd=4,
        )
    )
    assert_same_rows(
        deduplicate_bytes(docs, length, PartitionConfig(crowd=4, bucket_bytes=8192)),
        brute_force_deduplicate(rows, length),
    )


def test_splits_hot_key_concentrated_in_few_long_documents(spark, monkeypatch):
    phrase = made_up.generate_text(9, 3)[:42]
    captured_dfs = []
    original_marked_spans = suffix_dedup._marked_spans
    rows = [
        (n, " ".join(f"{phrase} {1000 * n + k:07x}" for k in range(500)))
        for n in range(40)
    ]
    monkeypatch.setattr(
        suffix_dedup,
        "_marked_spans",
        lambda *args: captured_dfs.append(args[0]) or original_marked_spans(*args),
    )
    assert_same_rows(
        deduplicate_bytes(made_up.make_documents_df(spark, rows)),
        brute_force_deduplicate(rows),
    )
    context_counts_df = (
        captured_dfs[-1]
        .filter("NOT marked")
        .select("key", "text")
        .distinct()
        .groupBy("key")
        .count()
    )
    assert context_counts_df.filter(f"count > {PartitionConfig().crowd}").isEmpty()


def test_removal_does_not_merge_adjacent_tokens(spark):
    passage = made_up.generate_text(30, 1)
    rows = [
        (1, passage),
        (2, f"30{passage}9"),
        (3, f"a\n{passage}b"),
        (4, f"{passage}c{passage}"),
    ]
    result_df = remove_repeats(made_up.make_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(result_df, [rows[0], (2, "30 9"), (3, "a\nb"), (4, "c")])


def test_digest_collisions_do_not_mix_document_spans(spark, monkeypatch):
    monkeypatch.setattr(corpus, "digest_column", lambda: corpus.id_column() % 2)
    rows = [
        (
            n,
            f"{made_up.generate_text(3 * n, n)} {made_up.generate_text(20, 100 + n % 3)}",
        )
        for n in range(1, 12)
    ]
    assert_same_rows(
        deduplicate_bytes(made_up.make_documents_df(spark, rows)),
        brute_force_deduplicate(rows),
    )


def test_segments_and_marks_are_hash_partitioned_by_key_and_digest(spark, monkeypatch):
    plans, original_settle = [], corpus.settle

    def settle_spy(df):
        plans.append(get_physical_plan(df))
        return original_settle(df)

    monkeypatch.setattr(corpus, "settle", settle_spy)
    suffix_dedup.repeated_spans(
        made_up.make_documents_df(
            spark, [(n, made_up.generate_text(30, 0)) for n in range(2)]
        )
    )
    anchor_plan, _, segment_plan = plans
    assert all(
        "hashpartitioning(key" in plan and "hashpartitioning(digest" in plan
        for plan in (anchor_plan, segment_plan)
    )


def test_keys_are_not_split_across_buckets():
    keys = [-5, -5, -1, 2, 2, 2, 2, 2, 2, 3, 4, 4, 4]
    buckets = suffix_dedup._iter_buckets(
        pa.table({"key": keys}).to_batches(2), "key", limit=1
    )
    assert [bucket["key"].to_pylist() for bucket in buckets] == [
        [-5, -5, -1],
        [2] * 6,
        [3, 4, 4, 4],
    ]


def test_shuffle_records_are_independent_of_input_order(spark, monkeypatch):
    captured = []
    original_marked_spans = suffix_dedup._marked_spans

    def marked_spans_spy(records_df, *args):
        captured.append(collect_rows(records_df))
        return original_marked_spans(records_df, *args)

    monkeypatch.setattr(suffix_dedup, "_marked_spans", marked_spans_spy)
    rows = [(n, made_up.generate_text(30, n % 4)) for n in range(12)]
    for input_rows in (rows, rows[::-1]):
        suffix_dedup.repeated_spans(
            made_up.make_documents_df(spark, input_rows).coalesce(1)
        )
    assert captured[0] == captured[len(captured) // 2]


def test_removal_preserves_multibyte_characters_and_other_columns(spark):
    passage = made_up.generate_text(30, 1)
    # The characters surrounding the passage differ between rows but share the UTF-8 byte adjacent to it.
    rows = [
        (1, f"é{passage}é"),
        (2, f"©{passage}è!"),
        (3, passage),
        (4, None),
        (5, ""),
        (None, passage),
    ]
    docs = made_up.make_documents_df(spark, rows)
    result_df = remove_repeats(docs)
    assert result_df.columns == docs.columns
    assert_same_rows(
        result_df.select("doc_id", "text"), [rows[0], (2, "© è!"), *rows[3:]]
    )


def test_job_on_sample_data(spark, sample_dir, sample_rows):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_deduplicate(sample_rows)
    ]
    assert_same_rows(jobs.measure_repeated_passages(spark, sample_dir), expected)
