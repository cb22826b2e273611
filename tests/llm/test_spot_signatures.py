"""Tests for spot signatures and the pruned similarity search against brute-force reference implementations."""

import itertools
import random
import re

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from emberfit.llm import corpus, jobs, spot_signatures
from emberfit.llm.spot_signatures import (
    SpotConfig,
    fingerprint,
    jaccard_similarity,
    compute_signatures,
    signatures,
    similar_groups,
)
from emberfit.sources.tables import literal_table
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm import made_up


def reference_spot_signatures(
    text: str | None, config: SpotConfig = SpotConfig()
) -> set:
    words = regex.findall(r"[^\p{Z}\p{P}\p{S}\p{Cc}]+", (text or "").lower())
    anchors = set(config.anchors)
    n_anchors = sum(word in anchors for word in words)
    use_all_words = n_anchors < config.fewest or n_anchors * config.scarcest < len(
        words
    )
    signature_set = set()
    for position, word in enumerate(words):
        if word in anchors or use_all_words:
            content_words = (
                words[i]
                for i in range(position + 1, len(words))
                if words[i] not in anchors
            )
            lookahead = list(
                itertools.islice(content_words, config.distance * config.chain)
            )
            if chain := lookahead[config.distance - 1 :: config.distance]:
                signature_set.add((word, *chain))
    return signature_set or {text or ""}


def jaccard(left: set, right: set) -> float:
    n_shared = len(left & right)
    return n_shared / (len(left) + len(right) - n_shared)


def reference_groups(rows: list[tuple], threshold: float) -> list[tuple]:
    sig_sets, labels = [reference_spot_signatures(text) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in itertools.combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and jaccard(sig_sets[i], sig_sets[j]) >= threshold:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    member_ids = [
        [
            doc_id
            for (doc_id, _), other in zip(rows, labels)
            if other == label and doc_id is not None
        ]
        for label in labels
    ]
    return [
        (doc_id, len(sigs), min(ids, default=None))
        for (doc_id, _), sigs, ids in zip(rows, sig_sets, member_ids)
    ]


def generate_words_with_stopwords(n_words: int, seed: int) -> list[str]:
    """Generate synthetic words, randomly prefixed with stopwords."""
    rng = random.Random(seed)
    return [
        f"{rng.choice(['the ', 'is a ', '', ''])}{word}"
        for word in made_up.generate_text(n_words, seed).split()
    ]


def make_near_duplicates() -> list[tuple]:
    """Generate near-duplicate documents by truncating, extending or replacing words in earlier texts."""
    rng = random.Random(0)
    texts = [
        generate_words_with_stopwords(size, size) for size in (4, 9, 20, 45, 90, 200)
    ]
    for seed in range(200):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 1 + len(words) // 15)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(5)}"
        max_words = max(2, round(len(words) * rng.uniform(0.8, 1.2)))
        texts.append(
            words[:max_words]
            + generate_words_with_stopwords(rng.choice([0, 0, 6]), seed % 3)
        )
    return [(rng.randrange(10**6), " ".join(words)) for words in texts]


@pytest.mark.parametrize(
    "spots",
    [
        SpotConfig(),
        SpotConfig(("the", "a"), chain=3, distance=2, fewest=1, scarcest=1000),
    ],
)
def test_jaccard_similarity_matches_reference(spark, spots):
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        "",
        "the a the",
        "!!!",
        "???",
        *(text for _, text in make_near_duplicates()[:30]),
    ]
    pairs = list(itertools.combinations(texts, 2))
    pairs_df = literal_table(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n int, one string, other string",
    )
    signatures_df = pairs_df.select(
        "n", *[signatures(col(name), spots).alias(name) for name in ("one", "other")]
    )
    signature_pairs = [
        [reference_spot_signatures(text, spots) for text in pair] for pair in pairs
    ]
    expected = [
        (n, len(left), jaccard(left, right))
        for n, (left, right) in enumerate(signature_pairs)
    ]
    assert_same_rows(
        signatures_df.select(
            "n", F.size("one"), jaccard_similarity(col("one"), col("other"))
        ),
        expected,
    )


def test_fingerprint_ignores_boilerplate_case_and_punctuation(spark):
    article = " ".join([*generate_words_with_stopwords(80, 1), "full stop"])
    texts = [
        article,
        f"Home | News | Log out\n{article.upper().replace(' ', ', ')}\nImprint | Privacy",
        article[:-30],
    ]
    signatures_df = compute_signatures(
        made_up.make_documents_df(spark, list(enumerate(texts)))
    ).orderBy("doc_id")
    fingerprint_rows = collect_rows(
        signatures_df.select("signatures", fingerprint(col("signatures")))
    )
    (hashes, original), (_, with_boilerplate), (_, truncated) = fingerprint_rows
    assert (
        original
        == with_boilerplate
        == "".join(f"{value % 2**64:016x}" for value in hashes)
        != truncated
    )


def test_length_filter_prunes_pairs_below_threshold(spark):
    left = lit([1, 2, 3, 4])
    right = lit([1, 2, 3, 4, 5])
    assert collect_rows(
        spark.range(1).select(
            *[jaccard_similarity(left, right, threshold) for threshold in (0.8, 0.81)]
        )
    ) == [(0.8, 0.0)]


def test_edge_case_rows_match_reference(docs, rows):
    assert_same_rows(similar_groups(docs), reference_groups(rows, 0.8))


@pytest.mark.parametrize("threshold", [0.8, 0.6])
def test_pruning_preserves_groups(spark, threshold, monkeypatch):
    monkeypatch.setattr(spot_signatures, "_FREQUENT_SIGNATURES", 400)
    rows = make_near_duplicates()
    expected = reference_groups(rows, threshold)
    assert 6 < len({group for *_, group in expected}) < len(rows) - 20
    assert_same_rows(
        similar_groups(made_up.make_documents_df(spark, rows), threshold), expected
    )


def test_large_group_uses_linear_comparisons_and_no_python_udfs(spark, monkeypatch):
    words = generate_words_with_stopwords(300, 2)
    candidate_dfs = []
    plans = []
    rows = [
        (n, " ".join([*words[: n % 300], f"the odd{n}", *words[n % 300 :]]))
        for n in range(600)
    ]
    original_links = spot_signatures._links
    original_settle = corpus.settle
    monkeypatch.setattr(
        spot_signatures,
        "_links",
        lambda df, *args: candidate_dfs.append(df) or original_links(df, *args),
    )
    monkeypatch.setattr(
        corpus,
        "settle",
        lambda df: plans.append(get_physical_plan(df)) or original_settle(df),
    )
    groups_df = similar_groups(made_up.make_documents_df(spark, rows))
    assert set(collect_rows(groups_df.select("component_id"))) == {(0,)}
    assert sum(df.count() for df in candidate_dfs) < 5 * len(rows)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(groups_df)]),
    )


def test_job_on_sample_data(spark, sample_dir, sample_rows):
    assert_same_rows(
        jobs.group_by_spot_signatures(spark, sample_dir),
        reference_groups(sample_rows, 0.8),
    )
