"""Test that text statistics match a Python reference and decision lists recover the labelling rules."""

import math
import re
from collections import Counter

import duckdb
import numpy as np
from pyspark.sql.functions import col, struct

from emberfit.llm import corpus, jobs, jobs_sql, quality
from emberfit.llm.decision_list import RuleLimits, learn_decision_list
from emberfit.sources.tables import literal_table
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm import made_up

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABEL_SCHEMA = "doc_id bigint, quality int"


def reference_statistics(text: str | None) -> tuple:
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_unusable_labels_fall_back_to_base_rules_on_edge_case_rows(spark, docs, rows):
    labels = literal_table(
        spark, [(None, 0), (1, None), (3, 0), (3, 1), (2, 7), (999, 0)], LABEL_SCHEMA
    )
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text in rows]
    report = quality.quality_report(docs, labels)
    assert_same_rows(
        report.select(*BASE_COLUMNS, "kept"), [(*row, not row[-1]) for row in expected]
    )

    filtered_docs = quality.drop_low_quality(docs, labels)
    assert filtered_docs.columns == docs.columns
    assert_same_rows(
        filtered_docs.select("doc_id", "text"),
        [row for row, stats in zip(rows, expected) if not stats[-1]],
    )


def test_base_rules_at_threshold_boundaries(spark):
    repeated_phrase = " ".join(f"r{n}" for n in range(9))
    rows = [(n, " ".join(map(str, range(n)))) for n in (19, 20)] + [
        (8, "a " * 8),
        (9, "a " * 9),
    ]
    rows += [
        (n, f"{repeated_phrase} {' '.join(map(str, range(n - 18)))} {repeated_phrase}")
        for n in (59, 60)
    ]
    report = quality.quality_report(
        made_up.make_documents_df(spark, rows), literal_table(spark, [], LABEL_SCHEMA)
    )
    expected = [
        (19, 0, False),
        (20, 0, True),
        (8, 0, False),
        (9, 9, False),
        (59, 18, False),
        (60, 18, True),
    ]
    assert_same_rows(report.select("doc_id", "n_repeat_words", "kept"), expected)


def test_recovers_conjunction_and_single_condition_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    a, b, c = rng.choice([0.1, 0.2, 0.4, 0.8, 1.6], (3, 1500))
    true_labels = (a > 0.5) & (b < 0.3) | (c > 1)
    noisy_labels = true_labels ^ (rng.random(len(true_labels)) < 0.04)
    columns = [values.tolist() for values in (a, b, c, noisy_labels, true_labels)]
    df = literal_table(
        spark,
        list(zip(*columns)),
        "a double, b double, c double, positive boolean, truth boolean",
    )
    examples = df.withColumn("features", struct("a", "b", "c"))

    model = learn_decision_list(examples)
    assert [
        sorted((condition.feature, condition.above) for condition in rule)
        for rule in model.rules
    ] == [
        [("c", True)],
        [("a", True), ("b", False)],
    ]
    assert examples.where(
        model.first_match(col("features")).isNotNull() != col("truth")
    ).isEmpty()
    assert df.where(" OR ".join(model.describe())).count() == true_labels.sum()
    assert learn_decision_list(examples.repartition(2)) == model


def reference_rule_coverage(
    features: np.ndarray, labels: np.ndarray, pruning_mask: np.ndarray
) -> list[np.ndarray]:
    """Return a row mask per rule, using sequential covering with an exhaustive threshold search on the raw rows."""
    rule_masks = []
    uncovered = np.ones(len(labels), bool)
    while True:
        prefix_masks = [np.ones(len(labels), bool)]
        while True:
            growing_mask = prefix_masks[-1] & uncovered & ~pruning_mask
            splits = [
                (feature >= threshold) == above
                for feature in features
                for threshold in np.unique(feature[growing_mask])[1:]
                for above in (0, 1)
            ]
            labels_per_split = [labels[growing_mask & split] for split in splits]
            gains = [
                (
                    subset.sum()
                    * math.log2(subset.mean() / labels[growing_mask].mean())
                    if subset.any()
                    else 0
                )
                for subset in labels_per_split
            ]
            if max(gains, default=0) <= math.log2(len(splits) + 1):
                break
            prefix_masks.append(prefix_masks[-1] & splits[np.argmax(gains)])
        benefit = np.where(labels, 1, -1) * uncovered
        candidates = [
            mask
            for mask in prefix_masks[1:]
            if benefit[mask & pruning_mask].sum() > 0 and benefit[mask].sum() > 0
        ]
        if not candidates:
            return rule_masks
        rule_masks.append(
            candidates[
                np.argmax([benefit[mask & pruning_mask].sum() for mask in candidates])
            ]
        )
        uncovered = uncovered & ~rule_masks[-1]


def test_learner_matches_sequential_covering_reference(spark):
    rng = np.random.default_rng(1)
    a, b, c, d = features = rng.choice([0.1, 0.2, 0.4, 0.8, 1.6], (4, 3000))
    true_labels = (
        (a > 1) & (b < 0.5) | (c < 0.15) & (d > 0.3) & (a < 1) | (b > 1) & (d > 1)
    )
    noisy_labels = true_labels ^ (rng.random(3000) < 0.08)
    rows = list(zip(range(3000), *features.tolist(), noisy_labels.tolist()))
    df = literal_table(
        spark, rows, "n int, a double, b double, c double, d double, positive boolean"
    )
    examples = df.withColumn("features", struct(*"abcd")).orderBy("n")
    model = learn_decision_list(examples)
    pruning_mask, *rule_masks = np.array(
        collect_rows(
            examples.selectExpr("pmod(xxhash64(features), 3) = 0", *model.describe())
        )
    ).T
    assert len(rule_masks) >= 3
    np.testing.assert_array_equal(
        rule_masks, reference_rule_coverage(features, noisy_labels, pruning_mask)
    )
    assert learn_decision_list(examples, RuleLimits(rules=1)).rules == model.rules[:1]


def test_rules_generalise_to_held_out_labels(spark, large_sample_dir):
    docs, labels = (
        corpus.read_repartitioned(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    report = quality.quality_report(docs, labels.where(~corpus.held_out(3)))
    held_out_report = report.join(
        labels.where(corpus.held_out(3)), "doc_id"
    ).withColumn("good", col("quality") == 1)
    base_accuracy, combined_accuracy = held_out_report.selectExpr(
        "avg(int(base_failed != good))", "avg(int(kept = good))"
    ).first()
    assert combined_accuracy > max(0.93, base_accuracy + 0.02)


def test_statistics_require_no_python_udfs_or_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        quality.text_statistics(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    tokenize_calls = re.findall(r"regexp_extract_all\([^\[]*\[\^", plan)
    assert len(tokenize_calls) == 1


def test_job_matches_reference_sql_and_beats_base_rules_on_sample(spark, sample_dir):
    report = jobs.judge_quality(spark, sample_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            report.select(*BASE_COLUMNS),
            connection.sql(jobs_sql.TEXT_STATISTICS).fetchall(),
        )

    predictions_by_id = {
        doc_id: predictions
        for doc_id, *predictions in collect_rows(
            report.selectExpr("doc_id", "NOT base_failed", "kept")
        )
    }
    labels = made_up.read_rows(sample_dir, "labels", "doc_id", "quality")
    base_accuracy, combined_accuracy = np.mean(
        [np.equal(predictions_by_id[doc_id], label) for doc_id, label in labels], axis=0
    )
    assert combined_accuracy > max(0.93, base_accuracy + 0.02)
