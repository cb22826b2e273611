"""Test the language model's unigram baseline, normalisation, gradient and ability to learn context."""

import bisect
import itertools
import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from emberfit.llm import corpus, jobs, language_model
from emberfit.llm.language_model import (
    Training,
    fit_and_score,
    fit_language_model,
    score_documents,
)
from emberfit.llm.maxent import END, MaxEntModel, OutputHierarchy
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import made_up

SMALL_TRAINING_CONFIG = Training(width=6, hashed_rows=512, steps=2)


def tokenize(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def unigram_scores(rows: list[tuple], training_rows: list[tuple]) -> list[tuple]:
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    total = counts.total()
    smoothed_total = total + len(counts) + 1
    doc_frequencies = [
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            sum(math.log10((n + 1) / smoothed_total) for n in token_counts),
        )
        for doc_id, token_counts in doc_frequencies
    ]


@pytest.fixture
def random_model() -> MaxEntModel:
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(2, 32, 4)).astype(np.float32)
    return MaxEntModel(
        OutputHierarchy(np.ones(16, int), np.sort(rng.integers(1, 30, 16))[::-1], 4),
        weights,
    )


def test_probabilities_sum_to_one_for_any_history(random_model):
    for history in ([], [3], [5, 9, 2, 2]):
        log_probs = [
            random_model.log_probabilities(np.array([*history, symbol], np.uint16))[-1]
            for symbol in range(16)
        ]
        assert np.sum(10 ** np.array(log_probs)) == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("sizes", [[1, 1], [1, 3, 13], [1, 2, 7, 41, 650, 1]])
def test_model_is_normalised_and_starts_as_unigram_for_any_vocabulary_size(
    random_model, sizes
):
    masses = np.array([9, 400, 60, 5, 2, 1][: len(sizes)])
    model = replace(random_model, outputs=OutputHierarchy(np.array(sizes), masses, 4))
    symbols = np.arange(sum(sizes))
    log_probs = [
        model.log_probabilities(np.array([1, 1, symbol]))[-1] for symbol in symbols
    ]
    assert np.sum(10 ** np.array(log_probs)) == pytest.approx(1, abs=1e-5)
    untrained_log_probs = replace(
        model, weights=np.zeros_like(model.weights)
    ).log_probabilities(symbols)
    np.testing.assert_allclose(
        10**untrained_log_probs, np.repeat(masses, sizes) / (masses @ sizes), rtol=1e-5
    )


def test_history_resets_between_documents_and_spans_batches(random_model):
    symbols = np.append(np.random.default_rng(0).integers(1, 16, 12_000), END).astype(
        np.uint16
    )
    first, second = np.split(random_model.log_probabilities(np.tile(symbols, 2)), 2)
    np.testing.assert_allclose(first, second, atol=1e-5)


def test_gradient_matches_finite_differences(random_model):
    symbols = np.array([3, 7, 7, 12, END, 3, 7, END], np.uint16)
    gradient = np.zeros_like(random_model.weights)
    visits = np.zeros((2, 32), np.float32)
    for table in range(2):
        random_model.add_gradient(symbols, table, gradient[table], visits[table])
    direction = np.random.default_rng(1).normal(size=gradient.shape).astype(np.float32)
    perturbed_models = [
        replace(random_model, weights=random_model.weights + step * direction)
        for step in (-0.01, 0.01)
    ]
    loss_minus, loss_plus = (
        -model.log_probabilities(symbols).sum() * math.log(10)
        for model in perturbed_models
    )
    assert (loss_plus - loss_minus) / 0.02 == pytest.approx(
        (gradient * direction).sum(), rel=0.01
    )
    assert visits.sum() == 2 * 4 * len(symbols)


def test_scores_edge_case_rows(docs, rows):
    scores = score_documents(
        docs, fit_language_model(docs, SMALL_TRAINING_CONFIG), frequent_bytes=5000
    ).toArrow()
    assert_same_rows(
        scores.drop_columns("score"), unigram_scores(list(set(rows)), rows)
    )
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())


def mix_hash(value: int) -> int:
    for shift, multiplier in [
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ]:
        value = (value % 2**64 ^ value % 2**64 >> shift) * multiplier
    return value


def reference_softmax_choices(
    symbols: list[int],
    weights: np.ndarray,
    hierarchy: OutputHierarchy,
    masses: list[int],
):
    """Yield (weight table, row indices, target branch, branch probabilities) for each softmax on each token's path."""
    for pos, symbol in enumerate(symbols):
        prev3, prev2, prev1 = [END, END, END, *symbols][pos : pos + 3]
        keys = [
            mix_hash(mix_hash(1) + prev1),
            mix_hash(mix_hash(mix_hash(2) + prev1) + prev2),
            mix_hash(mix_hash(3) + prev2),
            mix_hash(mix_hash(4) + prev3),
        ]
        boundaries, span = hierarchy._borders.tolist(), None
        for depth in itertools.count():
            branch, table = bisect.bisect_right(boundaries, symbol) - 1, min(depth, 1)
            hashes = [
                (key ^ mix_hash(boundaries[0] << 6 | depth))
                * 0x9E3779B97F4A7C15
                % 2**64
                for key in keys
            ]
            row_indices = [
                (hash_value >> 32) * weights.shape[1] >> 32 for hash_value in hashes
            ]
            unnormalised = np.exp(weights[table, row_indices].sum(axis=0)) * [
                sum(masses[start:end]) for start, end in itertools.pairwise(boundaries)
            ]
            yield table, row_indices, branch, unnormalised / unnormalised.sum()
            if span == 1:
                break
            span = span // hierarchy.width if span else int(hierarchy._spans[branch])
            boundaries = [
                min(boundaries[branch] + span * child, boundaries[branch + 1])
                for child in range(hierarchy.width + 1)
            ]


def test_training_and_scoring_match_per_token_reference(spark):
    docs = made_up.make_documents_df(
        spark, [(n, made_up.generate_text(12, n % 25)) for n in range(40)]
    )
    held_out = corpus.held_out(4)
    rows = collect_rows(corpus.select_keyed_texts(docs).select("*", held_out))
    counts = Counter(
        word
        for *_, text, is_held_out in rows
        if not is_held_out
        for word in text.encode().split()
    )
    vocabulary = sorted(counts, key=lambda word: (-counts[word], word))
    masses = [
        sum(not row[3] for row in rows) + 1,
        *(counts[word] + 1 for word in vocabulary),
        1,
    ]
    word_to_symbol = {word: symbol for symbol, word in enumerate([None, *vocabulary])}
    hierarchy, weights = OutputHierarchy(
        np.ones(len(masses), int), np.array(masses), 6
    ), np.zeros((2, 512, 6))

    def get_softmax_choices(text: str):
        symbols = [
            word_to_symbol.get(token, len(word_to_symbol)) for token in tokenize(text)
        ]
        return reference_softmax_choices(symbols, weights, hierarchy, masses)

    curvature = np.full_like(weights, SMALL_TRAINING_CONFIG.damping)
    for step in range(SMALL_TRAINING_CONFIG.steps):
        gradient = np.zeros_like(weights)
        texts = [
            text
            for _, digest, text, is_held_out in rows
            if not is_held_out and digest % SMALL_TRAINING_CONFIG.steps == step
        ]
        for table, row_indices, branch, probabilities in itertools.chain.from_iterable(
            map(get_softmax_choices, texts)
        ):
            for row in row_indices:
                gradient[table, row] += probabilities - np.eye(6)[branch]
                curvature[table, row] += hierarchy.expected_choices()[table]
        curvature += np.abs(gradient)
        weights -= SMALL_TRAINING_CONFIG.rate * gradient / curvature
    expected = [
        (
            doc_id,
            sum(
                math.log10(probs[branch])
                for *_, branch, probs in get_softmax_choices(text)
            ),
        )
        for doc_id, _, text, _ in rows
    ]
    assert_same_rows(
        fit_and_score(docs, held_out, SMALL_TRAINING_CONFIG).select("doc_id", "score"),
        expected,
        tolerance=1e-5,
    )
    two_step_scores = score_documents(
        docs, fit_language_model(docs.filter(~held_out), SMALL_TRAINING_CONFIG)
    )
    assert_same_rows(
        two_step_scores.select("doc_id", "score"), expected, tolerance=1e-5
    )


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = fit_language_model(
        made_up.make_documents_df(spark, []), SMALL_TRAINING_CONFIG
    )
    scores = score_documents(made_up.make_documents_df(spark, [(1, "a b")]), model)
    # The model's only outputs are the end-of-text and out-of-vocabulary symbols.
    assert_same_rows(scores, [(1, 3, 0, 0, 0.0, -3 * math.log10(2))], tolerance=1e-6)


def test_single_task_and_tree_aggregation_learn_same_word_order(spark, monkeypatch):
    docs = made_up.make_documents_df(
        spark, [(n, "red green blue black white " * 4) for n in range(60)]
    )
    single_task_model = fit_language_model(docs.coalesce(1), SMALL_TRAINING_CONFIG)
    monkeypatch.setattr(language_model, "_TOKENS_PER_TASK", 200)
    monkeypatch.setattr(language_model, "_ADDED_AT_ONCE", 2)
    np.testing.assert_allclose(
        fit_language_model(docs, SMALL_TRAINING_CONFIG).context.weights,
        single_task_model.context.weights,
        atol=1e-4,
    )

    eval_docs = made_up.make_documents_df(
        spark, [(1, "red green blue black white"), (2, "white black blue green red")]
    )
    forward, reverse = (
        score_documents(eval_docs, single_task_model).orderBy("doc_id").collect()
    )
    assert forward.base_score == pytest.approx(reverse.base_score)
    assert reverse.score < forward.base_score < forward.score - 2


def test_learns_collocations_of_rare_words_with_same_suffix(spark):
    texts = [" ".join(f"w{n}" for n in range(1100))] * 40 + [
        "baking pudding",
        "sailing mooring",
    ] * 30
    model = fit_language_model(made_up.make_documents_df(spark, list(enumerate(texts))))
    eval_texts = [
        "baking pudding",
        "sailing mooring",
        "baking mooring",
        "sailing pudding",
        "pudding baking",
    ]
    scores = (
        score_documents(
            made_up.make_documents_df(spark, list(enumerate(eval_texts))), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.base_score for row in scores] == pytest.approx(
        [scores[0].base_score] * len(eval_texts)
    )
    assert (
        min(row.score for row in scores[:2])
        > max(row.score for row in scores[2:]) + 0.5
    )


def test_scores_do_not_depend_on_which_words_are_broadcast(spark):
    rows = [
        (n, f"{made_up.generate_text(20, n)} {'x' * 300}{n % 2}") for n in range(20)
    ]
    model = fit_language_model(
        made_up.make_documents_df(spark, rows[:15]), SMALL_TRAINING_CONFIG
    )
    docs = made_up.make_documents_df(
        spark, [*rows, rows[0], (None, rows[1][1]), (2, rows[3][1]), (30, None)]
    )
    join_scores = score_documents(docs, model, frequent_bytes=0)
    assert_same_rows(
        join_scores, collect_rows(score_documents(docs, model)), tolerance=1e-6
    )


def test_job_beats_unigram_baseline_on_held_out_sample(spark, sample_dir, sample_rows):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in sample_rows
    }
    expected = unigram_scores(
        sample_rows, [row for row in sample_rows if not held_out[row[0]]]
    )
    scores = jobs.score_fluency(spark, sample_dir).toArrow()
    assert_same_rows(
        scores.drop_columns("score"),
        [(doc_id, held_out[doc_id], *rest) for doc_id, *rest in expected],
    )
    held_out_scores = scores.filter(scores["held_out"]).select(
        ["n_tokens", "base_score", "score"]
    )
    n_tokens, base_score, score = np.sum(collect_rows(held_out_scores), axis=0)
    assert (score - base_score) / n_tokens > 0.1
