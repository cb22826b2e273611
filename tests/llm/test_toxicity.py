"""Tests for the toxicity model: GRU gradients, sliding-window coverage and accuracy on held-out documents."""

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from emberfit.llm import corpus, gru, jobs, toxicity, toxicity_model
from emberfit.llm.toxicity_model import ToxicityConfig, ToxicityModel, train
from emberfit.sources.tables import literal_table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import made_up

# Harmless made-up words used as placeholders for insults.
INSULTS = ["zorblax", "grimwick", "snarfle"]


def insert_insult(text: str, insult: str, position: int) -> str:
    words = text.split()
    return " ".join([*words[:position], insult, *words[position:]])


@pytest.fixture(scope="module")
def model() -> ToxicityModel:
    labels = (np.arange(240) % 4 == 0).astype(int)
    texts = [
        insert_insult(made_up.generate_text(40, n), INSULTS[n % 3] * label, n % 41)
        for n, label in enumerate(labels)
    ]
    return train(pa.array(texts), labels, ToxicityConfig(steps=120))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    gradient, d_inputs = gru.ForwardPass(weights, inputs, for_gradient=True).gradient(
        d_logits
    )
    for values, expected in [
        *((weights[name], gradient[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        direction = rng.normal(size=values.shape)
        base_logits = gru.ForwardPass(weights, inputs).logits
        values += 1e-7 * direction
        delta = (gru.ForwardPass(weights, inputs).logits - base_logits) @ d_logits
        assert delta / 1e-7 == pytest.approx((expected * direction).sum(), rel=1e-3)


def test_detects_insult_at_any_position(model):
    short = made_up.generate_text(70, -1)
    long = made_up.generate_text(20_000, -2)
    toxic_texts = [insert_insult(short, "Zorblax!", i) for i in range(71)] + [
        f"{long} snarfle",
        "grimwick",
    ]
    assert model.scores(pa.array(toxic_texts)).min() > 0.5
    assert model.scores(pa.array([short, long, ""])).max() < 0.1


def test_character_features_detect_unseen_spelling(model):
    variant, unrelated = model.scores(
        pa.array(
            [
                f"{made_up.generate_text(20, -1)} {word}"
                for word in ("grimwicks", "teapots")
            ]
        )
    )
    assert variant > 0.3 > unrelated


def reference_word_input(word: str, model: ToxicityModel) -> np.ndarray:
    parts = []
    for bag, vocab, table in zip(
        toxicity_model._extract_features(pa.array([word.encode()])),
        model.known,
        model.embeddings,
    ):
        indices = [
            index
            for feature in bag.values.tolist()
            if (index := vocab.index(feature).as_py()) >= 0
        ]
        parts.append(table[indices].sum(axis=0) / max(len(indices), 1) ** 0.5)
    return np.concatenate(parts)


def reference_logit(inputs: list[np.ndarray], weights: gru.Weights) -> float:
    def iter_hidden_states(direction: int, sequence: list[np.ndarray]):
        state = np.zeros(weights["state"].shape[2])
        for x in sequence:
            input_proj = np.split(
                weights["input"][direction] @ x + weights["bias"][direction, :, 0], 3
            )
            state_proj = np.split(weights["state"][direction] @ state, 3)
            update, reset = (
                1 / (1 + np.exp(-input_proj[gate] - state_proj[gate]))
                for gate in (0, 1)
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * state_proj[2]
            )
            yield state

    hidden_states = np.hstack(
        [
            list(iter_hidden_states(0, inputs)),
            list(iter_hidden_states(1, inputs[::-1]))[::-1],
        ]
    )
    pooled = np.average(
        hidden_states, axis=0, weights=np.exp(hidden_states @ weights["attention"])
    )
    return pooled @ weights["output"] + weights["offset"][0]


def test_scores_match_reference_gru_over_all_windows(model):
    texts = [
        insert_insult(made_up.generate_text(n, -n), "grimwicks" * (n % 2), n // 2)
        for n in (0, 5, 31, 32, 33, 56, 57, 130)
    ]
    for text, score in zip(texts, model.scores(pa.array(texts))):
        inputs = [reference_word_input(word, model) for word in text.split()]
        inputs += [np.zeros(16)] * (32 - len(inputs))
        starts = [*range(0, len(inputs) - 32, 24), len(inputs) - 32]
        max_logit = max(
            reference_logit(inputs[start : start + 32], model.weights)
            for start in starts
        )
        assert score == pytest.approx(1 / (1 + np.exp(-max_logit)), rel=1e-3)


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    flipped = when(corpus.held_out(jobs.TOXICITY_FOLDS), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    corpus.read(spark, sample_dir, "labels").withColumn("toxic", flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    scores = [
        jobs.flag_toxic_documents(spark, data_dir)
        for data_dir in (str(tmp_path), sample_dir)
    ]
    assert_same_rows(scores[0], collect_rows(scores[1]), tolerance=1e-6)


def test_edge_case_rows_match_single_document_scores(docs, rows, model):
    expected = [
        (doc_id, model.scores(pa.array([text or ""]))[0]) for doc_id, text in rows
    ]
    assert_same_rows(toxicity.score_toxicity(docs, model), expected, tolerance=1e-5)


@pytest.mark.parametrize(
    "labels",
    [[], [(100, 0), (101, 1)], [(None, 1), (1, None), (3, 0), (3, 1), (5, 0), (9, 1)]],
)
def test_training_handles_edge_case_rows_and_labels(spark, docs, labels):
    model = toxicity.fit_toxicity(
        docs,
        literal_table(spark, labels, "doc_id bigint, toxic int"),
        ToxicityConfig(steps=2),
    )
    assert all(0 < score < 1 for score in model.scores(pa.array(["", "some words"])))


def test_sampling_respects_row_and_byte_limits_without_truncation(spark):
    texts = [made_up.generate_text(20, n) for n in range(50)]
    docs = made_up.make_documents_df(spark, list(enumerate(texts)) * 2)
    labels_df = spark.range(50).selectExpr("id AS doc_id", "id % 2 AS toxic")
    assert (
        len(
            toxicity._sample_training_docs(
                docs, labels_df, max_texts=7, max_bytes=10**6
            )
        )
        == 7
    )
    sampled_texts = toxicity._sample_training_docs(
        docs, labels_df, max_texts=50, max_bytes=500
    )["text"].to_pylist()
    assert 300 < len("".join(sampled_texts).encode()) <= 500 and set(
        sampled_texts
    ) < set(texts)


def test_job_on_sample_data(spark, sample_dir, sample_rows):
    scored = {
        doc_id: rest
        for doc_id, *rest in collect_rows(jobs.flag_toxic_documents(spark, sample_dir))
    }
    assert len(scored) == len(sample_rows)
    for doc_id, (held_out, score, predicted) in scored.items():
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % 4 == 2
        ) and predicted == (score >= 0.3)
    labels = made_up.read_rows(sample_dir, "labels", "doc_id", "toxic")
    toxic, flagged = np.array(
        [(label, scored[doc_id][2]) for doc_id, label in labels if scored[doc_id][0]],
        bool,
    ).T
    assert flagged[toxic].mean() > 0.6 and flagged[~toxic].mean() < 0.06
