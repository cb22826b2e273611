"""Test that every corpus pipeline stage takes effect, including on edge-case rows."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from emberfit.llm import corpus, jobs
from emberfit.llm.sentence_pieces import decode_pieces
from emberfit.llm.vocabularies import tokenizer_path
from emberfit.sources.tables import literal_table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.made_up import generate_text

QUESTION = generate_text(20, 900)
PASSAGE = generate_text(60, 901)
CLEAN_DOCS = {n: generate_text(80, 1000 + n) for n in range(40)} | {
    50: generate_text(3000, 50),
    60: f"{generate_text(30, 60)};{PASSAGE}",
}
LOW_QUALITY_DOCS = {
    n: generate_text(80, 1000 + n).replace(" ", "### ") for n in range(100, 130)
}
FLAWED_DOCS = {
    200: "too short",
    201: generate_text(80, 201).replace(" ", "$$$ "),
    202: CLEAN_DOCS[50].upper().replace("É", "é").replace("Ü", "ü") + " more",
    203: f"{generate_text(60, 203)}:{PASSAGE}",
    204: f"{generate_text(60, 204)} {QUESTION}",
    205: f"{generate_text(60, 205)} {QUESTION} The answer is 21.",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus to a temporary directory and return its path."""
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            (doc_id, text, None, "web", len(text))
            for doc_id, text in (CLEAN_DOCS | LOW_QUALITY_DOCS | FLAWED_DOCS).items()
        ],
        "labels": [
            (doc_id, int(doc_id in CLEAN_DOCS), 0)
            for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
        ],
        "benchmark": [(1, QUESTION)],
    }
    for name, rows in tables.items():
        literal_table(spark, rows, corpus.SCHEMAS[name]).coalesce(2).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_preserves_clean_documents_and_drops_or_trims_flawed_ones(spark, corpus_dir):
    texts = decode_pieces(
        corpus_pipeline.run(spark, corpus_dir), tokenizer_path(jobs.PIECE_MODEL)
    )
    assert_same_rows(texts, [*CLEAN_DOCS.items(), (203, f"{generate_text(60, 203)}:")])


def test_every_stage_handles_edge_case_rows(spark, corpus_dir, docs, rows):
    docs = docs.withColumn("n_chars", lit(None).cast("bigint"))
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        result = corpus.settle(stage(spark, docs, corpus_dir))
        assert result.dtypes == docs.dtypes
        docs = result
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
    expected_ids = {-(2**63), 2**63 - 1, 1, 3, 5, None} if rows else set()
    encoded = encode(spark, docs, corpus_dir).select("doc_id", "round_trip")
    assert set(collect_rows(encoded)) == {(doc_id, True) for doc_id in expected_ids}
