"""Pipeline from raw documents to training token ids: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the auxiliary tables.
Every stage but the last returns the ``documents`` columns and passes extra columns through; the last retains only
``doc_id`` from its input. Handling of null, empty, very long and duplicate rows is defined by each stage's operator.
All stages return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from emberfit.llm import (
    corpus,
    decontamination,
    quality,
    sentence_pieces,
    simhash,
    suffix_dedup,
)
from emberfit.llm.jobs import PIECE_MODEL
from emberfit.llm.vocabularies import tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null or empty text, or rejected by the fixed rules or rules learned from ``labels``."""
    return quality.drop_low_quality(docs, corpus.read(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id from each group of exact or near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ bytes that also occur in a document with a smaller id. Drop documents left empty."""
    return suffix_dedup.remove_repeats(docs, length=50).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose current or original text contains a ``benchmark`` item, verbatim or with other values."""
    benchmark = corpus.read(spark, sf_dir, "benchmark")
    original_docs = corpus.read_repartitioned(spark, sf_dir)
    return decontamination.drop_contaminated(docs, benchmark, originals=original_docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, returning only ``doc_id``, ``ids``, ``n_tokens`` and a round-trip check flag."""
    return sentence_pieces.encode_pieces(docs, tokenizer_path(PIECE_MODEL), verify=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = corpus.read_repartitioned(spark, sf_dir)
    for _, stage in STAGES:
        docs = corpus.settle(stage(spark, docs, sf_dir))
    return docs
