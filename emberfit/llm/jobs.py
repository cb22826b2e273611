"""Jobs that run each text operator on the tables in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, format_string, lit, sha2, size

from emberfit.llm import (
    corpus,
    decontamination,
    fill_in_middle,
    language_model,
    manifest,
    quality,
    revisits,
    sentence_pieces,
    simhash,
    spot_signatures,
    suffix_dedup,
    token_counts,
    token_files,
    toxicity,
    warc,
)
from emberfit.llm.vocabularies import tokenizer_path
from emberfit.workspace import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_BPE = "byte_bpe_50k.json"

END_ID = 0
CONTEXT_TOKENS = 1024
TOXICITY_THRESHOLD = 0.3

# One in every N documents is held out to evaluate each model.
LANGUAGE_MODEL_FOLDS = 7
TOXICITY_FOLDS = 4


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode back to the original text."""
    docs = corpus.read_repartitioned(spark, data_dir)
    return sentence_pieces.encode_pieces(
        docs, tokenizer_path(PIECE_MODEL, tokenizer_dir), verify=True
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and evaluate it against rules learnt from the quality labels."""
    report = quality.quality_report(
        corpus.read_repartitioned(spark, data_dir),
        corpus.read(spark, data_dir, "labels"),
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return report.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or with substituted values."""
    benchmark = corpus.read(spark, data_dir, "benchmark")
    return decontamination.contamination_report(
        corpus.read_repartitioned(spark, data_dir), benchmark
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicates(corpus.read_repartitioned(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def measure_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes duplicated from earlier documents, and checksum the remainder."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return suffix_dedup.deduplicate_bytes(
        corpus.read_repartitioned(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back to report each one's offset, length and checksum."""
    output_path = output_dir or new_scratch_path(spark, "tokens")
    tokens = token_files.tokenize(
        corpus.read_repartitioned(spark, data_dir),
        tokenizer_path(BYTE_BPE, tokenizer_dir),
        END_ID,
    )
    token_files.write_token_files(tokens, output_path)
    stored = token_files.read_token_files(spark, output_path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    counts = token_counts.count_tokens(
        corpus.read_repartitioned(spark, data_dir),
        tokenizer_path(BYTE_BPE, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def score_fluency(
    spark: SparkSession,
    data_dir: str,
    hashed_rows: int = language_model.Training.hashed_rows,
    steps: int = language_model.Training.steps,
) -> DataFrame:
    """Train a language model on the training split and score the likelihood of every document.

    Larger corpora benefit from more weight rows (``hashed_rows``) and more ``steps`` in the single training pass.
    """
    docs = corpus.read_repartitioned(spark, data_dir)
    held_out = corpus.held_out(LANGUAGE_MODEL_FOLDS)
    scores = language_model.fit_and_score(
        docs, held_out, language_model.Training(hashed_rows=hashed_rows, steps=steps)
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def flag_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the training split's labels, then score and flag all documents."""
    docs = corpus.read_repartitioned(spark, data_dir)
    held_out = corpus.held_out(TOXICITY_FOLDS)
    model = toxicity.fit_toxicity(
        docs, corpus.read(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def restore_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each not-modified revisit record in a directory of WARC files to the payload and headers it refers to."""
    return revisits.resolve_revisits(warc.read_records(spark, data_dir))


def make_infilling_examples(
    spark: SparkSession,
    data_dir: str,
    unit: str = "token",
    percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Build fill-in-the-middle (FIM) training examples by rearranging documents into prefix, suffix and middle."""
    config = fill_in_middle.InfillingConfig(unit, percent, spm_percent, seed)
    return fill_in_middle.apply_fim(corpus.read_repartitioned(spark, data_dir), config)


def audit_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's FIM form and split, with checksums of the transformed and restored text."""
    return fill_in_middle.invert_fim(make_infilling_examples(spark, data_dir)).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2("text", 256).alias("restored_sha256"),
    )


def group_by_spot_signatures(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Assign each document the smallest id among those with near-duplicate prose, ignoring surrounding boilerplate."""
    return spot_signatures.similar_groups(
        corpus.read_repartitioned(spark, data_dir), threshold
    )


def record_manifest(
    spark: SparkSession, data_dir: str, manifest_dir: str | None = None
) -> DataFrame:
    """Write a Merkle manifest of the documents to a new directory and return each document's inclusion proof."""
    recorded = manifest.write_manifest(
        corpus.read(spark, data_dir, "documents"), manifest_dir
    )
    root = lit(recorded.root).cast("string").alias("root")
    return manifest.with_proofs(recorded).select(
        "doc_id", "source", "leaf", "subroot", root, "proof"
    )


def verify_documents(
    spark: SparkSession, data_dir: str, manifest_dir: str | None = None
) -> DataFrame:
    """Verify each document against a manifest, by default ``manifest`` in the data directory."""
    recorded = manifest.read_manifest(spark, manifest_dir or f"{data_dir}/manifest")
    return manifest.verify(recorded, corpus.read(spark, data_dir, "documents")).drop(
        "proof"
    )


def list_changed_documents(
    spark: SparkSession, data_dir: str, manifest_dir: str | None = None
) -> DataFrame:
    """List documents added, removed or changed since a manifest, by default ``manifest`` in the data directory."""
    recorded = manifest.read_manifest(spark, manifest_dir or f"{data_dir}/manifest")
    docs = corpus.read(spark, data_dir, "documents")
    current = manifest.write_manifest(
        docs, fields=recorded.fields, fan_out=recorded.fan_out
    )
    return manifest.diff_manifests(recorded, current)
