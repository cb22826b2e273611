"""Train a toxicity classifier on a bounded sample of labelled documents and score a corpus without a shuffle."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from emberfit.llm import arrays, corpus
from emberfit.llm.toxicity_model import (
    SLICE_BYTES,
    ToxicityConfig,
    ToxicityModel,
    train,
)
from emberfit.settings import require_positive
from emberfit.sources.tables import literal_table


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> pa.Table:
    """Collect ``text`` and ``toxic`` for labelled documents in ``doc_id`` hash order, up to the row and byte limits."""
    valid_labels = labels.select(
        corpus.id_column().alias("doc_id"), col("toxic").cast("int")
    ).filter("toxic IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    keyed_texts = corpus.select_keyed_texts(docs)
    doc_sizes = (
        keyed_texts.select(*corpus.ROW_KEY, octet_length("text").alias("size"))
        .distinct()
        .join(doc_labels, "doc_id")
    )

    sample_keys = []
    for row in (
        doc_sizes.orderBy(xxhash64("doc_id"), "digest").limit(max_texts).collect()
    ):
        if row.size <= max_bytes:
            max_bytes -= row.size
            sample_keys.append((row.doc_id, row.digest, row.toxic, len(sample_keys)))
    sample_keys = literal_table(
        docs.sparkSession,
        sample_keys,
        "doc_id bigint, digest bigint, toxic int, place int",
    )
    return (
        keyed_texts.join(broadcast(sample_keys), list(corpus.ROW_KEY))
        .distinct()
        .toArrow()
        .sort_by("place")
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityConfig = ToxicityConfig(),
    max_texts: int = 6000,
    max_bytes: int = 20 << 20,
) -> ToxicityModel:
    """Train on up to ``max_texts`` whole labelled documents totalling at most ``max_bytes``. Text is the only feature.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Null labels and ids are ignored, conflicting labels resolve
    to toxic, and rows are deduplicated. If either class is missing, the model predicts the base rate for every text.
    """
    require_positive(max_texts=max_texts, max_bytes=max_bytes)
    sample = _sample_training_docs(docs, labels, max_texts, max_bytes)
    return train(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), config)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row, where ``score`` (0 to 1) is the maximum over the text's windows.

    Windows overlap and cover texts of any length. A null or empty text is scored as one window of padding. Rows are
    scored independently, including duplicates and rows with a null id. Empty input returns no rows.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, limit=SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}
            )

    return corpus.texts(docs).mapInArrow(score_batches, "doc_id bigint, score double")
