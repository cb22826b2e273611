"""Per-document token counts, computed without materializing token sequences."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from emberfit.llm import corpus
from emberfit.llm.pre_tokens import ByteLevelBpe
from emberfit.llm.term_sums import (
    FREQUENT_BYTES,
    Splitter,
    count_terms,
    sum_over_documents,
)
from emberfit.llm.vocabularies import broadcast_tokenizer_file


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_broadcast_bytes: int = FREQUENT_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each full text, using a byte-level BPE tokenizer.

    Each distinct pre-token in the corpus is encoded once, and only its token count is kept. The counts are joined to
    each document's pre-token frequencies and summed. No special tokens are added, but one that appears literally in
    a text counts as that token. Null text is treated as empty. Rows are deduplicated by id and text, and a null id
    is treated like any other id. Empty input returns no rows.
    """
    tokenizer = broadcast_tokenizer_file(docs.sparkSession, tokenizer_path)

    def create_splitter() -> Splitter:
        return ByteLevelBpe(tokenizer.value).split

    def add_token_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = None
        for batch in batches:
            bpe = bpe or ByteLevelBpe(tokenizer.value)
            counts = [
                len(bpe.pieces(pre_token))
                for pre_token in batch["term"].to_numpy(False)
            ]
            yield batch.append_column("n_tokens", pa.array(counts, pa.int64()))

    term_counts = count_terms(docs, create_splitter)
    vocabulary = corpus.settle(
        term_counts.mapInArrow(
            add_token_counts, "term binary, count bigint, n_tokens bigint"
        )
    )
    metrics = {
        "n_bytes": lambda tokenized: pc.binary_length(tokenized.texts).to_numpy()
    }
    sums = sum_over_documents(
        docs, create_splitter, vocabulary, metrics, max_broadcast_bytes
    )
    return sums.select(
        "doc_id", col("n_bytes").cast("bigint"), col("n_tokens").cast("bigint")
    )
