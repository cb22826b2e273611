"""Corpus term counts and per-document sums of term features, for a vocabulary of any size.

Each document's term frequencies are joined to the vocabulary in two stages. The most frequent terms, up to a fixed
byte budget, are broadcast and joined map-side. This removes most rows, and every hot key, from the shuffle join
that handles the remaining terms. Both joins use the SHA-256 hash as the join key for very long terms. The same two
joins are used to map a text to its term ranks.
"""

import hashlib
import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    floor,
    length,
    lit,
    log2,
    sha2,
    struct,
    unhex,
    when,
)

from emberfit.llm import arrays, corpus
from emberfit.operators.ordering import number_rows

# Splits a text column into UTF-8 encoded terms, and returns them with each text's offsets into the term array.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

FREQUENT_BYTES = 16 << 20
_COUNT_BATCH_BYTES = 24 << 20

# Longer terms are joined on their hash, prefixed with an invalid UTF-8 byte so it cannot collide with a real term.
_MAX_KEY_LENGTH = 256
_HASH_MARKER = b"\xfe"


@dataclass(frozen=True)
class SplitTexts:
    """A batch of texts, their dictionary-encoded terms, and each text's offsets into the term array."""

    texts: pa.Array
    terms: pa.DictionaryArray
    offsets: np.ndarray


def split_texts(texts: pa.Array, splitter: Splitter) -> SplitTexts:
    """Split texts into dictionary-encoded terms."""
    terms, offsets = splitter(texts)
    return SplitTexts(texts, terms.dictionary_encode(), offsets)


def count_terms(docs: DataFrame, splitter_factory: Callable[[], Splitter]) -> DataFrame:
    """Return each distinct ``term`` with its ``count``. ``splitter_factory`` is called once per task."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = splitter_factory()
        term_batches = (
            splitter(batch["text"])[0] for batch in arrays.split_batches(batches)
        )
        batch_counts = (
            pa.Table.from_struct_array(terms.value_counts()) for terms in term_batches
        )
        for counts in arrays.coalesce_tables(batch_counts, _COUNT_BATCH_BYTES):
            totals = counts.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            yield from pa.table(
                {"term": totals["values"], "count": totals["counts_sum"]}
            ).to_batches()

    partial_counts = (
        corpus.texts(docs)
        .select("text")
        .mapInArrow(count_partition, "term binary, count bigint")
    )
    return partial_counts.groupBy("term").agg(F.sum("count").alias("count"))


def _join_key(term: Column) -> Column:
    hashed = concat(lit(_HASH_MARKER), unhex(sha2(term, 256)))
    return when(length(term) > _MAX_KEY_LENGTH, hashed).otherwise(term)


def _join_keys(terms: pa.Array) -> pa.Array:
    """Compute the same keys as ``_join_key`` for an Arrow array inside a task."""
    is_long = pc.greater(pc.binary_length(terms), _MAX_KEY_LENGTH)
    hashed = [
        _HASH_MARKER + hashlib.sha256(term).digest()
        for term in terms.filter(is_long).to_pylist()
    ]
    return (
        pc.replace_with_mask(terms, is_long, pa.array(hashed, terms.type))
        if hashed
        else terms
    )


def _frequent_terms(vocabulary: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent terms that fit in ``max_bytes``.

    The count threshold is chosen from a histogram with fewer than 300 bins.
    """
    count_bin = floor(4 * log2("count"))
    row_bytes = length("term") + 8 * len(vocabulary.columns)
    histogram = sorted(
        vocabulary.groupBy(count_bin).agg(F.sum(row_bytes)).collect(), reverse=True
    )
    cumulative_bytes = itertools.accumulate(size for _, size in histogram)
    selected_bins = [
        row[0] for row, total in zip(histogram, cumulative_bytes) if total <= max_bytes
    ]
    return (
        vocabulary.filter(
            count_bin >= selected_bins[-1] if selected_bins else lit(False)
        )
        .drop("count")
        .toArrow()
        .combine_chunks()
    )


def sum_over_documents(
    docs: DataFrame,
    splitter_factory: Callable[[], Splitter],
    vocabulary: DataFrame,
    metrics: Mapping[str, Callable[[SplitTexts], np.ndarray]],
    max_broadcast_bytes: int = FREQUENT_BYTES,
) -> DataFrame:
    """Return ``doc_id``, then the summed term features and the metrics as doubles, for each distinct row.

    ``vocabulary`` is a materialized table of ``term``, ``count`` and numeric features. Out-of-vocabulary terms
    contribute nothing. ``metrics`` are additional per-text values, computed in the same pass that splits the text.
    """
    features = [
        column for column in vocabulary.columns if column not in ("term", "count")
    ]
    vocabulary = vocabulary.withColumn("term", _join_key(col("term")))
    terms_broadcast = docs.sparkSession.sparkContext.broadcast(
        _frequent_terms(vocabulary, max_broadcast_bytes)
    )

    def join_frequent_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """For each text, yield one row of partial sums and one row per term missing from the broadcast table."""
        splitter = splitter_factory()
        frequent_terms = terms_broadcast.value
        for batch in arrays.split_batches(batches):
            tokenized = split_texts(batch["text"], splitter)
            occurrences = (
                arrays.parent_indices(tokenized.offsets) << 32
                | tokenized.terms.indices.to_numpy()
            )
            pairs, frequency = np.unique(occurrences, return_counts=True)
            row_indices, term_indices = pairs >> 32, pairs & 0xFFFFFFFF
            term_keys = _join_keys(tokenized.terms.dictionary)
            lookup_indices = pc.index_in(term_keys, frequent_terms["term"])
            values = [
                frequent_terms[feature].take(lookup_indices).fill_null(0).to_numpy()
                for feature in features
            ]
            sums = [
                np.bincount(row_indices, frequency * value[term_indices], len(batch))
                for value in values
            ]
            sums = np.column_stack(
                [*sums, *[metric(tokenized) for metric in metrics.values()]]
            ).astype(np.float64)

            row_keys = pa.table(batch.select(corpus.ROW_KEY))
            is_unmatched = lookup_indices.is_null().to_numpy(False)[term_indices]
            lookups = row_keys.take(row_indices[is_unmatched]).append_column(
                "term", term_keys.take(term_indices[is_unmatched])
            )
            partial_sums = arrays.list_column(
                sums.ravel(), np.arange(len(batch) + 1) * sums.shape[1]
            )
            rows = [
                lookups.append_column("frequency", pa.array(frequency[is_unmatched])),
                row_keys.append_column("sums", partial_sums),
            ]
            yield from pa.concat_tables(rows, promote_options="default").to_batches()

    schema = "doc_id bigint, digest bigint, term binary, frequency bigint, sums array<double>"
    # Partial-sum rows get a placeholder join key: invalid UTF-8 so it matches no term, and salted to avoid skew.
    placeholder_key = concat(lit(b"\xff"), unhex(F.hex("digest")))
    rows = (
        corpus.select_keyed_texts(docs)
        .mapInArrow(join_frequent_terms, schema)
        .withColumn("term", coalesce("term", placeholder_key))
    )
    contributions = {
        name: col("sums")[index] for index, name in enumerate([*features, *metrics])
    }
    contributions |= {
        feature: coalesce(contributions[feature], col("frequency") * col(feature))
        for feature in features
    }
    totals = [
        (F.sum(contribution) / count("sums")).alias(name)
        for name, contribution in contributions.items()
    ]
    return (
        rows.join(vocabulary, "term", "left")
        .groupBy(*corpus.ROW_KEY)
        .agg(*totals)
        .drop("digest")
    )


def rank_terms(counts: DataFrame) -> DataFrame:
    """Rank materialized term counts by frequency, returning ``term`` (the join key), ``count`` and 1-based ``rank``."""
    keyed_counts = counts.select(
        _join_key(col("term")).alias("term"), (-col("count")).alias("rarity")
    )
    return number_rows(keyed_counts, ["rarity", "term"])[0].selectExpr(
        "term", "-rarity AS count", "position + 1 AS rank"
    )


def map_ranked_texts(
    docs: DataFrame,
    splitter_factory: Callable[[], Splitter],
    vocabulary: DataFrame,
    unknown_rank: int,
    batch_fn: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
    max_broadcast_bytes: int = FREQUENT_BYTES,
) -> DataFrame:
    """Call ``batch_fn`` with each batch's ``ROW_KEY`` columns, term ranks, and per-text offsets into the ranks.

    ``vocabulary`` is the output of ``rank_terms``. Out-of-vocabulary terms get ``unknown_rank``, which must exceed
    all other ranks. Ranks use the smallest unsigned dtype that can hold ``unknown_rank``.
    """
    dtype = np.min_scalar_type(unknown_rank)
    terms_broadcast = docs.sparkSession.sparkContext.broadcast(
        _frequent_terms(vocabulary, max_broadcast_bytes)
    )

    def join_frequent_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """For each text, yield one row of partial ranks and one row per position that still needs a lookup."""
        splitter = splitter_factory()
        frequent_terms = terms_broadcast.value
        for batch in arrays.split_batches(batches):
            tokenized = split_texts(batch["text"], splitter)
            term_keys = _join_keys(tokenized.terms.dictionary)
            term_indices = tokenized.terms.indices.to_numpy()
            lookup_indices = pc.index_in(term_keys, frequent_terms["term"])
            ranks = (
                frequent_terms["rank"]
                .take(lookup_indices)
                .fill_null(unknown_rank)
                .to_numpy()
                .astype(dtype)[term_indices]
            )

            row_keys = pa.table(batch.select(corpus.ROW_KEY))
            unmatched = np.flatnonzero(ranks == unknown_rank)
            row_indices = np.searchsorted(tokenized.offsets, unmatched, "right") - 1
            lookups = row_keys.take(row_indices).append_column(
                "term", term_keys.take(term_indices[unmatched])
            )
            lookups = lookups.append_column(
                "place", pa.array(unmatched - tokenized.offsets[row_indices])
            )
            partial_ranks = arrays.binary_column(
                ranks.view(np.uint8), dtype.itemsize * tokenized.offsets
            )
            rows = [lookups, row_keys.append_column("ranks", partial_ranks)]
            yield from pa.concat_tables(rows, promote_options="default").to_batches()

    def fill_ranks_and_apply(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "ranks"):
            data, offsets = arrays.flat_bytes(batch["ranks"])
            ranks = data.view(dtype).copy()
            offsets = offsets // dtype.itemsize
            position, rank = (
                field.to_numpy() for field in batch["rare"].flatten().flatten()
            )
            ranks[
                np.repeat(
                    offsets[:-1], batch["rare"].value_lengths().fill_null(0).to_numpy()
                )
                + position
            ] = rank
            yield batch_fn(batch.select(corpus.ROW_KEY), ranks, offsets)

    partial_schema = (
        "doc_id bigint, digest bigint, term binary, place bigint, ranks binary"
    )
    rows = corpus.settle(
        corpus.select_keyed_texts(docs).mapInArrow(join_frequent_terms, partial_schema)
    )
    rare_term_ranks = (
        rows.join(vocabulary, "term")
        .groupBy(col("doc_id").alias("found_id"), col("digest").alias("found_digest"))
        .agg(collect_set(struct("place", "rank")).alias("rare"))
    )
    texts = rows.filter("ranks IS NOT NULL").join(
        rare_term_ranks, expr("doc_id <=> found_id AND digest = found_digest"), "left"
    )
    return texts.select(*corpus.ROW_KEY, "ranks", "rare").mapInArrow(
        fill_ranks_and_apply, schema
    )
