"""Exact substring deduplication across documents, using suffix arrays.

A *window* is a substring of ``length`` bytes in a document. Its *anchor* (minimizer) is the minimum hash of its
q-grams. Equal windows have equal anchors, and adjacent windows usually share one, so a text splits into short
*segments* with one anchor each. This allows the suffix array to be built in independent partitions:

1. Only the anchors are shuffled. A segment with a unique anchor cannot contain duplicates and is filtered out.
2. The remaining segments are shuffled by anchor, and each partition is suffix-sorted by bucket-pointer refinement.
   Equal windows are then adjacent, and all except those with the smallest document id are marked as duplicates.
3. The marked ranges are merged into spans and joined back to their documents.

Hashes only determine partitioning; duplicates are confirmed by comparing bytes. Duplicates are combined map-side
before each shuffle. To limit skew, hot anchors (those with many distinct segments) are split into single windows.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    get,
    inline,
    left,
    lit,
    octet_length,
    right,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from emberfit.llm import arrays, corpus
from emberfit.llm.suffix_sorting import GRAM_BYTES, later_occurrences
from emberfit.workspace import get_shuffle_partitions

_SPAN_LIST_TYPE = "array<struct<start: int, end: int>>"
_RANGE_COLUMNS = ["doc_id", "digest", "start", "size"]
_MARKS_SCHEMA = "doc_id bigint, digest bigint, start int, size int"
_ANCHORS_SCHEMA = f"{_MARKS_SCHEMA}, key bigint, marked boolean"
_SEGMENTS_SCHEMA = f"{_ANCHORS_SCHEMA}, text binary"

_HASH_BATCH_WINDOWS = 1 << 15
_SORT_BATCH_BYTES = 1 << 17
_TEXT_SLICE_BYTES = 1 << 19
_COMBINE_BATCH_BYTES = 12 << 20
_MAX_PARTITIONS = 1 << 17

# Partitions are sorted by the low byte of the key only. This takes one pass and is granular enough for bucketing.
_SORT_KEY_MASK = 0xFF

# Approximate record bytes produced per byte of input text, without and with the segment text.
_ANCHOR_GROWTH, _STRETCH_GROWTH = 3, 8

# Hot anchors are identified by their low 24 bits, which bounds the size of the broadcast.
_SLOT_MASK = (1 << 24) - 1
_HOT_KEY_SAMPLE_HITS = 16


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings. They do not affect the results.

    ``bucket_bytes`` is the size of the records a task holds in memory at a time. An anchor with more than about
    ``crowd`` distinct segments is treated as a hot key and split.
    """

    bucket_bytes: int = 32 << 20
    crowd: int = 4096


def _compute_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the anchor of every window in ``data``, using q-grams of about half the window length."""
    grams = arrays.sliding_int_view(data, "<u8") * arrays.GOLDEN_GAMMA
    grams ^= grams >> np.uint64(32)
    hashes = grams * arrays.GOLDEN_GAMMA
    covered_bytes = GRAM_BYTES
    while covered_bytes + GRAM_BYTES <= length // 2:
        hashes = (hashes[:-GRAM_BYTES] + grams[covered_bytes:]) * arrays.GOLDEN_GAMMA
        covered_bytes += GRAM_BYTES
    covered_grams = 1
    while covered_bytes < length:
        step = min(covered_grams, length - covered_bytes)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered_grams = covered_grams + step
        covered_bytes = covered_bytes + step
    return hashes


def _segment_bounds(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield segment start positions, byte sizes and anchors. Windows that cross texts form separate segments."""
    boundaries = np.sort(np.concatenate([offsets, offsets - length + 1]))
    for base in range(0, len(data) - length + 1, _HASH_BATCH_WINDOWS):
        anchors = _compute_anchors(
            data[base : base + _HASH_BATCH_WINDOWS + length - 1], length
        )
        is_start = arrays.run_start_mask(anchors)
        is_start[
            boundaries[slice(*np.searchsorted(boundaries, [base, base + len(anchors)]))]
            - base
        ] = True
        starts = np.flatnonzero(is_start)
        yield starts + base, np.diff(starts, append=len(anchors)) + length - 1, anchors[
            starts
        ]


def _build_range_records(
    source, rows: np.ndarray, start: np.ndarray, size: np.ndarray, **extra_columns
) -> pa.Table:
    """Build byte-range records for the documents at the given ``rows`` of an Arrow table or batch."""
    doc_keys = {name: source[name].take(rows) for name in ("doc_id", "digest")}
    return pa.table(
        doc_keys
        | {"start": start.astype(np.int32), "size": size.astype(np.int32)}
        | extra_columns
    )


def _extract_segments(
    batches: Iterable[pa.RecordBatch], length: int, with_bytes: bool, one_in: int = 1
) -> Iterator[pa.Table]:
    """Split text fragments into segments keyed by anchor, sampled at a rate of ``1 / one_in``.

    Each input row holds a fragment's ``text`` and its ``start`` offset in the document.
    """
    for batch in arrays.split_batches(batches, limit=_TEXT_SLICE_BYTES):
        data, offsets = arrays.flat_bytes(batch["text"])
        tables = (
            pa.table(list(chunk), ["first", "size", "anchor"])
            for chunk in _segment_bounds(data, offsets, length)
        )
        for bounds in arrays.coalesce_tables(tables, _TEXT_SLICE_BYTES):
            position, size, anchor = (column.to_numpy() for column in bounds.columns)
            row = np.searchsorted(offsets, position, "right") - 1
            start = position - offsets[row] + batch["start"].to_numpy()[row]
            mask = position + size <= offsets[row + 1]
            if one_in > 1:
                mask &= (
                    arrays.mix64(batch["digest"].to_numpy()[row] + start) % one_in == 0
                )
            position = position[mask]
            size = size[mask]
            row = row[mask]
            start = start[mask]
            extra_columns = {
                "key": arrays.mix64(anchor[mask]).view(np.int64),
                "marked": np.zeros(len(row), bool),
            }
            if with_bytes:
                extra_columns["text"] = arrays.binary_column(
                    data[arrays.concat_ranges(position, size)],
                    arrays.lengths_to_offsets(size),
                )
            yield _build_range_records(batch, row, start, size, **extra_columns)


def _numbered(values: pa.ChunkedArray) -> np.ndarray:
    """Dictionary-encode the values and return their zero-based indices."""
    return (
        values.combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
    )


def _document_indices(records: pa.Table) -> np.ndarray:
    """Return each record's document index. Digests can collide across billions of documents, so the id is used too."""
    return _numbered(
        pa.chunked_array(
            [_numbered(records["doc_id"]) << 32 | _numbered(records["digest"])]
        )
    )


def _merge_marked_ranges(records: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent byte ranges into maximal marked ranges, keyed by document."""
    doc_indices = _document_indices(records)
    doc_to_row = np.empty(doc_indices.max(initial=0) + 1, np.int64)
    doc_to_row[doc_indices] = np.arange(len(doc_indices))

    starts = doc_indices << 32 | records["start"].to_numpy()
    starts, ends = np.sort(starts), np.sort(starts + records["size"].to_numpy())
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_range_start]
    ends = ends[np.roll(is_range_start, -1)]
    rows = doc_to_row[starts >> 32]
    key = records["digest"].take(rows)
    return _build_range_records(
        records,
        rows,
        starts & 0xFFFFFFFF,
        ends - starts,
        key=key,
        marked=np.ones(len(key), bool),
    )


def _combine_by_anchor(records: pa.Table) -> pa.Table:
    """Mark segments that share an anchor, keeping one unmarked record per anchor to match against other batches."""
    marked = records["marked"].to_numpy().copy()
    keys = records["key"].to_numpy()
    pending = np.flatnonzero(~marked)
    pending = pending[np.argsort(keys[pending])]
    is_group_start = arrays.run_start_mask(keys[pending])
    marked[pending[~(is_group_start & np.roll(is_group_start, -1))]] = True
    is_representative = np.zeros(len(records), bool)
    is_representative[pending[is_group_start]] = True
    return pa.concat_tables(
        [
            records.filter(is_representative),
            _merge_marked_ranges(records.filter(marked)),
        ]
    )


def _deduplicate_segments(records: pa.Table) -> pa.Table:
    """Deduplicate segments by content, keeping those with the smallest document id and marking the rest."""
    marked = records["marked"].to_numpy()
    pending = records.filter(~marked)
    content_ids = _numbered(pending["text"])
    doc_id = pending["doc_id"].to_numpy()
    min_doc_id = np.full(len(content_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, content_ids, doc_id)
    is_duplicate = doc_id > min_doc_id[content_ids]

    ranges = (
        pending.select(_RANGE_COLUMNS)
        .append_column("row", pa.array(np.arange(len(pending))))
        .filter(~is_duplicate)
    )
    unique_rows = ranges.group_by(_RANGE_COLUMNS, use_threads=False).aggregate(
        [("row", "min")]
    )["row_min"]
    marked_ranges = pa.concat_tables(
        [
            records.select(_RANGE_COLUMNS).filter(marked),
            pending.select(_RANGE_COLUMNS).filter(is_duplicate),
        ]
    )
    return pa.concat_tables(
        [pending.take(unique_rows), _merge_marked_ranges(marked_ranges)],
        promote_options="default",
    )


def _windows_at(
    segments: pa.Table,
    offsets: np.ndarray,
    firsts: np.ndarray,
    length: int,
    **extra_columns,
) -> pa.Table:
    """Build records for the windows starting at positions ``firsts`` in the concatenated segment bytes."""
    row = np.searchsorted(offsets, firsts, "right") - 1
    start = firsts - offsets[row] + segments["start"].to_numpy()[row]
    return _build_range_records(
        segments, row, start, np.full(len(row), length), **extra_columns
    )


def _split_skewed_segments(
    batches: Iterable[pa.RecordBatch], length: int, crowded_slots: Broadcast
) -> Iterator[pa.Table]:
    """Yield segments with their text, splitting those with hot anchors into single windows keyed by content hash."""
    is_hot_slot = np.zeros(_SLOT_MASK + 1, bool)
    is_hot_slot[crowded_slots.value] = True
    for records in _extract_segments(batches, length, with_bytes=True):
        is_hot = is_hot_slot[records["key"].to_numpy() & _SLOT_MASK]
        yield records.filter(~is_hot)
        if is_hot.any():
            records = records.filter(is_hot)
            data, offsets = arrays.flat_bytes(records["text"])
            starts = arrays.concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
            key = np.zeros(len(starts), np.uint64)
            for offset in (
                *range(0, length - GRAM_BYTES, GRAM_BYTES),
                length - GRAM_BYTES,
            ):
                key = arrays.mix64(
                    key + arrays.sliding_int_view(data, "<u8")[starts + offset]
                )
            key = key.view(np.int64)
            windows = np.lib.stride_tricks.sliding_window_view(data, length)[starts]
            text = arrays.binary_column(
                windows.ravel(), np.arange(len(starts) + 1) * length
            )
            yield _windows_at(
                records,
                offsets,
                starts,
                length,
                key=key,
                marked=np.zeros(len(key), bool),
                text=text,
            )


def _shared_segments(bucket: pa.Table) -> Iterator[pa.Table]:
    combined = _combine_by_anchor(bucket)
    yield combined.filter(combined["marked"]).select(_RANGE_COLUMNS)


def _filter_shared_keys(segments: pa.Table) -> pa.Table:
    """Sort segments by key and drop keys with only one document id, as they cannot produce duplicates."""
    sorted_segments = segments.sort_by("key")
    is_group_start = arrays.run_start_mask(sorted_segments["key"].to_numpy())
    group = np.cumsum(is_group_start) - 1
    doc_id_changed = (
        arrays.run_start_mask(sorted_segments["doc_id"].to_numpy()) & ~is_group_start
    )
    return sorted_segments.filter(np.bincount(group, doc_id_changed)[group] > 0)


def _repeated_windows(bucket: pa.Table, length: int) -> Iterator[pa.Table]:
    deduplicated = _deduplicate_segments(bucket)
    yield deduplicated.filter(deduplicated["marked"]).select(_RANGE_COLUMNS)
    pending = _filter_shared_keys(
        deduplicated.filter(pc.invert(deduplicated["marked"]))
    )
    group_offsets = np.append(
        np.flatnonzero(arrays.run_start_mask(pending["key"].to_numpy())), len(pending)
    )
    for start, end in arrays.chunk_ranges(
        arrays.lengths_to_offsets(pending["size"].to_numpy())[group_offsets],
        _SORT_BATCH_BYTES,
    ):
        chunk = pending[group_offsets[start] : group_offsets[end]]
        data, offsets = arrays.flat_bytes(chunk["text"])
        yield _windows_at(
            chunk,
            offsets,
            later_occurrences(data, offsets, chunk["doc_id"].to_numpy(), length),
            length,
        )


def _iter_buckets(
    batches: Iterable[pa.RecordBatch], key: str, limit: int, key_mask: int = -1
) -> Iterator[pa.Table]:
    """Yield buckets of about ``limit`` bytes without splitting a key. Rows must be sorted by ``key & key_mask``."""
    buffered = []
    for rows in arrays.coalesce_tables((pa.table(batch) for batch in batches), limit):
        keys = rows[key].to_numpy() & key_mask
        if last_run_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_tables([*buffered, rows[:last_run_start]]).combine_chunks()
            buffered = []
        buffered.append(rows[last_run_start:])
    if buffered:
        yield pa.concat_tables(buffered).combine_chunks()


def _span_lists(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for ranges in map(
        _merge_marked_ranges, _iter_buckets(batches, "digest", limit, _SORT_KEY_MASK)
    ):
        start = ranges["start"].to_numpy()
        spans = pa.StructArray.from_arrays(
            [start, start + ranges["size"].to_numpy()], ["start", "end"]
        )
        doc_starts = np.flatnonzero(arrays.run_start_mask(_document_indices(ranges)))
        spans_per_doc = arrays.list_column(spans, np.append(doc_starts, len(ranges)))
        yield from ranges.select(["doc_id", "digest"]).take(doc_starts).append_column(
            "spans", spans_per_doc
        ).to_batches()
    # Spark reuses Python workers across jobs, so release the bucket memory they would otherwise retain.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _split_and_combine(
    fragments: DataFrame, cut: Callable, combine: Callable, schema: str
) -> DataFrame:
    """Split text fragments into records with ``cut``, then pre-aggregate them map-side with ``combine``.

    The combined output depends on which records share a batch. A retried task must emit the same rows as the
    original attempt, so each partition is first sorted into a deterministic order.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in arrays.coalesce_tables(cut(batches), _COMBINE_BATCH_BYTES):
            yield from combine(records).to_batches()

    return fragments.sortWithinPartitions("digest", "doc_id", "start").mapInArrow(
        process_partition, schema
    )


def _marked_spans(
    records: DataFrame, judge: Callable, record_bytes: int, layout: PartitionConfig
) -> DataFrame:
    """Shuffle records by key, apply ``judge`` to each bucket, and materialize the marked spans per document."""
    limit = layout.bucket_bytes
    n_partitions = max(
        get_shuffle_partitions(records.sparkSession),
        min(record_bytes // limit + 1, _MAX_PARTITIONS),
    )

    def find_marked_ranges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        marked_ranges = (
            ranges
            for bucket in _iter_buckets(batches, "key", limit, _SORT_KEY_MASK)
            for ranges in judge(bucket)
        )
        for ranges in arrays.coalesce_tables(marked_ranges, _COMBINE_BATCH_BYTES):
            yield from _merge_marked_ranges(ranges).select(_RANGE_COLUMNS).to_batches()

    def repartition_and_sort(rows: DataFrame, key: str) -> DataFrame:
        return rows.repartition(n_partitions, key).sortWithinPartitions(
            col(key).bitwiseAND(_SORT_KEY_MASK)
        )

    by_document = repartition_and_sort(
        repartition_and_sort(records, "key").mapInArrow(
            find_marked_ranges, _MARKS_SCHEMA
        ),
        "digest",
    )
    schema = f"doc_id bigint, digest bigint, spans {_SPAN_LIST_TYPE}"
    return corpus.settle(
        by_document.mapInArrow(partial(_span_lists, limit=limit), schema)
    )


def _estimate_hot_slots(fragments: DataFrame, length: int, crowd: int) -> np.ndarray:
    """Estimate which anchors have too many distinct segments for one task. A miss only affects load balancing.

    Segments are sampled individually by a hash of their position, so a hot anchor is detected even if it occurs
    in only a few documents.
    """
    one_in = max(1, crowd // _HOT_KEY_SAMPLE_HITS)

    def sample_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _extract_segments(
            batches, length, with_bytes=True, one_in=one_in
        ):
            yield from records.select(["key", "text"]).to_batches()

    sample = fragments.mapInArrow(sample_segments, "key bigint, text binary")
    distinct_counts = sample.groupBy("key").agg(
        count_distinct(xxhash64("text")).alias("contexts")
    )
    hot_slots = distinct_counts.filter(col("contexts") * one_in >= crowd).select(
        col("key").bitwiseAND(_SLOT_MASK).cast("int")
    )
    return hot_slots.distinct().toArrow().column(0).to_numpy()


def _slice(data: Column, start: Column, end: Column) -> Column:
    return substring(data, start + 1, end - start)


def repeated_spans(
    docs: DataFrame, length: int = 50, layout: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Find substrings of at least ``length`` bytes that also occur in a document with a smaller id.

    Returns ``doc_id``, ``digest`` and ``spans`` for each affected document. The spans are sorted, maximal ranges of
    duplicated UTF-8 bytes, from ``start`` (inclusive) to ``end`` (exclusive).
    """
    if length < GRAM_BYTES:
        raise ValueError(f"length must be at least {GRAM_BYTES}, got {length}")
    keyed_docs = corpus.select_keyed_texts(docs).filter("doc_id IS NOT NULL")
    full_texts = keyed_docs.withColumn("start", lit(0))
    n_bytes = keyed_docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    split_segments = partial(_extract_segments, length=length, with_bytes=False)
    anchors = _split_and_combine(
        full_texts, split_segments, _combine_by_anchor, _ANCHORS_SCHEMA
    )
    candidates = _marked_spans(
        anchors, _shared_segments, n_bytes * _ANCHOR_GROWTH, layout
    )

    def extract_fragments(data: Column) -> Column:
        def build_fragment(span: Column) -> Column:
            return struct(
                span["start"].alias("start"),
                _slice(data, span["start"], span["end"]).alias("text"),
            )

        return transform("found.spans", build_fragment)

    candidate_docs = corpus.join_as_struct(
        keyed_docs.drop("digest"), candidates, "found", "inner"
    )
    # Materialize the fragments to free the full-text shuffle data before the segment shuffle starts.
    fragment_columns = inline(corpus.let(col("text").cast("binary"), extract_fragments))
    fragments = corpus.settle(
        candidate_docs.select("doc_id", "found.digest", fragment_columns)
    )
    n_bytes = (
        candidates.select(inline("spans"))
        .agg(F.sum(col("end") - col("start")))
        .first()[0]
        or 0
    )
    hot_slots_broadcast = docs.sparkSession.sparkContext.broadcast(
        _estimate_hot_slots(fragments, length, layout.crowd)
    )
    split_segments = partial(
        _split_skewed_segments, length=length, crowded_slots=hot_slots_broadcast
    )
    find_duplicates = partial(_repeated_windows, length=length)
    segments = _split_and_combine(
        fragments, split_segments, _deduplicate_segments, _SEGMENTS_SCHEMA
    )
    return _marked_spans(segments, find_duplicates, n_bytes * _STRETCH_GROWTH, layout)


def _parts_outside_spans(data: Column, spans: Column) -> Column:
    """Return the substrings outside the spans. They are valid UTF-8 if the spans align with character boundaries."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(F.length(data)))
    return zip_with(
        starts, ends, lambda start, end: _slice(data, start, end).cast("string")
    )


def _join_with_spaces(parts: Column) -> Column:
    """Concatenate the parts, inserting a space at each boundary that has no whitespace on either side."""

    def concat_parts(non_empty_parts: Column) -> Column:
        def add_separator(part: Column, index: Column) -> Column:
            boundary_chars = concat(
                right(get(non_empty_parts, index - 1), lit(1)), left(part, lit(1))
            )
            return when(~boundary_chars.rlike(r"\s"), concat(lit(" "), part)).otherwise(
                part
            )

        return concat_ws("", transform(non_empty_parts, add_separator))

    return corpus.let(array_remove(parts, ""), concat_parts)


def _align_spans_to_characters(data: Column, spans: Column) -> Column:
    """Shrink the spans to UTF-8 character boundaries."""

    def find_boundary(position: Column, step: int) -> Column:
        def is_continuation_byte(offset: Column) -> Column:
            return _slice(data, offset, offset + 1).between(lit(b"\x80"), lit(b"\xbf"))

        return coalesce(
            *[
                when(~is_continuation_byte(position + n * step), position + n * step)
                for n in range(3)
            ],
            position + 3 * step,
        )

    def align_span(span: Column) -> Column:
        return struct(
            find_boundary(span["start"], 1).alias("start"),
            find_boundary(span["end"], -1).alias("end"),
        )

    return transform(spans, align_span)


def deduplicate_bytes(
    docs: DataFrame, length: int = 50, layout: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte is removed if it is part of a substring of ``length`` bytes that also occurs in a document with a smaller
    id. Matches are evaluated against the original input and never cross documents. Repeats within one id are ignored.
    Null text is treated as empty, long texts are not truncated, and duplicate rows each get the same result. Rows
    with a null id keep all their bytes and are excluded from matching. Empty input returns no rows.
    """
    docs_with_spans = corpus.join_as_struct(
        corpus.texts(docs), repeated_spans(docs, length, layout), "found"
    )
    spans = coalesce("found.spans", array().cast(_SPAN_LIST_TYPE))
    deduplicated_text = corpus.let(
        col("text").cast("binary"),
        lambda data: concat_ws("", _parts_outside_spans(data, spans)),
    )
    n_bytes = octet_length("text").cast("bigint")
    return docs_with_spans.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        spans.alias("spans"),
        deduplicated_text.cast("binary").alias("kept"),
    )


def remove_repeats(
    docs: DataFrame, length: int = 50, layout: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Remove the duplicate passages defined by ``deduplicate_bytes``, preserving all document columns.

    A character is removed only if all its bytes are duplicated, so texts remain valid UTF-8. A space is inserted
    where a removal would merge two words or numbers. Documents whose entire text is removed are dropped. Documents
    without duplicates, including those with null or empty text, are unchanged.
    """
    temp_column = corpus.unique_column_name(docs, "found")
    spans = col(temp_column)["spans"]
    text = col("text").cast("string")
    retained_parts = corpus.let(
        text.cast("binary"),
        lambda data: _parts_outside_spans(
            data, _align_spans_to_characters(data, spans)
        ),
    )
    first_span = get(spans, 0)
    docs_with_spans = corpus.join_as_struct(
        docs, repeated_spans(docs, length, layout), temp_column
    )
    retained_docs = docs_with_spans.filter(
        spans.isNull() | (first_span["end"] - first_span["start"] < octet_length(text))
    )
    return retained_docs.withColumn(
        "text", when(spans.isNull(), text).otherwise(_join_with_spaces(retained_parts))
    ).drop(temp_column)
