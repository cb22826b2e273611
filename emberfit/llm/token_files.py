"""Read and write token ids as compact binary files, ordered by document id.

Token ids are replaced by their corpus-wide frequency rank, most frequent first. Ranks are encoded with Stream VByte,
so the first 256 take one data byte each. Sorting a folder's files by name gives document order. Each file is
self-contained, uses little-endian byte order, and contains:

- a header: the magic bytes ``EMBRTOK1``, the token count of all preceding files, and its document and rank counts;
- one entry per document: its id, an id validity flag, its token count and its data size in bytes;
- the 32-bit token id for each rank;
- the control bytes of all documents, followed by their data bytes.

In DataFrames, a document's ``ids`` are packed into one binary value of little-endian unsigned 32-bit integers.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from emberfit.llm import arrays, corpus, stream_vbyte
from emberfit.llm.pre_tokens import ByteLevelBpe
from emberfit.llm.vocabularies import broadcast_tokenizer_file
from emberfit.settings import require_positive
from emberfit.sources import files, raw_files
from emberfit.workspace import force_evaluation

_MAGIC = b"EMBRTOK1"
_HEADER = np.dtype(
    [("magic", "S8"), ("start", "<i8"), ("n_docs", "<i8"), ("n_ranks", "<i8")]
)
_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("data_bytes", "<u4")]
)
_SUFFIX = ".tokens"
_SUCCESS_MARKER = "_SUCCESS"

# Limit the size of the rank and range tables, which are collected to the driver and broadcast.
ID_LIMIT = 1 << 22
_MAX_RANGES = 1 << 16
_SAMPLES_PER_RANGE = 32

_ID_BATCH_SIZE = 1 << 18


def tokenize(
    docs: DataFrame, tokenizer_path: str, eos_id: int | None = None
) -> DataFrame:
    """Tokenize each row's full text with byte-level BPE, returning ``doc_id`` and ``ids``.

    ``eos_id``, if given, is appended to each document. No other special tokens are added, but one that appears
    literally in a text is encoded as that token. Null text is treated as empty.
    """
    tokenizer = broadcast_tokenizer_file(docs.sparkSession, tokenizer_path)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = None
        for batch in arrays.split_batches(batches):
            bpe = bpe or ByteLevelBpe(tokenizer.value)
            ids, offsets = bpe.encode(batch["text"])
            if eos_id is not None:
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": _pack_token_ids(ids, offsets)}
            )

    return corpus.texts(docs).mapInArrow(encode, "doc_id bigint, ids binary")


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return arrays.binary_column(ids.view(np.uint8), 4 * offsets)


def _unpack_token_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the column's flattened token ids and the token count of each row."""
    data, offsets = arrays.flat_bytes(column)
    if (offsets % 4).any() or data.view("<u4").max(initial=0) >= ID_LIMIT:
        raise ValueError(f"ids must be packed 32-bit integers below {ID_LIMIT}")
    return data.view("<u4"), np.diff(offsets) // 4


def _sample_range_bounds(staged: DataFrame, tokens_per_file: int) -> np.ndarray:
    """Estimate document id bounds for range partitions of about one file each, using a length-weighted sample."""
    weight = col("n_tokens") + 1
    total_weight = staged.agg(F.sum(weight)).first()[0] or 1
    n_ranges = min(-(-total_weight // tokens_per_file), _MAX_RANGES)
    uniform_hash = xxhash64("doc_id", "row") / 2.0**64 + 0.5
    sample = (
        staged.filter(
            uniform_hash < weight * (n_ranges * _SAMPLES_PER_RANGE / total_weight)
        )
        .select("doc_id")
        .toArrow()
    )
    ids = np.sort(sample["doc_id"].drop_null().to_numpy())
    return (
        ids[np.arange(1, n_ranges) * len(ids) // n_ranges]
        if len(ids)
        else np.zeros(n_ranges - 1, np.int64)
    )


def _assign_ranges(batch: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    """Assign each row to a range. Rows whose id spans several ranges are hash-distributed across them.

    Rows with a null id sort last and are distributed across an equal number of additional ranges.
    """
    doc_id = batch["doc_id"].fill_null(0).to_numpy()
    row_hash = arrays.mix64(batch["row"].to_numpy()).view(np.int64)
    first = np.searchsorted(bounds, doc_id)
    last = np.searchsorted(bounds, doc_id, "right")
    n_ranges = len(bounds) + 1
    has_id = batch["doc_id"].is_valid().to_numpy(False)
    return np.where(
        has_id, first + row_hash % (last - first + 1), n_ranges + row_hash % n_ranges
    )


def _compute_token_stats(
    staged: DataFrame, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids by descending frequency (smaller id first on ties) and each range's token offset."""
    n_ranges = 2 * (len(bounds) + 1)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count tokens in a single array: per-range counters first, followed by per-token-id counters."""
        counts = np.zeros(n_ranges + ID_LIMIT, np.int64)
        for batch in arrays.split_batches(batches, "ids"):
            ids, lengths = _unpack_token_ids(batch["ids"])
            np.add.at(counts, _assign_ranges(batch, bounds), lengths)
            id_counts = np.bincount(ids)
            counts[n_ranges : n_ranges + len(id_counts)] += id_counts
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"counter": nonzero_indices, "count": counts[nonzero_indices]}
        )

    totals = (
        staged.mapInArrow(count_partition, "counter bigint, count bigint")
        .groupBy("counter")
        .sum("count")
        .toArrow()
    )
    counter, total = (column.to_numpy() for column in totals.columns)
    is_token_id = counter >= n_ranges
    tokens_per_range = np.zeros(n_ranges, np.int64)
    tokens_per_range[counter[~is_token_id]] = total[~is_token_id]
    ids = counter[is_token_id] - n_ranges
    return ids[np.lexsort((ids, -total[is_token_id]))].astype(
        "<u4"
    ), arrays.lengths_to_offsets(tokens_per_range)


def _encode_file_sections(
    rows: pa.Table, token_offset: int, ids_by_rank: np.ndarray
) -> list[np.ndarray]:
    (control, _), (data, data_offsets) = arrays.flat_bytes(
        rows["control"]
    ), arrays.flat_bytes(rows["data"])
    doc_id = rows["doc_id"]
    fields = [
        doc_id.fill_null(0).to_numpy(),
        doc_id.is_valid().to_numpy(),
        rows["n_tokens"].to_numpy(),
    ]
    entries = np.rec.fromarrays([*fields, np.diff(data_offsets)], _ENTRY)
    header = np.array([(_MAGIC, token_offset, len(rows), len(ids_by_rank))], _HEADER)
    return [
        section.view(np.uint8)
        for section in (header, entries, ids_by_rank, control, data)
    ]


def _split_by_file(
    batches: Iterable[pa.RecordBatch], range_starts: np.ndarray, max_tokens: int
) -> Iterator[tuple]:
    """Split sorted rows into ``(file name, token offset, rows)`` chunks. Oversized ranges span multiple files."""
    current_range = None
    token_offset = 0
    range_size = 0
    for batch in batches:
        range_ids = batch["range"].to_numpy()
        for low, high in itertools.pairwise(
            [*np.flatnonzero(arrays.run_start_mask(range_ids)), len(batch)]
        ):
            if range_ids[low] != current_range:
                current_range = range_ids[low]
                token_offset = range_starts[range_ids[low]]
                range_size = 0
            offsets = arrays.lengths_to_offsets(batch["n_tokens"][low:high].to_numpy())
            file_indices = (
                range_size + offsets[:-1] + np.arange(high - low)
            ) // max_tokens
            for start, end in itertools.pairwise(
                [*np.flatnonzero(arrays.run_start_mask(file_indices)), high - low]
            ):
                yield f"{current_range:06}-{file_indices[start]:06}{_SUFFIX}", token_offset + offsets[
                    start
                ], batch[
                    low + start : low + end
                ]
            token_offset = token_offset + offsets[-1]
            range_size = range_size + offsets[-1] + high - low


def write_token_files(
    tokens: DataFrame, folder: str, file_tokens: int = 1 << 23
) -> None:
    """Write rows of ``doc_id`` and ``ids`` to a new folder, with about ``file_tokens`` tokens per file.

    Null ``ids`` are treated as empty, and documents are never split across files. All rows are written: rows with
    the same id are adjacent in unspecified order, and null ids sort last. Empty input produces a folder with no
    token files. The folder must be on a file system that Arrow can access from the executors, and it cannot be read
    until the write completes.
    """
    require_positive(file_tokens=file_tokens)
    spark = tokens.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    folder = files.qualify_path(spark, folder)
    ids = coalesce("ids", lit(b""))
    columns = {
        "doc_id": corpus.id_column(),
        "ids": ids,
        "n_tokens": shiftright(length(ids), 2).cast("bigint"),
    }
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    staged = corpus.settle(
        tokens.select(*aliased_columns, monotonically_increasing_id().alias("row"))
    )
    bounds = _sample_range_bounds(staged, file_tokens)
    stats_broadcast = spark.sparkContext.broadcast(_compute_token_stats(staged, bounds))

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_by_rank, _ = stats_broadcast.value
        ranks_by_id = np.zeros(ids_by_rank.max(initial=0) + 1, np.uint32)
        ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
        for batch in arrays.split_batches(batches, "ids", 4 * _ID_BATCH_SIZE):
            token_ids, counts = _unpack_token_ids(batch["ids"])
            control, data, data_offsets = stream_vbyte.encode(
                ranks_by_id.take(token_ids), counts
            )
            yield pa.record_batch(
                {
                    "range": _assign_ranges(batch, bounds).astype(np.int32),
                    **{name: batch[name] for name in ("doc_id", "row", "n_tokens")},
                    "control": arrays.binary_column(
                        control, stream_vbyte.control_offsets(counts)
                    ),
                    "data": arrays.binary_column(data, data_offsets),
                }
            )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_by_rank, range_starts = stats_broadcast.value
        for name, chunks in itertools.groupby(
            _split_by_file(batches, range_starts, 2 * file_tokens),
            lambda chunk: chunk[0],
        ):
            _, starts, rows = zip(*chunks)
            raw_files.write_file_atomically(
                folder,
                name,
                _encode_file_sections(
                    pa.Table.from_batches(rows), starts[0], ids_by_rank
                ),
            )
            yield pa.record_batch({"name": [name]})

    schema = "range int, doc_id bigint, row bigint, n_tokens bigint, control binary, data binary"
    by_range = staged.mapInArrow(compress, schema).repartitionById(
        len(bounds) + 1, col("range") % (len(bounds) + 1)
    )
    force_evaluation(
        by_range.sortWithinPartitions("range", "doc_id", "row").mapInArrow(
            write_partition, "name string"
        )
    )
    files.create_marker(spark, f"{folder}/{_SUCCESS_MARKER}")


def _decode_documents(content: np.ndarray) -> Iterator[pa.RecordBatch]:
    if len(content) < _HEADER.itemsize or content[: len(_MAGIC)].tobytes() != _MAGIC:
        raise ValueError("not a token file")
    _, token_offset, n_docs, n_ranks = content[: _HEADER.itemsize].view(_HEADER)[0]
    _, entries, rank_table, streams = np.split(
        content, np.cumsum([_HEADER.itemsize, n_docs * _ENTRY.itemsize, 4 * n_ranks])
    )
    entries = entries.view(_ENTRY)
    ids_by_rank = rank_table.copy().view("<u4")
    counts = entries["n_tokens"].astype(np.int64)
    offsets = arrays.lengths_to_offsets(counts)
    control_offsets = stream_vbyte.control_offsets(counts)
    data_offsets = control_offsets[-1] + arrays.lengths_to_offsets(
        entries["data_bytes"].astype(np.int64)
    )
    if len(entries) != n_docs or data_offsets[-1] != len(streams):
        raise ValueError("a token file is not as long as its header says")
    doc_id = pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
    for low, high in arrays.chunk_ranges(offsets, _ID_BATCH_SIZE):
        control = streams[control_offsets[low] : control_offsets[high]]
        ranks = stream_vbyte.decode(
            control, streams[data_offsets[low] : data_offsets[high]], counts[low:high]
        )
        ids = _pack_token_ids(
            ids_by_rank.take(ranks), offsets[low : high + 1] - offsets[low]
        )
        columns = [
            doc_id[low:high],
            token_offset + offsets[low:high],
            counts[low:high],
            ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``."""
    if not files.exists(spark, f"{folder}/{_SUCCESS_MARKER}"):
        raise FileNotFoundError(f"{folder} is not a complete folder of token files")

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield from _decode_documents(
                    np.frombuffer(content.as_buffer(), np.uint8)
                )

    contents = spark.read.load(
        folder, "binaryFile", pathGlobFilter=f"*{_SUFFIX}"
    ).select("content")
    return contents.mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
