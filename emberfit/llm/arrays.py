"""Conversions between Arrow columns and flat NumPy arrays within a task.

Variable-length values are stored as one flat array plus *offsets*: value ``k`` spans ``offsets[k]`` to
``offsets[k + 1]``.
"""

import array
import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_MAX_CACHE_BYTES = 5 << 20

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finalizer constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers bijectively to uniformly distributed uint64 values using the SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _SPLITMIX):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert value lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent value for each element of the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and every element that differs from its predecessor."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def chunk_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split values into ``(start, end)`` ranges. Only its last value can take a range over ``limit`` elements."""
    starts = np.flatnonzero(run_start_mask(offsets[:-1] // limit))
    return itertools.pairwise([*starts.tolist(), len(offsets) - 1])


def flat_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, which must not contain nulls."""
    column = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ).cast(pa.large_binary())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column without copying the bytes. Inverse of ``flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from a flat array and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_int_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of the integer starting at each byte offset where a complete one fits."""
    count = len(data) - np.dtype(dtype).itemsize + 1
    return np.ndarray(count, dtype, data, strides=1)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``limit`` bytes or elements of ``column``, to bound memory usage."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        for start, end in chunk_ranges(
            lengths_to_offsets(length_fn(batch[column]).fill_null(0).to_numpy()), limit
        ):
            yield batch.slice(start, end - start)


def coalesce_tables(tables: Iterable[pa.Table], limit: int) -> Iterator[pa.Table]:
    """Concatenate consecutive tables into tables of about ``limit`` bytes, skipping empty ones."""
    buffered, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffered.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= limit:
            combined = pa.concat_tables(buffered).combine_chunks()
            buffered = []
            buffered_bytes = 0
            yield combined
    if buffered:
        yield pa.concat_tables(buffered).combine_chunks()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Return the words as bytes, with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary())
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


class CachedRunEncoder:
    """Encodes texts that were split into byte runs, calling ``encode_run`` only on a cache miss."""

    def __init__(self, encode_run: Callable[[bytes], Iterable[int]]):
        self._encode_run = encode_run
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def _remember(self, run: bytes) -> bytes:
        self._known_bytes += len(run)
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, len(run)
        packed = self._known[run] = array.array("I", self._encode_run(run)).tobytes()
        return packed

    def encode(
        self, runs: pa.Array, run_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode runs with per-text offsets into a flat array of token ids with per-text offsets."""
        dict_array = runs.dictionary_encode()
        encoded_runs = [
            self._known.get(run) or self._remember(run)
            for run in dict_array.dictionary.to_numpy(False)
        ]
        data, offsets = flat_bytes(
            pa.array(encoded_runs, pa.large_binary()).take(dict_array.indices)
        )
        return data.view(np.uint32), offsets[run_offsets] // 4
