"""Bounded-depth suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from emberfit.llm.arrays import (
    sliding_int_view,
    parent_indices,
    chunk_ranges,
    run_start_mask,
)

GRAM_BYTES = 8
_SUFFIXES_REFINED_TOGETHER = 1 << 14


def _qgrams(data: np.ndarray) -> np.ndarray:
    """Encode the q-gram at each byte offset as an integer that preserves lexicographic order."""
    return sliding_int_view(
        np.concatenate([data, np.zeros(GRAM_BYTES - 1, np.uint8)]), ">u8"
    ).astype(np.uint64)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of non-empty ``data``, sorted by at least the first ``depth`` bytes of each suffix.

    Suffixes are bucketed by their first q-gram, and each has a pointer to its bucket. A bucket whose suffixes share
    a prefix up to some offset is sorted by the pointers at that offset, and its sub-buckets are refined in turn.
    Pointers are updated in place, so later buckets benefit from all earlier refinements.
    """
    grams = _qgrams(data)
    suffixes = np.argsort(grams)
    pointers = np.zeros(len(data) + depth, np.int64)

    def split_buckets(positions: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
        """Update the bucket pointers of the suffixes at ``positions`` and return the positions that are still tied."""
        is_bucket_start = run_start_mask(sorted_keys)
        pointers[suffixes[positions]] = (
            np.maximum.accumulate(positions * is_bucket_start) + 1
        )
        return positions[~(is_bucket_start & np.append(is_bucket_start[1:], True))]

    tied_positions = split_buckets(np.arange(len(data)), grams[suffixes])
    bucket_offsets = np.append(
        np.flatnonzero(run_start_mask(pointers[suffixes[tied_positions]])),
        len(tied_positions),
    )
    for start, end in chunk_ranges(bucket_offsets, _SUFFIXES_REFINED_TOGETHER):
        positions, offset = (
            tied_positions[bucket_offsets[start] : bucket_offsets[end]],
            GRAM_BYTES,
        )
        while len(positions) and offset < depth:
            tied_suffixes = suffixes[positions]
            keys = pointers[tied_suffixes] << 32 | pointers[tied_suffixes + offset]
            order = np.argsort(keys)
            suffixes[positions] = tied_suffixes[order]
            positions, offset = (
                split_buckets(positions, keys[order]),
                offset + GRAM_BYTES,
            )
    return suffixes


def later_occurrences(
    data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray, length: int
) -> np.ndarray:
    """Return the start offsets of substrings of ``length`` bytes that also occur in a text with a smaller rank.

    Substrings never cross text boundaries.
    """
    text_indices = parent_indices(offsets)
    suffixes = build_suffix_array(data, length)
    starts = suffixes[
        (np.arange(length, len(data) + length) <= offsets[1:][text_indices])[suffixes]
    ]

    grams = sliding_int_view(data, "<u8")
    is_group_start = np.zeros(len(starts), bool)
    for offset in (*range(0, length - GRAM_BYTES, GRAM_BYTES), length - GRAM_BYTES):
        is_group_start |= run_start_mask(grams[starts + offset])
    rank = ranks[text_indices[starts]]
    return starts[
        rank
        > np.minimum.reduceat(rank, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    ]
