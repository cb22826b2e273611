"""A hierarchical index for Hamming distance search over Gray-ordered fingerprints (based on Tang et al., EDBT 2015).

Fingerprints that are adjacent in Gray order share many bits. Each internal node covers a few adjacent children
and stores the bits common to all fingerprints in its subtree, so every bit is stored and compared only once on
a root-to-leaf path. A search accumulates the Hamming distance as it descends and prunes a subtree as soon as
the distance exceeds the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from emberfit.llm.arrays import concat_ranges, run_start_mask

_FAN_OUT = 4
_VISITS_AT_ONCE = 1 << 16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


@dataclass
class _Level:
    """One tree level: each node's bit pattern, bit mask, last leaf index and child offsets."""

    pattern: np.ndarray
    mask: np.ndarray
    last_leaf: np.ndarray
    children: np.ndarray | None = None


class GrayIndex:
    """An index with one tree per group of unsigned fingerprints. Ids in ``groups`` must be contiguous from 0."""

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray):
        order = np.lexsort((gray_rank(fingerprints), groups))
        self.fingerprints = fingerprints[order]
        self._groups = groups[order]
        level = _Level(
            self.fingerprints, ~np.zeros(len(order), np.uint64), np.arange(len(order))
        )
        self._levels = [level]
        groups = self._groups
        while not (is_group_start := run_start_mask(groups)).all():
            indices = np.arange(len(groups))
            child_starts = np.flatnonzero(
                (indices - np.maximum.accumulate(indices * is_group_start)) % _FAN_OUT
                == 0
            )
            common_ones = np.bitwise_and.reduceat(
                level.pattern & level.mask, child_starts
            )
            common_zeros = np.bitwise_and.reduceat(
                ~level.pattern & level.mask, child_starts
            )
            child_offsets = np.append(child_starts, len(groups))
            level.mask = level.mask & ~np.repeat(
                common_ones | common_zeros, np.diff(child_offsets)
            )
            level = _Level(
                common_ones,
                common_ones | common_zeros,
                level.last_leaf[child_offsets[1:] - 1],
                child_offsets,
            )
            self._levels.append(level)
            groups = groups[child_starts]

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield same-group pairs within ``max_distance`` as indices into ``fingerprints``, in bounded-size batches."""
        count = len(self.fingerprints)
        distance_budgets = np.full(count, max_distance, np.int8)
        return self._search(
            len(self._levels) - 1, np.arange(count), self._groups, distance_budgets
        )

    def _search(
        self,
        height: int,
        queries: np.ndarray,
        nodes: np.ndarray,
        distance_budgets: np.ndarray,
    ):
        level = self._levels[height]
        for start in range(0, len(queries), _VISITS_AT_ONCE):
            query, node, budget = (
                column[start : start + _VISITS_AT_ONCE]
                for column in (queries, nodes, distance_budgets)
            )
            distances = np.bitwise_count(
                (self.fingerprints[query] ^ level.pattern[node]) & level.mask[node]
            )
            budget = budget - distances.view(np.int8)
            is_candidate = (budget >= 0) & (level.last_leaf[node] > query)
            query = query[is_candidate]
            node = node[is_candidate]
            budget = budget[is_candidate]
            if level.children is None:
                yield query, node
            else:
                first_child = level.children[node]
                count = level.children[node + 1] - first_child
                yield from self._search(
                    height - 1,
                    query.repeat(count),
                    concat_ranges(first_child, count),
                    budget.repeat(count),
                )
