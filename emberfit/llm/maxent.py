"""Per-batch NumPy kernels for a hashed maximum-entropy language model with a class-factored softmax.

Each training word, the end-of-text marker and the out-of-vocabulary token has its own *symbol*, used both as history
and as output. Symbols are binned by frequency into ``width`` classes (Goodman, 2001; Mikolov et al., 2011). Classes
with more than ``width`` symbols are recursively split into subclasses (Morin and Bengio, 2005), so the cost per token
is logarithmic in the vocabulary size::

    P(word | history) = P(class | history) * P(subclass | class, history) * ... * P(word | last subclass, history)

Each factor is a softmax over the unigram prior plus one hashed weight row per history feature. With zero weights, the
model reduces to an add-one smoothed unigram model.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from emberfit.llm import arrays

# History lags for each feature: a bigram, a trigram, and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

END = 0
_TOKEN_BATCH_SIZE = 8192
_CACHE_LINE_BYTES = 128


class OutputHierarchy:
    """A class hierarchy over run-length encoded symbols: run k has ``sizes[k]`` symbols, each of mass ``masses[k]``.

    Words ranked by count form one run per distinct count. Only subclasses containing the end of a run or class have a
    non-uniform prior, so no per-word state is stored.
    """

    def __init__(self, sizes: np.ndarray, masses: np.ndarray, width: int):
        self.width = width
        self.n_symbols = int(sizes.sum())
        self._masses = masses
        self._runs = arrays.lengths_to_offsets(sizes)
        self._mass_before = arrays.lengths_to_offsets(sizes * masses)
        self._borders, self._spans = self._bin_classes()
        self._class_prior = self._shares(self._borders)
        last_symbols = np.concatenate([self._runs[1:], self._borders[1:]]) - 1
        self._uneven = [
            self._priors_of(start, span, end)
            for _, start, span, end in self._descend(last_symbols)
        ]

    def mass(self, symbols: np.ndarray) -> np.ndarray:
        """Return the unnormalized probability mass of each symbol."""
        return self._masses[np.searchsorted(self._runs, symbols, "right") - 1]

    def _mass_between(self, boundaries: np.ndarray) -> np.ndarray:
        return np.diff(np.interp(boundaries, self._runs, self._mass_before))

    def _shares(self, boundaries: np.ndarray) -> np.ndarray:
        mass = self._mass_between(boundaries)
        return (mass / mass.sum(axis=-1, keepdims=True)).astype(np.float32)

    def _bin_classes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the class boundaries and, for each class, the number of symbols per child.

        Each class size is the power of ``width`` closest to an equal share of mass. The last class holds the remainder.
        """
        boundaries, spans = [0], []
        for classes_left in range(self.width, 0, -1):
            start, span = boundaries[-1], 1
            while start + span * self.width < self.n_symbols:
                ends = [
                    start + span * self.width,
                    start + span * self.width**2,
                    self.n_symbols,
                ]
                current_mass, expanded_mass, remaining_mass = self._mass_between(
                    np.array([start, *ends])
                ).cumsum()
                if (
                    current_mass * expanded_mass >= (remaining_mass / classes_left) ** 2
                    and classes_left > 1
                ):
                    break
                span *= self.width
            boundaries.append(min(start + span * self.width, self.n_symbols))
            spans.append(span)
        return np.array(boundaries), np.array(spans)

    def _classes(self, symbols: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._borders, symbols, "right") - 1

    def _descend(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the active token indices at each depth, with their subclass starts, child spans and class ends."""
        tokens = np.arange(len(symbols))
        classes = self._classes(symbols)
        start = self._borders[classes]
        span = self._spans[classes]
        end = self._borders[classes + 1]
        while len(tokens):
            yield tokens, start, span, end
            active = np.flatnonzero(span > 1)
            tokens = tokens[active]
            start = start[active]
            span = span[active]
            end = end[active]
            start = start + (symbols[tokens] - start) // span * span
            span = span // self.width

    def _parts(
        self, start: np.ndarray, span: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        return np.minimum(
            start[:, None] + span[:, None] * np.arange(self.width + 1), end[:, None]
        )

    def _priors_of(
        self, start: np.ndarray, span: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct subclass starts and their priors, followed by a uniform fallback prior."""
        start, unique_indices = np.unique(start, return_index=True)
        priors = self._shares(
            self._parts(start, span[unique_indices], end[unique_indices])
        )
        return np.append(start, self.n_symbols), np.vstack(
            [priors, np.full(self.width, 1 / self.width, np.float32)]
        )

    def expected_choices(self) -> np.ndarray:
        """Return the unigram probability of each class and of each child position within a class."""
        mass = self._mass_between(
            self._parts(self._borders[:-1], self._spans, self._borders[1:])
        )
        return (np.stack([mass.sum(axis=1), mass.sum(axis=0)]) / mass.sum()).astype(
            np.float32
        )

    def choices(
        self, symbols: np.ndarray, within_classes: bool
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the inputs of the class softmax, or of each within-class softmax if ``within_classes`` is set.

        Each tuple holds the token indices, the first candidate symbol for each token, the targets, a table of priors,
        and each token's index into that table.
        """
        if not within_classes:
            zeros = np.zeros_like(symbols)
            yield np.arange(len(symbols)), zeros, self._classes(
                symbols
            ), self._class_prior[None], zeros
            return
        for (tokens, start, span, _), (nonuniform_starts, priors) in zip(
            self._descend(symbols), self._uneven
        ):
            prior_indices = np.searchsorted(nonuniform_starts, start)
            prior_indices[nonuniform_starts[prior_indices] != start] = len(priors) - 1
            yield tokens, start, (
                symbols[tokens] - start
            ) // span, priors, prior_indices


def _feature_keys(history: dict[int, np.ndarray]) -> Iterator[np.ndarray]:
    """Yield a 64-bit hash of each feature's history symbols."""
    for key, feature in zip(arrays.mix64(np.arange(len(FEATURES)) + 1), FEATURES):
        for lag in feature:
            key = arrays.mix64(key + history[lag])
        yield key


def aligned_zeros(*shape: int) -> np.ndarray:
    """Allocate a zeroed, cache-line-aligned float32 array so each weight row spans as few cache lines as possible."""
    buffer = np.zeros(math.prod(shape) + _CACHE_LINE_BYTES, np.float32)
    return buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize :][
        : math.prod(shape)
    ].reshape(shape)


def _fetch(table: np.ndarray, rows: np.ndarray, out: np.ndarray) -> np.ndarray:
    # The indices are already in range; "clip" mode is needed for NumPy to write directly to ``out`` without buffering.
    return table.take(rows, axis=0, out=out, mode="clip")


def _scatter_add_rows(
    table: np.ndarray,
    rows: np.ndarray,
    values: np.ndarray,
    buffer: np.ndarray,
    writers: np.ndarray,
) -> None:
    """Add ``values`` to ``table`` at ``rows``, which may repeat. ``buffer`` and ``writers`` are scratch arrays.

    A vectorized gather, add and scatter of whole rows applies only the last update for a duplicate index. The few lost
    updates are then applied with ``np.add.at``, using a complex view to add two weights at a time.
    """
    row_dtype = np.dtype((np.void, table.strides[0]))
    positions = np.arange(len(rows), dtype=writers.dtype)
    np.add(_fetch(table, rows, buffer), values, out=buffer)
    table.view(row_dtype).put(rows, buffer.view(row_dtype), mode="clip")
    writers.put(rows, positions, mode="clip")
    lost_updates = np.flatnonzero(writers.take(rows) != positions)
    n_pairs = table.shape[1] // 2
    indices = (rows[lost_updates] * n_pairs)[:, None] + np.arange(n_pairs)
    np.add.at(
        table.view(np.complex64).ravel(),
        indices.ravel(),
        values.take(lost_updates, axis=0).view(np.complex64).ravel(),
    )


@dataclass(frozen=True)
class MaxEntModel:
    """A model with ``weights`` of shape (2, hashed rows, width): a class table and a within-class table."""

    outputs: OutputHierarchy
    weights: np.ndarray

    @property
    def width(self) -> int:
        """The number of outputs per softmax."""
        return self.weights.shape[2]

    def _softmaxes(
        self, symbols: np.ndarray, table: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield token indices, weight rows, targets, unnormalized scores and their sums per batch and softmax level."""
        max_lag = max(map(max, FEATURES))
        padded = np.concatenate([np.full(max_lag, END, symbols.dtype), symbols])
        ones = np.ones(self.width, np.float32)
        buffer = aligned_zeros(2, _TOKEN_BATCH_SIZE, self.width)
        # Exponentiate the weights once and multiply them to avoid calling exp for every token.
        exp_weights = np.exp(
            self.weights[table], out=aligned_zeros(*self.weights.shape[1:])
        )
        for offset in range(0, len(symbols), _TOKEN_BATCH_SIZE):
            batch = slice(offset, min(offset + _TOKEN_BATCH_SIZE, len(symbols)))
            history, within_text = {}, True
            for lag in range(1, max_lag + 1):
                history[lag] = (
                    padded[max_lag - lag :][batch].astype(np.uint64) * within_text
                )
                within_text = history[lag] != END
            keys = np.stack(list(_feature_keys(history)))

            levels = self.outputs.choices(
                symbols[batch].astype(np.int64), within_classes=table > 0
            )
            for depth, (tokens, start, targets, priors, prior_indices) in enumerate(
                levels, table
            ):
                hashed = keys.take(tokens, axis=1)
                hashed ^= arrays.mix64(start << 6 | depth)
                hashed *= arrays.GOLDEN_GAMMA
                hashed >>= np.uint64(32)
                hashed *= np.uint64(len(exp_weights))
                hashed >>= np.uint64(32)
                rows, (scores, feature_buffer) = (
                    hashed.view(np.int64),
                    buffer[:, : len(tokens)],
                )
                _fetch(priors, prior_indices, scores)
                for feature_rows in rows:
                    scores *= _fetch(exp_weights, feature_rows, feature_buffer)
                yield offset + tokens, rows, targets, scores, scores @ ones

    def log_probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a flat array of ``END``-terminated texts."""
        log_probs = np.zeros(len(symbols))
        for table in range(len(self.weights)):
            for tokens, _, targets, scores, normalizers in self._softmaxes(
                symbols, table
            ):
                log_probs[tokens] += np.log10(
                    scores.take(np.arange(0, scores.size, self.width) + targets)
                    / normalizers
                )
        return log_probs

    def add_gradient(
        self, symbols: np.ndarray, table: int, gradient: np.ndarray, visits: np.ndarray
    ) -> None:
        """Accumulate one weight table's negative log-likelihood gradient and per-row visit counts in place."""
        buffer = aligned_zeros(_TOKEN_BATCH_SIZE, self.width)
        writers = np.empty(len(gradient), np.int16)
        for _, rows, targets, errors, normalizers in self._softmaxes(symbols, table):
            errors.ravel()[
                np.arange(0, errors.size, self.width) + targets
            ] -= normalizers
            errors *= (1 / normalizers).repeat(self.width).reshape(errors.shape)
            for feature_rows in rows:
                np.add.at(visits, feature_rows, np.float32(1))
                _scatter_add_rows(
                    gradient, feature_rows, errors, buffer[: len(feature_rows)], writers
                )
