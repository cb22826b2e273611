"""A classifier that reads a text in overlapping windows and judges it by the worst one.

A word enters the network of ``gru`` as its own embedding beside the pooled embeddings of its character n-grams, so
unseen spellings are still understood. Labels belong to whole texts, so each step of training scores all windows of
its texts and learns from the worst of each.
"""

import dataclasses
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberfit.llm import arrays, gru
from emberfit.settings import ADAM_BETA1, ADAM_BETA2, ADAM_EPSILON, require_positive

_GRAM_BYTES = (4, 6)
_WORD_SEPARATOR_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
)

SLICE_BYTES = 2 << 20
_WORDS_PER_BATCH = 1 << 15
_WINDOWS_PER_BATCH = 512

# Only words and n-grams found in a few texts get an embedding.
_MIN_DOC_FREQUENCY = 3


@dataclass(frozen=True)
class ToxicityConfig:
    """The network's sizes, its windows in words, and how it is trained."""

    embedding_size: int = 8
    hidden_size: int = 12
    window: int = 32
    stride: int = 24
    steps: int = 200
    batch_texts: int = 24
    rate: float = 0.02
    embedding_rate: float = 0.3
    seed: int = 1

    def __post_init__(self):
        require_positive(
            **{
                name: value
                for name, value in dataclasses.asdict(self).items()
                if name != "seed"
            }
        )
        if self.stride > self.window:
            raise ValueError("a stride longer than the window would skip words")


@dataclass(frozen=True)
class _Bags:
    """For each of several items, a list of values."""

    values: np.ndarray
    offsets: np.ndarray

    def take(self, items: np.ndarray) -> "_Bags":
        sizes = self.offsets[items + 1] - self.offsets[items]
        return _Bags(
            self.values[arrays.concat_ranges(self.offsets[items], sizes)],
            arrays.lengths_to_offsets(sizes),
        )

    def renumbered(self, values: np.ndarray) -> "_Bags":
        """The same lists with other values, less the negative ones."""
        return _Bags(
            values[values >= 0], arrays.lengths_to_offsets(values >= 0)[self.offsets]
        )


def _lookup_feature_indices(
    features: np.ndarray | pa.Array, known: pa.Array
) -> np.ndarray:
    return pc.index_in(pa.array(features), known).fill_null(-1).to_numpy()


def _tokenize_words(texts: pa.Array) -> tuple[_Bags, pa.Array]:
    """The numbers of each text's words, and the distinct words. Words are runs of letters and digits."""
    data, offsets = arrays.flat_bytes(pc.utf8_lower(texts))
    spaced = np.frombuffer(data.tobytes().translate(_WORD_SEPARATOR_TABLE), np.uint8)
    words, first_words = arrays.split_words(
        arrays.binary_column(spaced, offsets).view(pa.string())
    )
    words = words.dictionary_encode()
    return _Bags(words.indices.to_numpy(), first_words), words.dictionary


def _extract_features(words: pa.Array) -> list[_Bags]:
    """For each word its own hash, and its character n-grams."""
    data, offsets = arrays.flat_bytes(
        pc.binary_join_element_wise(b"<", words, b">", b"")
    )
    n_starts = np.diff(offsets) - 2
    starts = arrays.concat_ranges(offsets[:-1], n_starts)
    first_starts = arrays.lengths_to_offsets(n_starts)
    following = arrays.sliding_int_view(np.append(data, np.zeros(8, np.uint8)), "<i8")[
        starts
    ]
    remaining = offsets[1:].repeat(n_starts) - starts
    grams = np.column_stack(
        [following & (1 << 8 * np.minimum(size, remaining)) - 1 for size in _GRAM_BYTES]
    )
    hashes = np.add.reduceat(
        arrays.mix64(grams[:, -1] + (remaining << 48)), first_starts[:-1]
    ).view(np.int64)
    return [
        _Bags(hashes, np.arange(len(hashes) + 1)),
        _Bags(grams.ravel(), len(_GRAM_BYTES) * first_starts),
    ]


def _numbered(parts: Iterable[tuple[_Bags, pa.Array]]) -> tuple[_Bags, pa.Array]:
    """Join bags of numbers that each refer to their own distinct values. Reading in parts keeps memory low."""
    chunks, sizes = [], []
    for bags, distinct in parts:
        chunks.append(pa.DictionaryArray.from_arrays(bags.values, distinct))
        sizes.append(np.diff(bags.offsets))
    joined = pa.chunked_array(chunks).unify_dictionaries().combine_chunks()
    return (
        _Bags(
            joined.indices.to_numpy(), arrays.lengths_to_offsets(np.concatenate(sizes))
        ),
        joined.dictionary,
    )


def _index_features(words: pa.Array, kind: int) -> tuple[_Bags, pa.Array]:
    def of_some(low: int) -> tuple[_Bags, pa.Array]:
        bags = _extract_features(words[low : low + _WORDS_PER_BATCH])[kind]
        coded = pa.array(bags.values).dictionary_encode()
        return _Bags(coded.indices.to_numpy(), bags.offsets), coded.dictionary

    return _numbered(map(of_some, range(0, len(words) + 1, _WORDS_PER_BATCH)))


@dataclass
class ToxicityModel:
    """For words and for n-grams the ``known`` ones and their ``embeddings``, plus the network's ``weights``."""

    design: ToxicityConfig
    known: list[pa.Array]
    embeddings: list[np.ndarray]
    weights: gru.Weights

    def _vectors(self, entries: list[_Bags]) -> np.ndarray:
        """A column of inputs for each word, and a last one of zeros that pads short texts."""
        rows = []
        for bags, table in zip(entries, self.embeddings):
            word, sizes = arrays.parent_indices(bags.offsets), np.append(
                np.diff(bags.offsets), 0
            )
            scale = np.maximum(sizes, 1) ** -0.5
            rows += [
                np.bincount(word, values, len(sizes)) * scale
                for values in table.take(bags.values, axis=0).T
            ]
        return np.array(rows, np.float32)

    def _worst_windows(
        self, texts: _Bags, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score all windows. Returns each text's highest logit and, as a column, the words of that window."""
        window = self.design.window
        stride = self.design.stride
        last_start = np.maximum(np.diff(texts.offsets) - window, 0)
        firsts = arrays.lengths_to_offsets(-(-last_start // stride) + 1)
        text = arrays.parent_indices(firsts)
        starts = texts.offsets[text] + np.minimum(
            (np.arange(len(text)) - firsts[text]) * stride, last_start[text]
        )
        words = np.append(texts.values, -1)

        def words_of(chosen: np.ndarray | slice) -> np.ndarray:
            places = starts[chosen] + np.arange(window)[:, None]
            return words[np.where(places < texts.offsets[text[chosen] + 1], places, -1)]

        portions = [
            slice(low, low + _WINDOWS_PER_BATCH)
            for low in range(0, len(text), _WINDOWS_PER_BATCH)
        ]
        inputs = (
            vectors.take(words_of(portion), axis=1).swapaxes(0, 1)
            for portion in portions
        )
        logits = np.concatenate(
            [gru.ForwardPass(self.weights, portion).logits for portion in inputs]
        )
        worst = np.lexsort((-logits, text))[firsts[:-1]]
        return logits[worst], words_of(worst)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """For each of one or more texts, the probability that it is toxic."""
        words, distinct = _tokenize_words(texts)
        entries = [
            bags.renumbered(_lookup_feature_indices(bags.values, own))
            for bags, own in zip(_extract_features(distinct), self.known)
        ]
        logits, _ = self._worst_windows(words, self._vectors(entries))
        return gru.sigmoid(logits.astype(np.float64))

    def _learn_embeddings(
        self, texts: _Bags, entries: list[_Bags], labels: np.ndarray, shares: np.ndarray
    ) -> gru.Weights:
        """Step the embeddings down the texts' weighted cross-entropy, and return its gradient for the network."""
        distinct, renumbered = np.unique(texts.values, return_inverse=True)
        entries = [bags.take(distinct) for bags in entries]
        vectors = self._vectors(entries)
        _, words = self._worst_windows(_Bags(renumbered, texts.offsets), vectors)
        run = gru.ForwardPass(
            self.weights, vectors.take(words, axis=1).swapaxes(0, 1), for_gradient=True
        )
        gradient, d_inputs = run.gradient(
            ((gru.sigmoid(run.logits) - labels) * shares).astype(np.float32)
        )

        d_words = np.split(d_inputs.swapaxes(1, 2)[words >= 0], len(entries), axis=1)
        for bags, table, d_word in zip(entries, self.embeddings, d_words):
            used = bags.take(words[words >= 0])
            sizes = np.diff(used.offsets)
            change = (
                d_word
                * (self.design.embedding_rate * np.maximum(sizes, 1) ** -0.5)[:, None]
            )
            np.subtract.at(
                table, used.values, change.astype(np.float32).repeat(sizes, axis=0)
            )
        return gradient


def _drop_near_duplicates(texts: _Bags) -> np.ndarray:
    """The texts that share at most one of four MinHashes of word triples with earlier ones."""
    seen, originals = set(), []
    for number, words in enumerate(np.split(texts.values, texts.offsets[1:-1])):
        triples = arrays.mix64(
            arrays.mix64(words[:-2].astype(np.int64) << 32 | words[1:-1])
            + words[2:].astype(np.uint64)
        )
        marks = (
            {int(arrays.mix64(triples + np.uint64(k)).min()) for k in range(4)}
            if len(triples)
            else set()
        )
        if len(marks & seen) < 2:
            originals.append(number)
        seen |= marks
    return np.array(originals, np.int64)


def _select_features(
    texts: _Bags, labels: np.ndarray, features: _Bags, distinct: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """The features worth an embedding, and by how much the share of toxic texts surely rises with each."""
    counts = np.zeros((2, len(distinct)))
    for words, label in zip(np.split(texts.values, texts.offsets[1:-1]), labels):
        counts[label][features.take(words).values] += 1
    total = counts.sum(axis=0)
    chosen = np.argsort(-total, kind="stable")[: (total >= _MIN_DOC_FREQUENCY).sum()]
    toxic, total = counts[1, chosen], total[chosen]
    # The lower end of Wilson's interval, at three standard deviations.
    at_least = (toxic + 4.5 - 3 * np.sqrt(toxic * (total - toxic) / total + 2.25)) / (
        total + 9
    )
    return distinct.take(chosen), np.maximum(at_least - labels.mean(), 0)


def _init_model(
    design: ToxicityConfig,
    evidence: list[tuple[pa.Array, np.ndarray]],
    labels: np.ndarray,
) -> ToxicityModel:
    """A model that gives every text the base rate. Its embeddings start out as their evidence."""
    random = np.random.default_rng(design.seed)
    embeddings = [
        np.outer(
            strength / strength.max(initial=0.25),
            random.choice([-1, 1], design.embedding_size),
        ).astype("f4")
        for _, strength in evidence
    ]
    weights = gru.init_weights(
        len(evidence) * design.embedding_size, design.hidden_size, random
    )
    weights["output"] *= 0
    weights["offset"] += np.log(
        (labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9)
    )
    return ToxicityModel(
        design, [features for features, _ in evidence], embeddings, weights
    )


def train(
    texts: pa.Array, labels: np.ndarray, design: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Fit a model to texts labelled 0 or 1. Unless both labels occur, it gives every text the base rate."""
    by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, by_label)):
        return _init_model(
            design, [(pa.array([], pa.int64()), np.empty(0))] * 2, labels
        )

    batches = arrays.split_batches(
        [pa.record_batch({"text": texts})], limit=SLICE_BYTES
    )
    words, distinct = _numbered(_tokenize_words(batch["text"]) for batch in batches)
    features = [_index_features(distinct, kind) for kind in range(2)]
    # Near copies of one toxic text would make all its rare words look guilty.
    originals = _drop_near_duplicates(words)
    evidence = [
        _select_features(words.take(originals), labels[originals], *kind)
        for kind in features
    ]
    model = _init_model(design, evidence, labels)
    entries = [
        bags.renumbered(_lookup_feature_indices(values, known)[bags.values])
        for (bags, values), known in zip(features, model.known)
    ]

    # Both labels fill half of each batch, and are weighted back to their true shares.
    random = np.random.default_rng(design.seed)
    half = -(-design.batch_texts // 2)
    shares = np.repeat(
        [len(members) / len(labels) / half for members in by_label], half
    )
    moments = {
        name: np.zeros((2, *values.shape), np.float32)
        for name, values in model.weights.items()
    }
    for step in range(1, design.steps + 1):
        batch = np.concatenate([random.choice(members, half) for members in by_label])
        decay = min(1, 2 * (1 - (step - 1) / design.steps))
        rate = (
            design.rate * decay * (1 - ADAM_BETA2**step) ** 0.5 / (1 - ADAM_BETA1**step)
        )
        for name, gradient in model._learn_embeddings(
            words.take(batch), entries, labels[batch], shares
        ).items():
            mean, square = moments[name]
            mean += (1 - ADAM_BETA1) * (gradient - mean)
            square += (1 - ADAM_BETA2) * (gradient**2 - square)
            model.weights[name] -= rate * mean / (np.sqrt(square) + ADAM_EPSILON)
    return model
