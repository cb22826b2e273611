"""Distributed training and document scoring for the maximum-entropy language model in ``maxent``.

Training runs one epoch in a few synchronous steps. Documents are assigned to steps by hash. In each step, tasks
accumulate gradients locally, the sparse gradients are tree-aggregated, and the weights are updated by the gradient
divided by the accumulated curvature. The model is therefore independent of partitioning, up to floating-point rounding.
The word-to-symbol mapping stays in a table regardless of vocabulary size.
"""

import dataclasses
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when, zeroifnull

from emberfit.llm import arrays, corpus
from emberfit.llm.maxent import END, MaxEntModel, OutputHierarchy, aligned_zeros
from emberfit.llm.term_sums import (
    FREQUENT_BYTES,
    count_terms,
    map_ranked_texts,
    rank_terms,
)
from emberfit.settings import require_positive
from emberfit.workspace import broadcast

_MAX_WEIGHT_COUNT = 1 << 25
_MAX_ABS_WEIGHT = 8.0

_TOKENS_PER_TASK = 1 << 22
_BLOCK_ROWS = 1 << 12
_ADDED_AT_ONCE = 64
_TASKS_PER_SUM = 8
_NO_STEP = -1
_SYMBOLS_SCHEMA = "doc_id bigint, digest bigint, symbols binary"
_BLOCKS_SCHEMA = "source int, block int, touched binary, values binary"
_SCORES_SCHEMA = """
    doc_id bigint, digest bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double
"""


@dataclass(frozen=True)
class Training:
    """Hyperparameters: softmax size (``width``), ``hashed_rows`` in each of two weight tables, and update settings."""

    width: int = 32
    hashed_rows: int = 1 << 16
    steps: int = 6
    rate: float = 0.7
    damping: float = 4.0

    def __post_init__(self):
        require_positive(**dataclasses.asdict(self))
        if (
            self.width % 2
            or self.width > 254
            or 2 * self.hashed_rows * self.width > _MAX_WEIGHT_COUNT
        ):
            raise ValueError(
                f"width must be even and at most 254, and a model has at most {_MAX_WEIGHT_COUNT} weights"
            )


@dataclass(frozen=True)
class LanguageModel:
    """A materialized vocabulary (``term``, ``count``, ``rank``), training corpus totals, and the context model."""

    vocabulary: DataFrame
    n_texts: int
    n_words: int
    n_distinct_words: int
    context: MaxEntModel


def _oov_symbol(outputs: OutputHierarchy) -> int:
    """Return the symbol for out-of-vocabulary (OOV) words."""
    return outputs.n_symbols - 1


def _sparse_block(source: int, block: int, values: np.ndarray) -> pa.RecordBatch:
    """Serialize a gradient block, omitting rows whose visit count (the last column) is zero."""
    touched = values[:, -1] > 0
    key_columns = {
        name: pa.array([value], pa.int32())
        for name, value in (("source", source), ("block", block))
    }
    return pa.record_batch(
        key_columns
        | {"touched": [touched.tobytes()], "values": [values[touched].tobytes()]}
    )


def _sum_sparse_parts(parts: pa.Table, width: int) -> np.ndarray:
    """Sum the sparse partial gradients of one block into a dense array."""
    total = np.zeros((parts["touched"][0].as_buffer().size, width + 1), np.float32)
    for touched, values in zip(parts["touched"], parts["values"]):
        rows = np.frombuffer(values.as_buffer(), np.float32).reshape(-1, width + 1)
        total[np.frombuffer(touched.as_buffer(), bool)] += rows
    return total


def _sum_blocks(blocks: DataFrame, n_sources: int, width: int) -> pa.Table:
    """Sum the per-task sparse blocks using tree aggregation with a bounded fan-in."""

    def sum_group(parts: pa.Table) -> pa.Table:
        return pa.table(
            _sparse_block(
                parts["source"][0].as_py(),
                parts["block"][0].as_py(),
                _sum_sparse_parts(parts, width),
            )
        )

    n_groups = -(-n_sources // _ADDED_AT_ONCE)
    with corpus.freeing_shuffles(blocks.sparkSession):
        regrouped = blocks.withColumn("source", col("source") % n_groups)
        repartitioned = regrouped.repartition(
            n_groups * _TASKS_PER_SUM, "source", "block"
        )
        sums = repartitioned.groupBy("source", "block").applyInArrow(
            sum_group, _BLOCKS_SCHEMA
        )
        return _sum_blocks(sums, n_groups, width) if n_groups > 1 else sums.toArrow()


def _unpack_symbols(
    symbols: pa.Array, outputs: OutputHierarchy
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat symbol array and per-text offsets."""
    data, offsets = arrays.flat_bytes(symbols)
    dtype = np.min_scalar_type(_oov_symbol(outputs))
    return data.view(dtype), offsets // dtype.itemsize


def _compute_gradient(
    texts: DataFrame, model: MaxEntModel, n_tasks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient over the ``symbols`` column and the visit count of each hashed row.

    The two weight tables are independent, so each task processes only one, halving its memory use and shuffle output.
    A token needs about two within-class softmaxes, so a third of the tasks are assigned to the class table.
    """
    outputs, (_, n_rows, width) = model.outputs, model.weights.shape
    with broadcast(texts.sparkSession, model.weights) as weights:

        def accumulate_gradient(
            table: int, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            local_model = MaxEntModel(outputs, weights.value)
            gradient = aligned_zeros(n_rows, width)
            visits = aligned_zeros(n_rows)
            for chunk in arrays.coalesce_tables(
                map(pa.table, batches), arrays.SLICE_BYTES
            ):
                local_model.add_gradient(
                    _unpack_symbols(chunk["symbols"], outputs)[0],
                    table,
                    gradient,
                    visits,
                )
            for start in np.unique(
                np.flatnonzero(visits) // _BLOCK_ROWS * _BLOCK_ROWS
            ).tolist():
                values = np.column_stack(
                    [gradient[start:][:_BLOCK_ROWS], visits[start:][:_BLOCK_ROWS]]
                )
                yield _sparse_block(
                    TaskContext.get().partitionId(), table * n_rows + start, values
                )

        class_blocks, within_class_blocks = (
            texts.select("symbols")
            .coalesce(max(tasks, 1))
            .mapInArrow(partial(accumulate_gradient, table), _BLOCKS_SCHEMA)
            for table, tasks in enumerate([n_tasks // 3, n_tasks - n_tasks // 3])
        )
        blocks = _sum_blocks(class_blocks.union(within_class_blocks), n_tasks, width)
    total = np.zeros((len(model.weights), n_rows, width + 1), np.float32)
    for i, start in enumerate(blocks["block"].to_pylist()):
        values = _sum_sparse_parts(blocks.slice(i, 1), width)
        total.reshape(-1, width + 1)[start : start + len(values)] = values
    return total[..., :-1], total[..., -1]


def _unigram_model(counts: DataFrame, n_texts: int, training: Training) -> MaxEntModel:
    """Build the initial unigram model. Symbols are ordered as ``END``, the words by rank, then the OOV symbol."""
    # A corpus of n words has fewer than sqrt(2 n) distinct counts.
    count_histogram = sorted(
        counts.groupBy("count").agg(count("*")).collect(), reverse=True
    )
    frequencies, sizes = np.array([(n_texts, 1), *count_histogram, (0, 1)], np.int64).T
    weights = np.zeros((2, training.hashed_rows, training.width), np.float32)
    return MaxEntModel(OutputHierarchy(sizes, frequencies + 1, training.width), weights)


def _append_end_symbols(
    ranks: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``END`` to each text and return the flat symbol array with updated offsets."""
    return np.insert(ranks, offsets[1:], END), offsets + np.arange(len(offsets))


def _materialize_symbols(
    docs: DataFrame, vocabulary: DataFrame, oov_symbol: int, step: Column
) -> DataFrame:
    """Materialize the texts as symbols, partitioned by training ``step`` so each step reads only its own data."""

    def encode_batch(
        keys: pa.RecordBatch, ranks: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        symbols, offsets = _append_end_symbols(ranks, offsets)
        return keys.append_column(
            "symbols",
            arrays.binary_column(symbols.view(np.uint8), symbols.itemsize * offsets),
        )

    texts = map_ranked_texts(
        docs,
        lambda: arrays.split_words,
        vocabulary,
        oov_symbol,
        encode_batch,
        _SYMBOLS_SCHEMA,
    )
    return corpus.settle(texts.withColumn("step", step), ["step"])


def _fit(
    docs: DataFrame, held_out: Column, training: Training
) -> tuple[LanguageModel, DataFrame]:
    """Train on the documents not held out. Return the model and the materialized symbols of all documents."""
    train_docs = docs.filter(~held_out)
    counts = corpus.settle(count_terms(train_docs, lambda: arrays.split_words))
    n_words, n_distinct_words = counts.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    n_texts = train_docs.count()
    vocabulary = rank_terms(counts)
    model = _unigram_model(counts, n_texts, training)

    assigned_step = when(~held_out, pmod("digest", training.steps)).otherwise(_NO_STEP)
    texts = _materialize_symbols(
        docs, vocabulary, _oov_symbol(model.outputs), assigned_step
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        parallelism, math.ceil((n_words + n_texts) / training.steps / _TOKENS_PER_TASK)
    )
    # A weight's curvature is approximately the larger of its output's expected and observed counts.
    expected_per_visit = model.outputs.expected_choices()[:, None]
    curvature = np.full_like(model.weights, training.damping)
    for step in range(training.steps):
        gradient, visits = _compute_gradient(
            texts.filter(col("step") == step), model, n_tasks
        )
        curvature += visits[:, :, None] * expected_per_visit + np.abs(gradient)
        weights = np.clip(
            model.weights - training.rate * gradient / curvature,
            -_MAX_ABS_WEIGHT,
            _MAX_ABS_WEIGHT,
        )
        model = dataclasses.replace(model, weights=weights)
    return LanguageModel(vocabulary, n_texts, n_words, n_distinct_words, model), texts


def fit_language_model(
    docs: DataFrame, training: Training = Training()
) -> LanguageModel:
    """Train a model on all rows, including duplicates. See ``score_documents`` for the tokenization rules."""
    return _fit(docs, lit(False), training)[0]


def _make_scorer(
    model: LanguageModel,
) -> Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch]:
    """Build an executor-side function that maps a batch's keys, symbols and offsets to ``_SCORES_SCHEMA`` rows."""
    context = model.context
    train_tokens = model.n_words + model.n_texts
    log_total = math.log10(
        train_tokens + model.n_distinct_words + int(model.n_texts > 0) + 1
    )

    def score_batch(
        keys: pa.RecordBatch, symbols: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        mass = context.outputs.mass(symbols)
        starts = offsets[:-1]
        n_tokens = np.diff(offsets)
        metrics = {
            "n_tokens": n_tokens,
            "n_known": np.add.reduceat(mass > 1, starts, dtype=np.int64),
            "train_tokens": np.full_like(n_tokens, train_tokens),
            "base_score": np.add.reduceat(np.log10(mass), starts)
            - n_tokens * log_total,
            "score": np.add.reduceat(context.log_probabilities(symbols), starts),
        }
        return pa.record_batch({name: keys[name] for name in corpus.ROW_KEY} | metrics)

    return score_batch


def score_documents(
    docs: DataFrame, model: LanguageModel, frequent_bytes: int = FREQUENT_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` per document.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended. Known tokens are those seen in
    training. ``score`` is the log10 probability of the full text under the model, and ``base_score`` is the same under
    an add-one smoothed unigram model. Null or empty text has only the end token. Results are deduplicated by id and
    text, with null treated as a regular id. A model trained on no data has no known tokens. Empty input returns no rows.
    """
    score_symbols = _make_scorer(model)
    oov_symbol = _oov_symbol(model.context.outputs)

    def score_batch(
        keys: pa.RecordBatch, ranks: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        return score_symbols(keys, *_append_end_symbols(ranks, offsets))

    scores = map_ranked_texts(
        docs,
        lambda: arrays.split_words,
        model.vocabulary,
        oov_symbol,
        score_batch,
        _SCORES_SCHEMA,
        frequent_bytes,
    )
    return scores.dropDuplicates(list(corpus.ROW_KEY)).drop("digest")


def fit_and_score(
    docs: DataFrame, held_out: Column, training: Training = Training()
) -> DataFrame:
    """Train on the documents not ``held_out``, then score all documents as in ``score_documents``.

    ``held_out`` is a predicate on ``doc_id``. Texts are encoded once and reused for training and scoring.
    """
    model, texts = _fit(docs, held_out, training)
    score_symbols = _make_scorer(model)
    outputs = model.context.outputs

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "symbols"):
            yield score_symbols(batch, *_unpack_symbols(batch["symbols"], outputs))

    return (
        texts.mapInArrow(score_partition, _SCORES_SCHEMA)
        .dropDuplicates(list(corpus.ROW_KEY))
        .drop("digest")
    )
