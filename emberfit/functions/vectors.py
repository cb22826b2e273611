"""Classifier layers and loss functions on array columns. Null vectors propagate as null."""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    exp,
    forall,
    get,
    lit,
    log,
    size,
    transform,
    when,
    zip_with,
)

from emberfit.functions.numeric import ColumnOrName, array_literal, as_column, is_finite

CLASSES = 10

# Probabilities are clipped to this minimum before taking the logarithm.
PROBABILITY_FLOOR = 1e-10


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` references it for every element of an array."""
    return transform(array(value), body)[0]


def _array_sum(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def is_valid_label(label: ColumnOrName, num_classes: int = CLASSES) -> Column:
    """Check that a label is a valid class index."""
    return as_column(label).between(0, num_classes - 1)


def all_finite(vector: ColumnOrName) -> Column:
    """Check that no element is null, NaN or infinite. Never returns null."""
    return forall(vector, is_finite).eqNullSafe(True)


def one_hot(label: ColumnOrName, num_classes: int = CLASSES) -> Column:
    """One-hot encode a label; null if the label is invalid."""
    label = as_column(label)
    target = array(*[(label == index).cast("double") for index in range(num_classes)])
    return when(is_valid_label(label, num_classes), target)


def dense(
    vector: ColumnOrName, weights: Sequence[Sequence[float]], biases: Sequence[float]
) -> Column:
    """Compute ``vector * weights + biases`` for a small dense layer; ``weights`` has one row per input.

    Array lambdas are interpreted, so use ``operators.scoring.hidden_inputs`` for wide layers.
    """
    outputs = [
        _array_sum(zip_with(vector, array_literal(column, "double"), operator.mul))
        + bias
        for column, bias in zip(zip(*weights), biases, strict=True)
    ]
    return when(size(vector) == len(weights), array(*outputs))


def relu(vector: ColumnOrName) -> Column:
    """Replace negative elements with 0. Nulls and NaNs are preserved so that bad input remains visible."""
    return transform(
        vector,
        lambda element: when(element < 0, lit(0).cast("float")).otherwise(element),
    )


def softmax(logits: ColumnOrName) -> Column:
    """Compute a numerically stable softmax; null if ``logits`` is empty or has a null or non-finite element."""
    logits = as_column(logits).cast("array<double>")
    exps = _evaluate_once(
        array_max(logits),
        lambda max_logit: transform(logits, lambda x: exp(x - max_logit)),
    )

    def normalize(values: Column) -> Column:
        return _evaluate_once(
            _array_sum(values),
            lambda total: transform(values, lambda value: value / total),
        )

    return when(
        (size(logits) > 0) & all_finite(logits), _evaluate_once(exps, normalize)
    )


def argmax_class(probs: ColumnOrName) -> Column:
    """Return the index of the highest probability, breaking ties by lowest index."""
    return (array_position(probs, array_max(probs)) - 1).cast("int")


def _negative_log_prob(probability: Column) -> Column:
    clipped = when(probability < PROBABILITY_FLOOR, PROBABILITY_FLOOR).otherwise(
        probability
    )
    return 0.0 - log(clipped)


def clipped_log_loss(probs: ColumnOrName, target: ColumnOrName) -> Column:
    """Compute the cross-entropy of clipped probabilities against a target vector."""
    return _array_sum(
        zip_with(
            probs,
            target,
            lambda prob, target_prob: target_prob * _negative_log_prob(prob),
        )
    )


def label_loss(probs: ColumnOrName, label: ColumnOrName) -> Column:
    """Compute ``clipped_log_loss`` against the label's one-hot target; null if the label is invalid."""
    return _negative_log_prob(get(probs, as_column(label)))
