"""Classifier with a ReLU hidden layer and a softmax output layer, and the per-batch matrix operations run in tasks."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from emberfit.functions.images import MAX_PIXEL_VALUE, IMAGE_SIZE
from emberfit.functions.vectors import CLASSES, PROBABILITY_FLOOR
from emberfit.packing import concat_bytes
from emberfit.settings import (
    ADAM_BETA1,
    ADAM_BETA2,
    ADAM_EPSILON,
    HIDDEN_UNITS,
    require_positive,
)

# Networks are broadcast to the executors. At this size, the parameters and both Adam moments take 240 MB.
MAX_PARAMETERS = 10_000_000

# The first moment of a dead unit decays indefinitely, so tiny values are flushed to zero at this update interval.
_FLUSH_EVERY = 100


class Tensor(NamedTuple):
    """The shape and offset of a parameter matrix, stored in row-major order in the flat parameter vector."""

    name: str
    rows: int
    columns: int
    start: int

    @property
    def stop(self) -> int:
        return self.start + self.rows * self.columns


@dataclass(frozen=True)
class Layout:
    """The layer sizes of a network."""

    inputs: int = IMAGE_SIZE
    hidden: int = HIDDEN_UNITS
    classes: int = CLASSES

    def __post_init__(self):
        require_positive(inputs=self.inputs, hidden=self.hidden, classes=self.classes)
        if self.size > MAX_PARAMETERS:
            raise ValueError(
                f"{self.size} parameters are too many to broadcast; the limit is {MAX_PARAMETERS}"
            )

    @property
    def tensors(self) -> tuple[Tensor, ...]:
        hid_w = Tensor("hid_w", self.inputs, self.hidden, 0)
        hid_b = Tensor("hid_b", 1, self.hidden, hid_w.stop)
        sm_w = Tensor("sm_w", self.hidden, self.classes, hid_b.stop)
        return hid_w, hid_b, sm_w, Tensor("sm_b", 1, self.classes, sm_w.stop)

    @property
    def size(self) -> int:
        return self.tensors[-1].stop

    def matrices(self, vector: np.ndarray) -> list[np.ndarray]:
        """Split a flat vector into one matrix view per tensor."""
        return [
            vector[tensor.start : tensor.stop].reshape(tensor.rows, tensor.columns)
            for tensor in self.tensors
        ]


@dataclass(frozen=True, eq=False)
class Network:
    """A network after ``step`` updates. The rows of ``state`` are the parameters and Adam's first and second moments."""

    layout: Layout
    state: np.ndarray
    step: int = 0

    @property
    def values(self) -> np.ndarray:
        return self.state[0]

    def cast(self, dtype: np.dtype) -> "Network":
        """Return a copy cast to ``dtype``. Training in float32 is about twice as fast as in float64."""
        return Network(self.layout, self.state.astype(dtype), self.step)


def feature_matrix(features: pa.Array, n_features: int, dtype: np.dtype) -> np.ndarray:
    """Convert packed or list features to a matrix, skipping nulls. Pixels are scaled to [0, 1]; floats are not scaled."""
    n_rows = len(features) - features.null_count
    if pa.types.is_list(features.type) or pa.types.is_large_list(features.type):
        flat = features.flatten().to_numpy()
    else:
        packed = concat_bytes(features)
        flat = packed if len(packed) == n_rows * n_features else packed.view(np.float32)
    matrix = flat.astype(dtype).reshape(n_rows, n_features)
    if flat.dtype.kind != "f":
        matrix /= MAX_PIXEL_VALUE
    return matrix


def first_layer(layout: Layout, values: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Compute the hidden layer's pre-activations (before ReLU)."""
    hid_w, hid_b, _, _ = layout.matrices(values)
    return x @ hid_w + hid_b


def _forward(
    layout: Layout, values: np.ndarray, x: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    _, _, sm_w, sm_b = layout.matrices(values)
    hidden = np.maximum(first_layer(layout, values, x), 0)
    logits = hidden @ sm_w + sm_b
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def probabilities(layout: Layout, values: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return the class probabilities for each row of ``x``."""
    return _forward(layout, values, x)[1]


def example_losses(
    layout: Layout, values: np.ndarray, x: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the clipped cross-entropy loss for each row of ``x``."""
    return -np.log(
        np.maximum(
            probabilities(layout, values, x)[np.arange(len(labels)), labels],
            PROBABILITY_FLOOR,
        )
    )


def _flush_to_zero(array: np.ndarray) -> None:
    """Zero out negligible values in place to avoid subnormal floats, which are very slow on CPUs."""
    array[np.abs(array) < np.sqrt(np.finfo(array.dtype).tiny)] = 0


class BackwardResult(NamedTuple):
    """A batch's summed ``loss``, and the per-example inputs and output gradients of both ``layers``."""

    loss: float
    layers: list[tuple[np.ndarray, np.ndarray]]

    def gradient(self) -> np.ndarray:
        """Return the gradient of the summed loss as a flat vector."""
        gradients = [
            grad
            for inputs, d_outputs in self.layers
            for grad in (inputs.T @ d_outputs, d_outputs.sum(axis=0))
        ]
        return np.concatenate(gradients, axis=None)

    def squared_lengths(self) -> np.ndarray:
        """Return the squared per-example gradient norms without materializing the gradients (Goodfellow, 2015)."""
        return sum(
            ((inputs**2).sum(axis=1) + 1) * (d_outputs**2).sum(axis=1)
            for inputs, d_outputs in self.layers
        )


def backward(
    layout: Layout, values: np.ndarray, x: np.ndarray, labels: np.ndarray
) -> BackwardResult:
    """Run the forward pass on a batch and backpropagate the clipped cross-entropy loss."""
    hidden, d_logits = _forward(layout, values, x)
    label_indices = np.arange(len(labels)), labels
    label_probs = d_logits[label_indices]
    d_logits[label_indices] -= 1
    # The loss is constant below the probability floor, so clipped examples have zero gradient.
    d_logits[label_probs < PROBABILITY_FLOOR] = 0
    _flush_to_zero(d_logits)
    d_hidden = d_logits @ layout.matrices(values)[2].T * (hidden > 0)
    loss = -np.log(np.maximum(label_probs, PROBABILITY_FLOOR)).sum()
    return BackwardResult(float(loss), [(x, d_hidden), (hidden, d_logits)])


def loss_and_gradient(
    layout: Layout, values: np.ndarray, x: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the summed, clipped cross-entropy of a batch and its gradient as a flat vector."""
    result = backward(layout, values, x, labels)
    return result.loss, result.gradient()


def adam_update(
    state: np.ndarray, gradient: np.ndarray, learning_rate: float, t: int
) -> None:
    """Apply Adam step ``t`` (1-based) in place, using the efficient form from Kingma and Ba (2015), section 2."""
    values, m, v = state
    m *= ADAM_BETA1
    m += (1 - ADAM_BETA1) * gradient
    v *= ADAM_BETA2
    v += (1 - ADAM_BETA2) * gradient * gradient
    values -= (
        learning_rate
        * math.sqrt(1 - ADAM_BETA2**t)
        / (1 - ADAM_BETA1**t)
        * m
        / (np.sqrt(v) + ADAM_EPSILON)
    )
    if t % _FLUSH_EVERY == 0:
        _flush_to_zero(m)
