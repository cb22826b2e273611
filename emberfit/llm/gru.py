"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Inputs have shape (positions, features, windows). Both directions are computed together along a leading axis of size 2.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights. Rows of ``input``, ``state`` and ``bias`` are ordered update, reset, candidate."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * n_hidden, n_inputs),
        "state": sample_normal(2, 3 * n_hidden, n_hidden) / 2,
        "bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "attention": sample_normal(2 * n_hidden),
        "output": sample_normal(2 * n_hidden),
        "offset": np.zeros(1, np.float32),
    }


class ForwardPass:
    """A forward pass over a batch of windows. ``logits`` holds one value per window."""

    def __init__(
        self, weights: Weights, inputs: np.ndarray, for_gradient: bool = False
    ):
        self._weights, self._steps = weights, []
        n_hidden = weights["state"].shape[2]
        self._states = np.empty(
            (len(inputs), 2 * n_hidden, inputs.shape[2]), inputs.dtype
        )
        state = np.zeros((2, n_hidden, inputs.shape[2]), inputs.dtype)
        for step in range(len(inputs)):
            x = inputs[[step, ~step]]
            input_proj = weights["input"] @ x + weights["bias"]
            state_proj = weights["state"] @ state
            gates = sigmoid(input_proj[:, :-n_hidden] + state_proj[:, :-n_hidden])
            update = gates[:, :n_hidden]
            reset = gates[:, n_hidden:]
            recurrent = state_proj[:, -n_hidden:]
            candidate = np.tanh(input_proj[:, -n_hidden:] + reset * recurrent)
            if for_gradient:
                self._steps.append((x, state, update, reset, recurrent, candidate))
            state = state + update * (candidate - state)
            self._states[step, :n_hidden], self._states[~step, n_hidden:] = state

        attn_scores = weights["attention"] @ self._states
        self._shares = np.exp(attn_scores - attn_scores.max(axis=0))
        self._shares /= self._shares.sum(axis=0)
        self._votes = weights["output"] @ self._states
        self._pooled = (self._shares * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["offset"]

    def gradient(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the loss gradients with respect to the weights and the inputs."""
        weights = self._weights
        n_hidden = self._weights["state"].shape[2]
        d_step_logits = self._shares * d_logits
        d_attn_scores = d_step_logits * (self._votes - self._pooled)
        grads = {
            name: np.zeros_like(weights[name]) for name in ("input", "state", "bias")
        } | {
            "attention": np.einsum("tb,thb->h", d_attn_scores, self._states),
            "output": np.einsum("tb,thb->h", d_step_logits, self._states),
            "offset": d_logits.sum(keepdims=True),
        }
        d_states = (
            weights["attention"][:, None] * d_attn_scores[:, None]
            + weights["output"][:, None] * d_step_logits[:, None]
        )

        d_inputs = np.zeros(
            (len(self._steps), *self._steps[0][0].shape[1:]), d_states.dtype
        )
        d_state = 0
        for step, (x, prev_state, update, reset, recurrent, candidate) in reversed(
            list(enumerate(self._steps))
        ):
            d_state = d_state + np.stack(
                [d_states[step, :n_hidden], d_states[~step, n_hidden:]]
            )
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_reset = d_candidate * recurrent * reset * (1 - reset)
            d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_state_proj = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            grads["input"] += d_input_proj @ x.mT
            grads["state"] += d_state_proj @ prev_state.mT
            grads["bias"] += d_input_proj.sum(axis=2, keepdims=True)
            d_forward, d_backward = weights["input"].mT @ d_input_proj
            d_inputs[step] += d_forward
            d_inputs[~step] += d_backward
            d_state = d_state * (1 - update) + weights["state"].mT @ d_state_proj
        return grads, d_inputs
