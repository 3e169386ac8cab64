"""NumPy implementations of a bidirectional GRU layer and the Adam optimiser.

Arrays use a (step, direction, feature, sequence) layout, so one time step across both directions and the whole
batch takes only a few operations on contiguous memory.
"""

from collections.abc import Mapping

import numpy as np

Weights = dict[str, np.ndarray]

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_DAMPING = 1e-6
# Use a larger epsilon for embedding tables: rare rows get small gradients, and scaling those up would overfit.
_TABLE_DAMPING = 0.3


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    n_in: int, n_hidden: int, n_out: int, rng: np.random.Generator
) -> Weights:
    """Initialise each direction's GRU weights (rows: update gate, reset gate, candidate) and output projection."""
    shapes = {
        "input": (2, 3 * n_hidden, n_in),
        "state": (2, 3 * n_hidden, n_hidden),
        "output": (2, n_out, n_hidden),
    }
    return {
        name: rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }


def forward(
    weights: Weights, inputs: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Run the bidirectional forward pass on `inputs` (step, sequence, feature), returning (step, output, sequence).

    The layer has no biases, so trailing zero padding does not affect a sequence's outputs. Pass a constant input
    feature to act as a bias. If given, `cache` collects the activations needed by `backward`.
    """
    seq_len, batch_size, _ = inputs.shape
    n_hidden = weights["state"].shape[-1]
    state = np.zeros((2, n_hidden, batch_size), inputs.dtype)
    outputs = np.empty(
        (seq_len, 2, weights["output"].shape[1], batch_size), inputs.dtype
    )
    for step in range(seq_len):
        x_t = inputs[[step, -1 - step]]
        input_proj = weights["input"] @ x_t.mT
        state_proj = weights["state"] @ state
        gates = sigmoid(input_proj[:, :-n_hidden] + state_proj[:, :-n_hidden])
        update = gates[:, :n_hidden]
        reset = gates[:, n_hidden:]
        candidate_proj = state_proj[:, -n_hidden:]
        candidate = np.tanh(input_proj[:, -n_hidden:] + reset * candidate_proj)
        prev_state = state
        state = candidate + update * (state - candidate)
        outputs[step] = weights["output"] @ state
        if cache is not None:
            cache.append(
                (x_t, prev_state, update, reset, candidate_proj, candidate, state)
            )
    return outputs[:, 0] + outputs[::-1, 1]


def backward(
    weights: Weights, cache: list, grad_outputs: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate `grad_outputs` through time and return the gradients with respect to the weights and inputs."""
    gradients = {
        name: np.zeros_like(weights[name]) for name in ("input", "state", "output")
    }
    grad_state, grad_inputs = 0, []
    for step, (
        x_t,
        prev_state,
        update,
        reset,
        candidate_proj,
        candidate,
        state,
    ) in reversed(list(enumerate(cache))):
        grad_output = grad_outputs[[step, -1 - step]]
        grad_state = grad_state + weights["output"].mT @ grad_output
        grad_candidate = grad_state * (1 - update) * (1 - candidate * candidate)
        grad_update = grad_state * (prev_state - candidate) * update * (1 - update)
        grad_reset = grad_candidate * candidate_proj * reset * (1 - reset)
        grad_input_proj = np.concatenate(
            [grad_update, grad_reset, grad_candidate], axis=1
        )
        grad_state_proj = np.concatenate(
            [grad_update, grad_reset, grad_candidate * reset], axis=1
        )
        gradients["output"] += grad_output @ state.mT
        gradients["input"] += grad_input_proj @ x_t
        gradients["state"] += grad_state_proj @ prev_state.mT
        grad_inputs.append(grad_input_proj.mT @ weights["input"])
        grad_state = grad_state * update + weights["state"].mT @ grad_state_proj
    grad_inputs = np.stack(grad_inputs)
    return gradients, grad_inputs[::-1, 0] + grad_inputs[:, 1]


class Adam:
    """Adam optimiser that updates `weights` in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._mean = {name: np.zeros_like(values) for name, values in weights.items()}
        self._square = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(
        self, lr: float, gradients: Weights, sparse_rows: Mapping[str, np.ndarray]
    ) -> None:
        """Apply one update. For tables in `sparse_rows`, the gradient and the update cover only the listed rows."""
        self._steps += 1
        lr *= (1 - _SQUARE_DECAY**self._steps) ** 0.5 / (1 - _MEAN_DECAY**self._steps)
        for name, gradient in gradients.items():
            idx = sparse_rows.get(name, slice(None))
            self._mean[name][idx] = m = gradient + _MEAN_DECAY * (
                self._mean[name][idx] - gradient
            )
            self._square[name][idx] = v = gradient**2 + _SQUARE_DECAY * (
                self._square[name][idx] - gradient**2
            )
            self._weights[name][idx] -= (
                lr
                * m
                / (np.sqrt(v) + (_TABLE_DAMPING if name in sparse_rows else _DAMPING))
            )
