"""A bidirectional GRU that predicts class probabilities for every byte.

Input batches have shape (time, window), and both directions run in the same array operations.
Short windows are padded with ``PADDING``, a byte that never occurs in UTF-8. Its input weights stay
zero, so the backward hidden state is still zero when it reaches the last non-padding byte.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from riskloom.llm.adam import Adam

PADDING = 0xFF

_BYTE_VALUES = 256
_MAX_GRADIENT_NORM = 1.0
_MIXED_WINDOW_FRACTION = 0.25


class Network(NamedTuple):
    """GRU weights. Gates are ordered update, reset, candidate."""

    inputs: np.ndarray  # shape: (gate, direction * byte, unit)
    recurrent: np.ndarray  # shape: (gate, direction, unit, unit)
    outputs: np.ndarray  # shape: (direction, class, unit)
    bias: np.ndarray  # shape: (class, 1)


def init_network(n_classes: int, n_units: int, rng: np.random.Generator) -> Network:
    """Initialise small random weights, biasing the update gates to retain the previous state."""
    input_weights = rng.normal(0, 0.3, (3, 2, _BYTE_VALUES, n_units))
    input_weights[0] -= np.linspace(0, 1.5, n_units)
    input_weights[:, :, PADDING] = 0
    weights = (
        input_weights.reshape(3, -1, n_units),
        rng.normal(0, 0.5 / n_units**0.5, (3, 2, n_units, n_units)),
        rng.normal(0, 1 / n_units**0.5, (2, n_classes, n_units)),
        np.zeros((n_classes, 1)),
    )
    return Network(*(weight.astype(np.float32) for weight in weights))


def position_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return probabilities of shape (time, class, window), with zeros at padded positions."""
    indices = _bidirectional_indices(windows)
    state = _initial_state(network, windows)
    dir_logits = np.empty(
        (len(windows), 2, len(network.bias), windows.shape[1]), state.dtype
    )
    for t, step_indices in enumerate(indices):
        state, _, _ = _gru_step(network, step_indices, state)
        np.matmul(network.outputs, state.swapaxes(1, 2), out=dir_logits[t])
    return _softmax(network, dir_logits, windows)


def loss_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute mean cross-entropy gradients by backpropagation through time, ignoring padding.

    ``labels`` holds the true class of every position in ``windows``.
    """
    indices = _bidirectional_indices(windows)
    initial_state = _initial_state(network, windows)
    steps = [_gru_step(network, indices[0], initial_state)]
    for step_indices in indices[1:]:
        steps.append(_gru_step(network, step_indices, steps[-1][0]))
    states, gates, hidden_proj = map(np.stack, zip(*steps))
    prev_states = np.concatenate([initial_state[None], states[:-1]])

    is_valid = windows != PADDING
    d_logits = _softmax(network, network.outputs @ states.swapaxes(2, 3), windows)
    d_logits -= (labels[:, None] == np.arange(len(network.bias))[:, None]) & is_valid[
        :, None
    ]
    d_logits /= is_valid.sum()
    d_dir_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_states = d_dir_logits.swapaxes(2, 3) @ network.outputs

    d_inputs = np.empty_like(gates)
    d_hidden_proj = np.empty_like(gates)
    recurrent_transposed = np.ascontiguousarray(network.recurrent.swapaxes(2, 3))
    d_state = np.zeros_like(initial_state)
    for t in reversed(range(len(windows))):
        update, reset, candidate = gates[t]
        d_state = d_state + d_states[t]
        d_candidate = d_state * update * (1 - candidate**2)
        d_inputs[t, 0] = (
            d_state * (candidate - prev_states[t]) * 2 * update * (1 - update)
        )
        d_inputs[t, 1] = d_candidate * hidden_proj[t] * 2 * reset * (1 - reset)
        d_inputs[t, 2] = d_candidate
        d_hidden_proj[t] = d_inputs[t]
        d_hidden_proj[t, 2] *= reset
        d_state = d_state * (1 - update) + (
            d_hidden_proj[t] @ recurrent_transposed
        ).sum(axis=0)

    return Network(
        inputs=_sum_by_symbol(d_inputs, indices),
        recurrent=(prev_states.swapaxes(2, 3)[:, None] @ d_hidden_proj).sum(axis=0),
        outputs=(d_dir_logits @ states).sum(axis=0),
        bias=d_logits.sum(axis=(0, 2))[:, None],
    )


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    *,
    n_units: int,
    n_steps: int,
    batch_windows: int,
    learning_rate: float,
    seed: int,
) -> Network:
    """Train a network on windows with zero-based labels, using class-balanced sampling.

    Some windows are spliced with another at a random position. Without this augmentation, the
    network would learn to keep its initial prediction and mislabel everything after a class change.
    """
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    network = init_network(len(class_counts), n_units, rng)
    optimiser = Adam(network, learning_rate, n_steps)
    inv_freq = 1 / class_counts[labels]
    samples = rng.choice(
        len(labels), (n_steps, 2, batch_windows), p=inv_freq / inv_freq.sum()
    )
    timesteps = np.arange(len(windows))[:, None]
    for prefix_ids, suffix_ids in samples:
        splice_points = rng.uniform(
            0, len(windows) / _MIXED_WINDOW_FRACTION, batch_windows
        )
        window_ids = np.where(timesteps <= splice_points, prefix_ids, suffix_ids)
        gradients = loss_gradients(
            network, windows[timesteps, window_ids], labels[window_ids]
        )
        norm = sum(float(np.square(gradient).sum()) for gradient in gradients) ** 0.5
        optimiser.step(
            [gradient / max(1, norm / _MAX_GRADIENT_NORM) for gradient in gradients]
        )
    return network


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into ``Network.inputs``, with shape (time, direction, window)."""
    indices = windows.astype(np.intp)
    return np.stack([indices, indices[::-1] + _BYTE_VALUES], axis=1)


def _initial_state(network: Network, windows: np.ndarray) -> np.ndarray:
    return np.zeros(
        (2, windows.shape[1], network.inputs.shape[2]), network.inputs.dtype
    )


def _gru_step(
    network: Network, indices: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the next state, gate activations and the candidate's pre-reset hidden projection."""
    gates = network.inputs.take(indices, axis=1)
    hidden_proj = state @ network.recurrent
    sigmoid_gates, (update, reset, candidate) = gates[:2], gates
    # (1 + tanh(x)) / 2 equals sigmoid(2x) and is much faster to compute.
    sigmoid_gates += hidden_proj[:2]
    np.tanh(sigmoid_gates, out=sigmoid_gates)
    sigmoid_gates += 1
    sigmoid_gates *= 0.5
    candidate += reset * hidden_proj[2]
    np.tanh(candidate, out=candidate)
    delta = candidate - state
    delta *= update
    return np.add(state, delta, out=delta), gates, hidden_proj[2]


def _softmax(
    network: Network, dir_logits: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    logits = dir_logits[:, 0] + dir_logits[::-1, 1] + network.bias
    logits -= logits.max(axis=1, keepdims=True)
    probs = np.exp(logits, out=logits)
    probs *= (windows != PADDING)[:, None] / probs.sum(axis=1, keepdims=True)
    return probs


def _sum_by_symbol(d_inputs: np.ndarray, indices: np.ndarray) -> np.ndarray:
    unique_indices, inverse = np.unique(indices.ravel(), return_inverse=True)
    one_hot = (inverse == np.arange(len(unique_indices))[:, None]).astype(
        d_inputs.dtype
    )
    n_units = d_inputs.shape[-1]
    totals = np.zeros((3, 2 * _BYTE_VALUES, n_units), d_inputs.dtype)
    totals[:, unique_indices] = one_hot @ d_inputs.swapaxes(0, 1).reshape(
        3, -1, n_units
    )
    totals[:, PADDING::_BYTE_VALUES] = 0
    return totals
