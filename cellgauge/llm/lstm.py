"""A bidirectional LSTM for binary sequence labelling, trained with Adam.

Sequences are packed without padding: timestep ``t`` of all active sequences is computed in one
matrix product, so memory scales with the total number of timesteps.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cellgauge.llm.arrays import lengths_to_offsets, concat_ranges


class BiLstm(NamedTuple):
    """Network parameters. Axis 0 is the direction; gate order is input, forget, output, candidate."""

    input_weights: np.ndarray
    state_weights: np.ndarray
    gate_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray


class _ForwardCache(NamedTuple):
    """Forward activations per direction, in timestep order. ``rows`` holds their input indices."""

    rows: np.ndarray
    steps: list[tuple[int, int]]
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray
    logits: np.ndarray


def init_network(input_size: int, hidden_size: int, rng: np.random.Generator) -> BiLstm:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 * shape[1] ** -0.5, shape).astype(np.float32)

    gate_bias = np.zeros((2, 1, 4 * hidden_size), np.float32)
    gate_bias[..., hidden_size : 2 * hidden_size] = 1
    lstm_params = (
        init_weights(2, input_size, 4 * hidden_size),
        init_weights(2, hidden_size, 4 * hidden_size),
        gate_bias,
    )
    return BiLstm(
        *lstm_params, init_weights(2, hidden_size, 1), np.zeros(1, np.float32)
    )


def predict(network: BiLstm, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the positive-class probability of each row of ``inputs``, given its full sequence."""
    return _sigmoid(_forward(network, inputs, lengths).logits)


def train(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    hidden_size: int = 24,
    num_steps: int = 500,
    batch_size: int = 32,
    learning_rate: float = 0.02,
    weight_decay: float = 0.05,
    seed: int = 0,
) -> BiLstm:
    """Train a network on ``(inputs, labels)`` pairs, one per sequence, with 0/1 labels."""
    rng = np.random.default_rng(seed)
    network = init_network(examples[0][0].shape[1], hidden_size, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        inputs, labels = zip(
            *(examples[i] for i in rng.integers(len(examples), size=batch_size))
        )
        lengths = np.array([len(sequence) for sequence in labels])
        grads = compute_gradients(
            network, np.concatenate(inputs), lengths, np.concatenate(labels)
        )
        step_size = learning_rate * (1 - (step - 1) / num_steps)
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            param -= step_size * (
                first_moment / (1 - 0.9**step) / scale + weight_decay * param
            )
    return network


def compute_gradients(
    network: BiLstm, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> BiLstm:
    """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
    rows, steps, gates, cells, states, logits = _forward(network, inputs, lengths)
    logit_grads = ((_sigmoid(logits) - labels) / len(labels)).astype(inputs.dtype)
    state_grads = logit_grads[rows][..., None] * network.output_weights.swapaxes(1, 2)
    cell_grads = np.zeros_like(cells)
    gate_grads = np.zeros_like(gates)
    previous_states = np.zeros_like(states)
    for t, (start, stop) in reversed(list(enumerate(steps))):
        current = np.s_[:, start:stop]
        previous = np.s_[:, steps[t - 1][0] : steps[t - 1][0] + stop - start]
        input_gate, forget_gate, output_gate, candidate = np.split(
            gates[current], 4, axis=2
        )
        cell_tanh = np.tanh(cells[current])
        cell_grad = cell_grads[current] + state_grads[current] * output_gate * (
            1 - cell_tanh**2
        )
        grads_by_gate = (
            cell_grad * candidate * input_gate * (1 - input_gate),
            cell_grad * (cells[previous] if t else 0) * forget_gate * (1 - forget_gate),
            state_grads[current] * cell_tanh * output_gate * (1 - output_gate),
            cell_grad * input_gate * (1 - candidate**2),
        )
        gate_grads[current] = np.concatenate(grads_by_gate, axis=2)
        if t:
            cell_grads[previous] = cell_grad * forget_gate
            state_grads[previous] += gate_grads[
                current
            ] @ network.state_weights.swapaxes(1, 2)
            previous_states[current] = states[previous]
    return BiLstm(
        inputs[rows].swapaxes(1, 2) @ gate_grads,
        previous_states.swapaxes(1, 2) @ gate_grads,
        gate_grads.sum(axis=1, keepdims=True),
        states.swapaxes(1, 2) @ logit_grads[rows][..., None],
        logit_grads.sum(keepdims=True),
    )


def _forward(network: BiLstm, inputs: np.ndarray, lengths: np.ndarray) -> _ForwardCache:
    # Sort by descending length so the active sequences at each timestep form a prefix.
    sort_indices = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    sequence_ids = sort_indices[concat_ranges(0, batch_sizes)]
    timesteps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    offsets = lengths_to_offsets(lengths)
    rows = np.stack(
        [offsets[sequence_ids] + timesteps, offsets[sequence_ids + 1] - 1 - timesteps]
    )
    steps = list(pairwise(lengths_to_offsets(batch_sizes).tolist()))

    hidden_size = network.state_weights.shape[1]
    gates = inputs[rows] @ network.input_weights + network.gate_bias
    cells, states = np.zeros((2, 2, len(inputs), hidden_size), inputs.dtype)
    cell = state = np.zeros((2, len(lengths), hidden_size), inputs.dtype)
    for start, stop in steps:
        step_gates = gates[:, start:stop]
        step_gates += state[:, : stop - start] @ network.state_weights
        step_gates[..., :-hidden_size] = _sigmoid(step_gates[..., :-hidden_size])
        step_gates[..., -hidden_size:] = np.tanh(step_gates[..., -hidden_size:])
        input_gate, forget_gate, output_gate, candidate = (
            step_gates[..., i * hidden_size : (i + 1) * hidden_size] for i in range(4)
        )
        cells[:, start:stop] = cell = (
            forget_gate * cell[:, : stop - start] + input_gate * candidate
        )
        states[:, start:stop] = state = output_gate * np.tanh(cell)
    direction_logits = (states @ network.output_weights).ravel()
    logits = (
        np.bincount(rows.ravel(), direction_logits, len(inputs)) + network.output_bias
    )
    return _ForwardCache(rows, steps, gates, cells, states, logits)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
