"""A bidirectional LSTM for binary sequence labeling, with inference, backpropagation and training."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from statlake.llm.batches import (
    StepSchedule,
    lengths_to_offsets,
    concat_ranges,
    build_step_schedule,
)

Weights = dict[str, np.ndarray]
DIRECTIONS = ("forward", "backward")
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.05
MOMENTUM = 0.9
SQUARE_MOMENTUM = 0.99
SEQUENCES_PER_UPDATE = 32


class _DirectionCache(NamedTuple):
    """Cached activations for one LSTM direction, with rows in time step order."""

    steps: StepSchedule
    gates: np.ndarray
    cells: np.ndarray
    hidden: np.ndarray


def initial_weights(n_features: int, width: int, rng: np.random.Generator) -> Weights:
    """Initialize an embedding layer, one LSTM per direction, and an output layer over their concatenated outputs."""
    shapes = {"embed": (n_features, width), "output": (3 * width, 1)}
    shapes |= {direction: (2 * width, 4 * width) for direction in DIRECTIONS}
    weights = {
        name: rng.normal(scale=shape[0] ** -0.5, size=shape)
        for name, shape in shapes.items()
    }
    weights |= {f"{name}_bias": np.zeros(shape[1]) for name, shape in shapes.items()}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def logits(weights: Weights, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    states, _ = _encode_sequences(weights, inputs, offsets)
    return (states @ weights["output"] + weights["output_bias"])[:, 0]


def gradients(
    weights: Weights, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the summed cross-entropy loss. Items with NaN labels provide context but add no loss."""
    states, caches = _encode_sequences(weights, inputs, offsets)
    d_logits = np.nan_to_num(
        _sigmoid(states @ weights["output"] + weights["output_bias"])
        - labels[:, np.newaxis]
    )
    grads = {"output": states.T @ d_logits, "output_bias": d_logits.sum(axis=0)}
    embedded, *_ = np.hsplit(states, 3)
    d_embedded, *d_hidden = np.hsplit(d_logits @ weights["output"].T, 3)
    for direction, cache, upstream_grad in zip(DIRECTIONS, caches, d_hidden):
        w_input, w_recurrent = np.vsplit(weights[direction], 2)
        d_gates, prev_hidden = _lstm_backward(
            cache, w_recurrent, upstream_grad[cache.steps.items]
        )
        grads[direction] = (
            np.hstack([embedded[cache.steps.items], prev_hidden]).T @ d_gates
        )
        grads[f"{direction}_bias"] = d_gates.sum(axis=0)
        d_embedded[cache.steps.items] += d_gates @ w_input.T
    d_embedded *= 1 - embedded**2
    return grads | {
        "embed": inputs.T @ d_embedded,
        "embed_bias": d_embedded.sum(axis=0),
    }


def fit(
    inputs: np.ndarray,
    offsets: np.ndarray,
    labels: Sequence[float],
    width: int,
    epochs: int,
    seed: int,
) -> Weights:
    """Train with AdamW and linear learning rate decay, batching sequences of similar length."""
    rng = np.random.default_rng(seed)
    lengths = np.diff(offsets)
    labels = np.array(labels, np.float32)
    weights = initial_weights(inputs.shape[1], width, rng)
    exp_avg = dict.fromkeys(weights, 0.0)
    exp_avg_sq = dict.fromkeys(weights, 0.0)
    batches = []
    for _ in range(epochs):
        by_length = np.argsort(lengths * rng.lognormal(sigma=0.5, size=len(lengths)))
        buckets = np.array_split(by_length, -(-len(lengths) // SEQUENCES_PER_UPDATE))
        batches += [buckets[i] for i in rng.permutation(len(buckets))]
    for step, batch in enumerate(batches, 1):
        rows = concat_ranges(offsets[batch], lengths[batch])
        lr = LEARNING_RATE * (1 - step / (len(batches) + 1))
        for name, grad in gradients(
            weights, inputs[rows], lengths_to_offsets(lengths[batch]), labels[rows]
        ).items():
            exp_avg[name] = MOMENTUM * exp_avg[name] + (1 - MOMENTUM) * grad
            exp_avg_sq[name] = (
                SQUARE_MOMENTUM * exp_avg_sq[name] + (1 - SQUARE_MOMENTUM) * grad**2
            )
            denom = np.sqrt(exp_avg_sq[name] / (1 - SQUARE_MOMENTUM**step)) + 1e-6
            weights[name] -= lr * (
                exp_avg[name] / (1 - MOMENTUM**step) / denom
                + WEIGHT_DECAY * weights[name]
            )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def _split_gates(gates: np.ndarray) -> np.ndarray:
    """Return views of the input, forget and output gates and the candidate cell state."""
    return gates.reshape(len(gates), 4, -1).swapaxes(0, 1)


def _encode_sequences(
    weights: Weights, inputs: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, list[_DirectionCache]]:
    """Return each item's embedding concatenated with both directions' hidden states, plus the activation caches."""
    embedded = np.tanh(inputs @ weights["embed"] + weights["embed_bias"])
    states, caches = [embedded], []
    for direction in DIRECTIONS:
        steps = build_step_schedule(offsets, backward=direction == "backward")
        w_input, w_recurrent = np.vsplit(weights[direction], 2)
        caches.append(
            _lstm_forward(
                steps,
                embedded[steps.items] @ w_input + weights[f"{direction}_bias"],
                w_recurrent,
            )
        )
        states.append(np.empty_like(embedded))
        states[-1][steps.items] = caches[-1].hidden
    return np.hstack(states), caches


def _lstm_forward(
    steps: StepSchedule, gates: np.ndarray, w_recurrent: np.ndarray
) -> _DirectionCache:
    width = len(w_recurrent)
    cells, hidden = np.empty((2, len(gates), width), gates.dtype)
    cell_state = hidden_state = np.zeros((1, width), gates.dtype)
    for start, stop in steps.spans:
        current = gates[start:stop]
        current += hidden_state[: len(current)] @ w_recurrent
        current[:, :-width], current[:, -width:] = _sigmoid(
            current[:, :-width]
        ), np.tanh(current[:, -width:])
        in_gate, forget_gate, out_gate, candidate = _split_gates(current)
        cells[start:stop] = cell_state = (
            forget_gate * cell_state[: len(current)] + in_gate * candidate
        )
        hidden[start:stop] = hidden_state = out_gate * np.tanh(cell_state)
    return _DirectionCache(steps, gates, cells, hidden)


def _lstm_backward(
    cache: _DirectionCache, w_recurrent: np.ndarray, d_hidden: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time, returning each item's gate gradients and previous hidden state."""
    d_gates = np.empty_like(cache.gates)
    d_cells, prev_cells, prev_hidden = np.zeros(
        (3, *cache.cells.shape), cache.cells.dtype
    )
    for step, (start, stop) in reversed(list(enumerate(cache.steps.spans))):
        curr = slice(start, stop)
        prev_start = cache.steps.spans[step - 1][0]
        prev = slice(prev_start, prev_start + stop - start)
        if step:
            prev_cells[curr], prev_hidden[curr] = cache.cells[prev], cache.hidden[prev]
        (in_gate, forget_gate, out_gate, candidate), tanh_cell = _split_gates(
            cache.gates[curr]
        ), np.tanh(cache.cells[curr])
        d_cell = d_cells[curr] + d_hidden[curr] * out_gate * (1 - tanh_cell**2)
        _split_gates(d_gates[curr])[:] = (
            d_cell * candidate * in_gate * (1 - in_gate),
            d_cell * prev_cells[curr] * forget_gate * (1 - forget_gate),
            d_hidden[curr] * tanh_cell * out_gate * (1 - out_gate),
            d_cell * in_gate * (1 - candidate**2),
        )
        if step:
            d_cells[prev] += d_cell * forget_gate
            d_hidden[prev] += d_gates[curr] @ w_recurrent.T
    return d_gates, prev_hidden
