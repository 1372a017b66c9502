"""Forward and backward passes of a bidirectional LSTM that computes per-character tag scores.

The input and forget gates are coupled, as in the tagger of Lample et al. (2016). This bounds the cell state to
[-1, 1], so a network trained on short sequences stays stable on longer ones. Arrays are time-major with the batch
axis last, and both directions are computed in the same vectorized operations.
"""

from typing import NamedTuple

import numpy as np

from hazeline.llm.learning import Weights


class ForwardCache(NamedTuple):
    """Inputs and activations saved for the backward pass."""

    symbols: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    squashed: np.ndarray


def initial_weights(
    rng: np.random.Generator,
    vocab_size: int,
    n_tags: int,
    embedding_dim: int,
    hidden_size: int,
) -> Weights:
    """Initialize random weights. Each direction's input is its previous hidden state, an embedding, and a bias term."""
    recurrent = rng.normal(
        0,
        1 / np.sqrt(hidden_size + embedding_dim),
        (2, 3 * hidden_size, hidden_size + embedding_dim + 1),
    )
    recurrent[:, :hidden_size, -1] = -np.linspace(0, 1.2, hidden_size)
    return {
        "embedding": rng.normal(0, 0.7, (vocab_size, embedding_dim)),
        "recurrent": recurrent,
        "output": rng.normal(0, 1 / np.sqrt(2 * hidden_size), (2, n_tags, hidden_size)),
        "bias": np.zeros((n_tags, 1)),
    }


def emissions(
    weights: Weights, symbols: np.ndarray, traced: bool = False
) -> tuple[np.ndarray, ForwardCache]:
    """Run the forward pass on ``symbols`` (time, batch) and return emission scores (time, tags, batch) and the cache.

    Unless ``traced`` is set, all time steps reuse one activation slot, which then stays in the CPU cache.
    """
    (n_steps, batch_size), (_, n_tags, hidden_size), dtype = (
        symbols.shape,
        weights["output"].shape,
        weights["output"].dtype,
    )
    n_slots = n_steps + 1 if traced else 1
    inputs = np.zeros((n_slots, 2, weights["recurrent"].shape[2], batch_size), dtype)
    inputs[:, :, -1] = 1
    gates = np.empty((n_slots, 2, 3, hidden_size, batch_size), dtype)
    cells, tanh_cells = np.zeros((2, n_slots, 2, hidden_size, batch_size), dtype)
    scores = np.empty((2, n_steps, n_tags, batch_size), dtype)
    for step, step_symbols in enumerate(np.stack([symbols, symbols[::-1]], axis=1)):
        slot, next_slot = (step, step + 1) if traced else (0, 0)
        inputs[slot, :, hidden_size:-1] = (
            weights["embedding"].take(step_symbols, axis=0).swapaxes(1, 2)
        )
        step_gates = gates[slot]
        cell_delta = tanh_cells[slot]
        np.matmul(
            weights["recurrent"],
            inputs[slot],
            out=step_gates.reshape(2, -1, batch_size),
        )
        np.tanh(step_gates, out=step_gates)
        # Rescale tanh to [0, 1] to get the sigmoid activation for the input and output gates.
        sigmoid_gates = step_gates[:, :2]
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        np.subtract(step_gates[:, 2], cells[slot], out=cell_delta)
        cell_delta *= step_gates[:, 0]
        np.add(cells[slot], cell_delta, out=cells[next_slot])
        np.tanh(cells[next_slot], out=tanh_cells[slot])
        hidden_state = np.multiply(
            step_gates[:, 1], tanh_cells[slot], out=inputs[next_slot, :, :hidden_size]
        )
        np.matmul(weights["output"], hidden_state, out=scores[:, step])
    scores[0] += scores[1, ::-1]
    scores[0] += weights["bias"]
    return scores[0], ForwardCache(symbols, inputs, gates[:-1], cells, tanh_cells[:-1])


def backward(weights: Weights, cache: ForwardCache, d_scores: np.ndarray) -> Weights:
    """Compute the weight gradients from the score gradients by backpropagation through time."""
    n_steps, _, _, hidden_size, batch_size = cache.gates.shape
    d_directional_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_outputs = weights["output"].swapaxes(1, 2) @ d_directional_scores
    input_gate, output_gate, candidate = np.moveaxis(cache.gates, 2, 0)
    d_hidden_d_cell = output_gate * (1 - cache.squashed**2)
    d_gates = np.stack(
        [
            (candidate - cache.cells[:-1]) * 2 * input_gate * (1 - input_gate),
            cache.squashed * 2 * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ],
        axis=2,
    )
    d_inputs = np.zeros_like(cache.inputs)
    d_cell = np.zeros_like(cache.cells[0])
    recurrent_transposed = np.ascontiguousarray(weights["recurrent"].swapaxes(1, 2))
    for step in reversed(range(n_steps)):
        d_hidden = d_outputs[step] + d_inputs[step + 1, :, :hidden_size]
        d_cell += d_hidden * d_hidden_d_cell[step]
        d_gates[step, :, ::2] *= d_cell[:, None]
        d_gates[step, :, 1] *= d_hidden
        d_cell -= d_cell * input_gate[step]
        np.matmul(
            recurrent_transposed,
            d_gates[step].reshape(2, -1, batch_size),
            out=d_inputs[step],
        )

    d_embedded = (
        d_inputs[:-1, 0, hidden_size:-1] + d_inputs[-2::-1, 1, hidden_size:-1]
    ).swapaxes(0, 1)
    d_embedding_cols = [
        np.bincount(cache.symbols.ravel(), d_feature.ravel(), len(weights["embedding"]))
        for d_feature in d_embedded
    ]
    return {
        "embedding": np.stack(d_embedding_cols, axis=1),
        "recurrent": (
            d_gates.reshape(n_steps, 2, -1, batch_size)
            @ cache.inputs[:-1].swapaxes(2, 3)
        ).sum(axis=0),
        "output": (
            d_directional_scores @ cache.inputs[1:, :, :hidden_size].swapaxes(2, 3)
        ).sum(axis=0),
        "bias": d_scores.sum(axis=(0, 2))[:, None],
    }
