"""A batched bidirectional LSTM in NumPy that outputs one logit per sequence element.

Each time step is vectorized over both directions and all sequences, which amortizes Python
overhead across the batch. The first array axis is the direction.
"""

from __future__ import annotations

import numpy as np

from gaugeworks.llm.arrays import PackedSequences
from gaugeworks.llm.descent import Weights, sigmoid


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize weights in gate order (input, forget, output, candidate), with forget bias 1."""
    bias = np.zeros((2, 1, 4 * hidden_size))
    bias[..., hidden_size : 2 * hidden_size] = 1
    return {
        "input": rng.normal(0, input_size**-0.5, (2, input_size, 4 * hidden_size)),
        "recurrent": rng.normal(
            0, hidden_size**-0.5, (2, hidden_size, 4 * hidden_size)
        ),
        "gate_bias": bias,
        "output": rng.normal(0, hidden_size**-0.5, (2, hidden_size, 1)),
        "output_bias": np.zeros(1),
    }


class Reading:
    """Forward pass over ragged vector sequences, exposing ``logits`` and on-demand gradients."""

    def __init__(self, weights: Weights, vectors: np.ndarray, offsets: np.ndarray):
        layout = PackedSequences(offsets)
        self._weights = weights
        self._moves = [(None, step) for step in layout.steps[:1]] + layout.moves()
        self._orders = np.stack([layout.forwards(), layout.backwards()])
        self._inputs = vectors[self._orders]
        self._gates = gates = self._inputs @ weights["input"] + weights["gate_bias"]
        in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=2)
        self._cells, self._states = cells, states = np.empty((2, *in_gate.shape))

        sigmoid_end = 3 * in_gate.shape[2]
        for prev, step in self._moves:
            if prev:
                gates[:, step] += states[:, prev] @ weights["recurrent"]
            gates[:, step, :sigmoid_end] = sigmoid(gates[:, step, :sigmoid_end])
            candidate[:, step] = np.tanh(candidate[:, step])
            cells[:, step] = in_gate[:, step] * candidate[:, step]
            if prev:
                cells[:, step] += forget_gate[:, step] * cells[:, prev]
            states[:, step] = out_gate[:, step] * np.tanh(cells[:, step])
        outputs = self._in_given_order(states @ weights["output"])
        self.logits = outputs[:, 0] + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Compute the weight and input gradients using backpropagation through time."""
        weights = self._weights
        cells = self._cells
        states = self._states
        d_outputs = d_logits[self._orders][..., None]
        d_states = d_outputs @ weights["output"].mT
        d_cells = np.zeros_like(cells)
        d_gates = np.empty_like(self._gates)
        d_recurrent = np.zeros_like(weights["recurrent"])
        gates = np.split(self._gates, 4, axis=2)

        for prev, step in reversed(self._moves):
            in_gate, forget_gate, out_gate, candidate = (
                gate[:, step] for gate in gates
            )
            cell_tanh = np.tanh(cells[:, step])
            d_cell = d_cells[:, step] + d_states[:, step] * out_gate * (
                1 - cell_tanh**2
            )
            d_gates[:, step] = np.concatenate(
                [
                    d_cell * candidate * in_gate * (1 - in_gate),
                    d_cell
                    * (cells[:, prev] if prev else 0)
                    * forget_gate
                    * (1 - forget_gate),
                    d_states[:, step] * cell_tanh * out_gate * (1 - out_gate),
                    d_cell * in_gate * (1 - candidate**2),
                ],
                axis=2,
            )
            if prev:
                d_cells[:, prev] += d_cell * forget_gate
                d_states[:, prev] += d_gates[:, step] @ weights["recurrent"].mT
                d_recurrent += states[:, prev].mT @ d_gates[:, step]

        gradients = {
            "input": self._inputs.mT @ d_gates,
            "recurrent": d_recurrent,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "output": states.mT @ d_outputs,
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, self._in_given_order(d_gates @ weights["input"].mT)

    def _in_given_order(self, values: np.ndarray) -> np.ndarray:
        """Unpack values into input order and sum over both directions."""
        total = np.zeros(values.shape[1:])
        for order, direction_values in zip(self._orders, values):
            total[order] += direction_values
        return total
