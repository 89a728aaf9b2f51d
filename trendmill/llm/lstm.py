"""A small bidirectional LSTM for binary sequence labeling.

Variable-length sequences are concatenated into one matrix. Each time step is batched across all
sequences and both directions, so no padding or truncation is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from trendmill.llm.words import RaggedArray


class BiLstm(NamedTuple):
    """Model weights. The first axis of the three gate arrays is the direction."""

    embedding: np.ndarray
    embedding_bias: np.ndarray
    input_gates: np.ndarray
    state_gates: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> BiLstm:
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return scale * rng.standard_normal(shape, np.float32)

        # Initialize the forget gate bias to 1 so context is retained from the start of training.
        gate_bias = np.tile(np.repeat(np.float32([0, 1, 0, 0]), hidden_size), (2, 1, 1))
        return cls(
            sample_normal(0.05, input_size, hidden_size),
            sample_normal(0, hidden_size),
            sample_normal(hidden_size**-0.5, 2, hidden_size, 4 * hidden_size),
            sample_normal(hidden_size**-0.5, 2, hidden_size, 4 * hidden_size),
            gate_bias,
            sample_normal(0.1, 3 * hidden_size),
            sample_normal(0, 1),
        )

    def embed(self, vectors: np.ndarray) -> np.ndarray:
        """Project each step's feature vector to a low-dimensional embedding."""
        return np.tanh(vectors @ self.embedding + self.embedding_bias)

    def logits(self, embedded: RaggedArray) -> np.ndarray:
        """Return the positive-class logit for each embedded step, given its full sequence."""
        return self._read(embedded, None) @ self.output + self.output_bias

    def gradients(self, sequences: RaggedArray, labels: np.ndarray) -> BiLstm:
        """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
        tape, hidden_size = [], len(self.embedding_bias)
        encoded = self._read(
            RaggedArray(self.embed(sequences.values), sequences.bounds), tape
        )
        d_logits = (_sigmoid(encoded @ self.output + self.output_bias) - labels) / len(
            labels
        )
        embedded = encoded[:, :hidden_size]
        d_encoded = self.output.reshape(3, 1, hidden_size) * d_logits[:, None]
        d_embedded = d_encoded[0]
        d_outputs = d_encoded[1:]

        d_gates = np.zeros((2, len(labels), 4 * hidden_size), encoded.dtype)
        prev_states = np.zeros_like(d_outputs)
        d_states, d_cells = np.zeros(
            (2, 2, len(sequences.sizes), hidden_size), encoded.dtype
        )
        for (
            idx,
            prev_state,
            prev_cell,
            input_gate,
            forget_gate,
            output_gate,
            candidate,
            tanh_cell,
        ) in reversed(tape):
            active = np.s_[:, : prev_state.shape[1]]
            d_state = d_states[active] + d_outputs[idx]
            d_cell = d_cells[active] + d_state * output_gate * (1 - tanh_cell**2)
            gate_grads = [
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * prev_cell * forget_gate * (1 - forget_gate),
                d_state * tanh_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            ]
            d_gates[idx] = d_step = np.concatenate(gate_grads, axis=2)
            prev_states[idx] = prev_state
            d_states[active], d_cells[active] = (
                d_step @ _batch_transpose(self.state_gates),
                d_cell * forget_gate,
            )

        d_embedded += (d_gates @ _batch_transpose(self.input_gates)).sum(axis=0)
        d_embedded *= 1 - embedded**2
        return BiLstm(
            sequences.values.T @ d_embedded,
            d_embedded.sum(axis=0),
            embedded.T @ d_gates,
            _batch_transpose(prev_states) @ d_gates,
            d_gates.sum(axis=1, keepdims=True),
            d_logits @ encoded,
            d_logits.sum(keepdims=True),
        )

    def _read(self, sequences: RaggedArray, tape: list | None) -> np.ndarray:
        """Run the forward pass, concatenating each step's embedding with both hidden states."""
        embedded = sequences.values
        hidden_size = len(self.embedding_bias)
        outputs = np.zeros((2, *embedded.shape), embedded.dtype)
        state, cell = np.zeros(
            (2, 2, len(sequences.sizes), hidden_size), embedded.dtype
        )
        for row_indices in _iter_time_steps(sequences):
            idx = (np.array([[0], [1]]), row_indices)
            active = np.s_[:, : row_indices.shape[1]]
            prev = state[active], cell[active]
            gates = embedded[row_indices] @ self.input_gates + self.gate_bias
            gates += prev[0] @ self.state_gates
            activations, candidate = _sigmoid(gates[..., : 3 * hidden_size]), np.tanh(
                gates[..., 3 * hidden_size :]
            )
            input_gate, forget_gate, output_gate = (
                activations[..., i * hidden_size : (i + 1) * hidden_size]
                for i in range(3)
            )
            cell = forget_gate * prev[1] + input_gate * candidate
            tanh_cell = np.tanh(cell)
            outputs[idx] = state = output_gate * tanh_cell
            if tape is not None:
                tape.append(
                    (
                        idx,
                        *prev,
                        input_gate,
                        forget_gate,
                        output_gate,
                        candidate,
                        tanh_cell,
                    )
                )
        return np.hstack([embedded, *outputs])


def train(
    model: BiLstm,
    next_batch: Callable[[], tuple[RaggedArray, np.ndarray]],
    steps: int,
    rate: float,
) -> BiLstm:
    """Train with AdamW, gradient clipping and a learning rate that decays to zero."""
    weights = [array.copy() for array in model]
    first_moments, second_moments = (
        [np.zeros_like(array) for array in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        gradients = BiLstm(*weights).gradients(*next_batch())
        clip_factor = max(
            1.0, float(np.sqrt(sum(np.sum(array**2) for array in gradients)))
        )
        learning_rate = rate * min(1.0, 2 * (1 - (step - 1) / steps))
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient / clip_factor - m)
            v += 0.01 * ((gradient / clip_factor) ** 2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-4)
            weight -= learning_rate * (update + 0.02 * weight)
    return BiLstm(*weights)


def _iter_time_steps(sequences: RaggedArray) -> Iterator[np.ndarray]:
    """Yield the row indices for both directions at each time step, longest sequences first."""
    order = np.argsort(-sequences.sizes, kind="stable")
    start_rows = np.stack(
        [sequences.bounds[:-1][order], sequences.bounds[1:][order] - 1]
    )
    sorted_lengths = sequences.sizes[order][::-1]
    time_steps = np.arange(sorted_lengths.max(initial=0))
    for t, n_finished in enumerate(
        np.searchsorted(sorted_lengths, time_steps, "right")
    ):
        yield start_rows[:, : len(order) - n_finished] + [[t], [-t]]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _batch_transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(1, 2)
