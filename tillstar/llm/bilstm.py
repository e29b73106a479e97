"""A NumPy bidirectional LSTM that outputs one logit per sequence element."""

from __future__ import annotations

import numpy as np

from tillstar.llm.learning import sigmoid


class BiLSTM:
    """A dense input layer, a bidirectional LSTM and a linear output layer.

    Sequences are passed concatenated, along with their `lengths`. Both directions are vectorized
    together: the first axis of the recurrent weights and states is the direction (forward, backward).
    """

    def __init__(
        self,
        n_features: int,
        hidden_size: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ):
        def init_weights(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(dtype)

        self.width = hidden_size
        self.embedding = init_weights(n_features, hidden_size, scale=0.02)
        self.from_input = init_weights(
            2, hidden_size, 4 * hidden_size, scale=hidden_size**-0.5
        )
        self.from_state = init_weights(
            2, hidden_size, 4 * hidden_size, scale=0.5 * hidden_size**-0.5
        )
        self.gate_bias = np.zeros((2, 1, 4 * hidden_size), dtype)
        self.read_out = init_weights(2, hidden_size, scale=hidden_size**-0.5)
        self.bias = np.zeros(1, dtype)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.from_input,
            self.from_state,
            self.gate_bias,
            self.read_out,
            self.bias,
        ]

    def embed(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.embedding)

    def logits(
        self, embedded: np.ndarray, lengths: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Run the forward pass, sorting sequences longest first so finished ones are sliced off instead of padded."""
        longest_first = np.argsort(-lengths, kind="stable")
        ends = np.cumsum(lengths)[longest_first]
        lengths = lengths[longest_first]
        hidden = cell = np.zeros((2, len(lengths), self.width), embedded.dtype)
        logits = np.zeros((2, len(embedded)), embedded.dtype)
        for step in range(lengths.max(initial=0)):
            n_active = np.count_nonzero(lengths > step)
            indices = np.array(
                [
                    ends[:n_active] - lengths[:n_active] + step,
                    ends[:n_active] - 1 - step,
                ]
            )
            prev_hidden = hidden[:, :n_active]
            prev_cell = cell[:, :n_active]
            gate_logits = (
                embedded[indices] @ self.from_input
                + prev_hidden @ self.from_state
                + self.gate_bias
            )
            gates = sigmoid(gate_logits).reshape(2, n_active, 4, self.width)
            in_gate, forget_gate, out_gate, candidate = np.moveaxis(gates, 2, 0)
            # 2 * sigmoid(x) - 1 equals tanh(x / 2), so one activation covers the three gates and the candidate.
            cell = forget_gate * prev_cell + in_gate * (2 * candidate - 1)
            hidden = out_gate * np.tanh(cell)
            logits[[[0], [1]], indices] = np.einsum("dnw,dw->dn", hidden, self.read_out)
            if cache is not None:
                cache.append((indices, prev_hidden, prev_cell, gates, cell))
        return logits.sum(axis=0) + self.bias

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute mean cross-entropy gradients by backpropagation through time, in the order of `parameters`."""
        embedded, cache = self.embed(features), []
        d_logits = (sigmoid(self.logits(embedded, lengths, cache)) - labels) / len(
            labels
        )
        _, d_from_input, d_from_state, d_gate_bias, d_read_out, _ = map(
            np.zeros_like, self.parameters
        )
        d_embedded = np.zeros((2, *embedded.shape), embedded.dtype)
        d_hidden_next, d_cell_next = np.zeros(
            (2, 2, len(lengths), self.width), embedded.dtype
        )
        for indices, prev_hidden, prev_cell, gates, cell in reversed(cache):
            n_active = indices.shape[1]
            tanh_cell = np.tanh(cell)
            in_gate, forget_gate, out_gate, candidate = np.moveaxis(gates, 2, 0)
            d_read_out += np.einsum(
                "dn,dnw->dw", d_logits[indices], out_gate * tanh_cell
            )
            d_hidden = (
                d_hidden_next[:, :n_active]
                + d_logits[indices][..., None] * self.read_out[:, None]
            )
            d_cell = d_cell_next[:, :n_active] + d_hidden * out_gate * (
                1 - tanh_cell**2
            )
            d_gates = [
                d_cell * (2 * candidate - 1),
                d_cell * prev_cell,
                d_hidden * tanh_cell,
                2 * d_cell * in_gate,
            ]
            d_gate_logits = (np.stack(d_gates, axis=2) * gates * (1 - gates)).reshape(
                2, n_active, -1
            )
            d_from_input += embedded[indices].mT @ d_gate_logits
            d_from_state += prev_hidden.mT @ d_gate_logits
            d_gate_bias += d_gate_logits.sum(axis=1, keepdims=True)
            d_embedded[[[0], [1]], indices] = d_gate_logits @ self.from_input.mT
            d_hidden_next[:, :n_active], d_cell_next[:, :n_active] = (
                d_gate_logits @ self.from_state.mT,
                d_cell * forget_gate,
            )
        d_embedding = features.T @ (d_embedded.sum(axis=0) * (1 - embedded**2))
        return [
            d_embedding,
            d_from_input,
            d_from_state,
            d_gate_bias,
            d_read_out,
            d_logits.sum(keepdims=True),
        ]
