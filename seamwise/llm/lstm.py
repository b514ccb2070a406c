"""A NumPy bidirectional LSTM that outputs one logit per sequence element.

Variable-length sequences are packed without padding: they are sorted by descending length, so the active sequences
at any time step are a prefix of the batch. Both directions are vectorised along a leading axis of size 2.
"""

from dataclasses import dataclass

import numpy as np

from seamwise.llm.arrays import gather_indices, sizes_to_offsets, offsets_to_row_indices
from seamwise.llm.networks import Adam, sigmoid


@dataclass(frozen=True)
class BidirectionalLstm:
    """A bidirectional LSTM with gate weights ordered as input gate, forget gate, output gate, candidate state."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, n_features: int, n_hidden: int, rng: np.random.Generator
    ) -> "BidirectionalLstm":
        weights = {
            "input": rng.normal(0, 0.1, (2, n_features, 4 * n_hidden)),
            "recurrent": rng.normal(0, 0.1, (2, n_hidden, 4 * n_hidden)),
            "bias": np.zeros((2, 1, 4 * n_hidden)),
            "out": rng.normal(0, 0.3, (2, n_hidden, 1)),
            "out_bias": np.zeros(1),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        targets: np.ndarray,
        n_hidden: int = 16,
        n_steps: int = 400,
        batch_size: int = 24,
        seed: int = 0,
    ) -> "BidirectionalLstm":
        """Train on non-empty sequences, given as rows of `features` delimited by `offsets`."""
        rng = np.random.default_rng(seed)
        network = cls.untrained(features.shape[1], n_hidden, rng)
        optimiser = Adam(network.weights, n_steps, rate=0.04, decay=0.01)
        for batch in rng.integers(len(offsets) - 1, size=(n_steps, batch_size)):
            seq_ids, rows = gather_indices(offsets, batch)
            optimiser.update(
                network.gradients(
                    features[rows],
                    sizes_to_offsets(np.bincount(seq_ids)),
                    targets[rows],
                )
            )
        return network

    def logits(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        rows, step_offsets = _build_step_schedule(offsets)
        _, _, hidden = self._forward(features[rows], step_offsets)
        return self._read_out(hidden, rows)

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, targets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean log loss using backpropagation through time."""
        rows, step_offsets = _build_step_schedule(offsets)
        inputs = features[rows]
        gates, cells, hidden = self._forward(inputs, step_offsets)
        logit_grads = (
            (sigmoid(self._read_out(hidden, rows)) - targets) / len(targets)
        ).astype(hidden.dtype)

        batch_sizes = np.diff(step_offsets)
        prev_indices = np.arange(step_offsets[1], step_offsets[-1]) - np.repeat(
            batch_sizes[:-1], batch_sizes[1:]
        )
        prev_cells = np.concatenate(
            [np.zeros_like(cells[:, : step_offsets[1]]), cells[:, prev_indices]], axis=1
        )
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        tanh_cells = np.tanh(cells)
        dh_dc = output_gate * (1 - tanh_cells**2)
        gate_grads = np.concatenate(
            [
                candidate * input_gate * (1 - input_gate),
                prev_cells * forget_gate * (1 - forget_gate),
                tanh_cells * output_gate * (1 - output_gate),
                input_gate * (1 - candidate**2),
            ],
            axis=2,
        )
        hidden_grads = logit_grads[rows][:, :, None] * self.weights["out"].transpose(
            0, 2, 1
        )
        cell_grads = np.zeros_like(cells)
        recurrent_transposed = self.weights["recurrent"].transpose(0, 2, 1)
        for step in reversed(range(len(batch_sizes))):
            curr = slice(step_offsets[step], step_offsets[step + 1])
            cell_grad = cell_grads[:, curr] + hidden_grads[:, curr] * dh_dc[:, curr]
            gate_grads[:, curr] *= np.concatenate(
                [cell_grad, cell_grad, hidden_grads[:, curr], cell_grad], axis=2
            )
            if step:
                prev = slice(
                    step_offsets[step - 1], step_offsets[step - 1] + batch_sizes[step]
                )
                hidden_grads[:, prev] += gate_grads[:, curr] @ recurrent_transposed
                cell_grads[:, prev] = cell_grad * forget_gate[:, curr]
        return {
            "input": inputs.transpose(0, 2, 1) @ gate_grads,
            "recurrent": hidden[:, prev_indices].transpose(0, 2, 1)
            @ gate_grads[:, step_offsets[1] :],
            "bias": gate_grads.sum(axis=1, keepdims=True),
            "out": hidden.transpose(0, 2, 1) @ logit_grads[rows][:, :, None],
            "out_bias": logit_grads.sum(keepdims=True),
        }

    def _forward(
        self, inputs: np.ndarray, step_offsets: list[int]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass on packed inputs and return the gates, cell states and hidden states."""
        n = self.weights["out"].shape[1]
        gates = inputs @ self.weights["input"] + self.weights["bias"]
        cells, hidden = np.zeros((2, *gates.shape[:2], n), gates.dtype)
        prev = slice(0, 0)
        for start, stop in zip(step_offsets, step_offsets[1:]):
            prev = slice(prev.start, prev.start + stop - start)
            curr = slice(start, stop)
            gate = gates[:, curr]
            gate += hidden[:, prev] @ self.weights["recurrent"]
            gate[..., : 3 * n] = sigmoid(gate[..., : 3 * n])
            gate[..., 3 * n :] = np.tanh(gate[..., 3 * n :])
            cells[:, curr] = (
                gate[..., n : 2 * n] * cells[:, prev]
                + gate[..., :n] * gate[..., 3 * n :]
            )
            hidden[:, curr] = gate[..., 2 * n : 3 * n] * np.tanh(cells[:, curr])
            prev = curr
        return gates, cells, hidden

    def _read_out(self, hidden: np.ndarray, rows: np.ndarray) -> np.ndarray:
        summed_outputs = np.bincount(
            rows.ravel(), (hidden @ self.weights["out"]).ravel(), rows.shape[1]
        )
        return summed_outputs + self.weights["out_bias"]


def _build_step_schedule(offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return the packed row indices for each direction, and the offset of each time step within them."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    step_offsets = sizes_to_offsets(len(lengths) - np.cumsum(np.bincount(lengths))[:-1])
    step = offsets_to_row_indices(step_offsets)
    seq_ids = longest_first[np.arange(step_offsets[-1]) - step_offsets[step]]
    return (
        np.stack([offsets[seq_ids] + step, offsets[seq_ids + 1] - 1 - step]),
        step_offsets.tolist(),
    )
