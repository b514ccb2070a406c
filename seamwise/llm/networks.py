"""A two-layer neural network in NumPy, with an Adam optimiser and temperature scaling for calibration."""

from dataclasses import dataclass

import numpy as np

_TEMPERATURE_GRID = np.geomspace(0.25, 8, 101)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_loss(logits: np.ndarray, targets: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - targets * logits))


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimises held-out log loss (Guo et al., ICML 2017), or 1 for empty input.

    Platt's target smoothing prevents overconfidence when the sample has no misclassifications.
    """
    if not len(targets):
        return 1.0
    n_positive = targets.sum()
    n_negative = (1 - targets).sum()
    smoothed = targets * (n_positive + 1) / (n_positive + 2) + (1 - targets) / (
        n_negative + 2
    )
    return float(
        min(
            _TEMPERATURE_GRID,
            key=lambda temperature: log_loss(logits / temperature, smoothed),
        )
    )


class Adam:
    """Updates weights in place, with decoupled weight decay and linear learning rate decay to zero over `n_steps`."""

    def __init__(
        self,
        weights: dict[str, np.ndarray],
        n_steps: int,
        rate: float,
        decay: float = 0.0,
    ):
        self._weights = weights
        self._n_steps = n_steps
        self._rate = rate
        self._decay = decay
        self._moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in weights.items()
        }
        self._step = 0

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        learning_rate = self._rate * (1 - self._step / self._n_steps)
        self._step += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**self._step)
                / (np.sqrt(second_moment / (1 - 0.99**self._step)) + 1e-8)
            )
            self._weights[name] -= learning_rate * (
                direction + self._decay * self._weights[name]
            )


@dataclass(frozen=True)
class TwoLayerNetwork:
    """A binary classifier with standardised inputs, one hidden ReLU layer and a single output logit."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        targets: np.ndarray,
        n_hidden: int = 32,
        n_steps: int = 1500,
        seed: int = 0,
    ) -> "TwoLayerNetwork":
        rng = np.random.default_rng(seed)
        weights = {
            "hidden": rng.normal(
                0, 0.3 / np.sqrt(features.shape[1]), (features.shape[1], n_hidden)
            ),
            "hidden_bias": np.zeros(n_hidden),
            "out": rng.normal(0, 1 / np.sqrt(n_hidden), n_hidden),
            "out_bias": np.zeros(1),
        }
        std = features.std(axis=0)
        network = cls(features.mean(axis=0), np.where(std > 1e-6, std, 1), weights)
        optimiser = Adam(weights, n_steps, rate=0.005, decay=0.3)
        for batch in rng.integers(len(targets), size=(n_steps, 128)):
            optimiser.update(network.gradients(features[batch], targets[batch]))
        return network

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._layers(features)[-1]

    def gradients(
        self, features: np.ndarray, targets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of `log_loss` with respect to the weights."""
        inputs, hidden, logits = self._layers(features)
        logit_grads = (sigmoid(logits) - targets) / len(targets)
        hidden_grads = np.outer(logit_grads, self.weights["out"]) * (hidden > 0)
        return {
            "hidden": inputs.T @ hidden_grads,
            "hidden_bias": hidden_grads.sum(axis=0),
            "out": hidden.T @ logit_grads,
            "out_bias": logit_grads.sum(keepdims=True),
        }

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(
            0, inputs @ self.weights["hidden"] + self.weights["hidden_bias"]
        )
        return inputs, hidden, hidden @ self.weights["out"] + self.weights["out_bias"]
