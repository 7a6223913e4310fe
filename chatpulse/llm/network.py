"""A two-layer MLP for binary classification, with temperature scaling (Guo et al., ICML 2017)."""

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32

_TRAINING_STEPS = 2000
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class MLPClassifier:
    """Binary classifier with standardised inputs, one tanh hidden layer and one output logit."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the standardised inputs, hidden activations and uncalibrated logits per row."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = (features - self.centre) / self.scale
        hidden = np.tanh(inputs @ hidden_weights + hidden_bias)
        return inputs, hidden, hidden @ output_weights + output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.forward(features)[-1] / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, seed: int = 0
) -> MLPClassifier:
    """Train the network, holding out every fifth row to calibrate the temperature.

    Labels must be between 0 and 1. With no training rows, the model always predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    hidden_weights = rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS))
    weights = (
        hidden_weights,
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    )
    if not len(labels):
        return MLPClassifier(np.zeros(num_features), np.ones(num_features), weights)

    network = MLPClassifier(features.mean(axis=0), features.std(axis=0) + 0.01, weights)
    calibration_mask = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    _train_with_adam(
        network, features[~calibration_mask], labels[~calibration_mask], rng
    )
    if not calibration_mask.any():
        return network
    logits = network.forward(features[calibration_mask])[-1]
    return replace(
        network, temperature=fit_temperature(logits, labels[calibration_mask])
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises the cross-entropy of the scaled logits.

    Targets are Laplace-smoothed to avoid overconfidence on a small, separable calibration set
    (Platt, 1999).
    """
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    targets = labels * (num_positive + 1) / (num_positive + 2) + (1 - labels) / (
        num_negative + 2
    )

    def loss(temperature: float) -> float:
        scaled_logits = logits / temperature
        return np.mean(np.logaddexp(0, scaled_logits) - targets * scaled_logits)

    return float(min(_TEMPERATURES, key=loss))


def _train_with_adam(
    network: MLPClassifier,
    features: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimise cross-entropy using Adam with learning rate decay, updating the weights in place."""
    moments = [
        (np.zeros_like(weight), np.zeros_like(weight)) for weight in network.weights
    ]
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        inputs, hidden, logits = network.forward(features[batch_indices])
        output_delta = (_sigmoid(logits) - labels[batch_indices]) / _BATCH_SIZE
        hidden_delta = np.outer(output_delta, network.weights[2]) * (1 - hidden**2)
        gradients = (
            inputs.T @ hidden_delta,
            hidden_delta.sum(axis=0),
            hidden.T @ output_delta,
            output_delta.sum(),
        )

        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, (first_moment, second_moment) in zip(
            network.weights, gradients, moments
        ):
            gradient = gradient + _WEIGHT_DECAY * weight
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
