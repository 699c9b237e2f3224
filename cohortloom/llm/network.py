"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

BATCH_ROWS = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3
# Every nth example of each class is held out from training to fit the temperature.
CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 100, 301)


@dataclass(frozen=True)
class Network:
    """A network with standardised inputs, one hidden ReLU layer and a temperature-scaled output logit."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1. Unlike matmul, `einsum` gives bit-identical rows regardless of batching."""
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(
            np.einsum("ri,ih->rh", inputs, self.hidden_weights) + self.hidden_bias, 0
        )
        return (
            (hidden * self.output_weights).sum(axis=1) + self.output_bias
        ) / self.temperature

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return _sigmoid(self.logits(features))


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    n_hidden: int = 32,
    n_steps: int = 2000,
    seed: int = 0,
) -> Network:
    """Train a network and calibrate it on a stratified holdout set.

    If either class has no examples, the network predicts the smoothed prior (positives + 1) / (examples + 2)
    for every row. If there are too few examples to hold any out, the temperature stays 1.
    """
    n_features = features.shape[1]
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        prior = np.log([(len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)])
        empty = np.zeros(0)
        return Network(
            np.zeros(n_features),
            np.ones(n_features),
            np.zeros((n_features, 0)),
            empty,
            empty,
            prior,
        )

    holdout = np.zeros(len(labels), bool)
    for indices in class_indices:
        holdout[indices[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE]] = True
    network = _train_with_adam(
        features[~holdout],
        labels[~holdout],
        n_hidden,
        n_steps,
        np.random.default_rng(seed),
    )
    if not holdout.any():
        return network
    return replace(
        network,
        temperature=fit_temperature(network.logits(features[holdout]), labels[holdout]),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss, by grid search.

    Labels are smoothed with one pseudo-count per class (Platt, 1999). Otherwise, perfect predictions would
    drive the temperature to zero.
    """
    n_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    losses = [
        np.sum(np.logaddexp(0, logits / value) - targets * logits / value)
        for value in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _train_with_adam(
    features: np.ndarray,
    labels: np.ndarray,
    n_hidden: int,
    n_steps: int,
    rng: np.random.Generator,
) -> Network:
    """Minimise the L2-regularised log loss using Adam with linear learning rate decay."""
    mean = features.mean(axis=0, dtype=float)
    std = features.std(axis=0, dtype=float) + 1e-6
    parameters = [
        rng.normal(0, len(mean) ** -0.5, (len(mean), n_hidden)),
        np.zeros(n_hidden),
        rng.normal(0, n_hidden**-0.5, n_hidden),
        np.zeros(1),
    ]
    hidden_weights, hidden_bias, output_weights, output_bias = parameters
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, n_steps + 1):
        batch_indices = rng.integers(len(labels), size=BATCH_ROWS)
        inputs = (features[batch_indices] - mean) / std
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        errors = (
            _sigmoid(hidden @ output_weights + output_bias) - labels[batch_indices]
        ) / BATCH_ROWS
        hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
        gradients = [
            inputs.T @ hidden_errors + WEIGHT_DECAY * hidden_weights,
            hidden_errors.sum(axis=0),
            errors @ hidden + WEIGHT_DECAY * output_weights,
            errors.sum(),
        ]
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / n_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(mean, std, *parameters)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
