"""A small convolutional network for classifying symbol sequences, with score calibration."""

import math
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 40
_HIDDEN = 32
_BATCH, _LEARNING_RATE = 64, 0.006
_BATCH_ROWS = 512


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass
class Network:
    """Binary classifier: embedding, one ReLU convolution, global max and mean pooling, a hidden layer and one logit."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, vocab_size: int, rng: np.random.Generator) -> "Network":
        def he_normal(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.normal(0, math.sqrt(2 / fan_in), (fan_in, fan_out))

        weights = {
            "embedding": rng.normal(0, 0.3, (vocab_size, _EMBEDDING)),
            "filters": he_normal(_EMBEDDING * _KERNEL, _FILTERS),
            "filter_bias": np.zeros(_FILTERS),
            "hidden": he_normal(2 * _FILTERS, _HIDDEN),
            "hidden_bias": np.zeros(_HIDDEN),
            "output": he_normal(_HIDDEN, 1)[:, 0],
            "output_bias": np.zeros(1),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def _layers(self, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        weights = self.weights
        embedded = weights["embedding"][symbols].reshape(len(symbols), -1)
        patches = sliding_window_view(embedded, _KERNEL * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ]
        patches = patches.reshape(-1, _KERNEL * _EMBEDDING)
        feature_maps = np.maximum(
            patches @ weights["filters"] + weights["filter_bias"], 0
        ).reshape(len(symbols), -1, _FILTERS)
        pooled = np.hstack([feature_maps.max(axis=1), feature_maps.mean(axis=1)])
        hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
        return (
            patches,
            feature_maps,
            pooled,
            hidden,
            hidden @ weights["output"] + weights["output_bias"],
        )

    def logits(self, symbols: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds for each row."""
        batch_logits = (
            self._layers(symbols[start : start + _BATCH_ROWS])[-1]
            for start in range(0, len(symbols), _BATCH_ROWS)
        )
        return np.concatenate([np.zeros(0), *batch_logits])

    def gradients(
        self, symbols: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        weights = self.weights
        patches, feature_maps, pooled, hidden, logits = self._layers(symbols)
        batch_size, n_positions, _ = feature_maps.shape
        d_logits = ((sigmoid(logits) - labels) / batch_size).astype(feature_maps.dtype)
        d_hidden = np.outer(d_logits, weights["output"]) * (hidden > 0)
        d_max, d_mean = np.hsplit(d_hidden @ weights["hidden"].T, 2)
        d_feature_maps = np.repeat(d_mean[:, None] / n_positions, n_positions, axis=1)
        d_feature_maps[
            np.arange(batch_size)[:, None],
            feature_maps.argmax(axis=1),
            np.arange(_FILTERS),
        ] += d_max
        d_feature_maps = (d_feature_maps * (feature_maps > 0)).reshape(-1, _FILTERS)
        d_patches = (d_feature_maps @ weights["filters"].T).reshape(
            batch_size, n_positions, _KERNEL, _EMBEDDING
        )
        d_embedded = np.zeros((*symbols.shape, _EMBEDDING), feature_maps.dtype)
        for offset in range(_KERNEL):
            d_embedded[:, offset : offset + n_positions] += d_patches[:, :, offset]
        d_columns = d_embedded.reshape(-1, _EMBEDDING).T
        embedding_grads = [
            np.bincount(symbols.ravel(), column, len(weights["embedding"]))
            for column in d_columns
        ]
        return {
            "embedding": np.column_stack(embedding_grads),
            "filters": patches.T @ d_feature_maps,
            "filter_bias": d_feature_maps.sum(axis=0),
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": hidden.T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }


def train(
    symbols: np.ndarray, labels: np.ndarray, vocab_size: int, epochs: int, seed: int = 0
) -> Network:
    """Train a network with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    network = Network.untrained(vocab_size, rng)
    first_moments = dict.fromkeys(network.weights, 0.0)
    second_moments = dict.fromkeys(network.weights, 0.0)
    order = np.concatenate([rng.permutation(len(symbols)) for _ in range(epochs)])
    batches = np.array_split(order, math.ceil(len(order) / _BATCH))
    for step, batch in enumerate(batches, start=1):
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / len(batches))
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, gradient in network.gradients(symbols[batch], labels[batch]).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            network.weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return network


def platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the calibration slope and intercept (Platt, 1999) on held-out logits using damped Newton steps."""
    n_positives = labels.sum()
    n_negatives = (~labels).sum()
    targets = np.where(
        labels, (n_positives + 1) / (n_positives + 2), 1 / (n_negatives + 2)
    )
    inputs, coefs = np.column_stack([logits, np.ones(len(logits))]), np.zeros(2)

    def loss(params: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, inputs @ params) - targets * (inputs @ params))

    for _ in range(50):
        probs = sigmoid(inputs @ coefs)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (probs - targets))
        coefs = min((coefs - step * 0.5**halvings for halvings in range(12)), key=loss)
    return float(coefs[0]), float(coefs[1])


def recall_threshold(
    positive_scores: np.ndarray, min_recall: float, confidence: float = 0.95
) -> float:
    """Return the highest threshold that achieves `min_recall` at the given confidence, based on held-out positives.

    The number of positives below the true quantile is binomial, which bounds how many may fall below the threshold.
    If there are too few positives to support any threshold, return 0, which accepts everything.
    """
    sorted_scores = np.sort(positive_scores)
    threshold = 0.0
    cdf = 0.0
    log_pmf = len(sorted_scores) * math.log(min_recall)
    for n_missed, score in enumerate(sorted_scores):
        cdf += math.exp(log_pmf)
        if cdf > 1 - confidence:
            break
        threshold = float(score)
        log_pmf += math.log(
            (len(sorted_scores) - n_missed)
            / (n_missed + 1)
            * (1 - min_recall)
            / min_recall
        )
    return threshold
