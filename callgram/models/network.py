"""Multilayer perceptrons on min-max scaled feature counts."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from callgram.functions.fingerprints import fingerprint

LEAK = 0.01

# Number of pre-activation values per batch, chosen to fit in the CPU cache.
_CACHED_VALUES = 32_768


class Activation(NamedTuple):
    """An activation function and its derivative, both evaluated on pre-activation values."""

    apply: Callable[[np.ndarray], np.ndarray]
    slope: Callable[[np.ndarray], np.ndarray]


ACTIVATIONS = {
    "relu": Activation(lambda x: np.maximum(x, 0), lambda x: (x > 0).astype(x.dtype)),
    "leaky_relu": Activation(
        lambda x: np.maximum(x, LEAK * x),
        lambda x: np.where(x > 0, 1, LEAK).astype(x.dtype),
    ),
    "elu": Activation(
        lambda x: np.maximum(x, 0) + np.expm1(np.minimum(x, 0)),
        lambda x: np.exp(np.minimum(x, 0)),
    ),
    "sigmoid": Activation(
        lambda x: (1 + np.tanh(x / 2)) / 2, lambda x: (1 - np.tanh(x / 2) ** 2) / 4
    ),
}


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities using a numerically stable softmax."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class MinMaxScaler:
    """Scales each feature using its minimum and maximum in the training data."""

    lowest: np.ndarray
    highest: np.ndarray

    @property
    def span(self) -> np.ndarray:
        """The range of each feature, or 1 for constant features to avoid division by zero."""
        return np.where(self.highest == self.lowest, 1, self.highest - self.lowest)

    def scale(self, counts: np.ndarray) -> np.ndarray:
        """Scale counts so that the training range maps to [0, 1], without clipping."""
        return (counts - self.lowest) / self.span

    def unscale(self, scaled: np.ndarray) -> np.ndarray:
        """Convert scaled values back to raw counts."""
        return scaled * self.span + self.lowest


class Layer(NamedTuple):
    """A dense layer with ``weights[input, output]`` and one bias per output."""

    weights: np.ndarray
    bias: np.ndarray


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron whose hidden layers share one activation and whose output layer returns logits."""

    scaler: MinMaxScaler
    layers: tuple[Layer, ...]
    activation: str = "relu"

    @property
    def fingerprint(self) -> str:
        """A content hash of the activation, scaler and layer parameters."""
        arrays = (array for layer in self.layers for array in layer)
        return fingerprint(
            self.activation, self.scaler.lowest, self.scaler.highest, *arrays
        )

    @cached_property
    def count_layer(self) -> Layer:
        """The first layer fused with min-max scaling, so that it accepts raw counts."""
        weights = self.layers[0].weights / self.scaler.span[:, None]
        return Layer(weights, self.layers[0].bias - self.scaler.lowest @ weights)

    def unit_inputs(self, dense_counts: np.ndarray) -> list[np.ndarray]:
        """Return each layer's pre-activations for dense rows of counts. The last entry holds the logits."""
        return self._onward(
            dense_counts @ self.count_layer.weights + self.count_layer.bias
        )

    def outputs(self, dense_counts: np.ndarray) -> np.ndarray:
        """Return the class logits for each dense row of counts."""
        return self.unit_inputs(dense_counts)[-1]

    def varied_outputs(
        self, row: np.ndarray, features: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the logits for each single-feature perturbation of a row, up to floating-point error."""
        weights, bias = self.count_layer
        baseline = row @ weights + bias
        deltas = (counts - row[features])[:, None]
        logits = []
        batch_size = max(_CACHED_VALUES // len(bias), 1)
        for start in range(0, max(len(features), 1), batch_size):
            pre_activations = weights.take(features[start : start + batch_size], axis=0)
            pre_activations *= deltas[start : start + batch_size]
            pre_activations += baseline
            logits.append(self._onward(pre_activations)[-1])
        return np.concatenate(logits)

    def walked_outputs(
        self, row: np.ndarray, features: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the logits for the original row and after each cumulative count replacement.

        ``features`` must be distinct. Results are exact up to floating-point error.
        """
        (weights, bias), nonzero = self.count_layer, np.flatnonzero(row)
        deltas = (counts - row[features])[:, None] * weights[features]
        return self._onward(
            np.vstack([row[nonzero] @ weights[nonzero] + bias, deltas]).cumsum(axis=0)
        )[-1]

    def _onward(self, first_pre_activations: np.ndarray) -> list[np.ndarray]:
        pre_activations = [first_pre_activations]
        for layer in self.layers[1:]:
            pre_activations.append(
                ACTIVATIONS[self.activation].apply(pre_activations[-1]) @ layer.weights
                + layer.bias
            )
        return pre_activations
