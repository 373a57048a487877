"""Multilayer perceptrons, trained with minibatch Adam."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import ClassVar, Self

import numpy as np
from pyspark import Broadcast

from callgram.models.network import ACTIVATIONS, Layer, Network, MinMaxScaler, softmax
from callgram.operators.features import collect_feature_ranges_by_group
from callgram.training.data import FitSample, TrainingData
from callgram.training.learner import (
    Fitted,
    Learner,
    Progress,
    Step,
    confusion,
    model_tables,
    require_score,
    run_tasks,
    stop_early,
)

# Adam's default decay rates (beta1, beta2), and the epsilon that prevents division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8

# Smaller values are flushed to zero before they become subnormal, which would slow arithmetic down about 100x.
_NEGLIGIBLE_ERROR = 1e-12
_NEGLIGIBLE_MOMENT = 1e-30


@dataclass(frozen=True)
class Perceptron(Learner):
    """Hyperparameters for a network with ``num_layers`` hidden layers of ``hidden_dim`` units."""

    kind: ClassVar[str] = "net"

    num_layers: int = 1
    hidden_dim: int = 256
    activation: str = "relu"
    dropout_rate: float = 0.2
    batch_size: int = 64
    learning_rate: float = 0.00259
    epochs: int = 400
    patience: int | None = 50
    stop_score: str = "f1_macro"

    def __post_init__(self) -> None:
        require_score(self.stop_score)
        if self.activation not in ACTIVATIONS:
            raise ValueError(
                f"Unknown activation '{self.activation}'; choose from {', '.join(ACTIVATIONS)}."
            )
        if not (self.num_layers > 0 and self.epochs > 0 and 0 <= self.dropout_rate < 1):
            raise ValueError(
                f"{self} needs a hidden layer, an epoch and a dropout rate below 1."
            )

    @classmethod
    def fit_all(
        cls, data: TrainingData, fits: Sequence[tuple[Self, int]]
    ) -> list[Fitted]:
        """Train each fit with min-max scaling over all its training rows; keep the epoch with the best ``stop_score``.

        Adam steps are sequential, so each fit runs as a single task.
        """
        ranges_by_fold = collect_feature_ranges_by_group(data.rows, "fold", data.width)
        tasks = []
        for settings, fold in fits:
            train_ranges = np.array(
                [
                    ranges
                    for fold_id, ranges in ranges_by_fold.items()
                    if fold_id != fold
                ]
                or np.zeros((1, 2, data.width))
            )
            optimizer = _AdamOptimizer(
                settings,
                MinMaxScaler(
                    train_ranges[:, 0].min(axis=0), train_ranges[:, 1].max(axis=0)
                ),
                data.n_classes,
            )
            tasks.append(
                partial(optimizer.fit, data.sample(settings.max_fit_rows), fold)
            )
        results = run_tasks(data, tasks, waves=len(tasks))
        return [
            Fitted(model_tables(data, cls.kind, network), history)
            for network, history in results
        ]


@dataclass(frozen=True)
class _AdamOptimizer:
    """Adam optimizer. Its ``state`` has three rows: the flattened parameters and their first and second moments."""

    settings: Perceptron
    scaler: MinMaxScaler
    n_classes: int

    @property
    def _shapes(self) -> list[tuple[int, int]]:
        hidden_dims = [self.settings.hidden_dim] * self.settings.num_layers
        return list(pairwise([len(self.scaler.lowest), *hidden_dims, self.n_classes]))

    def _layers(self, flat: np.ndarray) -> tuple[Layer, ...]:
        parts = np.split(
            flat, np.cumsum([(n_in + 1) * n_out for n_in, n_out in self._shapes])
        )
        matrices = (
            part.reshape(n_in + 1, n_out)
            for part, (n_in, n_out) in zip(parts, self._shapes)
        )
        return tuple(Layer(matrix[:-1], matrix[-1]) for matrix in matrices)

    def fit(
        self, broadcast_sample: Broadcast[FitSample], fold: int
    ) -> tuple[Network, list[Progress]]:
        return stop_early(
            self._epochs(broadcast_sample.value, fold),
            self.settings.patience,
            self.settings.stop_score,
        )

    def _epochs(self, sample: FitSample, fold: int) -> Iterator[Step]:
        rng = np.random.default_rng(self.settings.seed)
        val_mask = sample.fold == fold
        params = np.concatenate(
            [
                rng.uniform(-1, 1, (n_in + 1) * n_out) / n_in**0.5
                for n_in, n_out in self._shapes
            ]
        )
        state = np.stack([params, 0 * params, 0 * params], dtype=np.float32)
        for epoch in range(self.settings.epochs):
            loss = self._run_epoch(
                state, sample, rng.permutation(np.flatnonzero(~val_mask)), epoch, rng
            )
            network = Network(
                self.scaler,
                self._layers(state[0].astype(np.float64)),
                self.settings.activation,
            )
            predicted = sample.rows.apply(
                network.outputs, self.n_classes, val_mask
            ).argmax(axis=1)
            yield Step(
                network,
                loss,
                confusion(sample.label[val_mask], predicted, self.n_classes),
            )

    def _run_epoch(
        self,
        state: np.ndarray,
        sample: FitSample,
        row_indices: np.ndarray,
        epoch: int,
        rng: np.random.Generator,
    ) -> float:
        """Train for one epoch over ``row_indices``, updating ``state`` in place; return the mean loss."""
        batch_size = self.settings.batch_size
        feature_min = self.scaler.lowest.astype(np.float32)
        feature_range = self.scaler.span.astype(np.float32)
        gradient = np.empty_like(state[0])
        loss = 0.0
        batch_starts = range(0, len(row_indices), batch_size)
        layers = self._layers(state[0])
        layer_grads = self._layers(gradient)
        for step, start in enumerate(batch_starts, epoch * len(batch_starts) + 1):
            batch = row_indices[start : start + batch_size]
            inputs = (
                sample.rows.dense(batch, np.float32) - feature_min
            ) / feature_range
            loss += self._backpropagate(
                layers, layer_grads, inputs, sample.label[batch], rng
            )
            self._update(state, gradient, step)
        return loss / max(len(row_indices), 1)

    def _backpropagate(
        self,
        layers: tuple[Layer, ...],
        layer_grads: tuple[Layer, ...],
        inputs: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> float:
        """Write the gradient of the batch's mean cross-entropy into ``layer_grads``; return the summed loss."""
        activation = ACTIVATIONS[self.settings.activation]
        dropout_rate = self.settings.dropout_rate
        layer_inputs, activation_grads = [inputs], []
        for layer in layers[:-1]:
            pre_activation = layer_inputs[-1] @ layer.weights + layer.bias
            dropout_mask = (
                rng.random(pre_activation.shape, np.float32) >= dropout_rate
            ) * np.float32(1 / (1 - dropout_rate))
            layer_inputs.append(activation.apply(pre_activation) * dropout_mask)
            activation_grads.append(activation.slope(pre_activation) * dropout_mask)
        error = softmax(layer_inputs[-1] @ layers[-1].weights + layers[-1].bias)
        target_indices = np.arange(len(labels)), labels
        loss = -np.log(error[target_indices].clip(_NEGLIGIBLE_ERROR)).sum()
        error[error < _NEGLIGIBLE_ERROR] = 0
        error[target_indices] -= 1
        error /= len(labels)
        for layer, layer_grad in zip(layers[::-1], layer_grads[::-1]):
            np.matmul(layer_inputs.pop().T, error, out=layer_grad.weights)
            error.sum(axis=0, out=layer_grad.bias)
            if activation_grads:
                error = error @ layer.weights.T * activation_grads.pop()
        return float(loss)

    def _update(self, state: np.ndarray, gradient: np.ndarray, step: int) -> None:
        """Apply one Adam step. Moments are stored as unnormalized decayed sums and updated in cache-sized chunks."""
        bias_correction = math.sqrt((1 - _SQUARE_DECAY**step) / (1 - _SQUARE_DECAY))
        step_size = (
            self.settings.learning_rate
            * bias_correction
            * (1 - _MEAN_DECAY)
            / (1 - _MEAN_DECAY**step)
        )
        for start in range(0, len(gradient), 32_768):
            (params, first_moment, second_moment), buffer = (
                state[:, start : start + 32_768],
                gradient[start : start + 32_768],
            )
            first_moment *= _MEAN_DECAY
            first_moment += buffer
            second_moment *= _SQUARE_DECAY
            second_moment += np.square(buffer, out=buffer)
            np.sqrt(second_moment, out=buffer)
            buffer += _EPSILON * bias_correction
            np.divide(first_moment, buffer, out=buffer)
            buffer *= step_size
            params -= buffer
        if step % 64 == 0:
            state[1:] *= np.abs(state[1:]) > _NEGLIGIBLE_MOMENT
