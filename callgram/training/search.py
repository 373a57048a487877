"""Hyperparameter search spaces for the three learners, and the sampler that proposes new trials."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from callgram.training.boosting import BoostedTrees
from callgram.training.forest import BalancedForest
from callgram.training.learner import Learner
from callgram.training.perceptron import Perceptron

LEARNERS = {
    learner.kind: learner for learner in (BalancedForest, BoostedTrees, Perceptron)
}

N_STARTUP_TRIALS = 10
GOOD_TRIAL_FRACTION = 0.2
N_CANDIDATES = 24

# Attempts to sample an untried configuration before falling back to uniform sampling.
MAX_ATTEMPTS = 8


def inclusive_range(start: float, stop: float, step: float) -> tuple:
    """Return evenly spaced values from ``start`` to ``stop``, inclusive."""
    return tuple(
        round(start + i * step, 10) for i in range(round((stop - start) / step) + 1)
    )


@dataclass(frozen=True)
class HyperparameterSearch:
    """A search over ``n_trials`` configurations of a learner, with hyperparameters sampled from ``choices``."""

    learner: Learner
    choices: Mapping[str, Sequence]
    n_trials: int

    def propose(
        self, trials: range, ranked_params: Sequence[Mapping], seed: int
    ) -> dict[int, dict]:
        """Propose hyperparameters for new trials, given those of completed trials ranked from best to worst.

        Startup trials are sampled uniformly. Later ones use a tree-structured Parzen estimator
        (Bergstra et al., NIPS 2011): sample candidates near the good trials, and pick the one with the highest
        density ratio of good to bad trials. Pending proposals, which have no score yet, count as bad
        trials to diversify the new ones.
        """
        n_good = math.ceil(GOOD_TRIAL_FRACTION * len(ranked_params))
        proposals = {}
        good_trials = (
            ranked_params[:n_good] if len(ranked_params) >= N_STARTUP_TRIALS else []
        )
        for trial in trials:
            rng, seen_params = np.random.default_rng([seed, trial]), [
                *ranked_params,
                *proposals.values(),
            ]
            candidates = [
                self._draw(good_trials, seen_params[n_good:], rng)
                for _ in range(MAX_ATTEMPTS)
            ]
            proposals[trial] = next(
                (params for params in candidates if params not in seen_params),
                self._draw([], [], rng),
            )
        return proposals

    def _draw(
        self,
        good_trials: Sequence[Mapping],
        bad_trials: Sequence[Mapping],
        rng: np.random.Generator,
    ) -> dict:
        def sample_index(name: str, values: Sequence) -> int:
            if not good_trials:
                return rng.integers(len(values))
            good_density, bad_density = (
                _estimate_density(values, [params.get(name) for params in group])
                for group in (good_trials, bad_trials)
            )
            candidates = rng.choice(len(values), N_CANDIDATES, p=good_density)
            return candidates[np.argmax((good_density / bad_density)[candidates])]

        return {
            name: values[sample_index(name, values)]
            for name, values in self.choices.items()
        }


def _estimate_density(values: Sequence, observed: Sequence) -> np.ndarray:
    """Estimate a density from a uniform prior plus one kernel per observation. Only numeric values are smoothed."""
    observed = [values.index(value) for value in observed if value in values]
    distance = np.arange(len(values)) - np.array(observed)[:, None]
    bandwidth = len(values) / (len(observed) + 2)
    kernels = (
        distance == 0
        if isinstance(values[0], str)
        else np.exp(-0.5 * (distance / bandwidth) ** 2)
    )
    return (
        1 / len(values) + (kernels / kernels.sum(axis=1, keepdims=True)).sum(axis=0)
    ) / (len(observed) + 1)


SEARCHES = {
    "forest": HyperparameterSearch(
        BalancedForest(n_estimators=100),
        {
            "max_depth": inclusive_range(11, 31, 2),
            "max_features": inclusive_range(0.01, 1, 0.01),
        },
        n_trials=20,
    ),
    "boosted": HyperparameterSearch(
        BoostedTrees(patience=20),
        {
            "max_depth": inclusive_range(6, 30, 2),
            "min_child_weight": inclusive_range(0.01, 1, 0.01),
            "subsample": inclusive_range(0.3, 1, 0.05),
            "colsample_bytree": inclusive_range(0.3, 1, 0.05),
            "learning_rate": inclusive_range(0.001, 0.3, 0.001),
            "n_estimators": inclusive_range(100, 500, 25),
            "gamma": inclusive_range(0, 1, 0.01),
        },
        n_trials=10,
    ),
    "net": HyperparameterSearch(
        Perceptron(epochs=300, patience=20),
        {
            "learning_rate": tuple(
                float(f"{10**power:.4g}") for power in inclusive_range(-5, -2, 0.005)
            ),
            "batch_size": (64, 128, 256, 512),
            "hidden_dim": (32, 64, 128, 256, 512),
            "dropout_rate": inclusive_range(0.1, 0.7, 0.1),
            "num_layers": (1, 2, 3, 4),
            "activation": ("relu", "leaky_relu", "elu"),
        },
        n_trials=10,
    ),
}
