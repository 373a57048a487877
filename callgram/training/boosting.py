"""Gradient-boosted trees: Newton's method on the softmax loss (Chen and Guestrin, 2016).

Each boosting round adds one tree per class. A round is one Spark job that grows those trees for all active
fits, so losing an executor costs at most one round.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched
from typing import ClassVar, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from callgram.models.network import softmax
from callgram.models.trees import MAX_DEPTH, TreeEnsemble
from callgram.training import histograms as h
from callgram.training.data import FitSample, TrainingData
from callgram.training.learner import (
    EarlyStopping,
    Fitted,
    Learner,
    Step,
    confusion,
    model_tables,
    require_score,
    run_tasks,
)

# Lower bound on probabilities, to avoid log(0).
_MIN_PROBABILITY = 1e-300

# Gradients are quantized to integer multiples of this step before they are summed.
_QUANTIZATION_STEP = 2.0**-20


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Hyperparameters for gradient-boosted trees.

    Each tree samples a fraction ``subsample`` of the rows and ``colsample_bytree`` of the features. A split
    needs a gain above ``gamma`` and a Hessian sum of at least ``min_child_weight`` in both children.
    """

    kind: ClassVar[str] = "boosted"

    n_estimators: int = 350
    max_depth: int = 8
    learning_rate: float = 0.11
    subsample: float = 0.7
    colsample_bytree: float = 0.45
    min_child_weight: float = 1.0
    gamma: float = 0.0
    l2_penalty: float = 1.0
    patience: int | None = 50
    stop_score: str = "f1_macro"

    def __post_init__(self) -> None:
        require_score(self.stop_score)
        if not (
            self.n_estimators > 0
            and 0 < self.max_depth <= MAX_DEPTH
            and self.l2_penalty > 0
        ):
            raise ValueError(
                f"{self} needs trees, a depth from 1 to {MAX_DEPTH} and a positive penalty."
            )

    @classmethod
    def fit_all(
        cls, data: TrainingData, fits: Sequence[tuple[Self, int]]
    ) -> list[Fitted]:
        """Train all fits in lockstep, keeping each fit's trees up to the round with its best ``stop_score``."""
        active = boosters = [_Booster(settings, data, fold) for settings, fold in fits]
        while active:
            new_trees = run_tasks(
                data, [task for booster in active for task in booster.next_trees()]
            )
            active = [
                booster
                for booster, trees in zip(active, batched(new_trees, data.n_classes))
                if booster.goes_on_after(trees)
            ]
        node_dfs = (
            data.rows.sparkSession.createDataFrame(
                pa.concat_tables(booster.stopping.model)
            )
            for booster in boosters
        )
        return [
            Fitted(model_tables(data, cls.kind, df), booster.stopping.history)
            for df, booster in zip(node_dfs, boosters)
        ]


class _Tree(NamedTuple):
    """A fitted tree's ``nodes``, its distinct leaf ``scores``, and each sample row's index into them (``reached``)."""

    nodes: pa.Table
    scores: np.ndarray
    reached: np.ndarray


class _Booster:
    """State of one fit between boosting rounds: the trees so far and their logits for each sample row."""

    def __init__(self, settings: BoostedTrees, data: TrainingData, fold: int):
        self._settings = settings
        self._fold = fold
        self._sample = data.sample(settings.max_fit_rows)
        self._logits = np.zeros((len(self._sample.value.label), data.n_classes))
        self._steps = []
        self._probabilities = softmax(self._logits)
        self.stopping = EarlyStopping(settings.patience, settings.stop_score)

    def next_trees(self) -> list[Callable[[], _Tree]]:
        """Return one task per class, each producing a tree's nodes and its contribution to each row's logit."""
        n_classes = self._logits.shape[1]
        n_features = self._sample.value.rows.width
        first_tree_id = len(self._steps) * n_classes
        rules = (
            _NewtonRule(self._settings, n_features, n_classes, first_tree_id + label)
            for label in range(n_classes)
        )
        return [
            partial(rule.grow, self._sample, self._fold, p)
            for rule, p in zip(rules, self._probabilities.T)
        ]

    def goes_on_after(self, trees: Sequence[_Tree]) -> bool:
        """Add the trees grown by the ``next_trees`` tasks, and return whether training should continue."""
        self._steps = [
            *self._steps,
            pa.concat_tables(tree.nodes for tree in trees).combine_chunks(),
        ]
        self._logits += np.transpose([tree.scores[tree.reached] for tree in trees])
        self._probabilities = softmax(self._logits)
        labels = self._sample.value.label
        val_mask = self._sample.value.fold == self._fold
        losses = -np.log(
            self._probabilities[~val_mask, labels[~val_mask]].clip(_MIN_PROBABILITY)
        )
        confusion_matrix = confusion(
            labels[val_mask], self._logits[val_mask].argmax(axis=1), len(trees)
        )
        step = Step(
            self._steps, float(losses.sum() / max(len(losses), 1)), confusion_matrix
        )
        return (
            self.stopping.goes_on_after(step)
            and len(self._steps) < self._settings.n_estimators
        )


@dataclass(frozen=True)
class _NewtonRule:
    """The ``TreeRule`` for one boosted ``tree``. Its statistics are the gradient and the Hessian."""

    settings: BoostedTrees
    width: int
    n_classes: int
    tree: int
    n_stats: int = 2

    @property
    def max_depth(self) -> int:
        return self.settings.max_depth

    @cached_property
    def _subset(self) -> np.ndarray:
        feature_mask = np.arange(self.width) < max(
            1, round(self.settings.colsample_bytree * self.width)
        )
        return np.random.default_rng([self.settings.seed, self.tree]).permutation(
            feature_mask
        )

    def grow(
        self,
        broadcast_sample: Broadcast[FitSample],
        fold: int,
        probabilities: np.ndarray,
    ) -> _Tree:
        """Fit the tree on a subsample of the training rows. The Hessian is doubled, as all classes update at once."""
        sample = broadcast_sample.value
        label = self.tree % self.n_classes
        is_sampled = (
            h.mix(self.settings.seed, self.tree, sample.sample_id) / 2**53
            < self.settings.subsample
        )
        row_indices = np.flatnonzero(is_sampled & (sample.fold != fold))
        p = probabilities[row_indices]
        stats = np.stack(
            [
                p - (sample.label[row_indices] == label),
                np.maximum(2 * p * (1 - p), _QUANTIZATION_STEP),
            ],
            axis=1,
        )
        members = h.Members(
            row_indices,
            np.zeros_like(row_indices),
            np.zeros_like(row_indices),
            np.rint(stats / _QUANTIZATION_STEP).astype(np.int64),
        )
        nodes = h.grow_trees(
            sample.coded, sample.dense, members, range(self.tree, self.tree + 1), self
        )
        scores, score_indices = np.unique(
            TreeEnsemble.from_nodes(nodes).outputs(sample.dense)[:, label],
            return_inverse=True,
        )
        return _Tree(
            nodes, scores, score_indices.astype(np.min_scalar_type(len(scores) - 1))
        )

    def usable(self, trees: np.ndarray) -> np.ndarray:
        return np.broadcast_to(self._subset, (len(trees), self.width))

    def tried(self, level: h.Level) -> np.ndarray:
        is_splittable = self.cover(level.totals) >= 2 * self.settings.min_child_weight
        return self._subset & is_splittable[:, None]

    def gain(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        def structure_score(totals: np.ndarray) -> np.ndarray:
            return (totals[:, 0] * _QUANTIZATION_STEP) ** 2 / (
                self.cover(totals) + self.settings.l2_penalty
            )

        is_valid = np.minimum(left[:, 1], right[:, 1]) >= max(
            self.settings.min_child_weight / _QUANTIZATION_STEP, 1
        )
        return is_valid * (
            structure_score(left)
            + structure_score(right)
            - structure_score(left + right)
            - max(self.settings.gamma, _QUANTIZATION_STEP)
        )

    def cover(self, totals: np.ndarray) -> np.ndarray:
        return totals[:, 1] * _QUANTIZATION_STEP

    def leaf_scores(self, level: h.Level) -> np.ndarray:
        newton_step = (
            -level.totals[:, 0]
            * _QUANTIZATION_STEP
            / (self.cover(level.totals) + self.settings.l2_penalty)
        )
        class_mask = np.arange(self.n_classes) == self.tree % self.n_classes
        return np.where(
            class_mask, self.settings.learning_rate * newton_step[:, None], 0.0
        )
