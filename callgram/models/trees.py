"""Ensembles of decision trees on feature counts."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgram.execution import collect_bounded
from callgram.functions.fingerprints import fingerprint
from callgram.models.counts import concat_ranges, find_run_starts, to_single_array

# Node 0 is a tree's root. A split routes counts <= ``threshold`` to ``low`` and the rest to ``high``; a leaf has
# nulls in those columns and one score per class. ``cover`` is the total weight of the rows that reached the node.
NODE_COLUMNS = (
    "tree INT, node BIGINT, feature INT, threshold DOUBLE, low BIGINT, high BIGINT, "
    "cover DOUBLE, scores ARRAY<DOUBLE>"
)

MAX_DEPTH = 40

# Approximate number of nodes per broadcast group of trees (50 MB with eight classes).
GROUP_NODES = 500_000

# Number of tree levels to traverse between checks for rows that have reached a leaf.
_STEPS_PER_PASS = 3

# Maximum number of trees that an int64 node key can represent.
_MAX_TREES = 2 ** (62 - MAX_DEPTH)


def encode_node_key(tree_ids: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
    """Pack tree and node IDs into int64 keys that sort by tree, then by node."""
    return np.asarray(tree_ids, np.int64) << MAX_DEPTH + 1 | np.asarray(node_ids)


@dataclass(frozen=True)
class TreeEnsemble:
    """Tree nodes stored as parallel arrays for vectorized traversal of all trees over a block of rows.

    ``children[i]`` holds the array indices of node ``i``'s low and high children; a leaf points to itself.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    cover: np.ndarray
    scores: np.ndarray
    divisor: int

    @classmethod
    def from_nodes(cls, nodes: pa.Table, divisor: int = 1) -> Self:
        """Build an ensemble from a node table. Its output is the sum of the tree scores divided by ``divisor``."""
        nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
        is_leaf = nodes["feature"].is_null().to_numpy()
        node_ids, feature, threshold, low, high, cover = (
            nodes[name].fill_null(0).to_numpy()
            for name in ("node", "feature", "threshold", "low", "high", "cover")
        )
        tree_ids = np.cumsum(node_ids == 0) - 1
        node_keys = encode_node_key(tree_ids, node_ids)
        children = np.searchsorted(
            node_keys,
            encode_node_key(tree_ids, np.where(is_leaf, node_ids, [low, high])).T,
        )
        leaf_scores = (
            to_single_array(nodes["scores"])
            .filter(is_leaf)
            .flatten()
            .to_numpy()
            .reshape(is_leaf.sum(), -1)
        )
        scores = np.zeros((len(node_ids), leaf_scores.shape[1]))
        scores[is_leaf] = leaf_scores
        return cls(
            np.flatnonzero(node_ids == 0),
            feature,
            threshold,
            children,
            cover,
            scores,
            divisor,
        )

    def leaves(self, dense_counts: np.ndarray) -> np.ndarray:
        """Return the index of the leaf each dense row reaches in each tree, with shape ``(n_trees, n_rows)``."""
        flat_counts = dense_counts.ravel()
        leaf_indices = np.repeat(self.roots, len(dense_counts))
        active = np.arange(len(leaf_indices))
        nodes = leaf_indices
        row_offsets = np.tile(
            np.arange(len(dense_counts)) * dense_counts.shape[1], len(self.roots)
        )
        while len(active):
            for _ in range(_STEPS_PER_PASS):
                nodes = self._step(
                    nodes, flat_counts.take(row_offsets + self.feature.take(nodes))
                )
            pending = np.flatnonzero(self._is_split.take(nodes))
            if len(pending) < 0.7 * len(nodes):
                leaf_indices[active] = nodes
                active = active.take(pending)
                nodes = nodes.take(pending)
                row_offsets = row_offsets.take(pending)
        return leaf_indices.reshape(len(self.roots), len(dense_counts))

    def outputs(self, dense_counts: np.ndarray) -> np.ndarray:
        """Return the class scores for each dense row."""
        return (
            self.scores.take(self.leaves(dense_counts), axis=0).sum(axis=0)
            / self.divisor
        )

    def varied_outputs(
        self, row: np.ndarray, features: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the outputs for each single-feature perturbation of a row, up to floating-point error.

        Each perturbation re-traverses only the trees whose original decision path splits on its feature, starting at
        the first such split.
        """
        n_trees = len(self.roots)
        n_classes = self.scores.shape[1]
        levels = [self.roots]
        while self._is_split.take(levels[-1]).any():
            for _ in range(_STEPS_PER_PASS):
                levels.append(
                    self._step(levels[-1], row.take(self.feature.take(levels[-1])))
                )
        base_leaves = levels[-1]
        path_nodes = np.concatenate(levels)
        split_positions = np.flatnonzero(self._is_split.take(path_nodes))
        tree_ids = split_positions % n_trees
        split_nodes = path_nodes.take(split_positions)
        feature_tree_keys, first_splits = np.unique(
            self.feature.take(split_nodes).astype(np.int64) << 32 | tree_ids,
            return_index=True,
        )
        trees_per_feature = np.bincount(feature_tree_keys >> 32, minlength=len(row))
        perturbation_ids = np.flatnonzero(trees_per_feature.take(features))
        starts = (np.cumsum(trees_per_feature) - trees_per_feature).take(
            features[perturbation_ids]
        )
        lengths = trees_per_feature.take(features[perturbation_ids])
        split_indices = first_splits.take(concat_ranges(starts, lengths))
        perturbation_ids = np.repeat(perturbation_ids, lengths)

        nodes = split_nodes.take(split_indices)
        old_leaves = base_leaves.take(tree_ids.take(split_indices))
        active, active_nodes, perturbed_features, new_counts = (
            np.arange(len(nodes)),
            nodes,
            features.take(perturbation_ids),
            counts.take(perturbation_ids),
        )
        while len(active):
            for _ in range(_STEPS_PER_PASS):
                feature = self.feature.take(active_nodes)
                active_nodes = self._step(
                    active_nodes,
                    np.where(
                        feature == perturbed_features, new_counts, row.take(feature)
                    ),
                )
            nodes[active], pending = active_nodes, np.flatnonzero(
                self._is_split.take(active_nodes)
            )
            active, active_nodes, perturbed_features, new_counts = (
                array.take(pending)
                for array in (active, active_nodes, perturbed_features, new_counts)
            )

        class_scores = np.repeat(
            self.scores.take(base_leaves, axis=0).sum(axis=0), len(features)
        )
        changed = np.flatnonzero(nodes != old_leaves)
        deltas = self.scores.take(nodes.take(changed), axis=0) - self.scores.take(
            old_leaves.take(changed), axis=0
        )
        flat_indices = np.arange(n_classes)[:, None] * len(
            features
        ) + perturbation_ids.take(changed)
        np.add.at(class_scores, flat_indices.ravel(), deltas.T.ravel())
        return (class_scores / self.divisor).reshape(n_classes, -1).T

    @cached_property
    def _is_split(self) -> np.ndarray:
        return self.children[:, 0] != np.arange(len(self.children))

    def _step(self, nodes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.children.take(nodes + nodes + (counts > self.threshold.take(nodes)))


@dataclass(frozen=True)
class TreeGroups:
    """A tree model of any size, split into broadcast groups. Outputs and Shapley values are additive across groups."""

    groups: tuple[Broadcast[TreeEnsemble], ...]
    fingerprint: str | None = None

    @classmethod
    def of(
        cls, spark: SparkSession, node_tables: Iterable[pa.Table], divisor: int
    ) -> Self:
        """Build and broadcast an ensemble for each node table, one at a time."""
        broadcasts, group_fingerprints = [], []
        for nodes in node_tables:
            ensemble = TreeEnsemble.from_nodes(nodes, divisor)
            broadcasts.append(spark.sparkContext.broadcast(ensemble))
            group_fingerprints.append(fingerprint(*vars(ensemble).values()))
        return cls(tuple(broadcasts), fingerprint(group_fingerprints))

    @classmethod
    def load(
        cls, nodes_df: DataFrame, averaged: bool, group_nodes: int = GROUP_NODES
    ) -> Self:
        """Count the nodes per tree, then collect the trees in groups of ``group_nodes`` nodes plus at most one tree."""
        tree_sizes = collect_bounded(
            nodes_df.groupBy("tree").count(), _MAX_TREES, "trees"
        ).sort_by("tree")
        tree_ids = tree_sizes["tree"].to_numpy()
        n_nodes = tree_sizes["count"].to_numpy()
        groups = np.split(
            tree_ids, find_run_starts((np.cumsum(n_nodes) - n_nodes) // group_nodes)[1:]
        )
        node_tables = (
            nodes_df.filter(F.col("tree").between(int(ids[0]), int(ids[-1]))).toArrow()
            for ids in groups
        )
        return cls.of(
            nodes_df.sparkSession, node_tables, len(tree_ids) if averaged else 1
        )

    def release(self) -> None:
        """Evict this process's cached broadcast values. Each is reloaded from its local file on next access."""
        for group in self.groups:
            vars(group).pop("_value", None)

    def outputs(self, dense_counts: np.ndarray) -> np.ndarray:
        """Sum ``TreeEnsemble.outputs`` across all groups."""
        return sum(group.value.outputs(dense_counts) for group in self.groups)

    def varied_outputs(
        self, row: np.ndarray, features: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Sum ``TreeEnsemble.varied_outputs`` across all groups."""
        return sum(
            group.value.varied_outputs(row, features, counts) for group in self.groups
        )
