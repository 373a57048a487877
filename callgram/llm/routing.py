"""Learn a space partitioning from a sample of vectors (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's neighbour graph is split into balanced partitions with a small edge cut. A classifier then learns to
predict the partitions of a vector's neighbours from its direction alone, which generalises to out-of-sample vectors.
If one sample is too small for the requested number of partitions, each partition is split again using its own sample,
and vectors are routed to the nearest resulting centroid by cosine similarity.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from callgram.llm.vectors import directions
from callgram.models.network import softmax

_SMOOTHING_STEPS = 24
_TRAINING_STEPS = 80
_MOMENTUM = 0.9


def partition_graph(
    src: np.ndarray, dst: np.ndarray, n_nodes: int, n_bisections: int, seed: int
) -> np.ndarray:
    """Assign each graph node to one of ``2 ** n_bisections`` partitions whose sizes differ by at most one.

    Each bisection starts from a random ordering of a partition's nodes. Repeatedly averaging each node's position with
    those of its neighbours moves connected nodes to the same end of the ordering, which is then split at the median.
    """
    rng = np.random.default_rng(seed)
    partition = np.zeros(n_nodes, int)
    src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    for _ in range(n_bisections):
        same_partition = partition[src] == partition[dst]
        src = src[same_partition]
        dst = dst[same_partition]
        sizes = np.bincount(partition)
        degree = np.bincount(src, minlength=n_nodes)
        position = rng.random(n_nodes)
        for _ in range(_SMOOTHING_STEPS):
            mean_position = (position + np.bincount(src, position[dst], n_nodes)) / (
                1 + degree
            )
            position[np.argsort(partition + mean_position)] = np.arange(n_nodes)
            position = (position - (np.cumsum(sizes) - sizes)[partition]) / sizes[
                partition
            ]
        partition = 2 * partition + (position >= 0.5)
    return partition


@dataclass(frozen=True)
class PartitionRouter:
    """A softmax classifier that maps normalised vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        vectors: np.ndarray,
        src: np.ndarray,
        dst: np.ndarray,
        n_bisections: int,
        seed: int,
    ) -> Self:
        """Partition a graph over ``vectors`` and learn the distribution of each vector's neighbours over the partitions."""
        partition = partition_graph(src, dst, len(vectors), n_bisections, seed)
        soft_labels = np.eye(2**n_bisections)[partition]
        np.add.at(soft_labels, (src, partition[dst]), 1)
        soft_labels /= soft_labels.sum(axis=1, keepdims=True)

        unit_vectors = directions(vectors)
        mean = unit_vectors.mean(axis=0)
        scale = max(np.sqrt(unit_vectors.var(axis=0).mean()), 1e-6)
        inputs = np.hstack(
            [(unit_vectors - mean) / scale, np.ones((len(unit_vectors), 1))]
        )
        learning_rate = 2 / np.linalg.eigvalsh(inputs.T @ inputs)[-1]
        weights, velocity = np.zeros((2, inputs.shape[1], soft_labels.shape[1]))
        for _ in range(_TRAINING_STEPS):
            error = softmax(inputs @ (weights + _MOMENTUM * velocity)) - soft_labels
            velocity = _MOMENTUM * velocity - learning_rate * (inputs.T @ error)
            weights = weights + velocity
        return cls(weights[:-1] / scale, weights[-1] - mean @ weights[:-1] / scale)

    @classmethod
    def of_centres(cls, centroids: np.ndarray) -> Self:
        """Build a nearest-centroid router using cosine similarity. Partitions with an all-zero centroid rank last."""
        return cls(
            directions(centroids).T, np.where(centroids.any(axis=1), 0.0, -np.inf)
        )

    @property
    def width(self) -> int:
        """The dimension of the input vectors."""
        return len(self.weights)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return self._logits(vectors).argmax(axis=1)

    def routes(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partitions for each vector, in descending order of probability."""
        return np.argsort(-self._logits(vectors), axis=1, kind="stable")

    def _logits(self, vectors: np.ndarray) -> np.ndarray:
        return directions(vectors) @ self.weights + self.bias
