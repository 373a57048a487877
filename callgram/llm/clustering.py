"""Exact integer k-means that incrementally updates a dot product matrix instead of recomputing distances.

The squared distance is ``dot(x, x) - 2 * dot(x, c) + dot(c, c)``. Each vector is stored with its dot product with every
centroid. When a centroid moves, only the changed components are multiplied, so iterations get cheaper as the centroids
converge. Integer arithmetic keeps the updated dot products free of numerical drift. Vectors are never shuffled.

The dot products are saved with the clustering, so a later session can add vectors and run more iterations without
recomputing them.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgram.execution import Batches, create_local_df, map_batches
from callgram.functions.expressions import typed_literal
from callgram.functions.scores import all_finite
from callgram.llm import vectors
from callgram.llm.tables import stored
from callgram.models.counts import from_lists, to_lists
from callgram.sources.outputs import Existing, publish, require_version, write_tables

_STATE_SCHEMA = "vec_id BIGINT, point ARRAY<BIGINT>, square BIGINT, dots ARRAY<BIGINT>, cluster INT, distance BIGINT"
_SUMMARY_SCHEMA = "width INT, components ARRAY<BIGINT>, n_changed ARRAY<BIGINT>"


@dataclass(frozen=True)
class ClusteringResult:
    """Final ``centroids``, persisted per-vector ``state``, and the number of components changed in each iteration."""

    centroids: np.ndarray
    state: DataFrame
    n_changed: tuple[int, ...]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest complete version of the clustering saved at ``path``."""
        version_dir = require_version(spark, path, "clustering")
        n_dims, components, n_changed = spark.read.parquet(
            f"{version_dir}/summary"
        ).first()
        centroids = np.array(components, np.int64).reshape(-1, n_dims)
        return cls(
            centroids, spark.read.parquet(f"{version_dir}/state"), tuple(n_changed)
        )

    def save(self, path: str) -> None:
        """Write a new version of the centroids and state. If interrupted, the previous version remains current."""
        spark = self.state.sparkSession
        n_dims = self.centroids.shape[1]
        summary = create_local_df(
            spark,
            [(n_dims, self.centroids.ravel().tolist(), self.n_changed)],
            _SUMMARY_SCHEMA,
        )
        publish(
            spark,
            path,
            partial(write_tables, state=self.state, summary=summary),
            Existing.OVERWRITE,
        )

    def assignments(self) -> DataFrame:
        """Return each vector's ``vec_id``, ``cluster`` and squared ``distance``, with per-cluster and total inertia."""
        totals = dict(self.state.groupBy("cluster").agg(F.sum("distance")).collect())
        cluster_inertias = [
            totals.get(cluster, 0) for cluster in range(len(self.centroids))
        ]
        return self.state.select(
            "vec_id",
            "cluster",
            "distance",
            F.get(typed_literal(cluster_inertias, "ARRAY<BIGINT>"), "cluster").alias(
                "cluster_inertia"
            ),
            F.lit(sum(cluster_inertias)).cast("long").alias("inertia"),
        )


@dataclass(frozen=True)
class KMeans:
    """Lloyd's algorithm on ``width``-dimensional vectors, with each component quantized to ``floor(scale * x)``."""

    n_clusters: int = 16
    n_rounds: int = 3
    width: int = 64
    scale: int = 64
    seed: int = 1

    def fit(self, embeddings: DataFrame) -> ClusteringResult:
        """Run k-means and assign each vector to its nearest final centroid.

        The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, with null IDs last.
        Each iteration sets a centroid to the floored mean of its vectors; empty clusters keep their centroid. Ties
        are broken by the lowest cluster index.

        Vectors that are null, have the wrong dimension, or contain null or non-finite components are dropped.
        Duplicate rows are counted separately and extra columns are ignored. With fewer vectors than ``n_clusters``,
        fewer clusters are returned; empty input gives an empty result. Distances that would overflow 64 bits raise
        an error.
        """
        points = self._points(embeddings)
        sort_key = F.sha2(
            F.concat(F.lit(f"{self.seed}:"), F.col("vec_id").cast("string")), 256
        )
        seed_rows = (
            points.withColumn("lot", sort_key)
            .orderBy(F.asc_nulls_last("lot"), "point")
            .take(self.n_clusters)
        )
        centroids = np.array([row.point for row in seed_rows], np.int64).reshape(
            -1, self.width
        )
        return self.refine(
            ClusteringResult(
                centroids, _update_assignments(points, centroids, centroids), ()
            )
        )

    def extend(
        self, clustering: ClusteringResult, embeddings: DataFrame
    ) -> ClusteringResult:
        """Assign new vectors, filtered as in ``fit``, to existing centroids fitted at the same ``scale``.

        Dot products are computed only for the new vectors, and centroids are not updated. If there are no centroids,
        they are initialized from the new vectors. IDs are not deduplicated, so a vector added again is counted twice.
        """
        if not len(clustering.centroids):
            return replace(self, n_rounds=0).fit(embeddings)
        if clustering.centroids.shape[1] != self.width:
            raise ValueError(
                f"The centroids have {clustering.centroids.shape[1]} components, not {self.width}."
            )
        new_assignments = _update_assignments(
            self._points(embeddings), clustering.centroids, clustering.centroids
        )
        return replace(clustering, state=clustering.state.union(new_assignments))

    def refine(self, clustering: ClusteringResult) -> ClusteringResult:
        """Run up to ``n_rounds`` more iterations from the stored dot products, stopping early on convergence."""
        centroids = clustering.centroids
        state = clustering.state
        n_changed = list(clustering.n_changed)
        for _ in range(self.n_rounds):
            change = self._means(state, centroids) - centroids
            n_changed.append(int(np.count_nonzero(change)))
            if not n_changed[-1]:
                break
            centroids = centroids + change
            state = _update_assignments(state, centroids, change)
        return ClusteringResult(centroids, state, tuple(n_changed))

    def _points(self, embeddings: DataFrame) -> DataFrame:
        valid_df = embeddings.filter(
            (F.size("embedding") == self.width) & all_finite("embedding")
        )
        return valid_df.select(
            F.col("vec_id").cast("long"),
            vectors.quantize_vector("embedding", self.scale).alias("point"),
        )

    def _means(self, state: DataFrame, centroids: np.ndarray) -> np.ndarray:
        exploded_df = state.selectExpr(
            "cluster", "posexplode(point) AS (component, value)"
        )
        sums = (
            exploded_df.groupBy("cluster", "component")
            .agg(F.sum("value"), F.count("*"))
            .toArrow()
        )
        cluster, component, total, count = (
            column.to_numpy() for column in sums.columns
        )
        means = centroids.copy()
        means[cluster, component] = total // count
        return means


def _update_assignments(
    state: DataFrame, centroids: np.ndarray, change: np.ndarray
) -> DataFrame:
    """Update dot products and cluster assignments after the centroids move by ``change``.

    Points without stored dot products are treated as if the previous centroids were at the origin.
    """
    updated = map_batches(
        state.drop("cluster", "distance"),
        partial(_update, centroids, change),
        _STATE_SCHEMA,
    )
    return stored(updated, "dot-products")


def _update(
    centroids: np.ndarray, change: np.ndarray, batches: Batches
) -> Iterator[dict]:
    for batch in batches:
        components = np.ascontiguousarray(
            from_lists(batch["point"], centroids.shape[1]).T
        )
        if "dots" in batch.column_names:
            squared_norms = batch["square"].to_numpy()
            dot_products = from_lists(batch["dots"], len(centroids)).copy()
        else:
            vectors.check_product_overflow(
                np.abs(components.astype(float)).max(initial=0), len(components)
            )
            squared_norms = (components**2).sum(axis=0)
            dot_products = np.zeros((len(batch), len(centroids)), np.int64)
        for cluster in np.flatnonzero(change.any(axis=1)):
            changed_dims = np.flatnonzero(change[cluster])
            dot_products[:, cluster] += np.einsum(
                "c,cr->r", change[cluster, changed_dims], components[changed_dims]
            )
        distances = (
            squared_norms[:, None] - 2 * dot_products + (centroids**2).sum(axis=1)
        )
        yield {
            "vec_id": batch["vec_id"],
            "point": batch["point"],
            "square": squared_norms,
            "dots": to_lists(dot_products),
            "cluster": distances.argmin(axis=1),
            "distance": distances.min(axis=1),
        }
