"""Synthetic embedding tables for tests."""

import math

import numpy as np

# Deliberately invalid rows and edge cases: (vec_id, embedding, label).
EDGE_CASE_ROWS = [
    (1000, None, 1),
    (1001, [], 1),
    (1002, [0.0, 0.0, 0.0, 0.0], 1),
    (1003, [1.0, None, 0.0, 0.0], 0),
    (1004, [1.0, math.nan, 0.0, 0.0], 0),
    (1005, [1.0, -math.inf, 0.0, 0.0], 0),
    (1006, [0.5, 0.25], 0),
    (1007, [0.5, 0.25, -1.0, 0.0, 2.0], 2),
    (1008, [0.5, 0.5, 0.5, 0.5], None),
    (1009, [0.5, 0.5, 0.5, 0.5], 1),
    (1009, [0.5, 0.5, 0.5, 0.5], 1),
    (1010, [0.5, 0.5, 0.5, 0.5], 2),
    (1010, [0.75, 0.5, 0.5, 0.5], 2),
    (None, [1.0, 1.0, 1.0, 1.0], 0),
    (-20, [-300.0, 200.0, 0.0, 100.0], 1),
]


def table(spark, rows):
    """Create an embeddings DataFrame with extra columns whose names collide with those the operators use."""
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT")
    return df.selectExpr(
        "*",
        *(
            f"'x' AS {name}"
            for name in ("shard", "point", "score", "cluster", "rank", "row")
        ),
    )


def make_clustered_rows(n_rows, width, n_clusters, noise, seed=0):
    """Generate rows around random centroids, labelled by cluster id modulo 3."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(n_clusters, width))
    cluster_ids = rng.integers(n_clusters, size=n_rows)
    points = (centroids[cluster_ids] + noise * rng.normal(size=(n_rows, width))).astype(
        np.float32
    )
    return [
        (i, point.tolist(), int(cluster_id) % 3)
        for i, (point, cluster_id) in enumerate(zip(points, cluster_ids))
    ]


def is_finite(vector):
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def dot_product(left, right):
    """Compute the dot product, accumulating from left to right."""
    total = 0
    for a, b in zip(left, right):
        total += a * b
    return total
