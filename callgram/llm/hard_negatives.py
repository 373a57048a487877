"""Exact hard negative mining that prunes candidate pairs with the angular triangle inequality.

Every vector is stored with its norm and its angles to a few reference directions. If two vectors are at angles a and b
to a reference, the angle between them lies between ``|a - b|`` and ``a + b``. The tightest such interval bounds their
cosine and, with both norms, their score. A pair's integer score is computed only if those bounds overlap a target
score window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgram.execution import Batches, map_batches
from callgram.functions.draws import SEED
from callgram.functions.scores import all_finite
from callgram.llm import vectors
from callgram.llm.tables import stored
from callgram.models.counts import from_lists, to_lists
from callgram.operators.ranking import top_per_group

# Number of rows sampled to select the reference directions.
REFERENCE_SAMPLE_SIZE = 1_024

# Labels are hashed into this many shards, and the search for positives runs within each shard.
_LABEL_SHARDS = 1_024

# Bounds are widened by far more than the rounding error of single precision and of arccos near 1.
_ANGLE_SLACK = np.float32(1e-4)
_COSINE_SLACK = 1e-5

_POINTS_SCHEMA = "vec_id BIGINT, label BIGINT, is_anchor BOOLEAN, point ARRAY<INT>, norm DOUBLE, angles ARRAY<FLOAT>"
_PAIRS_SCHEMA = "anchor_id BIGINT, window INT, vec_id BIGINT, score BIGINT"


def score_bounds(
    angles: np.ndarray, norm: float, row_angles: np.ndarray, row_norms: np.ndarray
) -> np.ndarray:
    """Return lower and upper bounds on a vector's inner product with each row.

    ``row_angles`` has shape ``(n_references, n_rows)``.
    """
    pi = np.float32(np.pi)
    min_angle = np.abs(row_angles - angles[:, None]).max(axis=0)
    min_angle_to_opposite = np.abs(row_angles - (pi - angles)[:, None]).max(axis=0)
    cosines = (
        np.cos(
            np.maximum(np.stack([min_angle_to_opposite, min_angle]) - _ANGLE_SLACK, 0)
        )
        + _COSINE_SLACK
    )
    return np.ceil(cosines * (norm * row_norms)) * [[-1], [1]]


class _PointBlock:
    """A block of points with its stored columns as NumPy arrays."""

    def __init__(self, points: pa.Table, width: int, dtype: type) -> None:
        self.ids, self.labels, self.norms = (
            points[name].to_numpy() for name in ("vec_id", "label", "norm")
        )
        self.points = vectors.matrix(points["point"], width, dtype)
        self.angles = np.ascontiguousarray(from_lists(points["angles"]).T)

    def scores(self, indices: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.einsum("ij,j->i", self.points.take(indices, axis=0), point).astype(
            np.int64
        )


def _search_tile(asking: pa.Table, offered: pa.Table, k: int, width: int) -> dict:
    """Return the top ``k`` candidates in ``offered`` for each score window of each anchor in ``asking``.

    If the ``lows`` and ``highs`` columns define the windows, candidates must have a different label than the anchor.
    Without those columns, anchors search their own label. Their single window has no upper limit and starts at the
    minimum score of the ``k`` rows with the highest bound midpoints.
    """
    fits_32_bits = (
        asking["norm"].to_numpy().max() * offered["norm"].to_numpy().max() < 2**30
    )
    anchors, rows = (
        _PointBlock(side, width, np.int32 if fits_32_bits else np.int64)
        for side in (asking, offered)
    )
    has_windows = "lows" in asking.column_names
    results = []
    for i, point in enumerate(anchors.points):
        lower, upper = score_bounds(
            anchors.angles[:, i], anchors.norms[i], rows.angles, rows.norms
        )
        if has_windows:
            eligible = rows.labels != anchors.labels[i]
            lows, highs = (
                asking[name][i].values.to_numpy() for name in ("lows", "highs")
            )
        else:
            eligible = (rows.labels == anchors.labels[i]) & (rows.ids != anchors.ids[i])
            shortlist = np.flatnonzero(eligible)
            if len(shortlist) > k:
                shortlist = shortlist[
                    np.argpartition(-(lower + upper)[shortlist], k)[:k]
                ]
            highs = np.array([np.iinfo(np.int64).max])
            lows = rows.scores(shortlist, point).min(initial=highs[0], keepdims=True)
        overlapping = np.flatnonzero(
            eligible
            & ((upper >= lows[:, None]) & (lower <= highs[:, None])).any(axis=0)
        )
        scores = rows.scores(overlapping, point)
        in_range = np.flatnonzero((scores >= lows.min()) & (scores <= highs.max()))
        ranked = in_range[np.argsort(-scores[in_range], kind="stable")]
        starts = np.searchsorted(-scores[ranked], -highs)
        stops = np.searchsorted(-scores[ranked], -lows, "right")
        window, offset = np.nonzero(starts[:, None] + np.arange(k) < stops[:, None])
        top_k = ranked[starts[window] + offset]
        results.append(
            (
                np.full(len(top_k), anchors.ids[i]),
                window,
                rows.ids[overlapping[top_k]],
                scores[top_k],
            )
        )
    return dict(
        zip(
            ("anchor_id", "window", "vec_id", "score"),
            map(np.concatenate, zip(*results)),
        )
    )


def _select_reference_directions(points: np.ndarray, n_references: int) -> np.ndarray:
    """Select unit reference vectors by farthest-point sampling on angular distance."""
    unit_vectors = vectors.directions(points[points.any(axis=1)])
    if not len(unit_vectors):
        return np.eye(1, points.shape[1])
    selected = [0]
    while len(selected) < min(n_references, len(unit_vectors)):
        selected.append((unit_vectors @ unit_vectors[selected].T).max(axis=1).argmin())
    return unit_vectors[selected]


@dataclass(frozen=True)
class HardNegativeMiner:
    """Mines the top ``n_negatives`` for each of an anchor's top ``n_positives``.

    A negative's score, as a percentage of the positive's, must lie in the ``percents`` range. Components are quantised
    to ``floor(scale * x)``, and a score is an integer inner product. ``n_references``, ``block_cells`` and ``seed``
    affect only performance, never the result.
    """

    n_positives: int = 5
    n_negatives: int = 3
    percents: tuple[int, int] = (50, 95)
    scale: int = 256
    n_references: int = 8
    block_cells: int = vectors.BLOCK_CELLS
    seed: int = SEED

    def mine(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with a 1-based ``rank`` and both scores.

        Positives are the highest-scoring other rows with the anchor's ``label``, and negatives have a different label.
        Ties go to the smaller id, and a positive that scores below 0 has no negatives. Rows with a null id, label or
        vector, or with a null or non-finite component, are excluded. Rows that share an id are deduplicated, keeping
        the minimum. Zero and empty vectors score 0, short vectors are zero-padded, other columns are ignored, and
        empty input gives an empty result. Raises ``TooLargeError`` if scores could overflow 64 bits.
        """
        points, width = self._measured(embeddings, is_anchor)
        anchors = points.filter("is_anchor")
        block_rows = max(self.block_cells // width, 1)

        def search_top_k(queries: DataFrame, shard: Column, k: int) -> DataFrame:
            sides = (
                side.withColumn("shard", shard.cast("int"))
                for side in (queries, points)
            )
            pairs = vectors.block_join_by_shard(
                *sides,
                partial(_search_tile, k=k, width=width),
                _PAIRS_SCHEMA,
                block_rows,
            )
            return top_per_group(
                pairs, ["anchor_id", "window"], [F.desc("score"), "vec_id"], k, "rank"
            )

        label_shard = F.pmod(F.xxhash64("label"), F.lit(_LABEL_SHARDS))
        low, high = (
            f"CAST(one.score AS DECIMAL(20)) * {percent} / 100"
            for percent in self.percents
        )
        windows = (
            search_top_k(anchors, label_shard, self.n_positives)
            .filter("score >= 0")
            .groupBy(F.col("anchor_id").alias("vec_id"))
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(rank, vec_id, score))) AS positives"
                )
            )
            .withColumn(
                "lows", F.expr(f"transform(positives, one -> bigint(ceil({low})))")
            )
            .withColumn(
                "highs", F.expr(f"transform(positives, one -> bigint(floor({high})))")
            )
        )
        queries = stored(anchors.join(windows, "vec_id"), "score-windows")
        negatives = search_top_k(queries.drop("positives"), F.lit(0), self.n_negatives)
        return negatives.join(
            queries.selectExpr("vec_id AS anchor_id", "positives"), "anchor_id"
        ).selectExpr(
            "anchor_id",
            "positives[window].vec_id AS positive_id",
            "rank",
            "vec_id AS negative_id",
            "positives[window].score AS positive_score",
            "score AS negative_score",
        )

    def _measured(
        self, embeddings: DataFrame, is_anchor: Column
    ) -> tuple[DataFrame, int]:
        """Return a stored table of quantised points with their norms and angles, and the maximum vector dimension."""
        rows = embeddings.filter(
            F.col("label").isNotNull() & all_finite("embedding")
        ).select(
            "vec_id",
            F.col("label").cast("long"),
            vectors.quantize_vector("embedding", self.scale).alias("point"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        )
        rows = stored(vectors.deduplicate_vectors(rows), "points")
        n_rows, width, max_abs_value = rows.selectExpr(
            "count(*)",
            "greatest(max(size(point)), 1)",
            "greatest(double(max(array_max(point))), -double(min(array_min(point))), 0D)",
        ).first()
        vectors.check_product_overflow(max_abs_value, width)
        sampled = vectors.sample(
            rows.select("vec_id", "point"),
            n_rows,
            REFERENCE_SAMPLE_SIZE,
            "references",
            self.seed,
        )
        references = _select_reference_directions(
            vectors.matrix(sampled["point"], width), self.n_references
        )

        def add_norms_and_angles(batches: Batches) -> Iterator[dict]:
            for batch in batches:
                points = vectors.matrix(batch["point"], width)
                angles = np.arccos(
                    np.clip(vectors.directions(points) @ references.T, -1, 1)
                ).astype(np.float32)
                new_columns = {
                    "norm": np.linalg.norm(points, axis=1),
                    "angles": to_lists(angles),
                }
                yield dict(zip(batch.column_names, batch.columns)) | new_columns

        return (
            stored(map_batches(rows, add_norms_and_angles, _POINTS_SCHEMA), "angles"),
            width,
        )
