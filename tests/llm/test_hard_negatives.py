"""Tests for the angular score bounds, and for mined triplets against a brute-force reference."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from callgram.errors import TooLargeError
from callgram.llm.hard_negatives import HardNegativeMiner, score_bounds
from callgram.llm.tables import read_embeddings
from callgram.llm.vectors import directions
from tests import plain
from tests.comparison import assert_same_rows
from tests.llm.embeddings import (
    EDGE_CASE_ROWS,
    make_clustered_rows,
    is_finite,
    dot_product,
    table,
)


def brute_force_triplets(rows, anchor_stride):
    valid_rows, triplets = {}, []
    for vec_id, vector, label in rows:
        if None not in (vec_id, label) and is_finite(vector):
            row = (label, [math.floor(256 * x) for x in vector])
            valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    for anchor_id in (vec_id for vec_id in valid_rows if vec_id % anchor_stride == 0):
        label, anchor_vector = valid_rows[anchor_id]
        ranked = sorted(
            (-dot_product(anchor_vector, other_vector), i, other_label)
            for i, (other_label, other_vector) in valid_rows.items()
            if i != anchor_id
        )
        for positive_score, positive_id in [
            (-score, i) for score, i, other_label in ranked if other_label == label
        ][:5]:
            negatives = [
                (i, -score)
                for score, i, other_label in ranked
                if other_label != label
                and 50 * positive_score <= -100 * score <= 95 * positive_score
            ]
            triplets += [
                (anchor_id, positive_id, rank, i, positive_score, score)
                for rank, (i, score) in enumerate(negatives[:3], 1)
            ]
    return triplets


def compute_bounds(points, references):
    cosines = directions(points.astype(float)) @ directions(references.astype(float)).T
    angles = np.arccos(np.clip(cosines, -1, 1)).astype(np.float32)
    norms = np.linalg.norm(points, axis=1)
    return score_bounds(angles[0], norms[0], angles.T, norms)


@settings(max_examples=300)
@given(
    arrays(np.int64, (12, 2), elements=st.integers(-4, 4)),
    st.sampled_from([1, 257, 10**8]),
    st.integers(0, 1),
)
def test_bounds_hold_for_parallel_opposite_zero_and_huge_vectors(points, scale, offset):
    points = points * scale + offset
    lower, upper = compute_bounds(
        points, np.vstack([points[points.any(axis=1)][:3], [1, 0]])
    )
    assert ((lower <= points @ points[0]) & (points @ points[0] <= upper)).all()


def test_bounds_prune_most_rows_of_clustered_data():
    points = np.floor(
        256 * np.array([row[1] for row in make_clustered_rows(1_000, 32, 6, noise=0.1)])
    )
    _, upper = compute_bounds(points, points[1:25])
    assert (upper < points[0] @ points[0] / 2).mean() > 0.6


def test_matches_brute_force_on_stored_embeddings(spark, small_dir):
    expected = brute_force_triplets(
        [tuple(row.values()) for row in plain.read(small_dir, "embeddings")], 50
    )
    assert len(expected) > 100
    assert_same_rows(
        HardNegativeMiner().mine(
            read_embeddings(spark, small_dir), F.expr("vec_id % 50 = 0")
        ),
        expected,
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_handles_edge_cases_ties_and_label_skew_with_small_blocks(spark):
    duplicate_vectors = [
        (i, [1.0, 0.5, -0.75, 1.25], int(i % 9 == 0)) for i in range(100, 150)
    ]
    opposite_vectors = [
        (200, [1.0, 0.0, 0.0, 0.0], 7),
        (201, [-1.0, 0.0, 0.0, 0.0], 7),
        (202, [0.0, 1.0, 0.0, 0.0], 8),
    ]
    rows = (
        make_clustered_rows(70, 4, 9, noise=0.2)
        + EDGE_CASE_ROWS
        + duplicate_vectors
        + opposite_vectors
    )
    assert_same_rows(
        HardNegativeMiner(block_cells=100).mine(table(spark, rows), F.lit(True)),
        brute_force_triplets(rows, 1),
    )


def test_negative_score_range_is_inclusive(spark):
    rows = [
        (0, [1 / 256], 0),
        (1, [100 / 256], 0),
        *((n, [n / 256], 1) for n in (49, 50, 95, 96)),
    ]
    triplets = HardNegativeMiner().mine(table(spark, rows), F.expr("vec_id = 0"))
    assert_same_rows(triplets, [(0, 1, 1, 95, 100, 95), (0, 1, 2, 50, 100, 50)])


def test_empty_input_returns_no_rows(spark):
    assert HardNegativeMiner().mine(table(spark, []), F.lit(True)).isEmpty()


def test_raises_on_score_overflow(spark):
    with pytest.raises(TooLargeError):
        HardNegativeMiner().mine(table(spark, [(0, [1e30], 0)]), F.lit(True))
