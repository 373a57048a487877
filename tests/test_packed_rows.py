"""Tests for the packed row encoding and shuffle volume of the approximate prototype search."""

import numpy as np
import pyarrow as pa
import pytest

from callgram.execution import create_local_df, map_groups
from callgram.explain import bulk_prototypes
from callgram.models.classifier import Classifier
from callgram.models.counts import COUNT_COLUMNS, CountMatrix
from callgram.operators.vocabulary import Vocabulary


def make_count_matrix(counts):
    return CountMatrix.from_cells(
        np.flatnonzero(counts), counts[counts != 0].astype(np.int32), counts.shape
    )


@pytest.mark.parametrize("part", [slice(0, 5), slice(2, 4), slice(0, 1), slice(0, 0)])
def test_row_packing_is_compact_and_lossless(part):
    counts = np.zeros((5, 20_000), np.int64)
    counts[1, :50], counts[3, [0, 127, 255, 19_999]] = 3, [127, 128, 2**14, 2**31 - 1]
    packed = make_count_matrix(counts).pack()
    assert (
        len(packed[1].as_py()) == 100
        and packed[part] == make_count_matrix(counts[part]).pack()
    )
    assert np.array_equal(
        CountMatrix.unpack(packed[part], 20_000).dense(), counts[part]
    )


@pytest.mark.parametrize("least_count", [0, 100_000])
def test_nearest_neighbor_search_is_exact_on_large_block(least_count):
    rng = np.random.default_rng(4)
    counts = least_count + rng.poisson(1.0, (2_600, 6))
    labels = rng.choice(list("abc"), 2_600)
    squared_norms = (counts**2).sum(axis=1).astype(float)
    table = pa.table(
        {
            "predicted": labels,
            "packed": make_count_matrix(counts).pack(),
            "squares": squared_norms,
        }
    )
    sq_dists, indices = bulk_prototypes._find_nearest_other_class(
        table[:50], table[50:], 6
    )
    expected = np.where(
        labels[:50, None] == labels[50:],
        np.inf,
        ((counts[:50, None] - counts[50:]) ** 2).sum(axis=2),
    )
    assert (
        sq_dists.tolist() == expected.min(axis=1).tolist()
        and indices.tolist() == expected.argmin(axis=1).tolist()
    )


def test_retry_after_failed_audit_does_not_increase_row_replication(spark, monkeypatch):
    rng = np.random.default_rng(5)
    shuffle_row_counts = []
    counts = rng.poisson(0.5, (8_000, 30))
    labels = rng.choice(list("ab"), 8_000)
    sparse_counts = [
        (np.flatnonzero(row).tolist(), row[row > 0].tolist()) for row in counts
    ]
    rows = [
        ("forest", i, i % 20 == 0, labels[i], *sparse_counts[i])
        for i in range(len(counts))
    ]
    schema = f"model STRING, sample_id BIGINT, held_out BOOLEAN, predicted STRING, {COUNT_COLUMNS}"
    model = Classifier(
        "forest", ("a", "b"), Vocabulary(tuple(map(str, range(30)))), None
    )

    def spy_map_groups(blocks_df, *args):
        shuffle_row_counts.append(blocks_df.count())
        return map_groups(blocks_df, *args)

    monkeypatch.setattr(bulk_prototypes, "map_groups", spy_map_groups)
    monkeypatch.setattr(
        bulk_prototypes, "EFFORTS", [(6, 2), *bulk_prototypes.EFFORTS[1:]]
    )
    prototypes = bulk_prototypes.approx_prototypes(
        create_local_df(spark, rows, schema), model
    ).collect()
    assert len(prototypes) == 400 and shuffle_row_counts == [6 * len(rows)] * 2
    for row in prototypes:
        assert row.distance == np.linalg.norm(
            counts[row.sample_id] - counts[row.prototype_id]
        )
        assert row.predicted != row.prototype_class == labels[row.prototype_id]
