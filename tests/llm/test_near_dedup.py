"""Test SetSketch's theoretical properties, and near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from callgram.execution import create_local_df, materialize
from callgram.llm import queries, set_sketch
from callgram.llm.buffers import lengths_to_offsets
from callgram.llm.components import connected_components
from callgram.llm.near_dedup import NearDuplicateDetector
from tests import plain
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    make_edge_case_documents_df,
    generate_text,
)


def brute_force_duplicate_groups(rows, width, threshold_percent):
    shingles = {}
    for row in rows:
        words = (row["text"] or "").encode().lower().split()
        shingles[row["doc_id"]] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    roots = {doc_id: doc_id for doc_id in shingles}
    for (a, first), (b, second) in combinations(shingles.items(), 2):
        n_common = len(first & second)
        if n_common and 100 * n_common >= threshold_percent * (
            len(first) + len(second) - n_common
        ):
            old_root, new_root = max(roots[a], roots[b]), min(roots[a], roots[b])
            roots = {
                doc_id: new_root if root == old_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def compute_sketches(sets):
    return set_sketch.sketch(
        np.concatenate(sets),
        lengths_to_offsets([len(elements) for elements in sets]),
        seed=1,
    )


def test_sketch_merge_and_cardinality_estimate():
    elements = np.random.default_rng(0).integers(0, 2**64, 30_000, np.uint64)
    first, second, union, empty = compute_sketches(
        [elements[:20_000], elements[10_000:], elements, elements[:0]]
    )
    assert (set_sketch.merge(first, second) == union).all() and not empty.any()
    assert set_sketch.estimate_cardinality(union) == pytest.approx(30_000, rel=0.2)


@pytest.mark.parametrize(
    ("n_shared", "n_first", "n_second"),
    [(170, 180, 190), (17, 17, 20), (40, 100, 140), (0, 50, 50)],
)
def test_joint_estimate_is_unbiased_and_accepts_pairs_meeting_threshold(
    n_shared, n_first, n_second
):
    unions = np.random.default_rng(n_shared).integers(
        0, 2**64, (2_000, n_first + n_second - n_shared), np.uint64
    )
    first = compute_sketches(unions[:, :n_first])
    second = compute_sketches(unions[:, -n_second:])
    jaccard = n_shared / unions.shape[1]
    comparison = set_sketch.Comparison.of(
        first, second, np.full(2_000, n_first), np.full(2_000, n_second)
    )
    estimate = comparison.similarity()
    assert estimate.mean() == pytest.approx(jaccard, abs=0.004)
    assert estimate.std() <= (first == second).mean(axis=1).std() * 1.01
    assert (
        comparison.log_likelihood(estimate)
        >= comparison.log_likelihood(0.9 * estimate) - 0.05
    ).all()
    assert (comparison.may_reach(0.85, 1e-6) == (jaccard >= 0.85)).all()

    width, n_bands = set_sketch.banding(0.85, 1e-6)
    band_matches = set_sketch.band_keys(first, width, n_bands) == set_sketch.band_keys(
        second, width, n_bands
    )
    assert band_matches.mean() == pytest.approx(jaccard**width, abs=0.01) and (
        jaccard < 0.85 or band_matches.any(axis=1).all()
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(-50, 150), 200)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (999, leaf) for leaf in range(500, 600)
    ] * 2
    expected = [(node, -50) for node in range(-49, 150)] + [
        (node, 500) for node in (*range(501, 600), 999)
    ]
    assert_same_rows(
        connected_components(
            create_local_df(spark, edges, "node BIGINT, parent BIGINT")
        ),
        expected,
    )


def test_query_matches_brute_force(spark, tiny_dir):
    expected = brute_force_duplicate_groups(plain.read(tiny_dir, "documents"), 3, 85)
    assert_same_rows(queries.near_duplicates(spark, tiny_dir), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_groups_spanning_many_blocks_stay_connected(spark, monkeypatch):
    monkeypatch.setattr("callgram.llm.joins.HOT_KEYS", 2)
    chain = [generate_text(2)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 2))
    numbers = list(map(str, range(105)))
    texts = (
        [
            replace_random_words(generate_text(1), seed, 1 + seed % 3)
            for seed in range(90)
        ]
        + chain
        + [generate_text(3)] * 60
        + list(EDGE_CASE_TEXTS)
    )
    texts += [" ".join(numbers[:84]), " ".join(numbers[:104]), " ".join(numbers[21:])]
    random.Random(5).shuffle(texts)
    docs = make_documents_df(spark, texts)
    expected = brute_force_duplicate_groups(docs.collect(), 5, 80)
    assert 20 < sum(kept for *_, kept in expected) < 100
    assert_same_rows(
        NearDuplicateDetector(block_bytes=40_000).groups(docs).drop("doc"), expected
    )


@pytest.fixture
def later_seats(monkeypatch):
    """Record the number of block assignments made by the second pass of each run."""
    counts = []
    original_method = NearDuplicateDetector._remaining_seats

    def record_assignment_count(*args):
        assignments_df = materialize(original_method(*args))
        counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(
        NearDuplicateDetector, "_remaining_seats", record_assignment_count
    )
    return counts


def make_templated_text(page, n_unique_words):
    return " ".join(
        [generate_text(0, 100), *(f"page{page}word{i}" for i in range(n_unique_words))]
    )


@pytest.mark.parametrize("n_own_words", [60, 12])
def test_pages_sharing_only_a_template_produce_few_candidates(
    spark, later_seats, n_own_words
):
    docs = make_documents_df(
        spark, [make_templated_text(page, n_own_words) for page in range(1_000)]
    )
    assert (
        NearDuplicateDetector(3, 85, block_bytes=100_000)
        .groups(docs)
        .filter("kept")
        .count()
        == 1_000
    )
    assert later_seats[0] < 100


def test_prefix_filter_preserves_matches_between_templated_pages(spark, later_seats):
    texts = [make_templated_text(page, 8 + page % 14) for page in range(150)]
    texts += [
        replace_random_words(make_templated_text(page, 40), seed, 2)
        for page in range(200, 230)
        for seed in range(3)
    ]
    docs = make_documents_df(spark, texts)
    expected = brute_force_duplicate_groups(docs.collect(), 3, 85)
    assert 130 < sum(kept for *_, kept in expected) < 215
    assert_same_rows(
        NearDuplicateDetector(3, 85, block_bytes=40_000).groups(docs).drop("doc"),
        expected,
    )
    assert 0 < later_seats[0] < 15 * len(texts)


def test_edge_case_rows_are_deduplicated_with_all_columns_preserved(spark):
    docs = make_edge_case_documents_df(spark)
    expected = docs.filter(
        f"NOT doc_id <=> {EDGE_CASE_TEXTS.index('one two')}"
    ).distinct()
    assert_same_rows(NearDuplicateDetector().drop(docs), expected)


def test_null_and_duplicate_ids_do_not_drop_rows_or_create_false_matches(spark):
    cases = [
        (5, generate_text(1), 5, True),
        (None, generate_text(1), 5, False),
        (None, f"{generate_text(1)} more", 5, False),
        (None, generate_text(2), None, True),
        (None, None, None, True),
        (1, generate_text(3), 1, True),
        (7, f"{generate_text(3)} more", 1, False),
        (7, generate_text(4), 7, True),
        (9, f"{generate_text(4)} more", 7, False),
    ]
    docs = create_local_df(
        spark, [case[:2] for case in cases], "doc_id BIGINT, text STRING"
    )
    groups_df = (
        NearDuplicateDetector().groups(docs).select("doc_id", "component_id", "kept")
    )
    assert_same_rows(
        groups_df, [(doc_id, component, kept) for doc_id, _, component, kept in cases]
    )


def test_keeps_one_document_per_group_when_ids_are_null_or_tied(spark):
    rows = [
        (None, generate_text(1)),
        (None, f"{generate_text(1)} more"),
        (3, generate_text(2)),
        (3, f"{generate_text(2)} more"),
    ]
    deduped_df = NearDuplicateDetector().drop(
        create_local_df(spark, rows, "doc_id BIGINT, text STRING")
    )
    assert_same_rows(deduped_df.select("doc_id"), [(None,), (3,)])


def test_empty_input(spark):
    assert NearDuplicateDetector().groups(make_documents_df(spark, [])).isEmpty()
