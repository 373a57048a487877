"""Folds, holdout splits, samples and bags have exact sizes, are sampled uniformly and are deterministic."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from callgram.functions.draws import random_sort_keys
from callgram.operators import splits
from callgram.plans import features
from callgram.plans.inputs import read_labelled_corpus
from tests import plain
from tests.comparison import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def classes_by_id(data_dir, training_only=False):
    rows = (
        row
        for row in plain.read(data_dir, "corpus")
        if None not in (row["api"], row["class"])
    )
    return {
        row["sample_id"]: row["class"]
        for row in rows
        if not (training_only and row["held_out"])
    }


def quotas(classes, sample_size):
    shares = {
        name: Fraction(n * sample_size, len(classes))
        for name, n in sorted(Counter(classes.values()).items())
    }
    remaining = sample_size - sum(map(math.floor, shares.values()))
    rounded_up = sorted(shares, key=lambda name: -(shares[name] % 1))[:remaining]
    return Counter(
        {
            name: math.floor(share) + (name in rounded_up)
            for name, share in shares.items()
        }
    )


def test_fold_sizes_differ_by_at_most_one(spark, data_dir):
    rows = collect_sorted_rows(features.stratified_folds(spark, data_dir))
    classes = classes_by_id(data_dir)
    assert sorted(row[:2] for row in rows) == sorted(classes.items())
    for class_groups in ({name} for name in set(classes.values())), [
        set(classes.values())
    ]:
        for names in class_groups:
            assert (
                np.ptp(
                    np.bincount(
                        [fold for _, name, fold in rows if name in names], minlength=10
                    )
                )
                <= 1
            )
    folds_in_id_order = [fold for _, name, fold in sorted(rows) if name == "trojan"]
    assert np.mean(np.isin(np.diff(folds_in_id_order), [0, 1])) < 0.4


def test_holdout_matches_class_quotas(spark, data_dir):
    rows = collect_sorted_rows(features.stratified_holdout(spark, data_dir))
    classes = classes_by_id(data_dir)
    expected = quotas(classes, -(-len(classes) // 5))
    assert sorted(row[:3] for row in rows) == sorted(
        (key, name, expected[name]) for key, name in classes.items()
    )
    assert Counter(name for _, name, _, is_test in rows if is_test) == expected


def test_background_sample_matches_class_quotas(spark, data_dir):
    rows = collect_sorted_rows(features.background_sample(spark, data_dir))
    classes = classes_by_id(data_dir, training_only=True)
    expected = quotas(classes, min(1_000, len(classes)))
    assert sorted(row[:2] for row in rows) == [
        (name, slot + 1) for name, n in expected.items() for slot in range(n)
    ]
    assert all(classes.pop(sample_id) == name for name, _, sample_id in rows)


def test_bags_keep_majority_class_and_undersample_others_equally(spark, data_dir):
    rows = collect_sorted_rows(features.balanced_bags(spark, data_dir))
    classes = classes_by_id(data_dir, training_only=True)
    assert sorted(row[:2] for row in rows) == sorted(classes.items())
    sizes = Counter(sorted(classes.values()))
    for name in sizes:
        draws = np.array([row[2] for row in rows if row[1] == name])
        assert draws.shape[1] == 200
        if name == max(sizes, key=sizes.get):
            assert (draws == 1).all()
        else:
            assert (draws.sum(axis=0) == min(sizes.values())).all()


def test_bagging_is_uniform_across_blocks_of_large_class():
    sizes = np.array([20_000, 3 * splits.BAG_BLOCK_ROWS + 5, 6_000])
    positions = np.arange(sizes[1])
    parts = np.array_split(positions, 7)
    draws = np.vstack(
        [
            splits.Bagging().draws(np.ones_like(part), part, sizes, range(100), seed=1)
            for part in parts
        ]
    )
    assert (draws.sum(axis=0) == 6_000).all()
    draws_per_row = draws.sum(axis=1)
    assert draws_per_row.var() == pytest.approx(draws_per_row.mean(), rel=0.1)
    assert draws_per_row[-5:].mean() == pytest.approx(draws_per_row.mean(), rel=0.25)
    assert abs(np.corrcoef(draws[:, 0], draws[:, 1])[0, 1]) < 0.05


@pytest.mark.parametrize(
    ("strategy", "quotas"),
    [
        ("not majority", [9, 5, 5]),
        ("not minority", [5, 5, 5]),
        ("majority", [5, 7, 5]),
        ("all", [5, 5, 5]),
    ],
)
def test_bagging_strategies(strategy, quotas):
    sizes = np.array([9_000, 7_000, 5_000])
    labels = np.repeat(range(3), sizes)
    positions = np.concatenate(list(map(np.arange, sizes)))
    without_replacement, with_replacement, bootstrapped = (
        splits.Bagging(strategy, *options).draws(
            labels, positions, sizes, range(20), seed=1
        )
        for options in ((False, False), (True, False), (False, True))
    )
    for draws in (without_replacement, with_replacement):
        assert all(
            (draws[labels == label].sum(axis=0) == 1_000 * quota).all()
            for label, quota in enumerate(quotas)
        )
    assert without_replacement.max() == 1 < with_replacement.max()
    assert (with_replacement[labels == 2].max() == 1) == (
        strategy in ("not minority", "majority")
    )
    assert (bootstrapped.sum(axis=0) == 1_000 * sum(quotas)).all()
    assert (bootstrapped > 0).sum(axis=0) == pytest.approx(632 * sum(quotas), rel=0.02)


@pytest.mark.parametrize(
    "draw",
    [
        splits.stratified_folds,
        splits.stratified_holdout,
        splits.stratified_sample,
        splits.balanced_bags,
    ],
)
def test_sampling_depends_on_seed_but_not_on_partitioning(
    spark, tiny_dir, empty_dir, draw
):
    samples = read_labelled_corpus(spark, tiny_dir)
    baseline = collect_sorted_rows(draw(samples))
    assert_same_rows(
        draw(samples.repartition(3, "api").sortWithinPartitions("api")), baseline
    )
    assert collect_sorted_rows(draw(samples, seed=1)) != baseline
    assert draw(read_labelled_corpus(spark, empty_dir)).isEmpty()


def test_small_sample_of_large_table_matches_prefix_of_full_random_sort(spark):
    df = spark.range(60_000).selectExpr(
        "id AS sample_id", "if(id % 4 = 0, 'worm', 'trojan') AS class"
    )
    assert splits.uniform_sample(df, 50).collect() == df.orderBy(
        *random_sort_keys("uniform")
    ).take(50)
    worms_df = (
        splits.stratified_sample(df, 40)
        .filter("class = 'worm'")
        .orderBy("slot")
        .select(df.columns)
    )
    assert worms_df.collect() == df.filter("class = 'worm'").orderBy(
        *random_sort_keys("sample")
    ).take(10)


def test_quotas_stay_exact_beyond_64_bits():
    sizes = {"b": 10**12 + 1, "a": 10**12 + 1, "c": 1}
    assert splits.apportion(sizes, 10**11 + 1) == {
        "a": 5 * 10**10 + 1,
        "b": 5 * 10**10,
        "c": 0,
    }
