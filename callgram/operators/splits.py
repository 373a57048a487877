"""Stratified folds, holdout splits, sampling and bagging for rows with ``sample_id`` and ``class``.

Sampling orders rows by a seeded hash of their id, so results are deterministic across runs and task retries,
regardless of how the input is stored or partitioned.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgram.execution import Batches, map_batches
from callgram.functions.draws import SEED, sort_key_cutoff, random_sort_keys
from callgram.functions.expressions import typed_literal
from callgram.models.counts import to_lists
from callgram.operators.features import count_rows_by_class, encode_class
from callgram.operators.ranking import top_per_group, with_position

BAG_BLOCK_ROWS = 4_096

SAMPLING_STRATEGIES = ("not majority", "not minority", "majority", "all")


def apportion(class_sizes: Mapping[str, int], n_slots: int) -> dict[str, int]:
    """Allocate ``n_slots`` proportionally using the largest remainder method, breaking ties by ascending name."""
    total = sum(class_sizes.values())
    quotas = {name: size * n_slots // total for name, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes, key=lambda name: (-(class_sizes[name] * n_slots % total), name)
    )
    for name in by_remainder[: n_slots - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def _lookup_by_class(values: Mapping[str, int]) -> Column:
    return typed_literal(dict(values), "MAP<STRING, BIGINT>")[F.col("class")]


def stratified_folds(
    samples: DataFrame, n_folds: int = 10, seed: int = SEED
) -> DataFrame:
    """Assign each sample a ``fold``.

    Rows are shuffled within each class and assigned round-robin in a single pass over all classes, so fold
    sizes differ by at most one, both within each class and overall.
    """
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    ranked = with_position(
        samples.select("sample_id", "class"),
        [],
        ["class", *random_sort_keys("folds", seed)],
    )
    return ranked.selectExpr("sample_id", "class", f"int(position % {n_folds}) AS fold")


def stratified_holdout(
    samples: DataFrame, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Flag ``test_share`` of the samples (rounded up) as ``is_test``, with ``class_quota`` test rows per class."""
    if not 0 < test_share < 1:
        raise ValueError("The test share must lie between 0 and 1.")
    ranked = with_position(
        samples.select("sample_id", "class"),
        ["class"],
        random_sort_keys("holdout", seed),
    )
    class_sizes = count_rows_by_class(ranked)
    quotas = apportion(
        class_sizes, math.ceil(Fraction(str(test_share)) * sum(class_sizes.values()))
    )
    return ranked.withColumn("class_quota", _lookup_by_class(quotas)).selectExpr(
        "sample_id", "class", "class_quota", "position < class_quota AS is_test"
    )


def stratified_sample(
    samples: DataFrame, size: int = 1_000, seed: int = SEED
) -> DataFrame:
    """Sample up to ``size`` rows, preserving class proportions, and return ``(class, slot, sample_id)``."""
    class_sizes = count_rows_by_class(samples)
    quotas = apportion(class_sizes, min(size, sum(class_sizes.values())))
    return sample_by_quota(
        samples.select("class", "sample_id"), class_sizes, quotas, seed
    ).select("class", "slot", "sample_id")


def sample_by_quota(
    samples: DataFrame,
    class_sizes: Mapping[str, int],
    quotas: Mapping[str, int],
    seed: int,
) -> DataFrame:
    """Sample each class's quota of rows, given the class sizes, and add a 1-based ``slot`` within each class."""
    sort_keys = random_sort_keys("sample", seed)
    within_cutoff = sort_keys[0] <= _lookup_by_class(
        {name: sort_key_cutoff(quotas[name], n) for name, n in class_sizes.items()}
    )
    top_rows = top_per_group(
        samples.filter(within_cutoff),
        ["class"],
        sort_keys,
        max(quotas.values(), default=1),
        "slot",
    )
    return top_rows.filter(F.col("slot") <= _lookup_by_class(quotas))


def uniform_sample(samples: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample up to ``size`` rows without replacement and return them in random order."""
    sort_keys = random_sort_keys("uniform", seed)
    return (
        samples.filter(sort_keys[0] <= sort_key_cutoff(size, samples.count()))
        .orderBy(*sort_keys)
        .limit(size)
    )


@dataclass(frozen=True)
class Bagging:
    """Sampling configuration for each tree's class-rebalanced bag.

    ``sampling_strategy`` selects the classes to undersample to the minority class size, with or without
    ``replacement``. Other classes keep all rows. ``bootstrap`` then resamples the result at the same size.
    """

    sampling_strategy: str = "not majority"
    replacement: bool = True
    bootstrap: bool = False

    def __post_init__(self) -> None:
        if self.sampling_strategy not in SAMPLING_STRATEGIES:
            raise ValueError(
                f"Unknown strategy '{self.sampling_strategy}'; choose from {SAMPLING_STRATEGIES}."
            )

    def draws(
        self,
        labels: np.ndarray,
        positions: np.ndarray,
        class_sizes: np.ndarray,
        bags: range,
        seed: int,
    ) -> np.ndarray:
        """Return each row's draw count per bag, given its label and its position within its class."""
        draw_counts = np.ones((len(labels), len(bags)), np.int32)
        if not len(labels):
            return draw_counts
        minority_size = class_sizes[class_sizes > 0].min()
        is_majority, is_minority = (
            np.arange(len(class_sizes)) == np.argmax(class_sizes == size)
            for size in (class_sizes.max(), minority_size)
        )
        is_undersampled = (~is_majority, ~is_minority, is_majority, class_sizes > 0)[
            SAMPLING_STRATEGIES.index(self.sampling_strategy)
        ]
        quotas = np.where(
            is_undersampled, np.minimum(class_sizes, minority_size), class_sizes
        )
        rng = np.random.default_rng([seed, bags.start])
        n_resampled = rng.multinomial(quotas.sum(), quotas / quotas.sum(), len(bags))
        blocks = positions // BAG_BLOCK_ROWS
        for group in np.unique(
            (blocks * len(class_sizes) + labels)[
                is_undersampled[labels] | self.bootstrap
            ]
        ):
            block, label = divmod(int(group), len(class_sizes))
            row_mask = (labels == label) & (blocks == block)
            seed_key = (seed, bags.start, label)
            block_counts = self._block_draws(
                class_sizes[label],
                quotas[label],
                is_undersampled[label],
                n_resampled[:, label],
                block,
                seed_key,
            )
            draw_counts[row_mask] = block_counts[positions[row_mask] % BAG_BLOCK_ROWS]
        return draw_counts

    def _block_draws(
        self,
        n_rows: int,
        quota: int,
        is_undersampled: bool,
        n_resampled: np.ndarray,
        block: int,
        seed_key: tuple[int, ...],
    ) -> np.ndarray:
        """Return one block's draw counts per row and bag when sampling ``quota`` of a class's ``n_rows`` rows.

        The row range is repeatedly bisected down to the block, splitting the draws between the halves. Each split
        has its own seed, so tasks processing different blocks get consistent results without communicating.
        """
        with_replacement = self.replacement and is_undersampled
        n_bags = len(n_resampled)
        start = 0
        stop = math.ceil(n_rows / BAG_BLOCK_ROWS)
        n_draws = np.full(n_bags, quota)
        while True:
            rng = np.random.default_rng([*seed_key, start, stop])
            size = min(stop * BAG_BLOCK_ROWS, n_rows) - start * BAG_BLOCK_ROWS
            if stop - start == 1:
                break
            middle = (start + stop) // 2
            left_size = (middle - start) * BAG_BLOCK_ROWS
            if with_replacement:
                left_draws = rng.binomial(n_draws, left_size / size)
            else:
                left_draws = rng.hypergeometric(left_size, size - left_size, n_draws)
            left_resampled = rng.binomial(
                n_resampled, left_draws / np.maximum(n_draws, 1)
            )
            if block < middle:
                stop = middle
                n_draws = left_draws
                n_resampled = left_resampled
            else:
                start = middle
                n_draws = n_draws - left_draws
                n_resampled = n_resampled - left_resampled

        if with_replacement:
            flat_indices = rng.integers(size, size=n_draws.sum()) * n_bags + np.repeat(
                np.arange(n_bags), n_draws
            )
            draw_counts = np.bincount(flat_indices, minlength=size * n_bags).reshape(
                size, n_bags
            )
        else:
            draw_counts = rng.permuted(np.arange(size)[:, None] < n_draws, axis=0)
        return (
            rng.multinomial(n_resampled, (draw_counts / np.maximum(n_draws, 1)).T).T
            if self.bootstrap
            else draw_counts
        )


def with_bag_position(samples: DataFrame, class_column: str) -> DataFrame:
    """Add the ``position`` required by ``Bagging`` and sort within partitions so each batch spans few blocks."""
    return with_position(samples, [class_column], ["sample_id"]).sortWithinPartitions(
        class_column, "position"
    )


def balanced_bags(
    samples: DataFrame,
    n_bags: int = 200,
    seed: int = SEED,
    bagging: Bagging = Bagging(),
) -> DataFrame:
    """Return each sample's per-bag counts as a ``draws`` array, without exploding to a row per bag or draw."""
    ranked = with_bag_position(samples.select("sample_id", "class"), "class")
    class_sizes = count_rows_by_class(ranked)
    sizes_by_label = np.array(list(class_sizes.values()))

    def compute_draw_counts(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            positions = batch["position"].to_numpy()
            draw_counts = bagging.draws(
                labels, positions, sizes_by_label, range(n_bags), seed
            )
            yield {
                "sample_id": batch["sample_id"],
                "class": batch["class"],
                "draws": to_lists(draw_counts),
            }

    encoded = ranked.withColumn(
        "label", encode_class(F.col("class"), list(class_sizes))
    )
    return map_batches(
        encoded, compute_draw_counts, "sample_id BIGINT, class STRING, draws ARRAY<INT>"
    )
