"""Label encoding, plus statistics and scaling for sparse feature counts."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgram.execution import collect_bounded, create_local_df, run_concurrently
from callgram.functions import text
from callgram.functions.expressions import typed_literal, eval_once
from callgram.functions.tokenizers import Tokenizer
from callgram.operators.quantiles import quantile, with_cumulative
from callgram.operators.ranking import with_position
from callgram.operators.vocabulary import (
    NGRAM_RANGE,
    VOCABULARY_SIZE,
    Vocabulary,
    fit_vocabulary,
    with_counts,
)

MAX_CLASSES = 10_000


def filter_labelled(samples_df: DataFrame) -> DataFrame:
    """Keep samples with a non-null sequence and class."""
    return samples_df.filter("api IS NOT NULL AND class IS NOT NULL")


def count_rows_by_class(samples_df: DataFrame) -> dict[str, int]:
    """Return the row count per class, sorted by class name."""
    class_counts = collect_bounded(
        samples_df.groupBy("class").count(), MAX_CLASSES, "classes"
    )
    return dict(
        sorted(
            zip(class_counts["class"].to_pylist(), class_counts["count"].to_pylist())
        )
    )


def encode_class(class_name: Column, classes: Sequence[str]) -> Column:
    """Map a class name to its 0-based label, or -1 if it is not in ``classes``."""
    return (
        F.array_position(typed_literal(list(classes), "ARRAY<STRING>"), class_name) - 1
    ).cast("int")


def decode_label(label: Column | str, classes: Sequence[str]) -> Column:
    """Map a label to its class name."""
    return F.get(typed_literal(list(classes), "ARRAY<STRING>"), label)


def build_label_index(samples_df: DataFrame) -> DataFrame:
    """Assign labels in sorted class order and return ``(class, label, n_rows, display_name)``."""
    counts_df = samples_df.groupBy("class").agg(F.expr("count(*) AS n_rows"))
    return with_position(counts_df, [], ["class"]).select(
        "class",
        F.expr("int(position) AS label"),
        "n_rows",
        text.display_name("class").alias("display_name"),
    )


@dataclass(frozen=True)
class FeatureSpace:
    """Fitted vocabulary and classes for encoding labelled sequences as model features and labels."""

    vocabulary: Vocabulary
    classes: tuple[str, ...]
    tokenizer: Tokenizer | None = None

    def transform(self, samples_df: DataFrame) -> DataFrame:
        """Replace ``api`` with ``features`` and ``counts``, and add the encoded class as ``label``."""
        features_df = with_counts(samples_df, self.vocabulary, self.tokenizer)
        return features_df.withColumn(
            "label", encode_class(F.col("class"), self.classes)
        )


@dataclass(frozen=True)
class Featurizer:
    """Feature extraction settings. The tokenizer receives the lowercased sequence."""

    size: int = VOCABULARY_SIZE
    ngram_range: tuple[int, int] = NGRAM_RANGE
    tokenizer: Tokenizer = text.split_calls

    def fit(self, samples_df: DataFrame) -> FeatureSpace:
        """Fit the vocabulary and class list on labelled samples."""
        vocabulary, class_counts = run_concurrently(
            samples_df.sparkSession,
            lambda: fit_vocabulary(
                samples_df, self.size, self.ngram_range, self.tokenizer
            ),
            lambda: count_rows_by_class(samples_df),
        )
        return FeatureSpace(vocabulary, tuple(class_counts), self.tokenizer)


def compute_count_histogram(df: DataFrame, width: int) -> DataFrame:
    """Compute the number of rows ``n`` per ``feature`` and ``count``, including implicit zeros.

    Runs in one pass by appending a sentinel feature to every row to get the total row count. A feature's
    zero bin is that total minus the number of rows that contain the feature.
    """
    entries_sql = f"""
        if(feature < 0,
           transform(sequence(0, {width - 1}), each -> struct(each AS feature, 0 AS count, n)),
           array(struct(feature, count, n), struct(feature, 0 AS count, -n AS n)))"""
    return (
        df.selectExpr(
            "inline(arrays_zip(features || array(-1), counts || array(0))) AS (feature, count)"
        )
        .groupBy("feature", "count")
        .agg(F.expr("count(*) AS n"))
        .selectExpr(f"inline({entries_sql})")
        .groupBy("feature", "count")
        .agg(F.expr("sum(n) AS n"))
        .filter("n > 0")
    )


def sum_counts_by_label(
    df: DataFrame, n_labels: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return counts summed by ``label`` and feature, and rows per label (counted with a sentinel feature)."""
    entries_sql = f"inline(arrays_zip(features || array({width}), counts || array(1))) AS (feature, count)"
    totals = (
        df.selectExpr("label", entries_sql)
        .groupBy("label", "feature")
        .agg(F.sum("count"))
        .toArrow()
    )
    label, feature, total = (column.to_numpy() for column in totals.columns)
    sums = np.zeros((n_labels, width + 1))
    sums[label, feature] = total
    return sums[:, :-1], sums[:, -1]


def compute_feature_ranges(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute each feature's minimum and maximum count, and the number of rows that contain it."""
    ranges_df = (
        compute_count_histogram(df, len(vocabulary))
        .groupBy("feature")
        .agg(
            F.expr("min(count) AS min_count"),
            F.expr("max(count) AS max_count"),
            F.expr("sum(if(count > 0, n, 0)) AS n_present"),
        )
    )
    terms_df = create_local_df(
        df.sparkSession, list(enumerate(vocabulary.terms)), "feature INT, term STRING"
    )
    return terms_df.join(ranges_df, "feature", "left").fillna(0)


def collect_feature_ranges(
    df: DataFrame, vocabulary: Vocabulary
) -> tuple[list[int], list[int]]:
    """Collect the minimums and maximums from ``compute_feature_ranges`` as two lists in feature order."""
    ranges = compute_feature_ranges(df, vocabulary).toArrow().sort_by("feature")
    return ranges["min_count"].to_pylist(), ranges["max_count"].to_pylist()


def collect_feature_ranges_by_group(
    df: DataFrame, group_col: str, width: int
) -> dict[object, np.ndarray]:
    """Collect ``[min_counts, max_counts]`` per group in one pass. Intended for a few groups, such as folds."""
    entries_sql = f"inline(arrays_zip(features || array({width}), counts || array(0))) AS (feature, n)"
    stats_df = (
        df.selectExpr(group_col, entries_sql)
        .groupBy(group_col, "feature")
        .agg(F.min("n"), F.max("n"), F.count("*"))
    )
    group_keys, feature, *stat_arrays = (
        column.to_numpy() for column in stats_df.toArrow().columns
    )
    unique_keys, group_index = np.unique(group_keys, return_inverse=True)
    min_counts, max_counts, n_rows = stats = np.zeros((3, len(unique_keys), width + 1))
    stats[:, group_index, feature] = stat_arrays
    # The sentinel feature counts all rows in its group; a feature missing from any row has a minimum of 0.
    min_counts *= n_rows == n_rows[:, -1:]
    return dict(
        zip(unique_keys.tolist(), np.stack([min_counts, max_counts], axis=1)[..., :-1])
    )


def minmax_scale(
    df: DataFrame, min_counts: Sequence[int], max_counts: Sequence[int]
) -> DataFrame:
    """Replace ``counts`` with the non-zero min-max ``scaled`` values, without clipping.

    If a feature's minimum is above 0, its implicit zeros scale to a negative value, so it is added to rows
    that lack it. Constant features use a divisor of 1.
    """
    minimums = typed_literal(list(min_counts), "ARRAY<DOUBLE>")
    ranges = typed_literal(
        [high - low or 1 for low, high in zip(min_counts, max_counts)], "ARRAY<DOUBLE>"
    )
    dense_features = typed_literal(
        [feature for feature, low in enumerate(min_counts) if low], "ARRAY<INT>"
    )

    def scale(feature: Column, count: Column) -> Column:
        value = (F.coalesce(count, F.lit(0)) - minimums[feature]) / ranges[feature]
        return F.struct(feature.alias("feature"), value.alias("value"))

    features = (
        F.array_union("features", dense_features)
        if any(min_counts)
        else F.col("features")
    )
    entries = F.sort_array(
        F.filter(
            F.zip_with(features, "counts", scale), lambda entry: entry["value"] != 0
        )
    )
    scaled_df = df.select("*", eval_once(entries).alias("cells")).drop(
        "features", "counts"
    )
    return scaled_df.selectExpr(
        "* EXCEPT (cells)", "cells.feature AS features", "cells.value AS scaled"
    )


def compute_quartile_cuts(histogram_df: DataFrame) -> DataFrame:
    """Return each feature's distinct quartiles as ``(feature, cut)``, given ``compute_count_histogram`` output."""
    quartiles = F.array(*(quantile("count", percent) for percent in (25, 50, 75)))
    return (
        with_cumulative(histogram_df, ["feature"], "count")
        .groupBy("feature")
        .agg(F.array_distinct(quartiles).alias("cuts"))
        .selectExpr("feature", "explode(cuts) AS cut")
    )


def build_quartile_predicates(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build the predicates ``count <= cut`` and ``count > cut`` for each quartile, with matching row counts."""
    histogram_df = compute_count_histogram(df, len(vocabulary))
    return (
        compute_quartile_cuts(histogram_df)
        .join(histogram_df, "feature")
        .groupBy("feature", "cut")
        .agg(
            F.expr("sum(if(count <= cut, n, 0)) AS below"),
            F.expr("sum(if(count > cut, n, 0)) AS above"),
        )
        .selectExpr(
            "feature", "cut", "stack(2, '<=', below, '>', above) AS (op, n_rows)"
        )
        .select(
            "feature", "cut", "op", vocabulary.term("feature").alias("term"), "n_rows"
        )
    )
