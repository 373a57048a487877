"""Select the samples ("picks") that get per-instance explanations."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgram.execution import collect_bounded, create_local_df, materialize
from callgram.functions.draws import SEED, random_sort_keys
from callgram.models.classifier import Classifier
from callgram.operators.ranking import top_per_group, with_position

PICKS_PER_CLASS = 5

# Approximate page size when selected samples are sent to every task.
PICKS_PER_PAGE = 2_500


class Selection(NamedTuple):
    """Samples to explain: ``sample_ids`` if given, otherwise ``per_class`` correct predictions (``None`` for all)."""

    sample_ids: Sequence[int] | None = None
    per_class: int | None = PICKS_PER_CLASS


def sample_instances(
    predictions: DataFrame, per_class: int | None = PICKS_PER_CLASS, seed: int = SEED
) -> DataFrame:
    """Sample correctly predicted held-out rows for each model and class, adding ``slot`` and ``n_correct``.

    If ``per_class`` is ``None``, all such rows are returned and both columns are null.
    """
    correct_df = predictions.filter("held_out AND predicted = class")
    if per_class is None:
        return correct_df.selectExpr(
            "*", "int(NULL) AS slot", "bigint(NULL) AS n_correct"
        )
    class_counts_df = correct_df.groupBy("model", "class").agg(
        F.expr("count(*) AS n_correct")
    )
    sampled_df = top_per_group(
        correct_df,
        ["model", "class"],
        random_sort_keys("picks", seed),
        per_class,
        "slot",
    )
    return sampled_df.join(class_counts_df, ["model", "class"])


def select_instances_by_id(
    predictions: DataFrame, sample_ids: Sequence[int]
) -> DataFrame:
    """Select samples by ID. Each is grouped by, and explained for, its predicted class."""
    selected_df = predictions.filter(
        F.col("sample_id").isin(list(sample_ids))
    ).withColumn("class", F.col("predicted"))
    ranked_df = with_position(
        materialize(selected_df), ["model", "class"], ["sample_id"]
    )
    return ranked_df.selectExpr(*selected_df.columns, "int(position + 1) AS slot")


def find_class_shortfalls(
    samples: DataFrame, models: Sequence[Classifier], per_class: int = PICKS_PER_CLASS
) -> DataFrame:
    """Return ``(model, class, n_picks)`` for each model and class with fewer than ``per_class`` selected samples."""
    zero_counts = [
        (model.kind, class_name, 0) for model in models for class_name in model.classes
    ]
    return (
        create_local_df(
            samples.sparkSession, zero_counts, "model STRING, class STRING, n INT"
        )
        .union(samples.selectExpr("model", "class", "1"))
        .groupBy("model", "class")
        .agg(F.expr("sum(n) AS n_picks"))
        .filter(f"n_picks < {per_class}")
    )


def collect_picks(samples: DataFrame) -> pa.Table:
    """Collect a page of samples and their counts in deterministic order, for the tasks that scan the training rows."""
    projected_df = samples.select("model", "class", "sample_id", "features", "counts")
    page = collect_bounded(projected_df, 2 * PICKS_PER_PAGE + 1_000, "picks in a page")
    return page.sort_by([("model", "ascending"), ("sample_id", "ascending")])


def filter_by_model(
    rows: pa.Table | pa.RecordBatch, kind: str
) -> pa.Table | pa.RecordBatch:
    """Return the rows for the given model kind."""
    return rows.filter(pc.equal(rows["model"], kind))
