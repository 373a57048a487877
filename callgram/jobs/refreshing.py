"""Incrementally refresh explanations when samples are added, updated or deleted, or the model is replaced."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgram.explain.attribution_reports import row_totals
from callgram.explain.attribution_store import Snapshot
from callgram.jobs import explaining, runs, scorers
from callgram.jobs.runs import Explaining
from callgram.models.scorers import Model


class RefreshResult(NamedTuple):
    """Refreshed attributions and, if requested, anchors and counterfactuals for the selected samples."""

    attributions: Snapshot
    anchors: DataFrame | None = None
    counterfactuals: DataFrame | None = None


def refresh_explanations(
    samples: DataFrame,
    model: Model,
    work_dir: str,
    name: str,
    run_searches: bool = False,
    config: Explaining = Explaining(),
) -> RefreshResult:
    """Sync the explanations stored under ``name`` with the held-out ``samples`` and ``model``.

    Changes are detected using only the arguments and the store. An attribution becomes stale when its sequence or
    model changes, or when training rows used as its background data change. ``run_searches`` also refreshes the
    selected samples and their anchors and counterfactuals, which any model or training data change invalidates.
    """
    output_dir = f"{work_dir}/{name}"
    attributions = explaining.refresh_attributions(
        samples, model, output_dir, coalitions=config.coalitions
    )
    if not run_searches:
        return RefreshResult(attributions)
    predictions = scorers.predict(samples, model, output_dir)
    return RefreshResult(
        attributions,
        *(
            runs.explain(predictions, output_dir, method, config)
            for method in runs.SEARCHES
        ),
    )


def _page_totals(values: DataFrame) -> DataFrame:
    """Compute ``row_totals`` for the given pages. The plan is identical across snapshots, so Spark reuses the shuffle."""
    totals = row_totals(values, "origin").filter(
        "sample_id IS NOT NULL AND origin IS NOT NULL"
    )
    return totals.selectExpr(
        "sample_id",
        "origin",
        "predicted",
        "if(class = predicted, base, NULL) AS base",
        "if(class = predicted, base + total, NULL) AS output",
        "magnitude",
    ).repartition("sample_id", "origin")


def read_sample_totals(snapshot: Snapshot) -> DataFrame:
    """Return attribution totals per sample, with the snapshot's ``run`` and the originating run (``computed_in``).

    ``base`` and ``output`` (the base value plus all attributions) refer to the ``predicted`` class.
    ``total_abs`` is the sum of absolute attributions across all classes.
    """
    totals = (
        snapshot.values(_page_totals)
        .groupBy("sample_id", "predicted")
        .agg(
            F.expr("max(base) AS base"),
            F.expr("max(output) AS output"),
            F.expr("sum(magnitude) AS total_abs"),
        )
    )
    entries = snapshot.manifest.select("sample_id", "computed_in").join(
        totals, "sample_id"
    )
    return entries.select(F.lit(snapshot.report.run).alias("run"), "*")
