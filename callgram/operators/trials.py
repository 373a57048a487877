"""Median pruning and best-trial selection for stored hyperparameter searches.

A trial's pruning decision depends on all earlier trials in its study. Studies are split into slices so that no
single task processes all of a large study. A slice needs only the earlier reports near the median, because its
own trials can shift the median by at most one rank each.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgram.execution import (
    Batches,
    arrow_schema,
    map_batches,
    map_groups,
    materialize,
)
from callgram.functions import scores
from callgram.operators.joins import salted_join
from callgram.operators.pruning import TOLERANCE, MedianPruner, PruningRule
from callgram.operators.ranking import with_position

TRIALS_PER_SLICE = 100_000

_OUTCOME_COLUMNS = (
    "trial_id BIGINT, study_id BIGINT, outcome STRING, pruned_step INT, value DOUBLE"
)
_STEP_COLUMNS = "trial_id BIGINT, step INT, reported DOUBLE, best DOUBLE, n_peers BIGINT, median DOUBLE"


def _assign_slices(trials: DataFrame, slice_size: int) -> tuple[DataFrame, bool]:
    """Return the trials with ``reports`` and ``slice`` columns, and whether any study spans multiple slices."""
    finite_flags = F.array_append(F.transform("fold_f1", scores.is_finite), False)
    finite_prefix = F.slice(
        "fold_f1", 1, (F.array_position(finite_flags, False) - 1).cast("int")
    )
    running_means = F.transform(
        finite_prefix,
        lambda _, step: scores.total(F.slice("fold_f1", 1, step + 1)) / (step + 1),
    )
    trial_reports = trials.select(
        "study_id",
        "trial_id",
        "state",
        F.coalesce(running_means, F.array()).alias("reports"),
    )
    if trials.groupBy("study_id").count().where(f"count > {slice_size}").isEmpty():
        return trial_reports.selectExpr("*", "0L AS slice"), False
    ranked = with_position(trial_reports, ["study_id"], ["trial_id"])
    slice_exprs = (
        f"position DIV {slice_size} AS slice",
        f"(group_size - 1) DIV {slice_size} AS last_slice",
    )
    return ranked.selectExpr(*trial_reports.columns, *slice_exprs), True


def _summarize_prior_peers(peers: DataFrame, slice_size: int) -> DataFrame:
    """For each later slice, return the prior peer count (``n_peers``) and near-median ``report`` values per ``step``.

    Reports are bucketed into bands by value. Counts per band and slice identify the bands near the median of
    the preceding slices, and only those bands are joined to the target slice (``heir``).
    """
    peers = peers.where("slice < last_slice")
    peer_counts = (
        peers.groupBy("study_id", "slice", "last_slice")
        .count()
        .selectExpr(
            "study_id", "explode(sequence(slice + 1, last_slice)) AS slice", "count"
        )
        .groupBy("study_id", "slice")
        .agg(F.expr("sum(count) AS n_peers"))
    )
    reports = peers.selectExpr(
        "study_id",
        "trial_id",
        "slice",
        "last_slice",
        "posexplode(reports) AS (step, report)",
    )
    banded_reports = with_position(
        reports, ["study_id", "step"], ["report", "trial_id"]
    )
    banded_reports = banded_reports.selectExpr(
        "*", f"position DIV {slice_size} AS band"
    )
    band_window = "OVER (PARTITION BY study_id, step, band ORDER BY slice)"
    target_partition = "PARTITION BY study_id, step, heir"
    required_bands = (
        banded_reports.groupBy("study_id", "step", "band", "slice", "last_slice")
        .count()
        .selectExpr(
            "*",
            f"sum(count) {band_window} AS n",
            f"coalesce(lead(slice) {band_window}, last_slice) AS until",
        )
        .selectExpr(
            "study_id",
            "step",
            "band",
            "n",
            "explode(sequence(slice + 1, until)) AS heir",
        )
        .selectExpr(
            "*",
            f"sum(n) OVER ({target_partition} ORDER BY band) - n AS below",
            f"sum(n) OVER ({target_partition}) AS total",
        )
        .selectExpr("*", f"greatest(total - {slice_size} - 2, 0) DIV 2 AS margin")
        .where("below + n > margin AND below < total - margin")
    )
    median_candidates = (
        banded_reports.join(required_bands, ["study_id", "step", "band"])
        .where("slice < heir")
        .selectExpr(
            "*",
            f"below + row_number() OVER ({target_partition}, band ORDER BY position) AS place",
        )
        .where("place > margin AND place <= total - margin")
        .selectExpr("study_id", "heir AS slice", "step", "report")
    )
    return peer_counts.unionByName(median_candidates, allowMissingColumns=True)


def _replay_slices(
    trials: DataFrame, prior_peers: DataFrame | None, rule: PruningRule
) -> DataFrame:
    """Replay each slice's trials sequentially in start order, since each outcome determines the next trial's peers."""
    column_names = arrow_schema(_OUTCOME_COLUMNS).names

    def replay_partition(batches: Batches) -> Iterator[dict]:
        current_key, pruner = None, None
        for batch in batches:
            outcomes = []
            for row in batch.to_pylist():
                if (row["study_id"], row["slice"]) != current_key:
                    current_key = (row["study_id"], row["slice"])
                    pruner = MedianPruner(rule)
                if row["trial_id"] is not None:
                    outcomes.extend(_replay_trial(pruner, row))
                elif row["step"] is not None:
                    pruner.add_report(row["step"], row["report"])
                else:
                    pruner.n_peers = row["n_peers"]
            if outcomes:
                yield dict(zip(column_names, zip(*outcomes)))

    combined = (
        trials
        if prior_peers is None
        else trials.unionByName(prior_peers, allowMissingColumns=True)
    )
    ordered = combined.repartition("study_id", "slice").sortWithinPartitions(
        "study_id", "slice", "trial_id"
    )
    return map_batches(ordered, replay_partition, _OUTCOME_COLUMNS)


def _with_medians(steps: pa.Table) -> dict:
    """Add the running median of earlier ``report`` values within each study, slice and step."""
    keys = ["study_id", "slice", "step"]
    steps = steps.sort_by(
        [(name, "ascending") for name in (*keys, "trial_id")], null_placement="at_start"
    )
    reports = steps.select([*keys, "report"]).to_pandas()
    reports["earlier"] = reports.groupby(keys)["report"].shift()
    medians = reports.groupby(keys)["earlier"].expanding().median().to_numpy()
    trial_steps = steps.append_column(
        "median", pa.array(medians, from_pandas=True)
    ).filter(steps["trial_id"].is_valid())
    return dict(zip(trial_steps.column_names, trial_steps.columns))


def evaluate_median_pruning(
    trials: DataFrame,
    rule: PruningRule = PruningRule(),
    slice_trials: int = TRIALS_PER_SLICE,
) -> DataFrame:
    """Flag the steps at which each trial would be pruned, compared with earlier trials stored as complete."""
    sliced_trials, has_multiple_slices = _assign_slices(trials, slice_trials)
    prior_peers = (
        _summarize_prior_peers(sliced_trials.where("state = 'COMPLETE'"), slice_trials)
        if has_multiple_slices
        else None
    )

    def union_prior_peers(df: DataFrame, *columns: str) -> DataFrame:
        if prior_peers is None:
            return df
        return df.unionByName(
            prior_peers.select("study_id", "slice", *columns).dropna(),
            allowMissingColumns=True,
        )

    prior_trials_window = "PARTITION BY study_id, slice ORDER BY trial_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    steps = (
        union_prior_peers(
            sliced_trials.selectExpr("*", "bigint(state = 'COMPLETE') AS n_peers"),
            "n_peers",
        )
        .withColumn(
            "n_peers", F.expr(f"coalesce(sum(n_peers) OVER ({prior_trials_window}), 0)")
        )
        .selectExpr("*", "posexplode(reports) AS (step, reported)")
        .selectExpr(
            "* EXCEPT (reports, state)",
            "array_max(slice(reports, 1, step + 1)) AS best",
            "if(state = 'COMPLETE', reported, NULL) AS report",
        )
    )
    n_buckets = max(
        math.ceil(trials.count() / slice_trials),
        trials.sparkSession.sparkContext.defaultParallelism,
    )
    bucket = F.expr(f"pmod(xxhash64(study_id, slice, step), {n_buckets})")
    steps = union_prior_peers(steps, "step", "report").withColumn("lot", bucket)
    steps_with_medians = map_groups(steps, ["lot"], _with_medians, _STEP_COLUMNS)
    can_prune = f"step >= {rule.warmup_steps} AND n_peers >= {rule.min_peers}"
    return steps_with_medians.selectExpr(
        "*", f"{can_prune} AND coalesce(median - best > {TOLERANCE}, false) AS prune"
    )


def _replay_trial(pruner: MedianPruner, trial: dict) -> Iterator[tuple]:
    reports = trial["reports"]
    step = pruner.pruned_step(reports)
    if step is not None:
        yield trial["trial_id"], trial["study_id"], "PRUNED", step, reports[step]
        return
    yield trial["trial_id"], trial["study_id"], trial["state"], None, (
        reports[-1] if reports else None
    )
    if trial["state"] == "COMPLETE":
        pruner.add_peer(reports)


def replay_pruning(
    trials: DataFrame,
    rule: PruningRule = PruningRule(),
    slice_trials: int = TRIALS_PER_SLICE,
) -> DataFrame:
    """Replay each study with pruning enabled, excluding pruned trials from the peers of later trials.

    A slice's prior peers depend on earlier outcomes, so all slices are replayed against the previous
    iteration's outcomes until they converge. Each iteration finalizes at least one more slice.
    """
    sliced_trials, needs_replay = _assign_slices(trials, slice_trials)
    outcomes = _replay_slices(sliced_trials, None, rule)
    outcomes = materialize(outcomes) if needs_replay else outcomes
    while needs_replay:
        peers = sliced_trials.join(
            outcomes.where("outcome = 'COMPLETE'"), "trial_id", "left_semi"
        )
        new_outcomes = materialize(
            _replay_slices(
                sliced_trials, _summarize_prior_peers(peers, slice_trials), rule
            )
        )
        outcomes, needs_replay = (
            new_outcomes,
            not new_outcomes.subtract(outcomes).isEmpty(),
        )
    return outcomes


def get_best_trials(trials: DataFrame) -> DataFrame:
    """Return each study's trial counts and its completed trial with the highest mean score (earliest on ties)."""
    has_valid_scores = F.expr(
        "state = 'COMPLETE' AND size(fold_f1) > 0"
    ) & scores.all_finite("fold_f1")
    scored_trials = trials.withColumn(
        "value", F.when(has_valid_scores, scores.total("fold_f1") / F.size("fold_f1"))
    )
    study_stats = scored_trials.groupBy("study_id").agg(
        F.expr("count(*) AS n_trials"),
        F.expr("count(value) AS n_scored"),
        F.expr("max(value) AS highest"),
    )
    return (
        salted_join(
            scored_trials.select("study_id", "trial_id", "value", "params"),
            study_stats,
            ["study_id"],
            "trial_id",
        )
        .groupBy("study_id", "n_trials", "n_scored")
        .agg(
            F.expr(
                f"min(struct(trial_id, value, params)) FILTER (WHERE highest - value <= {TOLERANCE}) AS best"
            )
        )
        .selectExpr(
            "* EXCEPT (best)",
            "best.trial_id AS best_trial_id",
            "best.value AS best_value",
            "best.params AS best_params",
        )
    )
