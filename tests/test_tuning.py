"""Tests for median pruning, early stopping and resumable hyperparameter search."""

import json
import math
from dataclasses import replace
from itertools import takewhile
from statistics import fmean, median

import pytest

from callgram.jobs import tuning
from callgram.operators import trials
from callgram.plans import evaluation, evaluation_sql
from callgram.plans.inputs import sequences
from callgram.sources.tables import read_table
from callgram.training.search import SEARCHES
from tests import plain
from tests.comparison import assert_matches_sql, assert_same_rows


def replay_trials(trial_rows):
    """Replay median pruning and yield each trial's id, study id, state, pruning step and value."""
    history = {}
    for trial in sorted(trial_rows, key=lambda trial: trial["trial_id"]):
        scores = list(
            takewhile(
                lambda score: score is not None and math.isfinite(score),
                trial["fold_f1"] or [],
            )
        )
        running_means, completed = [
            fmean(scores[: i + 1]) for i in range(len(scores))
        ], history.setdefault(trial["study_id"], [])
        outcome = trial["state"], None, running_means[-1] if running_means else None
        for step in range(3, len(running_means)):
            prior_values = [means[step] for means in completed if len(means) > step]
            if (
                len(completed) >= 5
                and prior_values
                and max(running_means[: step + 1]) < median(prior_values) - 1e-12
            ):
                outcome = "PRUNED", step, running_means[step]
                break
        if outcome[0] == "COMPLETE":
            completed.append(running_means)
        yield trial["trial_id"], trial["study_id"], *outcome


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_pruning_replay(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        evaluation.pruning_replay(spark, data_dir),
        list(replay_trials(plain.read(data_dir, "trials"))),
    )


def test_pruning_results_are_independent_of_slice_size(spark, small_dir, odd_dir):
    for data_dir, slice_size in ((small_dir, 7), (odd_dir, 2)):
        pruning_df = trials.evaluate_median_pruning(
            read_table(spark, data_dir, "trials"), slice_trials=slice_size
        )
        assert_matches_sql(pruning_df, evaluation_sql.MEDIAN_PRUNING, data_dir)
    replayed_df = trials.replay_pruning(
        read_table(spark, small_dir, "trials"), slice_trials=15
    )
    assert_same_rows(replayed_df, list(replay_trials(plain.read(small_dir, "trials"))))


def test_early_stopping_is_independent_of_epoch_chunk_size(
    spark, small_dir, odd_dir, monkeypatch
):
    monkeypatch.setattr("callgram.operators.stopping.STRETCH_EPOCHS", 7)
    for data_dir in (small_dir, odd_dir):
        assert_matches_sql(
            evaluation.early_stopping(spark, data_dir),
            evaluation_sql.EARLY_STOPPING,
            data_dir,
        )


@pytest.mark.parametrize("kind", SEARCHES)
def test_proposals_are_valid_and_unique(kind):
    search = SEARCHES[kind]
    proposals = list(search.propose(range(10), [], seed=1).values())
    proposals += search.propose(range(10, 20), proposals, seed=1).values()
    assert len({json.dumps(params) for params in proposals}) == 20
    for params in proposals:
        assert replace(search.learner, **params)
        assert all(params[name] in values for name, values in search.choices.items())


def test_later_proposals_move_towards_best_trials():
    def distance(params):
        return abs(params["max_features"] - 0.8)

    search = SEARCHES["forest"]
    initial = sorted(search.propose(range(30), [], seed=1).values(), key=distance)
    later = search.propose(range(30, 35), initial, seed=1).values()
    assert fmean(map(distance, later)) < fmean(map(distance, initial)) / 2


@pytest.mark.parametrize(
    ("kind", "narrowed"),
    [
        ("forest", {"n_estimators": (25,)}),
        ("boosted", {"n_estimators": (12,), "max_depth": (6, 8)}),
        (
            "net",
            {
                "epochs": (15,),
                "learning_rate": (0.003, 0.01),
                "batch_size": (64,),
                "hidden_dim": (128,),
            },
        ),
    ],
)
def test_short_search_reaches_minimum_f1_for_each_learner(
    spark, small_dir, work_dir, kind, narrowed
):
    search = replace(
        SEARCHES[kind], choices=SEARCHES[kind].choices | narrowed, n_trials=2
    )
    study = tuning.tune(sequences(spark, small_dir), search, work_dir).collect()
    (best,) = (trial for trial in study if trial.is_best)
    assert best.value == max(trial.value for trial in study) >= 0.5
    assert all(
        json.loads(trial.params).keys() == search.choices.keys()
        and len(trial.fold_f1) == 5
        for trial in study
    )
