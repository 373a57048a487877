"""Resumable hyperparameter search with cross-validated scoring and median pruning."""

import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from callgram.execution import collect_bounded, create_local_df, run_concurrently
from callgram.functions.draws import SEED
from callgram.jobs.training import build_cv_folds, log_scores
from callgram.operators import metrics
from callgram.operators.features import FeatureSpace
from callgram.operators.pruning import MedianPruner, PruningRule, compute_running_means
from callgram.sources.keyed_table import KeyedTable
from callgram.training.data import TrainingData
from callgram.training.learner import Learner, predict_left_out
from callgram.training.search import HyperparameterSearch

TRIALS_PER_BATCH = 5

_TRIAL_COLUMNS = (
    "trial INT, params STRING, fold_f1 ARRAY<DOUBLE>, value DOUBLE, state STRING"
)
_SCORE_COLUMNS = ", ".join(f"{name} DOUBLE" for name in metrics.MACRO_SCORES)

log = logging.getLogger(__name__)


class Trial(NamedTuple):
    """A finished trial, stored as one row of the study table."""

    trial: int
    params: str
    fold_f1: list[float]
    value: float
    state: str


class _Study:
    """Tracks the finished trials of a search and keeps them in sync with the study table."""

    def __init__(
        self,
        store: KeyedTable,
        search: HyperparameterSearch,
        rule: PruningRule,
        work_dir: str,
    ):
        self.store = store
        self.search = search
        self.work_dir = work_dir
        self.pruner, self.trials = MedianPruner(rule), []
        stored_trials = collect_bounded(
            store.read().filter(f"trial < {search.n_trials}"), search.n_trials, "trials"
        )
        for trial in stored_trials.sort_by("trial").to_pylist():
            self._remember(Trial(**trial))

    def ranked(self, n_trials: int | None = None) -> list[Trial]:
        """Rank the first ``n_trials`` trials (default: all) from best to worst, completed before pruned."""
        return sorted(
            self.trials[:n_trials],
            key=lambda trial: (trial.state != "COMPLETE", -trial.value),
        )

    def run_wave(self, data: TrainingData, seed: int) -> None:
        """Run the remaining trials in the current batch, completing or pruning them strictly in order.

        Whenever a trial needs a score, the next folds of later trials in the batch are fitted in parallel. This
        keeps cluster utilization high while still skipping folds of trials that already qualify for pruning.
        """
        start = len(self.trials) // TRIALS_PER_BATCH * TRIALS_PER_BATCH
        trial_ids = range(
            len(self.trials), min(start + TRIALS_PER_BATCH, self.search.n_trials)
        )
        previous_params = [json.loads(trial.params) for trial in self.ranked(start)]
        trial_params = self.search.propose(
            range(start, trial_ids.stop), previous_params, seed
        )
        learners = {
            trial_id: replace(self.search.learner, **params)
            for trial_id, params in trial_params.items()
        }
        scores: dict[int, list[Row]] = {trial_id: [] for trial_id in trial_ids}
        for trial_id in trial_ids:
            while self._next_folds(trial_id, scores[trial_id], data.folds):
                pending_ids = range(trial_id, trial_ids.stop)
                fits = [
                    (i, fold)
                    for i in pending_ids
                    for fold in self._next_folds(i, scores[i], data.folds)
                ]
                for (i, _), score in zip(
                    fits, _score_fits(data, [(learners[i], fold) for i, fold in fits])
                ):
                    scores[i].append(score)
            step = self._pruned_step(scores[trial_id])
            fold_scores = (
                scores[trial_id] if step is None else scores[trial_id][: step + 1]
            )
            fold_f1 = [score.f1_macro for score in fold_scores]
            state = "COMPLETE" if step is None else "PRUNED"
            trial = Trial(
                trial_id,
                json.dumps(trial_params[trial_id]),
                fold_f1,
                compute_running_means(fold_f1)[-1],
                state,
            )
            self._record(trial, learners[trial_id], fold_scores)

    def _pruned_step(self, scores: list[Row]) -> int | None:
        return self.pruner.pruned_step(
            compute_running_means([score.f1_macro for score in scores])
        )

    def _next_folds(
        self, trial_id: int, scores: list[Row], folds: list[int]
    ) -> list[int]:
        """Return the folds to fit before the trial's next pruning check, or an empty list if it has finished."""
        rule = self.pruner.rule
        if self._pruned_step(scores) is not None:
            return []
        return folds[
            len(scores) : (
                None
                if trial_id < rule.min_peers
                else max(len(scores), rule.warmup_steps) + 1
            )
        ]

    def _record(self, trial: Trial, learner: Learner, scores: list[Row]) -> None:
        spark = self.store.spark
        summary = metrics.summarize_folds(
            create_local_df(spark, scores, _SCORE_COLUMNS), []
        )
        run_concurrently(
            spark,
            lambda: log_scores(summary, learner, f"trial {trial.trial}", self.work_dir),
            lambda: self.store.upsert(create_local_df(spark, [trial], _TRIAL_COLUMNS)),
        )
        self._remember(trial)

    def _remember(self, trial: Trial) -> None:
        self.trials.append(trial)
        if trial.state == "COMPLETE":
            self.pruner.add_peer(compute_running_means(trial.fold_f1))


def _score_fits(data: TrainingData, fits: Sequence[tuple[Learner, int]]) -> list[Row]:
    scores = metrics.evaluate(predict_left_out(data, fits), ["fit"])
    return scores.orderBy("fit").select(*metrics.MACRO_SCORES).take(len(fits))


def tune(
    samples: DataFrame,
    search: HyperparameterSearch,
    work_dir: str,
    n_folds: int = 5,
    rule: PruningRule = PruningRule(),
    feature_space: FeatureSpace | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Search for the hyperparameters that maximize mean macro F1 and return the trials with an ``is_best`` flag.

    Each trial is upserted into the ``study`` table as it finishes, and its scores are appended to ``model_log``.
    A rerun resumes after the last stored trial and produces the same study as an uninterrupted run.
    """
    spark = samples.sparkSession
    study = _Study(
        KeyedTable(spark, f"{work_dir}/study", _TRIAL_COLUMNS, ["trial"]),
        search,
        rule,
        work_dir,
    )
    if len(study.trials) < search.n_trials:
        data = build_cv_folds(samples, n_folds, feature_space, seed)
        while len(study.trials) < search.n_trials:
            study.run_wave(data, seed)

    best = study.ranked()[0]
    log.info(
        "Trial %d is the best, with macro F1 %.4f at %s.",
        best.trial,
        best.value,
        best.params,
    )
    fold_scores = create_local_df(
        spark, [(score,) for score in best.fold_f1], "score DOUBLE"
    )
    summary = fold_scores.selectExpr(
        "'f1_macro' AS metric",
        "int(count(*)) AS n_folds",
        "avg(score) AS mean",
        "stddev(score) AS sd",
    )
    log_scores(
        summary,
        replace(search.learner, **json.loads(best.params)),
        "best trial",
        work_dir,
    )
    return (
        study.store.read()
        .filter(f"trial < {search.n_trials}")
        .withColumn("is_best", F.col("trial") == best.trial)
    )
