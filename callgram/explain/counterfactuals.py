"""Counterfactual explanations: sparse integer count changes that make a model predict another class.

The training rows are only read to build two bounded summaries: the range of each feature, and a few exemplars that
already meet the validity criterion. Each sample is then searched independently on the executors, so the search
scales to any number of samples.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgram.errors import SEARCH_FAILURES, DataQualityError, format_traceback
from callgram.execution import (
    Batches,
    arrow_schema,
    map_batches,
    repartition_across_cores,
    run_concurrently,
)
from callgram.explain.picks import filter_by_model
from callgram.functions.scores import format_scores
from callgram.models.classifier import Classifier
from callgram.models.counts import COUNT_COLUMNS, CountMatrix, to_dense_row, perturb_row
from callgram.models.scoring import compute_per_vocabulary
from callgram.operators.features import collect_feature_ranges_by_group
from callgram.operators.ranking import top_per_group

CHANGES_TYPE = (
    "ARRAY<STRUCT<feature INT, term STRING, old_count BIGINT, new_count BIGINT>>"
)

_PICK_COLUMNS = "model STRING, class STRING, sample_id BIGINT"
_VALIDATION_COLUMNS = f"""
    status STRING, message STRING, traceback STRING, changes {CHANGES_TYPE}, cf_class STRING,
    cf_probabilities ARRAY<DOUBLE>, cf_lead DOUBLE"""
COUNTERFACTUAL_COLUMNS = f"{_PICK_COLUMNS}, {_VALIDATION_COLUMNS}, report STRING"

# Number of exemplars kept per model and class, as fallbacks for samples on which the greedy search stalls.
N_EXEMPLARS = 8

# Counterfactual report templates: the header, and the section for each changed feature.
_REPORT_HEADER_TEMPLATE = """\
Counterfactual explanation for instance of class '%s' (index %d):
Original class: %s
CF class:       %s

Original class proba: %s
CF class proba:       %s
"""
_REPORT_CHANGE_TEMPLATE = """
Feature: %s (index %d)
Original value: %d
CF Value:       %d
"""


def format_report() -> Column:
    """Format a report from a row's ``changes`` and its original and counterfactual classes and probabilities."""
    probabilities = map(format_scores, ("original_probabilities", "cf_probabilities"))
    header = F.format_string(
        _REPORT_HEADER_TEMPLATE,
        "class",
        "sample_id",
        "original_class",
        "cf_class",
        *probabilities,
    )
    fields = ("term", "feature", "old_count", "new_count")
    sections = F.transform(
        "changes",
        lambda change: F.format_string(
            _REPORT_CHANGE_TEMPLATE, *(change[name] for name in fields)
        ),
    )
    return F.concat(header, F.array_join(sections, ""))


def list_changes(model: Classifier, old: np.ndarray, new: np.ndarray) -> pa.ListArray:
    """Compare two dense count matrices and return one list of ``changes`` per row."""
    row_indices, features = np.nonzero(old != new)
    counts = (matrix[row_indices, features].astype(np.int64) for matrix in (old, new))
    names = ["feature", "term", "old_count", "new_count"]
    entries = pa.StructArray.from_arrays(
        [features, pa.array(model.vocabulary.terms).take(features), *counts], names
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(len(old) + 1)).astype(np.int32), entries
    )


class Margin(NamedTuple):
    """Require another class to outscore the original by more than ``lead``, in probability or ``raw`` model output."""

    lead: float
    raw: bool = False


# These margins are wide enough that a counterfactual's validity does not depend on floating-point error.
MARGINS = {
    "forest": Margin(0.1),
    "boosted": Margin(0.01),
    "net": Margin(0.01, raw=True),
}


@dataclass(frozen=True)
class ValidityCriterion:
    """A counterfactual is valid if the model predicts another class or, given a ``margin``, one leads by more."""

    model: Classifier
    margin: Margin | None = None

    def judge(self, outputs: np.ndarray, label: int) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each row is a valid counterfactual for ``label``, and the best other class's margin."""
        if not self.margin:
            return self.model.to_probabilities(outputs).argmax(
                axis=1
            ) != label, _rival_score_margin(outputs, label)
        margins = _rival_score_margin(
            outputs if self.margin.raw else self.model.to_probabilities(outputs), label
        )
        return margins > self.margin.lead, margins


def _rival_score_margin(scores: np.ndarray, label: int) -> np.ndarray:
    """Return the best other class's score minus the score of ``label`` for each row.

    The scores are transposed because NumPy compares a few long rows much faster than many short ones.
    """
    other_scores = np.array(scores.T, np.float64, order="C")
    other_scores[label] = -np.inf
    return other_scores.max(axis=0) - scores[:, label]


@dataclass(frozen=True)
class _CounterfactualSearch:
    """Counterfactual search for one sample. New counts are bounded by ``lowest`` and ``highest``."""

    goal: ValidityCriterion
    lowest: np.ndarray
    highest: np.ndarray
    original: np.ndarray
    label: int

    def run(self, exemplars: np.ndarray) -> np.ndarray:
        """Find a counterfactual by hill climbing, falling back to the nearest exemplar, then prune its changes."""
        row = self._climb(exemplars)
        if row is None:
            row = exemplars[
                np.count_nonzero(exemplars != self.original, axis=1).argmin()
            ]
        pruned = self._thin(row)
        shrunk = self._shrink(pruned)
        return pruned if np.array_equal(shrunk, pruned) else self._thin(shrunk)

    def _judge(self, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's validity and its margin in raw outputs, which unlike probabilities do not saturate.

        In most rows the original class still clearly leads. These are only checked if the required margin is negative.
        """
        margins = _rival_score_margin(outputs, self.label)
        required_margin = self.goal.margin
        is_valid = (
            np.ones(len(margins), bool)
            if required_margin and required_margin.lead < 0
            else ~(margins < -1e-6)
        )
        if len(candidate_indices := np.flatnonzero(is_valid)):
            is_valid[candidate_indices] = self.goal.judge(
                outputs[candidate_indices], self.label
            )[0]
        return is_valid, margins

    def _convinces(self, rows: np.ndarray) -> np.ndarray:
        return self._judge(self.goal.model.outputs(rows))[0]

    def _climb(self, exemplars: np.ndarray) -> np.ndarray | None:
        """Greedily apply the best single-feature change until the row is valid; return ``None`` if progress stalls."""
        incremented = np.clip(self.original + 1, self.lowest, self.highest)
        candidate_counts = np.sort(
            np.column_stack([self.lowest, incremented, self.highest, exemplars.T]),
            axis=1,
        )
        is_new = candidate_counts != self.original[:, None]
        is_new[:, 1:] &= candidate_counts[:, 1:] > candidate_counts[:, :-1]
        flat_indices = np.flatnonzero(is_new)
        row = self.original
        features = flat_indices // candidate_counts.shape[1]
        counts = candidate_counts.take(flat_indices)
        current_margin = _rival_score_margin(
            self.goal.model.outputs(row[None]), self.label
        )[0]
        while len(features):
            is_valid, margins = self._judge(
                self.goal.model.estimator.varied_outputs(row, features, counts)
            )
            if len(valid_indices := np.flatnonzero(is_valid)):
                best = valid_indices[
                    np.lexsort(
                        [
                            -margins[valid_indices],
                            np.abs(
                                counts[valid_indices] - row[features[valid_indices]]
                            ),
                        ]
                    )[0]
                ]
            else:
                best = np.fmax(margins, -np.inf).argmax()
            if not is_valid[best] and margins[best] <= current_margin + 1e-12:
                break
            row = perturb_row(row, features[best], counts[[best]])[0]
            current_margin = margins[best]
            if is_valid[best] and self._convinces(row[None])[0]:
                return row
            is_other_feature = features != features[best]
            features = features[is_other_feature]
            counts = counts[is_other_feature]
        return None

    def _thin(self, row: np.ndarray) -> np.ndarray:
        """Revert changes, least important first, until reverting any other would invalidate the counterfactual."""
        while True:
            changed_features = np.flatnonzero(row != self.original)
            candidates = perturb_row(
                row, changed_features, self.original[changed_features]
            )
            is_valid, margins = self._judge(self.goal.model.outputs(candidates))
            if not is_valid.any():
                return row
            row = candidates[np.where(is_valid, margins, -np.inf).argmax()]

    def _shrink(self, row: np.ndarray) -> np.ndarray:
        """Move each changed count back towards its original value while keeping the counterfactual valid."""
        for feature in np.flatnonzero(np.abs(row - self.original) > 1):
            n_points = int(min(abs(row[feature] - self.original[feature]) + 1, 64))
            grid = np.rint(np.linspace(self.original[feature], row[feature], n_points))
            candidates = perturb_row(
                row, feature, np.clip(grid, self.lowest[feature], self.highest[feature])
            )
            row = next(iter(candidates[self._convinces(candidates)]), row)
        return row


def _get_count_ranges(training: DataFrame, width: int) -> np.ndarray | None:
    return next(
        iter(collect_feature_ranges_by_group(training, "model", width).values()), None
    )


def _select_exemplars(
    training: DataFrame, criteria: Mapping[str, ValidityCriterion]
) -> dict[tuple[str, int], np.ndarray]:
    """Return, for each model and label, the sparsest training rows that are valid counterfactuals for that class."""

    def select_candidates(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for kind, criterion in criteria.items():
                model_rows = filter_by_model(batch, kind)
                outputs = criterion.model.outputs(
                    CountMatrix.of(model_rows, criterion.model.width)
                )
                order = np.lexsort(
                    [
                        model_rows["sample_id"].to_numpy(),
                        model_rows["features"].value_lengths().to_numpy(),
                    ]
                )
                for label in range(len(criterion.model.classes)):
                    best = model_rows.take(
                        order[criterion.judge(outputs, label)[0][order]][:N_EXEMPLARS]
                    )
                    yield {
                        "label": np.full(len(best), label),
                        **dict(zip(best.column_names, best.columns)),
                    }

    ddl = f"label INT, model STRING, sample_id BIGINT, {COUNT_COLUMNS}"
    candidates_df = map_batches(
        training.select("model", "sample_id", "features", "counts"),
        select_candidates,
        ddl,
    )
    sparsest_df = top_per_group(
        candidates_df,
        ["model", "label"],
        [F.size("features"), "sample_id"],
        N_EXEMPLARS,
    )
    exemplars = {}
    for row in sparsest_df.toArrow().sort_by("position").to_pylist():
        exemplars.setdefault((row["model"], row["label"]), []).append(
            to_dense_row(row, criteria[row["model"]].model.width)
        )
    return {key: np.array(rows) for key, rows in exemplars.items()}


def build_counterfactual_search(
    training: DataFrame, criteria: Sequence[ValidityCriterion]
) -> Callable[[DataFrame], DataFrame]:
    """Summarise the training predictions and return a function that finds validated counterfactuals for samples.

    Every change is necessary: reverting any one invalidates the counterfactual. ``status`` is ``found``,
    ``not_found`` if no training row meets the validity criterion, or ``failed``.
    """
    criteria_by_kind = {criterion.model.kind: criterion for criterion in criteria}
    models = [criterion.model for criterion in criteria]
    count_ranges, exemplars = run_concurrently(
        training.sparkSession,
        lambda: compute_per_vocabulary(training, models, _get_count_ranges),
        lambda: _select_exemplars(training, criteria_by_kind),
    )

    def search(sample: dict, original: np.ndarray, label: int) -> np.ndarray | None:
        if (class_exemplars := exemplars.get((sample["model"], label))) is None:
            return None
        return _CounterfactualSearch(
            criteria_by_kind[sample["model"]],
            *count_ranges[sample["model"]],
            original,
            label,
        ).run(class_exemplars)

    return lambda samples: _validate_proposals(samples, criteria_by_kind, search)


def revalidate_counterfactuals(
    results: DataFrame, criteria: Sequence[ValidityCriterion]
) -> DataFrame:
    """Validate and report the ``changes`` stored by an earlier search, without searching again."""

    def apply_stored_changes(
        sample: dict, original: np.ndarray, label: int
    ) -> np.ndarray:
        counterfactual = original.copy()
        for change in sample["changes"]:
            counterfactual[change["feature"]] = change["new_count"]
        return counterfactual

    return _validate_proposals(
        results,
        {criterion.model.kind: criterion for criterion in criteria},
        apply_stored_changes,
    )


def _validate_proposals(
    samples: DataFrame,
    criteria: Mapping[str, ValidityCriterion],
    propose: Callable[[dict, np.ndarray, int], np.ndarray | None],
) -> DataFrame:
    """Rescore and validate each sample's proposed counterfactual. A search error fails only the affected sample."""
    ddl = (
        f"{_PICK_COLUMNS}, {_VALIDATION_COLUMNS}, original_probabilities ARRAY<DOUBLE>"
    )
    column_names = arrow_schema(ddl).names

    def validate(sample: dict) -> dict:
        criterion = criteria[sample["model"]]
        model = criteria[sample["model"]].model
        original = to_dense_row(sample, model.width)
        label = model.classes.index(sample["class"])
        if (counterfactual := propose(sample, original, label)) is None:
            return {
                "status": "not_found",
                "message": "No training row convinces the model of another class.",
            }
        outputs = model.outputs(np.stack([original, counterfactual]))
        (_, is_valid), (_, margin) = criterion.judge(outputs, label)
        if not is_valid:
            raise DataQualityError(
                "The changed row is not convincing when scored again."
            )
        original_probabilities, cf_probabilities = model.to_probabilities(outputs)
        changed_features = np.flatnonzero(counterfactual != original).tolist()
        return {
            "status": "found",
            "changes": [
                (i, model.vocabulary.terms[i], int(original[i]), int(counterfactual[i]))
                for i in changed_features
            ],
            "cf_class": model.classes[cf_probabilities.argmax()],
            "cf_probabilities": cf_probabilities,
            "cf_lead": margin,
            "original_probabilities": original_probabilities,
        }

    def try_validate(sample: dict) -> dict:
        try:
            result = validate(sample)
        except SEARCH_FAILURES as error:
            result = {
                "status": "failed",
                "message": repr(error),
                "traceback": format_traceback(error),
            }
        return {name: sample[name] for name in column_names[:3]} | result

    def validate_batches(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            results = [try_validate(sample) for sample in batch.to_pylist()]
            yield {
                name: [result.get(name) for result in results] for name in column_names
            }

    validated_df = map_batches(
        repartition_across_cores(samples, "model", "sample_id"), validate_batches, ddl
    ).withColumn("original_class", F.col("class"))
    return validated_df.withColumn("report", format_report()).select(
        *arrow_schema(COUNTERFACTUAL_COLUMNS).names
    )
