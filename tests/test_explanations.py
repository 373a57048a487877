"""Brute-force checks of sample selection, anchors, prototypes and counterfactuals, and tests for their jobs."""

import operator
from collections import Counter
from dataclasses import replace
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from callgram.errors import DataQualityError
from callgram.explain import bulk_prototypes
from callgram.explain.counterfactuals import Margin
from callgram.explain.picks import Selection
from callgram.jobs import explaining, reports
from callgram.models.classifier import MODEL_KINDS, load_classifiers
from callgram.models.counts import perturb_row
from callgram.plans import stored_files, stored_files_sql
from callgram.plans.inputs import predict_corpus
from callgram.sources.tables import read_table
from tests import plain
from tests.comparison import assert_matches_sql, assert_same_rows

OPERATORS = {
    "<=": operator.le,
    "<": operator.lt,
    ">": operator.gt,
    ">=": operator.ge,
    "=": operator.eq,
    "==": operator.eq,
}

get_scored_corpus = cache(plain.ScoredCorpus)


@pytest.fixture(params=["tiny_dir", "odd_dir"])
def data_dir(request):
    if request.param == "odd_dir":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(request.param)


def count_correct_predictions(data_dir) -> Counter:
    counts = Counter()
    for kind in MODEL_KINDS:
        corpus = get_scored_corpus(data_dir, kind)
        counts.update(
            (kind, label)
            for label in corpus.classes[
                corpus.held_out & (corpus.classes == corpus.predicted)
            ]
        )
    return counts


def assert_valid_sample_selection(data_dir, rows):
    expected = [
        (*key, slot + 1)
        for key, n in count_correct_predictions(data_dir).items()
        for slot in range(min(n, 5))
    ]
    assert sorted((row.model, row["class"], row.slot) for row in rows) == sorted(
        expected
    )
    assert len({(row.model, row.sample_id) for row in rows}) == len(rows)
    for row in rows:
        corpus = get_scored_corpus(data_dir, row.model)
        id_mask = corpus.ids == row.sample_id
        assert (
            corpus.held_out[id_mask]
            and corpus.classes[id_mask] == corpus.predicted[id_mask] == row["class"]
        )


def greedy_anchor(corpus, sample_id, target_class, threshold):
    row = corpus.row(sample_id)
    is_target = corpus.training_predicted == target_class
    candidates = sorted(
        (feature, "<=" if row[feature] <= cutoff else ">", cutoff)
        for feature, quartiles in enumerate(
            np.quantile(corpus.training, [0.25, 0.5, 0.75], axis=0).T
        )
        for cutoff in set(quartiles)
    )
    masks = np.array(
        [
            OPERATORS[op](corpus.training[:, feature], cutoff)
            for feature, op, cutoff in candidates
        ]
    )
    covered, rule = np.ones(len(is_target), bool), []
    while is_target[covered].mean() < threshold and len(rule) < 15:
        supports, target_counts = masks[:, covered].sum(axis=1), masks[
            :, covered & is_target
        ].sum(axis=1)
        sort_keys = [
            (-target_counts[i] / n, -n, i)
            for i, n in enumerate(supports)
            if 0 < n < covered.sum()
        ]
        if not sort_keys:
            break
        best_index = min(sort_keys)[-1]
        feature, op, cutoff = candidates[best_index]
        covered, rule = covered & masks[best_index], [
            *rule,
            f"{corpus.model['terms'][feature]} {op} {cutoff:.2f}",
        ]
    status = (
        "not_found"
        if not rule
        else "reached" if is_target[covered].mean() >= threshold else "missed"
    )
    return rule, is_target[covered].mean(), covered.mean(), status


def get_predicate_masks(corpus, predicates) -> dict[int, np.ndarray]:
    """Map each feature in a rule to a mask of the training rows that satisfy all predicates on that feature."""
    masks = {}
    for predicate in predicates:
        op = next(op for op in ("<=", ">=", "==", "<", ">", "=") if op in predicate)
        term, cutoff = (part.strip() for part in predicate.split(op))
        feature = corpus.model["terms"].index(term)
        masks[feature] = masks.get(feature, True) & OPERATORS[op](
            corpus.training[:, feature], float(cutoff)
        )
    return masks


def perturbed_precision(corpus, predicates, target_class) -> float | None:
    masks = get_predicate_masks(corpus, predicates)
    rng = np.random.default_rng(5)
    if not all(mask.any() for mask in masks.values()):
        return None
    rows = np.tile(corpus.training, (12, 1))
    for feature, mask in masks.items():
        violation_mask = ~np.tile(mask, 12)
        rows[violation_mask, feature] = rng.choice(
            corpus.training[mask, feature], violation_mask.sum()
        )
    unique_rows, frequencies = np.unique(rows, axis=0, return_counts=True)
    return np.average(
        [plain.predict(corpus.model, row) == target_class for row in unique_rows],
        weights=frequencies,
    )


def test_perturbed_precision_of_stored_rules(spark, data_dir):
    estimates_df = stored_files.rule_perturbed_precision(spark, data_dir)
    distinct_rules_sql = f"SELECT DISTINCT model, rule FROM ({stored_files_sql.RENDERED_ANCHORS}) WHERE status = 'ok'"
    assert_matches_sql(
        estimates_df.select("model", "rule"), distinct_rules_sql, data_dir
    )
    for row in estimates_df.collect():
        premise, target_class = row.rule.removeprefix("IF ").split("\nTHEN PREDICT ")
        expected = perturbed_precision(
            get_scored_corpus(data_dir, row.model),
            premise.split("\nAND "),
            target_class,
        )
        assert (row.feasible, row.precision) == (
            expected is not None,
            pytest.approx(expected, abs=0.1),
        )


def find_fifth_nearest_prototypes(corpus, sample_id):
    """Return ``(distance, class, prototype_id)`` for the fifth-nearest training row of each other predicted class.

    Classes with fewer than five training rows are skipped.
    """
    distances = np.linalg.norm(corpus.training - corpus.row(sample_id), axis=1)
    ranked = sorted(
        zip(
            distances.tolist(),
            corpus.training_predicted.tolist(),
            corpus.ids[~corpus.held_out].tolist(),
        )
    )
    other_classes = set(corpus.training_predicted) - set(
        corpus.predicted[corpus.ids == sample_id]
    )
    return sorted(
        prototype
        for label in other_classes
        for prototype in [x for x in ranked if x[1] == label][4:5]
    )


def test_prototype_search_retries_with_higher_effort_after_failed_audit(
    spark, small_dir, monkeypatch
):
    predictions = predict_corpus(spark, small_dir, ["forest"])
    predictions_df, (forest,) = predictions.rows(), predictions.models
    monkeypatch.setattr(bulk_prototypes, "EFFORTS", [(1, 1)])
    with pytest.raises(DataQualityError, match="too far"):
        bulk_prototypes.approx_prototypes(predictions_df, forest)
    monkeypatch.setattr(bulk_prototypes, "EFFORTS", [(1, 1), (4, 256)])
    assert (
        bulk_prototypes.approx_prototypes(predictions_df, forest).count()
        == predictions_df.filter("held_out").count()
    )


def test_grouped_varied_outputs_match_scoring_materialized_rows(spark, tiny_dir):
    models_df = read_table(spark, tiny_dir, "model_bundles")
    rng = np.random.default_rng(1)
    for model, grouped_model in zip(
        load_classifiers(models_df), load_classifiers(models_df, group_nodes=2_000)
    ):
        assert (len(grouped_model.parts()) > 1) == (model.kind != "net")
        row = get_scored_corpus(tiny_dir, model.kind).counts[3]
        features = np.arange(2_000) % 1_000
        counts = rng.integers(9, size=2_000)
        actual = grouped_model.estimator.varied_outputs(row, features, counts)
        assert np.allclose(
            actual,
            model.outputs(perturb_row(row, features, counts)),
            rtol=0,
            atol=1e-11,
        )


@pytest.mark.parametrize(
    ("job", "errors"),
    [
        (explaining.explain_anchors, "anchor_errors"),
        (explaining.explain_counterfactuals, "counterfactual_errors"),
    ],
)
def test_samples_without_explanation_are_logged(spark, odd_dir, work_dir, job, errors):
    predictions = predict_corpus(spark, odd_dir, ["forest"])
    label = predictions.held_out.filter("class = predicted").first()["class"]
    results = job(
        replace(
            predictions, wide=predictions.wide.filter(F.col("forest_class") == label)
        ),
        work_dir,
    ).collect()
    assert {row.status for row in results} == {"not_found"}
    errors_df = spark.read.parquet(f"{work_dir}/{errors}")
    assert errors_df.filter("message <> '' AND logged_at IS NOT NULL").count() == len(
        results
    )
    shortages = (
        spark.read.parquet(f"{work_dir}/shortages").filter("n_picks = 0").collect()
    )
    assert {row["class"] for row in shortages} == set(predictions.models[0].classes) - {
        label
    }


@pytest.mark.parametrize(
    ("job", "errors"),
    [
        (explaining.explain_anchors, "anchor_errors"),
        (explaining.explain_counterfactuals, "counterfactual_errors"),
    ],
)
def test_failed_sample_is_returned_logged_and_retried_on_rerun(
    spark, odd_dir, work_dir, job, errors
):
    predictions = predict_corpus(spark, odd_dir, ["net"])
    selection = Selection([0, 3])
    # Deliberately corrupt sample 0 with a feature index that is out of range for the model.
    corrupted_df = predictions.wide.withColumn(
        "features_0", F.expr("if(sample_id = 0, array(99), features_0)")
    )
    result_df = job(replace(predictions, wide=corrupted_df), work_dir, selection)
    assert_same_rows(
        result_df.selectExpr("sample_id", "status = 'failed'").distinct(),
        [(0, True), (3, False)],
    )
    errors_df = spark.read.parquet(f"{work_dir}/{errors}").filter(
        "status = 'failed' AND message LIKE 'IndexError%'"
    )
    assert_same_rows(errors_df.select("sample_id").distinct(), [(0,)])
    assert (
        job(predictions, work_dir, selection).filter("status <> 'failed'").count()
        == result_df.count()
    )


def test_rerun_revalidates_stored_counterfactuals_without_reading_predictions(
    spark, odd_dir, work_dir
):
    predictions = predict_corpus(spark, odd_dir, ["boosted"])
    selection = Selection(per_class=1)
    initial_rows = explaining.explain_counterfactuals(
        predictions, work_dir, selection
    ).collect()
    assert {(row.slot, row.status) for row in initial_rows} == {(1, "found")}
    unreadable = replace(predictions, wide=None)
    assert_same_rows(
        explaining.explain_counterfactuals(unreadable, work_dir, selection, rerun=True),
        initial_rows,
    )
    assert spark.read.parquet(f"{work_dir}/counterfactuals").count() == 2 * len(
        initial_rows
    )
    strict_df = explaining.explain_counterfactuals(
        unreadable, work_dir, selection, {"boosted": Margin(0.99)}, rerun=True
    )
    assert {row.status for row in strict_df.collect()} == {"failed"}


def test_larger_margin_does_not_reuse_stored_counterfactuals(spark, odd_dir, work_dir):
    predictions = predict_corpus(spark, odd_dir, ["net"])
    selection = Selection(per_class=2)
    min_margin = (
        explaining.explain_counterfactuals(predictions, work_dir, selection)
        .agg(F.min("cf_lead"))
        .first()[0]
    )
    margins = {"net": Margin(min_margin + 1e-6, raw=True)}
    result_df = explaining.explain_counterfactuals(
        predictions, work_dir, selection, margins
    )
    assert result_df.agg(F.min("cf_lead")).first()[0] > min_margin + 1e-6


def test_perturbed_anchors_without_training_rows_are_logged_as_failed(
    spark, odd_dir, work_dir
):
    predictions = predict_corpus(spark, odd_dir, ["net"])
    holdout_predictions = replace(predictions, wide=predictions.wide.filter("held_out"))
    result_df = explaining.explain_anchors(
        holdout_predictions, work_dir, Selection([0]), perturbed=True
    )
    assert [row.status for row in result_df.collect()] == ["failed"] * 2
    assert (
        spark.read.parquet(f"{work_dir}/anchor_errors")
        .filter("message LIKE '%no training rows%'")
        .count()
        == 2
    )


@pytest.mark.parametrize(
    ("job", "store", "text"),
    [
        (explaining.explain_anchors, "anchors", "rule"),
        (explaining.explain_counterfactuals, "counterfactuals", "report"),
    ],
)
def test_rerun_computes_only_missing_explanations(
    spark, odd_dir, work_dir, job, store, text
):
    predictions = predict_corpus(spark, odd_dir, ["boosted"])
    initial_rows = job(predictions, work_dir, Selection([0])).collect()
    assert initial_rows and all(row["class"] in row[text] for row in initial_rows)
    for _ in range(2):
        rerun_df = job(predictions, work_dir, Selection([0, 1]))
    assert_same_rows(rerun_df.filter("sample_id = 0"), initial_rows)
    stored_df = spark.read.parquet(f"{work_dir}/{store}")
    assert (
        rerun_df.count(),
        stored_df.count(),
        stored_df.select("revision").distinct().count(),
    ) == (2 * len(initial_rows), 2 * len(initial_rows), 2)


def test_error_log_lists_latest_invalid_files(spark, odd_dir, work_dir):
    input_dfs = [
        read_table(spark, odd_dir, name)
        for name in ("explanation_files", "corpus", "model_bundles")
    ]
    for _ in range(2):
        errors_df = reports.log_file_errors(*input_dfs, work_dir)
    assert_matches_sql(
        errors_df.drop("message", "logged_at"), stored_files_sql.FILE_ERRORS, odd_dir
    )
    assert errors_df.filter("message <> ''").select("error").distinct().count() == 8
    assert (
        spark.read.parquet(f"{work_dir}/file_errors/model=net/method=anchors").count()
        > 0
    )
    assert (
        spark.read.parquet(f"{work_dir}/file_errors").count() == 2 * errors_df.count()
    )


def test_rebuilt_reports_replace_previous_versions(spark, odd_dir, work_dir):
    files_df, *other_dfs = (
        read_table(spark, odd_dir, name)
        for name in ("explanation_files", "corpus", "model_bundles")
    )
    oldest_files_df = files_df.join(
        files_df.groupBy("model", "kind", "sample_id")
        .min("file_id")
        .toDF("m", "k", "s", "file_id"),
        "file_id",
        "left_semi",
    )
    initial_df = reports.rerun_counterfactual_reports(
        oldest_files_df, *other_dfs, work_dir, [0, 1]
    )
    rebuilt_df = reports.rerun_counterfactual_reports(
        files_df, *other_dfs, work_dir, [0]
    )
    stored_df = reports.load_counterfactual_reports(spark, work_dir)
    assert (initial_df.count(), rebuilt_df.count()) == (6, 3)
    assert_same_rows(
        stored_df,
        rebuilt_df.union(initial_df.filter("sample_id = 1")).select(stored_df.columns),
    )
