"""Queries on the raw solver output of earlier explanation runs."""

from pyspark.sql import DataFrame, SparkSession

from callgram.explain import (
    perturbation,
    rules,
    stored_anchors,
    stored_counterfactuals,
    stored_overview,
)
from callgram.jobs import reports
from callgram.plans.inputs import load_models, predict_corpus
from callgram.session import new_scratch_path
from callgram.sources.tables import read_table


def _read_explanation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "explanation_files")


def _read_report_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("explanation_files", "corpus", "model_bundles")
    ]


def _render_stored_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_anchors.render_anchors(
        _read_explanation_files(spark, data_dir),
        read_table(spark, data_dir, "model_bundles"),
    )


def _validate_stored_counterfactuals(
    spark: SparkSession, data_dir: str, latest_only: bool
) -> DataFrame:
    files_df = _read_explanation_files(spark, data_dir)
    if latest_only:
        files_df = stored_counterfactuals.get_latest_counterfactuals(files_df)
    return stored_counterfactuals.validate_counterfactuals(
        files_df, read_table(spark, data_dir, "corpus"), load_models(spark, data_dir)
    )


def parse_anchor_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored anchor predicates into term, operator and threshold."""
    return stored_anchors.parse_predicates(_read_explanation_files(spark, data_dir))


def render_anchor_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest anchors as IF-THEN rules, converting the neural network's thresholds to call counts."""
    model_bundles_df = read_table(spark, data_dir, "model_bundles")
    anchors_df = reports.render_anchor_reports(
        _read_explanation_files(spark, data_dir),
        model_bundles_df,
        new_scratch_path(spark, "reports"),
    )
    return anchors_df.select("model", "kind", "sample_id", "file_id", "status", "rule")


def anchor_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stored anchors by model and mode: number usable, number meeting their threshold, and rule length."""
    return stored_anchors.summarize_anchor_quality(
        _render_stored_anchors(spark, data_dir)
    )


def rule_precision_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored rule's training set coverage and its precision against the model's predictions."""
    predictions = predict_corpus(spark, data_dir)
    distinct_rules = stored_anchors.distinct_rules(
        _render_stored_anchors(spark, data_dir)
    )
    return rules.measure_rules(
        distinct_rules, predictions.training, predictions.models
    ).drop("class", "conditions")


def rule_perturbed_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored rule's precision on training rows perturbed to satisfy it."""
    predictions = predict_corpus(spark, data_dir)
    distinct_rules = stored_anchors.distinct_rules(
        _render_stored_anchors(spark, data_dir)
    )
    return perturbation.perturbed_precision(
        distinct_rules, predictions.training, predictions.models
    )


def counterfactual_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer feature changes that each stored counterfactual makes to its sample."""
    return _validate_stored_counterfactuals(
        spark, data_dir, latest_only=False
    ).selectExpr("file_id", "inline(changes)")


def counterfactual_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored counterfactual's reported class and probabilities still hold after rounding."""
    return _validate_stored_counterfactuals(
        spark, data_dir, latest_only=False
    ).selectExpr(
        "file_id",
        "status",
        "if(well_formed, size(changes), NULL) AS n_changes",
        "if(well_formed, cf_class, NULL) AS cf_class",
    )


def rerun_counterfactual_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write the text reports of the latest valid counterfactuals."""
    reports_df = reports.rerun_counterfactual_reports(
        *_read_report_inputs(spark, data_dir), new_scratch_path(spark, "reports")
    )
    return reports_df.select("model", "sample_id", "file_id", "report")


def counterfactual_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the class transitions of the latest valid counterfactuals and the number of changes they require."""
    return stored_counterfactuals.summarize_class_transitions(
        _validate_stored_counterfactuals(spark, data_dir, latest_only=True)
    )


def explanation_term_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count term usage in stored rules and counterfactuals, by model and class."""
    return stored_overview.count_term_usage(
        _render_stored_anchors(spark, data_dir),
        _validate_stored_counterfactuals(spark, data_dir, latest_only=True),
    )


def explanation_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each stored explanation whose latest version has no usable result."""
    return reports.log_file_errors(
        *_read_report_inputs(spark, data_dir), new_scratch_path(spark, "reports")
    )


def pending_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the explanations that are still missing for eligible samples."""
    predictions = predict_corpus(spark, data_dir)
    return stored_overview.find_missing_explanations(
        predictions.rows(), _read_explanation_files(spark, data_dir)
    )
