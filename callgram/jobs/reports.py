"""Jobs that render stored raw solver output as readable reports. Invalid files are logged without failing the job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgram.execution import materialize, run_concurrently
from callgram.explain import stored_overview
from callgram.explain.counterfactuals import format_report
from callgram.explain.rules import Formatter, anchor_report, rule_text
from callgram.explain.stored_anchors import render_anchors
from callgram.explain.stored_counterfactuals import (
    get_latest_counterfactuals,
    validate_counterfactuals,
)
from callgram.models.classifier import load_classifiers
from callgram.sources.keyed_table import KeyedTable
from callgram.sources.outputs import append_log


def _anchor_store(spark: SparkSession, work_dir: str) -> KeyedTable:
    schema = """model STRING, class STRING, sample_id BIGINT, kind STRING, file_id BIGINT, rule STRING,
                 precision DOUBLE, coverage DOUBLE, report STRING, status STRING"""
    return KeyedTable(
        spark,
        f"{work_dir}/anchor_reports",
        schema,
        ["model", "sample_id", "kind"],
        ["model", "class"],
    )


def _counterfactual_store(spark: SparkSession, work_dir: str) -> KeyedTable:
    schema = "model STRING, class STRING, sample_id BIGINT, file_id BIGINT, report STRING, status STRING"
    return KeyedTable(
        spark,
        f"{work_dir}/counterfactual_reports",
        schema,
        ["model", "sample_id"],
        ["model", "class"],
    )


def load_anchor_reports(spark: SparkSession, work_dir: str) -> DataFrame:
    """Load the current rules from ``render_anchor_reports``. A newer file, even if invalid, supersedes the old rule."""
    return _anchor_store(spark, work_dir).read().filter("status = 'ok'").drop("status")


def load_counterfactual_reports(spark: SparkSession, work_dir: str) -> DataFrame:
    """Load the current reports from ``rerun_counterfactual_reports``.

    A newer file, even if invalid, supersedes the old report.
    """
    return (
        _counterfactual_store(spark, work_dir)
        .read()
        .filter("status = 'ok'")
        .drop("status")
    )


def _append_errors(errors: DataFrame, work_dir: str) -> None:
    entries = errors.selectExpr(
        "*", "if(kind = 'counterfactual', 'counterfactuals', 'anchors') AS method"
    )
    append_log(entries, f"{work_dir}/file_errors", ["model", "method"])


def _upsert_and_log_errors(
    reports: DataFrame, store: KeyedTable, work_dir: str
) -> None:
    run_concurrently(
        reports.sparkSession,
        lambda: store.upsert(reports),
        lambda: _append_errors(stored_overview.build_error_entries(reports), work_dir),
    )


def render_anchor_reports(
    files: DataFrame,
    model_table: DataFrame,
    work_dir: str,
    formatter: Formatter = rule_text,
) -> DataFrame:
    """Upsert the latest anchors as IF-THEN rules, log the invalid ones, and return all of them with their status."""
    anchors = materialize(
        render_anchors(files, model_table, formatter).drop("predicates")
    )
    _upsert_and_log_errors(
        anchors.withColumn("report", anchor_report()),
        _anchor_store(files.sparkSession, work_dir),
        work_dir,
    )
    return anchors


def rerun_counterfactual_reports(
    files: DataFrame,
    samples: DataFrame,
    model_table: DataFrame,
    work_dir: str,
    sample_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Rebuild reports for the latest counterfactuals that still pass validation, replacing any older reports."""
    if sample_ids is not None:
        files = files.filter(F.col("sample_id").isin(list(sample_ids)))
    validated = validate_counterfactuals(
        get_latest_counterfactuals(files), samples, load_classifiers(model_table)
    )
    reports = materialize(
        validated.withColumn("report", F.when(F.col("status") == "ok", format_report()))
    )
    _upsert_and_log_errors(
        reports, _counterfactual_store(files.sparkSession, work_dir), work_dir
    )
    return reports.filter("status = 'ok'")


def log_file_errors(
    files: DataFrame, samples: DataFrame, model_table: DataFrame, work_dir: str
) -> DataFrame:
    """Validate the latest files, log those with no usable result to ``file_errors``, and return the new entries."""
    anchors = render_anchors(files, model_table)
    validated = validate_counterfactuals(
        get_latest_counterfactuals(files), samples, load_classifiers(model_table)
    )
    errors = materialize(
        stored_overview.build_error_entries(anchors).unionByName(
            stored_overview.build_error_entries(validated)
        )
    )
    _append_errors(errors, work_dir)
    return errors
