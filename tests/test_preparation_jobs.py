"""Tests for the side outputs, failure handling and rerun behavior of the preparation jobs."""

import logging
from pathlib import Path

import pytest

from callgram.errors import DataQualityError
from callgram.execution import create_local_df
from callgram.jobs import preparation
from callgram.jobs.evaluation import log_cv_summary
from callgram.jobs.training import featurize, load_feature_space
from callgram.operators.cleaning import CleaningRules, DatasetCleaning, union_sources
from callgram.operators.features import Featurizer, filter_labelled
from callgram.plans import evaluation, preparation_sql
from callgram.sources.outputs import Existing
from callgram.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture
def tables(spark, odd_dir):
    return lambda *names: [read_table(spark, odd_dir, name) for name in names]


def test_import_job_reports_missing_files_and_duplicates(
    spark, tables, odd_dir, work_dir, caplog
):
    with caplog.at_level(logging.WARNING):
        source_df = preparation.prepare_import_source(*tables("import_lists"), work_dir)
    assert "4 of its 7 rows overlap" in caplog.text
    missing_df = spark.read.parquet(f"{work_dir}/v1/missing_files").select("file_key")
    assert_same_rows(missing_df, [(None,), ("absent",), ("virusshare_2",)])
    assert_same_rows(
        spark.read.parquet(f"{work_dir}/v1/row_counts"), [(source_df.count(), 61)]
    )
    report_sql = (
        f"SELECT * FROM ({preparation_sql.SOURCE_REPORT}) WHERE source = 'imports'"
    )
    assert_matches_sql(spark.read.parquet(f"{work_dir}/v1/report"), report_sql, odd_dir)


def test_strict_jobs_fail_before_writing(tables, work_dir):
    with pytest.raises(DataQualityError, match="not contained"):
        preparation.prepare_import_source(
            *tables("import_lists"), work_dir, strict=True
        )
    with pytest.raises(DataQualityError, match="repeated"):
        preparation.prepare_count_source(
            *tables("call_counts", "count_labels"), work_dir, strict=True
        )
    assert not Path(work_dir).exists()


def test_trace_job_quarantines_misaligned_deliveries(spark, tables, work_dir):
    preparation.prepare_trace_source(*tables("trace_lines", "trace_labels"), work_dir)
    quarantine_df = spark.read.parquet(f"{work_dir}/v1/quarantine").select(
        "delivery_id", "n_lines", "n_labels"
    )
    assert_same_rows(quarantine_df, [(3, 2, 1), (4, 1, 0), (5, 0, 1)])


def test_count_job_quarantines_duplicate_hashes(spark, tables, work_dir):
    preparation.prepare_count_source(*tables("call_counts", "count_labels"), work_dir)
    quarantine_df = spark.read.parquet(f"{work_dir}/v1/quarantine")
    assert_same_rows(
        quarantine_df, [("counts", "twice", 3, 2), ("labels", "two labels", 2, 2)]
    )
    assert_same_rows(spark.read.parquet(f"{work_dir}/v1/row_counts"), [(14, 8)])


def test_dataset_job_reuses_completed_sources(spark, tables, odd_dir, work_dir):
    imports_df, *trace_dfs = tables("import_lists", "trace_lines", "trace_labels")
    preparation.prepare_import_source(imports_df, f"{work_dir}/imports")
    dataset_df = preparation.prepare_dataset(imports_df.limit(0), *trace_dfs, work_dir)
    assert_matches_sql(dataset_df, preparation_sql.DATASET, odd_dir)
    assert_matches_sql(
        spark.read.parquet(f"{work_dir}/dataset/v1/audit_log"),
        preparation_sql.AUDIT_LOG,
        odd_dir,
    )
    assert_same_rows(spark.read.parquet(f"{work_dir}/dataset/v1/class_check"), [(8, 3)])

    rebuilt_df = preparation.prepare_dataset(
        imports_df.limit(0), *trace_dfs, work_dir, existing=Existing.OVERWRITE
    )
    assert_same_rows(rebuilt_df.select("source").distinct(), [("traces",)])


def test_strict_dataset_job_fails_on_unexpected_class_count(tables, work_dir):
    imports_df, *trace_dfs = tables("import_lists", "trace_lines", "trace_labels")
    with pytest.raises(DataQualityError, match="3 classes remain"):
        preparation.prepare_dataset(
            imports_df.filter("feed = 'share'"), *trace_dfs, work_dir, strict=True
        )


def test_class_sizes_are_computed_before_cleaning_and_thresholds_are_inclusive(spark):
    rows = [(",".join(["open"] * n), "Worm") for n in range(1, 21)]
    rows += [
        ("open", "virus"),
        ("?gone", "VIRUS"),
        (None, "virus"),
        ("open", "rare"),
        ("open", "rare"),
    ]
    df = create_local_df(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "id BIGINT, api STRING, class STRING",
    )
    cleaning = DatasetCleaning(
        union_sources({"imports": df}),
        CleaningRules(min_class_rows=3, min_class_percent=50),
    )
    assert_same_rows(
        cleaning.rows().select("class", "api_count"),
        [("virus", 1), *(("worm", n) for n in range(1, 20))],
    )


def test_featurize_persists_feature_space_for_scoring(spark, tables, work_dir):
    (corpus_df,) = tables("corpus")
    features_df = featurize(corpus_df, work_dir, Featurizer(size=6, ngram_range=(2, 3)))
    feature_space = load_feature_space(spark, work_dir)
    assert len(feature_space.vocabulary) == 6
    assert_same_rows(
        feature_space.transform(filter_labelled(corpus_df)).select(features_df.columns),
        features_df,
    )


def test_log_cv_summary_appends_and_optionally_includes_weighted_scores(
    spark, odd_dir, work_dir
):
    scores_df = evaluation.fold_scores(spark, odd_dir)
    row_counts = [
        log_cv_summary(scores_df, work_dir, weighted).count()
        for weighted in (False, True)
    ]
    assert row_counts == [2 * 4, 2 * 7]
    assert spark.read.parquet(work_dir).filter("logged_at IS NOT NULL").count() == sum(
        row_counts
    )
