"""Queries that replay a stored table through a streaming job and return the job's final table."""

from pyspark.sql import DataFrame, SparkSession

from callgram.plans.inputs import load_model
from callgram.session import new_scratch_path
from callgram.sources.tables import CLASSES
from callgram.streaming import jobs
from callgram.streaming.sources import replay_table


def stream_import_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed feed rows, keeping the first submission of each file."""
    stream_df = replay_table(spark, data_dir, "import_lists")
    return jobs.import_source(
        stream_df, new_scratch_path(spark, "import-source")
    ).result()


def stream_clean_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean streamed import lists, quarantine invalid rows and return the valid ones."""
    stream_df = replay_table(spark, data_dir, "import_lists")
    cleaned_df = jobs.clean_imports(
        stream_df, new_scratch_path(spark, "clean-imports")
    ).result()
    return cleaned_df.filter("NOT quarantined").drop("reason", "quarantined")


def stream_score_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed sandbox traces with the stored boosted-tree model."""
    stream_df = replay_table(spark, data_dir, "trace_lines")
    model = load_model(spark, data_dir, "boosted")
    return jobs.score_traces(
        stream_df, model, new_scratch_path(spark, "trace-scores")
    ).result()


def stream_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count every API call unigram and bigram across the streamed corpus."""
    stream_df = replay_table(spark, data_dir, "corpus")
    return jobs.term_frequencies(
        stream_df, new_scratch_path(spark, "term-frequencies")
    ).result()


def stream_run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each run's accuracy and macro F1 from streamed logits."""
    stream_df = replay_table(spark, data_dir, "fold_logits")
    return jobs.run_scores(
        stream_df, len(CLASSES), new_scratch_path(spark, "run-scores")
    ).result()


def stream_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each fit's early stopping decision and best epoch from the streamed epoch log."""
    stream_df = replay_table(spark, data_dir, "epoch_log")
    return jobs.early_stopping(
        stream_df, new_scratch_path(spark, "early-stopping")
    ).result()


def stream_explanation_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed solver files, keeping the latest for each model, kind and sample."""
    stream_df = replay_table(spark, data_dir, "explanation_files")
    return jobs.explanation_store(
        stream_df, new_scratch_path(spark, "explanation-store")
    ).result()
