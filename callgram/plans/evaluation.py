"""Queries over the logs of past evaluations, model fits and hyperparameter searches."""

from pyspark.sql import DataFrame, SparkSession

from callgram.jobs.evaluation import log_cv_summary
from callgram.operators import metrics, stopping, trials
from callgram.session import new_scratch_path
from callgram.sources.tables import CLASSES, read_table


def _read_predictions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read one prediction per run and instance, dropping unused columns before deduplicating."""
    predictions = metrics.predictions_from_logits(
        read_table(spark, data_dir, "fold_logits"), len(CLASSES)
    )
    return predictions.select(
        "run_id", "instance_id", "label", "predicted", *columns
    ).distinct()


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode logged logits into class names, probabilities and formatted probability lists."""
    return metrics.decode(_read_predictions(spark, data_dir, "logits"), CLASSES)


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's confusion matrix as raw counts and normalized by row and by column."""
    return metrics.compute_confusion_matrices(
        _read_predictions(spark, data_dir), ["run_id"], len(CLASSES)
    )


def fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy and macro and weighted precision, recall and F1 for each run and fold."""
    return metrics.evaluate(
        _read_predictions(spark, data_dir, "fold"), ["run_id", "fold"]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's per-class precision, recall, F1 and support, with summary rows."""
    return metrics.build_classification_report(
        _read_predictions(spark, data_dir), ["run_id"], CLASSES
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric's mean and standard deviation across each run's folds, and append them to a log."""
    return log_cv_summary(
        fold_scores(spark, data_dir), new_scratch_path(spark, "score-log")
    )


def cv_summary_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each run's metric summary as a plain-text table and a LaTeX table row."""
    return metrics.format_fold_summaries(
        metrics.summarize_folds(fold_scores(spark, data_dir), ["run_id"]), ["run_id"]
    )


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged fit's stopping epoch and best epoch for patience values of 20 and 50."""
    return stopping.simulate_early_stopping(read_table(spark, data_dir, "epoch_log"))


def median_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running mean and median pruning decision for each trial step."""
    return trials.evaluate_median_pruning(read_table(spark, data_dir, "trials"))


def pruning_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each stored study with median pruning enabled."""
    return trials.replay_pruning(read_table(spark, data_dir, "trials"))


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters for each stored study."""
    return trials.get_best_trials(read_table(spark, data_dir, "trials"))
