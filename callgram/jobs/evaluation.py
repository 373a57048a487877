"""Job for logging cross-validation results."""

from pyspark.sql import DataFrame

from callgram.execution import materialize
from callgram.operators.metrics import summarize_folds
from callgram.sources.outputs import append_log


def log_cv_summary(
    fold_scores: DataFrame, log_path: str, weighted: bool = False
) -> DataFrame:
    """Summarise each run's fold scores, append the summary to a timestamped log, and return it."""
    summary = materialize(summarize_folds(fold_scores, ["run_id"], weighted))
    append_log(summary, log_path)
    return summary
