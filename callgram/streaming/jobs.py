"""Structured Streaming versions of the batch operators.

Each job takes a stream, an output folder and, to run continuously, a trigger interval ``every``. No job sets
a watermark: any row may still update a result, so late data is never dropped. State therefore grows with the
number of keys; on a cluster, use the RocksDB state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgram.execution import repartition_across_cores
from callgram.models.classifier import Classifier
from callgram.models.scoring import score_sequences
from callgram.operators import metrics, stopping, vocabulary
from callgram.operators.cleaning import clean_sequences
from callgram.operators.features import filter_labelled
from callgram.operators.imports import get_first_submissions
from callgram.operators.ranking import latest_per_key
from callgram.operators.traces import trace_sequences
from callgram.streaming.sinks import RunningJob, append_to_table, upsert_into_table


def import_source(
    import_lists: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Upsert the first submission of each main-feed file; a late row with a lower id replaces the stored row."""
    return upsert_into_table(
        get_first_submissions(import_lists), folder, every, ["file"]
    )


def clean_imports(
    import_lists: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Clean import lists. Invalid rows are flagged as ``quarantined``, with their raw ``api`` and a ``reason``.

    Valid and quarantined rows are partitions of one table, so each micro-batch commits both atomically.
    """
    cleaned = clean_sequences(
        import_lists.selectExpr(
            "row_id", "api", "api AS raw_api", "lower(class) AS class"
        )
    )
    validated = cleaned.selectExpr(
        "row_id",
        "if(api IS NULL OR class IS NULL, raw_api, api) AS api",
        "class",
        "api_count",
        "CASE WHEN api IS NULL THEN 'no_calls' WHEN class IS NULL THEN 'no_class' END AS reason",
    )
    return append_to_table(
        validated.selectExpr("*", "reason IS NOT NULL AS quarantined"),
        folder,
        every,
        ["quarantined"],
    )


def score_traces(
    trace_lines: DataFrame, model: Classifier, folder: str, every: str | None = None
) -> RunningJob:
    """Classify every trace line that still contains calls after cleaning."""
    cleaned = clean_sequences(
        trace_sequences(repartition_across_cores(trace_lines, "line_id"))
    ).filter("api_count > 0")
    scored = score_sequences(cleaned.select("line_id", "delivery_id", "api"), model)
    predictions = scored.selectExpr(
        "line_id", "delivery_id", "predicted", "array_max(probabilities) AS probability"
    )
    return append_to_table(predictions, folder, every)


def term_frequencies(
    corpus: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Maintain running totals per term, from which ``select_top_terms`` can refresh a vocabulary at any time."""
    return upsert_into_table(
        vocabulary.compute_term_frequencies(filter_labelled(corpus)),
        folder,
        every,
        ["term"],
    )


def run_scores(
    fold_logits: DataFrame, n_classes: int, folder: str, every: str | None = None
) -> RunningJob:
    """Maintain accuracy and macro F1 per run. State holds the deduplication keys and three counts per run and class."""
    class_counts_sql = ", ".join(
        f"""struct(count_if(label = {label}) AS support, count_if(predicted = {label}) AS n_predicted,
                   count_if(label = {label} AND predicted = {label}) AS n_correct)"""
        for label in range(n_classes)
    )
    run_counts = (
        metrics.predictions_from_logits(fold_logits, n_classes)
        .drop("logits")
        .dropDuplicates(["run_id", "instance_id"])
        .groupBy("run_id")
        .agg(
            F.expr(f"array({class_counts_sql}) AS tallies"),
            F.expr("max(scored_at) AS last_scored_at"),
        )
    )

    def compute_scores(batch_df: DataFrame) -> DataFrame:
        observed_classes = batch_df.selectExpr(
            "run_id", "last_scored_at", "inline(tallies)"
        ).filter("support + n_predicted > 0")
        scores = metrics.compute_average_scores(
            observed_classes, ["run_id", "last_scored_at"]
        )
        return scores.select(
            "run_id", "n_rows", "accuracy", "f1_macro", "last_scored_at"
        )

    return upsert_into_table(run_counts, folder, every, ["run_id"], compute_scores)


def early_stopping(
    epoch_log: DataFrame, folder: str, patience: int = 50, every: str | None = None
) -> RunningJob:
    """Maintain the early stopping decision for each fit.

    A late log line can belong to any epoch, so the state holds one score per epoch. The maximum number of
    epochs bounds its size, regardless of duplicate lines.
    """
    scores_by_fit = (
        stopping.clean_epoch_scores(epoch_log)
        .groupBy("fit_id")
        .agg(F.expr("collect_set(struct(epoch, val_f1)) AS epochs"))
    )

    def compute_stop_decisions(batch_df: DataFrame) -> DataFrame:
        decisions = stopping.simulate_early_stopping(
            batch_df.selectExpr("fit_id", "inline(epochs)"), [patience]
        )
        return decisions.drop("patience", "epochs_saved")

    return upsert_into_table(
        scores_by_fit, folder, every, ["fit_id"], compute_stop_decisions
    )


def explanation_store(
    files: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Upsert the latest file and the version count for each model, kind and sample."""
    keys = ["model", "kind", "sample_id"]
    latest = latest_per_key(files, keys, "file_id", n_versions=F.count("*"))
    return upsert_into_table(
        latest, folder, every, keys, partition_by=["model", "kind"]
    )
