"""Incremental result storage and error logging shared by the anchor and counterfactual searches."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgram.execution import materialize, paginate, run_concurrently
from callgram.functions.expressions import typed_literal
from callgram.functions.fingerprints import fingerprint, row_fingerprint
from callgram.models.scoring import Predictions
from callgram.sources.keyed_table import KeyedTable
from callgram.sources.outputs import append_log


def with_input_fingerprint(
    samples: DataFrame, predictions: Predictions, settings: Mapping[str, object]
) -> DataFrame:
    """Add an ``inputs`` column that fingerprints the sample, its model, the model's ``settings`` and the training set."""
    training_hash = predictions.fingerprints.get(False)
    context_hashes = {
        model.kind: fingerprint(model.fingerprint, settings[model.kind], training_hash)
        for model in predictions.models
    }
    context = typed_literal(context_hashes, "MAP<STRING, STRING>")[
        F.col("model")
    ].alias("context")
    return samples.withColumn(
        "inputs", row_fingerprint(context, "class", "features", "counts")
    )


def log_failures(failures: DataFrame | None, model_kind: str, path: str) -> None:
    """Append the ``failures`` of an ``Outcome`` to an error log."""
    if failures is not None:
        columns = (
            F.lit(model_kind).alias("model"),
            "sample_id",
            "class",
            F.lit("failed").alias("status"),
        )
        append_log(failures.select(*columns, "message", "traceback"), path)


@dataclass(frozen=True)
class SearchResultStore:
    """Stores results with their ``status`` and ``inputs`` fingerprint. Rows with a ``message`` are also logged."""

    table: KeyedTable
    errors_path: str

    def save(self, results: DataFrame, requested: DataFrame) -> None:
        """Upsert results for a subset of the ``requested`` rows and log any errors."""
        keys = list(self.table.keys)
        results = materialize(results.join(requested.select(*keys, "inputs"), keys))
        errors = results.filter("message IS NOT NULL").select(
            *keys, "class", "status", "message", "traceback"
        )
        run_concurrently(
            self.table.spark,
            lambda: self.table.upsert(results),
            lambda: append_log(errors, self.errors_path),
        )

    def complete(
        self,
        requested: DataFrame,
        explain: Callable[[DataFrame], DataFrame],
        page_size: int,
        reuse_condition: Column | None = None,
    ) -> DataFrame:
        """Compute missing or stale explanations one page at a time and return the results for all requested rows.

        Stored results matching ``reuse_condition`` are reused even if their ``inputs`` fingerprint has changed.
        Results with a ``failed`` status are returned but not considered complete, so the next run retries them.
        """
        keys = list(self.table.keys)
        force_reuse = F.lit(False) if reuse_condition is None else reuse_condition
        completed = self.table.read().filter("status <> 'failed'")
        completed = completed.select(
            *keys, F.col("inputs").alias("stored_inputs"), force_reuse.alias("is_kept")
        )
        pending = requested.join(completed, keys, "left").filter(
            "(stored_inputs = inputs OR is_kept) IS NOT TRUE"
        )
        for page in paginate(
            pending.select(*requested.columns), page_size, "model", "sample_id"
        ):
            self.save(explain(page), page)
        return self.results(requested)

    def results(self, requested: DataFrame) -> DataFrame:
        """Return the stored results for the requested rows, including their ``slot``."""
        keys = list(self.table.keys)
        return (
            requested.select(*keys, "slot").join(self.table.read(), keys).drop("inputs")
        )
