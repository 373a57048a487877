"""Score batch and streaming DataFrames. Models are sent to the executors, so scoring requires no shuffle."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgram.execution import arrow_function, materialize, run_concurrently
from callgram.functions.expressions import expand_struct_once
from callgram.functions.fingerprints import aggregate_fingerprint
from callgram.models.classifier import Classifier
from callgram.models.counts import CountMatrix, to_lists
from callgram.operators.vocabulary import with_counts
from callgram.session import limit_arrow_batch_size


def _vectorize_and_predict(
    models: Sequence[Classifier], count_cols: tuple[str, str]
) -> Column:
    """Vectorize ``api`` with the models' shared vocabulary and predict with each model in a single Python UDF."""
    vocabulary = models[0].vocabulary
    prediction_cols = [f"{model.kind}_class" for model in models]

    def predict(token_lists: pa.Array) -> pa.Array:
        matrix = vocabulary.matrix(token_lists)
        predictions = (
            pa.array(model.classes).take(model.predict(matrix)) for model in models
        )
        count_arrays = matrix.per_row(matrix.features), matrix.per_row(matrix.counts)
        return pa.StructArray.from_arrays(
            [*count_arrays, *predictions], [*count_cols, *prediction_cols]
        )

    fields = [
        *(f"{name} ARRAY<INT>" for name in count_cols),
        *(f"`{name}` STRING" for name in prediction_cols),
    ]
    return arrow_function(predict, ", ".join(fields))(vocabulary.tokens("api"))


def _scores(model: Classifier) -> Column:
    def score(features: pa.Array, counts: pa.Array) -> pa.Array:
        outputs = model.outputs(CountMatrix.from_arrow(features, counts, model.width))
        probabilities = model.to_probabilities(outputs)
        predicted = pa.array(model.classes).take(probabilities.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [to_lists(outputs), to_lists(probabilities), predicted],
            ["outputs", "probabilities", "predicted"],
        )

    score_udf = arrow_function(
        score, "outputs ARRAY<DOUBLE>, probabilities ARRAY<DOUBLE>, predicted STRING"
    )
    return score_udf("features", "counts")


def score_counts(rows: DataFrame, model: Classifier) -> DataFrame:
    """Score feature counts, adding the model's raw ``outputs``, ``probabilities`` and ``predicted`` class.

    Tree groups are applied to each batch sequentially, so a task holds one group at a time and reads the rows once.
    """
    return rows.select("*", expand_struct_once(_scores(model)))


def score_sequences(samples: DataFrame, model: Classifier) -> DataFrame:
    """Vectorize the ``api`` sequences, which must be non-null, and apply ``score_counts``."""
    return score_counts(with_counts(samples, model.vocabulary), model)


def _get_count_column_names(models: Sequence[Classifier]) -> list[tuple[str, str]]:
    """Return each model's features and counts column names. Models with the same vocabulary share columns."""
    vocabularies = [model.vocabulary for model in models]
    return [
        (f"features_{index}", f"counts_{index}")
        for index in map(vocabularies.index, vocabularies)
    ]


@dataclass(frozen=True)
class Predictions:
    """Predictions from one or more models for ``samples``, used as input to the explainers.

    ``wide`` holds each sample's counts once per distinct vocabulary, plus one ``<kind>_class`` column per model.
    Each split of it is checkpointed lazily on first access. A ``TableScorer`` can be used in place of a classifier,
    in which case any samples it failed to score are in ``failures`` instead.
    """

    samples: DataFrame
    models: Sequence[Classifier]
    wide: DataFrame
    failures: DataFrame | None = None

    @classmethod
    def of_sequences(cls, samples: DataFrame, models: Sequence[Classifier]) -> Self:
        """Build predictions for rows with a non-null ``api`` sequence."""
        limit_arrow_batch_size(samples.sparkSession)
        wide_df = samples
        cols_per_model = _get_count_column_names(models)
        for count_cols in dict.fromkeys(cols_per_model):
            model_group = [
                model
                for model, model_cols in zip(models, cols_per_model)
                if model_cols == count_cols
            ]
            wide_df = wide_df.select(
                "*", expand_struct_once(_vectorize_and_predict(model_group, count_cols))
            )
        prediction_cols = [f"{model.kind}_class" for model in models]
        return cls(
            samples,
            models,
            wide_df.select(
                *wide_df.drop("api", *prediction_cols).columns, *prediction_cols
            ),
        )

    @classmethod
    def of_counts(cls, samples: DataFrame, model: Classifier) -> Self:
        """Build predictions for rows that already contain the model's ``features`` and ``counts``."""
        return cls.of_predicted(
            samples,
            model,
            score_counts(samples, model).drop("outputs", "probabilities"),
        )

    @classmethod
    def of_predicted(
        cls,
        samples: DataFrame,
        model: Classifier,
        scored_df: DataFrame,
        failures: DataFrame | None = None,
    ) -> Self:
        """Wrap ``scored_df``, which already contains one model's counts and ``predicted`` class for the samples."""
        renames = dict(
            zip(
                ("features", "counts", "predicted"),
                (*_get_count_column_names([model])[0], f"{model.kind}_class"),
            )
        )
        return cls(samples, [model], scored_df.withColumnsRenamed(renames), failures)

    @cached_property
    def fingerprints(self) -> dict[bool, str]:
        """The fingerprint of each non-empty split, keyed by ``held_out``. Scans the samples without scoring them."""
        return dict(
            self.samples.groupBy("held_out")
            .agg(aggregate_fingerprint(*sorted(self.samples.columns)))
            .collect()
        )

    def side_by_side(self) -> DataFrame:
        """Return the samples with their ``<kind>_class`` columns, excluding sequences and counts."""
        return self.wide.drop(
            *(
                name
                for count_cols in _get_count_column_names(self.models)
                for name in count_cols
            )
        )

    def rows(self) -> DataFrame:
        """Return one row per sample and ``model``, with its ``features``, ``counts`` and ``predicted`` class."""
        return self._per_model(self.wide)

    @cached_property
    def held_out(self) -> DataFrame:
        """The held-out split of ``rows``, materialized on first access."""
        return self._per_model(materialize(self.wide.filter("held_out")))

    @cached_property
    def training(self) -> DataFrame:
        """The training split of ``rows``, materialized on first access."""
        return self._per_model(materialize(self.wide.filter("NOT held_out")))

    def _per_model(self, wide_df: DataFrame) -> DataFrame:
        structs = (
            F.struct(
                F.lit(model.kind).alias("model"),
                F.col(features_col).alias("features"),
                F.col(counts_col).alias("counts"),
                F.col(f"{model.kind}_class").alias("predicted"),
            )
            for model, (features_col, counts_col) in zip(
                self.models, _get_count_column_names(self.models)
            )
        )
        return wide_df.select(
            *self.samples.drop("api", "features", "counts").columns,
            F.inline(F.array(*structs)),
        )


def compute_per_vocabulary(
    df: DataFrame,
    models: Sequence[Classifier],
    compute_fn: Callable[[DataFrame, int], object],
) -> dict:
    """Call ``compute_fn(model rows, model width)`` once per distinct vocabulary and return results by model kind."""
    model_by_vocabulary = {model.vocabulary: model for model in models}
    actions = (
        partial(compute_fn, df.filter(F.col("model") == model.kind), model.width)
        for model in model_by_vocabulary.values()
    )
    results = dict(
        zip(model_by_vocabulary, run_concurrently(df.sparkSession, *actions))
    )
    return {model.kind: results[model.vocabulary] for model in models}
