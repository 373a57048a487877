"""Black-box classifiers defined by a DataFrame transformation, such as a Spark ML model, a join or a SQL function."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgram.execution import arrow_function
from callgram.functions.expressions import let, eval_once
from callgram.functions.fingerprints import unique_fingerprint
from callgram.functions.scores import all_finite, argmax, softmax
from callgram.functions.vectors import to_vector
from callgram.models.classifier import Classifier, Predictor
from callgram.models.counts import CountMatrix, to_lists
from callgram.models.network import Network
from callgram.models.scoring import score_counts
from callgram.operators.features import decode_label
from callgram.operators.vocabulary import Vocabulary


@dataclass(frozen=True, eq=False)
class _ModelScoresUDTF:
    """DataFrame transformation that adds ``scores`` from a stored or trained model."""

    model: Classifier

    def __call__(self, rows: DataFrame) -> DataFrame:
        return (
            score_counts(rows, self.model)
            .drop("probabilities", "predicted")
            .withColumnRenamed("outputs", "scores")
        )


@dataclass(frozen=True, eq=False)
class RowScoresUDTF:
    """DataFrame transformation that scores each row independently from its counts, which may include explicit zeros."""

    outputs: Callable[[CountMatrix], np.ndarray]
    width: int

    def __call__(self, rows: DataFrame) -> DataFrame:
        def score(features: pa.Array, counts: pa.Array) -> pa.Array:
            return to_lists(
                self.outputs(CountMatrix.from_arrow(features, counts, self.width))
            )

        return rows.withColumn(
            "scores", arrow_function(score, "ARRAY<DOUBLE>")("features", "counts")
        )


@dataclass(frozen=True)
class TableScorer:
    """Wraps a ``function`` that adds a ``scores`` column to a DataFrame with ``features`` and ``counts``.

    ``scores`` is an array with one finite value per class: logits if ``logits`` is set, otherwise probabilities. The
    function may shuffle rows but must preserve all other columns. Results are stored under ``kind`` and reused only
    when the ``fingerprint`` matches; the default fingerprint is unique, so results are not shared between scorers.
    If ``units`` is given, each count is divided by its feature's entry when computing distances between samples.
    """

    function: Callable[[DataFrame], DataFrame]
    classes: tuple[str, ...]
    vocabulary: Vocabulary
    kind: str = "scorer"
    logits: bool = True
    fingerprint: str = field(default_factory=unique_fingerprint)
    units: tuple[float, ...] | None = None

    @classmethod
    def of_classifier(cls, model: Classifier) -> Self:
        """Wrap a stored or trained model. For networks, distances use the same scaling as the model's inputs."""
        score_fn = _ModelScoresUDTF(model)
        units = (
            tuple(model.estimator.scaler.span.tolist())
            if isinstance(model.estimator, Network)
            else None
        )
        return cls(
            score_fn,
            model.classes,
            model.vocabulary,
            model.kind,
            model.kind != "forest",
            model.fingerprint,
            units,
        )

    @classmethod
    def of_transformer(
        cls,
        model: Transformer,
        classes: Sequence[str],
        vocabulary: Vocabulary,
        input_col: str = "features",
        output_col: str = "probability",
        **settings: object,
    ) -> Self:
        """Wrap a Spark ML model that reads count vectors from ``input_col`` and writes score vectors to ``output_col``.

        Scores are treated as logits unless ``output_col`` is ``probability``. ``settings`` sets other scorer fields.
        """

        def score(rows: DataFrame) -> DataFrame:
            aliased_cols, restored_cols = _alias_passthrough_columns(rows, rows.columns)
            scored_df = model.transform(
                rows.select(*aliased_cols, to_vector(len(vocabulary)).alias(input_col))
            )
            return scored_df.select(
                *restored_cols, vector_to_array(F.col(output_col)).alias("scores")
            )

        return cls(
            score,
            tuple(classes),
            vocabulary,
            **({"logits": output_col != "probability"} | settings),
        )

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.vocabulary)

    @property
    def network(self) -> Network | None:
        """The underlying network that produces the logits, if known. It can also be evaluated within a task."""
        estimator = (
            self.function.model.estimator
            if isinstance(self.function, _ModelScoresUDTF)
            else None
        )
        return estimator if isinstance(estimator, Network) else None

    @property
    def in_task(self) -> Callable[[CountMatrix], np.ndarray] | None:
        """An equivalent scoring function that can run within a Spark task, if available."""
        if isinstance(self.function, RowScoresUDTF):
            return self.function.outputs
        is_builtin_model = isinstance(
            self.function, _ModelScoresUDTF
        ) and not is_black_box(self.function.model)
        return self.function.model.outputs if is_builtin_model else None

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the scores as ``outputs``. The task fails if a row's scores are null, non-finite or the wrong length.

        Passthrough columns are temporarily aliased to avoid name collisions with columns the function uses.
        """
        aliased_cols, restored_cols = _alias_passthrough_columns(
            rows, [name for name in rows.columns if name not in ("features", "counts")]
        )
        scored_df = self.function(rows.select(*aliased_cols, "features", "counts"))
        error = F.raise_error(
            f"The scorer has to give {len(self.classes)} finite scores for every row."
        )

        def validate_scores(scores: Column) -> Column:
            return F.when(
                (F.size(scores) == len(self.classes)) & all_finite(scores), scores
            ).otherwise(error)

        outputs = eval_once(let(F.col("scores").cast("array<double>"), validate_scores))
        return scored_df.select(
            *restored_cols, "features", "counts", outputs.alias("outputs")
        )

    def classify(self, rows: DataFrame) -> DataFrame:
        """Apply ``score`` and add ``probabilities`` and the ``predicted`` class. Ties resolve to the first class."""
        return self.score(rows).withColumns(
            {
                "probabilities": self.probabilities("outputs"),
                "predicted": self.predicted("outputs"),
            }
        )

    def probabilities(self, outputs_col: str) -> Column:
        """Convert a column of model outputs to class probabilities."""
        return softmax(outputs_col) if self.logits else F.col(outputs_col)

    def predicted(self, outputs_col: str) -> Column:
        """Return the class with the highest output. Ties resolve to the first class."""
        return decode_label(argmax(outputs_col), self.classes)


def _alias_passthrough_columns(
    rows: DataFrame, names: Sequence[str]
) -> tuple[list[Column], list[Column]]:
    """Return projections that apply temporary aliases and restore the original names. Both preserve partitioning."""
    aliases = {name: f"_carried_{i}" for i, name in enumerate(names)}
    return [rows[name].alias(aliases[name]) for name in names], [
        F.col(aliases[name]).alias(name) for name in names
    ]


# Model types accepted by the explanation jobs.
Model = Classifier | TableScorer


def as_scorer(model: Model) -> TableScorer:
    """Wrap a model in a ``TableScorer`` unless it already is one."""
    return model if isinstance(model, TableScorer) else TableScorer.of_classifier(model)


def is_black_box(model: Model) -> bool:
    """Return whether a model is user-supplied code that exposes only its scores."""
    return isinstance(model, TableScorer) or isinstance(model.estimator, Predictor)
