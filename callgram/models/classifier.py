"""A fitted classifier (forest, boosted trees or neural network) and its representation as a table row."""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, field, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgram.errors import MissingInputError, TooLargeError
from callgram.execution import collect_bounded
from callgram.functions.fingerprints import fingerprint, unique_fingerprint
from callgram.models.counts import CountMatrix, Scorer, from_lists, perturb_row
from callgram.models.network import Layer, Network, MinMaxScaler, softmax
from callgram.models.trees import GROUP_NODES, TreeGroups
from callgram.operators.vocabulary import NGRAM_RANGE, Vocabulary

MODEL_KINDS = ("forest", "boosted", "net")

LAYERS_TYPE = "ARRAY<STRUCT<weights ARRAY<ARRAY<DOUBLE>>, bias ARRAY<DOUBLE>>>"

# A network cannot be split into sub-models, so it must fit in task memory. This is 200 MB, 100x the default network.
MAX_WEIGHTS = 25_000_000


@dataclass(frozen=True)
class Predictor:
    """Wraps a function from dense count rows to class scores so it can replace a fitted estimator."""

    outputs: Scorer

    def varied_outputs(
        self, row: np.ndarray, features: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the outputs for perturbed copies of a row, each with one count replaced."""
        return self.outputs(perturb_row(row, features, counts))


@dataclass(frozen=True)
class Classifier:
    """A model with its input vocabulary and output classes.

    A ``forest`` outputs class probabilities; ``boosted`` trees and a ``net`` output logits. Models with the same
    content have the same ``fingerprint``, which links stored explanations to their model.
    """

    kind: str
    classes: tuple[str, ...]
    vocabulary: Vocabulary
    estimator: TreeGroups | Network | Predictor
    fingerprint: str = field(default_factory=unique_fingerprint)

    @classmethod
    def from_record(cls, record: pa.StructScalar, trees: TreeGroups | None) -> Self:
        """Build a classifier from a ``collect_model_records`` record and, unless it is a network, its trees."""
        kind, estimator = record["model"].as_py(), trees
        if kind == "net":
            scaler = MinMaxScaler(
                record["scale_min"].values.to_numpy(),
                record["scale_max"].values.to_numpy(),
            )
            layers = (
                Layer(
                    from_lists(layer["weights"].values), layer["bias"].values.to_numpy()
                )
                for layer in record["layers"]
            )
            estimator = Network(scaler, tuple(layers), record["activation"].as_py())
        classes, terms, ngram_range = (
            tuple(record[name].as_py()) for name in ("classes", "terms", "ngram_range")
        )
        vocabulary = Vocabulary(terms, ngram_range, record["tokenizer"].as_py())
        model_fingerprint = fingerprint(
            kind, classes, astuple(vocabulary), estimator.fingerprint
        )
        return cls(kind, classes, vocabulary, estimator, model_fingerprint)

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.vocabulary)

    def with_predictor(self, predictor: Scorer, version: str | None = None) -> Self:
        """Return a copy with the same vocabulary and classes that uses ``predictor`` for scoring and searches.

        Functions cannot be fingerprinted by content, so stored results are reused only if ``version`` matches.
        """
        model_fingerprint = fingerprint(
            self.fingerprint, version or unique_fingerprint()
        )
        return replace(
            self, estimator=Predictor(predictor), fingerprint=model_fingerprint
        )

    def parts(self) -> list[Self]:
        """Split the model into bounded-size sub-models whose outputs sum to the full model's."""
        if not isinstance(self.estimator, TreeGroups):
            return [self]
        return [
            replace(self, estimator=TreeGroups((group,)))
            for group in self.estimator.groups
        ]

    def in_turn(self) -> Iterator[Self]:
        """Yield the ``parts``, releasing each from memory before loading the next. A single part stays loaded."""
        parts = self.parts()
        for part in parts:
            yield part
            if len(parts) > 1:
                part.estimator.release()

    def outputs(self, rows: np.ndarray | CountMatrix) -> np.ndarray:
        """Return per-class outputs for dense or sparse count rows. Sparse rows are scored one sub-model at a time."""
        if isinstance(rows, np.ndarray):
            return self.estimator.outputs(rows)
        return sum(
            rows.apply(part.estimator.outputs, len(self.classes))
            for part in self.in_turn()
        )

    def to_probabilities(self, outputs: np.ndarray) -> np.ndarray:
        """Convert raw ``outputs`` to class probabilities."""
        return outputs if self.kind == "forest" else softmax(outputs)

    def probabilities(self, rows: np.ndarray | CountMatrix) -> np.ndarray:
        """Return the class probabilities for each row of counts."""
        return self.to_probabilities(self.outputs(rows))

    def predict(self, rows: np.ndarray | CountMatrix) -> np.ndarray:
        """Return the most probable label for each row, choosing the first on ties."""
        return self.probabilities(rows).argmax(axis=1)


def with_defaults(model_table: DataFrame) -> DataFrame:
    """Add default values for any optional columns missing from a model table."""
    defaults = {
        "activation": F.lit("relu"),
        "ngram_range": F.lit(list(NGRAM_RANGE)),
        "tokenizer": F.lit(None).cast("string"),
    }
    return model_table.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in model_table.columns
        }
    )


def collect_model_records(model_table: DataFrame, limit: int) -> pa.StructArray:
    """Collect up to ``limit`` model rows to the driver. The weight limit is checked on the executors first."""
    size_ok = f"size(flatten(flatten(layers.weights))) <= {MAX_WEIGHTS}"
    records = collect_bounded(
        model_table.withColumn("layers", F.expr(f"if({size_ok}, layers, NULL)")),
        limit,
        "models",
    )
    if records["layers"].null_count:
        raise TooLargeError(f"A network has more than {MAX_WEIGHTS:,} weights.")
    return records.to_struct_array()


def load_classifiers(
    model_table: DataFrame,
    kinds: Sequence[str] = MODEL_KINDS,
    group_nodes: int = GROUP_NODES,
) -> list[Classifier]:
    """Load the available models of the given ``kinds``, in that order, from a table with one row per kind.

    Trees are collected with their model row if they fit in a single group, and are otherwise fetched group by group.
    """
    selected_df = with_defaults(model_table.filter(F.col("model").isin(*kinds)))

    def load_trees(record: pa.StructScalar) -> TreeGroups | None:
        kind = record["model"].as_py()
        if kind == "net":
            return None
        if not record["nodes"].is_valid:
            nodes = selected_df.filter(F.col("model") == kind).select(F.inline("nodes"))
            return TreeGroups.load(nodes, kind == "forest", group_nodes)
        nodes = pa.Table.from_struct_array(record["nodes"].values)
        return TreeGroups.of(
            selected_df.sparkSession,
            [nodes],
            len(nodes["tree"].unique()) if kind == "forest" else 1,
        )

    bounded_df = selected_df.withColumn(
        "nodes", F.when(F.size("nodes") <= group_nodes, F.col("nodes"))
    )
    models = [
        Classifier.from_record(row, load_trees(row))
        for row in collect_model_records(bounded_df, len(kinds))
    ]
    if not models:
        raise MissingInputError(f"No model of kind {' or '.join(kinds)} is stored.")
    return sorted(models, key=lambda model: kinds.index(model.kind))
