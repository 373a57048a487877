"""Model bundles hold everything needed for scoring and explanation: a model and its training and test splits."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgram.execution import run_concurrently
from callgram.functions.tokenizers import Tokenizer
from callgram.models.classifier import (
    LAYERS_TYPE,
    Classifier,
    collect_model_records,
    with_defaults,
)
from callgram.models.counts import COUNT_COLUMNS
from callgram.models.scoring import Predictions, score_counts
from callgram.models.trees import GROUP_NODES, NODE_COLUMNS, TreeGroups
from callgram.operators.vocabulary import with_counts
from callgram.sources.outputs import Existing, publish, require_version, write_tables

MODEL_COLUMNS = f"""
    model STRING, classes ARRAY<STRING>, terms ARRAY<STRING>, ngram_range ARRAY<INT>, tokenizer STRING,
    scale_min ARRAY<DOUBLE>, scale_max ARRAY<DOUBLE>, layers {LAYERS_TYPE}, activation STRING"""
SAMPLE_COLUMNS = f"sample_id BIGINT, class STRING, {COUNT_COLUMNS}, held_out BOOLEAN"


@dataclass(frozen=True)
class ModelTables:
    """A model stored as DataFrames: one ``description`` row and any number of tree ``nodes``."""

    description: DataFrame
    nodes: DataFrame
    group_nodes: int = GROUP_NODES

    @classmethod
    def from_stored(cls, model_table: DataFrame, kind: str) -> Self:
        """Select the model of the given ``kind`` from a table with one row per model."""
        row = with_defaults(model_table.filter(F.col("model") == kind))
        return cls(
            row.drop("nodes"),
            row.selectExpr(f"inline(cast(nodes AS ARRAY<STRUCT<{NODE_COLUMNS}>>))"),
        )

    @cached_property
    def classifier(self) -> Classifier:
        """The ``Classifier`` loaded from these tables."""
        record = collect_model_records(self.description, 1)[0]
        kind = record["model"].as_py()
        trees = (
            None
            if kind == "net"
            else TreeGroups.load(self.nodes, kind == "forest", self.group_nodes)
        )
        return Classifier.from_record(record, trees)

    def score_sequences(
        self, samples: DataFrame, tokenizer: Tokenizer | None = None
    ) -> DataFrame:
        """Like ``score``, for rows with a non-null ``api`` sequence. Uses the model's tokenizer by default."""
        return self.score(with_counts(samples, self.classifier.vocabulary, tokenizer))

    def score(self, df: DataFrame) -> DataFrame:
        """Apply ``score_counts`` with this model."""
        return score_counts(df, self.classifier)


@dataclass(frozen=True)
class Bundle:
    """A model with its training and test ``samples`` as unscaled counts; ``held_out`` is true for the test split."""

    model: ModelTables
    samples: DataFrame

    def write(self, folder: str) -> None:
        """Write the tables ``model``, ``nodes`` and ``samples`` into a new folder."""
        samples = self.samples.select(
            "sample_id", "class", "features", "counts", "held_out"
        )
        run_concurrently(
            samples.sparkSession,
            lambda: write_tables(
                folder, model=self.model.description, nodes=self.model.nodes
            ),
            lambda: samples.write.parquet(f"{folder}/samples", partitionBy="held_out"),
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Load a bundle saved by ``write``."""
        schemas = {
            "model": MODEL_COLUMNS,
            "nodes": NODE_COLUMNS,
            "samples": SAMPLE_COLUMNS,
        }
        description, nodes, samples = (
            spark.read.schema(ddl).parquet(f"{folder}/{name}")
            for name, ddl in schemas.items()
        )
        return cls(ModelTables(description, nodes), samples)

    def summary(self) -> DataFrame:
        """Return size statistics and the number of correct predictions for each split."""
        model = self.model.classifier
        return (
            Predictions.of_counts(self.samples, model)
            .rows()
            .groupBy("model", "held_out")
            .agg(
                F.expr("count(*) AS n_rows"),
                F.lit(model.width).alias("n_terms"),
                F.expr("sum(size(features)) AS n_cells"),
                F.expr(
                    "sum(aggregate(counts, 0L, (so_far, n) -> so_far + n)) AS total_count"
                ),
                F.expr("count_if(predicted = class) AS n_correct"),
            )
        )


def save_bundle(bundle: Bundle, path: str, if_exists: Existing = Existing.KEEP) -> None:
    """Publish a bundle."""
    publish(bundle.samples.sparkSession, path, bundle.write, if_exists)


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Read the current version of a published bundle."""
    return Bundle.read(spark, require_version(spark, path, "model bundle"))
