"""A fitted Spark ML pipeline that classifies raw sequences, saved with its training and test splits."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgram.execution import run_concurrently
from callgram.functions import tokenizers
from callgram.functions.vectors import sparse_counts, to_vector
from callgram.models.bundle import SAMPLE_COLUMNS
from callgram.models.scorers import TableScorer
from callgram.operators.vocabulary import Vocabulary
from callgram.sources.outputs import require_version


@dataclass(frozen=True)
class PipelineBundle:
    """A ``pipeline`` of a ``SequenceVectorizerModel``, optional scalers, a classifier and a ``ClassDecoder``.

    The ``samples`` are unscaled counts; ``held_out`` is true for the test split and false for the training split.
    """

    pipeline: PipelineModel
    samples: DataFrame

    @property
    def vocabulary(self) -> Vocabulary:
        """The terms with their n-gram range and tokenizer."""
        return self.pipeline.stages[0].vocabulary

    @property
    def classes(self) -> tuple[str, ...]:
        """The sorted class names, in the same order as the probabilities."""
        return tuple(self.pipeline.stages[-1].getOrDefault("classes"))

    def classify(self, samples: DataFrame) -> DataFrame:
        """Add ``probabilities`` and the ``predicted`` class. Runs entirely in the JVM and supports streaming input.

        A raw sequence column ``api`` is replaced by ``features`` and ``counts``; without it, both are required.
        """
        row_struct = F.struct("*").alias("row")
        if "api" in samples.columns:
            scored = self.pipeline.transform(samples.select(row_struct, "api"))
            return scored.select(
                "row.*", *sparse_counts("vector"), "probabilities", "predicted"
            ).drop("api")
        vectors = samples.select(
            row_struct, to_vector(len(self.vocabulary)).alias("vector")
        )
        return (
            PipelineModel(self.pipeline.stages[1:])
            .transform(vectors)
            .select("row.*", "probabilities", "predicted")
        )

    def scorer(self) -> TableScorer:
        """Wrap the stages that map counts to probabilities in a ``TableScorer`` for the explainers."""
        model = PipelineModel(self.pipeline.stages[1:-1])
        settings = {"kind": "pipeline", "fingerprint": self.pipeline.uid}
        return TableScorer.of_transformer(
            model, self.classes, self.vocabulary, "vector", **settings
        )

    def write(self, folder: str) -> None:
        """Write the ``pipeline``, which ``PipelineModel.load`` can read, and the ``samples`` into a new folder."""
        samples = self.samples.select(
            "sample_id", "class", "features", "counts", "held_out"
        )
        run_concurrently(
            samples.sparkSession,
            lambda: self.pipeline.save(f"{folder}/pipeline"),
            lambda: samples.write.parquet(f"{folder}/samples", partitionBy="held_out"),
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Load a bundle saved by ``write``. Raises if the tokenizer cannot be deserialized."""
        samples = spark.read.schema(SAMPLE_COLUMNS).parquet(f"{folder}/samples")
        bundle = cls(PipelineModel.load(f"{folder}/pipeline"), samples)
        tokenizers.deserialize_tokenizer(bundle.vocabulary.tokenizer)
        return bundle


def load_pipeline(spark: SparkSession, path: str) -> PipelineBundle:
    """Read the current version of a published pipeline bundle."""
    return PipelineBundle.read(spark, require_version(spark, path, "pipeline bundle"))
