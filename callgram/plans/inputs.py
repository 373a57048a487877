"""Input readers and model loaders shared by several queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from callgram.models.classifier import MODEL_KINDS, Classifier, load_classifiers
from callgram.models.scoring import Predictions
from callgram.operators.features import filter_labelled
from callgram.sources.tables import read_parallel, read_table


def sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus rows with a non-null sequence, partitioned across all cores."""
    return read_parallel(spark, data_dir, "corpus").filter("api IS NOT NULL")


def read_labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus rows with a non-null sequence and class, for queries with a low per-row cost."""
    return filter_labelled(read_table(spark, data_dir, "corpus"))


def load_models(
    spark: SparkSession, data_dir: str, kinds: Sequence[str] = MODEL_KINDS
) -> list[Classifier]:
    """Load the stored classifiers of the given kinds."""
    return load_classifiers(read_table(spark, data_dir, "model_bundles"), kinds)


def load_model(spark: SparkSession, data_dir: str, kind: str) -> Classifier:
    """Load the stored classifier of the given kind."""
    return load_models(spark, data_dir, [kind])[0]


def predict_corpus(
    spark: SparkSession, data_dir: str, kinds: Sequence[str] = MODEL_KINDS
) -> Predictions:
    """Return the stored classifiers' predictions for the corpus."""
    return Predictions.of_sequences(
        sequences(spark, data_dir), load_models(spark, data_dir, kinds)
    )
