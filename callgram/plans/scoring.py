"""Queries that score samples with the stored models."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgram.execution import materialize, repartition_across_cores, run_concurrently
from callgram.models.bundle import Bundle, ModelTables, load_bundle, save_bundle
from callgram.models.classifier import Classifier
from callgram.models.compiled_trees import score_compiled
from callgram.models.scoring import Predictions, score_sequences
from callgram.operators.cleaning import clean_sequences
from callgram.operators.features import filter_labelled
from callgram.operators.imports import get_first_submissions
from callgram.operators.metrics import compare_models, compute_named_confusion_matrices
from callgram.operators.vocabulary import with_counts
from callgram.plans.inputs import sequences, load_model, load_models, predict_corpus
from callgram.session import new_scratch_path
from callgram.sources.tables import read_table


def _score_corpus(
    spark: SparkSession, data_dir: str, kind: str, score: Callable = score_sequences
) -> DataFrame:
    scored_df = score(sequences(spark, data_dir), load_model(spark, data_dir, kind))
    return scored_df.selectExpr(
        "sample_id", "outputs AS logits", "probabilities", "predicted"
    )


def score_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored forest's class probabilities and prediction for every sample."""
    return _score_corpus(spark, data_dir, "forest").drop("logits")


def score_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored boosted trees' logits, class probabilities and prediction for every sample."""
    return _score_corpus(spark, data_dir, "boosted")


def score_forest_compiled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``score_forest`` result using trees compiled to SQL expressions, without a Python worker."""
    return _score_corpus(spark, data_dir, "forest", score_compiled).drop("logits")


def score_boosted_compiled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``score_boosted`` result using trees compiled to SQL expressions, without a Python worker."""
    return _score_corpus(spark, data_dir, "boosted", score_compiled)


def score_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored neural network's logits, class probabilities and prediction for every sample."""
    return _score_corpus(spark, data_dir, "net")


def score_raw_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify raw import lists with all three stored models, and flag where they disagree."""
    first_submissions_df = get_first_submissions(
        read_table(spark, data_dir, "import_lists")
    )
    cleaned_df = clean_sequences(
        repartition_across_cores(first_submissions_df, "row_id")
    ).filter("api_count > 0")
    samples_df = cleaned_df.selectExpr("row_id", "lower(class) AS class", "api")
    predictions_df = Predictions.of_sequences(
        samples_df, load_models(spark, data_dir)
    ).side_by_side()
    return predictions_df.selectExpr(
        "*", "forest_class = boosted_class AND boosted_class = net_class AS agree"
    )


def compare_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored models' evaluation metrics on the held-out samples."""
    models = load_models(spark, data_dir)
    predictions = Predictions.of_sequences(
        filter_labelled(sequences(spark, data_dir)).filter("held_out"), models
    )
    return compare_models(predictions.side_by_side(), [model.kind for model in models])


def stored_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's confusion matrix on the held-out samples of its classes, with display names."""
    predictions = predict_corpus(spark, data_dir)
    classes = sorted({name for model in predictions.models for name in model.classes})
    held_out_df = predictions.rows().filter(
        F.col("held_out") & F.col("class").isin(classes)
    )
    return compute_named_confusion_matrices(held_out_df, ["model"], classes)


def bundle_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each stored model with both corpus splits, then reload and summarize each bundle from its files alone."""
    models = load_models(spark, data_dir)
    model_bundles_df = read_table(spark, data_dir, "model_bundles")
    samples_df = filter_labelled(sequences(spark, data_dir))
    output_dir = new_scratch_path(spark, "bundles")
    features_by_vocab = {
        vocab: materialize(with_counts(samples_df, vocab))
        for vocab in {model.vocabulary for model in models}
    }

    def save_and_summarize(model: Classifier) -> DataFrame:
        bundle = Bundle(
            ModelTables.from_stored(model_bundles_df, model.kind),
            features_by_vocab[model.vocabulary],
        )
        save_bundle(bundle, f"{output_dir}/{model.kind}")
        return load_bundle(spark, f"{output_dir}/{model.kind}").summary()

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(save_and_summarize, model) for model in models)
        ),
    )
