"""Queries that train, cross-validate and tune models with their default settings."""

from pyspark.sql import DataFrame, SparkSession

from callgram.functions.tokenizers import split_base_calls
from callgram.jobs import runs
from callgram.jobs.pipelines import train_pipeline
from callgram.jobs.training import cross_validate, train
from callgram.jobs.tuning import tune
from callgram.operators.features import Featurizer
from callgram.plans.inputs import sequences
from callgram.session import new_scratch_path
from callgram.sources.tables import read_table
from callgram.training.boosting import BoostedTrees
from callgram.training.distributed import (
    DistributedBoosting,
    DistributedForest,
    DistributedPerceptron,
)
from callgram.training.forest import BalancedForest
from callgram.training.perceptron import Perceptron
from callgram.training.search import SEARCHES


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a balanced random forest on a stratified split, evaluate it and save the bundle."""
    return train(
        sequences(spark, data_dir), BalancedForest(), new_scratch_path(spark, "forest")
    )


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees with early stopping on a stratified split, evaluate them and save the bundle."""
    return train(
        sequences(spark, data_dir), BoostedTrees(), new_scratch_path(spark, "boosted")
    )


def train_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a neural network with early stopping on a stratified split, evaluate it and save the bundle."""
    return train(
        sequences(spark, data_dir), Perceptron(), new_scratch_path(spark, "net")
    )


def train_forest_distributed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``train_forest``, but fit a smaller forest with Spark ML on the full training set, regardless of size."""
    return train(
        sequences(spark, data_dir),
        DistributedForest(),
        new_scratch_path(spark, "forest"),
    )


def train_boosted_distributed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``train_boosted``, but fit per-class boosted trees with Spark ML on the full training set."""
    return train(
        sequences(spark, data_dir),
        DistributedBoosting(),
        new_scratch_path(spark, "boosted"),
    )


def train_net_distributed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``train_net``, but fit the network with Spark ML using gradients over the full training set."""
    return train(
        sequences(spark, data_dir),
        DistributedPerceptron(),
        new_scratch_path(spark, "net"),
    )


def train_custom_tokenizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a pipeline on 1- to 3-grams of suffix-stripped calls, then classify every sequence."""
    samples_df = sequences(spark, data_dir)
    featurizer = Featurizer(ngram_range=(1, 3), tokenizer=split_base_calls)
    bundle = train_pipeline(samples_df, new_scratch_path(spark, "pipeline"), featurizer)
    splits_df = bundle.samples.selectExpr("sample_id", "held_out AS is_test")
    predictions_df = bundle.classify(samples_df).join(splits_df, "sample_id", "left")
    return predictions_df.select(
        "sample_id",
        "class",
        "is_test",
        "features",
        "counts",
        "probabilities",
        "predicted",
    )


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balanced forest's out-of-fold predictions from stratified 10-fold cross-validation."""
    return cross_validate(
        sequences(spark, data_dir), BalancedForest(), new_scratch_path(spark, "forest")
    )


def cross_validate_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted trees' out-of-fold predictions from stratified 10-fold cross-validation."""
    return cross_validate(
        sequences(spark, data_dir), BoostedTrees(), new_scratch_path(spark, "boosted")
    )


def cross_validate_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's out-of-fold predictions from stratified 10-fold cross-validation."""
    return cross_validate(
        sequences(spark, data_dir), Perceptron(), new_scratch_path(spark, "net")
    )


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the forest's depth and feature fraction over 20 trials."""
    return tune(
        sequences(spark, data_dir),
        SEARCHES["forest"],
        new_scratch_path(spark, "forest"),
    )


def tune_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the boosted trees' structure, subsampling and learning rate over 10 trials."""
    return tune(
        sequences(spark, data_dir),
        SEARCHES["boosted"],
        new_scratch_path(spark, "boosted"),
    )


def tune_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the network's architecture, activation, dropout, batch size and learning rate over 10 trials."""
    return tune(
        sequences(spark, data_dir), SEARCHES["net"], new_scratch_path(spark, "net")
    )


def classifier_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate, train and explain the network, then return a per-class summary."""
    return runs.class_overview(
        runs.run_classifier(
            spark, sequences(spark, data_dir), "net", new_scratch_path(spark, "run")
        )
    )


def explain_trained_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the forest, then compute attributions, rules and counterfactuals using only the saved bundle."""
    work_dir = new_scratch_path(spark, "forest")
    train(sequences(spark, data_dir), BalancedForest(), work_dir)
    return runs.explain_bundle_samples(spark, work_dir)


def raw_to_evaluated_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a forest end to end from the raw feeds, and return its test set confusion matrix."""
    feed_dfs = (
        read_table(spark, data_dir, name)
        for name in ("import_lists", "trace_lines", "trace_labels")
    )
    return runs.raw_to_model(
        *feed_dfs, BalancedForest(), new_scratch_path(spark, "run")
    )
