"""Queries on the labelled corpus: lengths, vocabulary, features and splits."""

from pyspark.sql import DataFrame, SparkSession

from callgram.execution import materialize
from callgram.jobs.training import featurize
from callgram.operators import features, lengths, splits, vocabulary
from callgram.plans.inputs import read_labelled_corpus, sequences, load_model
from callgram.session import new_scratch_path


def _vectorize_corpus(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, vocabulary.Vocabulary]:
    samples_df = features.filter_labelled(sequences(spark, data_dir))
    vocab = vocabulary.fit_vocabulary(samples_df)
    return vocabulary.with_counts(samples_df.drop("class"), vocab), vocab


def class_length_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact sequence length range, 5th and 95th percentile limits and outlier count per class."""
    return lengths.compute_length_limits(read_labelled_corpus(spark, data_dir))


def approx_length_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th and 95th percentile length limits per class with a quantile sketch."""
    return lengths.approx_length_limits(read_labelled_corpus(spark, data_dir))


def length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of sequence length per class, on a log scale."""
    return lengths.estimate_length_density(read_labelled_corpus(spark, data_dir))


def ngram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most frequent call unigrams and bigrams, indexed in lexicographic order."""
    frequencies_df = vocabulary.compute_term_frequencies(
        features.filter_labelled(sequences(spark, data_dir))
    )
    return vocabulary.select_top_terms(frequencies_df).select(
        "term", "feature", "n", "n_samples"
    )


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1,000 most frequent terms, with a count error of at most 0.001% of all occurrences."""
    return vocabulary.approx_top_terms(
        features.filter_labelled(sequences(spark, data_dir))
    ).select("feature", "term", "n")


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded label, row count and display name of each class."""
    return features.build_label_index(read_labelled_corpus(spark, data_dir))


def featurize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as sparse term counts with encoded labels, along with the vocabulary and classes."""
    return featurize(sequences(spark, data_dir), new_scratch_path(spark, "features"))


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum count of each feature over the training set."""
    features_df, vocab = _vectorize_corpus(spark, data_dir)
    return features.compute_feature_ranges(features_df.filter("NOT held_out"), vocab)


def minmax_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale all feature counts using the ranges of the training set."""
    features_df, vocab = _vectorize_corpus(spark, data_dir)
    features_df = materialize(features_df)
    return features.minmax_scale(
        features_df,
        *features.collect_feature_ranges(features_df.filter("NOT held_out"), vocab)
    )


def quartile_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candidate anchor predicates by splitting the stored forest's features at their training quartiles."""
    vocab = load_model(spark, data_dir, "forest").vocabulary
    train_df = vocabulary.with_counts(
        sequences(spark, data_dir).filter("NOT held_out"), vocab
    )
    return features.build_quartile_predicates(train_df, vocab)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to ten shuffled folds, stratified by class."""
    return splits.stratified_folds(read_labelled_corpus(spark, data_dir))


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a stratified 80/20 train/test split with exact quotas per class."""
    return splits.stratified_holdout(read_labelled_corpus(spark, data_dir))


def background_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified sample of 1,000 training rows as background data for neural network attributions."""
    return splits.stratified_sample(
        read_labelled_corpus(spark, data_dir).filter("NOT held_out")
    )


def balanced_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each training row appears in each of a forest's 200 class-balanced bootstrap samples."""
    return splits.balanced_bags(
        read_labelled_corpus(spark, data_dir).filter("NOT held_out")
    )
