"""Train, evaluate and save a Spark ML pipeline that classifies raw sequences."""

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgram.execution import materialize, repartition_across_cores, run_concurrently
from callgram.functions.vectors import sparse_counts
from callgram.ml.bundle import PipelineBundle
from callgram.ml.learners import examples, presence_regression
from callgram.ml.stages import ClassDecoder, SequenceVectorizer
from callgram.operators import metrics
from callgram.operators.features import Featurizer, count_rows_by_class, filter_labelled
from callgram.operators.splits import stratified_holdout
from callgram.sources.outputs import Existing, publish, write_tables


def fit_pipeline(
    samples: DataFrame,
    featurizer: Featurizer = Featurizer(),
    estimator: Estimator | None = None,
    test_fraction: float = 0.2,
) -> PipelineBundle:
    """Fit the vocabulary on all labelled samples and ``estimator`` on the training set of a stratified split.

    The estimator must be a probabilistic Spark ML classifier, or a ``Pipeline`` that reads the ``vector`` column and
    ends with one. It may use the ``weight`` column to balance the classes. Defaults to ``presence_regression``.
    """
    samples, estimator = (
        filter_labelled(samples).select("sample_id", "api", "class"),
        estimator or presence_regression(),
    )
    vectorizer, holdout, class_counts = run_concurrently(
        samples.sparkSession,
        lambda: SequenceVectorizer(featurizer).fit(samples),
        lambda: stratified_holdout(samples, test_fraction).selectExpr(
            "sample_id", "is_test AS held_out"
        ),
        lambda: count_rows_by_class(samples),
    )
    counts = vectorizer.transform(samples).select(
        "sample_id", "class", *sparse_counts("vector")
    )
    splits = materialize(
        repartition_across_cores(counts, "sample_id").join(holdout, "sample_id")
    )
    classes = list(class_counts)
    param_map = (
        {estimator.getParam("featuresCol"): "vector"}
        if estimator.hasParam("featuresCol")
        else None
    )
    model = estimator.fit(
        examples(splits.filter("NOT held_out"), classes, len(vectorizer.vocabulary)),
        param_map,
    )
    stages = model.stages if isinstance(model, PipelineModel) else [model]
    return PipelineBundle(
        PipelineModel([vectorizer, *stages, ClassDecoder(classes)]), splits
    )


def train_pipeline(
    samples: DataFrame,
    path: str,
    featurizer: Featurizer = Featurizer(),
    estimator: Estimator | None = None,
    test_fraction: float = 0.2,
    existing: Existing = Existing.KEEP,
) -> PipelineBundle:
    """Publish the result of ``fit_pipeline`` and return the current bundle, reloaded from storage.

    The test set's ``confusion`` matrix and per-class ``report`` are written alongside the bundle.
    """

    def write(output_dir: str) -> None:
        bundle = fit_pipeline(samples, featurizer, estimator, test_fraction)
        predictions = bundle.classify(bundle.samples.filter("held_out"))
        predictions = materialize(
            predictions.select(F.lit("pipeline").alias("model"), "class", "predicted")
        )
        encoded_predictions = metrics.encode_predictions(predictions, bundle.classes)
        evaluation = {
            "confusion": metrics.compute_named_confusion_matrices(
                predictions, ["model"], bundle.classes
            ),
            "report": metrics.build_classification_report(
                encoded_predictions, ["model"], bundle.classes
            ),
        }
        run_concurrently(
            samples.sparkSession,
            lambda: bundle.write(output_dir),
            lambda: write_tables(output_dir, **evaluation),
        )

    return PipelineBundle.read(
        samples.sparkSession, publish(samples.sparkSession, path, write, existing)
    )
