"""Jobs that featurize labelled samples, cross-validate a learner, and train, evaluate and save a model."""

import json
from collections.abc import Sequence
from dataclasses import asdict, astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgram.execution import (
    create_local_df,
    broadcast_if_small,
    materialize,
    run_concurrently,
)
from callgram.functions.draws import SEED
from callgram.functions.expressions import typed_literal
from callgram.functions.tokenizers import Tokenizer
from callgram.models.bundle import Bundle
from callgram.operators import metrics, splits
from callgram.operators.features import (
    FeatureSpace,
    Featurizer,
    decode_label,
    filter_labelled,
)
from callgram.operators.vocabulary import Vocabulary
from callgram.sources.outputs import (
    Existing,
    append_log,
    publish,
    require_version,
    write_tables,
)
from callgram.training.data import TrainingData
from callgram.training.learner import Learner, Progress, predict_left_out

_FEATURE_SPACE_COLUMNS = "terms ARRAY<STRING>, ngram_range ARRAY<INT>, tokenizer STRING, classes ARRAY<STRING>"
_TEST_FOLD = 0


def featurize(
    samples: DataFrame,
    path: str,
    featurizer: Featurizer = Featurizer(),
    existing: Existing = Existing.KEEP,
) -> DataFrame:
    """Publish ``(sample_id, label, features, counts)``, with the vocabulary and classes for later scoring."""
    spark, samples = samples.sparkSession, filter_labelled(samples)

    def write(output_dir: str) -> None:
        feature_space = featurizer.fit(samples)
        metadata = [(*astuple(feature_space.vocabulary), feature_space.classes)]
        features = feature_space.transform(samples).select(
            "sample_id", "label", "features", "counts"
        )
        write_tables(
            output_dir,
            rows=features,
            space=create_local_df(spark, metadata, _FEATURE_SPACE_COLUMNS),
        )

    return spark.read.parquet(f"{publish(spark, path, write, existing)}/rows")


def load_feature_space(
    spark: SparkSession, path: str, tokenizer: Tokenizer | None = None
) -> FeatureSpace:
    """Load the vocabulary and classes saved by ``featurize``. Pass ``tokenizer`` only if it cannot be restored."""
    version_dir = require_version(spark, path, "feature table")
    terms, ngram_range, saved_tokenizer, classes = (
        spark.read.schema(_FEATURE_SPACE_COLUMNS)
        .parquet(f"{version_dir}/space")
        .first()
    )
    return FeatureSpace(
        Vocabulary(tuple(terms), tuple(ngram_range), saved_tokenizer),
        tuple(classes),
        tokenizer,
    )


def build_cv_folds(
    samples: DataFrame,
    n_folds: int,
    feature_space: FeatureSpace | None = None,
    seed: int = SEED,
) -> TrainingData:
    """Featurize labelled samples and assign them to stratified folds.

    If ``feature_space`` is omitted, it is fitted on all labelled samples.
    """
    samples = filter_labelled(samples)
    feature_space, folds = run_concurrently(
        samples.sparkSession,
        lambda: feature_space or Featurizer().fit(samples),
        lambda: splits.stratified_folds(samples, n_folds, seed),
    )
    return TrainingData.build(samples, feature_space, folds)


def build_holdout_split(
    samples: DataFrame,
    test_fraction: float,
    feature_space: FeatureSpace | None = None,
    seed: int = SEED,
) -> TrainingData:
    """Build training data as in ``build_cv_folds``, with the test set as fold 0 and the training set as fold 1."""
    samples = filter_labelled(samples)
    feature_space, holdout = run_concurrently(
        samples.sparkSession,
        lambda: feature_space or Featurizer().fit(samples),
        lambda: splits.stratified_holdout(samples, test_fraction, seed),
    )
    return TrainingData.build(
        samples,
        feature_space,
        holdout.selectExpr("sample_id", "int(NOT is_test) AS fold"),
    )


def log_scores(summary: DataFrame, learner: Learner, event: str, work_dir: str) -> None:
    """Append a summary of fold scores to ``model_log``, with the learner's hyperparameters and a timestamp."""
    context = {
        "model": learner.kind,
        "event": event,
        "settings": json.dumps(asdict(learner)),
    }
    entries = summary.select(
        *(F.lit(value).alias(name) for name, value in context.items()), "*"
    )
    append_log(entries, f"{work_dir}/model_log")


def cross_validate(
    samples: DataFrame,
    learner: Learner,
    work_dir: str,
    n_folds: int = 10,
    feature_space: FeatureSpace | None = None,
    existing: Existing = Existing.OVERWRITE,
) -> DataFrame:
    """Return out-of-fold predictions for all labelled samples.

    Publishes ``predictions``, ``fold_scores`` (seven metrics) and their ``summary`` under
    ``cross_validation``. The summary is also appended to ``model_log``.
    """
    spark = samples.sparkSession

    def write(output_dir: str) -> None:
        data = build_cv_folds(samples, n_folds, feature_space)
        fold_col = typed_literal(data.folds, "ARRAY<INT>")[F.col("fit")]
        predictions = predict_left_out(
            data, [(learner, fold) for fold in data.folds]
        ).withColumn("fold", fold_col)
        fold_scores = materialize(metrics.evaluate(predictions, ["fold"]))
        decoded = predictions.join(
            broadcast_if_small(fold_scores.selectExpr("fold", "f1_macro AS fold_f1")),
            "fold",
        ).select(
            "sample_id",
            decode_label("label", data.space.classes).alias("class"),
            "fold",
            decode_label("predicted", data.space.classes).alias("predicted"),
            "fold_f1",
        )
        summary = metrics.summarize_folds(fold_scores, [])
        write_tables(
            output_dir, predictions=decoded, fold_scores=fold_scores, summary=summary
        )
        log_scores(summary, learner, "cross-validation", work_dir)

    return spark.read.parquet(
        f"{publish(spark, f'{work_dir}/cross_validation', write, existing)}/predictions"
    )


def _build_evaluation_tables(
    bundle: Bundle, model_kind: str, classes: Sequence[str], history: Sequence[Progress]
) -> dict[str, DataFrame]:
    scored = bundle.model.score(bundle.samples.filter("held_out")).drop(
        "features", "counts", "outputs"
    )
    predictions = materialize(scored.withColumn("model", F.lit(model_kind)))
    all_samples = predictions.unionByName(
        bundle.samples.filter("NOT held_out"), allowMissingColumns=True
    )
    steps = [(step, *progress) for step, progress in enumerate(history, 1)]
    return {
        "predictions": all_samples.selectExpr(
            "sample_id", "class", "held_out AS is_test", "predicted", "probabilities"
        ),
        "confusion": metrics.compute_named_confusion_matrices(
            predictions, ["model"], classes
        ),
        "report": metrics.build_classification_report(
            metrics.encode_predictions(predictions, classes), ["model"], classes
        ),
        "history": create_local_df(
            predictions.sparkSession,
            steps,
            "step INT, train_loss DOUBLE, val_f1 DOUBLE",
        ),
    }


def train(
    samples: DataFrame,
    learner: Learner,
    work_dir: str,
    test_fraction: float = 0.2,
    feature_space: FeatureSpace | None = None,
    existing: Existing = Existing.KEEP,
) -> DataFrame:
    """Fit a model on a stratified split, evaluate it on the test set and publish it as ``bundle``.

    Also writes ``predictions``, the ``confusion`` matrix, the per-class ``report`` and the per-step ``history``
    of training loss and macro F1 alongside the bundle's own tables. Returns ``predictions``.
    """
    spark = samples.sparkSession

    def write(output_dir: str) -> None:
        data = build_holdout_split(samples, test_fraction, feature_space)
        fit_result = learner.fit(data, _TEST_FOLD)
        decoded = data.rows.withColumn(
            "class", decode_label("label", data.space.classes)
        )
        bundle = Bundle(
            fit_result.model,
            decoded.withColumn("held_out", F.col("fold") == _TEST_FOLD),
        )
        run_concurrently(
            spark,
            lambda: bundle.write(output_dir),
            lambda: write_tables(
                output_dir,
                **_build_evaluation_tables(
                    bundle, learner.kind, data.space.classes, fit_result.history
                ),
            ),
        )

    return spark.read.parquet(
        f"{publish(spark, f'{work_dir}/bundle', write, existing)}/predictions"
    )


def load_evaluation(spark: SparkSession, work_dir: str, table_name: str) -> DataFrame:
    """Load an evaluation table written by ``train`` for the current bundle."""
    return spark.read.parquet(
        f"{require_version(spark, f'{work_dir}/bundle', 'model bundle')}/{table_name}"
    )
