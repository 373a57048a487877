"""Classification metrics for multiple evaluations at once.

The functions take predictions with ``label`` and ``predicted`` columns, and the grouping ``keys`` that identify
each evaluation. Rows are pre-aggregated to per-class counts before any shuffle, so an evaluation can be of
any size. Division by zero returns 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgram.functions import scores, text
from callgram.operators.features import decode_label, encode_class

MACRO_SCORES = ("accuracy", "precision_macro", "recall_macro", "f1_macro")
WEIGHTED_SCORES = ("precision_weighted", "recall_weighted", "f1_weighted")


def predictions_from_logits(logits_df: DataFrame, n_classes: int) -> DataFrame:
    """Keep rows with a valid ``label`` and one finite logit per class, and add ``predicted``. Supports streaming."""
    valid_df = logits_df.filter(
        f"label BETWEEN 0 AND {n_classes - 1} AND size(logits) = {n_classes}"
    )
    return valid_df.filter(scores.all_finite("logits")).withColumn(
        "predicted", scores.argmax("logits")
    )


def decode(df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Replace labels with class names, and logits with probabilities and their formatted text."""
    decoded_df = df.withColumns(
        {
            "true_class": decode_label("label", classes),
            "predicted_class": decode_label("predicted", classes),
            "probabilities": scores.softmax("logits"),
        }
    )
    formatted_df = decoded_df.withColumn(
        "probability_text", scores.format_scores("probabilities")
    )
    return formatted_df.drop("label", "predicted", "logits")


def compute_confusion_matrices(
    df: DataFrame, keys: Sequence[str], n_classes: int
) -> DataFrame:
    """Compute the count ``n`` for every label and prediction pair, plus its row- and column-normalized values."""
    pair_counts_df = df.groupBy(
        *keys, F.expr(f"label * {n_classes} + predicted AS pair")
    ).count()
    keys_sql = ", ".join(keys)
    return (
        pair_counts_df.groupBy(*keys)
        .agg(F.expr("map_from_entries(collect_list(struct(pair, count))) AS seen"))
        .selectExpr("*", f"explode(sequence(0, {n_classes**2 - 1})) AS pair")
        .selectExpr(
            *keys,
            f"int(pair DIV {n_classes}) AS label",
            f"pair % {n_classes} AS predicted",
            "coalesce(seen[pair], 0) AS n",
        )
        .selectExpr(
            "*",
            f"n / greatest(sum(n) OVER (PARTITION BY {keys_sql}, label), 1) AS share_of_true",
            f"n / greatest(sum(n) OVER (PARTITION BY {keys_sql}, predicted), 1) AS share_of_predicted",
        )
    )


def encode_predictions(df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Encode the class names in ``class`` and ``predicted`` as integer ``label`` and ``predicted`` columns."""
    return df.withColumns(
        {
            "label": encode_class(F.col("class"), classes),
            "predicted": encode_class(F.col("predicted"), classes),
        }
    )


def compute_named_confusion_matrices(
    df: DataFrame, keys: Sequence[str], classes: Sequence[str]
) -> DataFrame:
    """Run ``compute_confusion_matrices`` on predictions given as class names, and add display names for plots."""
    true_class = decode_label("label", classes)
    predicted_class = decode_label("predicted", classes)
    return compute_confusion_matrices(
        encode_predictions(df, classes), keys, len(classes)
    ).select(
        *keys,
        true_class.alias("true_class"),
        predicted_class.alias("predicted_class"),
        text.display_name(true_class).alias("true_name"),
        text.display_name(predicted_class).alias("predicted_name"),
        "n",
        "share_of_true",
        "share_of_predicted",
    )


def count_class_outcomes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``support``, ``n_predicted`` and ``n_correct`` for each class in the labels or predictions."""
    unpivot_sql = "stack(2, label, true, predicted, false) AS (label, as_truth)"
    return (
        df.selectExpr(*keys, "label = predicted AS correct", unpivot_sql)
        .groupBy(*keys, "label")
        .agg(
            F.expr("count_if(as_truth) AS support"),
            F.expr("count_if(NOT as_truth) AS n_predicted"),
            F.expr("count_if(as_truth AND correct) AS n_correct"),
        )
    )


def with_class_scores(counts_df: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1`` to the output of ``count_class_outcomes``."""
    return counts_df.selectExpr(
        "*",
        "n_correct / greatest(n_predicted, 1) AS precision",
        "n_correct / greatest(support, 1) AS recall",
        "2 * n_correct / (support + n_predicted) AS f1",
    )


def compute_average_scores(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``count_class_outcomes`` into ``n_rows``, accuracy, and macro and weighted scores per evaluation."""
    metric_names = ("precision", "recall", "f1")
    return (
        with_class_scores(counts_df)
        .groupBy(*keys)
        .agg(
            F.expr("sum(support) AS n_rows"),
            F.expr("sum(n_correct) / sum(support) AS accuracy"),
            *(F.expr(f"avg({name}) AS {name}_macro") for name in metric_names),
            *(
                F.expr(f"sum({name} * support) / sum(support) AS {name}_weighted")
                for name in metric_names
            ),
        )
    )


def evaluate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute accuracy, and macro and support-weighted precision, recall and F1, for each evaluation."""
    return compute_average_scores(count_class_outcomes(df, keys), keys)


def build_classification_report(
    df: DataFrame, keys: Sequence[str], classes: Sequence[str]
) -> DataFrame:
    """Build a report with one ``line`` per observed class, plus ``accuracy``, ``macro avg`` and ``weighted avg``."""
    counts_df = count_class_outcomes(df, keys)
    per_class_df = with_class_scores(counts_df).select(
        *keys,
        decode_label("label", classes).alias("line"),
        "precision",
        "recall",
        "f1",
        "support",
    )
    summary_df = compute_average_scores(counts_df, keys).selectExpr(
        *keys,
        """stack(3, 'accuracy', double(NULL), double(NULL), accuracy,
                    'macro avg', precision_macro, recall_macro, f1_macro,
                    'weighted avg', precision_weighted, recall_weighted, f1_weighted)
           AS (line, precision, recall, f1)""",
        "n_rows AS support",
    )
    return per_class_df.unionByName(summary_df)


def summarize_folds(
    fold_scores_df: DataFrame, keys: Sequence[str], weighted: bool = False
) -> DataFrame:
    """Compute the ``mean`` and sample ``sd`` of each ``metric`` across folds, optionally including weighted scores."""
    metric_names = MACRO_SCORES + WEIGHTED_SCORES if weighted else MACRO_SCORES
    return (
        fold_scores_df.unpivot(list(keys), list(metric_names), "metric", "score")
        .groupBy(*keys, "metric")
        .agg(
            F.expr("int(count(*)) AS n_folds"),
            F.expr("avg(score) AS mean"),
            F.expr("stddev(score) AS sd"),
        )
    )


def format_fold_summaries(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Format each evaluation from ``summarize_folds`` as a plain ``text`` table and a ``latex_row``."""
    metric_names = MACRO_SCORES + WEIGHTED_SCORES
    line = F.concat_ws(
        "    ",
        F.concat(F.rpad("metric", 25, " "), scores.format_fixed("mean")),
        scores.format_fixed("sd"),
    )
    cell = F.concat_ws(
        r"\pm", scores.format_fixed("mean", 3), scores.format_fixed("sd", 3)
    )
    entry = F.struct(
        F.array_position(F.lit(list(metric_names)), F.col("metric")),
        line.alias("line"),
        cell.alias("cell"),
    )
    return (
        summary.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(
            *keys,
            F.array_join("entries.line", "\n").alias("text"),
            F.concat(F.array_join("entries.cell", " & "), F.lit(r" \\")).alias(
                "latex_row"
            ),
        )
    )


def compare_models(df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute metrics per model from rows with the true ``class`` and one ``<model>_class`` column per model.

    ``n_only_correct`` counts the rows that only that model classifies correctly.
    """
    n_correct_sql = " + ".join(f"int(class = {model}_class)" for model in models)
    stack_args = ", ".join(f"'{model}', {model}_class" for model in models)
    long_df = df.selectExpr(
        "class AS label",
        f"{n_correct_sql} = 1 AS one_is_right",
        f"stack({len(models)}, {stack_args}) AS (model, predicted)",
    )
    counts_df = (
        count_class_outcomes(long_df, ["model", "one_is_right"])
        .selectExpr(
            "*",
            "sum(if(one_is_right, n_correct, 0)) OVER (PARTITION BY model) AS n_only_correct",
        )
        .groupBy("model", "n_only_correct", "label")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("support", "n_predicted", "n_correct")
            )
        )
    )
    scores_df = compute_average_scores(counts_df, ["model", "n_only_correct"])
    return scores_df.select(
        "model", "n_rows", *MACRO_SCORES, *WEIGHTED_SCORES, "n_only_correct"
    )
