"""Reports on stored anchors and counterfactuals: missing explanations, errors and term usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgram.explain.rules import THRESHOLDS
from callgram.functions.expressions import typed_literal

EXPLANATION_KINDS = (*THRESHOLDS, "counterfactual")

ERROR_MESSAGES = {
    "malformed": "The file is not a complete document of the expected form.",
    "not_found": "The solver found no explanation.",
    "unknown_term": "The rule names a term that the model does not have.",
    "no_input": "The model or the sample is no longer available.",
    "bad_shape": "The file does not hold exactly one full vector, score list and class.",
    "class_mismatch": "The rounded counterfactual is not predicted as the claimed class.",
    "proba_mismatch": "The rounded counterfactual does not have the claimed probabilities.",
    "no_change": "No count changes once the counterfactual is rounded.",
}


def find_missing_explanations(predictions: DataFrame, files: DataFrame) -> DataFrame:
    """Return the explanation kinds with no stored file for each correctly predicted held-out sample."""
    join_keys = ["model", "kind", "sample_id"]
    kinds = F.explode(typed_literal(EXPLANATION_KINDS, "ARRAY<STRING>")).alias("kind")
    expected = predictions.filter("held_out AND predicted = class").select(
        "model", kinds, "sample_id", "class"
    )
    return expected.join(files.select(*join_keys).distinct(), join_keys, "left_anti")


def build_error_entries(explanations: DataFrame) -> DataFrame:
    """Build an error log entry for each rendered anchor or validated counterfactual whose status is not ``ok``."""
    return explanations.filter("status <> 'ok'").select(
        "file_id",
        "model",
        "kind",
        "class",
        "sample_id",
        F.col("status").alias("error"),
        typed_literal(ERROR_MESSAGES, "MAP<STRING, STRING>")[F.col("status")].alias(
            "message"
        ),
        F.current_timestamp().alias("logged_at"),
    )


def count_term_usage(anchors: DataFrame, counterfactuals: DataFrame) -> DataFrame:
    """Count the valid rules that use each term and the valid counterfactuals that change it, per model and class."""
    rule_terms = (
        anchors.filter("status = 'ok'")
        .selectExpr(
            "model",
            "class",
            "predicates",
            "explode(array_distinct(predicates.term)) AS term",
        )
        .selectExpr(
            "* EXCEPT (predicates)",
            "exists(predicates, p -> p.term = term AND p.op IN ('>', '>=')) AS required",
        )
    )
    changed_terms = (
        counterfactuals.filter("status = 'ok'")
        .selectExpr("model", "class", "inline(changes)")
        .selectExpr("model", "class", "term", "new_count > old_count AS raised")
    )
    return (
        rule_terms.unionByName(changed_terms, allowMissingColumns=True)
        .groupBy("model", "class", "term")
        .agg(
            F.expr("count(required) AS n_rules"),
            F.expr("count_if(required) AS n_required"),
            F.expr("count_if(raised) AS n_raised"),
            F.expr("count_if(NOT raised) AS n_lowered"),
        )
        .selectExpr("*", "n_rules > 0 AND n_raised + n_lowered > 0 AS in_both")
    )
