"""Compile tree models to Catalyst expressions to score batch and streaming DataFrames without Python workers.

Each tree compiles to a nested ``CASE`` expression that returns a leaf index. The output for a class sums the scores
of the selected leaves, skipping trees whose scores for that class are all zero.
"""

import json

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgram.errors import TooLargeError
from callgram.functions.expressions import eval_once
from callgram.functions.scores import argmax, softmax
from callgram.functions.vectors import sparse_counts, to_vector
from callgram.models.classifier import Classifier
from callgram.models.trees import TreeEnsemble, TreeGroups
from callgram.operators.features import decode_label
from callgram.operators.vocabulary import with_vector

# Limit the expression size: it is part of the query plan, which the driver analyses and sends to every task.
MAX_COMPILED_NODES = 100_000


def _leaf_sql(ensemble: TreeEnsemble, node: int) -> str:
    """Build SQL for the leaf index that counts ``x`` reach from ``node``, using one ``CASE`` per low-branch chain."""
    branches = []
    while ensemble.children[node, 0] != node:
        low, high = ensemble.children[node]
        branches.append(
            f"WHEN x[{ensemble.feature[node]}] > {ensemble.threshold[node].item()!r}D THEN {_leaf_sql(ensemble, high)}"
        )
        node = low
    return f"CASE {' '.join(branches)} ELSE {node} END" if branches else str(node)


def _sum_sql(terms: list[str]) -> str:
    """Build a balanced SQL sum so that the expression tree stays shallow with many terms."""
    if len(terms) <= 64:
        return " + ".join(terms) or "0D"
    return f"({_sum_sql(terms[: len(terms) // 2])}) + ({_sum_sql(terms[len(terms) // 2 :])})"


def compile_trees(ensemble: TreeEnsemble, dense_counts: Column) -> Column:
    """Compile an ensemble to an expression that maps a dense array of feature counts to one output per class."""
    leaves_sql = ", ".join(_leaf_sql(ensemble, root) for root in ensemble.roots)
    trees_by_class = map(
        np.flatnonzero, np.logical_or.reduceat(ensemble.scores != 0, ensemble.roots).T
    )
    sums = (
        _sum_sql([f"s[{label}][leaf[{tree}]]" for tree in trees])
        for label, trees in enumerate(trees_by_class)
    )
    outputs_sql = ", ".join(f"({total}) / {ensemble.divisor}" for total in sums)
    scores = F.from_json(
        F.lit(json.dumps([ensemble.scores.T.tolist()])), "ARRAY<ARRAY<ARRAY<DOUBLE>>>"
    )
    # Use a lambda so that Spark interprets the conditions. Codegen would exceed the JVM method size limit.
    lambda_expr = F.expr(
        f"(x, s) -> transform(array(array({leaves_sql})), leaf -> array({outputs_sql}))[0]"
    )
    return F.get(
        F.call_function("zip_with", F.array(dense_counts), scores, lambda_expr), 0
    )


def _get_ensemble(model: Classifier) -> TreeEnsemble:
    if not isinstance(model.estimator, TreeGroups):
        raise ValueError(
            f"Only tree models can be compiled, and '{model.kind}' is none."
        )
    first_group, *other_groups = model.estimator.groups
    if other_groups or len(first_group.value.feature) > MAX_COMPILED_NODES:
        raise TooLargeError(
            f"Only one group of up to {MAX_COMPILED_NODES:,} nodes is compiled; use score_counts."
        )
    return first_group.value


def score_compiled(rows: DataFrame, model: Classifier) -> DataFrame:
    """Score rows entirely in the JVM, matching ``score_sequences`` if ``api`` is present, else ``score_counts``."""
    ensemble = _get_ensemble(model)
    if "api" in rows.columns:
        counts_df = with_vector(rows, model.vocabulary, output="_vector").drop("api")
        counts_df = counts_df.select("*", *sparse_counts("_vector"))
    else:
        counts_df = rows.withColumn("_vector", to_vector(model.width))
    scored_df = counts_df.select(
        "*",
        eval_once(compile_trees(ensemble, vector_to_array(F.col("_vector")))).alias(
            "outputs"
        ),
    )
    probabilities = F.col("outputs") if model.kind == "forest" else softmax("outputs")
    predicted = decode_label(argmax("probabilities"), model.classes)
    return (
        scored_df.withColumn("probabilities", probabilities)
        .withColumn("predicted", predicted)
        .drop("_vector")
    )
