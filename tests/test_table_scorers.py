"""Shapley, rule and counterfactual explanations of black-box classifiers exposed as table scorers."""

from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from callgram.execution import create_local_df
from callgram.functions.vectors import to_vector
from callgram.models.bundle import SAMPLE_COLUMNS
from callgram.models.counts import perturb_row
from callgram.models.network import softmax
from callgram.models.scorers import TableScorer
from callgram.operators.vocabulary import Vocabulary
from tests import plain

CLASSES = ("a", "b", "c")
VOCABULARY = Vocabulary(tuple("pqrstuv"))
WEIGHTS = np.random.default_rng(4).normal(size=(7, 3))
COUNTS = np.random.default_rng(5).integers(4, size=(48, 7)) * [1, 1, 1, 1, 1, 1, 0]


def logits(counts):
    return np.sqrt(counts) @ WEIGHTS


def log_odds(scores, label):
    return scores[..., label] - np.logaddexp.reduce(
        np.delete(scores, label, axis=-1), axis=-1
    )


def score_by_join(rows):
    """Compute ``logits`` as user code might: with a join, a shuffle and column names the explainers also use."""
    weights_df = create_local_df(
        rows.sparkSession,
        list(enumerate(WEIGHTS.tolist())),
        "feature INT, label ARRAY<DOUBLE>",
    )
    exploded_df = rows.selectExpr(
        "*", "inline_outer(arrays_zip(features, counts)) AS (feature, trial)"
    )
    sums = (F.expr(f"coalesce(sum(sqrt(trial) * label[{i}]), 0)") for i in range(3))
    return (
        exploded_df.join(weights_df, "feature", "left")
        .groupBy(*rows.columns)
        .agg(F.array(*sums).alias("scores"))
    )


JOIN_SCORER = TableScorer(score_by_join, CLASSES, VOCABULARY, fingerprint="joined")


@pytest.fixture(scope="module")
def samples(spark):
    """Return samples labelled with the predictions of ``JOIN_SCORER``, with every fourth row held out."""
    rows = [
        (
            i,
            CLASSES[logits(row).argmax()],
            np.flatnonzero(row).tolist(),
            row[row > 0].tolist(),
            i % 4 == 0,
        )
        for i, row in enumerate(COUNTS)
    ]
    return create_local_df(spark, rows, SAMPLE_COLUMNS)


def exact_shapley_values(value_fn, row, background):
    """Compute Shapley values by enumerating all coalitions, averaging each one's value over the background rows."""

    def coalition_value(coalition):
        return value_fn(
            np.where(np.isin(range(len(row)), list(coalition)), row, background)
        ).mean()

    return plain.shapley_values(coalition_value, len(row))


def relative_error(phi, exact):
    return np.linalg.norm(phi - exact) / (np.linalg.norm(exact) or 1)


def test_to_vector_accepts_concatenated_arrays(spark):
    exprs = (
        "concat(array(id), array(id + 2)) AS features",
        "concat(array(id + 5), array(id + 7)) AS counts",
    )
    assert spark.range(1).selectExpr(*exprs).select(to_vector(4)).first()[
        0
    ] == Vectors.sparse(4, [0, 2], [5, 7])


def reference_naive_bayes(data_dir):
    """Score the labelled rows with multinomial naive Bayes and return a ``plain.ScoredCorpus``-like object."""
    rows = [
        row
        for row in plain.read(data_dir, "corpus")
        if None not in (row["api"], row["class"])
    ]
    term_counts = sum((plain.terms(row["api"]) for row in rows), Counter())
    terms = sorted(
        sorted(term_counts, key=lambda term: (-term_counts[term], term))[:1_000]
    )
    ids, classes, held_out = (
        np.array([row[name] for row in rows])
        for name in ("sample_id", "class", "held_out")
    )
    counts = np.array([plain.counts(row["api"], terms) for row in rows])
    class_names = np.unique(classes)
    train_masks = (classes == class_names[:, None]) & ~held_out
    sizes = train_masks.sum(axis=1) + 1
    totals = train_masks @ counts + 1

    def score(values):
        return values @ np.log(totals / totals.sum(axis=1, keepdims=True)).T + np.log(
            sizes / sizes.sum()
        )

    predicted = class_names[score(counts).argmax(axis=1)]
    return SimpleNamespace(
        score=score,
        names=class_names.tolist(),
        model={"terms": terms},
        row=lambda sample_id: counts[ids == sample_id][0],
        training=counts[~held_out],
        training_predicted=predicted[~held_out],
        held_out_ids=sorted(ids[held_out]),
        correct=dict(
            zip(
                *(
                    column[held_out & (classes == predicted)].tolist()
                    for column in (ids, classes)
                )
            )
        ),
    )


def sample_shapley_values(value_fn, row, n_permutations=400):
    """Estimate Shapley values against a zero baseline, sampling far more permutations than the library does."""
    nonzero_features = np.flatnonzero(row)
    phi = np.zeros(len(row))
    rng = np.random.default_rng(0)
    for _ in range(n_permutations // 2):
        permutation = rng.permutation(nonzero_features)
        for order in (permutation, permutation[::-1]):
            coalition_rows = np.zeros((len(order) + 1, len(row)))
            coalition_rows[:, order] = (
                np.tri(len(order) + 1, len(order), -1) * row[order]
            )
            phi[order] += np.diff(value_fn(coalition_rows)) / n_permutations
    return phi


def compute_rival_margins(scores, label, margin):
    scores = scores if margin.raw else softmax(scores)
    return np.delete(scores, label, axis=1).max(axis=1) - scores[:, label]


def assert_counterfactual_is_minimal(
    score_fn, counts, features, new_counts, margin, cf_margin
):
    label = score_fn(counts).argmax()
    perturbed = counts.copy()
    perturbed[features] = new_counts
    assert (
        margin.lead
        < cf_margin
        == pytest.approx(
            compute_rival_margins(score_fn(perturbed[None]), label, margin)[0]
        )
    )
    assert (
        compute_rival_margins(
            score_fn(perturb_row(perturbed, features, counts[features])), label, margin
        )
        <= margin.lead
    ).all()


def estimate_precision_and_coverage(
    score_fn, train_counts, terms, predicates, label, n_samples=20_000
):
    """Return a rule's estimated precision and exact coverage, sampling far more perturbed rows than the library."""
    rng = np.random.default_rng(0)
    satisfied = np.ones(train_counts.shape, bool)
    for term, op, threshold in (predicate.rsplit(" ", 2) for predicate in predicates):
        satisfied[:, terms.index(term)] &= (
            train_counts[:, terms.index(term)] > float(threshold)
        ) == (op == ">")
    row_indices = rng.integers(len(train_counts), size=n_samples)
    rows = train_counts[row_indices]
    for feature in np.flatnonzero(~satisfied.all(axis=0)):
        violated = ~satisfied[row_indices, feature]
        rows[violated, feature] = rng.choice(
            train_counts[satisfied[:, feature], feature], violated.sum()
        )
    return np.mean(score_fn(rows).argmax(axis=1) == label), satisfied.all(axis=1).mean()
