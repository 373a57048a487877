"""Test the label model on votes with known accuracies, and the scorer against held-out labels."""

import math
from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pytest
import regex
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from callgram.execution import create_local_df
from callgram.llm import queries
from callgram.llm.quality_classifier import (
    ABSTAIN,
    BAD,
    GOOD,
    N_FEATURES,
    LabelModel,
    fit_quality,
)
from callgram.llm.tables import read_documents, read_labels
from tests import plain
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def classifier(spark, small_dir):
    return fit_quality(read_documents(spark, small_dir), max_training_docs=600)


def test_em_recovers_accuracies_and_overrides_low_accuracy_majority(spark):
    rng = np.random.default_rng(1)
    accuracies = np.array([0.97, 0.9, 0.6, 0.6, 0.75])
    is_good = rng.random((50_000, 1)) < 0.7
    votes = np.where(is_good == (rng.random((50_000, 5)) < accuracies), GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015) and model.prior[
        1
    ] == pytest.approx(0.7, abs=0.01)
    conflicting_votes_df = create_local_df(
        spark, [([BAD, ABSTAIN, GOOD, GOOD, ABSTAIN],)], "votes ARRAY<INT>"
    )
    odds = 0.7 / 0.3 * 0.03 / 0.97 * 1.5**2
    assert conflicting_votes_df.select(model.posterior(F.col("votes"))).first()[
        0
    ] == pytest.approx(odds / (1 + odds), abs=0.04)


def test_em_on_vote_patterns_matches_per_document_em():
    rng = np.random.default_rng(2)
    votes = np.where(
        (rng.random((200, 1)) < 0.6) == (rng.random((200, 4)) < 0.85), GOOD, BAD
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    rows = votes.tolist()
    p_good = [(1 + np.sign(row.count(GOOD) - row.count(BAD))) / 2 for row in rows]
    for _ in range(80):
        posteriors = [[1 - p for p in p_good], p_good]
        prior = [(sum(weights) + 1) / (len(rows) + 2) for weights in posteriors]
        vote_probs = np.ones((2, 4, 3))
        for label, weights in enumerate(posteriors):
            for row, weight in zip(rows, weights):
                vote_probs[label, range(4), row] += weight
            vote_probs[label] /= sum(weights) + 3
        joint = [
            [
                prior[label] * math.prod(vote_probs[label, range(4), row])
                for label in (0, 1)
            ]
            for row in rows
        ]
        p_good = [pair[1] / sum(pair) for pair in joint]
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.chances == pytest.approx(
        vote_probs, abs=1e-6
    ) and model.prior == pytest.approx(prior, abs=1e-6)


def test_query_scores_match_reference_sum_over_hashed_tokens(
    spark, classifier, tiny_dir, monkeypatch
):
    feature_index = cache(HashingTF(numFeatures=N_FEATURES).indexOf)
    weights = classifier.scorer.coefficients.toArray()

    def reference_score(text):
        tokens = regex.findall(r"\p{L}+|\p{N}+|[^ \t-\r\p{L}\p{N}]+", text)
        counts = Counter(
            map(
                feature_index,
                tokens + ["same again" for a, b in pairwise(tokens) if a == b],
            )
        )
        weighted_sum = sum(weights[i] * n for i, n in counts.items()) / math.hypot(
            *counts.values()
        )
        return 1 / (1 + math.exp(-classifier.scorer.intercept - weighted_sum))

    monkeypatch.setattr(queries, "fit_quality", lambda docs: classifier)
    scores = dict(
        queries.quality_scores(spark, tiny_dir).select("doc_id", "score").collect()
    )
    rows = plain.read(tiny_dir, "documents")
    assert scores.keys() == {row["doc_id"] for row in rows}
    for row in [row for row in rows if row["n_chars"] < 1_000][:25]:
        assert scores[row["doc_id"]] == pytest.approx(reference_score(row["text"]))


def test_scorer_agrees_with_held_out_labels(spark, classifier, medium_dir):
    labels = read_labels(spark, medium_dir).filter("doc_id < 3000")
    scored_df = classifier.classify(
        read_documents(spark, medium_dir).join(labels, "doc_id")
    ).join(labels, "doc_id")
    keep_rates = dict(
        scored_df.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_scores_edge_case_rows(spark, classifier):
    docs = make_edge_case_documents_df(spark)
    rows = classifier.classify(docs).collect()
    assert len(rows) == docs.count() and all(
        0 <= row.score <= 1 and row.kept == (row.score >= 0.5) for row in rows
    )
    scores = {row.doc_id: row.score for row in rows}
    assert (
        scores[0] == scores[1] == scores[2] == 0
        and scores[EDGE_CASE_TEXTS.index("ha " * 700)] < 0.5 < scores[None]
    )


def test_trains_on_edge_case_rows(spark):
    assert (
        fit_quality(make_edge_case_documents_df(spark))
        .classify(make_documents_df(spark, [generate_text(1)]))
        .first()
        .kept
    )


def test_empty_input(spark):
    untrained_model = fit_quality(make_documents_df(spark, []))
    assert untrained_model.classify(make_documents_df(spark, [])).isEmpty()
    assert (
        untrained_model.classify(make_documents_df(spark, ["text"])).first().score
        == 0.5
    )
