"""Test raking against a reference implementation, and the sampling based on its probabilities."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from callgram.errors import DataQualityError
from callgram.execution import create_local_df
from callgram.llm import mixing, queries
from callgram.llm.mixing import TargetMarginal, MissedTargetWarning, MixtureSampler
from tests import plain
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    make_edge_case_documents_df,
)

SIZES = np.array([[[900, 300], [200, 100]], [[100, 150], [250, 50]]])
TARGETS = ([0.5, 0.5], [0.6, 0.4], [0.7, 0.3])
MARGINS = [
    TargetMarginal(name, dict(zip("01", shares)))
    for name, shares in zip(("source", "lang", "topic"), TARGETS)
]


@pytest.fixture(scope="module")
def corpus(spark):
    cells = [
        tuple(map(str, cell)) for cell, n in np.ndenumerate(SIZES) for _ in range(n)
    ]
    rows = [
        (i, "two words", lang, source, topic)
        for i, (source, lang, topic) in enumerate(cells)
    ]
    return create_local_df(spark, rows, f"{DOCUMENT_SCHEMA}, topic STRING")


def test_probabilities_and_sample_counts_match_reference_raking(corpus):
    fitted = SIZES.astype(float)
    for _ in range(200):
        for axis, shares in enumerate(TARGETS):
            view = np.moveaxis(fitted, axis, 0)
            view *= (0.25 * SIZES.sum() * np.array(shares) / view.sum(axis=(1, 2)))[
                :, None, None
            ]
    decisions_df = MixtureSampler(MARGINS, budget=0.25).decide(corpus)
    cells = (
        decisions_df.groupBy("source", "lang", "topic", "probability")
        .agg(F.count_if("kept"))
        .collect()
    )
    assert len(cells) == SIZES.size
    for *cell, probability, n_sampled in cells:
        cell = tuple(map(int, cell))
        assert probability == pytest.approx(fitted[cell] / SIZES[cell], abs=1e-3)
        assert abs(n_sampled - fitted[cell]) < 4 * np.sqrt(fitted[cell])


@pytest.mark.filterwarnings("ignore::callgram.llm.mixing.MissedTargetWarning")
def test_shuffle_join_matches_broadcast_join(corpus, monkeypatch):
    monkeypatch.setattr(mixing, "_SWEEPS_PER_JOB", 2)
    sampler = MixtureSampler(MARGINS, budget=0.25, max_sweeps=2)
    broadcast_result_df = sampler.sample(corpus)
    monkeypatch.setattr(mixing, "SMALL_CELLS_BYTES", 0)
    assert_same_rows(sampler.sample(corpus.repartition(3)), broadcast_result_df)


def test_undersized_category_is_fully_sampled_and_unlisted_category_is_excluded(corpus):
    sampler = MixtureSampler([TargetMarginal("source", exponent=0)], budget=0.8)
    expected = [
        ("source", "0", 3000, 1640.0, 1640.0),
        ("source", "1", 1100, 1640.0, 1100.0),
    ]
    assert_same_rows(sampler.report(corpus), expected)
    with pytest.warns(MissedTargetWarning):
        sampled_df = replace(
            sampler, margins=[TargetMarginal("source", {"1": 3, "absent": 1})]
        ).sample(corpus)
    assert_same_rows(sampled_df, corpus.filter("source = '1'"))


def test_full_budget_samples_all_edge_case_rows(spark):
    docs = make_edge_case_documents_df(spark)
    sampler = MixtureSampler(
        [TargetMarginal(name) for name in ("source", "lang", "topic")], budget=1
    )
    assert_same_rows(sampler.sample(docs), docs)
    assert sampler.sample(make_documents_df(spark, [None, ""])).isEmpty()


def test_conflicting_marginals_warn_or_raise_in_strict_mode(corpus):
    correlated_df = corpus.filter("source = lang")
    sampler = MixtureSampler(
        [
            TargetMarginal("source", {"0": 4, "1": 1}),
            TargetMarginal("lang", {"0": 1, "1": 4}),
        ],
        budget=0.1,
    )
    with pytest.warns(MissedTargetWarning, match="300.00%"):
        assert_same_rows(
            sampler.decide(correlated_df)
            .select("target_error", "targets_met")
            .distinct(),
            [(3.0, False)],
        )
    with pytest.raises(DataQualityError, match="misses its target"):
        replace(sampler, strict=True).sample(correlated_df)


def test_learned_topics_cluster_by_subject_not_language(spark):
    def make_text(seed, subject, lang):
        rng = random.Random(seed)
        common_words = [f"{lang}{i}" for i in rng.sample(range(90), 80)]
        return " ".join(
            common_words
            + [f"subject{subject}term{i}" for i in rng.sample(range(60), 40)]
        )

    rows = [
        (i, make_text(i, i % 3, lang), lang, "web")
        for i, lang in enumerate(["en", "de"] * 150)
    ]
    sampler = MixtureSampler([TargetMarginal("topic", exponent=0)], n_topics=3)
    docs = create_local_df(spark, rows, DOCUMENT_SCHEMA)
    decisions = sampler.decide(docs).collect()
    assert (
        len({row.topic for row in decisions})
        == len({(row.doc_id % 3, row.topic) for row in decisions})
        == 3
    )
    assert_same_rows(sampler.decide(docs.repartition(5)), decisions)


def reference_raking(token_counts, exponents, budget):
    """Compute each cell's sampling probability from the per-cell token counts."""
    weights = dict.fromkeys(token_counts, budget)
    for _ in range(300):
        for axis, exponent in enumerate(exponents):
            available, expected = Counter(), Counter()
            for cell, n in token_counts.items():
                available[cell[axis]] += n
                expected[cell[axis]] += n * min(weights[cell], 1)
            scale = (
                budget
                * available.total()
                / sum(n**exponent for n in available.values())
            )
            for cell in token_counts:
                weights[cell] *= (
                    scale * available[cell[axis]] ** exponent / expected[cell[axis]]
                )
    return {cell: min(weight, 1) for cell, weight in weights.items()}


def test_query_matches_reference_raking_with_capped_probabilities(spark, small_dir):
    decisions = queries.source_mixture(spark, small_dir).collect()
    word_counts = {
        row["doc_id"]: len((row["text"] or "").encode().split())
        for row in plain.read(small_dir, "documents")
    }
    assert (
        len(decisions) == len(word_counts)
        and {row.doc_id: row.n_tokens for row in decisions} == word_counts
    )
    token_counts = Counter()
    for row in decisions:
        token_counts[row.source, row.lang, row.topic] += row.n_tokens
    expected = reference_raking(token_counts, (0.5, 0.7, 0.9), 0.6)
    assert {
        (row.source, row.lang, row.topic): row.probability for row in decisions
    } == pytest.approx(expected, abs=2e-3)
    assert max(expected.values()) == 1 and all(row.targets_met for row in decisions)
    assert sum(row.n_tokens * row.probability for row in decisions) == pytest.approx(
        0.6 * token_counts.total(), rel=1e-4
    )
    assert max(Counter(row.topic for row in decisions).values()) < 0.3 * len(decisions)


def test_empty_input(spark):
    assert MixtureSampler().decide(make_documents_df(spark, [])).isEmpty()
