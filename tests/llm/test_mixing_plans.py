"""Test that mixing a corpus with few cells uses few, small query plans, since planning dominates its memory use."""

from dataclasses import replace

import numpy as np
import pytest

from callgram.execution import create_local_df
from callgram.llm import mixing, topics
from callgram.llm.mixing import TargetMarginal, MixtureSampler
from tests.comparison import assert_same_rows
from tests.llm.texts import DOCUMENT_SCHEMA

pytestmark = pytest.mark.filterwarnings(
    "ignore::callgram.llm.mixing.MissedTargetWarning"
)

MARGINS = [
    TargetMarginal("source", {"a": 1, "b": 1}),
    TargetMarginal("lang", exponent=0),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus where a nearly empty cell makes raking converge slowly; source ``c`` has no target share."""
    cells = [
        ("en", "a", 900),
        ("de", "a", 1),
        ("en", "b", 1),
        ("de", "b", 100),
        ("fr", "b", 40),
        ("fr", "c", 9),
    ]
    return create_local_df(
        spark,
        [(i, "word " * n, lang, source) for i, (lang, source, n) in enumerate(cells)],
        DOCUMENT_SCHEMA,
    )


def test_job_count_does_not_scale_with_sweeps(spark, docs):
    def count_jobs(max_sweeps):
        sc = spark.sparkContext
        job_group = f"{max_sweeps} sweeps"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            MixtureSampler(
                MARGINS, budget=0.1, tolerance=0, max_sweeps=max_sweeps
            ).report(docs).collect()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(32) <= count_jobs(8) + 1


def test_array_and_table_raking_give_same_probabilities_and_error(docs, monkeypatch):
    monkeypatch.setattr(mixing, "_SWEEPS_PER_JOB", 1)
    sampler = MixtureSampler(MARGINS, budget=0.3, max_sweeps=2)
    array_result_df = sampler.decide(docs)
    monkeypatch.setattr(mixing, "SMALL_CELLS_BYTES", 0)
    assert_same_rows(sampler.decide(docs), array_result_df)


def test_corpus_mean_includes_languages_beyond_max_languages(spark, monkeypatch):
    monkeypatch.setattr(topics, "MAX_LANGUAGES", 1)
    sketches = np.random.default_rng(1).integers(-200, 200, (5, topics.N_BUCKETS))
    rows = list(zip(sketches.tolist(), ["en", "en", "en", "de", "fr"]))
    model = topics.fit_topics(
        create_local_df(spark, rows, "sketch ARRAY<INT>, language STRING"), 2, 1
    )
    assert list(model.languages) == ["en"] and np.array_equal(
        model.languages["en"], sketches[:3].mean(axis=0)
    )
    assert np.array_equal(model.corpus_mean, sketches.mean(axis=0))


def test_small_input_plan_assigns_same_topics(spark):
    sketches = np.random.default_rng(2).integers(-200, 200, (60, topics.N_BUCKETS))
    sketches_df = create_local_df(
        spark,
        list(zip(sketches.tolist(), ["en", "de"] * 30)),
        "sketch ARRAY<INT>, language STRING",
    )
    model = topics.fit_topics(sketches_df, n_rounds=1)
    assert model.few_rows
    assert_same_rows(
        model.assign(sketches_df), replace(model, few_rows=False).assign(sketches_df)
    )
