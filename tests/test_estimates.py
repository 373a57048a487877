"""Tests that sketch-based queries match the exact results within their stated error bounds."""

from collections import Counter

import pytest

from callgram.operators.vocabulary import approx_top_terms
from callgram.plans import features, preparation
from tests import plain
from tests.comparison import collect_sorted_rows


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_calls(spark, data_dir):
    lines = ((row["line"] or "").strip() for row in plain.read(data_dir, "trace_lines"))
    sequences = {
        "imports": [
            row["api"]
            for row in plain.read(data_dir, "import_lists")
            if row["api"] is not None
        ],
        "traces": [line.replace(" ", ",") for line in lines if line],
    }
    sequences["all"] = sequences["imports"] + sequences["traces"]
    for source, n_tokens, distinct_calls in collect_sorted_rows(
        preparation.approx_distinct_calls(spark, data_dir)
    ):
        calls = [
            call.strip().lower()
            for api in sequences.pop(source)
            for call in api.split(",")
        ]
        assert (n_tokens, distinct_calls) == (
            len(calls),
            pytest.approx(len(set(calls)), rel=0.05),
        )
    assert not sequences


def test_approx_length_limits(spark, data_dir):
    corpus = [
        row
        for row in plain.read(data_dir, "corpus")
        if None not in (row["api"], row["class"])
    ]
    limits = collect_sorted_rows(features.approx_length_limits(spark, data_dir))
    assert {row[0] for row in limits} == {row["class"] for row in corpus}
    for class_name, n_rows, lower, upper in limits:
        lengths = sorted(
            row["api"].count(",") + 1 for row in corpus if row["class"] == class_name
        )
        assert n_rows == len(lengths)
        for p, limit in ((0.05, lower), (0.95, upper)):
            assert limit in [
                n
                for rank, n in enumerate(lengths, 1)
                if abs(rank - p * n_rows) <= 0.002 * n_rows + 1
            ]


def assert_close_to_top(
    result_df, exact_counts: Counter, size: int, relative_error: float
):
    actual = sorted(collect_sorted_rows(result_df.select("feature", "term", "n")))
    tolerance = relative_error * exact_counts.total()
    terms = [term for _, term, _ in actual]
    assert [row[0] for row in actual] == list(range(min(size, len(exact_counts))))
    assert terms == sorted(set(terms))
    assert all(
        term in exact_counts and abs(n - exact_counts[term]) <= tolerance
        for _, term, n in actual
    )
    max_omitted_count = max(
        (exact_counts[term] for term in exact_counts.keys() - set(terms)), default=0
    )
    assert (
        max_omitted_count
        <= min((exact_counts[term] for term in terms), default=0) + 2 * tolerance
    )


def test_approx_vocabulary(spark, data_dir):
    exact_counts = Counter()
    for row in plain.read(data_dir, "corpus"):
        if None not in (row["api"], row["class"]):
            exact_counts.update(plain.terms(row["api"]))
    assert_close_to_top(
        features.approx_vocabulary(spark, data_dir), exact_counts, 1_000, 1e-5
    )


def test_approx_top_terms_with_long_tail_exceeding_sketch_capacity(spark):
    samples_df = spark.range(0, 30_000, 1, 6).selectExpr(
        "concat('rare', id, ',common', int(log2(id + 1))) AS api"
    )
    exact_counts = Counter(
        term for (api,) in samples_df.collect() for term in plain.terms(api)
    )
    assert_close_to_top(
        approx_top_terms(samples_df, size=10, error=1e-3), exact_counts, 10, 1e-3
    )
