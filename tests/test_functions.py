"""Tests for column expressions against pure Python reference implementations. Edge-case strings are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callgram.execution import create_local_df
from callgram.functions import scores, text
from callgram.operators.cleaning import clean_sequences
from callgram.operators.vocabulary import Vocabulary, fit_vocabulary, with_counts
from tests.comparison import assert_same_rows


@given(
    sequences=st.lists(st.text(",,?_Zz \n\xa0AİΣ.", max_size=12), min_size=40),
    prefixes=st.sampled_from([("?", "_Z"), (".", "A "), ()]),
)
def test_clean_sequences_removes_mangled_names_before_lowercasing(
    spark, sequences, prefixes
):
    def build_expected_row(api):
        valid_calls = [call for call in api.split(",") if not call.startswith(prefixes)]
        cleaned_api = (
            ",".join(valid_calls).lower() if ",".join(valid_calls).strip() else None
        )
        return (
            cleaned_api,
            api.count(",") + 1 - len(valid_calls),
            len(valid_calls) if cleaned_api else 0,
        )

    df = create_local_df(spark, [(api,) for api in sequences], "api STRING")
    assert_same_rows(
        clean_sequences(df, prefixes), list(map(build_expected_row, sequences))
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("ngram_range", [(1, 1), (2, 3), (1, 4)])
def test_vocabulary_supports_custom_ngram_range_and_tokenizer(spark, ngram_range):
    sequences = ["a;B;a;b;a", "a", "", ";;", "a b;a", "b;a;b"] * 3

    def extract_ngrams(api):
        calls = api.lower().split(";")
        lengths = range(ngram_range[0], ngram_range[1] + 1)
        return [
            " ".join(calls[i : i + n])
            for n in lengths
            for i in range(len(calls) - n + 1)
        ]

    def tokenize(api):
        return F.split(api, ";")

    samples_df = create_local_df(
        spark, list(enumerate(sequences)), "sample_id INT, api STRING"
    ).coalesce(1)
    vocabulary = fit_vocabulary(samples_df, 5, ngram_range, tokenize)
    all_ngrams = [ngram for api in sequences for ngram in extract_ngrams(api)]
    assert list(vocabulary.terms) == sorted(
        sorted(set(all_ngrams), key=lambda t: (-all_ngrams.count(t), t))[:5]
    )
    for row in with_counts(samples_df, vocabulary, tokenize).collect():
        sample_ngrams = extract_ngrams(sequences[row.sample_id])
        assert list(zip(row.features, row.counts)) == [
            (i, sample_ngrams.count(t))
            for i, t in enumerate(vocabulary.terms)
            if t in sample_ngrams
        ]


def test_format_scores_rounds_half_to_even_without_thousands_separator(spark):
    values = [0.03125, 0.09375, 0.00015, 0.99995, 1e-300, 12345.5, 0.0]
    formatted = spark.range(1).select(scores.format_scores(F.lit(values))).first()[0]
    assert formatted == ", ".join(f"{value:.4f}" for value in values)


def test_white_space_matches_unicode_property():
    separators = {"\x1c", "\x1d", "\x1e", "\x1f"}
    assert (
        set(text.WHITE_SPACE)
        == {chr(code) for code in range(0x10000) if chr(code).isspace()} - separators
    )


def test_count_tokens_limits_peak_memory_on_large_batch():
    calls = pa.array([["a", "b"] * 100, None, [], ["b", "c"]] * 5_000)
    vocabulary = Vocabulary(("a", "a b", "b a", "c"))
    tracemalloc.start()
    try:
        result = vocabulary._count_tokens(calls)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 << 20
    assert result.field("features").to_pylist() == [[0, 1, 2], [], [], [3]] * 5_000
    assert result.field("counts").to_pylist() == [[100, 100, 99], [], [], [1]] * 5_000
