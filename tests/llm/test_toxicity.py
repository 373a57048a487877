"""Test compression-distance toxicity scores against held-out labels and a reference. All toxic text is synthetic."""

import math
import random
import re
import zlib

import numpy as np
import pytest
import zstandard

from callgram.execution import create_local_df
from callgram.llm import queries
from callgram.llm.joins import sample_training_documents
from callgram.llm.tables import read_documents, read_labels
from callgram.llm.toxicity import fit_toxicity
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)

TOXIC_WORDS = ("zorkwad", "plonkhead", "grubwix", "snarvish")


def make_toxic_text(seed, n_words=120, abuse=TOXIC_WORDS):
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for position in rng.sample(range(n_words), 2 + n_words // 60):
        words[position] = rng.choice(abuse)
    return " ".join(words)


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(i) if i % 5 == 0 else generate_text(i) for i in range(400)
    ] + [None, ""]
    labels = [(i, int(i % 5 == 0)) for i in range(400)] + [
        (400, 0),
        (401, 1),
        (None, 1),
        (1, None),
        (5, 1),
        (999, 1),
    ]
    return fit_toxicity(make_documents_df(spark, texts), make_labels_df(spark, labels))


def test_classifies_unseen_texts_and_word_variants(spark, model):
    texts = [
        make_toxic_text(1_000),
        make_toxic_text(1_001, 20_000),
        make_toxic_text(1_002).upper(),
    ]
    texts += [make_toxic_text(1_003, abuse=("plonkheads!", "#zorkwads"))]
    texts += [
        generate_text(1_004),
        generate_text(1_005, 20_000),
        generate_text(1_006, 3),
    ]
    assert_same_rows(
        model.classify(make_documents_df(spark, texts)).drop("score"),
        [(i, int(i < 4)) for i in range(7)],
    )


def with_phrase(seed, is_toxic):
    """Generate text containing six fixed words, as a contiguous phrase if toxic and scattered otherwise."""
    rng = random.Random(seed)
    words = generate_text(seed).split()
    insult = "go and eat your own hat".split()
    for part in [" ".join(insult)] if is_toxic else insult:
        words.insert(rng.randrange(len(words)), part)
    return " ".join(words)


def unspaced(seed, is_toxic):
    """Generate CJK text without spaces containing five fixed characters, contiguous if toxic and scattered otherwise."""
    rng = random.Random(seed)
    insult = "吃你的帽子"
    characters = [chr(0x4E00 + rng.randrange(900)) for _ in range(200)]
    for part in [insult] if is_toxic else insult:
        characters.insert(rng.randrange(len(characters)), part)
    return "".join(characters)


@pytest.fixture(scope="module")
def phrase_model(spark):
    text_factories = (
        with_phrase,
        unspaced,
        lambda seed, is_toxic: (
            make_toxic_text(seed) if is_toxic else generate_text(seed)
        ),
    )
    texts = [text_factories[i % 3](i, i % 5 == 0) for i in range(1_200)]
    return fit_toxicity(
        make_documents_df(spark, texts),
        make_labels_df(spark, [(i, int(i % 5 == 0)) for i in range(1_200)]),
    )


@pytest.mark.parametrize("make", [with_phrase, unspaced])
def test_detects_toxic_phrases_of_benign_words_with_or_without_spaces(
    spark, phrase_model, make
):
    predictions = phrase_model.classify(
        make_documents_df(spark, [make(5_000 + i, i < 100) for i in range(200)])
    ).collect()
    assert sum(row.predicted for row in predictions if row.doc_id < 100) >= 97
    assert sum(row.predicted for row in predictions if row.doc_id >= 100) <= 1


def reference_score(model, text):
    """Compute the toxicity score by compressing each window separately, with a new compressor per dictionary."""
    compression_params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=5,
        search_log=4,
        hash_log=15,
        chain_log=15,
        window_log=19,
    )

    def get_compressed_sizes(windows, content):
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=compression_params)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=compression_params
        )
        return np.array(
            [
                len(compressor.compress(b" " + window + b" " + bytes(32)))
                for window in windows
            ]
        )

    data = re.sub(rb"[^a-z0-9\x80-\xff]+", b" ", text.lower().encode()).lstrip()
    word_windows = [
        word[i : i + 60] for word in data.split() for i in range(0, len(word), 60)
    ]
    sliding_windows = [data[i : i + 60] for i in range(0, max(len(data) - 30, 1), 30)]
    features = []
    for scale, windows in zip(model.scales, (word_windows, sliding_windows)):
        gains = get_compressed_sizes(
            windows, scale.dictionaries.ordinary
        ) - get_compressed_sizes(windows, scale.dictionaries.toxic)
        counts = [(gains >= threshold).sum() for threshold in scale.thresholds]
        features += [
            math.sqrt(100 * n / (len(windows) + scale.prior_windows)) for n in counts
        ]
        features += [math.log(1 + n) for n in counts]
    return 1 / (1 + math.exp(-model.bias - model.weights @ features))


def test_scores_match_reference(spark, phrase_model):
    texts = [
        make(7_000 + i, i % 2) for i in range(6) for make in (with_phrase, unspaced)
    ]
    texts += [
        make_toxic_text(7_100),
        "... Go, and EAT\nyour own hat!",
        "x" * 61,
        "y" * 90,
        *EDGE_CASE_TEXTS[3:7],
        *EDGE_CASE_TEXTS[8:11],
    ]
    scores = dict(
        phrase_model.classify(make_documents_df(spark, texts))
        .select("doc_id", "score")
        .collect()
    )
    assert [scores[i] for i in range(len(texts))] == pytest.approx(
        [reference_score(phrase_model, text) for text in texts]
    )


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs = make_edge_case_documents_df(spark)
    scores = model.classify(docs).collect()
    assert len(scores) == docs.count() and all(0 <= row.score < 0.5 for row in scores)
    assert [row.score for row in scores if row.doc_id in (0, 1, 2)] == [0, 0, 0]
    assert_same_rows(
        model.drop_toxic(
            docs.union(make_documents_df(spark, [make_toxic_text(1_000)]))
        ),
        docs,
    )


def test_held_out_accuracy_on_the_corpus(spark, medium_dir):
    rows = (
        queries.toxicity_scores(spark, medium_dir)
        .join(read_labels(spark, medium_dir), "doc_id", "left")
        .collect()
    )
    assert len(rows) == read_documents(spark, medium_dir).count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    pairs = [(row.toxic, row.predicted) for row in rows if row.held_out]
    assert pairs.count((1, 1)) > 0.85 * (pairs.count((1, 1)) + pairs.count((1, 0)))
    assert pairs.count((0, 1)) < 0.01 * pairs.count((0, 0))


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    docs = read_documents(spark, tiny_dir)
    labels = read_labels(spark, tiny_dir)
    flipped_labels = labels.withColumn(
        "toxic", (labels.toxic.cast("boolean") != queries.is_held_out()).cast("int")
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    first, second = (
        queries.toxicity_model(spark, docs, input_dir)
        for input_dir in (tiny_dir, str(tmp_path))
    )
    assert first.scales == second.scales and first.weights == pytest.approx(
        second.weights
    )


def test_training_sample_is_bounded_and_deterministic(spark):
    docs = make_documents_df(spark, [str(i) for i in range(500)])
    input_dfs = docs, docs.union(docs).repartition(3)
    first, second = (
        sample_training_documents(df, docs.select("doc_id"), 40, seed=1)
        for df in input_dfs
    )
    assert first.count() == 40
    assert_same_rows(first, second)


def test_predicts_non_toxic_without_training_data(spark):
    untrained_model = fit_toxicity(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert untrained_model.classify(make_documents_df(spark, [])).isEmpty()
    assert (
        untrained_model.classify(make_documents_df(spark, [make_toxic_text(1)]))
        .first()
        .predicted
        == 0
    )
