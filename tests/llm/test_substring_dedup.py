"""Test depth-limited suffix sorting and substring deduplication against brute-force sliding-window counts."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callgram.llm import queries
from callgram.llm.buffers import lengths_to_offsets
from callgram.llm.substring_dedup import remove_repeats, find_repeated_passages
from callgram.llm.suffix_sort import hash_words, sort_suffixes
from tests import plain
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)


def reference_substring_dedup(rows, width):
    """Yield each row's ID, size in bytes, removed spans and remaining bytes."""
    texts = [(row["text"] or "").encode() for row in rows]
    window_counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    for row, text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                duplicate_mask[i : i + width] = True
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield row["doc_id"], len(text), spans, np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def reference_duplicate_word_masks(rows, width):
    """Yield a mask for each row marking the words covered by a repeated n-gram of ``width`` words."""
    texts = [tuple((row["text"] or "").encode().split()) for row in rows]
    ngram_counts = Counter(
        words[i : i + width] for words in texts for i in range(len(words) - width + 1)
    )
    for words in texts:
        duplicate_mask = np.zeros(len(words), bool)
        for i in range(len(words) - width + 1):
            if ngram_counts[words[i : i + width]] > 1:
                duplicate_mask[i : i + width] = True
        yield duplicate_mask


@settings(max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=30, max_size=200),
    st.integers(1, 30),
)
def test_suffixes_are_sorted_only_up_to_depth(values, depth):
    data = bytes(values * 2)
    expected = sorted(range(len(data) - depth + 1), key=lambda i: data[i : i + depth])
    order, tied = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(expected)), depth
    )
    windows = [data[i : i + depth] for i in expected]
    assert (order.tolist(), tied.tolist()) == (
        expected,
        [a == b for a, b in zip([None, *windows], windows)],
    )


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(
            st.text("ab\0é \t\r\x0b\x1c", max_size=30).map(str.encode), max_size=5
        ),
        max_size=3,
    )
)
def test_word_hashes_are_consistent_and_collision_free_across_batches(batches):
    pairs = set()
    for texts in batches:
        hashes, offsets = hash_words(
            np.frombuffer(b"".join(texts), np.uint8),
            lengths_to_offsets(list(map(len, texts))),
        )
        assert np.diff(offsets).tolist() == [len(text.split()) for text in texts]
        pairs.update(
            zip((word for text in texts for word in text.split()), hashes.tolist())
        )
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


def test_query_matches_brute_force(spark, tiny_dir):
    rows = plain.read(tiny_dir, "documents")
    duplicate_word_counts = (
        int(mask.sum()) for mask in reference_duplicate_word_masks(rows, 51)
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
            n,
            bool(spans or n),
        )
        for (doc_id, n_bytes, spans, remaining), n in zip(
            reference_substring_dedup(rows, 400), duplicate_word_counts
        )
    ]
    assert_same_rows(queries.repeated_substrings(spark, tiny_dir), expected)


def test_finds_passages_at_word_threshold_regardless_of_word_length_or_whitespace(
    spark,
):
    short_words = [f"w{i}" for i in range(101)]
    texts = [
        f"{generate_text(5, 9)} {' '.join(short_words[:51])} end",
        "\n\t".join(short_words[:51]),
    ]
    texts += [f"{marker} {' '.join(short_words[51:])} {marker}" for marker in "xy"]
    docs = make_edge_case_documents_df(spark).union(
        make_documents_df(spark, dict(enumerate(texts, 200)))
    )
    rows = docs.collect()
    expected = [
        (
            row.doc_id,
            np.flatnonzero(np.diff(mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist(),
        )
        for row, mask in dict(
            zip(rows, reference_duplicate_word_masks(rows, 51))
        ).items()
        if mask.any()
    ]
    assert [(200, [[9, 60]]), (201, [[0, 51]])] == [
        row for row in expected if row[0] >= 200
    ]
    assert_same_rows(
        find_repeated_passages(docs).select("doc.doc_id", "spans"), expected
    )


def test_edge_case_rows_and_repeats_at_threshold_match_reference(spark):
    passage = generate_text(7).encode("ascii", "ignore").decode()
    texts = [
        f"é{passage[:399]}1",
        f"©{passage[:399]}2",
        f"x{passage[-399:]}",
        f"y{passage[-399:]}",
    ]
    texts += ["q" * 400, "r" * 401]
    docs = make_edge_case_documents_df(spark).union(
        make_documents_df(spark, dict(enumerate(texts, 200)))
    )
    assert_same_rows(
        remove_repeats(docs), list(reference_substring_dedup(docs.collect(), 400))
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_skewed_buckets_sorted_in_slices_match_reference(spark):
    phrase = "a phrase that all share"
    texts = (
        [
            f"{generate_text(i % 45, 6)}{phrase}{generate_text(i % 40, 6)}"
            for i in range(50)
        ]
        + [generate_text(1, 12)] * 30
        + ["abc" * 90]
    )
    docs = make_documents_df(spark, texts)
    assert_same_rows(
        remove_repeats(docs, 32, sort_bytes=512),
        list(reference_substring_dedup(docs.collect(), 32)),
    )


def test_empty_input(spark):
    assert (
        remove_repeats(make_documents_df(spark, [])).isEmpty()
        and find_repeated_passages(make_documents_df(spark, [])).isEmpty()
    )
