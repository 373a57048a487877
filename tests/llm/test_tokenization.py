"""Test encoding and decoding against the sentencepiece library."""

import hashlib
import os
import random
import tracemalloc
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from callgram.execution import create_local_df
from callgram.llm import queries, tokenization
from callgram.llm.piece_model import NORMAL, SPACE_MARK, BacktrackingEncoder, PieceModel
from tests import plain
from tests.comparison import assert_same_rows
from tests.llm.texts import make_documents_df, make_edge_case_documents_df


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model(model_path):
    return PieceModel.load(model_path)


@pytest.fixture(scope="module")
def encoder(model):
    return BacktrackingEncoder(model)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@settings(max_examples=1_500)
@given(text=st.text(min_size=1) | st.text("abehilnrst .=-\n", min_size=1, max_size=80))
def test_backtracking_encoder_matches_merge_based_bpe(encoder, library, text):
    assert encoder.encode(f" {text}".replace(SPACE_MARK, " ")) == library.encode(text)


def test_backtracking_on_repeated_characters_and_concatenated_pieces(
    model, encoder, library
):
    rng = random.Random(1)
    pieces = list(model.ids_of(NORMAL))[:9_000]
    texts = [character * n + "x" for character in " -=a" for n in range(70)]
    texts += ["".join(rng.choices(pieces, k=8)).replace(" ", "") for _ in range(1_500)]
    assert [encoder.encode(f" {text}") for text in texts] == library.encode(texts)


def test_long_unsplittable_text_uses_bounded_memory_per_character(encoder, library):
    text = "thereupon" * 10_000
    tracemalloc.start()
    ids = encoder.encode(f" {text}")
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids == library.encode(text) and peak_bytes < 30 * len(text)


def test_query_matches_sentencepiece(spark, small_dir, library):
    expected = []
    for row in plain.read(small_dir, "documents"):
        ids = library.encode(row["text"], add_eos=True)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), library.decode(ids))
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(queries.piece_round_trip(spark, small_dir), expected)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("add_end", [True, False])
def test_edge_case_rows_match_sentencepiece(spark, model, library, add_end):
    docs = make_edge_case_documents_df(spark)
    encoded = [
        (row.doc_id, library.encode(row.text or "", add_eos=add_end))
        for row in docs.collect()
    ]
    expected = [(doc_id, ids, library.decode(ids)) for doc_id, ids in encoded]
    assert_same_rows(
        tokenization.encode(docs, model, add_end, round_trip=True), expected
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    byte_ids = [3 + byte for byte in b" A\xc3\xa9\xe2\x96\x81\xff\xed\xa0"]
    rng = random.Random(2)
    candidate_ids = [0, 1, 2, *byte_ids, 259, 264, 28705, 300]
    sequences = [rng.choices(candidate_ids, k=rng.randint(1, 8)) for _ in range(3_000)]
    rows = [*enumerate(sequences), (-1, None), (-2, []), (-3, [None, 264])]
    expected = [*enumerate(library.decode(sequences)), (-1, ""), (-2, ""), (-3, "a")]
    assert_same_rows(
        tokenization.decode(
            create_local_df(spark, rows, "doc_id BIGINT, ids ARRAY<INT>"), model
        ),
        expected,
    )


def test_unsupported_model_is_rejected(model_path, tmp_path):
    # Patch the serialized model to enable the normalizer's remove_extra_whitespaces option.
    patched_bytes = (
        Path(model_path)
        .read_bytes()
        .replace(b"\x18\x01 \x002\x00", b"\x18\x01 \x012\x00")
    )
    (tmp_path / "other.model").write_bytes(patched_bytes)
    with pytest.raises(ValueError, match="remove_extra_whitespaces"):
        PieceModel.load(f"{tmp_path}/other.model")


def test_empty_input(spark, model):
    assert tokenization.decode(
        tokenization.encode(make_documents_df(spark, []), model), model
    ).isEmpty()
