"""Tests for block-based exact deduplication against direct text comparison."""

from itertools import product

import duckdb
import pytest

from callgram.execution import create_local_df
from callgram.llm import exact_dedup, queries, queries_sql
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    make_edge_case_documents_df,
)


def test_query_matches_reference_sql(spark, tiny_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, tiny_dir),
        queries_sql.EXACT_DUPLICATES,
        tiny_dir,
    )


def test_duplicate_rows_count_towards_group_size(spark, tmp_path):
    docs = make_edge_case_documents_df(spark)
    docs.union(docs.filter("doc_id IS NULL OR length(text) = 5000")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").select(
            "doc_id, text"
        ).create("documents")
        expected = connection.sql(queries_sql.EXACT_DUPLICATES).fetchall()
    assert_same_rows(queries.exact_duplicates(spark, str(tmp_path)), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_distinct_texts_sharing_blocks_and_hash_shards_are_not_merged(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_SHARDS", 2)
    monkeypatch.setattr(exact_dedup, "_PROBE_EVERY", 3)
    monkeypatch.setattr(exact_dedup, "HOT_KEYS", 2)
    monkeypatch.setattr("callgram.llm.joins.HOT_KEYS", 2)
    texts = ["".join(letters) for n in range(8) for letters in product("aé", repeat=n)]
    texts += [*texts[::5], *["aaéa"] * 150, None, "a\0", "a "]
    ids_by_text = {}
    for doc_id, text in enumerate(texts):
        ids_by_text.setdefault(text or "", []).append(doc_id)
    expected = [
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in ids_by_text.values()
        for doc_id in ids
    ]
    assert_same_rows(
        exact_dedup.find_exact_duplicates(
            make_documents_df(spark, texts), block_bytes=3
        ).drop("doc"),
        expected,
    )


def test_edge_cases_keep_one_row_per_text_with_all_columns(spark):
    docs = make_edge_case_documents_df(spark)
    deduplicated = exact_dedup.drop_exact_duplicates(docs, block_bytes=50_000)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated, docs.filter("text IS NOT NULL").distinct())


@pytest.mark.parametrize("step", [1, -1])
def test_remaining_columns_break_ties_on_id_and_text(spark, step):
    rows = [
        (1, "same", "fr", "web"),
        (1, "same", "de", "web"),
        (1, "same", "de", "books"),
        (1, "same", None, None),
    ]
    assert_same_rows(
        exact_dedup.drop_exact_duplicates(
            create_local_df(spark, rows[::step], DOCUMENT_SCHEMA)
        ),
        [rows[2]],
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
