"""Test the quality ledger against reference counts, and the policies and ablations derived from it."""

import re
from collections import Counter

import pytest

from callgram.llm import queries, queries_sql
from callgram.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    compute_rule_ablations,
    apply_policy,
    build_ledger,
    rules_to_bitmask,
    write_ledger,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)


def reference_text_stats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.quality_ledger(spark, small_dir), queries_sql.QUALITY_LEDGER, small_dir
    )


def test_edge_case_row_stats_match_reference(spark):
    docs = make_edge_case_documents_df(spark).union(
        make_documents_df(
            spark, ["a a a a", "a b c x a b c", "ab c d a bc d", "<#> | $"]
        )
    )
    stats_df = build_ledger(docs)[
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ]
    assert_same_rows(
        stats_df,
        [(row.doc_id, *reference_text_stats(row.text or "")) for row in docs.collect()],
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # Among 400,000 distinct trigrams, about 20 pairs have colliding 32-bit hashes.
    assert (
        build_ledger(make_documents_df(spark, [" ".join(map(str, range(400_000)))]))
        .first()
        .n_repeat_words
        == 0
    )


def test_policies_and_ablations_require_only_the_ledger(spark, work_dir):
    texts = [
        generate_text(1),
        generate_text(2, 49),
        generate_text(3).upper(),
        generate_text(4, 10).upper(),
        generate_text(5).replace(" ", " | "),
        None,
    ]
    ledger = write_ledger(make_documents_df(spark, texts), work_dir)
    short_mask, uppercase_mask, symbol_mask = (
        rules_to_bitmask([name]) for name in ("too_short", "shouting", "symbol_heavy")
    )
    failures = [row.failures for row in ledger.orderBy("doc_id").collect()]
    assert failures == [
        0,
        short_mask,
        uppercase_mask,
        short_mask | uppercase_mask,
        symbol_mask,
        short_mask,
    ]
    assert_same_rows(apply_policy(ledger).filter("kept").select("doc_id"), [(0,)])
    assert_same_rows(
        apply_policy(ledger, BASE_POLICY).filter("kept").select("doc_id"),
        [(0,), (2,), (4,)],
    )

    ablations = {
        (row.policy_version, row.rule): row[2:]
        for row in compute_rule_ablations(ledger).collect()
    }
    assert len(ablations) == 2 * len(RULES)
    assert ablations[1, "too_short"] == (
        3,
        3,
        3,
        59,
        short_mask,
        short_mask | uppercase_mask,
    )
    assert ablations[2, "too_short"] == (
        1,
        3,
        2,
        49,
        short_mask,
        short_mask | uppercase_mask,
    )
    assert ablations[2, "shouting"] == (
        1,
        2,
        1,
        120,
        uppercase_mask,
        short_mask | uppercase_mask,
    )
    assert ablations[2, "few_letters"] == (1, 0, 0, 0, None, None)


def test_unknown_rules_are_rejected():
    with pytest.raises(ValueError, match="Unknown rules"):
        rules_to_bitmask(["too_long"])


def test_empty_input(spark):
    assert compute_rule_ablations(build_ledger(make_documents_df(spark, []))).isEmpty()
