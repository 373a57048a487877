"""Heuristic quality rules, with results stored in a ledger of text metrics and failure bitmasks.

Scanning the texts is expensive, so it happens once: ``build_ledger`` computes each text's metrics and sets one bit
per failed rule. Applying policies, comparing them and running ablations then need only bitwise operations on the ledger.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgram.functions.expressions import expand_struct_once, let
from callgram.llm.columns import WORD_PATTERN, text_or_empty, extract_words

# Failure condition for each rule. A rule's position determines its bit in stored ledgers, so append new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "few_letters": "100 * n_letters < 50 * word_chars",
}


def rules_to_bitmask(rules: Sequence[str]) -> int:
    """Return the failure bitmask for the named rules."""
    if unknown := set(rules) - set(RULES):
        raise ValueError(
            f"Unknown rules {sorted(unknown)}; choose from {', '.join(RULES)}."
        )
    return sum(1 << bit for bit, name in enumerate(RULES) if name in rules)


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails a ``fatal`` rule, or more than ``tolerated`` of the ``warnings``."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        n_warnings = F.bit_count(failures.bitwiseAND(rules_to_bitmask(self.warnings)))
        return (failures.bitwiseAND(rules_to_bitmask(self.fatal)) == 0) & (
            n_warnings <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(*BASE_POLICY.fatal, "symbol_heavy", "shouting"),
    warnings=("repeated_lines", "odd_word_length", "few_letters"),
    tolerated=1,
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def compute_text_metrics(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the ``key`` column and the metrics used by the rules for each input row.

    ``word_chars`` counts code points in words, ``n_lines`` lines containing a word, and ``n_dup_lines`` such lines
    that duplicate an earlier one. ``n_repeat_words`` counts words covered by trigrams that occur more than
    once. Runs in O(n log n) in the text length.
    """
    text = F.col("text")
    tokens = F.col("tokens")
    lines = F.col("lines")

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    metrics = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeat_words(tokens, F.col("phrase_keys")),
        "n_lines": F.size(lines),
        "n_letters": count_chars(r"\p{L}"),
        "n_capitals": count_chars(r"\p{Lu}"),
    }
    return (
        docs.select(key, text_or_empty().alias("text"))
        .withColumns(
            {
                "tokens": extract_words(text),
                "lines": F.filter(
                    F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
                ),
            }
        )
        .withColumn("phrase_keys", _sorted_phrase_keys(tokens))
        .select(
            key,
            expand_struct_once(
                F.struct(
                    *(value.cast("long").alias(name) for name, value in metrics.items())
                )
            ),
        )
    )


def build_ledger(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return each row's ``key``, its ``compute_text_metrics`` counts and the ``failures`` bitmask, without a shuffle.

    A null text is treated as empty: all its counts are 0 and it fails only ``too_short``. Null keys and duplicate
    rows are processed normally, extra columns are ignored, and empty input gives an empty ledger.
    """
    bits = (
        F.when(F.expr(condition), rules_to_bitmask([name])).otherwise(0).cast("long")
        for name, condition in RULES.items()
    )
    return compute_text_metrics(docs, key).withColumn(
        "failures", reduce(operator.add, bits)
    )


def write_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Write the ledger for ``docs`` to a new Parquet table and return that table."""
    ledger = build_ledger(docs)
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Set ``kept`` and ``policy_version`` on every row of a ledger."""
    return ledger.withColumns(
        {
            "kept": policy.keeps(F.col("failures")),
            "policy_version": F.lit(policy.version),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute the effect of disabling each rule: one row per ``policy_version`` and ``rule``, or none for an empty ledger.

    ``n_failed`` documents fail the rule. Disabling it would add ``n_regained`` documents with ``words_regained`` words
    to the policy's ``n_kept``. ``always_with`` and ``ever_with`` are the bitwise AND and OR of the failure bitmasks
    of the documents that fail the rule; both are null if no document does.
    """
    failure_counts = ledger.groupBy("failures").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    failures = F.col("failures")
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            (failures.bitwiseAND(rules_to_bitmask([rule])) != 0).alias("failed"),
            policy.keeps(failures).alias("kept"),
            policy.keeps(failures.bitwiseAND(~rules_to_bitmask([rule]))).alias(
                "kept_without"
            ),
        )
        for policy in policies
        for rule in RULES
    ]
    return (
        failure_counts.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            F.expr("sum(if(kept, n_docs, 0)) AS n_kept"),
            F.expr("sum(if(failed, n_docs, 0)) AS n_failed"),
            F.expr("sum(if(kept_without AND NOT kept, n_docs, 0)) AS n_regained"),
            F.expr("sum(if(kept_without AND NOT kept, n_words, 0)) AS words_regained"),
            F.expr("bit_and(failures) FILTER (WHERE failed) AS always_with"),
            F.expr("bit_or(failures) FILTER (WHERE failed) AS ever_with"),
        )
    )


def _sorted_phrase_keys(tokens: Column) -> Column:
    """Return sorted keys, one per word trigram: its hash in the high 32 bits and its start index in the low 32 bits."""

    def pack_key(third_token: Column, start: Column) -> Column:
        return (
            F.shiftleft(F.xxhash64(tokens[start], tokens[start + 1], third_token), 32)
            + start
        )

    return F.sort_array(F.transform(F.slice(tokens, 3, F.size(tokens)), pack_key))


def _filter_adjacent_matches(
    sorted_array: Column, key_func: Callable[[Column], Column]
) -> Column:
    def matches_neighbour(element: Column, i: Column) -> Column:
        key, prev_key, next_key = map(
            key_func, (element, F.get(sorted_array, i - 1), F.get(sorted_array, i + 1))
        )
        return (key == prev_key) | (key == next_key)

    return F.filter(sorted_array, matches_neighbour)


def _count_repeat_words(tokens: Column, phrase_keys: Column) -> Column:
    """Count words covered by repeated trigrams. Only trigrams that share a hash are built as strings and compared."""

    def decode_phrase(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", tokens[start], tokens[start + 1], tokens[start + 2]).alias(
                "text"
            ),
            start.alias("at"),
        )

    candidates = F.transform(
        _filter_adjacent_matches(phrase_keys, lambda key: F.shiftright(key, 32)),
        decode_phrase,
    )
    repeated = let(
        F.sort_array(candidates),
        lambda phrases: _filter_adjacent_matches(phrases, lambda phrase: phrase.text),
    )
    word_positions = F.transform(
        repeated, lambda phrase: F.array(phrase.at, phrase.at + 1, phrase.at + 2)
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))
