"""Small synthetic text corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgram.execution import create_local_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Possible input column names that collide with names the operators use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "kept",
    "score",
    "data",
    "content",
    "tokens",
    "lines",
    "features",
    "votes",
    "ids",
    "cell",
    "draw",
    "probability",
    "n_tokens",
    "n_words",
    "node",
    "digest",
    "host",
    "path",
    "rule",
    "payload",
    "toxic",
    "a.b",
)

_SYLLABLES = ("ba", "ce", "di", "fo", "gu", "la", "me", "ni", "po", "ré", "sa", "tü")


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One\tTWO",
    "one two",
    "a\u00a0b \u2003 c\x00d \x85 e\x1cf",
    "İstanbul ẞ 😀😀 漢字かな \u2581 <s> \ufffd",
    "same line\nsame line\n \n \nsame line\r\nother\n",
    "ha " * 700,
    "x" * 5_000,
    generate_text(99, 30_000),
)


def make_documents_df(spark: SparkSession, texts: list | dict) -> DataFrame:
    """Build a documents DataFrame with ``CONFLICTING_COLUMNS``, using dict keys or zero-based positions as IDs."""
    rows = [
        (doc_id, text, "en", "web")
        for doc_id, text in (
            texts.items() if isinstance(texts, dict) else enumerate(texts)
        )
    ]
    return add_conflicting_columns(create_local_df(spark, rows, DOCUMENT_SCHEMA))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of ``EDGE_CASE_TEXTS`` plus rows with duplicate and null keys.

    The extra rows cover an exact duplicate, one ID with two texts, and a null ID, language and source.
    """
    extra_rows = [(100, generate_text(1), "de", None)] * 2 + [
        (101, generate_text(n), None, "") for n in (2, 3)
    ]
    extra_rows += [(None, generate_text(4), None, None)]
    return make_documents_df(spark, EDGE_CASE_TEXTS).union(
        add_conflicting_columns(create_local_df(spark, extra_rows, DOCUMENT_SCHEMA))
    )
