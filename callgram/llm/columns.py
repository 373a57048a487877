"""Column expressions shared by several operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callgram.functions.expressions import let

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY_DDL = "doc STRUCT<doc_id BIGINT, variant BIGINT>"


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def extract_words(text: Column) -> Column:
    """Split a text into an array of words, preserving their order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a composite key that identifies a document even if its ``doc_id`` is null or shared with another text."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("variant"),
    )


def count_blocks(n_bytes: Column, size: int) -> Column:
    """Return the number of ``size``-byte blocks needed for ``n_bytes``. Empty input counts as one block."""
    return F.greatest(F.ceil(n_bytes / size), F.lit(1)).cast("int")


def blocks(data: Column, size: int, overlap: int = 0) -> Column:
    """Split binary data into an array of ``size``-byte blocks, each extended by the next ``overlap`` bytes."""

    def split_blocks(value: Column) -> Column:
        indices = F.sequence(
            F.lit(0), count_blocks(F.length(value) - overlap, size) - 1
        )
        return F.transform(
            indices, lambda i: F.substring(value, i * size + 1, size + overlap)
        )

    return let(data, split_blocks)
