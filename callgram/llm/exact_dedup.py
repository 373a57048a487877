"""Exact deduplication by deterministic block encoding (after the naming technique of Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks and dictionary-encoded by sorting, so two blocks share an integer code if and
only if they are equal. Adjacent codes are paired and encoded in the same way, halving every document until one code
is left. Hashes only determine the shard in which a row is sorted, so a collision cannot merge two texts.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callgram.llm.columns import blocks, count_blocks, document_key, text_or_empty
from callgram.llm.joins import HOT_KEYS, skew_aware_join, filter_documents_by_key
from callgram.llm.tables import stored

DEFAULT_BLOCK_BYTES = 2_048

_SHARDS = 1 << 24
_PROBE_EVERY = 64


def compute_content_ids(
    docs: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES
) -> DataFrame:
    """Return each document's key ``doc`` and an ``identity`` that documents share if and only if their texts are equal.

    An identity is the final code and the level at which it was assigned, and is only comparable within one call.
    ``n_rows`` counts the document's occurrences. The text is shuffled once, in blocks, so long documents are spread
    over many tasks.
    """
    data = text_or_empty().cast("binary")
    blocks_df = docs.select(
        document_key().alias("doc"),
        count_blocks(F.length(data), block_bytes).alias("width"),
        data.alias("data"),
    ).select(
        "doc",
        "width",
        F.posexplode(blocks(F.col("data"), block_bytes)).alias("position", "content"),
    )

    levels = [
        stored(
            _pair_adjacent_codes(
                _dictionary_encode(blocks_df).withColumn("n_rows", F.lit(1))
            ),
            "block-names",
        )
    ]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        halved = (
            levels[-1]
            .filter("width > 1")
            .withColumn("width", F.shiftright(F.col("width") + 1, 1))
        )
        levels.append(
            stored(_pair_adjacent_codes(_dictionary_encode(halved)), "pair-names")
        )

    ids_by_level = (
        pairs.filter("width = 1").selectExpr(
            "doc", "n_rows", f"struct({level} AS level, content.left) AS identity"
        )
        for level, pairs in enumerate(levels)
    )
    return reduce(DataFrame.union, ids_by_level)


def find_exact_duplicates(
    docs: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES
) -> DataFrame:
    """Return ``doc``, ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each document.

    Texts are compared byte for byte, and null is treated as empty. The largest ``doc_id`` in each duplicate group is
    kept; a null id ranks below all others. Rows with the same id and text are one document, but each counts towards
    ``group_size``. Other columns are ignored, and empty input gives an empty result.
    """
    ids_df = compute_content_ids(docs, block_bytes)
    groups = ids_df.groupBy("identity").agg(
        F.max("doc.doc_id").alias("keep_id"), F.sum("n_rows").alias("group_size")
    )
    return skew_aware_join(
        ids_df, groups.filter("group_size > 1"), "identity", "group_size", "left"
    ).selectExpr(
        "doc",
        "doc.doc_id",
        "coalesce(keep_id, doc.doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "group_size IS NULL OR keep_id <=> doc.doc_id AS kept",
    )


def drop_exact_duplicates(
    docs: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES
) -> DataFrame:
    """Return one row per distinct text, as selected by ``find_exact_duplicates``, with all its columns."""
    return filter_documents_by_key(
        docs, find_exact_duplicates(docs, block_bytes).filter("kept")
    )


def _dictionary_encode(blocks_df: DataFrame) -> DataFrame:
    """Replace each ``content`` with an integer code, ``name``, built from its shard and its rank within that shard.

    The most frequent values would skew their shards, so they are ranked in a broadcast table instead and get
    negative codes. They are detected by sampling; any that the sample misses are encoded in the usual way.
    """
    salt = F.xxhash64("doc", "position")
    hot_values = (
        blocks_df.filter(F.pmod(salt, F.lit(_PROBE_EVERY)) == 0)
        .groupBy("content")
        .count()
        .filter("count > 1")
        .orderBy(F.desc("count"), "content")
        .limit(HOT_KEYS)
        .agg(F.sort_array(F.collect_list("content")).alias("contents"))
        .select(F.posexplode("contents").alias("frequent_rank", "content"))
    )
    is_cold = F.isnull("frequent_rank")
    sharded = blocks_df.join(F.broadcast(hot_values), "content", "left").withColumns(
        {
            "content": F.when(is_cold, F.col("content")),
            "shard": F.pmod(
                F.when(is_cold, F.xxhash64("content")).otherwise(salt), F.lit(_SHARDS)
            ),
        }
    )
    rank = (
        F.dense_rank().over(Window.partitionBy("shard").orderBy("content")).cast("long")
    )
    code = F.coalesce(-1 - F.col("frequent_rank"), rank * _SHARDS + F.col("shard"))
    return sharded.select(*blocks_df.drop("content").columns, code.alias("name"))


def _pair_adjacent_codes(encoded: DataFrame) -> DataFrame:
    """Combine each pair of adjacent codes into one row's ``content``. A leftover final code is paired with null."""
    left, right = (
        F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        for parity in (0, 1)
    )
    pairs = encoded.groupBy(
        "doc", "width", F.shiftright("position", 1).alias("position")
    )
    content = F.struct(left.alias("left"), right.alias("right"))
    return pairs.agg(
        content.alias("content"),
        F.expr("sum(if(position % 2 = 0, n_rows, 0)) AS n_rows"),
    )
