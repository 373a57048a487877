"""Helpers for embeddings as columns and matrices, and a memory-bounded block join of queries with candidates."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgram.errors import TooLargeError
from callgram.execution import arrow_schema, collect_bounded, ship_package
from callgram.functions.draws import sort_key_cutoff, random_sort_keys
from callgram.functions.expressions import typed_literal
from callgram.models.counts import to_single_array

MAX_SHARDS = 65_536

# Each side of a tile holds about this many components, which is 16 MB as doubles.
BLOCK_CELLS = 1 << 21


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to the integer ``floor(scale * x)``, computed in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def check_product_overflow(max_component: float, width: int) -> None:
    """Raise if a squared distance or inner product of integer vectors could overflow a signed 64-bit integer."""
    if 4 * width * float(max_component) ** 2 >= 2**63:
        raise TooLargeError(
            f"Components of up to {max_component:.3g} overflow 64-bit arithmetic; choose a smaller scale."
        )


def deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``vec_id`` and deduplicate by id, keeping the minimum row in struct order."""
    value_cols = [name for name in df.columns if name != "vec_id"]
    deduplicated = (
        df.filter("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.min(F.struct(*value_cols)).alias("row"))
    )
    return deduplicated.selectExpr("bigint(vec_id) AS vec_id", "row.*")


def sample(df: DataFrame, n_rows: int, limit: int, purpose: str, seed: int) -> pa.Table:
    """Collect a seeded sample of at most ``limit`` out of ``n_rows`` rows, ordered by ``vec_id``."""
    keys = random_sort_keys(purpose, seed, "vec_id")
    return (
        df.filter(keys[0] <= sort_key_cutoff(limit, n_rows))
        .orderBy(*keys)
        .limit(limit)
        .toArrow()
        .sort_by("vec_id")
    )


def matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert a list column to a matrix with ``width`` columns, zero-padding shorter lists."""
    vectors = to_single_array(vectors)
    values = vectors.flatten().to_numpy().astype(dtype)
    if len(values) == len(vectors) * width:
        return values.reshape(len(vectors), width)
    padded = np.zeros((len(vectors), width), dtype)
    padded[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = values
    return padded


def directions(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Zero rows stay zero."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def block_join_by_shard(
    queries: DataFrame,
    candidates: DataFrame,
    search: Callable[[pa.Table, pa.Table], dict],
    ddl: str,
    block_rows: int,
) -> DataFrame:
    """Apply ``search`` tile by tile, covering every query-candidate pair within a ``shard`` exactly once.

    Both sides of a shard are hash-partitioned by ``vec_id`` into blocks of up to about ``block_rows``, and a tile
    pairs one block from each side. A skewed shard therefore produces more tiles, not larger ones. Candidates are
    passed sorted by id. At most ``MAX_SHARDS`` shards are supported. Both inputs are scanned twice.
    """
    spark = candidates.sparkSession
    schema = arrow_schema(ddl)
    tagged = queries.selectExpr("shard", "true AS asks").union(
        candidates.selectExpr("shard", "false")
    )
    sizes = tagged.groupBy("shard").agg(
        F.expr("count_if(asks) AS n_queries"), F.expr("count_if(NOT asks) AS n_rows")
    )
    sizes = collect_bounded(
        sizes.filter("n_queries > 0 AND n_rows > 0"), MAX_SHARDS, "shards"
    )
    shard_ids, n_queries, n_rows = (column.to_numpy() for column in sizes.columns)
    rows_per_core = max(
        math.ceil(n_rows.sum() / spark.sparkContext.defaultParallelism), 1
    )
    n_blocks = np.zeros((2, shard_ids.max(initial=0) + 1), int)
    n_blocks[:, shard_ids] = np.ceil(
        [n_queries / block_rows, n_rows / min(block_rows, rows_per_core)]
    )
    n_query_blocks, n_row_blocks = (
        F.get(typed_literal(n.tolist(), "ARRAY<INT>"), "shard") for n in n_blocks
    )

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        n_buckets: Column,
        copy_col: str,
        n_copies: Column,
    ) -> DataFrame:
        bucketed = df.filter(n_buckets > 0).withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), n_buckets).cast("int")
        )
        return bucketed.withColumn(
            copy_col, F.explode(F.sequence(F.lit(0), n_copies - 1))
        )

    def search_tile(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        if not query_block.num_rows or not row_block.num_rows:
            return schema.empty_table()
        return pa.table(search(query_block, row_block.sort_by("vec_id")), schema)

    tile_keys = ("shard", "query_block", "row_block")
    # Tiles are compute-heavy for their size in bytes, so AQE must not coalesce these partitions.
    max_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    n_partitions = int(np.clip(2 * n_blocks.prod(axis=0).sum(), 1, max_partitions))
    left, right = (
        side.toDF(*side.columns)
        .repartition(n_partitions, *tile_keys)
        .groupBy(*tile_keys)
        for side in (
            assign_tiles(
                queries, "query_block", n_query_blocks, "row_block", n_row_blocks
            ),
            assign_tiles(
                candidates, "row_block", n_row_blocks, "query_block", n_query_blocks
            ),
        )
    )
    ship_package(spark)
    return left.cogroup(right).applyInArrow(search_tile, ddl)
