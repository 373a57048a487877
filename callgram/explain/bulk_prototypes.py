"""Approximate nearest-neighbour search that finds a prototype for every held-out row in linear time.

Rows are sorted several times by weighted MinHash keys, which colocate rows that share their highest-count terms.
Each ordering is split into blocks, and each block is searched by brute force. For every ordering, the classes are
split into two groups. A held-out row is sorted with the group opposite to its own, so that its block is not
dominated by its own class.

Each ordering shuffles every row once. To limit shuffle volume, count vectors are packed, and retries favour larger
blocks over more orderings and reuse the results of earlier passes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgram.errors import DataQualityError
from callgram.execution import (
    Batches,
    arrow_function,
    broadcast_if_small,
    map_batches,
    map_groups,
    materialize,
    repartition_across_cores,
    run_concurrently,
)
from callgram.explain.prototypes import PROTOTYPE_RANK, neighbours
from callgram.functions.draws import SEED
from callgram.functions.expressions import expand_struct_once
from callgram.models.classifier import Classifier
from callgram.models.counts import COUNT_COLUMNS, CountMatrix
from callgram.operators.features import encode_class
from callgram.operators.joins import salted_join
from callgram.operators.ranking import with_position
from callgram.operators.splits import uniform_sample
from callgram.session import limit_arrow_batch_size

# Increasingly thorough search passes, as (additional orderings, rows per block). The final pass is a last resort.
EFFORTS = ((6, 512), (6, 4_096), (6, 16_384), (96, 4_096))

# Number of random rows checked against an exact search, and the maximum misses allowed among them. A search with
# a 5% miss rate passes this audit about once in 5,000 runs.
AUDITED_ROWS, ALLOWED_MISSES = 300, 3

_HASHES_PER_KEY = 4
_HASH_BITS = 12
_CHUNK_ROWS = 1_024

_VECTOR_COLUMNS = ["predicted", "packed"]


def approx_prototypes(
    predictions: DataFrame, model: Classifier, slack: float = 1.1, seed: int = SEED
) -> DataFrame:
    """Find a nearby training row of another class for every held-out row in one model's predictions.

    For at least 95% of rows, the distance is at most ``slack`` times the minimum from ``nearest_prototypes``.
    Every run checks this against an exact search on a sample, and retries more thoroughly until the check passes.
    Identical rows are first deduplicated under a ``delegate`` ID, so a common sequence cannot dominate the blocks.
    """
    packed_df = materialize(_pack_counts(predictions, model.width))
    grouped_df = packed_df.groupBy("held_out", *_VECTOR_COLUMNS).agg(
        F.expr("min(sample_id) AS delegate"),
        F.expr("count(*) AS n"),
        F.expr("min(squares) AS squares"),
    )
    distinct_df, exact_df = run_concurrently(
        packed_df.sparkSession,
        lambda: materialize(repartition_across_cores(grouped_df, "delegate")),
        lambda: _compute_audit_distances(packed_df, model, seed),
    )
    fallbacks = _get_min_norm_rows(distinct_df.filter("NOT held_out"))
    distinct_df = distinct_df.filter(
        F.col("held_out") | F.col("predicted").isin(fallbacks["predicted"].to_pylist())
    )
    rng = np.random.default_rng(seed)
    search_results = []
    for n_orderings, block_size in EFFORTS:
        keys_df = _build_sort_keys(distinct_df, model, n_orderings, rng)
        search_results.append(
            materialize(
                _search_prototypes(
                    distinct_df, keys_df, block_size, fallbacks, model.width
                )
            )
        )
        best_df = (
            reduce(DataFrame.union, search_results)
            .groupBy("delegate")
            .agg(F.expr("min(best) AS best"))
        )
        matches_df = best_df.join(
            distinct_df.filter("held_out").select("delegate", *_VECTOR_COLUMNS),
            "delegate",
        )
        joined_df = salted_join(
            packed_df.filter("held_out"),
            matches_df,
            _VECTOR_COLUMNS,
            "sample_id",
            "left",
        )
        prototypes_df = materialize(
            joined_df.select(
                "sample_id",
                "predicted",
                "best.prototype_id",
                "best.prototype_class",
                "best.distance",
            )
        )
        audit_df = prototypes_df.join(exact_df, "sample_id").selectExpr(
            "count(*)", f"count_if(distance > {slack}D * least)"
        )
        n_audited, n_missed = audit_df.first()
        if n_missed * AUDITED_ROWS <= ALLOWED_MISSES * n_audited:
            return prototypes_df
    raise DataQualityError(
        f"{n_missed} of {n_audited} audited prototypes are too far; allow more slack."
    )


def _pack_counts(rows: DataFrame, width: int) -> DataFrame:
    """Replace ``features`` and ``counts`` with their binary encoding (``packed``) and squared norm (``squares``)."""

    def pack(features: pa.Array, counts: pa.Array) -> pa.Array:
        matrix = CountMatrix.from_arrow(features, counts, width)
        row_indices = np.repeat(np.arange(len(matrix)), np.diff(matrix.offsets))
        sq_norms = np.bincount(
            row_indices, matrix.counts.astype(np.float64) ** 2, len(matrix)
        ).astype(np.float64)
        return pa.StructArray.from_arrays(
            [matrix.pack(), sq_norms], ["packed", "squares"]
        )

    limit_arrow_batch_size(rows.sparkSession)
    packed = arrow_function(pack, "packed BINARY, squares DOUBLE")("features", "counts")
    return rows.select(
        "model", "sample_id", "held_out", "predicted", expand_struct_once(packed)
    )


def _unpack_counts(rows: DataFrame, width: int) -> DataFrame:
    def unpack(packed: pa.Array) -> pa.Array:
        matrix = CountMatrix.unpack(packed, width)
        list_arrays = [matrix.per_row(matrix.features), matrix.per_row(matrix.counts)]
        return pa.StructArray.from_arrays(list_arrays, ["features", "counts"])

    return rows.select(
        "*", expand_struct_once(arrow_function(unpack, COUNT_COLUMNS)("packed"))
    ).drop("packed", "squares")


def _compute_audit_distances(
    rows: DataFrame, model: Classifier, seed: int
) -> DataFrame:
    """Compute the minimum distance to an exact prototype (``least``) for a random sample of held-out rows."""
    sampled_df = uniform_sample(rows.filter("held_out"), AUDITED_ROWS, seed).withColumn(
        "class", F.col("predicted")
    )
    audit_df, training_df = (
        _unpack_counts(df, model.width)
        for df in (sampled_df, rows.filter("NOT held_out"))
    )
    neighbours_df = neighbours(audit_df, training_df, [model], PROTOTYPE_RANK).filter(
        f"rank = {PROTOTYPE_RANK}"
    )
    return broadcast_if_small(
        neighbours_df.groupBy("sample_id").agg(F.expr("min(distance) AS least"))
    )


def _search_prototypes(
    distinct_df: DataFrame,
    keys_df: DataFrame,
    block_size: int,
    fallbacks: pa.Table,
    width: int,
) -> DataFrame:
    """Return the nearest prototype (``best``) for each held-out ``delegate`` across all of its blocks."""
    block_ids_df = with_position(keys_df, [], ["key", "delegate"]).selectExpr(
        "delegate", f"position DIV {block_size} AS block"
    )
    blocks_df = repartition_across_cores(
        distinct_df.drop("n").join(block_ids_df, "delegate"), "block"
    )
    ddl = (
        "delegate BIGINT, distance DOUBLE, prototype_id BIGINT, prototype_class STRING"
    )
    return (
        map_groups(blocks_df, ["block"], partial(_search_block, fallbacks, width), ddl)
        .groupBy("delegate")
        .agg(F.expr("min(struct(distance, prototype_id, prototype_class)) AS best"))
    )


def _search_block(fallbacks: pa.Table, width: int, block: pa.Table) -> dict:
    is_held_out = block["held_out"].to_numpy()
    queries = block.filter(is_held_out)
    block_candidates = block.filter(~is_held_out).select(fallbacks.column_names)
    candidates = pa.concat_tables(
        [block_candidates.cast(fallbacks.schema), fallbacks]
    ).sort_by("delegate")
    min_sq_dists, best_indices = _find_nearest_other_class(queries, candidates, width)
    matched_indices = np.flatnonzero(np.isfinite(min_sq_dists))
    best_indices = best_indices[matched_indices]
    return {
        "delegate": queries["delegate"].take(matched_indices),
        "distance": np.sqrt(min_sq_dists[matched_indices]),
        "prototype_id": candidates["delegate"].take(best_indices),
        "prototype_class": candidates["predicted"].take(best_indices),
    }


def _find_nearest_other_class(
    queries: pa.Table, candidates: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distance and index of each query's nearest candidate of another class (first on ties)."""
    min_sq_dists = np.full(len(queries), np.inf)
    best_indices = np.zeros(len(queries), np.int64)
    if not len(queries):
        return min_sq_dists, best_indices
    query_sq_norms = queries["squares"].to_numpy()
    candidate_sq_norms = candidates["squares"].to_numpy()
    # Single precision is twice as fast, and exact for integers up to 2 ** 24.
    dtype = (
        np.float32
        if query_sq_norms.max() * candidate_sq_norms.max(initial=0) < 2.0**48
        else np.float64
    )
    query_matrix = CountMatrix.unpack(queries["packed"], width).dense(dtype=dtype)
    class_names = pa.concat_arrays(
        [*queries["predicted"].chunks, *candidates["predicted"].chunks]
    )
    query_labels, candidate_labels = np.split(
        class_names.dictionary_encode().indices.to_numpy(), [len(queries)]
    )
    for start in range(0, len(candidates), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        dot_products = (
            query_matrix
            @ CountMatrix.unpack(candidates["packed"][chunk], width)
            .dense(dtype=dtype)
            .T
        )
        partial_sq_dists = candidate_sq_norms[chunk] - 2 * dot_products
        np.putmask(
            partial_sq_dists, query_labels[:, None] == candidate_labels[chunk], np.inf
        )
        nearest = partial_sq_dists.argmin(axis=1)
        sq_dists = (
            query_sq_norms + partial_sq_dists[np.arange(len(query_matrix)), nearest]
        )
        min_sq_dists, best_indices = np.minimum(min_sq_dists, sq_dists), np.where(
            sq_dists < min_sq_dists, start + nearest, best_indices
        )
    return min_sq_dists, best_indices


def _get_min_norm_rows(training: DataFrame) -> pa.Table:
    """Return the minimum-norm row of each sufficiently large class, as a fallback that is close to any sparse row."""
    return (
        training.groupBy("predicted")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("min(struct(squares, delegate, packed)) AS shortest"),
        )
        .filter(f"n >= {PROTOTYPE_RANK}")
        .select("predicted", "shortest.delegate", "shortest.packed", "shortest.squares")
        .toArrow()
    )


def _build_sort_keys(
    rows: DataFrame, model: Classifier, n_orderings: int, rng: np.random.Generator
) -> DataFrame:
    """Build one sort ``key`` per row and ordering from the ordering index, class group and MinHash values."""
    width = model.width
    class_groups = rng.permuted(
        np.tile(np.arange(len(model.classes)) % 2, (n_orderings, 1)), axis=1
    )
    exponential_draws = rng.exponential(size=(n_orderings, _HASHES_PER_KEY, width))

    def compute_min_hash(matrix: CountMatrix, feature_draws: np.ndarray) -> np.ndarray:
        """Return each row's weighted MinHash: the feature with the lowest ratio of random draw to squared count."""
        scaled_draws = (
            feature_draws[matrix.features] / matrix.counts.astype(np.float64) ** 2
        ).astype(np.float32)
        # Positive floats sort like their bit patterns, so the feature index can be packed into the low bits.
        encoded = scaled_draws.view(np.int32).astype(np.int64) << 32 | matrix.features
        row_minima = np.minimum.reduceat(
            np.append(encoded, np.iinfo(np.int64).max), matrix.offsets[:-1]
        )
        return np.where(np.diff(matrix.offsets) > 0, row_minima % 2**_HASH_BITS, 0)

    def generate_keys(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            matrix = CountMatrix.unpack(batch["packed"], width)
            is_held_out = batch["held_out"].to_numpy(zero_copy_only=False)
            for ordering in range(n_orderings):
                key = 2 * ordering + (
                    class_groups[ordering, batch["label"].to_numpy()] ^ is_held_out
                )
                for feature_draws in exponential_draws[ordering]:
                    key = key << _HASH_BITS | compute_min_hash(matrix, feature_draws)
                yield {"delegate": batch["delegate"], "key": key}

    labelled_df = rows.withColumn(
        "label", encode_class(F.col("predicted"), model.classes)
    )
    return map_batches(labelled_df, generate_keys, "delegate BIGINT, key BIGINT")
