"""Approximate nearest neighbour search by inner product, using learned partitions.

Each row is assigned to the partition that a router scores highest. A query probes its top-scoring partitions, whose
rows are reranked exactly. The probe count is calibrated: a sample of the queries is searched by brute force over all
rows, and the smallest count that reaches the target recall is used.

An index can be saved, loaded and updated without retraining. Since each search recalibrates, rows that the router was
not trained on increase the probe count rather than reduce recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgram.errors import DataQualityError
from callgram.execution import (
    Batches,
    collect_bounded,
    create_local_df,
    map_batches,
    map_groups,
    repartition_across_cores,
)
from callgram.functions.draws import SEED, sort_key_cutoff, random_sort_keys
from callgram.functions.expressions import typed_literal
from callgram.functions.scores import all_finite
from callgram.llm import buffers, vectors
from callgram.llm.routing import PartitionRouter, partition_graph
from callgram.llm.tables import stored
from callgram.models.counts import from_lists, to_lists
from callgram.operators.ranking import top_per_group
from callgram.sources.outputs import Existing, publish, require_version, write_tables

MAX_FIT_ROWS = 8_192
AUDITED_QUERIES = 256
GRAPH_DEGREE = 10

# One sample is split into at most 2 ** 8 partitions. A router's weights are capped at 32 MB.
MAX_BISECTIONS = 8
MAX_WEIGHTS = 1 << 22

_CANDIDATES_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE, shard INT"
_RESULT_SCHEMA = "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE, n_probes INT, audited_recall DOUBLE"
_PARTITIONS_SCHEMA = "shard INT, n_rows BIGINT, bias DOUBLE, weights ARRAY<DOUBLE>"
_SCORES_PER_CHUNK = 1 << 20


class ProbeCalibration(NamedTuple):
    """The number of partitions to probe per query, and the resulting recall on the audited queries."""

    n_probes: int
    recall: float


def filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for finite, non-zero vectors, deduplicated by id."""
    is_valid = all_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    return vectors.deduplicate_vectors(
        embeddings.filter(is_valid).select("vec_id", "embedding")
    )


@dataclass(frozen=True)
class PartitionIndex:
    """An index of all valid ``rows``, stored with their partition as ``shard``, and the partition ``sizes``.

    Vectors that are null, empty or zero, or that contain a null or non-finite component, are dropped, as are rows
    without a ``vec_id``. Rows are deduplicated by id, keeping the smallest vector. Vectors shorter than the longest
    are zero-padded, and extra columns are ignored.
    """

    router: PartitionRouter | None
    rows: DataFrame
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        n_partitions: int | None = None,
        max_fit_rows: int = MAX_FIT_ROWS,
        seed: int = SEED,
    ) -> Self:
        """Fit the partitions on seeded samples of at most ``max_fit_rows`` rows, and assign every row to one.

        ``n_partitions`` is rounded up to a power of two. The default is at least 16, and enough to limit a partition
        to one block of rows, subject to ``MAX_WEIGHTS``. More than 256 partitions are fitted in two levels.
        """
        rows = stored(filter_valid_embeddings(embeddings), "vectors")
        n_rows, width = rows.selectExpr("count(*)", "max(size(embedding))").first()
        if not n_rows:
            return cls(None, rows.withColumn("shard", F.lit(0)), np.zeros(0, int))
        max_partitions = min(
            vectors.MAX_SHARDS, 2 ** int(math.log2(max(MAX_WEIGHTS // width, 1)))
        )
        if n_partitions is not None and not 1 <= n_partitions <= max_partitions:
            raise ValueError(f"n_partitions must lie between 1 and {max_partitions}.")
        n_bisections = math.ceil(
            math.log2(
                n_partitions
                or np.clip(n_rows * width / vectors.BLOCK_CELLS, 16, max_partitions)
            )
        )
        n_sub_bisections = n_bisections // 2 if n_bisections > MAX_BISECTIONS else 0

        sample = vectors.sample(rows, n_rows, max_fit_rows, "partitions", seed)
        index = cls._filed(
            rows,
            PartitionRouter.fit(
                *_build_knn_graph(sample, width), n_bisections - n_sub_bisections, seed
            ),
        )
        return (
            cls._filed(rows, index._refined(n_sub_bisections, max_fit_rows, seed))
            if n_sub_bisections
            else index
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest complete index saved at ``path``. Only its router is collected to the driver."""
        version_dir = require_version(spark, path, "neighbour index")
        rows, partitions = (
            spark.read.parquet(f"{version_dir}/{name}")
            for name in ("rows", "partitions")
        )
        metadata = collect_bounded(
            partitions, vectors.MAX_SHARDS, "partitions"
        ).sort_by("shard")
        router = (
            PartitionRouter(
                from_lists(metadata["weights"]).T.copy(), metadata["bias"].to_numpy()
            )
            if len(metadata)
            else None
        )
        return cls(router, rows, metadata["n_rows"].to_numpy())

    def save(self, path: str) -> None:
        """Write a new version of the index. The previous one stays readable until this one is complete."""
        spark, metadata = self.rows.sparkSession, []
        if self.router:
            metadata = list(
                zip(
                    range(len(self.sizes)),
                    self.sizes,
                    self.router.bias,
                    self.router.weights.T.tolist(),
                )
            )
        tables = {
            "rows": self.rows,
            "partitions": create_local_df(spark, metadata, _PARTITIONS_SCHEMA),
        }
        publish(spark, path, partial(write_tables, **tables), Existing.OVERWRITE)

    def updated(self, embeddings: DataFrame) -> Self:
        """Return a new index with ``embeddings`` upserted by id, using the existing router.

        An invalid row, such as one with a null vector, deletes its id. Only the given rows are routed.
        An empty index is built from them, and a vector with more dimensions than the router raises an error.
        """
        if self.router is None:
            return self.build(embeddings)
        upserts = stored(filter_valid_embeddings(embeddings), "vectors")
        if not upserts.filter(F.size("embedding") > self.router.width).isEmpty():
            raise DataQualityError(
                f"The index holds vectors of at most {self.router.width} components."
            )
        unchanged = self.rows.join(
            embeddings.select("vec_id").distinct(), "vec_id", "left_anti"
        )
        return self._filed(upserts, self.router, unchanged)

    @classmethod
    def _filed(
        cls,
        rows: DataFrame,
        router: PartitionRouter,
        unchanged: DataFrame | None = None,
    ) -> Self:
        def assign_partitions(batches: Batches) -> Iterator[dict]:
            for batch in _chunk_for_routing(batches, router):
                shard = router.home(vectors.matrix(batch["embedding"], router.width))
                yield {
                    "vec_id": batch["vec_id"],
                    "embedding": batch["embedding"],
                    "shard": shard,
                }

        assigned = map_batches(
            rows, assign_partitions, f"{_embedding_schema(rows)}, shard INT"
        )
        assigned = stored(
            assigned if unchanged is None else unchanged.unionByName(assigned),
            "partition-index",
        )
        shard, size = (
            column.to_numpy()
            for column in assigned.groupBy("shard").count().toArrow().columns
        )
        return cls(
            router, assigned, np.bincount(shard, size, len(router.bias)).astype(int)
        )

    def _refined(
        self, n_bisections: int, max_fit_rows: int, seed: int
    ) -> PartitionRouter:
        """Split each partition in its own task, and return a router over all the subpartitions."""
        width = self.router.width
        sort_key = random_sort_keys("parts", seed, "vec_id")[0]
        cutoffs = typed_literal(
            [sort_key_cutoff(max_fit_rows, n_rows) for n_rows in self.sizes.tolist()],
            "ARRAY<BIGINT>",
        )
        sample = self.rows.withColumn("lot", sort_key).filter(
            F.col("lot") <= cutoffs[F.col("shard")]
        )

        def split_partition(partition: pa.Table) -> dict:
            unit_vectors, src, dst = _build_knn_graph(
                partition.sort_by("lot")[:max_fit_rows], width
            )
            membership = np.eye(2**n_bisections)[
                partition_graph(src, dst, len(unit_vectors), n_bisections, seed)
            ]
            subpartition_ids = (
                partition["shard"][0].as_py() << n_bisections
            ) + np.arange(2**n_bisections)
            return {
                "part": subpartition_ids,
                "centre": to_lists(membership.T @ unit_vectors),
            }

        subpartitions = map_groups(
            repartition_across_cores(sample, "shard"),
            ["shard"],
            split_partition,
            "part INT, centre ARRAY<DOUBLE>",
        ).toArrow()
        centres = np.zeros((len(self.sizes) << n_bisections, width))
        centres[subpartitions["part"].to_numpy()] = from_lists(subpartitions["centre"])
        return PartitionRouter.of_centres(centres)

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        n_audited: int = AUDITED_QUERIES,
        block_cells: int = vectors.BLOCK_CELLS,
        seed: int = SEED,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        Queries are cleaned like indexed rows, and never match the row with their own id. Ties go to the smaller id. A
        query has fewer than ``k`` results only if there are fewer candidates; without queries or rows the result is
        empty. ``n_probes`` and ``audited_recall`` report the calibration on ``n_audited`` sampled queries.
        """
        if self.router is None:
            return create_local_df(queries.sparkSession, [], _RESULT_SCHEMA)
        router, sizes = self.router, self.sizes
        valid_queries = stored(
            filter_valid_embeddings(queries).withColumn(
                "embedding", F.slice("embedding", 1, router.width)
            ),
            "queries",
        )
        calibration = self._calibrate(
            vectors.sample(
                valid_queries, valid_queries.count(), n_audited, "audit", seed
            ),
            k,
            recall,
        )

        def route_queries(batches: Batches) -> Iterator[dict]:
            for batch in _chunk_for_routing(batches, router):
                routes = router.routes(vectors.matrix(batch["embedding"], router.width))
                needs_candidates = np.cumsum(sizes[routes], axis=1) - sizes[routes] <= k
                is_probed = (
                    np.arange(len(sizes)) < calibration.n_probes
                ) | needs_candidates
                shards = pa.ListArray.from_arrays(
                    buffers.lengths_to_offsets(is_probed.sum(axis=1)), routes[is_probed]
                )
                yield {
                    "vec_id": batch["vec_id"],
                    "embedding": batch["embedding"],
                    "shards": shards,
                }

        routed = map_batches(
            valid_queries,
            route_queries,
            f"{_embedding_schema(valid_queries)}, shards ARRAY<INT>",
        )
        probes = routed.selectExpr("vec_id", "embedding", "explode(shards) AS shard")
        rerank = partial(_rerank, k=k, width=router.width)
        candidates = vectors.block_join_by_shard(
            probes,
            self.rows,
            rerank,
            _CANDIDATES_SCHEMA,
            max(block_cells // router.width, 1),
        )
        audit_columns = {
            "n_probes": F.lit(calibration.n_probes),
            "audited_recall": F.lit(calibration.recall),
        }
        return (
            _top_k_per_query(candidates, k)
            .select("query_id", "rank", "vec_id", "score")
            .withColumns(audit_columns)
        )

    def _calibrate(
        self, query_sample: pa.Table, k: int, recall: float
    ) -> ProbeCalibration:
        """Find the fewest probes at which the sample's mean recall is at least two standard errors above ``recall``."""
        width = self.router.width
        n_partitions = len(self.sizes)

        def scan(batches: Batches) -> Iterator[dict]:
            return (
                _rerank(query_sample, batch.sort_by("vec_id"), k, width)
                for batch in batches
            )

        ground_truth = (
            _top_k_per_query(map_batches(self.rows, scan, _CANDIDATES_SCHEMA), k)
            .select("query_id", "shard")
            .toArrow()
        )
        if not ground_truth.num_rows:
            return ProbeCalibration(n_partitions, 1.0)
        query_idx = np.searchsorted(
            query_sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        probe_rank = ground_truth["shard"].to_numpy().copy()
        for i, vector in enumerate(vectors.matrix(query_sample["embedding"], width)):
            probe_rank[query_idx == i] = np.argsort(
                self.router.routes(vector[None])[0]
            )[probe_rank[query_idx == i]]
        distinct_ranks = np.union1d(probe_rank, [0])
        hits = np.zeros((len(query_sample), len(distinct_ranks)))
        np.add.at(hits, (query_idx, np.searchsorted(distinct_ranks, probe_rank)), 1)
        hits = np.cumsum(hits[hits.any(axis=1)], axis=1)
        recalls = hits / hits[:, -1:]
        lower_bound = recalls.mean(axis=0) - 2 * recalls.std(axis=0) / math.sqrt(
            len(recalls)
        )
        cutoff_idx = int(np.argmax(lower_bound >= min(recall, 1)))
        return ProbeCalibration(
            int(distinct_ranks[cutoff_idx]) + 1, float(recalls[:, cutoff_idx].mean())
        )


def _build_knn_graph(
    sample: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sample's distinct unit vectors, and the source and destination indices of their k-NN edges."""
    unit_vectors = np.unique(
        vectors.directions(vectors.matrix(sample["embedding"], width)), axis=0
    )
    src, dst, _ = _top_k_inner_products(
        unit_vectors,
        np.arange(len(unit_vectors)),
        unit_vectors,
        np.arange(len(unit_vectors)),
        GRAPH_DEGREE,
    )
    return unit_vectors, src, dst


def _chunk_for_routing(batches: Batches, router: PartitionRouter) -> Batches:
    """Split batches into chunks that bound the size of the row-by-partition score matrix."""
    chunk_size = _SCORES_PER_CHUNK // len(router.bias)
    return (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    )


def _embedding_schema(rows: DataFrame) -> str:
    return (
        f"vec_id BIGINT, embedding {rows.schema['embedding'].dataType.simpleString()}"
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )


def _rerank(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, k: int, width: int
) -> dict:
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    query_matrix = vectors.matrix(queries["embedding"], width)
    row_matrix = vectors.matrix(rows["embedding"], width)
    query_idx, row_idx, scores = _top_k_inner_products(
        query_matrix, query_ids, row_matrix, row_ids, k
    )
    return {
        "query_id": query_ids[query_idx],
        "vec_id": row_ids[row_idx],
        "score": scores,
        "shard": rows["shard"].take(row_idx),
    }


def _top_k_inner_products(
    queries: np.ndarray,
    query_ids: np.ndarray,
    rows: np.ndarray,
    row_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query index, row index and score for each query's top ``k`` rows, excluding its own id.

    Rounding in a matrix product depends on position, so it is only used to shortlist candidates. Their scores are then
    summed from left to right, so identical vectors tie regardless of position. Ties go to the earlier row.
    """
    candidate_idx = _limit_duplicates(rows, k + 1)
    columns = np.ascontiguousarray(rows[candidate_idx].T)
    results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    tolerance = (
        4 * len(columns) * np.finfo(float).eps * np.linalg.norm(rows, axis=1).max()
    )
    chunk_size = max(_SCORES_PER_CHUNK // len(candidate_idx), 1)
    kth = max(len(candidate_idx) - k - 1, 0)
    for start in range(0, len(queries), chunk_size):
        chunk = queries[start : start + chunk_size]
        approx_scores = chunk @ columns
        threshold = np.partition(approx_scores, kth, axis=1)[
            :, kth
        ] - tolerance * np.linalg.norm(chunk, axis=1)
        query_idx, column_idx = np.divmod(
            np.flatnonzero(approx_scores >= threshold[:, None]), len(candidate_idx)
        )
        ids_differ = query_ids[start + query_idx] != row_ids[candidate_idx[column_idx]]
        query_idx, column_idx = query_idx[ids_differ], column_idx[ids_differ]
        scores = sum(
            left[query_idx] * right[column_idx] for left, right in zip(chunk.T, columns)
        )
        order = np.lexsort([-scores, query_idx])
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        results.append(
            (start + query_idx[top_k], candidate_idx[column_idx[top_k]], scores[top_k])
        )
    return tuple(map(np.concatenate, zip(*results)))


def _limit_duplicates(rows: np.ndarray, limit: int) -> np.ndarray:
    """Return the sorted indices of the first ``limit`` occurrences of each distinct row."""
    keys = np.ascontiguousarray(rows).view(f"V{rows.shape[1] * rows.itemsize}").ravel()
    order = np.argsort(keys, kind="stable")
    exceeds_limit = np.zeros(len(rows), bool)
    exceeds_limit[order[limit:]] = keys[order[limit:]] == keys[order[:-limit]]
    return np.flatnonzero(~exceeds_limit)
