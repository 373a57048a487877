"""Near-duplicate detection with SetSketch registers: LSH banding, likelihood screening, then exact verification.

Identical texts are deduplicated first. Texts that match on a band of registers share a *bucket*, and any two in a
bucket are a candidate pair. Pairs are never materialized as rows: texts are partitioned into *tiles* of bounded size,
and a task screens and verifies the candidates of a tile and returns a spanning forest of the matches.

1. Compare each text with others in its largest bucket. This connects a near-duplicate group of any size in linear work.
2. Compare texts that still share a bucket across components block by block, so no candidate is missed.
3. Hot buckets that would produce many block pairs, such as pages with a common template, are first split by an
   exact prefix filter (Xiao, Wang, Lin and Yu, 2008): matching texts must share one of their rarest shingles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgram.execution import Batches, map_batches, map_groups
from callgram.functions.draws import SEED
from callgram.llm import buffers, set_sketch
from callgram.llm.columns import DOCUMENT_KEY_DDL, document_key, text_or_empty
from callgram.llm.components import connected_components
from callgram.llm.joins import skew_aware_join, filter_documents_by_key
from callgram.llm.shingles import Shingles, build_shared_bitsets
from callgram.llm.tables import stored
from callgram.operators.joins import salted_join

_SKETCH_BYTES = 1 << 19
_PAIRS_PER_BATCH = 1 << 12
# Added to each text's byte size to get its weight, which also bounds the number of texts in a block.
_TEXT_OVERHEAD = 4_096
# A bucket is hot when the ratio of block pairs to compare to blocks exceeds this value.
_HOT_BUCKET_THRESHOLD = 2
_SKETCH_SCHEMA = f"{DOCUMENT_KEY_DDL}, digest BINARY, weight BIGINT, n_shingles BIGINT, registers BINARY"
_PLACEMENT_COLUMNS = ("node", "component", "block", "party")
_TILE_ASSIGNMENT_SCHEMA = "tile BIGINT, node BIGINT, component BIGINT, block BIGINT"


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Every match is verified on the full sets. Banding and screening each have a false negative probability of at
    most ``miss`` at the threshold, and a far lower one for more similar pairs. A task holds two blocks of about
    ``block_bytes`` of text; the block size does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    miss: float = 1e-6
    block_bytes: int = 3 << 20
    seed: int = SEED

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity is from 1 to 100 percent."
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

        ``component_id`` is the smallest id in the connected component, and that document is kept; null ids sort
        last. Matching uses only the text, so different texts with the same id are separate documents, and one of them
        is kept if they are connected. Null texts and texts without words match nothing. Duplicate input rows each get
        the same result. Long texts are not truncated. Extra columns are ignored, and empty input gives an empty
        result.
        """
        text = text_or_empty()
        texts = docs.select(
            document_key().alias("doc"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            text.alias("text"),
        )
        sketches = stored(map_batches(texts, self._sketch, _SKETCH_SCHEMA), "sketches")
        nodes = _deduplicate_sketches(sketches)

        members = self._bucket_members(nodes)
        candidates = self._candidates(texts, nodes, members)
        forest = connected_components(
            self._links(_assign_initial_tiles(candidates), candidates)
        )
        remaining_edges = self._links(
            self._remaining_seats(candidates, members, forest), candidates
        )
        forest = connected_components(forest.union(remaining_edges))

        canonical_docs = _select_canonical_documents(nodes, forest)
        return skew_aware_join(
            sketches.select("doc", "digest", "n_shingles"),
            canonical_docs,
            "digest",
            "n_copies",
            "left",
        ).selectExpr(
            "doc",
            "doc.doc_id",
            "n_shingles",
            "coalesce(keeper, doc).doc_id AS component_id",
            "coalesce(keeper = doc, true) AS kept",
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near duplicates, returning the one row per group that ``groups`` keeps, with all its columns."""
        return filter_documents_by_key(docs, self.groups(docs).filter("kept"))

    def _sketch(self, batches: Batches) -> Iterator[dict]:
        for batch in buffers.chunk_batches(batches, "text", _SKETCH_BYTES):
            shingles = Shingles.of(batch["text"], self.shingle_words)
            registers = set_sketch.sketch(
                shingles.hashes(), shingles.offsets, self.seed
            )
            yield {
                "doc": batch["doc"],
                "digest": batch["digest"],
                "weight": np.diff(buffers.flatten_bytes(batch["text"])[1])
                + _TEXT_OVERHEAD,
                "n_shingles": [len(shingle_set) for shingle_set in shingles.sets()],
                "registers": [row.tobytes() for row in registers],
            }

    def _bucket_members(self, nodes: DataFrame) -> DataFrame:
        """Return one row per text and shared bucket, with the bucket's ``size`` and its smallest node as ``leader``."""
        width, n_bands = set_sketch.banding(self.percent / 100, self.miss)
        band_bytes = width * set_sketch.REGISTER_DTYPE.itemsize
        bands = [
            F.xxhash64(
                F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
            )
            for band in range(n_bands)
        ]
        banded = nodes.select("node", F.explode(F.array(*bands)).alias("bucket"))
        buckets = banded.groupBy("bucket").agg(
            F.count("*").alias("size"), F.min("node").alias("leader")
        )
        shared_buckets = stored(buckets.filter("size > 1"), "buckets")
        return stored(
            skew_aware_join(banded, shared_buckets, "bucket", "size"), "bucket-members"
        )

    def _candidates(
        self, texts: DataFrame, nodes: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Return the texts that share a bucket, with their sketch and their largest bucket's leader as ``home``."""
        home_keys = members.groupBy("node").agg(
            F.expr("min_by(leader, struct(-size, leader)) AS home")
        )
        join_keys = ["doc", "digest"]
        placements = self._with_block_count(
            nodes.select("node", *join_keys, "weight").join(home_keys, "node"), "home"
        )
        candidates = placements.join(nodes.drop("node", "weight"), join_keys).join(
            texts, join_keys
        )
        return stored(candidates.dropDuplicates(join_keys), "candidates")

    def _with_block_count(self, df: DataFrame, group_col: str) -> DataFrame:
        n_blocks = F.ceil(F.sum("weight") / self.block_bytes).alias("n_blocks")
        return skew_aware_join(
            df, df.groupBy(group_col).agg(n_blocks), group_col, "n_blocks"
        )

    def _remaining_seats(
        self, candidates: DataFrame, members: DataFrame, forest: DataFrame
    ) -> DataFrame:
        """Assign each text to one tile for every other block that shares a bucket with it across components.

        Texts stay in their initial block, whose pairs are already compared, unless their component needs more than one
        block. The blocks of such a component share a ``party`` and are never paired with each other.
        """
        placements = candidates.select(
            "node", "weight", _assign_block("home", 0).alias("block")
        ).join(forest, "node", "left")
        placements = placements.selectExpr(
            "node", "weight", "block", "coalesce(parent, node) AS component"
        )
        is_large = F.col("n_blocks") > 1
        placements = self._with_block_count(placements, "component").select(
            "node",
            "component",
            F.when(is_large, _assign_block("component", 2))
            .otherwise(F.col("block"))
            .alias("block"),
            F.when(is_large, F.xxhash64("component"))
            .otherwise(F.col("block"))
            .alias("party"),
        )
        memberships = stored(
            members.selectExpr("bucket", "node", "true AS leads").join(
                placements, "node"
            ),
            "bucket-seats",
        )
        blocks = _bucket_blocks(memberships)
        hot_buckets = stored(_find_hot_buckets(blocks), "crowded-buckets")
        if not hot_buckets.isEmpty():
            memberships = self._split_crowds(memberships, hot_buckets, candidates)
            blocks = _bucket_blocks(memberships)
        # Two blocks often share many buckets. Collect them so a text is assigned once per tile, not once per bucket.
        texts = memberships.groupBy("node", "component", "block").agg(
            F.collect_set("bucket").alias("own")
        )
        assignments = texts.join(_assign_block_pair_tiles(blocks), "block").filter(
            F.arrays_overlap("own", "shared")
        )
        return assignments.select("tile", "node", "component", "block")

    def _split_crowds(
        self, memberships: DataFrame, hot_buckets: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Split hot buckets by reassigning their texts to one bucket for each of their rarest shingles.

        Shingle counts are pre-aggregated by block, so common shingles are shuffled once per block rather than once
        per text. The totals of the non-unique shingles are then joined back to each block.
        """
        flagged = stored(
            skew_aware_join(memberships, hot_buckets, "bucket", "n_blocks", "left"),
            "marked-seats",
        )
        hot_nodes = (
            flagged.filter("n_blocks IS NOT NULL")
            .select(*_PLACEMENT_COLUMNS)
            .distinct()
        )
        texts = candidates.select("node", "n_shingles", "text").join(hot_nodes, "node")
        placement_ddl = ", ".join(f"{name} BIGINT" for name in _PLACEMENT_COLUMNS)
        hashed = stored(
            map_batches(
                texts,
                self._hash,
                f"{placement_ddl}, n_shingles BIGINT, hashes ARRAY<BIGINT>",
            ),
            "shingles",
        )
        partial_counts = stored(
            map_groups(
                hashed,
                ["block"],
                _count_shingle_frequencies,
                "block BIGINT, bucket BIGINT, n BIGINT",
            ),
            "tallies",
        )
        shared_shingles = stored(
            partial_counts.groupBy("bucket")
            .agg(F.sum("n").alias("size"))
            .filter("size > 1"),
            "shared-shingles",
        )
        hashes_and_counts = hashed.unionByName(
            skew_aware_join(
                partial_counts.drop("n"), shared_shingles, "bucket", "size"
            ),
            allowMissingColumns=True,
        )
        reassigned = map_groups(
            hashes_and_counts,
            ["block"],
            self._rarest,
            f"{placement_ddl}, bucket BIGINT, leads BOOLEAN",
        )
        # The new buckets cover every match between two reassigned texts, so clear ``leads`` in their other buckets.
        retained = flagged.withColumn(
            "leads", F.expr("count(n_blocks) OVER (PARTITION BY node) = 0")
        )
        return stored(
            retained.filter("n_blocks IS NULL")
            .drop("n_blocks")
            .unionByName(reassigned),
            "bucket-seats",
        )

    def _hash(self, batches: Batches) -> Iterator[dict]:
        for batch in buffers.chunk_batches(batches, "text", _SKETCH_BYTES):
            shingles = Shingles.of(batch["text"], self.shingle_words)
            hashes = shingles.hashes().view(np.int64)
            distinct = [
                np.unique(hashes[start:stop])
                for start, stop in pairwise(shingles.offsets)
            ]
            yield {
                name: batch[name] for name in (*_PLACEMENT_COLUMNS, "n_shingles")
            } | {"hashes": distinct}

    def _rarest(self, block: pa.Table) -> dict:
        """Return a bucket membership per text and prefix shingle in a block, given each shared shingle's ``size``.

        At most ``100 - percent`` percent of a text's shingles are missing from a matching text, so their rarest common
        shingle falls within a prefix of that length in both. In the smaller text it falls within an even shorter
        prefix, flagged by ``leads``. Shingles unique to one text sort first and need no bucket.
        """
        texts = block.filter(block["node"].is_valid())
        by_frequency = block.filter(block["node"].is_null()).sort_by(
            [("size", "ascending"), ("bucket", "ascending")]
        )
        hashes = texts["hashes"].combine_chunks()
        shared_shingles = by_frequency["bucket"].combine_chunks()
        text_idx = hashes.value_parent_indices().to_numpy()
        rank = pc.index_in(hashes.flatten(), shared_shingles).fill_null(-1)
        rank = rank.to_numpy()[np.lexsort([rank, text_idx])]
        position = np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx)
        prefix_bound = (100 - self.percent) * texts["n_shingles"].to_numpy()[text_idx]
        prefix_idx = np.flatnonzero((rank >= 0) & (100 * position <= prefix_bound))
        memberships = {
            "bucket": shared_shingles.take(rank[prefix_idx]),
            "leads": ((100 + self.percent) * position <= prefix_bound)[prefix_idx],
        }
        return {
            name: texts[name].take(text_idx[prefix_idx]) for name in _PLACEMENT_COLUMNS
        } | memberships

    def _links(self, assignments: DataFrame, candidates: DataFrame) -> DataFrame:
        """Screen tiles using only sketches, then join in the text of the remaining candidates and verify them."""
        with_sketches = assignments.join(
            candidates.select("node", "n_shingles", "registers"), "node"
        )
        screened = map_groups(
            with_sketches, ["tile"], self._screen, _TILE_ASSIGNMENT_SCHEMA
        )
        with_texts = screened.join(
            candidates.select("node", "n_shingles", "registers", "text"), "node"
        )
        return map_groups(
            with_texts, ["tile"], self._verify, "node BIGINT, parent BIGINT"
        )

    def _plausible(self, tile: pa.Table) -> np.ndarray:
        """Return an upper triangular mask of the unresolved pairs that share a band and pass the likelihood test."""
        registers = (
            buffers.flatten_bytes(tile["registers"])[0]
            .view(set_sketch.REGISTER_DTYPE)
            .reshape(len(tile), -1)
        )
        size, component, block = (
            tile[name].to_numpy() for name in ("n_shingles", "component", "block")
        )
        size_mask = 100 * size[:, None] >= self.percent * size
        pairs = np.triu(
            size_mask
            & size_mask.T
            & (component[:, None] != component)
            & (block[:, None] != block)
        )

        width, n_bands = set_sketch.banding(self.percent / 100, self.miss)
        bands = set_sketch.band_keys(registers, width, n_bands)
        rows, columns = np.nonzero(pairs)
        for start in range(0, len(rows), _PAIRS_PER_BATCH):
            a = rows[start : start + _PAIRS_PER_BATCH]
            b = columns[start : start + _PAIRS_PER_BATCH]
            pairs[a, b] = shares_band = (bands[a] == bands[b]).any(axis=1)
            a, b = a[shares_band], b[shares_band]
            comparison = set_sketch.Comparison.of(
                registers[a], registers[b], size[a], size[b]
            )
            pairs[a, b] = comparison.may_reach(self.percent / 100, self.miss)
        return pairs

    def _screen(self, tile: pa.Table) -> dict:
        pairs = self._plausible(tile)
        has_candidate = pairs.any(axis=0) | pairs.any(axis=1)
        return {
            name: tile[name].to_numpy()[has_candidate]
            for name in ("tile", "node", "component", "block")
        }

    def _verify(self, tile: pa.Table) -> dict:
        """Verify a tile's pairs by exact Jaccard similarity, and link each component to the smallest connected one."""
        pairs = self._plausible(tile)
        bitsets = build_shared_bitsets(
            Shingles.of(tile["text"].combine_chunks(), self.shingle_words).sets()
        )
        size = tile["n_shingles"].to_numpy()
        component = tile["component"].to_numpy()
        root = component.copy()
        for i in np.flatnonzero(pairs.any(axis=1)):
            candidates = np.flatnonzero(pairs[i] & (root != root[i]))
            overlap = np.bitwise_count(bitsets[candidates] & bitsets[i]).sum(
                axis=1, dtype=np.int64
            )
            matches = candidates[
                100 * overlap >= self.percent * (size[i] + size[candidates] - overlap)
            ]
            if len(matches):
                merged_roots = np.append(root[matches], root[i])
                root[np.isin(root, merged_roots)] = merged_roots.min()
        return {"node": component[root < component], "parent": root[root < component]}


def _min_document_key() -> Column:
    """Return an aggregate that selects the ``doc`` with the smallest id, with null ids last."""
    return F.expr("min_by(doc, struct(doc.doc_id IS NULL, doc))")


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one sketch per distinct text that has words, with its first ``doc``, ``n_copies`` and a unique ``node``.

    Document ids may be null or duplicated, so nodes need a surrogate key. Materializing keeps it stable across retries.
    """
    sketch_aggs = (
        F.first(name).alias(name) for name in ("weight", "n_shingles", "registers")
    )
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    texts = by_digest.agg(
        _min_document_key().alias("doc"), F.count("*").alias("n_copies"), *sketch_aggs
    )
    return stored(texts.withColumn("node", F.monotonically_increasing_id()), "texts")


def _select_canonical_documents(nodes: DataFrame, forest: DataFrame) -> DataFrame:
    """Return ``digest``, ``n_copies`` and the canonical document ``keeper`` per text with exact or near duplicates."""
    parents = forest.union(forest.selectExpr("parent AS node", "parent").distinct())
    texts = nodes.select("node", "digest", "doc", "n_copies").join(
        parents, "node", "left"
    )
    texts = texts.filter("parent IS NOT NULL OR n_copies > 1").withColumn(
        "parent", F.coalesce("parent", "node")
    )
    texts = stored(texts, "grouped-texts")
    components = texts.groupBy("parent").agg(
        _min_document_key().alias("keeper"), F.count("*").alias("n_texts")
    )
    return stored(
        skew_aware_join(
            texts.select("digest", "n_copies", "parent"),
            components,
            "parent",
            "n_texts",
        ),
        "keepers",
    )


def _count_shingle_frequencies(block: pa.Table) -> dict:
    """Return the document frequency ``n`` of each shingle within a block."""
    shingles, n_texts = np.unique(pc.list_flatten(block["hashes"]), return_counts=True)
    return {
        "block": pa.repeat(block["block"][0], len(shingles)),
        "bucket": shingles,
        "n": n_texts,
    }


def _bucket_blocks(memberships: DataFrame) -> DataFrame:
    """Aggregate by bucket and block: whether any text has ``leads`` set, and ``sole_component`` (null if several)."""
    sole_component = F.expr(
        "if(min(component) = max(component), min(component), NULL) AS sole_component"
    )
    return stored(
        memberships.groupBy("bucket", "party", "block").agg(
            sole_component, F.expr("any(leads) AS leads")
        ),
        "bucket-blocks",
    )


def _find_hot_buckets(blocks: DataFrame) -> DataFrame:
    """Return the buckets whose ratio of block pairs to blocks exceeds the threshold, with their ``n_blocks``."""
    block_counts = blocks.groupBy("bucket", F.coalesce("sole_component", "party")).agg(
        F.expr("double(count(*)) AS n")
    )
    n_pairs = F.expr("(sum(n) * sum(n) - sum(n * n)) / 2 AS n_pairs")
    sizes = block_counts.groupBy("bucket").agg(F.expr("sum(n) AS n_blocks"), n_pairs)
    return sizes.filter(f"n_pairs > {_HOT_BUCKET_THRESHOLD} * n_blocks").drop("n_pairs")


def _assign_block_pair_tiles(blocks: DataFrame) -> DataFrame:
    """Assign a ``tile`` to each block pair, returning a row per ``block`` with the pair's ``shared`` buckets."""
    other_blocks = blocks.selectExpr(
        "bucket",
        "party AS other_party",
        "block AS other",
        "sole_component AS other_component",
    )
    block_groups = other_blocks.select("bucket", "other_party").distinct()
    probes = salted_join(
        blocks.filter("leads"), block_groups, ["bucket"], "block"
    ).filter("party != other_party")
    return (
        salted_join(
            other_blocks,
            stored(probes, "invitations"),
            ["bucket", "other_party"],
            "other",
        )
        .filter("coalesce(sole_component != other_component, true)")
        .selectExpr("bucket", "sort_array(array(block, other)) AS pair")
        .selectExpr("bucket", "xxhash64(pair) AS tile", "explode(pair) AS block")
        .groupBy("block", "tile")
        .agg(F.collect_set("bucket").alias("shared"))
    )


def _assign_block(group_col: str, salt: int) -> Column:
    """Hash a text into one of its group's ``n_blocks`` blocks. Each ``salt`` gives an independent partitioning."""
    return F.xxhash64(
        F.lit(salt), group_col, F.pmod(F.xxhash64(F.lit(salt), "node"), "n_blocks")
    )


def _assign_initial_tiles(candidates: DataFrame) -> DataFrame:
    """Assign one tile per block of a ``home`` group. Large groups are partitioned twice, so edges also cross blocks."""
    first_block = _assign_block("home", 0)
    second_block = _assign_block("home", 1)
    tiles = F.when(F.col("n_blocks") > 1, F.array(first_block, second_block)).otherwise(
        F.array(first_block)
    )
    assignments = candidates.select(F.explode(tiles).alias("tile"), "node")
    return assignments.selectExpr("*", "node AS component", "node AS block")
