"""Unsupervised topic modelling by clustering hashed terms. Rows are processed with Spark SQL functions only.

Each text is reduced to a *sketch*: the distribution of its distinct words over a few hash buckets. Texts in the same
language share common words regardless of topic, so the language's mean sketch is subtracted. Spherical k-means then
runs over the sketches of all documents. Sketches are integer vectors, so their sums do not depend on row order.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgram.functions.draws import SEED, sort_key_cutoff
from callgram.functions.expressions import typed_literal, let, eval_once
from callgram.functions.scores import argmax, total

N_BUCKETS = 64

# The most frequent languages get their own mean. All others fall back to the corpus mean.
MAX_LANGUAGES = 256

_SEED_CANDIDATES = 256

# Below this row count, planning and compiling each dot product separately is not worth the time and memory.
_SMALL_INPUT_ROWS = 20_000


def term_sketch(terms: Column) -> Column:
    """Return the mean-centred count of distinct terms per bucket, as integers scaled to an L2 norm of about 1,000."""

    def compute_centred_counts(codes: Column) -> Column:
        def compute_centred_count(bucket: Column) -> Column:
            return F.octet_length(codes) * (1 - 1 / N_BUCKETS) - F.octet_length(
                F.replace(codes, F.char(bucket))
            )

        return F.transform(
            F.sequence(F.lit(0), F.lit(N_BUCKETS - 1)), compute_centred_count
        )

    def normalize(values: Column) -> Column:
        norm = F.greatest(
            F.sqrt(total(F.transform(values, lambda x: x * x))), F.lit(1e-9)
        )
        return let(
            1_000 / norm,
            lambda factor: F.transform(
                values, lambda x: F.rint(x * factor).cast("int")
            ),
        )

    codes = F.array_join(
        F.transform(
            F.array_distinct(terms),
            lambda term: F.char(F.pmod(F.hash(term), N_BUCKETS)),
        ),
        "",
    )
    return let(let(codes, compute_centred_counts), normalize)


@dataclass(frozen=True)
class TopicModel:
    """Unit-length topic centroids (``directions``), with the mean sketches of the corpus and of its ``languages``.

    Setting ``few_rows`` produces the same assignments with a much smaller query plan that is slower per row.
    """

    directions: np.ndarray
    corpus_mean: np.ndarray
    languages: dict[str, np.ndarray]
    few_rows: bool = False

    def centre(self, language: str) -> np.ndarray:
        """Return the mean sketch to subtract for ``language``, falling back to the corpus mean."""
        return self.languages.get(language, self.corpus_mean)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the ``topic`` nearest to each row's ``sketch``, centred by ``language``. Ties go to the first topic."""
        language_offsets = {
            language: (self.directions @ mean).tolist()
            for language, mean in self.languages.items()
        }
        offsets = F.coalesce(
            F.try_element_at(
                typed_literal(language_offsets, "MAP<STRING, ARRAY<DOUBLE>>"),
                "language",
            ),
            typed_literal(
                (self.directions @ self.corpus_mean).tolist(), "ARRAY<DOUBLE>"
            ),
        )
        if self.few_rows:
            dot_product_sql = " + ".join(
                f"way[{i}] * sketch[{i}]" for i in range(N_BUCKETS)
            )
            temp_columns = {
                "_ways": typed_literal(
                    self.directions.tolist(), "ARRAY<ARRAY<DOUBLE>>"
                ),
                "_offsets": offsets,
            }
            nearest = let(
                F.expr(
                    f"zip_with(_ways, _offsets, (way, mean) -> {dot_product_sql} - mean)"
                ),
                argmax,
            )
            return rows.withColumns(temp_columns).select(
                *rows.columns, eval_once(nearest).alias("topic")
            )
        dot_products = (
            " + ".join(f"{x}D * sketch[{i}]" for i, x in enumerate(centroid))
            for centroid in self.directions.tolist()
        )
        # Spark interprets expressions inside lambdas, so the dot products get their own column to use codegen. The
        # lambda in the same projection makes Spark generate many small methods instead of one too large for the JIT.
        temp_columns = {
            "_products": F.array(*map(F.expr, dot_products)),
            "_shifts": F.transform(offsets, lambda mean: -mean),
        }
        nearest = let(
            F.zip_with(*temp_columns, lambda product, shift: product + shift), argmax
        )
        return rows.withColumns(temp_columns).select(
            *rows.columns, eval_once(nearest).alias("topic")
        )


def fit_topics(
    sketches: DataFrame, n_topics: int = 8, n_rounds: int = 3, seed: int = SEED
) -> TopicModel:
    """Fit spherical k-means on all rows of a materialized table with ``sketch`` and a non-null ``language``.

    The table is scanned once per iteration. Input with few distinct texts produces fewer topics, and empty input
    produces a single one. Rows are not deduplicated.
    """
    top_languages = (
        sketches.groupBy("language")
        .count()
        .orderBy(F.desc("count"), "language")
        .take(MAX_LANGUAGES)
    )
    if not top_languages:
        return TopicModel(np.zeros((1, N_BUCKETS)), np.zeros(N_BUCKETS), {})
    language_key = F.when(
        F.col("language").isin([row.language for row in top_languages]),
        F.col("language"),
    ).alias("language")
    totals = _sum_sketches_by_group(sketches.select(language_key, "sketch"), "language")
    n_rows, corpus_sum = (sum(subtotals) for subtotals in zip(*totals.values()))
    language_means = {
        language: sums / n
        for (language,), (n, sums) in totals.items()
        if language is not None
    }
    model = TopicModel(
        np.zeros((1, N_BUCKETS)),
        corpus_sum / n_rows,
        language_means,
        n_rows < _SMALL_INPUT_ROWS,
    )

    sample_key = F.xxhash64(F.lit(seed), *sketches.columns)
    sampled_rows = (
        sketches.filter(sample_key <= sort_key_cutoff(_SEED_CANDIDATES, n_rows))
        .orderBy(sample_key)
        .take(_SEED_CANDIDATES)
    )
    if sampled_rows:
        candidates = _l2_normalize(
            np.array([row.sketch - model.centre(row.language) for row in sampled_rows])
        )
        model = replace(model, directions=_select_farthest_seeds(candidates, n_topics))

    for _ in range(n_rounds):
        groups = _sum_sketches_by_group(
            model.assign(sketches).select(language_key, "sketch", "topic"),
            "topic",
            "language",
        )
        cluster_sums = np.zeros_like(model.directions)
        for (topic, language), (n, sums) in sorted(
            groups.items(), key=lambda group: repr(group[0])
        ):
            cluster_sums[topic] += sums - n * model.centre(language)
        model = replace(model, directions=_l2_normalize(cluster_sums))
    return model


def _sum_sketches_by_group(
    rows: DataFrame, *keys: str
) -> dict[tuple, tuple[int, np.ndarray]]:
    """Collect the row count and element-wise ``sketch`` sum per group. Assumes a small number of groups.

    Buckets are exploded into rows because a plan with one column per bucket takes a lot of memory to compile.
    """
    buckets = rows.select(*keys, F.posexplode("sketch").alias("bucket", "value"))
    totals = {}
    for *key, bucket, n_rows, bucket_sum in (
        buckets.groupBy(*keys, "bucket").agg(F.count("*"), F.sum("value")).collect()
    ):
        totals.setdefault(tuple(key), (n_rows, np.zeros(N_BUCKETS, np.int64)))[1][
            bucket
        ] = bucket_sum
    return totals


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-6)


def _select_farthest_seeds(candidates: np.ndarray, n_seeds: int) -> np.ndarray:
    """Select initial centroids by farthest-first traversal, using cosine similarity."""
    seed_indices = [0]
    while len(seed_indices) < n_seeds:
        seed_indices.append(
            (candidates @ candidates[seed_indices].T).max(axis=1).argmin()
        )
    return candidates[seed_indices]
