"""Build vocabularies that map the most frequent terms (n-grams of API calls) to feature indices."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgram.execution import Batches, arrow_function, map_batches
from callgram.functions import text, tokenizers
from callgram.functions.expressions import typed_literal, expand_struct_once, let
from callgram.functions.tokenizers import Tokenizer
from callgram.models.counts import COUNT_COLUMNS, CountMatrix, find_run_starts
from callgram.session import limit_arrow_batch_size

VOCABULARY_SIZE = 1_000
NGRAM_RANGE = (1, 2)

# Limit the batch size: counting uses many times the memory of its input, and workers retain their peak allocation.
_CALLS_PER_BATCH = 32_768


def _ngram_lengths(ngram_range: tuple[int, int]) -> range:
    min_n, max_n = ngram_range
    if not 1 <= min_n <= max_n:
        raise ValueError(f"{ngram_range} is not a range of n-gram lengths.")
    return range(min_n, max_n + 1)


def _extract_batch_terms(
    token_lists: pa.Array, lengths: range
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield a batch's terms and row indices for each n-gram length. N-grams crossing a row boundary get index -1."""
    tokens = token_lists.flatten()
    row_indices = np.repeat(
        np.arange(len(token_lists)), token_lists.value_lengths().fill_null(0).to_numpy()
    )
    for length in lengths:
        n_terms = max(len(tokens) - length + 1, 0)
        shifted_tokens = [tokens[start : start + n_terms] for start in range(length)]
        terms = (
            pc.binary_join_element_wise(*shifted_tokens, pa.scalar(" ", tokens.type))
            if length > 1
            else tokens
        )
        yield terms, np.where(
            row_indices[:n_terms] == row_indices[length - 1 :],
            row_indices[:n_terms],
            -1,
        )


@dataclass(frozen=True)
class Vocabulary:
    """Sorted terms and the serialized ``tokenizer`` that produced them. Feature ``i`` counts ``terms[i]``."""

    terms: tuple[str, ...]
    ngram_range: tuple[int, int] = NGRAM_RANGE
    tokenizer: str | None = None

    def __len__(self) -> int:
        return len(self.terms)

    def term(self, feature: Column | str) -> Column:
        """Look up the term for a feature index."""
        return F.get(typed_literal(self.terms, "ARRAY<STRING>"), feature)

    def tokens(self, api: Column | str, tokenizer: Tokenizer | None = None) -> Column:
        """Tokenize a sequence into calls. ``tokenizer`` is required only if the stored one cannot be deserialized."""
        return (tokenizer or tokenizers.deserialize_tokenizer(self.tokenizer))(
            F.lower(api)
        )

    def count(self, api: Column | str, tokenizer: Tokenizer | None = None) -> Column:
        """Return a sequence's term counts as a struct of ``features`` and ``counts``.

        Vectorized Arrow kernels avoid the shuffle that a join with the vocabulary would need
        and take less than half the time of ``CountVectorizerModel``.
        """
        limit_arrow_batch_size(SparkSession.active())
        return arrow_function(self._count_tokens, COUNT_COLUMNS)(
            self.tokens(api, tokenizer)
        )

    def matrix(self, token_lists: pa.Array) -> CountMatrix:
        """Build a count matrix from ``tokens`` output inside the consuming task, avoiding a second Python worker."""
        return CountMatrix.from_arrow(
            *self._count_tokens(token_lists).flatten(), len(self)
        )

    def _count_tokens(self, token_lists: pa.Array) -> pa.Array:
        vocabulary_terms = pa.array(self.terms, token_lists.type.value_type)
        n_calls = token_lists.value_lengths().fill_null(0).to_numpy()
        boundaries = [
            0,
            *find_run_starts(np.cumsum(n_calls) // _CALLS_PER_BATCH)[1:],
            len(token_lists),
        ]
        chunks = (token_lists[start:stop] for start, stop in pairwise(boundaries))
        return pa.concat_arrays(
            [self._count_portion(chunk, vocabulary_terms) for chunk in chunks]
        )

    def _count_portion(
        self, token_lists: pa.Array, vocabulary_terms: pa.Array
    ) -> pa.Array:
        flat_indices = []
        for terms, row_indices in _extract_batch_terms(
            token_lists, _ngram_lengths(self.ngram_range)
        ):
            feature_indices = (
                pc.index_in(terms, vocabulary_terms).fill_null(-1).to_numpy()
            )
            flat_indices.append(
                (row_indices * len(self) + feature_indices)[
                    (row_indices >= 0) & (feature_indices >= 0)
                ]
            )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        matrix = CountMatrix.from_cells(
            flat_indices, counts.astype(np.int32), (len(token_lists), len(self))
        )
        list_arrays = [matrix.per_row(matrix.features), matrix.per_row(matrix.counts)]
        return pa.StructArray.from_arrays(list_arrays, ["features", "counts"])


def with_counts(
    samples: DataFrame, vocabulary: Vocabulary, tokenizer: Tokenizer | None = None
) -> DataFrame:
    """Replace ``api`` with ``features`` and ``counts`` columns. Supports streaming."""
    return samples.select(
        "*", expand_struct_once(vocabulary.count("api", tokenizer))
    ).drop("api")


def ensure_counts(samples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``with_counts`` if there is an ``api`` column; otherwise assume the counts are already present."""
    return with_counts(samples, vocabulary) if "api" in samples.columns else samples


def with_vector(
    samples: DataFrame, vocabulary: Vocabulary, api: str = "api", output: str = "vector"
) -> DataFrame:
    """Add term counts as a ``SparseVector`` without a Python worker. Null sequences have no terms. Supports streaming."""

    def build_ngrams(tokens: Column, length: int) -> Column:
        start_tokens = F.slice(
            tokens, 1, F.greatest(F.size(tokens) - length + 1, F.lit(0))
        )
        return F.transform(
            start_tokens,
            lambda call, i: F.concat_ws(
                " ", call, *(tokens[i + n] for n in range(1, length))
            ),
        )

    def extract_terms(tokens: Column) -> Column:
        return F.concat(
            *(
                build_ngrams(tokens, n) if n > 1 else tokens
                for n in _ngram_lengths(vocabulary.ngram_range)
            )
        )

    samples_with_terms = samples.withColumn(
        "_terms", let(F.coalesce(vocabulary.tokens(api), F.array()), extract_terms)
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(vocabulary.terms), "_terms", output
    )
    return vectorizer.transform(samples_with_terms).drop("_terms")


def _tokenize_samples(samples: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    return samples.select(tokenizer(F.lower("api")).alias("tokens"))


def _explode_terms(
    samples: DataFrame, ngram_range: tuple[int, int], tokenizer: Tokenizer
) -> DataFrame:
    """Return one ``term`` row per occurrence. Zipping shifted arrays avoids lambdas, which codegen does not support."""
    column_names = [f"call_{shift}" for shift in range(_ngram_lengths(ngram_range)[-1])]
    shifted_exprs = ", ".join(
        f"slice(tokens, {shift + 1}, size(tokens))"
        for shift in range(len(column_names))
    )
    ngram_exprs = ", ".join(
        " || ' ' || ".join(column_names[:length])
        for length in _ngram_lengths(ngram_range)
    )
    return (
        _tokenize_samples(samples, tokenizer)
        .selectExpr(
            f"inline(arrays_zip({shifted_exprs})) AS ({', '.join(column_names)})"
        )
        .selectExpr(f"explode(array({ngram_exprs})) AS term")
        .filter("term IS NOT NULL")
    )


def compute_term_frequencies(
    samples: DataFrame,
    ngram_range: tuple[int, int] = NGRAM_RANGE,
    tokenizer: Tokenizer = text.split_calls,
) -> DataFrame:
    """Return each term's total count (``n``) and document frequency (``n_samples``). Supports streaming.

    Each batch is pre-aggregated to one row per term, so sample-term pairs are never shuffled.
    """
    lengths = _ngram_lengths(ngram_range)

    def count_terms(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            term_arrays, row_arrays = zip(
                *_extract_batch_terms(batch["tokens"], lengths)
            )
            row_indices = np.concatenate(row_arrays)
            encoded_terms = (
                pa.concat_arrays(term_arrays)
                .filter(row_indices >= 0)
                .dictionary_encode()
            )
            term_indices = encoded_terms.indices.to_numpy()
            row_term_keys = np.sort(row_indices[row_indices >= 0] << 32 | term_indices)
            n_samples = np.bincount(
                row_term_keys[find_run_starts(row_term_keys)] % 2**32
            )
            yield {
                "term": encoded_terms.dictionary,
                "n": np.bincount(term_indices),
                "n_samples": n_samples,
            }

    batch_counts = map_batches(
        _tokenize_samples(samples, tokenizer),
        count_terms,
        "term STRING, n BIGINT, n_samples BIGINT",
    )
    return batch_counts.groupBy("term").agg(
        F.expr("sum(n) AS n"), F.expr("sum(n_samples) AS n_samples")
    )


def select_top_terms(frequencies: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Select the top ``size`` terms by ``n``, breaking ties by ascending term, and assign each a ``feature`` index."""
    top_terms = frequencies.orderBy(F.desc("n"), "term").limit(size)
    return top_terms.selectExpr(
        "*", "row_number() OVER (PARTITION BY 'all' ORDER BY term) - 1 AS feature"
    )


def fit_vocabulary(
    samples: DataFrame,
    size: int = VOCABULARY_SIZE,
    ngram_range: tuple[int, int] = NGRAM_RANGE,
    tokenizer: Tokenizer = text.split_calls,
) -> Vocabulary:
    """Build a vocabulary from the ``size`` most frequent terms."""
    frequencies = (
        _explode_terms(samples, ngram_range, tokenizer)
        .groupBy("term")
        .agg(F.expr("count(*) AS n"))
    )
    terms = (
        select_top_terms(frequencies, size).select("term").toArrow()["term"].to_pylist()
    )
    return Vocabulary(
        tuple(sorted(terms)), ngram_range, tokenizers.serialize_tokenizer(tokenizer)
    )


def approx_top_terms(
    samples: DataFrame,
    size: int = VOCABULARY_SIZE,
    ngram_range: tuple[int, int] = NGRAM_RANGE,
    error: float = 1e-5,
) -> DataFrame:
    """Approximate ``select_top_terms`` with frequent-items sketches to avoid shuffling the long tail of terms.

    Each ``n`` is accurate to within ``error`` times the total number of occurrences. Sketches are merged in
    two stages so that the final task does not receive one per input split.
    """
    # A sketch with m slots has an error bound of 3.5 / m, and Spark uses a load factor of 0.75.
    max_items_tracked = max(size, round(0.75 * 3.5 / error))
    sketches = (
        _explode_terms(samples, ngram_range, text.split_calls)
        .selectExpr("term", "spark_partition_id() DIV 512 AS relay")
        .groupBy("relay")
        .agg(F.expr(f"approx_top_k_accumulate(term, {max_items_tracked}) AS sketch"))
    )
    # Group by a constant so that empty input returns no rows; a global aggregation would fail on it.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch")
    )
    return select_top_terms(
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {size})) AS (term, n)"
        ),
        size,
    )
