"""Sample a corpus to target shares of sources, languages and topics by iterative proportional fitting.

Documents are aggregated into cells, one per combination of categories, with their token counts. Raking (Deming and
Stephan, 1940) scales the cell weights to each target marginal in turn until all are satisfied. A cell's weight,
capped at 1 because sampling is without replacement, is the sampling probability of its documents.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callgram.errors import DataQualityError
from callgram.execution import materialize
from callgram.functions.draws import SEED
from callgram.functions.expressions import typed_literal, expand_struct_once, let
from callgram.llm.columns import text_or_empty, extract_words
from callgram.llm.joins import skew_aware_join
from callgram.llm.tables import stored
from callgram.llm.topics import TopicModel, fit_topics, term_sketch
from callgram.models.counts import from_lists, to_single_array

# Cell tables up to this size are raked as arrays and broadcast. Larger ones use shuffle joins, with the same result.
SMALL_CELLS_BYTES = 8 << 20

_SWEEPS_PER_JOB = 8
_MAX_WEIGHT = 1e9


@dataclass(frozen=True)
class TargetMarginal:
    """The target token shares of the categories in one ``column``.

    If set, ``shares`` gives relative weights, and omitted categories get a share of 0. Otherwise each category's
    share is proportional to its size raised to ``exponent``: 1 preserves the distribution and 0 makes it uniform.
    Shares are normalised over the categories that have tokens. Null is treated as the category ``""``.
    """

    column: str
    shares: Mapping[str, float] | None = None
    exponent: float = 1.0

    def __post_init__(self):
        if self.shares is not None and min(self.shares.values(), default=0) < 0:
            raise ValueError(f"The shares of '{self.column}' must not be negative.")

    def relative_share(self, category: Column, n_tokens: Column) -> Column:
        """Return the unnormalised share of a category with ``n_tokens`` tokens."""
        if self.shares is None:
            return F.pow(n_tokens, self.exponent)
        return F.coalesce(
            F.try_element_at(
                typed_literal(dict(self.shares), "map<string, double>"), category
            ),
            F.lit(0.0),
        )


# Downweights large sources strongly, and dominant languages and topics mildly.
BALANCED_MARGINALS = (
    TargetMarginal("source", exponent=0.5),
    TargetMarginal("lang", exponent=0.7),
    TargetMarginal("topic", exponent=0.9),
)


class MissedTargetWarning(UserWarning):
    """A mixture could not meet all its targets."""


class _RakingResult(NamedTuple):
    """The stored per-row features (``measures``), any fitted ``topics``, and the raked ``cells`` with their ``error``.

    ``fallback`` is the sampling probability for rows whose cell has no tokens.
    """

    measures: DataFrame
    topics: TopicModel | None
    cells: DataFrame
    is_small: bool
    error: float
    fallback: Column


@dataclass(frozen=True)
class MixtureSampler:
    """Samples a fraction ``budget`` of the corpus's tokens so that the sample matches ``margins`` in expectation.

    Tokens are words. For a marginal on ``topic``, ``n_topics`` topics are fitted on all documents if that column is
    missing. Raking stops when every category's relative error is within ``tolerance``, when the probabilities stop
    changing, or after about ``max_sweeps`` sweeps. Targets are missed if marginals conflict, or if a category is too
    small even when fully sampled. That raises an error if ``strict`` is set and warns otherwise; ``report`` shows the
    affected categories.
    """

    margins: Sequence[TargetMarginal] = BALANCED_MARGINALS
    budget: float = 0.6
    seed: int = SEED
    tolerance: float = 1e-4
    max_sweeps: int = 96
    n_topics: int = 8
    strict: bool = False

    def __post_init__(self):
        if not self.margins or not 0 < self.budget <= 1:
            raise ValueError(
                "A mixture needs a margin, and a budget above 0 and at most 1."
            )

    def decide(self, docs: DataFrame) -> DataFrame:
        """Return each input row's ``doc_id``, categories, ``n_tokens``, sampling ``probability`` and ``kept`` flag.

        Every row also has ``target_error``, the maximum relative error of any category, and ``targets_met``, whether
        that error is within tolerance. Sampling uses a hash of seed, id and text, so retries are deterministic and
        duplicate rows get the same decision. All words are counted, regardless of text length. Null and empty texts
        have no tokens and are sampled at their cell's rate, or at the ``budget`` rate if the cell has no tokens.
        Nothing is sampled from a corpus without tokens. Other columns are ignored, and empty input gives an empty
        result.
        """
        fit = self._checked(self._fit(docs))
        categories = (
            F.col("cell")[i].alias(margin.column)
            for i, margin in enumerate(self.margins)
        )
        diagnostics = {
            "target_error": F.lit(fit.error),
            "targets_met": F.lit(fit.error <= self.tolerance),
        }
        decisions = _draw(fit.measures, fit).select(
            "doc_id", *categories, "n_tokens", "probability", "kept"
        )
        return decisions.withColumns(diagnostics)

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``decide`` keeps, with all their columns. Texts are read twice but never shuffled."""
        return (
            _draw(self._measure(docs), self._checked(self._fit(docs)))
            .filter("kept")
            .select("row.*")
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return the available, target and expected token counts for each ``margin`` and ``category``."""
        names = F.lit([margin.column for margin in self.margins])
        counts = ("available_tokens", "target_tokens", "expected_tokens")
        return _summarize_categories(self._fit(docs).cells).select(
            names[F.col("axis")].alias("margin"), "category", *counts
        )

    def _learns_topics(self, docs: DataFrame) -> bool:
        return "topic" not in docs.columns and any(
            margin.column == "topic" for margin in self.margins
        )

    def _measure(self, docs: DataFrame) -> DataFrame:
        """Return each ``row`` with its sampling features. In ``categories``, a topic yet to be fitted is null."""

        def get_category(name: str) -> Column:
            is_unknown = name == "topic" and self._learns_topics(docs)
            return (
                F.lit(None).cast("string")
                if is_unknown
                else F.coalesce(docs[name].cast("string"), F.lit(""))
            )

        def build_text_features(terms: Column) -> Column:
            n_tokens = F.size(terms).cast("long").alias("n_tokens")
            return F.struct(
                n_tokens,
                *(
                    [term_sketch(terms).alias("sketch")]
                    if self._learns_topics(docs)
                    else []
                ),
            )

        return docs.select(
            F.struct("*").alias("row"),
            "doc_id",
            F.array(*(get_category(margin.column) for margin in self.margins)).alias(
                "categories"
            ),
            (get_category("lang") if "lang" in docs.columns else F.lit("")).alias(
                "language"
            ),
            (
                F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), "doc_id", "text"), 11)
                / 2.0**53
            ).alias("draw"),
            expand_struct_once(
                let(extract_words(text_or_empty()), build_text_features)
            ),
        )

    def _fit(self, docs: DataFrame) -> _RakingResult:
        features = stored(self._measure(docs).drop("row"), "mixture-measures")
        topics = (
            fit_topics(features, self.n_topics, seed=self.seed)
            if self._learns_topics(docs)
            else None
        )
        token_counts = (
            _with_cell(features, topics)
            .groupBy("cell")
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        cells = materialize(token_counts.filter("n_tokens > 0"))
        n_tokens, n_bytes = cells.selectExpr(
            "sum(n_tokens)", "sum(64 + octet_length(array_join(cell, '')))"
        ).first()
        is_small = (n_bytes or 0) <= SMALL_CELLS_BYTES

        cells = self._with_targets(
            cells.repartition(1) if is_small else cells,
            self.budget * (n_tokens or 0),
            is_small,
        )
        cells, error = self._rake_arrays(cells) if is_small else self._rake_table(cells)
        shares = (
            margin.relative_share(F.col("cell")[axis], F.lit(1))
            for axis, margin in enumerate(self.margins)
        )
        fallback = F.when(
            F.least(F.lit(n_tokens or 0), *shares) > 0, self.budget
        ).otherwise(0.0)
        return _RakingResult(features, topics, cells, is_small, error, fallback)

    def _checked(self, fit: _RakingResult) -> _RakingResult:
        if fit.error > self.tolerance:
            message = f"A category misses its target by {fit.error:.2%}; Mixture.report shows which."
            if self.strict:
                raise DataQualityError(message)
            warnings.warn(message, MissedTargetWarning, stacklevel=3)
        return fit

    def _with_targets(
        self, cells: DataFrame, token_budget: float, is_small: bool
    ) -> DataFrame:
        """Add ``targets``: for each marginal, the target token count of the cell's category."""
        shares, contributions = [], []
        for axis, margin in enumerate(self.margins):
            cells = _with_marginal_total(
                cells, axis, "n_tokens", is_small
            ).withColumnRenamed("total", f"size_{axis}")
            shares.append(
                margin.relative_share(F.col("cell")[axis], F.col(f"size_{axis}"))
            )
            contributions.append(shares[-1] * F.col("n_tokens") / F.col(f"size_{axis}"))
        totals = cells.agg(*map(F.sum, contributions)).first()
        targets = (
            share * (token_budget / total if total else 0.0)
            for share, total in zip(shares, totals)
        )
        return cells.select("cell", "n_tokens", F.array(*targets).alias("targets"))

    def _rake_table(self, cells: DataFrame) -> tuple[DataFrame, float]:
        """Return the cells with their raked ``weight`` and previous probability (``earlier``), and the final error."""
        cells = cells.withColumn("weight", F.lit(self.budget))
        for _ in range(0, max(self.max_sweeps, 1), _SWEEPS_PER_JOB):
            for _ in range(_SWEEPS_PER_JOB):
                cells = self._sweep(cells)
            cells = materialize(cells)
            rel_error = "abs(try_divide(expected_tokens, target_tokens) - 1)"
            error, delta = (
                x or 0.0
                for x in _summarize_categories(cells)
                .selectExpr(f"max({rel_error})", "max(movement)")
                .first()
            )
            if self._is_settled(error, delta):
                break
        return cells, error

    def _rake_arrays(self, cells: DataFrame) -> tuple[DataFrame, float]:
        """Rake a small cell table on the driver, with the same result as ``_rake_table``.

        Planning a query per sweep would use far more memory than the cells themselves.
        """
        table = cells.sortWithinPartitions("cell").toArrow()
        n_margins = len(self.margins)
        n_tokens = table["n_tokens"].to_numpy()
        targets = from_lists(table["targets"], n_margins).T
        categories = (
            to_single_array(table["cell"])
            .flatten()
            .dictionary_encode()
            .indices.to_numpy()
            .reshape(-1, n_margins)
            .T
        )
        weight = np.full(len(table), float(self.budget))

        def expected_tokens(category: np.ndarray) -> np.ndarray:
            return np.bincount(category, n_tokens * np.minimum(weight, 1))[category]

        for _ in range(0, max(self.max_sweeps, 1), _SWEEPS_PER_JOB):
            for _ in range(_SWEEPS_PER_JOB):
                prev_probability = np.minimum(weight, 1)
                for category, target in zip(categories, targets):
                    weight = np.minimum(
                        weight * _safe_divide(target, expected_tokens(category), 0),
                        _MAX_WEIGHT,
                    )
            error = float(
                np.abs(
                    _safe_divide(
                        np.array([*map(expected_tokens, categories)]), targets, 1
                    )
                    - 1
                ).max(initial=0)
            )
            if self._is_settled(
                error, np.abs(np.minimum(weight, 1) - prev_probability).max(initial=0)
            ):
                break
        raked = table.append_column("weight", pa.array(weight)).append_column(
            "earlier", pa.array(prev_probability)
        )
        return cells.sparkSession.createDataFrame(raked), error

    def _is_settled(self, error: float, delta: float) -> bool:
        return error <= self.tolerance or delta <= self.tolerance**2

    def _sweep(self, cells: DataFrame) -> DataFrame:
        """Scale the weights to every marginal once, saving the previous probability in ``earlier``."""
        cells = cells.withColumn("earlier", F.expr("least(weight, 1)"))
        for axis in range(len(self.margins)):
            scaled = F.expr(
                f"least(weight * coalesce(try_divide(targets[{axis}], total), 0), {_MAX_WEIGHT}D)"
            )
            cells = _with_marginal_total(
                cells, axis, "n_tokens * least(weight, 1)", is_small=False
            ).withColumn("weight", scaled)
        return cells


def _safe_divide(
    dividends: np.ndarray, divisors: np.ndarray, default: float
) -> np.ndarray:
    return np.divide(
        dividends,
        divisors,
        out=np.full(divisors.shape, float(default)),
        where=divisors != 0,
    )


def _with_cell(features: DataFrame, topics: TopicModel | None) -> DataFrame:
    if topics is None:
        return features.withColumn("cell", F.col("categories"))
    with_topics = topics.assign(features).withColumn(
        "topic", F.expr("concat('topic ', topic)")
    )
    return with_topics.withColumn(
        "cell",
        F.transform("categories", lambda category: F.coalesce(category, "topic")),
    )


def _draw(features: DataFrame, fit: _RakingResult) -> DataFrame:
    rates = fit.cells.selectExpr("cell", "least(weight, 1) AS probability")
    # Without a broadcast, both sides of the join come straight from a shuffle, so Spark splits its skewed partitions.
    joined = _with_cell(features, fit.topics).join(
        F.broadcast(rates) if fit.is_small else rates, "cell", "left"
    )
    joined = joined.withColumn("probability", F.coalesce("probability", fit.fallback))
    return joined.withColumn("kept", F.col("draw") < F.col("probability"))


def _summarize_categories(cells: DataFrame) -> DataFrame:
    """Aggregate token counts and the last sweep's maximum probability change by ``axis`` and ``category``."""
    return (
        cells.select("*", F.posexplode("cell").alias("axis", "category"))
        .groupBy("axis", "category")
        .agg(
            F.expr("sum(n_tokens) AS available_tokens"),
            F.expr("max(targets[axis]) AS target_tokens"),
            F.expr("sum(n_tokens * least(weight, 1)) AS expected_tokens"),
            F.expr("max(abs(least(weight, 1) - earlier)) AS movement"),
        )
    )


def _with_marginal_total(
    cells: DataFrame, axis: int, value_expr: str, is_small: bool
) -> DataFrame:
    """Set ``total`` to the sum of ``value_expr`` over all cells with the same category on ``axis``."""
    category = F.col("cell")[axis]
    total = F.sum(F.expr(value_expr))
    if is_small:
        return cells.withColumn("total", total.over(Window.partitionBy(category)))
    keyed = materialize(cells.drop("total").withColumn("category", category))
    totals = keyed.groupBy("category").agg(
        total.alias("total"), F.count("*").alias("n_cells")
    )
    return skew_aware_join(keyed, totals, "category", "n_cells").drop(
        "category", "n_cells"
    )
