"""Build the training dataset from cleaned sources: class filtering, call cleaning and outlier trimming."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgram.execution import broadcast_if_small, materialize
from callgram.functions import text
from callgram.functions.expressions import eval_once
from callgram.operators.quantiles import truncated_quantile, with_cumulative
from callgram.operators.ranking import with_position


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning settings. A class needs at least ``min_class_rows`` rows or ``min_class_percent`` of all rows."""

    min_class_rows: int = 700
    min_class_percent: int = 2
    mangled_prefixes: Sequence[str] = text.MANGLED_PREFIXES
    lower_percent: int = 5
    upper_percent: int = 95
    expected_classes: int = 8

    def keeps_class(self, n_rows: Column, total_rows: Column) -> Column:
        """Return whether a class with ``n_rows`` out of ``total_rows`` meets either size threshold."""
        return (n_rows >= self.min_class_rows) | (
            n_rows * 100 >= total_rows * self.min_class_percent
        )


def clean_sequences(
    df: DataFrame, prefixes: Sequence[str] = text.MANGLED_PREFIXES
) -> DataFrame:
    """Remove mangled names from ``api``, lowercase the rest, and add ``removed`` and ``api_count``.

    Prefixes are case-sensitive, so removal runs before lowercasing. Sequences left empty become null.
    Supports streaming DataFrames.
    """
    # Prepend a comma so that a single replacement removes each call together with its separator.
    remaining_calls = F.regexp_replace(
        F.concat(F.lit(","), "api"), f",{text.prefix_pattern(prefixes)}[^,]*", ""
    )
    counted_df = df.select(
        "*", eval_once(remaining_calls).alias("_survivors")
    ).withColumns(
        {
            "_text": F.expr("substring(_survivors, 2)"),
            "_count": text.call_count("_survivors") - 1,
        }
    )
    has_content = text.has_content("_text")
    return counted_df.withColumns(
        {
            "api": F.when(has_content, F.lower("_text")),
            "removed": F.coalesce(text.call_count("api") - F.col("_count"), F.lit(0)),
            "api_count": F.when(has_content, F.col("_count")).otherwise(0),
        }
    ).drop("_survivors", "_text", "_count")


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union named ``(id, api, class)`` sources into ``(source, source_id, api, class)``."""
    source_dfs = (
        df.select(
            F.lit(name).alias("source"),
            F.col(df.columns[0]).alias("source_id"),
            "api",
            "class",
        )
        for name, df in sources.items()
    )
    return reduce(DataFrame.unionByName, source_dfs)


def compute_class_distribution(
    sources: Mapping[str, DataFrame], rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Rank lowercased classes by row count, with an ``n_<source>`` count per source and a ``kept`` flag."""
    counts_df = materialize(
        union_sources(sources)
        .groupBy(F.lower("class").alias("class"))
        .agg(
            *(
                F.count_if(F.col("source") == name).alias(f"n_{name}")
                for name in sources
            ),
            F.expr("count(*) AS n_rows"),
        )
    )
    meets_min_size = rules.keeps_class(
        F.col("n_rows"), counts_df.selectExpr("sum(n_rows)").scalar()
    )
    ranked_df = with_position(
        counts_df.filter("class IS NOT NULL"), [], [F.desc("n_rows"), "class"]
    )
    return ranked_df.select(
        *counts_df.columns,
        F.expr("int(position + 1) AS position"),
        meets_min_size.alias("kept"),
    )


class DatasetCleaning:
    """Clean the unioned sources and expose the resulting samples and an audit log.

    Rows are cleaned once and aggregated into a profile of counts by class and length. Class sizes, length
    limits and per-stage row counts are derived from that profile, so sequences are never shuffled by class.
    """

    def __init__(self, unioned_df: DataFrame, rules: CleaningRules = CleaningRules()):
        self._rules = rules
        normalized_df = unioned_df.withColumns(
            {"class": F.lower("class"), "raw_api": F.col("api")}
        )
        self._cleaned = materialize(
            clean_sequences(normalized_df, rules.mangled_prefixes)
        )
        profile_df = materialize(
            self._cleaned.groupBy("class", "api_count")
            .agg(F.expr("count(*) AS n"), F.expr("sum(removed) AS removed"))
            .selectExpr("*", "sum(n) OVER (PARTITION BY class) AS class_rows")
        )
        meets_min_size = rules.keeps_class(
            F.col("class_rows"), profile_df.selectExpr("sum(n)").scalar()
        )
        self._profile = profile_df.withColumn(
            "class_kept", meets_min_size | F.isnull("class")
        ).selectExpr(
            "*", "class_kept AND class IS NOT NULL AND api_count > 0 AS complete"
        )
        self._limits = broadcast_if_small(
            with_cumulative(self._profile.filter("complete"), ["class"], "api_count")
            .groupBy("class")
            .agg(
                truncated_quantile("api_count", rules.lower_percent).alias(
                    "lower_limit"
                ),
                truncated_quantile("api_count", rules.upper_percent).alias(
                    "upper_limit"
                ),
            )
        )

    def _with_final(self, df: DataFrame) -> DataFrame:
        within_limits_sql = (
            "coalesce(api_count BETWEEN lower_limit AND upper_limit, false) AS final"
        )
        return df.join(self._limits, "class", "left").selectExpr("*", within_limits_sql)

    def rows(self) -> DataFrame:
        """Return the retained samples as ``(source, source_id, api, class, api_count)``."""
        retained_df = self._with_final(self._cleaned).filter("final")
        return retained_df.select("source", "source_id", "api", "class", "api_count")

    def class_count(self) -> int:
        """Count the distinct classes in the retained samples."""
        return (
            self._with_final(self._profile)
            .filter("final")
            .select("class")
            .distinct()
            .count()
        )

    def audit_log(self) -> DataFrame:
        """Return per-stage metrics as ``(metric, class, value)``; ``class`` is empty for overall metrics."""
        profile_df = self._with_final(self._profile)
        overall_df = profile_df.selectExpr(
            "'' AS class",
            "coalesce(sum(n), 0) AS rows_before",
            "coalesce(sum(n) FILTER (WHERE class_kept), 0) AS rows_after_class_filter",
            "coalesce(sum(removed) FILTER (WHERE class_kept), 0) AS mangled_removed",
            "coalesce(sum(n) FILTER (WHERE complete), 0) AS rows_after_missing",
            "min(api_count) FILTER (WHERE complete) AS min_count",
            "max(api_count) FILTER (WHERE complete) AS max_count",
            "coalesce(sum(n) FILTER (WHERE final), 0) AS rows_after",
        )
        per_class_df = (
            profile_df.filter("class IS NOT NULL")
            .groupBy("class", "lower_limit", "upper_limit")
            .agg(
                F.expr("sum(n) AS class_rows_before"),
                F.expr("sum(if(final, n, NULL)) AS class_rows_after"),
            )
        )
        return (
            _unpivot_metrics(overall_df)
            .unionByName(_unpivot_metrics(self._distinct_calls()))
            .unionByName(_unpivot_metrics(per_class_df).filter("value IS NOT NULL"))
        )

    def _distinct_calls(self) -> DataFrame:
        """Count distinct calls before and after cleaning in one pass, deduplicating before normalizing."""
        is_mangled = F.col("call").rlike(
            f"\\A{text.prefix_pattern(self._rules.mangled_prefixes)}"
        )
        return (
            self._with_final(self._cleaned)
            .select("final", F.explode(text.split_calls("raw_api")).alias("call"))
            .distinct()
            .groupBy(F.lower(text.strip("call")))
            .agg(F.bool_or(F.col("final") & ~is_mangled).alias("remains"))
            .selectExpr(
                "'' AS class",
                "count(*) AS calls_before",
                "count_if(remains) AS calls_after",
            )
        )


def _unpivot_metrics(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.unpivot("class", None, "metric", "value").select(
        "metric", "class", "value"
    )
