"""Summary statistics for sources of labelled sequences."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgram.execution import create_local_df
from callgram.functions import text
from callgram.operators.ranking import with_position


def _union_sources(sources: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    source_dfs = (
        df.select(F.lit(name).alias("source"), *columns) for name, df in sources.items()
    )
    return reduce(DataFrame.unionByName, source_dfs)


def build_source_report(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each source in one pass and return ``(source, section, item, n, position)``.

    The ``samples`` section holds the row count, ``class`` the classes by size, and ``call`` the sorted calls.
    """
    unioned_df = _union_sources(sources, "api", "class")
    items_df = (
        unioned_df.selectExpr(
            "source",
            """explode(map('samples', array(''), 'class', array(class), 'call', split(nullif(api, ''), ',')))
               AS (section, items)""",
        )
        .selectExpr("source", "section", "explode(items) AS item", "1L AS n")
        .filter("item IS NOT NULL")
    )
    zero_count_rows = [(name, "samples", "", 0) for name in sources]
    counts_df = (
        items_df.union(
            create_local_df(
                unioned_df.sparkSession, zero_count_rows, items_df.schema.toDDL()
            )
        )
        .groupBy("source", "section", "item")
        .agg(F.expr("sum(n) AS n"))
    )
    ranked_df = with_position(
        counts_df,
        ["source", "section"],
        [F.expr("if(section = 'class', -n, 0)"), "item"],
    )
    return ranked_df.selectExpr(*counts_df.columns, "position + 1 AS position")


def approx_distinct_calls(
    sources: Mapping[str, DataFrame], relative_error: float = 0.013
) -> DataFrame:
    """Estimate the number of distinct normalized calls per source and overall (``all``) with HyperLogLog."""
    unioned_df = _union_sources(sources, "api")
    estimates_df = (
        unioned_df.select("source", text.split_calls(F.lower("api")).alias("calls"))
        .selectExpr("source", "size(calls) AS n_calls", "calls")
        .selectExpr(
            "source", "n_calls", "posexplode(array_distinct(calls)) AS (position, call)"
        )
        .select(
            "source",
            F.expr("if(position = 0, n_calls, 0) AS n_calls"),
            text.strip("call").alias("call"),
        )
        .rollup("source")
        .agg(
            F.sum("n_calls").alias("n_tokens"),
            F.approx_count_distinct("call", relative_error).alias("calls"),
        )
        .selectExpr(
            "coalesce(source, 'all') AS source", "n_tokens", "calls AS distinct_calls"
        )
    )
    names_df = create_local_df(
        unioned_df.sparkSession,
        [(name,) for name in (*sources, "all")],
        "source STRING",
    )
    return names_df.join(estimates_df, "source", "left").fillna(0)
