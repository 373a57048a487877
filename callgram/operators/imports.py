"""Deduplicate and reconcile import list feeds: ``share`` is the main feed, and ``sample`` should be a subset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgram.functions import text
from callgram.operators.joins import salted_join

# Lowercased prefix that precedes the hash in main-feed file names.
VIRUSSHARE_PREFIX = "virusshare_"


def get_first_submissions(import_lists_df: DataFrame) -> DataFrame:
    """Return the earliest main-feed row per raw file name, with ``n_submissions``. Supports streaming DataFrames."""
    return (
        import_lists_df.filter("feed = 'share'")
        .groupBy("file")
        .agg(
            F.expr("min_by(struct(row_id, api, class), row_id) AS kept"),
            F.expr("count(*) AS n_submissions"),
        )
        .selectExpr("kept.row_id", "file", "kept.api", "kept.class", "n_submissions")
    )


def flag_first_submissions(records_df: DataFrame) -> DataFrame:
    """Add ``is_first`` to flag the earliest record per feed and raw file name, including null file names."""
    first_positions_df = records_df.groupBy("feed", "file").agg(
        F.expr("min(position) AS position")
    )
    flags_df = first_positions_df.selectExpr("feed", "position", "true AS is_first")
    return records_df.join(flags_df, ["feed", "position"], "left").fillna(
        False, "is_first"
    )


def check_subset_containment(import_lists_df: DataFrame) -> DataFrame:
    """For each sample-feed row, count the main-feed rows with the same normalized file name."""
    normalized_name = F.lower(text.strip("file"))
    share_counts_df = (
        import_lists_df.filter("feed = 'share'")
        .groupBy(F.replace(normalized_name, F.lit(VIRUSSHARE_PREFIX)).alias("file_key"))
        .agg(F.expr("count(*) AS n"))
    )
    sample_feed_df = import_lists_df.filter("feed = 'sample'").select(
        "row_id", normalized_name.alias("file_key")
    )
    return salted_join(
        sample_feed_df, share_counts_df, ["file_key"], "row_id", "left"
    ).selectExpr(
        "row_id",
        "file_key",
        "coalesce(n, 0) AS share_rows",
        "n IS NOT NULL AS contained",
    )


def summarize_containment(containment_df: DataFrame) -> DataFrame:
    """Return a one-row summary of how many sample-feed rows match the main feed, and whether all do."""
    return containment_df.selectExpr(
        "count(*) AS n_sample_rows",
        "count_if(contained) AS n_contained",
        "count_if(NOT contained) = 0 AS all_contained",
    )
