"""Per-class sequence length statistics: outlier trimming limits and kernel density estimates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgram.functions import text
from callgram.operators.quantiles import quantile, truncated_quantile, with_cumulative


def _compute_length_histogram(samples_df: DataFrame) -> DataFrame:
    return samples_df.groupBy("class", text.call_count("api").alias("length")).agg(
        F.expr("count(*) AS n")
    )


def compute_length_limits(
    samples_df: DataFrame, lower_percent: int = 5, upper_percent: int = 95
) -> DataFrame:
    """Compute the exact length range, lower and upper quantiles, and outlier count for each class."""
    histogram_df = _compute_length_histogram(samples_df)
    limits_df = (
        with_cumulative(histogram_df, ["class"], "length")
        .groupBy("class")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("min(length) AS min_count"),
            F.expr("max(length) AS max_count"),
            quantile("length", lower_percent).alias(f"q{lower_percent:02}"),
            quantile("length", upper_percent).alias(f"q{upper_percent:02}"),
            truncated_quantile("length", lower_percent).alias("lower_limit"),
            truncated_quantile("length", upper_percent).alias("upper_limit"),
        )
    )
    outlier_count = F.expr(
        "sum(if(length BETWEEN lower_limit AND upper_limit, 0, n)) AS n_outliers"
    )
    return (
        histogram_df.join(limits_df, "class")
        .groupBy(*limits_df.columns)
        .agg(outlier_count)
    )


def approx_length_limits(
    samples_df: DataFrame,
    lower_percent: int = 5,
    upper_percent: int = 95,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate per-class length limits with a mergeable sketch; relative rank error is about ``1 / accuracy``."""
    limits = F.percentile_approx(
        text.call_count("api"), [lower_percent / 100, upper_percent / 100], accuracy
    )
    return (
        samples_df.groupBy("class")
        .agg(F.expr("count(*) AS n_rows"), limits.alias("limits"))
        .selectExpr(
            "class", "n_rows", "limits[0] AS lower_limit", "limits[1] AS upper_limit"
        )
    )


def estimate_length_density(samples_df: DataFrame, points: int = 200) -> DataFrame:
    """Compute a Gaussian kernel density estimate of log10 length per class, using Scott's bandwidth.

    The grid extends three bandwidths beyond the minimum and maximum. Kernels are centered on the length
    histogram's bins, so the cost after the first aggregation is independent of the row count.
    """
    histogram_df = _compute_length_histogram(samples_df).selectExpr(
        "class", "log10(length) AS v", "n"
    )
    by_class = "OVER (PARTITION BY class)"
    return (
        histogram_df.selectExpr(
            "*",
            f"sum(n) {by_class} AS n_rows",
            f"sum(n * v) {by_class} / sum(n) {by_class} AS mean",
            f"min(v) {by_class} AS lowest",
            f"max(v) {by_class} AS highest",
        )
        .filter("lowest < highest")
        .selectExpr(
            "*",
            f"sqrt(sum(n * pow(v - mean, 2)) {by_class} / (n_rows - 1)) / pow(n_rows, 0.2) AS h",
        )
        .selectExpr("*", f"explode(sequence(0, {points - 1})) AS point")
        .selectExpr(
            "*",
            f"lowest - 3 * h + point * (highest - lowest + 6 * h) / {points - 1} AS g",
        )
        .groupBy("class", "point")
        .agg(
            F.expr("pow(10, max(g)) AS length"),
            F.expr(
                "sum(n * exp(-pow((g - v) / h, 2) / 2) / (n_rows * h * sqrt(2 * pi()))) AS density"
            ),
        )
    )
