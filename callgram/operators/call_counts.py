"""Transformations for the wide call-count table (one column per API call) and its label table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgram.functions.expressions import typed_literal

METADATA_COLUMNS = ("sha256", "malware")

# A null count makes the sum null, so this also rejects truncated rows.
_USABLE_ROW_CONDITION = "coalesce(sha256 IS NOT NULL AND aggregate(counts, 0L, (so_far, n) -> so_far + n) > 0, false)"


def _call_names(call_counts: DataFrame) -> Column:
    return typed_literal(
        [name for name in call_counts.columns if name not in METADATA_COLUMNS],
        "ARRAY<STRING>",
    )


def _pack_counts(call_counts: DataFrame) -> DataFrame:
    """Return ``(sha256, counts)``. Columns are renamed by position because call names may contain any character."""
    safe_names = [
        name if name in METADATA_COLUMNS else f"c{i}"
        for i, name in enumerate(call_counts.columns)
    ]
    call_cols_sql = ", ".join(
        name for name in safe_names if name not in METADATA_COLUMNS
    )
    return call_counts.toDF(*safe_names).selectExpr(
        "sha256", f"cast(array({call_cols_sql}) AS ARRAY<INT>) AS counts"
    )


def _aggregate_by_hash(df: DataFrame, value_col: str) -> DataFrame:
    """Return the row count, distinct value count and minimum value for each hash."""
    value_counts = df.groupBy("sha256", value_col).agg(F.expr("count(*) AS n"))
    return value_counts.groupBy("sha256").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("count(*) AS n_variants"),
        F.expr(f"min({value_col}) AS {value_col}"),
    )


def unpivot_call_counts(call_counts: DataFrame) -> DataFrame:
    """Unpivot the table to one ``(sha256, call, position, n)`` row per positive count."""
    return (
        _pack_counts(call_counts)
        .filter("sha256 IS NOT NULL")
        .selectExpr("sha256", "posexplode(counts) AS (position, n)")
        .filter("n > 0")
        .select(
            "sha256",
            F.get(_call_names(call_counts), "position").alias("call"),
            "position",
            "n",
        )
    )


def summarize_row_counts(call_counts: DataFrame) -> DataFrame:
    """Return a single row with the row counts before and after filtering out incomplete and empty rows."""
    return _pack_counts(call_counts).selectExpr(
        "count(*) AS rows_before", f"count_if({_USABLE_ROW_CONDITION}) AS rows_after"
    )


def find_duplicate_hashes(call_counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the hashes of usable samples that are duplicated in the count table or the label table."""
    usable_df = _pack_counts(call_counts).filter(_USABLE_ROW_CONDITION)
    output_cols = ["sha256", "n_rows", "n_variants"]
    duplicate_samples = _aggregate_by_hash(usable_df, "counts").filter("n_rows > 1")
    duplicate_labels = _aggregate_by_hash(labels, "class").filter("n_rows > 1")
    matched_labels = duplicate_labels.join(
        usable_df.select("sha256").distinct(), "sha256"
    )
    return duplicate_samples.selectExpr("'counts' AS side", *output_cols).unionByName(
        matched_labels.selectExpr("'labels' AS side", *output_cols)
    )


def compute_label_coverage(call_counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the per-table row counts and label match status for every hash in either table."""
    samples = _pack_counts(call_counts).selectExpr(
        "sha256", f"{_USABLE_ROW_CONDITION} AS usable"
    )
    status_expr = """CASE WHEN count_rows = 0 THEN 'no_sample' WHEN usable_rows = 0 THEN 'unusable'
                     WHEN label_rows = 0 THEN 'no_label' ELSE 'matched' END AS status"""
    return (
        samples.unionByName(labels.select("sha256"), allowMissingColumns=True)
        .filter("sha256 IS NOT NULL")
        .groupBy("sha256")
        .agg(
            F.expr("count(usable) AS count_rows"),
            F.expr("count_if(usable) AS usable_rows"),
            F.expr("count_if(usable IS NULL) AS label_rows"),
        )
        .selectExpr("*", status_expr)
    )


def build_labelled_sequences(call_counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Expand counts into ``(sha256, api, class)`` for hashes with exactly one usable row and one label."""

    def exclude_duplicate_hashes(df: DataFrame, value_col: str) -> DataFrame:
        per_hash = df.groupBy("sha256").agg(
            F.expr("count(*) AS n"), F.first(value_col).alias(value_col)
        )
        return per_hash.filter("n = 1").drop("n")

    repeated_names = F.zip_with(
        _call_names(call_counts), "counts", lambda name, n: F.array_repeat(name, n)
    )
    return (
        exclude_duplicate_hashes(
            _pack_counts(call_counts).filter(_USABLE_ROW_CONDITION), "counts"
        )
        .join(exclude_duplicate_hashes(labels, "class"), "sha256")
        .select(
            "sha256", F.array_join(F.flatten(repeated_names), ",").alias("api"), "class"
        )
    )
