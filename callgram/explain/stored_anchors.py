"""Parse, render and summarise raw anchor files from previous solver runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgram.execution import broadcast_if_small
from callgram.explain.rules import THRESHOLDS, Formatter, condition, rule_text
from callgram.functions import scores, text
from callgram.functions.documents import parse_document
from callgram.functions.expressions import typed_literal, eval_once
from callgram.operators.ranking import latest_per_key

ANCHOR_DOCUMENT_SCHEMA = (
    "data STRUCT<anchor ARRAY<STRING>, precision DOUBLE, coverage DOUBLE>"
)

# Matches a predicate's suffix in reverse: an unsigned decimal number, then an operator with optional surrounding
# whitespace. Matching from the end finds the shortest term without backtracking over long text.
_WHITESPACE_PATTERN = f"[{text.WHITE_SPACE}]*"
_REVERSED_SUFFIX_PATTERN = (
    rf"\A(?:[0-9]+\.?[0-9]*|\.[0-9]+){_WHITESPACE_PATTERN}=?[<>=]{_WHITESPACE_PATTERN}"
)


def _filter_anchor_files(files: DataFrame) -> DataFrame:
    return files.filter(F.col("kind").isin(*THRESHOLDS))


def _parse_anchor_data(files: DataFrame) -> DataFrame:
    data = parse_document("content", ANCHOR_DOCUMENT_SCHEMA)["data"]
    return files.select("*", eval_once(data).alias("data")).selectExpr(
        "* EXCEPT (content, data)", "data.*"
    )


def _split_predicate(predicates: DataFrame) -> DataFrame:
    """Split ``predicate`` into the strings ``term``, ``op`` and ``number``, all null if ``parsed`` is false."""
    suffix = F.reverse(
        F.regexp_extract(F.reverse("predicate"), _REVERSED_SUFFIX_PATTERN, 0)
    )
    return (
        predicates.select("*", eval_once(suffix).alias("ending"))
        .withColumn("ending", F.expr("nullif(ending, '')"))
        .selectExpr(
            "* EXCEPT (ending)",
            "ending IS NOT NULL AS parsed",
            "left(predicate, length(predicate) - length(ending)) AS term",
            "regexp_extract(ending, '[<>=]+', 0) AS op",
            "regexp_extract(ending, '[0-9.]+', 0) AS number",
        )
    )


def parse_predicates(files: DataFrame) -> DataFrame:
    """Return one ``(file_id, position, parsed, term, op, cut)`` row per predicate in each readable anchor file."""
    predicates = _parse_anchor_data(_filter_anchor_files(files)).selectExpr(
        "file_id", "posexplode(anchor) AS (position, predicate)"
    )
    return _split_predicate(predicates).selectExpr(
        "file_id", "position", "parsed", "term", "op", "double(number) AS cut"
    )


def _explode_model_terms(model_table: DataFrame) -> DataFrame:
    exploded = model_table.selectExpr(
        "model",
        "posexplode(arrays_zip(terms, scale_min, scale_max)) AS (feature, entry)",
    )
    return exploded.selectExpr(
        "model",
        "feature",
        "entry.terms AS term",
        "entry.scale_min AS lowest",
        "if(entry.scale_max = entry.scale_min, 1, entry.scale_max - entry.scale_min) AS span",
    )


def _unscaled_count() -> Column:
    """Convert the network's scaled threshold to a call count. Decimals stop ``0.29 * 100`` truncating to 28."""
    decimal_sql = """try_cast(number AS DECIMAL(24, 18)) * try_cast(span AS DECIMAL(12, 3))
               + try_cast(lowest AS DECIMAL(12, 3))"""
    return F.expr(
        f"coalesce(try_cast({decimal_sql} AS BIGINT), floor(double(number) * span + lowest))"
    )


def render_anchors(
    files: DataFrame, model_table: DataFrame, formatter: Formatter = rule_text
) -> DataFrame:
    """Return the latest anchor file per model, kind and sample, with its ``status`` and, if ``ok``, its ``rule``.

    Each row also includes the file's ``class``, its reported ``precision`` and ``coverage``, and its
    ``predicates``, each with a ``term``, an ``op`` and a ``condition`` on the term's count.
    ``formatter`` builds the rule text from the array of predicate strings and the class.
    """
    keys = ["model", "kind", "sample_id"]
    latest = latest_per_key(
        _filter_anchor_files(files).select(*keys, "file_id", "class", "content"),
        keys,
        "file_id",
    )
    exploded = _parse_anchor_data(latest).selectExpr(
        "* EXCEPT (anchor)",
        "anchor IS NULL AS unreadable",
        "posexplode_outer(anchor) AS (position, predicate)",
    )
    predicates = (
        _split_predicate(exploded)
        .join(
            broadcast_if_small(_explode_model_terms(model_table)),
            ["model", "term"],
            "left",
        )
        .withColumn("count", F.when(F.col("model") == "net", _unscaled_count()))
        .selectExpr(
            "*",
            "if(model = 'net', concat_ws(' ', term, op, count), predicate) AS shown",
            "coalesce(count, double(number)) AS cut",
        )
        .withColumn("condition", condition("feature", "op", "cut"))
    )
    status_sql = """CASE WHEN bool_or(unreadable OR (position IS NOT NULL AND NOT parsed)) THEN 'malformed'
                     WHEN count(position) = 0 THEN 'not_found'
                     WHEN count(feature) < count(position) THEN 'unknown_term' ELSE 'ok' END AS status"""
    return (
        predicates.groupBy(*keys, "file_id", "class")
        .agg(
            F.expr(status_sql),
            F.expr("first(precision) AS precision"),
            F.expr("first(coverage) AS coverage"),
            F.expr(
                "sort_array(collect_list(struct(position, shown, term, op, condition))) AS predicates"
            ),
        )
        .withColumn(
            "rule",
            F.when(
                F.col("status") == "ok",
                formatter(F.col("predicates.shown"), F.col("class")),
            ),
        )
    )


def distinct_rules(anchors: DataFrame) -> DataFrame:
    """Deduplicate the valid rules from ``render_anchors``, counting each rule's source files in ``n_files``."""
    return (
        anchors.filter("status = 'ok'")
        .groupBy("model", "rule", "class")
        .agg(
            F.expr("first(predicates.condition) AS conditions"),
            F.expr("count(*) AS n_files"),
        )
    )


def summarize_anchor_quality(anchors: DataFrame) -> DataFrame:
    """Count the valid rendered anchors and aggregate their reported metrics per model and kind."""
    is_valid = F.col("status") == "ok"
    threshold = typed_literal(THRESHOLDS, "MAP<STRING, DOUBLE>")[F.col("kind")]
    precision, coverage = (
        F.when(is_valid & scores.is_finite(name), F.col(name))
        for name in ("precision", "coverage")
    )
    n_predicates = F.when(is_valid, F.size("predicates"))
    return anchors.groupBy("model", "kind").agg(
        F.count("*").alias("n_files"),
        F.count_if(is_valid).alias("n_ok"),
        F.count_if(precision >= threshold).alias("n_reached"),
        F.avg(precision).alias("mean_precision"),
        F.avg(coverage).alias("mean_coverage"),
        F.avg(n_predicates).alias("mean_predicates"),
        F.max(n_predicates).alias("max_predicates"),
    )
