"""Parallel reader for large CSV files with multiline quoted values.

Spark cannot split such a file, because a line alone does not show whether it starts inside a quoted field. It does if
and only if an odd number of quotes precede it (Ge, Li, Eilebrecht, Chandramouli and Kossmann, 2019). The file is
therefore read as text lines, using Spark's input splits. The first pass counts the quotes in each split and derives
each split's initial quote state from a running sum. The second pass assembles lines into records. Only records that
cross a split boundary need to be merged from fragments. Both passes use only Spark SQL and the built-in text reader.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgram.errors import DataQualityError, MissingInputError
from callgram.execution import broadcast_if_small, materialize
from callgram.functions.expressions import let, eval_once
from callgram.sources import filesystem

# Matches the next field and its comma: either quoted with inner quotes doubled, or unquoted with no quotes or commas.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'

_SPLIT_KEYS = ["file_path", "split_start"]


def read_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read UTF-8 CSV with the header ``columns`` as strings, adding a consecutive zero-based ``position``.

    Empty fields are null if unquoted and empty strings if quoted. Backslashes are not escape characters. Records end
    with LF or CRLF, and blank lines between them are skipped. For a directory, positions continue across files in
    file name order. A header mismatch or an unclosed quote raises ``DataQualityError``. A record with an unescaped
    quote or the wrong number of fields fails the job that reads it.
    """
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"No CSV data was found at '{path}'.")
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS serial",
        "value",
        """octet_length(value) - octet_length(replace(value, '"')) AS n_quotes""",
    )
    records_df = _assemble_records(
        _extract_record_fragments(lines_df, _compute_split_quote_states(lines_df))
    )

    headers_df = records_df.filter("is_header").select(
        _fields(F.col("text")).alias("names")
    )
    n_headers, n_matching = headers_df.agg(
        F.count("*"), F.count_if(F.col("names") == F.lit(list(columns)))
    ).first()
    if not n_headers or n_matching < n_headers:
        raise DataQualityError(f"The header of '{path}' is not {','.join(columns)}.")

    def validate_field_count(fields: Column) -> Column:
        error_message = F.format_string(
            f"Record %d of '%s' is not {len(columns)} CSV fields.",
            "position",
            F.lit(path),
        )
        return F.when(F.size(fields) == len(columns), fields).otherwise(
            F.raise_error(error_message)
        )

    fields_col = eval_once(let(_fields(F.col("text")), validate_field_count)).alias(
        "fields"
    )
    parsed_df = records_df.filter("NOT is_header").select("position", fields_col)
    return parsed_df.select(
        "position", *(F.col("fields")[i].alias(name) for i, name in enumerate(columns))
    )


def _compute_split_quote_states(lines_df: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (``starts_quoted``, 0 or 1) and zero-based index (``task``)."""
    splits_df = materialize(
        lines_df.groupBy(*_SPLIT_KEYS).agg(F.expr("sum(n_quotes) AS n_quotes"))
    )
    if (
        unclosed := splits_df.groupBy("file_path")
        .agg(F.expr("sum(n_quotes) % 2 AS is_open"))
        .filter("is_open = 1")
        .first()
    ):
        raise DataQualityError(f"A quote is left open in '{unclosed.file_path}'.")
    quotes_before = F.sum("n_quotes").over(
        Window.partitionBy("file_path").orderBy("split_start")
    ) - F.col("n_quotes")
    task_id = (
        F.row_number().over(Window.partitionBy(F.lit("all")).orderBy(*_SPLIT_KEYS)) - 1
    )
    return materialize(
        splits_df.select(
            *_SPLIT_KEYS,
            (quotes_before % 2).alias("starts_quoted"),
            task_id.alias("task"),
        )
    )


def _extract_record_fragments(lines_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Group lines into one fragment per record and split.

    ``number`` is the fragment's index within its split; ``begins`` and ``ends`` flag a record's first and last
    fragment. Each split gets its own task, so the data sorted per task does not grow with the file size.
    """
    running_window = (
        Window.partitionBy("task")
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ends_record = (
        F.col("starts_quoted") + F.sum("n_quotes").over(running_window)
    ) % 2 == 0
    joined_df = lines_df.join(broadcast_if_small(states_df), _SPLIT_KEYS).drop(
        *_SPLIT_KEYS
    )
    flagged_df = joined_df.repartitionById(
        max(states_df.count(), 1), "task"
    ).withColumn("ends", ends_record)
    filtered_df = flagged_df.filter(~(F.col("ends") & F.col("value").isin("", "\r")))
    numbered_df = filtered_df.withColumn(
        "number", F.count_if("ends").over(running_window) - F.col("ends").cast("int")
    )
    fragments_df = numbered_df.groupBy("task", "number").agg(
        _concat_ordered_lines("serial", "value").alias("text"),
        F.expr("number > 0 OR max(starts_quoted) = 0 AS begins"),
        F.expr("any(ends) AS ends"),
    )
    return materialize(
        fragments_df.join(
            broadcast_if_small(states_df.select("task", *_SPLIT_KEYS)), "task"
        ).drop("task")
    )


def _assemble_records(fragments_df: DataFrame) -> DataFrame:
    """Merge fragments into complete records with ``position``, ``is_header`` and ``text`` columns."""
    file_window, global_window = (
        Window.partitionBy(key).orderBy(*_SPLIT_KEYS)
        for key in (F.col("file_path"), F.lit("all"))
    )
    n_headers = F.dense_rank().over(
        Window.partitionBy(F.lit("all")).orderBy("file_path")
    )
    offsets_df = (
        fragments_df.groupBy(*_SPLIT_KEYS)
        .agg(F.expr("count_if(ends) AS n"))
        .select(
            *_SPLIT_KEYS,
            (F.sum("n").over(file_window) == F.col("n")).alias("opens_file"),
            (F.sum("n").over(global_window) - F.col("n") - n_headers).alias("shift"),
        )
    )
    key_cols = {
        "position": F.expr("shift + number"),
        "is_header": F.expr("opens_file AND number = 0"),
    }
    keyed_df = fragments_df.join(
        broadcast_if_small(offsets_df), _SPLIT_KEYS
    ).withColumns(key_cols)
    cross_split_df = (
        keyed_df.filter("NOT (begins AND ends)")
        .groupBy(*key_cols, "file_path")
        .agg(_concat_ordered_lines("split_start", "text"))
    )
    return (
        keyed_df.filter("begins AND ends")
        .select(*key_cols, "text")
        .union(cross_split_df.drop("file_path"))
    )


def _concat_ordered_lines(order_col: str, text_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text_col)))[text_col], "\n"
    )


def _fields(record: Column) -> Column:
    """Parse a CSV record into an array of field values, or null if it is malformed."""

    def parse_field(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).when(field != "", field)

    def parse_record(text: Column) -> Column:
        matches = F.regexp_extract_all(
            F.concat(text, F.lit(",")), F.lit(_FIELD_PATTERN), 1
        )
        return let(
            matches,
            lambda fields: F.when(
                F.array_join(fields, ",") == text, F.transform(fields, parse_field)
            ),
        )

    return let(F.rtrim(F.make_valid_utf8(record), F.lit("\r")), parse_record)
