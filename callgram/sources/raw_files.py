"""Readers for raw feeds: text and CSV files without row IDs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from callgram.errors import MissingInputError
from callgram.execution import broadcast_if_small, materialize, run_concurrently
from callgram.functions import text
from callgram.sources import filesystem
from callgram.sources.csv_files import read_csv
from callgram.sources.quoted_csv import read_records


def _add_file_positions(scan_df: DataFrame, per_file: bool) -> DataFrame:
    """Add ``file_name`` and a consecutive zero-based ``position``, either per file or across all files.

    A large file is read as multiple splits. Rows are numbered within each split and then offset using the
    cumulative split sizes, which avoids sorting the rows themselves.
    """
    with_metadata_df = materialize(
        scan_df.selectExpr(
            "*",
            "_metadata.file_name AS file_name",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS serial",
        )
    )
    split_keys = ["file_name", "split_start"]
    running_window = Window.partitionBy(
        "file_name" if per_file else F.lit("all")
    ).orderBy(*split_keys)
    offsets_df = (
        with_metadata_df.groupBy(*split_keys)
        .agg(F.expr("count(*) AS n"), F.expr("max(serial) + 1 AS stop"))
        .select(
            *split_keys,
            (F.sum("n").over(running_window) - F.col("stop")).alias("shift"),
        )
    )
    joined_df = with_metadata_df.join(broadcast_if_small(offsets_df), split_keys)
    return joined_df.selectExpr(
        *scan_df.columns, "file_name", "serial + shift AS position"
    )


def _number_rows_by_delivery(scan_df: DataFrame) -> DataFrame:
    """Number rows per file and parse ``delivery_id`` from file names of the form ``<delivery_id>[.<extension>]``."""
    delivery_id = F.expr(
        """coalesce(try_cast(substring_index(file_name, '.', 1) AS BIGINT),
                    raise_error(concat(file_name, ' is not named by its delivery number')))"""
    )
    return _add_file_positions(scan_df, per_file=True).withColumn(
        "delivery_id", delivery_id
    )


def read_trace_files(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless trace files, one per delivery, as ``(delivery_id, position, api, n_calls)``.

    Each line is a sample. Whitespace-only lines are dropped before positions are assigned.
    """
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"No trace files were found at '{path}'.")
    lines_df = _number_rows_by_delivery(
        spark.read.text(path, lineSep="\n").filter(text.has_content("value"))
    )
    samples_df = lines_df.select(
        "delivery_id", "position", text.trace_to_sequence("value").alias("api")
    )
    return samples_df.withColumn("n_calls", text.call_count("api"))


def read_trace_delivery(
    spark: SparkSession, trace_path: str, label_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read one trace file and its label CSV as the tables ``trace_lines`` and ``trace_labels``."""
    if not filesystem.exists(spark, trace_path):
        raise MissingInputError(f"No trace file was found at '{trace_path}'.")
    lines_df = _add_file_positions(
        spark.read.text(trace_path, lineSep="\n"), per_file=False
    )
    labels_df = read_records(spark, label_path, ["class"])
    return (
        lines_df.selectExpr(
            "position AS line_id", "1L AS delivery_id", "value AS line"
        ),
        labels_df.selectExpr(
            "position AS label_id", "1L AS delivery_id", "nullif(class, '') AS class"
        ),
    )


def read_feed_records(
    spark: SparkSession, share_path: str, sample_path: str
) -> DataFrame:
    """Read and union the two CSV feeds as ``(feed, position, file, api, class)``, splitting each across tasks."""

    def read_feed(name: str, path: str) -> DataFrame:
        return read_records(spark, path, ["file", "api", "class"]).select(
            F.lit(name).alias("feed"), "*"
        )

    share_df, sample_df = run_concurrently(
        spark,
        lambda: read_feed("share", share_path),
        lambda: read_feed("sample", sample_path),
    )
    return share_df.union(sample_df)


def read_import_feeds(
    spark: SparkSession, share_path: str, sample_path: str
) -> DataFrame:
    """Read the two CSV feeds as the table ``import_lists``.

    Row IDs are even for the main (``share``) feed and odd for the ``sample`` feed, and increase in file order.
    """
    records_df = read_feed_records(spark, share_path, sample_path)
    return records_df.selectExpr(
        "2 * position + int(feed = 'sample') AS row_id", "feed", "file", "api", "class"
    )


def read_call_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the wide call count table from CSV, with call names from the header. Truncated rows get null counts."""
    header = read_csv(spark, path, None, line_end=None).columns
    fields = [
        StructField(name, StringType() if name == "sha256" else IntegerType())
        for name in header
    ]
    return spark.read.csv(
        path, StructType(fields), header=True, escape='"', enforceSchema=False
    )
