"""Schemas and readers for the standard input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callgram.errors import MissingInputError
from callgram.sources import filesystem
from callgram.sources.csv_files import read_csv
from callgram.sources.quoted_csv import read_records
from callgram.sources.raw_files import read_call_counts

# Class labels of the corpus, in the order used by score arrays.
CLASSES = (
    "adware",
    "backdoor",
    "downloader",
    "dropper",
    "spyware",
    "trojan",
    "virus",
    "worm",
)

# ``call_counts`` is omitted because its columns depend on the data.
SCHEMAS = {
    "import_lists": "row_id BIGINT, feed STRING, file STRING, api STRING, class STRING",
    "trace_lines": "line_id BIGINT, delivery_id BIGINT, line STRING",
    "trace_labels": "label_id BIGINT, delivery_id BIGINT, class STRING",
    "count_labels": "sha256 STRING, class STRING",
    "corpus": "sample_id BIGINT, api STRING, class STRING, held_out BOOLEAN",
    "model_bundles": """
        model STRING, classes ARRAY<STRING>, terms ARRAY<STRING>,
        scale_min ARRAY<DOUBLE>, scale_max ARRAY<DOUBLE>,
        nodes ARRAY<STRUCT<tree INT, node INT, feature INT, threshold DOUBLE, low INT, high INT,
                           cover DOUBLE, scores ARRAY<DOUBLE>>>,
        layers ARRAY<STRUCT<weights ARRAY<ARRAY<DOUBLE>>, bias ARRAY<DOUBLE>>>""",
    "explanation_files": """
        file_id BIGINT, model STRING, kind STRING, class STRING, sample_id BIGINT,
        written_at TIMESTAMP, content STRING""",
    "attributions": """
        run_id BIGINT, instance_id BIGINT, class STRING, term STRING, term_count INT,
        phi DOUBLE, base DOUBLE""",
    "fold_logits": """
        run_id BIGINT, instance_id BIGINT, fold INT, label INT, logits ARRAY<DOUBLE>, scored_at TIMESTAMP""",
    "epoch_log": "fit_id BIGINT, epoch INT, train_loss DOUBLE, val_f1 DOUBLE, logged_at TIMESTAMP",
    "trials": """
        trial_id BIGINT, study_id BIGINT, model STRING, state STRING, params STRING,
        fold_f1 ARRAY<DOUBLE>, started_at TIMESTAMP""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, falling back to ``<name>.csv`` with a header row.

    The CSV path may be a directory of files or a single large file, which is split across tasks.
    """
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    schema = None if name == "call_counts" else SCHEMAS[name]
    if filesystem.exists(spark, parquet_path):
        return (spark.read.schema(schema) if schema else spark.read).parquet(
            parquet_path
        )
    if schema and filesystem.is_file(spark, csv_path):
        fields = StructType.fromDDL(schema)
        return read_records(spark, csv_path, fields.names).select(
            *(F.col(field.name).cast(field.dataType) for field in fields)
        )
    if filesystem.exists(spark, csv_path):
        return (
            read_csv(spark, csv_path, schema, line_end=None)
            if schema
            else read_call_counts(spark, csv_path)
        )
    raise MissingInputError(f"Table '{name}' was not found in '{data_dir}'.")


def read_parallel(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough partitions for expensive per-row work. Its first column must be a unique ID.

    An input with fewer partitions than the cluster has cores is hash-partitioned on that ID, one partition per
    core. Larger inputs are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, df.columns[0])
    )
