"""Streaming file sources for the standard tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from callgram.session import new_scratch_path
from callgram.sources.tables import SCHEMAS, read_table

REPLAY_BATCHES = 3


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder, using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of about ``n_batches`` micro-batches, e.g. for a backfill.

    A table with enough Parquet files is streamed in place. Otherwise it is first copied, unchanged and in
    storage order, into several files.
    """
    df = read_table(spark, data_dir, table_name)
    folder = f"{data_dir}/{table_name}.parquet"
    files = [path for path in df.inputFiles() if f"/{table_name}.parquet/" in path]
    if len(files) < n_batches:
        folder = new_scratch_path(spark, f"{table_name}-replay")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            folder
        )
        files = spark.read.schema(df.schema).parquet(folder).inputFiles()
    return read_stream(spark, folder, table_name, max(1, len(files) // n_batches))
