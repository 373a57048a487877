"""Streaming sinks with exactly-once semantics across restarts.

A job's folder contains its ``checkpoint`` and its output ``table``. Restarting the job with the same folder
resumes from the checkpoint.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from callgram.sources.keyed_table import KeyedTable

# Micro-batches between compactions of a keyed table. This bounds the number of revisions a read has to merge.
COMPACTION_INTERVAL = 100


class RunningJob(NamedTuple):
    """A started streaming query, and a function to ``read`` the current contents of its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.read()


def _create_stream_writer(
    stream: DataFrame, folder: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a checkpointed writer that triggers at an interval (e.g. ``"1 minute"``) or else stops once caught up."""
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def append_to_table(
    stream: DataFrame,
    folder: str,
    trigger_interval: str | None,
    partition_by: Sequence[str] = (),
) -> RunningJob:
    """Append using Spark's file sink, whose commit log hides files from incomplete micro-batches."""
    query = _create_stream_writer(stream, folder, trigger_interval).start(
        f"{folder}/table", "parquet", partitionBy=list(partition_by)
    )
    return RunningJob(
        query,
        lambda: stream.sparkSession.read.schema(stream.schema).parquet(
            f"{folder}/table"
        ),
    )


def upsert_into_table(
    aggregates: DataFrame,
    folder: str,
    trigger_interval: str | None,
    keys: Sequence[str],
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    partition_by: Sequence[str] = (),
) -> RunningJob:
    """Apply ``transform_batch`` to the aggregates updated by each micro-batch, and upsert the result.

    Spark's state store merges the aggregates. Writes are idempotent: a replayed micro-batch produces the same
    rows under the same revision.
    """
    spark = aggregates.sparkSession
    schema_ddl = (
        transform_batch(spark.createDataFrame([], aggregates.schema))
        .schema.toNullable()
        .toDDL()
    )
    table = KeyedTable(spark, f"{folder}/table", schema_ddl, keys, partition_by)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(transform_batch(batch_df), batch_id)
        if (batch_id + 1) % COMPACTION_INTERVAL == 0:
            table.compact()

    return RunningJob(
        _create_stream_writer(aggregates, folder, trigger_interval)
        .outputMode("update")
        .foreachBatch(upsert_batch)
        .start(),
        table.read,
    )
