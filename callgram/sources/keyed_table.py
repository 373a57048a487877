"""A Parquet table that supports upserts by key without rewriting existing files."""

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgram.execution import arrow_schema, create_local_df
from callgram.operators.ranking import latest_per_key
from callgram.sources import filesystem
from callgram.sources.outputs import Existing, append, get_current_version, publish


@dataclass(frozen=True)
class KeyedTable:
    """Merge-on-read table: upserts append rows with an increasing revision, and reads keep the latest row per key.

    An upsert writes only the changed rows and is idempotent, so retrying after a failure produces no duplicates.
    Use ``compact`` to keep reads fast as revisions accumulate.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partition_by: Sequence[str] = ()

    def upsert(self, df: DataFrame, revision: int | None = None) -> None:
        """Insert or replace rows by key. ``revision`` defaults to the current time; streams pass their batch ID."""
        revision_col = (
            F.lit(time.time_ns() if revision is None else revision)
            .cast("bigint")
            .alias("revision")
        )
        append(
            df.select(*arrow_schema(self.schema).names, revision_col),
            self._folder(),
            self.partition_by,
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return latest_per_key(self._revisions(), self.keys, "revision").select(
            *arrow_schema(self.schema).names
        )

    def compact(self) -> None:
        """Publish the latest rows as a snapshot that becomes the base for subsequent upserts and reads."""
        latest_df = latest_per_key(self._revisions(), self.keys, "revision")
        snapshots_dir = f"{self.path}_snapshots"
        publish(
            self.spark,
            snapshots_dir,
            lambda path: append(latest_df, f"{path}/rows", self.partition_by),
            Existing.OVERWRITE,
        )

    def _folder(self) -> str:
        snapshot_dir = get_current_version(self.spark, f"{self.path}_snapshots")
        return f"{snapshot_dir}/rows" if snapshot_dir else self.path

    def _revisions(self) -> DataFrame:
        storage_schema = f"{self.schema}, revision BIGINT"
        data_dir = self._folder()
        if not filesystem.exists(self.spark, data_dir):
            return create_local_df(self.spark, [], storage_schema)
        return self.spark.read.schema(storage_schema).parquet(data_dir)
