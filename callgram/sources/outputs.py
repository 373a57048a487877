"""Versioned job outputs and append-only logs. Existing data is never modified or deleted.

An output is a directory of numbered versions (``v1``, ``v2``, ...). A version is committed by writing a
completion marker, and readers use the latest committed version. An interrupted job therefore never exposes
partial results, and an output stays readable while it is being replaced.
"""

import logging
import re
from collections.abc import Callable, Sequence
from enum import StrEnum
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgram.errors import MissingInputError, OutputExistsError
from callgram.execution import run_concurrently
from callgram.sources import filesystem

COMPLETION_MARKER = "_COMPLETE"

log = logging.getLogger(__name__)


class Existing(StrEnum):
    """Save mode to apply when a job's output already exists."""

    KEEP = "keep"
    OVERWRITE = "overwrite"
    ERROR = "error"


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    names = filesystem.children(spark, path)
    return sorted(
        (int(name[1:]) for name in names if re.fullmatch("v[1-9][0-9]*", name)),
        reverse=True,
    )


def get_current_version(spark: SparkSession, path: str) -> str | None:
    """Return the directory of an output's latest committed version, or ``None`` if there is none."""
    version_dirs = (
        f"{path}/v{version}" for version in _list_version_numbers(spark, path)
    )
    return next(
        (
            d
            for d in version_dirs
            if filesystem.exists(spark, f"{d}/{COMPLETION_MARKER}")
        ),
        None,
    )


def list_incomplete_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the directories of uncommitted versions that are newer than the current version."""
    version_dirs = (
        f"{path}/v{version}" for version in _list_version_numbers(spark, path)
    )
    return list(
        takewhile(
            lambda d: not filesystem.exists(spark, f"{d}/{COMPLETION_MARKER}"),
            version_dirs,
        )
    )


def require_version(spark: SparkSession, path: str, description: str) -> str:
    """Like ``get_current_version``, but raise ``MissingInputError`` if no committed version exists."""
    version_dir = get_current_version(spark, path)
    if version_dir is None:
        raise MissingInputError(f"No complete {description} was found at '{path}'.")
    return version_dir


def publish(
    spark: SparkSession,
    path: str,
    write_fn: Callable[[str], object],
    if_exists: Existing = Existing.KEEP,
) -> str:
    """Write and commit a new version via ``write_fn``, subject to ``if_exists``. Return the current version's path."""
    if_exists = Existing(if_exists)
    current_dir = get_current_version(spark, path)
    if current_dir and if_exists is Existing.ERROR:
        raise OutputExistsError(f"'{path}' already holds a complete output.")
    if current_dir and if_exists is Existing.KEEP:
        log.info("Keeping %s.", current_dir)
        return current_dir
    version_dir = f"{path}/v{max(_list_version_numbers(spark, path), default=0) + 1}"
    write_fn(version_dir)
    filesystem.write_bytes(spark, f"{version_dir}/{COMPLETION_MARKER}")
    return version_dir


def write_tables(folder: str, **tables: DataFrame) -> None:
    """Write new Parquet tables under ``folder`` concurrently."""
    write_fns = [
        partial(df.write.parquet, f"{folder}/{name}") for name, df in tables.items()
    ]
    run_concurrently(next(iter(tables.values())).sparkSession, *write_fns)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table, rebalancing partitions to avoid small or oversized files."""
    df.hint("rebalance", *partition_by).write.parquet(
        path, mode="append", partitionBy=list(partition_by)
    )


def append_log(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet log, adding a ``logged_at`` timestamp column if it is missing."""
    if "logged_at" not in df.columns:
        df = df.withColumn("logged_at", F.current_timestamp())
    append(df, path, partition_by)
