"""The input tables of a text corpus, and intermediate tables in the shared folder."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from callgram.session import new_scratch_path
from callgram.sources.outputs import publish

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_writers: dict[SparkSession, tuple[int, str]] = {}
_conf_lock = threading.Lock()


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and the 0/1 labels ``quality`` and ``toxic`` for the labelled subset of documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete a query's shuffle files as soon as the query finishes.

    The setting is session-wide, so the first writer to enter enables it and the last to exit restores it.
    """
    with _conf_lock:
        n_writers, original_value = _active_writers.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        _active_writers[spark] = n_writers + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _conf_lock:
            n_writers, original_value = _active_writers.pop(spark)
            if n_writers > 1:
                _active_writers[spark] = n_writers - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``rows`` once into a Parquet table of the shared folder, and read that.

    Like a checkpoint, the table survives lost executors. It is smaller, and can be read column by column.
    Nothing needs the shuffles behind it afterwards, so Spark is told to release their disk space at once.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    with releasing_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def load_or_materialize(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Like ``stored``, but at a fixed path that later runs can reuse. Skips ``compute`` if the table is complete."""

    def write(output_dir: str) -> None:
        df = compute()
        with releasing_shuffles(spark):
            df.write.parquet(f"{output_dir}/rows")

    return spark.read.parquet(f"{publish(spark, path, write)}/rows")
