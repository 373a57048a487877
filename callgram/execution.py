"""Spark execution helpers: checkpointing, bounded collects and Arrow UDFs."""

import io
import math
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callgram.errors import TooLargeError
from callgram.session import new_scratch_path, get_shared_dir
from callgram.sources import filesystem

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 << 20

Batches = Iterator[pa.RecordBatch]

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, which survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, scratch_name: str) -> DataFrame:
    """Like ``materialize``, as a Parquet table in the shared folder, for loops that join their own results.

    A checkpoint inherits its plan's size estimate, and a join multiplies two of them. After a few rounds the optimizer
    would compute with numbers of millions of digits. A table has its true size.
    """
    path = new_scratch_path(df.sparkSession, scratch_name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table. Raise ``TooLargeError`` if it has more than ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise TooLargeError(f"Expected at most {limit:,} {description}.")
    return table


def collect_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> pa.Table | None:
    """Collect ``df`` if it is small enough to broadcast; otherwise return ``None``.

    Row count and byte size are measured on the executors, so no rows of an oversized table reach the driver.
    """
    row = F.struct("*")
    n_bytes = F.coalesce(F.sum(F.octet_length(F.to_json(row))), F.lit(0))
    is_small = (F.count("*") <= limit) & (n_bytes <= BROADCAST_BYTES)
    collected = (
        df.limit(limit + 1)
        .agg(F.when(is_small, F.collect_list(row)).alias("rows"))
        .toArrow()["rows"][0]
    )
    return pa.Table.from_struct_array(collected.values) if collected.is_valid else None


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast a join input if its measured size allows; otherwise rebalance it for AQE skew handling."""
    table = collect_if_small(df, limit)
    if table is None:
        # Spark splits a skewed join only if each side reads directly from its own shuffle.
        return df.hint("rebalance")
    return F.broadcast(df.sparkSession.createDataFrame(table, df.schema))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local tuples, with its size known to the optimizer."""
    schema = arrow_schema(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def repartition_across_cores(df: DataFrame, *keys: str, waves: int = 1) -> DataFrame:
    """Hash-partition ``df`` across all cores before a step that is expensive relative to its input size.

    Increase ``waves`` to run more, smaller tasks, which balances the load when per-row cost is skewed.
    """
    spark = df.sparkSession
    n_partitions = max(
        waves * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(n_partitions, *keys)


def paginate(df: DataFrame, page_size: int, *keys: str) -> list[DataFrame]:
    """Materialize ``df`` and split it into pages of about ``page_size`` rows, keeping equal keys together.

    Multiple pages are written as table partitions, so reading one page does not scan the others.
    """
    df = materialize(df)
    n_pages = math.ceil(df.count() / page_size)
    if n_pages <= 1:
        return [df] * n_pages
    path = new_scratch_path(df.sparkSession, "pages")
    page_id = F.pmod(F.xxhash64(*keys), F.lit(n_pages))
    df.withColumn("_page", page_id).hint("rebalance", "_page").write.parquet(
        path, partitionBy="_page"
    )
    partition_dirs = sorted(
        name
        for name in filesystem.children(df.sparkSession, path)
        if name.startswith("_page=")
    )
    return [
        df.sparkSession.read.schema(df.schema).parquet(f"{path}/{name}")
        for name in partition_dirs
    ]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[dict]], ddl: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dictionaries of columns."""
    ship_package(df.sparkSession)
    schema = arrow_schema(ddl)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield from pa.table(columns, schema).to_batches()
        # The worker may now idle for a long time, and Arrow's allocator would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, ddl)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], dict], ddl: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns a dictionary of columns. Callers must bound group sizes."""
    ship_package(df.sparkSession)
    schema = arrow_schema(ddl)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(func(group), schema), ddl
    )


def arrow_function(func: Callable[..., pa.Array], ddl: str) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as an Arrow UDF."""
    ship_package(SparkSession.active())
    return F.arrow_udf(func, ddl)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed on them."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_module_files(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        path = f"{new_scratch_path(spark, 'package')}.zip"
        filesystem.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(filesystem.qualify_path(spark, path))
        _shipped_contexts.add(spark.sparkContext)


def _iter_module_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
