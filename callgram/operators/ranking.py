"""Skew-safe row numbering, top-k and latest-record selection that avoid sending a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callgram.execution import broadcast_if_small, materialize


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 0-based ``position`` in its group, and the ``group_size``.

    Rows are range-partitioned, so a large group spans many tasks. Each task numbers its own partition, and
    a running sum of partition sizes provides the offsets. The checkpoint fixes the range boundaries, which
    Spark determines by sampling. ``order_by`` must define a total order, and the group columns must not be null.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        )
    )
    group_window = Window.partitionBy(*group_cols or [F.lit("all")])
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_slice")
        .agg(F.expr("count(*) AS _size"), F.expr("max(_serial) + 1 AS _stop"))
        .select(
            *group_cols,
            "_slice",
            (
                F.sum("_size").over(group_window.orderBy("_slice")) - F.col("_stop")
            ).alias("_shift"),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    joined_df = partitioned_df.join(
        broadcast_if_small(offsets_df), [*group_cols, "_slice"]
    )
    return joined_df.selectExpr(
        *df.columns, "_serial + _shift AS position", "group_size"
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based rank in ``rank_col``.

    For ``k`` up to the window group limit threshold, Spark limits each input partition to ``k`` rows per group
    before the shuffle. Larger values fall back to range-partitioned numbering.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")
    top_k_df = with_position(df, group_cols, order_by).filter(f"position < {k}")
    return top_k_df.selectExpr(*df.columns, f"int(position + 1) AS {rank_col}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_col: str, **aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key, plus any extra aggregates. Supports streaming."""
    value_cols = [name for name in df.columns if name not in keys]
    agg_exprs = {"latest": F.max_by(F.struct(*value_cols), version_col), **aggregates}
    aggregated_df = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return aggregated_df.select(*keys, "latest.*", *aggregates)
