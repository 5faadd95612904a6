"""Window functions for skewed groups that may be too large for one task.

A plain window sends a whole group to one task. Here the rows are range-partitioned by the group
keys and sort order together, which splits a skewed group across consecutive partitions of normal
size. Only one summary row per group and partition crosses partition boundaries.

``order_by`` must have no ties within a group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineflow.functions.columns import ColumnOrName
from lineflow.operators.joins import lookup
from lineflow.session import materialize


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``row_number``, starting at 1 within each group, and ``group_size``."""
    partitioned = _range_partition(df, keys, order_by)
    partition_stats = partitioned.groupBy(*keys, "_slice").agg(
        F.count("*").alias("n"), F.min("_at").alias("start")
    )
    cumulative_count = F.sum("n").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = partition_stats.select(
        *keys,
        "_slice",
        (cumulative_count - F.expr("n + start - 1")).alias("_shift"),
        F.sum("n").over(Window.partitionBy(*keys)).alias("group_size"),
    )
    with_offsets = lookup(partitioned, offsets, [*keys, "_slice"], "inner")
    return with_offsets.selectExpr(
        "* EXCEPT (_slice, _at, _shift)", "_at + _shift AS row_number"
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], value_col: str
) -> DataFrame:
    """Add ``running_total`` of ``value_col``, including the current row, and ``group_total``."""
    partitioned = _range_partition(df, keys, order_by)
    partition_totals = partitioned.groupBy(*keys, "_slice").agg(
        F.sum(value_col).alias("n")
    )
    cumulative_total = F.sum("n").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = partition_totals.select(
        *keys,
        "_slice",
        (cumulative_total - F.col("n")).alias("_carried"),
        F.sum("n").over(Window.partitionBy(*keys)).alias("group_total"),
    )
    local_running_total = F.sum(value_col).over(
        Window.partitionBy(*keys, "_slice").orderBy("_at")
    )
    return (
        lookup(partitioned, offsets, [*keys, "_slice"], "inner")
        .withColumn("running_total", F.col("_carried") + local_running_total)
        .drop("_slice", "_at", "_carried")
    )


def with_first_and_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    fields: Sequence[str],
) -> DataFrame:
    """Add ``fields`` of the group's ``first`` row and of the ``previous`` row, as structs.

    ``previous`` is null in a group's first row.
    """
    partitioned = _range_partition(df, keys, order_by)
    value_struct = F.struct(*fields)
    partition_bounds = partitioned.groupBy(*keys, "_slice").agg(
        F.min_by(value_struct, "_at").alias("head"),
        F.max_by(value_struct, "_at").alias("tail"),
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    # Only a group that began in an earlier partition needs carry-over: at most one row per partition.
    carryover = partition_bounds.select(
        *keys,
        "_slice",
        F.first("head").over(group_window).alias("first"),
        F.lag("tail").over(group_window).alias("previous"),
    ).filter("previous IS NOT NULL")
    local_window = Window.partitionBy(*keys, "_slice").orderBy("_at")
    return (
        lookup(partitioned, carryover, [*keys, "_slice"])
        .withColumns(
            {
                "first": F.coalesce("first", F.first(value_struct).over(local_window)),
                "previous": F.coalesce(
                    F.lag(value_struct).over(local_window), "previous"
                ),
            }
        )
        .drop("_slice", "_at")
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort ``df`` and add the partition id ``_slice`` and an index ``_at``, consecutive within it.

    Partition boundaries come from a random sample, so the result is materialized to ensure that
    both consumers see the same boundaries.
    """
    sorted_df = df.orderBy(*keys, *order_by)
    return materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _at",
        )
    )
