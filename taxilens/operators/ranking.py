"""Ranking within groups, top-k, and one global order with positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame,
    partition_by: list[str],
    order_by: list[Column],
    k: int | None = None,
    rank_column: str = "rank",
) -> DataFrame:
    """Number each group's rows 1, 2, ... in ``order_by`` order, without gaps.

    With ``k``, keep ranks ``1..k`` only; ties never extend the list.  The filter on
    ``row_number`` lets Spark plan a group limit on both sides of the shuffle.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    ranked = df.withColumn(rank_column, F.row_number().over(window))
    if k is not None:
        ranked = ranked.where(F.col(rank_column) <= k)
    return ranked


def global_position(df: DataFrame, order_by: list[Column], position_column: str = "position") -> DataFrame:
    """Sort all rows in one order and number them 1..n, without a single-task window.

    The sort is a distributed range sort.  Each row's position is its index inside
    its sorted partition plus the number of rows in the partitions before it; the
    per-partition counts are one row per partition, so broadcasting them is bounded
    by the partition count.  The sorted rows are checkpointed first, so both uses
    see the same partitioning even if a task is retried.
    """
    spark = df.sparkSession
    from taxilens.session import checkpoint_root

    checkpoint_root(spark)
    sorted_rows = (
        df.orderBy(*order_by)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__index", F.monotonically_increasing_id() - F.shiftleft(F.col("__part").cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    counts = sorted_rows.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    ).fillna(0, subset=["__offset"])
    numbered = sorted_rows.join(F.broadcast(offsets), "__part").withColumn(
        position_column, F.col("__offset") + F.col("__index") + 1
    )
    return numbered.drop("__part", "__index", "__offset").orderBy(position_column)
