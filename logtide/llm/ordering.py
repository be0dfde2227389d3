"""Ranks and running totals over a table too large to order in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.session import materialize

_ROWS_PER_PART = 1 << 33


def with_rank(df: DataFrame, *order: str) -> DataFrame:
    """The rows with ``rank``: how many rows come before, by the columns ``order``.

    Spark sorts the rows into ranges, one for each task. The rows are written
    once with their place in their range; what comes before each range is
    summed over one row per range. Rows equal in ``order`` rank in any order.
    """
    placed = materialize(df.orderBy(*order).withColumn("__at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("__at", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy(part.alias("part")).count()
             .select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before")))
    return (placed.join(F.broadcast(parts), part == F.col("part"))
            .withColumn("rank", F.col("__before") + F.col("__at") % _ROWS_PER_PART)
            .drop("part", "__before", "__at"))


def with_running_total(df: DataFrame, group: str, value: str, *order: str) -> DataFrame:
    """The rows with ``total_before``: the sum of ``value`` over the earlier rows of their group, by ``order``."""
    placed = materialize(df.orderBy(group, *order).withColumn("__at", F.monotonically_increasing_id())
                         .withColumn("__part", F.shiftright("__at", 33)), "ordered")
    earlier = Window.partitionBy(group, "__part").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy(group, "__part").agg(F.sum(value).alias("sum"))
             .select(F.col(group).alias("__group"), F.col("__part").alias("part"),
                     F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("__before")))
    return (placed.withColumn("__inside", F.coalesce(F.sum(value).over(earlier), F.lit(0)))
            .join(F.broadcast(parts), F.col("__part").eqNullSafe(F.col("part"))
                  & F.col(group).eqNullSafe(F.col("__group")))
            .withColumn("total_before", F.col("__before") + F.col("__inside"))
            .drop("__at", "__part", "part", "__group", "__before", "__inside"))
