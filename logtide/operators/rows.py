"""Bounded row previews."""

from __future__ import annotations

from pyspark.sql import DataFrame


def first_rows(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; in ``order_by`` order when given (repeatable).

    Ordered, this plans as a per-partition top-n merged once
    (``TakeOrderedAndProject``), so no full sort happens. Empty input gives
    no rows.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def first_rows_per_group(df: DataFrame, group: list[str], n: int = 100,
                         order_by: list[str] | None = None) -> DataFrame:
    """At most ``n`` rows of every group.

    The rank filter is planned as a group limit applied before the shuffle,
    so no group ever moves more than ``n`` rows per task.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    order = [F.col(c) for c in (order_by or group)]
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= n).drop("_rank")
