"""Heavy hitters in bounded memory: mergeable Misra-Gries summaries.

Every task folds its rows into at most ``capacity`` counters. When the
counters overflow, the (capacity + 1)-th largest count is subtracted from all
of them and non-positive ones are dropped; the task remembers the total it
subtracted. A kept count never exceeds the true count, and falls short of it
by at most the task's subtracted total. Summaries of all tasks are merged by
one small aggregation, so the shuffle carries at most ``capacity`` rows per
task whatever the data size or skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.session import materialize


def _summarize(key: str, capacity: int):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        subtracted = 0
        for batch in batches:
            counters = counters.add(batch[key].value_counts(), fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = int(counters.nlargest(capacity + 1).iloc[-1])
                subtracted += cut
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({key: list(counters.index) + [None],
                            "n": list(counters.to_numpy(dtype="int64")) + [subtracted]})
    return fold


def heavy_hitters(df: DataFrame, key: str, k: int = 100, capacity: int = 2000,
                  estimate: str = "estimate") -> DataFrame:
    """The ``k`` most frequent non-null values of ``key`` with over-estimated counts.

    With ``D`` the summed per-task shortfall bound (at most N / (capacity + 1)
    for N rows), each value's estimate is its merged count plus ``D``, so
    ``true <= estimate <= true + N / (capacity + 1)``. Any value holding more
    than ``D`` rows is kept by the merge, so the frequent values are never
    lost.
    """
    summaries = (df.select(key).filter(F.col(key).isNotNull())
                   .mapInPandas(_summarize(key, capacity), f"{key} string, n long"))
    merged = materialize(summaries.groupBy(key).agg(F.sum("n").alias("n")), "heavy-hitter-summary")
    shortfall = merged.select(F.sum(F.when(F.col(key).isNull(), F.col("n")))).scalar()
    return (merged.filter(F.col(key).isNotNull())
                  .select(key, (F.col("n") + F.coalesce(shortfall, F.lit(0))).alias(estimate))
                  .orderBy(F.desc(estimate), key)
                  .limit(k))
