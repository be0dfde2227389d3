"""Arrival intervals: tumbling batches and sliding windows.

All windows are epoch-aligned ``[start, end)`` intervals in UTC, computed from
a time column carried in the data (``arrival_ts`` by default), so one function
serves tables and streams and results do not depend on trigger timing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def seconds(length: str | int | float) -> str:
    """Normalise a duration (``10``, ``"10 seconds"``) to Spark's interval text."""
    if isinstance(length, (int, float)):
        return f"{length} seconds"
    return length


def interval_micros(length: str | int | float) -> int:
    """A duration in microseconds (accepts seconds or ``"<n> seconds|minutes|hours"``)."""
    if isinstance(length, (int, float)):
        return int(round(length * 1_000_000))
    value, unit = length.split()
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s").lower()]
    return int(round(float(value) * factor * 1_000_000))


def assign_batches(df: DataFrame, length: str | int = 10, ts: str = "arrival_ts",
                   start: str = "batch_start", end: str = "batch_end") -> DataFrame:
    """Add the one tumbling interval each row falls in.

    ``start`` is ``ts`` rounded down to a whole multiple of ``length`` since the
    epoch; a row exactly on a boundary belongs to the interval starting there.
    """
    w = "_batch_window"
    return (df.withColumn(w, F.window(ts, seconds(length)))
              .withColumn(start, F.col(f"{w}.start"))
              .withColumn(end, F.col(f"{w}.end"))
              .drop(w))


def batch_window(length: str | int = 10, ts: str = "arrival_ts") -> Column:
    """A tumbling window column for ``groupBy``."""
    return F.window(ts, seconds(length))


def sliding_window(length: str | int = 40, slide: str | int = 20, offset: str | int = 0,
                   ts: str = "arrival_ts") -> Column:
    """A sliding window column: every row lands in ``length / slide`` windows.

    Window starts are ``offset`` plus whole multiples of ``slide`` since the
    epoch.
    """
    return F.window(ts, seconds(length), seconds(slide), seconds(offset))


def sliding_window_rows(df: DataFrame, length: str | int = 40, slide: str | int = 20,
                        offset: str | int = 0, ts: str = "arrival_ts",
                        keep: list[str] | None = None) -> DataFrame:
    """One row per input row and window holding its time."""
    keep = ["event_id"] if keep is None else keep
    return (df.select(*keep, sliding_window(length, slide, offset, ts).alias("_w"))
              .select(*keep, F.col("_w.start").alias("window_start"),
                      F.col("_w.end").alias("window_end")))
