"""Per-interval counts, zero-filled interval lists and running totals.

Counting is always a ``groupBy`` on the interval (and key), so Spark combines
partial counts map-side before the shuffle: a hot key (one client sending a
tenth of all traffic) costs one partial row per task, never a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.operators.parse import is_get
from logtide.session import materialize
from logtide.operators.windows import batch_window, interval_micros, sliding_window

# Longest array one generator call builds when expanding interval ranges.
RANGE_CHUNK = 4096
# Intervals that one task adds up in order for a running total.
_BLOCK = 4096


def _index(start: Column, length_us: int) -> Column:
    return F.floor(F.unix_micros(start) / F.lit(length_us)).cast("bigint")


def _start_of(index: Column, length_us: int) -> Column:
    return F.timestamp_micros(index * F.lit(length_us))


def explode_range(df: DataFrame, lo: Column, hi: Column, out: str = "idx",
                  chunk: int = RANGE_CHUNK, spread: bool = False) -> DataFrame:
    """One row per integer in ``[lo, hi]`` for every input row.

    The range is cut into chunks of at most ``chunk`` values, so no single
    generated array grows with the length of the range. With ``spread`` the
    chunks are hash-distributed before they are expanded, so a range coming
    from one row (a whole time span) is generated by many tasks.
    """
    c = "_range_chunk"
    chunks = df.withColumn(c, F.explode(F.sequence(F.floor(lo / chunk), F.floor(hi / chunk))))
    if spread:
        chunks = chunks.repartition(c)
    return (chunks.withColumn(out, F.explode(F.sequence(
                      F.greatest(lo, F.col(c) * chunk),
                      F.least(hi, F.col(c) * chunk + (chunk - 1)))))
                  .drop(c))


def fill_interval_gaps(counts: DataFrame, length: str | int, value: str,
                       start: str = "batch_start", end: str = "batch_end") -> DataFrame:
    """Add a zero row for every empty interval between the first and the last.

    ``counts`` holds one row per occupied interval (``start`` and ``value``).
    ``counts`` is materialized once (it has one row per occupied interval),
    the first and last interval come from scalar subqueries over it, and the
    full interval list is generated in bounded chunks and outer-joined with
    the counts on the interval index. Both sides grow with the time span, not
    with the data.
    """
    length_us = interval_micros(length)
    occupied = materialize(counts.select(_index(F.col(start), length_us).alias("idx"), value),
                           "interval-counts")
    lo = occupied.select(F.min("idx")).scalar()
    hi = occupied.select(F.max("idx")).scalar()
    grid = explode_range(counts.sparkSession.range(1), lo, hi, spread=True).select("idx")
    filled = grid.join(occupied, "idx", "left")
    return filled.select(_start_of(F.col("idx"), length_us).alias(start),
                         _start_of(F.col("idx") + 1, length_us).alias(end),
                         F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value))


def count_per_batch(df: DataFrame, length: str | int = 2, ts: str = "arrival_ts",
                    value: str = "events", fill_gaps: bool = True) -> DataFrame:
    """Rows per tumbling interval; with ``fill_gaps`` empty intervals count 0."""
    counts = (df.groupBy(batch_window(length, ts).alias("w"))
                .agg(F.count(F.lit(1)).alias(value))
                .select(F.col("w.start").alias("batch_start"),
                        F.col("w.end").alias("batch_end"), value))
    return fill_interval_gaps(counts, length, value) if fill_gaps else counts


def get_count_per_batch(requests: DataFrame, length: str | int = 10, ts: str = "arrival_ts",
                        fill_gaps: bool = True) -> DataFrame:
    """Requests whose method contains GET (case-sensitive) per interval.

    An interval with requests but no GET counts 0; with ``fill_gaps`` so does
    an interval with no request at all between the first and the last.
    """
    counts = (requests.groupBy(batch_window(length, ts).alias("w"))
                      .agg(F.count_if(is_get()).alias("get_requests"))
                      .select(F.col("w.start").alias("batch_start"),
                              F.col("w.end").alias("batch_end"), "get_requests"))
    return fill_interval_gaps(counts, length, "get_requests") if fill_gaps else counts


def key_count_per_batch(requests: DataFrame, key: str, value: str, length: str | int = 10,
                        ts: str = "arrival_ts") -> DataFrame:
    """Rows per interval and key, for keys with at least one row there."""
    return (requests.groupBy(batch_window(length, ts).alias("w"), key)
                    .agg(F.count(F.lit(1)).alias(value))
                    .select(F.col("w.start").alias("batch_start"),
                            F.col("w.end").alias("batch_end"), key, value))


def url_hits_per_batch(requests: DataFrame, length: str | int = 10,
                       ts: str = "arrival_ts") -> DataFrame:
    """Hits per requested URL (exact matched text) per interval."""
    return key_count_per_batch(requests, "request", "hits", length, ts)


def method_count_per_batch(requests: DataFrame, length: str | int = 10,
                           ts: str = "arrival_ts") -> DataFrame:
    """Requests per method text per interval; methods compare exactly."""
    return key_count_per_batch(requests, "method", "requests", length, ts)


def interval_counts(requests: DataFrame, key: str, length: str | int = 10,
                    ts: str = "arrival_ts") -> DataFrame:
    """Rows per (interval index, key): ``idx``, ``key``, ``n``."""
    length_us = interval_micros(length)
    return (requests.groupBy(batch_window(length, ts).alias("w"), key)
                    .agg(F.count(F.lit(1)).alias("n"))
                    .select(_index(F.col("w.start"), length_us).alias("idx"), key, "n"))


def running_totals_from_counts(per: DataFrame, key: str, length: str | int = 10,
                               value: str = "total") -> DataFrame:
    """Cumulative counts per key at every interval from the key's first to the last.

    ``per`` holds per-interval counts (``idx``, ``key``, ``n``). Counts are
    summed in order within blocks of ``_BLOCK`` intervals, and what the key
    had before the block is added, so a key's history is spread over tasks.
    Each running total then stands for the intervals up to the key's next
    occurrence (or the overall last interval), generated in bounded chunks.
    """
    length_us = interval_micros(length)
    per = materialize(per, "interval-key-counts")
    last = per.select(F.max("idx")).scalar()
    per = per.withColumn("block", F.floor(F.col("idx") / _BLOCK))
    blocks = Window.partitionBy(key).orderBy("block")
    before = (per.groupBy(key, "block").agg(F.sum("n").alias("n"), F.min("idx").alias("first"))
                 .select(F.col(key).alias("of"), F.col("block").alias("at_block"),
                         (F.sum("n").over(blocks) - F.col("n")).alias("before"),
                         F.lead("first").over(blocks).alias("next_block")))
    order = Window.partitionBy(key, "block").orderBy("idx")
    runs = per.join(before, F.col(key).eqNullSafe(F.col("of")) & (F.col("block") == F.col("at_block"))).select(
        key, "idx", (F.col("before") + F.sum("n").over(order)).alias(value),
        F.coalesce(F.lead("idx").over(order), "next_block").alias("next_idx"))
    spans = explode_range(runs, F.col("idx"),
                          F.coalesce(F.col("next_idx") - 1, last), out="at")
    return spans.select(_start_of(F.col("at"), length_us).alias("batch_start"), key,
                        F.col(value).cast("bigint").alias(value))


def running_key_totals(requests: DataFrame, key: str = "method", length: str | int = 10,
                       ts: str = "arrival_ts", value: str = "total") -> DataFrame:
    """Cumulative rows per key at the end of every interval.

    One row per interval (first to last, none skipped) and every key seen in
    it or before, so keys never expire and totals never fall.
    """
    per = interval_counts(requests, key, length, ts)
    return running_totals_from_counts(per, key, length, value)


def running_method_totals(requests: DataFrame, length: str | int = 10,
                          ts: str = "arrival_ts") -> DataFrame:
    return running_key_totals(requests, "method", length, ts, "total")


def status_counts_window(requests: DataFrame, length: str | int = 40, slide: str | int = 20,
                         offset: str | int = 0, ts: str = "arrival_ts") -> DataFrame:
    """Requests per response code in sliding windows, counted row by row."""
    return (requests.groupBy(sliding_window(length, slide, offset, ts).alias("w"), "respcode")
                    .agg(F.count(F.lit(1)).alias("requests"))
                    .select(F.col("w.start").alias("window_start"),
                            F.col("w.end").alias("window_end"), "respcode", "requests"))


def status_counts_reduce_window(requests: DataFrame, length: str | int = 40,
                                slide: str | int = 20, offset: str | int = 0,
                                ts: str = "arrival_ts") -> DataFrame:
    """The same counts, reduced per slide-long pane first, then merged per window.

    Each request is counted once, in its pane; every pane's partial count is
    then added to the ``length / slide`` windows that cover it. Rows are
    expanded after the reduction, so the expansion touches one row per pane
    and code instead of one per request.
    """
    length_us, slide_us = interval_micros(length), interval_micros(slide)
    if length_us % slide_us:
        raise ValueError("window length must be a whole multiple of the slide")
    panes = (requests.groupBy(sliding_window(slide, slide, offset, ts).alias("p"), "respcode")
                     .agg(F.count(F.lit(1)).alias("n"))
                     .select(F.col("p.start").alias("pane_start"), "respcode", "n"))
    shifts = F.sequence(F.lit(0), F.lit(length_us // slide_us - 1))
    covering = (panes.select("pane_start", "respcode", "n", F.explode(shifts).alias("k"))
                     .select(F.timestamp_micros(F.unix_micros("pane_start")
                                                - F.col("k") * F.lit(slide_us))
                              .alias("window_start"), "respcode", "n"))
    return (covering.groupBy("window_start", "respcode")
                    .agg(F.sum("n").cast("bigint").alias("requests"))
                    .select("window_start",
                            F.timestamp_micros(F.unix_micros("window_start") + F.lit(length_us))
                             .alias("window_end"), "respcode", "requests"))


def status_groups_window(requests: DataFrame, length: str | int = 40, slide: str | int = 20,
                         offset: str | int = 0, ts: str = "arrival_ts") -> DataFrame:
    """Per window and response code, the list of per-request values (each 1).

    Every value is the constant 1, so the list is built from the count after
    partial aggregation; the shuffle moves counts, not one value per request.
    """
    counts = status_counts_window(requests, length, slide, offset, ts)
    return counts.select("window_start", "window_end", "respcode",
                         F.array_repeat(F.lit(1), F.col("requests").cast("int")).alias("ones"))
