"""Streams that remember what they have seen for a while: events passed on once, and bursts of errors.

Collectors deliver some events twice, and not in order. Both jobs therefore
wait ``delay`` seconds, by arrival time, before they forget: an event that
comes later than that behind the latest one is dropped, and counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logtide.operators.failures import Burst, join_bursts
from logtide.operators.parse import parse_access_log
from logtide.sources.streams import union_all
from logtide.streaming import jobs, sinks

DAY = 86_400


def once(events: DataFrame, delay: int = DAY) -> DataFrame:
    """The stream's events without repeats of an ``event_id``, whose copies all have the same ``arrival_ts``.

    An id is remembered until its copies would be late. Spark takes an event
    exactly ``delay`` behind for late, hence the millisecond more.
    """
    return (events.withWatermark("arrival_ts", f"{delay * 1000 + 1} milliseconds")
            .dropDuplicatesWithinWatermark(["event_id"]))


def start_event_dedup(events: jobs.Streams, output_dir: str, delay: int = DAY, trigger: dict | None = None,
                      checkpoint_dir: str | None = None) -> StreamingQuery:
    """Append each event to ``events`` once, unchanged."""
    merged = union_all(events if isinstance(events, list) else [events])
    return jobs.start_append(once(merged, delay), output_dir, "events", trigger, checkpoint_dir)


def count_late_rows(query: StreamingQuery, output_dir: str, every: float = 5) -> None:
    """Wait for the query to stop, and record how many rows each trigger dropped as late in ``late``."""
    def record() -> None:
        for progress in query.recentProgress:
            dropped = sum(state["numRowsDroppedByWatermark"] for state in progress["stateOperators"])
            batch = int(progress["batchId"])
            if dropped and known.get(batch) != dropped:
                known[batch] = dropped
                row = spark.createDataFrame([(dropped,)], "late_rows long").coalesce(1)
                sinks.write_batch(row, f"{output_dir}/late", batch, query.id)

    spark, known = SparkSession.active(), {}
    while not query.awaitTermination(every):
        record()
    record()


def read_late_rows(spark: SparkSession, output_dir: str) -> int:
    """How many rows were dropped as late so far."""
    late = sinks.read_batches(spark, f"{output_dir}/late", jobs._schema("late_rows long"))
    return late.agg(F.sum("late_rows")).first()[0] or 0


# -- bursts of errors ----------------------------------------------------------------------

_PARTS = "ip string, start long, end long, errors long, first array<long>"
_STATE = "starts array<long>, ends array<long>, errors array<long>, first array<array<long>>"
_REPORTS = "ip string, start long, end long, alert long, errors long, closed boolean"
_ALERTS = ("ip string, burst_start timestamp, burst_end timestamp, alert_ts timestamp, errors long, closed boolean")


def _parts(pause: int, least: int):
    """Each task joins its errors first, so that a client with very many sends on only a few parts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values(["ip", "at"])
            starts = (batch["ip"] != batch["ip"].shift()) | (batch["at"].diff() >= pause)
            parts = batch.groupby(starts.cumsum(), sort=False)
            yield pd.DataFrame({"ip": parts["ip"].first(), "start": parts["at"].min(), "end": parts["at"].max(),
                                "errors": parts["at"].size(), "first": parts["at"].apply(lambda at: at.iloc[:least].tolist())})
    return run


def _follow(pause: int, least: int):
    """Keep the open bursts of one client; a timer closes a burst once no error can join it any more."""
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known: list[Burst] = list(zip(*state.get, strict=True)) if state.exists else []
        new = [(start, end, errors, first.tolist()) for batch in batches
               for start, end, errors, first in batch[["start", "end", "errors", "first"]].itertuples(index=False)]
        reached = state.getCurrentWatermarkMs() * 1000
        reports, still_open = [], []
        for burst in join_bursts([*known, *new], pause, least):
            start, end, errors, first = burst
            closed = end + pause <= reached
            if errors >= least and (closed or burst not in known):
                reports.append((key[0], start, end, first[least - 1], errors, closed))
            if not closed:
                still_open.append(burst)
        if still_open:
            state.update(tuple(map(list, zip(*still_open, strict=True))))
            state.setTimeoutTimestamp((min(end for _, end, _, _ in still_open) + pause) // 1000 + 1)
        elif state.exists:
            state.remove()
        if reports:
            yield pd.DataFrame(reports, columns=["ip", "start", "end", "alert", "errors", "closed"])
    return run


def start_error_alerts(events: jobs.Streams, output_dir: str, pause: int = 600, least: int = 5, delay: int = DAY,
                       trigger: dict | None = None) -> list[StreamingQuery]:
    """Report ``least`` or more 4xx and 5xx responses to one client, each less than ``pause`` seconds after the last.

    The first query stores each error once in ``errors``, the second one follows
    the clients and appends to ``alerts``. A burst is reported as soon as it is long
    enough, again whenever it grows, and a last time when it is closed;
    ``read_error_alerts`` gives one row for each burst.
    """
    merged = union_all(events if isinstance(events, list) else [events])
    spark = merged.sparkSession
    errors = (parse_access_log(merged, keep=["event_id", "arrival_ts"])
              .where(F.substring("respcode", 1, 1).isin("4", "5")).select("event_id", "arrival_ts", "ip"))
    first = jobs.start_append(once(errors, delay), output_dir, "errors", trigger)
    if trigger in (None, jobs.AVAILABLE_NOW):
        first.awaitTermination()
    stored = spark.readStream.schema(errors.schema).parquet(f"{output_dir}/errors")
    pause_us = pause * 1_000_000
    parts = (stored.select("ip", F.unix_micros("arrival_ts").alias("at")).mapInPandas(_parts(pause_us, least), _PARTS)
             .withColumn("reached", F.timestamp_micros("end")).withWatermark("reached", f"{delay * 1000 + 1} milliseconds"))
    reports = parts.groupBy("ip").applyInPandasWithState(
        _follow(pause_us, least), _REPORTS, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    alerts = reports.select("ip", F.timestamp_micros("start").alias("burst_start"), F.timestamp_micros("end").alias("burst_end"),
                            F.timestamp_micros("alert").alias("alert_ts"), "errors", "closed")
    return [first, jobs.start_append(alerts, output_dir, "alerts", trigger)]


def read_error_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row for each burst: its longest report. Reports of one burst overlap, those of different bursts do not."""
    alerts = spark.read.schema(_ALERTS).parquet(f"{output_dir}/alerts")
    client = Window.partitionBy("ip").orderBy("burst_start", "burst_end")
    apart = F.col("burst_start") > F.max("burst_end").over(client.rowsBetween(Window.unboundedPreceding, -1))
    return (alerts.withColumn("apart", apart).withColumn("burst", F.count_if("apart").over(client))
            .groupBy("ip", "burst").agg(F.max_by(F.struct("burst_start", "burst_end", "alert_ts", "errors"), "errors").alias("b"))
            .select("ip", "b.*"))
