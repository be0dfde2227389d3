"""When failures began: the last success before each error, and bursts of errors."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.operators.parse import parse_access_log
from logtide.session import materialize

#: start, end, number of errors, and the times of the first few, all in microseconds
Burst = tuple[int, int, int, list[int]]


def last_success_before_error(events: DataFrame, slice_seconds: int = 60) -> DataFrame:
    """For each 5xx response, the last 2xx response of the same URL that arrived earlier, if any.

    Of several at the same time the one with the largest event id counts.
    Requests are put in order within slices of time, and one row per URL and
    slice carries the last success on to later slices, so even a URL with most
    of the requests is spread over many tasks.
    """
    micros = F.unix_micros("arrival_ts")
    requests = (parse_access_log(events, keep=["event_id", "arrival_ts"])
                .where(F.substring("respcode", 1, 1).isin("2", "5"))
                .select("event_id", "arrival_ts", "request", "respcode",
                        F.floor(micros / (slice_seconds * 1_000_000)).alias("slice")))
    is_error = F.col("respcode").startswith("5")
    last = F.max(F.when(~is_error, F.struct("arrival_ts", "event_id")))
    in_slice = Window.partitionBy("request", "slice")
    in_order = in_slice.orderBy(micros)
    placed = (requests.withColumn("earlier", last.over(in_order.rangeBetween(Window.unboundedPreceding, -1)))
              .withColumn("latest", last.over(in_slice))
              .withColumn("at", F.row_number().over(in_order))
              .where(is_error | (F.col("at") == 1)))
    placed = materialize(placed, "errors-and-slices")

    before = Window.partitionBy("request").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.where("at = 1").select("request", "slice", F.max("latest").over(before).alias("carried"))
    success = F.coalesce("earlier", "carried")
    return (placed.where(is_error).dropDuplicates(["event_id"]).join(carried, ["request", "slice"])
            .select("event_id", "request", "respcode", F.col("arrival_ts").alias("error_ts"),
                    success["event_id"].alias("success_id"), success["arrival_ts"].alias("success_ts")))


def join_bursts(parts: Iterable[Burst], pause: int, least: int) -> list[Burst]:
    """Join the parts that lie less than ``pause`` apart; keeps the first ``least`` times of each burst."""
    bursts: list[Burst] = []
    for start, end, errors, first in sorted(parts):
        if bursts and start - bursts[-1][1] < pause:
            begun, last, n, times = bursts[-1]
            bursts[-1] = (begun, max(last, end), n + errors, sorted([*times, *first])[:least])
        else:
            bursts.append((start, end, errors, list(first)[:least]))
    return bursts
