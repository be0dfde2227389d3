"""Paths that many visitors take through a site."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.access_log import page_of
from logtide.operators.parse import parse_access_log
from logtide.session import materialize


def numbered_steps(requests: DataFrame, gap: int = 1800, slice_seconds: int = 60) -> tuple[DataFrame, DataFrame]:
    """Place the requests of each ``ip`` in visits that end after ``gap`` seconds without one.

    Returns the steps and the visits. Steps have ``visit``, ``at`` and ``page``;
    ``at`` rises by one from a request to the next of its visit, and by more
    from visit to visit. Visits have ``ip``, ``visit`` and their number of
    ``requests``. Requests are put in order within short slices of time, which never
    hold more than one visit of a client; only the slices are ordered per client.
    """
    if slice_seconds > gap:
        raise ValueError("a slice of time must not be longer than the gap between visits")
    in_slice = Window.partitionBy("ip", "slice").orderBy("arrival_ts", "event_id")
    placed = materialize(
        requests.withColumn("slice", F.floor(F.unix_seconds("arrival_ts") / slice_seconds))
        .select("ip", "slice", "arrival_ts", "page", F.row_number().over(in_slice).alias("place")), "placed-requests")
    in_order = Window.partitionBy("ip").orderBy("slice")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    slices = (placed.groupBy("ip", "slice").agg(F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last"),
                                                F.count(F.lit(1)).alias("n"))
              .withColumn("starts", F.coalesce(pause >= gap * 1_000_000, F.lit(False)).cast("int"))
              .withColumn("visit", F.sum("starts").over(in_order))
              .withColumn("before", F.sum("n").over(in_order) - F.col("n") + F.col("visit"))
              .select("ip", "slice", "visit", "before", "n"))
    slices = materialize(slices, "visit-slices")
    steps = placed.join(slices, ["ip", "slice"]).select("ip", "visit", (F.col("before") + F.col("place")).alias("at"), "page")
    return steps, slices.groupBy("ip", "visit").agg(F.sum("n").alias("requests"))


def common_paths(events: DataFrame, share: float = 0.01, gap: int = 1800) -> DataFrame:
    """Pages requested directly one after another in at least ``share`` of the visits, and in two at least.

    Visits with a single request are left out of the share. Repeated events
    count once. A path can only be common if both paths one page shorter within
    it are, so each round joins neighbouring common paths into longer ones
    until none is common. What is left to join shrinks from round to round, and
    the steps of one long visit are dealt over all tasks.
    """
    requests = (parse_access_log(events, keep=["event_id", "arrival_ts"])
                .select("event_id", "arrival_ts", "ip", page_of("request").alias("page")).dropDuplicates(["event_id"]))
    steps, visits = numbered_steps(requests, gap)
    total = visits.where("requests > 1").count()
    least = max(2, math.ceil(Fraction(str(share)) * total))

    def common(held: DataFrame, *names: str) -> DataFrame:
        """The common ones among what visits hold, numbered."""
        counted = (held.select("ip", "visit", *names).distinct().groupBy(*names).agg(F.count(F.lit(1)).alias("visits"))
                   .where(F.col("visits") >= least))
        return materialize(counted.withColumn("path_id", F.monotonically_increasing_id()), "common-paths")

    pages = common(steps, "page")
    paths = pages.select("path_id", F.array("page").alias("path"))
    held = materialize(steps.join(pages, "page").select("ip", "visit", "at", "path_id"), "steps")
    found = pages.limit(0).select(F.array("page").alias("path"), "visits")
    while True:
        following = held.select("ip", (F.col("at") - 1).alias("at"), F.col("path_id").alias("next_id"))
        pairs = materialize(held.withColumnRenamed("path_id", "first_id").join(following, ["ip", "at"]), "path-pairs")
        longer = common(pairs, "first_id", "next_id")
        if longer.isEmpty():
            return found.select("path", "visits", (F.col("visits") / max(total, 1)).alias("share"))
        end = paths.select(F.col("path_id").alias("next_id"), F.slice("path", -1, 1).alias("end"))
        grown = materialize(longer.join(paths.withColumnRenamed("path_id", "first_id"), "first_id").join(end, "next_id")
                            .select("path_id", F.concat("path", "end").alias("path"), "visits"), "paths")
        found = found.union(grown.select("path", "visits"))
        paths = grown.select("path_id", "path")
        held = pairs.join(longer, ["first_id", "next_id"]).select("ip", "visit", "at", "path_id")


def conversion_funnel(events: DataFrame, prefixes: tuple[str, ...] = ("/product/", "/cart", "/api/v1/orders/"),
                      gap: int = 1800) -> DataFrame:
    """How many of the visits that start in each UTC hour reach each step on the way to an order.

    A visit reaches a step with a request that begins with the step's prefix
    and comes after the one that reached the step before; other requests may
    lie between. Taking the earliest such request each time finds every visit
    that reaches the end. Repeated events count once, and a step that no visit
    reaches has 0. Each step is one aggregation, so a long visit is no single task.
    """
    meets = F.array(*[F.col("request").startswith(F.lit(prefix)) for prefix in prefixes]).alias("meets")
    requests = (parse_access_log(events, keep=["event_id", "arrival_ts"]).dropDuplicates(["event_id"])
                .select("event_id", "arrival_ts", "ip", F.struct("arrival_ts", meets).alias("page")))
    steps, _ = numbered_steps(requests, gap, min(60, gap))
    hits = steps.where(F.exists("page.meets", lambda met: met)).select("ip", "visit", "at", "page.meets")
    reached = materialize(
        steps.groupBy("ip", "visit").agg(F.min("page.arrival_ts").alias("start"))
        .select("ip", "visit", F.window("start", "1 hour")["start"].alias("hour_start"), F.lit(0).cast("long").alias("after")),
        "visit-starts")
    named = F.array(*[F.struct(F.lit(step).alias("step"), F.lit(prefix).alias("prefix"))
                      for step, prefix in enumerate(prefixes, 1)])
    report = reached.select("hour_start").distinct().select("hour_start", F.inline(named))
    counts = []
    for step in range(len(prefixes)):
        reached = materialize(
            hits.where(F.col("meets")[step]).join(reached, ["ip", "visit"]).where("at > after")
            .groupBy("ip", "visit", "hour_start").agg(F.min("at").alias("after")), "visits-at-step")
        counts.append(reached.groupBy("hour_start").agg(F.count(F.lit(1)).alias("visits"))
                      .withColumn("step", F.lit(step + 1)))
    return (report.join(reduce(DataFrame.unionByName, counts), ["hour_start", "step"], "left")
            .select("hour_start", "step", "prefix", F.coalesce("visits", F.lit(0)).cast("long").alias("visits")))
