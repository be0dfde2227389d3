"""Busy parts of a site, at any depth of its URLs."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.access_log import page_of
from logtide.operators.parse import parse_access_log
from logtide.session import materialize


def sections_of(page: Column) -> Column:
    """The page, and for every slash in it the text up to and including that slash."""
    slashes = F.length(page) - F.length(F.replace(page, F.lit("/"), F.lit("")))
    above = F.transform(F.sequence(F.lit(1), F.greatest(slashes, F.lit(1))),
                        lambda i: F.concat(F.call_function("substring_index", page, F.lit("/"), i), F.lit("/")))
    return F.array_distinct(F.concat(F.when(slashes > 0, above).otherwise(F.array().cast("array<string>")), F.array(page)))


def own_requests(counts: dict[str, int], least: int) -> dict[str, int]:
    """The busy sections and their own requests, from all requests of each section that has at least ``least``.

    From the longest section to the shortest, a section's own requests are all
    of its requests less those of the busy sections right below it.
    """
    own, highest = {}, set()
    for section in sorted(counts, key=len, reverse=True):
        below = {busy for busy in highest if section.endswith("/") and busy.startswith(section)}
        requests = counts[section] - sum(counts[busy] for busy in below)
        if requests >= least:
            own[section] = requests
            highest = highest - below | {section}
    return own


def busy_sections(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Sections with at least ``share`` of all requests beyond those of their busy subsections.

    Repeated events count once. Requests are counted per page before pages are
    cut into sections. Only sections with that share of all requests can be
    busy; at most 1 / ``share`` of each depth have it, and these alone reach
    the driver.
    """
    requests = (parse_access_log(events).select("event_id", page_of("request").alias("page"))
                .dropDuplicates(["event_id"]))
    pages = materialize(requests.groupBy("page").agg(F.count(F.lit(1)).alias("n")), "pages")
    total = pages.agg(F.sum("n")).first()[0] or 0
    least = max(1, math.ceil(Fraction(str(share)) * total))
    counted = (pages.select("n", F.explode(sections_of(F.col("page"))).alias("section"))
               .groupBy("section").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    counts = {r["section"]: r["n"] for r in counted.collect()}
    rows = [(section, own, counts[section]) for section, own in own_requests(counts, least).items()]
    return events.sparkSession.createDataFrame(rows, "section string, own_requests long, all_requests long")
