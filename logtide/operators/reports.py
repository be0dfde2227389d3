"""Reports over a whole log: traffic, referring sites, visits, feed deliveries and trending words.

Events are delivered at least once, so reports on requests count each event id
once. Lines outside the access-log grammar are no requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.access_log import LOG_PATTERN, matches_log_grammar, size_in_bytes
from logtide.operators.parse import decode_events, parse_access_log
from logtide.session import materialize

# What the combined format adds: the referer, in quotes after one space.
_REFERER_PATTERN = LOG_PATTERN + ' "([^"]*)"'
_SITE_PATTERN = "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def traffic_report(events: DataFrame) -> DataFrame:
    """Requests, distinct visitors, bytes and errors per UTC hour and feed, with subtotals.

    A subtotal over all feeds has a null ``source``, one over all hours a null
    ``hour_start``. Sizes that are no 64-bit number add nothing to ``bytes``.
    Requests are counted per visitor first, so the subtotals and the distinct
    counts work on one row per hour, feed and visitor.
    """
    requests = (parse_access_log(events, keep=["event_id", "source", "arrival_ts"])
                .select("event_id", "source", "ip", "respcode", F.window("arrival_ts", "1 hour")["start"].alias("hour_start"),
                        F.coalesce(size_in_bytes("size"), F.lit(0)).cast("decimal(19,0)").alias("bytes"))
                .dropDuplicates(["event_id"]))
    error = F.substring("respcode", 1, 1)
    visitors = requests.groupBy("hour_start", "source", "ip").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"),
        F.count_if(error == "4").alias("client_errors"), F.count_if(error == "5").alias("server_errors"))
    return visitors.cube("hour_start", "source").agg(
        F.sum("requests").alias("requests"), F.count_distinct("ip").alias("visitors"),
        F.sum("bytes").cast("decimal(38,0)").alias("bytes"),
        F.sum("client_errors").alias("client_errors"), F.sum("server_errors").alias("server_errors"))


def referring_sites(events: DataFrame) -> DataFrame:
    """Requests and distinct visitors per referring site (A-Z as a-z) and page without its query string.

    Lines without a referer, and referers that name no site, are left out.
    """
    site = F.regexp_extract(F.regexp_extract("line", _REFERER_PATTERN, 10), _SITE_PATTERN, 1)
    visits = (parse_access_log(decode_events(events), keep=["event_id", "line"])
              .select("event_id", "ip", F.translate(site, _UPPER, _LOWER).alias("site"),
                      F.substring_index("request", "?", 1).alias("page"))
              .where("site <> ''").dropDuplicates(["event_id"]))
    return (visits.groupBy("site", "page", "ip").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("site", "page").agg(F.sum("n").alias("requests"), F.count(F.lit(1)).alias("visitors")))


def visits(requests: DataFrame, gap: int = 1800) -> DataFrame:
    """The requests of each ``ip`` grouped into visits that end after ``gap`` seconds without one.

    Requests of one stretch of ``gap`` seconds always belong to one visit, so
    they are combined first, and only stretches are put in order per visitor:
    a client with a tenth of all requests is a handful of rows.
    """
    request = F.struct("arrival_ts", "event_id", "request")
    stretches = (requests.select("ip", "arrival_ts", "event_id", "request").dropDuplicates(["event_id"])
                 .groupBy("ip", F.floor(F.unix_seconds("arrival_ts") / gap).alias("stretch"))
                 .agg(F.min(request).alias("entry"), F.max(request).alias("exit"), F.count(F.lit(1)).alias("n")))
    visitor = Window.partitionBy("ip").orderBy("stretch")
    pause = F.unix_micros("entry.arrival_ts") - F.unix_micros(F.lag("exit.arrival_ts").over(visitor))
    return (stretches.withColumn("pause", pause)
            .withColumn("visit", F.count_if(F.col("pause") >= gap * 1_000_000).over(visitor))
            .groupBy("ip", "visit").agg(F.min("entry").alias("entry"), F.max("exit").alias("exit"), F.sum("n").alias("requests"))
            .select("ip", F.col("entry.arrival_ts").alias("visit_start"), F.col("exit.arrival_ts").alias("visit_end"),
                    "requests", F.col("entry.request").alias("entry_request"),
                    F.col("exit.request").alias("exit_request")))


def longest_silences(times: DataFrame) -> DataFrame:
    """Per ``source``, the longest stretch between neighbouring ``arrival_ts``: ``silence_start`` and ``silence_end``.

    Of equally long ones the earliest counts; a source with one distinct time
    has none and gets no row. Times are put in order within each minute, and
    only the first and last of a minute are compared with other minutes, so a
    busy source is spread over many tasks.
    """
    length = F.unix_micros("silence_end") - F.unix_micros("silence_start")
    longest = F.max_by(F.struct("silence_start", "silence_end"), F.struct(length, -F.unix_micros("silence_start")))
    minute = Window.partitionBy("source", "minute").orderBy("arrival_ts")
    inside = (times.withColumn("minute", F.date_trunc("minute", "arrival_ts"))
              .select("source", "minute", F.lag("arrival_ts").over(minute).alias("silence_start"),
                      F.col("arrival_ts").alias("silence_end")))
    minutes = materialize(inside.groupBy("source", "minute").agg(
        F.min("silence_end").alias("first"), F.max("silence_end").alias("last"), longest.alias("inner")), "minutes")
    between = minutes.select("source", F.lag("last").over(Window.partitionBy("source").orderBy("minute"))
                             .alias("silence_start"), F.col("first").alias("silence_end"))
    return (minutes.select("source", "inner.*").union(between).where("silence_start < silence_end")
            .groupBy("source").agg(longest.alias("longest")).select("source", "longest.*"))


def feed_delivery_audit(events: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feed its events, repeated and unparsable ones, and its longest silence.

    Feeds are those registered and those that sent events. A silence may reach
    from the first to the last arrival of the whole log, so a feed that
    stopped is silent up to the end.
    """
    lines = decode_events(events).select(
        "source", "event_id", F.when(matches_log_grammar("line"), 0).otherwise(1).alias("bad"))
    counts = materialize(
        lines.groupBy("source", "event_id").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"))
        .groupBy("source").agg(F.sum("n").alias("events"), (F.sum("n") - F.count(F.lit(1))).alias("copies"),
                               F.sum("bad").alias("unparsable")), "feed-counts")
    sources = counts.select("source").union(feeds.select("source")).distinct()
    span = events.agg(F.min("arrival_ts").alias("lo"), F.max("arrival_ts").alias("hi")).first()
    ends = sources.select("source", F.explode(F.array(F.lit(span.lo), F.lit(span.hi)).cast("array<timestamp>"))
                          .alias("arrival_ts")).where("arrival_ts is not null")
    silences = longest_silences(events.select("source", "arrival_ts").union(ends))
    return (sources.join(feeds.select("source", "host", "port"), "source", "left").join(counts, "source", "left")
            .join(silences, "source", "left").fillna(0, ["events", "copies", "unparsable"])
            .select("source", "host", "port", "events", "copies", "unparsable", "silence_start", "silence_end"))


def trending_words(hourly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each hour whose count rose most against the hour before.

    ``hourly`` has the ``count`` of each ``word`` per ``hour_start``. A word or
    hour that is missing counts 0; only words that rose are listed. Equal rises
    rank by word in code-point order.
    """
    before = hourly.select((F.col("hour_start") + F.expr("interval 1 hour")).alias("hour_start"), "word",
                           F.col("count").alias("earlier"))
    rise = F.col("count") - F.coalesce("earlier", F.lit(0))
    order = Window.partitionBy("hour_start").orderBy(F.desc("rise"), "word")
    return (hourly.join(before, ["hour_start", "word"], "left").withColumn("rise", rise).where("rise > 0")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("hour_start", "rank", "word", "count", "rise"))
