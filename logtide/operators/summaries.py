"""Small summaries that can be stored and merged: response sizes per hour, visitors per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.access_log import size_in_bytes
from logtide.operators.parse import parse_access_log

#: A quantile's rank is off by less than 0.5 % of the responses, but for about one time in 100.
SIZE_SKETCH_K = 800
#: 2 ** 14 hashes are kept: one standard deviation is 0.8 % of the visitors of both feeds.
VISITOR_SKETCH_LG = 14


def hourly_sizes(events: DataFrame, k: int = SIZE_SKETCH_K) -> DataFrame:
    """Per feed and UTC hour, the number of ``responses`` with a size and a ``sketch`` of the sizes.

    Repeated events count once; sizes that are no 64-bit number are left out.
    """
    sizes = (parse_access_log(events, keep=["event_id", "source", "arrival_ts"])
             .select("event_id", "source", F.window("arrival_ts", "1 hour")["start"].alias("hour_start"),
                     size_in_bytes("size").alias("bytes")).where("bytes is not null").dropDuplicates(["event_id"]))
    return sizes.groupBy("source", "hour_start").agg(F.count(F.lit(1)).alias("responses"),
                                                     F.kll_sketch_agg_bigint("bytes", k).alias("sketch"))


def size_quantiles(hourly: DataFrame) -> DataFrame:
    """Median and 99th percentile per feed and hour, and per UTC day by merging the hours' sketches."""
    day = F.window("hour_start", "1 day")["start"]
    daily = hourly.groupBy("source", day.alias("period_start")).agg(
        F.sum("responses").alias("responses"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    periods = (hourly.withColumnRenamed("hour_start", "period_start").withColumn("period", F.lit("hour"))
               .unionByName(daily.withColumn("period", F.lit("day"))))
    return periods.select("period", "period_start", "source", "responses",
                          F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.5)).alias("median"),
                          F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.99)).alias("p99"))


def visitors_by_feed(events: DataFrame, lg: int = VISITOR_SKETCH_LG) -> DataFrame:
    """A sketch of the ``visitors`` of each feed."""
    return (parse_access_log(events, keep=["source"]).groupBy("source")
            .agg(F.theta_sketch_agg("ip", lg).alias("visitors")))


def merged_visitors(parts: DataFrame, lg: int = VISITOR_SKETCH_LG) -> DataFrame:
    """One sketch per feed from several."""
    return parts.groupBy("source").agg(F.theta_union_agg("visitors", lg).alias("visitors"))


def shared_visitors(by_feed: DataFrame, lg: int = VISITOR_SKETCH_LG) -> DataFrame:
    """Estimated visitors that two feeds have together and in common, for each two feeds."""
    a = by_feed.select(F.col("source").alias("source_a"), F.col("visitors").alias("a"))
    b = by_feed.select(F.col("source").alias("source_b"), F.col("visitors").alias("b"))
    return a.join(b, F.col("source_a") < F.col("source_b")).select(
        "source_a", "source_b", F.theta_sketch_estimate(F.theta_union("a", "b", lg)).alias("visitors_either"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("visitors_both"))
