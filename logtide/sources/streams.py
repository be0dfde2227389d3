"""Replayable stream sources: per-feed landing folders and text sockets.

Each log feed lands closed, rotated files in its own folder; the file source
logs which files each trigger took, so a restart rereads nothing, and
``maxFilesPerTrigger`` bounds a trigger (the collectors roll a file every
``max_batch_size`` events, so one file per feed per trigger caps the events
pulled from a feed at that size). Growing files are not followed: a file is
read once, whole, after it is closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.functions.text import decode_text, strip_final_cr
from logtide.sources.tables import LOG_EVENTS_SCHEMA

_FEED_FILE_SCHEMA = T.StructType([f for f in LOG_EVENTS_SCHEMA.fields if f.name != "source"])


def feed_folder(landing_root: str, source: str) -> str:
    """The landing folder of one feed (Spark's ``source=<name>`` partition layout)."""
    return f"{landing_root.rstrip('/')}/source={source}"


def feed_event_stream(spark: SparkSession, landing_root: str, source: str,
                      max_files_per_trigger: int | None = 1) -> DataFrame:
    """Raw events of one feed (Parquet files), tagged with the feed name."""
    reader = spark.readStream.schema(_FEED_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(feed_folder(landing_root, source))
    return stream.select("event_id", F.lit(source).alias("source"), "arrival_ts", "body")


def feed_event_streams(spark: SparkSession, landing_root: str, sources: list[str],
                       max_files_per_trigger: int | None = 1) -> list[DataFrame]:
    """One event stream per feed, for jobs that watermark each feed on its own."""
    if not sources:
        raise ValueError("no feeds to read")
    return [feed_event_stream(spark, landing_root, s, max_files_per_trigger) for s in sources]


def union_all(streams: list[DataFrame]) -> DataFrame:
    merged = streams[0]
    for stream in streams[1:]:
        merged = merged.unionByName(stream)
    return merged


def merged_event_streams(spark: SparkSession, landing_root: str, sources: list[str],
                         max_files_per_trigger: int | None = 1) -> DataFrame:
    """All feeds as one stream (a union all: duplicates and equal bodies stay).

    Windowed jobs should rather take :func:`feed_event_streams` and watermark
    each feed before the union: Spark then holds the slowest feed's
    watermark, so a feed that lags (or rolls fewer files) never has its rows
    dropped as late.
    """
    return union_all(feed_event_streams(spark, landing_root, sources, max_files_per_trigger))


def feed_line_stream(spark: SparkSession, landing_root: str, source: str,
                     max_files_per_trigger: int | None = 1) -> DataFrame:
    """Lines of one feed's closed, LF-terminated text files, decoded, final CR removed.

    Rows carry ``source``, ``line`` and ``arrival_ts``, the file's modification
    time, which is repeatable across replays (unlike the trigger's clock).
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.text(feed_folder(landing_root, source))
    line = strip_final_cr(decode_text(F.col("value").cast("binary")))
    # A closed file's modification time is when its lines became available.
    return raw.select(F.lit(source).alias("source"), line.alias("line"),
                      F.col("_metadata.file_modification_time").alias("arrival_ts"))


def merged_line_streams(spark: SparkSession, landing_root: str, sources: list[str],
                        max_files_per_trigger: int | None = 1) -> DataFrame:
    return union_all([feed_line_stream(spark, landing_root, s, max_files_per_trigger)
                      for s in sources])


def socket_text_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines typed into a TCP socket, stamped on arrival (``line``, ``arrival_ts``).

    The socket source keeps no offsets and cannot replay, so it suits live
    demonstrations; production feeds use the file sources above.
    """
    raw = (spark.readStream.format("socket").option("host", host).option("port", port)
                .option("includeTimestamp", True).load())
    return raw.select(F.col("value").alias("line"), F.col("timestamp").alias("arrival_ts"))


def feed_names(feeds: DataFrame) -> list[str]:
    """Feed names of the (small, fixed) feed registry, used to build one stream per feed."""
    return [row.source for row in feeds.select("source").distinct().orderBy("source").collect()]
