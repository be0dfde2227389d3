"""Batch jobs over folders of stored text files.

Each job takes the folder as a parameter; ``python -m logtide line-count``
and ``python -m logtide backfill`` run them as programs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.access_log import event_time
from logtide.operators.counts import status_counts_window
from logtide.operators.parse import tag_access_log
from logtide.operators.text import filter_lines
from logtide.sources import text_files


def text_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder``, blank lines kept."""
    return text_files.read_lines(spark, folder)


def line_count_job(spark: SparkSession, folder: str, catalogue: DataFrame | None = None,
                   keep=None) -> DataFrame:
    """Lines per stored file.

    With a ``catalogue`` (file_id, path) of the stored files, every file gets
    a row, empty ones with 0 lines (Spark's readers never see zero-length
    files); without it only files holding at least one line are reported.
    ``keep`` optionally filters lines (a Column over ``value``); by default
    every line counts, blank ones included.
    """
    lines = filter_lines(text_files.read_lines(spark, folder), keep)
    counts = lines.groupBy("path").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    if catalogue is None:
        return counts
    return (catalogue.select("file_id", "path").join(counts, "path", "left")
                     .select("file_id", "path",
                             F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def _read_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    # A declared schema, as there is nothing to infer one from when every file was empty.
    return spark.read.schema("path string, line string, event_ts timestamp, respcode string,"
                             " outcome string").parquet(f"{output_dir}/lines")


def access_log_backfill_job(spark: SparkSession, folder: str, output_dir: str,
                            length: int = 40, slide: int = 20) -> DataFrame:
    """Response codes per sliding window of the log's own time, from archived files.

    The files are read and every line matched once: one write produces
    ``<output_dir>/lines``, partitioned by outcome, holding the unparsable
    lines with their file (the quarantine) and, for parsed ones, only the
    log time and response code. Counts are aggregated from that small table
    (lines whose date is no real time are skipped), written to
    ``<output_dir>/status_counts``, and returned as read back.
    """
    lines = text_files.read_lines(spark, folder).withColumnRenamed("value", "line")
    tagged = tag_access_log(lines, keep=["path"])
    outcome = F.when(F.col("parsed"), F.lit("request")).otherwise(F.lit("rejected"))
    (tagged.select(outcome.alias("outcome"),
                   F.when(~F.col("parsed"), F.col("path")).alias("path"),
                   F.when(~F.col("parsed"), F.col("line")).alias("line"),
                   event_time("date").alias("event_ts"), "respcode")
           .write.mode("overwrite").partitionBy("outcome").parquet(f"{output_dir}/lines"))
    written = _read_outcomes(spark, output_dir)
    requests = written.filter((F.col("outcome") == "request") & F.col("event_ts").isNotNull())
    counts = status_counts_window(requests, length, slide, ts="event_ts")
    counts.write.mode("overwrite").parquet(f"{output_dir}/status_counts")
    return spark.read.schema(counts.schema).parquet(f"{output_dir}/status_counts")


def backfill_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """The lines a backfill could not parse, with the file they came from."""
    return (_read_outcomes(spark, output_dir).filter(F.col("outcome") == "rejected")
                 .select("path", "line"))
