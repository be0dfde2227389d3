"""Report jobs: each writes its report as a new table and returns it as read back.

Reports over a table folder go into the shared folder. The ``write_*`` functions
take their stream and folders from the caller; the report's folder must be new.
They keep what they have read in ``output_dir``: run them again on the same
checkpoint, say every hour, to add what has arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.operators import reports
from logtide.operators.parse import parse_access_log
from logtide.session import materialize, new_work_dir
from logtide.sources.tables import read_table, stream_table, table_as_stream_path
from logtide.streaming import jobs


def traffic_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, visitors, bytes and errors per hour and feed, with subtotals."""
    return materialize(reports.traffic_report(read_table(spark, data_dir, "log_events")), "traffic")


def referring_sites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sites send visitors to which pages."""
    return materialize(reports.referring_sites(read_table(spark, data_dir, "log_events")), "referring-sites")


def feed_delivery_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, copies, unparsable lines and the longest silence of every feed."""
    return materialize(reports.feed_delivery_audit(read_table(spark, data_dir, "log_events"),
                                                   read_table(spark, data_dir, "feeds")), "feed-audit")


def write_trending_words(lines: DataFrame, output_dir: str, report: str, k: int = 10,
                         checkpoint_dir: str | None = None) -> DataFrame:
    """Count the stream's new lines, then list the trending words of every hour so far in ``report``."""
    spark = lines.sparkSession
    jobs.run_to_end(jobs.start_word_counts(lines, output_dir, 3600, checkpoint_dir=checkpoint_dir))
    hourly = (jobs.read_word_counts(spark, output_dir).where("word <> ''")
              .withColumnRenamed("batch_start", "hour_start"))
    found = reports.trending_words(hourly, k)
    found.write.parquet(report)
    return spark.read.schema(found.schema).parquet(report)


def trending_words_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The words of the text-line stream that rose most in each hour."""
    out = new_work_dir(spark, "trending-words")
    lines = stream_table(spark, table_as_stream_path(data_dir, "text_lines"), "text_lines")
    return write_trending_words(lines, out, f"{out}/report", k)


def write_visits(events: DataFrame, output_dir: str, report: str, gap: int = 1800,
                 checkpoint_dir: str | None = None) -> DataFrame:
    """Store the stream's new requests, then write all visits so far to ``report``."""
    requests = parse_access_log(events, keep=["event_id", "arrival_ts"]).select(
        "event_id", "arrival_ts", "ip", "request")
    jobs.run_to_end(jobs.start_append(requests, output_dir, "requests", checkpoint_dir=checkpoint_dir))
    stored = events.sparkSession.read.schema(requests.schema).parquet(f"{output_dir}/requests")
    found = reports.visits(stored, gap)
    found.write.parquet(report)
    return events.sparkSession.read.schema(found.schema).parquet(report)


def visitor_sessions_job(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """The visits of every client of the log stream."""
    out = new_work_dir(spark, "visits")
    events = stream_table(spark, table_as_stream_path(data_dir, "log_events"), "log_events")
    return write_visits(events, out, f"{out}/report", gap)
