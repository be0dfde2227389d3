"""Named streaming queries over a table folder, run to the end of their input.

Each reads its table as a stream (``availableNow``: every file present is
taken, in as many triggers as the rate limits allow, then the query stops),
writes through a checkpoint into a fresh folder under the session's shared
folder, and returns its output tables as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.operators import rows
from logtide.plans.log_queries import url_hits_per_batch
from logtide.session import new_work_dir
from logtide.sources.tables import read_table, stream_table, table_as_stream_path
from logtide.streaming import jobs


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, table_as_stream_path(data_dir, "log_events"), "log_events")


def event_count_stream(spark: SparkSession, data_dir: str, length: int = 2) -> DataFrame:
    """Events per 2 s arrival interval of the log stream (occupied intervals only)."""
    out = new_work_dir(spark, "event-counts")
    jobs.run_to_end(jobs.start_event_counts(_events(spark, data_dir), out, length))
    return jobs.read_event_counts(spark, out)


def get_count_stream(spark: SparkSession, data_dir: str, length: int = 10) -> DataFrame:
    """GET requests per 10 s interval of the log stream (intervals with requests only)."""
    out = new_work_dir(spark, "get-counts")
    jobs.run_to_end(jobs.start_get_counts(_events(spark, data_dir), out, length))
    return jobs.read_get_counts(spark, out)


def streaming_word_count_job(spark: SparkSession, data_dir: str, length: int = 2) -> DataFrame:
    """Token counts per 2 s interval of the text-line stream."""
    out = new_work_dir(spark, "word-counts")
    lines = stream_table(spark, table_as_stream_path(data_dir, "text_lines"), "text_lines")
    jobs.run_to_end(jobs.start_word_counts(lines, out, length))
    return jobs.read_word_counts(spark, out)


def batch_dump_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed field of every request of the log stream, keyed by batch."""
    out = new_work_dir(spark, "field-dump")
    jobs.run_to_end(jobs.start_field_dump(_events(spark, data_dir), out))
    return jobs.read_field_dump(spark, out)


def log_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines archived as text per feed under an archive root; the archive read back."""
    work = new_work_dir(spark, "archive")
    roll_dirs = {r.source: r.roll_dir for r in
                 read_table(spark, data_dir, "feeds").select("source", "roll_dir").collect()}
    jobs.run_to_end(jobs.start_archive(_events(spark, data_dir), f"{work}/archive", roll_dirs,
                                       work))
    return jobs.read_archive(spark, f"{work}/archive", roll_dirs)


def access_log_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five access-log reports of one stream, in long form."""
    out = new_work_dir(spark, "analytics")
    jobs.run_to_end(jobs.start_analytics(_events(spark, data_dir), out,
                                         on_preview=lambda batch_id, shown: None))
    return jobs.read_analytics(spark, out)


def console_preview_sink(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """At most ``n`` URL-hit rows of every 10 s batch, as a console preview would show."""
    hits = url_hits_per_batch(spark, data_dir)
    return rows.first_rows_per_group(hits, ["batch_start"], n, ["batch_start", "request"]).select(
        "batch_start", "request", "hits")


