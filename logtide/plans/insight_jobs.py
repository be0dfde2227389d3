"""Jobs that look for what is wrong, busy or common in a log. Stream jobs are run to the end of their input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import damage, failures, sections, summaries, visit_paths
from logtide.session import materialize, new_work_dir
from logtide.sources.tables import read_table, stream_table, table_as_stream_path
from logtide.streaming import alerts, jobs, sinks


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, table_as_stream_path(data_dir, "log_events"), "log_events")


def event_dedup_stream(spark: SparkSession, data_dir: str, delay: int = alerts.DAY) -> DataFrame:
    """Each event of the log stream once; ids are forgotten when their copies would be ``delay`` seconds late."""
    out = new_work_dir(spark, "dedup")
    alerts.count_late_rows(alerts.start_event_dedup(_stream(spark, data_dir), out, delay), out)
    return jobs.read_appended(spark, out, "events")


def last_success_before_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Since when a failing page has been failing."""
    return failures.last_success_before_error(read_table(spark, data_dir, "log_events"))


def write_response_sizes(events: DataFrame, output_dir: str) -> DataFrame:
    """Store the hourly summaries in ``hours`` and the report made from them in ``report``."""
    hourly, spark = summaries.hourly_sizes(events), events.sparkSession
    hourly.write.parquet(f"{output_dir}/hours")
    report = summaries.size_quantiles(spark.read.schema(hourly.schema).parquet(f"{output_dir}/hours"))
    report.write.parquet(f"{output_dir}/report")
    return spark.read.schema(report.schema).parquet(f"{output_dir}/report")


def response_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 99th percentile of response sizes per feed, hour and day."""
    return write_response_sizes(read_table(spark, data_dir, "log_events"), new_work_dir(spark, "response-sizes"))


def write_shared_visitors(events: DataFrame, output_dir: str, checkpoint_dir: str | None = None) -> DataFrame:
    """Add the stream's new events to the summary of each feed, and compare the summaries.

    Every trigger merges its events with the summaries of the trigger before
    and writes new ones, so a repeated trigger changes nothing.
    """
    spark, table = events.sparkSession, f"{output_dir}/visitors"
    schema = jobs._schema("source string, visitors binary")

    def add(batch: DataFrame, batch_id: int) -> None:
        parts = summaries.visitors_by_feed(batch)
        if batch_id:
            parts = parts.union(spark.read.schema(schema).parquet(sinks.batch_folder(batch, table, batch_id - 1)))
        sinks.write_batch(summaries.merged_visitors(parts), table, batch_id)

    jobs.run_to_end(jobs._start(events.writeStream.foreachBatch(add), output_dir, "visitors", None, checkpoint_dir))
    written = sinks.read_batches(spark, table, schema)
    latest = written.groupBy("query_id").agg(F.max("batch_id").alias("batch_id"))
    current = written.join(latest, ["query_id", "batch_id"], "left_semi").select("source", "visitors")
    return summaries.shared_visitors(summaries.merged_visitors(current))


def shared_visitors_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visitors each two feeds have in common, by estimate."""
    return write_shared_visitors(_stream(spark, data_dir), new_work_dir(spark, "shared-visitors"))


def common_visit_paths(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Pages that many visits request one after another."""
    return visit_paths.common_paths(read_table(spark, data_dir, "log_events"), share)


def busy_url_sections(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Sections of the site that are busy beyond their busy subsections."""
    return sections.busy_sections(read_table(spark, data_dir, "log_events"), share)


def damaged_line_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the lines that cannot be parsed look like."""
    return materialize(damage.damaged_line_patterns(read_table(spark, data_dir, "log_events")), "damaged-line-patterns")


def error_burst_alerts(spark: SparkSession, data_dir: str, pause: int = 600, least: int = 5) -> DataFrame:
    """One alert for each client's burst of failed requests."""
    out = new_work_dir(spark, "error-alerts")
    jobs.run_to_end(alerts.start_error_alerts(_stream(spark, data_dir), out, pause, least))
    return alerts.read_error_alerts(spark, out)


def conversion_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visits per hour get from a product through the cart to an order."""
    return materialize(visit_paths.conversion_funnel(read_table(spark, data_dir, "log_events")), "conversion-funnel")
