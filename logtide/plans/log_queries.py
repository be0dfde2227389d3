"""Named queries over the raw log events of a table folder.

Each function takes a session and the folder holding ``log_events.parquet``
and returns a DataFrame; nothing is collected. Bodies are decoded as UTF-8
(bad bytes become U+FFFD) and matched against the access-log grammar; lines
outside it are skipped by the reports and kept by the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import counts, parse, windows
from logtide.session import materialize
from logtide.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_events")


def _requests(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    return parse.parse_access_log(_events(spark, data_dir), keep=keep)


def tumbling_batches(spark: SparkSession, data_dir: str, length: int = 10) -> DataFrame:
    """Every event with the epoch-aligned arrival interval it falls in."""
    events = _events(spark, data_dir).select("event_id", "arrival_ts")
    return windows.assign_batches(events, length)


def event_count_per_batch(spark: SparkSession, data_dir: str, length: int = 2) -> DataFrame:
    """Raw events per 2 s arrival interval, zero for empty intervals in between."""
    return counts.count_per_batch(_events(spark, data_dir).select("arrival_ts"), length)


def decode_event_body(spark: SparkSession, data_dir: str, charset: str = "UTF-8") -> DataFrame:
    """Each event's body as text."""
    events = _events(spark, data_dir)
    return parse.decode_events(events, charset=charset).select("event_id", "source", "line")


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine fields of every event whose line follows the grammar."""
    return _requests(spark, data_dir, ["event_id"])


def reject_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose line does not follow the grammar, with the decoded text.

    They are written to a quarantine table in the shared folder, which is
    returned as read back.
    """
    return materialize(parse.reject_malformed_lines(_events(spark, data_dir)), "quarantine")


def parse_access_log_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, failing the job at the first line outside the grammar."""
    return parse.parse_access_log_strict(_events(spark, data_dir))


def typed_log_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's own time and the byte size as typed columns."""
    requests = _requests(spark, data_dir, ["event_id"])
    return parse.with_typed_columns(requests).select(
        "event_id", "date", "event_ts", "size", "size_bytes")


def log_record_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request as a nine-entry map keyed IP, client, user, date, method, ... size."""
    return parse.with_record_map(_requests(spark, data_dir, ["event_id"]))


def flatten_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine (key, value) rows per request, related through event_id."""
    return parse.flatten_log_fields(_requests(spark, data_dir, ["event_id"]))


def select_log_field(spark: SparkSession, data_dir: str, name: str = "request") -> DataFrame:
    """Long-view pairs whose key contains ``name``, as (value, 1)."""
    return parse.select_log_field(flatten_log_fields(spark, data_dir), name)


def filter_get_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose method contains GET, case-sensitively."""
    requests = _requests(spark, data_dir, ["event_id", "arrival_ts"])
    return parse.filter_get_requests(requests).select("event_id", "arrival_ts", "method",
                                                      "request")


def get_count_per_batch(spark: SparkSession, data_dir: str, length: int = 10) -> DataFrame:
    """GET requests per 10 s interval, zero-filled between the first and last."""
    return counts.get_count_per_batch(_requests(spark, data_dir, ["arrival_ts"]), length)


def url_hits_per_batch(spark: SparkSession, data_dir: str, length: int = 10) -> DataFrame:
    """Hits per request URL per 10 s interval."""
    return counts.url_hits_per_batch(_requests(spark, data_dir, ["arrival_ts"]), length)


def method_count_per_batch(spark: SparkSession, data_dir: str, length: int = 10) -> DataFrame:
    """Requests per method per 10 s interval."""
    return counts.method_count_per_batch(_requests(spark, data_dir, ["arrival_ts"]), length)


def running_method_totals(spark: SparkSession, data_dir: str, length: int = 10) -> DataFrame:
    """Cumulative requests per method at every 10 s interval."""
    return counts.running_method_totals(_requests(spark, data_dir, ["arrival_ts"]), length)


def sliding_window_rows(spark: SparkSession, data_dir: str, length: int = 40,
                        slide: int = 20) -> DataFrame:
    """Every event in each 40 s window sliding by 20 s that holds its arrival."""
    return windows.sliding_window_rows(_events(spark, data_dir).select("event_id", "arrival_ts"),
                                       length, slide)


def status_counts_window(spark: SparkSession, data_dir: str, length: int = 40,
                         slide: int = 20) -> DataFrame:
    """Requests per response code per sliding arrival window."""
    return counts.status_counts_window(_requests(spark, data_dir, ["arrival_ts"]), length, slide)


def status_counts_reduce_window(spark: SparkSession, data_dir: str, length: int = 40,
                                slide: int = 20) -> DataFrame:
    """The same counts via per-pane partial counts merged over each window."""
    return counts.status_counts_reduce_window(_requests(spark, data_dir, ["arrival_ts"]),
                                              length, slide)


def status_groups_window(spark: SparkSession, data_dir: str, length: int = 40,
                         slide: int = 20) -> DataFrame:
    """Per sliding window and response code, the list of ones."""
    return counts.status_groups_window(_requests(spark, data_dir, ["arrival_ts"]), length, slide)


def status_counts_window_offset(spark: SparkSession, data_dir: str, offset: int = 10,
                                length: int = 40, slide: int = 20) -> DataFrame:
    """Sliding-window status counts on a grid shifted ``offset`` seconds off the epoch."""
    if not 0 <= offset <= slide:
        raise ValueError("offset must lie between 0 and the slide")
    return counts.status_counts_window(_requests(spark, data_dir, ["arrival_ts"]), length, slide,
                                       offset % slide)


def client_hits_top(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most active client hosts with over-estimated request counts, in bounded memory.

    Health monitors and crawlers can send a large share of all requests from
    one address; the per-task summaries keep such a key exact while the long
    tail of clients never crosses the shuffle in full.
    """
    from logtide.operators.sketches import heavy_hitters
    return heavy_hitters(_requests(spark, data_dir, []), "ip", k, estimate="requests_estimate")


def bytes_served_per_batch(spark: SparkSession, data_dir: str, length: int = 10) -> DataFrame:
    """Response bytes per 10 s arrival interval and feed; sizes of '-' count as none.

    A sum beyond 64 bits, which only damaged sizes reach, is null.
    """
    requests = parse.with_typed_columns(_requests(spark, data_dir, ["source", "arrival_ts"]))
    return (requests.groupBy(windows.batch_window(length).alias("w"), "source")
                    .agg(F.count(F.lit(1)).alias("requests"),
                         F.when(F.count("size_bytes") == 0, F.lit(0).cast("bigint"))
                          .otherwise(F.try_sum("size_bytes")).alias("bytes"))
                    .select(F.col("w.start").alias("batch_start"), F.col("w.end").alias("batch_end"),
                            "source", "requests", "bytes"))


def status_class_share_window(spark: SparkSession, data_dir: str, length: int = 40,
                              slide: int = 20) -> DataFrame:
    """Share of 2xx, 3xx, 4xx, 5xx and other responses per sliding arrival window.

    An error-rate view for alerting: one row per window holding requests,
    each share the fraction of its requests in that status class.
    """
    requests = _requests(spark, data_dir, ["arrival_ts"])
    cls = F.substring("respcode", 1, 1)
    share = {f"share_{d}xx": F.count_if(cls == d) / F.count(F.lit(1)) for d in "2345"}
    share["share_other"] = F.count_if(~cls.isin("2", "3", "4", "5")) / F.count(F.lit(1))
    return (requests.groupBy(windows.sliding_window(length, slide).alias("w"))
                    .agg(F.count(F.lit(1)).alias("requests"),
                         *[v.cast("double").alias(k) for k, v in share.items()])
                    .select(F.col("w.start").alias("window_start"),
                            F.col("w.end").alias("window_end"), "requests", *share))


def late_log_lines(spark: SparkSession, data_dir: str, delay_seconds: int = 600) -> DataFrame:
    """Per feed and arrival hour, requests whose log date lies over ``delay_seconds``
    before their arrival, and the largest lag (whole seconds, arrival truncated):
    the figures a watermark delay on the log's own time has to cover."""
    requests = parse.with_typed_columns(_requests(spark, data_dir, ["source", "arrival_ts"]))
    dated = requests.filter(F.col("event_ts").isNotNull())
    lag = F.unix_seconds("arrival_ts") - F.unix_seconds("event_ts")
    return (dated.groupBy(windows.batch_window(3600).alias("w"), "source")
                 .agg(F.count(F.lit(1)).alias("requests"),
                      F.count_if(lag > delay_seconds).alias("late_requests"),
                      F.max(lag).alias("max_lag_seconds"))
                 .select(F.col("w.start").alias("hour_start"), "source", "requests",
                         "late_requests", "max_lag_seconds"))
