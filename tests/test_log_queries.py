"""Log queries against their DuckDB statements, on regular and odd tables."""

import datetime as dt
import tempfile

import pytest

from logtide.plans import log_queries, log_queries_sql
from logtide.sources.tables import LOG_EVENTS_SCHEMA
from tests.compare import diff, duckdb_connection, duckdb_rows, spark_rows

CASES = {
    "tumbling_batches": log_queries_sql.TUMBLING_BATCHES_SQL,
    "event_count_per_batch": log_queries_sql.EVENT_COUNT_PER_BATCH_SQL,
    "decode_event_body": log_queries_sql.DECODE_EVENT_BODY_SQL,
    "parse_access_log": log_queries_sql.PARSE_ACCESS_LOG_SQL,
    "reject_malformed_lines": log_queries_sql.REJECT_MALFORMED_LINES_SQL,
    "typed_log_columns": log_queries_sql.TYPED_LOG_COLUMNS_SQL,
    "flatten_log_fields": log_queries_sql.FLATTEN_LOG_FIELDS_SQL,
    "select_log_field": log_queries_sql.SELECT_LOG_FIELD_SQL,
    "filter_get_requests": log_queries_sql.FILTER_GET_REQUESTS_SQL,
    "get_count_per_batch": log_queries_sql.GET_COUNT_PER_BATCH_SQL,
    "url_hits_per_batch": log_queries_sql.URL_HITS_PER_BATCH_SQL,
    "method_count_per_batch": log_queries_sql.METHOD_COUNT_PER_BATCH_SQL,
    "running_method_totals": log_queries_sql.RUNNING_METHOD_TOTALS_SQL,
    "sliding_window_rows": log_queries_sql.SLIDING_WINDOW_ROWS_SQL,
    "status_counts_window": log_queries_sql.STATUS_COUNTS_WINDOW_SQL,
    "status_counts_reduce_window": log_queries_sql.STATUS_COUNTS_WINDOW_SQL,
    "status_groups_window": log_queries_sql.STATUS_GROUPS_WINDOW_SQL,
    "status_counts_window_offset": log_queries_sql.STATUS_COUNTS_WINDOW_OFFSET_SQL,
    "log_record_map": log_queries_sql.LOG_RECORD_MAP_SQL,
    "bytes_served_per_batch": log_queries_sql.BYTES_SERVED_PER_BATCH_SQL,
    "status_class_share_window": log_queries_sql.STATUS_CLASS_SHARE_WINDOW_SQL,
    "late_log_lines": log_queries_sql.LATE_LOG_LINES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = spark_rows(getattr(log_queries, name)(spark, data_dir))
    want = duckdb_rows(duckdb_connection(data_dir), CASES[name])
    assert got == want, diff(got, want)


def test_parse_and_reject_partition_the_input(spark, odd):
    from pyspark.sql import functions as F
    events = spark.read.parquet(f"{odd}/log_events.parquet")
    parsed = log_queries.parse_access_log(spark, odd)
    rejected = log_queries.reject_malformed_lines(spark, odd)
    both = parsed.select("event_id").unionAll(rejected.select("event_id"))
    assert both.groupBy("event_id").count().exceptAll(
        events.groupBy("event_id").count()).count() == 0
    assert both.count() == events.count()
    assert rejected.filter(F.col("line") == "null").count() > 0


def test_strict_parse_fails_on_malformed_lines(spark, sf0001):
    with pytest.raises(Exception, match="Cannot parse log line"):
        log_queries.parse_access_log_strict(spark, sf0001).count()


def test_sliding_windows_hold_each_row_twice(spark, sf0001):
    rows = log_queries.sliding_window_rows(spark, sf0001)
    assert rows.count() == 2 * spark.read.parquet(f"{sf0001}/log_events.parquet").count()


def test_running_totals_end_at_whole_input_counts(spark, odd):
    from pyspark.sql import functions as F
    totals = log_queries.running_method_totals(spark, odd)
    last = totals.filter(F.col("batch_start") == totals.agg(F.max("batch_start")).first()[0])
    per_method = log_queries.parse_access_log(spark, odd).groupBy("method").count()
    assert {r.method: r.total for r in last.collect()} == \
        {r.method: r["count"] for r in per_method.collect()}


def test_client_hits_top_against_brute_force(spark, odd):
    top = {r.ip: r.requests_estimate for r in log_queries.client_hits_top(spark, odd).collect()}
    exact = {r.ip: r["count"] for r in
             log_queries.parse_access_log(spark, odd).groupBy("ip").count().collect()}
    n = sum(exact.values())
    assert len(top) == 20
    assert all(exact[ip] <= est <= exact[ip] + n / 2001 for ip, est in top.items())
    hottest = max(exact, key=exact.get)
    assert hottest in top


def test_tagging_agrees_with_parse_and_reject(spark, odd):
    from pyspark.sql import functions as F

    from logtide.functions.access_log import FIELDS
    from logtide.operators import parse
    events = spark.read.parquet(f"{odd}/log_events.parquet")
    tagged = parse.tag_access_log(events, keep=["event_id"])
    assert tagged.count() == events.count()
    parsed = tagged.filter("parsed").select("event_id", *FIELDS)
    assert spark_rows(parsed) == spark_rows(log_queries.parse_access_log(spark, odd))
    rejected = tagged.filter(~F.col("parsed")).select("event_id")
    assert spark_rows(rejected) == spark_rows(
        log_queries.reject_malformed_lines(spark, odd).select("event_id"))
    assert tagged.filter(~F.col("parsed") & F.col("method").isNotNull()).count() == 0


def test_window_offset_parameter(spark, sf0001):
    zero = log_queries.status_counts_window_offset(spark, sf0001, offset=0)
    assert spark_rows(zero) == spark_rows(log_queries.status_counts_window(spark, sf0001))
    with pytest.raises(ValueError):
        log_queries.status_counts_window_offset(spark, sf0001, offset=25)


def test_bytes_served_survives_sizes_beyond_64_bits(spark, scratch):
    # Made-up requests: two damaged sizes whose sum overflows, one normal size and one without.
    folder = tempfile.mkdtemp(prefix="huge-sizes-", dir=scratch)
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    line = '10.0.0.1 - - [02/Mar/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 {}'
    sizes = [("a", 9_000_000_000_000_000_000), ("a", 9_000_000_000_000_000_000), ("b", 7), ("c", "-")]
    rows = [(i, source, at, line.format(size).encode()) for i, (source, size) in enumerate(sizes)]
    spark.createDataFrame(rows, LOG_EVENTS_SCHEMA).write.parquet(f"{folder}/log_events.parquet")
    got = {r.source: (r.requests, r.bytes) for r in log_queries.bytes_served_per_batch(spark, folder).collect()}
    assert got == {"a": (2, None), "b": (1, 7), "c": (1, 0)}
