"""Report jobs against their SQL statements and small hand-worked cases."""

import datetime as dt
import tempfile

import pytest

from logtide.__main__ import main
from logtide.operators import reports
from logtide.plans import report_jobs, report_jobs_sql
from logtide.sources.tables import FEEDS_SCHEMA, LOG_EVENTS_SCHEMA, TEXT_LINES_SCHEMA, stream_table
from tests.compare import diff, duckdb_connection, duckdb_rows, spark_rows

CASES = {
    "traffic_report_job": report_jobs_sql.TRAFFIC_REPORT_SQL,
    "referring_sites_job": report_jobs_sql.REFERRING_SITES_SQL,
    "feed_delivery_audit_job": report_jobs_sql.FEED_DELIVERY_AUDIT_SQL,
    "trending_words_job": report_jobs_sql.TRENDING_WORDS_SQL,
    "visitor_sessions_job": report_jobs_sql.VISITOR_SESSIONS_SQL,
}
UTC = dt.timezone.utc


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, data_root, folder, name):
    got = spark_rows(getattr(report_jobs, name)(spark, f"{data_root}/{folder}"))
    want = duckdb_rows(duckdb_connection(f"{data_root}/{folder}"), CASES[name])
    assert got and got == want, diff(got, want)


def _events(spark, rows):
    """Made-up events: (id, feed, second of the day, referer or None for a damaged line)."""
    line = '10.0.0.{} - - [02/Mar/2026:00:00:00 +0000] "GET /a?x=1 HTTP/1.1" 404 5 "{}" "agent"'
    start = dt.datetime(2026, 3, 2, tzinfo=UTC)
    return spark.createDataFrame(
        [(i, feed, start + dt.timedelta(seconds=at), b"damaged" if referer is None else line.format(i, referer).encode())
         for i, feed, at, referer in rows], LOG_EVENTS_SCHEMA)


def test_repeated_events_and_site_case_count_once(spark):
    events = _events(spark, [(1, "a", 0, "HTTP://News.example/x"), (1, "a", 0, "HTTP://News.example/x"),
                             (2, "a", 1, "http://news.example"), (3, "b", 2, "-"), (4, "b", 3, None)])
    assert [tuple(r) for r in reports.referring_sites(events).collect()] == [("news.example", "/a", 2, 2)]
    total = reports.traffic_report(events).where("hour_start is null and source is null").first()
    assert (total.requests, total.visitors, total.bytes, total.client_errors, total.server_errors) == (3, 3, 15, 3, 0)


def test_silence_reaches_to_the_last_arrival_of_all_feeds(spark):
    events = _events(spark, [(1, "a", 0, "-"), (2, "a", 90, "-"), (3, "b", 300, "-"), (4, "b", 300, None)])
    feeds = spark.createDataFrame([("idle", "x", "h", 1, "p", "r", 1, 1, 1)], FEEDS_SCHEMA)
    start = dt.datetime(2026, 3, 2, tzinfo=UTC).timestamp()
    got = {r.source: (r.host, r.events, r.unparsable, r.silence_start.timestamp() - start,
                      r.silence_end.timestamp() - start)
           for r in reports.feed_delivery_audit(events, feeds).collect()}
    assert got == {"a": (None, 2, 0, 90, 300), "b": (None, 2, 1, 0, 300), "idle": ("h", 0, 0, 0, 300)}


def test_reports_of_an_empty_log(spark):
    events, feeds = spark.createDataFrame([], LOG_EVENTS_SCHEMA), spark.createDataFrame(
        [("idle", "x", "h", 1, "p", "r", 1, 1, 1)], FEEDS_SCHEMA)
    assert reports.traffic_report(events).collect() == reports.referring_sites(events).collect() == []
    assert [tuple(r) for r in reports.feed_delivery_audit(events, feeds).collect()] == [
        ("idle", "h", 1, 0, 0, 0, None, None)]


def test_trending_words_add_up_over_runs(spark, scratch):
    # Made-up lines: the second file arrives after the first run and holds an earlier hour.
    folder, out = (tempfile.mkdtemp(prefix=name, dir=scratch) for name in ("lines-", "trends-"))
    for run, (hour, line) in enumerate([(1, "b a  a"), (0, "a b b")]):
        rows = [(run, dt.datetime(2026, 3, 2, hour, tzinfo=UTC), line)]
        spark.createDataFrame(rows, TEXT_LINES_SCHEMA).write.mode("append").parquet(folder)
        found = report_jobs.write_trending_words(stream_table(spark, folder, "text_lines"), out, f"{out}/report-{run}")
    assert sorted((r.rank, r.word, r["count"], r.rise) for r in found.collect()) == [
        (1, "a", 2, 1), (1, "b", 2, 2), (2, "a", 1, 1)]


def test_visits_continue_over_runs_and_end_after_the_gap(spark, scratch):
    # Made-up visits of one client: the second run brings a copy and the request that joins the first two.
    folder, out = (tempfile.mkdtemp(prefix=name, dir=scratch) for name in ("events-", "visits-"))
    start = dt.datetime(2026, 3, 2, tzinfo=UTC)
    line = '10.0.0.1 - - [02/Mar/2026:00:00:00 +0000] "GET /{} HTTP/1.1" 200 5'
    counts = []
    for run, minutes in enumerate([(0, 50, 80), (0, 25)]):
        rows = [(m, "a", start + dt.timedelta(minutes=m), line.format(m).encode()) for m in minutes]
        spark.createDataFrame(rows, LOG_EVENTS_SCHEMA).write.mode("append").parquet(folder)
        found = report_jobs.write_visits(stream_table(spark, folder, "log_events"), out, f"{out}/report-{run}")
        counts.append(sorted((r.entry_request, r.exit_request, r.requests) for r in found.collect()))
    assert counts == [[("/0", "/0", 1), ("/50", "/50", 1), ("/80", "/80", 1)], [("/0", "/50", 3), ("/80", "/80", 1)]]


def test_report_programs(spark, sf0001, scratch):
    out = tempfile.mkdtemp(prefix="reports-", dir=scratch)
    events, feeds = f"{sf0001}/log_events.parquet", f"{sf0001}/feeds.parquet"
    main(["traffic", "--events", events, "--output", f"{out}/traffic"])
    main(["referring-sites", "--events", events, "--output", f"{out}/sites"])
    main(["feed-audit", "--events", events, "--feeds", feeds, "--output", f"{out}/audit"])
    assert spark.read.parquet(f"{out}/audit").count() == 6
    assert spark.read.parquet(f"{out}/traffic").count() and spark.read.parquet(f"{out}/sites").count()
    main(["trending-words", "--lines", f"{sf0001}/text_lines.parque[t]", "--output", f"{out}/words",
          "--report", f"{out}/trends", "--top", "3", "--checkpoint", f"{out}/state"])
    assert spark.read.parquet(f"{out}/trends").agg({"rank": "max"}).first()[0] == 3
