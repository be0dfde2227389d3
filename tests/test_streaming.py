"""Streaming jobs: stream results equal table results, restarts lose and repeat nothing."""

import datetime as dt
import glob
import tempfile
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from logtide.functions.text import decode_text, strip_final_cr
from logtide.operators import counts
from logtide.operators.parse import parse_access_log
from logtide.plans import log_queries, stream_queries, text_queries
from logtide.sources import streams
from logtide.sources.tables import LOG_EVENTS_SCHEMA, read_table, stream_table
from logtide.streaming import jobs
from tests.compare import diff, spark_rows


def _same(left, right):
    a, b = spark_rows(left), spark_rows(right)
    assert a == b, diff(a, b)


def test_event_count_stream_equals_table_without_zeros(spark, odd):
    table = log_queries.event_count_per_batch(spark, odd).filter("events > 0")
    _same(stream_queries.event_count_stream(spark, odd), table)


def test_get_count_stream_equals_table_over_occupied_batches(spark, odd):
    requests = parse_access_log(read_table(spark, odd, "log_events"), keep=["arrival_ts"])
    _same(stream_queries.get_count_stream(spark, odd),
          counts.get_count_per_batch(requests, fill_gaps=False))


def test_streaming_word_count_equals_table(spark, odd):
    _same(stream_queries.streaming_word_count_job(spark, odd),
          text_queries.word_count_per_batch(spark, odd))


def test_field_dump_holds_nine_rows_per_request(spark, odd):
    dump = stream_queries.batch_dump_sink(spark, odd)
    flat = log_queries.flatten_log_fields(spark, odd)
    _same(dump.drop("batch_start"), flat)
    assert dump.filter(F.col("batch_start").isNull()).count() == 0


def test_archive_keeps_every_line_per_feed(spark, odd):
    events = read_table(spark, odd, "log_events")
    want = events.select("source", strip_final_cr(decode_text("body")).alias("line"))
    _same(stream_queries.log_archive_job(spark, odd), want)


def test_analytics_reports_equal_table_forms(spark, odd):
    got = stream_queries.access_log_analytics_job(spark, odd)
    requests = parse_access_log(read_table(spark, odd, "log_events"), keep=["arrival_ts"])

    def report(name):
        return got.filter(F.col("report") == name).drop("report")

    gets = counts.get_count_per_batch(requests, fill_gaps=False)
    _same(report("get_count"), gets.select("batch_start", "batch_end", F.lit(None).cast("string"),
                                           "get_requests"))
    _same(report("url_hits"), counts.url_hits_per_batch(requests))
    _same(report("method_count"), counts.method_count_per_batch(requests))
    _same(report("status_count"), counts.status_counts_window(requests))
    occupied = gets.select("batch_start")
    totals = counts.running_method_totals(requests).join(occupied, "batch_start", "left_semi")
    _same(report("method_total"),
          totals.select("batch_start", (F.col("batch_start") + F.expr("INTERVAL 10 SECONDS")),
                        "method", "total"))


def test_console_preview_is_bounded_subset(spark, odd):
    preview = stream_queries.console_preview_sink(spark, odd, n=3)
    hits = log_queries.url_hits_per_batch(spark, odd)
    assert preview.exceptAll(hits.select("batch_start", "request", "hits")).count() == 0
    per_batch = hits.groupBy("batch_start").agg(F.least(F.count("*"), F.lit(3)).alias("want"))
    shown = preview.groupBy("batch_start").agg(F.count("*").alias("got"))
    assert per_batch.join(shown, "batch_start", "full").filter("want <> got OR got IS NULL").count() == 0


# -- feeds landing as closed files -------------------------------------------------------------

def _made_up_events(n_per_feed: dict[str, int]):
    """Made-up access-log events for the test: two feeds, repeats, junk and bad bytes."""
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows, event_id = [], 0
    methods = ["GET", "POST", "get", "BUDGET", "HEAD"]
    for source, n in n_per_feed.items():
        for i in range(n):
            event_id += 1
            ts = base + dt.timedelta(seconds=3 * i + (1 if source == "b" else 0))
            method = methods[i % len(methods)]
            line = f'10.0.0.{i % 7} - - [02/Mar/2026:00:00:{i % 60:02d} +0000] "{method} /p{i % 11} HTTP/1.1" 200 {i}'
            body = {0: b"null", 1: b"", 2: b"\xff\x16\x03\x01"}.get(i % 13, line.encode())
            rows.append((event_id, source, ts, body))
            if i % 17 == 0:
                rows.append((event_id, source, ts, body))
    return rows


@pytest.fixture(scope="module")
def landing(spark, scratch):
    rows = _made_up_events({"a": 600, "b": 90})
    df = spark.createDataFrame(rows, LOG_EVENTS_SCHEMA)
    root = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    # Collectors close each feed's files one after another, so write them sequentially.
    (df.repartition(1).sortWithinPartitions("source", "arrival_ts").write
       .option("maxRecordsPerFile", 50).partitionBy("source").mode("overwrite").parquet(root))
    return root, df


def _run_with_restarts(start, stops=2, batches=2):
    for _ in range(stops):
        query = start({"processingTime": "0 seconds"})
        deadline = time.monotonic() + 120
        while len(query.recentProgress) < batches and time.monotonic() < deadline:
            time.sleep(0.1)
        query.stop()
    jobs.run_to_end(start(None))


def test_union_of_feeds_keeps_every_row(spark, scratch, landing):
    root, df = landing
    out = tempfile.mkdtemp(prefix="union-", dir=scratch)
    merged = streams.merged_event_streams(spark, root, ["a", "b"], max_files_per_trigger=2)
    jobs.run_to_end(jobs.start_append(merged, out, "events"))
    _same(jobs.read_appended(spark, out, "events").select(*df.columns), df)


def test_totals_survive_restarts(spark, scratch, landing):
    root, df = landing
    out = tempfile.mkdtemp(prefix="totals-", dir=scratch)
    _run_with_restarts(lambda trigger: jobs.start_method_totals(
        streams.feed_event_streams(spark, root, ["a", "b"], 1), out, trigger))
    want = parse_access_log(df, keep=[]).groupBy("method").agg(F.count("*").alias("total"))
    _same(jobs.read_method_totals(spark, out), want)


def test_totals_of_few_methods_have_little_state_to_save(spark, scratch, landing):
    out = tempfile.mkdtemp(prefix="totals-", dir=scratch)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    jobs.run_to_end(jobs.start_method_totals(streams.feed_event_streams(spark, landing[0], ["a", "b"], None), out))
    assert 0 < len(glob.glob(f"{out}/checkpoints/method_totals/state/0/[0-9]*")) <= 4 < int(usual)
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual


def test_ingest_is_exactly_once_across_restarts(spark, scratch, landing):
    root, df = landing
    out = tempfile.mkdtemp(prefix="ingest-", dir=scratch)
    _run_with_restarts(lambda trigger: jobs.start_ingest(
        streams.feed_event_streams(spark, root, ["a", "b"], 1), out, trigger))
    requests = jobs.read_ingested(spark, out)
    quarantine = jobs.read_quarantine(spark, out)
    _same(requests.select("event_id").unionAll(quarantine.select("event_id")), df.select("event_id"))
    assert quarantine.filter(F.col("line") == "null").count() > 0
    assert requests.filter(F.col("method") == "BUDGET").count() > 0


def test_slow_feed_is_counted_beside_a_fast_one(spark, scratch, landing):
    # Feed a rolls twelve files, feed b two, with one file per feed per trigger.
    root, df = landing
    out = tempfile.mkdtemp(prefix="counts-", dir=scratch)
    query = jobs.start_event_counts(streams.feed_event_streams(spark, root, ["a", "b"], 1), out)
    jobs.run_to_end(query)
    got = jobs.read_event_counts(spark, out)
    assert got.agg(F.sum("events")).first()[0] == df.count()


def test_open_log_time_windows_have_little_state_to_save(spark, scratch, landing):
    out = tempfile.mkdtemp(prefix="windows-", dir=scratch)
    jobs.run_to_end(jobs.start_status_counts_by_log_time(
        streams.feed_event_streams(spark, landing[0], ["a", "b"], None), out))
    assert 0 < len(glob.glob(f"{out}/checkpoints/status_counts/state/0/[0-9]*")) <= 4


def test_log_time_windows_drop_only_late_rows(spark, scratch):
    # Made-up feed: three closed files; the last holds one request dated two hours
    # before anything seen so far, which the one-minute watermark must drop.
    base = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)

    def line(t, code):
        return (f'10.0.0.1 - - [{t:%d/%b/%Y:%H:%M:%S} +0000] "GET / HTTP/1.1" {code} 1').encode()

    first = [(i, "a", base, line(base + dt.timedelta(seconds=s), "200")) for i, s in
             enumerate([0, 5, 30, 65, 100, 130, 170])]
    second = [(101 + i, "a", base, line(base + dt.timedelta(seconds=s), "404"))
              for i, s in enumerate([400, 500])]
    # Late rows are judged against the watermark one trigger behind, so the late
    # request comes in the third file.
    late = base - dt.timedelta(hours=2)
    third = [(200, "a", base, line(late, "500")), (201, "a", base,
                                                   line(base + dt.timedelta(seconds=600), "404"))]
    root = tempfile.mkdtemp(prefix="late-", dir=scratch)
    for rows in (first, second, third):
        (spark.createDataFrame(rows, LOG_EVENTS_SCHEMA).drop("source").coalesce(1)
              .write.mode("append").parquet(streams.feed_folder(root, "a")))
        time.sleep(1.1)
    out = tempfile.mkdtemp(prefix="logtime-", dir=scratch)
    jobs.run_to_end(jobs.start_status_counts_by_log_time(
        streams.feed_event_streams(spark, root, ["a"], 1), out, watermark="1 minute"))
    got = {(int((r.window_start - base.replace(tzinfo=None)).total_seconds())
            if r.window_start.tzinfo is None else int((r.window_start - base).total_seconds()),
            r.respcode): r.requests for r in jobs.read_appended(spark, out, "status_counts").collect()}
    assert all(code != "500" for _, code in got)
    # Windows closed by the final watermark (600 s - 60 s) hold exact counts.
    closed = {k: v for k, v in got.items() if k[0] + 40 <= 540}
    want = {}
    for s in [0, 5, 30, 65, 100, 130, 170, 400, 500]:
        for start in (s // 20 * 20, s // 20 * 20 - 20):
            code = "200" if s < 400 else "404"
            if start + 40 <= 540:
                want[(start, code)] = want.get((start, code), 0) + 1
    assert closed == want


def test_socket_source_builds_without_connecting(spark):
    stream = streams.socket_text_stream(spark, "localhost", 9999)
    assert stream.isStreaming and stream.columns == ["line", "arrival_ts"]


@pytest.fixture(scope="module")
def feeds_file(spark, scratch):
    feeds = tempfile.mkdtemp(prefix="feeds-", dir=scratch) + "/feeds.parquet"
    # A made-up registry of the two test feeds.
    spark.createDataFrame(
        [(s, f"agent-{s}", "collector.example", 4949, f"/logs/{s}.log", f"/archive/{s}", 2000, 100, 50)
         for s in ("a", "b")],
        "source string, agent string, host string, port int, log_path string, roll_dir string,"
        " channel_capacity int, transaction_capacity int, max_batch_size int").write.parquet(feeds)
    return feeds


def test_cli_stream_programs(spark, scratch, landing, feeds_file):
    from logtide.__main__ import main
    root, df = landing
    common = ["--landing", root, "--feeds", feeds_file, "--once", "--max-files-per-trigger", "3"]
    load = tempfile.mkdtemp(prefix="cli-load-", dir=scratch)
    main(["log-load", *common, "--output", load])
    assert jobs.read_log_load(spark, load).count() == df.count()
    totals = tempfile.mkdtemp(prefix="cli-totals-", dir=scratch)
    main(["totals", *common, "--output", totals])
    want = parse_access_log(df, keep=[]).groupBy("method").agg(F.count("*").alias("total"))
    _same(jobs.read_method_totals(spark, totals), want)
    archive = tempfile.mkdtemp(prefix="cli-archive-", dir=scratch)
    main(["archive", *common, "--archive-root", archive, "--output", archive + "-state"])
    roll_dirs = {"a": "/archive/a", "b": "/archive/b"}
    assert jobs.read_archive(spark, archive, roll_dirs).count() == df.count()
    analytics = tempfile.mkdtemp(prefix="cli-analytics-", dir=scratch)
    main(["analytics", *common, "--output", analytics])
    reports = {r.report for r in jobs.read_analytics(spark, analytics).select("report").distinct().collect()}
    assert reports == {"get_count", "url_hits", "method_count", "method_total", "status_count"}


def test_cli_ingest_drains_landing_folders(spark, scratch, landing, feeds_file):
    from logtide.__main__ import main
    root, df = landing
    feeds = feeds_file
    out = tempfile.mkdtemp(prefix="cli-ingest-", dir=scratch)
    main(["ingest", "--landing", root, "--feeds", feeds, "--output", out, "--once"])
    got = jobs.read_ingested(spark, out).count() + jobs.read_quarantine(spark, out).count()
    assert got == df.count()


def test_counts_take_files_that_arrive_newest_first(spark, scratch, sf0001):
    """Six hours of arrivals a file, the newest file read first, one file a trigger."""
    landing = tempfile.mkdtemp(prefix="newest-first-", dir=scratch)
    events = read_table(spark, sf0001, "log_events")
    for hour in (18, 12, 6, 0):
        part = events.where(F.hour("arrival_ts").between(hour, hour + 5))
        part.coalesce(1).write.mode("append").parquet(landing)
    read = lambda: stream_table(spark, landing, "log_events", max_files_per_trigger=1)
    out = tempfile.mkdtemp(prefix="late-", dir=scratch)
    jobs.run_to_end(jobs.start_event_counts(read(), f"{out}/events"))
    expected = counts.count_per_batch(events, 2, fill_gaps=False)
    assert sorted(jobs.read_event_counts(spark, f"{out}/events").collect()) == sorted(expected.collect())
    jobs.run_to_end(jobs.start_get_counts(read(), f"{out}/gets"))
    requests = parse_access_log(events, keep=["arrival_ts"])
    expected = counts.get_count_per_batch(requests, 10, fill_gaps=False)
    assert sorted(jobs.read_get_counts(spark, f"{out}/gets").collect()) == sorted(expected.collect())


def test_feeds_may_share_an_archive_folder(spark, scratch, landing):
    root, df = landing
    archive = tempfile.mkdtemp(prefix="shared-archive-", dir=scratch)
    events = streams.feed_event_streams(spark, root, ["a", "b"], 4)
    roll_dirs = {"a": "/raw", "b": "/raw"}
    jobs.run_to_end(jobs.start_archive(events, archive, roll_dirs, f"{archive}-state"))
    _same(jobs.read_archive(spark, archive, roll_dirs),
          df.select("source", strip_final_cr(decode_text("body")).alias("line")))


def test_archive_fails_on_an_unregistered_feed(spark, scratch, landing):
    root, _ = landing
    archive = tempfile.mkdtemp(prefix="unknown-feed-", dir=scratch)
    events = streams.feed_event_streams(spark, root, ["a", "b"], 4)
    with pytest.raises(StreamingQueryException, match="no archive folder is registered for feed 'b'"):
        jobs.run_to_end(jobs.start_archive(events, archive, {"a": "/a"}, f"{archive}-state"))


def test_totals_keep_one_row_per_method_and_start_anew_with_their_checkpoint(spark, scratch, landing):
    root, df = landing
    out = tempfile.mkdtemp(prefix="new-totals-", dir=scratch)
    jobs.run_to_end(jobs.start_method_totals(streams.feed_event_streams(spark, root, ["a", "b"], 4), out))
    stored = spark.read.parquet(f"{out}/totals")
    assert stored.count() == stored.select("method").distinct().count()
    jobs.run_to_end(jobs.start_method_totals(streams.feed_event_streams(spark, root, ["b"], None), out,
                                             checkpoint_dir=f"{out}/second"))
    requests = parse_access_log(df.where("source = 'b'"), keep=[])
    _same(jobs.read_method_totals(spark, out), requests.groupBy("method").agg(F.count("*")))


def test_a_second_checkpoint_adds_to_a_used_folder(spark, scratch, landing):
    """Its first batches have the numbers of the first checkpoint's, and replace none of them."""
    root, df = landing
    out = tempfile.mkdtemp(prefix="two-checkpoints-", dir=scratch)
    roll_dirs = {"a": "/a", "b": "/b"}
    for run, feeds, files in ((1, ["a", "b"], 1), (2, ["b"], 4), (2, ["b"], 4)):
        read = lambda feeds=feeds, files=files: streams.feed_event_streams(spark, root, feeds, files)
        jobs.run_to_end(jobs.start_event_counts(read(), f"{out}/events", checkpoint_dir=f"{out}/{run}/events"))
        jobs.run_to_end(jobs.start_ingest(read(), f"{out}/ingest", checkpoint_dir=f"{out}/{run}/ingest"))
        jobs.run_to_end(jobs.start_archive(read(), f"{out}/archive", roll_dirs, f"{out}/{run}/archive"))
    both = df.unionByName(df.where("source = 'b'"))
    _same(jobs.read_event_counts(spark, f"{out}/events"), counts.count_per_batch(both, 2, fill_gaps=False))
    read_ids = jobs.read_ingested(spark, f"{out}/ingest").select("event_id").union(
        jobs.read_quarantine(spark, f"{out}/ingest").select("event_id"))
    _same(read_ids, both.select("event_id"))
    _same(jobs.read_archive(spark, f"{out}/archive", roll_dirs),
          both.select("source", strip_final_cr(decode_text("body")).alias("line")))
