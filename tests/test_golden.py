"""Hand-worked cases: an eight-line access log and three raw events."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logtide.operators import counts, parse, windows
from logtide.operators.parse import decode_events
from logtide.sources.tables import LOG_EVENTS_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Invented access-log lines and their arrival seconds after T0.
LOG = [
    (1, '192.0.2.1 - ann [01/Jan/2024:00:00:01 +0000] "GET /a HTTP/1.1" 200 120'),
    (4, '192.0.2.2 - - [31/Dec/2023:16:00:04 -0800] "GET /a HTTP/1.1" 304 -'),
    (9, '192.0.2.1 - ann [01/Jan/2024:00:00:09 +0000] "POST /b?x=1 HTTP/1.1" 200 7 "-" "curl/8"'),
    (10, 'host.example - - [01/Jan/2024:00:00:10 +0000] "get /a HTTP/1.0" 404 0'),
    (12, 'null'),
    (15, '192.0.2.3 - - [01/Jan/2024:00:00:15 +0000] "-" 408 -'),
    (30, '192.0.2.3 - - [99/Foo/2024:00:00:30 +0000] "TARGET /c HTTP/1.1" 500 9'),
    (40, '192.0.2.2 - - [01/Jan/2024:00:00:40 +0000] "GET /c HTTP/1.1" 200 31'),
]


@pytest.fixture(scope="module")
def events(spark):
    rows = [(i + 1, "app-1", T0 + dt.timedelta(seconds=s), line.encode())
            for i, (s, line) in enumerate(LOG)]
    return spark.createDataFrame(rows, LOG_EVENTS_SCHEMA)


@pytest.fixture(scope="module")
def requests(events):
    return parse.parse_access_log(events, keep=["event_id", "arrival_ts"])


def _sec(ts):
    return int((ts.replace(tzinfo=dt.timezone.utc) - T0).total_seconds()) if ts.tzinfo is None \
        else int((ts - T0).total_seconds())


def _rows(df, *cols):
    seconds = [c for c in cols if c.endswith("start") or c.endswith("end")]
    exprs = [(F.unix_seconds(c) - int(T0.timestamp())).alias(c) if c in seconds else F.col(c)
             for c in cols]
    return sorted(tuple(r) for r in df.select(*exprs).collect())


def test_parse_and_reject(events, requests):
    assert [r.event_id for r in requests.orderBy("event_id").collect()] == [1, 2, 3, 4, 7, 8]
    assert [r.event_id for r in parse.reject_malformed_lines(events).orderBy("event_id").collect()] == [5, 6]
    typed = parse.with_typed_columns(requests).orderBy("event_id").collect()
    assert _sec(typed[1].event_ts) == 4 and typed[1].size_bytes is None
    assert typed[4].event_ts is None and typed[4].method == "TARGET"


def test_long_view_and_field_selection(requests):
    long_view = parse.flatten_log_fields(requests)
    assert long_view.count() == 54
    assert parse.select_log_field(long_view, "respcode").count() == 6
    assert parse.select_log_field(long_view, "respCode").count() == 0


def test_per_batch_reports(requests):
    gets = counts.get_count_per_batch(requests)
    assert _rows(gets, "batch_start", "get_requests") == [(0, 2), (10, 0), (20, 0), (30, 1), (40, 1)]
    urls = counts.url_hits_per_batch(requests)
    assert _rows(urls, "batch_start", "request", "hits") == [
        (0, "/a", 2), (0, "/b?x=1", 1), (10, "/a", 1), (30, "/c", 1), (40, "/c", 1)]
    methods = counts.method_count_per_batch(requests)
    assert _rows(methods, "batch_start", "method", "requests") == [
        (0, "GET", 2), (0, "POST", 1), (10, "get", 1), (30, "TARGET", 1), (40, "GET", 1)]


def test_running_totals(requests):
    totals = counts.running_method_totals(requests)
    assert _rows(totals, "batch_start", "method", "total") == sorted([
        (0, "GET", 2), (0, "POST", 1),
        (10, "GET", 2), (10, "POST", 1), (10, "get", 1),
        (20, "GET", 2), (20, "POST", 1), (20, "get", 1),
        (30, "GET", 2), (30, "POST", 1), (30, "get", 1), (30, "TARGET", 1),
        (40, "GET", 3), (40, "POST", 1), (40, "get", 1), (40, "TARGET", 1)])


SLIDING = sorted([(-20, "200", 2), (-20, "304", 1), (-20, "404", 1),
                  (0, "200", 2), (0, "304", 1), (0, "404", 1), (0, "500", 1),
                  (20, "200", 1), (20, "500", 1), (40, "200", 1)])


@pytest.mark.parametrize("form", ["row", "pane"])
def test_sliding_status_counts(requests, form):
    fn = counts.status_counts_window if form == "row" else counts.status_counts_reduce_window
    assert _rows(fn(requests), "window_start", "respcode", "requests") == SLIDING


def test_sliding_status_lists(requests):
    groups = counts.status_groups_window(requests).select(
        "window_start", "respcode", F.size("ones").alias("n"), F.array_distinct("ones").alias("d"))
    assert _rows(groups, "window_start", "respcode", "n") == SLIDING
    assert {tuple(r.d) for r in groups.collect()} == {(1,)}


def test_event_envelope(spark):
    rows = [(1, "app-1", T0, b"ok"), (2, "app-2", T0 + dt.timedelta(seconds=1), b"ok"),
            (3, "app-2", T0 + dt.timedelta(seconds=4), b"a\xffb")]
    df = spark.createDataFrame(rows, LOG_EVENTS_SCHEMA)
    assert [r.line for r in decode_events(df).orderBy("event_id").collect()] == ["ok", "ok", "a�b"]
    per = counts.count_per_batch(df, 2)
    assert _rows(per, "batch_start", "events") == [(0, 2), (2, 0), (4, 1)]
    stream_like = counts.count_per_batch(df, 2, fill_gaps=False)
    assert _rows(stream_like, "batch_start", "events") == [(0, 2), (4, 1)]
    batches = windows.assign_batches(df, 2)
    assert _rows(batches, "batch_start") == [(0,), (0,), (4,)]


def test_word_counts_restart_every_batch(spark):
    from logtide.operators.text import tokenize, word_count_per_batch
    # Invented lines: 'a b a' at 0 s and 'a' at 2 s, plus the empty-token rules.
    rows = [(1, T0, "a b a"), (2, T0 + dt.timedelta(seconds=2), "a"),
            (3, T0 + dt.timedelta(seconds=5), "a  b "), (4, T0 + dt.timedelta(seconds=5), "   "),
            (5, T0 + dt.timedelta(seconds=5), "")]
    lines = spark.createDataFrame(rows, "line_id bigint, arrival_ts timestamp, line string")
    counts = word_count_per_batch(lines)
    assert _rows(counts, "batch_start", "word", "count") == sorted([
        (0, "a", 2), (0, "b", 1), (2, "a", 1), (4, "a", 1), (4, "", 2), (4, "b", 1)])
    tokens = tokenize(lines).filter("line_id >= 3")
    assert sorted(tuple(r) for r in tokens.collect()) == [(3, 1, "a"), (3, 2, ""), (3, 3, "b"),
                                                          (5, 1, "")]


def test_empty_inputs_give_empty_results(spark):
    from logtide.operators.sketches import heavy_hitters
    empty = spark.createDataFrame([], LOG_EVENTS_SCHEMA)
    requests = parse.parse_access_log(empty, keep=["arrival_ts"])
    assert counts.count_per_batch(empty, 2).count() == 0
    assert counts.get_count_per_batch(requests).count() == 0
    assert counts.running_method_totals(requests).count() == 0
    assert counts.status_counts_reduce_window(requests).count() == 0
    assert heavy_hitters(requests, "request", k=5).count() == 0


def test_running_totals_carry_keys_across_long_gaps(spark):
    # Made-up requests: GET at 0 s, POST 30,000 intervals later; totals must cover every
    # interval in between, generated in bounded chunks.
    line = '10.0.0.1 - - [01/Jan/2024:00:00:00 +0000] "{} / HTTP/1.1" 200 1'
    rows = [(1, "a", T0, line.format("GET").encode()),
            (2, "a", T0 + dt.timedelta(seconds=300000), line.format("POST").encode())]
    requests = parse.parse_access_log(spark.createDataFrame(rows, LOG_EVENTS_SCHEMA),
                                      keep=["arrival_ts"])
    totals = counts.running_method_totals(requests)
    assert totals.count() == 30001 + 1
    assert totals.filter("method = 'GET'").agg(F.min("total"), F.max("total")).first() == (1, 1)


def test_running_totals_are_carried_from_block_to_block(spark, monkeypatch):
    rows = [(idx, key, n) for idx, key, n in ((-9, "a", 2), (-1, "a", 1), (0, None, 5), (1, "a", 4), (13, None, 1), (14, "b", 3))]
    monkeypatch.setattr(counts, "_BLOCK", 4)
    totals = counts.running_totals_from_counts(spark.createDataFrame(rows, "idx long, method string, n long"), "method", 1)
    got = {(int(r.batch_start.timestamp()), r.method): r.total for r in totals.collect()}
    assert got == {(at, key): sum(n for idx, k, n in rows if k == key and idx <= at)
                   for key in ("a", "b", None) for at in range(-9, 15) if any(k == key and i <= at for i, k, _ in rows)}
