"""Insight jobs against SQL statements and plain Python that looks at every request."""

import datetime as dt
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest

from logtide.__main__ import main
from logtide.functions.access_log import LOG_PATTERN
from logtide.operators import damage, failures, sections, summaries, visit_paths
from logtide.plans import insight_jobs, insight_jobs_sql, report_jobs
from logtide.sources.tables import LOG_EVENTS_SCHEMA, read_table, stream_table
from logtide.streaming import alerts, jobs
from tests.compare import diff, duckdb_connection, duckdb_rows, spark_rows

CASES = {
    "event_dedup_stream": insight_jobs_sql.EVENT_DEDUP_SQL,
    "last_success_before_error": insight_jobs_sql.LAST_SUCCESS_BEFORE_ERROR_SQL,
    "error_burst_alerts": insight_jobs_sql.ERROR_BURST_ALERTS_SQL,
    "conversion_funnel_job": insight_jobs_sql.CONVERSION_FUNNEL_SQL,
}
START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
PATTERN = re.compile(LOG_PATTERN, re.ASCII)


def _requests(spark, folder):
    """The parsed requests of a table, each event once: (event_id, source, time, the nine fields)."""
    found = {}
    for r in read_table(spark, folder, "log_events").selectExpr("event_id", "source", "unix_micros(arrival_ts) t", "body").collect():
        match = PATTERN.match(r["body"].decode("utf-8", "replace"))
        if match:
            found[r["event_id"]] = (r["event_id"], r["source"], r["t"], *match.groups())
    return list(found.values())


def _events(spark, rows):
    """Made-up events: (id, second, client, URL, status); a line that cannot be parsed has no client."""
    line = '{} - - [02/Mar/2026:00:00:00 +0000] "GET {} HTTP/1.1" {} 5'
    return spark.createDataFrame([(i, "a", START + dt.timedelta(seconds=at), line.format(ip, url, status).encode() if ip else b"null")
                                  for i, at, ip, url, status in rows], LOG_EVENTS_SCHEMA)


def _stored(spark, scratch, rows, name="events-"):
    """The events as a folder with one file for each list of rows, in this order."""
    folder = tempfile.mkdtemp(prefix=name, dir=scratch)
    for part in rows:
        _events(spark, part).coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, data_root, folder, name):
    got = spark_rows(getattr(insight_jobs, name)(spark, f"{data_root}/{folder}"))
    want = duckdb_rows(duckdb_connection(f"{data_root}/{folder}"), CASES[name])
    assert got and got == want, diff(got, want)


# -- the last success before an error --------------------------------------------------------

def test_ties_and_slices_of_time(spark):
    rows = [(1, 10, "c", "/a", 200), (2, 10, "c", "/a", 204), (3, 10, "c", "/a", 500), (4, 11, "d", "/a", 503),
            (4, 11, "d", "/a", 503), (5, 400, "c", "/a", 500), (6, 0, "c", "/b", 500), (7, 5, "c", "/A", 200), (8, 6, None, "", 0)]
    found = failures.last_success_before_error(_events(spark, rows))
    assert sorted((r["event_id"], r["success_id"]) for r in found.collect()) == [(3, None), (4, 2), (5, 2), (6, None)]


# -- events once, and bursts of errors ---------------------------------------------------------

def test_dedup_over_restarts_counts_late_rows(spark, scratch):
    event = lambda i, at: (i, at, "c", "/", 200)
    folder = _stored(spark, scratch, [[event(1, 0), event(2, 90), event(1, 0)], [event(3, 100)]])
    out = tempfile.mkdtemp(prefix="dedup-", dir=scratch)

    def run():
        stream = stream_table(spark, folder, "log_events", max_files_per_trigger=1)
        alerts.count_late_rows(alerts.start_event_dedup(stream, out, delay=60), out)
        return sorted(r["event_id"] for r in jobs.read_appended(spark, out, "events").collect()), alerts.read_late_rows(spark, out)

    assert run() == ([1, 2, 3], 0)
    # Exactly 60 s behind the latest event is not late; a copy of 2 is dropped as a copy, 1 and 5 as late.
    _events(spark, [event(2, 90), event(4, 40), event(5, 39), event(1, 0)]).coalesce(1).write.mode("append").parquet(folder)
    assert run() == ([1, 2, 3, 4], 2)
    assert run() == ([1, 2, 3, 4], 2)


def test_bursts_do_not_depend_on_order_triggers_or_restarts(spark, scratch):
    draw = np.random.default_rng(5)
    rows = [(i, int(draw.integers(0, 40_000)), f"c{draw.integers(0, 4)}", "/", int(draw.choice([200, 404, 500]))) for i in range(900)]
    rows += [(1000 + i, 599 * i, "steady", "/", 400) for i in range(8)] + [(2000 + i, 600 * i, "apart", "/", 400) for i in range(8)]
    rows += rows[::7]
    draw.shuffle(rows)
    rows = [(int(i), int(at), str(ip), url, int(status)) for i, at, ip, url, status in rows]
    times = defaultdict(set)
    for i, at, ip, _, status in rows:
        if status >= 400:
            times[ip].add((at, i))
    expected = set()
    for ip, errors in times.items():
        for start, end, n, first in failures.join_bursts([(at, at, 1, [at]) for at, _ in errors], 600, 5):
            if n >= 5:
                expected.add((ip, start, end, first[4], n))
    assert ("steady", 0, 599 * 7, 599 * 4, 8) in expected and all(e[0] != "apart" for e in expected)

    folder, out = _stored(spark, scratch, [rows[:300], rows[300:500]]), tempfile.mkdtemp(prefix="alerts-", dir=scratch)
    for part in ([], rows[500:]):
        if part:
            _events(spark, part).coalesce(1).write.mode("append").parquet(folder)
        jobs.run_to_end(alerts.start_error_alerts(stream_table(spark, folder, "log_events", max_files_per_trigger=1), out))
    zero = int(START.timestamp())
    got = alerts.read_error_alerts(spark, out).collect()
    seconds = lambda t: int(t.replace(tzinfo=dt.timezone.utc).timestamp()) - zero
    assert len(got) == len(expected)
    assert {(r.ip, *(seconds(t) for t in (r.burst_start, r.burst_end, r.alert_ts)), r.errors) for r in got} == expected


def test_time_closes_the_burst_of_a_silent_client(spark, scratch):
    rows = [(i, i, "silent", "/", 404) for i in range(6)]
    folder = _stored(spark, scratch, [rows, [(10, 5000, "other", "/", 404)], [(11, 9000, "other", "/", 404)]])
    out = tempfile.mkdtemp(prefix="alerts-", dir=scratch)
    stream = stream_table(spark, folder, "log_events", max_files_per_trigger=1)
    jobs.run_to_end(alerts.start_error_alerts(stream, out, delay=60))
    written = spark.read.parquet(f"{out}/alerts")
    assert written.where("closed").select("ip", "errors").collect() == [("silent", 6)]
    assert alerts.read_error_alerts(spark, out).count() == 1


# -- summaries ---------------------------------------------------------------------------------

def test_quantiles_keep_their_rank(spark, sf001):
    sizes = defaultdict(list)
    for _, source, t, *fields in _requests(spark, sf001):
        if re.fullmatch("[0-9]+", fields[8]) and int(fields[8]) < 1 << 63:
            for period, length in (("hour", 3_600_000_000), ("day", 86_400_000_000)):
                sizes[period, t // length * length, source].append(int(fields[8]))
    report = insight_jobs.response_size_quantiles(spark, sf001).selectExpr("*", "unix_micros(period_start) t").collect()
    assert {(r["period"], r["t"], r["source"]): r["responses"] for r in report} == {k: len(v) for k, v in sizes.items()}
    for r in report:
        values = np.array(sizes[r["period"], r["t"], r["source"]])
        for q, value in ((0.5, r["median"]), (0.99, r["p99"])):
            assert value in values
            assert (values < value).mean() <= q + 0.02 and (values <= value).mean() >= q - 0.02


def test_shared_visitors_add_up_over_runs(spark, sf001, scratch):
    visitors = defaultdict(set)
    for _, source, _, ip, *_ in _requests(spark, sf001):
        visitors[source].add(ip)
    folder, out = (tempfile.mkdtemp(prefix=name, dir=scratch) for name in ("events-", "visitors-"))
    halves = read_table(spark, sf001, "log_events").randomSplit([1.0, 1.0], seed=3)
    for half in [*halves, halves[0]]:
        half.coalesce(2).write.mode("append").parquet(folder)
        stream = stream_table(spark, folder, "log_events", max_files_per_trigger=1)
        found = insight_jobs.write_shared_visitors(stream, out).collect()
    assert {(r["source_a"], r["source_b"]) for r in found} == {(a, b) for a in visitors for b in visitors if a < b}
    for r in found:
        a, b = visitors[r["source_a"]], visitors[r["source_b"]]
        assert abs(r["visitors_either"] - len(a | b)) <= 0.05 * len(a | b)
        assert abs(r["visitors_both"] - len(a & b)) <= 0.05 * len(a | b)


# -- paths and sections ------------------------------------------------------------------------

def brute_paths(requests, share):
    clients = defaultdict(list)
    for i, _, t, ip, _, _, _, _, url, *_ in requests:
        clients[ip].append((t, i, url.split("?")[0]))
    visits = []
    for steps in clients.values():
        last = None
        for t, _, page in sorted(steps):
            if last is None or t - last >= 1_800_000_000:
                visits.append([])
            visits[-1].append(page)
            last = t
    total = sum(len(v) > 1 for v in visits)
    found, length = {}, 2
    while True:
        held = Counter(p for v in visits for p in {tuple(v[i:i + length]) for i in range(len(v) - length + 1)})
        common = {p: n for p, n in held.items() if n >= 2 and n >= share * total}
        if not common:
            return found
        found |= {p: (n, n / total) for p, n in common.items()}
        length += 1


@pytest.mark.parametrize("share", [0.01, 0.003])
def test_common_paths_match_counting_all(spark, sf001, share):
    found = insight_jobs.common_visit_paths(spark, sf001, share).collect()
    expected = brute_paths(_requests(spark, sf001), share)
    assert len(found) == len(expected) and max(map(len, expected)) > 1
    assert {tuple(r["path"]): (r["visits"], r["share"]) for r in found} == expected


def test_long_paths_gaps_and_repeated_pages(spark):
    rows = []
    for c in range(3):  # twelve pages, a break, then the same page again and again
        rows += [(100 * c + i, 20 * i, f"c{c}", f"/{i}?q={c}", 200) for i in range(12)]
        rows += [(100 * c + 50 + i, 220 + 1800 + 61 * i, f"c{c}", "/again", 200) for i in range(4)]
    found = {tuple(r["path"]): r["visits"] for r in visit_paths.common_paths(_events(spark, rows + rows[:9])).collect()}
    pages = [f"/{i}" for i in range(12)]
    expected = {tuple(pages[i:j]): 3 for i in range(12) for j in range(i + 2, 13)}
    assert found == expected | {("/again",) * n: 3 for n in (2, 3, 4)}
    assert visit_paths.common_paths(_events(spark, rows[:1])).collect() == []


def brute_sections(requests, share):
    pages = [fields[5].split("?")[0] for _, _, _, *fields in requests]
    of = [{page, *(page[:i + 1] for i, c in enumerate(page) if c == "/")} for page in pages]
    everything = Counter(s for held in of for s in held)
    found, free = {}, [True] * len(of)
    for section in sorted(everything, key=len, reverse=True):
        if everything[section] >= share * len(of):
            own = [k for k, held in enumerate(of) if free[k] and section in held]
            if len(own) >= share * len(of):
                found[section] = (len(own), everything[section])
                for k in own:
                    free[k] = False
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_busy_sections_match_judging_one_by_one(spark, data_root, folder):
    requests = _requests(spark, f"{data_root}/{folder}")
    for share in (0.01, 0.002):
        found = insight_jobs.busy_url_sections(spark, f"{data_root}/{folder}", share)
        assert {r["section"]: (r["own_requests"], r["all_requests"]) for r in found.collect()} == brute_sections(requests, share)


def test_sections_of_odd_urls(spark):
    rows = [(i, 0, "c", url, 200) for i, url in enumerate(["*", "//", "//", "/a", "/ab", "http://h/x", "/a/", "/a/b?c/d"])]
    events, share = _events(spark, rows), 0.13
    found = {r["section"]: (r["own_requests"], r["all_requests"]) for r in sections.busy_sections(events, share).collect()}
    fields = [(i, "", 0, "", "", "", "", "", url) for i, _, _, url, _ in rows]
    assert found == brute_sections(fields, share) and found["//"] == (2, 2)


# -- damaged lines -----------------------------------------------------------------------------

def test_damaged_lines_fall_into_few_patterns(spark, sf001):
    bad = read_table(spark, sf001, "log_events").count()
    found = insight_jobs.damaged_line_patterns(spark, sf001).collect()
    lines = {r["event_id"]: r["body"].decode("utf-8", "replace") for r in read_table(spark, sf001, "log_events").collect()}
    bad = [line for line in lines.values() if not PATTERN.match(line)]
    assert sum(r["lines"] for r in found) == len(bad) and len({r["pattern"] for r in found}) == len(found) < len(bad) / 4
    patterns = {r["pattern"]: r for r in found}
    assert patterns["null"]["lines"] == bad.count("null") and patterns[""]["lines"] == bad.count("")
    assert patterns['<address> - - [<date>] "-" <code> -']["lines"] > 5
    assert all(r["example"] in bad and r["first_ts"] <= r["last_ts"] and r["feeds"] for r in found)


def test_empty_log(spark):
    nothing = _events(spark, [])
    for found in (failures.last_success_before_error(nothing), visit_paths.common_paths(nothing), sections.busy_sections(nothing),
                  damage.damaged_line_patterns(nothing), summaries.size_quantiles(summaries.hourly_sizes(nothing)),
                  summaries.shared_visitors(summaries.visitors_by_feed(nothing))):
        assert found.collect() == []


def test_traffic_hours_are_utc_hours(spark, sf0001):
    before = spark.conf.get("spark.sql.session.timeZone")
    hours = lambda: sorted(r[0] for r in report_jobs.traffic_report_job(spark, sf0001).where("hour_start is not null")
                           .selectExpr("unix_seconds(hour_start)").collect())
    expected = hours()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert hours() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_alerts_of_a_running_stream(spark, scratch):
    folder = _stored(spark, scratch, [[(i, i, "c", "/", 404) for i in range(5)]])
    out = tempfile.mkdtemp(prefix="alerts-", dir=scratch)
    queries = alerts.start_error_alerts(stream_table(spark, folder, "log_events"), out, trigger={"processingTime": "1 second"})
    try:
        for query in queries:
            query.processAllAvailable()
        assert [r["errors"] for r in alerts.read_error_alerts(spark, out).collect()] == [5]
    finally:
        for query in queries:
            query.stop()


def test_insight_programs(spark, sf0001, scratch):
    out = tempfile.mkdtemp(prefix="insights-", dir=scratch)
    events = f"{sf0001}/log_events.parquet"
    for job in ("failing-pages", "response-sizes", "visit-paths", "busy-sections", "damaged-lines"):
        main([job, "--events", events, "--output", f"{out}/{job}"])
        assert spark.read.parquet(f"{out}/{job}/report" if job == "response-sizes" else f"{out}/{job}").count()
    main(["shared-visitors", "--events", f"{sf0001}/log_events.parque[t]", "--output", f"{out}/visitors", "--report", f"{out}/shared"])
    assert spark.read.parquet(f"{out}/shared").count() == 15
    landing = ["--landing", f"{out}/landing", "--feeds", f"{sf0001}/feeds.parquet", "--once", "--max-files-per-trigger", "100"]
    table = read_table(spark, sf0001, "log_events")
    table.repartition(1).write.partitionBy("source").parquet(f"{out}/landing")
    main(["dedup", *landing, "--output", f"{out}/dedup", "--delay", "90000"])
    assert spark.read.parquet(f"{out}/dedup/events").count() == table.select("event_id").distinct().count()
    main(["error-alerts", *landing, "--output", f"{out}/alerts", "--least", "1"])
    assert alerts.read_error_alerts(spark, f"{out}/alerts").count()


def test_funnel_steps_are_taken_in_order_and_within_one_visit(spark):
    # Made-up visits: a buys; b goes to the cart first; c pauses before the cart; d starts an hour later and only looks.
    urls = [("a", 0, "/product/1"), ("a", 1, "/about"), ("a", 1, "/cart"), ("a", 90, "/api/v1/orders/7"), ("a", 90, "/cart"),
            ("b", 5, "/cart?x"), ("b", 6, "/product/2"), ("b", 7, "/api/v1/orders/8"), ("c", 10, "/product/3"),
            ("c", 1810, "/cart"), ("c", 1811, "/api/v1/orders/9"), ("d", 3700, "/Product/1"), ("d", 3701, "/")]
    rows = [(i, at, ip, url, 200) for i, (ip, at, url) in enumerate(urls)]
    events = _events(spark, [*rows, *rows[:3], (99, 0, None, None, None)])
    got = {(r.hour_start.hour, r.step, r.prefix): r.visits for r in visit_paths.conversion_funnel(events).collect()}
    names = ("/product/", "/cart", "/api/v1/orders/")
    assert got == {(hour, step, name): n for hour, found in ((0, (3, 1, 1)), (1, (0, 0, 0)))
                   for step, (name, n) in enumerate(zip(names, found, strict=True), 1)}
    same = visit_paths.conversion_funnel(events, ("/product/", "/product/"), gap=1801).where("visits > 0").collect()
    assert [(r.step, r.visits) for r in same] == [(1, 3)]  # one request does not take two steps
    assert visit_paths.conversion_funnel(events.limit(0)).collect() == []


def test_funnel_program(spark, scratch):
    folder, out = _stored(spark, scratch, [[(1, 0, "a", "/in", 200), (2, 40, "a", "/out", 200)]]), tempfile.mkdtemp(dir=scratch)
    main(["funnel", "--events", folder, "--output", f"{out}/report", "--steps", "/in", "/out", "--gap", "30"])
    report = spark.read.parquet(f"{out}/report").orderBy("step").collect()
    assert [(r.prefix, r.visits) for r in report] == [("/in", 1), ("/out", 0)]
