"""Run a logtide job as a program: ``python -m logtide <job> [options]``.

Batch jobs:
    line-count      lines per stored text file (blank lines included)
    backfill        response codes per sliding window of the log's own time
    relational-load employees read over JDBC in slices, filtered in the database
    traffic         requests, visitors, bytes and errors per hour and feed
    referring-sites which sites send visitors to which pages
    feed-audit      events, copies, bad lines and the longest silence per feed
    failing-pages   for every server error, the last success of the same URL
    response-sizes  median and 99th percentile of response sizes per feed, hour
                    and day; keeps the hourly summaries beside the report
    funnel          visits per hour that reach each step on the way to an order
    visit-paths     pages that many visits request one after another
    busy-sections   sections of the site busy beyond their busy subsections
    damaged-lines   patterns among the lines that cannot be parsed
    shared-visitors how many visitors each two feeds share; adds the events that
                    are new since the last run to one summary per feed
    trending-words  words that rose most in each hour; counts the lines that are
                    new since the last run, then stops
    visits          each client's requests grouped into visits; stores the
                    requests that are new since the last run, then stops
Streaming jobs (``--once`` drains what is there and stops, else runs on):
    word-count      token counts per arrival interval of a text-line stream
                    (stored lines, or live lines from a TCP socket)
    log-load        every feed's events merged, with per-interval counts
    ingest          parsed, typed requests plus a quarantine, exactly once
    archive         raw lines as rolling text files per feed
    dedup           every event once, although collectors deliver some twice
    error-alerts    one alert per client and burst of failed requests
    totals          running request totals per method, kept in the checkpoint
    analytics       per-batch GET counts, URL hits, method counts, running
                    totals and sliding-window response codes

Stream inputs are landing folders: ``--landing`` holds one ``source=<feed>``
folder of closed Parquet files per feed, and ``--feeds`` the feed registry
(Parquet). Outputs and checkpoints go under ``--output``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m logtide", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", help="Spark master (leave unset under spark-submit)")
    sub = parser.add_subparsers(dest="job", required=True)

    count = sub.add_parser("line-count")
    count.add_argument("folder")
    count.add_argument("--output", help="write the counts here as Parquet")

    backfill = sub.add_parser("backfill")
    backfill.add_argument("folder")
    backfill.add_argument("--output", required=True)

    relational = sub.add_parser("relational-load")
    relational.add_argument("--url", required=True, help="JDBC URL every executor can reach")
    relational.add_argument("--table", default="EMP")
    relational.add_argument("--min-age", type=int, default=20)
    relational.add_argument("--max-id", type=int, default=30)
    relational.add_argument("--lower", type=int, default=20)
    relational.add_argument("--upper", type=int, default=30)
    relational.add_argument("--slices", type=int, default=3)

    for name in ("traffic", "referring-sites", "feed-audit"):
        report = sub.add_parser(name)
        report.add_argument("--events", required=True, help="log_events Parquet files")
        if name == "feed-audit":
            report.add_argument("--feeds", required=True)
        report.add_argument("--output", required=True, help="new folder for the report")

    for name in ("failing-pages", "response-sizes", "visit-paths", "busy-sections", "damaged-lines", "funnel"):
        report = sub.add_parser(name)
        report.add_argument("--events", required=True, help="log_events Parquet files")
        report.add_argument("--output", required=True, help="new folder for the report")
        if name in ("visit-paths", "busy-sections"):
            report.add_argument("--share", type=float, default=0.01, help="least share of all visits or requests")
        if name == "funnel":
            report.add_argument("--steps", nargs="+", default=["/product/", "/cart", "/api/v1/orders/"],
                                help="how the request of each step begins")
            report.add_argument("--gap", type=int, default=1800, help="seconds without a request that end a visit")

    shared = sub.add_parser("shared-visitors")
    shared.add_argument("--events", required=True, help="folder of log_events Parquet files")
    shared.add_argument("--output", required=True, help="folder that keeps the summaries")
    shared.add_argument("--report", required=True, help="new folder for the report")
    shared.add_argument("--checkpoint", help="checkpoint folder, if not under --output")

    visits = sub.add_parser("visits")
    visits.add_argument("--events", required=True, help="folder of log_events Parquet files")
    visits.add_argument("--output", required=True, help="folder that keeps the parsed requests")
    visits.add_argument("--report", required=True, help="new folder for the report")
    visits.add_argument("--checkpoint", help="checkpoint folder, if not under --output")
    visits.add_argument("--gap", type=int, default=1800, help="seconds without a request that end a visit")

    trends = sub.add_parser("trending-words")
    trends.add_argument("--lines", required=True, help="folder of text_lines Parquet files")
    trends.add_argument("--output", required=True, help="folder that keeps the hourly counts")
    trends.add_argument("--report", required=True, help="new folder for the report")
    trends.add_argument("--checkpoint", help="checkpoint folder, if not under --output")
    trends.add_argument("--top", type=int, default=10, help="words per hour")

    words = sub.add_parser("word-count")
    source = words.add_mutually_exclusive_group(required=True)
    source.add_argument("--lines", help="folder of text_lines Parquet files (replayable)")
    source.add_argument("--socket", metavar="HOST:PORT",
                        help="live lines from a TCP socket, stamped on arrival (not replayable)")
    words.add_argument("--batch-seconds", type=int, default=2)

    for name in ("log-load", "ingest", "archive", "totals", "analytics", "dedup", "error-alerts"):
        job = sub.add_parser(name)
        job.add_argument("--landing", required=True)
        job.add_argument("--feeds", required=True)
        job.add_argument("--max-files-per-trigger", type=int, default=1)
        if name == "log-load":
            job.add_argument("--batch-seconds", type=int, default=2)
        if name == "archive":
            job.add_argument("--archive-root", required=True)
        if name in ("ingest", "totals", "dedup"):
            job.add_argument("--checkpoint", help="checkpoint folder, if not under --output")
        if name in ("dedup", "error-alerts"):
            job.add_argument("--delay", type=int, default=86_400, help="seconds an event may come late")
        if name == "error-alerts":
            job.add_argument("--pause", type=int, default=600, help="seconds without an error that end a burst")
            job.add_argument("--least", type=int, default=5, help="errors that make a burst")

    for job in sub.choices.values():
        if job.prog.split()[-1] in ("word-count", "log-load", "ingest", "archive", "totals",
                                    "analytics", "dedup", "error-alerts"):
            job.add_argument("--output", required=True)
            job.add_argument("--once", action="store_true", help="drain available input, then stop")
            job.add_argument("--interval", default="10 seconds", help="trigger interval")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)

    from logtide.operators import damage, failures, reports, sections, visit_paths
    from logtide.plans import file_jobs, insight_jobs, relational, report_jobs
    from logtide.session import build_session
    from logtide.sources import streams
    from logtide.sources.tables import read_table_file, stream_table
    from logtide.streaming import alerts, jobs

    spark = build_session(args.master, app_name=f"logtide-{args.job}")

    if args.job == "line-count":
        counts = file_jobs.line_count_job(spark, args.folder)
        if args.output:
            counts.write.mode("overwrite").parquet(args.output)
        else:
            print(f"{counts.agg(F.sum('lines')).first()[0] or 0} lines in {args.folder}")
        return
    if args.job == "backfill":
        file_jobs.access_log_backfill_job(spark, args.folder, args.output)
        return
    if args.job == "relational-load":
        row = relational.relational_load_job(spark, args.url, args.table, args.min_age,
                                             args.max_id, args.slices, args.lower,
                                             args.upper).first()
        name = "NULL" if row and row.name is None else row and row.name
        print(name if row else "no employee selected")
        return

    if args.job in ("traffic", "referring-sites", "feed-audit"):
        events = read_table_file(spark, args.events, "log_events")
        if args.job == "traffic":
            report = reports.traffic_report(events)
        elif args.job == "referring-sites":
            report = reports.referring_sites(events)
        else:
            report = reports.feed_delivery_audit(events, read_table_file(spark, args.feeds, "feeds"))
        report.write.parquet(args.output)
        return
    if args.job == "response-sizes":
        insight_jobs.write_response_sizes(read_table_file(spark, args.events, "log_events"), args.output)
        return
    if args.job in ("failing-pages", "visit-paths", "busy-sections", "damaged-lines", "funnel"):
        events = read_table_file(spark, args.events, "log_events")
        if args.job == "failing-pages":
            report = failures.last_success_before_error(events)
        elif args.job == "visit-paths":
            report = visit_paths.common_paths(events, args.share)
        elif args.job == "funnel":
            report = visit_paths.conversion_funnel(events, tuple(args.steps), args.gap)
        elif args.job == "busy-sections":
            report = sections.busy_sections(events, args.share)
        else:
            report = damage.damaged_line_patterns(events)
        report.write.parquet(args.output)
        return
    if args.job == "shared-visitors":
        insight_jobs.write_shared_visitors(stream_table(spark, args.events, "log_events"), args.output,
                                           args.checkpoint).write.parquet(args.report)
        return
    if args.job == "visits":
        report_jobs.write_visits(stream_table(spark, args.events, "log_events"), args.output,
                                 args.report, args.gap, args.checkpoint)
        return
    if args.job == "trending-words":
        report_jobs.write_trending_words(stream_table(spark, args.lines, "text_lines"), args.output,
                                         args.report, args.top, args.checkpoint)
        return

    trigger = {"availableNow": True} if args.once else {"processingTime": args.interval}
    if args.job == "word-count":
        if args.socket:
            host, port = args.socket.rsplit(":", 1)
            lines = streams.socket_text_stream(spark, host, int(port))
        else:
            lines = stream_table(spark, args.lines, "text_lines")
        queries = jobs.start_word_counts(lines, args.output, args.batch_seconds, trigger=trigger)
    else:
        feeds = read_table_file(spark, args.feeds, "feeds")
        events = streams.feed_event_streams(spark, args.landing, streams.feed_names(feeds),
                                            args.max_files_per_trigger)
        if args.job == "log-load":
            queries = jobs.start_log_load(events, args.output, args.batch_seconds, trigger)
        elif args.job == "ingest":
            queries = jobs.start_ingest(events, args.output, trigger, args.checkpoint)
        elif args.job == "archive":
            roll_dirs = {r.source: r.roll_dir for r in feeds.select("source", "roll_dir").collect()}
            queries = jobs.start_archive(events, args.archive_root, roll_dirs, args.output, trigger)
        elif args.job == "totals":
            queries = jobs.start_method_totals(events, args.output, trigger, args.checkpoint)
        elif args.job == "dedup":
            query = alerts.start_event_dedup(events, args.output, args.delay, trigger, args.checkpoint)
            alerts.count_late_rows(query, args.output)
            return
        elif args.job == "error-alerts":
            queries = alerts.start_error_alerts(events, args.output, args.pause, args.least, args.delay, trigger)
        else:
            queries = jobs.start_analytics(events, args.output, trigger=trigger)
    jobs.run_to_end(queries)


if __name__ == "__main__":
    main()
