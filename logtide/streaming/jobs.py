"""Structured Streaming jobs over raw log events and text lines.

Every job takes a streaming DataFrame (so sources stay interchangeable), an
output folder and a trigger; it writes through a checkpoint under
``<output>/checkpoints`` (most jobs also take another folder for it)
and returns the started query. A matching ``read_*``
function returns the job's current result from its output tables.

Time is the arrival time carried in the rows, so results do not depend on
how input is cut into triggers. Windowed aggregations run in ``update`` mode
behind a watermark: state of a closed window is dropped, and each trigger's
changed windows are upserted (batch-keyed) into the output table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logtide.functions.text import decode_text, strip_final_cr
from logtide.operators import counts, parse, text
from logtide.operators.windows import batch_window, interval_micros, sliding_window
from logtide.sources.streams import union_all
from logtide.streaming import sinks

AVAILABLE_NOW = {"availableNow": True}

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
SMALL_STATE_PARTITIONS = 4

_COUNT_SCHEMA = "batch_start timestamp, batch_end timestamp"


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def _start(writer, output_dir: str, name: str, trigger: dict | None,
           checkpoint_dir: str | None = None) -> StreamingQuery:
    return (writer.option("checkpointLocation", checkpoint_dir or f"{output_dir}/checkpoints/{name}")
                  .trigger(**(trigger or AVAILABLE_NOW)).start())


@contextmanager
def _small_state(spark: SparkSession) -> Iterator[None]:
    """Queries started here keep their state in few partitions.

    Every trigger loads and saves the state of each partition, however little
    it holds, so totals of a few keys should not be spread over hundreds. A
    query keeps the number that its checkpoint began with.
    """
    before = spark.conf.get(SHUFFLE_PARTITIONS_CONF, None)
    usual = int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))
    spark.conf.set(SHUFFLE_PARTITIONS_CONF, str(min(usual, SMALL_STATE_PARTITIONS)))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_PARTITIONS_CONF)
        else:
            spark.conf.set(SHUFFLE_PARTITIONS_CONF, before)


Streams = DataFrame | list[DataFrame]


def watermarked(streams: Streams, column: str, delay: str,
                prepare: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Watermark every input stream on its own, then merge them.

    ``prepare`` runs per input first (e.g. parsing, when the watermark column
    is derived). With one watermark per input Spark keeps the minimum, so a
    slow input never has its rows dropped as late because a fast one ran
    ahead.
    """
    items = streams if isinstance(streams, list) else [streams]
    return union_all([(prepare(s) if prepare else s).withWatermark(column, delay) for s in items])


def _merged(streams: Streams) -> DataFrame:
    return union_all(streams if isinstance(streams, list) else [streams])


def _upsert(table: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, table, batch_id)
    return write


# -- per-interval counts -------------------------------------------------------------------

def _start_counts(stream: DataFrame, count: Callable[[DataFrame], DataFrame], output_dir: str,
                  name: str, trigger: dict | None, checkpoint_dir: str | None) -> StreamingQuery:
    """Count each trigger's rows on their own; readers add the parts up.

    No state is kept and no watermark closes an interval, so rows of files
    that arrive late or out of order are counted like all others.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(count(batch), f"{output_dir}/counts", batch_id)

    return _start(stream.writeStream.foreachBatch(write), output_dir, name, trigger, checkpoint_dir)


def start_event_counts(events: Streams, output_dir: str, length: int = 2,
                       trigger: dict | None = None,
                       checkpoint_dir: str | None = None) -> StreamingQuery:
    """Raw events per arrival interval; intervals without events get no row."""
    return _start_counts(_merged(events), lambda batch: counts.count_per_batch(batch, length, fill_gaps=False),
                         output_dir, "event_counts", trigger, checkpoint_dir)


def read_event_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    parts = sinks.read_batches(spark, f"{output_dir}/counts",
                               _schema(f"{_COUNT_SCHEMA}, events bigint"))
    return sinks.summed(parts, ["batch_start", "batch_end"], "events")


def start_get_counts(events: Streams, output_dir: str, length: int = 10,
                     trigger: dict | None = None,
                     checkpoint_dir: str | None = None) -> StreamingQuery:
    """GET requests per interval holding parsed requests (0 when none was a GET)."""
    requests = parse.parse_access_log(_merged(events), keep=["arrival_ts"])
    return _start_counts(requests, lambda batch: counts.get_count_per_batch(batch, length, fill_gaps=False),
                         output_dir, "get_counts", trigger, checkpoint_dir)


def read_get_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    parts = sinks.read_batches(spark, f"{output_dir}/counts",
                               _schema(f"{_COUNT_SCHEMA}, get_requests bigint"))
    return sinks.summed(parts, ["batch_start", "batch_end"], "get_requests")


def start_word_counts(lines: Streams, output_dir: str, length: int = 2,
                      trigger: dict | None = None,
                      checkpoint_dir: str | None = None) -> StreamingQuery:
    """Token counts per arrival interval of a text stream."""
    return _start_counts(_merged(lines), lambda batch: text.word_count_per_batch(batch, length),
                         output_dir, "word_counts", trigger, checkpoint_dir)


def read_word_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    parts = sinks.read_batches(spark, f"{output_dir}/counts",
                               _schema(f"{_COUNT_SCHEMA}, word string, count bigint"))
    return sinks.summed(parts, ["batch_start", "batch_end", "word"], "count")


# -- running totals ------------------------------------------------------------------------

def start_method_totals(events: Streams, output_dir: str, trigger: dict | None = None,
                        checkpoint_dir: str | None = None) -> StreamingQuery:
    """Requests per method since the first run of this checkpoint.

    The totals live in the checkpoint's state store, so a restart resumes
    them and a new checkpoint starts from zero. Every trigger replaces the
    ``totals`` table, which holds one row per method.
    """
    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/totals")

    requests = parse.parse_access_log(_merged(events), keep=[])
    totals = requests.groupBy("method").agg(F.count(F.lit(1)).alias("total"))
    writer = totals.writeStream.outputMode("complete").foreachBatch(replace)
    with _small_state(totals.sparkSession):
        return _start(writer, output_dir, "method_totals", trigger, checkpoint_dir)


def read_method_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema("method string, total bigint").parquet(f"{output_dir}/totals")


# -- merged feeds: counts and decoded lines per batch --------------------------------------

def start_log_load(events: Streams, output_dir: str, length: int = 2,
                   trigger: dict | None = None) -> StreamingQuery:
    """Every event's decoded line plus partial event counts, per arrival interval.

    Each trigger writes its rows and its own per-interval counts, which it takes
    from the one small column of the written rows; counts of an interval that
    spans triggers are added when read, so no state is kept and no batch is ever
    held in memory or collected to the driver.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(batch_window(length)["start"].alias("batch_start"), "event_id", "source",
                             decode_text("body").alias("line"))
        sinks.write_batch(lines, f"{output_dir}/lines", batch_id)
        written = batch.sparkSession.read.schema("batch_start timestamp").parquet(
            sinks.batch_folder(batch, f"{output_dir}/lines", batch_id))
        sinks.write_batch(written.groupBy("batch_start").agg(F.count(F.lit(1)).alias("events")),
                          f"{output_dir}/counts", batch_id)

    return _start(_merged(events).writeStream.foreachBatch(write), output_dir, "log_load", trigger)


def read_log_load(spark: SparkSession, output_dir: str) -> DataFrame:
    lines = sinks.read_batches(spark, f"{output_dir}/lines",
                               _schema("batch_start timestamp, event_id bigint, source string,"
                                       " line string")).drop("query_id", "batch_id")
    events = sinks.summed(sinks.read_batches(spark, f"{output_dir}/counts",
                                             _schema("batch_start timestamp, events bigint")),
                          ["batch_start"], "events")
    return (lines.join(events, "batch_start")
                 .select("batch_start", "event_id", "source", "line",
                         F.col("events").alias("batch_events")))


# -- ingest: parsed, typed requests and a quarantine ---------------------------------------

_REQUEST_COLUMNS = ["event_id", "source", "arrival_ts", "ip", "client", "user", "date", "method",
                    "request", "protocol", "respcode", "size", "event_ts", "size_bytes"]
_REQUEST_SCHEMA = ("event_id bigint, source string, arrival_ts timestamp, ip string, client string,"
                   " user string, date string, method string, request string, protocol string,"
                   " respcode string, size string, event_ts timestamp, size_bytes bigint")
_QUARANTINE_SCHEMA = "event_id bigint, source string, arrival_ts timestamp, line string"


def start_ingest(events: Streams, output_dir: str, trigger: dict | None = None,
                 checkpoint_dir: str | None = None) -> StreamingQuery:
    """Parsed, typed requests to ``requests`` and unparsable lines to ``quarantine``.

    Each trigger's bodies are decoded and matched once (one regex pass tags
    both sides); both tables are written keyed by batch, so a replayed
    trigger rewrites its own files and every input row lands exactly once in
    exactly one table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = parse.tag_access_log(batch, keep=["event_id", "source", "arrival_ts"]).persist()
        requests = parse.with_typed_columns(tagged.filter(F.col("parsed")))
        sinks.write_batch(requests.select(*_REQUEST_COLUMNS), f"{output_dir}/requests", batch_id)
        rejected = tagged.filter(~F.col("parsed")).select("event_id", "source", "arrival_ts", "line")
        sinks.write_batch(rejected, f"{output_dir}/quarantine", batch_id)
        tagged.unpersist()

    return _start(_merged(events).writeStream.foreachBatch(write), output_dir, "ingest", trigger,
                  checkpoint_dir)


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    return sinks.read_batches(spark, f"{output_dir}/requests",
                              _schema(_REQUEST_SCHEMA)).drop("query_id", "batch_id")


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    return sinks.read_batches(spark, f"{output_dir}/quarantine",
                              _schema(_QUARANTINE_SCHEMA)).drop("query_id", "batch_id")


# -- archive: raw lines as rolling text files per feed -------------------------------------

def archive_folder(archive_root: str, roll_dir: str, source: str) -> str:
    """Where the lines of one feed are archived."""
    return f"{archive_root.rstrip('/')}{roll_dir}/source={source}"


def start_archive(events: Streams, archive_root: str, roll_dirs: dict[str, str],
                  checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Every raw line, decoded and without a final CR, appended as text files per feed.

    Each trigger starts new files in a folder of its own for every feed it has
    lines of (see ``archive_folder``); a replayed trigger rewrites only that
    folder, so no line is archived twice. The input is read and decoded once. ``roll_dirs`` maps feed names to their archive
    folders, which feeds may share. An event of any other feed fails the
    trigger, as its lines would have no place to go.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("source", strip_final_cr(decode_text("body")).alias("line")).persist()
        try:
            feeds = {row.source for row in lines.select("source").distinct().limit(len(roll_dirs) + 1).collect()}
            if unknown := feeds - set(roll_dirs):
                raise ValueError(f"no archive folder is registered for feed {unknown.pop()!r}")
            for source in sorted(feeds):
                folder = sinks.batch_folder(batch, archive_folder(archive_root, roll_dirs[source], source), batch_id)
                (lines.filter(F.col("source") == source).select("line")
                      .write.mode("overwrite").option("lineSep", "\n").text(folder))
        finally:
            lines.unpersist()

    return _start(_merged(events).writeStream.foreachBatch(write), checkpoint_dir, "archive",
                  trigger)


def read_archive(spark: SparkSession, archive_root: str, roll_dirs: dict[str, str]) -> DataFrame:
    """The archived lines per feed (``source``, ``line``)."""
    parts = []
    for source, roll_dir in sorted(roll_dirs.items()):
        folder = archive_folder(archive_root, roll_dir, source)
        try:
            lines = spark.read.option("lineSep", "\n").text(folder)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                continue
            raise
        parts.append(lines.select(F.lit(source).alias("source"), F.col("value").alias("line")))
    if not parts:
        return spark.createDataFrame([], "source string, line string")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# -- a table function applied to every trigger on its own ----------------------------------

def start_per_batch_transform(stream: Streams, transform: Callable[[DataFrame], DataFrame],
                              output_dir: str, name: str = "transformed",
                              trigger: dict | None = None,
                              checkpoint_dir: str | None = None) -> StreamingQuery:
    """Apply a DataFrame -> DataFrame function to each trigger's rows alone.

    Unlike an aggregation on the stream, nothing carries over between
    triggers; the result of each is written keyed by batch. Row-wise
    functions, or ones grouping by an arrival window, give the same result
    directly on the stream; this form is for per-trigger semantics.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(transform(batch), f"{output_dir}/{name}", batch_id)

    return _start(_merged(stream).writeStream.foreachBatch(write), output_dir, name, trigger,
                  checkpoint_dir)


def start_method_counts(events: Streams, output_dir: str, trigger: dict | None = None,
                        checkpoint_dir: str | None = None) -> StreamingQuery:
    """Requests per method of each trigger's events, on their own."""
    return start_per_batch_transform(
        parse.parse_access_log(_merged(events)),
        lambda batch: batch.groupBy("method").agg(F.count(F.lit(1)).alias("requests")),
        output_dir, "method_counts", trigger, checkpoint_dir)


def read_method_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Requests per method and trigger; ``batch`` begins at 0 with each checkpoint."""
    parts = sinks.read_batches(spark, f"{output_dir}/method_counts", _schema("method string, requests bigint"))
    return parts.select(F.col("batch_id").alias("batch"), "method", "requests")


# -- plain appends (file sink: exactly once through its own commit log) --------------------

def start_append(stream: DataFrame, output_dir: str, name: str, trigger: dict | None = None,
                 checkpoint_dir: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.format("parquet").outputMode("append").option(
        "path", f"{output_dir}/{name}")
    return _start(writer, output_dir, name, trigger, checkpoint_dir)


def read_appended(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir}/{name}")


# -- field dump ----------------------------------------------------------------------------

def start_field_dump(events: Streams, output_dir: str, length: int = 10,
                     trigger: dict | None = None) -> StreamingQuery:
    """All nine fields of every parsed request, one row each, keyed by batch."""
    requests = parse.parse_access_log(_merged(events), keep=["event_id", "arrival_ts"])
    requests = requests.withColumn("_w", batch_window(length))
    long_view = parse.flatten_log_fields(
        requests.withColumn("batch_start", F.col("_w.start")), keep=["batch_start", "event_id"])
    writer = long_view.writeStream.foreachBatch(_upsert(f"{output_dir}/fields"))
    return _start(writer, output_dir, "field_dump", trigger)


def read_field_dump(spark: SparkSession, output_dir: str) -> DataFrame:
    return sinks.read_batches(spark, f"{output_dir}/fields",
                              _schema("batch_start timestamp, event_id bigint, key string,"
                                      " value string")).drop("query_id", "batch_id")


# -- sliding windows of the log's own time -------------------------------------------------

def start_status_counts_by_log_time(events: Streams, output_dir: str, length: int = 40,
                                    slide: int = 20, watermark: str = "10 minutes",
                                    trigger: dict | None = None) -> StreamingQuery:
    """Response codes per sliding window of the log date, emitted when the watermark closes it.

    Requests whose date lies further behind the newest date of their feed
    than the watermark delay are dropped; a window is written once, final,
    in ``append`` mode. Spark judges lateness against the watermark as of the
    previous trigger, so a late row is dropped from the trigger after the one
    that moved the watermark past it.
    """
    def typed(stream: DataFrame) -> DataFrame:
        requests = parse.with_typed_columns(parse.parse_access_log(stream, keep=[]))
        return requests.filter(F.col("event_ts").isNotNull()).select("event_ts", "respcode")

    requests = watermarked(events, "event_ts", watermark, typed)
    per = counts.status_counts_window(requests, length, slide, ts="event_ts")
    with _small_state(per.sparkSession):
        return start_append(per, output_dir, "status_counts", trigger)


# -- access-log analytics: five reports from one stream ------------------------------------

_REPORT_SCHEMA = "report string, window_start timestamp, window_end timestamp, key string, value bigint"


def _reports(requests: DataFrame, length: int, window_length: int, slide: int) -> DataFrame:
    w = batch_window(length).alias("w")
    start, end = F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")
    gets = requests.groupBy(w).agg(F.count_if(parse.is_get()).alias("value")).select(
        F.lit("get_count").alias("report"), start, end, F.lit(None).cast("string").alias("key"),
        "value")
    urls = requests.groupBy(w, "request").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("url_hits").alias("report"), start, end, F.col("request").alias("key"), "value")
    methods = requests.groupBy(w, "method").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("method_count").alias("report"), start, end, F.col("method").alias("key"), "value")
    sw = sliding_window(window_length, slide).alias("w")
    codes = requests.groupBy(sw, "respcode").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("status_count").alias("report"), start, end, F.col("respcode").alias("key"), "value")
    return gets.unionByName(urls).unionByName(methods).unionByName(codes)


def start_analytics(events: Streams, output_dir: str, length: int = 10, window_length: int = 40,
                    slide: int = 20, preview_rows: int = 100,
                    on_preview: Callable[[int, list], None] | None = None,
                    trigger: dict | None = None) -> list[StreamingQuery]:
    """Per-batch reports and per-window status counts, plus running method totals.

    Two queries share the source. The report query decodes and matches each
    trigger once, quarantines unparsable lines, and writes partial counts of
    every report keyed by batch (added up when read), previewing at most
    ``preview_rows`` rows on the driver. The totals query keeps per-method
    totals in its checkpoint and upserts them every trigger.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = parse.tag_access_log(batch, keep=["event_id", "source", "arrival_ts"]).persist()
        rejected = tagged.filter(~F.col("parsed")).select("event_id", "source", "arrival_ts", "line")
        sinks.write_batch(rejected, f"{output_dir}/quarantine", batch_id)
        requests = tagged.filter(F.col("parsed"))
        sinks.write_batch(_reports(requests, length, window_length, slide),
                          f"{output_dir}/report_parts", batch_id)
        tagged.unpersist()
        if on_preview is not None or preview_rows:
            part = batch.sparkSession.read.schema(_REPORT_SCHEMA).parquet(
                sinks.batch_folder(batch, f"{output_dir}/report_parts", batch_id))
            rows = sinks.bounded_preview(part, preview_rows)
            (on_preview or _print_preview)(batch_id, rows)

    reports = _start(_merged(events).writeStream.foreachBatch(write), output_dir, "reports",
                     trigger)
    totals = start_method_totals(events, output_dir, trigger)
    return [reports, totals]


def _print_preview(batch_id: int, rows: list) -> None:
    print(f"-- batch {batch_id}: {len(rows)} report rows shown")
    for row in rows:
        print(f"   {row.report} {row.window_start} {row.key} {row.value}")


def read_analytics(spark: SparkSession, output_dir: str, length: int = 10) -> DataFrame:
    """All five reports: the summed partial counts and, from the per-batch method
    counts, every method's running total at the end of every batch."""
    parts = sinks.read_batches(spark, f"{output_dir}/report_parts", _schema(_REPORT_SCHEMA))
    reports = sinks.summed(parts, ["report", "window_start", "window_end", "key"], "value")
    length_us = interval_micros(length)
    per = (reports.filter(F.col("report") == "method_count")
                  .select(F.floor(F.unix_micros("window_start") / length_us).cast("bigint")
                           .alias("idx"), F.col("key").alias("method"), F.col("value").alias("n")))
    totals = counts.running_totals_from_counts(per, "method", length)
    batches = reports.filter(F.col("report") == "get_count").select(
        F.col("window_start").alias("batch_start"))
    method_total = (totals.join(batches, "batch_start", "left_semi")
                          .select(F.lit("method_total").alias("report"),
                                  F.col("batch_start").alias("window_start"),
                                  F.timestamp_micros(F.unix_micros("batch_start") + length_us)
                                   .alias("window_end"),
                                  F.col("method").alias("key"), F.col("total").alias("value")))
    return reports.select("report", "window_start", "window_end", "key", "value").unionByName(
        method_total)


def run_to_end(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for queries started with ``availableNow`` to drain their input."""
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()
