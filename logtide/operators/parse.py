"""Decoding and parsing of raw log events.

One wide row per request: the nine matched texts sit side by side so a
request's method stays related to its status. The map and long (key, value)
views are derived from it on demand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.access_log import (
    FIELDS,
    RECORD_KEYS,
    event_time,
    log_fields,
    matches_log_grammar,
    rewrite_log_line,
    rewritten_fields,
    size_in_bytes,
)
from logtide.functions.text import decode_text


def decode_events(events: DataFrame, body: str = "body", charset: str = "UTF-8",
                  out: str = "line") -> DataFrame:
    """Add ``line``, the body bytes decoded as text (bad UTF-8 becomes U+FFFD)."""
    return events.withColumn(out, decode_text(body, charset))


def _with_line(events: DataFrame, line: str) -> DataFrame:
    return events if line in events.columns else decode_events(events, out=line)


def parse_access_log(events: DataFrame, keep: list[str] | None = None,
                     line: str = "line") -> DataFrame:
    """Keep the rows whose line follows the access-log grammar and add the nine fields.

    ``events`` carries either ``line`` (text) or ``body`` (bytes, decoded
    here). ``keep`` lists the input columns carried along, by default
    ``event_id``; repeated rows stay repeated.

    The line is decoded once and matched once: the grammar's rewrite both
    tests the line (a match always shortens it) and lays out the fields, and
    a zero-or-one element explode keeps the rows that matched. Filtering on
    the rewrite directly would let the optimizer push a copy of the regex
    below the projection and run it twice.
    """
    keep = ["event_id"] if keep is None else keep
    df = _with_line(events, line)
    carried = keep + ([line] if line not in keep else [])
    staged = df.select(*carried, rewrite_log_line(line).alias("_rewritten"))
    matched = F.length("_rewritten") < F.length(line)
    parts = F.when(matched, F.array(F.split("_rewritten", " ", 9))).otherwise(
        F.array().cast("array<array<string>>"))
    exploded = staged.select(*keep, F.explode(parts).alias("_parts"))
    fields = rewritten_fields(F.col("_parts"))
    return exploded.select(*keep, *[fields[name].alias(name) for name in FIELDS])


def tag_access_log(events: DataFrame, keep: list[str] | None = None,
                   line: str = "line") -> DataFrame:
    """Every row once, with ``parsed`` (bool) and the nine fields (NULL when not parsed).

    One regex pass serves both sides, so a job that needs the requests and
    the quarantine can write both from a single read of its input.
    """
    keep = ["event_id"] if keep is None else keep
    df = _with_line(events, line)
    carried = keep + ([line] if line not in keep else [])
    staged = df.select(*carried, rewrite_log_line(line).alias("_rewritten"))
    parsed = F.length("_rewritten") < F.length(line)
    fields = rewritten_fields(F.split("_rewritten", " ", 9))
    return staged.select(*carried, parsed.alias("parsed"),
                         *[F.when(parsed, fields[name]).alias(name) for name in FIELDS])


def reject_malformed_lines(events: DataFrame, keep: list[str] | None = None,
                           line: str = "line") -> DataFrame:
    """The rows whose line does not follow the grammar, with their text.

    This is the quarantine side of :func:`parse_access_log`: together the two
    hold every input row exactly once.
    """
    keep = ["event_id", "source", "arrival_ts"] if keep is None else keep
    df = _with_line(events, line)
    return df.filter(~matches_log_grammar(line)).select(*keep, line)


def parse_access_log_strict(events: DataFrame, keep: list[str] | None = None,
                            line: str = "line") -> DataFrame:
    """Like :func:`parse_access_log`, but any line outside the grammar fails the job.

    The check runs inside the tasks (``raise_error``), so the failing line is
    reported from the executor that met it and nothing is collected first.
    """
    keep = ["event_id"] if keep is None else keep
    df = _with_line(events, line)
    fields = log_fields(line)
    # A filter is never pruned away, so even a bare count() runs the check.
    checked = F.when(matches_log_grammar(line), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("Cannot parse log line: "), F.col(line))))
    return (df.filter(checked)
              .select(*keep, *[fields[name].alias(name) for name in FIELDS]))


def with_typed_columns(requests: DataFrame) -> DataFrame:
    """Add ``event_ts`` (the log's own time, UTC) and ``size_bytes`` (BIGINT)."""
    return (requests.withColumn("event_ts", event_time("date"))
                    .withColumn("size_bytes", size_in_bytes("size")))


def record_map(requests: DataFrame) -> Column:
    """The nine fields as a map keyed IP, client, user, date, method, ..., size."""
    pairs: list[Column] = []
    for key, name in zip(RECORD_KEYS, FIELDS):
        pairs += [F.lit(key), F.col(name)]
    return F.create_map(*pairs)


def with_record_map(requests: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = ["event_id"] if keep is None else keep
    return requests.select(*keep, record_map(requests).alias("record"))


def flatten_log_fields(requests: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Nine (key, value) rows per request; ``keep`` columns keep the rows related."""
    keep = ["event_id"] if keep is None else keep
    stack = ", ".join(f"'{key}', `{name}`" for key, name in zip(RECORD_KEYS, FIELDS))
    return requests.select(*keep, F.expr(f"stack({len(FIELDS)}, {stack}) AS (key, value)"))


def select_log_field(long_view: DataFrame, name: str = "request") -> DataFrame:
    """Pairs whose key contains ``name`` (case-sensitive), re-keyed as (value, 1)."""
    return (long_view.filter(F.col("key").contains(name))
                     .select("value", F.lit(1).cast("int").alias("one")))


def is_get(method: Column | str = "method") -> Column:
    """Case-sensitive substring test: GET and BUDGET pass, get and HEAD do not."""
    c = F.col(method) if isinstance(method, str) else method
    return c.contains("GET")


def filter_get_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(is_get())
