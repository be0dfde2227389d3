"""Differential properties on generated text: Spark expressions against plain Python."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from logtide.functions import split_tokens
from logtide.functions.access_log import FIELDS
from logtide.operators.parse import tag_access_log


def _python_tokens(line: str) -> list[str]:
    if line == "":
        return [""]
    trimmed = line.rstrip(" ")
    return [] if trimmed == "" else trimmed.split(" ")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="aB ,\t\u00e9\U0001F600", max_size=12), min_size=1, max_size=30))
def test_tokens_follow_the_split_rules(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = [r.t for r in df.select("i", split_tokens("line").alias("t")).orderBy("i").collect()]
    assert got == [_python_tokens(s) for s in lines]


# Python's re in ASCII mode has the same \s, \S, \w and \d classes as Java's defaults.
_PYTHON_GRAMMAR = re.compile(
    r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\S+)', re.ASCII)

def _mostly(valid, noisy):
    """Draw ``valid`` nine times in ten, ``noisy`` otherwise."""
    return st.one_of(*([valid] * 9), noisy)


_word = _mostly(st.text(alphabet="a-/é\ufffd\x00?=", min_size=1, max_size=4),
                st.text(alphabet="a \t", min_size=0, max_size=3))
_date = _mostly(st.text(alphabet="0123456789/:aZ_", min_size=1, max_size=8),
                st.text(alphabet="0/ é", min_size=0, max_size=3))
_space = _mostly(st.just(" "), st.sampled_from(["\t", "  ", "\x0b", "\r", ""]))
_sign = _mostly(st.sampled_from(["+", "-"]), st.sampled_from(["", "*"]))
_offset = _mostly(st.text(alphabet="0123456789", min_size=4, max_size=4),
                  st.text(alphabet="01x", min_size=3, max_size=5))
_code = _mostly(st.text(alphabet="0123456789", min_size=3, max_size=3),
                st.text(alphabet="12x", min_size=2, max_size=4))


@st.composite
def _log_lines(draw):
    parts = [draw(_word), " ", draw(_word), " ", draw(_word), " [", draw(_date), draw(_space),
             draw(_sign), draw(_offset), '] "', draw(_word), " ", draw(_word), " ", draw(_word),
             '" ', draw(_code), " ", draw(_word), draw(st.sampled_from(["", " tail", "\r", ' "-"']))]
    return "".join(parts)


@settings(max_examples=8, deadline=None)
@given(st.lists(_log_lines(), min_size=20, max_size=60))
def test_grammar_matches_python_regex(spark, lines):
    # Generated lines only; many are deliberately malformed.
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "event_id int, line string")
    rows = tag_access_log(df).orderBy("event_id").collect()
    for row, line in zip(rows, lines):
        match = _PYTHON_GRAMMAR.match(line)
        assert row.parsed == bool(match), line
        if match:
            assert [row[f] for f in FIELDS] == list(match.groups()), line


_MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
           "mar", "MAR", "Foo"]


@st.composite
def _log_dates(draw):
    day = draw(st.integers(0, 32))
    month = draw(st.sampled_from(_MONTHS))
    year = draw(st.sampled_from([1999, 2000, 2023, 2024, 2026]))
    hour, minute, second = draw(st.integers(0, 24)), draw(st.integers(0, 60)), draw(st.integers(0, 60))
    sign = draw(st.sampled_from(["+", "-"]))
    offset = draw(st.sampled_from(["0000", "0530", "0800", "1400", "0090"]))
    return f"{day:02d}/{month}/{year}:{hour:02d}:{minute:02d}:{second:02d} {sign}{offset}"


def _python_instant(text: str):
    from datetime import datetime
    try:
        return int(datetime.strptime(text, "%d/%b/%Y:%H:%M:%S %z").timestamp())
    except ValueError:
        return None


@settings(max_examples=6, deadline=None)
@given(st.lists(_log_dates(), min_size=10, max_size=60))
def test_log_dates_parse_like_python(spark, dates):
    from pyspark.sql import functions as F

    from logtide.functions import event_time
    df = spark.createDataFrame([(i, s) for i, s in enumerate(dates)], "i int, d string")
    got = [r.t for r in df.select("i", F.unix_seconds(event_time("d")).alias("t")).orderBy("i").collect()]
    assert got == [_python_instant(s) for s in dates]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.integers(-10**12, 10**17),
                          st.integers(-100, 100).map(lambda k: k * 20_000_000),
                          st.integers(-100, 100).map(lambda k: k * 20_000_000 - 1)),
                min_size=5, max_size=60),
       st.sampled_from([2, 10, 20]))
def test_windows_follow_floor_arithmetic(spark, micros, length):
    from pyspark.sql import functions as F

    from logtide.operators.windows import assign_batches, sliding_window_rows
    df = spark.createDataFrame([(i, m) for i, m in enumerate(micros)], "event_id int, us bigint")
    df = df.withColumn("arrival_ts", F.timestamp_micros("us"))
    step = length * 1_000_000
    got = [r.s for r in assign_batches(df, length).select(
        "event_id", F.unix_micros("batch_start").alias("s")).orderBy("event_id").collect()]
    assert got == [m // step * step for m in micros]
    rows = sliding_window_rows(df, 40, 20).select("event_id", F.unix_micros("window_start").alias("s"))
    got_sliding = sorted((r.event_id, r.s) for r in rows.collect())
    want = sorted((i, m // 20_000_000 * 20_000_000 - k * 20_000_000)
                  for i, m in enumerate(micros) for k in (0, 1))
    assert got_sliding == want


def _python_size(text: str):
    if text.isascii() and text.isdigit():
        value = int(text)
        return value if value < 2**63 else None
    return None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.text(alphabet="0123456789", min_size=1, max_size=21),
                          st.text(alphabet="0123456789-+ x٣", min_size=0, max_size=5)),
                min_size=5, max_size=60))
def test_sizes_parse_like_python(spark, sizes):
    from logtide.functions import size_in_bytes
    df = spark.createDataFrame([(i, s) for i, s in enumerate(sizes)], "i int, size string")
    got = [r.b for r in df.select("i", size_in_bytes("size").alias("b")).orderBy("i").collect()]
    assert got == [_python_size(s) for s in sizes]
