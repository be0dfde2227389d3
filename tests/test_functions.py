"""Column expressions: decoding, tokenizing and the access-log grammar."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtide.functions import decode_text, event_time, log_fields, matches_log_grammar, \
    size_in_bytes, split_tokens
from logtide.functions.access_log import FIELDS


def _decode(spark, blobs):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i int, b binary")
    rows = df.select("i", decode_text("b").alias("s")).orderBy("i").collect()
    return [r.s for r in rows]


def test_decode_replaces_maximal_subparts(spark):
    blobs = [b"a\xffb", b"\xed\xa0\x80", b"\xe2\x82", b"\xf0\x9f\x98", b"\xc0\x80", b"",
             b"ok\x00\r", b"\xf4\x90\x80\x80", "héllo".encode()]
    assert _decode(spark, blobs) == ["a�b", "�" * 3, "�", "�", "�" * 2, "",
                                     "ok\x00\r", "�" * 4, "héllo"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.binary(max_size=24), min_size=1, max_size=40))
def test_decode_matches_python_replacement(spark, blobs):
    assert _decode(spark, blobs) == [b.decode("utf-8", errors="replace") for b in blobs]


def test_split_tokens_rules(spark):
    lines = ["a b a", "a  b", " a", "a  ", "", "   ", "a\tb", "A a,"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = [r.t for r in df.select("i", split_tokens("line").alias("t")).orderBy("i").collect()]
    assert got == [["a", "b", "a"], ["a", "", "b"], ["", "a"], ["a"], [""], [], ["a\tb"],
                   ["A", "a,"]]


# Invented access-log lines, covering the grammar's edge cases.
LINES = [
    '192.0.2.1 - ann [01/Jan/2024:00:00:01 +0000] "GET /a HTTP/1.1" 200 120',
    '192.0.2.2 - - [31/Dec/2023:16:00:04 -0800] "GET /a HTTP/1.1" 304 -',
    '192.0.2.1 - ann [01/Jan/2024:00:00:09 +0000] "POST /b?x=1 HTTP/1.1" 200 7 "-" "curl/8"',
    'host.example - - [01/Jan/2024:00:00:10 +0000] "get /a HTTP/1.0" 404 0',
    'null',
    '192.0.2.3 - - [01/Jan/2024:00:00:15 +0000] "-" 408 -',
    '192.0.2.3 - - [99/Foo/2024:00:00:30 +0000] "TARGET /c HTTP/1.1" 500 9',
    '192.0.2.2 - - [01/Jan/2024:00:00:40 +0000] "GET /c HTTP/1.1" 200 31',
    ' 192.0.2.2 - - [01/Jan/2024:00:00:40 +0000] "GET /c HTTP/1.1" 200 31',
    '192.0.2.2  - - [01/Jan/2024:00:00:40 +0000] "GET /c HTTP/1.1" 200 31',
    '192.0.2.2 - - [01/Jan/2024:00:00:40 +0000] "GET /c d HTTP/1.1" 200 31',
    '192.0.2.2 - - [01/Jan/2024:00:00:40 +0000] "GET /c HTTP/1.1" 2000 31',
    '192.0.2.2 - - [01/Jan/2024:00:00:40\t+0000] "BUDGET /é HTTP/1.1" 200 1x\r',
    '192.0.2.2 - - [01/Jan/2024:00:00:40 +0000] "GET /c HTTP/1.1" 200 ',
]


def test_grammar_and_fields(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(LINES)], "i int, line string")
    fields = log_fields("line")
    rows = (df.filter(matches_log_grammar("line"))
              .select("i", *[fields[n].alias(n) for n in FIELDS]).orderBy("i").collect())
    assert [r.i for r in rows] == [0, 1, 2, 3, 6, 7, 12]
    assert rows[2].asDict() == {"i": 2, "ip": "192.0.2.1", "client": "-", "user": "ann",
                                "date": "01/Jan/2024:00:00:09 +0000", "method": "POST",
                                "request": "/b?x=1", "protocol": "HTTP/1.1", "respcode": "200",
                                "size": "7"}
    assert rows[-1].date == "01/Jan/2024:00:00:40\t+0000"
    assert rows[-1].request == "/é" and rows[-1].size == "1x"


def test_typed_columns(spark):
    df = spark.createDataFrame(
        [("01/Jan/2024:00:00:04 -0800", "120"), ("99/Foo/2024:00:00:30 +0000", "-"),
         ("31/Apr/2024:00:00:00 +0000", "99999999999999999999"), ("02/Mar/2026:10:00:00 +0530", "007")],
        "date string, size string")
    rows = df.select(F.unix_micros(event_time("date")).alias("t"),
                     size_in_bytes("size").alias("b")).collect()
    assert [r.t for r in rows] == [1704096004000000, None, None, 1772425800000000]
    assert [r.b for r in rows] == [120, None, None, 7]


def test_bad_bytes_never_fail_in_any_accepted_charset(spark):
    df = spark.createDataFrame([(bytearray(b"a\xffb\x00"),)], "b binary")
    got = df.select(decode_text("b", "US-ASCII"), decode_text("b", "ISO-8859-1")).first()
    assert tuple(got) == ("a�b\x00", "aÿb\x00")
    with pytest.raises(ValueError, match="UTF-16"):
        decode_text("b", "UTF-16")
