"""Filters that keep lines by a condition, and the strict parser on lines that all follow the grammar."""

from pyspark.sql import functions as F

from logtide.operators.parse import parse_access_log, parse_access_log_strict
from logtide.operators.text import filter_lines
from logtide.session import materialize
from logtide.sources.tables import read_table
from tests.compare import spark_rows


def test_line_filter_with_and_without_a_condition(spark):
    lines = spark.createDataFrame([(1, "ka la"), (2, "la"), (3, ""), (4, None)], "line_id long, line string")
    assert [r["line_id"] for r in filter_lines(lines, F.col("line").contains("ka")).collect()] == [1]
    assert filter_lines(lines).count() == 4


def test_strict_parser_on_clean_lines(spark, sf0001):
    events = read_table(spark, sf0001, "log_events")
    # Written first, as Spark may move the parser's check ahead of the join.
    clean = materialize(events.join(parse_access_log(events).select("event_id").distinct(), "event_id", "left_semi"))
    assert spark_rows(parse_access_log_strict(clean)) == spark_rows(parse_access_log(events))
