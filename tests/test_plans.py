"""Physical plans: no Python in the hot path, pruned scans, partial aggregation."""

import re

import pytest

from logtide.plans import log_queries, text_queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_columns(plan: str) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    return {field.split(":")[0] for schema in schemas for field in schema.split(",") if field}


@pytest.mark.parametrize("name, columns", [
    ("parse_access_log", {"event_id", "body"}),
    ("typed_log_columns", {"event_id", "body"}),
    ("status_counts_window", {"arrival_ts", "body"}),
    ("url_hits_per_batch", {"arrival_ts", "body"}),
    ("sliding_window_rows", {"event_id", "arrival_ts"}),
])
def test_log_queries_read_only_what_they_use(spark, sf0001, name, columns):
    plan = _plan(getattr(log_queries, name)(spark, sf0001))
    assert _read_columns(plan) == columns
    assert "EvalPython" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("name", ["status_counts_window", "url_hits_per_batch",
                                  "method_count_per_batch"])
def test_counts_aggregate_before_the_shuffle(spark, sf0001, name):
    plan = _plan(getattr(log_queries, name)(spark, sf0001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan


def test_parsing_runs_the_grammar_once_per_line(spark, sf0001):
    plan = _plan(log_queries.parse_access_log(spark, sf0001))
    assert plan.count("regexp_replace") == 1 and "RLIKE" not in plan
    assert "Exchange" not in plan


def test_word_counts_stay_in_generated_code(spark, sf0001):
    plan = _plan(text_queries.word_count_per_batch(spark, sf0001))
    assert "EvalPython" not in plan and "partial_count" in plan


def test_filters_reach_the_scan(spark, sf0001):
    from pyspark.sql import functions as F
    events = spark.read.parquet(f"{sf0001}/log_events.parquet")
    plan = _plan(events.filter(F.col("source") == "app-1").select("event_id"))
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,app-1)]" in plan
