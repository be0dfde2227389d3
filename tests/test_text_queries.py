"""Text-line queries, the employee preview and the bounded-memory sketches."""

import pytest
from pyspark.sql import functions as F

from logtide.operators.sketches import heavy_hitters
from logtide.plans import log_queries, text_queries, text_queries_sql
from tests.compare import diff, duckdb_connection, duckdb_rows, spark_rows

CASES = {
    "tokenize_lines": text_queries_sql.TOKENIZE_LINES_SQL,
    "word_count_per_batch": text_queries_sql.WORD_COUNT_PER_BATCH_SQL,
    "first_rows": text_queries_sql.FIRST_ROWS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = spark_rows(getattr(text_queries, name)(spark, data_dir))
    want = duckdb_rows(duckdb_connection(data_dir), CASES[name])
    assert got == want, diff(got, want)


def test_first_rows_of_empty_input(spark):
    from logtide.operators.rows import first_rows
    empty = spark.createDataFrame([], "id bigint, name string, age int")
    assert first_rows(empty, 10, ["id"]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_words_within_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    lines = spark.read.parquet(f"{data_dir}/text_lines.parquet")
    from logtide.functions import split_tokens
    exact = (lines.select(F.window("arrival_ts", "2 seconds").start.alias("batch_start"),
                          F.explode(split_tokens("line")).alias("w"))
                  .groupBy("batch_start").agg(F.count_distinct("w").alias("exact")))
    approx = text_queries.approx_distinct_words_per_batch(spark, data_dir)
    joined = exact.join(approx, "batch_start", "full").collect()
    assert all(r.exact is not None and r.distinct_words is not None for r in joined)
    errors = [abs(r.distinct_words - r.exact) / r.exact for r in joined]
    assert max(errors) <= 0.30
    assert sum(e <= 0.15 for e in errors) >= 0.99 * len(errors)


def test_heavy_hitters_bounds_against_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    top = {r.request: r.hits_estimate for r in text_queries.approx_url_hits_top(spark, data_dir).collect()}
    requests = log_queries.parse_access_log(spark, data_dir)
    exact = {r.request: r["count"] for r in requests.groupBy("request").count().collect()}
    n = sum(exact.values())
    assert len(top) == 100
    assert all(exact[u] <= est <= exact[u] + 0.001 * n for u, est in top.items())
    assert {u for u, h in exact.items() if h > 0.01 * n} <= set(top)


def test_heavy_hitters_with_one_hot_key_and_overflow(spark):
    # Made-up keys: one key holds a third of the rows, the rest are nearly all distinct.
    rows = [("hot",)] * 3000 + [(f"k{i % 5000}",) for i in range(6000)] + [(None,)] * 10
    df = spark.createDataFrame(rows, "key string").repartition(7)
    got = {r.key: r.est for r in heavy_hitters(df, "key", k=5, capacity=50, estimate="est").collect()}
    n = 9000
    assert "hot" in got and 3000 <= got["hot"] <= 3000 + n / 51
    assert None not in got and len(got) == 5
