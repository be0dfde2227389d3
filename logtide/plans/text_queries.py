"""Named queries over typed text lines and employees of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.operators import rows, sketches, text
from logtide.operators.parse import parse_access_log
from logtide.sources.tables import read_table


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every space-separated token of every text line, with its position."""
    return text.tokenize(read_table(spark, data_dir, "text_lines"))


def word_count_per_batch(spark: SparkSession, data_dir: str, length: int = 2) -> DataFrame:
    """Token counts per 2 s arrival interval of the text lines."""
    return text.word_count_per_batch(read_table(spark, data_dir, "text_lines"), length)


def approx_distinct_words_per_batch(spark: SparkSession, data_dir: str,
                                    length: int = 2) -> DataFrame:
    """Estimated distinct tokens per 2 s arrival interval."""
    return text.approx_distinct_words_per_batch(read_table(spark, data_dir, "text_lines"), length)


def first_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` employees with the smallest ids."""
    return rows.first_rows(read_table(spark, data_dir, "emp"), n, ["id"])


def approx_url_hits_top(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The most-hit request URLs with over-estimated hit counts, in bounded memory."""
    requests = parse_access_log(read_table(spark, data_dir, "log_events"), keep=[])
    return sketches.heavy_hitters(requests, "request", k, estimate="hits_estimate")
