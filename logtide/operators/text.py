"""Tokenizing text lines and counting words per arrival interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.text import split_tokens
from logtide.operators.windows import batch_window


def tokenize(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per space-separated token, with its 1-based position ``pos``."""
    keep = ["line_id"] if keep is None else keep
    return (lines.select(*keep, F.posexplode(split_tokens(line)).alias("pos", "word"))
                 .withColumn("pos", (F.col("pos") + 1).cast("int")))


def word_count_per_batch(lines: DataFrame, length: str | int = 2, line: str = "line",
                         ts: str = "arrival_ts") -> DataFrame:
    """Occurrences of each token per tumbling arrival interval.

    Counts restart every interval. Tokens are exploded and counted in the same
    stage; the partial count per task means even the most common word moves
    one row per task through the shuffle.
    """
    words = lines.select(ts, F.explode(split_tokens(line)).alias("word"))
    return (words.groupBy(batch_window(length, ts).alias("w"), "word")
                 .agg(F.count(F.lit(1)).alias("count"))
                 .select(F.col("w.start").alias("batch_start"), F.col("w.end").alias("batch_end"),
                         "word", "count"))


def approx_distinct_words_per_batch(lines: DataFrame, length: str | int = 2, rsd: float = 0.02,
                                    line: str = "line", ts: str = "arrival_ts") -> DataFrame:
    """Estimated distinct tokens per interval (HyperLogLog++, fixed memory per interval).

    ``rsd`` is the relative standard deviation; 0.02 keeps 99% of estimates
    within about 6% and uses a few kilobytes of registers per interval.
    """
    words = lines.select(ts, F.explode(split_tokens(line)).alias("word"))
    return (words.groupBy(batch_window(length, ts).alias("w"))
                 .agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))
                 .select(F.col("w.start").alias("batch_start"), F.col("w.end").alias("batch_end"),
                         "distinct_words"))


def filter_lines(lines: DataFrame, predicate=None) -> DataFrame:
    """Keep the lines passing ``predicate`` (a Column); with none, every line is kept.

    A constant predicate is folded away by the optimizer, so a keep-all
    filter costs nothing.
    """
    return lines if predicate is None else lines.filter(predicate)
