"""Patterns among the log lines that cannot be parsed."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.operators.parse import reject_malformed_lines
from logtide.session import materialize

#: What varies from line to line, in the order of replacement.
MASKS = [
    (r"\S*[\x00-\x08\uFFFD]\S*", "<bytes>"),
    (r"\[[\w:/]+\s[+\-]\d{4}\]", "[<date>]"),
    (r"(?<![^\s\"])/\S*", "<path>"),
    (r"(?<!\S)(\d{1,3}(\.\d{1,3}){3}|[0-9a-fA-F]*:[0-9a-fA-F:.]+)(?!\S)", "<address>"),
    (r"(?<!\S)\d{3}(?!\S)", "<code>"),
    (r"(?<!\S)\d+(?!\S)", "<number>"),
]


def _masked(line: Column) -> Column:
    for pattern, name in MASKS:
        line = F.regexp_replace(line, pattern, name)
    return line


def damaged_line_patterns(events: DataFrame, share: float = 0.01, words: int = 10) -> DataFrame:
    """``pattern``, ``lines``, ``feeds``, ``first_ts``, ``last_ts`` and an ``example`` for all unparsable lines.

    Addresses, dates, paths and numbers are masked, and equal lines counted
    together. Lines then go down a tree, word by word for ``words`` words: a word
    that at least ``share`` of all lines have at this place of the tree keeps a
    branch of its own, the others share the branch ``*``. What follows the last
    word is ``...``. Repeated events count once; every line is in one pattern.
    """
    lines = reject_malformed_lines(events).dropDuplicates(["event_id"])
    spaced = F.split(_masked(F.col("line")), " ", words + 1)
    shapes = materialize(
        lines.groupBy(spaced.alias("words")).agg(
            F.count(F.lit(1)).alias("lines"), F.collect_set("source").alias("feeds"),
            F.min(F.struct("arrival_ts", F.struct("event_id", "line").alias("of"))).alias("first"),
            F.max("arrival_ts").alias("last_ts")), "damaged-lines")
    least = max(2, math.ceil(share * (shapes.agg(F.sum("lines")).first()[0] or 0)))

    shapes = shapes.withColumn("pattern", F.lit(""))
    for place in range(words):
        word = F.get("words", F.lit(place))
        at = shapes.withColumn("word", word)
        branches = materialize(at.where("word is not null").groupBy("pattern", "word").agg(F.sum("lines").alias("n"))
                               .where(F.col("n") >= least).select("pattern", "word", F.lit(True).alias("own")), "branches")
        if branches.isEmpty() and at.where("word is not null").isEmpty():
            break
        step = F.when(F.col("own"), F.col("word")).when(F.col("word").isNotNull(), F.lit("*"))
        parted = F.concat("pattern", F.lit(" " if place else ""), step)
        shapes = (at.join(branches, ["pattern", "word"], "left").withColumn("pattern", F.coalesce(parted, "pattern"))
                  .drop("word", "own"))
    rest = F.when(F.size("words") > words, F.lit(" ...")).otherwise("")
    return (shapes.groupBy(F.concat("pattern", rest).alias("pattern"))
            .agg(F.sum("lines").alias("lines"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("feeds")))).alias("feeds"),
                 F.min("first").alias("first"), F.max("last_ts").alias("last_ts"))
            .select("pattern", "lines", "feeds", F.col("first.arrival_ts").alias("first_ts"), "last_ts",
                    F.col("first.of.line").alias("example")))
