"""Remove lines that many sites share.

A line is boilerplate when it occurs on many different sites. For each line
hash, HyperLogLog sketches of the sites are built in every task and merged by
aggregation, so a line that a third of all documents hold costs one sketch per
task. Where the estimate is too near the limit to decide, the sites of the
line are counted exactly. Every document but the first that has it loses the
line, so no text disappears from the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.keys import key_table
from logtide.session import materialize
from logtide.sources.tables import read_table

#: Three standard errors of a sketch with 2**12 registers.
_SKETCH_BITS, _MARGIN = 12, 0.05


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(line)))


def spread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line`` and ``n_sites`` of the lines on at least ``min_sites`` sites, from rows of ``line`` and ``site``."""
    # A line cannot be on more sites than it has rows.
    frequent = key_table(lines.groupBy("line").count().where(F.col("count") >= min_sites).select("line"))
    lines = lines.join(frequent, "line")
    sketched = materialize(lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(_SKETCH_BITS))).alias("estimate")), "site-sketches")
    clear = sketched.where(F.col("estimate") > min_sites * (1 + _MARGIN))
    near = key_table(sketched.where(F.abs(F.col("estimate") - min_sites) <= min_sites * _MARGIN + 1)
                     .join(clear, "line", "left_anti").select("line"))
    exact = (lines.join(near, "line").select("line", "site").distinct().groupBy("line").count()
             .where(F.col("count") >= min_sites))
    return clear.select("line", F.col("estimate").alias("n_sites")).union(exact)


def remove_spread_lines(docs: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """The documents without lines found on ``min_sites`` sites, with ``n_lines`` and ``n_removed``.

    Lines are compared without regard to case and outer blanks; blank lines
    always stay. The document with the smallest id keeps the line. Null texts
    stay null and have no lines; a null site counts as one site. Repeated rows
    keep or lose a line together.
    """
    rows = docs.drop("n_lines", "n_removed").withColumn("__row", F.xxhash64("doc_id", "text"))
    lines = (rows.select("__row", "doc_id", F.coalesce(site, F.lit("")).alias("site"),
                         F.explode(F.split("text", "\n")).alias("line"))
             .where(F.trim("line") != "").withColumn("line", _line_hash(F.col("line"))))
    spread = key_table(spread_lines(lines.select("line", "site"), min_sites).select("line"))
    held = lines.join(spread, "line")
    first = key_table(held.groupBy("line").agg(F.min("doc_id").alias("first")))
    removed = (held.join(first, "line").where(~F.col("doc_id").eqNullSafe(F.col("first")))
               .groupBy("__row").agg(F.collect_set("line").alias("__removed")))
    split = F.split("text", "\n")
    kept = F.filter(split, lambda x: ~F.array_contains("__removed", _line_hash(x)) | (F.trim(x) == ""))
    kept = F.when(F.col("__removed").isNull(), split).otherwise(kept)
    return (rows.join(removed, "__row", "left").withColumn("__kept", kept)
            .withColumn("n_lines", F.coalesce(F.size(split), F.lit(0)))
            .withColumn("n_removed", F.coalesce(F.size(split) - F.size("__kept"), F.lit(0)))
            .withColumn("text", F.array_join("__kept", "\n")).drop("__row", "__removed", "__kept"))


def site_boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that ten or more sources share."""
    return remove_spread_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "source", "text", "n_lines", "n_removed")
