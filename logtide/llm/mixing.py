"""Mix sources to target weights by Pareto order sampling.

Each source has a target number of words, and with it each of its documents an
expected number of copies. The whole part of that number is certain. The rest
is an inclusion probability p: documents get a fixed pseudo-random number u
and are taken in the order of u/(1-u) over p/(1-p) until the source reaches
its target. This gives samples of fixed size with unequal probabilities, the
same at every run. The place where a source stops is one number, so the
decision on a document needs no more than a small table of sources.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.ordering import with_running_total
from logtide.llm.text_arrays import IS_WORD, with_text_columns
from logtide.session import materialize
from logtide.sources.tables import read_table

MAX_COPIES = 2


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (3, 1, 2),
                   share: float = 1.5) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, have the weights in turn and split
    ``share`` of all words by them. A target stops at twice the source's size,
    and the others share the excess by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, targets = share * sum(sizes.values()), {}
    while len(targets) < len(names):
        free = [name for name in names if name not in targets]
        level = left / sum(weight[name] for name in free)
        full = [name for name in free if level * weight[name] >= MAX_COPIES * sizes[name]]
        targets |= {name: float(MAX_COPIES * sizes[name]) if full else level * weight[name] for name in full or free}
        left -= sum(targets[name] for name in full)
    return targets


def _with_sizes(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    return with_text_columns(docs, text, keep, [pa.field("size", pa.int64())],
                             lambda texts, _: [texts.words(IS_WORD).counts])


def _odds(p: Column) -> Column:
    return F.try_divide(p, 1 - p)


def mixing_plan(docs: DataFrame, preference: Column | None = None, weights: tuple[float, ...] = (3, 1, 2),
                share: float = 1.5) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken`` of every document.

    Within a source, documents are expected in proportion to ``preference``
    (equal by default; a column of positive numbers), at most twice. A null
    text has no words; a null source is a source of its own. Equal rows are
    taken or left together. The source table is small enough to be collected.
    """
    spark = docs.sparkSession
    random = (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) + 0.5) / float(1 << 53)
    rows = docs.withColumns({"random": random, "preference": preference if preference is not None else F.lit(1.0)})
    rows = materialize(_with_sizes(rows, "text", ["doc_id", "source", "random", "preference"]), "sizes")
    found = rows.groupBy("source").agg(F.sum("size").alias("size"),
                                       F.sum(F.col("size") * F.col("preference")).alias("preferred")).collect()
    targets = source_targets({r["source"]: r["size"] for r in found}, weights, share)
    sources = spark.createDataFrame(
        [(r["source"], r["size"], targets[r["source"]], targets[r["source"]] / r["preferred"] if r["preferred"] else 0.0)
         for r in found], "name string, source_size long, target double, rate double")
    rows = rows.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    expected = F.least(F.lit(float(MAX_COPIES)), F.col("rate") * F.col("preference"))
    certain, chance = F.floor(expected), expected - F.floor(expected)
    rows = rows.withColumns({"certain": certain, "order": F.try_divide(_odds(F.col("random")), _odds(chance))})
    # A source takes documents up to the one whose middle passes the words still missing.
    missing = (rows.groupBy("source").agg((F.first("target") - F.sum(F.col("certain") * F.col("size"))).alias("missing"))
               .withColumnRenamed("source", "name"))
    drawn = with_running_total(rows.where("order is not null and size > 0").select("source", "size", "order"),
                               "source", "size", "order")
    last = (drawn.join(F.broadcast(missing), F.col("source").eqNullSafe(F.col("name")))
            .where(F.col("total_before") + F.col("size") / 2 <= F.col("missing"))
            .groupBy("name").agg(F.max("order").alias("last")))
    last = F.broadcast(materialize(last, "last-taken"))
    copies = F.col("certain") + F.when(F.col("order") <= F.col("last"), 1).otherwise(0)
    return (rows.join(last, F.col("source").eqNullSafe(F.col("name")), "left")
            .withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size"))
            .select("doc_id", "source", "size", "source_size", "target", "copies", "taken", "random"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, with all their columns."""
    plan = mixing_plan(docs)
    # Within a source the copies depend on the random number alone: one bound for each count.
    bounds = plan.where("size > 0").groupBy("source").agg(
        F.min("copies").alias("fewest"), F.max(F.struct("copies", "random")).alias("top"))
    bounds = F.broadcast(materialize(bounds.select(
        F.col("source").alias("__source"), "fewest", F.col("top.copies").alias("most"),
        F.col("top.random").alias("bound")), "mix"))
    random = (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) + 0.5) / float(1 << 53)
    copies = F.when(random <= F.col("bound"), F.col("most")).otherwise(F.col("fewest"))
    columns = [docs[name] for name in docs.columns]
    return (docs.join(bounds, docs["source"].eqNullSafe(F.col("__source")))
            .select(*columns, F.explode(F.array_repeat(F.lit(1), copies.cast("int"))).alias("__copy")).drop("__copy"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return mixing_plan(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")
