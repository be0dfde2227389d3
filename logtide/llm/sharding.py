"""Shards of equal size that keep linked documents together, by balanced label propagation.

Documents start in shards by hash. In each round, groups of linked documents
(equal texts) move to the shard that most of their members are in, as far as
the room in that shard allows. At last all documents are put in order by shard
and group, and the order is cut into equal parts: row counts differ by one at
most, and only groups at a cut, or larger than a shard, are split.

Only the table of (group, shard) counts takes part in the rounds, so a group
with a third of all documents is a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.keys import key_table
from logtide.llm.ordering import with_rank
from logtide.session import materialize
from logtide.sources.tables import read_table


def propagate(links: DataFrame, loads: dict[int, int], n_shards: int, rounds: int = 4,
              slack: float = 0.02) -> DataFrame:
    """The shard of every group, from ``links``: how many (``n``) of a ``group`` are in each ``shard``.

    ``loads`` has the rows in each shard, linked or not. A shard takes groups
    up to its equal share and ``slack`` more; of the groups that want to move
    in, as large a part is let in as there is room for. A group larger than a
    shard has to be cut anyway and moves freely. After the last round a group
    that is still spread goes where most of it is.
    """
    share = sum(loads.values()) / n_shards
    wanted = F.max_by("shard", F.struct("n", F.xxhash64("group", "shard"))).alias("to")
    for turn in range(rounds):
        moves = links.join(links.groupBy("group").agg(wanted, F.sum("n").alias("size")), "group")
        coming = {r["to"]: r["n"] for r in moves.where(F.col("to") != F.col("shard"))
                  .groupBy("to").agg(F.sum("n").alias("n")).collect()}
        if not coming:
            break
        let_in = F.lit(0.0)
        for shard, n in coming.items():
            room = max(0.0, share * (1 + slack) - loads.get(shard, 0))
            let_in = F.when(F.col("to") == shard, min(1.0, room / n)).otherwise(let_in)
        draw = F.pmod(F.xxhash64("group", F.lit(turn)), F.lit(1_000_000)) / 1_000_000
        moved = F.when((draw < let_in) | (F.col("size") > share), F.col("to")).otherwise(F.col("shard"))
        before = links.groupBy("shard").agg(F.sum("n").alias("n")).collect()
        links = materialize(moves.select("group", moved.alias("shard"), "n")
                            .groupBy("group", "shard").agg(F.sum("n").alias("n")), "shard-labels")
        for rows, sign in ((before, -1), (links.groupBy("shard").agg(F.sum("n").alias("n")).collect(), 1)):
            for r in rows:
                loads[r["shard"]] = loads.get(r["shard"], 0) + sign * r["n"]
    return links.groupBy("group").agg(wanted)


def assign_shards(docs: DataFrame, n_shards: int = 8) -> DataFrame:
    """The documents with ``shard`` (0 to n_shards - 1) and ``slot``, their place in it, from 0 without gaps.

    Equal texts are linked; a null text is linked with other nulls. Empty
    tables, null ids and repeated rows need no special care: every row gets a
    slot of its own. Columns named shard or slot are replaced.
    """
    docs = docs.drop("shard", "slot")
    keys = {"__group": F.xxhash64("text"), "__row": F.xxhash64("doc_id", "text")}
    keyed = docs.withColumns(keys).withColumn("__start", F.pmod("__row", F.lit(n_shards)).cast("int"))
    counts = materialize(keyed.groupBy(F.col("__group").alias("group"), F.col("__start").alias("shard"))
                         .agg(F.count("*").alias("n")), "shard-labels")
    loads = {r["shard"]: r["n"] for r in counts.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    linked = counts.groupBy("group").agg(F.sum("n").alias("size")).where("size > 1").select("group")
    labels = key_table(propagate(counts.join(linked, "group"), loads, n_shards))
    placed = (keyed.join(labels, F.col("__group") == F.col("group"), "left")
              .withColumn("__label", F.coalesce("to", "__start")).drop("group", "to", "__start"))
    total = sum(loads.values())
    first = F.ceil(F.col("shard") * F.lit(total) / n_shards)
    return (with_rank(placed, "__label", "__group", "__row")
            .withColumn("shard", F.floor(F.col("rank") * n_shards / F.lit(max(1, total))).cast("int"))
            .withColumn("slot", F.col("rank") - first).drop("rank", "__label", "__group", "__row"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document; shards have equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.sha2("text", 256).alias("text"))
    return assign_shards(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                                      "slot", F.lit(None).cast("int").alias("grown_shard"))
