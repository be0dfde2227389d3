"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    In each round every node joins its smallest neighbour, and the links are
    redrawn between the joined nodes, until none are left. The number of
    linked nodes at least halves each time, so few rounds do even for long chains.
    """
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    links = materialize(links.select("a", "b").union(turned).where("a <> b").distinct(), "links")
    found = links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    while not links.isEmpty():
        joined = links.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        further = joined.select(F.col("a").alias("to"), F.col("to").alias("further"))
        joined = materialize(joined.join(further, "to").select("a", F.col("further").alias("to")), "joined")
        found = materialize(
            found.join(joined.withColumnRenamed("a", "component"), "component", "left")
            .select("node", F.coalesce("to", "component").alias("component")), "components")
        ends = joined.select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        links = materialize(links.join(joined, "a").join(ends, "b")
                            .select(F.col("to").alias("a"), F.col("b_to").alias("b"))
                            .where("a <> b").distinct(), "links")
    return found
