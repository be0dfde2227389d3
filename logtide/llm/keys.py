"""Joins of large tables with sets of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.session import materialize

MAX_BROADCAST_KEYS = 4_000_000


def key_table(keys: DataFrame) -> DataFrame:
    """The keys as a written table, sent to every task as long as they are few.

    Up to ``MAX_BROADCAST_KEYS`` rows of one or two numbers are broadcast, so
    that the large side of a join stays where it is. Beyond that Spark joins
    them by shuffling both sides.
    """
    keys = materialize(keys, "keys")
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys
