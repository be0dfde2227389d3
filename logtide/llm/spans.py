"""Places of pattern matches in a text, by built-in functions alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,value:string>>"


def find_spans(text: Column, pattern: str) -> Column:
    """``start``, ``end`` (exclusive, in code points) and ``value`` of each match, from left to right.

    What lies between the matches gives their places. Patterns should use
    possessive quantifiers, so that no text takes long or deep matching.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def add(found: Column, part: Column) -> Column:
        start = found["at"] + F.length(part["before"])
        end = start + F.length(part["value"])
        return F.struct(end.alias("at"), F.concat(found["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), part["value"].alias("value")))).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(F.filter(parts, lambda part: part["value"].isNotNull()), nothing, add)["spans"]
