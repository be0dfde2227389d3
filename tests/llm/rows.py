"""Documents made up for the tests, odd ones among them."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A documents table of (doc_id, text) or (doc_id, text, source) rows."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "site", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def prose(seed: int, n_words: int, vocabulary: int = 4000) -> str:
    """Words drawn at random, in lines of a dozen."""
    draw = random.Random(seed)
    words = [f"w{draw.randrange(vocabulary):x}" for _ in range(n_words)]
    return "\n".join(" ".join(words[i:i + 12]) for i in range(0, n_words, 12))


def edited(text: str, seed: int, share: float) -> str:
    """The text with some of its words replaced."""
    draw = random.Random(seed)
    return " ".join(f"x{draw.random()}" if draw.random() < share else w for w in text.split(" "))


ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "Äpfel, \x00 日本語 🙂 é"), (None, "no id at all"),
       (904, "word"), (905, "same row"), (905, "same row"), (906, "a" * 70_000),
       (907, "ab " * 40_000), (908, "\n\n\r\nx\r\n")]
