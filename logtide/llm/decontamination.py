"""Benchmark decontamination: find training text that holds passages of test items.

Each benchmark item gives its windows of 13 consecutive words (a shorter item
is one window). The set of window hashes goes to every task, and one pass over
the documents looks each of their own windows up, compares the words of every
hit, and marks the words covered. No document row is shuffled. A benchmark
with more than ``max_windows`` windows is taken in blocks of that size, each
in a pass of its own, so what a task holds stays bounded.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.text_arrays import (
    BYTES,
    LOWER,
    LOWER_CODES,
    RunningHash,
    Texts,
    Words,
    lists,
    with_text_columns,
)
from logtide.sources.tables import read_table

#: Words are runs of letters, digits and all characters beyond ASCII; A-Z count as a-z.
IN_WORD = (BYTES >= 128) | np.isin(LOWER, list(b"0123456789abcdefghijklmnopqrstuvwxyz"))

_SPANS = [pa.field("hit_starts", pa.list_(pa.int64())), pa.field("hit_ends", pa.list_(pa.int64())),
          pa.field("items", pa.list_(pa.string()))]


def _joined(words: Words, lowered: bytes, start: int, n: int) -> bytes:
    return b" ".join(lowered[words.starts[k]:words.ends[k]] for k in range(start, start + n))


def benchmark_windows(benchmark: DataFrame, window: int = 13, item_id: str = "item_id",
                      text: str = "text") -> DataFrame:
    """Every window of every item: ``item`` (its id as text), ``hash``, ``n`` (words) and ``words``."""

    def compute(texts: Texts, _rows: pa.RecordBatch) -> list:
        words, lowered = texts.words(IN_WORD), LOWER[texts.data].tobytes()
        running = RunningHash(words.hashes(LOWER_CODES))
        out = []
        for first, last in zip(words.first[:-1], words.first[1:], strict=True):
            n = min(window, last - first)
            starts = np.arange(first, last - n + 1) if n else np.zeros(0, dtype=np.int64)
            out.append([{"hash": h, "n": n, "words": _joined(words, lowered, k, n)}
                        for k, h in zip(starts, running.of(starts, starts + n).view(np.int64), strict=True)])
        return [out]

    kind = pa.list_(pa.struct([("hash", pa.int64()), ("n", pa.int64()), ("words", pa.binary())]))
    found = with_text_columns(benchmark, text, [item_id], [pa.field("windows", kind)], compute)
    return found.select(F.col(item_id).cast("string").alias("item"), F.inline("windows")).distinct()


class _WindowSet:
    """Windows to look for: their hashes in order, their words, and the items that hold them."""

    def __init__(self, rows: list):
        found: dict[int, tuple[bytes, list[str]]] = {}
        for row in rows:
            found.setdefault(row["hash"], (bytes(row["words"]), []))[1].append(row["item"])
        self.lengths = sorted({row["n"] for row in rows})
        self.hashes = np.array(sorted(found), dtype=np.int64)
        self.words = [found[h][0] for h in self.hashes.tolist()]
        self.items = [[x for x in found[h][1] if x is not None] for h in self.hashes.tolist()]
        self._slots = np.zeros(1 << max(16, (16 * len(found)).bit_length()), dtype=bool)
        self._slots[self.hashes & (len(self._slots) - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the hashes that are in the set, and their places in it."""
        at = np.flatnonzero(self._slots[hashes & (len(self._slots) - 1)])
        place = np.searchsorted(self.hashes, hashes[at])
        place[place == len(self.hashes)] = 0
        same = self.hashes[place] == hashes[at] if len(self.hashes) else np.zeros(len(at), dtype=bool)
        return at[same], place[same]


def _scan(wanted: _WindowSet):
    def compute(texts: Texts, rows: pa.RecordBatch) -> list:
        words = texts.words(IN_WORD)
        change = np.zeros(len(words) + 1, dtype=np.int64)
        items: list[set] = [set(x or ()) for x in rows.column("items").to_pylist()]
        for side, step in (("hit_starts", 1), ("hit_ends", -1)):
            earlier = rows.column(side)
            base = np.repeat(words.first[:-1], earlier.value_lengths().to_numpy(zero_copy_only=False))
            np.add.at(change, earlier.flatten().to_numpy() + base, step)
        running, lowered = RunningHash(words.hashes(LOWER_CODES)), None
        for n in wanted.lengths:
            starts = words.windows(n)
            at, place = wanted.find(running.of(starts, starts + n).view(np.int64))
            if not len(at):
                continue
            lowered = lowered or LOWER[texts.data].tobytes()
            text_of = np.searchsorted(words.first, starts[at], side="right") - 1
            for start, k, i in zip(starts[at].tolist(), place.tolist(), text_of.tolist(), strict=True):
                if _joined(words, lowered, start, n) == wanted.words[k]:
                    change[start] += 1
                    change[start + n] -= 1
                    items[i].update(wanted.items[k])
        # Covered words of one text that lie side by side form one span.
        covered = np.cumsum(change[:-1]) > 0
        before, after = np.zeros(len(words), dtype=bool), np.zeros(len(words), dtype=bool)
        before[1:], after[:-1] = covered[:-1], covered[1:]
        full = words.counts > 0
        before[words.first[:-1][full]] = after[words.first[1:][full] - 1] = False
        spans = []
        for edge, add in ((covered & ~before, 0), (covered & ~after, 1)):
            at = np.flatnonzero(edge)
            offsets = np.searchsorted(at, words.first)
            spans.append(lists(at + add - np.repeat(words.first[:-1], np.diff(offsets)), offsets))
        return [words.counts, *spans, [sorted(x) for x in items]]

    return compute


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                       max_windows: int = 500_000, keep: tuple[str, ...] = ("doc_id",),
                       text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document with what it shares with the benchmark.

    Adds ``n_words``, ``hit_starts`` and ``hit_ends`` (spans of words inside a
    benchmark window, end exclusive), ``items`` (ids of the items found, as
    text), ``n_hit`` (words in spans) and ``contaminated``: at least one word
    in twenty is hit. A null or empty text has no words and no hits. Items
    without words match nothing; an item with a null id marks words but is not
    listed. Repeated rows of either table change nothing.
    """
    windows = benchmark_windows(benchmark, window, text=text)
    n_blocks = max(1, math.ceil(windows.count() / max_windows))
    empty = F.array().cast("array<bigint>")
    found = docs.select(*dict.fromkeys([*keep, text])).withColumns(
        {"hit_starts": empty, "hit_ends": empty, "items": F.array().cast("array<string>")})
    for block in range(n_blocks):
        part = windows.where(F.pmod("hash", F.lit(n_blocks)) == block).collect()
        last = block == n_blocks - 1
        found = with_text_columns(
            found, text, list(keep if last else dict.fromkeys([*keep, text])),
            [pa.field("n_words", pa.int64()), *_SPANS], _scan(_WindowSet(part)),
            use=("hit_starts", "hit_ends", "items"))
    n_hit = F.aggregate(F.zip_with("hit_starts", "hit_ends", lambda a, b: b - a),
                        F.lit(0).cast("bigint"), lambda total, x: total + x)
    return found.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    found = find_contamination(docs, benchmark, keep=tuple(docs.columns))
    return found.where(~F.col("contaminated")).select(docs.columns)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), "contaminated")
