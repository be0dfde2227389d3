"""Quality rules: basic text statistics, and lines that a site repeats on many documents.

Some lines recur across a site because they are navigation, legal notes or
templates. Lines are hashed after folding case, digits and white space, and
counted per site by the distinct texts that hold them. Near copies of one text
share its lines too, but which of them stays is for duplicate removal to judge,
so they count as one text. For that, the texts that hold a line are compared
with a few of their number by sketches of their word runs, and the line is
boilerplate when more than the limit are left that are no near copies. A
document that boilerplate makes up for the most part, with too few words of its
own left, is rejected; the others can be had without their boilerplate lines.

Counts are combined before each shuffle and only line hashes travel, so a site
with a third of all documents is no burden.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.keys import MAX_BROADCAST_KEYS, key_table
from logtide.llm.text_arrays import (
    BYTE_CODES,
    BYTES,
    IS_SPACE,
    IS_WORD,
    LOWER,
    LOWER_CODES,
    RunningHash,
    Texts,
    keys_within,
    lists,
    with_text_columns,
)
from logtide.session import materialize
from logtide.sources.tables import read_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Duplicate removal takes texts for near copies from 0.75 on. Sketches of long texts are off by 0.04 on average.
NEAR_COPY = 0.7
RUN_WORDS, SKETCH_RUNS, CENTRES = 5, 128, 3

_IS_SYMBOL = np.isin(BYTES, list(b"#*$%&|<>"))
_FOLDED_CODES = BYTE_CODES[np.where((BYTES >= 48) & (BYTES <= 57), 48, LOWER)]
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _folded_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the lines without regard to case, digits and white space; words per line; first line of each text."""
    words = texts.words(IS_WORD)
    starts, ends, first = texts.lines()
    from_word, to_word = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    return RunningHash(words.hashes(_FOLDED_CODES)).of(from_word, to_word), to_word - from_word, first


def _repeat_words(texts: Texts, window: int) -> np.ndarray:
    """Per text, the words inside runs of ``window`` words that it holds more than once."""
    words = texts.words(IS_WORD)
    starts = words.windows(window)
    keys = keys_within(words.text_of()[starts], RunningHash(words.hashes()).of(starts, starts + window))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(len(keys) + 1, dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    change = np.zeros(len(words) + 1, dtype=np.int64)
    change[starts] += repeated[:-1]
    change[starts + window] -= repeated[:-1]
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    return np.diff(covered[words.first])


def _least_runs(texts: Texts) -> pa.Array:
    """Per text, the smallest hashes of its word runs: all of them if it has no more than ``SKETCH_RUNS``."""
    words = texts.words(IS_WORD)
    starts = words.windows(RUN_WORDS)
    runs = RunningHash(words.hashes(LOWER_CODES)).of(starts, starts + RUN_WORDS) >> np.uint64(33)
    held = np.unique(words.text_of()[starts].astype(np.uint64) << np.uint64(32) | runs)
    text_of = (held >> np.uint64(32)).astype(np.int64)
    first = np.searchsorted(text_of, np.arange(len(texts) + 1))
    least = np.arange(len(held)) - first[text_of] < SKETCH_RUNS
    return lists(held[least].astype(np.uint32).view(np.int32), np.concatenate([[0], np.cumsum(least)])[first])


def _similarity(x: Column, y: Column) -> Column:
    """The Jaccard similarity of two sets of word runs by their smallest hashes; exact if these are all."""
    either = F.slice(F.array_sort(F.array_union(x, y)), 1, SKETCH_RUNS)
    return F.size(F.array_intersect(F.array_intersect(x, y), either)) / F.greatest(F.size(either), F.lit(1))


def _measure(texts: Texts, _rows: pa.RecordBatch) -> list:
    in_word = IS_WORD[texts.data]
    starts, ends, first = texts.lines()
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    folded, n_words, _ = _folded_lines(texts)
    full = np.flatnonzero(n_words)
    raw = keys_within(text_of, RunningHash(BYTE_CODES[texts.data]).of(starts, ends))[full]
    _, different = np.unique(raw, return_index=True)
    n_dup = np.bincount(text_of[full], minlength=len(texts)) - np.bincount(text_of[full][different],
                                                                          minlength=len(texts))
    _, one, which = np.unique(keys_within(text_of, folded)[full], return_index=True, return_inverse=True)
    words_in = np.bincount(which, weights=n_words[full], minlength=len(one)).astype(np.int64)
    order = np.argsort(one)
    lines = full[one[order]]
    offsets = np.searchsorted(text_of[lines], np.arange(len(texts) + 1))
    return [texts.words(IS_WORD).counts,
            texts.count(in_word & ((texts.data & 0xC0) != 0x80)), texts.count(_IS_SYMBOL[texts.data]),
            n_dup, _repeat_words(texts, 8),
            lists(folded[lines].view(np.int64), offsets), lists(words_in[order], offsets), _least_runs(texts)]


def judge_documents(docs: DataFrame, max_documents: int = 10, keep: tuple[str, ...] = ("doc_id",),
                    site: str = "source", text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document with its statistics and the verdict on it.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` (words in 8-word runs found more than
    once in the text), ``base_failed`` (under 20 words, or over 30 % of them
    in such runs), ``boilerplate_words`` (in lines that more than
    ``max_documents`` texts of the site hold, near copies left out), ``kept``, and
    ``text_key``, which is equal for equal texts of a site.

    Null and empty texts have no words and fail. A null site is a site of its
    own. Repeated rows count as one document and get the same verdict.
    """
    return _judge(docs, max_documents, keep, site, text)[0]


def _text_key(site: Column, text: Column) -> Column:
    """Equal for equal texts of one site. Hashes pass over nulls, so a missing site is told apart by a flag."""
    return F.xxhash64(site.isNull(), site, text)


def _judge(docs: DataFrame, max_documents: int = 10, keep: tuple[str, ...] = (), site: str = "source",
           text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The verdicts, and ``text_key``, ``lines`` and ``line_words`` of the boilerplate in each different text."""
    fields = [*(pa.field(name, pa.int64()) for name in _COUNTS),
              pa.field("lines", pa.list_(pa.int64())), pa.field("line_words", pa.list_(pa.int64())),
              pa.field("runs", pa.list_(pa.int32()))]
    keyed = docs.withColumns({"text_key": _text_key(F.col(site), F.col(text)), "__site": F.xxhash64(site)})
    measured = materialize(with_text_columns(keyed, text, [*keep, "text_key", "__site"], fields, _measure),
                           "line-statistics")

    # One row for each line of each different text; only lines above the limit go on.
    lines = (measured.where(F.size("lines") > 0)
             .groupBy("__site", "text_key").agg(F.first("runs").alias("runs"),
                                                F.first(F.arrays_zip("lines", "line_words")).alias("held"))
             .select("__site", "text_key", "runs", F.inline("held")))
    frequent = key_table(lines.groupBy("__site", "lines").count().where(F.col("count") > max_documents)
                         .select("__site", "lines"))
    common = materialize(lines.join(frequent, ["__site", "lines"]), "common-lines")
    names = [f"centre{i}" for i in range(CENTRES)]
    # Written before and after the join, so that Spark can split it at a line that very many texts hold.
    centres = materialize(common.groupBy("__site", "lines").agg(
        *(F.min_by("runs", F.xxhash64("text_key", F.lit(name))).alias(name) for name in names)), "compared-texts")
    apart = materialize(common.join(centres, ["__site", "lines"]).select(
        "__site", "lines", *((_similarity(F.col("runs"), F.col(name)) < NEAR_COPY).alias(name) for name in names)),
        "texts-apart")
    others = apart.groupBy("__site", "lines").agg(*(F.count_if(name).alias(name) for name in names))
    boilerplate = key_table(others.where(F.least(*names) >= max_documents).select("__site", "lines"))
    held = common.join(boilerplate, ["__site", "lines"]).select("text_key", "lines", "line_words")
    depleted = held.groupBy("text_key").agg(F.sum("line_words").alias("boilerplate_words"))

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.col("boilerplate_words")
    few_left = (left < MIN_WORDS) & (2 * left < F.col("n_words"))
    verdicts = (measured.drop("lines", "line_words", "runs", "__site").join(depleted, "text_key", "left")
                .fillna(0, ["boilerplate_words"])
                .withColumn("base_failed", failed).withColumn("kept", ~failed & ~few_left))
    return verdicts, held


def _without_rejected(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    rejected = key_table(verdicts.where(~F.col("kept")).select("text_key").distinct())
    return docs.join(rejected, _text_key(docs["source"], docs["text"]) == rejected["text_key"], "left_anti")


def remove_rejected(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with all their columns."""
    return _without_rejected(docs, _judge(docs)[0])


def _cut_lines(texts: Texts, rows: pa.RecordBatch) -> list:
    """The texts without the lines whose hashes are in their list ``__cut``, and whether they had any."""
    cut = rows.column("__cut")
    n_cut = pc.fill_null(pc.list_value_length(cut), 0).to_numpy(zero_copy_only=False)
    starts, ends, first = texts.lines()
    folded, n_words, _ = _folded_lines(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    hashes = cut.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    stay = (n_words == 0) | ~np.isin(keys_within(text_of, folded),
                                     keys_within(np.repeat(np.arange(len(texts)), n_cut), hashes))
    data = texts.data.tobytes()
    shorter = [b"\n".join(data[starts[k]:ends[k]] for k in range(first[i], first[i + 1]) if stay[k])
               for i in np.flatnonzero(n_cut)]
    whole = rows.column("text")
    return [pc.replace_with_mask(whole, pa.array(n_cut > 0), pa.array(shorter, type=whole.type)), n_cut > 0]


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, without their boilerplate lines.

    All columns stay, and ``n_chars`` is that of the shorter text. Lines
    without words are never boilerplate.
    """
    verdicts, held = _judge(docs)
    cut = materialize(held.groupBy("text_key").agg(F.collect_set("lines").alias("__cut")), "boilerplate-lines")
    n_lines = cut.agg(F.sum(F.size("__cut"))).first()[0] or 0
    kept = _without_rejected(docs, verdicts).withColumn("text_key", _text_key(F.col("source"), F.col("text")))
    kept = kept.join(F.broadcast(cut) if 4 * n_lines <= MAX_BROADCAST_KEYS else cut, "text_key", "left")
    cleaned = with_text_columns(kept, "text", docs.columns, [pa.field("text", pa.string()), pa.field("__shorter", pa.bool_())],
                                _cut_lines, use=("__cut",))
    n_chars = F.when(F.col("__shorter"), F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return judge_documents(read_table(spark, folder, "documents")).select(
        "doc_id", *_COUNTS, "base_failed", "kept", "boilerplate_words")
