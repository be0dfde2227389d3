"""A hidden Markov language model: train latent states on a corpus, score whole texts.

States emit word classes. A word with at least one in 50,000 of the training
tokens is a class of its own, so there are at most 50,000 of those; all other
words are classed by their last bytes, and drawn within their class by their
smoothed count. The probability of a text is thus exact and sums to one over
all texts, with one unknown word for each class of endings.

Baum-Welch runs as one Spark job per round: each task adds up the expected
counts of its texts, the sums are aggregated by class, and only the model,
which is bounded by the number of classes, comes back. Training takes long
texts in pieces; scoring runs the scaled forward recursion over whole texts.
Counts of common words (one in a million tokens, so a million at most) go to
every task, those of rare words are joined.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.text_arrays import IS_WORD, LOWER_CODES, RunningHash, Texts, Words, lists, with_text_columns
from logtide.session import materialize
from logtide.sources.tables import read_table

COMMON, OWN_CLASS = 1_000_000, 50_000
ENDINGS = 4096
STATES, ROUNDS, PIECE = 8, 6, 128
_END = 0  # the class of the end token; endings have the classes 1 to ENDINGS


def _endings(words: Words) -> np.ndarray:
    tails = RunningHash(LOWER_CODES[words.texts.data]).of(np.maximum(words.starts, words.ends - 3), words.ends)
    return (tails % np.uint64(ENDINGS)).astype(np.int64) + 1


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """``word`` (hash without regard to case), ``ending`` and ``n`` of every word of the texts."""

    def compute(texts: Texts, _rows: pa.RecordBatch) -> list:
        words = texts.words(IS_WORD)
        found, one, n = np.unique(words.hashes(LOWER_CODES), return_index=True, return_counts=True)
        # The counts of a block of texts go with its first text.
        offsets = np.full(len(texts) + 1, len(found))
        offsets[0] = 0
        return [lists(x, offsets) for x in (found.view(np.int64), _endings(words)[one], n)]

    fields = [pa.field(name, pa.list_(pa.int64())) for name in ("word", "ending", "n")]
    counted = with_text_columns(docs, text, [], fields, compute)
    return (counted.select(F.inline(F.arrays_zip("word", "ending", "n")))
            .groupBy("word", "ending").agg(F.sum("n").alias("n")))


class _Vocabulary:
    """Counts of the common words and the classes of all."""

    def __init__(self, words: DataFrame, n_docs: int):
        totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        self.n_docs, self.n_tokens = n_docs, totals[0] + n_docs
        self.n_types = totals[1] + (n_docs > 0)
        own = F.col("n") * OWN_CLASS >= self.n_tokens
        common = words.where(F.col("n") * COMMON >= self.n_tokens).orderBy("word").toArrow()
        self.words, self.counts = (common.column(name).to_numpy() for name in ("word", "n"))
        is_own = self.counts * OWN_CLASS >= self.n_tokens
        self.classes = np.where(is_own, ENDINGS + np.cumsum(is_own), common.column("ending").to_numpy())
        self.n_classes = 1 + ENDINGS + int(is_own.sum())
        self.class_weight = np.full(self.n_classes, 0.5)
        for ending, n, types in words.where(~own).groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
            self.class_weight[ending] += n + 0.5 * types
        self.class_weight[self.classes[is_own]] += self.counts[is_own]
        self.class_weight[_END] += n_docs

    def encode(self, texts: Texts, _rows: pa.RecordBatch) -> list:
        words = texts.words(IS_WORD)
        hashes, classes = words.hashes(LOWER_CODES).view(np.int64), _endings(words)
        place = np.minimum(np.searchsorted(self.words, hashes), max(0, len(self.words) - 1))
        common = self.words[place] == hashes if len(self.words) else np.zeros(len(hashes), dtype=bool)
        classes[common] = self.classes[place[common]]
        log_count = np.zeros(len(hashes))
        log_count[common] = np.log10(self.counts[place[common]] + 0.5)
        shared = classes <= ENDINGS
        within = np.where(shared, log_count - np.log10(self.class_weight[np.where(shared, classes, 0)]), 0)
        add = lambda x: np.diff(np.concatenate([[0.0], np.cumsum(x)])[words.first])
        ends = words.first + np.arange(len(texts) + 1)
        with_end = np.insert(classes, words.first[1:], _END)
        rare = np.flatnonzero(~common)
        return [words.counts + 1, lists(with_end.astype(np.int32), ends), add(log_count), add(within),
                add(common.astype(float)).round().astype(np.int64),
                lists(hashes[rare], np.searchsorted(rare, words.first))]


_ENCODED = [pa.field("n_tokens", pa.int64()), pa.field("classes", pa.list_(pa.int32())),
            pa.field("log_counts", pa.float64()), pa.field("log_within", pa.float64()),
            pa.field("n_common", pa.int64()), pa.field("rare", pa.list_(pa.int64()))]


def _expected(model: tuple, tokens: np.ndarray, totals: np.ndarray, moves: np.ndarray) -> None:
    """Add the expected counts of pieces of text, one a column, to those of states by class and of transitions."""
    start, transition, emission = model
    e = emission[tokens]
    forward, scale = np.empty_like(e), np.empty(tokens.shape)
    state = start
    for t in range(len(tokens)):
        state = (state @ transition if t else np.broadcast_to(start, e[0].shape)) * e[t]
        scale[t] = state.sum(axis=1)
        state = forward[t] = state / scale[t][:, None]
    real = tokens < len(emission) - 1
    backward = np.ones_like(e[0])
    for t in range(len(tokens) - 1, -1, -1):
        forward[t] *= backward
        if t:
            ahead = e[t] * backward / scale[t][:, None]
            moves += forward[t - 1].T @ (ahead * real[t][:, None])
            backward = ahead @ transition.T
    for k in range(len(start)):
        totals[:, k] += np.bincount(tokens.ravel(), forward[..., k].ravel(), minlength=len(totals))


def train(encoded: DataFrame, class_weight: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> tuple:
    """Start, transition and emission probabilities; the last emission row stands for padding."""
    draw = np.random.default_rng(7)
    n = len(class_weight)

    def model_of(emitted: np.ndarray, moves: np.ndarray) -> tuple:
        emission = emitted + class_weight[:, None] / class_weight.sum()  # no class is impossible
        emission = np.vstack([emission / emission.sum(axis=0), np.ones(states)])
        occupied = emitted.sum(axis=0) + 1
        moves = moves + 0.1
        return occupied / occupied.sum(), moves / moves.sum(axis=1, keepdims=True), emission

    model = model_of(class_weight[:, None] * draw.gamma(0.5, size=(n, states)), np.eye(states) * states + 0.1)

    for _ in range(rounds):
        def expect(batches, model=model):
            totals, moves = np.zeros((n + 1, states)), np.zeros((states, states))
            for batch in batches:
                column = batch.column("classes")
                lengths = column.value_lengths().to_numpy(zero_copy_only=False)
                tokens = column.flatten().to_numpy()
                firsts = np.cumsum(lengths) - lengths
                pieces = np.concatenate([np.arange(f, f + m, PIECE) for f, m in zip(firsts, lengths, strict=True)])
                ends = np.repeat(firsts + lengths, -(-lengths // PIECE))
                for i in range(0, len(pieces), 1000):
                    at = pieces[i:i + 1000] + np.arange(PIECE)[:, None]
                    inside = at < ends[i:i + 1000]
                    _expected(model, np.where(inside, tokens[np.where(inside, at, 0)], n), totals, moves)
            moves *= model[1]
            full = np.flatnonzero(totals[:n].sum(axis=1))
            rows = np.vstack([totals[full], moves])
            names = np.concatenate([full, -1 - np.arange(states)])
            yield pa.RecordBatch.from_arrays([pa.array(names), *(pa.array(x) for x in rows.T.copy())],
                                             names=["class", *(f"s{k}" for k in range(states))])

        columns = [f"s{k}" for k in range(states)]
        counts = (encoded.select("classes").mapInArrow(expect, "class long, " + ", ".join(f"{c} double" for c in columns))
                  .groupBy("class").agg(*(F.sum(c).alias(c) for c in columns)).toArrow())
        names = counts.column("class").to_numpy()
        values = np.column_stack([counts.column(c).to_numpy() for c in columns])
        emitted, moves = np.zeros((n, states)), np.zeros((states, states))
        emitted[names[names >= 0]] = values[names >= 0]
        moves[-1 - names[names < 0]] = values[names < 0]
        model = model_of(emitted, moves)
    return model


def _forward(model: tuple):
    """The log10 probability of each sequence of classes, by the scaled forward recursion over its whole length."""
    start, transition, emission = model

    def run(batches):
        for batch in batches:
            column = batch.column("classes")
            lengths = column.value_lengths().to_numpy(zero_copy_only=False)
            tokens, firsts = column.flatten().to_numpy(), np.cumsum(lengths) - lengths
            order = np.argsort(-lengths, kind="stable")
            total, state = np.zeros(len(lengths)), None
            alive = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
            for t, n in enumerate(alive):
                e = emission[tokens[firsts[order[:n]] + t]]
                state = (state[:n] @ transition if t else start) * e
                scale = state.sum(axis=1)
                state = state / scale[:, None]
                total[order[:n]] += np.log10(scale)
            rest = [name for name in batch.schema.names if name != "classes"]
            yield pa.RecordBatch.from_arrays([*batch.select(rest).columns, pa.array(total)], names=[*rest, "log_classes"])

    return run


def score_texts(docs: DataFrame, in_training: str, keep: tuple[str, ...] = ("doc_id",), text: str = "text",
                states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Train on the rows where the column ``in_training`` holds, and score all rows.

    Adds ``n_tokens`` (words and one end), ``n_known`` (of them seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by smoothed
    word counts alone) and ``score`` (by the model). A null or empty text is
    an end alone. Without any training rows, every word is unknown.
    """
    training = docs.where(in_training)
    words = materialize(count_words(training, text), "word-counts")
    vocabulary = _Vocabulary(words, training.count())
    encoded = with_text_columns(docs, text, [*keep, in_training], _ENCODED, vocabulary.encode)
    encoded = materialize(encoded.withColumn("row", F.monotonically_increasing_id()), "encoded-texts")
    model = train(encoded.where(in_training), vocabulary.class_weight, states, rounds)

    rare = (encoded.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
            .join(words.select("word", "n"), "word", "left").groupBy("row")
            .agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("log_rare"),
                 F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("n_rare")))
    scored = encoded.select("row", "classes").mapInArrow(_forward(model), "row long, log_classes double")
    total = math.log10(vocabulary.n_tokens + 0.5 * (vocabulary.n_types + 1))
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    base = F.col("log_counts") + log_rare + math.log10(vocabulary.n_docs + 0.5) - F.col("n_tokens") * total
    known = F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(vocabulary.n_docs > 0)
    return (encoded.drop("classes", "rare").join(scored, "row").join(rare, "row", "left")
            .select(*keep, "n_tokens", known.alias("n_known"), F.lit(vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
                    base.alias("base_score"), (F.col("log_classes") + F.col("log_within") + log_rare).alias("score")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under a model trained on four fifths of them."""
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(5))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", (fold == 1).alias("held_out"), (fold != 1).alias("trained"))
    return score_texts(docs, "trained", keep=("doc_id", "held_out"))
