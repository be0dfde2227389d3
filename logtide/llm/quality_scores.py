"""How good a text is, learnt from labelled documents by a kernel method on text statistics.

Each text is described by a few statistics. Random Fourier features turn them
into a vector whose products approximate a Gaussian kernel, so a linear fit on
the vectors is a smooth, non-linear one on the statistics. The fit is ridge
regression: every task adds up its part of the normal equations, whose size
does not depend on the number of documents. Isotonic regression then turns
the fitted values into probabilities. It uses, for each labelled document, the
value that a fit without that document would give it, which the normal
equations also tell.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.text_arrays import BYTES, IS_WORD, LOWER_CODES, RunningHash, Texts, keys_within, lists, with_text_columns
from logtide.llm.vectors import summed_by_task
from logtide.session import materialize
from logtide.sources.tables import read_table

#: Random features, and how strongly the fit is held back.
FEATURES = 256
RIDGE = 1e-3
#: Fitted values are calibrated in steps of this width.
STEP = 0.005
_LOWEST, _HIGHEST = -1.0, 2.0

_KINDS = [  # bytes whose share of a text counts
    np.isin(BYTES, np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", dtype=np.uint8)),
    np.isin(BYTES, np.frombuffer(b"0123456789", dtype=np.uint8)),
    np.isin(BYTES, np.frombuffer(b"#*$%&|<>{}[]=_~^\\/@", dtype=np.uint8)),
    np.isin(BYTES, np.frombuffer(b".,;:!?", dtype=np.uint8)),
    BYTES >= 128,
]


def _repeated(text_of: np.ndarray, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the share of items seen before in it, and the chance that two of its items are equal."""
    _, first, times = np.unique(keys_within(text_of, hashes), return_index=True, return_counts=True)
    at = text_of[first]
    n = np.maximum(counts, 1)
    distinct = np.bincount(at, minlength=len(counts))
    return 1 - distinct / n, np.bincount(at, weights=times.astype(float) ** 2, minlength=len(counts)) / n ** 2


def _statistics(texts: Texts, _rows: pa.RecordBatch) -> list:
    words = texts.words(IS_WORD)
    n_bytes, n_words = np.diff(texts.offsets), words.counts
    length, n = np.maximum(n_bytes, 1), np.maximum(n_words, 1)
    word_of, hashes = words.text_of(), words.hashes(LOWER_CODES)
    word_bytes = (words.ends - words.starts).astype(float)
    mean = np.bincount(word_of, weights=word_bytes, minlength=len(texts)) / n
    spread = np.sqrt(np.maximum(0, np.bincount(word_of, weights=word_bytes ** 2, minlength=len(texts)) / n - mean ** 2))
    pairs = words.windows(2)
    pair_hashes = RunningHash(hashes).of(pairs, pairs + 2)
    starts, ends, first = texts.lines()
    line_of = np.repeat(np.arange(len(texts)), np.diff(first))
    line_hashes = RunningHash(LOWER_CODES[texts.data]).of(starts, ends)
    columns = [
        np.log1p(n_words), np.log1p(mean), np.log1p(spread), np.log(n / np.diff(first)),
        *(np.sqrt(texts.count(kind[texts.data]) / length) for kind in _KINDS),
        *_repeated(word_of, hashes, n_words),
        _repeated(word_of[pairs], pair_hashes, np.maximum(n_words - 1, 0))[0],
        _repeated(line_of, line_hashes, np.diff(first))[0],
    ]
    table = np.column_stack(columns)
    return [lists(table.ravel(), np.arange(len(texts) + 1) * table.shape[1])]


@dataclass
class Model:
    """Scores of statistics: ``weights`` on random features, then the calibrated ``values`` at ``points``."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    points: np.ndarray
    values: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        x = np.clip((statistics - self.mean) / self.spread, -6, 6)
        z = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([z, np.ones(len(z))])

    def fitted(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.fitted(statistics), self.points, self.values)


def _table(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def isotonic(points: np.ndarray, positive: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing shares of positives closest to those at ascending ``points``, one for each pooled stretch."""
    pools: list[list[float]] = []
    for x, p, n in zip(points, positive, count, strict=True):
        pools.append([x * n, p, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    table = np.array(pools)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


def train(labelled: DataFrame, features: int = FEATURES, ridge: float = RIDGE, seed: int = 11) -> Model | None:
    """Fit rows of ``statistics`` and ``label`` (0 or 1); None without rows."""
    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = _table(batch)
        return np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)])

    found = summed_by_task(labelled, moments)
    if not len(found):
        return None
    n, (first, second) = found[0], np.split(found[1:] / found[0], 2)
    spread = np.sqrt(np.maximum(second - first ** 2, 0))
    draw = np.random.default_rng(seed)
    model = Model(first, np.where(spread > 1e-9, spread, 1), draw.normal(size=(len(first), features)) / np.sqrt(len(first)),
                  draw.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.zeros(1), np.zeros(1))

    def equations(batch: pa.RecordBatch) -> np.ndarray:
        z, y = model.features(_table(batch)), batch.column("label").to_numpy()
        return np.column_stack([z.T @ z, z.T @ y])

    sums = summed_by_task(labelled, equations).reshape(features + 1, features + 2)
    sizes, axes = np.linalg.eigh(sums[:, :-1] + ridge * n * np.diag([1.0] * features + [1e-6]) / features)
    inverse = (axes / sizes) @ axes.T
    model.weights = inverse @ sums[:, -1]
    bins = round((_HIGHEST - _LOWEST) / STEP)

    def unseen(batch: pa.RecordBatch) -> np.ndarray:
        """Positives and all, by the value that a fit without the document gives it."""
        z, y = model.features(_table(batch)), batch.column("label").to_numpy()
        own = np.minimum(((z @ inverse) * z).sum(1), 0.999)
        value = (z @ model.weights - own * y) / (1 - own)
        at = np.clip((value - _LOWEST) / STEP, 0, bins - 1).astype(np.int64)
        return np.concatenate([np.bincount(at, weights=y, minlength=bins), np.bincount(at, minlength=bins).astype(float)])

    positive, count = summed_by_task(labelled, unseen).reshape(2, bins)
    seen = np.flatnonzero(count)
    model.points, model.values = isotonic(_LOWEST + (seen + 0.5) * STEP, positive[seen], count[seen])
    return model


def score_quality(docs: DataFrame, labels: DataFrame, in_training: str, keep: tuple[str, ...] = ("doc_id",),
                  text: str = "text", label: str = "quality") -> DataFrame:
    """The columns ``keep`` of every row and ``score``, from 0 to 1: how likely the text has label 1.

    ``labels`` gives the label of a ``doc_id``; only rows where the column
    ``in_training`` holds are learnt from. Rows without a label, or with
    another than 0 and 1, are not. A null text is an empty one, and empty texts
    are scored like others. If only one label occurs it is every text's score;
    without any, the score is 0.5.
    """
    described = materialize(with_text_columns(docs, text, [*dict.fromkeys(["doc_id", *keep, in_training])], [
        pa.field("statistics", pa.list_(pa.float64()))], _statistics), "text-statistics")
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("double").alias("label"))
    labelled = materialize(described.where(in_training).select("doc_id", "statistics").join(known, "doc_id")
                           .select("statistics", "label"), "labelled-texts")
    model = train(labelled)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                score = model.score(_table(batch)) if model else np.full(batch.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays([*batch.select(list(keep)).columns, pa.array(score)], names=[*keep, "score"])

    return described.select(*keep, "statistics").mapInArrow(run, described.select(*keep, F.lit(0.0).alias("score")).schema)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from two thirds of the labelled ones."""
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(3))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", (fold == 1).alias("held_out"), (fold != 1).alias("trained"))
    scores = score_quality(docs, read_table(spark, folder, "labels"), "trained", keep=("doc_id", "held_out"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
