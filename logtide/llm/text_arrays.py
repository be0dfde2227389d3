"""Whole texts as NumPy arrays: words, lines and their 64-bit hashes, many texts at a time.

Arrow hands a column of strings over as one run of UTF-8 bytes. Words and
lines are found in that run with array operations, and hashed with a
polynomial hash whose running sum gives the hash of any stretch of bytes, or
of words, by one subtraction. Equal stretches always get equal hashes; two
different ones get the same hash with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 1_000_000
BATCH_BYTES = "8m"

_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}

BYTES = np.arange(256, dtype=np.uint8)
IS_SPACE = np.isin(BYTES, [0x20, *range(0x09, 0x0E)])
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


IS_WORD = ~IS_SPACE
#: A fixed pseudo-random value for each byte, and the same with A-Z as a-z.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
LOWER_CODES = BYTE_CODES[LOWER]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


class RunningHash:
    """Hashes of stretches of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        up, self._down = _powers(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * up[:len(codes)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


class Texts:
    """Some whole texts, end to end: text i is data[offsets[i]:offsets[i + 1]]; a null is empty."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text have their flag set."""
        sums = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[self.offsets])

    def words(self, in_word: np.ndarray) -> Words:
        """Maximal runs of the bytes for which ``in_word`` holds."""
        inside = in_word[self.data]
        edge = np.ones(len(inside) + 1, dtype=bool)
        edge[1:-1] = inside[1:] != inside[:-1]
        edge[self.offsets] = True
        starts = np.flatnonzero(edge[:-1] & inside)
        ends = np.flatnonzero(edge[1:] & inside) + 1
        return Words(self, starts, ends)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the lines between line feeds, and the number of the first line of each text."""
        feeds = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.offsets[:-1], feeds + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.offsets[1:], feeds]), kind="stable")
        first = np.searchsorted(feeds, self.offsets) + np.arange(len(self.offsets))
        return starts, ends, first


class Words:
    """Word k is data[starts[k]:ends[k]]; text i has the words first[i] to first[i + 1]."""

    def __init__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray):
        self.texts, self.starts, self.ends = texts, starts, ends
        self.first = np.searchsorted(starts, texts.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The number of the text that each word lies in."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def hashes(self, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
        return RunningHash(codes[self.texts.data]).of(self.starts, self.ends)

    def windows(self, n: int) -> np.ndarray:
        """The first word of each run of n words within one text."""
        last = np.repeat(self.first[1:], self.counts)
        at = np.arange(len(self))
        return at[at + n <= last]


def _text_blocks(column: pa.Array, block_bytes: int) -> Iterator[tuple[int, Texts]]:
    """Successive runs of rows with about ``block_bytes`` of text each; a longer text is a block alone."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1)
        yield at, Texts(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def map_in_small_batches(df: DataFrame, run: Callable, schema: StructType | str) -> DataFrame:
    """``df.mapInArrow``, with at most ``BATCH_BYTES`` handed over at a time (or one row, if longer).

    Spark's usual 64 MB are held several times over, in the JVM and in
    Python, by every running task. The limit is set on the session, as Spark
    reads it only when the query starts.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df.mapInArrow(run, schema)


def with_text_columns(df: DataFrame, text: str, keep: list[str], fields: list[pa.Field],
                      compute: Callable[..., list], use: tuple[str, ...] = (),
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The columns ``keep`` of every row, followed by ``fields`` computed from its whole text.

    ``compute`` gets a ``Texts`` and the matching rows as an Arrow batch (with
    the columns ``use`` besides), and returns one array for each field. A kept
    column of the same name gives way to the new one. Rows stay where they
    are: no shuffle.
    """
    keep = [name for name in keep if name not in {f.name for f in fields}]
    new = pa.schema(fields)
    source = df.select(*dict.fromkeys([*keep, *use, text]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            for at, texts in _text_blocks(batch.column(text), block_bytes):
                rows = batch.slice(at, len(texts))
                made = [x.cast(f.type) if isinstance(x, pa.Array) else pa.array(x, type=f.type)
                        for x, f in zip(compute(texts, rows), new, strict=True)]
                yield pa.RecordBatch.from_arrays([*(rows.column(name) for name in keep), *made],
                                                 names=[*keep, *new.names])

    schema = df.select(*keep).schema
    for field in from_arrow_schema(new):
        schema = schema.add(field)
    return map_in_small_batches(source, run, schema)


def keys_within(text_of: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal items of the same text."""
    return mix(hashes + text_of.astype(np.uint64) * np.uint64(_BASE))


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list for each text, from all values and the position where each text's values start."""
    return pa.LargeListArray.from_arrays(pa.array(offsets, type=pa.int64()), pa.array(values))
