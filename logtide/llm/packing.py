"""Pack tokenized documents into rows of equal length for training.

Documents are tokenized, ended with an end token, and cut into pieces where
they are longer than a row. Within each block of texts the longest pieces are
placed first, each in the row where it fits best. A segment tree over the room
that is left finds that row in a few steps. Rows are written as binary
matrices of ids with the places where segments begin, so nothing is lost: the
segments of a document, in the order of their pieces, are its tokens.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from logtide.llm.text_arrays import _text_blocks
from logtide.sources.tables import read_table

#: How byte-level BPE vocabularies of this kind split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space that are too long for the tokenizer's pattern, which fails on a million.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{20000,}")
SCHEMA = ("ids binary, position_ids binary, starts array<int>, doc_ids array<long>, pieces array<int>, "
          "text_rows array<long>")


@lru_cache(maxsize=2)
def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content; built once in each worker."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("corpus", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def _encode_blanks(encoding: tiktoken.Encoding, blanks: str, step: int = 10_000) -> list[int]:
    """The tokens of white space as one piece, found from parts of it.

    Tokens are the right ones for a text when each two neighbours are the right
    ones for their own bytes. So each part goes on behind a token of the last
    one with which its first token agrees.
    """
    data, done, tokens = blanks.encode(), 0, []
    while done < len(data):
        end = min(done + step, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:  # not within a character
            end += 1
        part = encoding._encode_single_piece(data[done:end])
        while tokens and encoding._encode_single_piece(
                encoding.decode_single_token_bytes(tokens[-1])
                + encoding.decode_single_token_bytes(part[0])) != [tokens[-1], part[0]]:
            done -= len(encoding.decode_single_token_bytes(tokens.pop()))
            part = encoding._encode_single_piece(data[done:end])
        tokens += part
        done = end
    return tokens


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of any text, however long its runs of white space."""
    tokens, at = [], 0
    for run in LONG_BLANKS.finditer(text):
        # The last blank before a word belongs to the word.
        end = run.end() - (run.end() < len(text))
        tokens += encoding.encode_ordinary(text[at:run.start()]) + _encode_blanks(encoding, text[run.start():end])
        at = end
    return tokens + encoding.encode_ordinary(text[at:])


class _Room:
    """Open rows by the room left in them; ``take`` finds the fullest that still fits a length."""

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._open = [0] * (2 * self._leaves)
        self._rows: dict[int, list[int]] = {}

    def _count(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._open[node] += change
            node //= 2

    def put(self, row: int, room: int) -> None:
        self._rows.setdefault(room, []).append(row)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        node = length + self._leaves
        while not self._open[node]:
            while node & 1:  # a right child: what is further right hangs higher up
                node //= 2
            if not node:
                return None
            node += 1
            if node == node & -node:  # past the right end of a level
                return None
        while node < self._leaves:
            node = 2 * node if self._open[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._count(room, -1)
        return self._rows[room].pop(), room


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Rows of at most ``size``, as lists of items, longest items first and each where it fits best."""
    rows: list[list[int]] = []
    room = _Room(size)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = room.take(lengths[item])
        if found is None:
            rows.append([])
            found = len(rows) - 1, size
        rows[found[0]].append(item)
        room.put(found[0], found[1] - lengths[item])
    return rows


def pack_documents(docs: DataFrame, ranks: bytes, size: int = 2048, block_bytes: int = 8_000_000) -> DataFrame:
    """Rows of ``size`` token ids from all documents.

    ``ids`` and ``position_ids`` are little-endian 32-bit integers; positions
    begin anew with each segment. ``starts`` has the place of each segment and,
    last, the end of the filled part; padding is the end token, the first id
    after the vocabulary. ``doc_ids`` and ``pieces`` name the document and
    piece of each segment, and ``text_rows`` tells documents of one id apart.
    Null and empty texts are an end token alone.
    """
    def pack(batches):
        seen = 0
        for batch in batches:
            for at, texts in _text_blocks(batch.column("text"), block_bytes):
                encoding = load_encoding(ranks)
                end = encoding.max_token_value + 1
                ids = batch.column("doc_id").slice(at, len(texts)).to_pylist()
                data, offsets = texts.data.tobytes(), texts.offsets.tolist()
                pieces = []
                for i, doc_id in enumerate(ids):
                    text = data[offsets[i]:offsets[i + 1]].decode()
                    tokens = np.array([*encode(encoding, text), end], dtype="<i4")
                    pieces += [(doc_id, k // size, seen + i, tokens[k:k + size]) for k in range(0, len(tokens), size)]
                seen += len(texts)
                out = []
                for items in best_fit([len(p[3]) for p in pieces], size):
                    held = [pieces[i] for i in items]
                    starts = np.concatenate([[0], np.cumsum([len(p[3]) for p in held])])
                    row, positions = np.full(size, end, dtype="<i4"), np.zeros(size, dtype="<i4")
                    row[:starts[-1]] = np.concatenate([p[3] for p in held])
                    positions[:starts[-1]] = np.arange(starts[-1]) - np.repeat(starts[:-1], np.diff(starts))
                    out.append((row.tobytes(), positions.tobytes(), starts, *zip(*(p[:3] for p in held), strict=True)))
                kinds = (pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32()),
                         pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, type=kind) for x, kind in zip(zip(*out, strict=True), kinds, strict=True)],
                    names=["ids", "position_ids", "starts", "doc_ids", "pieces", "text_rows"])

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def packed_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """All documents as packed rows of token ids, by a rank file (by default the byte-level one in TOKENIZER_DIR)."""
    if not vocabulary and not os.environ.get("TOKENIZER_DIR"):
        raise ValueError("name a rank file as vocabulary, or set TOKENIZER_DIR to the folder with byte_bpe_50k.tiktoken")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    return pack_documents(read_table(spark, folder, "documents"), ranks)
