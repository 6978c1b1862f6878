"""Packing of tokenized documents into training sequences by minimum bin slack.

Every document is cut into full windows and a rest. For each sequence the longest rest is
placed, then a subset-sum over the lengths of the others, one bit per reachable sum, finds
the choice that fills the window closest to its capacity. Each task packs the documents it
tokenizes, so no token leaves it and nothing is shuffled."""

from __future__ import annotations

import zlib
from bisect import insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.llm.bpe import default_vocabulary, shipped, vocabulary
from chargewise.llm.common import documents, slices

#: Id that ends each document.
SEPARATOR = 2
#: A task packs once its rests hold so many windows; more give the subset-sum more choice.
WAITING = 1000

PIECE = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)


@dataclass
class Piece:
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


def closest_fill(counts: dict[int, int], lengths: list[int], room: int) -> list[int]:
    """Lengths, from a multiset of ``counts`` over ascending ``lengths``, whose sum comes
    closest to ``room`` without exceeding it.

    Bit s of ``sums`` tells whether sum s can be reached; the bits before each item lead
    back from the best sum to the items in it."""
    sums, most, steps = 1, (1 << (room + 1)) - 1, []
    for n in reversed(lengths):
        for _ in range(min(counts[n], room // n)):
            more = (sums | sums << n) & most
            if more == sums:
                break
            steps.append((n, sums))
            sums = more
            if sums >> room:
                break
        if sums >> room:
            break
    left, chosen = sums.bit_length() - 1, []
    for n, before in reversed(steps):
        if not before >> left & 1:
            chosen.append(n)
            left -= n
    return chosen


class Packer:
    """Turns pieces of documents into sequences of ``window`` tokens."""

    def __init__(self, window: int):
        self.window = window
        self.rests: dict[int, list[Piece]] = defaultdict(list)
        self.counts: dict[int, int] = defaultdict(int)
        self.lengths: list[int] = []
        self.tokens = 0

    def _put(self, piece: Piece) -> None:
        n = len(piece.ids)
        if not self.counts[n]:
            insort(self.lengths, n)
        self.counts[n] += 1
        self.rests[n].append(piece)
        self.tokens += n

    def _take(self, n: int) -> Piece:
        self.counts[n] -= 1
        if not self.counts[n]:
            self.lengths.remove(n)
        self.tokens -= n
        return self.rests[n].pop()

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Take in a document; gives its full windows."""
        full = len(ids) // self.window * self.window
        for at in range(0, full, self.window):
            yield [Piece(doc_id, at, ids[at : at + self.window], len(ids))]
        if full < len(ids):
            self._put(Piece(doc_id, full, ids[full:].copy(), len(ids)))

    def pack(self, down_to: int) -> Iterator[list[Piece]]:
        """Full sequences, until at most ``down_to`` tokens wait. A slack that no choice
        closes is filled with the start of the longest rest that is left."""
        while self.tokens > max(down_to, self.window - 1):
            chosen = [self._take(self.lengths[-1])]
            room = self.window - len(chosen[0].ids)
            chosen += [self._take(n) for n in closest_fill(self.counts, self.lengths, room)] if room else []
            slack = self.window - sum(len(p.ids) for p in chosen)
            if slack:
                cut = self._take(self.lengths[-1])
                chosen.append(Piece(cut.doc_id, cut.start, cut.ids[:slack], cut.doc_tokens))
                self._put(Piece(cut.doc_id, cut.start + slack, cut.ids[slack:], cut.doc_tokens))
            yield chosen

    def finish(self) -> Iterator[list[Piece]]:
        """What is left, less than a window, as sequences whose lengths are powers of two."""
        yield from self.pack(0)
        while self.tokens:
            room, chosen = 1 << (self.tokens.bit_length() - 1), []
            while room:
                piece = self._take(self.lengths[-1])
                chosen.append(Piece(piece.doc_id, piece.start, piece.ids[:room], piece.doc_tokens))
                if len(piece.ids) > room:
                    self._put(Piece(piece.doc_id, piece.start + room, piece.ids[room:], piece.doc_tokens))
                room -= len(chosen[-1].ids)
            yield chosen


def _rows(sequences: list[list[Piece]], first: int, with_ids: bool) -> pa.RecordBatch:
    rows = [
        (p.doc_id, p.start, len(p.ids), zlib.crc32(raw := p.ids.tobytes()), p.doc_tokens, number, offset, raw if with_ids else None)
        for number, pieces in enumerate(sequences, first)
        for p, offset in zip(pieces, np.cumsum([0, *[len(p.ids) for p in pieces]]).tolist())
    ]
    kinds = [pa.int64()] * 7 + [pa.binary()]
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _packed(batches: Iterator[pa.RecordBatch], name: str, window: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    bpe, packer = shipped(name), Packer(window)
    number = TaskContext.get().partitionId() << 33
    for batch in slices(batches, "text"):
        done: list[list[Piece]] = []
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), bpe.encode(batch.column("text").to_pylist())):
            done.extend(packer.add(doc_id, np.append(ids, np.uint32(SEPARATOR)).astype("<u4")))
        if packer.tokens > WAITING * window:
            done.extend(packer.pack(WAITING * window // 2))
        if done:
            yield _rows(done, number, with_ids)
            number += len(done)
    if done := list(packer.finish()):
        yield _rows(done, number, with_ids)


def pack_documents(docs: DataFrame, vocabulary_path: str, window: int = 4096, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: its place in the document (``start``, ``length``) and
    in a sequence (``sequence_id``, ``offset``), and its ``ids`` (little-endian unsigned
    32-bit integers) with their CRC-32.

    All sequences have ``window`` tokens but for a few per task whose lengths are smaller
    powers of two, so nothing is padded. A null or empty text is the separator alone; null
    ids and repeated rows are packed like others."""
    name = vocabulary(docs.sparkSession, vocabulary_path)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(lambda batches: _packed(batches, name, window, with_ids), PIECE)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies among the training sequences."""
    return pack_documents(documents(spark, data_dir), default_vocabulary(), with_ids=False).drop("ids")
