"""Packing of documents into the fewest sequences by a configuration linear program.

A configuration is a choice of pieces that share a sequence. How often each is used follows
from the number of pieces of every length alone, so the program is solved once, over at most
one number per length, whatever the number of documents:

1. *Prices.* Every length has a price, its share of a sequence, that shrinks by a constant
   factor with each part of its pieces that is placed (multiplicative weights).
2. *Pricing.* A knapsack over all capacities gives, for each length, the dearest configuration
   that holds it. These are used in proportion to the pieces still waiting.
3. *Rounding.* Configurations are used whole, the broken parts carried on to the next ones.
   What is left has the same mix of lengths and is solved again; best fit places the last few.

Every piece then finds its place from its length and its number among the pieces of that
length. Nothing is sorted, and texts and tokens are not shuffled."""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chargewise.llm.bpe import byte_letters, vocabulary
from chargewise.llm.common import documents, save, slices

#: Id that ends each document.
SEPARATOR = 2
#: Rounds of prices, and how fast a price falls with the share of its pieces that is placed.
ROUNDS, RATE = 100, 1.0
#: Share of the pieces that one program places; the rest keeps its mix of lengths.
SHARE = 0.8
#: Fewer pieces than this are placed by best fit.
FEW = 3000

Configuration = tuple[int, ...]

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, task int, nth long"


def _dearest(prices: np.ndarray, window: int) -> np.ndarray:
    """For each capacity, the last length of the dearest choice that fits; 0 if it is the
    choice of the capacity below. ``prices`` holds one price per length, below 0 if there is none."""
    best, last = np.zeros(window + 1), np.zeros(window + 1, np.int64)
    for room in range(1, window + 1):
        values = best[room - 1 :: -1] + prices[1 : room + 1]
        n = int(values.argmax())
        if values[n] > best[room - 1]:
            best[room], last[room] = values[n], n + 1
        else:
            best[room] = best[room - 1]
    return last


def _holding(lengths: np.ndarray, last: np.ndarray, window: int) -> np.ndarray:
    """One row per length: it, and the dearest choice for the room beside it, then zeros."""
    used = np.maximum.accumulate(np.where(last > 0, np.arange(window + 1), 0))
    room, columns = used[window - lengths], [lengths]
    while room.any():
        columns.append(last[room])
        room = used[room - last[room]]
    return np.stack(columns, axis=1)


def solve_program(counts: np.ndarray, window: int) -> dict[Configuration, float]:
    """How often to use each configuration. ``counts[n]`` is the number of pieces of length n;
    about ``SHARE`` of those of every length are placed, and never more than there are."""
    lengths = np.flatnonzero(counts)
    many = counts[lengths].astype(float)
    at = np.zeros(window + 1, np.int64)
    at[lengths] = np.arange(len(lengths))
    placed, used = np.zeros(len(lengths)), Counter()
    for step in range(ROUNDS):
        waiting = many * np.maximum(SHARE * min(1, (step + 1) / (0.9 * ROUNDS)) - placed, 0)
        prices = np.full(window + 1, -1.0)
        open_ = waiting > 1e-9 * many
        prices[lengths[open_]] = (lengths / window * np.exp(-RATE * placed))[open_]
        rows = _holding(lengths[open_], _dearest(prices, window), window)
        if not len(rows):
            continue
        real, column = rows > 0, at[rows]
        amount = waiting[open_]
        for _ in range(3):
            needed = np.bincount(column[real], np.repeat(amount, real.sum(axis=1)), minlength=len(lengths))
            amount = amount * np.where(real, np.minimum(1, waiting / np.maximum(needed, 1e-300))[column], 1).min(axis=1)
        placed += np.bincount(column[real], np.repeat(amount, real.sum(axis=1)), minlength=len(lengths)) / many
        for row, n in zip(rows.tolist(), amount.tolist()):
            used[tuple(sorted(filter(None, row), reverse=True))] += n
    return used


def best_fit(counts: np.ndarray, window: int) -> Counter[Configuration]:
    """Longest pieces first, each into the fullest sequence that has room."""
    spaces: list[list[Configuration]] = [[] for _ in range(window + 1)]
    free = np.zeros(window + 1, bool)
    for n in np.flatnonzero(counts)[::-1].tolist():
        for _ in range(int(counts[n])):
            room = n + int(free[n:].argmax())
            held = spaces[room].pop() if free[room] else ()
            free[room] = bool(spaces[room])
            room = (room if held else window) - n
            spaces[room].append((*held, n))
            free[room] = True
    return Counter(held for rooms in spaces for held in rooms)


def plan_sequences(counts: np.ndarray, window: int) -> Counter[Configuration]:
    """Configurations that hold every piece exactly once, and how often each is used."""
    whole = int(counts[window])
    left = np.r_[counts[:window], 0].astype(np.int64)
    plan, placed = Counter({(window,): whole} if whole else {}), 1
    while placed and left.sum():
        placed, carried = 0, 0.0
        for held, amount in sorted(solve_program(left, window).items(), reverse=True):
            carried += amount
            if carried < 1:
                continue
            own = Counter(held)
            times = min(int(carried), *(int(left[n]) // k for n, k in own.items()))
            carried -= int(carried)
            if times:
                for n, k in own.items():
                    left[n] -= k * times
                plan[held] += times
                placed += times
        if left.sum() < FEW:
            break
    return plan + best_fit(left, window)


class Places:
    """Where each piece goes, by its length and its number among the pieces of that length."""

    def __init__(self, plan: Counter[Configuration]):
        rows, sequence = [], 0
        taken: Counter[int] = Counter()
        for held, times in plan.items():
            offset = 0
            for n in held:
                rows.append((n << 44 | taken[n], sequence - taken[n], offset))
                taken[n] += times
                offset += n
            sequence += times
        rows.sort()
        self.first, self.shift, self.offset = np.array(rows, np.int64).reshape(-1, 3).T.copy()

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        at = np.searchsorted(self.first, length << 44 | number, side="right") - 1
        return number + self.shift[at], self.offset[at]


class ByteEncoder:
    """Encodes as the tokenizers library does with a byte-level BPE file, without special
    tokens around a text, truncation and padding."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            tokens: dict[str, int] = json.load(f)["model"]["vocab"]
        self.library = Tokenizer.from_file(path)
        self.library.no_padding()
        self.library.no_truncation()
        special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        value = {letter: b for b, letter in byte_letters().items()}
        ranks = {bytes(value[c] for c in t): i for t, i in tokens.items() if t not in special}
        self.fast = tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str | None) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text or "", allowed_special="all")
        except ValueError:  # its pattern gives up on very long runs of white space
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    """The encoder of a vocabulary file, made once per Python worker."""
    return ByteEncoder(path)


def default_byte_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _pieces(batches: Iterator[pa.RecordBatch], name: str, window: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    """The pieces of each document, numbered per length within the task."""
    encoder, task = byte_encoder(SparkFiles.get(name)), TaskContext.get().partitionId()
    seen = [0] * (window + 1)
    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]
        + [("ids_crc32", pa.int64()), ("ids", pa.binary()), ("task", pa.int32()), ("nth", pa.int64())]
    )
    for batch in slices(batches, "text"):
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = np.append(encoder.encode(text.as_py()), np.uint32(SEPARATOR)).astype("<u4")
            cuts = [0, *range(len(ids) % window or window, len(ids) + 1, window)]
            for piece, (start, end) in enumerate(zip(cuts, islice(cuts, 1, None))):
                raw, n = ids[start:end].tobytes(), end - start
                rows.append((doc_id, piece, start, n, zlib.crc32(raw), raw if with_ids else None, task, seen[n]))
                seen[n] += 1
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def pack_into_fewest(docs: DataFrame, vocabulary_path: str, window: int = 1024, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: ``piece`` (from 0), its place in the document
    (``start``, ``length``) and in a sequence (``sequence_id``, ``offset``), and its ``ids``
    (little-endian unsigned 32-bit integers) with their CRC-32.

    Only documents longer than ``window`` are cut; all their pieces but the first are whole
    windows. A null or empty text is the separator alone; null ids and repeated rows are
    packed like others, and other columns play no part. An empty table gives no rows."""
    name = vocabulary(docs.sparkSession, vocabulary_path)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = save(texts.mapInArrow(lambda batches: _pieces(batches, name, window, with_ids), _PIECE), "pieces")
    sizes = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(window + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        counts[row["length"]] = row["n"]
    places = docs.sparkSession.sparkContext.broadcast(Places(plan_sequences(counts, window)))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places.value.find(*(batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "number")))
            rest = [c for c in batch.schema.names if c != "number"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in rest], *map(pa.array, found)], [*rest, "sequence_id", "offset"]
            )

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "ids", (F.col("nth") + F.col("before")).alias("number")
    )
    kept = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    return numbered.mapInArrow(placed, f"{kept}, sequence_id long, offset long")


def fewest_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies among as few sequences of 1024 tokens as possible."""
    return pack_into_fewest(documents(spark, data_dir), default_byte_vocabulary(), with_ids=False).drop("ids")
