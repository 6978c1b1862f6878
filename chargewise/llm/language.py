"""Language identification with bit-sliced Bloom filters of letter trigrams.

Position p of the table holds one bit per language: bit l is position p of the Bloom filter
of language l. One lookup, the AND of a trigram's positions, so gives every language that
has the trigram. A text's share of hits per language, corrected for the false positives
that the filling of its filter leads to expect, decides."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.llm.common import documents, slices

#: About as many labelled documents per language are learned from; more change little.
SAMPLE = 5_000
#: A language has a trigram that is at least this fraction as frequent as where it is most frequent.
SHARE = 0.5
#: Label of texts without a letter.
UNKNOWN = "und"

_MIXERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str | None) -> np.ndarray:
    """Codes of three neighbouring letters of the lower-cased text, case and accents told
    apart; a run of anything else counts as one blank, as do the ends of the text."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    letter = _letters()[points]
    if not letter.any():
        return np.zeros(0, np.uint64)
    x = np.where(letter, points, 0)[letter | np.r_[False, letter[:-1]]]
    x = np.r_[np.uint64(0), x, np.zeros(int(letter[-1]), np.uint64)]
    return (x[:-2] << np.uint64(42)) | (x[1:-1] << np.uint64(21)) | x[2:]


def _positions(grams: np.ndarray, size: int) -> list[np.ndarray]:
    shift = np.uint64(64 - (size.bit_length() - 1))
    return [((grams ^ (grams >> np.uint64(32))) * np.uint64(m)) >> shift for m in _MIXERS]


@dataclass
class LanguageFilters:
    """``table[w, p]`` holds bit l % 64 of language l = 64 w + l % 64 at position p."""

    languages: list[str]
    table: np.ndarray
    false_hits: np.ndarray

    @classmethod
    def build(cls, members: list[tuple[str, np.ndarray]]) -> LanguageFilters:
        """From the trigrams of each language; the most frequent language first."""
        most = max((len(g) for _, g in members), default=1)
        size = 1 << max(10, (12 * most).bit_length())
        table = np.zeros((max(1, -(-len(members) // 64)), size), np.uint64)
        false_hits = np.zeros(len(members))
        for i, (_, grams) in enumerate(members):
            bit = np.uint64(1 << (i % 64))
            for p in _positions(grams, size):
                table[i // 64, p] |= bit
            false_hits[i] = np.mean((table[i // 64] & bit) != 0) ** len(_MIXERS)
        return cls([name for name, _ in members], table, false_hits)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of trigrams, 0 to 1. Without any hit it is the most
        frequent language, with share 0."""
        grams = trigrams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        first, second = _positions(grams, self.table.shape[1])
        found = self.table[:, first] & self.table[:, second]
        hits = np.array([np.count_nonzero(found[i // 64] & np.uint64(1 << (i % 64))) for i in range(len(self.languages))])
        shares = np.clip((hits / len(grams) - self.false_hits) / (1 - self.false_hits), 0, 1)
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        labels = np.array(batch.column("lang").to_pylist(), object)
        texts = np.array(batch.column("text").to_pylist(), object)
        for label in sorted(set(labels)):
            grams, n = np.unique(np.concatenate([trigrams(t) for t in texts[labels == label]]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)], ["lang", "gram", "n"]
            )


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageFilters:
    """Filters for every value of ``lang``. About ``sample`` documents per language, picked by
    a hash of their id, are read; rows with a null label, text or id are not."""
    rows = labelled.where("lang is not null and doc_id is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters.build([])
    odds = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    picked = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < odds[F.col("lang")] * 1_000_000)
    counts = picked.select("lang", "text").mapInArrow(_counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = counts.toPandas()  # trigrams of a bounded sample
    found["share"] = found["n"] / found.groupby("lang")["n"].transform("sum")
    own = found[found["share"] >= SHARE * found.groupby("gram")["share"].transform("max")]
    order = sorted(sizes, key=lambda x: (-sizes[x], x))
    return LanguageFilters.build([(lang, own.loc[own["lang"] == lang, "gram"].to_numpy(np.int64).view(np.uint64)) for lang in order])


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row, from the whole text alone.
    Null texts and texts without a letter are ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [shared.value.predict(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(predicted, "doc_id long, lang_pred string, score double")


def held_out() -> Column:
    """A fifth of the documents, by id, that is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of those not held out."""
    docs = documents(spark, data_dir)
    filters = learn_languages(docs.where(~held_out()))
    return identify_languages(docs, filters).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
