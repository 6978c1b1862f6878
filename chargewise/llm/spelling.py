"""Grouping of spelling variants with a dictionary of trie-node pairs.

Words that differ in one letter share a beginning and an end. Every beginning is a node of a
trie, every end a node of a trie of the reversed words, and both tries' nodes are numbers. A
word is listed under the pair of nodes around each of its letters, which skips that letter,
and around each gap between letters. Then

* two words that skip a letter under the same pair differ in exactly that letter, and
* a word that skips a letter where another has a gap is that word with one letter more.

A node's number follows from the letters on its path, so tasks number both tries alike without
sharing them. A pair is shared by one word per letter of the alphabet at most, so no group
grows with the dictionary, and near words are counted and ranked without listing pairs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargewise.llm.common import save, slices

#: Letters of words, once A-Z are lower case.
LETTERS = "a-zÀ-ÿ"
#: Distinct words that a task counts before it passes them on.
HELD = 200_000
#: How many times as frequent as a variant its usual form is.
FACTOR = 5


def count_words(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of at least ``least_length``
    letters that occur ``least_count`` times. Only A-Z are lower-cased. Null texts have none."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A run shorter than this has no match, and a longer one is matched as a whole.
        words, found = re.compile(f"[{LETTERS}]{{{least_length},}}"), Counter()

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in slices(batches, "text"):
            for text in batch.column("text"):
                found.update(words.findall((text.as_py() or b"").lower().decode()))
            if len(found) > HELD:
                yield table()
                found.clear()
        if found:
            yield table()

    texts = docs.select(F.col("text").cast("string").cast("binary").alias("text"))
    totals = texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return totals.where(F.col("n") >= least_count)


def _numbers(points: np.ndarray, depth: np.ndarray, seed: int) -> np.ndarray:
    """A random-looking 64-bit number for each letter at each depth of a trie."""
    x = (points.astype(np.uint64) << np.uint64(40)) + depth.astype(np.uint64) * np.uint64(2) + np.uint64(seed)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor) + np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(31))


def _node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word under the node pairs around its letters (``skips``) and gaps."""
    for batch in slices(batches, "word", 200_000):
        words = batch.column("word").to_pylist()
        size = np.array([len(w) for w in words], np.int64)
        start = np.cumsum(size) - size
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        word = np.repeat(np.arange(len(words)), size)
        place = np.arange(len(points)) - start[word]
        # A node is the sum of the numbers on its path, from the root of its trie.
        along = np.r_[np.uint64(0), np.cumsum(_numbers(points, place, 0))]
        back = np.r_[np.uint64(0), np.cumsum(_numbers(points, size[word] - 1 - place, 1))]
        prefix = lambda w, i: along[start[w] + i] - along[start[w]]
        suffix = lambda w, i: back[start[w] + size[w]] - back[start[w] + i]
        gap_word = np.repeat(np.arange(len(words)), size + 1)
        gap = np.arange(len(gap_word)) - (start + np.arange(len(words)))[gap_word]
        # Skipping any letter of a run of equal ones gives the same word; the first one counts.
        first = (place == 0) | (points != np.r_[np.uint32(0), points[:-1]])
        owner = pa.array(np.r_[word, gap_word])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id").take(owner),
                batch.column("n").take(owner),
                pa.array(np.r_[prefix(word, place), prefix(gap_word, gap)].view(np.int64)),
                pa.array(np.r_[suffix(word, place + 1), suffix(gap_word, gap)].view(np.int64)),
                pa.array(np.r_[np.ones(len(word), bool), np.zeros(len(gap_word), bool)]),
                pa.array(np.r_[first, np.zeros(len(gap_word), bool)]),
            ],
            ["id", "n", "prefix", "suffix", "skips", "first"],
        )


def _near_words(words: DataFrame) -> DataFrame:
    """``id``, ``n_near`` and ``best``, the most frequent near word as (n, -id), of each word that
    has any. ``words`` has ``id``, in the order of the words, ``word`` and ``n``."""
    pairs = words.mapInArrow(_node_pairs, "id long, n long, prefix long, suffix long, skips boolean, first boolean")
    group = Window.partitionBy("prefix", "suffix")
    ranked = group.orderBy(F.desc("skips"), F.desc("n"), "id")
    own = F.struct("n", (-F.col("id")).alias("id"))
    seen = pairs.select(
        "id", "skips", "first",
        F.count_if("skips").over(group).alias("skipping"),
        F.count_if("first").over(group).alias("longer"),
        F.max(F.when(F.col("first"), own)).over(group).alias("best_longer"),
        F.max(F.when(~F.col("skips"), own)).over(group).alias("shorter"),
        F.when(F.row_number().over(ranked) == 1, F.lead(F.when(F.col("skips"), own)).over(ranked))
        .otherwise(F.first(own).over(ranked)).alias("best_replaced"),
    )
    shorter = F.when(F.col("first"), F.col("shorter"))
    near = seen.select(
        "id",
        F.when(F.col("skips"), F.col("skipping") - 1 + shorter.isNotNull().cast("long")).otherwise(F.col("longer")).alias("n_near"),
        F.when(F.col("skips"), F.greatest("best_replaced", shorter)).otherwise(F.col("best_longer")).alias("best"),
    )
    return near.where("n_near > 0").groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``id`` and ``root``, the end of the chain of forms that starts at each id. Every round
    doubles the steps taken, and frequencies grow by ``FACTOR`` a step, so few are needed."""
    ahead = save(forms.select("id", F.col("form").alias("root")), "forms")
    while True:
        further = ahead.select(F.col("id").alias("root"), F.col("root").alias("next"))
        moved = save(ahead.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"), "next"), "forms")
        ahead = moved.select("id", "root")
        if moved.where("next is not null").isEmpty():
            return ahead


def group_variants(words: DataFrame) -> DataFrame:
    """Every row of ``words`` (``word`` and ``n``, each word once) with ``n_near``, the words that
    differ by one inserted, deleted or replaced letter; ``form``, the most frequent of them (the
    first in code-point order, if several are) if it is ``FACTOR`` times as frequent as the word,
    else null; ``form_n``, how often that occurs; and ``root``, where following forms ends, the
    word itself if it has none.

    Rows with a null word or count take no part; an empty table gives no rows."""
    ordered = words.where("word is not null and n is not null").select("word", F.col("n").cast("long").alias("n"))
    ordered = save(ordered.repartitionByRange("word").sortWithinPartitions("word").withColumn("id", F.monotonically_increasing_id()), "words")
    near = ordered.select("id", "n").join(_near_words(ordered), "id", "left")
    near = save(
        near.select(
            "id", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(F.col("best.n") >= FACTOR * F.col("n"), -F.col("best.id")).alias("form"),
        ),
        "near-words",
    )
    named = lambda column: ordered.select(F.col("id").alias(column), F.col("word").alias(f"{column}_word"), F.col("n").alias(f"{column}_n"))
    changed = near.where("form is not null").select("id", "form")
    changed = changed.join(_last_forms(changed), "id").join(named("form"), "form").join(named("root"), "root")
    return (
        ordered.join(near.select("id", "n_near"), "id")
        .join(changed.select("id", "form_word", "form_n", "root_word"), "id", "left")
        .select("word", "n", "n_near", F.col("form_word").alias("form"), "form_n", F.coalesce("root_word", "word").alias("root"))
    )
