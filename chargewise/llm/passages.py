"""Removal of passages that repeat across documents, with prefix-partitioned suffix trees.

A suffix is a document from some word on. A passage of ``window`` words repeats where the
suffix tree has an inner node at least that deep. No machine could hold the tree of a large
corpus, so prefixes split it into subtrees:

1. The prefix of a suffix is the ``PREFIX``-word group of least hash among its first ``window``
   words. Equal passages have equal prefixes, and neighbouring suffixes mostly share theirs, so
   they travel as one row, a run. Prefixes that only one document has hold no repeat and go.
2. Equal runs are one branch, kept once with its smallest document id, so a passage that many
   documents share never meets in one task.
3. Prefixes with several branches are packed into groups that fit into memory. A task sorts the
   suffixes of its group and reads the repeats from the nodes at least ``window`` words deep.
   A prefix with too many branches for a group is doubled in length first, which splits it.

Runs and branches are aggregated before they are shuffled."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.llm.common import KEY, documents, keyed, merge_join, save, slices, split_words

#: Words of a passage.
WINDOW = 50
#: Words of the shortest prefixes.
PREFIX = 8
#: Most branches of a prefix, and about as many as a group of subtrees has.
GROUP = 10_000
#: Bytes of text for which a group is planned.
GROUP_BYTES = 16_000_000

_RUN = "doc_id long, row_id long, row_hash long, prefix long, branch long, start int, suffixes int"
_BRANCH = "doc_id long, row_id long, row_hash long, branches long, text binary"
_FOUND = "row_id long, row_hash long, start int, suffixes int"


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two neighbours, in order."""
    x = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


def _over(values: np.ndarray, n: int, join: Callable) -> np.ndarray:
    """``join`` of ``n`` neighbours from every position on, by doubling; the last two halves overlap."""
    size = 1
    while 2 * size <= n:
        values = join(values[:-size], values[size:])
        size *= 2
    return join(values[: len(values) - (n - size)], values[n - size :]) if n > size else values


def _nodes(text: bytes | None, window: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix with ``window`` words: hash of its prefix, ``length`` words, and of all these words."""
    words = (text or b"").split()
    if len(words) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return _over(_over(hashes, length, _joined), window - length + 1, np.minimum), _over(hashes, window, _joined)


def _runs(batches: Iterator[pa.RecordBatch], window: int, length: int) -> Iterator[pa.RecordBatch]:
    """Neighbouring suffixes with one prefix, at most ``window`` of them in a row."""
    for batch in slices(batches, "text"):
        rows, parts = [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            prefix, node = _nodes(text, window, length)
            if not len(prefix):
                continue
            new = np.r_[True, prefix[1:] != prefix[:-1]]
            at = np.arange(len(prefix))
            since = at - np.maximum.accumulate(np.where(new, at, 0))
            start = np.flatnonzero(since % window == 0)  # the first and last suffix then hold all words of the run
            end = np.r_[start[1:], len(prefix)]
            size = (end - start).astype(np.int32)
            branch = _joined(_joined(node[start], node[end - 1]), size.astype(np.uint64))
            rows.append(row)
            parts.append([prefix[start].view(np.int64), branch.view(np.int64), start.astype(np.int32), size])
        if rows:
            repeat = pa.array(np.repeat(np.array(rows, np.int64), [len(p[0]) for p in parts]))
            found = [pa.array(np.concatenate(column)) for column in zip(*parts)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c).take(repeat) for c in ("doc_id", *KEY)], *found], ["doc_id", *KEY, "prefix", "branch", "start", "suffixes"]
            )


def _branches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The words of the runs listed in ``runs``, one row per run, keyed by prefix and branch."""
    for batch in slices(batches, "text"):
        found = []
        for doc_id, text, runs in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "text", "runs")]):
            words = text.split()
            for r in runs:
                piece = b" ".join(words[r["start"] : r["start"] + r["suffixes"] + window - 1])
                found.append((doc_id, r["prefix"], r["branch"], r["branches"], piece))
        kinds = [pa.int64()] * 4 + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], ["doc_id", *KEY, "branches", "text"])


def _ranks(words: np.ndarray, window: int) -> dict[int, np.ndarray]:
    """Ranks of all positions by their first 1, 2, 4 ... words, up to ``window``."""
    ranks, size = {1: words.astype(np.int64)}, 1
    while 2 * size <= window:
        last = ranks[size]
        pairs = last[:-size] * (last.max() + 1) + last[size:]
        size *= 2
        ranks[size] = np.unique(pairs, return_inverse=True)[1]
    return ranks


def _subtrees(group: pa.Table, window: int) -> pa.Table:
    """Suffixes of a group's branches that share a node, ``window`` words deep or deeper, with
    a smaller document. The tree is held as sorted suffixes and the lengths of the prefixes
    that neighbours have in common; a node is a stretch where these don't fall below its depth."""
    texts = [t.split() for t in group.column("text").to_pylist()]
    sizes = np.array([len(t) for t in texts])
    words = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy()
    ranks = _ranks(np.r_[words, np.zeros(2 * window, words.dtype)], window)
    branch = np.repeat(np.arange(len(texts)), sizes - window + 1)
    first = np.cumsum(sizes) - sizes
    start = np.arange(len(branch)) - np.repeat(np.cumsum(sizes - window + 1) - (sizes - window + 1), sizes - window + 1)
    at = first[branch] + start

    top = max(ranks)
    order = np.lexsort((ranks[top][at + window - top], ranks[top][at]))
    one, two = at[order[:-1]], at[order[1:]]
    common = np.zeros(len(one), np.int64)
    for size in sorted(ranks, reverse=True):
        common += size * (ranks[size][one + common] == ranks[size][two + common])
    opens = np.r_[True, common < window]
    doc_id = group.column("doc_id").to_numpy()[branch]
    least = np.minimum.reduceat(doc_id[order], np.flatnonzero(opens))
    found = np.sort(order[doc_id[order] > least[np.cumsum(opens) - 1]])

    new = np.flatnonzero(np.r_[True, (np.diff(found) > 1) | (np.diff(branch[found]) > 0)][: len(found)])
    key = pa.array(branch[found[new]])
    return pa.table(
        {
            **{c: group.column(c).take(key) for c in KEY},
            "start": pa.array(start[found[new]].astype(np.int32)),
            "suffixes": pa.array(np.diff(np.r_[new, len(found)]).astype(np.int32)),
        }
    )


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Cut the words that the listed suffixes cover, each with the white space behind it."""
    for batch in slices(batches, "text"):
        texts, n_words, n_removed = [], [], []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            raw = np.frombuffer(text or b"", np.uint8)
            blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
            starts = np.flatnonzero(~blank & np.r_[True, blank[:-1]]) if len(raw) else np.zeros(0, np.int64)
            n_words.append(len(starts))
            if not runs:
                texts.append(text)
                n_removed.append(0)
                continue
            edge = np.zeros(len(starts) + 1, np.int64)
            np.add.at(edge, [r["start"] for r in runs], 1)
            np.add.at(edge, [r["start"] + r["suffixes"] + window - 1 for r in runs], -1)
            gone = np.cumsum(edge[:-1]) > 0
            n_removed.append(int(gone.sum()))
            texts.append(raw[np.r_[np.ones(starts[0], bool), np.repeat(~gone, np.diff(np.r_[starts, len(raw)]))]].tobytes())
        rest = [c for c in batch.schema.names if c not in ("text", "runs")]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in rest], pa.array(texts, pa.binary()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
            [*rest, "text", "n_words", "n_removed"],
        )


def _repeats(texts: DataFrame, window: int, length: int, group: int) -> DataFrame:
    """Suffixes, as row key, start and number, whose first ``window`` words also stand in a
    text with a smaller id; found with prefixes of ``length`` words or more."""
    runs = save(texts.mapInArrow(lambda b: _runs(b, window, length), _RUN), "suffix-runs")
    # Each join reads a table on both sides, so that Spark can split the rows of a frequent key.
    shared = runs.groupBy("prefix").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    runs = save(merge_join(runs, save(shared.select("prefix"), "shared-prefixes"), "prefix"), "shared-runs")
    branches = save(runs.groupBy("prefix", "branch").agg(F.min("doc_id").alias("least")), "branches")
    sizes = save(branches.groupBy("prefix").agg(F.count("*").alias("branches")), "prefix-sizes")
    branches = save(merge_join(branches, sizes, "prefix"), "sized-branches")
    runs = save(merge_join(runs, branches, ["prefix", "branch"]), "placed-runs")

    # Later copies of a whole branch go. Its first document is compared with the other branches.
    copies = runs.where("doc_id > least").select(*KEY, "start", "suffixes")
    firsts = runs.where("branches > 1 and doc_id = least")
    listed = firsts.dropDuplicates(["prefix", "branch"]).groupBy(*KEY)
    listed = listed.agg(F.collect_list(F.struct("prefix", "branch", "branches", "start", "suffixes")).alias("runs"))
    words = save(merge_join(texts.dropDuplicates(KEY), listed, KEY).mapInArrow(lambda b: _branches(b, window), _BRANCH), "branch-words")
    held = words.agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes"), F.max("branches").alias("most")).first()
    if not held["n"]:
        return copies
    split = length < window and held["most"] > group
    groups = 1 + max(held["n"] // group, held["bytes"] // GROUP_BYTES)
    found = (
        words.where(F.col("branches") <= group if split else F.lit(True))
        .groupBy(F.pmod(F.xxhash64("row_id"), F.lit(groups)).alias("group"))
        .applyInArrow(lambda t: _subtrees(t, window), _FOUND)
    )
    if split:
        found = found.union(_repeats(words.where(F.col("branches") > group).drop("branches"), window, min(2 * length, window), group))
    found = found.toDF("prefix", "branch", "shift", "n")
    return copies.union(merge_join(firsts, found, ["prefix", "branch"]).select(*KEY, F.col("start") + F.col("shift"), "n"))


def repeated_passages(docs: DataFrame, window: int = WINDOW, group: int = GROUP) -> DataFrame:
    """The row key and ``runs``, an array of (start, suffixes): the suffixes of each document
    whose first ``window`` words also stand in a document with a smaller id.

    A null id is neither smaller nor larger than another; rows that share an id are one
    document. Texts with fewer words take no part. ``group`` bounds the branches of a prefix
    that one task compares; it does not change the result."""
    texts = keyed(docs).select("doc_id", *KEY, F.col("text").cast("binary").alias("text"))
    found = _repeats(texts, window, min(PREFIX, window), group)
    return found.groupBy(*KEY).agg(F.collect_set(F.struct("start", "suffixes")).alias("runs"))


def delete_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every row of the input in ``row``, with ``n_words``, ``n_removed`` and the ``text``
    that is left. White space between kept words stays; null texts stay null."""
    rows = keyed(docs, whole_row=True).select("doc_id", *KEY, "row", F.col("text").cast("binary").alias("text"))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return (
        merge_join(rows, repeated_passages(docs, window), KEY, "left")
        .drop(*KEY)
        .mapInArrow(lambda b: _cut(b, window), f"doc_id long, row {kinds['row']}, text binary, n_words long, n_removed long")
        .withColumn("text", F.col("text").cast("string"))
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every document and a digest of the words that are left."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return delete_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.array_join(split_words(F.col("text")), " "), 256).alias("kept_sha256")
    )
