"""Near-duplicate documents by SimHash fingerprints and anchor points.

Two fingerprints that differ in at most ``d`` bits are found without comparing all pairs.
The 64 bits are cut into ``d // 2 + 1`` parts, so that one part differs in one bit at most.
On every part the code words of a Hamming code serve as anchors: each value lies within one
bit of exactly one anchor, its home (covering radius 1). A fingerprint is copied to every
anchor within covering radius plus that one bit, so any partner meets it at the partner's
home. Fingerprints are compared only where they meet, over all 64 bits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.llm.common import KEY, documents, keyed, merge_join, save, slices
from chargewise.llm.components import connected_components

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text: bit b is set if over half of the shingle hashes have it.
    ASCII letters are lower-cased; a text shorter than a shingle is one; no words give 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*[words[i:] for i in range(shingle)])) if len(words) >= shingle else [b" ".join(words)]
    n = max(1, len(words) - shingle + 1)
    bits = np.unpackbits(np.fromiter(map(_hash, grams), np.dtype("<u8"), n).view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    return int(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > n, bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        marks = pa.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], pa.int64())
        rest = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in rest], marks], [*rest, "fingerprint"])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, the row key and the fingerprint, as a signed long, of every document."""
    rows = keyed(docs).select("doc_id", *KEY, F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(
        lambda batches: _fingerprints(batches, shingle), "doc_id long, row_id long, row_hash long, fingerprint long"
    )


def _anchors(values: np.ndarray, bits: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Home anchor of each ``bits`` wide value, and all other anchors that a value within
    one bit may have as home. The Hamming code spans the lower 2^r - 1 bits; the bits above
    are part of the anchor as they are. Entries that do not exist repeat the home."""
    one = np.uint64(1)
    span = (1 << ((bits + 1).bit_length() - 1)) - 1
    syndrome = np.zeros(len(values), np.uint64)
    for i in range(1, span + 1):
        syndrome ^= ((values >> np.uint64(i - 1)) & one) * np.uint64(i)
    flip = lambda x, at: np.where(at > 0, x ^ (one << (np.maximum(at, one) - one)), x)
    home = flip(values, syndrome)
    near = []
    for i in range(1, span + 1):
        at, other = np.uint64(i), syndrome ^ np.uint64(i)
        near.append(np.where(other > at, flip(flip(values, np.full_like(values, at)), other), home))
    near += [home ^ (one << np.uint64(i)) for i in range(span, bits)]
    return home, near


def _meeting_points(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Rows (part, anchor, at_home, fingerprint)."""
    edges = [64 * p // parts for p in range(parts + 1)]
    for batch in batches:
        if not batch.num_rows:
            continue
        marks = batch.column("fingerprint").to_numpy(zero_copy_only=False)
        for p, (low, high) in enumerate(zip(edges, edges[1:])):
            width = high - low
            values = (marks.view(np.uint64) >> np.uint64(low)) & np.uint64((1 << width) - 1)
            home, near = _anchors(values, width)
            for k, anchor in enumerate([home, *near]):
                new = np.ones(len(marks), bool) if k == 0 else anchor != home
                n = int(new.sum())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, p, np.int32)),
                        pa.array(anchor[new].view(np.int64)),
                        pa.array(np.full(n, k == 0)),
                        pa.array(marks[new]),
                    ],
                    ["part", "anchor", "at_home", "fingerprint"],
                )


def near_fingerprints(marks: DataFrame, max_bits: int = 3) -> DataFrame:
    """All pairs ``a < b`` of different values of ``fingerprint`` that differ in at most
    ``max_bits`` bits."""
    spots = marks.select("fingerprint").distinct().mapInArrow(
        lambda batches: _meeting_points(batches, max_bits // 2 + 1),
        "part int, anchor long, at_home boolean, fingerprint long",
    )
    home = spots.where("at_home").select("part", "anchor", F.col("fingerprint").alias("a"))
    visiting = spots.select("part", "anchor", F.col("fingerprint").alias("b"))
    return (
        merge_join(home, visiting, ["part", "anchor"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, the row key, ``fingerprint``, ``root``, the fingerprint that names the
    component, and ``component_id``: the smallest id among the documents that a chain of
    links reaches, the document itself included.

    Equal fingerprints are one node, so thousands of copies cost as much as one. Null and
    empty texts have fingerprint 0 and are linked like any other. A null id is reached like
    the others but never the smallest; a component of null ids only has a null id. Only
    ``root`` tells components apart if ids are null or shared by unrelated documents."""
    rows = save(fingerprints(docs, shingle), "fingerprints")
    groups = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_fingerprints(rows, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = merge_join(groups, roots, "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    named = merge_join(linked.select("fingerprint", "root"), smallest, "root")
    return merge_join(rows, named, "fingerprint").select("doc_id", *KEY, "fingerprint", "root", "component_id")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint, in hex, and near-duplicate group of every document."""
    return near_duplicates(documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns.
    Of repeated rows one stays."""
    found = near_duplicates(docs, shingle, max_bits)
    chosen = found.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), *KEY)).alias("k"))
    rows = keyed(docs, whole_row=True).select(*KEY, "row")
    return (
        merge_join(rows, chosen.select("k.row_id", "k.row_hash"), KEY, "left_semi")
        .dropDuplicates(KEY)
        .select("row.*")
    )
