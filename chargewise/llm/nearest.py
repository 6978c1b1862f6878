"""Exact top-k search by inner product with a vector-approximation file.

Every vector is kept twice: exactly, and as its cell in a grid, one byte per component. Cells
bound every score from above and below, so the search takes two passes:

1. Blocks of queries scan all cells, a block at a time, and remember for each query the k-th
   best lower bound so far. What is left in the end are the vectors that may still beat it.
2. Only these are fetched exactly, and their scores decide.

A task holds one block of queries and one of cells, whatever the number of vectors, and no
exact vector is sent to all blocks of queries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewise.llm.common import save
from chargewise.sources.tables import read_table

#: Vectors whose cells form a block, and queries in a block.
VECTORS, QUERIES = 8192, 512
#: Cells per component, over the range of a block.
CELLS = 256
#: Candidates that a block of queries holds before it drops those that are beaten.
HELD = 2_000_000


def _arrays(table: pa.Table) -> tuple[bytes, np.ndarray]:
    vectors = table.column("vector").combine_chunks()
    return table.column("vec_id").to_numpy().tobytes(), vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _row(table: pa.Table, keys: list[str], **values: bytes) -> pa.Table:
    """One row for a whole block."""
    return pa.table({k: table.column(k).slice(0, 1) for k in keys} | {k: pa.array([v], pa.binary()) for k, v in values.items()})


def _cells(table: pa.Table) -> pa.Table:
    """A block of vectors as grid cells."""
    ids, vectors = _arrays(table)
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    step = np.maximum((high - low) / (CELLS - 1), 1e-9)
    cells = np.rint((vectors - low) / step).astype(np.uint8)
    return _row(table, ["width"], ids=ids, low=low.tobytes(), step=step.tobytes(), cells=cells.tobytes())


def _asked(table: pa.Table) -> pa.Table:
    ids, vectors = _arrays(table)
    return _row(table, ["width", "q"], asked=ids, queries=vectors.tobytes())


def _scan(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The pairs of a block of queries and all vectors that may be among the ``k`` best."""
    floor, found, held = None, [], 0

    def near() -> list[tuple[np.ndarray, ...]]:
        query, vec_id, upper = (np.concatenate(c) for c in zip(*found))
        keep = upper >= floor[query, 0]
        return [(query[keep], vec_id[keep], upper[keep])]

    for batch in batches:
        for row in batch.to_pylist():
            own, ids = np.frombuffer(row["asked"], np.int64), np.frombuffer(row["ids"], np.int64)
            queries = np.frombuffer(row["queries"]).reshape(len(own), -1)
            low, step = np.frombuffer(row["low"]), np.frombuffer(row["step"])
            vectors = low + np.frombuffer(row["cells"], np.uint8).reshape(len(ids), -1) * step
            middle = queries @ vectors.T
            # Half a cell to either side, and what rounding may add.
            slack = np.abs(queries) @ (step / 2 + 1e-12 * np.abs(vectors).max(axis=0)) + 1e-6
            middle[own[:, None] == ids[None, :]] = -np.inf
            if floor is None:
                floor = np.full((len(own), k), -np.inf)
            n = min(k, len(ids))
            best = np.partition(middle, len(ids) - n, axis=1)[:, len(ids) - n :] - slack[:, None]
            floor = np.partition(np.hstack([floor, best]), n, axis=1)[:, n:]  # the k best, the least of them first
            query, at = np.nonzero(middle + slack[:, None] >= np.maximum(floor[:, :1], -1e300))
            found.append((query, ids[at], middle[query, at] + slack[query]))
            held += len(query)
            if held > HELD:
                found = near()
                held = len(found[0][0])
    if found:
        query, vec_id, _ = near()[0]
        yield pa.RecordBatch.from_arrays([pa.array(own[query]), pa.array(vec_id)], ["query_id", "vec_id"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, block: int = VECTORS, query_block: int = QUERIES) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` vectors with the
    highest inner product with each query, except for those with its own id; ties go to the
    smaller id. Both tables have ``vec_id`` and ``vector``, whole numbers as doubles.

    Only vectors of equal length are compared. Rows with a null id or vector, or an empty one,
    take no part; repeated rows count once. An id with several vectors stands for all of them,
    as a query too. Scores are exact below 2^53."""
    usable = lambda df: df.select("vec_id", "vector", F.size("vector").alias("width")).where("vec_id is not null and width > 0").distinct()
    # Of equal vectors, those with the smallest ids come first for every query, its own left out.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    vectors = save(usable(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    queries = save(usable(queries), "queries")
    v, q = (max(1, -(-df.count() // size)) for df, size in ((vectors, block), (queries, query_block)))
    dealt = lambda df, name, n: df.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(n)))
    cells = save(
        dealt(vectors, "v", v).groupBy("width", "v").applyInArrow(_cells, "width int, ids binary, low binary, step binary, cells binary"), "cells"
    )
    asked = dealt(queries, "q", q).groupBy("width", "q").applyInArrow(_asked, "width int, q long, asked binary, queries binary")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _scan(batches, k)

    pairs = cells.withColumn("q", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(q - 1).cast("long")))).join(asked, ["width", "q"])
    near = save(pairs.groupBy("width", "q").applyInArrow(scan, "query_id long, vec_id long"), "near-cells").distinct()
    exact = near.join(vectors, "vec_id").join(
        queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), "width"), ["query_id", "width"]
    )
    score = F.aggregate(F.zip_with("query", "vector", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        exact.select("query_id", "vec_id", score.cast("long").alias("score"))
        .distinct()
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``: each component times 64, rounded down. Vectors that are null
    or hold a null, infinite or undefined component are left out."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double")).alias("vector"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding among all others."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"))
