"""Sharding by vector bin packing: bytes, tokens and rows of the shards are balanced jointly.

Equal texts form a group and stay together, unless they exceed a whole shard. Groups are hashed
into a fixed number of bundles, so the plan that the driver makes is bounded for any corpus. A
group too large for a bundle gets bundles of its own, by document id, so that no task numbers
all its rows; they are placed as one if they fit into a shard. Each bundle or such group,
largest first, goes to the shard whose remaining capacity has the highest dot product with its
vector. Exchanges of single bundles then even out the bytes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from chargewise.llm.common import documents, save, split_words

#: Bundles per shard.
BUNDLES = 400
#: A group with more than this share of a shard, in any measure, gets bundles of its own.
LARGEST = 1 / 100
#: Exchanges per shard, at most, that even out the bytes after all bundles are placed.
SWAPS = 10
#: What an uneven share of bytes, tokens and rows costs in an exchange.
WEIGHTS = np.array([100.0, 1.0, 1.0])

_SIZES = ["size", "tokens", "rows"]


def place(bundles: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each bundle, given one row of sizes per bundle.

    Sizes and capacities are shares of the total. The bundle with the largest share in any
    measure comes first. Only shards with room for it in all measures compete; if none has
    any, the one that it overfills least takes it."""
    share = bundles / np.maximum(bundles.sum(axis=0), 1)
    left = np.full((shards, bundles.shape[1]), 1 / shards)
    chosen = np.zeros(len(bundles), np.int64)
    for i in np.lexsort((np.arange(len(bundles)), -share.max(axis=1))):
        room = (left - share[i]).min(axis=1)
        chosen[i] = int(np.argmax(np.where(room >= 0, left @ share[i], -np.inf) if room.max() >= 0 else room))
        left[chosen[i]] -= share[i]
    return _even_out(share, left, chosen)


def _even_out(share: np.ndarray, left: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Exchange single bundles between the fullest and the emptiest shard in bytes, as long
    as that makes these two more even. Bytes weigh most, so rows and tokens hardly move."""
    for _ in range(SWAPS * len(left)):
        full, empty = int(np.argmin(left[:, 0])), int(np.argmax(left[:, 0]))
        ours, theirs = np.flatnonzero(chosen == full), np.flatnonzero(chosen == empty)
        if not len(ours) or not len(theirs):
            break
        moved = share[ours][:, None] - share[theirs][None]
        uneven = ((left[full] + moved) ** 2 + (left[empty] - moved) ** 2) @ WEIGHTS
        i, j = np.unravel_index(np.argmin(uneven), uneven.shape)
        if uneven[i, j] >= (left[full] ** 2 + left[empty] ** 2) @ WEIGHTS * (1 - 1e-9):
            break
        chosen[ours[i]], chosen[theirs[j]] = empty, full
        left[full] += moved[i, j]
        left[empty] -= moved[i, j]
    return chosen


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``, ``shard`` and
    ``slot``, the row's number in its shard, without gaps from 0.

    A null text has no bytes. Repeated rows and null ids get slots of their own."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = save(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.size(split_words(text)).cast("long").alias("tokens"),
            F.lit(1).cast("long").alias("rows"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
        ),
        "document-sizes",
    )
    total = rows.agg(*[F.sum(c).alias(c) for c in _SIZES]).first()
    if not total["rows"]:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    # At most len(_SIZES) * shards / LARGEST groups exceed the share, whatever the corpus.
    parts = F.greatest(*[F.ceil(F.col(c) * shards / (LARGEST * max(1, total[c]))) for c in _SIZES])
    large = rows.groupBy("group").agg(*[F.sum(c).alias(c) for c in _SIZES]).select("group", parts.alias("parts")).where("parts > 1")
    bundled = rows.join(F.broadcast(large), "group", "left").select(
        *rows.columns,
        F.when(F.col("parts").isNull(), F.pmod("group", F.lit(shards * BUNDLES)))
        .otherwise(F.xxhash64("group", F.pmod(F.xxhash64("doc_id"), "parts")))
        .alias("bundle"),
        F.when(F.col("parts") <= round(1 / LARGEST), F.col("group")).alias("whole"),
    )
    sizes = [F.sum(c).alias(c) for c in _SIZES]
    sums = bundled.groupBy("bundle").agg(*sizes, F.coalesce(F.min("whole"), "bundle").alias("unit")).orderBy("bundle").toPandas()
    units = sums.groupby("unit")[_SIZES].sum()
    sums["shard"] = sums["unit"].map(dict(zip(units.index, place(units.to_numpy(float), shards))))
    sums["first"] = sums.groupby("shard")["rows"].cumsum() - sums["rows"]
    plan = docs.sparkSession.createDataFrame(sums[["bundle", "shard", "first"]])
    order = Window.partitionBy("bundle").orderBy("doc_id", "text_crc32")
    return bundled.join(F.broadcast(plan), "bundle").select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("first") + F.row_number().over(order) - 1).alias("slot")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in 40 shards of nearly equal size."""
    return shard_documents(documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
