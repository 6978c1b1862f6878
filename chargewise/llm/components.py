"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.llm.common import merge_join, save


def _signature(links: DataFrame) -> tuple:
    """Count and order-free checksum of a table of links."""
    return tuple(
        links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for every node with a link; ``root`` is the smallest node of
    its component. ``links`` has long columns ``a`` and ``b``; direction, repeats and loops
    do not matter, rows with a null play no part.

    Alternates two steps until nothing changes: link the larger neighbours of every node to
    its smallest one, then the smaller neighbours. Both are an aggregation and a join, so a
    node with very many links is never held by one task, and paths halve in each round."""
    links = save(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _signature(links)
    while before[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = merge_join(both.where("b > a"), least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = merge_join(larger, least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = save(smaller.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        after = _signature(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
