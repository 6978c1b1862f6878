"""Removal of repeated runs of lines with a suffix array over line numbers.

Lines that hold a word become numbers, and prefix doubling ranks the suffixes of every
document by their first 1, 2, 4, 8 ... lines. Suffixes without an equal at some length leave
the next rounds, so these get smaller. The ranks then give the intervals of suffixes with the
same longest common prefix: going back from the longest rank to single lines, each interval is
split by the lines that follow its prefix. The deepest interval that holds an earlier suffix
tells how many lines from a place on came before. Runs that no other run covers are maximal,
and all their copies but the first, in order of document id and line, are deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewise.llm.common import KEY, documents, keyed, merge_join, save

#: A line that holds a word.
_FULL = r"[^\x20\x09-\x0D]"


def _place() -> Column:
    return F.struct(*KEY, "pos")


def _ranked(suffixes: DataFrame, by: list[str]) -> DataFrame:
    """Rank suffixes by the given columns, in sorted order, and drop those without an equal.
    ``first`` is the earliest place where the same lines start."""
    groups = suffixes.groupBy(*by).agg(F.count("*").alias("n"), F.min(_place()).alias("first")).where("n > 1").drop("n")
    ranks = save(
        groups.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("place", F.monotonically_increasing_id()),
        "ranks",
    )
    return merge_join(suffixes.select(*KEY, "pos", *by), ranks, by).select(*KEY, "pos", F.col("place").alias("rank"), "first")


def _levels(docs: DataFrame) -> list[DataFrame]:
    """The ranks by 1, 2, 4 ... lines of all suffixes that have an equal at that length."""
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(_FULL))
    hashes = F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("h1"), F.xxhash64(F.lit(1), x).alias("h2")))
    suffixes = keyed(docs).where("text is not null").select(*KEY, F.posexplode(hashes).alias("pos", "x")).select(*KEY, "pos", "x.*")
    # Repeated rows share their places; one of each is enough from here on.
    level = save(_ranked(suffixes, ["h1", "h2"]).dropDuplicates([*KEY, "pos"]), "suffixes")
    levels = []
    while not level.isEmpty():
        levels.append(level)
        length = 2 ** (len(levels) - 1)
        ahead = Window.partitionBy(*KEY).orderBy("pos").rangeBetween(length, length)
        doubled = level.select(*KEY, "pos", "rank", F.max("rank").over(ahead).alias("next"))
        level = save(_ranked(doubled.where("next is not null"), ["rank", "next"]), "suffixes")
    return levels


def _split(members: DataFrame, level: DataFrame, length: int) -> DataFrame:
    """Split intervals by the ``length`` lines after their common prefix.

    Suffixes that agree in these form an interval of their own. Its first suffix also stays
    behind, to stand for all of them: so the rows never exceed a small multiple of the
    suffixes, however often an interval is split."""
    following = level.select(*KEY, F.col("pos").alias("after"), F.col("rank").alias("next"))
    by = ["first", "length", "next"]
    members = members.withColumn("after", F.col("pos") + F.col("length"))
    looked = save(merge_join(members, following, [*KEY, "after"], "left").drop("after"), "intervals")
    deeper = looked.where("next is not null").groupBy(*by).agg(F.count("*").alias("n"), F.min(_place()).alias("head")).where("n > 1").drop("n")
    stays = F.when(F.col("head").isNull() | (F.col("head") == _place()), F.struct("first", "length"))
    moves = F.when(F.col("head").isNotNull(), F.struct(F.col("head").alias("first"), (F.col("length") + length).alias("length")))
    return (
        merge_join(looked, deeper, by, "left")
        .select(*KEY, "pos", F.explode(F.array_compact(F.array(stays, moves))).alias("x"))
        .select(*KEY, "pos", "x.*")
    )


def earlier_runs(docs: DataFrame) -> DataFrame:
    """For every line with a word that came before: the row key, ``pos``, its number among
    such lines of the document, and ``length``, the most lines from there on that also
    follow each other at an earlier place."""
    levels = _levels(docs)
    members = None
    for k in reversed(range(len(levels))):
        entering = levels[k]
        if members is not None:
            members = _split(members, levels[k], 2**k)
            longer = levels[k + 1].where(F.col("first") != _place())
            entering = merge_join(entering, longer, [*KEY, "pos"], "left_anti")
        entering = entering.select(*KEY, "pos", "first", F.lit(2**k).alias("length"))
        members = entering if members is None else members.unionByName(entering)
    if members is None:
        return docs.sparkSession.createDataFrame([], "row_id long, row_hash long, pos int, length int")
    return members.where(F.col("first") != _place()).select(*KEY, "pos", "length")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """The row key, ``n_runs``, ``longest_run`` and ``runs`` of every document with a run of
    lines, of any length from one line on, that also starts at an earlier place.

    A run is maximal if the run from the line before does not cover it. ``runs`` holds for
    each of them the first line that no run before has (``start``) and the line after its
    last (``end``). Only lines with a word count, so blank lines neither form nor break a
    run. Null and empty texts have none."""
    before = Window.partitionBy(*KEY).orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("pos") + F.col("length")
    return (
        earlier_runs(docs)
        .select(*KEY, "pos", "length", end.alias("end"), F.coalesce(F.max(end).over(before), F.lit(0)).alias("reach"))
        .where("end > reach")
        .groupBy(*KEY)
        .agg(
            F.count("*").alias("n_runs"),
            F.max("length").cast("long").alias("longest_run"),
            F.collect_list(F.struct(F.greatest("pos", "reach").alias("start"), "end")).alias("runs"),
        )
    )


def delete_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every row of the input in ``row``, with ``n_lines``, ``n_removed``, the number of
    repeated runs ``n_runs``, the lines of the longest ``longest_run``, and the ``text`` that
    is left. Null texts stay null; repeated rows are changed alike."""
    numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    full = F.filter(numbers, lambda i: F.get("lines", i).rlike(_FULL))
    removed = F.flatten(F.transform("runs", lambda r: F.slice("full", r["start"] + 1, r["end"] - r["start"])))
    kept = F.transform(F.array_except(numbers, "removed"), lambda i: F.get("lines", i))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return (
        merge_join(keyed(docs, whole_row=True), repeated_runs(docs), KEY, "left")
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("full", F.when(F.col("runs").isNotNull(), full))
        .withColumn("removed", removed)
        .select(
            "doc_id",
            "row",
            count(F.size("lines")).alias("n_lines"),
            count(F.size("removed")).alias("n_removed"),
            count(F.col("n_runs")).alias("n_runs"),
            count(F.col("longest_run")).alias("longest_run"),
            F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        )
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its repeated runs of lines."""
    return delete_repeated_lines(documents(spark, data_dir)).select("doc_id", "n_lines", "n_removed", "n_runs", "longest_run", "text")
