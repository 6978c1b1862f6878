"""Helpers shared by the text operators: row keys, words, saved intermediate tables
and bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.session import fresh_path
from chargewise.sources.tables import read_table

#: Bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"

#: Two columns that name a row: its id (0 if null), and a hash of its text and of whether
#: the id is null. Rows that agree in both are copies and get the same result.
KEY = ["row_id", "row_hash"]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def keyed(docs: DataFrame, whole_row: bool = False) -> DataFrame:
    """``doc_id``, ``text`` and the key columns; with ``whole_row`` also all columns of
    the input packed in ``row``, so that none of their names can clash."""
    doc_id = F.col("doc_id").cast("long")
    cols = [
        doc_id.alias("doc_id"),
        F.col("text"),
        F.coalesce(doc_id, F.lit(0)).alias("row_id"),
        F.xxhash64(doc_id.isNull(), F.col("text")).alias("row_hash"),
    ]
    if whole_row:
        cols.append(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return docs.select(*cols)


def save(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared work folder and read it back: later steps reuse it,
    and a lost executor costs one read instead of everything before."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def merge_join(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the documents, by shuffling and sorting. Spark judges
    a table by its compressed size and would collect a much larger one in the driver."""
    return left.join(right.hint("merge"), on, how)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column, separators: str = SPACES) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``most_bytes`` of a text or binary column, so that
    Python holds the words of a few documents at a time. A longer text is a slice of its own."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).to_pylist()
        start = held = 0
        for i, n in enumerate(sizes):
            if held and held + (n or 0) > most_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n or 0
        if start < len(sizes):
            yield batch.slice(start)
