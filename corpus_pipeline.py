"""From raw documents to training sequences, in stages that each read what the last one wrote.

Every stage is a function of ``(spark, docs, data_dir)``. All but the last return the columns
of the ``documents`` table. A document of which a stage leaves nothing goes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewise.llm.bpe import default_vocabulary
from chargewise.llm.common import documents, save
from chargewise.llm.lines import delete_repeated_lines
from chargewise.llm.packing import pack_documents
from chargewise.llm.passages import delete_repeated_passages
from chargewise.llm.quality import reject_low_quality
from chargewise.llm.simhash import drop_near_duplicates


def _edited(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the new text and its length."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    left = changed.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.select(
        *[F.when(F.col("n_removed") > 0, new[c]).otherwise(F.col(f"row.{c}")).alias(c) if c in new else f"row.{c}" for c in docs.columns]
    )


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return reject_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete runs of lines that came before."""
    return _edited(delete_repeated_lines(docs), docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return drop_near_duplicates(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete passages that an earlier document has."""
    return _edited(delete_repeated_passages(docs), docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality rules", quality),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("passage dedup", passage_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
