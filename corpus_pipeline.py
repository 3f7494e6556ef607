"""From raw documents to packed training sequences.

``STAGES`` run in order; each takes (spark, docs, folder), works on every row the stage before
kept, and returns a DataFrame.  :func:`run` writes each result as Parquet and reads it again, so
a stage starts from a table, not from a chain of earlier work.  All stages but the last return
the columns of ``documents``.  Null texts count as empty; rows that repeat are judged one by one
until the deduplication keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrend.llm import decontamination, exact_dedup, packing, simhash, toxicity
from geotrend.llm.jobs import default_vocabulary, toxicity_fold
from geotrend.llm.tables import free_name, keep_rows, text_hash, text_of, written

#: Documents at or over this toxicity go.
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on the labelled ones does not find toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(toxicity_fold() != 0)
    name = free_name(docs, "toxicity")
    return toxicity.scored(docs, toxicity.fit(docs, labels), name=name).where(F.col(name) < TOXIC).drop(name)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, white space aside: the longest."""
    return keep_rows(docs, exact_dedup.duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of close SimHash fingerprints: the one with the smallest id."""
    # Ids may be missing or shared, so a group goes by its root; a row without an id stays only if none has one.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    return keep_rows(docs, simhash.near_duplicates(docs).groupBy("root").agg(first).select("first.doc_id", "first.text_hash"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaked = written(decontamination.leaks(docs, benchmark).select(F.col("text_hash").alias("leaked")).distinct(), "leaks")
    return docs.join(leaked, text_hash(text_of(docs)) == leaked["leaked"], "left_anti")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's pieces with their token ids and their places in training sequences."""
    return packing.pack(docs, default_vocabulary(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
