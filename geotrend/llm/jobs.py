"""Jobs over stored tables, each ``job(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrend.llm import (alignment, decontamination, exact_dedup, html_extraction, importance, language_model, licenses, packing,
                          simhash, toxicity, warc)
from geotrend.llm.tables import column_type
from geotrend.llm.tokens import Vocabulary


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the document of equal text that stays, and the size of the group."""
    found = exact_dedup.duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_fold() -> Column:
    """A document's fold from 0 to 4; labels of fold 0 are held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity, by a model that never saw the labels of the held-out fifth."""
    docs, fold = _table(spark, folder, "documents"), toxicity_fold()
    model = toxicity.fit(docs, _table(spark, folder, "labels").where(fold != 0))
    return (toxicity.scored(docs.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= 0.5).cast("int").alias("predicted")))


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by their likeness to labelled good ones, as many as the labels' share of good."""
    labels = _table(spark, folder, "labels").where("quality is not null")
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    return importance.resample(_table(spark, folder, "documents"), labels.where("quality = 1"),
                               1.0 if share is None else share)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the covered share of the item."""
    found = decontamination.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "coverage", "n_tiles")


def default_vocabulary() -> Vocabulary:
    """The byte-level tokenizer file ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its training sequence."""
    return packing.pack(_table(spark, folder, "documents"), default_vocabulary())


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: where licence names stand, and the labels of all notices found."""
    found = licenses.scan(_table(spark, folder, "documents"))
    names = F.filter("notices", lambda n: n["base"])
    places = F.transform(names, lambda n: n["place"])
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    return found.select("doc_id", "n_words", F.size(names).cast("long").alias("n_base"),
                        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                        labels(names).alias("base_labels"), labels(F.col("notices")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("notices", lambda n: n["agreement"])), F.lit(0.0)).alias("score"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its log10 probability by a model that learned from nine tenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return language_model.scores(_table(spark, folder, "documents"), held_out)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back through the capture index."""
    pages = _table(spark, folder, "pages")
    kind, target = column_type(pages, "page_id"), warc.archive_folder(pages)
    parts = warc.index(warc.write(pages, target), target)
    keys = pages.select(warc.capture_key(F.col("url"), F.col("page_id")).alias("key"))
    found = warc.read(warc.lookup(keys, parts, target), target, kind)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: the main text of its html, without menus, adverts, comments and other surroundings."""
    found = html_extraction.extract(_table(spark, folder, "pages"), html_extraction.trained())
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how its byte-level tokens line up with those of ``piece_bpe_32k.model`` in the same folder."""
    pieces = alignment.Pieces.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return alignment.aligned(_table(spark, folder, "documents"), default_vocabulary(), pieces)
