"""Packing tokenised documents into training sequences of a fixed length.

Each document is its token ids and a separator.  Whole sequences are cut from its start; the
rest, shorter than a sequence, is what has to be packed.  Rests are counted by length (rounded up
to a multiple of ``STEP``), the counts go through :mod:`geotrend.llm.cutting_stock`, and every
pattern of the plan takes the next documents of each length in ranked order.  The histogram has a
fixed number of lengths, so the plan's size does not grow with the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrend.llm.cutting_stock import plan
from geotrend.llm.tables import column_type, text_of, text_slices, written
from geotrend.llm.tokens import Vocabulary
from geotrend.operators.sequence import number_within_groups

SEQUENCE = 1024
#: Rests are planned in units of this many tokens.
STEP = 8
SEPARATOR = 0


def pieces(docs: DataFrame, vocabulary: Vocabulary, sequence: int = SEQUENCE, text: str = "text",
           doc_id: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Documents cut at multiples of ``sequence``: doc_id, start, length, ids_crc32, doc_tokens (and ids).

    A null or empty text is one piece that holds only the separator.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            owner, start, size, check, total, tokens = [], [], [], [], [], []
            for i, ids in enumerate(vocabulary.encode(part.column("text"))):
                ids = np.append(ids, np.uint32(SEPARATOR)).astype("<u4")
                for at in range(0, len(ids), sequence):
                    piece = ids[at:at + sequence]
                    owner.append(i)
                    start.append(at)
                    size.append(len(piece))
                    check.append(zlib.crc32(piece.tobytes()))
                    total.append(len(ids))
                    if with_ids:
                        tokens.append(piece.astype(np.int32))
            columns = {"doc_id": part.column("doc_id").take(pa.array(owner, pa.int64())),
                       **{name: pa.array(values, pa.int64()) for name, values in
                          {"start": start, "length": size, "ids_crc32": check, "doc_tokens": total}.items()}}
            if with_ids:
                columns["ids"] = pa.array(tokens, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    schema = (f"doc_id {column_type(docs, doc_id)}, start long, length long, ids_crc32 long, doc_tokens long"
              + (", ids array<int>" if with_ids else ""))
    return docs.select(docs[doc_id].alias("doc_id"), text_of(docs, text).alias("text")).mapInArrow(run, schema)


def assignments(bins: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of a length go to which bins: (size, first rank, last rank, items in each bin, first bin)."""
    rows, taken, first_bin = [], {}, 0
    for n, items in bins:
        for size, each in items.items():
            start = taken.get(size, 0)
            taken[size] = start + n * each
            rows.append((size, start, start + n * each - 1, each, first_bin))
        first_bin += n
    return rows


def pack(docs: DataFrame, vocabulary: Vocabulary, sequence: int = SEQUENCE, text: str = "text",
         doc_id: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Every piece with its place: the columns of :func:`pieces`, sequence_id and offset.

    Pieces follow each other in a sequence without gaps.  Rows that repeat are packed each on
    their own.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    cut = written(pieces(docs, vocabulary, sequence, text, doc_id, with_ids)
                  .withColumn("row", F.monotonically_increasing_id()), "pieces")
    rest = cut.where(F.col("length") < sequence).select("row", "length", F.ceil(F.col("length") / STEP).alias("size"))
    # At most sequence / STEP rows.
    histogram = sorted((r["size"], r["count"]) for r in rest.groupBy("size").count().collect())
    bins = plan(np.array([s for s, _ in histogram]), np.array([n for _, n in histogram]), sequence // STEP)
    # A few rows per length and pattern, so this side is small whatever the corpus.
    places = spark.createDataFrame(assignments(bins), "size long, first_rank long, last_rank long, each long, first_bin long")
    ranked = number_within_groups(rest, ["size"], ["row"], name="rank")
    in_plan = ranked["rank"].between(places["first_rank"], places["last_rank"])
    within = Window.partitionBy("sequence_id").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = (ranked.join(F.broadcast(places), (ranked["size"] == places["size"]) & in_plan)
              .select("row", "length", (F.col("first_bin") + F.floor((F.col("rank") - F.col("first_rank")) / F.col("each"))).alias("sequence_id"))
              .select("row", "sequence_id", F.coalesce(F.sum("length").over(within), F.lit(0)).alias("offset")))
    used = sum(n for n, _ in bins)
    columns = [c for c in cut.columns if c != "row"]
    whole = cut.where(F.col("length") == sequence).select(*columns, (F.col("row") + used).alias("sequence_id"),
                                                          F.lit(0).cast("long").alias("offset"))
    return whole.unionByName(cut.where(F.col("length") < sequence).join(placed, "row").select(*columns, "sequence_id", "offset"))
