"""Small helpers shared by the operators: intermediate tables, free column names, Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrend.session import new_run_dir

#: Bytes of text handled at a time inside a task, which bounds a Python worker's memory.
SLICE_BYTES = 4 << 20


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder.

    Later steps read the table instead of repeating the work, and a lost executor costs
    them nothing: the table has no lineage.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not use (names ignore case)."""
    taken, name = {c.lower() for c in df.columns}, base
    while name.lower() in taken:
        name += "_"
    return name


def column_type(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


def text_of(df: DataFrame, text: str = "text") -> Column:
    """The text column, null read as empty."""
    return F.coalesce(df[text], F.lit(""))


def keep_rows(docs: DataFrame, keepers: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that ``keepers`` (doc_id, text_hash) names, each once, columns unchanged.

    A row is named by its id and :func:`text_hash`, so rows that share an id but not a text
    are told apart, and of identical rows one stays.
    """
    spare, rank, key = free_name(docs, "_hash"), free_name(docs, "_nth"), free_name(docs, "_keeper")
    names = keepers.select(F.col("doc_id").alias(key), F.col("text_hash").alias(f"{key}_hash")).distinct()
    hashed = docs.withColumn(spare, text_hash(text_of(docs, text)))
    joined = hashed.join(names, hashed[doc_id].eqNullSafe(names[key]) & (hashed[spare] == names[f"{key}_hash"]))
    nth = F.row_number().over(Window.partitionBy(doc_id, spare).orderBy(F.lit(0)))
    return joined.withColumn(rank, nth).where(F.col(rank) == 1).select(*[F.col(f"`{c}`") for c in docs.columns])


def text_hash(text: Column) -> Column:
    return F.xxhash64(text)


def text_slices(batches: Iterable[pa.RecordBatch], text: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices of about ``limit`` bytes of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(size, dtype=np.int64) - size) // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Lower-cased (A-Z) words between ASCII white space, as numbers.

    Returns each occurrence's word number, the offsets of each text's occurrences, and the
    distinct words.  Null texts have no words.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = lists.flatten().dictionary_encode()
    ids, words = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    blank = pc.index(words, "").as_py()
    if blank >= 0:  # white space at an end of a text leaves an empty word
        real = ids != blank
        offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
        ids = ids[real]
    return ids, offsets.astype(np.int64), words


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``offsets``; empty stretches give 0."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]
