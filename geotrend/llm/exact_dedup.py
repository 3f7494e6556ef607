"""Exact duplicates through an index of live text digests with cuckoo filters.

Texts are equal when they are identical after white space (space, tab to carriage return) is
deleted.  A text is known by the SHA-256 of what is left.

The index is a table of live digests, dealt into shards by digest.  Inside a shard a cuckoo
filter answers "surely new" or "maybe here" from 16-bit marks; only a "maybe" is verified, against
the digests kept under the same bucket.  Marks can be taken out again, so digests can be deleted.
When an insertion finds no free slot the filter doubles and is refilled from the kept digests.

Rows are first combined within each Arrow batch, so a text with millions of copies reaches its
shard as one row per batch.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrend.llm.tables import column_type, text_hash, text_of, written

#: What is deleted before texts are compared.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
SLOTS = 4
MAX_KICKS = 200


@dataclass
class CuckooIndex:
    """A cuckoo filter over digests, with the digests themselves kept by bucket."""

    buckets: int = 1 << 10
    marks: list[list[int]] = field(default_factory=list)
    kept: dict[int, dict[bytes, object]] = field(default_factory=dict)
    size: int = 0

    def __post_init__(self) -> None:
        self.marks = [[] for _ in range(self.buckets)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        """A digest's mark and its two buckets."""
        mark = int.from_bytes(digest[:2], "big") or 1
        home = int.from_bytes(digest[2:10], "big") % self.buckets
        return mark, home, self._other(home, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995) % self.buckets

    def get(self, digest: bytes):
        """The value of a live digest, or None."""
        mark, home, other = self._places(digest)
        if mark not in self.marks[home] and mark not in self.marks[other]:
            return None
        return self.kept.get(home, {}).get(digest)

    def put(self, digest: bytes, value: object) -> None:
        """Insert a digest, or replace the value of a live one."""
        if self.get(digest) is None:
            self.size += 1
            self._keep(digest, value)
            if not self._mark(digest):
                self._grow()
        else:
            self._keep(digest, value)

    def delete(self, digest: bytes) -> bool:
        """Take a live digest out; False if it was not there."""
        if self.get(digest) is None:
            return False
        mark, home, other = self._places(digest)
        self.marks[home if mark in self.marks[home] else other].remove(mark)
        del self.kept[home][digest]
        self.size -= 1
        return True

    def items(self) -> Iterator[tuple[bytes, object]]:
        for bucket in self.kept.values():
            yield from bucket.items()

    def _keep(self, digest: bytes, value: object) -> None:
        self.kept.setdefault(self._places(digest)[1], {})[digest] = value

    def _mark(self, digest: bytes) -> bool:
        mark, home, other = self._places(digest)
        for bucket in (home, other):
            if len(self.marks[bucket]) < SLOTS:
                self.marks[bucket].append(mark)
                return True
        chance, bucket = random.Random(mark), home
        for _ in range(MAX_KICKS):
            slot = chance.randrange(SLOTS)
            self.marks[bucket][slot], mark = mark, self.marks[bucket][slot]
            bucket = self._other(bucket, mark)
            if len(self.marks[bucket]) < SLOTS:
                self.marks[bucket].append(mark)
                return True
        return False

    def _grow(self) -> None:
        """Double the filter until every kept digest has a place."""
        live = list(self.items())
        while True:
            self.buckets *= 2
            self.marks, self.kept = [[] for _ in range(self.buckets)], {}
            for digest, value in live:
                self._keep(digest, value)
            if all(self._mark(digest) for digest, _ in live):
                return


def digests(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: row (unique), doc_id, digest, n_points, text_hash.

    A null text counts as empty.  Write the result before using it twice: ``row`` is only
    unique within one evaluation.
    """
    whole = text_of(docs, text)
    return docs.select(F.monotonically_increasing_id().alias("row"), docs[doc_id].alias("doc_id"),
                       F.unhex(F.sha2(F.regexp_replace(whole, WHITE_SPACE, ""), 256)).alias("digest"),
                       F.length(whole).cast("long").alias("n_points"), text_hash(whole).alias("text_hash"))


COLUMNS = ["digest", "keep_row", "keep_id", "n_points", "group_size"]


def _combined(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per digest: the longest text, then the smallest id (null last), then the first row."""
    rows = rows.sort_values(["n_points", "keep_id", "keep_row"], ascending=[False, True, True], na_position="last")
    groups = rows.groupby("digest", sort=False)
    best = groups.head(1).set_index("digest")
    best["group_size"] = groups["group_size"].sum()
    return best.reset_index()[COLUMNS]


def insert(arrivals: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """The index after ``arrivals`` (rows of :func:`digests`): one row per live digest.

    Columns: digest, keep_row, keep_id, n_points, group_size.  The kept row is the one with the
    most code points, then the smallest doc_id.  ``index`` is an earlier result, or None.
    """
    kind = column_type(arrivals, "doc_id")
    schema = f"digest binary, keep_row long, keep_id {kind}, n_points long, group_size long"

    def combine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas(integer_object_nulls=True)
            yield pa.RecordBatch.from_pandas(_combined(rows), schema=_arrow(batch.schema), preserve_index=False)

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, shape = CuckooIndex(), None
        for batch in batches:
            shape = batch.schema
            for digest, *new in zip(*(batch.column(c).to_pylist() for c in COLUMNS)):
                old = shard.get(digest)
                shard.put(digest, tuple(new) if old is None else _better(old, new))
        live = list(shard.items())
        for start in range(0, len(live), 50_000):
            part = live[start:start + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in part], pa.binary()), *(
                pa.array([v[i] for _, v in part], shape.field(c).type) for i, c in enumerate(COLUMNS[1:]))], names=COLUMNS)

    rows = arrivals.select("digest", F.col("row").alias("keep_row"), F.col("doc_id").alias("keep_id"), "n_points",
                           F.lit(1).cast("long").alias("group_size")).mapInArrow(combine, schema)
    if index is not None:
        rows = index.select(*COLUMNS).unionByName(rows)
    return rows.repartition("digest").mapInArrow(file, schema)


def _arrow(schema: pa.Schema) -> pa.Schema:
    return pa.schema([schema.field(c) for c in COLUMNS])


def _better(old: tuple, new: list) -> tuple:
    """The entry of two for one digest: its kept row wins, the sizes add up."""
    rank = lambda v: (-v[2], v[1] is None, v[1] if v[1] is not None else 0, v[0])
    row, doc, points, _ = min(old, new, key=rank)
    return row, doc, points, old[3] + new[3]


def delete(index: DataFrame, gone: DataFrame) -> DataFrame:
    """The index without the ``digest`` values of ``gone``; digests that are not live are passed over."""
    schema = index.select(*COLUMNS).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, shape, out = CuckooIndex(), None, []
        for batch in batches:
            shape = _arrow(batch.schema)
            for digest, *value, leaves in zip(*(batch.column(c).to_pylist() for c in [*COLUMNS, "leaves"])):
                if leaves:
                    out.append(digest)
                else:
                    shard.put(digest, tuple(value))
        for digest in out:
            shard.delete(digest)
        if shard.size:
            live = list(shard.items())
            yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in live], pa.binary()), *(
                pa.array([v[i] for _, v in live], shape.field(c).type) for i, c in enumerate(COLUMNS[1:]))], names=COLUMNS)

    leaving = gone.select("digest").distinct().withColumn("leaves", F.lit(True))
    rows = index.select(*COLUMNS, F.lit(False).alias("leaves")).unionByName(leaving, allowMissingColumns=True)
    return rows.repartition("digest").mapInArrow(run, schema)


def duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, digest, text_hash.

    Exactly one row of each group of equal texts is kept, also when whole rows repeat.  An empty
    table gives an empty result.
    """
    marked = written(digests(docs, text, doc_id), "digests")
    groups = insert(marked).select("digest", "keep_row", "keep_id", "group_size")
    return (marked.join(groups, "digest")
            .select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
                    "digest", "text_hash"))
