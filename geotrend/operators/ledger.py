"""Keyed tables in a stored folder that change together, version by version.

A version writes only the rows that changed, as files of its own, and becomes visible when its commit
is written.  Readers go by the commits: a crash before it leaves every table as it was, and what
the crashed attempt wrote is never read.  Each table is cut into parts (a day, a window), so a version
reads and writes the parts it touches.  The newest row of a key counts; a part with many versions is
merged into one by the next write.  Nothing is ever overwritten or removed.

One job at a time may write to a ledger.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Versions of a part after which the next write merges them.
MERGED_AFTER = 8
_COMMIT = "version long, name string, part string, run string, whole boolean"


@dataclass(frozen=True)
class Table:
    """Columns as DDL, and those that identify a row; without any, rows are only added."""

    columns: str
    keys: tuple[str, ...] = ()


@dataclass(frozen=True)
class Entry:
    """One version's rows of a part; ``whole`` if they replace all earlier ones."""

    version: int
    name: str | None
    part: str | None
    run: str | None
    whole: bool


class Ledger:
    """The tables under ``path``; parts are named by letters and digits."""

    def __init__(self, spark: SparkSession, path: str, tables: dict[str, Table]):
        self.spark, self.path, self.tables = spark, path, tables
        self.pending: list[Entry] = []
        try:
            rows = spark.read.schema(_COMMIT).parquet(f"{path}/commits").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        self.committed = sorted((Entry(**r.asDict()) for r in rows), key=lambda e: e.version)

    @property
    def version(self) -> int:
        """The version after the last committed one, from 0."""
        return self.committed[-1].version + 1 if self.committed else 0

    def _live(self, name: str, parts: Iterable[str] | None) -> dict[str, list[Entry]]:
        """For each part its entries that still count, oldest first."""
        live: dict[str, list[Entry]] = {}
        for entry in self.committed + self.pending:
            if entry.name == name and (parts is None or entry.part in parts):
                live[entry.part] = [entry] if entry.whole else [*live.get(entry.part, []), entry]
        return live

    def _read(self, name: str, entries: Iterable[Entry]) -> DataFrame:
        columns, base = f"{self.tables[name].columns}, run string, part string", f"{self.path}/{name}"
        paths = [f"{base}/run={e.run}/part={e.part}" for e in entries]
        if not paths:
            fields = [F.lit(None).cast(f.dataType).alias(f.name) for f in T.StructType.fromDDL(columns)]
            return self.spark.range(0).select(*fields).limit(0)  # known to be empty, so plans drop it
        return self.spark.read.schema(columns).option("basePath", base).parquet(*paths)

    def touched(self, name: str) -> set[str]:
        """The parts written since the last commit."""
        return {e.part for e in self.pending if e.name == name}

    def added(self, name: str, version: int) -> DataFrame:
        """The rows that one version wrote."""
        return self._read(name, [e for e in self.committed + self.pending if e.name == name and e.version == version]).drop("run")

    def fresh(self, name: str, key: str, version: int) -> DataFrame:
        """The rows that one version wrote, once for each ``key``, without keys that earlier versions have in the same parts."""
        entries = [e for e in self.committed + self.pending if e.name == name]
        parts = {e.part for e in entries if e.version == version}
        earlier = self._read(name, [e for e in entries if e.version < version and e.part in parts])
        return self.added(name, version).dropDuplicates([key]).join(earlier.select(key), key, "left_anti")

    def current(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """All rows, or those of some parts: the newest of each key, with what was written since the last commit."""
        live = self._live(name, parts)
        rows = self._read(name, [e for entries in live.values() for e in entries])
        if not self.tables[name].keys or all(len(entries) == 1 for entries in live.values()):
            return rows.drop("run")
        return self._newest(name, rows, "run")

    def _newest(self, name: str, rows: DataFrame, order: str) -> DataFrame:
        keys = [*self.tables[name].keys, "part"]
        rest = [c for c in rows.columns if c not in (*keys, order)]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*(rest or [order])), order).alias("newest"))
        return newest.select(*keys, *[F.col("newest")[c].alias(c) for c in rest])

    def write(self, name: str, rows: DataFrame, version: int | None = None) -> None:
        """Add changed rows, which have the table's columns and ``part``; each key may occur once."""
        version = self.version if version is None else version
        crowded = [part for part, entries in self._live(name, None).items() if len(entries) >= MERGED_AFTER and self.tables[name].keys]
        if crowded:
            stored = self.current(name, crowded).withColumn("fresh", F.lit(0))
            rows = self._newest(name, rows.withColumn("fresh", F.lit(1)).unionByName(stored), "fresh")
        run = f"{version:012d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.path}/{name}/run={run}"
        rows.write.partitionBy("part").parquet(path)
        files = self.spark.read.schema(f"{self.tables[name].columns}, part string").parquet(path).inputFiles()
        written = {file.rsplit("part=", 1)[1].split("/")[0] for file in files if "part=" in file}
        self.pending += [Entry(version, name, part, run, part in crowded) for part in sorted(written)]

    def commit(self, version: int | None = None) -> None:
        """Make everything written since the last commit visible at once."""
        version = self.version if version is None else version
        entries = [replace(e, version=version) for e in self.pending] or [Entry(version, None, None, None, False)]
        rows = [(e.version, e.name, e.part, e.run, e.whole) for e in entries]
        self.spark.createDataFrame(rows, _COMMIT).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        self.committed, self.pending = self.committed + entries, []
