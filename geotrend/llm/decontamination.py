"""Documents that repeat benchmark items, found by greedy string tiling.

Texts are compared as lower-cased words without ASCII punctuation.  Every run of ``SEED_WORDS``
words has a rolling Karp-Rabin hash, and a shorter text has one of all its words, so a short item is
found where it is the whole of a text (a few common words inside one prove nothing).  Document runs
that a fixed-size bitmap of the benchmark's runs lets through are stored.

A leak shares at least ``coverage * words / SEED_WORDS`` places of an item.  An item is therefore
looked up without its commonest runs, one place fewer than that: every leak still meets one of the
others, and phrases that everybody uses pair nothing by themselves.  Only for the pairs that met are
all shared runs brought together; they extend to matches.  Tiling then marks the longest match, cuts the others back where they
overlap it in either text, and repeats until no run of ``SEED_WORDS`` words is left.  An item
counts as leaked when the tiles cover at least ``COVERAGE`` of its words, in whatever order the
document has them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrend.llm.tables import column_type, encode_words, text_hash, text_of, text_slices, written

SEED_WORDS = 5
COVERAGE = 0.5
#: Bits of the bitmap that filters runs before the join; its size never depends on the data.
BITMAP_BITS = 1 << 24
PAGE_BITS = 1 << 15
BASE = np.uint64(0x9E3779B97F4A7C15)
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())


def runs(texts: pa.Array, width: int = SEED_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rolling hashes of all runs of ``width`` words: hash, text number, position; and each text's word count.

    A text of fewer words has one run, the whole of it.
    """
    ids, offsets, words = encode_words(texts)
    bare = [w.translate(None, PUNCTUATION) for w in words.cast(pa.binary()).to_pylist()]
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in bare), np.uint64, len(bare))
    real = np.fromiter((len(w) > 0 for w in bare), bool, len(bare))[ids]
    offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
    each = hashes[ids[real]]
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    place = np.arange(len(each)) - offsets[text]
    length = np.minimum(width, np.diff(offsets))[text]
    inside = place + length <= np.diff(offsets)[text]
    rolling = np.zeros(len(each), np.uint64)
    for i in range(width):
        more = np.flatnonzero(inside & (length > i))
        rolling[more] = rolling[more] * BASE + each[more + i]
    mixed = (rolling ^ (rolling >> np.uint64(32))) * BASE
    return mixed[inside].view(np.int64), text[inside], place[inside], np.diff(offsets)


def seeds(table: DataFrame, text: str, key: str, bitmap: np.ndarray | None = None) -> DataFrame:
    """Runs of a table's texts: id, text_hash, run, place, n_words; only those in ``bitmap`` if given."""
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            run, row, place, words = runs(part.column("text"))
            if bitmap is not None:
                bit = run & (BITMAP_BITS - 1)
                hit = (bitmap[bit >> 3] >> (bit & 7)) & 1 > 0
                run, row, place = run[hit], row[hit], place[hit]
            own = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(own), part.column("text_hash").take(own), pa.array(run),
                 pa.array(place, pa.int32()), pa.array(words[row], pa.int32())],
                names=["id", "text_hash", "run", "place", "n_words"])

    whole = text_of(table, text)
    return (table.select(table[key].alias("id"), whole.alias("text"), text_hash(whole).alias("text_hash"))
            .mapInArrow(find, f"id {column_type(table, key)}, text_hash long, run long, place int, n_words int"))


def run_bitmap(items: DataFrame) -> np.ndarray:
    """The benchmark's runs as one bit each in a bitmap of ``BITMAP_BITS``."""
    bit = F.col("run").bitwiseAND(F.lit(BITMAP_BITS - 1))
    pages = (items.select(F.shiftright(bit, 15).alias("page"), bit.bitwiseAND(F.lit(PAGE_BITS - 1)).alias("bit"))
             .groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow().to_pylist())
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for page in pages:
        start = page["page"] * PAGE_BITS // 8
        bitmap[start:start + PAGE_BITS // 8] = np.frombuffer(page["bits"], np.uint8)
    return bitmap


def tiles(shared: Iterable[tuple[int, int]], width: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in document, place in item, words) from the shared runs' places.

    Longest first; of equally long matches the first in the document, then in the item.
    """
    heap, last = [], None
    for doc, item in sorted(set(shared), key=lambda p: (p[0] - p[1], p[0])):
        if last and doc - item == last[0] - last[1] and doc == last[0] + last[2] - width + 1:
            last[2] += 1
        else:
            last = [doc, item, width]
            heap.append(last)
    heap = [(-n, doc, item) for doc, item, n in heap]
    heapq.heapify(heap)
    doc_used: set[int] = set()
    item_used: set[int] = set()
    found = []
    while heap:
        n, doc, item = heapq.heappop(heap)
        free = [i for i in range(-n) if doc + i not in doc_used and item + i not in item_used]
        if len(free) == -n:
            found.append((doc, item, -n))
            doc_used.update(range(doc, doc - n))
            item_used.update(range(item, item - n))
            continue
        start = 0
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= width:
                    heapq.heappush(heap, (start - k, doc + free[start], item + free[start]))
                start = k
    return found


def telling_runs(items: DataFrame, found: DataFrame, coverage: float) -> DataFrame:
    """The runs to look each item up by: all but its commonest, which no leak can consist of alone."""
    frequency = found.groupBy("run").agg(F.count("*").alias("documents"))
    commonest = Window.partitionBy("item_id", "item_hash").orderBy(F.desc("documents"), "run").rowsBetween(Window.unboundedPreceding, 0)
    shared_at_least = F.ceil(F.col("item_words") * coverage / SEED_WORDS)
    return (items.join(frequency, "run").withColumn("so_far", F.sum(F.size("item_places")).over(commonest))
            .where(F.col("so_far") >= shared_at_least).select("run", "item_id", "item_hash"))


def leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, text: str = "text", doc_id: str = "doc_id",
          item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Documents with the benchmark items they leak: doc_id, text_hash, item_id, coverage, n_tiles.

    Null and empty texts leak nothing.  Rows that repeat in either table are reported once.
    """
    listed = written(seeds(benchmark, item_text, item_id), "benchmark-runs")
    items = (listed.groupBy(F.col("id").alias("item_id"), F.col("text_hash").alias("item_hash"), F.col("n_words").alias("item_words"), "run")
             .agg(F.collect_set("place").alias("item_places")))
    found = written(seeds(docs, text, doc_id, run_bitmap(listed)).groupBy(F.col("id").alias("doc_id"), "text_hash", "run")
                    .agg(F.collect_set("place").alias("places")), "document-runs")
    pairs = found.join(telling_runs(items, found, coverage), "run").select(
        F.col("doc_id").alias("met_doc"), F.col("text_hash").alias("met_text"), F.col("item_id").alias("met_item"), F.col("item_hash").alias("met_words")).distinct()
    by_document = (found.join(pairs, F.col("doc_id").eqNullSafe(F.col("met_doc")) & (F.col("text_hash") == F.col("met_text")))
                   .select("doc_id", "text_hash", F.col("run").alias("met_run"), "places", "met_item", "met_words"))
    met = (by_document.join(items, F.col("met_item").eqNullSafe(F.col("item_id")) & (F.col("met_words") == F.col("item_hash"))
                            & (F.col("met_run") == F.col("run")))
           .groupBy("doc_id", "text_hash", "item_id", "item_hash", "item_words")
           .agg(F.collect_list(F.struct("places", "item_places")).alias("shared"), F.sum(F.size("item_places")).alias("n_places"))
           # Tiles cover at most the runs' own words.
           .where(F.col("n_places") * SEED_WORDS >= F.col("item_words") * coverage))

    def tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("item_words").to_pylist()
            out = [tiles(((d, i) for run in shared.as_py() for d in run["places"] for i in run["item_places"]), min(SEED_WORDS, n))
                   for shared, n in zip(batch.column("shared"), words)]
            share = [sum(n for *_, n in t) / all_words for t, all_words in zip(out, words)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "text_hash", "item_id")), pa.array(share, pa.float64()),
                 pa.array([len(t) for t in out], pa.int32())], names=["doc_id", "text_hash", "item_id", "coverage", "n_tiles"])

    schema = (f"doc_id {column_type(docs, doc_id)}, text_hash long, item_id {column_type(benchmark, item_id)}, "
              "coverage double, n_tiles int")
    return met.mapInArrow(tile, schema).where(F.col("coverage") >= coverage).distinct()
