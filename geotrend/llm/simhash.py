"""SimHash near-duplicates: fingerprints of word shingles, linked within a few bits.

A text is lower-cased (A-Z), split at ASCII white space and cut into shingles of ``shingle``
words, repeats included.  Bit i of the fingerprint is 1 when it is set in more than half of the
shingles' XXH64 hashes (seed 42).  A text with fewer words is one shingle; one without words
(null, empty, only white space) has fingerprint 0 and links like any other.

Two fingerprints link when at most ``max_bits`` bits differ.  The 64 bits are cut into
``max_bits + 3`` blocks; a close pair disagrees in at most ``max_bits`` of them, so it agrees in
some three whole blocks.  Every distinct fingerprint is filed under each choice of three blocks
(20 choices for three bits, keys of about 32 bits), pairs meet in an equi-join on those keys, and
the join keeps only pairs whose Hamming distance holds.  Copies are collapsed first: equal
fingerprints are one row of the join, however many documents carry them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrend.llm.components import connected_components
from geotrend.llm.tables import column_type, text_hash, text_of, written

SHINGLE = 3
MAX_BITS = 3
SEED = 42
#: Shingle hashes whose bits are counted at a time.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint of one text as an unsigned 64-bit number."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), CHUNK):
        part = hashes[start:start + CHUNK]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (the 64 bits as a signed long), text_hash."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(marks.view(np.int64)), batch.column("text_hash")],
                names=["doc_id", "fingerprint", "text_hash"])

    whole = text_of(docs, text)
    return (docs.select(docs[doc_id].alias("doc_id"), whole.alias("text"), text_hash(whole).alias("text_hash"))
            .mapInArrow(run, f"doc_id {column_type(docs, doc_id)}, fingerprint long, text_hash long"))


def block_masks(max_bits: int = MAX_BITS) -> list[int]:
    """Masks over 64 bits, one per choice of three of ``max_bits + 3`` blocks, as signed longs."""
    blocks = max_bits + 3
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    masks = [sum(choice) for choice in combinations(parts, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct ``fingerprint`` values at most ``max_bits`` bits apart."""
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(block_masks(max_bits))])
    filed = marks.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.choice", "key.bits")
    a = filed.withColumnRenamed("fingerprint", "a")
    b = filed.withColumnRenamed("fingerprint", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return (a.join(b, (a.choice == b.choice) & (a.bits == b.bits) & near)
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint, component_id, text_hash, root.

    ``root`` is one fingerprint of the group, the same for all its rows.  ``component_id`` is the smallest doc_id among all documents reachable over links, itself
    included (null ids are passed over).  Rows that repeat an id are fingerprinted each on
    their own.  An empty table gives an empty result.
    """
    marked = written(fingerprints(docs, shingle, text, doc_id), "fingerprints")
    smallest = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    roots = connected_components(close_pairs(smallest.select("fingerprint"), max_bits))
    labelled = (smallest.join(roots, smallest.fingerprint == roots.node, "left")
                .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    component = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = labelled.join(component, "root").select("fingerprint", "component_id", "root")
    return marked.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id", "text_hash", "root")
