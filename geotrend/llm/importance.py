"""Quality selection by importance resampling.

Two generative models of hashed words and word pairs are counted: one over raw text (every
document), one over target text (documents known to be good).  A document's weight is the
likelihood ratio of the two.  Documents are drawn without replacement in proportion to their
weights with the Gumbel top-k trick: add Gumbel noise to the log-weight and keep the k largest
sums.  The noise comes from a hash of the document's id and text, and for rows that repeat of how
many came before, so a draw can be repeated however the rows are stored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrend.llm.tables import column_type, encode_words, sums, text_hash, text_of, text_slices, written
from geotrend.operators.sequence import number_within_groups

#: Hash buckets of the two models.
BUCKETS = 1 << 14
#: Target documents whose text is counted at most.
TARGET_SAMPLE = 10_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Log-ratios are whole multiples of one over this, so that their sums do not depend on the order.
FINE = 1 << 24
SHIFT = np.uint64(64 - BUCKETS.bit_length() + 1)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words and of its pairs of neighbouring words, with the texts' offsets.

    Every word brings two buckets: its own, and the one of the pair it ends.
    """
    ids, offsets, words = encode_words(texts)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words.cast(pa.binary()).to_pylist()), np.uint64, len(words))[ids]
    before = np.concatenate([np.zeros(1, np.uint64), hashes[:-1]])[:len(hashes)]
    before[offsets[:-1][np.diff(offsets) > 0]] = 0
    pairs = (before * MULTIPLIER ^ hashes) * MULTIPLIER
    both = np.stack([hashes * MULTIPLIER, pairs], 1).ravel() >> SHIFT
    return both.astype(np.int64), 2 * offsets


def counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each bucket occurs in ``docs``; a fixed number of buckets, whatever the input."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for part in text_slices(batches):
            total += np.bincount(ngrams(part.column("text"))[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    rows = (docs.select(text_of(docs, text).alias("text")).mapInArrow(run, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(BUCKETS)
    total[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return total


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Each bucket's log-likelihood ratio; half an occurrence is added everywhere."""
    smooth = lambda n: np.log((n + 0.5) / (n.sum() + 0.5 * len(n)))
    return smooth(target) - smooth(raw)


def weights(docs: DataFrame, ratio: np.ndarray, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: doc_id, text_hash, log_weight (0 for texts without words)."""
    whole_ratio = np.rint(ratio * FINE).astype(np.int64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            bucket, offsets = ngrams(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_hash"),
                                              pa.array(sums(whole_ratio[bucket], offsets) / FINE)],
                                             names=["doc_id", "text_hash", "log_weight"])

    whole = text_of(docs, text)
    return (docs.select(docs[doc_id].alias("doc_id"), text_hash(whole).alias("text_hash"), whole.alias("text"))
            .mapInArrow(run, f"doc_id {column_type(docs, doc_id)}, text_hash long, log_weight double"))


def gumbel(*keys: Column, seed: int = 0) -> Column:
    """Standard Gumbel noise from a hash of ``keys``."""
    uniform = (F.pmod(F.xxhash64(*keys, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def resample(docs: DataFrame, target_ids: DataFrame, share: float, text: str = "text", doc_id: str = "doc_id",
             target_sample: int = TARGET_SAMPLE, seed: int = 0) -> DataFrame:
    """Draw ``share`` of the rows of ``docs`` in proportion to their importance weights.

    ``target_ids`` (doc_id) names known good documents; at most ``target_sample`` of them, chosen
    by a hash of the id, are counted.  The raw model counts every document.  Returns the drawn
    rows: doc_id, text_hash, log_weight, draw (0 was drawn first).  Rows that repeat count each
    on their own.  Without target documents every weight is equal.
    """
    chosen = (target_ids.select("doc_id").where("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_sample))
    # The sample bounds the broadcast side: one number for each of its rows.
    good = docs.select(docs[doc_id].alias("doc_id"), text_of(docs, text).alias("text")).join(F.broadcast(chosen), "doc_id")
    raw, target = counts(docs, text), counts(good)
    ratio = log_ratio(target, raw) if target.any() else np.zeros(BUCKETS)
    rows = weights(docs, ratio, text, doc_id).groupBy("doc_id", "text_hash", "log_weight").count()
    # Rows that repeat are counted before the shuffle, then numbered apart.
    weighed = written(rows.select("doc_id", "text_hash", "log_weight", F.explode(F.sequence(F.lit(1), "count")).alias("row")), "importance")
    keyed = weighed.withColumn("key", F.col("log_weight") + gumbel(F.col("doc_id"), F.col("text_hash"), F.col("row"), seed=seed))
    drawn = round(share * weighed.count())
    return (number_within_groups(keyed, [], [F.col("key").desc(), "doc_id", "text_hash", "row"], name="draw")
            .where(F.col("draw") < drawn).select("doc_id", "text_hash", "log_weight", "draw"))
