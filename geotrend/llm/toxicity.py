"""Toxicity scores from subword-bag embeddings under a linear softmax.

A word is the mean of the embeddings of its character n-grams (with its edges marked), so a
misspelling or inflection never seen in training shares most of its vector with known words.  A
passage of ``PASSAGE`` words is the mean of its words, and a linear softmax over two classes
gives its log-odds of being toxic.  A few insults would vanish in the mean of a long document, so
a document's odds are the mean of its passages' odds weighted by these odds themselves: the worst
passages decide, however long the rest is.  As it is a mean, repeating a text changes nothing, and
clean texts joined into one stay clean.  Embeddings and softmax are trained jointly in numpy, by
Adam over batches of documents.

The training sample is bounded (``SAMPLE`` labelled rows by default); scoring covers every word
of every text.  Only the text enters a score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrend.llm.tables import SLICE_BYTES, encode_words, free_name, sums, text_of, text_slices

#: Labelled rows the model is trained on at most.
SAMPLE = 6000
PASSAGE = 2
BUCKETS = 1 << 16
DIMENSIONS = 8
#: Steps of the optimiser, each over a batch of labelled texts.
STEPS = 120
BATCH = 256
RATE = 0.1
#: Pull of the embeddings towards zero, against learning single mislabelled texts by heart.
DECAY = 1e-4
#: Lengths in bytes of the character n-grams; the whole word is one more.
GRAMS = (3, 4, 5)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each word's n-grams, word after word, and the offsets of the words."""
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    marked = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(marked).to_numpy(zero_copy_only=False), dtype=np.int64)])
    data = np.frombuffer(b"".join(marked.cast(pa.binary()).to_pylist()), np.uint8).astype(np.uint64) + np.uint64(1)
    word = np.repeat(np.arange(len(words)), np.diff(ends))
    last = ends[word + 1]
    powers = [np.uint64(pow(0x100000001B3, i, 1 << 64)) for i in range(max(GRAMS))]
    owners, found = [], []
    rolling = np.zeros(len(data), np.uint64)
    for n in range(1, min(max(GRAMS), len(data)) + 1):
        rolling[:len(data) - n + 1] += data[n - 1:] * powers[n - 1]
        if n in GRAMS:
            at = np.flatnonzero(np.arange(len(data)) + n <= last)
            owners.append(word[at])
            found.append(rolling[at] + np.uint64(n))
    place = np.arange(len(data)) - ends[word]
    whole = sums_wrapping(data * np.cumprod(np.full(int(place.max()) + 1, powers[1], np.uint64))[place], ends)
    owners.append(np.arange(len(words)))
    found.append(whole)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    bucket = (np.concatenate(found)[order] * MULTIPLIER >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)
    return bucket, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(words)))])


def sums_wrapping(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def passages(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of the passages of all texts, and of each text's passages.

    A text without words has one empty passage.
    """
    lengths = np.diff(offsets)
    each = np.maximum(1, -(-lengths // PASSAGE))
    of_text = np.concatenate([[0], np.cumsum(each)])
    text = np.repeat(np.arange(len(lengths)), each)
    start = offsets[text] + (np.arange(of_text[-1]) - of_text[text]) * PASSAGE
    return np.concatenate([start, offsets[-1:]]), of_text


def pooled(odds: np.ndarray, of_text: np.ndarray) -> np.ndarray:
    """Log of the mean odds of each text's passages, weighted by the odds; ``odds`` are logs."""
    if len(of_text) == 1:
        return np.zeros(0)
    return np.logaddexp.reduceat(2 * odds, of_text[:-1]) - np.logaddexp.reduceat(odds, of_text[:-1])


@dataclass
class Model:
    """``gram``: each n-gram bucket's log-odds, which is its embedding times the softmax weights."""

    gram: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of the toxic class per text; a null or empty text gets that of no evidence."""
        ids, offsets, words = encode_words(texts)
        bucket, of_word = subwords(words)
        word = sums(self.gram[bucket], of_word) / np.maximum(1, np.diff(of_word))
        of_passage, of_text = passages(offsets)
        odds = sums(word[ids], of_passage) / np.maximum(1, np.diff(of_passage)) + self.bias
        return 1 / (1 + np.exp(-np.clip(pooled(odds, of_text), -500, 500)))


def train(texts: pa.Array, toxic: np.ndarray, steps: int = STEPS, seed: int = 7) -> Model:
    """Fit embeddings and softmax to labelled texts.  Without rows the model scores every text near 0."""
    if not len(texts):
        return Model(np.zeros(BUCKETS), -20.0)
    chance = np.random.default_rng(seed)
    order = chance.permutation(len(texts))
    batches = [_Batch(texts.take(pa.array(order[i:i + BATCH])), toxic[order[i:i + BATCH]])
               for i in range(0, len(order), BATCH)]
    parameters = [chance.normal(0, 0.1, (BUCKETS, DIMENSIONS)), chance.normal(0, 1, (DIMENSIONS, 2)), np.array([0.0, -3.0])]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        for p, g, m, v in zip(parameters, batches[step % len(batches)].slopes(*parameters), first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-5)
    embedding, softmax, bias = parameters
    return Model(embedding @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


class _Batch:
    """Some labelled texts as numbers, and the slopes of their loss."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray) -> None:
        self.toxic = toxic
        self.ids, offsets, words = encode_words(texts)
        self.bucket, self.of_word = subwords(words)
        self.grams = np.maximum(1, np.diff(self.of_word))
        self.of_passage, self.of_text = passages(offsets)
        self.size = np.maximum(1, np.diff(self.of_passage))

    def slopes(self, embedding: np.ndarray, softmax: np.ndarray, bias: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean log loss, with the pull towards zero, by embeddings, softmax weights and biases."""
        side = softmax[:, 1] - softmax[:, 0]
        word = sums((embedding @ side)[self.bucket], self.of_word) / self.grams
        odds = sums(word[self.ids], self.of_passage) / self.size + bias[1] - bias[0]
        each, first = np.diff(self.of_text), self.of_text[:-1]
        wrong = (1 / (1 + np.exp(-np.clip(pooled(odds, self.of_text), -500, 500))) - self.toxic) / len(each)
        share_of = lambda logs: np.exp(logs - np.repeat(np.logaddexp.reduceat(logs, first), each))
        per_passage = np.repeat(wrong, each) * (2 * share_of(2 * odds) - share_of(odds))
        share = np.repeat(per_passage / self.size, np.diff(self.of_passage))
        per_word = np.bincount(self.ids, share, len(self.grams)) / self.grams
        per_gram = np.bincount(self.bucket, np.repeat(per_word, np.diff(self.of_word)), BUCKETS)
        to_side = embedding.T @ per_gram
        return [np.outer(per_gram, side) + DECAY * embedding, np.stack([-to_side, to_side], 1), per_passage.sum() * np.array([-1.0, 1.0])]


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, text: str = "text") -> Model:
    """Train on at most ``sample`` rows of ``labels`` (doc_id, toxic), half from either class.

    Rows are chosen by a hash of the id.  Rows without an id or a label are passed over; of
    several labels for one id the highest counts.
    """
    known = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
             .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = known.where("toxic = 1").limit(sample // 2).union(known.where("toxic != 1").limit(sample // 2))
    # The sample bounds this side: two numbers for each of its rows.
    rows = (docs.select(docs["doc_id"], text_of(docs, text).alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("text", "toxic").toArrow().combine_chunks())
    texts = pa.concat_arrays(rows["text"].chunks) if len(rows) else pa.array([], pa.string())
    return train(texts, rows["toxic"].to_numpy().astype(float))


def scored(docs: DataFrame, model: Model, text: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with its columns as they are and the score in one more column.

    The column is called ``name``, with underscores appended where that is taken.  Null and empty
    texts get the score of no evidence, an empty table an empty result.
    """
    name = free_name(docs, name)
    spare = free_name(docs, "_text")
    columns = list(docs.columns)
    schema = docs.withColumn(name, F.lit(0.0)).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, spare, SLICE_BYTES // 4):  # n-grams take many times a word's size
            score = pa.array(model.score(part.column(spare)), pa.float64())
            yield pa.RecordBatch.from_arrays([*(part.column(i) for i in range(len(columns))), score], names=[*columns, name])

    return docs.withColumn(spare, text_of(docs, text)).mapInArrow(run, schema)
