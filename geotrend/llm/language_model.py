"""Language-model scores by logistic mixing of context bit predictors over running text.

A document is its words (A-Z lower-cased), each followed by a space, and one more space.  Its
bytes are predicted bit by bit.  For every bit several predictors look up how often it was 1
after the same context: the last 1, 2, 4, 5 or 6 bytes, across words, as often as the training
text has them.  Their log-odds are mixed by weights that a gate picks (which bit it is, and the
longest context that has been seen), learned online by logistic gradient steps; a last table
corrects the mixed probability by what really followed it.  So every text, unknown words
included, has a probability, and its total bits per byte follow from the score.

A byte's cost depends only on itself and the six bytes before it.  So every distinct run of seven
bytes (a gram) is counted and priced once, and its cost goes back to the documents.  The counts
are exact and grow with the corpus.  Grams are dealt to buckets by a hash of their last four
context bytes, so a bucket has all that follows its contexts.  Contexts of one and two bytes are
few whatever the corpus; they are counted over all buckets and sent to all tasks.  Every bucket
learns weights from its grams; their average, by how often each was used, is the one model that
prices all text.

Texts travel in compressed chunks of about 8 MB: a chunk sends each bucket its distinct grams and
words, and gets their costs and counts back in the same order.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrend.llm.tables import column_type, encode_words, sums, text_of, text_slices, written

#: Bytes of context of the predictors.
ORDERS = (1, 2, 4, 5, 6)
LONGEST = ORDERS[-1]
#: Contexts up to this length are counted over all buckets: at most 2^24 pairs of context and byte.
SHARED = 2
#: Drops all but the last four context bytes of a gram, by which it finds its bucket.
HOME = np.uint64(24)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Cells of the correcting table, over log-odds from -8 to 8.
STEPS = 33
RATE = 0.2
#: Online steps over a bucket's grams, however many there are, so that its size does not show in the weights.
LEARNED = 64
#: Grams priced at a time, and counted at a time.
PRICED = 1 << 17
COUNTED = 1 << 19
#: Bytes of text in a chunk, and for each bucket of grams.
CHUNK_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20


def grams(words: pa.Array, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The gram of every byte of a chunk's documents, and the offsets of the documents' bytes.

    The last of ``words`` is empty and stands for the end of a document.
    """
    spelled = pc.binary_join_element_wise(words.cast(pa.binary()), b" ", b"")
    size = pc.binary_length(spelled).to_numpy(zero_copy_only=False)
    places = np.insert(ids, ends, len(words) - 1)
    offsets = np.concatenate([[0], np.cumsum(size[places], dtype=np.int64)])[
        np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])]
    text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(places)], pa.int32()), spelled.take(pa.array(places))), b"")
    data = np.frombuffer(text[0].as_buffer(), np.uint8)
    found = np.zeros((len(data), 8), np.uint8)  # the bytes of little-endian numbers
    found[:, 0] = data
    for back in range(1, LONGEST + 1):
        found[back:, LONGEST + 1 - back] = data[:-back]
        for place in range(back):  # nothing stands before a document
            first = offsets[:-1] + place
            found[first[first < offsets[1:]], LONGEST + 1 - back] = 0
    return found.view("<u8").ravel(), offsets


def distinct_grams(found: np.ndarray, learns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams in order, and how often each occurs where ``learns``; ``found`` is used up."""
    found <<= np.uint64(1)  # in place, as these are the largest arrays of a task
    found |= learns
    found.sort()
    first = np.concatenate([[0], np.flatnonzero((found[1:] ^ found[:-1]) > 1) + 1])
    whole = found[first] >> np.uint64(1)
    return whole, np.add.reduceat(found.view(np.uint8)[::8] & 1, first, dtype=np.int64)


def levels(whole: np.ndarray, n: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """From the longest order down: the order, its distinct (context, byte) entries, their counts, each gram's entry."""
    entries, ids, above = whole, np.arange(len(whole)), LONGEST
    for order in reversed(ORDERS):
        if order < above:
            short = entries >> np.uint64(8 * (above - order + 1)) << np.uint64(8) | entries & np.uint64(255)
            entries, place = np.unique(short, return_inverse=True)
            n, ids, above = np.bincount(place, n, len(entries)).astype(np.int64), place[ids], order
        yield order, entries, n, ids


def bit_counts(entries: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of a byte's 8 bits and each entry: how often the bit was 1 after the same context and bits, and how often it was seen."""
    ones, seen = np.empty((8, len(entries)), np.float32), np.empty((8, len(entries)), np.float32)
    for i in range(8):
        node = entries >> np.uint64(8 - i)
        new = np.concatenate([[True], node[1:] != node[:-1]])
        first, group = np.flatnonzero(new), np.cumsum(new) - 1
        bit = (entries >> np.uint64(7 - i) & np.uint64(1)).astype(np.int64)
        seen[i] = np.add.reduceat(n, first)[group]
        ones[i] = np.add.reduceat(n * bit, first)[group]
    return ones, seen


@dataclass
class Mixer:
    """What is learned beside the counts: gated weights, how often each gate was used, and the correcting table as (ones, all)."""

    weights: np.ndarray
    used: np.ndarray
    table: np.ndarray

    @classmethod
    def fresh(cls) -> Mixer:
        centre = 1 / (1 + np.exp(-np.linspace(-8, 8, STEPS)))
        table = np.stack([centre, np.ones(STEPS)]) * 20.0
        weights = np.vstack([np.full(len(ORDERS), 0.2), 0.2 + 0.3 * np.eye(len(ORDERS))])  # the longest seen leads
        return cls(np.tile(weights, (8, 1)), np.zeros((8 * len(weights), 1)), np.repeat(table[:, None], 8, 1))

    def learned(self) -> np.ndarray:
        """What was learned since :meth:`fresh`, as numbers that add up over mixers."""
        return np.concatenate([(self.weights * self.used).ravel(), self.used.ravel(), (self.table - Mixer.fresh().table).ravel()])

    @classmethod
    def average(cls, total: np.ndarray) -> Mixer:
        """The mixer of the summed ``learned`` numbers of many; gates that none has used stay fresh."""
        mixer = cls.fresh()
        weights, used, table = np.split(total, np.cumsum([mixer.weights.size, mixer.used.size]))
        mixer.used = used.reshape(mixer.used.shape)
        mixer.weights = np.where(mixer.used > 0, weights.reshape(mixer.weights.shape) / np.maximum(mixer.used, 1), mixer.weights)
        mixer.table += table.reshape(mixer.table.shape)
        return mixer

    def mixed(self, i: int, ones: list[np.ndarray], seen: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Gate, the predictors' log-odds, their mixture's log-odds, and its cell in the table."""
        gate = np.zeros(len(ones[0]), np.int64)
        odds = np.empty((len(ORDERS), len(gate)), np.float32)
        for k, (n1, n) in enumerate(zip(ones, seen)):
            odds[k] = np.log((n1 + 0.2) / (np.maximum(n - n1, 0) + 0.2))
            gate[n >= 2] = k + 1
        gate += i * (len(ORDERS) + 1)
        total = np.clip(np.einsum("nk,kn->n", self.weights[gate], odds), -8, 8)
        return gate, odds, total, np.rint((total + 8) * (STEPS - 1) / 16).astype(np.int64)

    def learn(self, i: int, bit: np.ndarray, n: np.ndarray, ones: list[np.ndarray], seen: list[np.ndarray]) -> None:
        """One online step for bit number ``i`` of grams that occur ``n`` times, each predicted from all other text."""
        gate, odds, total, cell = self.mixed(i, [np.maximum(x - bit, 0) for x in ones], [np.maximum(x - 1, 0) for x in seen])
        wrong = n * (bit - 1 / (1 + np.exp(-total)))
        share = np.bincount(gate, n, len(self.weights))
        self.used[:, 0] += share
        share = np.maximum(share, 1)
        for k in range(len(ORDERS)):
            self.weights[:, k] += RATE * np.bincount(gate, wrong * odds[k], len(self.weights)) / share
        self.table[0, i] += np.bincount(cell, n * bit, STEPS)
        self.table[1, i] += np.bincount(cell, n, STEPS)

    def cost(self, i: int, bit: np.ndarray, ones: list[np.ndarray], seen: list[np.ndarray]) -> np.ndarray:
        """The log10 probability of bit number ``i``."""
        _, _, odds, cell = self.mixed(i, ones, seen)
        refined = (1 / (1 + np.exp(-odds)) + (self.table[0, i] / self.table[1, i])[cell]) / 2
        return np.log10(np.where(bit > 0, refined, 1 - refined))


Shared = dict[int, tuple[np.ndarray, np.ndarray]]


class Counts:
    """How often each bit of some distinct grams was seen and was 1 after the same context, by predictor.

    ``n`` are the grams' counts in training; ``shared`` has, by order, the entries and corpus-wide
    counts of contexts that reach beyond these grams.
    """

    def __init__(self, whole: np.ndarray, n: np.ndarray, shared: Shared) -> None:
        self.whole, self.orders = whole, []
        for order, entries, own, ids in levels(whole, n):
            if order in shared:
                wide, total = shared[order]
                every = np.union1d(entries, wide)
                place, own = np.searchsorted(every, entries), np.zeros(len(every), np.int64)
                own[np.searchsorted(every, wide)] = total
                entries, ids = every, place[ids]
            self.orders.insert(0, (ids, *bit_counts(entries, own)))

    def bit(self, i: int, at: np.ndarray | slice) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Bit number ``i`` of the grams ``at``, and the predictors' counts of ones and of all."""
        bit = (self.whole[at] >> np.uint64(7 - i) & np.uint64(1)).astype(np.float32)
        return bit, [ones[i][ids[at]] for ids, ones, _ in self.orders], [seen[i][ids[at]] for ids, _, seen in self.orders]


def spread(whole: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each gram's last four context bytes."""
    return (whole >> HOME) * MULTIPLIER >> np.uint64(32)


def portions(whole: np.ndarray) -> Iterator[np.ndarray]:
    """Places of about ``COUNTED`` grams at a time; grams with the same last four context bytes stay together."""
    parts = -(-len(whole) // COUNTED)
    part = (spread(whole) >> np.uint64(8)) % np.uint64(max(1, parts))  # other bits than the bucket's
    for i in range(parts):
        yield np.flatnonzero(part == i)


def learn(whole: np.ndarray, n: np.ndarray, shared: Shared) -> Mixer:
    """A mixer that has seen every gram of the training text once, in random order."""
    mixer = Mixer.fresh()
    rounds = max(1, LEARNED // max(1, -(-len(whole) // COUNTED)))
    for places in portions(whole):
        counts, often = Counts(whole[places], n[places], shared), n[places]
        known = np.random.default_rng(0).permutation(np.flatnonzero(often))
        for at in np.array_split(known, min(rounds, len(known)) or 1):
            for i in range(8):
                bit, ones, seen = counts.bit(i, at)
                mixer.learn(i, bit, often[at], ones, seen)
    return mixer


def prices(whole: np.ndarray, n: np.ndarray, shared: Shared, mixer: Mixer) -> np.ndarray:
    """The log10 probability of each gram's last byte after the others; ``whole`` are distinct grams in order."""
    cost = np.zeros(len(whole))
    for places in portions(whole):
        counts = Counts(whole[places], n[places], shared)
        for start in range(0, len(places), PRICED):
            at = slice(start, start + PRICED)
            for i in range(8):
                cost[places[at]] += mixer.cost(i, *counts.bit(i, at))
    return cost


def packed(values: np.ndarray) -> bytes:
    """Numbers byte plane by byte plane, compressed: their high bytes are mostly alike."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def steps(values: np.ndarray) -> np.ndarray:
    """Differences of neighbours, which are small in sorted numbers; ``cumsum`` undoes it."""
    return np.diff(values, prepend=values.dtype.type(0))


def dealt(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts hashes by bucket and leaves each bucket's in place, and the sorted buckets."""
    bucket = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    return order, bucket[order]


def chunks(docs: DataFrame, held_out: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Documents in chunks: a row holds the documents' ids and their compressed texts; ``size`` is their bytes."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=CHUNK_BYTES):
            texts = part.column("text")
            data = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "")[0].as_buffer()
            row = {"doc_ids": part.column("doc_id"), "held_out": part.column("held_out"),
                   "sizes": pc.binary_length(texts).cast(pa.int32())}
            yield pa.RecordBatch.from_arrays(
                [pa.array([int.from_bytes(os.urandom(7), "big")], pa.int64()), pa.array([data.size], pa.int64()),
                 pa.array([zstandard.compress(data, 3)], pa.binary()),
                 *(pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in row.values())],
                names=["chunk", "size", "texts", *row])

    schema = f"chunk long, size long, texts binary, doc_ids array<{column_type(docs, doc_id)}>, held_out array<boolean>, sizes array<int>"
    return docs.select(docs[doc_id].alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       text_of(docs, text).alias("text")).mapInArrow(run, schema)


def chunk_words(texts: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Word numbers of a chunk's documents, the documents' offsets, the distinct words, and their hashes.

    The last word is empty and stands for the end of a document.
    """
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    strings = pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(zstandard.decompress(texts)))
    ids, offsets, words = encode_words(strings)
    words = pa.concat_arrays([words, pa.array([""], words.type)])
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words.cast(pa.binary()).to_pylist()), np.uint64, len(words))
    return ids, offsets, words, hashes


def bucket_counts(cut: DataFrame, buckets: int) -> DataFrame:
    """One row for each bucket: its distinct grams and their counts in training, and what its chunks get back.

    For each of its ``chunks`` in turn, ``places`` has where the chunk's grams stand among the
    bucket's, and ``word_n`` the counts of the chunk's words.  ``tokens`` and ``distinct`` are
    the bucket's words in training.
    """
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                learns = ~batch.column("held_out")[row].values.to_numpy(zero_copy_only=False)
                ids, offsets, words, hashes = chunk_words(batch.column("texts")[row].as_py(), batch.column("sizes")[row].values.to_numpy())
                often = np.bincount(ids, np.repeat(learns, np.diff(offsets)), len(words)).astype(np.int64)
                often[-1] = learns.sum()
                found, bounds = grams(words, ids, offsets[1:])
                whole, n = distinct_grams(found, np.repeat(learns, np.diff(bounds)))
                del found
                keys, place = np.unique(hashes, return_inverse=True)
                often = np.bincount(place, often, len(keys)).astype(np.int64)
                gram_order, gram_bucket = dealt(spread(whole), buckets)
                word_order, word_bucket = dealt(keys, buckets)
                whole, n, keys, often = whole[gram_order], n[gram_order], keys[word_order], often[word_order]
                here = np.union1d(gram_bucket, word_bucket)
                g = np.append(np.searchsorted(gram_bucket, here), len(whole))
                w = np.append(np.searchsorted(word_bucket, here), len(keys))
                cut_up = lambda values, ends: [packed(values[a:b]) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(here, pa.int32()), "chunk": pa.array(np.repeat(batch.column("chunk")[row].as_py(), len(here)), pa.int64()),
                    "grams": [packed(steps(whole[a:b])) for a, b in zip(g, g[1:])], "n": cut_up(n, g),
                    "words": cut_up(keys, w), "word_n": cut_up(often, w)})

    def gathered(rows: pa.Table, keys: str, n: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
        sent = [unpacked(data, np.uint64) for data in rows[keys].to_pylist()]
        if keys == "grams":
            sent = [np.cumsum(part, dtype=np.uint64) for part in sent]
        sizes = [len(part) for part in sent]
        whole, place = np.unique(np.concatenate(sent), return_inverse=True)
        often = np.concatenate([unpacked(data, np.int64) for data in rows[n].to_pylist()])
        return whole, np.bincount(place, often, len(whole)).astype(np.int64), place, sizes

    def combine(rows: pa.Table) -> pa.Table:
        _, often, place, word_sizes = gathered(rows, "words", "word_n")
        word_n, tokens, distinct = packed(often[place]), often.sum(), np.count_nonzero(often)
        whole, n, place, sizes = gathered(rows, "grams", "n")
        return pa.table({"bucket": rows["bucket"][:1], "grams": [packed(steps(whole))], "n": [packed(n)],
                         "chunks": pa.array([rows["chunk"].to_pylist()], pa.list_(pa.int64())),
                         "sizes": pa.array([sizes], pa.list_(pa.int32())), "places": [packed(steps(place.astype(np.int32)))],
                         "word_sizes": pa.array([word_sizes], pa.list_(pa.int32())), "word_n": [word_n],
                         "tokens": pa.array([tokens], pa.int64()), "distinct": pa.array([distinct], pa.int64())})

    return (cut.select("chunk", "texts", "held_out", "sizes")
            .mapInArrow(send, "bucket int, chunk long, grams binary, n binary, words binary, word_n binary")
            .groupBy("bucket").applyInArrow(combine, "bucket int, grams binary, n binary, chunks array<long>, sizes array<int>, "
                                            "places binary, word_sizes array<int>, word_n binary, tokens long, distinct long"))


def _bucket_grams(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
    whole = np.cumsum(unpacked(batch.column("grams")[row].as_py(), np.uint64), dtype=np.uint64)
    return whole, unpacked(batch.column("n")[row].as_py(), np.int64)


def shared_counts(counted: DataFrame) -> Shared:
    """By order up to ``SHARED``: the corpus's pairs of context and next byte, and their counts in training."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                whole, n = _bucket_grams(batch, row)
                short = whole >> np.uint64(8 * (LONGEST - SHARED + 1)) << np.uint64(8) | whole & np.uint64(255)
                entries, place = np.unique(short[n > 0], return_inverse=True)
                yield pa.RecordBatch.from_pydict({"entry": entries.astype(np.int64),
                                                  "n": np.bincount(place, n[n > 0], len(entries)).astype(np.int64)})

    found = (counted.select("grams", "n").mapInArrow(count, "entry long, n long")
             .groupBy("entry").agg(F.sum("n").alias("n")).toArrow().sort_by("entry"))
    entries, n = found["entry"].to_numpy().astype(np.uint64), found["n"].to_numpy()
    shared = {}
    for order in range(SHARED, 0, -1):
        shared[order] = entries, n
        entries, place = np.unique(entries >> np.uint64(16) << np.uint64(8) | entries & np.uint64(255), return_inverse=True)
        n = np.bincount(place, n, len(entries)).astype(np.int64)
    return shared


def trained(counted: DataFrame, shared: Shared) -> Mixer:
    """The average of the mixers that the buckets learn; its size never depends on the data."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(Mixer.fresh().learned()))
        for batch in batches:
            for row in range(batch.num_rows):
                total += learn(*_bucket_grams(batch, row), shared).learned()
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(total), dtype=np.int32), "value": total})

    rows = (counted.select("grams", "n").mapInArrow(run, "place int, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).toArrow())
    total = np.zeros(len(Mixer.fresh().learned()))
    total[rows["place"].to_numpy()] = rows["value"].to_numpy()
    return Mixer.average(total)


def answers(counted: DataFrame, shared: Shared, mixer: Mixer) -> DataFrame:
    """For each chunk and bucket: the costs of the chunk's grams there and the counts of its words, in order."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cost = prices(*_bucket_grams(batch, row), shared, mixer).astype(np.float16)
                place = np.cumsum(unpacked(batch.column("places")[row].as_py(), np.int32), dtype=np.int64)
                word_n = unpacked(batch.column("word_n")[row].as_py(), np.int64)
                ends, word_ends = (np.cumsum(batch.column(c)[row].values.to_numpy(), dtype=np.int64)[:-1] for c in ("sizes", "word_sizes"))
                sent = batch.column("chunks")[row].values
                yield pa.RecordBatch.from_pydict({
                    "chunk": sent, "bucket": pa.array(np.repeat(batch.column("bucket")[row].as_py(), len(sent)), pa.int32()),
                    "costs": [packed(cost[part]) for part in np.split(place, ends)],
                    "word_n": [packed(part) for part in np.split(word_n, word_ends)]})

    return (counted.select("bucket", "grams", "n", "chunks", "sizes", "places", "word_sizes", "word_n")
            .mapInArrow(run, "chunk long, bucket int, costs binary, word_n binary"))


def scores(docs: DataFrame, held_out: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``, learned from the rows where ``held_out`` is not true.

    Columns: doc_id, held_out, n_tokens (words and the end), n_known (those seen in training),
    train_tokens, base_score (log10 probability under smoothed word counts) and score (that of the
    mixed model).  A null or empty text is one token, its end.  With nothing to learn from, every
    bit is a coin toss.
    """
    cut = written(chunks(docs, held_out, text, doc_id), "text-chunks")
    buckets = max(1, -(-cut.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] // BUCKET_BYTES))
    counted = written(bucket_counts(cut, buckets), "gram-counts")
    tokens, distinct = counted.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "distinct"))).first()
    floor = np.log10(tokens + 0.1 * (distinct + 1))
    shared = shared_counts(counted)
    back = answers(counted, shared, trained(counted, shared))

    def total(chunk: pa.Table, back: pa.Table) -> pa.Table:
        back = back.sort_by("bucket")
        sizes, held = (chunk[c].chunk(0)[0].values for c in ("sizes", "held_out"))
        ids, offsets, words, hashes = chunk_words(chunk["texts"][0].as_py(), sizes.to_numpy())
        keys, place = np.unique(hashes, return_inverse=True)
        n = np.empty(len(keys))
        n[dealt(keys, buckets)[0]] = np.concatenate([unpacked(data, np.int64) for data in back["word_n"].to_pylist()])
        n = n[place]
        whole = lambda value: sums(value[ids], offsets) + value[-1]

        found, bounds = grams(words, ids, offsets[1:])
        coded = pa.array(found).dictionary_encode()
        distinct_found = coded.dictionary.to_numpy()
        order = np.argsort(distinct_found)
        cost = np.empty(len(order))
        cost[order[dealt(spread(distinct_found[order]), buckets)[0]]] = np.concatenate(
            [unpacked(data, np.float16) for data in back["costs"].to_pylist()])
        return pa.table({"doc_id": chunk["doc_ids"].chunk(0)[0].values, "held_out": held, "n_tokens": np.diff(offsets) + 1,
                         "n_known": whole((n > 0).astype(np.int64)), "train_tokens": np.full(len(held), tokens),
                         "base_score": whole(np.log10(n + 0.1) - floor),
                         "score": np.add.reduceat(cost[coded.indices.to_numpy()], bounds[:-1])})

    schema = (f"doc_id {column_type(docs, doc_id)}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
              "base_score double, score double")
    documents = cut.select(F.col("chunk").alias("home"), "texts", "doc_ids", "held_out", "sizes")
    return documents.groupBy("home").cogroup(back.groupBy("chunk")).applyInArrow(total, schema)
