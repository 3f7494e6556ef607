"""Alignment of the tokens that two tokenizers make of the same text.

Both token sequences spell the same bytes, so they are merged by the places where tokens end: a link
joins two tokens that share bytes, and where tokens of both end the text is cut into groups.  All
documents of a batch are merged at once: one vector holds every document's place in both sequences,
and each step emits a link for each, advances the token that ends first (both at a cut) and drops the
documents that are done.  Long documents go as several, starting at known cuts, so that a batch takes
about as many steps as a short document has tokens.

How often two ids are linked is counted over the whole corpus.  Documents travel in chunks of about
3 MB: a chunk keeps its links as numbers of its distinct id pairs, sends one row for each pair, and
gets the corpus-wide counts back.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrend.llm.tables import column_type, sums, text_of, text_slices, written
from geotrend.llm.tokens import Vocabulary

CHUNK_BYTES = 3 << 20
#: Bytes of text aligned at a time, which bounds a task's memory.
ALIGNED_BYTES = 1 << 20
#: Tokens after which a long document may start anew as another one.
LANE = 512


@dataclass
class Pieces:
    """A SentencePiece model, whose pieces hold spaces only at their start; ships to tasks as bytes."""

    model: bytes

    @classmethod
    def read(cls, path: str) -> Pieces:
        with open(path, "rb") as file:
            return cls(file.read())

    def __getstate__(self) -> dict:
        return {"model": self.model}

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def spelled(self) -> pa.Array:
        """The bytes of each token; ``<0xHH>`` stands for one byte and U+2581 for a space."""
        of = self.processor
        return pa.array([bytes([int(piece[3:5], 16)]) if of.is_byte(i) else piece.replace("▁", " ").encode()
                         for i, piece in enumerate(map(of.id_to_piece, range(of.get_piece_size())))], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text, and the texts' offsets.

        No piece crosses a space after another character, so each distinct word is encoded once;
        texts with spaces in a row or at an end are encoded whole.
        """
        loose = pc.match_substring_regex(texts, "^ |  | $|▁")
        lists = pc.split_pattern(pc.if_else(loose, "", texts), " ")
        coded = lists.flatten().dictionary_encode()
        count = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        places = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        alone = np.flatnonzero(loose.to_numpy(zero_copy_only=False))
        places[(np.cumsum(count) - count)[alone]] = len(coded.dictionary) + np.arange(len(alone))
        ids = self.processor.encode(coded.dictionary.to_pylist() + texts.take(pa.array(alone)).to_pylist(), num_threads=1)
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, size.sum())
        return _copies(flat, size, places), np.concatenate([[0], np.cumsum(size[places])])[np.concatenate([[0], np.cumsum(count)])]


def _copies(flat: np.ndarray, size: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The stretches of ``flat`` (of the given sizes) that ``places`` names, one after the other."""
    n = size[places]
    return flat[np.arange(n.sum()) + np.repeat((np.cumsum(size) - size)[places] - (np.cumsum(n) - n), n)]


def _kept(ids: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and offsets with the texts outside ``keep`` made empty."""
    size = np.diff(offsets)
    return ids[np.repeat(keep, size)], np.concatenate([[0], np.cumsum(size * keep)])


def merged(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts of two token sequences that spell the same bytes.

    ``a_ends`` and ``b_ends`` are the places where tokens end; ``starts`` are the first A tokens of
    the documents.  Returns the linked tokens of A and B, and the last tokens of A and B before each
    cut, in order.
    """
    if not len(a_ends):
        return (np.zeros(0, np.int64),) * 4
    # Every LANE-th end of an A token starts a document of its own if a B token ends there too.
    some = np.arange(LANE - 1, len(a_ends) - 1, LANE)
    some = some[b_ends[np.searchsorted(b_ends, a_ends[some])] == a_ends[some]]
    a = np.union1d(starts, some + 1)
    stop = np.append(a[1:], len(a_ends))
    b = np.where(a > 0, np.searchsorted(b_ends, a_ends[a - 1]) + 1, 0)
    links, cuts = [], []
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        links.append((a, b))
        both = a_end == b_end
        cuts.append((a[both], b[both]))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    (link_a, link_b), (cut_a, cut_b) = ([np.concatenate(side) for side in zip(*found)] for found in (links, cuts))
    return link_a, link_b, np.sort(cut_a), np.sort(cut_b)


@dataclass
class Aligner:
    """Two vocabularies, and what tasks derive from them once."""

    a: Vocabulary
    b: Pieces

    def __getstate__(self) -> dict:
        return {"a": self.a, "b": self.b}

    @cached_property
    def spelled(self) -> tuple[pa.Array, pa.Array]:
        by_id = dict(zip(self.a.ranks.values(), self.a.ranks))
        return pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary()), self.b.spelled

    @cached_property
    def written_ids(self) -> pa.Array:
        """Ids in decimal with what may follow them: of A with a comma or a bar, of B with a comma, a semicolon or nothing."""
        return pa.array([f"{i}{end}" for tokens, ends in zip(self.spelled, (",|", (",", ";", ""))) for end in ends for i in range(len(tokens))])

    def exact(self, ids: np.ndarray, offsets: np.ndarray, spelled: pa.Array, texts: pa.Array) -> np.ndarray:
        """Which texts their tokens spell exactly."""
        tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spelled.take(pa.array(ids)))
        return pc.equal(pc.binary_join(tokens, b""), texts.cast(pa.binary())).to_numpy(zero_copy_only=False)

    def align(self, texts: pa.Array) -> dict[str, np.ndarray | list]:
        """Per text: n_a, n_b, n_groups, n_links and groups_sha256; and all links as ``a`` and ``b`` ids, text by text."""
        texts = pc.fill_null(texts, "")
        spaced = pc.binary_join_element_wise(" ", texts, "")
        lists = self.a.encode(spaced)
        a, a_at = np.concatenate([np.zeros(0, np.int64), *lists]).astype(np.int64), np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])
        b, b_at = self.b.encode(texts)
        keep = pc.not_equal(texts, "").to_numpy(zero_copy_only=False) & self.exact(a, a_at, self.spelled[0], spaced) & self.exact(b, b_at, self.spelled[1], spaced)
        (a, a_at), (b, b_at) = _kept(a, a_at, keep), _kept(b, b_at, keep)
        a_ends, b_ends = (np.cumsum(pc.binary_length(s).to_numpy(zero_copy_only=False)[ids], dtype=np.int64) for s, ids in zip(self.spelled, (a, b)))
        link_a, link_b, cut_a, cut_b = merged(a_ends, b_ends, a_at[:-1][keep])
        order = np.argsort(link_a, kind="stable")
        link_a, link_b = link_a[order], link_b[order]
        link_at, cut_at = np.searchsorted(link_a, a_at), np.searchsorted(cut_a, a_at)
        return {"n_a": np.diff(a_at), "n_b": np.diff(b_at), "n_groups": np.diff(cut_at), "n_links": np.diff(link_at),
                "groups_sha256": self._hashes(a, b, cut_a, cut_b, a_at + b_at), "a": a[link_a], "b": b[link_b]}

    def _hashes(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, at: np.ndarray) -> list[str]:
        """Each text's hash of its groups ``a1,a2|b1;a3|b2,b3``; without tokens it is empty."""
        n_a, n_b = (len(s) for s in self.spelled)
        groups_a, groups_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
        ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ends_a[cut_a], ends_b[cut_b] = 1, 1
        # A group's A tokens stand after all earlier B tokens, and its B tokens after its A tokens too.
        place_a = np.arange(len(a)) + np.repeat(cut_b + 1 - groups_b, groups_a)
        place_b = np.arange(len(b)) + np.repeat(cut_a + 1, groups_b)
        item = np.empty(len(a) + len(b), np.int64)
        item[place_a], item[place_b] = a + n_a * ends_a, 2 * n_a + b + n_b * ends_b
        item[at[1:][np.diff(at) > 0] - 1] += n_b
        size = pc.binary_length(self.written_ids).to_numpy(zero_copy_only=False)[item]
        edges = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])[at]
        text = memoryview(self.written_ids.cast(pa.large_string()).take(pa.array(item)).buffers()[2] or b"")
        return [hashlib.sha256(text[start:end]).hexdigest() if end > start else "" for start, end in zip(edges.tolist(), edges[1:].tolist())]


def chunks(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """Aligned documents with the number of their chunk, their links as numbers of its distinct id pairs, and on its first row these pairs with their counts."""
    n_b = len(aligner.b.spelled)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=CHUNK_BYTES):
            found = {}
            for texts in text_slices([part], limit=ALIGNED_BYTES):
                some = aligner.align(texts.column("text"))
                some["pairs"] = some.pop("a") * n_b + some.pop("b")
                for name, value in some.items():
                    found.setdefault(name, []).append(value)
            found = {name: np.concatenate(found.pop(name)) for name in list(found)}
            coded = pa.array(found.pop("pairs")).dictionary_encode()
            number = np.full(part.num_rows, int.from_bytes(os.urandom(7), "big"))
            links = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(found["n_links"])]), pa.int32()), coded.indices.cast(pa.int32()))
            first = lambda values: pa.ListArray.from_arrays(pa.array(np.minimum(np.arange(part.num_rows + 1), 1) * len(values), pa.int32()), values)
            row = {"chunk": pa.array(number, pa.int64()), "doc_id": part.column("doc_id"), **{name: pa.array(value) for name, value in found.items()},
                   "links": links, "pairs": first(coded.dictionary),
                   "n": first(pa.array(np.bincount(coded.indices.to_numpy(zero_copy_only=False), minlength=len(coded.dictionary))))}
            yield pa.RecordBatch.from_arrays(list(row.values()), names=list(row))

    schema = (f"chunk long, doc_id {column_type(docs, 'doc_id')}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "links array<int>, pairs array<long>, n array<long>")
    return docs.select("doc_id", text_of(docs).alias("text")).mapInArrow(run, schema)


def aligned(docs: DataFrame, a: Vocabulary, b: Pieces) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): how its tokens of ``a`` and ``b`` line up.

    Columns: doc_id; n_a, n_b; n_groups; groups_sha256 (of all groups with their ids); n_links;
    count_sum, the sum over links of how often their two ids are linked in all documents; and n_best,
    the links whose B id is linked with no A id more often.  ``a`` encodes a space and the text, and
    ``b`` puts that space there itself; special tokens spelled in a text are text.  A text that is
    null, empty or not spelled exactly by its tokens has none: zeros and an empty hash.
    """
    aligner = Aligner(replace(a, added={}), b)
    cut = written(chunks(docs, aligner), "aligned")
    sent = cut.select("chunk", F.posexplode(F.arrays_zip("pairs", "n")).alias("place", "p")).select(
        "chunk", "place", F.col("p.pairs").alias("pair"), F.col("p.n").alias("n"))
    counted = written(sent.groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    b_id = F.col("pair") % len(b.spelled)
    # One row for each id of B, so this side is bounded by its vocabulary.
    highest = counted.groupBy(b_id.alias("b")).agg(F.max("n").alias("highest"))
    ranked = counted.join(F.broadcast(highest), b_id == F.col("b")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    back = sent.select("chunk", "place", "pair").join(ranked, "pair").select("chunk", "place", "n", "best")

    def total(chunk: pa.Table, counts: pa.Table) -> pa.Table:
        place, links = counts["place"].to_numpy(), pc.list_flatten(chunk["links"]).to_numpy()
        at = np.concatenate([[0], np.cumsum(chunk["n_links"].to_numpy())])
        for name, source in (("n_best", "best"), ("count_sum", "n")):
            value = np.zeros(len(place), np.int64)
            value[place] = counts[source].to_numpy()
            chunk = chunk.append_column(name, pa.array(sums(value[links], at)))
        return chunk.drop_columns(["home", "links"])

    schema = f"doc_id {column_type(docs, 'doc_id')}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    documents = cut.select(F.col("chunk").alias("home"), "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links")
    return documents.groupBy("home").cogroup(back.groupBy("chunk")).applyInArrow(total, schema)
