"""Main text of web pages by a linear-chain conditional random field over their text blocks.

Every leaf block of a page is labelled article or other.  The field weighs features of the block's
ancestors and text together with the label of the block before, is trained on labelled pages by
gradient ascent of the likelihood, and labels a page by Viterbi decoding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geotrend.llm.html_blocks import blocks
from geotrend.llm.html_training import labelled_pages
from geotrend.llm.tables import column_type, text_of, text_slices

STEPS = 150
RATE = 0.1
PENALTY = 1e-3


@dataclass
class Field:
    """Weights of the labels (other, article) by feature, and of each label after each."""

    weights: dict[str, tuple[float, float]]
    moves: np.ndarray

    def labels(self, page: Sequence[Sequence[str]]) -> list[int]:
        """The most likely labels of a page's blocks."""
        if not page:
            return []
        (a, b), (c, d) = self.moves.tolist()
        back, other, article = [], 0.0, 0.0
        for features in page:
            known = [self.weights[f] for f in features if f in self.weights]
            here, there = sum(w[0] for w in known), sum(w[1] for w in known)
            back.append((c + article > a + other, d + article > b + other))
            other, article = max(a + other, c + article) + here, max(b + other, d + article) + there
        label = int(article > other)
        found = [label]
        for step in reversed(back[1:]):
            label = int(step[label])
            found.append(label)
        return found[::-1]


def train(pages: Sequence[tuple[Sequence[Sequence[str]], Sequence[int]]]) -> Field:
    """Fit a field to pages given as (features of each block, label of each block)."""
    names = sorted({f for features, _ in pages for block in features for f in block})
    number = {f: i for i, f in enumerate(names)}
    longest = max(len(labels) for _, labels in pages)
    inputs = np.zeros((len(pages), longest, len(names)), np.float32)
    truth, real = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
    for p, (features, labels) in enumerate(pages):
        truth[p, :len(labels)], real[p, :len(labels)] = labels, True
        for t, block in enumerate(features):
            inputs[p, t, [number[f] for f in block]] = 1
    seen = np.eye(2)[truth] * real[..., None]
    both = np.einsum("pti,ptj->ij", seen[:, :-1], seen[:, 1:])
    weights, moves = np.zeros((len(names), 2)), np.zeros((2, 2))
    squares = [np.zeros_like(weights), np.zeros_like(moves)]
    for _ in range(STEPS):
        score = inputs @ weights
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + score[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(moves + (score[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], step, 0)
        chance = np.exp(ahead + behind - total[:, None, None]) * real[..., None]
        pair = np.exp(ahead[:, :-1, :, None] + moves + (score + behind)[:, 1:, None, :] - total[:, None, None, None])
        slopes = [np.einsum("ptf,pti->fi", inputs, seen - chance) - PENALTY * len(pages) * weights,
                  both - (pair * real[:, 1:, None, None]).sum((0, 1)) - PENALTY * len(pages) * moves]
        for value, slope, square in zip((weights, moves), slopes, squares):
            square += slope * slope
            value += RATE * slope / (np.sqrt(square) + 1e-6) * 3
    return Field({f: tuple(w) for f, w in zip(names, weights.tolist())}, moves)


def trained(seed: int = 0) -> Field:
    """A field fitted to the labelled pages that come with the library."""
    return train([([f for _, f in blocks(page)], labels) for page, labels in labelled_pages(seed)])


def main_text(page: str | None, field: Field) -> str:
    """The article's blocks in page order, joined by one space; empty if there is none."""
    found = blocks(page or "")
    return " ".join(text for (text, _), label in zip(found, field.labels([f for _, f in found])) if label)


def extract(pages: DataFrame, field: Field, html: str = "html", url: str = "url", page_id: str = "page_id") -> DataFrame:
    """One row per row of ``pages``: page_id, url, text.  Null and empty pages have empty text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            text = pa.array([main_text(page, field) for page in part.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), text], names=["page_id", "url", "text"])

    return (pages.select(pages[page_id].alias("page_id"), pages[url].alias("url"), text_of(pages, html).alias("html"))
            .mapInArrow(run, f"page_id {column_type(pages, page_id)}, url string, text string"))
