"""Byte-pair token ids of many texts at once.

The vocabulary is read from a ``tokenizers`` JSON file of a byte-level model.  Its split pattern
never lets a token cross a space that follows a non-space, so a text's ids are those of its words,
each with the space before it.  Every distinct word of a batch is encoded once and its ids are
copied to all its places.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

#: How byte-level models cut text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Any white space, also outside ASCII.
SPACE = r"[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]"


def _bytes_of_letters() -> dict[str, int]:
    """Byte-level vocabularies write a byte as its Latin-1 letter if printable, else as a letter from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """Token bytes by id; ships to tasks as plain data."""

    ranks: dict[bytes, int]
    #: Tokens that are found in a text before it is cut into words, such as the end of a text.
    added: dict[str, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a ``tokenizers`` JSON file; where a text spells one of its added tokens, it gets that token's id."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        added = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        letters = _bytes_of_letters()
        return cls({bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items()
                    if token not in added}, added)

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "added": self.added}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens=self.added)

    @cached_property
    def widths(self) -> np.ndarray:
        """Bytes of each token."""
        widths = np.zeros(max(self.ranks.values()) + 1, np.int64)
        for token, i in self.ranks.items():
            widths[i] = len(token)
        return widths

    def one(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), np.uint32)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null and empty texts have none."""
        texts = pc.fill_null(texts, "")
        mixed = pc.match_substring_regex(texts, SPACE + " ").to_numpy(zero_copy_only=False)
        for token in self.added:
            mixed = mixed | pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        lists = pc.split_pattern(pc.if_else(pa.array(mixed), "", texts), " ")
        coded = lists.flatten().dictionary_encode()
        flat, starts = self._words(coded.dictionary)
        size = np.diff(starts)
        ids = coded.indices.to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)
        found = []
        for i, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
            if mixed[i]:
                found.append(np.array(self.encoding.encode(texts[i].as_py(), allowed_special="all"), np.uint32))
                continue
            words = ids[start + 1:end]
            n = size[words]
            place = np.arange(n.sum()) + np.repeat(starts[words] - (np.cumsum(n) - n), n)
            found.append(np.concatenate([self.one(coded.dictionary[int(ids[start])].as_py()), flat[place]]))
        return found

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word with a space before it, one after the other, and the words' offsets."""
        loose = pc.match_substring_regex(words, f"^$|{SPACE}$").to_numpy(zero_copy_only=False)
        spaced = pc.binary_join_element_wise(" ", words, "")
        tight = spaced.filter(pa.array(~loose))
        joined = self.one(joined_text(tight))
        bounds = np.cumsum(pc.binary_length(tight).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.searchsorted(np.cumsum(self.widths[joined]), bounds) + 1
        size = np.zeros(len(words), np.int64)
        size[~loose] = np.diff(np.concatenate([[0], cuts]))
        alone = [self.one(w) for w in spaced.filter(pa.array(loose)).to_pylist()]
        size[loose] = [len(a) for a in alone]
        starts = np.concatenate([[0], np.cumsum(size)])
        flat = np.zeros(starts[-1], np.uint32)
        flat[np.repeat(~loose, size)] = joined
        if alone:
            flat[np.repeat(loose, size)] = np.concatenate(alone)
        return flat, starts


def joined_text(words: pa.Array) -> str:
    """All words of a string array in one string."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), "")[0].as_py()
