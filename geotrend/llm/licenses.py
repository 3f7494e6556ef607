"""Licence notices in text, through a positional index of the notices' rarest words.

``TEMPLATES`` holds notices with their labels and the key phrases that make them binding.  Each
template is filed under its rarest words, rarest by document frequency over the whole table.  A
text that contains such a word looks up its postings: a posting at place p in the template and a
word at place q in the text say that the notice would start at q - p.  Starts are kept where the
template's other rare words stand at their own places too, and where every key phrase stands at
its place word by word.

A text's words are lower-cased (A-Z) runs of letters, digits and characters beyond ASCII.  All
work is row-local column expressions; only the word frequencies, at most one number for each word
of the templates, are gathered.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrend.functions.fence import once
from geotrend.llm.tables import text_hash, text_of

#: Separates words: every ASCII character but letters and digits.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: How many of its rarest words a template is filed under.
RARE = 4
#: Share of a template's rare words that have to agree on its start.
AGREEMENT = 0.75


@dataclass(frozen=True)
class Template:
    """A notice in lower-case words.  ``keys`` are its mandatory phrases; ``base`` marks a plain licence name."""

    label: str
    text: str
    keys: tuple[str, ...]
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()

    def key_places(self) -> list[tuple[int, list[str]]]:
        found = []
        for key in self.keys:
            phrase = key.split()
            at = next(i for i in range(len(self.words)) if self.words[i:i + len(phrase)] == phrase)
            found.append((at, phrase))
        return found


def _name(label: str, phrase: str) -> Template:
    return Template(label, phrase, (phrase,), base=True)


#: Licence names and the usual short notices, in the words of the public licence texts.
TEMPLATES = (
    _name("gpl", "gnu general public license"),
    _name("apache", "apache license"),
    _name("cc-by", "cc by"),
    _name("mit", "mit license"),
    Template("gpl-3.0", "gnu general public license version 3", ("gnu general public license version 3",)),
    Template("gpl-2.0", "gnu general public license version 2", ("gnu general public license version 2",)),
    *(Template(f"gpl-{version}.0", f"gnu general public license as published by the free software foundation either version {version} of the license",
               ("gnu general public license", f"version {version} of the license")) for version in (2, 3)),
    Template("lgpl", "gnu lesser general public license", ("lesser general public license",)),
    Template("agpl", "gnu affero general public license", ("affero general public license",)),
    Template("apache-2.0", "apache license version 2 0", ("apache license version 2 0",)),
    Template("cc-by-nc", "cc by nc", ("cc by nc",)),
    Template("cc-by-sa", "cc by sa", ("cc by sa",)),
    Template("cc-by-nd", "cc by nd", ("cc by nd",)),
    Template("mpl-2.0", "mozilla public license version 2 0", ("mozilla public license",)),
    *(Template(label, f"spdx license identifier {words}", (f"spdx license identifier {words}",)) for label, words in (
        ("mit", "mit"), ("apache-2.0", "apache 2 0"), ("gpl-2.0", "gpl 2 0"), ("gpl-3.0", "gpl 3 0"), ("bsd", "bsd"), ("mpl-2.0", "mpl 2 0"))),
    Template("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             ("permission is hereby granted", "free of charge")),
    Template("bsd-text", "redistribution and use in source and binary forms with or without modification are permitted",
             ("redistribution and use in source and binary forms",)),
    Template("isc-text", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
             ("permission to use copy modify", "with or without fee")),
)


def words_of(text: Column) -> Column:
    """A text's words in order."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, BREAKS), lambda w: w != "")


def frequencies(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, text: str = "text") -> dict[str, int]:
    """In how many rows of ``docs`` each word of the templates occurs."""
    known = F.array(*[F.lit(w) for w in sorted({w for t in templates for w in t.words})])
    found = docs.select(F.explode(F.array_intersect(words_of(text_of(docs, text)), known)).alias("word"))
    # One row for each word of the templates at most.
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def rare_words(template: Template, frequency: dict[str, int]) -> list[tuple[str, int]]:
    """The template's ``RARE`` rarest words (ties: first in the template), each at its first place."""
    first = {w: i for i, w in reversed(list(enumerate(template.words)))}
    return sorted(first.items(), key=lambda w: (frequency.get(w[0], 0), w[1]))[:RARE]


def scan(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: doc_id, text_hash, n_words, notices.

    ``notices`` lists every notice found: template label, whether it is a base name, the place of
    its first word, and the share of rare words that agree.  Null and empty texts have none.
    """
    frequency = frequencies(docs, templates, text)
    rare = [rare_words(t, frequency) for t in templates]
    index = postings(rare)
    known = F.array(*[_entry(t, r) for t, r in zip(templates, rare)])
    filed = F.create_map(*[part for word, places in index.items() for part in (
        F.lit(word), F.array(*[F.struct(F.lit(n).alias("template"), F.lit(i).alias("place")) for n, i in places]))])
    words = F.col("words")
    stands = lambda start: lambda w: F.coalesce(F.get(words, start + w["place"]) == w["word"], F.lit(False))

    def proposals(word: Column, place: Column) -> Column:
        """Where templates would start for ``word`` to be in place."""
        return F.transform(F.try_element_at(filed, word), lambda p: F.struct(p["template"].alias("template"), (place - p["place"]).alias("start")))

    def rated(proposal: Column) -> Column:
        """The notice a proposal stands for; null if a key phrase is missing."""
        entry, start = F.get(known, proposal["template"]), proposal["start"]
        agreement = F.size(F.filter(entry["rare"], stands(start))) / F.size(entry["rare"])
        return F.when((start >= 0) & F.forall(entry["keys"], stands(start)), F.struct(
            entry["label"].alias("label"), entry["base"].alias("base"), start.cast("long").alias("place"), agreement.alias("agreement")))

    whole = text_of(docs, text)
    split = docs.select(docs[doc_id].alias("doc_id"), text_hash(whole).alias("text_hash"), once(words_of(whole)).alias("words"))
    placed = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("place"))), lambda p: p["word"].isin(*index))
    met = F.array_distinct(F.flatten(F.transform(placed, lambda p: proposals(p["word"], p["place"]))))
    found = F.filter(F.transform(met, rated), lambda n: n["agreement"] >= AGREEMENT)
    empty = F.array().cast("array<struct<label:string,base:boolean,place:bigint,agreement:double>>")
    return split.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"),
                        once(F.when(F.arrays_overlap("words", F.array(*[F.lit(w) for w in index])), found).otherwise(empty)).alias("notices"))


def postings(rare: list[list[tuple[str, int]]]) -> dict[str, list[tuple[int, int]]]:
    """For each filed word the templates that have it, by number, and its place there.

    A template is filed under so many of its rarest words that one of them is in place wherever
    ``AGREEMENT`` is reached.
    """
    index: dict[str, list[tuple[int, int]]] = {}
    for number, words in enumerate(rare):
        for word, place in words[:len(words) - math.ceil(AGREEMENT * len(words)) + 1]:
            index.setdefault(word, []).append((number, place))
    return index


def _entry(template: Template, rare: list[tuple[str, int]]) -> Column:
    """A template as a value: label, base, and the words that are checked, each with its place."""
    placed = lambda words: F.array(*[F.struct(F.lit(w).alias("word"), F.lit(i).alias("place")) for w, i in words])
    keys = [(w, place + i) for place, phrase in template.key_places() for i, w in enumerate(phrase)]
    return F.struct(F.lit(template.label).alias("label"), F.lit(template.base).alias("base"), placed(rare).alias("rare"), placed(keys).alias("keys"))
