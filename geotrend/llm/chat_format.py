"""Chat conversations as training text, by a declarative template.

A :class:`Template` says which control strings mark turns, which speakers' texts a model learns from,
and which speaker may follow which.  :func:`formatted` emits every turn as segments of text, each
with a loss flag, and checks the order of turns with a finite-state machine whose state is the last
speaker.  :func:`documents` joins a conversation's turns to one text, and :func:`turns_of` reads the
turns back from it.

Text that spells a control string gets a backslash after its first character (``<\\|im_end|>``), and
one more if it already has some, so no text can end its turn or pose as another speaker, and reading
back is exact.  Other text stays as it is.

Everything is built from Spark's own functions.  Null speakers and texts count as empty; turns go by
number (those without one first), then speaker, then text.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    opening: str = "<|im_start|>"
    divider: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    #: Speakers whose texts are learned.
    learned: tuple[str, ...] = ("assistant",)
    #: Who may speak after whom; the empty name stands for the start.
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    #: Control strings of other formats, which texts may not spell either.
    reserved: tuple[str, ...] = ("<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        starts = {c[0] for c in self.controls}
        if any(starts & set(c[1:]) for c in self.controls) or "\\" in "".join(self.controls):
            raise ValueError("a control string may not hold a backslash, nor the first character of one further in")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.divider, self.closing, *self.reserved)

    def _within(self, slashes: str) -> str:
        """A pattern for ``slashes`` after the first character of a control string."""
        rests = {}
        for control in self.controls:
            rests.setdefault(control[0], []).append(re.escape(control[1:]))
        return "|".join(rf"(?<={re.escape(first)}){slashes}(?=\\*(?:{'|'.join(rest)}))" for first, rest in rests.items())

    def escaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._within(""), r"\\")

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._within(r"\\"), "")


def formatted(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per turn: conv_id, position (from 0), in_order, and segments of text with loss flags.

    ``conversations`` has conv_id, turn, role and text; other columns are left alone.  ``in_order`` tells
    whether the speaker may follow the last one.  Turns out of order are formatted like any other.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    state = F.coalesce(F.lag("role").over(order), F.lit(""))
    steps = [(F.col("state") == last) & F.col("role").isin(*speakers) for last, speakers in template.follows.items()]
    allowed = steps[0]
    for step in steps[1:]:
        allowed = allowed | step
    # An empty name stands for the start, so a nameless turn allows nothing after it.
    allowed = allowed & ((F.col("state") != "") | (F.col("position") == 0))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    name = F.concat(F.lit(template.opening), template.escaped(F.col("role")), F.lit(template.divider))
    return (turns.withColumn("position", (F.row_number().over(order) - 1).cast("long")).withColumn("state", state)
            .select("conv_id", "position", allowed.alias("in_order"), F.array(
                segment(name, F.lit(False)),
                segment(template.escaped(F.col("text")), F.col("role").isin(*template.learned)),
                segment(F.lit(template.closing), F.lit(False))).alias("segments")))


def documents(turns: DataFrame) -> DataFrame:
    """One row per conversation of :func:`formatted`: conv_id, in_order (all turns), segments, text.

    A conversation becomes one value, so its text must stay under 2 GB; the rows of
    :func:`formatted` have no such limit.
    """
    whole = turns.groupBy("conv_id").agg(F.every("in_order").alias("in_order"),
                                         F.sort_array(F.collect_list(F.struct("position", "segments"))).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: t["segments"]))
    return (whole.select("conv_id", "in_order", segments.alias("segments"))
            .withColumn("text", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def turns_of(text: Column, template: Template = Template()) -> Column:
    """The turns in a formatted text, as it was before formatting: an array of role and text."""
    pieces = F.split(text, re.escape(template.closing))
    parts = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda p: F.split(
        F.substr(p, F.lit(len(template.opening) + 1)), re.escape(template.divider)))
    return F.transform(parts, lambda p: F.struct(template.unescaped(p[0]).alias("role"), template.unescaped(p[1]).alias("text")))


def learned_text(segments: Column, template: Template = Template()) -> Column:
    """All text under the loss flags, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescaped(s["text"])), "")
