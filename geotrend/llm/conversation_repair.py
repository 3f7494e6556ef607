"""Cheapest repair of conversations with lost, repeated, empty, cut-off or misattributed turns.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  :func:`plans` finds the cheapest edits that make a conversation sound; its audit
has one letter for each edit: ``K`` keeps a turn, ``R`` gives it to the speaker whose turn it is,
``D`` deletes it, and ``I`` inserts an empty turn.  :func:`repaired` carries the edits out.

Edits are paths through a graph whose nodes are (turns left, last speaker).  The weight of a path is
one integer: its high digits are the cost and its low digits, of fixed width, the letters of the
audit in order, with zeros after the last one.  So the smallest integer is the cheapest repair and,
among equally cheap ones, the first audit in the alphabet.  Long conversations go through in spans:
the last digit of a span names the speaker with which the next one starts, so integers stay short.

Turns go by number (those without one first), then speaker, then the hash of their text.  Planning
moves no text: it needs one byte for each turn.  Repairing moves each text once and streams a
conversation's turns, however many, in order.  Null speakers and texts count as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrend.llm.tables import column_type

WHITE = " \t\n\x0b\x0c\r"
#: The last speaker: nobody yet, or the first letter of system, user or assistant.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
SPEAKERS = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
#: Whose turn it is after each last speaker.
NEXT = {NOBODY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
BLANK, REPEATED, CUT = 1, 2, 3
#: Costs of edits; a turn that is cut off costs more wherever it stays.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

#: Letters as hexadecimal digits in alphabetical order; 8 and up name the last speaker before a span.
LETTERS = {"1": "D", "2": "I", "3": "K", "4": "R"}
#: Turns in a span, and its digits: at most two insertions before each turn, two after, and the speaker.
SPAN = 128
DIGITS = 3 * SPAN + 3
LOW = 16 ** DIGITS - 1
NEVER = 1 << 60


def _edge(letter: str, cost: int) -> int:
    return cost * (LOW + 1) + int(letter, 16) * 16 ** (DIGITS - 1)


DELETED, INSERTED = _edge("1", DELETE), _edge("2", INSERT)
KEPT = [_edge("3", 0), _edge("3", CUT_OFF)]
REROLED = [_edge("4", REROLE), _edge("4", REROLE + CUT_OFF)]


def _after(edge: int, rest: int) -> int:
    """The weight of an edit followed by the edits of ``rest``."""
    return edge + (rest & ~LOW) + ((rest & LOW) >> 4)


def _with_insertions(rest: list[int]) -> list[int]:
    """The best weights if up to two turns may be inserted first; more never pay."""
    for _ in range(2):
        rest = [min(rest[last], _after(INSERTED, rest[NEXT[last]])) for last in range(4)]
    return rest


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; a turn is its speaker plus four times its fault."""
    cost, spans = [0, NEVER, NEVER, 0], []
    for start in reversed(range(0, len(turns) or 1, SPAN)):
        # Zeros pad the end of an audit, after the digit that names the speaker.
        rest = [c * (LOW + 1) + (8 + last) * 16 ** (DIGITS - 1) for last, c in enumerate(cost)]
        if not spans:
            rest = _with_insertions(rest)
        for turn in reversed(turns[start:start + SPAN]):
            speaker, fault = turn & 3, turn >> 2
            best = [_after(DELETED, w) for w in rest]
            if fault not in (BLANK, REPEATED):
                for last in range(4):
                    best[last] = min(best[last], _after(REROLED[fault == CUT], rest[NEXT[last]]))
                    if speaker and (speaker == NEXT[last] or (last == NOBODY and speaker == SYSTEM)):
                        best[last] = min(best[last], _after(KEPT[fault == CUT], rest[speaker]))
            rest = _with_insertions(best)
        spans.append([f"{w & LOW:0{DIGITS}x}".rstrip("0") for w in rest])
        cost = [w >> 4 * DIGITS for w in rest]
    audit, last = [], NOBODY
    for span in reversed(spans):
        audit.append(span[last][:-1])
        last = int(span[last][-1], 16) - 8
    return cost[NOBODY], "".join(audit).translate(str.maketrans(LETTERS))


@dataclass
class Turns:
    """What planning keeps of a conversation: a byte for each turn, and the range of turn numbers."""

    conv_id: object
    codes: bytearray = field(default_factory=bytearray)
    first: int | None = None
    last: int | None = None
    numbers: int = 0

    def add(self, turn: np.ndarray, codes: np.ndarray) -> None:
        """More turns in order; ``turn`` has their numbers, without nulls."""
        self.codes += codes.tobytes()
        if len(turn):
            self.numbers += np.count_nonzero(np.diff(turn)) + (turn[0] != self.last)
            self.first, self.last = int(turn[0]) if self.first is None else self.first, int(turn[-1])

    def report(self) -> dict:
        codes = np.frombuffer(self.codes, np.uint8)
        faults, speakers = np.bincount(codes >> 2, minlength=4), codes & 3
        sound = (speakers[1:] == np.array(list(NEXT.values()))[speakers[:-1]]) & (speakers[:-1] != NOBODY)
        cost, audit = cheapest_edits(bytes(self.codes))
        return {"conv_id": self.conv_id, "gaps": 0 if self.first is None else self.last - self.first + 1 - int(self.numbers),
                "blank": int(faults[BLANK]), "duplicate": int(faults[REPEATED]), "truncated": int(faults[CUT]),
                "illegal": int(np.count_nonzero(~sound)), "cost": cost, "audit": audit}


def _turns(conversations: DataFrame) -> DataFrame:
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    return conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.unhex(F.md5(text)).alias("hash"))


def _order() -> list[Column]:
    return [F.asc_nulls_first("turn"), F.asc("role"), F.asc("hash")]


def plans(conversations: DataFrame) -> DataFrame:
    """Per conversation: its faults, and the cheapest edits that make it sound.

    ``conversations`` has conv_id, turn, role and text; other columns are left alone.  Columns:
    conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate and
    truncated (each turn's first such fault), illegal (turns that may not follow the one before),
    cost and audit.  An empty table gives no rows.
    """
    bare = F.rtrim("text", F.lit(WHITE))
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "hash").orderBy(F.asc_nulls_first("turn")))
    fault = (F.when(bare == "", BLANK).when(F.col("nth") > 1, REPEATED)
             .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), CUT).otherwise(0))
    speaker = F.coalesce(*[F.when(F.col("role").startswith(name[0]), code) for code, name in SPEAKERS.items()], F.lit(NOBODY))
    coded = (_turns(conversations).select("conv_id", "turn", "role", "hash", speaker.alias("speaker"),
                                          F.when(bare == "", "").otherwise(F.right(bare, F.lit(1))).alias("text"))
             .withColumn("nth", nth)
             .select("conv_id", "turn", "role", "hash", (F.col("speaker") + 4 * fault).cast("byte").alias("code")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            key = pc.fill_null(batch.column("conv_id").dictionary_encode().indices, -1).to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), batch.num_rows]
            codes = batch.column("code").to_numpy(zero_copy_only=False).astype(np.uint8)
            for start, end in zip(edges, edges[1:]):
                conv_id = batch.column("conv_id")[start].as_py()
                if current is None or conv_id != current.conv_id:
                    if current:
                        done.append(current.report())
                    current = Turns(conv_id)
                current.add(batch.column("turn")[start:end].drop_null().to_numpy(), codes[start:end])
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if current:
            yield pa.RecordBatch.from_pylist([current.report()], schema)

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    columns = f"conv_id {column_type(conversations, 'conv_id')}, " + ", ".join(f"{c} long" for c in counts) + ", audit string"
    schema = pa.schema([("conv_id", _arrow_type(conversations, "conv_id")), *((c, pa.int64()) for c in counts), ("audit", pa.string())])
    return (coded.repartition("conv_id").sortWithinPartitions("conv_id", *_order())
            .select("conv_id", "turn", "code").mapInArrow(run, columns))


def _arrow_type(df: DataFrame, name: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(df.schema[name].dataType)


def repaired(conversations: DataFrame, planned: DataFrame) -> DataFrame:
    """The turns of repaired conversations: conv_id, position (from 0), role, text.

    ``planned`` comes from :func:`plans` for the same rows.  A conversation's turns follow each other
    in order within one partition.  Inserted turns have an empty text; deleted ones are gone.
    """
    turns = _turns(conversations)
    first = planned.select("conv_id", *[F.lit(None).cast(turns.schema[c].dataType).alias(c) for c in turns.columns[1:]], "audit")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, audit, at, last, place, rows = None, "", 0, NOBODY, 0, []

        def put(speaker: int, role: str, source: int | None) -> None:
            nonlocal last, place
            rows.append((owner, place, role, source))
            last, place = speaker, place + 1

        def insert() -> None:
            nonlocal at
            while audit[at:at + 1] == "I":
                put(NEXT[last], SPEAKERS[NEXT[last]], None)
                at += 1

        for batch in batches:
            named = zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "audit")))
            for i, (conv_id, role, edits) in enumerate(named):
                if edits is not None:
                    owner, audit, at, last, place = conv_id, edits, 0, NOBODY, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit == "K":
                        put(next(s for s, name in SPEAKERS.items() if name[0] == role[0]), role, i)
                    elif edit == "R":
                        put(NEXT[last], SPEAKERS[NEXT[last]], i)
                insert()
            if rows:
                owners, places, roles, sources = zip(*rows)
                text = pc.fill_null(batch.column("text").take(pa.array(sources, pa.int64())), "")
                yield pa.RecordBatch.from_arrays([pa.array(owners, batch.schema.field("conv_id").type), pa.array(places, pa.int64()),
                                                  pa.array(roles, pa.string()), text], names=["conv_id", "position", "role", "text"])
                rows.clear()

    every = turns.withColumn("audit", F.lit(None).cast("string")).unionByName(first)
    return (every.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())
            .select("conv_id", "role", "text", "audit")
            .mapInArrow(run, f"conv_id {column_type(conversations, 'conv_id')}, position long, role string, text string"))


def checksums(turns: DataFrame) -> DataFrame:
    """Per conversation of :func:`repaired`: the SHA-256 of its lines ``role:text``, to compare repairs without their texts."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, digest = None, None
        for batch in batches:
            done = []
            for conv_id, position, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "position", "role", "text"))):
                if position == 0:
                    if digest:
                        done.append((owner, digest.hexdigest()))
                    owner, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            kind = batch.schema.field("conv_id").type
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([o for o, _ in done], kind), pa.array([d for _, d in done])], names=["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([owner], kind), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])

    return turns.mapInArrow(run, f"conv_id {column_type(turns, 'conv_id')}, sha256 string")
