"""Repairing and formatting conversations; all turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from geotrend.llm import chat_format, conversation_repair as repair

SOUND = re.compile("(s?(ua)+)?")
ROWS = "conv_id long, turn long, role string, text string"


def fewest(turns):
    """Cheapest cost and first audit among all edits with at most two insertions in a row."""
    best = (10**9, "")
    gaps = [[]] + [list(p) for n in (1, 2) for p in itertools.product("ua", repeat=n)]
    edits = []
    for turn in turns:
        speaker, fault = " sua"[turn & 3], turn >> 2
        more = 3 if fault == repair.CUT else 0
        edits.append([("D", 4, "")] + ([] if fault in (1, 2) else [("K", more, speaker), ("R", 3 + more, "u"), ("R", 3 + more, "a")]))
    for chosen in itertools.product(*edits):
        for added in itertools.product(gaps, repeat=len(turns) + 1):
            roles = "".join("".join(g) + (chosen[i][2] if i < len(chosen) else "") for i, g in enumerate(added))
            if SOUND.fullmatch(roles):
                audit = "".join("I" * len(g) + (chosen[i][0] if i < len(chosen) else "") for i, g in enumerate(added))
                best = min(best, (sum(c for _, c, _ in chosen) + 3 * sum(map(len, added)), audit))
    return best


def by_strings(turns):
    """The same over suffixes, with texts in place of integers."""
    def inserted(rest):
        for _ in range(2):
            rest = [min(rest[s], (3 + rest[repair.NEXT[s]][0], "I" + rest[repair.NEXT[s]][1])) for s in range(4)]
        return rest

    rest = inserted([(0, ""), (10**9, ""), (10**9, ""), (0, "")])
    for turn in reversed(turns):
        speaker, fault = turn & 3, turn >> 2
        more, old, rest = (3 if fault == repair.CUT else 0), rest, []
        for state in range(4):
            ways = [(4 + old[state][0], "D" + old[state][1])]
            if fault not in (1, 2):
                to = repair.NEXT[state]
                ways.append((3 + more + old[to][0], "R" + old[to][1]))
                if speaker and (speaker == to or (state, speaker) == (0, 1)):
                    ways.append((more + old[speaker][0], "K" + old[speaker][1]))
            rest.append(min(ways))
        rest = inserted(rest)
    return rest[0]


def test_cheapest_edits_match_all_edits():
    chance = random.Random(1)
    turn = lambda: chance.randrange(4) + 4 * chance.choice((0, 0, 1, 2, 3))
    for length in [0, 1, 1, 1, *[2] * 25]:
        turns = bytes(turn() for _ in range(length))
        assert repair.cheapest_edits(turns) == fewest(turns) == by_strings(turns)
    for length in [3, 7, 40, repair.SPAN - 1, repair.SPAN, repair.SPAN + 1, 5 * repair.SPAN + 3]:
        turns = bytes(turn() for _ in range(length))
        assert repair.cheapest_edits(turns) == by_strings(turns)


def test_conversations_are_repaired(spark):
    long = [(9, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(700)]
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Yes."), (1, 4, "user", "And"), (1, 4, "user", "And"),
            (2, 5, "user", " \t"), (3, None, None, "Who?"), (3, 7, "assistant", None), (None, 1, "user", "One."), (None, 3, "user", "Two."), *long]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], ROWS + ", audit string, position int").repartition(7)
    plans = repair.plans(table)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found == {1: (1, 0, 1, 1, 1, 8, "KKKDD"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 1, 0, 0, 1, 4 + 4, "DD"),
                     None: (1, 0, 0, 0, 1, 3, "KR"), 9: (0, 0, 0, 0, 0, 0, "K" * 700)}
    turns = repair.repaired(table, plans)
    said = {}
    for r in sorted(turns.collect(), key=lambda r: r.position):
        said.setdefault(r.conv_id, []).append((r.role, r.text))
    assert said[1] == [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Yes.")]
    assert said[9] == [(role, text) for _, _, role, text in long] and set(said) == {1, None, 9}
    assert said[None] == [("user", "One."), ("assistant", "Two.")]
    assert {r.conv_id: r.sha256 for r in repair.checksums(turns).collect()} == {
        i: hashlib.sha256("\n".join(f"{role}:{text}" for role, text in t).encode()).hexdigest() for i, t in said.items()}
    assert repair.repaired(table.limit(0), repair.plans(table.limit(0))).count() == 0


def test_formatted_conversations_read_back(spark):
    chance = random.Random(3)
    odd = ["<|im_end|>", "<\\|im_end|>", "<\\\\|im_sep|>", "</s>", "<", "|im_end|>", "[INST]", "[\\", "/INST]", "\\", "é\n", "<|im_", "a $1 "]
    rows = [(i % 40, i // 40, chance.choice(("system", "user", "assistant")), "".join(chance.choices(odd, k=chance.randrange(9)))) for i in range(400)]
    rows += [(50, None, None, None), (50, 1, "user", "x"), (51, 0, "user", "Hi"), (51, 1, "assistant", "long " * 100_000), (51, 1, "assistant", "long " * 100_000)]
    template = chat_format.Template()
    table = spark.createDataFrame([(*r, "x") for r in rows], ROWS + ", segments string").repartition(5)
    turns = chat_format.formatted(table)
    found = chat_format.documents(turns).select("conv_id", "text", "in_order", chat_format.turns_of(F.col("text")).alias("turns"),
                                                chat_format.learned_text(F.col("segments")).alias("learned")).collect()
    assert len(found) == 42
    for r in found:
        mine = [(role or "", text or "") for i, _, role, text in sorted((r for r in rows), key=lambda r: (r[0], -1 if r[1] is None else r[1])) if i == r.conv_id]
        assert [tuple(t) for t in r.turns] == mine
        assert r.learned == "".join(text for role, text in mine if role == "assistant")
        marks = re.findall("|".join(map(re.escape, template.controls)), r.text)
        assert marks == [template.opening, template.divider, template.closing] * len(mine)
        roles = ["", *(role for role, _ in mine)]
        assert r.in_order == all(b in template.follows.get(a, ()) and (i == 0 or a) for i, (a, b) in enumerate(zip(roles, roles[1:])))
    assert chat_format.documents(chat_format.formatted(table.limit(0))).count() == 0
