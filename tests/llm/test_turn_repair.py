"""Conversation repair against a search through all edits; the chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from tesoro.llm import turn_repair

SOUND = re.compile(r"(s?(ua)+)?")


def all_edits(kinds):
    """Cost and letters of the best repair, by trying every edit of every turn and up to two insertions anywhere."""
    ways = []
    for k in kinds:
        more = 3 * k.isupper()
        own = [("D", "", 4)]
        if k != "x":
            own += [("R", "u", 3 + more), ("R", "a", 3 + more)]
            own += [("K", k.lower(), more)] if k.lower() != "o" else []
        ways.append(own)
    gaps = [[("I" * n, "".join(r), 3 * n) for n in range(3) for r in product("ua", repeat=n)]] * (len(kinds) + 1)
    best = None
    for choice in product(*[x for pair in zip(gaps, ways) for x in pair], gaps[-1]):
        if SOUND.fullmatch("".join(c[1] for c in choice)):
            found = (sum(c[2] for c in choice), "".join(c[0] for c in choice))
            best = found if best is None else min(best, found)
    return best


def test_edits_equal_a_full_search():
    rng = random.Random(3)
    cases = ["".join(c) for n in range(3) for c in product(turn_repair.KINDS, repeat=n)] + ["".join(rng.choices(turn_repair.KINDS, k=3)) for _ in range(40)]
    for kinds in cases:
        cost, edits = turn_repair.cheapest_edits(kinds)
        assert (cost, "".join(edits)) == all_edits(kinds), kinds


def walked(kinds):
    """The same for long conversations: from each state backwards, with whole strings."""
    best = [(cost, letters) for cost, letters in turn_repair.ENDINGS]
    for k in reversed(kinds):
        best = [min((cost + best[to][0], letters + best[to][1]) for cost, letters, to in ways) for ways in turn_repair.OPTIONS[k]]
    return best[0]


def test_long_conversations_equal_a_plain_walk():
    rng = random.Random(4)
    for n in (5, 17, 64, 301):
        kinds = "".join(rng.choices(turn_repair.KINDS, k=n))
        cost, edits = turn_repair.cheapest_edits(kinds)
        assert (cost, "".join(edits)) == walked(kinds)


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello."),
        (2, None, None, None), (2, 1, "assistant", "No question"), (2, 1, "assistant", "No question"), (2, 3, "user", "\t\n"),
        (3, 0, "user", "A\x85"),
        (4, 0, "tool", "Done."),
        (5, None, "user", ""),
    ]
    turns = spark.createDataFrame([(*r, 0, 0) for r in rows], "conv_id bigint, turn bigint, role string, text string, place int, kind int")
    known = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, 6)], "conv_id bigint")
    got = {r.conv_id: tuple(r[1:]) for r in turn_repair.repair_report(spark, turns, known).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {
        1: (2, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.\nuser:Hi!\nassistant:Hello.")),
        2: (1, 2, 1, 1, 2, 16, "DDDD", sha("")),
        3: (0, 0, 0, 1, 0, 4, "D", sha("")),
        4: (0, 0, 0, 0, 0, 4, "D", sha("")),
        5: (0, 1, 0, 0, 0, 4, "D", sha("")),
        6: (0, 0, 0, 0, 0, 0, "", sha("")),
    }
    assert turn_repair.repair_report(spark, turns.limit(0), known.limit(0)).count() == 0


def test_inserted_and_relabelled_turns_get_fitting_roles(spark):
    turns = spark.createDataFrame([(1, 0, "system", "S."), (1, 1, "assistant", "A."), (1, 2, "user", "B."), (1, 3, "user", "C."), (1, 4, "assistant", "D."), (1, 5, "user", "E.")],
                                  "conv_id bigint, turn bigint, role string, text string")
    edited, repaired = turn_repair.repair_conversations(spark, turns)
    cost, letters = walked("sauuau")
    row = edited.first()
    assert (row.cost, "".join(row.edits)) == (cost, letters)
    roles = [r.role for r in repaired.orderBy("place", "part").collect()]
    assert SOUND.fullmatch("".join(r[0] for r in roles)) and len(roles) == len(letters.replace("D", ""))
