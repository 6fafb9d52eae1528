"""Repairs equal the best of all possible edits of small conversations (made up for the tests)."""

from __future__ import annotations

import re
from itertools import product

from sprig.llm.chat_repair import apply_edits, repair, repair_conversations

# Roles and texts that cover every kind of row: fine, cut off, blank, with an unknown role.
ROWS = [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello."), ("user", "and th"), ("assistant", " \n"), ("tool", "7."), (None, None)]


def _best_by_trial(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """Try all edits with up to three inserted messages."""
    options, seen = [], set()
    for role, text in rows:
        written = (text or "").rstrip(" \n")
        go = not written or (role, text) in seen
        seen.add((role, text))
        stay = [] if go else [(0, "K", (role or " ")[0]), (1, "R", "u"), (1, "R", "a")]
        extra = 0 if go or written[-1] in ".!?" else 5
        options.append([(2, "D", "")] + [(cost + extra, letter, initial) for cost, letter, initial in stay])
    inserts = [(), *[((5, "I", i),) for i in "ua"], *[((5, "I", i), (5, "I", j)) for i in "ua" for j in "ua"]]
    found = []
    for edits in product(*options):
        for between in product(inserts, repeat=len(rows) + 1):
            if sum(map(len, between)) > 3:
                continue
            steps = [*between[0], *(s for edit, after in zip(edits, between[1:]) for s in (edit, *after))]
            if re.fullmatch("(s?(ua)+)?", "".join(s[2] for s in steps)):
                found.append((sum(s[0] for s in steps), "".join(s[1] for s in steps)))
    return min(found)


def test_repairs_equal_the_best_of_all_edits():
    for n in range(4):
        for rows in product(ROWS, repeat=n):
            got = repair([(i, *row) for i, row in enumerate(rows)])
            assert (got["cost"], got["audit"]) == _best_by_trial(list(rows)), rows
            initials = "".join(m["role"][0] for m in got["repaired"])
            assert re.fullmatch("(s?(ua)+)?", initials)


def test_faults_are_counted_once_each():
    rows = [(None, "user", "Hi."), (1, "user", "Hi."), (4, "assistant", "so"), (4, "assistant", "so"), (5, "user", ""), (5, "user", "")]
    got = repair(rows)
    assert [got[k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [2, 2, 2, 1, 3]
    assert apply_edits([("user", "a"), ("user", "b")], "KR") == [("user", "a"), ("assistant", "b")]


def test_long_conversations_and_odd_rows(spark):
    long = [(7, i, "assistant" if i % 2 else "user", f"Turn {i}.") for i in range(20_000) if i != 10_001]
    odd = [(8, None, None, None), (9, 0, "user", "Only."), (9, 0, "user", "Only."), (None, 3, "user", "No id.")]
    messages = spark.createDataFrame([(*r, "x") for r in long + odd], "conv_id long, turn long, role string, text string, audit string")
    got = {r.conv_id: r for r in repair_conversations(messages).collect()}
    assert (got[7].gaps, got[7].illegal, got[7].cost, len(got[7].repaired)) == (1, 1, 2, 19_998)
    assert (got[8].blank, got[8].audit, got[8].repaired) == (1, "D", [])
    assert (got[9].duplicate, got[9].cost, got[9].audit) == (1, 4, "DD")
    assert got[None].audit == "D"
    assert repair_conversations(messages.limit(0)).count() == 0
