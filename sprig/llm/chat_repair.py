"""Find faults in chat conversations and repair them with the cheapest edits.

A conversation that a model can learn from starts with an optional system message and
goes on in pairs of user and assistant. A repair grammar says what each edit of a row
costs and which places in that order it leads from and to; its nonterminals are pairs
of places. Parsing works bottom-up by span length: the cell of a span holds, for every
pair of places, the cheapest edits that lead from one to the other over the span's
rows, rows inserted anywhere between them included. As the places before and after a
span are part of the nonterminal, all ways to split a span give the same cell. One split
each is enough, so spans double in length and the work grows with the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# What an edit costs, by the letter that stands for it in an audit.
KEEP, REROLE, DELETE, INSERT = ("K", 0), ("R", 1), ("D", 2), ("I", 5)
TRUNCATED_COST = 5
ROLES = {"u": "user", "a": "assistant"}
# Places in a conversation: at its start, after a system, a user and an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
_MOVES = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_ENDS = (START, ASSISTANT)
_LEGAL_PAIRS = {"su", "ua", "au"}
_BLANKS = " \t\n\v\f\r"

# Cheapest cost and audit for each pair of places; a pair that no edits connect is missing.
Cell = dict[tuple[int, int], tuple[int, str]]

RESULT = (
    "struct<gaps:long,blank:long,duplicate:long,truncated:long,illegal:long,cost:long,"
    "audit:string,repaired:array<struct<role:string,text:string>>>"
)


def _least(options: Iterable[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for places, edits in options:
        if places not in cell or edits < cell[places]:
            cell[places] = edits
    return cell


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    return _least(
        ((p, r), (a[0] + b[0], a[1] + b[1])) for (p, q), a in left.items() for (q2, r), b in right.items() if q == q2
    )


def _inserted() -> Cell:
    """The cell of no rows at all: up to two inserted messages lead to every place they can reach."""
    nothing = {(p, p): (0, "") for p in range(4)}
    one = {(p, q): (INSERT[1], INSERT[0]) for (p, initial), q in _MOVES.items() if initial in ROLES}
    return _least(pair for cell in (nothing, one, joined(one, one)) for pair in cell.items())


@lru_cache(maxsize=None)
def row_cell(initial: str, must_go: bool, truncated: bool) -> Cell:
    """The cell of one row, with messages inserted before and after it."""
    edits = [((p, p), (DELETE[1], DELETE[0])) for p in range(4)]
    if not must_go:
        more = TRUNCATED_COST * truncated
        edits += [((p, q), (KEEP[1] + more, KEEP[0])) for (p, i), q in _MOVES.items() if i == initial]
        edits += [((p, q), (REROLE[1] + more, REROLE[0])) for (p, i), q in _MOVES.items() if i in ROLES]
    return joined(joined(_inserted(), _least(edits)), _inserted())


def cheapest_edits(cells: Sequence[Cell]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of rows with these cells, on ties the first audit in ASCII order."""
    if not cells:
        return 0, ""
    while len(cells) > 1:
        pairs = [joined(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + list(cells[len(pairs) * 2 :])
    return min(cells[0][START, end] for end in _ENDS if (START, end) in cells[0])


def apply_edits(rows: Sequence[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired conversation; inserted messages have empty texts."""
    repaired, place, left = [], START, iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == INSERT[0] else next(left)
        if edit == DELETE[0]:
            continue
        initial = role[:1] if edit == KEEP[0] else "a" if place == USER else "u"
        repaired.append((role if edit == KEEP[0] else ROLES[initial], text))
        place = _MOVES[place, initial]
    return repaired


def repair(rows: Sequence[tuple[int | None, str | None, str | None]]) -> dict:
    """Faults and cheapest repair of one conversation, given as turn, role and text in order."""
    turns = {turn for turn, _, _ in rows if turn is not None}
    said = [(role or "", text or "") for _, role, text in rows]
    faults, cells, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, [], set()
    for role, text in said:
        written = text.rstrip(_BLANKS)
        fault = (
            "blank" if not written else "duplicate" if (role, text) in seen
            else "truncated" if written[-1] not in ".!?" else None
        )
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        cells.append(row_cell(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    cost, audit = cheapest_edits(cells)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(said, said[1:])]
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **faults,
        "illegal": sum(pair not in _LEGAL_PAIRS for pair in pairs),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(said, audit)],
    }


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Repair every conversation: one row per ``conv_id`` with its faults, edits and repaired messages.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Messages count in order of turn, those without one first, then by role and
    text. ``gaps`` are missing turns. A message has at most one fault: it is ``blank``, a
    ``duplicate`` of an earlier one, or ``truncated`` (its end is no ``.``, ``!`` or
    ``?``). ``illegal`` counts neighbours whose roles do not follow each other.

    Blank and duplicate messages are deleted (cost 2). Others are kept, get the role of
    user or assistant (1) or are deleted; a truncated one that stays adds 5, as does a
    message inserted with empty text. ``audit`` has one letter per edit: K, R, D or I.

    A null text is empty, and a null or empty role is one that cannot be kept. Messages
    without a ``conv_id`` form one conversation. An empty table gives an empty result. A
    conversation must fit into memory.
    """

    kind = to_arrow_type(DataType.fromDDL(RESULT))

    @F.arrow_udf(RESULT)
    def repaired(conversations: pa.Array) -> pa.Array:
        rows = ([(m["turn"], m["role"], m["text"]) for m in c] for c in conversations.to_pylist())
        return pa.array([repair(c) for c in rows], kind)

    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    conversations = messages.groupBy("conv_id").agg(ordered.alias("messages"))
    return conversations.select("conv_id", repaired("messages").alias("found")).select("conv_id", "found.*")


def repair_digest(repaired: Column) -> Column:
    """Checksum of a repaired conversation, written as a line ``role:text`` per message."""
    lines = F.transform(repaired, lambda m: F.concat(m["role"], F.lit(":"), m["text"]))
    return F.sha2(F.array_join(lines, "\n"), 256)
