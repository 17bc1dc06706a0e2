"""Repair of conversations whose turns don't alternate as they should.

A conversation reads, by the first letters of its roles, ``s?(ua)+``: at most one
system turn, then pairs of a user and an assistant turn; it may also be empty.
A generalised LR parser reads the turns with every edit that the grammar allows at
that point: keep a turn, give it another role, delete it or insert one before it.
All readings share one graph-structured stack.  Where two of them reach the same
top, only the cheaper goes on, and of equal ones the one whose edits come first in
ASCII order, so the work grows with the number of turns only.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a kept turn costs more when its text breaks off.
TRUNCATED_COST = 1
#: The top of the stack after a role was shifted and a finished pair reduced.
SHIFT = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "pairs"}, "pairs": {"u": "user"}}
ACCEPTED = ("start", "pairs")
#: Roles that a repair may give; the system's words are never made up.
GIVEN = {"u": "user", "a": "assistant"}

BLANK = " \t\n\v\f\r"
FIELDS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role: string, text: string>>")


class Top(NamedTuple):
    """A stack top: its cost, its place among the tops of this turn by edits, and the edits that led here."""

    cost: int
    rank: int
    edits: tuple | None


def _insertions(state: str) -> Iterator[tuple[str, str]]:
    """The states that insertions lead to, with their edits; a second pair never helps."""
    edits = ""
    while True:
        yield state, edits
        follow = next((r for r in GIVEN if r in SHIFT[state]), None)
        if follow is None or len(edits) == len(GIVEN):
            return
        state, edits = SHIFT[state][follow], edits + INSERT


INSERTED = {state: tuple(_insertions(state)) for state in SHIFT}


def cheapest_edits(initials: Sequence[str], must_go: Sequence[bool], broken: Sequence[bool]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make the roles' first letters a conversation.

    Turns that ``must_go`` are deleted; ``broken`` ones cost more if they stay.
    """
    tops = {"start": Top(0, 0, None)}
    for initial, gone, cut in zip(initials, must_go, broken, strict=True):
        reached: dict[str, tuple[int, tuple[int, str], tuple | None]] = {}
        for state, top in tops.items():
            for at, inserted in INSERTED[state]:
                moves = [(DELETE, at)]
                if not gone:
                    moves += [(KEEP if role == initial else REROLE, to) for role, to in SHIFT[at].items()
                              if role == initial or role in GIVEN]
                for edit, to in moves:
                    cost = (top.cost + COST[INSERT] * len(inserted) + COST[edit]
                            + (TRUNCATED_COST if cut and edit != DELETE else 0))
                    found = cost, (top.rank, inserted + edit), top.edits
                    if to not in reached or found[:2] < reached[to][:2]:
                        reached[to] = found
        order = sorted(edits for _, edits, _ in reached.values())
        tops = {state: Top(cost, order.index(edits), (before, edits[1])) for state, (cost, edits, before) in reached.items()}
    cost, (_, last), edits = min((top.cost + COST[INSERT] * len(inserted), (top.rank, inserted), top.edits)
                                 for state, top in tops.items() for at, inserted in INSERTED[state] if at in ACCEPTED)
    pieces = [last]
    while edits is not None:
        edits, piece = edits
        pieces.append(piece)
    return cost, "".join(reversed(pieces))


def repaired_turns(turns: Sequence[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The (role, text) turns after the edits."""
    out, state, rest = [], "start", iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = GIVEN[next(r for r in GIVEN if r in SHIFT[state])]
        out.append((role, text))
        state = SHIFT[state][role[0]]
    return out


def repair(turns: Sequence[tuple[str, str]]) -> tuple[int, int, int, int, int, str, list[tuple[str, str]]]:
    """One conversation's blank, duplicate, truncated and illegal counts, cost, audit and repaired turns."""
    seen: set[tuple[str, str]] = set()
    faults = []
    for turn in turns:
        end = turn[1].rstrip(BLANK)[-1:]
        faults.append("blank" if not end else "duplicate" if turn in seen else "truncated" if end not in ".!?" else "")
        seen.add(turn)
    initials = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    cost, audit = cheapest_edits(initials, [f in ("blank", "duplicate") for f in faults], [f == "truncated" for f in faults])
    return (*map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, repaired_turns(turns, audit))


def missing_turns(turn: Column) -> Column:
    """How many numbers between the first and last turn no turn has; 0 without numbers."""
    return F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).cast("long")


def repair_conversations(turns: DataFrame, *, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Per conversation its faults, the cheapest repair and the repaired turns.

    Columns: key, gaps, blank, duplicate, truncated (turns by their first fault),
    illegal (neighbours that may not follow each other), cost, audit (one letter an
    edit: Keep, Rerole, Delete, Insert) and repaired (role, text).

    Turns go by their number, null first, and equal numbers by role and text.  A null
    role or text counts as empty, so such a text is blank and deleted; turns with a
    null key are one conversation.  Other columns are ignored, and an empty table
    gives an empty one.  A conversation is one row on its way, as a text is.
    """
    rows = turns.select(F.col(key).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    whole = rows.groupBy("conv_id").agg(missing_turns(F.col("turn")).alias("gaps"), ordered.alias("turns"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [repair(list(zip(roles, texts, strict=True)))
                     for roles, texts in zip(batch["roles"], batch["texts"], strict=True)]
            parts = pd.DataFrame(found, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"])
            parts["repaired"] = [[{"role": r, "text": t} for r, t in turns] for turns in parts["repaired"]]
            yield pd.concat([batch[["conv_id", "gaps"]].reset_index(drop=True), parts], axis=1)

    return whole.select("conv_id", "gaps", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts")).mapInPandas(
        read, FIELDS).withColumnRenamed("conv_id", key)
