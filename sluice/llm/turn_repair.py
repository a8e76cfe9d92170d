"""Repair of conversations whose turns are lost, repeated, cut off or in the wrong role.

The cheapest edits that turn a conversation into an optional system turn and then
pairs of a user and an assistant turn.  Each row is one of nine symbols (its role and
its fault), and what the rest of a conversation costs is a vector with one entry per
state of that pattern.  Less their minimum, only a few dozen such vectors exist, so a
table holds, for every vector and every block of four symbols, the vector in front of
the block: four rows cost one lookup.  To find the edits, each block is expanded again
from its end, and of the edits that cost the least the first letter in the alphabet is
taken at every step.

Rows are taken by turn (null first), then role and text.  Null roles and texts count as
one space.  A conversation is read whole by one task, as a document is.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
BLOCK = 4

#: States: nothing yet, after a system, a user and an assistant turn.
AFTER = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None), "": (None,) * 4}
#: The turn that each state lacks, and the state after it.
WANTED = ("user", "user", "assistant", "user")
THEN = (2, 2, 3, 2)
AT_END = (0, 4, 2, 0)
#: A row's symbol: its role's initial and whether it is cut off; the last symbol has to go.
SYMBOLS = [(role, cut) for role in AFTER for cut in (0, 1)]
GONE = len(SYMBOLS)


def vector_before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """What each state costs from this row on, from what each costs behind it."""
    costs = []
    for state in range(4):
        options = [DELETE + after[state]]
        if symbol != GONE:
            role, cut = SYMBOLS[symbol]
            options.append(REROLE + cut * CUT_OFF + after[THEN[state]])
            if AFTER[role][state] is not None:
                options.append(cut * CUT_OFF + after[AFTER[role][state]])
        costs.append(min(options))
    for _ in range(2):
        costs = [min(cost, INSERT + costs[THEN[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


class Tables(NamedTuple):
    vectors: list[tuple[int, ...]]
    #: By vector and symbol: the vector before it, and what was taken off.
    step: list[list[tuple[int, int]]]
    #: The same by vector and block; a block is a number in base nine, its first symbol highest.
    block: list[list[int]]
    taken: list[list[int]]


@cache
def tables() -> Tables:
    vectors, step = [AT_END], []
    numbers = {AT_END: 0}
    for vector in vectors:  # grows as new vectors turn up
        row = []
        for symbol in range(GONE + 1):
            before = vector_before(symbol, vector)
            least = min(before)
            before = tuple(cost - least for cost in before)
            if before not in numbers:
                numbers[before] = len(vectors)
                vectors.append(before)
            row.append((numbers[before], least))
        step.append(row)
    to, off = np.array(step).transpose(2, 0, 1)
    block, taken = to, off
    for _ in range(BLOCK - 1):
        # Another symbol in front: look up the vector that the block so far leads to.
        taken = (taken[:, None, :] + off[block].transpose(0, 2, 1)).reshape(len(vectors), -1)
        block = to[block].transpose(0, 2, 1).reshape(len(vectors), -1)
    return Tables(vectors, step, block.tolist(), taken.tolist())


def cheapest_edits(symbols: list[int]) -> tuple[int, str]:
    """The least cost and its edits: D(elete), I(nsert), K(eep), R(erole); of equal ones the least in ASCII."""
    t = tables()
    first = len(symbols) % BLOCK
    behind, vector, total = [], 0, 0
    for at in range(len(symbols) - BLOCK, first - 1, -BLOCK):
        behind.append((at, vector))
        number = 0
        for symbol in symbols[at : at + BLOCK]:
            number = number * (GONE + 1) + symbol
        total += t.taken[vector][number]
        vector = t.block[vector][number]
    if first:
        behind.append((0, vector))
        for symbol in reversed(symbols[:first]):
            vector, taken = t.step[vector][symbol]
            total += taken
    edits, state = [], 0
    total += t.vectors[vector][state]
    for at, vector in reversed(behind):
        rows = symbols[at : at + BLOCK] if at else symbols[: first or BLOCK]
        inside = [(vector, 0)]
        for symbol in reversed(rows):
            inside.append(t.step[inside[-1][0]][symbol])
        for k, symbol in enumerate(rows):
            here, taken = inside[len(rows) - k]
            here, after = t.vectors[here], t.vectors[inside[len(rows) - k - 1][0]]
            while True:
                cost = here[state] + taken
                if cost == DELETE + after[state]:
                    edits.append("D")
                    break
                if here[state] == INSERT + here[THEN[state]]:
                    edits.append("I")
                    state = THEN[state]
                    continue
                role, cut = SYMBOLS[symbol]
                kept = AFTER[role][state]
                if kept is not None and cost == cut * CUT_OFF + after[kept]:
                    edits.append("K")
                    state = kept
                else:
                    edits.append("R")
                    state = THEN[state]
                break
    while AT_END[state]:
        edits.append("I")
        state = THEN[state]
    return total, "".join(edits)


def apply_edits(edits: str, roles: list[str], texts: list[str]) -> tuple[list[str], list[str]]:
    """The turns after the edits; inserted ones have an empty text."""
    new_roles, new_texts, at, state = [], [], 0, 0
    for edit in edits:
        if edit != "D":
            new_roles.append(roles[at] if edit == "K" else WANTED[state])
            new_texts.append("" if edit == "I" else texts[at])
            state = AFTER[roles[at][:1]][state] if edit == "K" else THEN[state]
        at += edit != "I"
    return new_roles, new_texts


def repair_one(roles: list[str], texts: list[str]) -> tuple:
    """Counts of faults, the cost, the edits and the repaired turns of one conversation."""
    seen, symbols = set(), []
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in zip(roles, texts, strict=True):
        end = text.rstrip(SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        initial = role[:1] if role[:1] in AFTER else ""
        symbols.append(GONE if fault in ("blank", "duplicate") else SYMBOLS.index((initial, int(fault == "truncated"))))
    initials = [role[:1] for role in roles]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, edits = cheapest_edits(symbols)
    return *faults.values(), illegal, cost, edits, *apply_edits(edits, roles, texts)


REPAIRED = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, roles array<string>, texts array<string>"


def repair(turns: DataFrame) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text): its faults, the cheapest edits and the repaired turns.

    ``gaps`` counts the turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` (same role and text as an earlier row) and ``truncated`` (no full stop,
    exclamation or question mark at the end) count rows by their first fault; ``illegal``
    counts neighbours whose roles do not follow each other.  ``repaired`` holds the turns
    after the edits of ``audit``.  Rows with a null conv_id form one conversation; other
    columns are ignored; an empty table gives no rows.
    """
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    whole = filled.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("rows"))
    numbers = F.array_compact(F.array_distinct("rows.turn"))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")

    @F.pandas_udf(REPAIRED)
    def repaired(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        found = [repair_one(list(r), list(t)) for r, t in zip(roles, texts, strict=True)]
        return pd.DataFrame(found, columns=[c.split()[0] for c in REPAIRED.split(", ")])

    done = whole.select("conv_id", gaps.alias("gaps"), repaired(F.col("rows.role"), F.col("rows.text")).alias("r")).select("conv_id", "gaps", "r.*")
    turns_of = F.arrays_zip(F.col("roles").alias("role"), F.col("texts").alias("text"))
    return done.withColumn("repaired", turns_of).drop("roles", "texts")
