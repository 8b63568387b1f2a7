"""Repair conversations whose turns are out of order, damaged or missing.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn.  Each conversation gets the cheapest edits that make it one:
turns are kept, given another role or deleted, and empty turns are inserted.
The edits' initials form the conversation's audit; of equally cheap audits the
first in alphabetical order is taken, so a repair never depends on chance.

The search goes through the turns once and keeps the best audit for each role
that the repaired part may end with.  Audits share their beginnings: each is a
node that links to the audit one edit shorter, to those 2, 4, 8 ... edits
shorter, and holds a rolling hash.  Two audits are compared in a logarithmic
number of steps by searching for the end of their common beginning.

Spark finds the faults, with one short code per turn.  Only those codes meet
in one place per conversation; the texts stay in their own rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
LEGAL_PAIRS = ("su", "ua", "au")
#: What a repaired part may end with, and the state after a further turn by role initial.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ROLES = {"u": "user", "a": "assistant"}


class Audits:
    """Strings that share beginnings, as linked nodes; node 0 is the empty string."""

    def __init__(self, modulus: int = (1 << 61) - 1):
        self.modulus = modulus
        self.letters, self.depths, self.hashes, self.ups = [""], [0], [0], [[0]]

    def add(self, node: int, letter: str) -> int:
        """The string of ``node`` with one more letter."""
        ups = [node]
        while ups[-1]:
            above = self.ups[ups[-1]]
            ups.append(above[len(ups) - 1] if len(above) >= len(ups) else 0)
        self.letters.append(letter)
        self.depths.append(self.depths[node] + 1)
        self.hashes.append((self.hashes[node] * 1_000_003 + ord(letter)) % self.modulus)
        self.ups.append(ups)
        return len(self.letters) - 1

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letters[node])
            node = self.ups[node][0]
        return "".join(reversed(letters))

    def less(self, a: int, b: int) -> bool:
        """Whether the string of ``a`` comes before that of ``b``."""
        size = min(self.depths[a], self.depths[b])
        x, y = self._cut(a, size), self._cut(b, size)
        if self.hashes[x] == self.hashes[y]:
            return self.depths[a] < self.depths[b] if self._equal(x, y) else self.text(a) < self.text(b)
        for k in range(len(self.ups[x]) - 1, -1, -1):
            if k < len(self.ups[x]) and self.hashes[self.ups[x][k]] != self.hashes[self.ups[y][k]]:
                x, y = self.ups[x][k], self.ups[y][k]
        if self._equal(self.ups[x][0], self.ups[y][0]):
            return self.letters[x] < self.letters[y]
        return self.text(a) < self.text(b)

    def _cut(self, node: int, depth: int) -> int:
        while self.depths[node] > depth:
            step = (self.depths[node] - depth).bit_length() - 1
            node = self.ups[node][step]
        return node

    def _equal(self, a: int, b: int) -> bool:
        """Whether strings with equal hashes are equal; they mostly are the same node."""
        while a != b and self.letters[a] == self.letters[b]:
            a, b = self.ups[a][0], self.ups[b][0]
        return a == b


def cheapest_audit(turns: str, modulus: int = (1 << 61) - 1) -> tuple[int, str]:
    """``(cost, audit)`` of the cheapest repair.

    ``turns`` has one letter per turn: its role's initial, with ``o`` for all
    others, in upper case if its text is cut off, and ``x`` if it has to go.
    """
    audits = Audits(modulus)
    best: dict[int, tuple[int, int]] = {START: (0, 0)}

    def offer(into: dict, state: int, cost: int, node: int, letter: str) -> None:
        if state not in into or cost < into[state][0]:
            into[state] = cost, audits.add(node, letter)
        elif cost == into[state][0]:
            longer = audits.add(node, letter)
            if audits.less(longer, into[state][1]):
                into[state] = cost, longer

    def with_inserts(states: dict) -> dict:
        for _ in range(2):
            before, states = states, dict(states)
            for state, (cost, node) in before.items():
                for role, after in NEXT[state].items():
                    if role in ROLES:
                        offer(states, after, cost + INSERT, node, "I")
        return states

    for turn in turns:
        after: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in with_inserts(best).items():
            offer(after, state, cost + DELETE, node, "D")
            if turn == "x":
                continue
            kept = cost + (TRUNCATED if turn.isupper() else 0)
            for role, following in NEXT[state].items():
                if role == turn.lower():
                    offer(after, following, kept, node, "K")
                elif role in ROLES:
                    offer(after, following, kept + REROLE, node, "R")
        best = after
    best = with_inserts(best)
    ends: dict[int, tuple[int, int]] = {}
    for state in (START, ASSISTANT):
        if state in best:
            cost, node = best[state]
            if not ends or cost < ends[0][0] or cost == ends[0][0] and audits.less(node, ends[0][1]):
                ends[0] = best[state]
    return ends[0][0], audits.text(ends[0][1])


def steps(turns: str, audit: str) -> list[tuple[int | None, str, str | None]]:
    """``(turn number from 1, edit, new role)`` per edit; inserted turns have no number."""
    out, state, number = [], START, 0
    for edit in audit:
        number += edit != "I"
        role = None
        if edit == "K":
            state = NEXT[state][turns[number - 1].lower()]
        elif edit != "D":
            initial, state = next((r, s) for r, s in NEXT[state].items() if r in ROLES)
            role = ROLES[initial]
        out.append((None if edit == "I" else number, edit, role))
    return out


def find_faults(turns: DataFrame) -> DataFrame:
    """The turns of ``conv_id, turn, role, text`` with their ``place`` and first ``fault``.

    ``place`` counts from 1 by ``turn``, unknown turns first; turns with the
    same number go by role and text.  A turn is ``blank`` without other signs
    than white space, ``duplicate`` if its role and text came before, and
    ``truncated`` if its last such sign ends no sentence.  Unknown roles and
    texts count as one space; turns without ``conv_id`` are left out.
    """
    known = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
    placed = known.withColumn("place", F.row_number().over(
        Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    trimmed = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    return placed.withColumn("again", again).select(
        "conv_id", "turn", "role", "text", "place",
        F.when(trimmed == "", "blank").when(F.col("again"), "duplicate")
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"))


def audit(faults: DataFrame) -> DataFrame:
    """Per conversation: counts of faults, ``cost``, ``audit`` and the ``edits`` behind it.

    ``faults`` comes from ``find_faults``.  ``gaps`` counts turn numbers that are
    missing between the first and the last, ``illegal`` the neighbours whose
    roles may not follow each other.  ``edits`` lists ``place, edit, role``.
    """
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    count = lambda condition, name: F.count_if(condition).alias(name)
    marked = faults.select("conv_id", "turn", "place", "fault", letter.alias("letter"), F.concat(
        F.lag(initial).over(Window.partitionBy("conv_id").orderBy("place")), initial).alias("pair"), (F.col("place") > 1).alias("follows"))
    known = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(count(F.col("fault") == fault, fault) for fault in ("blank", "duplicate", "truncated")),
        count(F.col("follows") & ~F.col("pair").isin(*LEGAL_PAIRS), "illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda x: x["letter"]), "").alias("turns"))
    return known.mapInArrow(_repair, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                     "audit string, edits array<struct<place: int, edit: string, role: string>>")


EDITS = pa.list_(pa.struct([("place", pa.int32()), ("edit", pa.string()), ("role", pa.string())]))


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cheapest = lru_cache(1 << 12)(cheapest_audit)  # most conversations look alike
    for batch in batches:
        turns = batch.column("turns").to_pylist()
        found = [cheapest(t) for t in turns]
        edits = [[dict(zip(("place", "edit", "role"), step)) for step in steps(t, a)] for t, (_, a) in zip(turns, found)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string()), pa.array(edits, EDITS)],
            names=[*batch.schema.names[:-1], "cost", "audit", "edits"])


def repaired_turns(faults: DataFrame, audits: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text)`` of the repaired conversations, turns numbered from 0."""
    edits = audits.select("conv_id", F.posexplode("edits").alias("step", "edit")).select(
        "conv_id", "step", F.col("edit.place").alias("place"), F.col("edit.edit").alias("edit"), F.col("edit.role").alias("new_role"))
    left = edits.where("edit != 'D'").withColumn(
        "turn", F.row_number().over(Window.partitionBy("conv_id").orderBy("step")) - 1)
    kept = left.where("edit != 'I'").join(faults.drop("turn"), ["conv_id", "place"]).select(
        "conv_id", "turn", F.coalesce("new_role", "role").alias("role"), "text")
    return kept.unionByName(left.where("edit = 'I'").select("conv_id", "turn", F.col("new_role").alias("role"), F.lit("").alias("text")))
