"""Repair the turn structure of conversations.

A repaired conversation is empty, or an optional system turn and then user and
assistant in turn. The turns are aligned with every such role string of a
feasible length (Wagner and Fischer's table). Strings of different length end
alike, so one table, filled from the last turn backwards, holds them all. Only
cells within a band around its diagonal can beat the cost found so far (Ukkonen);
the band doubles until it proves its own result. Among equally cheap lengths the
edits are traced and compared, and the first in ASCII order wins.

Long conversations are aligned in pieces. What follows a piece matters only by
how it goes on: not at all, with the assistant, with the user, or with a system turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lexspark.llm.common import SPACES, python_ready, written

#: Costs of the edits; a kept turn costs nothing, and one that stays cut off costs UNFINISHED more.
REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
#: Turns that are aligned in one table.
PIECE = 256
#: Turns of finished conversations that a task holds before it passes them on.
HELD_TURNS = 10_000
LEGAL = {"su", "ua", "au"}
_FAR = 1 << 50
#: How the rest of a conversation goes on.
_OVER, _ASSISTANT, _USER, _SYSTEM = range(4)

_STEPS = pa.list_(pa.struct({"edit": pa.string(), "row": pa.int64(), "role": pa.string()}))
_REPAIR = pa.schema([(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                    + [("audit", pa.string()), ("steps", _STEPS)])


class _Piece:
    """The costs of aligning some turns (initial of the role, fault) with the
    last symbols of all role strings, given the costs ``after`` of what follows;
    None after the last turn."""

    def __init__(self, turns: list[tuple[str, str | None]], after: list[int] | None):
        self.turns, self.last, self.after = turns, after is None, after or [0, _FAR, _FAR, _FAR]
        band, whole = 16, DELETE * len(turns) + 4 * INSERT
        while True:
            self._fill(min(band, whole))
            if band >= whole or max(self.start[_ASSISTANT:_SYSTEM]) - min(self.after) + 2 * INSERT <= band:
                return
            band *= 2

    def _fill(self, band: int) -> None:
        n = len(self.turns)
        left = np.arange(n + 3 + band // INSERT)  # symbols still to come
        if self.last:
            below = INSERT * left
        else:
            below = np.full(len(left), _FAR)
            below[:3] = self.after[:3]
        self.cost, self.system = [below], [self.after[_SYSTEM]]
        for at, (role, fault) in zip(range(n - 1, -1, -1), reversed(self.turns)):
            row = below + DELETE
            system = self.system[-1] + DELETE
            if fault not in ("blank", "duplicate"):
                extra = UNFINISHED if fault else 0
                wrong = np.where(left[1:] % 2 == 1, role != "a", role != "u")
                row[1:] = np.minimum(row[1:], below[:-1] + REROLE * wrong + extra)
                if role == "s":
                    system = min(system, int(below[2::2].min()) + extra)
            row = np.minimum.accumulate(row - INSERT * left) + INSERT * left
            row[:max(n - at - band // DELETE, 0)] = _FAR
            row[n - at + 3 + band // INSERT:] = _FAR
            below = row
            self.cost.append(row)
            self.system.append(system)
        self.cost.reverse()
        self.system.reverse()
        first = self.cost[0]
        self.start = [self.after[_OVER] + DELETE * n, int(first[1::2].min()), int(first[2::2].min()), self.system[0]]

    def edits(self, state: int) -> list[tuple[str, int]]:
        """The cheapest edits that start in ``state``, one for each length that
        reaches its cost, with the state after them."""
        n = len(self.turns)
        if state == _OVER:
            return [("D" * n, _OVER)]
        if state != _SYSTEM:
            return self._traced(0, 2 - state % 2)
        at = 0
        while at < n and self.system[at] == self.system[at + 1] + DELETE:
            at += 1
        if at == n:
            return [("D" * n, _SYSTEM)]
        return [("D" * at + "K" + edits, end) for edits, end in self._traced(at + 1, 2)]

    def _traced(self, at: int, first: int) -> list[tuple[str, int]]:
        costs = self.cost[at][first::2]
        return [self._trace(at, first + 2 * int(i)) for i in np.flatnonzero(costs == costs.min())]

    def _trace(self, at: int, left: int) -> tuple[str, int]:
        n, edits = len(self.turns), []
        while at < n and left:
            here = self.cost[at][left]
            if here == self.cost[at + 1][left] + DELETE:
                edits.append("D")
                at += 1
            elif here == self.cost[at][left - 1] + INSERT:
                edits.append("I")
                left -= 1
            else:
                edits.append("K" if self.turns[at][0] == "ua"[left % 2] else "R")
                at, left = at + 1, left - 1
        if self.last:
            return "".join(edits) + "D" * (n - at) + "I" * left, _OVER
        return "".join(edits) + "D" * (n - at), left


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and initials (Keep, Rerole, Delete, Insert) of the cheapest edits
    that give the turns (initial of the role, fault) a legal order."""
    if not turns:
        return 0, ""
    cuts = range(0, len(turns), PIECE)
    after: list[list[int] | None] = [None]
    for at in reversed(cuts):
        piece = _Piece(turns[at:at + PIECE], after[-1])
        after.append(piece.start)
    legal = (_OVER, _USER, _SYSTEM)
    cost = min(piece.start[s] for s in legal)
    states, audit = {s for s in legal if piece.start[s] == cost}, []
    for k, at in enumerate(cuts):
        if k:
            piece = _Piece(turns[at:at + PIECE], after[len(cuts) - 1 - k])
        found = [f for s in states for f in piece.edits(s)]
        audit.append(min(edits for edits, _ in found))
        states = {end for edits, end in found if edits == audit[-1]}
    return cost, "".join(audit)


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (conv_id, row, turn, initial, fault) come sorted by conversation and turn."""
    rows = (r for batch in batches for r in zip(*(column.to_pylist() for column in batch.columns)))
    done, held = [], 0

    def results() -> pa.RecordBatch:
        columns = zip(*done) if done else [()] * len(_REPAIR)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _REPAIR)], schema=_REPAIR)

    for conv_id, group in groupby(rows, key=lambda r: r[0]):
        ids, numbers, turns = [], set(), []
        for _, row, turn, initial, fault in group:
            ids.append(row)
            turns.append((initial, fault or None))
            if turn is not None:
                numbers.add(turn)
        cost, audit = cheapest_edits(turns)
        left, rest, steps = sum(audit.count(c) for c in "KRI"), iter(ids), []
        for edit in audit:
            row = None if edit == "I" else next(rest)
            steps.append({"edit": edit, "row": row, "role": ("user", "assistant")[left % 2] if edit in "RI" else None})
            left -= edit != "D"
        faults = [fault for _, fault in turns]
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a + b not in LEGAL for (a, _), (b, _) in zip(turns, turns[1:]))
        done.append((conv_id, gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, steps))
        held += len(turns)
        if held >= HELD_TURNS:
            yield results()
            done, held = [], 0
    yield results()


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text), written with a number ``row`` of
    each row. Null roles and texts count as empty. Other columns are not read."""
    return written(turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row")), "turns")


def repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``numbered_turns``: its faults and the
    cheapest edits that mend it.

    ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, steps``.
    Turns are taken by turn number, nulls first, then by role and text. gaps
    counts the missing turn numbers and illegal the neighbours in a wrong order.
    A turn is blank, else a duplicate of an earlier one with the same role and
    text, else truncated when it does not end a sentence. Blank and duplicate
    turns must go. steps lists the edits with the row that each applies to and
    the role that it gives. Turns without a conv_id form one conversation. No
    turns give no rows. A conversation's turns, but not their texts, must fit in
    the memory of a task.
    """
    trimmed = F.rtrim("text", F.lit(SPACES))
    marks = turns.select("conv_id", "row", "turn", "role", F.xxhash64("text").alias("h"), F.length("text").alias("n"),
                         F.substring(trimmed, -1, 1).alias("end"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "h", "n").orderBy(F.asc_nulls_first("turn"), "row")) > 1
    fault = (F.when(F.col("end") == "", "blank").when(F.col("copy"), "duplicate")
             .when(~F.col("end").isin(".", "!", "?"), "truncated").otherwise(""))
    order = [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("h"), F.asc("row")]
    python_ready(turns.sparkSession)
    return (marks.withColumn("copy", copy).withColumn("fault", fault).repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "row", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
            .mapInArrow(_align, from_arrow_schema(_REPAIR)))


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The repaired conversations, ``conv_id, at, role, text``, from
    ``numbered_turns`` and their ``repairs``. Inserted turns have an empty text."""
    steps = (found.select("conv_id", F.posexplode("steps").alias("at", "_s")).filter("_s.edit != 'D'")
             .select("conv_id", "at", F.col("_s.row").alias("row"), F.col("_s.role").alias("_role")))
    kept = steps.filter("row is not null").join(turns.select("row", "role", "text"), "row").select(
        "conv_id", "at", F.coalesce("_role", "role").alias("role"), "text")
    return kept.union(steps.filter("row is null").select("conv_id", "at", "_role", F.lit("")))


def repair_report(turns: DataFrame) -> DataFrame:
    """``repairs`` of all conversations with ``repaired_sha256``, the digest of
    each repaired conversation as lines of role:text."""
    turns = numbered_turns(turns)
    found = written(repairs(turns), "repairs")
    line = F.struct("at", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = repaired_turns(turns, found).groupBy(F.col("conv_id").alias("_conv")).agg(
        F.sha2(F.array_join(F.sort_array(F.collect_list(line))["line"], "\n"), 256).alias("repaired_sha256"))
    return found.drop("steps").join(digests, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
