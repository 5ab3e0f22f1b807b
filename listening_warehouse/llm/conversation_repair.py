"""Repair conversations whose turns were lost, emptied, cut off, repeated or given a wrong role.

A conversation is sound if its roles are an optional system turn and then user and assistant turns by
turns, starting with the user and ending with the assistant, or if it is empty. The repair is the
cheapest list of edits that gets there:

====== ================================================== ====
Edit   Does                                               Cost
====== ================================================== ====
Keep   leaves the turn as it is                           0
Rerole makes it a turn of the user or the assistant       1
Delete removes it; blank and repeated turns must go       2
Insert adds an empty turn of the user or the assistant    5
====== ================================================== ====

A turn that breaks off mid-sentence costs 5 more unless it is deleted. Equally cheap lists are told
apart by their initials, the first in ASCII order winning.

Conversations are dealt to tasks whole and sorted by turn, and stream through in Arrow batches. The
first pass runs from the last turn to the first and carries what the rest of the conversation costs from
each state of the role pattern; it leaves one byte with each turn, the best edit for each state. Spark's
sort, which spills to disk, turns the rows round, and the second pass follows these bytes. So a task
holds a batch and a few numbers, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value

ship_by_value(__name__)

_WHITE = " \t\n\x0b\x0c\r"
FAULTS = ("blank", "duplicate", "truncated")
# States of the role pattern: nothing yet, after the system's, the user's and the assistant's turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
# The state after the next user or assistant turn that the pattern allows.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_INSERT, _CUT = 5, 5
_EDITS = "DIKR"
_AT_END = (0, 2 * _INSERT, _INSERT, 0)


def _kept(state: int, initial: str) -> int | None:
    """The state after a turn of this role is kept, or None if the pattern forbids it."""
    if state == _START and initial == "s":
        return _SYSTEM
    return _NEXT[state] if _ROLE[_NEXT[state]][0] == initial else None


def _best_edits(rest: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """What the conversation costs from this turn on, by state, given what it costs after it, and
    the best edit of each state, two bits each."""
    options = []
    for state in range(4):
        costs = {"D": 2 + rest[state]}
        if fault not in ("blank", "duplicate"):
            extra = _CUT if fault == "truncated" else 0
            kept = _kept(state, initial)
            if kept is not None:
                costs["K"] = extra + rest[kept]
            costs["R"] = 1 + extra + rest[_NEXT[state]]
        options.append(costs)
    least = [min(costs.values()) for costs in options]
    # After two inserts the pattern is back where it was, so more never pay.
    total = [min(least[s], _INSERT + least[_NEXT[s]], 2 * _INSERT + least[_NEXT[_NEXT[s]]]) for s in range(4)]
    code = 0
    for state, costs in enumerate(options):
        costs["I"] = _INSERT + total[_NEXT[state]]
        code |= _EDITS.index(min(e for e, cost in costs.items() if cost == total[state])) << 2 * state
    return tuple(total), code


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each turn's best edits; turns come last first."""
    conversation, rest = None, _AT_END
    best_edits = lru_cache(maxsize=1 << 16)(_best_edits)
    for batch in batches:
        codes = []
        for conv, role, fault in zip(*(batch.column(name).to_pylist() for name in ("conv", "role", "fault"))):
            if (conv,) != conversation:
                conversation, rest = (conv,), _AT_END
            rest, code = best_edits(rest, role[:1], fault)
            codes.append(code)
            # Only differences matter, which keeps the numbers small and the states few.
            low = min(rest)
            rest = tuple(cost - low for cost in rest)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.int32())], [*batch.schema.names, "edits"])


def _planned(turns: DataFrame) -> DataFrame:
    """Turns with their fault and best edits, whole conversations to a partition, sorted by turn."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv"), F.col("turn").cast("long").alias("turn"),
                        role.alias("role"), text.alias("text")).repartition("conv")
    # The partitioning holds for this window too, so nothing is shuffled again.
    seen = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    inked = F.rtrim(F.col("text"), F.lit(_WHITE))
    fault = F.when(inked == "", "blank").when(F.col("seen"), "duplicate").when(~F.right(inked, F.lit(1)).isin(".", "!", "?"), "truncated")
    faulty = rows.withColumn("seen", seen).withColumn("fault", fault)
    order = ["role", "text", "seen"]
    back = faulty.sortWithinPartitions("conv", F.desc_nulls_last("turn"), *[F.desc(c) for c in order])
    planned = back.mapInArrow(_plan, "conv long, turn long, role string, text string, seen boolean, fault string, edits int")
    return planned.sortWithinPartitions("conv", F.asc_nulls_first("turn"), *order)


class _Repair:
    """Walks through one conversation, turn by turn, and tells the edits."""

    def __init__(self, conv: int | None):
        self.conv, self.state = conv, _START

    def turn(self, role: str, text: str, fault: str | None, edits: int) -> Iterator[tuple]:
        """(edit, cost, role, text) for the inserts before this turn and for the turn itself."""
        while (edit := _EDITS[edits >> 2 * self.state & 3]) == "I":
            yield self._insert()
        extra = _CUT if fault == "truncated" else 0
        if edit == "D":
            yield edit, 2, role, text
        elif edit == "K":
            self.state = _kept(self.state, role[:1])
            yield edit, extra, role, text
        else:
            self.state = _NEXT[self.state]
            yield edit, 1 + extra, _ROLE[self.state], text

    def end(self) -> Iterator[tuple]:
        while self.state in (_SYSTEM, _USER):
            yield self._insert()

    def _insert(self) -> tuple:
        self.state = _NEXT[self.state]
        return "I", _INSERT, _ROLE[self.state], ""


class _Turns(_Repair):
    """Collects the repaired turns."""

    def __init__(self, conv: int | None):
        super().__init__(conv)
        self.place = 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None, edits: int) -> Iterator[tuple]:
        return self._rows(turn, fault, self.turn(role, text, fault, edits))

    def finish(self) -> Iterator[tuple]:
        return self._rows(None, None, self.end())

    def _rows(self, turn: int | None, fault: str | None, edits: Iterator[tuple]) -> Iterator[tuple]:
        for edit, _, role, text in edits:
            if edit != "D":
                yield (self.conv, self.place, role, text, edit, *((None, None) if edit == "I" else (turn, fault)))
                self.place += 1


class _Report(_Repair):
    """Sums up faults and edits; texts pass through a running digest."""

    def __init__(self, conv: int | None):
        super().__init__(conv)
        self.faults = dict.fromkeys(FAULTS, 0)
        self.first = self.last = self.before = None
        self.distinct = self.illegal = self.cost = 0
        self.audit, self.digest, self.empty = bytearray(), hashlib.sha256(), True

    def add(self, turn: int | None, role: str, text: str, fault: str | None, edits: int) -> Iterator[tuple]:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1
        if fault:
            self.faults[fault] += 1
        if self.before is not None:
            self.illegal += self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        self._sum(self.turn(role, text, fault, edits))
        return iter(())

    def _sum(self, edits: Iterator[tuple]) -> None:
        for edit, cost, role, text in edits:
            self.audit += edit.encode()
            self.cost += cost
            if edit != "D":
                self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
                self.empty = False

    def finish(self) -> Iterator[tuple]:
        self._sum(self.end())
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        yield (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest())


_TURNS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                    ("edit", pa.string()), ("turn", pa.int64()), ("fault", pa.string())])
_REPORT = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in ("gaps", *FAULTS, "illegal", "cost")],
                     ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _walk(kind: type, schema: pa.Schema) -> Callable:
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for conv, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv", "turn", "role", "text", "fault", "edits"))):
                if current is None or conv != current.conv:
                    if current is not None:
                        rows += current.finish()
                    current = kind(conv)
                rows += current.add(*turn)
            if rows:
                yield batch_of(rows)
                rows = []
        if current is not None and (rows := list(current.finish())):
            yield batch_of(rows)
    return run


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of ``turns`` (conv_id, turn, role, text) after the cheapest repair.

    One row per turn: conv_id, place (from 0), role, text, edit (K, R or I), and the number and fault of the
    turn it comes from (null for inserted ones). Turns are ordered by number, null first, ties by role and
    text. A null role or text counts as empty, and turns with a null conv_id are one conversation. Other
    columns are ignored; a conversation whose turns all go has no rows.
    """
    return _planned(turns).mapInArrow(
        _walk(_Turns, _TURNS), "conv_id long, place long, role string, text string, edit string, turn long, fault string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation and how ``repair_conversations`` mends it.

    conv_id; gaps (missing turn numbers); turns that are blank, duplicate or truncated, each counted by its
    first fault; illegal (neighbouring roles that may not follow each other); cost; audit (the initials of
    all edits in order) and repaired_sha256 (of the repaired turns, ``role:text`` to a line). Conversations
    that only ``conversations`` (conv_id) names have no turns: zeros, no edits, the digest of nothing.
    """
    columns = ", ".join(f"{name} long" for name in ("conv_id", "gaps", *FAULTS, "illegal", "cost"))
    report = _planned(turns).mapInArrow(_walk(_Report, _REPORT), f"{columns}, audit string, repaired_sha256 string")
    if conversations is None:
        return report
    every = conversations.select(F.col("conv_id").cast("long").alias("_conv")).distinct()
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return every.join(report, F.col("_conv").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_conv").alias("conv_id"), *[F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c) for c in report.columns[1:]])
