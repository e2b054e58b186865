"""Repair of the role structure of conversations at the least cost.

A conversation should be an optional system turn and then pairs of a user and an
assistant turn. Turns are kept (free), given another role (1) or deleted (2), and
empty ones are inserted (5). Blank and repeated turns must go; one that breaks off
costs 5 more if it stays. Of equally cheap repairs the one whose edits, by their
initials D, I, K and R, sort first is taken.

A Viterbi search goes through the turns in order. For each state of the structure
the cheapest way survives; the survivors' edits form a tree with links to what
came before. Once all survivors share an edit, it is final and leaves the memory
with its text, so a conversation of any length is held only as far as it is open.

Conversations are spread over the tasks whole, in turn order, and are read once.
Nulls: a null text is blank, a null role fits no place, turns without a number come
first, a null id is an id. Turns with equal numbers are ordered by role and text.
Tables without rows give none.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from poilens.session import ship_package

KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 1, 2, 5, 5  # costs
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACES = " \t\n\v\f\r"

START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired turns so far end with
_NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
_ROLES = {"u": "user", "a": "assistant"}
#: How much more it can cost at most to go on from the first state than from the second:
#: a missing turn is inserted, a system turn that comes too late deleted.
_MORE = {(START, SYSTEM): 0, (START, USER): INSERT, (START, ASSISTANT): 0, (SYSTEM, USER): INSERT,
         (USER, START): INSERT + DELETE, (USER, SYSTEM): INSERT, (USER, ASSISTANT): INSERT,
         (ASSISTANT, START): DELETE, (ASSISTANT, SYSTEM): 0, (ASSISTANT, USER): INSERT}


class Edit(NamedTuple):
    """K, R, D or I, and the turn: as it is afterwards, for D as it was."""

    edit: str
    role: str | None
    text: str | None


class _Step:
    """The edits of one turn, the step before, and how many steps build on it."""

    __slots__ = ("before", "edits", "next_steps")

    def __init__(self, before: _Step | None, edits: tuple[Edit, ...]) -> None:
        self.before, self.edits, self.next_steps = before, edits, set()


def _initials(edits: Iterable[Edit]) -> str:
    return "".join(e.edit for e in edits)


def _sorts_before(one: _Step, edits: tuple[Edit, ...], other: _Step, other_edits: tuple[Edit, ...]) -> bool:
    """Compare two ways from where they part. Both have a step for every turn."""
    here, there = [_initials(edits)], [_initials(other_edits)]
    while one is not other:
        here.append(_initials(one.edits))
        there.append(_initials(other.edits))
        one, other = one.before, other.before
    return "".join(reversed(here)) < "".join(reversed(there))


class Repair:
    """The repair of one conversation; `add` and `finish` return the edits that are final."""

    def __init__(self) -> None:
        self._root = _Step(None, ())
        self._ways = {START: (0, self._root)}  # cost and last step by state

    def add(self, role: str | None, text: str | None, fault: str | None) -> list[Edit]:
        """Take the next turn."""
        found: dict[int, tuple[int, _Step, tuple[Edit, ...]]] = {}
        for state, (cost, last) in self._ways.items():
            for to, more, edits in self._options(state, role, text, fault):
                best = found.get(to)
                if best is None or cost + more < best[0] or cost + more == best[0] and _sorts_before(last, edits, *best[1:]):
                    found[to] = cost + more, last, edits
        return self._advance({s: w for s, w in found.items() if not any(
            o != s and (o, s) in _MORE and found[o][0] + _MORE[o, s] < w[0] for o in found)})

    @staticmethod
    def _options(state: int, role: str | None, text: str | None, fault: str | None) -> Iterator[tuple[int, int, tuple[Edit, ...]]]:
        """What can be done with a turn: next state, cost, edits. A turn is inserted
        after deleted ones, as D sorts before I."""
        yield state, DELETE, (Edit("D", role, text),)
        if fault in (BLANK, DUPLICATE):
            return
        extra = BROKEN_OFF if fault == TRUNCATED else 0
        inserted = [(to, INSERT, (Edit("I", _ROLES[r], ""),)) for r, to in _NEXT[state].items() if r in _ROLES]
        for at, cost, before in [(state, 0, ()), *inserted]:
            for initial, to in _NEXT[at].items():
                if role and role[0] == initial:
                    yield to, cost + KEEP + extra, (*before, Edit("K", role, text))
                elif initial in _ROLES:
                    yield to, cost + REROLE + extra, (*before, Edit("R", _ROLES[initial], text))

    def _advance(self, found: dict[int, tuple[int, _Step, tuple[Edit, ...]]]) -> list[Edit]:
        """Build the next steps, drop the ways that end, and hand out what all others share."""
        before = {step for _, step in self._ways.values()}
        self._ways = {}
        for state, (cost, last, edits) in found.items():
            step = _Step(last, edits)
            last.next_steps.add(step)
            self._ways[state] = cost, step
        for step in before:
            while step is not self._root and not step.next_steps:
                step.before.next_steps.remove(step)
                step = step.before
        final = []
        while len(self._root.next_steps) == 1:
            (self._root,) = self._root.next_steps
            self._root.before = None
            final += self._root.edits
        return final

    def finish(self) -> tuple[int, list[Edit]]:
        """The whole cost, and the last edits."""
        user, assistant = (Edit("I", role, "") for role in _ROLES.values())
        ends = {START: (), SYSTEM: (user, assistant), USER: (assistant,), ASSISTANT: ()}
        best = None
        for state, (cost, last) in self._ways.items():
            cost += INSERT * len(ends[state])
            if best is None or cost < best[0] or cost == best[0] and _sorts_before(last, ends[state], *best[1:]):
                best = cost, last, ends[state]
        return best[0], self._advance({START: best})


def _in_order(turns: DataFrame) -> DataFrame:
    """Columns `conv_id`, `turn`, `role`, `text` and `fault`, a task's conversations one after another."""
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    # Both sorts use the same distribution by conversation.
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(*order))
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = (F.when(F.coalesce(last, F.lit("")) == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(~last.isin(*".!?"), TRUNCATED))
    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id").withColumn("copy", copy)
            .select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text", fault.alias("fault"))
            .sortWithinPartitions("conv_id", *order, F.col("fault").asc_nulls_first()))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, bool, int | None, str | None, str | None, str | None]]:
    """The rows of batches, each with whether it opens a conversation."""
    before = None
    for batch in batches:
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            yield conv_id, before != (conv_id,), *turn
            before = (conv_id,)


_BATCH = 2048


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == _BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


def _run(turns: DataFrame, function, fields: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = T.StructType([T.StructField("conv_id", turns.schema["conv_id"].dataType), *T.StructType.fromDDL(fields)])
    arrow = to_arrow_schema(schema)
    ship_package(turns.sparkSession)
    return _in_order(turns).mapInArrow(lambda batches: _batched(function(_conversations(batches)), arrow), schema)


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    repair, place, of = None, 0, None
    for conv_id, opens, _, role, text, fault in rows:
        if opens:
            if repair:
                yield from ((of, place + i, *e) for i, e in enumerate(repair.finish()[1]))
            repair, place, of = Repair(), 0, conv_id
        for edit in repair.add(role, text, fault):
            yield of, place, *edit
            place += 1
    if repair:
        yield from ((of, place + i, *e) for i, e in enumerate(repair.finish()[1]))


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits of each conversation in order: `conv_id`, `place` (from 0), `edit`,
    `role`, `text`. Without the rows whose edit is D they are the repaired turns."""
    return _run(turns, _repaired, "place long, edit string, role string, text string")


class _Report:
    """What is said of one conversation."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.repair, self.faults = conv_id, Repair(), Counter()
        self.first = self.last = self.initial = None
        self.numbers = self.illegal = 0
        self.audit, self.digest, self.is_empty = [], hashlib.sha256(), True

    def add(self, turn: int | None, role: str | None, text: str | None, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        initial = (role or "")[:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.faults[fault] += 1
        self._take(self.repair.add(role, text, fault))

    def _take(self, edits: list[Edit]) -> None:
        self.audit.append(_initials(edits))
        for edit, role, text in edits:
            if edit != "D":
                self.digest.update(f"{'' if self.is_empty else chr(10)}{role}:{text}".encode())
                self.is_empty = False

    def row(self) -> tuple:
        cost, edits = self.repair.finish()
        self._take(edits)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (self.conv_id, gaps, *(self.faults[f] for f in (BLANK, DUPLICATE, TRUNCATED)), self.illegal, cost, "".join(self.audit), self.digest.hexdigest())


def _reported(rows: Iterator[tuple]) -> Iterator[tuple]:
    report = None
    for conv_id, opens, *turn in rows:
        if opens:
            if report:
                yield report.row()
            report = _Report(conv_id)
        report.add(*turn)
    if report:
        yield report.row()


def report_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers (`gaps`), turns by their first
    fault (`blank`, `duplicate`, `truncated`), neighbouring roles that may not follow
    each other (`illegal`), the repair's `cost`, its edits' initials (`audit`) and the
    SHA-256 of the repaired turns (`role:text`, a line each)."""
    return _run(turns, _reported, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
