"""Repair conversations so that their roles alternate, at the least cost.

A turn has a symbol: its role's initial and its fault. Edits keep, re-role or delete
a turn or insert an empty one; the repaired roles must read ``(s?(ua)+)?``. The costs
of the edits that equal neighbours can take form a min-plus matrix, so a run of equal
symbols is crossed with cached binary powers of it. The costs known at the ends of
blocks then let the choices be unrolled forwards, a block at a time.

The planning step moves no texts. They join their conversation's edits in a second,
sorted stream, so a task holds a few bytes for each turn, never a conversation's texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.session import checkpoint_root

#: What stands last so far: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a new user or assistant turn leads, whichever of them is next.
NEXT = (USER, USER, ASSISTANT, USER)
#: Where keeping a turn leads, by its role's initial (s, u, a, any other).
KEPT = ({START: SYSTEM}, {START: USER, SYSTEM: USER, ASSISTANT: USER}, {USER: ASSISTANT}, {})
LEGAL = {(0, 1), (1, 2), (2, 1)}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Costs left at the end of a conversation: what is missing is inserted.
END = (0, 2 * INSERT, INSERT, 0)
#: Turns whose costs are held at once.
BLOCK = 4096
#: A symbol is four times the fault plus the initial.
FINE, CUT, GONE = range(3)

PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
Vector = tuple[int, ...]


def options(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """(letter, cost, state after it) of each edit that uses up a turn, letters in order."""
    fault, initial = divmod(symbol, 4)
    found = [("D", DELETE, state)]
    if fault != GONE:
        extra = TRUNCATED if fault == CUT else 0
        if state in KEPT[initial]:
            found.append(("K", extra, KEPT[initial][state]))
        found.append(("R", REROLE + extra, NEXT[state]))
    return found


@lru_cache(None)
def power(symbol: int, k: int) -> np.ndarray:
    """Least costs from each state to each other one over 2**k turns of one symbol."""
    if k:
        half = power(symbol, k - 1)
        return (half[:, :, None] + half[None]).min(1)
    costs = np.full((4, 4), 1 << 40)
    for state in range(4):
        at, paid = state, 0
        for _ in range(3):  # More insertions would only go round in a circle.
            for _, cost, to in options(symbol, at):
                costs[state, to] = min(costs[state, to], paid + cost)
            at, paid = NEXT[at], paid + INSERT
    return costs


@lru_cache(1 << 16)
def before(symbol: int, count: int, after: Vector) -> Vector:
    """Costs left in each state before ``count`` turns of one symbol, from those after them."""
    costs = np.array(after)
    for k in range(count.bit_length()):
        if count >> k & 1:
            costs = (power(symbol, k) + costs).min(1)
    return tuple(costs.tolist())


def relative(costs: Vector) -> Vector:
    """Costs less that of the first state, so that the same few vectors come up again."""
    return tuple(c - costs[0] for c in costs)


@lru_cache(1 << 16)
def choose(symbol: int, state: int, after: Vector) -> tuple[str, int]:
    """The letters that bring a conversation past a turn at the least cost, and the state after them."""
    now, letters = before(symbol, 1, after), ""
    while True:
        edits = [(letter, to) for letter, cost, to in options(symbol, state) if cost + after[to] == now[state]]
        if INSERT + now[NEXT[state]] == now[state]:
            edits.append(("I", NEXT[state]))
        letter, state = min(edits)
        letters += letter
        if letter != "I":
            return letters, state


def cheapest(symbols: bytes) -> tuple[int, str]:
    """The least cost of a conversation and its edits' initials, the least in ASCII order of all that cost so little."""
    starts = range(0, len(symbols), BLOCK)
    total, costs, ends = 0, END, []
    for start in reversed(starts):
        ends.append(costs)
        for symbol, run in groupby(reversed(symbols[start:start + BLOCK])):
            costs = before(symbol, len(list(run)), costs)
            total, costs = total + costs[0], relative(costs)
    state, audit = START, []
    for start in starts:
        block = symbols[start:start + BLOCK]
        left = [ends.pop()]
        for symbol in reversed(block[1:]):
            left.append(relative(before(symbol, 1, left[-1])))
        for symbol in block:
            letters, state = choose(symbol, state, left.pop())
            audit.append(letters)
    while state in (SYSTEM, USER):
        audit.append("I")
        state = NEXT[state]
    return total, "".join(audit)


def turns(rows: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with a digest of role and text; null roles and texts count as empty."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), digest.alias("digest"))


def symbol() -> Column:
    """A turn's symbol as far as the turn itself tells."""
    first = F.substring("role", 1, 1)
    initial = F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3)
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), GONE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT).otherwise(FINE))
    return (fault * 4 + initial).alias("symbol")


def _plan(symbols: bytes, digests: bytes, gaps: int) -> tuple:
    """A conversation's row of ``PLAN``."""
    marks = np.frombuffer(symbols, np.uint8)
    again = np.ones(len(marks), bool)
    again[np.unique(np.frombuffer(digests, "V16"), return_index=True)[1]] = False
    blank = marks >= 4 * GONE
    again &= ~blank
    cut = (marks >= 4 * CUT) & ~blank & ~again
    initials = marks % 4
    pairs = initials[:-1] * 4 + initials[1:]
    illegal = len(pairs) - int(np.isin(pairs, [a * 4 + b for a, b in LEGAL]).sum())
    cost, audit = cheapest(np.where(blank | again, 4 * GONE, marks).astype(np.uint8).tobytes())
    return gaps, int(blank.sum()), int(again.sum()), int(cut.sum()), illegal, cost, audit


def _grouped(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Each conversation's rows in one task, one after the other in order."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def plan_edits(rows: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` (null is one, too): its faults, missing turn numbers, and cheapest edits.

    Turns are taken by number (null first), then role and digest. A turn's first fault
    counts: blank, duplicate (role and text seen earlier), truncated. Blank and duplicate
    turns are deleted. ``audit`` has a letter for each edit: Delete, Insert, Keep, Rerole.
    """
    ddl = rows.schema["conv_id"].dataType.simpleString()
    light = _grouped(turns(rows).select("conv_id", "turn", symbol(), "role", "digest"),
                     [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]).drop("role")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = False
        key = first = last = kind = None
        symbols, digests, distinct = bytearray(), bytearray(), 0

        def finished() -> tuple:
            return key, *_plan(bytes(symbols), bytes(digests), last - first + 1 - distinct if distinct else 0)

        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for conv, turn, mark, digest in zip(*(c.to_pylist() for c in batch.columns)):
                if not opened or conv != key:
                    if opened:
                        done.append(finished())
                    opened, key, first, last = True, conv, turn, None
                    symbols, digests, distinct = bytearray(), bytearray(), 0
                if turn is not None and turn != last:
                    first = turn if last is None else first
                    last, distinct = turn, distinct + 1
                symbols.append(mark)
                digests += digest
            yield _batch(done, kind)
        if opened:
            yield _batch([finished()], kind)

    return light.mapInArrow(run, f"conv_id {ddl}, {PLAN}")


def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    """Rows of a plan as a batch."""
    names = ["conv_id", *(x.split()[0] for x in PLAN.split(", "))]
    types = [kind, *[pa.int64()] * (len(names) - 2), pa.string()]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def repair(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id, place`` (from 0), ``turn`` (null if inserted), ``role, text, edit``.

    ``plans`` holds each conversation's ``audit`` and goes before its turns, which then
    pass by one at a time. A conversation's turns stay together and in order.
    """
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]
    heads = plans.select("conv_id", "audit")
    stream = _grouped(heads.unionByName(turns(rows), allowMissingColumns=True), [F.col("audit").isNull(), *order]).drop("digest")
    kind = rows.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, place, state = None, "", 0, 0, START
        for batch in batches:
            made: list[tuple] = []

            def put(turn, role, text, edit) -> None:
                nonlocal place
                made.append((conv, place, turn, role, text, edit))
                place += 1

            def insert() -> None:
                nonlocal at, state
                while audit[at:at + 1] == "I":
                    state = NEXT[state]
                    put(None, "user" if state == USER else "assistant", "", "I")
                    at += 1

            for key, plan, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if plan is not None:
                    conv, audit, at, place, state = key, plan, 0, 0, START
                    continue
                insert()
                edit = audit[at]
                at += 1
                if edit == "K":
                    state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                    put(turn, role, text, edit)
                elif edit == "R":
                    state = NEXT[state]
                    put(turn, "user" if state == USER else "assistant", text, edit)
                if audit[at:] in ("I", "II"):
                    insert()
            columns = list(zip(*made)) or [()] * 6
            types = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["conv_id", "place", "turn", "role", "text", "edit"])

    return stream.mapInArrow(run, f"conv_id {kind}, place long, turn long, role string, text string, edit string")


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, read in the order in which ``repair`` gives its turns."""
    ddl = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = value = kind = None

        def result(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())],
                                              names=["conv_id", "repaired_sha256"])

        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for conv, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if value:
                        done.append((key, value.hexdigest()))
                    key, value = conv, hashlib.sha256()
                value.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield result(done)
        if value:
            yield result([(key, value.hexdigest())])

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(run, f"conv_id {ddl}, repaired_sha256 string")


def report(rows: DataFrame) -> DataFrame:
    """What ``plan_edits`` finds for each conversation, with the digest of its repaired turns."""
    checkpoint_root(rows.sparkSession)
    plans = plan_edits(rows).checkpoint()
    both = plans.unionByName(digests(repair(rows, plans)), allowMissingColumns=True)
    found = both.groupBy("conv_id").agg(*[F.max(c).alias(c) for c in both.columns[1:]])
    return found.fillna({"repaired_sha256": hashlib.sha256().hexdigest()})
