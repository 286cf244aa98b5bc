"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random

from feedkeeper.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string"


def searched(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cheapest edits of (role initial, fault) turns: every sequence is tried, cheapest and least first."""
    heap = [(0, "", 0, "", ())]
    seen = set()
    while heap:
        cost, audit, at, roles, kept = heapq.heappop(heap)
        if at == len(turns) and (not roles or roles.endswith("a")):
            return cost, audit, list(kept)
        key = (at, roles[-1:])
        if (key, audit) in seen:
            continue
        seen.add((key, audit))
        new = "a" if roles.endswith("u") else "u"
        if cost < 3 * len(turns) + 4:
            heapq.heappush(heap, (cost + 2, audit + "I", at, roles + new, (*kept, f"{new}:")))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles, kept))
            if fault != "gone":
                extra = fault == "cut"
                if initial == new or initial == "s" and not roles:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + initial, (*kept, f"{initial}:{at}")))
                heapq.heappush(heap, (cost + 2 + extra, audit + "R", at + 1, roles + new, (*kept, f"{new}:{at}")))


def test_edits_equal_a_full_search():
    rng = random.Random(4)
    faults = ["fine", "cut", "gone"]
    for n in range(300):
        turns = [(rng.choice("suuaax"), rng.choice(["fine", "fine", *faults])) for _ in range(rng.randint(1, 6))]
        symbols = bytes(faults.index(f) * 4 + "suax".index(i) for i, f in turns)
        assert C.cheapest(symbols) == searched(turns)[:2], turns


def test_long_runs_equal_single_steps(monkeypatch):
    symbols = bytes(itertools.chain([0] * 3000, [1] * 7001, [6, 1, 2] * 900, [9] * 5000, [2] * 2000))
    long = C.cheapest(symbols)
    monkeypatch.setattr(C, "BLOCK", 7)
    assert C.cheapest(symbols) == long
    assert len(long[1]) - long[1].count("I") == len(symbols)


def test_turns_are_repaired_in_order(spark):
    # Made-up chat turns: repeated, blank, cut short, out of order, with null fields.
    rows = [(1, 3, "assistant", "Yes."), (1, 0, "system", "Be kind."), (1, 1, "user", "Is it?"), (1, 1, "user", "Is it?"),
            (1, 7, "user", "Thanks"), (2, None, None, None), (2, 5, "user", " \n"), (None, 0, "tool", "x!"), (3, 0, "assistant", "A.")]
    found = {r["conv_id"]: r for r in C.report(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    first = found[1]
    assert (first["gaps"], first["blank"], first["duplicate"], first["truncated"], first["illegal"]) == (4, 0, 1, 1, 1)
    assert (first["cost"], first["audit"]) == (6, "KKDKD")
    told = "system:Be kind.\nuser:Is it?\nassistant:Yes."
    assert first["repaired_sha256"] == hashlib.sha256(told.encode()).hexdigest()
    assert (found[2]["blank"], found[2]["audit"], found[2]["repaired_sha256"]) == (2, "DD", hashlib.sha256().hexdigest())
    assert (found[None]["cost"], found[None]["audit"]) == (3, "D")
    assert (found[3]["cost"], found[3]["audit"]) == (2, "IK")
    assert found[3]["repaired_sha256"] == hashlib.sha256(b"user:\nassistant:A.").hexdigest()


def test_a_long_conversation_with_extra_columns_and_an_empty_table(spark):
    rows = spark.range(30000).selectExpr("'x' conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text", "1 audit", "2 digest")
    found = C.report(rows.repartition(6)).collect()
    assert len(found) == 1 and found[0]["cost"] == 0 and found[0]["audit"] == "K" * 30000
    repaired = C.repair(rows, C.plan_edits(rows)).collect()
    assert [r["turn"] for r in repaired] == list(range(30000))
    assert C.report(rows.limit(0)).isEmpty()
