"""Conversation repair against trying out all edits."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from campaignkit.llm import conversation_repair as repair

GRAMMAR = re.compile("(s?(ua)+)?").fullmatch


def cheapest(turns):
    """Smallest (cost, audit, roles) over all edits of (initial, state, removed) turns, by rising number of inserts."""
    best = None

    def go(i, cost, audit, roles, inserts):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(turns):
            if GRAMMAR(roles):
                best = min(best or (cost, audit, roles), (cost, audit, roles))
        else:
            role, truncated, removed = turns[i]
            go(i + 1, cost + 4, audit + "D", roles, inserts)
            if not removed:
                more = 3 * truncated
                go(i + 1, cost + more, audit + "K", roles + role, inserts)
                for new in "ua":
                    go(i + 1, cost + 3 + more, audit + "R", roles + new, inserts)
        if inserts:
            for new in "ua":
                go(i, cost + 3, audit + "I", roles + new, inserts - 1)

    go(0, 0, "", "", len(turns) + 1)
    return best


def plain_repair(rows):
    """Cost, audit and repaired turns of one conversation's ordered (role, text) rows."""
    seen, turns, kept = set(), [], []
    for role, text in rows:
        solid = text.strip(" \t\n\x0b\f\r")
        turns.append((role[:1] or "?", solid[-1:] not in (".", "!", "?"), not solid or (role, text) in seen))
        seen.add((role, text))
    cost, audit, roles = cheapest(turns)
    origin, result = iter(rows), iter(roles)
    for edit in audit:
        role, text = next(origin) if edit != "I" else ("", "")
        if edit != "D":
            initial = next(result)
            kept.append((role if edit == "K" else {"u": "user", "a": "assistant"}[initial], text))
    return cost, audit, kept


@pytest.mark.parametrize("chunk", [2, 1024])
def test_random_conversations(spark, monkeypatch, chunk):
    monkeypatch.setattr(repair, "CHUNK", chunk)
    # Turns made up for the test, with every fault.
    rng = random.Random(11)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "tool", "", None]), rng.choice(["Yes.", "No!", "And", "", " \n", None, "Why? ", "é."]), 0)
            for c in [None, *range(120)] for t in rng.sample(range(9), rng.randint(1, 5))]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, number int").repartition(6)
    report, repaired = repair.repair_conversations(turns)
    got = defaultdict(list)
    for r in repaired.orderBy("position").collect():
        got[r["conv_id"]].append((r["role"], r["text"]))
    conversations = defaultdict(list)
    for c, t, role, text, _ in sorted(rows, key=lambda r: r[1]):
        conversations[c].append((t, " " if role is None else role, " " if text is None else text))
    found = {r["conv_id"]: r for r in report.collect()}
    assert found.keys() == conversations.keys()
    for c, held in conversations.items():
        cost, audit, kept = plain_repair([r[1:] for r in held])
        assert (found[c]["cost"], found[c]["audit"], got[c]) == (cost, audit, kept), held
        assert found[c]["gaps"] == held[-1][0] - held[0][0] + 1 - len(held)


def test_equal_and_missing_turn_numbers(spark):
    rows = [(1, None, "user", "a."), (1, None, "assistant", "b."), (1, 3, "user", "c."), (1, 3, "user", "c."), (1, 5, "assistant", "d")]
    report, repaired = repair.repair_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    (row,) = report.collect()
    # Assistant and user come in the order of their roles; one of the two equal turns goes.
    assert (row["gaps"], row["blank"], row["duplicate"], row["truncated"], row["illegal"]) == (1, 0, 1, 1, 2)
    assert row["cost"] == plain_repair([("assistant", "b."), ("user", "a."), ("user", "c."), ("user", "c."), ("assistant", "d")])[0]
    assert repaired.count() == len(row["audit"].replace("D", ""))


def test_long_conversation_and_empty_table(spark):
    rows = [(7, t, ("user", "assistant")[t % 2], f"{t}.") for t in range(5000) if t != 2500]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    report, repaired = repair.repair_conversations(turns)
    assert [(r["gaps"], r["cost"], r["audit"]) for r in report.collect()] == [(1, 3, "K" * 2500 + "I" + "K" * 2499)]
    assert repaired.count() == 5000
    assert [df.count() for df in repair.repair_conversations(turns.limit(0))] == [0, 0]
