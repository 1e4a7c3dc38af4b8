"""Repairing the turn structure of conversations with a generalised LR parser.

A conversation should be empty, or an optional system turn and then pairs of a
user's and an assistant's turn. Where it isn't, the cheapest edits that make it
so are found: keep a turn, rerole it, delete it, or insert an empty turn.

The parser follows all edits at once on a graph-structured stack. An assistant's
turn on a user's is reduced to a pair, and a pair joins the pairs below it, so
the top alone says what may follow. Stacks with equal tops are therefore merged,
and the one with the smallest (cost, edits) stays.

A conversation may hold any share of all turns. Turns are numbered in order and
cut into chunks; a chunk is parsed from every stack top that it may meet, and
the few results of each chunk are then joined in order.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignkit.llm.storage import stored
from campaignkit.operators.keys import assign_sequential_ids

#: Costs of the edits; a kept or reroled turn that breaks off costs TRUNCATED more.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns parsed in one go.
CHUNK = 1024

# The stack top after the turn of a role ("s", "u", "a") was shifted and reduced: nothing, system, user, or pairs ("p").
_SHIFT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "p"}, "p": {"u": "u"}}
_COMPLETE = ("", "p")
_ROLES = {"u": "user", "a": "assistant"}
# A turn is two characters, its role's initial and its state: blank, truncated or fine. "!" before it marks the first of equal turns.
_TURN = re.compile("(!?)(.)(.)", re.DOTALL)

Tops = dict[str, tuple[int, str]]


def _merge(tops: Tops, top: str, cost: int, edits: str) -> None:
    if top not in tops or (cost, edits) < tops[top]:
        tops[top] = cost, edits


def _with_inserts(tops: Tops) -> Tops:
    """``tops`` and those that inserted turns lead to."""
    tops, before = dict(tops), None
    while tops != before:
        before = dict(tops)
        for top, (cost, edits) in before.items():
            for role in _SHIFT[top].keys() & _ROLES:
                _merge(tops, _SHIFT[top][role], cost + INSERT, edits + "I")
    return tops


@lru_cache(1 << 14)
def parse(turns: str, entry: str = "") -> Tops:
    """The cheapest edits from stack top ``entry`` to each top after ``turns``."""
    tops: Tops = {entry: (0, "")}
    for first, role, state in _TURN.findall(turns):
        after: Tops = {}
        for top, (cost, edits) in _with_inserts(tops).items():
            _merge(after, top, cost + DELETE, edits + "D")
            if first and state != "b":
                cost += TRUNCATED if state == "t" else 0
                for wanted, reached in _SHIFT[top].items():
                    if wanted == role:
                        _merge(after, reached, cost, edits + "K")
                    elif wanted in _ROLES:
                        _merge(after, reached, cost + REROLE, edits + "R")
        tops = after
    return tops


def join_chunks(chunks: list[str]) -> tuple[int, str]:
    """Cost and edits of a whole conversation."""
    tops, settled = {"": (0, "")}, []
    for chunk in chunks:
        after: Tops = {}
        for top, (cost, edits) in tops.items():
            for reached, (more, further) in parse(chunk, top).items():
                _merge(after, reached, cost + more, edits + further)
        # What all stacks have in common is settled, which keeps the compared edits short.
        common = len(os.path.commonprefix([edits for _, edits in after.values()]))
        settled.append(next(iter(after.values()))[1][:common])
        tops = {top: (cost, edits[common:]) for top, (cost, edits) in after.items()}
    cost, edits = min(best for top, best in _with_inserts(tops).items() if top in _COMPLETE)
    return cost, "".join([*settled, edits])


def _pairs(initials: str) -> int:
    """Neighbours whose roles may not follow one another."""
    return sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials))


@lru_cache(1 << 14)
def _counts(turns: str) -> tuple[int, int, int, int, str]:
    """Blank, duplicate, truncated turns and illegal neighbours of a chunk; the initials at its ends."""
    found = _TURN.findall(turns)
    initials = "".join(role for _, role, _ in found)
    blank = sum(state == "b" for _, _, state in found)
    duplicate = sum(not first and state != "b" for first, _, state in found)
    truncated = sum(first != "" and state == "t" for first, _, state in found)
    return blank, duplicate, truncated, _pairs(initials), initials[0] + initials[-1]


def replay(chunks: list[str], number: int, edits: str) -> Iterator[tuple[int | None, int, str | None]]:
    """Number of each repaired turn's origin (none if inserted), its position, and its new role if it has one."""
    turns = (turn for chunk in chunks for turn in _TURN.findall(chunk))
    top, position = "", 0
    for edit in edits:
        initial = next(turns)[1] if edit != "I" else ""
        if edit != "D":
            role = initial if edit == "K" else next(r for r in _SHIFT[top] if r in _ROLES)
            yield (number if edit != "I" else None), position, (None if edit == "K" else _ROLES[role])
            top, position = _SHIFT[top][role], position + 1
        number += edit != "I"


_REPAIRS = ("struct<blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,audit:string,"
            "turns:array<struct<number:bigint,position:bigint,role:string>>>")


def _repairs(conversations: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kinds = [(c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string()), (
        "turns", pa.list_(pa.struct([("number", pa.int64()), ("position", pa.int64()), ("role", pa.string())])))]
    for batch in conversations:
        rows = []
        for parts in batch.to_pylist():
            chunks = [p["turns"] for p in parts]
            *counts, borders = zip(*map(_counts, chunks), strict=True)
            blank, duplicate, truncated, illegal = map(sum, counts)
            cost, edits = join_chunks(chunks)
            turns = replay(chunks, parts[0]["number"], edits)
            rows.append({"blank": blank, "duplicate": duplicate, "truncated": truncated, "cost": cost, "audit": edits,
                         "illegal": illegal + sum(_pairs(a[1] + b[0]) for a, b in pairwise(borders)),
                         "turns": [dict(zip(("number", "position", "role"), t, strict=True)) for t in turns]})
        yield pa.array(rows, pa.struct(kinds))


def repair_conversations(turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                         text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the repaired turns.

    The report counts, per conversation, ``gaps`` in the turn numbers, ``blank``
    turns, ``duplicate`` ones (role and text as in an earlier turn), ``truncated``
    ones (no full stop, exclamation or question mark at the end) and ``illegal``
    neighbours, and has the ``cost`` and initials of the edits (``audit``). A
    turn counts under its first fault only. Blank and duplicate turns are always
    deleted. Repaired turns have the conversation, position, role and text.

    A null role or text counts as one space. Null turn numbers come first and
    make no gaps; turns with equal numbers follow by role, then in an order that
    depends on their texts alone. Turns without a conversation form one of their
    own. Texts of any length count whole. An empty table gives empty results;
    other columns are not read.
    """
    role, text = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" ")) for c in (role_column, text_column))
    # Two hashes stand for the conversation, role and text, so that only the last step moves texts.
    rows = turns.select(F.col(f"`{conversation_column}`").alias("conversation"), F.col(f"`{turn_column}`").cast("long").alias("turn"),
                        role.alias("role"), text.alias("text"))
    rows = rows.select("*", F.xxhash64("conversation", "role", "text").alias("a"), F.xxhash64("text", F.lit(1), "role", "conversation").alias("b"))
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    initial = F.substring("role", 1, 1)
    kind = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"),
                    F.when(last == "", "b").when(last.isin(".", "!", "?"), "-").otherwise("t"))
    # The row number lets copies of one turn spread over several tasks.
    slim = rows.select("conversation", "turn", "role", "a", "b", kind.alias("kind"), F.monotonically_increasing_id().alias("row"))
    numbered = assign_sequential_ids(slim, ["conversation", "turn", "role", "a", "b", "row"], F.lit(-1), "number")
    numbered = stored(numbered.drop("role", "row"), "conversation-turns")

    def chunk(marks: DataFrame) -> DataFrame:
        return marks.select("conversation", F.floor(F.col("number") / CHUNK).alias("chunk"), "number", "kind")

    first = numbered.groupBy("conversation", "a", "b").agg(F.min("number").alias("number")).withColumn("kind", F.lit("!"))
    marks = F.sort_array(F.collect_list(F.struct("number", "kind")))
    chunks = chunk(numbered).union(chunk(first)).groupBy("conversation", "chunk").agg(marks.alias("marks"))
    part = F.struct("chunk", F.col("marks")[0]["number"].alias("number"), F.array_join(F.transform("marks", lambda m: m["kind"]), "").alias("turns"))
    chunks = chunks.select("conversation", part.alias("part"), F.lit(None).cast("long").alias("turn"))
    numbers = numbered.select("conversation", F.lit(None).cast(chunks.schema["part"].dataType).alias("part"), "turn").distinct()
    gaps = F.when(F.count("turn") > 0, F.max("turn") - F.min("turn") + 1 - F.count("turn")).otherwise(0)
    whole = chunks.union(numbers).groupBy("conversation").agg(F.sort_array(F.collect_list("part")).alias("parts"), gaps.alias("gaps"))
    repaired = F.arrow_udf(_repairs, _REPAIRS)("parts")
    report = stored(whole.select("conversation", "gaps", repaired.alias("found")).select("conversation", "gaps", "found.*"), "conversation-repairs")

    edited = report.select("conversation", F.explode("turns").alias("t")).select("conversation", "t.number", "t.position", F.col("t.role").alias("new_role"))
    origins = edited.join(numbered.select("number", "a", "b"), "number").drop("number")
    texts = rows.select("a", "b", "role", "text").dropDuplicates(["a", "b"])
    kept = origins.join(texts, ["a", "b"]).select("conversation", "position", F.coalesce("new_role", "role").alias("role"), "text")
    inserted = edited.filter("number IS NULL").select("conversation", "position", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return (report.drop("turns").withColumnRenamed("conversation", conversation_column),
            kept.union(inserted).withColumnRenamed("conversation", conversation_column))
