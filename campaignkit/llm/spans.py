"""Positions of pattern matches in texts, with built-in functions only.

Positions count code points from 0; ends are exclusive. Everything here is a
column expression, so a scan stays inside one stage and needs no key per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Results are gathered in blocks of this many, so that a text with very many
#: matches isn't copied once per match.
BLOCK = 256

FOUND = "struct<start:int,end:int,match:string,before:string>"
SPAN = "struct<start:int,rank:int,kind:string,end:int,score:double>"

#: Code points of context kept in front of each match.
CONTEXT = 48


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row, however often they are used later.

    A one-row generator keeps the optimizer from copying the expressions into
    each place that uses them.
    """
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(n) for n, c in columns.items())))))


def sweep(items: Column, state: Column, step: Callable[[Column, Column], Column],
          emit: Callable[[Column, Column], Column], kind: str) -> Column:
    """Walk an array with a carried state; ``emit(state, item)`` of type ``kind`` for each item.

    ``emit`` sees the state before ``step(state, item)`` has changed it.
    """
    start = F.struct(state.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("done"),
                     F.array().cast(f"array<{kind}>").alias("block"))

    def merge(acc: Column, item: Column) -> Column:
        out = F.array(emit(acc["state"], item).cast(kind))
        full = F.size(acc["block"]) >= BLOCK
        return F.struct(
            step(acc["state"], item).alias("state"),
            F.when(full, F.concat(acc["done"], F.array(acc["block"]))).otherwise(acc["done"]).alias("done"),
            F.when(full, out).otherwise(F.concat(acc["block"], out)).alias("block"))

    return F.aggregate(items, start, merge, lambda acc: F.flatten(F.concat(acc["done"], F.array(acc["block"]))))


def find(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as an array of ``FOUND``; empty for null.

    The pieces between the matches give the positions.
    """
    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    pairs = F.filter(pairs, lambda x: x["match"].isNotNull())
    found = sweep(
        pairs, F.lit(0),
        lambda at, x: at + F.length(x["gap"]) + F.length(x["match"]),
        lambda at, x: F.struct(
            (at + F.length(x["gap"])).alias("start"),
            (at + F.length(x["gap"]) + F.length(x["match"])).alias("end"),
            x["match"].alias("match"), F.right(x["gap"], F.lit(CONTEXT)).alias("before")),
        FOUND)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{FOUND}>"))


def spans(found: Column, kind: str, rank: int, score: Callable[[Column], Column] | float = 1.0) -> Column:
    """Matches as spans of one kind; ``rank`` orders kinds that start at the same place."""
    value = score if callable(score) else lambda _: F.lit(float(score))
    return F.transform(found, lambda x: F.struct(
        x["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), x["end"].alias("end"),
        value(x).cast("double").alias("score")).cast(SPAN))


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, in order, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")
