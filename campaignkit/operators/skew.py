"""Joining rows with one row per key when a few keys hold much of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it has at least one in so many rows; there can't be more frequent keys than that.
ONE_IN = 1000


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """``rows`` inner-joined with ``per_key``, which holds one row per ``key``.

    Rows of frequent keys stay where they are: the at most ``ONE_IN`` rows of
    ``per_key`` that they need are broadcast. All others meet by a shuffle, in
    which no key is large. ``rows`` is read twice, once for each.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    least = counts.agg((F.sum("_rows") / ONE_IN)).scalar()
    frequent = F.broadcast(counts.where(F.col("_rows") >= least).select(key))
    there = rows.join(F.broadcast(per_key.join(frequent, key, "left_semi")), key)
    return there.unionByName(rows.join(frequent, key, "left_anti").join(per_key, key))
