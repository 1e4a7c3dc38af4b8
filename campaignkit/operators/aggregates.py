"""Sums of the campaign measures by key.

Counts are summed as 64-bit integers; money and fractional measures as exact
decimals. All aggregates run as a partial (map-side) plus a final aggregate,
so a hot key is reduced to one row per input partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignkit.functions.ratios import exact, round2
from campaignkit.schemas import COUNT_MEASURES, MONEY_MEASURES, SEGMENT_KEYS


def exact_totals(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: bigint sums of the counts, decimal sums of money and fractions.

    A sum over only null values is null.
    """
    aggs = [F.sum(F.col(c).cast("bigint")).alias(c) for c in COUNT_MEASURES]
    aggs += [F.sum(exact(c)).alias(c) for c in MONEY_MEASURES]
    return df.groupBy(*keys).agg(*aggs)


def totals(df: DataFrame, keys: list[str], round_money: bool = False) -> DataFrame:
    """Per key sums of the four measures, money as doubles (rounded half up to 2 decimals if asked)."""
    out = exact_totals(df, keys)
    to_double = round2 if round_money else (lambda c: F.col(c).cast("double"))
    return out.select(*keys, *COUNT_MEASURES, *[to_double(c).alias(c) for c in MONEY_MEASURES])


def segment_totals(df: DataFrame, round_money: bool = False) -> DataFrame:
    """Sums by campaign id, name and the nine dimensions (nulls form their own group)."""
    return totals(df, SEGMENT_KEYS, round_money)


def campaign_totals(df: DataFrame) -> DataFrame:
    """Sums by campaign id and name: the narrow campaign form."""
    return totals(df, ["id", "name"])
