"""Click-through rate, conversion rate and cost per click.

Segment metrics are computed from exact totals and rounded half up to 2
decimals for publishing. Row metrics are unrounded doubles. An undefined
ratio is 0 in both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignkit.functions.ratios import COUNT_DECIMAL, round2, rounded_ratio, safe_ratio
from campaignkit.operators.aggregates import exact_totals
from campaignkit.operators.cleaning import clean_window
from campaignkit.schemas import SEGMENT_KEYS

# Dividend precision that keeps 15 or more fraction digits in decimal division.
_DIVIDEND_DECIMAL = "decimal(24,6)"


def publish_metrics(exact: DataFrame, keys: list[str] = SEGMENT_KEYS, percent: bool = True,
                    count_type: str = "bigint") -> DataFrame:
    """Turn exact totals into the published columns.

    ctr = 100*clicks/impressions, conversion_rate = 100*conversions/clicks
    (or a plain ratio when ``percent`` is false) and cpc = cost/clicks, all from
    the unrounded totals, then conversions, cost and the three metrics rounded
    half up to 2 decimals. ``count_type="int"`` reproduces 32-bit counts, which
    raise on overflow.
    """
    clicks = F.col("clicks").cast(COUNT_DECIMAL)
    impressions = F.col("impressions").cast(COUNT_DECIMAL)
    conversions = F.col("conversions").cast(_DIVIDEND_DECIMAL)
    cost = F.col("cost").cast(_DIVIDEND_DECIMAL)
    return exact.select(
        *keys,
        F.col("impressions").cast(count_type).alias("impressions"),
        F.col("clicks").cast(count_type).alias("clicks"),
        round2("conversions").alias("conversions"),
        round2("cost").alias("cost"),
        rounded_ratio(clicks, impressions, 100, as_double=True).alias("ctr"),
        rounded_ratio(conversions, clicks, 100 if percent else 1, as_double=True).alias("conversion_rate"),
        rounded_ratio(cost, clicks, as_double=True).alias("cpc"),
    )


def published_segments(campaigns: DataFrame, as_of: dt.date, days: int = 30,
                       keys: list[str] = SEGMENT_KEYS) -> DataFrame:
    """Cleaned trailing-window totals per segment with rounded CTR, conversion rate and CPC."""
    return publish_metrics(exact_totals(clean_window(campaigns, as_of, days), keys), keys)


def row_metrics(df: DataFrame) -> DataFrame:
    """Append unrounded ctr, conversion_rate (percent) and cpc to every row."""
    return df.select(
        "*",
        safe_ratio("clicks", "impressions", 100.0).alias("ctr"),
        safe_ratio("conversions", "clicks", 100.0).alias("conversion_rate"),
        safe_ratio("cost", "clicks").alias("cpc"),
    )


def with_conversion_ratio(df: DataFrame) -> DataFrame:
    """Append conversion_rate as conversions per click (a fraction, not a percentage)."""
    return df.select("*", safe_ratio("conversions", "clicks").alias("conversion_rate"))


def row_level_metrics(df: DataFrame) -> DataFrame:
    """Append unrounded cpc and conversion ratio to every row."""
    return df.select(
        "*",
        safe_ratio("cost", "clicks").alias("cpc"),
        safe_ratio("conversions", "clicks").alias("conversion_rate"),
    )
