"""Cleaning steps applied to campaign fact rows before they are totalled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignkit.schemas import MEASURES


def window_start(as_of: dt.date, days: int = 30) -> dt.date:
    return as_of - dt.timedelta(days=days)


def trailing_window(df: DataFrame, as_of: dt.date, days: int = 30, date_col: str = "date") -> DataFrame:
    """Keep rows dated on or after ``as_of - days``.

    There is no upper bound, so rows dated after ``as_of`` stay; null dates drop
    out. The bound is a literal on the bare column, so it reaches the Parquet
    scan as a pushed filter.
    """
    return df.where(F.col(date_col) >= F.lit(window_start(as_of, days)))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal to another row in every column (nulls equal, null differs from 0).

    Planned as a partial and final aggregate on all columns, so exact copies
    collapse before the shuffle and a hot key spreads over its distinct rows.
    """
    return df.dropDuplicates()


def fill_nulls(df: DataFrame, columns: list[str] = MEASURES) -> DataFrame:
    """Replace null (and NaN) measures with 0; text and dates stay as they are."""
    return df.fillna(0, subset=[c for c in columns if c in df.columns])


def clean_window(df: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """The flagship cleaning: window, then whole-row dedup, then null measures as 0."""
    return fill_nulls(drop_duplicate_rows(trailing_window(df, as_of, days)))
