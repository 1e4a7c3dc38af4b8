"""Report tables over published segments and cleaned fact rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignkit.functions.ratios import decimal_ratio, exact, safe_ratio
from campaignkit.operators.aggregates import exact_totals
from campaignkit.schemas import CAMPAIGN_COLUMNS, DIMENSIONS, SEGMENT_KEYS

PUBLISHED_MEASURES = ["impressions", "clicks", "conversions", "cost", "ctr", "conversion_rate", "cpc"]


def _exact_sum(c: str):
    return F.sum(F.col(c).cast("decimal(38,12)"))


def avg_metric_by(df: DataFrame, by: list[str], metric: str = "ctr") -> DataFrame:
    """Plain mean of a published metric per group (a mean of ratios) and the row count."""
    return df.groupBy(*by).agg(
        (_exact_sum(metric).cast("double") / F.count(F.lit(1))).alias(f"avg_{metric}"),
        F.count(F.lit(1)).alias("segments"),
    )


def drilldown(df: DataFrame, path: list[str], metric: str = "ctr") -> DataFrame:
    """Rollup of the mean metric along a hierarchy, with a ``level`` column.

    Level 0 rows hold one value per path column, level i has the last i path
    columns rolled up. A null in the data stays level 0, so it is never taken
    for a subtotal.
    """
    gid = F.grouping_id(*path)
    # With path (a, b): grouping_id 0 -> level 0, 1 -> level 1, 3 -> level 2.
    level = F.bit_count(gid).cast("int")
    return df.rollup(*path).agg(
        level.alias("level"),
        (_exact_sum(metric).cast("double") / F.count(F.lit(1))).alias(f"avg_{metric}"),
        F.count(F.lit(1)).alias("segments"),
    ).select(*path, "level", f"avg_{metric}", "segments")


def measure_summary(df: DataFrame, dims: list[str], measures: list[str] = PUBLISHED_MEASURES,
                    text_counts: list[str] = ("name",)) -> DataFrame:
    """Default workbook aggregates: sums of the measures and counts of text fields per dimension values."""
    aggs = []
    for m in measures:
        if m in ("impressions", "clicks"):
            aggs.append(F.sum(F.col(m).cast("bigint")).alias(m))
        else:
            aggs.append(_exact_sum(m).cast("double").alias(m))
    aggs += [F.count(t).alias(f"{t}_count") for t in text_counts]
    return df.groupBy(*dims).agg(*aggs)


def preview(df: DataFrame, order_by: list[str], n: int = 5, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in a repeatable order (ascending, nulls first) with their rank.

    Planned as a top-k (TakeOrderedAndProject): each partition keeps its best
    ``n`` rows, so only ``n`` rows per partition reach the final step.
    """
    top = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def weighted_metrics_by_dimension(clean: DataFrame, dims: list[str] = DIMENSIONS) -> DataFrame:
    """Totals and weighted ctr, conversion rate and cpc for every value of every dimension.

    The rows are unpivoted to (dimension, value) pairs inside the scan stage and
    aggregated once, so the table is read a single time for all dimensions.
    """
    long = clean.select(
        F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])),
        "impressions", "clicks", "conversions", "cost",
    )
    t = exact_totals(long, ["dimension", "value"])
    return _weighted(t, ["dimension", "value"], with_conversion=True)


def _weighted(t: DataFrame, keys: list[str], with_conversion: bool) -> DataFrame:
    clicks = F.col("clicks").cast("decimal(19,0)")
    cols = [
        *keys,
        F.col("impressions"), F.col("clicks"),
        F.col("conversions").cast("double").alias("conversions"),
        F.col("cost").cast("double").alias("cost"),
        safe_ratio("clicks", "impressions", 100.0).alias("ctr"),
    ]
    if with_conversion:
        cols.append(decimal_ratio(F.col("conversions").cast("decimal(24,6)"), clicks, 100).cast("double")
                    .alias("conversion_rate"))
    cols.append(decimal_ratio(F.col("cost").cast("decimal(24,6)"), clicks).cast("double").alias("cpc"))
    return t.select(*cols)


def daily_summary(clean: DataFrame) -> DataFrame:
    """Per date: distinct campaigns, measure totals, weighted ctr and cpc.

    Two-level aggregation (date and id, then date) counts distinct ids without
    an Expand of every row and keeps a hot campaign to one row per date.
    """
    per_id = exact_totals(clean.where(F.col("date").isNotNull()), ["date", "id"])
    daily = per_id.groupBy("date").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
        F.sum("cost").alias("cost"),
    )
    return _weighted(daily, ["date", "campaigns"], with_conversion=False)


def top_by_cost(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` campaigns (id, name) with the highest total cost, with clicks and cpc."""
    t = clean.groupBy("id", "name").agg(
        F.sum(exact("cost")).alias("cost_exact"),
        F.sum(F.col("clicks").cast("bigint")).alias("clicks"),
    )
    ordering = [F.col("cost_exact").desc(), F.col("id").asc_nulls_first(), F.col("name").asc_nulls_first()]
    top = t.orderBy(*ordering).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"),
        "id", "name",
        F.col("cost_exact").cast("double").alias("cost"),
        "clicks",
        decimal_ratio(F.col("cost_exact").cast("decimal(24,6)"), F.col("clicks").cast("decimal(19,0)"))
        .cast("double").alias("cpc"),
    )


def quality_report(campaigns: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Validation counts over all fact rows, in one pass.

    Rows are first grouped on all columns (partial aggregation collapses
    copies), so ``distinct_rows`` comes from the same shuffle as every other count.
    """
    start = as_of - dt.timedelta(days=days)
    grouped = campaigns.groupBy(*CAMPAIGN_COLUMNS).agg(F.count(F.lit(1)).alias("n"))

    def count_where(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0))).cast("bigint")

    return grouped.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.coalesce(count_where(F.col(c).isNull()), F.lit(0)).cast("bigint").alias(f"null_{c}")
          for c in ("impressions", "clicks", "conversions", "cost", "date")],
        F.coalesce(count_where(F.col("date") >= F.lit(start)), F.lit(0)).cast("bigint").alias("in_window"),
        F.coalesce(count_where(F.col("date") > F.lit(as_of)), F.lit(0)).cast("bigint").alias("after_as_of"),
        F.coalesce(count_where(F.col("clicks") > F.col("impressions")), F.lit(0)).cast("bigint")
        .alias("clicks_over_impressions"),
        F.coalesce(count_where(F.col("cost") < 0), F.lit(0)).cast("bigint").alias("negative_cost"),
    )


def check_quality(report_row, max_duplicate_share: float = 0.05, max_null_share: float = 0.05,
                  fail: bool = False) -> list[str]:
    """Compare one collected quality-report row with thresholds.

    Returns the list of breaches; raises ``ValueError`` instead when ``fail``.
    """
    rows = max(report_row["rows"], 1)
    breaches = []
    dup_share = (report_row["rows"] - report_row["distinct_rows"]) / rows
    if dup_share > max_duplicate_share:
        breaches.append(f"duplicate share {dup_share:.4f} > {max_duplicate_share}")
    for c in ("impressions", "clicks", "conversions", "cost", "date"):
        share = report_row[f"null_{c}"] / rows
        if share > max_null_share:
            breaches.append(f"null {c} share {share:.4f} > {max_null_share}")
    if fail and breaches:
        raise ValueError("; ".join(breaches))
    return breaches



def spelling_variants(df: DataFrame, columns: list[str]) -> DataFrame:
    """Text values that differ only in case or surrounding spaces, per column.

    One row per raw value whose normalized form (trimmed, lower case) has
    more than one raw spelling, with its row count. Values are counted per
    (column, value) first, so the window that counts spellings holds one row
    per spelling.
    """
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value"))
                                        for c in columns])))
    counts = long.where(F.col("value").isNotNull()).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("rows"))
    norm = counts.withColumn("normalized", F.lower(F.trim("value")))
    w = Window.partitionBy("dimension", "normalized")
    return norm.withColumn("spellings", F.count(F.lit(1)).over(w)).where(F.col("spellings") > 1).select(
        "dimension", "normalized", "value", "rows")


def key_with_several_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keys that appear with more than one distinct value, one row per (key, value) with its rows."""
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy(key)
    return counts.withColumn("_values", F.count(F.lit(1)).over(w)).where(F.col("_values") > 1).drop("_values")
