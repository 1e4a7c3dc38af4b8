"""Anomaly rules against global unweighted means.

The means come from one global aggregate that Spark runs as a scalar subquery:
its single row is computed once and inlined into the filter, so no row moves to
one partition and nothing passes through the Python driver. Comparisons are
exact: ``value > k * sum / n`` is evaluated as ``value * n > k * sum`` on
decimals of the published, 2-decimal values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SEGMENT_RULES = ("cpc", "ctr", "conversion")


def _as_exact(c: str) -> Column:
    # Published values have at most 2 decimals; double-to-decimal keeps them exact.
    return F.col(c).cast("decimal(38,12)")


def mean_stats(df: DataFrame, metrics=("cpc", "ctr")) -> DataFrame:
    """One row: the row count and the exact sums of the metric columns."""
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(_as_exact(m)).alias(f"sum_{m}") for m in metrics],
    )


def metric_means(df: DataFrame, metrics=("cpc", "ctr")) -> DataFrame:
    """One row of plain averages ``mean_<metric>``; null when there are no rows."""
    stats = mean_stats(df, metrics)
    return stats.select(*[(F.col(f"sum_{m}").cast("double") / F.col("n")).alias(f"mean_{m}") for m in metrics])


def rule_columns(df: DataFrame, multiplier: float = 3.0, conversion_limit: float = 100.0,
                 rules=SEGMENT_RULES, stats: Column | None = None) -> dict[str, Column]:
    """Boolean columns ``<rule>_rule`` for each rule, against means over all of ``df``.

    cpc_rule: cpc > k * mean(cpc); ctr_rule: ctr > k * mean(ctr);
    conversion_rule: conversion_rate > limit. With no rows the means are null
    and nothing is flagged.
    """
    metrics = [m for m in ("cpc", "ctr") if m in rules]
    if stats is None and metrics:
        stats = mean_stats(df, metrics).select(F.struct("*").alias("s")).scalar()
    k = F.lit(multiplier).cast("decimal(10,4)")
    out: dict[str, Column] = {}
    for m in metrics:
        lhs = _as_exact(m) * stats.getField("n").cast("decimal(20,0)")
        out[f"{m}_rule"] = F.coalesce(lhs > k * stats.getField(f"sum_{m}"), F.lit(False))
    if "conversion" in rules:
        out["conversion_rule"] = F.coalesce(F.col("conversion_rate") > F.lit(conversion_limit), F.lit(False))
    return out


def any_rule(rules: dict[str, Column]) -> Column:
    flag = F.lit(False)
    for c in rules.values():
        flag = flag | c
    return flag


def detect(df: DataFrame, multiplier: float = 3.0, conversion_limit: float = 100.0,
           rules=SEGMENT_RULES) -> DataFrame:
    """Rows that break at least one rule; same columns as the input (a subset of it)."""
    return df.where(any_rule(rule_columns(df, multiplier, conversion_limit, rules)))


def anomaly_reasons(df: DataFrame, keys: list[str], multiplier: float = 3.0,
                    conversion_limit: float = 100.0) -> DataFrame:
    """Flagged rows with their metrics and one boolean per rule."""
    rules = rule_columns(df, multiplier, conversion_limit)
    flagged = df.select(*keys, "ctr", "conversion_rate", "cpc",
                        rules["cpc_rule"].alias("cpc_rule"),
                        rules["ctr_rule"].alias("ctr_rule"),
                        rules["conversion_rule"].alias("conversion_rule"))
    return flagged.where(F.col("cpc_rule") | F.col("ctr_rule") | F.col("conversion_rule"))


def anomaly_count(df: DataFrame, multiplier: float = 3.0, conversion_limit: float = 100.0) -> DataFrame:
    """One row: segments, anomalies and has_anomalies, from a single pass."""
    flag = any_rule(rule_columns(df, multiplier, conversion_limit))
    return df.agg(
        F.count(F.lit(1)).alias("segments"),
        F.count_if(flag).alias("anomalies"),
    ).select("segments", "anomalies", (F.col("anomalies") > 0).alias("has_anomalies"))


def threshold_sweep(df: DataFrame, multipliers=(2, 3, 4, 5), conversion_limit: float = 100.0) -> DataFrame:
    """Anomaly counts for several multipliers, from one pass over the rows."""
    stats = mean_stats(df).select(F.struct("*").alias("s")).scalar()
    counts = []
    for k in multipliers:
        flag = any_rule(rule_columns(df, float(k), conversion_limit, stats=stats))
        counts.append(F.struct(F.lit(int(k)).alias("multiplier"), F.count_if(flag).alias("anomalies")))
    return df.agg(F.array(*counts).alias("r")).select(F.inline("r"))


def anomaly_rate_by(df: DataFrame, by: list[str], multiplier: float = 3.0,
                    conversion_limit: float = 100.0) -> DataFrame:
    """Per group: segments, anomalies (against global means) and their share."""
    flag = any_rule(rule_columns(df, multiplier, conversion_limit))
    out = df.groupBy(*by).agg(F.count(F.lit(1)).alias("segments"), F.count_if(flag).alias("anomalies"))
    return out.withColumn("anomaly_share", F.col("anomalies") / F.col("segments"))
