"""Campaign totals along the calendar: unusual days, and days that late facts change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignkit.functions.ratios import exact, safe_ratio
from campaignkit.operators.cleaning import drop_duplicate_rows, fill_nulls
from campaignkit.schemas import COUNT_MEASURES, MEASURES, MONEY_MEASURES


def cost_spikes(facts: DataFrame, times: int = 3, days: int = 30) -> DataFrame:
    """Days on which a campaign cost more than ``times`` its mean daily cost of the ``days`` calendar days before.

    Days without rows don't count in the mean. Costs are compared as exact
    decimals. What is ordered per campaign is one row a day.
    """
    rows = fill_nulls(drop_duplicate_rows(facts.where(F.col("date").isNotNull())))
    daily = rows.groupBy("id", "date").agg(F.sum(exact("cost")).alias("cost"))
    before = Window.partitionBy("id").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    compared = daily.withColumn("earlier", F.sum("cost").over(before)).withColumn("known", F.count("cost").over(before))
    above = F.col("cost") * F.col("known") > F.col("earlier") * F.lit(times)
    return compared.where((F.col("earlier") > 0) & above).select(
        "id", "date", F.col("cost").cast("double").alias("cost"), safe_ratio("earlier", "known").alias("mean_cost"))


def restated_totals(records: DataFrame) -> DataFrame:
    """Each fact date's totals as known on every day that brought records for it.

    ``records`` are decoded campaign messages with their ``broker_time``. What
    is ordered per fact date is one row per day of arrival.
    """
    dated = fill_nulls(records.where(F.col("date").isNotNull())).withColumn("known_on", F.to_date("broker_time"))
    arrived = dated.groupBy("date", "known_on").agg(
        F.count(F.lit(1)).alias("new_records"), *(F.sum(F.col(c).cast("bigint")).alias(c) for c in COUNT_MEASURES),
        *(F.sum(exact(c)).alias(c) for c in MONEY_MEASURES))
    by_date = Window.partitionBy("date")
    so_far = by_date.orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    totals = arrived.select(
        "date", "known_on", "new_records", *(F.sum(c).over(so_far).alias(c) for c in MEASURES), F.sum("cost").over(by_date).alias("final"))
    return totals.select("date", "known_on", "new_records", *(F.col(c).cast("double").alias(c) if c in MONEY_MEASURES else c for c in MEASURES),
                         safe_ratio("cost", "final").alias("cost_share"))
