"""Reports on the keywords that campaigns bid on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignkit.functions.ratios import safe_ratio
from campaignkit.operators.aggregates import exact_totals
from campaignkit.schemas import COUNT_MEASURES, MONEY_MEASURES

_DIGITS = 10**18


def exact_order(amount: Column, count: Column) -> Column:
    """A struct that sorts like ``amount / count`` (a decimal of six places by a positive 64-bit count), without rounding.

    Whole part and 36 further digits tell any two such ratios apart.
    """
    def whole(c: Column) -> Column:
        return c.cast("decimal(38,0)")

    n, d, parts = whole(amount * F.lit(10**6)), whole(count), []
    for _ in range(3):
        rest = whole(F.pmod(n, d))
        parts.append(whole(F.call_function("div", n - rest, d)))
        n = whole(rest * F.lit(_DIGITS).cast("decimal(19,0)"))
    return F.struct(*(p.alias(f"digits_{i}") for i, p in enumerate(parts)))


def competition(facts: DataFrame) -> DataFrame:
    """Country and keyword pairs of several campaigns, with the campaign that pays least per click.

    ``facts`` are totalled per campaign first, so a keyword's rows never meet in one task.
    """
    named = facts.where(F.col("country").isNotNull() & F.col("keyword").isNotNull())
    own = exact_totals(named, ["country", "keyword", "id"])
    bid = F.when(F.col("clicks") > 0, F.struct(exact_order(F.col("cost"), F.col("clicks")).alias("order"), "id", "cost", "clicks"))
    pairs = own.withColumn("bid", bid).groupBy("country", "keyword").agg(
        F.count(F.lit(1)).alias("campaigns"), F.sum("clicks").alias("clicks"), F.sum("cost").alias("cost"), F.min("bid").alias("best"))
    return pairs.where("campaigns > 1").select(
        "country", "keyword", "campaigns", "clicks", F.col("cost").cast("double").alias("cost"), safe_ratio("cost", "clicks").alias("cpc"),
        F.col("best.id").alias("cheapest_id"),
        F.when(F.col("best").isNotNull(), safe_ratio("best.cost", "best.clicks")).alias("cheapest_cpc"))


def phrase_totals(facts: DataFrame) -> DataFrame:
    """Totals of every word and pair of neighbouring words in the keywords; a row counts once per phrase."""
    words = F.filter(F.split(F.lower("keyword"), "[ \\t\\n\\x0b\\f\\r]+"), lambda w: w != "")
    pairs = F.transform(F.slice("_words", 2, F.greatest(F.size("_words") - 1, F.lit(0))),
                        lambda w, i: F.concat(F.get("_words", i), F.lit(" "), w))
    # Equal keywords of a campaign are totalled before they are cut into phrases.
    totals = exact_totals(facts.where(F.col("keyword").isNotNull()), ["id", "keyword"]).withColumn("_words", words)
    phrases = totals.withColumn("phrase", F.explode(F.array_distinct(F.concat("_words", pairs))))
    measures = [*COUNT_MEASURES, *MONEY_MEASURES]
    per_campaign = phrases.groupBy("phrase", "id").agg(*(F.sum(c).alias(c) for c in measures))
    out = per_campaign.groupBy("phrase").agg(F.count(F.lit(1)).alias("campaigns"), *(F.sum(c).alias(c) for c in measures))
    return out.select("phrase", (F.when(F.col("phrase").contains(" "), 2).otherwise(1)).alias("words"), "campaigns", *COUNT_MEASURES,
                      *(F.col(c).cast("double").alias(c) for c in MONEY_MEASURES),
                      safe_ratio("conversions", "clicks", 100.0).alias("conversion_rate"), safe_ratio("cost", "clicks").alias("cpc"))
