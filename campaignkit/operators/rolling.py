"""The flagship analysis for every analysis date of a period, in one job.

Instead of rerunning the analysis once per date, fact rows are cleaned once
and summed per segment and day. Within a segment, running sums from the
latest day backwards give, for every day ``d``, the totals of all rows dated
on or after ``d``. The trailing window of analysis date ``a`` starts at
``a - days``, so its totals are the running sums at the first day on or after
that start. Each (segment, day) row therefore serves a contiguous range of
analysis dates. A segment's window partition holds one row per distinct day,
so a hot segment never gathers its fact rows.
"""

from __future__ import annotations

import datetime as dt
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignkit.operators.aggregates import exact_totals
from campaignkit.operators.anomalies import any_rule, mean_stats, rule_columns
from campaignkit.operators.cleaning import drop_duplicate_rows, fill_nulls
from campaignkit.operators.metrics import publish_metrics
from campaignkit.schemas import MEASURES, SEGMENT_KEYS
from campaignkit.session import checkpointed


def segment_metrics_by_period(campaigns: DataFrame, start: dt.date, end: dt.date, days: int = 30,
                              keys: list[str] = SEGMENT_KEYS, keep_keys: bool = True) -> DataFrame:
    """Published segment rows with the analysis dates they hold for, ``first_as_of`` to ``last_as_of``.

    Together they cover every analysis date from ``start`` to ``end``. Without
    ``keep_keys`` the rows carry only those dates and the published measures.
    """
    earliest = start - dt.timedelta(days=days)
    clean = fill_nulls(drop_duplicate_rows(campaigns.where(F.col("date") >= F.lit(earliest))))
    w = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    suffix = exact_totals(clean, [*keys, "date"]).select(
        *keys, "date",
        F.lead("date").over(w).alias("previous_day"),
        *[F.sum(m).over(running).alias(m) for m in MEASURES],
    )
    first_as_of = F.greatest(F.lit(start), F.coalesce(F.date_add("previous_day", days + 1), F.lit(start)))
    last_as_of = F.least(F.lit(end), F.date_add("date", days))
    served = suffix.withColumns({"first_as_of": first_as_of, "last_as_of": last_as_of}).where("first_as_of <= last_as_of")
    return publish_metrics(served, [*(keys if keep_keys else []), "first_as_of", "last_as_of"])


def _each_date(by_period: DataFrame) -> DataFrame:
    dates = F.explode(F.sequence("first_as_of", "last_as_of")).alias("as_of")
    return by_period.select(dates, *[c for c in by_period.columns if c not in ("first_as_of", "last_as_of")])


def segment_metrics_by_date(campaigns: DataFrame, start: dt.date, end: dt.date, days: int = 30,
                            keys: list[str] = SEGMENT_KEYS) -> DataFrame:
    """Published segment rows (with ``as_of``) of every analysis date from ``start`` to ``end``."""
    return _each_date(segment_metrics_by_period(campaigns, start, end, days, keys))


def rolling_anomaly_counts(spark: SparkSession, campaigns: DataFrame, start: dt.date, end: dt.date,
                           days: int = 30, multiplier: float = 3.0, conversion_limit: float = 100.0) -> DataFrame:
    """Per analysis date: published segments and anomalous segments against that date's own means.

    A row enters the sums at its first date and leaves them after its last, so
    the means of all dates come from running sums over one row a day. Only rows
    that break a rule at the lowest mean of the period are expanded to their dates.
    """
    # Read twice below (the sums, then the flags): written once to shared storage.
    rows = checkpointed(segment_metrics_by_period(campaigns, start, end, days, keep_keys=False).select(
        "first_as_of", "last_as_of", "ctr", "conversion_rate", "cpc"))
    enters, leaves = (F.struct(d.alias("as_of"), F.lit(sign).cast("decimal(1,0)").alias("sign"))
                      for d, sign in ((F.col("first_as_of"), 1), (F.date_add("last_as_of", 1), -1)))
    changes = rows.select(F.explode(F.array(enters, leaves)).alias("change"), "cpc", "ctr").select("change.*", "cpc", "ctr").groupBy("as_of").agg(
        F.sum("sign").alias("n"), *[F.sum(F.col("sign") * F.col(m).cast("decimal(36,12)")).alias(f"sum_{m}") for m in ("cpc", "ctr")])
    # From here on there is one row per analysis date.
    calendar = spark.range((end - start).days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("as_of"))
    so_far = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    stats = checkpointed(calendar.join(changes, "as_of", "left").select("as_of", *[
        F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(kind).alias(c) for c, kind in (("n", "bigint"), ("sum_cpc", "decimal(38,12)"), ("sum_ctr", "decimal(38,12)"))]))
    lowest = stats.where("n > 0").agg(*[F.min(F.col(f"sum_{m}").cast("double") / F.col("n")).alias(m) for m in ("cpc", "ctr")]).first()
    # A little below the bound, since it is a double; the exact rule follows.
    near = [F.col(m) > F.lit(multiplier * lowest[m] - abs(lowest[m]) * 1e-9) for m in ("cpc", "ctr") if lowest[m] is not None]
    suspects = _each_date(rows.where(any_rule(dict(enumerate([F.col("conversion_rate") > conversion_limit, *near])))))
    flag = any_rule(rule_columns(suspects, multiplier, conversion_limit, stats=F.struct("n", "sum_cpc", "sum_ctr")))
    anomalies = suspects.join(F.broadcast(stats), "as_of").where(flag).groupBy("as_of").agg(F.count(F.lit(1)).alias("anomalies"))
    return stats.join(F.broadcast(anomalies), "as_of", "left").select(
        "as_of", F.col("n").alias("segments"), F.coalesce("anomalies", F.lit(0)).alias("anomalies"))


def iterative_trimming(published: DataFrame, keys: list[str], multiplier: float = 3.0,
                       conversion_limit: float = 100.0) -> DataFrame:
    """Flag anomalies round by round, recomputing the means without the rows already flagged.

    Round 1 uses means over all rows; round k uses the rows not flagged before
    it. The loop stops at the first round that flags nothing.

    A row's round follows from its own metrics and the sums of each round, so
    only those sums are kept: the rows are written once, and each round is one
    pass over them that returns a single row.
    """
    rows = checkpointed(published.select(*keys, "ctr", "conversion_rate", "cpc"))
    flagged_in = F.lit(None).cast("int")
    for k in count(1):  # every round flags a row, so this ends
        pool = rows.where(flagged_in.isNull())
        sums = mean_stats(pool).first()
        stats = F.struct(*(F.lit(sums[c]).cast(kind).alias(c) for c, kind in mean_stats(pool).dtypes))
        rule = any_rule(rule_columns(pool, multiplier, conversion_limit, stats=stats))
        if pool.where(rule).isEmpty():
            break
        flagged_in = F.coalesce(flagged_in, F.when(rule, F.lit(k)))
    return rows.withColumn("round", flagged_in).where(F.col("round").isNotNull())


def compare_dates(campaigns: DataFrame, earlier: dt.date, later: dt.date, days: int = 30,
                  keys: list[str] = SEGMENT_KEYS) -> DataFrame:
    """Published ctr, conversion rate and cpc of each segment at two analysis dates, side by side.

    Both dates come from one scan of the facts (the per-date expansion limited
    to the two dates); a segment missing at one date has nulls there. The
    full outer join matches unique segment keys on both sides.
    """
    both = segment_metrics_by_date(campaigns, earlier, later, days, keys).where(
        F.col("as_of").isin(earlier, later))
    metrics = ["ctr", "conversion_rate", "cpc"]
    before = both.where(F.col("as_of") == F.lit(earlier)).select(
        *[F.col(k).alias(f"_b_{k}") for k in keys], *[F.col(m).alias(f"{m}_before") for m in metrics])
    after = both.where(F.col("as_of") == F.lit(later)).select(*keys, *[F.col(m).alias(f"{m}_after") for m in metrics])
    joined = before.join(after, [F.col(f"_b_{k}").eqNullSafe(F.col(k)) for k in keys], "full_outer")
    out = joined.select(*[F.coalesce(F.col(k), F.col(f"_b_{k}")).alias(k) for k in keys],
                        *[c for m in metrics for c in (F.col(f"{m}_before"), F.col(f"{m}_after"))])
    return out.select("*", *[(F.col(f"{m}_after") - F.col(f"{m}_before")).alias(f"{m}_change") for m in metrics])
