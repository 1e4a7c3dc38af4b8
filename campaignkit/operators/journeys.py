"""What users do one after another: sessions of activity, and steps towards a purchase."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignkit.operators.skew import join_per_key

PAUSE = dt.timedelta(minutes=30)
FUNNEL = ("page_view", "click", "purchase")
_EPOCH = dt.datetime(1970, 1, 1)


def _timed(events: DataFrame) -> DataFrame:
    return events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())


def _is(event_type: str) -> Column:
    return F.lower("event_type") == event_type


def sessions(events: DataFrame, pause: dt.timedelta = PAUSE) -> DataFrame:
    """Each user's events in sessions that more than ``pause`` without activity separates.

    Events of one user within the same slice of time, ``pause`` long, always
    belong together. They are totalled first, map-side, so what is ordered per
    user is bounded by the period, however many events the user has. Rows
    without a user or time are left out.
    """
    length = pause // dt.timedelta(microseconds=1)
    at = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col("timestamp"))
    slices = _timed(events).groupBy("user_id", (at - F.pmod(at, F.lit(length))).alias("slice")).agg(
        F.min(F.struct("timestamp", "event_id", "url")).alias("first"), F.max("timestamp").alias("last"),
        F.count(F.lit(1)).alias("events"), F.count_if(_is("purchase")).alias("purchases"))
    in_order = Window.partitionBy("user_id").orderBy("slice")
    idle = F.timestamp_diff("MICROSECOND", F.lag("last").over(in_order), F.col("first.timestamp"))
    numbered = slices.withColumn("starts", F.when(idle <= length, 0).otherwise(1)).withColumn("session", F.sum("starts").over(in_order))
    whole = numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("session_end"), F.sum("events").alias("events"), F.sum("purchases").alias("purchases"))
    return whole.select("user_id", F.col("first.timestamp").alias("session_start"), "session_end", "events", "purchases",
                        F.col("first.url").alias("landing_url"))


def funnel_times(events: DataFrame, steps: tuple[str, ...] = FUNNEL) -> DataFrame:
    """Per user the time of the first step, and of each further step the first time after the step before.

    One row per user who took the first step, with columns ``step_1``,
    ``step_2`` and so on, null from the first step not taken. Each step is a
    minimum per user, so a busy user is one row per task before the shuffle.
    """
    kinds = _timed(events).select("user_id", "timestamp", F.lower("event_type").alias("kind"))
    times = kinds.where(F.col("kind") == steps[0]).groupBy("user_id").agg(F.min("timestamp").alias("step_1"))
    reached = times.select("user_id", F.col("step_1").alias("since"))
    for number, step in enumerate(steps[1:], 2):
        later = join_per_key(kinds.where(F.col("kind") == step), reached, "user_id").where(F.col("timestamp") > F.col("since"))
        reached = later.groupBy("user_id").agg(F.min("timestamp").alias("since"))
        times = times.join(reached.withColumnRenamed("since", f"step_{number}"), "user_id", "left")
    return times


def purchase_funnel(events: DataFrame) -> DataFrame:
    """By week of their first page view: users, those who clicked later, and those who bought after that click."""
    week = F.date_trunc("week", "step_1").cast("date").alias("week")
    return funnel_times(events).groupBy(week).agg(
        F.count("step_1").alias("viewers"), F.count("step_2").alias("clickers"), F.count("step_3").alias("buyers"))
