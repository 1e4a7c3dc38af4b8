"""Click-stream event reports over the event table or the decoded topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def url_counts(events: DataFrame) -> DataFrame:
    """Events and distinct non-null users per (url, event_type), nulls grouped.

    Two-level aggregation: (url, type, user) first, so one very active user is
    one row per partition before the final shuffle.
    """
    per_user = events.groupBy("url", "event_type", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("url", "event_type").agg(F.sum("n").alias("events"), F.count("user_id").alias("users"))


def activity_by_day(events: DataFrame) -> DataFrame:
    """Events and distinct non-null users per calendar day and event type."""
    dated = events.where(F.col("timestamp").isNotNull()).select(
        F.to_date("timestamp").alias("day"), "event_type", "user_id")
    per_user = dated.groupBy("day", "event_type", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("day", "event_type").agg(F.sum("n").alias("events"), F.count("user_id").alias("users"))


def top_users(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users with most events (ties by user id), with their purchase counts."""
    per_user = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"))
    ordering = [F.col("events").desc(), F.col("user_id").asc()]
    top = per_user.orderBy(*ordering).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"),
                      "user_id", "events", "purchases")


def late_events(first: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Events whose broker time is more than ``max_delay_seconds`` after their event time."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("broker_time"))
    return first.where(F.col("timestamp").isNotNull() & (delay_us > F.lit(max_delay_seconds * 1_000_000))).select(
        "event_id", "partition", "offset",
        F.col("timestamp").alias("event_time"), "broker_time",
        (delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"))


def repeated_ids(events: DataFrame) -> DataFrame:
    """Event ids with two or more accepted records whose decoded payloads differ."""
    payload = F.struct("timestamp", "user_id", "event_type", "url")
    per_payload = events.groupBy("event_id", payload.alias("p")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("broker_time", "partition", "offset")).alias("f"))
    out = per_payload.groupBy("event_id").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("payloads"), F.min("f").alias("f"))
    return out.where(F.col("payloads") >= 2).select(
        "event_id", "records", "payloads",
        F.col("f.partition").alias("first_partition"), F.col("f.offset").alias("first_offset"))


def approx_users_by_day(first: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null users per event day (relative error about ``rsd``)."""
    dated = first.where(F.col("timestamp").isNotNull())
    return dated.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"))


def take_first(records: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` different records in ``order`` with their sequence number.

    The positions are found first, from the order columns alone; only the
    records at those ``n`` places are then read whole. Copies of a record count once.
    """
    places = records.select(*order).distinct().orderBy(*order).limit(n)
    top = records.join(F.broadcast(places), order, "left_semi").dropDuplicates(order)
    return top.withColumn("seq", F.row_number().over(Window.orderBy(*order)).cast("int"))


def visit_activity(visits: DataFrame, events: DataFrame) -> DataFrame:
    """Each visit row with the user's event counts (0 for users without events).

    Events are counted per user before the join (a partial aggregate), so a
    user with a huge share of the events is one row on the join's event side.
    """
    per_user = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.max("timestamp").alias("last_event"))
    joined = visits.join(per_user, "user_id", "left")
    return joined.select("user_id", "visit_date", "page_views", "session_duration",
                         F.coalesce("events", F.lit(0)).alias("events"),
                         F.coalesce("purchases", F.lit(0)).alias("purchases"), "last_event")
