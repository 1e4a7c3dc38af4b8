"""Decoding, quarantining and keyed selection of topic messages.

A topic is a DataFrame of delivered records (topic, partition, offset,
timestamp, value). Arrival order is (timestamp, partition, offset); a record
delivered twice has the same topic, partition and offset and counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignkit.functions import json_codec as J
from campaignkit.schemas import CAMPAIGN_MESSAGE_FIELDS, DIMENSIONS, EVENT_FIELDS

ARRIVAL = ["timestamp", "partition", "offset"]


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per delivered record.

    Copies of a record share topic, partition and offset and are identical
    in every column, so deduplicating on all columns gives the same rows as
    deduplicating on the record key, and runs as a hash aggregate (a key-only
    dedup would have to carry the message bytes in a sort-based aggregate).
    """
    return messages.dropDuplicates()


def parsed_records(messages: DataFrame) -> DataFrame:
    """Distinct records with their text and parsed JSON object (``text``, ``obj``).

    The decoders accept either raw topic records or this parsed form, so a
    caller that needs several outputs of one batch parses it only once.
    """
    if "obj" in messages.columns:
        return messages
    return parsed_copies(distinct_records(messages))


def parsed_copies(messages: DataFrame) -> DataFrame:
    """Every row with its parsed object, copies of a record included.

    For reports that pick the earliest record per event id: copies can't change
    it, and the message bytes need no shuffle.
    """
    return J.with_parsed_object(messages.select("*", J.message_text().alias("text")), "text")


def _reject_reason(extra: Column | None = None) -> Column:
    reason = (F.when(F.col("text").isNull() | (F.col("text") == ""), "empty")
              .when(F.col("obj").isNull(), "not_json"))
    if extra is not None:
        reason = reason.when(extra, "no_event_id")
    return reason


def _event_id_ok() -> Column:
    eid = J.text_field("event_id")
    return eid.isNotNull() & (eid != "")


def decode_events(messages: DataFrame) -> DataFrame:
    """Accepted click-stream records as typed events with their position.

    Accepted: the value is one JSON object with a non-empty string event_id.
    timestamp is ISO-8601 local time (else null), user_id a JSON integer or a
    string of digits (else null), event_type and url exact strings.
    """
    m = J.with_fields(parsed_records(messages).where(F.col("obj").isNotNull()), "obj", EVENT_FIELDS)
    return m.where(_event_id_ok()).select(
        "partition", "offset", F.col("timestamp").alias("broker_time"),
        J.text_field("event_id").alias("event_id"),
        J.local_timestamp_field("timestamp").alias("timestamp"),
        J.integer_field("user_id", "bigint", digits_only_text=True).alias("user_id"),
        J.text_field("event_type").alias("event_type"),
        J.text_field("url").alias("url"),
    )


def event_rejects(messages: DataFrame) -> DataFrame:
    """Records that cannot become events: reason empty, not_json or no_event_id."""
    m = J.with_fields(parsed_records(messages), "obj", ["event_id"])
    reason = _reject_reason(F.col("obj").isNotNull() & ~F.coalesce(_event_id_ok(), F.lit(False)))
    return m.select("partition", "offset", F.col("text").alias("value"), reason.alias("reason")).where(
        F.col("reason").isNotNull())


def decode_campaigns(messages: DataFrame) -> DataFrame:
    """Accepted campaign records (any JSON object) as typed campaign rows without ids."""
    m = J.with_fields(parsed_records(messages).where(F.col("obj").isNotNull()), "obj",
                      CAMPAIGN_MESSAGE_FIELDS)
    fields = {
        "name": J.text_field("name"),
        "impressions": J.integer_field("impressions", "int"),
        "clicks": J.integer_field("clicks", "int"),
        "conversions": J.number_field("conversions"),
        "cost": J.number_field("cost"),
        "date": J.date_field("date"),
        **{d: J.text_field(d) for d in DIMENSIONS},
    }
    return m.select("partition", "offset", F.col("timestamp").alias("broker_time"),
                    *[fields[c].alias(c) for c in CAMPAIGN_MESSAGE_FIELDS])


def campaign_rejects(messages: DataFrame) -> DataFrame:
    """Records whose value is not a JSON object: reason empty or not_json."""
    m = parsed_records(messages)
    return m.select("partition", "offset", F.col("text").alias("value"), _reject_reason().alias("reason")).where(
        F.col("reason").isNotNull())


def first_per_key(df: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """The first row of each key in ``order``.

    A min over a struct led by the order columns is an ordinary aggregate with
    a map-side partial step, so a key with very many rows costs one row per
    partition in the shuffle and never gathers its rows in one task.
    """
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_first")
    return df.groupBy(key).agg(first).select(key, *[F.col(f"_first.{c}").alias(c) for c in order + payload
                                                    if c != key])


def first_events(events: DataFrame) -> DataFrame:
    """Per event_id the first accepted record in arrival order, with its position and broker time."""
    order = ["broker_time", "partition", "offset"]
    return first_per_key(events, "event_id", order, EVENT_FIELDS[1:])


def ingested_events(stored: DataFrame, events: DataFrame) -> DataFrame:
    """The event table after ingesting ``events``: stored rows, plus the first record of each new id."""
    new = first_events(events).join(stored.select("event_id"), "event_id", "left_anti")
    return stored.select(*EVENT_FIELDS).unionByName(new.select(*EVENT_FIELDS))


def encode_event(df: DataFrame) -> Column:
    return J.encode_object({
        "event_id": F.col("event_id"),
        "timestamp": F.date_format("timestamp", J.TIMESTAMP_FORMAT),
        "user_id": F.col("user_id"),
        "event_type": F.col("event_type"),
        "url": F.col("url"),
    })


def encode_campaign() -> Column:
    fields = {c: F.col(c) for c in CAMPAIGN_MESSAGE_FIELDS}
    fields["date"] = F.date_format("date", "yyyy-MM-dd")
    return J.encode_object(fields)
