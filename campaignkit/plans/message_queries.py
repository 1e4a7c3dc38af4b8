"""Named queries over the two message topics and the stored event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.functions.json_codec import message_text
from campaignkit.operators import events as ev
from campaignkit.operators import journeys
from campaignkit.operators import messages as msg
from campaignkit.operators.keys import assign_sequential_ids
from campaignkit.session import run_dir
from campaignkit.sources.tables import overwrite, overwritten, read_table
from campaignkit.sources.topics import FileTopic, publish

MAX_EVENTS = 10


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.decode_events(read_table(spark, tables_dir, "event_messages"))


def _event_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.decode_events(msg.parsed_copies(read_table(spark, tables_dir, "event_messages")))


def _campaign_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.decode_campaigns(read_table(spark, tables_dir, "campaign_messages"))


def event_json_decode(spark, tables_dir):
    """Accepted click-stream records as typed events, one per record."""
    return _events(spark, tables_dir).drop("broker_time")


def event_message_rejects(spark, tables_dir):
    """Click-stream records that cannot become events, written next to the event table, with the reason."""
    path = f"{run_dir(spark, 'event-rejects')}/kafka_events_rejects"
    overwrite(msg.event_rejects(read_table(spark, tables_dir, "event_messages")), path)
    return spark.read.parquet(path)


def campaign_json_decode(spark, tables_dir):
    """Accepted campaign topic records as typed campaign rows without ids."""
    return _campaign_records(spark, tables_dir).drop("broker_time")


def campaign_message_rejects(spark, tables_dir):
    """Campaign topic records whose value is not a JSON object, with the reason."""
    return msg.campaign_rejects(read_table(spark, tables_dir, "campaign_messages"))


def bounded_consume(spark, tables_dir):
    """The first ten distinct click-stream records in arrival order."""
    first = ev.take_first(read_table(spark, tables_dir, "event_messages"), MAX_EVENTS, msg.ARRIVAL)
    return first.select("seq", "partition", "offset", "timestamp", message_text().alias("value"))


def duplicate_event_report(spark, tables_dir):
    """Event ids delivered more than once with different contents, and the record ingestion keeps."""
    return ev.repeated_ids(_events(spark, tables_dir))


def late_event_report(spark, tables_dir):
    """Events that reached the topic more than one hour after they happened."""
    return ev.late_events(msg.first_events(_event_copies(spark, tables_dir)))


def approx_distinct_users_by_day(spark, tables_dir):
    """Estimated distinct users per event day from the first record of each event id."""
    return ev.approx_users_by_day(msg.first_events(_event_copies(spark, tables_dir)))


def campaign_id_assignment(spark, tables_dir):
    """New campaign ids for accepted topic records, continuing after the largest stored id."""
    records = _campaign_records(spark, tables_dir).select("partition", "offset", "broker_time")
    base = read_table(spark, tables_dir, "campaign_rows").agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    ids = assign_sequential_ids(records, ["broker_time", "partition", "offset"], base)
    return ids.select("partition", "offset", "id")


def ingested_event_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event table as the topic ingestion leaves it (batch form of the streaming ingest)."""
    return msg.ingested_events(read_table(spark, tables_dir, "stored_events"), _event_copies(spark, tables_dir))


def event_url_counts(spark, tables_dir):
    """Events and distinct users per url and event type after ingestion."""
    return ev.url_counts(ingested_event_table(spark, tables_dir))


def top_active_users(spark, tables_dir):
    """The twenty users with most events after ingestion, with their purchases."""
    return ev.top_users(ingested_event_table(spark, tables_dir), 20)


def event_activity_by_day(spark, tables_dir):
    """Daily events and distinct users per event type after ingestion."""
    return ev.activity_by_day(ingested_event_table(spark, tables_dir))


def event_topic_publish(spark, tables_dir):
    """Publish stored events as unkeyed JSON messages to a file-backed topic; return what was sent."""
    stored = read_table(spark, tables_dir, "stored_events")
    topic = FileTopic(f"{run_dir(spark, 'event-topic')}/user_events", "user_events")
    publish(stored.select("event_id", msg.encode_event(stored).alias("value")), topic, carry=["event_id"])
    sent = topic.read(spark)
    return sent.select("event_id", message_text().alias("value"))


def campaign_topic_publish(spark, tables_dir):
    """Publish campaign fact rows as JSON messages without the id; return (id, value) as sent."""
    rows = read_table(spark, tables_dir, "campaign_rows")
    topic = FileTopic(f"{run_dir(spark, 'campaign-topic')}/campaign_facts", "campaign_facts")
    publish(rows.select("id", msg.encode_campaign().alias("value")), topic, carry=["id"])
    return topic.read(spark).select("id", message_text().alias("value"))


def user_visit_activity(spark, tables_dir):
    """Each user's visit statistics with their event and purchase counts after ingestion."""
    visits = read_table(spark, tables_dir, "user_interactions")
    return ev.visit_activity(visits, ingested_event_table(spark, tables_dir))


def click_stream_sessions(spark, tables_dir):
    """Each user's sessions after ingestion: times, events, purchases and landing page."""
    return journeys.sessions(ingested_event_table(spark, tables_dir))


def purchase_funnel(spark, tables_dir):
    """Users by week of their first page view, and how many went on to a click and to a purchase."""
    events = overwritten(ingested_event_table(spark, tables_dir), f"{run_dir(spark, 'funnel')}/events")
    return journeys.purchase_funnel(events)
