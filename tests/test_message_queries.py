"""Message and event queries against their reference SQL, and codec properties."""

import json

import pytest
from pyspark.sql import functions as F

from campaignkit.operators import messages as msg
from campaignkit.plans import message_queries as q
from campaignkit.plans import message_sql as sql
from campaignkit.schemas import MESSAGES
from tests.oracle import assert_matches_sql

CASES = [
    (q.event_json_decode, sql.EVENT_JSON_DECODE_SQL),
    (q.event_message_rejects, sql.EVENT_MESSAGE_REJECTS_SQL),
    (q.campaign_json_decode, sql.CAMPAIGN_JSON_DECODE_SQL),
    (q.campaign_message_rejects, sql.CAMPAIGN_MESSAGE_REJECTS_SQL),
    (q.bounded_consume, sql.BOUNDED_CONSUME_SQL),
    (q.duplicate_event_report, sql.DUPLICATE_EVENT_REPORT_SQL),
    (q.late_event_report, sql.LATE_EVENT_REPORT_SQL),
    (q.campaign_id_assignment, sql.CAMPAIGN_ID_ASSIGNMENT_SQL),
    (q.event_url_counts, sql.EVENT_URL_COUNTS_SQL),
    (q.top_active_users, sql.TOP_ACTIVE_USERS_SQL),
    (q.event_activity_by_day, sql.EVENT_ACTIVITY_BY_DAY_SQL),
    (q.click_stream_sessions, sql.CLICK_STREAM_SESSIONS_SQL),
    (q.purchase_funnel, sql.PURCHASE_FUNNEL_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, reference):
    assert_matches_sql(query(spark, sf001), sf001, reference)


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, reference):
    assert_matches_sql(query(spark, odd_dir), odd_dir, reference)


def _topic(spark, values):
    import datetime as dt
    t0 = dt.datetime(2025, 1, 1)
    rows = [("t", 0, i, t0 + dt.timedelta(seconds=i), None if v is None else v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGES)


def test_event_decoding_rules(spark):
    # Made-up messages for the test, covering each acceptance rule.
    topic = _topic(spark, [
        '{"event_id": "e1", "timestamp": "2025-01-01T10:00:00", "user_id": "42", "event_type": "Click"}',
        '{"event_id": "e2", "timestamp": "2025-01-01T10:00:00.5", "user_id": 4.5, "url": "/x", "extra": 1}',
        '{"event_id": "", "user_id": 1}',
        '{"event_id": 7}',
        '{"user_id": 1}',
        '{"event_id": "e3", "timestamp": "2025-13-01T00:00:00"',
        "not json",
        "",
        None,
        '["e4"]',
    ])
    ok = {r.event_id: r for r in msg.decode_events(topic).collect()}
    assert set(ok) == {"e1", "e2"}
    assert ok["e1"].user_id == 42 and ok["e1"].event_type == "Click" and ok["e1"].url is None
    assert ok["e2"].user_id is None and ok["e2"].timestamp.microsecond == 500000
    reasons = {r.offset: r.reason for r in msg.event_rejects(topic).collect()}
    assert reasons == {2: "no_event_id", 3: "no_event_id", 4: "no_event_id", 5: "not_json", 6: "not_json",
                       7: "empty", 8: "empty", 9: "not_json"}


def test_one_json_object_and_nothing_else(spark):
    # Made-up messages: repeated keys are allowed, text after the object is not.
    topic = _topic(spark, ['{"event_id": "a", "event_id": "b"}', ' \n{"event_id": "c"}\t', '{"event_id": "d"},"end of message"', '{"event_id": "e"}]',
                           '{"event_id": "f"},{"event_id": "g"}', '{"event_id": "h"} x', '"{"', '{"event_id": "i"},"', '{}'])
    assert {r.event_id for r in msg.decode_events(topic).collect()} == {"b", "c"}
    assert {r.offset: r.reason for r in msg.event_rejects(topic).collect()} == {**dict.fromkeys([2, 3, 4, 5, 6, 7], "not_json"), 8: "no_event_id"}


def test_first_record_per_event_wins_and_stored_rows_stay(spark):
    topic = _topic(spark, [
        '{"event_id": "a", "user_id": 1}',
        '{"event_id": "a", "user_id": 2}',
        '{"event_id": "s", "user_id": 3}',
    ])
    stored = spark.createDataFrame([("s", None, 9, "click", "/")],
                                   "event_id string, timestamp timestamp_ntz, user_id bigint, event_type string, url string")
    table = {r.event_id: r.user_id for r in msg.ingested_events(stored, msg.decode_events(topic)).collect()}
    assert table == {"a": 1, "s": 9}


def test_event_publish_round_trip(spark, sf001):
    sent = q.event_topic_publish(spark, sf001)
    stored = {r.event_id: r for r in spark.read.parquet(f"{sf001}/stored_events.parquet").collect()}
    rows = sent.collect()
    assert len(rows) == len(stored)
    for r in rows[:200]:
        doc = json.loads(r.value)
        assert set(doc) == {"event_id", "timestamp", "user_id", "event_type", "url"}
        s = stored[r.event_id]
        assert doc["user_id"] == s.user_id and doc["url"] == s.url
        assert doc["timestamp"] == (s.timestamp.strftime("%Y-%m-%dT%H:%M:%S.%f") if s.timestamp else None)
    back = msg.decode_events(spark.createDataFrame(
        [("user_events", 0, i, None, r.value.encode()) for i, r in enumerate(rows)], MESSAGES))
    decoded = {r.event_id: (r.timestamp, r.user_id, r.event_type, r.url) for r in back.collect()}
    assert decoded == {k: (v.timestamp, v.user_id, v.event_type, v.url) for k, v in stored.items()}


def test_campaign_publish_round_trip(spark, sf001):
    sent = q.campaign_topic_publish(spark, sf001)
    rows = spark.read.parquet(f"{sf001}/campaign_rows.parquet")
    assert sent.count() == rows.count()
    topic = sent.select(F.lit("c").alias("topic"), F.lit(0).alias("partition"),
                        F.monotonically_increasing_id().alias("offset"),
                        F.lit(None).cast("timestamp_ntz").alias("timestamp"),
                        F.encode("value", "UTF-8").alias("value"), "id")
    decoded = msg.decode_campaigns(topic.drop("id")).drop("partition", "offset", "broker_time")
    assert decoded.exceptAll(rows.drop("id")).count() == 0
    assert rows.drop("id").exceptAll(decoded).count() == 0
