"""Reference SQL (DuckDB dialect) for the message and event queries.

Messages are decoded with DuckDB's JSON functions under the same rules as the
Spark decoder: a field is taken only when its JSON type fits.
"""

_TS = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?$'"
_INT = "'^[+-]?[0-9]+$'"
_NUM = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_DATE = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"
DIMS = ["country", "region", "city", "age_group", "gender", "device_type", "campaign_type", "ad_group", "keyword"]


def _records(table: str) -> str:
    return f"""
  SELECT "partition", "offset", "timestamp" AS broker_time, text,
         CASE WHEN text IS NOT NULL AND json_valid(text) AND json_type(text) = 'OBJECT' THEN text END AS obj
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", "timestamp", decode(value) AS text
        FROM {table})
"""


def _text(f: str) -> str:
    return f"CASE WHEN json_type(obj, '$.{f}') = 'VARCHAR' THEN json_extract_string(obj, '$.{f}') END"


def _int(f: str, kind: str, pattern: str = _INT) -> str:
    s = f"json_extract_string(obj, '$.{f}')"
    return (f"CASE WHEN json_type(obj, '$.{f}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS {kind}) "
            f"WHEN json_type(obj, '$.{f}') = 'VARCHAR' AND regexp_full_match({s}, {pattern}) THEN TRY_CAST({s} AS {kind}) END")


def _num(f: str) -> str:
    s = f"json_extract_string(obj, '$.{f}')"
    return (f"CASE WHEN json_type(obj, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({s} AS DOUBLE) "
            f"WHEN json_type(obj, '$.{f}') = 'VARCHAR' AND regexp_full_match(trim({s}), {_NUM}) THEN TRY_CAST(trim({s}) AS DOUBLE) END")


EVENTS = f"""
WITH r AS ({_records('event_messages')}),
ev AS (
  SELECT "partition", "offset", broker_time, {_text('event_id')} AS event_id,
         CASE WHEN regexp_full_match({_text('timestamp')}, {_TS}) THEN TRY_CAST({_text('timestamp')} AS TIMESTAMP) END AS "timestamp",
         {_int('user_id', 'BIGINT', "'^[0-9]+$'")} AS user_id,
         {_text('event_type')} AS event_type, {_text('url')} AS url
  FROM r WHERE obj IS NOT NULL
), accepted AS (SELECT * FROM ev WHERE event_id IS NOT NULL AND event_id <> ''),
firsts AS (
  SELECT event_id, arg_min(struct_pack(broker_time, "partition", "offset", "timestamp", user_id, event_type, url),
                           struct_pack(broker_time, "partition", "offset")) AS f
  FROM accepted GROUP BY event_id
), first_events AS (
  SELECT event_id, f.broker_time, f."partition", f."offset", f."timestamp", f.user_id, f.event_type, f.url FROM firsts
), ingested AS (
  SELECT event_id, "timestamp", user_id, event_type, url FROM stored_events
  UNION ALL
  SELECT event_id, "timestamp", user_id, event_type, url FROM first_events
  WHERE event_id NOT IN (SELECT event_id FROM stored_events)
)
"""

EVENT_JSON_DECODE_SQL = EVENTS + """
SELECT "partition", "offset", event_id, "timestamp", user_id, event_type, url FROM accepted
"""

EVENT_MESSAGE_REJECTS_SQL = f"""
WITH r AS ({_records('event_messages')})
SELECT "partition", "offset", text AS value,
       CASE WHEN text IS NULL OR text = '' THEN 'empty' WHEN obj IS NULL THEN 'not_json' ELSE 'no_event_id' END AS reason
FROM r
WHERE obj IS NULL OR json_type(obj, '$.event_id') IS DISTINCT FROM 'VARCHAR' OR json_extract_string(obj, '$.event_id') = ''
"""

CAMPAIGN_RECORDS = f"""
WITH r AS ({_records('campaign_messages')}),
rec AS (
  SELECT "partition", "offset", broker_time, {_text('name')} AS name,
         {_int('impressions', 'INTEGER')} AS impressions, {_int('clicks', 'INTEGER')} AS clicks,
         {_num('conversions')} AS conversions, {_num('cost')} AS cost,
         CASE WHEN regexp_full_match({_text('date')}, {_DATE}) THEN TRY_CAST({_text('date')} AS DATE) END AS date,
         {', '.join(f"{_text(d)} AS {d}" for d in DIMS)}
  FROM r WHERE obj IS NOT NULL
)
"""

CAMPAIGN_JSON_DECODE_SQL = CAMPAIGN_RECORDS + f"""
SELECT "partition", "offset", name, impressions, clicks, conversions, cost, date, {', '.join(DIMS)} FROM rec
"""

CAMPAIGN_MESSAGE_REJECTS_SQL = f"""
WITH r AS ({_records('campaign_messages')})
SELECT "partition", "offset", text AS value,
       CASE WHEN text IS NULL OR text = '' THEN 'empty' ELSE 'not_json' END AS reason
FROM r WHERE obj IS NULL
"""

BOUNDED_CONSUME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "timestamp", "partition", "offset") AS INTEGER) AS seq,
       "partition", "offset", "timestamp", decode(value) AS value
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM event_messages)
ORDER BY seq LIMIT 10
"""

DUPLICATE_EVENT_REPORT_SQL = EVENTS + """
SELECT event_id, count(*) AS records,
       count(DISTINCT struct_pack("timestamp", user_id, event_type, url)) AS payloads,
       arg_min("partition", struct_pack(broker_time, "partition", "offset")) AS first_partition,
       arg_min("offset", struct_pack(broker_time, "partition", "offset")) AS first_offset
FROM accepted GROUP BY event_id
HAVING count(DISTINCT struct_pack("timestamp", user_id, event_type, url)) >= 2
"""

LATE_EVENT_REPORT_SQL = EVENTS + """
SELECT event_id, "partition", "offset", "timestamp" AS event_time, broker_time,
       CAST((epoch_us(broker_time) - epoch_us("timestamp")) // 1000000 AS BIGINT) AS delay_seconds
FROM first_events
WHERE "timestamp" IS NOT NULL AND epoch_us(broker_time) - epoch_us("timestamp") > 3600000000
"""

CAMPAIGN_ID_ASSIGNMENT_SQL = CAMPAIGN_RECORDS + """
SELECT "partition", "offset",
       CAST((SELECT coalesce(max(id), 0) FROM campaign_rows)
            + row_number() OVER (ORDER BY broker_time, "partition", "offset") AS BIGINT) AS id
FROM rec
"""

EVENT_URL_COUNTS_SQL = EVENTS + """
SELECT url, event_type, count(*) AS events, count(DISTINCT user_id) AS users FROM ingested GROUP BY url, event_type
"""

TOP_ACTIVE_USERS_SQL = EVENTS + """
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, events, purchases
FROM (SELECT user_id, count(*) AS events, count(*) FILTER (WHERE event_type = 'purchase') AS purchases
      FROM ingested WHERE user_id IS NOT NULL GROUP BY user_id)
ORDER BY rank LIMIT 20
"""

EVENT_ACTIVITY_BY_DAY_SQL = EVENTS + """
SELECT CAST("timestamp" AS DATE) AS day, event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM ingested WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

USER_VISIT_ACTIVITY_SQL = EVENTS + """
SELECT v.user_id, v.visit_date, v.page_views, v.session_duration, coalesce(e.events, 0) AS events,
       coalesce(e.purchases, 0) AS purchases, e.last_event
FROM user_interactions v LEFT JOIN (
  SELECT user_id, count(*) AS events, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         max("timestamp") AS last_event
  FROM ingested WHERE user_id IS NOT NULL GROUP BY user_id
) e USING (user_id)
"""

CLICK_STREAM_SESSIONS_SQL = EVENTS + """
, timed AS (SELECT * FROM ingested WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
gaps AS (
  SELECT *, coalesce("timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp", event_id) > INTERVAL 30 MINUTE, true) AS starts
  FROM timed
), numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY user_id ORDER BY "timestamp", event_id) AS session FROM gaps
)
SELECT user_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS events,
       count(*) FILTER (WHERE lower(event_type) = 'purchase') AS purchases,
       arg_min(struct_pack(url), struct_pack("timestamp", event_id)).url AS landing_url
FROM numbered GROUP BY user_id, session
"""

PURCHASE_FUNNEL_SQL = EVENTS + """
, timed AS (SELECT user_id, "timestamp" AS t, lower(event_type) AS kind FROM ingested WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
views AS (SELECT user_id, min(t) AS viewed FROM timed WHERE kind = 'page_view' GROUP BY user_id),
clicks AS (SELECT user_id, min(t) AS clicked FROM timed JOIN views USING (user_id) WHERE kind = 'click' AND t > viewed GROUP BY user_id),
buys AS (SELECT user_id, min(t) AS bought FROM timed JOIN clicks USING (user_id) WHERE kind = 'purchase' AND t > clicked GROUP BY user_id)
SELECT CAST(date_trunc('week', viewed) AS DATE) AS week, count(*) AS viewers, count(clicked) AS clickers, count(bought) AS buyers
FROM views LEFT JOIN clicks USING (user_id) LEFT JOIN buys USING (user_id) GROUP BY ALL
"""
