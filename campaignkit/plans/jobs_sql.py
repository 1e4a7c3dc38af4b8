"""Reference SQL (DuckDB dialect) for the end-to-end jobs."""

from campaignkit.plans.campaign_sql import (
    _REPORT,
    ANOMALOUS_CAMPAIGNS_SQL,
    CAMPAIGN_ANALYSIS_SQL,
    KEYS,
    ROW_ANOMALIES_SQL,
    ROW_LEVEL_ANALYTICS_SQL,
    WINDOW_START,
)
from campaignkit.plans.message_sql import CAMPAIGN_RECORDS, EVENTS
from campaignkit.plans.visit_sql import PARSED

# Both preambles are WITH clauses; the visit one continues the campaign one.
_BOTH = CAMPAIGN_RECORDS.rstrip() + ",\n" + PARSED.strip()[len("WITH"):]

WAREHOUSE_LOAD_SQL = _BOTH + """
SELECT 'campaigns' AS table_name,
       CAST((SELECT count(*) FROM campaign_rows) + (SELECT count(*) FROM rec) AS BIGINT) AS row_count
UNION ALL
SELECT 'user_interactions', (SELECT count(*) FROM (SELECT user_id FROM user_interactions UNION SELECT user_id FROM latest))
UNION ALL
SELECT 'kafka_events', (SELECT count(*) FROM stored_events)
"""

INGEST_AND_REPORT_SQL = f"""
WITH t AS (
  SELECT id, name, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
         sum(CAST(conversions AS DECIMAL(18,6))) AS conv_d, sum(CAST(cost AS DECIMAL(18,6))) AS cost_d
  FROM campaign_rows WHERE date >= {WINDOW_START} GROUP BY id, name
)
SELECT id, name, impressions, clicks, CAST(conv_d AS DOUBLE) AS conversions, CAST(cost_d AS DOUBLE) AS cost,
       {_REPORT} AS report
FROM t
"""

STREAM_THEN_SUMMARIZE_SQL = CAMPAIGN_RECORDS + f""",
allc AS (
  SELECT * FROM campaign_rows
  UNION ALL
  SELECT CAST((SELECT coalesce(max(id), 0) FROM campaign_rows)
              + row_number() OVER (ORDER BY broker_time, "partition", "offset") AS BIGINT) AS id,
         name, impressions, clicks, conversions, cost, date,
         country, region, city, age_group, gender, device_type, campaign_type, ad_group, keyword
  FROM rec
)
SELECT {KEYS}, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(round(sum(CAST(conversions AS DECIMAL(18,6))), 2) AS DOUBLE) AS conversions,
       CAST(round(sum(CAST(cost AS DECIMAL(18,6))), 2) AS DOUBLE) AS cost
FROM allc WHERE date >= {WINDOW_START} GROUP BY ALL
"""


def _load(stamp: str) -> str:
    return f"CASE WHEN {stamp} < TIMESTAMP '2025-11-01' THEN 1 WHEN {stamp} < TIMESTAMP '2025-12-01' THEN 2 ELSE 3 END"


_LOADS = "(SELECT unnest([1, 2, 3]) AS n)"

SUCCESSIVE_WAREHOUSE_LOADS_SQL = f"""
WITH taken AS ({CAMPAIGN_RECORDS} SELECT obj, {_load('broker_time')} AS load FROM r),
new_ids AS ({EVENTS} SELECT event_id, {_load('broker_time')} AS load FROM first_events),
refused AS ({EVENTS} SELECT {_load('broker_time')} AS load FROM r
            WHERE ("partition", "offset") NOT IN (SELECT ("partition", "offset") FROM accepted)),
named AS ({PARSED} SELECT user_id, min({_load('modified')}) AS first_load, list({_load('modified')}) AS loads FROM parsed WHERE accepted GROUP BY user_id),
bad_lines AS ({PARSED} SELECT {_load('modified')} AS load FROM parsed WHERE NOT accepted)
SELECT CAST(n AS INTEGER) AS load_number, table_name, CAST(sum(inserted) OVER (PARTITION BY table_name ORDER BY n) AS BIGINT) AS row_count,
       inserted, replaced, rejected
FROM (
  SELECT n, 'campaigns' AS table_name, (SELECT count(*) FROM taken WHERE load = n AND obj IS NOT NULL) AS inserted, 0 AS replaced,
         (SELECT count(*) FROM taken WHERE load = n AND obj IS NULL) AS rejected
  FROM {_LOADS}
  UNION ALL
  SELECT n, 'kafka_events', (SELECT count(*) FROM new_ids WHERE load = n), 0, (SELECT count(*) FROM refused WHERE load = n) FROM {_LOADS}
  UNION ALL
  SELECT n, 'user_interactions', (SELECT count(*) FROM named WHERE first_load = n),
         (SELECT count(*) FROM named WHERE first_load < n AND list_contains(loads, n)), (SELECT count(*) FROM bad_lines WHERE load = n) FROM {_LOADS}
)
"""

_CONTROL = """
SELECT '{table}' AS table_name, country, count(*) AS row_count, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(CAST(conversions AS DECIMAL(18,6))) AS DOUBLE) AS conversions, CAST(sum(CAST(cost AS DECIMAL(18,6))) AS DOUBLE) AS cost
FROM ({rows}) GROUP BY country
"""

NIGHTLY_CAMPAIGN_REFRESH_SQL = f"""
WITH grown AS ({CAMPAIGN_RECORDS}
  SELECT * FROM campaign_rows
  UNION ALL
  SELECT (SELECT max(id) FROM campaign_rows) + row_number() OVER (ORDER BY broker_time, "partition", "offset"),
         name, impressions, clicks, conversions, cost, date,
         country, region, city, age_group, gender, device_type, campaign_type, ad_group, keyword
  FROM rec
)
""" + " UNION ALL ".join(_CONTROL.format(table=table, rows=rows.replace("campaign_rows", "grown")) for table, rows in (
    ("campaign_analytics", CAMPAIGN_ANALYSIS_SQL), ("anomalous_campaigns", ANOMALOUS_CAMPAIGNS_SQL),
    ("analytics", ROW_LEVEL_ANALYTICS_SQL), ("row_anomalies", ROW_ANOMALIES_SQL)))

_ACCOUNT = """
SELECT t.topic, t."partition", t.deliveries, t.records, t.missing_offsets, t.records - coalesce(a.accepted, 0) AS rejected,
       coalesce(a.known, 0) AS already_stored, coalesce(a.accepted - a.known - a.loaded, 0) AS repeated, coalesce(a.loaded, 0) AS loaded
FROM (SELECT topic, "partition", count(*) AS deliveries, count(DISTINCT "offset") AS records,
             max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets
      FROM {table} GROUP BY ALL) t
LEFT JOIN ({accepted}) a ON a."partition" = t."partition"
"""

TOPIC_LOAD_RECONCILIATION_SQL = _ACCOUNT.format(table="campaign_messages", accepted=CAMPAIGN_RECORDS + """
SELECT "partition", count(*) AS accepted, 0 AS known, count(*) AS loaded FROM rec GROUP BY "partition"
""") + " UNION ALL " + _ACCOUNT.format(table="event_messages", accepted=EVENTS + """
SELECT "partition", count(*) AS accepted, count(*) FILTER (WHERE stored) AS known, count(*) FILTER (WHERE NOT stored AND nth = 1) AS loaded
FROM (SELECT "partition", event_id IN (SELECT event_id FROM stored_events) AS stored,
             row_number() OVER (PARTITION BY event_id ORDER BY broker_time, "partition", "offset") AS nth FROM accepted)
GROUP BY "partition"
""")
