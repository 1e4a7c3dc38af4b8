"""Reference SQL (DuckDB dialect) for the streaming queries: what each stream leaves behind."""

from campaignkit.plans.message_sql import CAMPAIGN_RECORDS, EVENTS

EVENT_STREAM_INGEST_SQL = EVENTS + "SELECT event_id, \"timestamp\", user_id, event_type, url FROM ingested"

CAMPAIGN_STREAM_INGEST_SQL = CAMPAIGN_RECORDS + """
SELECT * FROM campaign_rows
UNION ALL
SELECT CAST((SELECT coalesce(max(id), 0) FROM campaign_rows)
            + row_number() OVER (ORDER BY broker_time, "partition", "offset") AS BIGINT) AS id,
       name, impressions, clicks, conversions, cost, date,
       country, region, city, age_group, gender, device_type, campaign_type, ad_group, keyword
FROM rec
"""

STREAMING_EVENT_COUNTS_SQL = EVENTS + """
SELECT date_trunc('hour', "timestamp") AS window_start, date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end,
       event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM first_events WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""

STREAMING_CAMPAIGN_TOTALS_SQL = CAMPAIGN_RECORDS + """
SELECT name, count(*) AS records, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(CAST(conversions AS DECIMAL(18,6))) AS DOUBLE) AS conversions,
       CAST(sum(CAST(cost AS DECIMAL(18,6))) AS DOUBLE) AS cost
FROM rec GROUP BY name
"""
