"""Reference SQL (DuckDB dialect) for the campaign queries.

Each constant states, in plain SQL over the stored tables registered as views
under their own names, what the query of the same name returns. Tests compare
the Spark queries with them. Ratios are rounded half up on their exact
value with integer arithmetic.
"""

DIMS = "country, region, city, age_group, gender, device_type, campaign_type, ad_group, keyword"
KEYS = f"id, name, {DIMS}"
COLS = f"id, name, impressions, clicks, conversions, cost, date, {DIMS}"
WINDOW_START = "DATE '2025-12-01'"
AS_OF = "DATE '2025-12-31'"


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) IS NULL OR ({num}) IS NULL OR ({den}) = 0 THEN 0.0 ELSE CAST(({num}) AS DOUBLE) / ({den}) END"


def _exact_r2(num: str, den: str) -> str:
    """Exact ``round(num / den) / 100``, half away from zero, on integers; 0 when den is 0."""
    return (f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN 0.0 ELSE "
            f"CAST(sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) // (2 * abs({den}))) AS DOUBLE) / 100 END")


FILLED = f"""
  SELECT id, name, coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
         coalesce(conversions, 0) AS conversions, coalesce(cost, 0) AS cost, date, {DIMS}
  FROM (SELECT DISTINCT * FROM campaign_rows WHERE date >= {WINDOW_START})
"""

PUBLISHED = f"""
WITH tot AS (
  SELECT {KEYS}, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
         sum(CAST(conversions AS DECIMAL(18,6))) AS conversions, sum(CAST(cost AS DECIMAL(18,6))) AS cost
  FROM ({FILLED}) GROUP BY ALL
), pub AS (
  SELECT {KEYS}, impressions, clicks,
         CAST(round(conversions, 2) AS DOUBLE) AS conversions, CAST(round(cost, 2) AS DOUBLE) AS cost,
         {_exact_r2('10000 * CAST(clicks AS HUGEINT)', 'impressions')} AS ctr,
         {_exact_r2('CAST(conversions * 1000000 AS HUGEINT)', '100 * CAST(clicks AS HUGEINT)')} AS conversion_rate,
         {_exact_r2('CAST(cost * 1000000 AS HUGEINT)', '10000 * CAST(clicks AS HUGEINT)')} AS cpc
  FROM tot
), means AS (SELECT avg(cpc) AS mean_cpc, avg(ctr) AS mean_ctr, count(*) AS n FROM pub)
"""

FLAGGED = PUBLISHED + """, flagged AS (
  SELECT pub.*, coalesce(cpc > 3 * mean_cpc, false) AS cpc_rule, coalesce(ctr > 3 * mean_ctr, false) AS ctr_rule,
         conversion_rate > 100 AS conversion_rule
  FROM pub, means
)
"""

TRAILING_WINDOW_SQL = f"SELECT * FROM campaign_rows WHERE date >= {WINDOW_START}"

DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM campaign_rows"

FILL_NULLS_SQL = f"""
SELECT id, name, coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
       coalesce(conversions, 0) AS conversions, coalesce(cost, 0) AS cost, date, {DIMS}
FROM campaign_rows
"""

_TOTALS = """
SELECT {keys}, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(CAST(conversions AS DECIMAL(18,6))) AS DOUBLE) AS conversions,
       CAST(sum(CAST(cost AS DECIMAL(18,6))) AS DOUBLE) AS cost
FROM campaign_rows {where} GROUP BY ALL
"""

SEGMENT_TOTALS_SQL = _TOTALS.format(keys=KEYS, where="")
CAMPAIGN_TOTALS_SQL = _TOTALS.format(keys="id, name", where="")
UNCLEANED_SEGMENT_TOTALS_SQL = _TOTALS.format(keys=KEYS, where=f"WHERE date >= {WINDOW_START}")

ROW_METRICS_SQL = f"""
SELECT {COLS},
       {_ratio('100 * clicks', 'impressions')} AS ctr,
       {_ratio('100 * conversions', 'clicks')} AS conversion_rate,
       {_ratio('cost', 'clicks')} AS cpc
FROM campaign_rows
"""

CONVERSION_RATE_RATIO_SQL = f"SELECT {COLS}, {_ratio('conversions', 'clicks')} AS conversion_rate FROM campaign_rows"

CAMPAIGN_ANALYSIS_SQL = PUBLISHED + "SELECT * FROM pub"

ANOMALOUS_CAMPAIGNS_SQL = PUBLISHED + """
SELECT pub.* FROM pub, means
WHERE cpc > 3 * mean_cpc OR ctr > 3 * mean_ctr OR conversion_rate > 100
"""

METRIC_MEANS_SQL = PUBLISHED + "SELECT mean_cpc, mean_ctr FROM means"

ANOMALY_COUNT_SQL = FLAGGED + """
SELECT count(*) AS segments, count(*) FILTER (WHERE cpc_rule OR ctr_rule OR conversion_rule) AS anomalies,
       count(*) FILTER (WHERE cpc_rule OR ctr_rule OR conversion_rule) > 0 AS has_anomalies
FROM flagged
"""

ANOMALY_REASONS_SQL = FLAGGED + f"""
SELECT {KEYS}, ctr, conversion_rate, cpc, cpc_rule, ctr_rule, conversion_rule
FROM flagged WHERE cpc_rule OR ctr_rule OR conversion_rule
"""

ANOMALY_RATE_BY_COUNTRY_SQL = FLAGGED + """
SELECT country, count(*) AS segments,
       count(*) FILTER (WHERE cpc_rule OR ctr_rule OR conversion_rule) AS anomalies,
       CAST(count(*) FILTER (WHERE cpc_rule OR ctr_rule OR conversion_rule) AS DOUBLE) / count(*) AS anomaly_share
FROM flagged GROUP BY country
"""

ANOMALY_THRESHOLD_SWEEP_SQL = PUBLISHED + """
SELECT k AS multiplier,
       (SELECT count(*) FROM pub, means
        WHERE cpc > k * mean_cpc OR ctr > k * mean_ctr OR conversion_rate > 100) AS anomalies
FROM (SELECT CAST(unnest([2, 3, 4, 5]) AS INTEGER) AS k)
"""

AVG_CTR_BY_COUNTRY_SQL = PUBLISHED + "SELECT country, avg(ctr) AS avg_ctr, count(*) AS segments FROM pub GROUP BY country"

GEO_DRILLDOWN_SQL = PUBLISHED + """
SELECT country, city, CAST(bit_count(grouping(country, city)) AS INTEGER) AS level,
       avg(ctr) AS avg_ctr, count(*) AS segments
FROM pub GROUP BY ROLLUP (country, city)
"""

MEASURE_SUMMARY_SQL = PUBLISHED + """
SELECT campaign_type, device_type, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(CAST(conversions AS DECIMAL(38,2))) AS DOUBLE) AS conversions,
       CAST(sum(CAST(cost AS DECIMAL(38,2))) AS DOUBLE) AS cost,
       CAST(sum(CAST(ctr AS DECIMAL(38,2))) AS DOUBLE) AS ctr,
       CAST(sum(CAST(conversion_rate AS DECIMAL(38,2))) AS DOUBLE) AS conversion_rate,
       CAST(sum(CAST(cpc AS DECIMAL(38,2))) AS DOUBLE) AS cpc,
       count(name) AS name_count
FROM pub GROUP BY campaign_type, device_type
"""

CAMPAIGN_PREVIEW_SQL = PUBLISHED + f"""
SELECT *, CAST(row_number() OVER (ORDER BY {', '.join(k + ' ASC NULLS FIRST' for k in KEYS.split(', '))}) AS INTEGER) AS rank
FROM pub
ORDER BY rank LIMIT 5
"""

_CLEAN_TOTALS = """
  SELECT {keys}, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
         sum(CAST(conversions AS DECIMAL(18,6))) AS conversions, sum(CAST(cost AS DECIMAL(18,6))) AS cost
  FROM {src} GROUP BY ALL
"""

WEIGHTED_METRICS_BY_DIMENSION_SQL = f"""
WITH f AS ({FILLED}),
long AS (
  {' UNION ALL '.join(f"SELECT '{d}' AS dimension, {d} AS value, impressions, clicks, conversions, cost FROM f" for d in DIMS.split(', '))}
),
t AS ({_CLEAN_TOTALS.format(keys='dimension, value', src='long')})
SELECT dimension, value, impressions, clicks, CAST(conversions AS DOUBLE) AS conversions, CAST(cost AS DOUBLE) AS cost,
       {_ratio('100 * clicks', 'impressions')} AS ctr,
       {_ratio('100 * conversions', 'clicks')} AS conversion_rate,
       {_ratio('cost', 'clicks')} AS cpc
FROM t
"""

DAILY_MEASURE_SUMMARY_SQL = f"""
WITH f AS (
  SELECT id, coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
         coalesce(conversions, 0) AS conversions, coalesce(cost, 0) AS cost, date
  FROM (SELECT DISTINCT * FROM campaign_rows) WHERE date IS NOT NULL
), t AS (
  SELECT date, count(DISTINCT id) AS campaigns, CAST(sum(impressions) AS BIGINT) AS impressions,
         CAST(sum(clicks) AS BIGINT) AS clicks, sum(CAST(conversions AS DECIMAL(18,6))) AS conversions,
         sum(CAST(cost AS DECIMAL(18,6))) AS cost
  FROM f GROUP BY date
)
SELECT date, campaigns, impressions, clicks, CAST(conversions AS DOUBLE) AS conversions, CAST(cost AS DOUBLE) AS cost,
       {_ratio('100 * clicks', 'impressions')} AS ctr, {_ratio('cost', 'clicks')} AS cpc
FROM t
"""

TOP_COST_CAMPAIGNS_SQL = f"""
WITH t AS (
  SELECT id, name, sum(CAST(cost AS DECIMAL(18,6))) AS cost, CAST(sum(clicks) AS BIGINT) AS clicks
  FROM ({FILLED}) GROUP BY id, name
)
SELECT CAST(row_number() OVER (ORDER BY cost DESC, id ASC NULLS FIRST, name ASC NULLS FIRST) AS INTEGER) AS rank,
       id, name, CAST(cost AS DOUBLE) AS cost, clicks, {_ratio('cost', 'clicks')} AS cpc
FROM t ORDER BY rank LIMIT 10
"""

CAMPAIGN_QUALITY_REPORT_SQL = f"""
SELECT count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_rows)) AS distinct_rows,
       count(*) FILTER (WHERE impressions IS NULL) AS null_impressions,
       count(*) FILTER (WHERE clicks IS NULL) AS null_clicks,
       count(*) FILTER (WHERE conversions IS NULL) AS null_conversions,
       count(*) FILTER (WHERE cost IS NULL) AS null_cost,
       count(*) FILTER (WHERE date IS NULL) AS null_date,
       count(*) FILTER (WHERE date >= {WINDOW_START}) AS in_window,
       count(*) FILTER (WHERE date > {AS_OF}) AS after_as_of,
       count(*) FILTER (WHERE clicks > impressions) AS clicks_over_impressions,
       count(*) FILTER (WHERE cost < 0) AS negative_cost
FROM campaign_rows
"""


def _fmt2(x: str) -> str:
    return f"CAST(CAST(round(CAST(({x}) AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS VARCHAR)"


_REPORT = f"""
  'Campaña: ' || coalesce(name, 'Desconocido') || chr(10) ||
  '  Impresiones: ' || CAST(coalesce(impressions, 0) AS VARCHAR) || chr(10) ||
  '  Clics (del anuncio): ' || CAST(coalesce(clicks, 0) AS VARCHAR) || chr(10) ||
  '  Conversiones (del anuncio): ' || {_fmt2('coalesce(conv_d, 0)')} || chr(10) ||
  '  Costo: $' || {_fmt2('coalesce(cost_d, 0)')} || chr(10) ||
  '  CTR (Click-Through Rate): ' ||
     {_fmt2("CASE WHEN coalesce(impressions, 0) = 0 THEN 0 ELSE 100 * CAST(coalesce(clicks, 0) AS DECIMAL(38,10)) / impressions END")} || '%' || chr(10) ||
  '  Tasa de conversión (basada en conversiones): ' ||
     {_fmt2("CASE WHEN coalesce(clicks, 0) = 0 THEN 0 ELSE 100 * coalesce(conv_d, 0) / clicks END")} || '%'
"""

CAMPAIGN_REPORT_TEXT_SQL = f"""
WITH t AS (
  SELECT id, name, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
         sum(CAST(conversions AS DECIMAL(18,6))) AS conv_d, sum(CAST(cost AS DECIMAL(18,6))) AS cost_d
  FROM campaign_rows GROUP BY id, name
)
SELECT id, name, {_REPORT} AS report FROM t
"""

_ROWS = f"""
WITH r AS (
  SELECT {COLS}, {_ratio('cost', 'clicks')} AS cpc, {_ratio('conversions', 'clicks')} AS conversion_rate
  FROM (
    SELECT id, name, coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
           coalesce(conversions, 0) AS conversions, coalesce(cost, 0) AS cost, date, {DIMS}
    FROM (SELECT DISTINCT * FROM campaign_rows)
  )
)
"""

ROW_LEVEL_ANALYTICS_SQL = _ROWS + "SELECT * FROM r"

ROW_ANOMALIES_SQL = _ROWS + """
SELECT r.* FROM r, (SELECT avg(cpc) AS mean_cpc FROM r) m
WHERE r.cpc > 3 * m.mean_cpc OR r.conversion_rate > 1
"""

ROLLING_ANALYSIS_BACKFILL_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2025-11-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
), f AS (
  SELECT id, name, coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
         coalesce(conversions, 0) AS conversions, coalesce(cost, 0) AS cost, date, {DIMS}
  FROM (SELECT DISTINCT * FROM campaign_rows WHERE date >= DATE '2025-10-02')
), tot AS (
  SELECT as_of, {KEYS}, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
         sum(CAST(conversions AS DECIMAL(18,6))) AS conversions, sum(CAST(cost AS DECIMAL(18,6))) AS cost
  FROM days JOIN f ON f.date >= days.as_of - INTERVAL 30 DAY
  GROUP BY ALL
), pub AS (
  SELECT as_of, conversions,
         {_exact_r2('10000 * CAST(clicks AS HUGEINT)', 'impressions')} AS ctr,
         {_exact_r2('CAST(conversions * 1000000 AS HUGEINT)', '100 * CAST(clicks AS HUGEINT)')} AS conversion_rate,
         {_exact_r2('CAST(cost * 1000000 AS HUGEINT)', '10000 * CAST(clicks AS HUGEINT)')} AS cpc
  FROM tot
), means AS (SELECT as_of, avg(cpc) AS mean_cpc, avg(ctr) AS mean_ctr FROM pub GROUP BY as_of),
counts AS (
  SELECT pub.as_of, count(*) AS segments,
         count(*) FILTER (WHERE cpc > 3 * mean_cpc OR ctr > 3 * mean_ctr OR conversion_rate > 100) AS anomalies
  FROM pub JOIN means USING (as_of) GROUP BY pub.as_of
)
SELECT days.as_of, coalesce(segments, 0) AS segments, coalesce(anomalies, 0) AS anomalies
FROM days LEFT JOIN counts USING (as_of)
"""

DIMENSION_SPELLING_VARIANTS_SQL = f"""
WITH long AS (
  {' UNION ALL '.join(f"SELECT '{d}' AS dimension, {d} AS value FROM campaign_rows" for d in DIMS.split(', '))}
), counts AS (
  SELECT dimension, value, lower(trim(value)) AS normalized, count(*) AS rows
  FROM long WHERE value IS NOT NULL GROUP BY dimension, value
)
SELECT dimension, normalized, value, rows FROM counts
WHERE (dimension, normalized) IN (SELECT dimension, normalized FROM counts GROUP BY ALL HAVING count(*) > 1)
"""

CAMPAIGN_NAME_VARIANTS_SQL = """
WITH counts AS (SELECT id, name, count(*) AS rows FROM campaign_rows GROUP BY id, name)
SELECT * FROM counts WHERE id IN (SELECT id FROM counts GROUP BY id HAVING count(*) > 1)
"""

WAREHOUSE_QUERY_TOTALS_SQL = _TOTALS.format(keys="id, name", where=f"WHERE date >= {WINDOW_START}")

WAREHOUSE_TABLE_ROUNDTRIP_SQL = "SELECT * FROM campaign_rows"


def _published_at(window_start: str) -> str:
    return f"""
  SELECT {KEYS},
         {_exact_r2('10000 * CAST(clicks AS HUGEINT)', 'impressions')} AS ctr,
         {_exact_r2('CAST(conversions * 1000000 AS HUGEINT)', '100 * CAST(clicks AS HUGEINT)')} AS conversion_rate,
         {_exact_r2('CAST(cost * 1000000 AS HUGEINT)', '10000 * CAST(clicks AS HUGEINT)')} AS cpc
  FROM (
    SELECT {KEYS}, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
           sum(CAST(conversions AS DECIMAL(18,6))) AS conversions, sum(CAST(cost AS DECIMAL(18,6))) AS cost
    FROM (
      SELECT id, name, coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
             coalesce(conversions, 0) AS conversions, coalesce(cost, 0) AS cost, {DIMS}
      FROM (SELECT DISTINCT * FROM campaign_rows WHERE date >= {window_start})
    ) GROUP BY ALL
  )
"""


SEGMENT_WEEK_OVER_WEEK_SQL = f"""
WITH b AS ({_published_at("DATE '2025-11-24'")}), a AS ({_published_at(WINDOW_START)})
SELECT {', '.join(f'coalesce(a.{k}, b.{k}) AS {k}' for k in KEYS.split(', '))},
       b.ctr AS ctr_before, a.ctr AS ctr_after, b.conversion_rate AS conversion_rate_before,
       a.conversion_rate AS conversion_rate_after, b.cpc AS cpc_before, a.cpc AS cpc_after,
       a.ctr - b.ctr AS ctr_change, a.conversion_rate - b.conversion_rate AS conversion_rate_change,
       a.cpc - b.cpc AS cpc_change
FROM b FULL OUTER JOIN a ON {' AND '.join(f'b.{k} IS NOT DISTINCT FROM a.{k}' for k in KEYS.split(', '))}
"""
