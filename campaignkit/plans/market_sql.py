"""Reference SQL (DuckDB dialect) for the queries on markets."""

from campaignkit.plans.campaign_sql import DIMS, FILLED
from campaignkit.plans.message_sql import CAMPAIGN_RECORDS

_TEXTS = ["name", *DIMS.split(", ")]
_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _usual(column: str) -> str:
    value = f"trim({column}, {_SPACE})"
    return f"""{column}_usual AS (
  SELECT lower(spelling) AS folded, arg_min(spelling, struct_pack(n := -n, s := encode(spelling))) AS usual
  FROM (SELECT {value} AS spelling, count(*) AS n FROM campaign_rows WHERE {column} IS NOT NULL GROUP BY 1) GROUP BY 1)"""


CAMPAIGN_FACTS_STANDARDIZED_SQL = f"""
WITH {", ".join(map(_usual, _TEXTS))}
SELECT id, name_usual.usual AS name, impressions, clicks, conversions, cost, date, {", ".join(f"{c}_usual.usual AS {c}" for c in _TEXTS[1:])}
FROM campaign_rows {" ".join(f"LEFT JOIN {c}_usual ON lower(trim({c}, {_SPACE})) = {c}_usual.folded" for c in _TEXTS)}
"""

CAMPAIGN_COST_SPIKES_SQL = """
WITH daily AS (
  SELECT id, date, sum(CAST(coalesce(cost, 0) AS DECIMAL(18,6))) AS cost
  FROM (SELECT DISTINCT * FROM campaign_rows WHERE date IS NOT NULL) GROUP BY id, date
), compared AS (
  SELECT d.id, d.date, d.cost, sum(e.cost) AS earlier, count(*) AS days
  FROM daily d JOIN daily e ON d.id = e.id AND e.date BETWEEN d.date - 30 AND d.date - 1 GROUP BY ALL
)
SELECT id, date, CAST(cost AS DOUBLE) AS cost, CAST(earlier AS DOUBLE) / days AS mean_cost FROM compared WHERE earlier > 0 AND cost * days > 3 * earlier
"""

CAMPAIGN_TOTALS_RESTATEMENT_SQL = CAMPAIGN_RECORDS + """
, dated AS (
  SELECT date, CAST(broker_time AS DATE) AS known_on, coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
         CAST(coalesce(conversions, 0) AS DECIMAL(18,6)) AS conversions, CAST(coalesce(cost, 0) AS DECIMAL(18,6)) AS cost
  FROM rec WHERE date IS NOT NULL
), days AS (SELECT date, known_on, count(*) AS new_records FROM dated GROUP BY ALL),
finals AS (SELECT date, CAST(sum(cost) AS DOUBLE) AS final FROM dated GROUP BY date)
SELECT d.date, d.known_on, new_records, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(conversions) AS DOUBLE) AS conversions, CAST(sum(cost) AS DOUBLE) AS cost,
       coalesce(CAST(sum(cost) AS DOUBLE) / nullif(any_value(final), 0), 0) AS cost_share
FROM days d JOIN finals USING (date) JOIN dated a ON a.date = d.date AND a.known_on <= d.known_on GROUP BY d.date, d.known_on, new_records
"""

KEYWORD_COMPETITION_SQL = f"""
WITH own AS (
  SELECT country, keyword, id, sum(clicks) AS clicks, sum(CAST(cost AS DECIMAL(18,6))) AS cost
  FROM ({FILLED}) WHERE country IS NOT NULL AND keyword IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT country, keyword, count(*) AS campaigns, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(cost) AS DOUBLE) AS cost FROM own GROUP BY ALL
), best AS (
  SELECT country, keyword, id, CAST(cost AS DOUBLE) / clicks AS ratio FROM own a
  WHERE clicks > 0 AND NOT EXISTS (
    SELECT 1 FROM own b WHERE b.country = a.country AND b.keyword = a.keyword AND b.clicks > 0
    AND (b.cost * a.clicks < a.cost * b.clicks OR b.cost * a.clicks = a.cost * b.clicks AND b.id < a.id))
)
SELECT country, keyword, campaigns, clicks, cost, coalesce(cost / nullif(clicks, 0), 0) AS cpc, id AS cheapest_id, ratio AS cheapest_cpc
FROM pairs LEFT JOIN best USING (country, keyword) WHERE campaigns > 1
"""

SEARCH_PHRASE_PERFORMANCE_SQL = f"""
WITH cut AS (
  SELECT *, list_filter(regexp_split_to_array(lower(keyword), '[ \\t\\n\\x0b\\f\\r]+'), lambda w: w <> '') AS w FROM ({FILLED}) WHERE keyword IS NOT NULL
), phrases AS (
  SELECT *, unnest(list_distinct(w || list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]))) AS phrase FROM cut
)
SELECT phrase, CASE WHEN contains(phrase, ' ') THEN 2 ELSE 1 END AS words, count(DISTINCT id) AS campaigns,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(CAST(conversions AS DECIMAL(18,6))) AS DOUBLE) AS conversions, CAST(sum(CAST(cost AS DECIMAL(18,6))) AS DOUBLE) AS cost,
       coalesce(100 * CAST(sum(CAST(conversions AS DECIMAL(18,6))) AS DOUBLE) / nullif(sum(clicks), 0), 0) AS conversion_rate,
       coalesce(CAST(sum(CAST(cost AS DECIMAL(18,6))) AS DOUBLE) / nullif(sum(clicks), 0), 0) AS cpc
FROM phrases GROUP BY phrase
"""
