"""Reference SQL (DuckDB dialect) for the visit queries.

The CSV lines are parsed in SQL the same way the Spark parser does: the header
line of each file names the columns, a data line is accepted when its field
count matches, its user_id is an integer and every non-empty value is valid.
"""

_INT = "'^[+-]?[0-9]+$'"
_DEC = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'"
_DATE = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"


def _field(name: str) -> str:
    return (f"nullif(CASE WHEN coalesce(list_position(header, '{name}'), 0) > 0 "
            f"THEN fields[list_position(header, '{name}')] END, '')")


PARSED = f"""
WITH l AS (
  SELECT file_name, modified, line_number, line, regexp_replace(line, '\\r$', '') AS text FROM visit_csv_lines
), h AS (
  SELECT file_name, list_transform(string_split(text, ','), lambda x: trim(x)) AS header FROM l WHERE line_number = 1
), d AS (
  SELECT file_name, modified, line_number, line, list_transform(string_split(text, ','), lambda x: trim(x)) AS fields
  FROM l WHERE line_number > 1 AND text <> ''
), raw AS (
  SELECT d.*, h.header,
         {_field('user_id')} AS u, {_field('visit_date')} AS vd, {_field('page_views')} AS pv,
         {_field('bounce_rate')} AS br, {_field('session_duration')} AS sd
  FROM d LEFT JOIN h USING (file_name)
), typed AS (
  SELECT file_name, modified, line_number, line, header, fields, u, vd, pv, br, sd,
         CASE WHEN regexp_full_match(u, {_INT}) THEN TRY_CAST(u AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(vd, {_DATE}) THEN TRY_CAST(vd AS DATE) END AS visit_date,
         CASE WHEN regexp_full_match(pv, {_INT}) THEN TRY_CAST(pv AS INTEGER) END AS page_views,
         CASE WHEN regexp_full_match(br, {_DEC}) THEN TRY_CAST(br AS DOUBLE) END AS bounce_rate,
         CASE WHEN regexp_full_match(sd, {_INT}) THEN TRY_CAST(sd AS INTEGER) END AS session_duration
  FROM raw
), parsed AS (
  SELECT *, coalesce(len(fields) = len(header), false) AND user_id IS NOT NULL
            AND (vd IS NULL OR visit_date IS NOT NULL) AND (pv IS NULL OR page_views IS NOT NULL)
            AND (br IS NULL OR bounce_rate IS NOT NULL) AND (sd IS NULL OR session_duration IS NOT NULL) AS accepted
  FROM typed
), latest AS (
  SELECT user_id, arg_max(struct_pack(visit_date, page_views, bounce_rate, session_duration, file_name, line_number),
                          struct_pack(modified, file_name, line_number)) AS last, count(*) AS lines
  FROM parsed WHERE accepted GROUP BY user_id
)
"""

VISIT_CSV_SCAN_SQL = PARSED + """
SELECT file_name, line_number, user_id, visit_date, page_views, bounce_rate, session_duration
FROM parsed WHERE accepted
"""

VISIT_LINE_REJECTS_SQL = PARSED + "SELECT file_name, line_number, line FROM parsed WHERE NOT accepted"

VISIT_LATEST_PER_USER_SQL = PARSED + """
SELECT user_id, last.visit_date, last.page_views, last.bounce_rate, last.session_duration,
       last.file_name, last.line_number
FROM latest
"""

VISIT_CSV_UPSERT_SQL = PARSED + """
SELECT * FROM user_interactions WHERE user_id NOT IN (SELECT user_id FROM latest)
UNION ALL
SELECT user_id, last.visit_date, last.page_views, last.bounce_rate, last.session_duration FROM latest
"""

VISIT_UPSERT_CHANGES_SQL = PARSED + """
SELECT coalesce(t.user_id, l.user_id) AS user_id,
       CASE WHEN l.user_id IS NULL THEN 'unchanged' WHEN t.user_id IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
       CAST(coalesce(l.lines, 0) AS BIGINT) AS lines
FROM user_interactions t FULL OUTER JOIN latest l ON t.user_id = l.user_id
"""

VISIT_SUMMARY_BY_DATE_SQL = """
SELECT visit_date, count(*) AS users, avg(page_views) AS avg_page_views,
       CAST(sum(CAST(bounce_rate AS DECIMAL(20,6))) AS DOUBLE) / count(bounce_rate) AS avg_bounce_rate,
       avg(session_duration) AS avg_session_duration
FROM user_interactions GROUP BY visit_date
"""

VISIT_CSV_EXPORT_SQL = """
SELECT user_id,
       concat_ws(',', CAST(user_id AS VARCHAR), coalesce(strftime(visit_date, '%Y-%m-%d'), ''),
                 coalesce(CAST(page_views AS VARCHAR), ''),
                 coalesce(CAST(CAST(round(CAST(CAST(bounce_rate AS VARCHAR) AS DECIMAL(38,18)), 2) AS DECIMAL(38,2)) AS VARCHAR), ''),
                 coalesce(CAST(session_duration AS VARCHAR), '')) AS line
FROM user_interactions
"""
