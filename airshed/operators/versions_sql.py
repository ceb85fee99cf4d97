"""The versions of every area's day in SQL."""

from .answers_sql import OUTCOME_SQL
from .refresh_sql import FINAL_CTES

READING_VERSIONS = f"""
WITH {FINAL_CTES},
answers AS (SELECT *, {OUTCOME_SQL} AS outcome FROM considered),
events AS (
  SELECT cbsa_code, date, row_id, NULL::TIMESTAMP AS fetched_at, NULL::BIGINT AS request_id, 'base' AS kind,
         {{'aqi': aqi, 'category': category, 'defining_parameter': defining_parameter, 'sites_reporting': sites_reporting}} AS given
  FROM base
  UNION ALL
  SELECT cbsa_code, date, NULL, fetched_at, request_id, CASE WHEN outcome = 'accepted' THEN 'live' ELSE 'refused' END,
         CASE WHEN outcome = 'accepted' THEN {{'aqi': json_extract(body, '$[0].AQI')::INTEGER,
           'category': json_extract_string(body, '$[0].Category.Name'),
           'defining_parameter': json_extract_string(body, '$[0].ParameterName'), 'sites_reporting': 1}} END
  FROM answers),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY cbsa_code, date ORDER BY row_id NULLS LAST, fetched_at, request_id) AS n,
         max(row_id) OVER (PARTITION BY cbsa_code, date) AS last_row
  FROM events),
standing AS (
  SELECT o.cbsa_code, o.date, o.n, o.row_id, o.request_id,
         CASE WHEN o.kind <> 'refused' THEN o.kind WHEN o.last_row IS NOT NULL THEN 'base' ELSE 'none' END AS source,
         CASE WHEN o.kind = 'refused' THEN b.given ELSE o.given END AS shown
  FROM ordered o LEFT JOIN events b ON b.row_id = o.last_row),
flat AS (SELECT * EXCLUDE (shown), shown.aqi AS aqi, shown.category AS category, shown.defining_parameter AS defining_parameter,
                shown.sites_reporting AS sites_reporting FROM standing),
compared AS (
  SELECT *, hash(source, aqi, category, defining_parameter, sites_reporting) AS h,
         lag(hash(source, aqi, category, defining_parameter, sites_reporting)) OVER (PARTITION BY cbsa_code, date ORDER BY n) AS before
  FROM flat)
SELECT cbsa_code, date, (row_number() OVER day)::INTEGER AS version, source, aqi, category, defining_parameter, sites_reporting,
       row_id, request_id, lead(n) OVER day IS NULL AS current
FROM compared WHERE CASE WHEN before IS NULL THEN source <> 'none' ELSE h <> before END
WINDOW day AS (PARTITION BY cbsa_code, date ORDER BY n)
"""
