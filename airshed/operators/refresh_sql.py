"""DuckDB statements that state the results of the refresh queries, used to test them."""

from .answers_sql import LIVE_CTES
from .consolidate_sql import OBSERVATION_COLUMNS_SQL

# The upsert: live rows rank above every base row; the last-loaded row per key wins.
FINAL_CTES = LIVE_CTES + f""",
ranked AS (
  SELECT src, yr, line_no, {OBSERVATION_COLUMNS_SQL} FROM spliced
  UNION ALL
  SELECT 2, 0, 0, {OBSERVATION_COLUMNS_SQL} FROM live
),
final_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cbsa_code, date ORDER BY src DESC, yr DESC, line_no DESC) AS rn
    FROM ranked
  ) WHERE rn = 1
),
final AS (
  SELECT CAST(row_number() OVER (ORDER BY cbsa_code ASC NULLS LAST, date ASC NULLS LAST) - 1 AS BIGINT) AS row_id,
         {OBSERVATION_COLUMNS_SQL}
  FROM final_rows
)
"""

FINAL_TABLE = f"WITH {FINAL_CTES} SELECT * FROM final"

LOAD_SUMMARY = f"""
WITH {FINAL_CTES}
SELECT (SELECT count(*) FROM spliced)::BIGINT AS base_rows,
       (SELECT count(*) FROM final)::BIGINT AS final_rows,
       (SELECT count(*) FROM live)::BIGINT AS live_rows,
       (SELECT max(date) FROM final) AS latest_date
"""

REFRESH_CHANGES = f"""
WITH {FINAL_CTES},
touched AS (
  SELECT cbsa_code, date, count(*) AS base_rows, arg_max_null(aqi, row_id) AS old_aqi
  FROM base GROUP BY cbsa_code, date
)
SELECT l.cbsa_code, l.date,
       CASE WHEN t.base_rows IS NULL THEN 'added' ELSE 'replaced' END AS change,
       coalesce(t.base_rows, 0)::BIGINT AS base_rows, t.old_aqi, l.aqi AS new_aqi
FROM live l LEFT JOIN touched t ON l.cbsa_code = t.cbsa_code AND l.date = t.date
"""

SCOPED_REFRESH = FINAL_TABLE.replace(
    "WHERE j.outcome = 'accepted'",
    "WHERE j.outcome = 'accepted' AND j.cbsa_code IN (SELECT cbsa_code FROM refresh_scope)",
)

LIVE_VS_EXTRACT_OVERLAP = f"""
WITH {FINAL_CTES},
touched AS (
  SELECT cbsa_code, date, count(*)::BIGINT AS n_extract_rows,
         arg_max_null(aqi, (source_year, line_no)) AS extract_aqi, max(source_year) AS last_source_year
  FROM annual_kept WHERE (cbsa_code, date) IN (SELECT (cbsa_code, date) FROM live)
  GROUP BY cbsa_code, date
)
SELECT t.cbsa_code, t.date, t.n_extract_rows, t.last_source_year, t.extract_aqi, l.aqi AS live_aqi,
       l.aqi - t.extract_aqi AS aqi_change
FROM touched t JOIN live l ON t.cbsa_code = l.cbsa_code AND t.date = l.date
"""
