"""DuckDB statements that state the results of the build queries, used to test them.

Each constant computes one query from the input tables registered as views
under their own names.  The shared pieces are common table expressions.
"""

# The cutover and the area dimension, shared by most statements.
BUILD_CTES = """
hist_kept AS (
  SELECT * FROM aqi_history WHERE date <= DATE '2022-05-31'
),
areas AS (
  SELECT cbsa_code,
         arg_min_null(city_ascii, line_no) AS city_ascii,
         arg_min_null(state_id, line_no) AS state_id,
         arg_min_null(state_name, line_no) AS state_name,
         arg_min_null(lat, line_no) AS lat,
         arg_min_null(lng, line_no) AS lng,
         arg_min_null(population, line_no) AS population,
         arg_min_null(density, line_no) AS density,
         arg_min_null(timezone, line_no) AS timezone
  FROM hist_kept GROUP BY cbsa_code
),
annual_kept AS (
  SELECT * FROM aqi_annual
  WHERE NOT coalesce(source_year = 2022 AND date < DATE '2022-06-01', false)
),
annual_located AS (
  SELECT a.line_no, a.source_year, a.cbsa_code, a.date, a.aqi, a.category, a.defining_parameter,
         a.sites_reporting, d.city_ascii, d.state_id, d.state_name, d.lat, d.lng, d.population,
         d.density, d.timezone
  FROM annual_kept a LEFT JOIN areas d ON a.cbsa_code IS NOT DISTINCT FROM d.cbsa_code
),
spliced AS (
  SELECT 0 AS src, 0 AS yr, line_no, cbsa_code, date, aqi, category, defining_parameter, sites_reporting,
         city_ascii, state_id, state_name, lat, lng, population, density, timezone
  FROM hist_kept
  UNION ALL
  SELECT 1, source_year, line_no, cbsa_code, date, aqi, category, defining_parameter, sites_reporting,
         city_ascii, state_id, state_name, lat, lng, population, density, timezone
  FROM annual_located
),
base AS (
  SELECT CAST(row_number() OVER (ORDER BY src, yr, line_no) - 1 AS BIGINT) AS row_id,
         cbsa_code, date, aqi, category, defining_parameter, sites_reporting,
         city_ascii, state_id, state_name, lat, lng, population, density, timezone
  FROM spliced
)
"""

OBSERVATION_COLUMNS_SQL = (
    "cbsa_code, date, aqi, category, defining_parameter, sites_reporting, "
    "city_ascii, state_id, state_name, lat, lng, population, density, timezone"
)

HISTORY_WINDOW = f"""
SELECT line_no, {OBSERVATION_COLUMNS_SQL} FROM aqi_history WHERE date <= DATE '2022-05-31'
"""

ANNUAL_STACK = """
SELECT line_no, source_year, cbsa_code, date, aqi, category, defining_parameter, sites_reporting
FROM aqi_annual WHERE NOT coalesce(source_year = 2022 AND date < DATE '2022-06-01', false)
"""

AREA_DIMENSION = f"WITH {BUILD_CTES} SELECT * FROM areas"

ANNUAL_WITH_LOCATION = f"WITH {BUILD_CTES} SELECT * FROM annual_located"

BASE_TABLE = f"WITH {BUILD_CTES} SELECT * FROM base"

BASE_UNIQUE_KEYS = f"""
WITH {BUILD_CTES}
SELECT row_id, {OBSERVATION_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY cbsa_code, date ORDER BY row_id DESC) AS rn FROM base
) WHERE rn = 1
"""

DUPLICATE_KEYS = f"""
WITH {BUILD_CTES}
SELECT cbsa_code, date, count(*)::BIGINT AS n_rows, max(row_id)::BIGINT AS kept_row_id,
       count(DISTINCT aqi)::BIGINT AS n_aqi
FROM base GROUP BY cbsa_code, date HAVING count(*) >= 2
"""

CUTOVER_DROPPED_ROWS = """
SELECT 'history' AS source, line_no, cbsa_code, date,
       CASE WHEN date IS NULL THEN 'null_date' ELSE 'after_cutover' END AS rule
FROM aqi_history WHERE date IS NULL OR date > DATE '2022-05-31'
UNION ALL
SELECT 'annual', line_no, cbsa_code, date, 'before_cutover'
FROM aqi_annual WHERE source_year = 2022 AND date < DATE '2022-06-01'
"""

ANNUAL_OVERLAP_KEYS = """
WITH h AS (
  SELECT cbsa_code, date, count(*)::BIGINT AS n_history FROM aqi_history
  WHERE cbsa_code IS NOT NULL AND date IS NOT NULL GROUP BY ALL
), a AS (
  SELECT cbsa_code, date, count(*)::BIGINT AS n_annual FROM aqi_annual
  WHERE source_year = 2022 AND cbsa_code IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT h.cbsa_code, h.date, n_history, n_annual,
       CASE WHEN h.date <= DATE '2022-05-31' THEN 'history' ELSE 'annual' END AS side
FROM h JOIN a ON h.cbsa_code = a.cbsa_code AND h.date = a.date
"""

ANNUAL_FILE_REPORT = """
WITH expected(source_year) AS (VALUES (2022), (2023), (2024), (2025)),
counts AS (SELECT source_year, count(*) AS n FROM aqi_annual GROUP BY source_year)
SELECT e.source_year::INTEGER AS source_year, coalesce(c.n, 0)::BIGINT AS n_rows,
       coalesce(c.n, 0) > 0 AS present
FROM expected e LEFT JOIN counts c USING (source_year)
UNION ALL
SELECT NULL::INTEGER, sum(n)::BIGINT, NULL::BOOLEAN FROM counts
WHERE source_year NOT IN (2022, 2023, 2024, 2025) OR source_year IS NULL
HAVING count(*) > 0
"""

AREA_DIMENSION_CONFLICTS = f"""
WITH {BUILD_CTES},
variants AS (
  SELECT cbsa_code, count(*)::BIGINT AS n_rows,
         count(DISTINCT (city_ascii, state_id, state_name, lat, lng, population, density, timezone))::BIGINT
           AS n_variants
  FROM hist_kept WHERE cbsa_code IS NOT NULL GROUP BY cbsa_code
)
SELECT v.cbsa_code, v.n_rows, v.n_variants,
       (d.city_ascii IS NULL OR d.state_id IS NULL OR d.state_name IS NULL OR d.lat IS NULL
        OR d.lng IS NULL OR d.population IS NULL OR d.density IS NULL OR d.timezone IS NULL) AS first_has_null
FROM variants v JOIN areas d ON v.cbsa_code = d.cbsa_code
WHERE v.n_variants >= 2
"""

NAMESAKE_CITIES = f"""
WITH {BUILD_CTES}
SELECT city_ascii AS city, count(*)::BIGINT AS n_areas, list_sort(list(cbsa_code)) AS codes
FROM areas WHERE cbsa_code IS NOT NULL AND city_ascii IS NOT NULL
GROUP BY city_ascii HAVING count(*) >= 2
"""

UNMATCHED_ANNUAL_AREAS = f"""
WITH {BUILD_CTES}
SELECT cbsa_code, count(*)::BIGINT AS n_rows, min(date) AS first_date, max(date) AS last_date,
       arg_min_null(cbsa_name, (source_year, line_no)) AS cbsa_name
FROM annual_kept
WHERE cbsa_code NOT IN (SELECT cbsa_code FROM areas WHERE cbsa_code IS NOT NULL)
GROUP BY cbsa_code
"""

ANNUAL_VS_HISTORY_AGREEMENT = """
WITH h AS (
  SELECT cbsa_code, date, arg_max_null(aqi, line_no) AS h_aqi FROM aqi_history
  WHERE cbsa_code IS NOT NULL AND date IS NOT NULL GROUP BY ALL
), a AS (
  SELECT cbsa_code, date, arg_max_null(aqi, line_no) AS a_aqi FROM aqi_annual
  WHERE source_year = 2022 AND cbsa_code IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT h.cbsa_code, count(*)::BIGINT AS n_days,
       count(*) FILTER (WHERE h_aqi IS NOT DISTINCT FROM a_aqi)::BIGINT AS n_agree,
       avg(abs(h_aqi - a_aqi))::DOUBLE AS mean_abs_diff,
       (count(*) FILTER (WHERE h_aqi IS NOT DISTINCT FROM a_aqi))::DOUBLE / count(*) AS agree_share
FROM h JOIN a ON h.cbsa_code = a.cbsa_code AND h.date = a.date
GROUP BY h.cbsa_code
"""
