"""DuckDB statements that state the results of the live-answer queries, used to test them."""

from .consolidate_sql import BUILD_CTES

# How one stored answer is judged, from its status, body and error.
OUTCOME_SQL = """
CASE
  WHEN error IS NOT NULL OR status IS NULL OR status >= 400 THEN 'request_failed'
  WHEN body IS NULL OR NOT json_valid(body) THEN 'unparsable'
  WHEN json_type(body) <> 'ARRAY' THEN 'unparsable'
  WHEN json_array_length(body) = 0 THEN 'no_data'
  WHEN coalesce(json_type(body, '$[0].AQI') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'unparsable'
  WHEN json_extract(body, '$[0].AQI')::BIGINT = -1 THEN 'no_data'
  WHEN json_extract_string(body, '$[0].ParameterName') IS NULL
    OR coalesce(json_type(body, '$[0].Category') <> 'OBJECT', true)
    OR json_extract_string(body, '$[0].Category.Name') IS NULL THEN 'unparsable'
  ELSE 'accepted'
END
"""

LATEST_CTES = """
latest_all AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cbsa_code, date ORDER BY fetched_at DESC, request_id DESC) AS rn,
           count(*) OVER (PARTITION BY cbsa_code, date) AS n_answers
    FROM aqi_responses
  ) WHERE rn = 1
)
"""

# Considered answers: known areas, days of the live window; then the latest per key, judged.
LIVE_CTES = BUILD_CTES + f""",
considered AS (
  SELECT * FROM aqi_responses
  WHERE date BETWEEN DATE '2025-11-01' AND DATE '2025-12-11'
    AND cbsa_code IN (SELECT cbsa_code FROM areas WHERE cbsa_code IS NOT NULL)
),
judged AS (
  SELECT *, {OUTCOME_SQL} AS outcome FROM (
    SELECT *, row_number() OVER (PARTITION BY cbsa_code, date ORDER BY fetched_at DESC, request_id DESC) AS rn,
           count(*) OVER (PARTITION BY cbsa_code, date) AS n_answers
    FROM considered
  ) WHERE rn = 1
),
live AS (
  SELECT j.cbsa_code, j.date,
         json_extract(j.body, '$[0].AQI')::INTEGER AS aqi,
         json_extract_string(j.body, '$[0].Category.Name') AS category,
         json_extract_string(j.body, '$[0].ParameterName') AS defining_parameter,
         1 AS sites_reporting,
         d.city_ascii, d.state_id, d.state_name, d.lat, d.lng, d.population, d.density, d.timezone
  FROM judged j JOIN areas d ON j.cbsa_code = d.cbsa_code
  WHERE j.outcome = 'accepted'
),
grid AS (
  SELECT cbsa_code, CAST(d AS DATE) AS date, lat AS latitude, lng AS longitude,
         strftime(CAST(d AS DATE), '%Y-%m-%d') || 'T00-0000' AS request_date
  FROM areas, generate_series(TIMESTAMP '2025-11-01', TIMESTAMP '2025-12-11', INTERVAL 1 DAY) AS g(d)
  WHERE cbsa_code IS NOT NULL
)
"""

LATEST_ANSWERS = f"""
WITH {LATEST_CTES}
SELECT cbsa_code, date, request_id, status, body, error, timezone('UTC', fetched_at) AS fetched_at,
       n_answers::BIGINT AS n_answers
FROM latest_all
"""

FIRST_READINGS_CTES = LATEST_CTES + """,
readable AS (
  SELECT * FROM latest_all
  WHERE error IS NULL AND status < 400 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
),
first_readings AS (
  SELECT cbsa_code, date, request_id,
         json_array_length(body)::INTEGER AS n_readings,
         CASE WHEN json_type(body, '$[0].AQI') IN ('BIGINT', 'UBIGINT')
              THEN json_extract(body, '$[0].AQI')::INTEGER END AS first_aqi,
         json_extract_string(body, '$[0].ParameterName') AS first_parameter,
         CASE WHEN json_type(body, '$[0].Category') = 'OBJECT'
              THEN json_extract_string(body, '$[0].Category.Name') END AS first_category,
         (SELECT max(CASE WHEN json_type(e, '$.AQI') IN ('BIGINT', 'UBIGINT')
                          THEN json_extract(e, '$.AQI')::INTEGER END)
            FILTER (WHERE json_extract(e, '$.AQI')::VARCHAR <> '-1')
          FROM unnest(json_extract(body, '$[*]')) AS u(e)) AS max_aqi
  FROM readable
)
"""

FIRST_READINGS = f"""
WITH {FIRST_READINGS_CTES}
SELECT *, (n_readings > 0 AND first_aqi IS NOT NULL AND first_aqi <> -1) AS first_valid
FROM first_readings
"""

IGNORED_READINGS = f"""
WITH {FIRST_READINGS_CTES},
fr AS (SELECT *, (n_readings > 0 AND first_aqi IS NOT NULL AND first_aqi <> -1) AS first_valid FROM first_readings)
SELECT cbsa_code, date, request_id, first_aqi, max_aqi,
       CASE WHEN first_valid THEN 'higher_later' ELSE 'first_invalid' END AS reason
FROM fr
WHERE max_aqi IS NOT NULL AND (first_aqi IS NULL OR first_aqi = -1 OR max_aqi > first_aqi)
"""

RESPONSE_REJECTS = f"""
WITH {LIVE_CTES}
SELECT cbsa_code, date, request_id, outcome AS reason FROM judged
WHERE outcome IN ('request_failed', 'unparsable')
"""

LIVE_OBSERVATIONS = f"WITH {LIVE_CTES} SELECT * FROM live"

RESPONSE_OUTCOMES = f"""
WITH {LIVE_CTES},
names(outcome, pos) AS (VALUES ('superseded', 0), ('accepted', 1), ('no_data', 2), ('request_failed', 3),
                               ('unparsable', 4)),
counted AS (
  SELECT 'superseded' AS outcome, sum(n_answers - 1) AS n FROM judged
  UNION ALL SELECT outcome, count(*) FROM judged GROUP BY outcome
)
SELECT names.outcome, coalesce(sum(counted.n), 0)::BIGINT AS n
FROM names LEFT JOIN counted USING (outcome) GROUP BY names.outcome
"""

REQUEST_GRID = f"WITH {LIVE_CTES} SELECT * FROM grid"

PENDING_REQUESTS = f"""
WITH {LIVE_CTES}
SELECT * FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM aqi_responses r WHERE r.cbsa_code = g.cbsa_code AND r.date = g.date)
"""

REFRESH_COVERAGE = f"""
WITH {LIVE_CTES}
SELECT a.cbsa_code,
       count(*) FILTER (WHERE j.outcome = 'accepted')::BIGINT AS accepted,
       count(*) FILTER (WHERE j.outcome = 'no_data')::BIGINT AS no_data,
       count(*) FILTER (WHERE j.outcome IN ('request_failed', 'unparsable'))::BIGINT AS rejected,
       (41 - count(j.outcome))::BIGINT AS missing
FROM (SELECT DISTINCT cbsa_code FROM grid) a LEFT JOIN judged j ON a.cbsa_code = j.cbsa_code
GROUP BY a.cbsa_code
"""

UNKNOWN_SCOPE_CODES = f"""
WITH {BUILD_CTES}
SELECT cbsa_code, count(*)::BIGINT AS n_requests FROM refresh_scope
WHERE cbsa_code NOT IN (SELECT cbsa_code FROM areas WHERE cbsa_code IS NOT NULL)
GROUP BY cbsa_code
"""

SCOPED_REQUEST_GRID = f"""
WITH {LIVE_CTES}
SELECT * FROM grid WHERE cbsa_code IN (SELECT cbsa_code FROM refresh_scope)
"""
