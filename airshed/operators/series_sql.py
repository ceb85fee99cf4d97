"""The unbroken daily series in SQL."""

from .refresh_sql import FINAL_TABLE

GAP_FREE_SERIES = f"""
WITH final_table AS ({FINAL_TABLE}),
measured_days AS (SELECT cbsa_code, date, aqi FROM final_table WHERE cbsa_code IS NOT NULL AND date IS NOT NULL AND aqi IS NOT NULL),
spans AS (SELECT cbsa_code, min(date) AS a, max(date) AS b FROM measured_days GROUP BY cbsa_code),
days AS (SELECT cbsa_code, unnest(generate_series(a::TIMESTAMP, b::TIMESTAMP, INTERVAL 1 DAY))::DATE AS date FROM spans),
around AS (
  SELECT d.cbsa_code, d.date, m.aqi,
         last_value(m.date IGNORE NULLS) OVER before AS d0, last_value(m.aqi IGNORE NULLS) OVER before AS v0,
         first_value(m.date IGNORE NULLS) OVER after AS d1, first_value(m.aqi IGNORE NULLS) OVER after AS v1
  FROM days d LEFT JOIN measured_days m USING (cbsa_code, date)
  WINDOW before AS (PARTITION BY d.cbsa_code ORDER BY d.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         after AS (PARTITION BY d.cbsa_code ORDER BY d.date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT cbsa_code, date, CASE WHEN aqi IS NOT NULL THEN aqi::DOUBLE ELSE v0 + (v1 - v0) * (date - d0) / (d1 - d0)::DOUBLE END AS aqi,
       aqi IS NOT NULL AS measured, CASE WHEN aqi IS NOT NULL THEN 0 ELSE (d1 - d0 - 1)::INTEGER END AS gap_days
FROM around
"""
