"""The seasonal trend test in SQL."""

from .refresh_sql import FINAL_TABLE

AREA_TREND_TEST = f"""
WITH final_table AS ({FINAL_TABLE}),
monthly AS (
  SELECT cbsa_code, year(date) AS y, month(date) AS m, avg(aqi) AS value
  FROM final_table WHERE cbsa_code IS NOT NULL AND date IS NOT NULL AND aqi IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT a.cbsa_code, sign(b.value - a.value) AS up, (b.value - a.value) / (b.y - a.y) AS slope
  FROM monthly a JOIN monthly b ON a.cbsa_code = b.cbsa_code AND a.m = b.m AND a.y < b.y),
compared AS (
  SELECT cbsa_code, count(*) AS n_pairs, sum(up)::BIGINT AS s, median(slope) AS slope FROM pairs GROUP BY cbsa_code),
spread AS (
  SELECT cbsa_code, sum(n)::BIGINT AS n_values, sum(n * (n - 1) * (2 * n + 5)) / 18 AS v
  FROM (SELECT cbsa_code, m, count(*) AS n FROM monthly GROUP BY ALL) GROUP BY cbsa_code),
tested AS (
  SELECT *, CASE WHEN s > 0 THEN (s - 1) / sqrt(v) WHEN s < 0 THEN (s + 1) / sqrt(v) ELSE 0 END AS z
  FROM compared JOIN spread USING (cbsa_code))
SELECT cbsa_code, n_values, n_pairs, s, slope, z,
       CASE WHEN z > 1.96 THEN 'worse' WHEN z < -1.96 THEN 'better' ELSE 'none' END AS trend
FROM tested
"""
