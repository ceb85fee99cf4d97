"""Person-days by year and state in SQL."""

from .refresh_sql import FINAL_TABLE

POPULATION_EXPOSURE = f"""
WITH final_table AS ({FINAL_TABLE}),
areas_known AS (
  SELECT cbsa_code, arg_min(population, row_id) FILTER (population IS NOT NULL) AS people,
         arg_min(state_id, row_id) FILTER (state_id IS NOT NULL) AS state_id
  FROM final_table WHERE cbsa_code IS NOT NULL GROUP BY cbsa_code),
days AS (
  SELECT year(f.date)::INTEGER AS year, a.state_id, a.cbsa_code, a.people, f.aqi
  FROM final_table f JOIN areas_known a USING (cbsa_code)
  WHERE f.date IS NOT NULL AND f.aqi IS NOT NULL AND isfinite(a.people) AND a.people > 0),
counted AS (SELECT * FROM days WHERE state_id IS NOT NULL UNION ALL SELECT * REPLACE (NULL AS state_id) FROM days)
SELECT year, state_id, count(DISTINCT cbsa_code) AS n_areas, sum(people) AS person_days, sum(people * aqi) / sum(people) AS avg_aqi,
       coalesce(sum(people) FILTER (aqi > 50), 0) AS over_50, coalesce(sum(people) FILTER (aqi > 100), 0) AS over_100,
       coalesce(sum(people) FILTER (aqi > 150), 0) AS over_150
FROM counted GROUP BY year, state_id
"""
