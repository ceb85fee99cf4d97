"""The map of yearly means in SQL."""

from .refresh_sql import FINAL_CTES

POLLUTION_MAP = f"""
WITH {FINAL_CTES},
means AS (
  SELECT cbsa_code, year(date)::INTEGER AS year, avg(aqi) AS mean FROM final
  WHERE cbsa_code IS NOT NULL AND date IS NOT NULL AND aqi IS NOT NULL GROUP BY ALL),
points AS (
  SELECT y::INTEGER AS lat, x::INTEGER AS lng FROM generate_series(-90, 90) AS a(y), generate_series(-180, 179) AS b(x)),
near AS (
  SELECT a.cbsa_code, p.lat, p.lng, 2 * 3958.76 * asin(sqrt(least(1, sin(radians(p.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(p.lat)) * sin(radians(p.lng - a.lng) / 2) ** 2))) AS d
  FROM areas a JOIN points p ON p.lat BETWEEN a.lat - 2 AND a.lat + 2
  WHERE a.lat BETWEEN -90 AND 90 AND a.lng BETWEEN -180 AND 180)
SELECT year, lat, lng, count(*) AS n_areas, sum(mean / greatest(d, 1) ** 2) / sum(1 / greatest(d, 1) ** 2) AS avg_aqi
FROM near JOIN means USING (cbsa_code) WHERE d <= 100 GROUP BY ALL
"""
