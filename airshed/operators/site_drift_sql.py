"""The drift of monitoring sites in SQL."""

SITE_DRIFT = """
WITH counting AS (
  SELECT cbsa_code, site_id, date, lower(trim(parameter)) AS parameter, arg_max_null(aqi, reading_id) AS aqi
  FROM aqi_site_readings GROUP BY ALL HAVING arg_max_null(aqi, reading_id) IS NOT NULL),
offsets AS (
  SELECT a.cbsa_code, a.site_id, a.date, a.parameter, any_value(a.aqi) - median(b.aqi) AS distance
  FROM counting a JOIN counting b ON a.cbsa_code = b.cbsa_code AND a.date = b.date
    AND a.parameter IS NOT DISTINCT FROM b.parameter AND a.site_id <> b.site_id
  GROUP BY ALL),
years AS (
  SELECT cbsa_code, site_id, parameter, year(date)::INTEGER AS year, count(*) AS n_days, median(distance) AS median_offset
  FROM offsets GROUP BY ALL)
SELECT *, median_offset - lag(median_offset) OVER (PARTITION BY cbsa_code, site_id, parameter ORDER BY year) AS change FROM years
"""
