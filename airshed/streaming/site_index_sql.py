"""The daily index from single sites' readings in SQL."""

STREAMING_SITE_INDEX = """
WITH last_delivered AS (
  SELECT * FROM aqi_site_readings
  QUALIFY row_number() OVER (PARTITION BY cbsa_code, site_id, date, lower(trim(parameter)) ORDER BY reading_id DESC) = 1),
counting AS (SELECT * FROM last_delivered WHERE aqi IS NOT NULL),
sites AS (SELECT cbsa_code, date, count(DISTINCT site_id)::INTEGER AS sites_reporting FROM counting GROUP BY ALL)
SELECT c.cbsa_code, c.date, c.aqi, c.parameter AS defining_parameter, c.site_id AS defining_site, s.sites_reporting
FROM counting c JOIN sites s USING (cbsa_code, date)
QUALIFY row_number() OVER (PARTITION BY c.cbsa_code, c.date ORDER BY c.aqi DESC, c.reading_id) = 1
"""
