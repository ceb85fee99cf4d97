"""The audit of defining sites in SQL."""

DEFINING_SITE_AUDIT = """
WITH counting AS (
  SELECT cbsa_code, site_id, date, lower(trim(parameter)) AS parameter, arg_max_null(aqi, reading_id) AS aqi
  FROM aqi_site_readings GROUP BY ALL HAVING arg_max_null(aqi, reading_id) IS NOT NULL),
topped AS (SELECT *, max(aqi) OVER (PARTITION BY cbsa_code, date) AS top FROM counting),
sites AS (
  SELECT cbsa_code, site_id, date, any_value(top) AS top, bool_or(aqi = top) AS defines,
         list(parameter) FILTER (aqi = top) AS parameters
  FROM topped GROUP BY ALL),
delivered AS (
  SELECT cbsa_code, date, arg_max_null(aqi, line_no) AS given,
         lower(trim(arg_max_null(defining_parameter, line_no))) AS given_parameter
  FROM aqi_history GROUP BY ALL)
SELECT cbsa_code, site_id, count(*) AS days_measured, count_if(defines)::BIGINT AS days_defining,
       count_if(defines AND given IS NOT NULL)::BIGINT AS days_compared,
       count_if(defines AND given = top)::BIGINT AS index_agrees,
       count_if(defines AND given IS NOT NULL AND list_contains(parameters, given_parameter))::BIGINT AS parameter_agrees
FROM sites LEFT JOIN delivered USING (cbsa_code, date) GROUP BY ALL
"""
