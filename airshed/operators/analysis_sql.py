"""DuckDB statements that state the results of the analysis queries, used to test them.

Each statement starts from the final table of ``refresh_sql.FINAL_CTES``.
"""

from .refresh_sql import FINAL_CTES

NULL_PROFILE = f"""
WITH {FINAL_CTES},
counts AS (
  SELECT * FROM (UNPIVOT (
    SELECT count(*) FILTER (WHERE row_id IS NULL) AS row_id,
           count(*) FILTER (WHERE cbsa_code IS NULL) AS cbsa_code,
           count(*) FILTER (WHERE date IS NULL) AS date,
           count(*) FILTER (WHERE aqi IS NULL) AS aqi,
           count(*) FILTER (WHERE category IS NULL) AS category,
           count(*) FILTER (WHERE defining_parameter IS NULL) AS defining_parameter,
           count(*) FILTER (WHERE sites_reporting IS NULL) AS sites_reporting,
           count(*) FILTER (WHERE city_ascii IS NULL) AS city_ascii,
           count(*) FILTER (WHERE state_id IS NULL) AS state_id,
           count(*) FILTER (WHERE state_name IS NULL) AS state_name,
           count(*) FILTER (WHERE lat IS NULL) AS lat,
           count(*) FILTER (WHERE lng IS NULL) AS lng,
           count(*) FILTER (WHERE population IS NULL) AS population,
           count(*) FILTER (WHERE density IS NULL) AS density,
           count(*) FILTER (WHERE timezone IS NULL) AS timezone
    FROM final
  ) ON COLUMNS(*) INTO NAME column_name VALUE n_null)
)
SELECT column_name, n_null::BIGINT AS n_null FROM counts WHERE n_null > 0
"""

AQI_SUMMARY = f"""
WITH {FINAL_CTES}
SELECT count(aqi)::BIGINT AS n, avg(aqi)::DOUBLE AS mean, stddev_samp(aqi)::DOUBLE AS std, min(aqi) AS min,
       quantile_cont(aqi, 0.25)::DOUBLE AS q1, quantile_cont(aqi, 0.5)::DOUBLE AS median,
       quantile_cont(aqi, 0.75)::DOUBLE AS q3, max(aqi) AS max
FROM final HAVING count(aqi) > 0
"""

AQI_QUANTILES = f"""
WITH {FINAL_CTES}
SELECT quantile_cont(aqi, 0.5)::DOUBLE AS median, quantile_cont(aqi, 0.999)::DOUBLE AS p999
FROM final HAVING count(aqi) > 0
"""

CALENDAR_COLUMNS = f"""
WITH {FINAL_CTES}
SELECT row_id, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
       (year(date) - year(date) % 10)::INTEGER AS decade,
       (year(date) - year(date) % 10)::VARCHAR || 's' AS decade_label
FROM final
"""

YEARLY_TREND = f"""
WITH {FINAL_CTES}
SELECT year(date)::INTEGER AS year, avg(aqi)::DOUBLE AS avg_aqi FROM final WHERE date IS NOT NULL GROUP BY 1
"""

SEASONAL_PATTERN = f"""
WITH {FINAL_CTES},
m AS (SELECT month(date)::INTEGER AS month, avg(aqi)::DOUBLE AS avg_aqi FROM final WHERE date IS NOT NULL GROUP BY 1)
SELECT month, ['J','F','M','A','M','J','J','A','S','O','N','D'][month] AS label, avg_aqi,
       (SELECT count(*) FROM m) = 12 AS complete
FROM m
"""

AQI_HISTOGRAM = f"""
WITH {FINAL_CTES},
bins AS (SELECT range::INTEGER AS bin FROM range(100)),
counts AS (
  SELECT least(floor(aqi * 100 / 300), 99)::INTEGER AS bin, count(*) AS n
  FROM final WHERE aqi BETWEEN 0 AND 300 GROUP BY 1
)
SELECT b.bin, (3 * b.bin)::DOUBLE AS lo, (3 * b.bin + 3)::DOUBLE AS hi, coalesce(c.n, 0)::BIGINT AS n,
       CASE b.bin WHEN 16 THEN 'Good' WHEN 33 THEN 'Moderate' WHEN 50 THEN 'Unhealthy' END AS mark
FROM bins b LEFT JOIN counts c USING (bin)
"""

DECADE_CTES = FINAL_CTES + """,
dec AS (
  SELECT row_id, (year(date) - year(date) % 10)::VARCHAR || 's' AS decade_label, aqi
  FROM final WHERE date IS NOT NULL AND aqi IS NOT NULL
),
q AS (
  SELECT decade_label, count(*)::BIGINT AS n, quantile_cont(aqi, 0.25)::DOUBLE AS q1,
         quantile_cont(aqi, 0.5)::DOUBLE AS median, quantile_cont(aqi, 0.75)::DOUBLE AS q3
  FROM dec GROUP BY decade_label
),
box AS (
  SELECT q.decade_label, q.n, q.q1, q.median, q.q3,
         least(q.q1, (SELECT min(aqi) FROM dec d WHERE d.decade_label = q.decade_label
                      AND d.aqi >= q.q1 - 1.5 * (q.q3 - q.q1)))::DOUBLE AS whisker_lo,
         greatest(q.q3, (SELECT max(aqi) FROM dec d WHERE d.decade_label = q.decade_label
                         AND d.aqi <= q.q3 + 1.5 * (q.q3 - q.q1)))::DOUBLE AS whisker_hi
  FROM q
)
"""

DECADE_BOX_STATS = f"WITH {DECADE_CTES} SELECT * FROM box"

DECADE_OUTLIERS = f"""
WITH {DECADE_CTES}
SELECT d.row_id, d.decade_label, d.aqi FROM dec d JOIN box b USING (decade_label)
WHERE d.aqi < b.whisker_lo OR d.aqi > b.whisker_hi
"""

POPULATION_POINTS = f"""
WITH {FINAL_CTES}
SELECT row_id, population, CASE WHEN population > 0 THEN log10(population) END AS log_population, aqi,
       year(date)::INTEGER AS year
FROM final WHERE population IS NOT NULL AND aqi IS NOT NULL
"""

PROFILE_CTES = FINAL_CTES + """,
city_profiles AS (
  SELECT city_ascii AS city, avg(aqi)::DOUBLE AS avg_aqi, max(aqi) AS max_aqi,
         arg_min(population, row_id) AS population, arg_min(density, row_id) AS density,
         arg_min(lat, row_id) AS lat, arg_min(lng, row_id) AS lng
  FROM final WHERE city_ascii IS NOT NULL GROUP BY city_ascii
)
"""

CITY_PROFILES = f"WITH {PROFILE_CTES} SELECT * FROM city_profiles"

CITY_PROFILES_BY_STATE = f"""
WITH {FINAL_CTES}
SELECT city_ascii AS city, state_id, avg(aqi)::DOUBLE AS avg_aqi, max(aqi) AS max_aqi,
       arg_min(population, row_id) AS population, arg_min(density, row_id) AS density,
       arg_min(lat, row_id) AS lat, arg_min(lng, row_id) AS lng
FROM final WHERE city_ascii IS NOT NULL AND state_id IS NOT NULL GROUP BY city_ascii, state_id
"""

AREA_PROFILES = f"""
WITH {FINAL_CTES}
SELECT cbsa_code, arg_min(city_ascii, row_id) AS city, avg(aqi)::DOUBLE AS avg_aqi, max(aqi) AS max_aqi,
       arg_min(population, row_id) AS population, arg_min(density, row_id) AS density,
       arg_min(lat, row_id) AS lat, arg_min(lng, row_id) AS lng
FROM final WHERE cbsa_code IS NOT NULL GROUP BY cbsa_code
"""

SCALED_CITY_FEATURES = f"""
WITH {PROFILE_CTES},
raw AS (
  SELECT city, coalesce(avg_aqi, 0)::DOUBLE AS a, coalesce(max_aqi, 0)::DOUBLE AS m,
         coalesce(population, 0)::DOUBLE AS p, coalesce(density, 0)::DOUBLE AS d
  FROM city_profiles
),
s AS (
  SELECT avg(a) AS ma, stddev_pop(a) AS sa, avg(m) AS mm, stddev_pop(m) AS sm,
         avg(p) AS mp, stddev_pop(p) AS sp, avg(d) AS md, stddev_pop(d) AS sd FROM raw
)
SELECT city,
       CASE WHEN sa = 0 THEN 0.0 ELSE (a - ma) / sa END AS z_avg_aqi,
       CASE WHEN sm = 0 THEN 0.0 ELSE (m - mm) / sm END AS z_max_aqi,
       CASE WHEN sp = 0 THEN 0.0 ELSE (p - mp) / sp END AS z_population,
       CASE WHEN sd = 0 THEN 0.0 ELSE (d - md) / sd END AS z_density
FROM raw, s
"""

CLUSTER_GATE = f"""
WITH {PROFILE_CTES}
SELECT count(*)::BIGINT AS n_cities, count(*) >= 4 AS clustered FROM city_profiles
"""

CATEGORY_CONSISTENCY = f"""
WITH {FINAL_CTES},
banded AS (
  SELECT row_id, cbsa_code, date, aqi, category,
         CASE WHEN aqi >= 301 THEN 'Hazardous' WHEN aqi >= 201 THEN 'Very Unhealthy'
              WHEN aqi >= 151 THEN 'Unhealthy' WHEN aqi >= 101 THEN 'Unhealthy for Sensitive Groups'
              WHEN aqi >= 51 THEN 'Moderate' WHEN aqi >= 0 THEN 'Good' END AS expected_category
  FROM final WHERE aqi IS NOT NULL AND category IS NOT NULL
)
SELECT * FROM banded
WHERE expected_category IS NULL OR lower(trim(category)) <> lower(expected_category)
"""

AREA_DECADE_TREND = f"""
WITH {FINAL_CTES}
SELECT cbsa_code, (year(date) - year(date) % 10)::VARCHAR || 's' AS decade_label,
       count(*)::BIGINT AS n_rows, count(aqi)::BIGINT AS n_aqi, avg(aqi)::DOUBLE AS avg_aqi
FROM final WHERE cbsa_code IS NOT NULL AND date IS NOT NULL GROUP BY ALL
"""

SEASONAL_PATTERN_BY_AREA = f"""
WITH {FINAL_CTES},
m AS (
  SELECT cbsa_code, month(date)::INTEGER AS month, count(*)::BIGINT AS n_rows,
         count(aqi)::BIGINT AS n_aqi, avg(aqi)::DOUBLE AS avg_aqi
  FROM final WHERE cbsa_code IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
)
SELECT cbsa_code, month, ['J','F','M','A','M','J','J','A','S','O','N','D'][month] AS label,
       n_rows, n_aqi, avg_aqi, count(*) OVER (PARTITION BY cbsa_code) = 12 AS complete
FROM m
"""

CATEGORY_DAYS_BY_YEAR = f"""
WITH {FINAL_CTES},
b AS (
  SELECT year(date)::INTEGER AS year,
         CASE WHEN aqi >= 301 THEN 301 WHEN aqi >= 201 THEN 201 WHEN aqi >= 151 THEN 151
              WHEN aqi >= 101 THEN 101 WHEN aqi >= 51 THEN 51 WHEN aqi >= 0 THEN 0 END AS band_floor,
         count(*)::BIGINT AS n_days
  FROM final WHERE date IS NOT NULL AND aqi IS NOT NULL GROUP BY 1, 2
)
SELECT year,
       CASE band_floor WHEN 0 THEN 'Good' WHEN 51 THEN 'Moderate' WHEN 101 THEN 'Unhealthy for Sensitive Groups'
            WHEN 151 THEN 'Unhealthy' WHEN 201 THEN 'Very Unhealthy' WHEN 301 THEN 'Hazardous' END AS band,
       band_floor, n_days, n_days::DOUBLE / sum(n_days) OVER (PARTITION BY year) AS share
FROM b
"""

WORST_DAYS_BY_YEAR = f"""
WITH {FINAL_CTES},
r AS (
  SELECT year(date)::INTEGER AS year, rank() OVER (PARTITION BY year(date) ORDER BY aqi DESC)::INTEGER AS rank,
         cbsa_code, date, aqi, category, defining_parameter
  FROM final WHERE date IS NOT NULL AND aqi IS NOT NULL
)
SELECT * FROM r WHERE rank <= 10
"""

AREA_YEARLY_CHANGE = f"""
WITH {FINAL_CTES},
y AS (
  SELECT cbsa_code, year(date)::INTEGER AS year, count(*)::BIGINT AS n_days, avg(aqi)::DOUBLE AS avg_aqi
  FROM final WHERE cbsa_code IS NOT NULL AND date IS NOT NULL AND aqi IS NOT NULL GROUP BY 1, 2
),
s AS (
  SELECT *, lag(year) OVER (PARTITION BY cbsa_code ORDER BY year) AS previous_year,
         lag(avg_aqi) OVER (PARTITION BY cbsa_code ORDER BY year) AS previous_avg_aqi
  FROM y
)
SELECT cbsa_code, year, n_days, avg_aqi, previous_year, previous_avg_aqi, avg_aqi - previous_avg_aqi AS change FROM s
"""

SOURCE_CATEGORY_DRIFT = f"""
WITH {FINAL_CTES},
labelled AS (
  SELECT 'history' AS source, aqi, category FROM hist_kept
  UNION ALL SELECT 'extract_' || source_year::VARCHAR, aqi, category FROM annual_kept
  UNION ALL SELECT 'live', aqi, category FROM live
),
banded AS (
  SELECT source, category,
         CASE WHEN aqi >= 301 THEN 'Hazardous' WHEN aqi >= 201 THEN 'Very Unhealthy'
              WHEN aqi >= 151 THEN 'Unhealthy' WHEN aqi >= 101 THEN 'Unhealthy for Sensitive Groups'
              WHEN aqi >= 51 THEN 'Moderate' WHEN aqi >= 0 THEN 'Good' END AS expected_category
  FROM labelled WHERE aqi IS NOT NULL AND category IS NOT NULL
)
SELECT source, count(*)::BIGINT AS n_labelled,
       count(*) FILTER (WHERE expected_category IS NULL
                        OR lower(trim(category)) <> lower(expected_category))::BIGINT AS n_mismatch,
       (count(*) FILTER (WHERE expected_category IS NULL
                         OR lower(trim(category)) <> lower(expected_category)))::DOUBLE / count(*) AS mismatch_share
FROM banded GROUP BY source
"""

AREA_DATA_GAPS = f"""
WITH {FINAL_CTES},
steps AS (
  SELECT cbsa_code, date, lag(date) OVER (PARTITION BY cbsa_code ORDER BY date) AS prev
  FROM final WHERE cbsa_code IS NOT NULL AND date IS NOT NULL
)
SELECT cbsa_code, (prev + 1)::DATE AS gap_start, (date - 1)::DATE AS gap_end,
       (date - prev - 1)::INTEGER AS n_days
FROM steps WHERE date - prev > 1
"""

POLLUTANT_MIX = f"""
WITH {FINAL_CTES},
per_param AS (
  SELECT cbsa_code, year(date)::INTEGER AS year, defining_parameter, count(*)::BIGINT AS n_days
  FROM final WHERE cbsa_code IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT cbsa_code, year, defining_parameter, n_days,
       n_days / sum(n_days) OVER (PARTITION BY cbsa_code, year) AS share
FROM per_param
"""

EXCEEDANCE_DAYS = f"""
WITH {FINAL_CTES}
SELECT cbsa_code, year(date)::INTEGER AS year,
       count(*) FILTER (WHERE aqi >= 101)::BIGINT AS n_exceed, count(aqi)::BIGINT AS n_days,
       count(*) FILTER (WHERE aqi IS NULL)::BIGINT AS n_missing, max(aqi) AS max_aqi
FROM final WHERE cbsa_code IS NOT NULL AND date IS NOT NULL GROUP BY ALL
"""

AREA_RANK_BY_YEAR = f"""
WITH {FINAL_CTES},
per_area AS (
  SELECT year(date)::INTEGER AS year, cbsa_code, count(aqi)::BIGINT AS n_days, avg(aqi)::DOUBLE AS avg_aqi
  FROM final WHERE cbsa_code IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT year, cbsa_code, n_days, avg_aqi, n_days >= 183 AS eligible,
  CASE WHEN n_days >= 183 THEN rank() OVER (PARTITION BY year, n_days >= 183 ORDER BY avg_aqi DESC) END::INTEGER AS rank
FROM per_area
"""

CATEGORY_TRANSITION_DAYS = f"""
WITH {FINAL_CTES},
labelled AS (
  SELECT cbsa_code, date, category, lower(trim(category)) AS label FROM final
  WHERE cbsa_code IS NOT NULL AND date IS NOT NULL AND category IS NOT NULL
),
steps AS (
  SELECT cbsa_code, date, category, label,
         lag(date) OVER w AS previous_date, lag(category) OVER w AS previous_category,
         lag(label) OVER w AS previous_label
  FROM labelled WINDOW w AS (PARTITION BY cbsa_code ORDER BY date)
)
SELECT cbsa_code, date, previous_date, previous_category, category FROM steps
WHERE previous_label IS NOT NULL AND label <> previous_label
"""

SITE_COVERAGE_TREND = f"""
WITH {FINAL_CTES}
SELECT cbsa_code, year(date)::INTEGER AS year, count(sites_reporting)::BIGINT AS n_days,
       avg(sites_reporting)::DOUBLE AS avg_sites, min(sites_reporting) AS min_sites, max(sites_reporting) AS max_sites
FROM final WHERE cbsa_code IS NOT NULL AND date IS NOT NULL GROUP BY ALL
"""
