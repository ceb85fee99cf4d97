"""Every job with a DuckDB statement of its result gives the statement's rows, on clean and odd tables."""

import pytest

from airshed.operators import analysis_sql, answers_sql, consolidate_sql, refresh_sql
from airshed.plans import jobs
from airshed.streaming import answers_sql as streaming_sql

from .oracle import assert_same, duck

CASES = {
    "history_window": (jobs.history_window, consolidate_sql.HISTORY_WINDOW),
    "annual_stack": (jobs.annual_stack, consolidate_sql.ANNUAL_STACK),
    "annual_file_report": (jobs.annual_file_report, consolidate_sql.ANNUAL_FILE_REPORT),
    "area_dimension": (jobs.area_dimension, consolidate_sql.AREA_DIMENSION),
    "annual_with_location": (jobs.annual_with_location, consolidate_sql.ANNUAL_WITH_LOCATION),
    "base_table": (jobs.base_table, consolidate_sql.BASE_TABLE),
    "base_unique_keys": (jobs.base_unique_keys, consolidate_sql.BASE_UNIQUE_KEYS),
    "duplicate_keys": (jobs.duplicate_keys, consolidate_sql.DUPLICATE_KEYS),
    "cutover_dropped_rows": (jobs.cutover_dropped_rows, consolidate_sql.CUTOVER_DROPPED_ROWS),
    "annual_overlap_keys": (jobs.annual_overlap_keys, consolidate_sql.ANNUAL_OVERLAP_KEYS),
    "area_dimension_conflicts": (jobs.area_dimension_conflicts, consolidate_sql.AREA_DIMENSION_CONFLICTS),
    "namesake_cities": (jobs.namesake_cities, consolidate_sql.NAMESAKE_CITIES),
    "unmatched_annual_areas": (jobs.unmatched_annual_areas, consolidate_sql.UNMATCHED_ANNUAL_AREAS),
    "annual_vs_history_agreement": (jobs.annual_vs_history_agreement, consolidate_sql.ANNUAL_VS_HISTORY_AGREEMENT),
    "latest_answers": (jobs.latest_answers, answers_sql.LATEST_ANSWERS),
    "first_readings": (jobs.first_readings, answers_sql.FIRST_READINGS),
    "ignored_readings": (jobs.ignored_readings, answers_sql.IGNORED_READINGS),
    "response_rejects": (jobs.response_rejects, answers_sql.RESPONSE_REJECTS),
    "live_observations": (jobs.live_observations, answers_sql.LIVE_OBSERVATIONS),
    "response_outcomes": (jobs.response_outcomes, answers_sql.RESPONSE_OUTCOMES),
    "request_grid": (jobs.request_grid, answers_sql.REQUEST_GRID),
    "scoped_request_grid": (jobs.scoped_request_grid, answers_sql.SCOPED_REQUEST_GRID),
    "unknown_scope_codes": (jobs.unknown_scope_codes, answers_sql.UNKNOWN_SCOPE_CODES),
    "pending_requests": (jobs.pending_requests, answers_sql.PENDING_REQUESTS),
    "refresh_coverage": (jobs.refresh_coverage, answers_sql.REFRESH_COVERAGE),
    "final_table": (jobs.final_table, refresh_sql.FINAL_TABLE),
    "scoped_refresh": (jobs.scoped_refresh, refresh_sql.SCOPED_REFRESH),
    "load_summary": (jobs.load_summary, refresh_sql.LOAD_SUMMARY),
    "refresh_changes": (jobs.refresh_changes, refresh_sql.REFRESH_CHANGES),
    "null_profile": (jobs.null_profile, analysis_sql.NULL_PROFILE),
    "aqi_summary": (jobs.aqi_summary, analysis_sql.AQI_SUMMARY),
    "aqi_quantiles": (jobs.aqi_quantiles, analysis_sql.AQI_QUANTILES),
    "calendar_columns": (jobs.calendar_columns, analysis_sql.CALENDAR_COLUMNS),
    "yearly_trend": (jobs.yearly_trend, analysis_sql.YEARLY_TREND),
    "seasonal_pattern": (jobs.seasonal_pattern, analysis_sql.SEASONAL_PATTERN),
    "aqi_histogram": (jobs.aqi_histogram, analysis_sql.AQI_HISTOGRAM),
    "decade_box_stats": (jobs.decade_box_stats, analysis_sql.DECADE_BOX_STATS),
    "decade_outliers": (jobs.decade_outliers, analysis_sql.DECADE_OUTLIERS),
    "population_points": (jobs.population_points, analysis_sql.POPULATION_POINTS),
    "category_consistency": (jobs.category_consistency, analysis_sql.CATEGORY_CONSISTENCY),
    "area_decade_trend": (jobs.area_decade_trend, analysis_sql.AREA_DECADE_TREND),
    "seasonal_pattern_by_area": (jobs.seasonal_pattern_by_area, analysis_sql.SEASONAL_PATTERN_BY_AREA),
    "category_days_by_year": (jobs.category_days_by_year, analysis_sql.CATEGORY_DAYS_BY_YEAR),
    "worst_days_by_year": (jobs.worst_days_by_year, analysis_sql.WORST_DAYS_BY_YEAR),
    "area_yearly_change": (jobs.area_yearly_change, analysis_sql.AREA_YEARLY_CHANGE),
    "source_category_drift": (jobs.source_category_drift, analysis_sql.SOURCE_CATEGORY_DRIFT),
    "live_vs_extract_overlap": (jobs.live_vs_extract_overlap, refresh_sql.LIVE_VS_EXTRACT_OVERLAP),
    "area_data_gaps": (jobs.area_data_gaps, analysis_sql.AREA_DATA_GAPS),
    "pollutant_mix": (jobs.pollutant_mix, analysis_sql.POLLUTANT_MIX),
    "exceedance_days": (jobs.exceedance_days, analysis_sql.EXCEEDANCE_DAYS),
    "area_rank_by_year": (jobs.area_rank_by_year, analysis_sql.AREA_RANK_BY_YEAR),
    "category_transition_days": (jobs.category_transition_days, analysis_sql.CATEGORY_TRANSITION_DAYS),
    "site_coverage_trend": (jobs.site_coverage_trend, analysis_sql.SITE_COVERAGE_TREND),
    "city_profiles": (jobs.city_profiles, analysis_sql.CITY_PROFILES),
    "city_profiles_by_state": (jobs.city_profiles_by_state, analysis_sql.CITY_PROFILES_BY_STATE),
    "area_profiles": (jobs.area_profiles, analysis_sql.AREA_PROFILES),
    "scaled_city_features": (jobs.scaled_city_features, analysis_sql.SCALED_CITY_FEATURES),
    "cluster_gate": (jobs.cluster_gate, analysis_sql.CLUSTER_GATE),
    "snapshot_roundtrip": (jobs.snapshot_roundtrip, refresh_sql.FINAL_TABLE),
    "streaming_latest_answers": (jobs.streaming_latest_answers, streaming_sql.STREAMING_LATEST_ANSWERS),
    "streaming_rejects": (jobs.streaming_rejects, streaming_sql.STREAMING_REJECTS),
    "streaming_refresh": (jobs.streaming_refresh, streaming_sql.STREAMING_REFRESH),
    "streaming_load_summary": (jobs.streaming_load_summary, streaming_sql.STREAMING_LOAD_SUMMARY),
    "streaming_outcomes": (jobs.streaming_outcomes, streaming_sql.STREAMING_OUTCOMES),
}

ODD_SKIP = {
    # The odd tables list refresh codes the area dimension lacks, so a scoped
    # refresh must fail there (tested separately).
    "scoped_refresh", "scoped_request_grid",
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_smallest_scale(spark, smallest, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, smallest), duck(smallest), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd, name):
    fn, sql = CASES[name]
    con = duck(odd)
    if name in ODD_SKIP:
        unknown = con.sql(answers_sql.UNKNOWN_SCOPE_CODES).fetchall()
        if unknown:
            with pytest.raises(ValueError, match=str(unknown[0][0])):
                fn(spark, odd).collect()
            return
    assert_same(fn(spark, odd), con, sql)
