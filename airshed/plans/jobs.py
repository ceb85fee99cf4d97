"""One function per job: each takes a session and the folder of input tables.

The folder holds ``aqi_history``, ``aqi_annual``, ``aqi_responses`` and
``refresh_scope`` as Parquet tables.  Each function returns a lazy DataFrame
of its result; only size checks of small sides run eagerly.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analysis as an
from ..operators import answers as ans
from ..operators import clustering as cl
from ..operators import consolidate as con
from ..operators import episodes, exposure, forecast, series, site_audit, trend_test, versions
from ..operators import pollution_map as maps
from ..operators import refresh as ref
from ..operators import site_drift as drift
from ..operators.common import bounded_broadcast
from ..schema import OBSERVATION_COLUMNS
from ..session import checkpoint_dir, fresh_folder
from ..sources import tables
from ..streaming import alerts
from ..streaming import answers as st
from ..streaming import site_index
from . import publishing, reports
from .pipeline import Pipeline


# Build ---------------------------------------------------------------------

def history_window(spark: SparkSession, folder: str) -> DataFrame:
    """History rows up to the cutover, with their line numbers."""
    p = Pipeline(spark, folder)
    return p.history_kept.select("line_no", *OBSERVATION_COLUMNS)


def annual_stack(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly extracts kept by the cutover, measurement columns only."""
    p = Pipeline(spark, folder)
    tables.warn_missing_years(p.annual, p.settings.cutover.expected_years)
    return con.annual_stack(p.annual, p.settings.cutover)


def annual_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per expected extract year, and the rows of unexpected years."""
    p = Pipeline(spark, folder)
    return con.annual_file_report(p.annual, p.settings.cutover)


def area_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One attribute row per area from its first history row."""
    return Pipeline(spark, folder).areas


def annual_with_location(spark: SparkSession, folder: str) -> DataFrame:
    """Kept extract rows with the attributes of their area."""
    return Pipeline(spark, folder).annual_located


def base_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish history and extracts, spliced at the cutover and numbered in load order, and the area dimension."""
    return publishing.publish_base(Pipeline(spark, folder), publishing.stable_name(spark, folder))


def base_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The base table with one row per area and day, the last-loaded one."""
    return con.base_unique_keys(Pipeline(spark, folder).base)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Area-day keys the base table holds more than once."""
    return con.duplicate_keys(Pipeline(spark, folder).base)


def cutover_dropped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Input rows the cutover removes, with the rule that removed each."""
    p = Pipeline(spark, folder)
    return con.cutover_dropped_rows(p.history, p.annual, p.settings.cutover)


def annual_overlap_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Area-day keys in both the history and the first extract file."""
    p = Pipeline(spark, folder)
    return con.annual_overlap_keys(p.history, p.annual, p.settings.cutover)


def area_dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Areas whose history rows disagree on their attributes."""
    p = Pipeline(spark, folder)
    return con.area_dimension_conflicts(p.history_kept, p.areas)


def namesake_cities(spark: SparkSession, folder: str) -> DataFrame:
    """City names held by several areas."""
    return con.namesake_cities(Pipeline(spark, folder).areas)


def unmatched_annual_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Extract areas that the area dimension does not know."""
    p = Pipeline(spark, folder)
    return con.unmatched_annual_areas(p.annual, p.areas, p.settings.cutover)


# Live answers ----------------------------------------------------------------

def latest_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The counting answer per area and day, with how many answers there were."""
    return ans.latest_answers(Pipeline(spark, folder).responses)


def first_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The first reading of each readable counting answer and the highest valid one."""
    return ans.first_readings(ans.latest_answers(Pipeline(spark, folder).responses))


def ignored_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Answers where the first-reading rule passes over a higher valid reading."""
    return ans.ignored_readings(first_readings(spark, folder))


def response_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Counting answers rejected because the request failed or the body is unreadable."""
    return ans.response_rejects(Pipeline(spark, folder).judged)


def live_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted counting answers as observation rows."""
    return Pipeline(spark, folder).live


def response_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of considered answers by outcome."""
    return ans.response_outcomes(Pipeline(spark, folder).considered)


def request_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every known area paired with every day of the live window."""
    return Pipeline(spark, folder).grid


def scoped_request_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The request grid for the areas an operator listed."""
    p = Pipeline(spark, folder)
    return ans.scoped_request_grid(p.areas, p.refresh_scope, p.settings.live)


def unknown_scope_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Listed refresh codes the area dimension lacks."""
    p = Pipeline(spark, folder)
    return ans.unknown_scope_codes(p.refresh_scope, p.areas)


def pending_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Grid cells with no stored answer."""
    p = Pipeline(spark, folder)
    return ans.pending_requests(p.grid, p.responses)


def refresh_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per area, the accepted, empty, rejected and unanswered days of the window."""
    p = Pipeline(spark, folder)
    return ans.refresh_coverage(p.grid, p.judged, p.settings.live)


# Refresh -------------------------------------------------------------------

def final_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the base table refreshed with the live answers, numbered by area and date, and the rejected answers."""
    return publishing.publish_refreshed(Pipeline(spark, folder), publishing.stable_name(spark, folder))


def scoped_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the refresh limited to the listed areas; other areas keep their base rows."""
    p = Pipeline(spark, folder)
    listed = ans.require_known_scope(p.refresh_scope, p.areas)
    live = p.live.join(bounded_broadcast(listed), "cbsa_code", "left_semi")
    rows = reports.materialise(ref.upsert_in_order(p.spliced, live), _output_folder(spark, folder, "scoped"), "refreshed")
    return publishing.publish_refreshed(p, publishing.stable_name(spark, folder) + "-scoped", rows)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Base, final and accepted live row counts and the latest date."""
    p = Pipeline(spark, folder)
    return ref.load_summary(p.spliced, p.final_rows, p.live)


def refresh_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each area and day the refresh replaced or added."""
    p = Pipeline(spark, folder)
    return ref.refresh_changes(p.live, p.spliced)


# Analysis --------------------------------------------------------------------

def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per column of the final table, only columns that have some."""
    # row_id is given to every row, so it never has nulls: count over the unnumbered rows.
    return an.null_profile(Pipeline(spark, folder).final_rows, OBSERVATION_COLUMNS)


def aqi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the daily index."""
    return an.aqi_summary(Pipeline(spark, folder).final_rows)


def summary_display(spark: SparkSession, folder: str) -> DataFrame:
    """The summary statistics as the report prints them."""
    return an.summary_display(aqi_summary(spark, folder))


def aqi_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and 99.9th percentile of the daily index."""
    return an.aqi_quantiles(Pipeline(spark, folder).final_rows)


def aqi_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 99.9th percentile within the configured rank error."""
    p = Pipeline(spark, folder)
    return an.aqi_quantiles_approx(p.final_rows, rank_error=p.settings.quantile_rank_error)


def calendar_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month, decade and decade label of each final reading."""
    return an.calendar_columns(Pipeline(spark, folder).final)


def yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily index per calendar year."""
    return an.yearly_trend(Pipeline(spark, folder).final_rows)


def seasonal_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily index per calendar month over all years."""
    return an.seasonal_pattern(Pipeline(spark, folder).final_rows)


def aqi_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Counts in 100 equal bins from 0 to 300 with category marks."""
    p = Pipeline(spark, folder)
    return an.aqi_histogram(p.final_rows, p.settings.charts)


def decade_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and whiskers of the daily index per decade."""
    p = Pipeline(spark, folder)
    return an.decade_box_stats(an.decade_value_counts(p.final_rows), p.settings.charts.whisker_reach)


def decade_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Readings beyond their decade's whiskers."""
    p = Pipeline(spark, folder)
    box = an.decade_box_stats(an.decade_value_counts(p.stored_rows), p.settings.charts.whisker_reach)
    return an.decade_outliers(p.final, box)


def decade_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Exact counts and sketched quartiles per decade."""
    p = Pipeline(spark, folder)
    return an.decade_quartiles_approx(p.final_rows, p.settings.quantile_rank_error)


def population_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every point of the population against index chart."""
    return an.population_points(Pipeline(spark, folder).final)


def population_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded fixed-size sample of the chart points."""
    p = Pipeline(spark, folder)
    return an.population_scatter(p.final, p.settings.charts)


# Cities ----------------------------------------------------------------------

def city_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Pollution and size profile per city name."""
    return Pipeline(spark, folder).city_profiles


def city_profiles_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """City profiles keeping namesakes of different states apart."""
    return cl.city_profiles(Pipeline(spark, folder).final_rows, keys=("city_ascii", "state_id"))


def area_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Pollution and size profile per area code."""
    return cl.area_profiles(Pipeline(spark, folder).final_rows)


def scaled_city_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised clustering features per city."""
    return Pipeline(spark, folder).city_features


def cluster_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Whether there are enough cities to cluster."""
    p = Pipeline(spark, folder)
    gate = cl.enough_cities(p.city_profiles, p.settings.clustering.k)
    if not gate.first()["clustered"]:
        cl.log.warning("fewer than %d cities; clustering is skipped", p.settings.clustering.k)
    return gate


def city_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's profile and its k-means cluster."""
    return Pipeline(spark, folder).city_clusters


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size and centre of each city cluster."""
    p = Pipeline(spark, folder)
    return cl.cluster_summary(p.city_clusters, p.city_features)


# Streaming -------------------------------------------------------------------

def _streamed_latest(spark: SparkSession, folder: str) -> DataFrame:
    source = tables.stream_source(folder, tables.RESPONSES)
    return st.read_latest(spark, st.run_latest_answers(spark, source))


def streaming_latest_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The counting answer per area and day, kept by a stream over the stored answers."""
    return _streamed_latest(spark, folder)


def streaming_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected answer, quarantined by a stream."""
    source = tables.stream_source(folder, tables.RESPONSES)
    return st.read_rejects(spark, st.run_rejects(spark, source))


def _streamed_final_rows(spark: SparkSession, folder: str) -> DataFrame:
    p = Pipeline(spark, folder)
    latest = ans.in_window(_streamed_latest(spark, folder), p.areas, p.settings.live)
    live = ans.live_observations(ans.judge(latest), p.areas)
    return ref.upsert(p.spliced, live)


def streaming_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The final rows (without row ids) from the base and the streamed latest answers.

    The reject stream runs beside it, so rejected answers are quarantined as
    they arrive.
    """
    st.run_rejects(spark, tables.stream_source(folder, tables.RESPONSES))
    return _streamed_final_rows(spark, folder).select(*OBSERVATION_COLUMNS)


def streaming_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, latest date and live rows of the streamed refresh."""
    rows = _streamed_final_rows(spark, folder)
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("date").alias("max_date"),
        F.count_if(F.col("__live")).alias("n_live"))


def streaming_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome totals of the streamed latest answers of known areas in the window."""
    p = Pipeline(spark, folder)
    latest = ans.in_window(_streamed_latest(spark, folder), p.areas, p.settings.live)
    return ans.judged_outcomes(ans.judge(latest))


def streaming_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for unhealthy live readings, kept by a stream, with priority for cities of the most polluted cluster."""
    p = Pipeline(spark, folder)
    profiles = cl.city_profiles(con.base_unique_keys(p.base)).checkpoint()
    clusters = cl.city_clusters(profiles, cl.scaled_features(profiles), p.settings.clustering)
    table = alerts.run_alerts(spark, tables.stream_source(folder, tables.RESPONSES), p.areas, p.settings.live)
    return alerts.with_priority(alerts.read_alerts(spark, table), clusters, p.settings.clustering.k)


# Outputs written to the shared folder ----------------------------------------

def _output_folder(spark: SparkSession, folder: str, name: str) -> str:
    """A new folder for this run's outputs in the shared checkpoint folder."""
    tag = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:16]
    return fresh_folder(os.path.join(checkpoint_dir(spark), "outputs"), f"{name}-{tag}")


def snapshot_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The final table exported as a headed CSV snapshot and read back."""
    return reports.snapshot_roundtrip(spark, folder, _output_folder(spark, folder, "snapshot"))


def chart_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the chart tables; returns their manifest."""
    return reports.chart_tables(spark, folder, _output_folder(spark, folder, "charts"))


def analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every analysis output; returns their manifest."""
    return reports.analysis_report(spark, folder, _output_folder(spark, folder, "analysis"))


def full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build, refresh and analyse once; returns the manifest of written outputs."""
    return reports.full_run(spark, folder, _output_folder(spark, folder, "run"))


# Audits and trends added beside the analysis --------------------------------

def category_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Final readings whose delivered category label is not their index's band."""
    return an.category_consistency(Pipeline(spark, folder).final)


def area_decade_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily index per area and decade."""
    return an.area_decade_trend(Pipeline(spark, folder).final_rows)


def seasonal_pattern_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily index per area and calendar month pooled over years."""
    return an.seasonal_pattern_by_area(Pipeline(spark, folder).final_rows)


def category_days_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Measured area-days per year and AQI band of the index, with their share of the year."""
    return an.category_days_by_year(Pipeline(spark, folder).final_rows)


def worst_days_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-index area-days of each year, ties at the cut kept."""
    return an.worst_days_by_year(Pipeline(spark, folder).final_rows)


def area_yearly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Mean measured index per area and year, with the change from the area's previous measured year."""
    return an.area_yearly_change(Pipeline(spark, folder).final_rows)


def live_vs_extract_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Area-days held by both an accepted live answer and the yearly extracts, with both values."""
    p = Pipeline(spark, folder)
    return ref.live_vs_extract_overlap(p.live, con.extract_window(p.annual, p.settings.cutover))


def source_category_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, labelled readings whose category disagrees with their index band."""
    p = Pipeline(spark, folder)
    return an.source_category_drift(p.history_kept, con.extract_window(p.annual, p.settings.cutover), p.live)


def area_data_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing days per area in the final table."""
    return an.area_data_gaps(Pipeline(spark, folder).final_rows)


def pollutant_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of days each defining parameter set the index, per area and year."""
    return an.pollutant_mix(Pipeline(spark, folder).final_rows)


def exceedance_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days per area and year at or above the sensitive-groups threshold."""
    return an.exceedance_days(Pipeline(spark, folder).final_rows)


def area_rank_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Areas ranked per year by mean daily index, worst first."""
    return an.area_rank_by_year(Pipeline(spark, folder).final_rows)


def category_transition_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose category differs from the area's previous measured day."""
    return an.category_transition_days(Pipeline(spark, folder).final_rows)


def annual_vs_history_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per area, agreement of the history and the first extract over the days both hold."""
    p = Pipeline(spark, folder)
    return con.annual_vs_history_agreement(p.history, p.annual, p.settings.cutover)


def site_coverage_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting sites per area and year."""
    return an.site_coverage_trend(Pipeline(spark, folder).final_rows)


def pollution_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Regional episodes: unhealthy days of nearby areas connected in space and time."""
    p = Pipeline(spark, folder)
    return episodes.pollution_episodes(p.final_rows, p.areas)


def area_trend_test(spark: SparkSession, folder: str) -> DataFrame:
    """Per area, whether its air got better or worse over the years, with the season taken out."""
    return trend_test.area_trend_test(Pipeline(spark, folder).final_rows)


def next_day_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of every area's daily index from earlier days, for the days after the learned ones."""
    return forecast.next_day_forecast(Pipeline(spark, folder).final_rows)


def defining_site_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per area and site, the days it measured and defined, and how far the history agrees."""
    return site_audit.defining_site_audit(tables.read_site_readings(spark, folder), Pipeline(spark, folder).history)


def population_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Person-days under bad air per year, by state and for the nation."""
    return exposure.population_exposure(Pipeline(spark, folder).final_rows)


def gap_free_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every area's index for each day of its span, missing days estimated and marked."""
    return series.gap_free_series(Pipeline(spark, folder).final_rows)


def site_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, pollutant and year, how far its readings lie from those of the area's other sites."""
    return drift.site_drift(tables.read_site_readings(spark, folder))


def reading_versions(spark: SparkSession, folder: str) -> DataFrame:
    """What each area's day showed after every load that changed it."""
    p = Pipeline(spark, folder)
    return versions.reading_versions(p.base, ans.judge(p.considered))


def pollution_map(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly mean index at every whole degree near a measured area."""
    p = Pipeline(spark, folder)
    return maps.pollution_map(p.final_rows, p.areas)


def streaming_site_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's daily index, kept current from single sites' readings while they arrive."""
    return site_index.read_index(spark, site_index.run_site_index(spark, tables.stream_source(folder, tables.SITE_READINGS)))
