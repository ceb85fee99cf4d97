"""Exposure, unbroken series, versions, maps, drifting sites and corrected extracts, against SQL and brute force."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from airshed.operators import consolidate as con
from airshed.operators import (
    exposure, exposure_sql, pollution_map, pollution_map_sql, series, series_sql, site_drift, site_drift_sql, versions, versions_sql)
from airshed.operators import refresh as ref
from airshed.plans import jobs, redelivery
from airshed.plans.pipeline import Pipeline
from airshed.schema import OBSERVATION_COLUMNS
from airshed.session import checkpoint_dir, fresh_folder
from airshed.sources import yearly
from airshed.streaming import site_index, site_index_sql

from .oracle import assert_same, duck

CASES = {
    "exposure": (jobs.population_exposure, exposure_sql.POPULATION_EXPOSURE),
    "series": (jobs.gap_free_series, series_sql.GAP_FREE_SERIES),
    "drift": (jobs.site_drift, site_drift_sql.SITE_DRIFT),
    "versions": (jobs.reading_versions, versions_sql.READING_VERSIONS),
    "map": (jobs.pollution_map, pollution_map_sql.POLLUTION_MAP),
    "site index": (jobs.streaming_site_index, site_index_sql.STREAMING_SITE_INDEX),
}
DAY = dt.date(2020, 2, 27)


@pytest.mark.parametrize("name", sorted(CASES))
def test_jobs_equal_sql_on_odd_tables(spark, odd, name):
    job, sql = CASES[name]
    assert assert_same(job(spark, odd), duck(odd), sql) > 0


def test_exposure_counts_people_by_state_and_nation(spark):
    rows = [(1, DAY, 51, 10.0, None), (1, dt.date(2021, 1, 1), 200, 99.0, "NY"), (2, DAY, 50, None, None), (2, None, 500, 5.0, None),
            (3, DAY, 80, float("nan"), "NY"), (4, DAY, 80, 0.0, "NY"), (None, DAY, 80, 7.0, "NY"), (5, DAY, None, 7.0, "NY")]
    found = exposure.population_exposure(spark.createDataFrame(rows, "cbsa_code int, date date, aqi int, population double, state_id string"))
    assert {tuple(r) for r in found.collect()} == {
        (2020, "NY", 1, 10.0, 51.0, 10.0, 0.0, 0.0), (2020, None, 2, 15.0, 760 / 15, 10.0, 0.0, 0.0),
        (2021, "NY", 1, 10.0, 200.0, 10.0, 10.0, 10.0), (2021, None, 1, 10.0, 200.0, 10.0, 10.0, 10.0)}


def test_missing_days_lie_on_a_straight_line(spark):
    after = lambda n: DAY + dt.timedelta(n)
    rows = [(1, DAY, 10), (1, after(1), None), (1, after(4), 50), (1, after(5), 7), (2, DAY, 3), (3, DAY, None), (None, DAY, 1), (1, None, 9)]
    found = series.gap_free_series(spark.createDataFrame(rows, "cbsa_code int, date date, aqi int"))
    assert {tuple(r) for r in found.collect()} == {
        (1, DAY, 10.0, True, 0), *[(1, after(n), 10.0 + 10 * n, False, 3) for n in (1, 2, 3)], (1, after(4), 50.0, True, 0),
        (1, after(5), 7.0, True, 0), (2, DAY, 3.0, True, 0)}


def test_map_equals_brute_force_at_poles_and_date_line(spark):
    places = {1: (89.5, 20.0), 2: (-90.0, 0.0), 3: (0.2, 179.9), 4: (0.2, -179.8), 5: (40.0, -100.0), 6: (40.0, -100.0),
              7: (None, 1.0), 8: (91.0, 1.0), 9: (float("nan"), 1.0), 10: (88.6, -180.0)}
    areas = spark.createDataFrame([(k, *p) for k, p in places.items()], "cbsa_code int, lat double, lng double")
    rows = spark.createDataFrame([(k, DAY, 10 * k) for k in [*places, 11]], "cbsa_code int, date date, aqi int")

    def direction(lat, lng):
        lat, lng = math.radians(lat), math.radians(lng)
        return math.cos(lat) * math.cos(lng), math.cos(lat) * math.sin(lng), math.sin(lat)

    want = {}
    for lat in range(-90, 91):
        for lng in range(-180, 180):
            away = {k: 2 * 3958.76 * math.asin(min(1, math.dist(direction(*places[k]), direction(lat, lng)) / 2)) for k in (1, 2, 3, 4, 5, 6, 10)}
            near = {k: max(d, 1) ** -2 for k, d in away.items() if d <= 100}
            if near:
                want[lat, lng] = len(near), sum(10 * k * w for k, w in near.items()) / sum(near.values())
    found = {(r["lat"], r["lng"]): (r["n_areas"], r["avg_aqi"]) for r in pollution_map.pollution_map(rows, areas).collect()}
    assert found.keys() == want.keys()
    assert all(found[k][0] == n and math.isclose(found[k][1], mean, rel_tol=1e-6) for k, (n, mean) in want.items())


def test_versions_of_a_day(spark):
    base = spark.createDataFrame(
        [(1, DAY, 0, 5), (1, DAY, 1, 5), (1, DAY, 2, 6), (3, DAY, 3, None)], "cbsa_code int, date date, row_id long, aqi int").select(
        "*", F.lit("Good").alias("category"), F.lit("Ozone").alias("defining_parameter"), F.lit(2).alias("sites_reporting"))
    reading = "struct<AQI: int, ParameterName: string, Category: struct<Name: string>>"
    at = lambda n: dt.datetime(2025, 12, 1, n)
    judged = spark.createDataFrame(
        [(1, DAY, at(1), 10, "accepted", (9, "PM2.5", ("Good",))), (1, DAY, at(2), 11, "no_data", None), (1, DAY, at(3), 12, "unparsable", None),
         (2, DAY, at(1), 13, "request_failed", None), (2, DAY, at(2), 14, "accepted", (8, "PM10", ("Good",))), (2, DAY, at(2), 15, "no_data", None)],
        f"cbsa_code int, date date, fetched_at timestamp, request_id long, outcome string, __first {reading}")
    found = versions.reading_versions(base, judged).select("cbsa_code", "version", "source", "aqi", "row_id", "request_id", "current")
    assert {tuple(r) for r in found.collect()} == {
        (1, 1, "base", 5, 0, None, False), (1, 2, "base", 6, 2, None, False), (1, 3, "live", 9, None, 10, False), (1, 4, "base", 6, None, 11, True),
        (2, 1, "live", 8, None, 14, False), (2, 2, "none", None, None, 15, True), (3, 1, "base", None, 3, None, True)}


def test_drift_leaves_a_site_out_of_its_own_comparison(spark):
    rows = [(1, 1, "a", DAY, "Ozone", 10), (2, 1, "b", DAY, "ozone ", 20), (3, 1, "c", DAY, "OZONE", 40), (4, 1, "c", DAY, None, 1),
            (5, 1, "a", DAY, "Ozone", 16), (6, 2, "a", DAY, "Ozone", 99), (7, 1, "a", dt.date(2022, 1, 1), "Ozone", 7), (8, 1, "b", dt.date(2022, 1, 1), "Ozone", 9)]
    readings = spark.createDataFrame(rows, "reading_id long, cbsa_code int, site_id string, date date, parameter string, aqi int")
    found = site_drift.site_drift(readings).select("site_id", "year", "n_days", "median_offset", "change")
    assert {tuple(r) for r in found.collect()} == {
        ("a", 2020, 1, -14.0, None), ("b", 2020, 1, -8.0, None), ("c", 2020, 1, 22.0, None), ("a", 2022, 1, -2.0, 12.0), ("b", 2022, 1, 2.0, 10.0)}


def test_site_index_takes_revisions_over_several_runs(spark, tmp_path):
    kind = "reading_id long, cbsa_code int, site_id string, date date, parameter string, aqi int"
    land = lambda rows: spark.createDataFrame(rows, kind).coalesce(1).write.mode("append").parquet(str(tmp_path / "landed"))
    read = lambda: {tuple(r) for r in site_index.read_index(spark, site_index.run_site_index(spark, str(tmp_path / "landed"), 1)).collect()}
    land([(5, 1, "a", DAY, "Ozone", 50), (2, 1, "b", DAY, None, 50), (3, 2, "a", DAY, "CO", 7)])
    land([(1, 1, "a", DAY, "ozone", 90)])  # an older reading that comes late
    assert read() == {(1, DAY, 50, None, "b", 2), (2, DAY, 7, "CO", "a", 1)}
    assert read() == {(1, DAY, 50, None, "b", 2), (2, DAY, 7, "CO", "a", 1)}
    land([(8, 2, "a", DAY, "CO", None), (9, 1, "b", DAY, None, 20)])
    assert read() == {(1, DAY, 50, "Ozone", "a", 2)}


def test_corrected_extract_gives_the_table_built_with_it(spark, smallest):
    p = Pipeline(spark, smallest)
    latest, line = p.annual.where("source_year = 2025"), F.col("line_no")
    others = p.annual.where("source_year <> 2025")
    # Both deliveries are made for this test.
    first, corrected = latest.where(line % 7 != 0), latest.where((line % 7 != 1) | (line % 2 == 0)).withColumn("aqi", F.when(line % 50 == 2, 1).otherwise(F.col("aqi")))

    def built(extract):
        located = con.annual_with_location(others.unionByName(extract), p.areas)
        return ref.upsert(con.spliced_rows(p.history_kept, located), p.live).select(*OBSERVATION_COLUMNS)

    name = fresh_folder(checkpoint_dir(spark), "by_year")
    old = built(first)
    yearly.write_years(old, name)
    changes = redelivery.replace_extract(name, p.history_kept, others, first, corrected, p.areas, p.live).collect()
    stored, want = yearly.read_years(spark, name, old.schema), built(corrected)
    assert {r["change"] for r in changes} == {"added", "removed", "changed"}
    assert stored.exceptAll(want).count() == want.exceptAll(stored).count() == 0
    rewritten = yearly.written_years(spark, name).where("number = 2").select("year").collect()
    assert {r["year"] for r in rewritten} == {r["date"].year for r in changes}
    assert not redelivery.replace_extract(name, p.history_kept, others, corrected, corrected, p.areas, p.live).collect()
