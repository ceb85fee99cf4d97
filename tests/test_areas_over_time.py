"""Episodes, trends, forecasts and the audit of sites, against brute force and SQL."""

import datetime as dt
import itertools
import math
import random

import pytest

from airshed.operators import episodes, forecast, site_audit, site_audit_sql, trend_test, trend_test_sql
from airshed.plans import jobs

from .oracle import assert_same, duck

DAY = dt.date(2020, 2, 27)
ROWS = "cbsa_code int, date date, aqi int"


def miles(a, b):
    """Distance by the angle between two directions from the globe's centre."""
    (lat1, lng1), (lat2, lng2) = (tuple(map(math.radians, p)) for p in (a, b))
    xyz = lambda lat, lng: (math.cos(lat) * math.cos(lng), math.cos(lat) * math.sin(lng), math.sin(lat))
    return 2 * episodes.EARTH_RADIUS_MILES * math.asin(math.dist(xyz(lat1, lng1), xyz(lat2, lng2)) / 2)


def test_episodes_equal_brute_force(spark):
    rng = random.Random(6)
    centres = [(40.0, -100.0), (89.9, 10.0), (0.0, 179.8), (0.0, -179.9), (-45.0, 30.0)]
    places = {k: tuple(c + rng.uniform(-1.2, 1.2) for c in centres[k % 5]) for k in range(40)}
    places = {k: (min(lat, 90.0), lng) for k, (lat, lng) in places.items()} | {40: (None, 1.0), 41: (float("nan"), 1.0)}
    rows = [(k, DAY + dt.timedelta(n), rng.choice([90, 150, 151, 200, 300])) for k in range(43) for n in range(60) if rng.random() < 0.12]
    bad = {(k, d): aqi for k, d, aqi in rows if aqi > 150}
    group = {node: node for node in bad}

    def root(node):
        while group[node] != node:
            node = group[node]
        return node

    near = lambda a, b: a == b or None not in (places.get(a, (None,)) + places.get(b, (None,))) and miles(places[a], places[b]) <= 100
    for one, two in itertools.combinations(bad, 2):
        if abs((one[1] - two[1]).days) <= 1 and near(one[0], two[0]):
            group[root(one)] = root(two)
    wanted = []
    for _, members in itertools.groupby(sorted(bad, key=lambda n: (str(root(n)), n)), key=lambda n: str(root(n))):
        own = sorted((d, k, bad[k, d]) for k, d in members)
        top = max(aqi for *_, aqi in own)
        peak = next((d, k) for d, k, aqi in own if aqi == top)
        wanted.append((own[0][0], own[0][1], own[-1][0], len({k for _, k, _ in own}), len(own), top, *peak))
    areas = spark.createDataFrame([(k, *p) for k, p in places.items()], "cbsa_code int, lat double, lng double")
    table = spark.createDataFrame([*rows, (None, DAY, 400), (1, None, 400), (2, DAY, None)], ROWS)
    assert max(w[3] for w in wanted) > 3
    assert sorted(map(tuple, episodes.pollution_episodes(table, areas).collect())) == sorted(wanted)


def test_near_areas_are_found_in_every_direction(spark):
    """Points just inside and outside the reach, around places where longitudes crowd or jump."""
    points = [(lat, lng) for lat in (-90.0, -60.0, 0.0, 60.0, 89.0, 90.0) for lng in (-180.0, -179.0, 0.0, 1.0, 179.0, 180.0)]
    areas = spark.createDataFrame([(k, *p) for k, p in enumerate(points)], "cbsa_code int, lat double, lng double")
    wanted = {(a, b) for a, b in itertools.permutations(range(len(points)), 2) if miles(points[a], points[b]) <= 100}
    assert {tuple(r) for r in episodes.near_areas(areas).collect()} == wanted


@pytest.mark.parametrize("folder", ["smallest", "odd"])
def test_trends_and_sites_equal_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    con = duck(folder)
    assert assert_same(jobs.area_trend_test(spark, folder), con, trend_test_sql.AREA_TREND_TEST) > 0
    assert assert_same(jobs.defining_site_audit(spark, folder), con, site_audit_sql.DEFINING_SITE_AUDIT) > 0


def test_trend_worked_by_hand(spark):
    """January rises 10, 20, 40 over 2000, 2001 and 2003; July has one value and so no pair."""
    rows = [(1, dt.date(2000, 1, 5), 10), (1, dt.date(2001, 1, 1), 15), (1, dt.date(2001, 1, 9), 25), (1, dt.date(2003, 1, 2), 40),
            (1, dt.date(2003, 7, 2), 400), (2, dt.date(2003, 7, 2), 5), (1, dt.date(2004, 1, 1), None)]
    row, = trend_test.area_trend_test(spark.createDataFrame(rows, ROWS)).collect()
    assert tuple(row)[:5] == (1, 4, 3, 3, 10.0) and row["trend"] == "none"
    assert row["z"] == pytest.approx(2 / math.sqrt(3 * 2 * 11 / 18))


def test_site_audit_worked_by_hand(spark):
    """Two sites tie on the first day; on the second a revised reading moves the top to site b."""
    readings = [(1, 7, "a", DAY, "Ozone", 50), (2, 7, "b", DAY, "PM2.5", 50), (3, 7, "a", dt.date(2020, 3, 1), "ozone ", 90),
                (4, 7, "a", dt.date(2020, 3, 1), " Ozone", 30), (5, 7, "b", dt.date(2020, 3, 1), None, 40), (6, 7, "c", DAY, "CO", None)]
    history = [(1, 7, DAY, 1, "CO"), (2, 7, DAY, 50, "ozone"), (3, 7, dt.date(2020, 3, 1), 41, None)]
    found = site_audit.defining_site_audit(
        spark.createDataFrame(readings, "reading_id long, cbsa_code int, site_id string, date date, parameter string, aqi int"),
        spark.createDataFrame(history, "line_no long, cbsa_code int, date date, aqi int, defining_parameter string"))
    assert sorted(map(tuple, found.collect())) == [(7, "a", 2, 1, 1, 1, 1), (7, "b", 2, 2, 2, 1, 0)]


def test_forecasts_know_no_later_day(spark):
    rng, start = random.Random(3), dt.date(2024, 10, 1)
    rows = [(k, start + dt.timedelta(n), 40 + 10 * k + rng.randrange(30)) for k in range(4) for n in range(150) if k < 3 or n > 110]
    changed_from = dt.date(2025, 1, 20)
    changed = [(k, d, 480 if d >= changed_from and rng.random() < 0.5 else aqi) for k, d, aqi in rows]
    made = lambda r: {(x["cbsa_code"], x["date"]): x["predicted"] for x in forecast.next_day_forecast(spark.createDataFrame(r, ROWS)).collect()}
    before, after, again = made(rows), made(changed), made(rows)
    assert before == again and set(before) == {(k, d) for k, d, _ in rows if d >= dt.date(2025, 1, 1)}
    assert all(math.isfinite(v) for v in before.values())
    assert all(after[key] == value for key, value in before.items() if key[1] <= changed_from)
    assert any(after[key] != value for key, value in before.items() if key[1] > changed_from)


def test_spans_are_means_of_earlier_days_summed_once(spark):
    rng = random.Random(9)
    level = {k: rng.randrange(200) for k in range(60) if k % 7 and not 20 < k < 30}
    known = forecast.known_before(spark.createDataFrame([(1, DAY + dt.timedelta(k), v) for k, v in level.items()], ROWS))
    for r in known.collect():
        day = (r["date"] - DAY).days
        for n in forecast.SPANS:
            span = [v for k, v in level.items() if day - n <= k < day]
            if span:
                assert r[f"mean_{n}"] == sum(span) / len(span)
    # A frame that ends on both sides is summed anew for every row.
    plan = known._jdf.queryExecution().optimizedPlan().toString()
    assert "RangeFrame, unboundedpreceding" in plan and "RangeFrame, -" not in plan


def test_forecasts_without_anything_learned(spark):
    rows = spark.createDataFrame([(1, dt.date(2025, 5, 1), 60), (1, dt.date(2025, 5, 2), 70)], ROWS)
    assert all(math.isfinite(r["predicted"]) for r in forecast.next_day_forecast(rows).collect())
    assert forecast.next_day_forecast(rows.limit(0)).collect() == []
