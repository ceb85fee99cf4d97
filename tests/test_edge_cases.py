"""Edge cases on small tables built here."""

import datetime as dt
import json
import math
import os
import tempfile
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as hs
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed import schema as S
from airshed.functions import answers as A
from airshed.operators import analysis as an
from airshed.operators import answers as ans
from airshed.operators import clustering as cl
from airshed.operators import consolidate as con
from airshed.operators import refresh as ref
from airshed.operators.common import bounded_broadcast, number_rows
from airshed.plans.pipeline import Pipeline
from airshed.streaming import answers as st

D = dt.date


def obs(spark, rows):
    """Observation rows from (cbsa_code, date, aqi, population) tuples; other columns null."""
    full = [(c, d, a, None, None, None, None, None, None, None, None, p, None, None) for c, d, a, p in rows]
    return spark.createDataFrame(full, S.OBSERVATION)


def numbered(spark, rows):
    return ref.number_by_key(obs(spark, rows))


def test_histogram_edges(spark):
    values = [0, 2, 3, 87, 171, 174, 299, 300, 301, -1, None]
    df = obs(spark, [(1, D(2000, 1, i + 1), v, None) for i, v in enumerate(values)])
    hist = {r["bin"]: r for r in an.aqi_histogram(df).collect()}
    assert len(hist) == 100
    assert sum(r["n"] for r in hist.values()) == 8
    assert hist[0]["n"] == 2 and hist[1]["n"] == 1
    assert hist[29]["n"] == 1 and hist[57]["n"] == 1 and hist[58]["n"] == 1
    assert hist[99]["n"] == 2
    assert (hist[29]["lo"], hist[29]["hi"]) == (87.0, 90.0)
    marks = {r["mark"]: b for b, r in hist.items() if r["mark"]}
    assert marks == {"Good": 16, "Moderate": 33, "Unhealthy": 50}


def test_exact_quantiles_interpolate(spark):
    df = obs(spark, [(1, D(2000, 1, i + 1), v, None) for i, v in enumerate([10, 20, 30, 400])])
    row = an.aqi_quantiles(df).first()
    assert row["median"] == 25.0
    assert row["p999"] == pytest.approx(398.89)


def test_quantiles_empty_give_no_row(spark):
    df = obs(spark, [(1, D(2000, 1, 1), None, None)])
    assert an.aqi_quantiles(df).count() == 0
    assert an.aqi_summary(df).count() == 0


def test_summary_single_value_has_null_std(spark):
    df = obs(spark, [(1, D(2000, 1, 1), 7, None)])
    row = an.aqi_summary(df).first()
    assert row["n"] == 1 and row["std"] is None and row["q1"] == 7.0
    shown = an.summary_display(an.aqi_summary(df)).first()
    assert shown["std"] == "nan" and shown["min"] == "7"


def test_display_rounds_exact_binary_value(spark):
    rows = [(1234567, 2.675, 0.125, 2, 2.5, 3.5, 0.5, 9)]
    summary = spark.createDataFrame(rows, "n long, mean double, std double, min int, q1 double, median double, "
                                          "q3 double, max int")
    shown = an.summary_display(summary).first()
    assert shown["n"] == "1,234,567"
    assert shown["mean"] == "2.67"
    assert shown["std"] == "0.12"
    assert (shown["q1"], shown["median"], shown["q3"]) == ("2", "4", "0")


def test_seasonal_complete_flag(spark):
    part = obs(spark, [(1, D(2000, m, 1), m, None) for m in range(1, 12)])
    assert {r["complete"] for r in an.seasonal_pattern(part).collect()} == {False}
    full = obs(spark, [(1, D(2000, m, 1), m, None) for m in range(1, 13)])
    rows = an.seasonal_pattern(full).collect()
    assert {r["complete"] for r in rows} == {True}
    assert [r["label"] for r in sorted(rows, key=lambda r: r["month"])] == list("JFMAMJJASOND")


def test_seasonal_by_area_matches_brute_force(spark):
    rows = [(1, D(2000 + y, m, 3), 10 * m + y, None) for y in range(2) for m in range(1, 13)]
    rows += [(1, D(2001, 2, 4), None, None), (2, D(2005, 7, 1), 40, None), (2, D(2006, 7, 9), 60, None),
             (2, D(2005, 1, 1), None, None), (None, D(2005, 1, 2), 99, None), (3, None, 77, None)]
    got = {(r["cbsa_code"], r["month"]): r for r in an.seasonal_pattern_by_area(obs(spark, rows)).collect()}
    kept = [(c, d.month, a) for c, d, a, _ in rows if c is not None and d is not None]
    keys = {(c, m) for c, m, _ in kept}
    assert set(got) == keys
    for c, m in keys:
        values = [a for cc, mm, a in kept if (cc, mm) == (c, m)]
        measured = [a for a in values if a is not None]
        r = got[(c, m)]
        assert (r["n_rows"], r["n_aqi"]) == (len(values), len(measured))
        if measured:
            assert math.isclose(r["avg_aqi"], sum(measured) / len(measured))
        else:
            assert r["avg_aqi"] is None
        assert r["label"] == "JFMAMJJASOND"[m - 1]
        assert r["complete"] == (len({mm for cc, mm, _ in kept if cc == c}) == 12)


def test_category_days_by_year_matches_brute_force(spark):
    values = [0, 50, 51, 100, 101, 150, 151, 200, 201, 300, 301, 500, -3, None]
    rows = [(1, D(2010, 1, 1 + i), a, None) for i, a in enumerate(values)]
    rows += [(2, D(2011, 5, 1), 42, None), (2, D(2011, 5, 2), 42, None), (3, None, 42, None)]
    got = {(r["year"], r["band_floor"]): r for r in an.category_days_by_year(obs(spark, rows)).collect()}
    floors = [0, 51, 101, 151, 201, 301]
    names = ["Good", "Moderate", "Unhealthy for Sensitive Groups", "Unhealthy", "Very Unhealthy", "Hazardous"]

    def floor_of(a):
        return max((f for f in floors if a >= f), default=None)

    measured = [(d.year, floor_of(a)) for _, d, a, _ in rows if d is not None and a is not None]
    assert set(got) == set(measured)
    for (year, floor), r in got.items():
        n = sum(1 for m in measured if m == (year, floor))
        assert r["n_days"] == n
        assert math.isclose(r["share"], n / sum(1 for y, _ in measured if y == year))
        assert r["band"] == (None if floor is None else names[floors.index(floor)])


def test_worst_days_keep_ties_at_the_cut(spark):
    values = [90, 90, 80, 80, 80, 70, 5, 300, 300, 60, 60, 60, None]
    rows = [(1 + i % 3, D(2015, 1 + i % 12, 1 + i), a, None) for i, a in enumerate(values)]
    rows += [(4, D(2016, 3, 3), 12, None), (5, None, 400, None)]
    got = an.worst_days_by_year(obs(spark, rows), k=3).collect()
    measured = [(d.year, c, d, a) for c, d, a, _ in rows if d is not None and a is not None]
    expected = set()
    for year, c, d, a in measured:
        rank = 1 + sum(1 for y, _, _, b in measured if y == year and b > a)
        if rank <= 3:
            expected.add((year, rank, c, d, a))
    assert {(r["year"], r["rank"], r["cbsa_code"], r["date"], r["aqi"]) for r in got} == expected
    assert len(got) == len(expected)


def test_area_yearly_change_skips_unmeasured_years(spark):
    rows = [(1, D(2000, 1, 1), 10, None), (1, D(2000, 6, 1), 20, None), (1, D(2001, 1, 1), None, None),
            (1, D(2002, 3, 1), 40, None), (2, D(2001, 2, 2), 7, None), (None, D(2001, 1, 1), 99, None),
            (2, None, 50, None)]
    got = {(r["cbsa_code"], r["year"]): r for r in an.area_yearly_change(obs(spark, rows)).collect()}
    assert set(got) == {(1, 2000), (1, 2002), (2, 2001)}
    assert (got[(1, 2000)]["n_days"], got[(1, 2000)]["avg_aqi"], got[(1, 2000)]["change"]) == (2, 15.0, None)
    r = got[(1, 2002)]
    assert (r["previous_year"], r["previous_avg_aqi"], r["change"]) == (2000, 15.0, 25.0)
    assert got[(2, 2001)]["previous_year"] is None


def test_box_whiskers_stay_outside_box(spark):
    values = [1, 2, 3, 4, 100]
    df = obs(spark, [(1, D(1995, 1, i + 1), v, None) for i, v in enumerate(values)])
    box = an.decade_box_stats(an.decade_value_counts(df)).first()
    assert (box["q1"], box["median"], box["q3"]) == (2.0, 3.0, 4.0)
    assert box["whisker_lo"] == 1.0 and box["whisker_hi"] == 4.0
    outliers = an.decade_outliers(ref.number_by_key(df), an.decade_box_stats(an.decade_value_counts(df)))
    assert [r["aqi"] for r in outliers.collect()] == [100]


def test_decade_labels(spark):
    df = numbered(spark, [(1, D(1999, 12, 31), 1, None), (1, D(2000, 1, 1), 1, None), (1, None, 1, None)])
    rows = {r["row_id"]: r for r in an.calendar_columns(df).collect()}
    assert rows[0]["decade_label"] == "1990s" and rows[1]["decade"] == 2000
    assert rows[2]["year"] is None and rows[2]["decade_label"] is None


def test_row_ids_are_dense_in_key_order(spark):
    rows = [(c, D(2000 + y, 1, 1), 1, None) for c in (3, 1, None, 2) for y in range(3)] + [(None, None, 1, None)]
    out = numbered(spark, rows).orderBy("row_id").collect()
    assert [r["row_id"] for r in out] == list(range(len(rows)))
    keys = [(r["cbsa_code"] is None, r["cbsa_code"], r["date"] is None, r["date"]) for r in out]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] or 0, k[2], k[3] or D(1, 1, 1)))


def test_number_rows_ignores_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("line_no"))
    for parts in (1, 7):
        got = number_rows(df.repartition(parts), ["line_no"], ["line_no"]).collect()
        assert sorted((r["line_no"], r["row_id"]) for r in got) == [(i, i) for i in range(5000)]


def test_upsert_prefers_live_and_collapses_repeats(spark):
    base = con.spliced_rows(
        spark.createDataFrame([(1, 10, D(2025, 11, 1), 5, None, None, None, None, None, None, None, None, None,
                                None, None),
                               (2, 10, D(2025, 11, 1), 6, None, None, None, None, None, None, None, None, None,
                                None, None),
                               (3, 10, D(2025, 11, 2), 7, None, None, None, None, None, None, None, None, None,
                                None, None)],
                              S.HISTORY),
        spark.createDataFrame([], con.annual_with_location(spark.createDataFrame([], S.ANNUAL),
                                                           spark.createDataFrame([], S.AREA)).schema))
    live = obs(spark, [(10, D(2025, 11, 2), 99, None), (10, D(2025, 11, 3), 42, None)])
    once = ref.upsert(base, live)
    rows = {r["date"]: r["aqi"] for r in once.collect()}
    assert rows == {D(2025, 11, 1): 6, D(2025, 11, 2): 99, D(2025, 11, 3): 42}
    # Upserting the same live rows again changes nothing.
    again = ref.upsert(con.spliced_rows(
        spark.createDataFrame([], S.HISTORY), spark.createDataFrame([], once.drop("__live").withColumn(
            "line_no", F.lit(0).cast("long")).withColumn("source_year", F.lit(0)).select(
            "line_no", "source_year", *S.OBSERVATION_COLUMNS).schema)).unionByName(
        once.drop("__live").select(F.lit(0).alias("__src"), F.lit(0).alias("__year"),
                                   F.lit(0).cast("long").alias("line_no"), *S.OBSERVATION_COLUMNS)), live)
    assert {r["date"]: r["aqi"] for r in again.collect()} == rows


def _answer(rid, code, day, status, body, error=None, minute=0):
    return (rid, code, day, status, body, error, dt.datetime(2025, 12, 12, 6, minute))


# The bodies below are made up for the test; they imitate the service's answers.
GOOD = json.dumps([{"AQI": 40, "ParameterName": "O3", "Category": {"Number": 1, "Name": "Good"}},
                   {"AQI": 90, "ParameterName": "PM2.5", "Category": {"Number": 2, "Name": "Moderate"}}])
FIRST_MINUS_ONE = json.dumps([{"AQI": -1, "ParameterName": "O3", "Category": {"Number": 1, "Name": "Good"}},
                              {"AQI": 30, "ParameterName": "PM10", "Category": {"Number": 1, "Name": "Good"}}])
NULL_CATEGORY = json.dumps([{"AQI": 40, "ParameterName": "O3", "Category": None}])
NO_PARAMETER = json.dumps([{"AQI": 40, "Category": {"Number": 1, "Name": "Good"}}])
ERROR_OBJECT = json.dumps({"WebServiceError": [{"Message": "Invalid request"}]})
BAD_LATER = '[{"AQI": 12, "ParameterName": "O3", "Category": {"Number": 1, "Name": "Good"}}, {"AQI": "x"}]'


def test_answer_outcomes(spark):
    rows = [
        _answer(1, 10, D(2025, 11, 1), 200, GOOD),
        _answer(2, 10, D(2025, 11, 2), 200, "[]"),
        _answer(3, 10, D(2025, 11, 3), 200, FIRST_MINUS_ONE),
        _answer(4, 10, D(2025, 11, 4), 200, NULL_CATEGORY),
        _answer(5, 10, D(2025, 11, 5), 200, NO_PARAMETER),
        _answer(6, 10, D(2025, 11, 6), 200, ERROR_OBJECT),
        _answer(7, 10, D(2025, 11, 7), 200, '[{"AQI": 5, "Param'),
        _answer(8, 10, D(2025, 11, 8), 429, "<html>slow down</html>"),
        _answer(9, 10, D(2025, 11, 9), None, None, "timeout"),
        _answer(10, 10, D(2025, 11, 10), 200, BAD_LATER),
    ]
    df = spark.createDataFrame(rows, S.RESPONSES)
    got = {r["request_id"]: r["o"] for r in df.select(
        "request_id", A.outcome(F.col("status"), F.col("body"), F.col("error")).alias("o")).collect()}
    assert got == {1: "accepted", 2: "no_data", 3: "no_data", 4: "unparsable", 5: "unparsable",
                   6: "unparsable", 7: "unparsable", 8: "request_failed", 9: "request_failed", 10: "accepted"}


def test_latest_answer_wins_and_counts(spark):
    rows = [_answer(1, 10, D(2025, 11, 1), 200, GOOD, minute=1),
            _answer(2, 10, D(2025, 11, 1), 200, "[]", minute=5),
            _answer(3, 10, D(2025, 11, 1), None, None, "connection", minute=5)]
    latest = ans.latest_answers(spark.createDataFrame(rows, S.RESPONSES)).first()
    assert latest["request_id"] == 3 and latest["n_answers"] == 3


def test_first_reading_rule_ignores_later_values(spark):
    df = spark.createDataFrame([_answer(1, 10, D(2025, 11, 1), 200, GOOD)], S.RESPONSES)
    latest = ans.latest_answers(df)
    first = ans.first_readings(latest).first()
    assert first["first_aqi"] == 40 and first["max_aqi"] == 90
    ignored = ans.ignored_readings(ans.first_readings(latest)).first()
    assert ignored["reason"] == "higher_later"


def test_seeded_sample_is_fixed_and_complete(spark):
    rows = spark.range(0, 3000).select(F.col("id").alias("row_id"))
    a = {r["row_id"] for r in an.seeded_sample(rows, 500, 42).collect()}
    b = {r["row_id"] for r in an.seeded_sample(rows.repartition(5), 500, 42).collect()}
    assert len(a) == 500 and a == b
    c = {r["row_id"] for r in an.seeded_sample(rows, 500, 7).collect()}
    assert c != a
    assert an.seeded_sample(rows, 5000, 42).count() == 3000
    assert an.seeded_sample(rows.limit(0), 10, 42).count() == 0


def test_approx_quantiles_within_rank_error(spark):
    values = [i % 997 for i in range(20000)]
    df = obs(spark, [(1, D(2000, 1, 1) + dt.timedelta(days=i), v, None) for i, v in enumerate(values)])
    row = an.aqi_quantiles_approx(df).first()
    ordered = sorted(values)
    n = len(values)
    for p, name in ((0.5, "median"), (0.999, "p999")):
        v = row[name]
        ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
        assert any(abs(r - p * n) <= 0.001 * n for r in ranks)


def test_kmeans_recovers_planted_groups_at_a_fixed_point(spark):
    centres = [(0, 0, 0, 0), (10, 0, 0, 0), (0, 10, 0, 0), (0, 0, 10, 10)]
    rows = []
    for g, c in enumerate(centres):
        for i in range(6):
            jitter = (i - 2.5) * 0.1
            rows.append((f"c{g}_{i}", c[0] + jitter, c[1] - jitter, c[2] + jitter, float(c[3])))
    feats = spark.createDataFrame(rows, "city string, z_avg_aqi double, z_max_aqi double, "
                                        "z_population double, z_density double")
    out = cl.kmeans_clusters(feats).collect()
    groups = {}
    for r in out:
        groups.setdefault(r["city"].split("_")[0], set()).add(r["cluster"])
    assert all(len(v) == 1 for v in groups.values())
    assert len({next(iter(v)) for v in groups.values()}) == 4
    means = {}
    for r in out:
        means.setdefault(r["cluster"], []).append([r[z] for z in cl.Z_FEATURES])
    centre = {k: [sum(col) / len(col) for col in zip(*v)] for k, v in means.items()}
    for r in out:
        x = [r[z] for z in cl.Z_FEATURES]
        d = {k: sum((a - b) ** 2 for a, b in zip(x, c)) for k, c in centre.items()}
        assert d[r["cluster"]] == min(d.values())
    order = sorted(centre, key=lambda k: [round(v, 9) for v in centre[k]])
    assert order == sorted(centre)


def test_clustering_skipped_below_k_cities(spark, caplog):
    prof = spark.createDataFrame([("a", 1.0, 1, 1.0, 1.0, 0.0, 0.0)],
                                 "city string, avg_aqi double, max_aqi int, population double, density double, "
                                 "lat double, lng double")
    feats = cl.scaled_features(prof)
    assert cl.city_clusters(prof, feats).count() == 0
    assert cl.enough_cities(prof).first()["clustered"] is False
    row = feats.first()
    assert all(row[z] == 0.0 for z in cl.Z_FEATURES)


def test_city_profile_takes_first_non_null_per_column(spark):
    rows = [(1, D(2000, 1, 1), 10, None), (1, D(2000, 1, 2), 30, 500.0), (2, D(1999, 1, 1), 20, 700.0)]
    full = [(c, d, a, None, None, None, "Same", "XX", None, None, None, p, None, None) for c, d, a, p in rows]
    df = spark.createDataFrame(full, S.OBSERVATION)
    prof = cl.city_profiles(df).first()
    assert prof["city"] == "Same" and prof["max_aqi"] == 30 and prof["avg_aqi"] == 20.0
    assert prof["population"] == 500.0


def test_numbered_rows_come_in_order(spark):
    rows = [(c, d, 1, None) for c in (*range(-5, 40), None) for d in (D(2001, 5, 1), D(1999, 1, 1), None)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = numbered(spark, rows)
        assert table.select(F.spark_partition_id()).distinct().count() > 1
        found = [(r["row_id"], r["cbsa_code"], r["date"]) for r in table.collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    last = lambda v, end: end if v is None else v
    keys = sorted(((c, d) for c, d, *_ in rows), key=lambda k: (last(k[0], 99), last(k[1], D(9999, 1, 1))))
    assert found == [(k, *key) for k, key in enumerate(keys)]


def test_refreshed_rows_are_numbered_where_they_are_stored(spark, tmp_path):
    days = (D(2001, 5, 1), D(1999, 1, 1), D(2001, 5, 2), None)
    rows = [(k, c, d, k, *[None] * 11) for k, (c, d) in enumerate([(c, d) for c in (*range(-5, 40), None) for d in days] * 2)]
    no_extracts = spark.createDataFrame([], con.annual_with_location(
        spark.createDataFrame([], S.ANNUAL), spark.createDataFrame([], S.AREA)).schema)
    spliced = con.spliced_rows(spark.createDataFrame(rows, S.HISTORY), no_extracts)
    live = obs(spark, [(7, days[0], 999, None), (41, days[0], 998, None)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ref.upsert_in_order(spliced, live).write.parquet(str(tmp_path / "rows"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stored = spark.read.parquet(str(tmp_path / "rows"))
    assert stored.select(F.shiftright("__place", 33)).distinct().count() > 1
    table = ref.number_stored(stored)
    # Only the rows per stored part are dealt out, to be added up; the table's own rows stay where they are.
    assert "Exchange" not in table._jdf.queryExecution().executedPlan().toString().replace("BroadcastExchange", "")
    columns = ["row_id", "cbsa_code", "date", "aqi"]
    assert sorted(table.select(columns).collect()) == sorted(ref.number_by_key(ref.upsert(spliced, live)).select(columns).collect())


def test_an_areas_month_stays_together_in_the_upsert(spark, smallest):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = Pipeline(spark, smallest).final_rows.select(
            "cbsa_code", F.trunc("date", "month").alias("month"), F.spark_partition_id().alias("part")).distinct()
        assert placed.select("part").distinct().count() > 1
        assert placed.groupBy("cbsa_code", "month").count().where("count > 1").count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_numbering_keeps_one_start_per_area_and_decade(spark, monkeypatch):
    from airshed.operators import common
    sides = []
    monkeypatch.setattr(common, "bounded_broadcast", lambda df, *a: sides.append(df.count()) or bounded_broadcast(df, *a))
    days = [D(y, 3, 1) for y in range(1980, 2000)]
    found = numbered(spark, [(c, d, 1, None) for c in (1, 2) for d in reversed(days)]).collect()
    assert sides == [4]
    assert [(r["cbsa_code"], r["date"]) for r in sorted(found, key=lambda r: r["row_id"])] == [(c, d) for c in (1, 2) for d in days]


def test_stream_over_batches_with_restart_equals_batch(spark, smallest):
    """Answers landing in fetched_at order, several files, a stop after the first run."""
    responses = spark.read.parquet(os.path.join(smallest, "aqi_responses.parquet"))
    ordered = responses.orderBy("fetched_at", "request_id").collect()
    landing = tempfile.mkdtemp(prefix="airshed-landing-")
    chunk = max(1, len(ordered) // 4)
    pieces = [ordered[i:i + chunk] for i in range(0, len(ordered), chunk)]

    def land(i):
        spark.createDataFrame(pieces[i], responses.schema).coalesce(1).write.parquet(
            os.path.join(landing, f"part-{i:03d}"))

    land(0)
    land(1)
    source = os.path.join(landing, "*")
    st.run_latest_answers(spark, source, files_per_batch=1)
    for i in range(2, len(pieces)):
        land(i)
    table = st.run_latest_answers(spark, source, files_per_batch=1)
    # A third run with nothing new changes nothing.
    table = st.run_latest_answers(spark, source, files_per_batch=1)
    got = st.read_latest(spark, table)
    want = ans.latest_answers(responses)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    # Each micro-batch wrote the keys that it changed and no others.
    changed = sum(len({(r["cbsa_code"], r["date"]) for r in piece}) for piece in pieces)
    assert spark.read.parquet(table).count() == changed


def test_scope_with_unknown_code_fails(spark):
    areas = spark.createDataFrame([(10, None, None, None, 1.0, 2.0, None, None, None)], S.AREA)
    scope = spark.createDataFrame([(10, None), (77777, "made up")], S.REFRESH_SCOPE)
    with pytest.raises(ValueError, match="77777"):
        ans.require_known_scope(scope, areas)


def test_request_grid_covers_window(spark):
    areas = spark.createDataFrame([(10, "A", None, None, 1.0, 2.0, None, None, None),
                                   (None, "B", None, None, 1.0, 2.0, None, None, None)], S.AREA)
    grid = ans.request_grid(areas).collect()
    assert len(grid) == 41
    assert grid[0]["request_date"].endswith("T00-0000")
    assert math.isclose(grid[0]["latitude"], 1.0)


# Property checks against brute-force forms -------------------------------------


@settings(max_examples=25, deadline=None)
@given(hs.lists(hs.integers(min_value=-20, max_value=320) | hs.none(), min_size=1, max_size=60))
def test_histogram_matches_brute_force(spark, values):
    df = obs(spark, [(1, D(2000, 1, 1) + dt.timedelta(days=i), v, None) for i, v in enumerate(values)])
    got = {r["bin"]: r["n"] for r in an.aqi_histogram(df).collect()}
    want = {b: 0 for b in range(100)}
    for v in values:
        if v is not None and 0 <= v <= 300:
            want[min(v // 3, 99)] += 1
    assert got == want


@settings(max_examples=40, deadline=None)
@given(hs.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False))
def test_fixed_decimals_match_exact_half_even(spark, x):
    from airshed.functions import display as disp
    row = spark.createDataFrame([(x,)], "x double").select(
        disp.fixed(F.col("x"), 2).alias("two"), disp.fixed(F.col("x"), 0).alias("zero")).first()
    for text, places in ((row["two"], "0.01"), (row["zero"], "1")):
        want = Decimal(x).quantize(Decimal(places), rounding=ROUND_HALF_EVEN)
        if want == 0:
            want = abs(want)
        assert Decimal(text) == want
        assert text.lstrip("-").split(".")[0].isdigit()


@settings(max_examples=15, deadline=None)
@given(hs.lists(hs.tuples(hs.integers(1, 3), hs.integers(0, 5), hs.integers(0, 9)), min_size=1, max_size=40))
def test_keep_last_matches_brute_force_under_repartitioning(spark, rows):
    from airshed.operators.common import keep_last
    data = [(c, d, v, i) for i, (c, d, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "c int, d int, v int, o long")
    want = {}
    for c, d, v, o in data:
        want[(c, d)] = v
    for parts in (1, 3):
        got = {(r["c"], r["d"]): r["v"] for r in keep_last(df.repartition(parts), ["c", "d"], F.col("o"), ["v"]).collect()}
        assert got == want


_CODES = hs.sampled_from([10, 20, None])
_DAYS = hs.sampled_from([D(2025, 11, 1), D(2025, 11, 2), None])


@settings(max_examples=15, deadline=None)
@given(hs.lists(hs.tuples(_CODES, _DAYS, hs.integers(0, 300)), min_size=1, max_size=30),
       hs.dictionaries(hs.tuples(_CODES, _DAYS), hs.integers(0, 300), max_size=6))
def test_upsert_matches_brute_force_and_is_idempotent(spark, base_rows, live_rows):
    def observations(rows):
        return [(c, d, a, *[None] * 11) for c, d, a in rows]

    history = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(observations(base_rows))], S.HISTORY)
    no_extracts = spark.createDataFrame([], con.annual_with_location(
        spark.createDataFrame([], S.ANNUAL), spark.createDataFrame([], S.AREA)).schema)
    live = spark.createDataFrame(observations([(c, d, a) for (c, d), a in live_rows.items()]), S.OBSERVATION)
    want = {}
    for c, d, a in base_rows:
        want[(c, d)] = a
    want.update(live_rows)

    for parts in (1, 3):
        got = ref.upsert(con.spliced_rows(history.repartition(parts), no_extracts), live).collect()
        assert len(got) == len(want)
        assert {(r["cbsa_code"], r["date"]): r["aqi"] for r in got} == want
        assert {(r["cbsa_code"], r["date"]) for r in got if r["__live"]} == set(live_rows)

    # The result as the next run's history, upserted with the same live rows, is unchanged.
    again_history = spark.createDataFrame(
        [(i, r["cbsa_code"], r["date"], r["aqi"], *[None] * 11) for i, r in enumerate(got)], S.HISTORY)
    again = ref.upsert(con.spliced_rows(again_history, no_extracts), live).collect()
    assert {(r["cbsa_code"], r["date"]): r["aqi"] for r in again} == want


def _as_multiset(df):
    def plain(v):
        return round(v, 9) if isinstance(v, float) else v
    return sorted((tuple(plain(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("operator", [
    an.yearly_trend, an.seasonal_pattern, an.seasonal_pattern_by_area, an.category_days_by_year,
    an.worst_days_by_year, an.area_decade_trend, an.area_data_gaps, an.pollutant_mix, an.exceedance_days,
    an.area_rank_by_year, an.category_transition_days, an.site_coverage_trend, an.category_consistency,
    an.area_yearly_change,
], ids=lambda f: f.__name__)
def test_analysis_ignores_partitioning(spark, odd, operator):
    rows = Pipeline(spark, odd).final_rows.drop("__live")
    # Rebuilt from local rows so both partitionings read exactly the same input.
    fixed = spark.createDataFrame(rows.collect(), rows.schema)
    final = ref.number_by_key(fixed) if operator is an.category_consistency else fixed
    one = final.coalesce(1)
    many = final.repartition(5, F.col("date"))
    assert _as_multiset(operator(one)) == _as_multiset(operator(many))


def _ancestors(lines, i):
    """The lines of the plan tree above line ``i`` that are its ancestors, nearest first."""
    def depth(line):
        return line.find("+-") if "+-" in line else 0
    out, d = [], depth(lines[i])
    for line in reversed(lines[:i]):
        if depth(line) < d:
            out.append(line)
            d = depth(line)
    return out


def test_row_picking_limits_groups_before_the_shuffle(spark, smallest):
    p = Pipeline(spark, smallest)
    for df in (p.final_rows, an.worst_days_by_year(p.final_rows)):
        lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
        # Rows of an area and day are dealt out before they are sorted, so no task sorts all that it read from a file.
        of_day = [i for i, line in enumerate(lines) if "WindowGroupLimit [cbsa_code" in line]
        assert of_day
        for i in of_day:
            assert "Exchange hashpartitioning(cbsa_code" in next(line for line in lines[i:] if "Exchange" in line or "Scan" in line)
        partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and line.rstrip().endswith("Partial")]
        assert bool(partial) == (df is not p.final_rows)
        for i in partial:
            # The map-side limit sits below a hash shuffle, which sits below the final limit.
            above = _ancestors(lines, i)
            shuffle = next(k for k, line in enumerate(above) if "Exchange hashpartitioning" in line)
            assert any("WindowGroupLimit" in line and line.rstrip().endswith("Final") for line in above[shuffle:])


def _kmeans_pp_cost(x, k, seed, iters=300):
    """Plain k-means++ then Lloyd iterations, in NumPy, returning the final cost."""
    import numpy as np
    rng = np.random.default_rng(seed)
    centres = [x[rng.integers(len(x))]]
    for _ in range(1, k):
        d2 = np.min(((x[:, None, :] - np.array(centres)[None]) ** 2).sum(-1), axis=1)
        if d2.sum() == 0:
            break
        centres.append(x[rng.choice(len(x), p=d2 / d2.sum())])
    c = np.array(centres)
    for _ in range(iters):
        lab = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
        new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(len(c))])
        if np.allclose(new, c):
            break
        c = new
    return float(((x - c[((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)]) ** 2).sum())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_city_clusters_cost_within_one_percent_of_best_run(spark, data_root, scale):
    import numpy as np
    from airshed.plans import jobs
    folder = os.path.join(data_root, scale)
    feats = jobs.scaled_city_features(spark, folder)
    clusters = jobs.city_clusters(spark, folder).select("city", "cluster")
    rows = feats.join(clusters, "city").collect()
    x = np.array([[r[z] for z in cl.Z_FEATURES] for r in rows])
    lab = np.array([r["cluster"] for r in rows])
    centres = {j: x[lab == j].mean(0) for j in set(lab)}
    cost = float(sum(((x[i] - centres[lab[i]]) ** 2).sum() for i in range(len(x))))
    best = min(_kmeans_pp_cost(x, 4, seed) for seed in range(42, 52))
    assert cost <= best * 1.01 + 1e-9
    # A fixed point: each city is nearest to its own cluster mean.
    for i in range(len(x)):
        d = {j: ((x[i] - c) ** 2).sum() for j, c in centres.items()}
        assert d[lab[i]] <= min(d.values()) + 1e-12


def test_stream_late_old_answer_and_withdrawal(spark):
    """Made-up answers landing in two files: the second holds an older answer and a withdrawal."""
    landing = tempfile.mkdtemp(prefix="airshed-landing-")

    def land(name, rows):
        spark.createDataFrame(rows, S.RESPONSES).coalesce(1).write.parquet(os.path.join(landing, name))

    land("a", [_answer(1, 10, D(2025, 11, 1), 200, GOOD, minute=30),
               _answer(2, 10, D(2025, 11, 2), 200, GOOD, minute=10)])
    source = os.path.join(landing, "*")
    st.run_latest_answers(spark, source)
    land("b", [_answer(3, 10, D(2025, 11, 1), 200, "[]", minute=5),     # older stamp, lands later
               _answer(4, 10, D(2025, 11, 2), 200, "[]", minute=20)])   # newer stamp: withdraws the reading
    latest = {r["date"].day: r for r in st.read_latest(spark, st.run_latest_answers(spark, source)).collect()}
    assert latest[1]["request_id"] == 1 and latest[1]["n_answers"] == 2
    assert latest[2]["request_id"] == 4 and latest[2]["n_answers"] == 2
    areas = spark.createDataFrame([(10, "A", "XX", "X", 1.0, 2.0, None, None, None)], S.AREA)
    live = ans.live_observations(ans.judge(st.read_latest(spark, st.run_latest_answers(spark, source))), areas)
    assert [(r["date"].day, r["aqi"]) for r in live.collect()] == [(1, 40)]


@pytest.mark.parametrize("body, n, most", [
    ('[{"AQI": 4}, 7, {"AQI": 9}, {"AQI": -1}]', 4, 9),
    ('[{"AQI": 4}] trailing', None, 4),
    ("[{'AQI': 4}]", None, 4),
    ('[{"AQI": 4}], [1]', None, 4),
    ("[]", 0, None), ("", None, None), ('{"AQI": 4}', None, None), (None, None, None),
])
def test_only_a_json_array_counts(spark, body, n, most):
    row = spark.createDataFrame([(body,)], "body string").select(
        A.array_length(F.col("body")), A.max_valid_aqi(F.col("body"))).first()
    assert row[0] == n and (n is None or row[1] == most)


def test_a_city_between_two_means_stays_where_it_is(spark):
    """City m lies as far from one mean as from the other, whichever cluster it is in."""
    means = [(3, (0.0, 0.0, 0.0, 0.0)), (5, (0.2, 0.0, 0.0, 0.0))]
    rows = [("m", 0.1, 3), ("m", 0.1, 5), ("far", 0.19, 3), ("near", 0.01, 3)]
    cities = spark.createDataFrame([(c, z, 0.0, 0.0, 0.0, k) for c, z, k in rows], ["city", *cl.Z_FEATURES, "cluster"])
    assert [r[0] for r in cities.select(cl._nearest(means)).collect()] == [3, 5, 5, 3]


@pytest.mark.parametrize("limits, small", [({}, True), ({"max_rows": 2}, False), ({"max_bytes": 3_000}, False), ({"max_bytes": 3_100}, True)])
def test_a_side_is_broadcast_by_rows_and_bytes(spark, limits, small):
    side = spark.createDataFrame([(1, "x" * 1_000), (2, "é" * 1_000), (3, None)], "k int, t string")
    plan = spark.range(9).join(bounded_broadcast(side, **limits), F.col("id") == F.col("k"))._jdf.queryExecution().optimizedPlan().toString()
    assert ("strategy=broadcast" in plan) == small


def test_duplicates_are_counted_without_the_keys_of_single_rows(spark):
    rows = [(1, D(2000, 1, 1), 5, None), (1, D(2000, 1, 1), 6, None), (2, D(2000, 1, 1), 7, None), (None, None, 1, None), (None, None, 1, None)]
    found = con.duplicate_keys(obs(spark, rows).withColumn("row_id", F.monotonically_increasing_id()))
    assert {(r["cbsa_code"], r["n_rows"], r["n_aqi"]) for r in found.collect()} == {(1, 2, 2), (None, 2, 1)}
    lines = found._jdf.queryExecution().sparkPlan().toString().splitlines()
    aggregates = [i for i, line in enumerate(lines) if "Aggregate" in line]
    assert aggregates and all("Window" in "".join(lines[i:]) for i in aggregates)
