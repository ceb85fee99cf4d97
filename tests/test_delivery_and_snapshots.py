"""Delivered files, the resumed fetch, snapshots under a stable name, and alerts that change."""

import collections
import datetime as dt
import os
import sys

import pytest
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from airshed import schema as S
from airshed.operators import answers as ans
from airshed.operators import answers_sql
from airshed.plans import jobs
from airshed.sources import live_service
from airshed.streaming import alerts

from .oracle import canonical, duck

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER = "Date,CBSA Code,AQI,Category,Defining Parameter,Number of Sites Reporting,city_ascii,state_id,state_name,lat,lng,population,density,timezone"


def history_file(path, rows):
    path.write_text("\n".join([HEADER, *rows]) + "\n", encoding="utf-8")
    return str(path)


class CountingService:
    """A made-up service that notes each request in a file, and breaks down from a given day on."""

    def __init__(self, notes, broken_from=99):
        self.notes, self.broken_from = notes, broken_from

    def __call__(self, cbsa_code, params):
        if cbsa_code >= self.broken_from:
            raise RuntimeError("made to stop for the test")
        with open(os.path.join(self.notes, str(os.getpid())), "a") as f:
            f.write(f"{cbsa_code} {params['date']}\n")
        return 200, "[]", None


def test_a_resumed_fetch_asks_only_what_is_missing(spark, tmp_path):
    areas = spark.createDataFrame([(k, "A", "XX", "X", 1.0, 2.0, None, None, None) for k in range(3)], S.AREA)
    grid, store, notes = ans.request_grid(areas), str(tmp_path / "store"), tmp_path / "notes"
    notes.mkdir()
    asked = lambda: collections.Counter(line for f in notes.iterdir() for line in f.read_text().splitlines())
    # One area's days were answered before the stop.
    live_service.fetch_missing(grid.where("cbsa_code = 0"), CountingService(str(notes)), store)
    with pytest.raises(PySparkException):
        live_service.fetch_missing(grid, CountingService(str(notes), broken_from=1), store)
    assert sum(asked().values()) == 41
    stored = live_service.fetch_missing(grid, CountingService(str(notes)), store)
    assert len(asked()) == 3 * 41 and set(asked().values()) == {1}
    assert stored.count() == 3 * 41 == stored.select("request_id").distinct().count() and stored.where("fetched_at is null").count() == 0


def test_alerts_equal_live_observations(spark, smallest):
    found = jobs.streaming_alerts(spark, smallest)
    wanted = duck(smallest).sql(f"SELECT cbsa_code, date, aqi, category, defining_parameter, city_ascii FROM ({answers_sql.LIVE_OBSERVATIONS}) WHERE aqi > 100")
    rows = found.collect()
    assert canonical([tuple(r)[:6] for r in rows]) == canonical(wanted.fetchall())
    assert all(r["priority"] == (r["cluster"] == 3) for r in rows)


def test_later_answers_change_and_withdraw_alerts(spark, tmp_path):
    areas = spark.createDataFrame([(k, f"T{k}", "XX", "X", 1.0, 2.0, None, None, None) for k in range(4)], S.AREA)
    day, hour = dt.date(2025, 11, 5), lambda h: dt.datetime(2025, 11, 6, h)
    body = lambda aqi: '[{"AQI": %d, "ParameterName": "O3", "Category": {"Number": 1, "Name": "c"}}]' % aqi
    answer = lambda i, area, aqi, h: (i, area, day, 200, body(aqi), None, hour(h))
    # Area 0 gets worse, 1 recovers, 2 has its newer answer arrive first, 3 is raised late, 9 is unknown.
    landings = [[answer(1, 0, 120, 1), answer(2, 1, 150, 1), answer(3, 2, 180, 5), answer(4, 3, 40, 1), answer(5, 9, 300, 1)],
                [answer(6, 0, 160, 2), answer(7, 1, 30, 2), answer(8, 2, 20, 2), answer(9, 3, 101, 2)]]
    found = []
    for k, rows in enumerate(landings):
        spark.createDataFrame(rows, S.RESPONSES).coalesce(1).write.parquet(str(tmp_path / "landing" / str(k)))
        table = alerts.run_alerts(spark, str(tmp_path / "landing" / "*"), areas)
        found.append({(r["cbsa_code"], r["aqi"]) for r in alerts.read_alerts(spark, table).collect()})
    assert found == [{(0, 120), (1, 150), (2, 180)}, {(0, 160), (2, 180), (3, 101)}]
