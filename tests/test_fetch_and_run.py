"""The executor-side fetch with a made-up transport, and the whole run's outputs."""

import datetime as dt
import http.client
import os
import sys
import tempfile
import urllib.error
import urllib.request

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from airshed import schema as S
from airshed.operators import answers as ans
from airshed.session import fresh_folder
from airshed.sources import live_service

# The fake transport travels to the workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SECRET = "made-up-key-for-test"


class FakeService:
    """A made-up service: times out on odd days, rate-limits day 2, else answers one reading."""

    def __init__(self, key: str):
        self.key = key

    def __call__(self, cbsa_code, params):
        assert "API_KEY" not in params and self.key not in str(params)
        day = int(params["date"][8:10])
        if day % 2 == 1:
            return None, None, "timeout"
        if day == 2:
            return 429, "<html>slow down</html>", None
        return 200, '[{"AQI": %d, "ParameterName": "O3", "Category": {"Number": 1, "Name": "Good"}}]' % day, None


def test_fetch_asks_once_per_grid_row_and_stores_answers(spark):
    areas = spark.createDataFrame(
        [(10, "A", "XX", "X", 1.0, 2.0, None, None, None), (11, "B", "XX", "X", 3.0, 4.0, None, None, None)],
        S.AREA)
    grid = ans.request_grid(areas)
    answers = live_service.fetch_answers(grid, FakeService(SECRET))
    assert answers.rdd.getNumPartitions() == 15
    stored = live_service.store_answers(spark, answers, fresh_folder(tempfile.mkdtemp(), "answers"))
    rows = stored.collect()
    assert len(rows) == 82
    assert {(r["cbsa_code"], r["date"]) for r in rows} == {(r["cbsa_code"], r["date"]) for r in grid.collect()}
    by_day = {r["date"].day: r for r in rows if r["cbsa_code"] == 10 and r["date"].month == 11}
    assert by_day[1]["status"] is None and by_day[1]["error"] == "timeout" and by_day[1]["body"] is None
    assert by_day[2]["status"] == 429
    assert by_day[4]["status"] == 200 and '"AQI": 4' in by_day[4]["body"]
    assert all(SECRET not in str(tuple(r)) for r in rows)
    judged = stored.select(F.col("date"), F.col("status"), F.col("body"), F.col("error"))
    assert judged.count() == 82


def test_request_params_carry_no_key():
    params = live_service.request_params(1.5, -2.5, "2025-11-01T00-0000", 25)
    assert params == {"format": "json", "latitude": 1.5, "longitude": -2.5,
                      "date": "2025-11-01T00-0000", "distance": 25}


def test_http_transport_reports_only_the_failure_class(monkeypatch):
    import socket
    import urllib.error
    import urllib.request

    monkeypatch.setenv("AIRSHED_TEST_KEY", SECRET)
    seen = []

    def refuse(url, timeout):
        seen.append(url)
        raise urllib.error.URLError(ConnectionRefusedError(f"refused {url}"))

    def slow(url, timeout):
        raise socket.timeout("timed out")

    # No request leaves the process: urlopen is replaced by made-up failures.
    transport = live_service.HttpTransport("https://service.invalid/aq/observation", "AIRSHED_TEST_KEY", 1.0)
    params = live_service.request_params(1.0, 2.0, "2025-11-01T00-0000", 25)
    monkeypatch.setattr(urllib.request, "urlopen", refuse)
    assert transport(10, params) == (None, None, "connection")
    assert SECRET in seen[0]
    monkeypatch.setattr(urllib.request, "urlopen", slow)
    assert transport(10, params) == (None, None, "timeout")


@pytest.mark.parametrize("raised, wanted", [
    (http.client.IncompleteRead(b"x"), "connection"),
    (http.client.BadStatusLine("?"), "connection"),
    (urllib.error.URLError(TimeoutError()), "timeout"),
    (TimeoutError(), "timeout"),
    (ConnectionResetError(), "connection"),
])
def test_a_broken_reply_is_an_answer_with_its_failure(monkeypatch, raised, wanted):
    def fail(*_, **__):
        raise raised

    monkeypatch.setattr(urllib.request, "urlopen", fail)
    assert live_service.HttpTransport("http://service.example", "NO_KEY")(1, {}) == (None, None, wanted)
