"""Asking the live observation service for the request grid, from the executors.

Each grid row is one request.  The grid is cut into ``max_concurrent``
partitions, so at most that many tasks (each asking one request at a time)
talk to the service at once, whatever the cluster size.  A task retry or a
second action would ask again, so the answers are written to storage once
(``store_answers``) and every later step reads the stored copy.

A transport is any picklable callable taking the area code a request is
made for and the request parameters, and returning ``(status, body, error)``;
the HTTP transport sends only the parameters.  The access key lives inside the
transport: it is added to the request there and never appears in a column,
a plan or a message.

The grid may have a column ``more``, a map of strings, with further parameters
of each request.
"""

from __future__ import annotations

import http.client
import os
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..session import ship_package
from ..settings import DEFAULT, LiveWindow

ANSWER = T.StructType([
    T.StructField("cbsa_code", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

Transport = Callable[[int, dict], tuple]


class HttpTransport:
    """GET requests to the service's historical observation endpoint, no retry."""

    def __init__(self, url: str, key_env: str, timeout: float = DEFAULT.live.timeout_seconds):
        self.url = url
        self.key_env = key_env
        self.timeout = timeout

    def __call__(self, cbsa_code: int, params: dict) -> tuple:
        query = dict(params, API_KEY=os.environ.get(self.key_env, ""))
        try:
            with urllib.request.urlopen(f"{self.url}?{urllib.parse.urlencode(query)}", timeout=self.timeout) as r:
                return r.status, r.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as exc:
            try:
                return exc.code, exc.read().decode("utf-8", "replace"), None
            except (OSError, http.client.HTTPException) as broken:
                return exc.code, None, failure_class(broken)
        except (OSError, http.client.HTTPException) as exc:
            return None, None, failure_class(exc)


def failure_class(exc: Exception) -> str:
    """``timeout`` or ``connection``.  Only the class is kept: a message could carry the URL and its key."""
    reason = exc.reason if isinstance(exc, urllib.error.URLError) else exc
    return "timeout" if isinstance(reason, TimeoutError) else "connection"


def request_params(latitude: float, longitude: float, request_date: str, distance: int) -> dict:
    """The parameters of one request, without the access key."""
    return {"format": "json", "latitude": latitude, "longitude": longitude,
            "date": request_date, "distance": distance}


def ask(requests: pd.DataFrame, transport: Transport, distance: int) -> pd.DataFrame:
    """The answer to each request, asked one at a time."""
    out = {name: [] for name in ANSWER.fieldNames()}
    for row in requests.itertuples(index=False):
        params = request_params(row.latitude, row.longitude, row.request_date, distance)
        status, body, error = transport(row.cbsa_code, params | dict(getattr(row, "more", None) or {}))
        out["cbsa_code"].append(row.cbsa_code)
        out["date"].append(row.date)
        out["status"].append(status)
        out["body"].append(body)
        out["error"].append(error)
        out["fetched_at"].append(pd.Timestamp.now("UTC"))
    return pd.DataFrame(out).astype({"status": "Int32", "cbsa_code": "Int32"})


def fetch_answers(grid: DataFrame, transport: Transport, window: LiveWindow = DEFAULT.live) -> DataFrame:
    """One answer per grid row: (cbsa_code, date, status, body, error) as the service gave it, and when."""
    distance = window.distance_miles

    def ask_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for requests in batches:
            yield ask(requests, transport, distance)

    ship_package(grid.sparkSession)
    more = ["more"] if "more" in grid.columns else []
    requests = grid.select("cbsa_code", "date", "latitude", "longitude", "request_date", *more)
    return requests.repartition(window.max_concurrent_requests).mapInPandas(ask_all, ANSWER)


def store_answers(spark: SparkSession, answers: DataFrame, path: str) -> DataFrame:
    """Write the answers once to ``path`` (a new folder) and return the stored copy.

    Later steps read only the stored copy, so a retried task or a second
    action never asks the service again.
    """
    answers.write.parquet(path)
    return spark.read.schema(ANSWER).parquet(path)


def stored_answers(spark: SparkSession, store: str) -> DataFrame:
    """The answers kept in ``store``, as the table of stored answers has them; none if there is no such folder yet."""
    try:
        return spark.read.schema(S.RESPONSES).parquet(store)
    except AnalysisException:
        return spark.createDataFrame([], S.RESPONSES)


def fetch_missing(
    grid: DataFrame, transport: Transport, store: str, window: LiveWindow = DEFAULT.live, parts: int = 8,
) -> DataFrame:
    """Ask for the grid rows that have no answer in ``store``, keep the answers there and return them all.

    The grid is asked in ``parts``, one after the other, and each part's
    answers appear in the store in one step.  So a stop costs at most the
    answers of one part.
    """
    spark = grid.sparkSession
    # One request per area and day, so the two make an id.
    request_id = F.col("cbsa_code").cast("long") * (1 << 32) + F.unix_date("date")
    for k in range(parts):
        part = grid.where(F.pmod(F.xxhash64("cbsa_code", "date"), F.lit(parts)) == k)
        missing = part.join(stored_answers(spark, store).select("cbsa_code", "date"), ["cbsa_code", "date"], "left_anti")
        fetch_answers(missing, transport, window).withColumn("request_id", request_id).select(
            *S.RESPONSES.fieldNames()).write.mode("append").parquet(store)
    return stored_answers(spark, store)
