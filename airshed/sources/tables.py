"""Parquet sources read with declared schemas.

The four inputs live as Parquet tables in one folder, one table per name.  The
declared schema is applied by column name, so extra columns a file may carry
are never read and a column of the wrong type fails the scan instead of being
re-inferred.
"""

from __future__ import annotations

import logging
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S

log = logging.getLogger(__name__)

HISTORY = "aqi_history"
ANNUAL = "aqi_annual"
RESPONSES = "aqi_responses"
REFRESH_SCOPE = "refresh_scope"
SITE_READINGS = "aqi_site_readings"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def stream_source(folder: str, name: str) -> str:
    """A path a file stream can watch for one table of ``folder``.

    A stream source must name a folder or a pattern; a pattern matching the
    table's own path works whether the table is one file or a folder of parts.
    """
    path = table_path(folder, name)
    return path[:-1] + "[" + path[-1] + "]"


def _read(spark: SparkSession, path: str, declared) -> DataFrame:
    df = spark.read.schema(declared).parquet(path)
    return df.select(*declared.fieldNames())


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history file.  It is required: a missing table fails the job."""
    path = table_path(folder, HISTORY)
    try:
        return _read(spark, path, S.HISTORY)
    except AnalysisException as exc:
        raise FileNotFoundError(f"history table not found: {path}") from exc


def read_annual(spark: SparkSession, folder: str) -> DataFrame:
    """The stacked yearly extracts.  A missing table warns and reads as empty."""
    path = table_path(folder, ANNUAL)
    try:
        return _read(spark, path, S.ANNUAL)
    except AnalysisException:
        log.warning("no yearly extract found at %s; continuing without extracts", path)
        return spark.createDataFrame([], S.ANNUAL)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Stored answers of the live observation service."""
    return _read(spark, table_path(folder, RESPONSES), S.RESPONSES)


def read_refresh_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Area codes an operator listed for a refresh."""
    return _read(spark, table_path(folder, REFRESH_SCOPE), S.REFRESH_SCOPE)


def read_site_readings(spark: SparkSession, folder: str) -> DataFrame:
    """What single monitoring sites measured."""
    return _read(spark, table_path(folder, SITE_READINGS), S.SITE_READINGS)


def warn_missing_years(annual: DataFrame, expected_years) -> list[int]:
    """Warn for every expected extract year that holds no rows, and return them.

    Only the distinct years reach the driver, a list bounded by the number of
    extract files, never the rows themselves.
    """
    present = {
        r["source_year"]
        for r in annual.select("source_year").where(F.col("source_year").isin(list(expected_years)))
        .distinct().collect()
    }
    missing = [y for y in expected_years if y not in present]
    for year in missing:
        log.warning("yearly extract %s is missing or empty; skipped", year)
    if len(missing) == len(tuple(expected_years)):
        log.warning("no yearly extract is present; the extracts contribute no rows")
    return missing
