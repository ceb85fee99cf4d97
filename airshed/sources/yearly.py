"""A table kept by calendar year, of which single years can be replaced.

Every write goes to a folder of its own; then one log file names that folder
for the years it holds.  Readers take each year from the folder named last, so
years that did not change are never written again, and a write that breaks off
changes nothing.  Rows without a date are kept as year 0.
"""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from ..session import fresh_folder

_LOG = "years"
_LOG_SCHEMA = "number long, year int, path string"
YEAR = "stored_year"


def year_of(date: str = "date"):
    return F.coalesce(F.year(date), F.lit(0))


def written_years(spark: SparkSession, name: str) -> DataFrame:
    """Every year ever written: the ``number`` of the write, the ``year`` and the ``path`` of its folder."""
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(os.path.join(name, _LOG))
    except AnalysisException:
        return spark.createDataFrame([], _LOG_SCHEMA)


def write_years(table: DataFrame, name: str, years: list[int] | None = None) -> list[int]:
    """Write ``table`` as the new content of ``years``, by default those it has rows of; returns them."""
    spark = table.sparkSession
    path = fresh_folder(os.path.join(name, "data"), "years")
    # One year's rows lie in a few tasks each, so that they don't end in a file per task and year.
    table.withColumn(YEAR, year_of()).repartition(YEAR, F.pmod(F.xxhash64("cbsa_code"), F.lit(8))).write.partitionBy(YEAR).parquet(path)
    if years is None:
        stored = spark.read.schema(_schema(table.schema)).parquet(path)
        years = sorted(r[YEAR] for r in stored.select(YEAR).distinct().collect())
    number = (written_years(spark, name).agg(F.max("number")).first()[0] or 0) + 1
    spark.createDataFrame([(number, y, path) for y in years], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(name, _LOG))
    return years


def _schema(columns: StructType) -> StructType:
    return StructType([*columns.fields]).add(YEAR, IntegerType())


def read_years(spark: SparkSession, name: str, columns: StructType, years: list[int] | None = None) -> DataFrame:
    """The newest content of all years, or of the given ones."""
    newest = written_years(spark, name).groupBy("year").agg(F.max_by("path", "number").alias("path"))
    folders = defaultdict(list)
    for row in newest.collect():  # one row per calendar year
        if years is None or row["year"] in years:
            folders[row["path"]].append(row["year"])
    table = spark.createDataFrame([], columns)
    for path, held in folders.items():
        part = spark.read.schema(_schema(columns)).parquet(path).where(F.col(YEAR).isin(held))
        table = table.unionByName(part.drop(YEAR))
    return table
