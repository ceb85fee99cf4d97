"""Each area's daily index, kept current from the readings of single sites as they arrive.

A micro-batch first appends its readings to a log, the last delivered one per
site, day and pollutant.  Then it works out the index of every area's day it
touched from all that the log holds of that day, and appends a line with it.
The last line of a day counts.  So readings may arrive in any order, a late
revision can raise, lower or withdraw an index, nothing is rewritten, and a
batch that runs twice after a stop only repeats equal lines.  The log is kept by
year, so a batch reads the years it touches.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..operators.common import bounded_broadcast, keep_last, null_safe_join
from ..operators.site_audit import pollutant
from ..session import checkpoint_dir
from .answers import stream_folder

_DAY = ["cbsa_code", "date"]
_READING = [*_DAY, "site_id", "pollutant"]
_LOG = "cbsa_code int, date date, site_id string, pollutant string, reading_id long, aqi int, parameter string, year int"
_INDEX = "aqi int, defining_parameter string, defining_site string, sites_reporting int"
_LINES = f"cbsa_code int, date date, {_INDEX}, batch long"


def last_delivered(readings: DataFrame) -> DataFrame:
    """The reading with the largest id per area, day, site and pollutant, null being a pollutant of its own."""
    return keep_last(readings, _READING, F.col("reading_id"), ["reading_id", "aqi", "parameter"])


def daily_index(readings: DataFrame) -> DataFrame:
    """The greatest counting reading per area and day, with the pollutant and site that set it (ties: the least id).

    A day whose readings all lost their value has a null index.
    """
    rank = F.when(F.col("aqi").isNotNull(), F.struct("aqi", (-F.col("reading_id")).alias("earlier"), "parameter", "site_id"))
    sites = last_delivered(readings).groupBy(*_DAY, "site_id").agg(F.max(rank).alias("best"))
    days = sites.groupBy(*_DAY).agg(F.max("best").alias("best"), F.count("best").cast("int").alias("sites_reporting"))
    return days.select(*_DAY, "best.aqi", F.col("best.parameter").alias("defining_parameter"),
                       F.col("best.site_id").alias("defining_site"), "sites_reporting")


def run_site_index(spark: SparkSession, source: str, files_per_batch: int | None = None) -> str:
    """Take in everything landed since the last run; returns the folder of the index lines."""
    checkpoint_dir(spark)
    base = stream_folder(spark, source, "site_index")
    log, lines = os.path.join(base, "readings"), os.path.join(base, "index")

    def take_in(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        named = batch.withColumn("pollutant", pollutant("parameter"))
        last_delivered(named).withColumn("year", F.year("date")).write.mode("append").partitionBy("year").parquet(log)
        touched = bounded_broadcast(batch.select(*_DAY).distinct())
        years = [r["year"] for r in touched.select(F.year("date").alias("year")).distinct().collect()]
        known = session.read.schema(_LOG).parquet(log).where(F.col("year").isin(years))
        of_days = null_safe_join(known, touched, _DAY, "left_semi")
        daily_index(of_days).withColumn("batch", F.lit(number).cast("long")).write.mode("append").parquet(lines)

    reader = spark.readStream.schema(S.SITE_READINGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = reader.parquet(source).writeStream.foreachBatch(take_in).option(
        "checkpointLocation", os.path.join(base, "checkpoint")).trigger(availableNow=True).start()
    query.awaitTermination()
    return lines


def read_index(spark: SparkSession, lines: str) -> DataFrame:
    """The index that stands for each area and day."""
    try:
        found = spark.read.schema(_LINES).parquet(lines)
    except AnalysisException:
        found = spark.createDataFrame([], _LINES)
    columns = [part.split()[0] for part in _INDEX.split(", ")]
    return keep_last(found, _DAY, F.col("batch"), columns).where("aqi is not null")
