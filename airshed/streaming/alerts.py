"""Alerts for unhealthy readings while live answers arrive.

A later answer can raise, change or withdraw the alert of its area and day.  So
each micro-batch appends a line for every area and day whose counting answer
changed: the alert, or that there is none (any more).  A reader takes the line
of the latest answer per area and day.  Nothing is rewritten, and a batch
that is written twice after a restart changes nothing, as its lines are equal.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import answers as ans
from ..session import checkpoint_dir
from ..settings import DEFAULT, LiveWindow
from .answers import latest_stream, stream_folder

#: Readings above this index raise an alert.
ALERT_ABOVE = 100
_ALERT = "aqi int, category string, defining_parameter string, city string"
_LINES = f"cbsa_code int, date date, fetched_at timestamp, request_id long, {_ALERT}, raised boolean"


def alert_lines(changed: DataFrame, areas: DataFrame, window: LiveWindow = DEFAULT.live) -> DataFrame:
    """One line per counting answer of a known area and day of the window: its alert, or that it raises none."""
    known = ans.in_window(changed, areas, window)
    raised = ans.live_observations(ans.judge(known), areas).where(F.col("aqi") > ALERT_ABOVE).select(
        "cbsa_code", "date", "aqi", "category", "defining_parameter", F.col("city_ascii").alias("city"), F.lit(True).alias("raised"))
    lines = known.select("cbsa_code", "date", "fetched_at", "request_id").join(raised, ["cbsa_code", "date"], "left")
    return lines.withColumn("raised", F.coalesce("raised", F.lit(False)))


def run_alerts(spark: SparkSession, source: str, areas: DataFrame, window: LiveWindow = DEFAULT.live,
               files_per_batch: int | None = None) -> str:
    """Run the alert stream over everything landed so far; returns the folder of its lines."""
    checkpoint_dir(spark)
    base = stream_folder(spark, source, "alerts")
    table = os.path.join(base, "lines")

    def append(changed: DataFrame, _: int) -> None:
        alert_lines(changed, areas, window).write.mode("append").parquet(table)

    query = (
        latest_stream(spark, source, files_per_batch).writeStream.outputMode("update").foreachBatch(append)
        .option("checkpointLocation", os.path.join(base, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    return table


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alerts that stand: ``cbsa_code``, ``date``, ``aqi``, ``category``, ``defining_parameter`` and ``city``."""
    try:
        lines = spark.read.schema(_LINES).parquet(table)
    except AnalysisException:
        lines = spark.createDataFrame([], _LINES)
    columns = [part.split()[0] for part in _ALERT.split(", ")]
    newest = lines.groupBy("cbsa_code", "date").agg(
        F.max_by(F.struct(*columns, "raised"), F.struct("fetched_at", "request_id")).alias("line"))
    return newest.where("line.raised").select("cbsa_code", "date", *[f"line.{c}" for c in columns])


def with_priority(alerts: DataFrame, clusters: DataFrame, n_clusters: int) -> DataFrame:
    """Add each city's ``cluster``, and ``priority`` for the last one, which has the highest mean index."""
    # One row per city, so no alert is repeated.
    joined = alerts.join(clusters.select("city", "cluster"), "city", "left")
    return joined.select(
        "cbsa_code", "date", "aqi", "category", "defining_parameter", "city", "cluster",
        F.coalesce(F.col("cluster") == n_clusters - 1, F.lit(False)).alias("priority"))
