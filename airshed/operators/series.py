"""Unbroken daily series per area, with the missing days estimated and marked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_free_series(final: DataFrame) -> DataFrame:
    """One row per area and day from its first to its last measured day.

    A missing day lies on the straight line between the measured days around
    it; ``gap_days`` says how many missing days stand together there, so that
    estimates in long gaps can be left out.  Measured days have 0.
    """
    measured = final.where("cbsa_code is not null and date is not null and aqi is not null").select("cbsa_code", "date", "aqi")
    # One row per day, so an area's window is no longer than its span in days.
    by_day = Window.partitionBy("cbsa_code").orderBy("date")
    steps = measured.select(
        "*", F.coalesce(F.date_diff(F.lead("date").over(by_day), "date"), F.lit(1)).alias("days"), F.lead("aqi").over(by_day).alias("next"))
    filled = steps.withColumn("step", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
    known = F.col("step") == 0
    slope = (F.col("next") - F.col("aqi")) / F.col("days")
    return filled.select(
        "cbsa_code", F.date_add("date", F.col("step")).alias("date"),
        F.when(known, F.col("aqi").cast("double")).otherwise(F.col("aqi") + slope * F.col("step")).alias("aqi"),
        known.alias("measured"), F.when(known, F.lit(0)).otherwise(F.col("days") - 1).alias("gap_days"))
