"""Monitoring sites whose readings drift away from the other sites of their area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .site_audit import counting_readings


def offsets(readings: DataFrame) -> DataFrame:
    """Each counting reading's distance from the median of all other sites with the same area, day and pollutant.

    Without the reading at place ``at`` of a day's sorted readings, the k-th of
    the others is the k-th of all, or the next one from ``at`` on.  So the two
    middle ones are found among three readings of the day, which all its rows
    can share, and no row needs a list of the others.
    """
    same_day = Window.partitionBy("cbsa_code", "date", "parameter")
    placed = counting_readings(readings).select(
        "*", F.row_number().over(same_day.orderBy("aqi", "site_id")).alias("at"), F.count("*").over(same_day).alias("n"))
    low, high = F.floor(F.col("n") / 2), F.floor((F.col("n") + 1) / 2)
    value = lambda place: F.max(F.when(F.col("at") == place, F.col("aqi"))).over(same_day)
    middle = placed.select("*", low.alias("low"), high.alias("high"), *[
        value(place).alias(name) for name, place in (("at_low", low), ("after_low", low + 1), ("at_high", high), ("after_high", high + 1))])

    def other(place: str) -> Column:
        return F.when(F.col(place) < F.col("at"), F.col(f"at_{place}")).otherwise(F.col(f"after_{place}"))

    return middle.where("n > 1").select(
        "cbsa_code", "site_id", "date", "parameter", (F.col("aqi") - (other("low") + other("high")) / 2).alias("offset"))


def site_drift(readings: DataFrame) -> DataFrame:
    """Per area, site, pollutant and year: days compared, the median offset, and its change since the year before that has one."""
    years = offsets(readings).groupBy("cbsa_code", "site_id", "parameter", F.year("date").alias("year")).agg(
        F.count("*").alias("n_days"), F.median("offset").alias("median_offset"))
    earlier = Window.partitionBy("cbsa_code", "site_id", "parameter").orderBy("year")
    return years.withColumn("change", F.col("median_offset") - F.lag("median_offset").over(earlier))
