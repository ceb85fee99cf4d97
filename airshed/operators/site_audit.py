"""Which monitoring sites set an area's daily index, and whether the history agrees with them.

A site and a pollutant can be delivered several times for a day; the reading
delivered last counts.  An area's index of a day is its greatest counting
reading, and every site that reaches it defines the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pollutant(column: str) -> Column:
    """A pollutant's name without case and edge spaces."""
    return F.lower(F.trim(column))


def counting_readings(readings: DataFrame) -> DataFrame:
    """Per area, site, day and pollutant (null being one of its own) the value delivered last, if it has one."""
    last = readings.groupBy("cbsa_code", "site_id", "date", pollutant("parameter").alias("parameter")).agg(
        F.max_by("aqi", "reading_id").alias("aqi"))
    return last.where(F.col("aqi").isNotNull())


def defining_site_audit(readings: DataFrame, history: DataFrame) -> DataFrame:
    """One row per area and site with a counting reading.

    ``days_measured`` and ``days_defining`` count its days; ``days_compared``
    those defined days for which the history's last delivered row has an index,
    ``index_agrees`` and ``parameter_agrees`` how many of them the history has
    with the same index, and with a pollutant by which the site reached it.
    """
    # All readings of an area's day fit one task many times over: a few per site.
    of_day = Window.partitionBy("cbsa_code", "date")
    counting = counting_readings(readings).withColumn("top", F.max("aqi").over(of_day))
    sites = counting.groupBy("cbsa_code", "date", "site_id").agg(
        F.max("top").alias("top"), F.bool_or(F.col("aqi") == F.col("top")).alias("defines"),
        F.collect_set(F.when(F.col("aqi") == F.col("top"), F.col("parameter"))).alias("parameters"))
    delivered = history.where("cbsa_code is not null and date is not null").groupBy("cbsa_code", "date").agg(
        F.max_by("aqi", "line_no").alias("given"), pollutant(F.max_by("defining_parameter", "line_no")).alias("given_parameter"))
    compared = F.col("defines") & F.col("given").isNotNull()
    return sites.join(delivered, ["cbsa_code", "date"], "left").groupBy("cbsa_code", "site_id").agg(
        F.count("*").alias("days_measured"), F.count_if("defines").alias("days_defining"),
        F.count_if(compared).alias("days_compared"), F.count_if(compared & (F.col("given") == F.col("top"))).alias("index_agrees"),
        F.count_if(compared & F.array_contains("parameters", F.col("given_parameter"))).alias("parameter_agrees"))
