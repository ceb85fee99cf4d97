"""The yearly mean index on an even grid between the measured areas."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import bounded_broadcast
from .episodes import EARTH_RADIUS_MILES, great_circle_miles

#: An area has a say at map points up to this far away.
REACH_MILES = 100.0


def map_points(areas: DataFrame, miles: float = REACH_MILES) -> DataFrame:
    """``cbsa_code``, ``lat``, ``lng`` and ``weight`` of every whole-degree point within ``miles`` of an area.

    Only the points of a box around the area are looked at; it is as wide as
    the circle of that radius, and goes all the way round at a pole.  Areas
    with a null, non-finite or impossible coordinate have no points.
    """
    reach = math.degrees(miles / EARTH_RADIUS_MILES) + 1e-9
    valid = F.col("cbsa_code").isNotNull() & F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180)
    placed = areas.where(valid).select("cbsa_code", F.col("lat").alias("lat0"), F.col("lng").alias("lng0"))
    rows = placed.withColumn("lat", F.explode(F.sequence(
        F.greatest(F.ceil(F.col("lat0") - reach), F.lit(-90)).cast("int"), F.least(F.floor(F.col("lat0") + reach), F.lit(90)).cast("int"))))
    half = F.degrees(F.asin(F.sin(F.radians(F.lit(reach))) / F.cos(F.radians("lat0")))) + 1e-9
    around = F.when(F.abs("lat0") + reach < 90, F.sequence(F.ceil(F.col("lng0") - half).cast("int"), F.floor(F.col("lng0") + half).cast("int"))).otherwise(
        F.sequence(F.lit(-180), F.lit(179)))
    points = rows.withColumn("lng", F.explode(around)).withColumn("lng", (F.pmod(F.col("lng") + 180, F.lit(360)) - 180).cast("int"))
    away = points.withColumn("miles", great_circle_miles(*[F.col(c) for c in ("lat0", "lng0", "lat", "lng")])).where(F.col("miles") <= miles)
    near = F.greatest("miles", F.lit(1.0))
    return away.select("cbsa_code", "lat", "lng", (1 / (near * near)).alias("weight"))


def pollution_map(final: DataFrame, areas: DataFrame, miles: float = REACH_MILES) -> DataFrame:
    """Per year and map point the mean of the areas within reach, nearer ones weighing more (inverse squared distance)."""
    means = final.where("cbsa_code is not null and date is not null and aqi is not null").groupBy(
        "cbsa_code", F.year("date").alias("year")).agg(F.avg("aqi").alias("mean"))
    points = bounded_broadcast(map_points(areas, miles))
    return means.join(points, "cbsa_code").groupBy("year", "lat", "lng").agg(
        F.count("*").alias("n_areas"), (F.sum(F.col("mean") * F.col("weight")) / F.sum("weight")).alias("avg_aqi"))
