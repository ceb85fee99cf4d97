"""Regional pollution episodes: unhealthy days of nearby areas that hang together in space and time.

Areas are near each other if the great-circle distance between them is small.
To find such pairs without comparing all areas, each area is put into a cube of
a grid laid through the globe; near areas lie in the same or in touching cubes.
That holds at the poles and across the date line as anywhere else.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .common import bounded_broadcast
from .components import components

EARTH_RADIUS_MILES = 3958.76
#: A day is unhealthy above this index.
UNHEALTHY_ABOVE = 150
#: Areas up to this far apart share an episode.
REACH_MILES = 100.0


def great_circle_miles(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance over the surface of the globe, from degrees."""
    half_lat, half_lng = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lng2 - lng1) / 2)
    h = half_lat * half_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_lng * half_lng
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def near_areas(areas: DataFrame, miles: float = REACH_MILES) -> DataFrame:
    """Pairs ``area`` and ``other`` of different areas at most ``miles`` apart, in both orders.

    Areas with a null or non-finite coordinate are near to none.
    """
    # The straight line through the globe between two points that far apart; rounding may not part them.
    edge = 2 * math.sin(min(miles / EARTH_RADIUS_MILES, math.pi) / 2) * (1 + 1e-9) + 1e-12
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    placed = areas.where(F.col("cbsa_code").isNotNull() & finite("lat") & finite("lng")).select("cbsa_code", "lat", "lng")
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    cubes = placed.select("*", *[F.floor(c / edge).alias(k) for k, c in axes.items()])
    around = cubes.select(F.col("cbsa_code").alias("area"), F.col("lat").alias("lat1"), F.col("lng").alias("lng1"), "x", "y", "z")
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    close = around.join(cubes, list(axes)).where(F.col("area") != F.col("cbsa_code"))
    return close.where(great_circle_miles(F.col("lat1"), F.col("lng1"), F.col("lat"), F.col("lng")) <= miles).select(
        "area", F.col("cbsa_code").alias("other"))


def pollution_episodes(rows: DataFrame, areas: DataFrame, above: int = UNHEALTHY_ABOVE, miles: float = REACH_MILES) -> DataFrame:
    """One row per episode: unhealthy area-days connected by steps of at most a day and ``miles``.

    ``rows`` holds one row per area and day; rows without area, day or index
    take no part.  ``first_area`` is the least code on the first day, and the
    peak is the earliest day, then the least code, with the highest index.
    """
    checkpoint_dir(rows.sparkSession)
    day = F.unix_date("date").cast("long")
    bad = rows.where(F.col("cbsa_code").isNotNull() & F.col("date").isNotNull() & (F.col("aqi") > above)).select(
        "cbsa_code", "date", "aqi", (F.col("cbsa_code").cast("long") * (1 << 32) + day).alias("node")).checkpoint()
    near = bounded_broadcast(near_areas(areas, miles))
    own = bad.select("node", "cbsa_code", "date")
    reached = own.join(near, F.col("cbsa_code") == F.col("area")).select("node", F.col("other").alias("cbsa_code"), "date").unionByName(own)
    reached = reached.withColumn("date", F.explode(F.array("date", F.date_add("date", 1))))
    links = reached.join(bad.select("cbsa_code", "date", F.col("node").alias("b")), ["cbsa_code", "date"]).select(F.col("node").alias("a"), "b")
    grouped = bad.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    by_day = F.unix_date("date").cast("long") * (1 << 32) + F.col("cbsa_code")
    found = grouped.groupBy("component").agg(
        F.min("date").alias("first_date"), F.min_by("cbsa_code", by_day).alias("first_area"), F.max("date").alias("last_date"),
        F.count_distinct("cbsa_code").alias("n_areas"), F.count("*").alias("n_area_days"), F.max("aqi").alias("max_aqi"))
    peaks = grouped.join(found.select("component", F.col("max_aqi").alias("aqi")), ["component", "aqi"]).groupBy("component").agg(
        F.min("date").alias("peak_date"), F.min_by("cbsa_code", by_day).alias("peak_area"))
    return found.join(peaks, "component").drop("component")
