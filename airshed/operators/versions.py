"""Every version an area's day went through while the sources were loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import answers as A

_VALUES = ("aqi", "category", "defining_parameter", "sites_reporting")


def reading_versions(base: DataFrame, judged: DataFrame) -> DataFrame:
    """One row per version of an area's day, numbered from 1.

    ``base`` is the numbered base table, ``judged`` every considered answer
    with its outcome, superseded ones included.  Base rows load first, by
    ``row_id``, then the answers in the order they were fetched.  After each
    the day shows the latest answer if that is accepted, else the last base
    row, else nothing (source ``none``); what changes neither source nor values
    is no new version.  A null area or day is a key like any other.
    """
    rows = base.select(
        "cbsa_code", "date", "row_id", F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("long").alias("request_id"),
        F.lit("base").alias("source"), F.struct(*_VALUES).alias("given"))
    reading = F.struct(
        F.col("__first.AQI").cast("int").alias("aqi"), F.col("__first.Category.Name").alias("category"),
        F.col("__first.ParameterName").alias("defining_parameter"), F.lit(1).alias("sites_reporting"))
    accepted = F.col("outcome") == A.ACCEPTED
    answers = judged.select(
        "cbsa_code", "date", F.lit(None).cast("long").alias("row_id"), "fetched_at", "request_id",
        F.when(accepted, F.lit("live")).alias("source"), F.when(accepted, reading).alias("given"))
    # The events of one area's day: its deliveries and the requests made for it.
    loaded = Window.partitionBy("cbsa_code", "date").orderBy(F.asc_nulls_last("row_id"), "fetched_at", "request_id")
    last_base = F.last(F.when(F.col("source") == "base", F.col("given")), ignorenulls=True).over(loaded)
    events = rows.unionByName(answers).withColumn("last_base", last_base)
    shown = F.coalesce("given", "last_base")
    source = F.coalesce("source", F.when(F.col("last_base").isNotNull(), F.lit("base")), F.lit("none"))
    events = events.withColumn("stands", F.struct(source.alias("source"), *[shown[c].alias(c) for c in _VALUES]))
    nothing = F.struct(F.lit("none").alias("source"), *[F.lit(None).cast(t).alias(c) for c, t in zip(_VALUES, ("int", "string", "string", "int"))])
    changed = ~F.col("stands").eqNullSafe(F.coalesce(F.lag("stands").over(loaded), nothing))
    versions = events.withColumn("changed", changed).where("changed")
    following: Column = F.lead(F.lit(True)).over(loaded)
    return versions.select(
        "cbsa_code", "date", F.row_number().over(loaded).alias("version"), "stands.*", "row_id", "request_id",
        following.isNull().alias("current"))
