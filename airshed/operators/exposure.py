"""How many people lived under how bad air, by year and state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Person-days are counted above each of these indexes.
LIMITS = (50, 100, 150)


def population_exposure(final: DataFrame, limits: tuple[int, ...] = LIMITS) -> DataFrame:
    """Person-days per year and state, and per year for the nation (null state).

    Every measured day counts as many person-days as its area has people.  An
    area's population and state are its first non-null ones by date; areas
    without a positive, finite population are left out, and those without a
    state count for the nation only.  The days are reduced to one row per area
    and year before anything else happens to them.
    """
    day = F.coalesce(F.unix_date("date"), F.lit(2**31 - 1))
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), day)).alias(c)
    measured = F.col("date").isNotNull() & F.col("aqi").isNotNull()
    years = final.where("cbsa_code is not null").groupBy("cbsa_code", F.year("date").alias("year")).agg(
        first("population"), first("state_id"), F.count_if(measured).alias("n_days"), F.sum(F.when(measured, F.col("aqi"))).alias("total"),
        *[F.count_if(measured & (F.col("aqi") > n)).alias(f"over_{n}") for n in limits])
    # One row per year of an area, so its window is short.
    of_area = Window.partitionBy("cbsa_code").orderBy(F.asc_nulls_last("year")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    people = F.col("population")
    years = years.select(
        "year", "n_days", "total", *[f"over_{n}" for n in limits],
        *[F.first(c, ignorenulls=True).over(of_area).alias(c) for c in ("population", "state_id")]).where(
        (F.col("n_days") > 0) & (people > 0) & (people < float("inf")))
    nation = F.lit(None).cast("string")
    counted = years.withColumn("state_id", F.explode(
        F.when(F.col("state_id").isNull(), F.array(nation)).otherwise(F.array("state_id", nation))))
    return counted.groupBy("year", "state_id").agg(
        F.count("*").alias("n_areas"), F.sum(people * F.col("n_days")).alias("person_days"),
        (F.sum(people * F.col("total")) / F.sum(people * F.col("n_days"))).alias("avg_aqi"),
        *[F.sum(people * F.col(f"over_{n}")).alias(f"over_{n}") for n in limits])
