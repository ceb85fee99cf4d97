"""Whether an area's air got better or worse over the years, with the season taken out.

The seasonal Kendall test compares each month only with the same month of other
years, and only by which value is higher, so neither seasons nor spikes weigh.
The slope is the median of all those pairs' yearly changes (Sen's slope).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir

#: The normal deviate beyond which a trend counts, at a twentieth chance of error.
SIGNIFICANT = 1.96


def area_trend_test(rows: DataFrame) -> DataFrame:
    """One row per area with values of one calendar month in two years.

    Rows without area, day or index take no part; missing months are skipped.
    An area has at most one value per month, so its pairs are bounded by the
    span of years however many rows it has.
    """
    checkpoint_dir(rows.sparkSession)
    measured = rows.where("cbsa_code is not null and date is not null and aqi is not null")
    monthly = measured.groupBy("cbsa_code", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.avg("aqi").alias("value")).checkpoint()
    later = monthly.select("cbsa_code", "month", F.col("year").alias("later_year"), F.col("value").alias("later"))
    pairs = monthly.join(later, ["cbsa_code", "month"]).where("later_year > year")
    change = F.col("later") - F.col("value")
    compared = pairs.groupBy("cbsa_code").agg(
        F.count("*").alias("n_pairs"), F.sum(F.signum(change).cast("long")).alias("s"),
        F.median(change / (F.col("later_year") - F.col("year"))).alias("slope"))
    n = F.col("n")
    spread = monthly.groupBy("cbsa_code", "month").agg(F.count("*").alias("n")).groupBy("cbsa_code").agg(
        F.sum("n").alias("n_values"), (F.sum(n * (n - 1) * (2 * n + 5)) / 18).alias("v"))
    z = (F.col("s") - F.signum("s")) / F.sqrt("v")
    trend = F.when(F.col("z") > SIGNIFICANT, "worse").when(F.col("z") < -SIGNIFICANT, "better").otherwise("none")
    return compared.join(spread, "cbsa_code").withColumn("z", z).select(
        "cbsa_code", "n_values", "n_pairs", "s", "slope", "z", trend.alias("trend"))
