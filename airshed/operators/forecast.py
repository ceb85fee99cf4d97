"""Forecast each area's index of a day from earlier days.

Every row gets features that were known the day before: the area's last index,
its means over spans of earlier days, its usual level in that month, and how
yesterday was elsewhere.  A linear model learned from the rows before a cut day
weighs them.  A span without a row falls back to the next longer one, down to
the mean of all learned rows, so every row has a forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir, fresh_folder
from .common import bounded_broadcast

#: Rows before this day teach; all others are forecast.
LEARN_BEFORE = dt.date(2025, 1, 1)
#: The index scale ends here; higher values are taken as this one when learning.
SCALE_END = 500
#: Days that the means look back.
SPANS = (3, 10, 30, 120, 730)
#: Fits of the model.  Each weighs rows less the further the last one missed them, which leads to the least absolute error.
ROUNDS = 5
FEATURES = ("last", *[f"mean_{n}" for n in SPANS], "usual", "elsewhere")


def known_before(rows: DataFrame, learn_before: dt.date = LEARN_BEFORE) -> DataFrame:
    """``cbsa_code``, ``date``, ``aqi``, ``level`` (the index within the scale) and ``FEATURES`` per row.

    ``rows`` holds one row per area and day.
    """
    level = F.greatest(F.lit(0), F.least(F.col("aqi"), F.lit(SCALE_END))).cast("double")
    measured = rows.where("cbsa_code is not null and date is not null and aqi is not null").select(
        "cbsa_code", "date", "aqi", level.alias("level"), F.unix_date("date").alias("day"), F.month("date").alias("month"))
    learned = measured.where(F.col("date") < F.lit(learn_before))
    usual = bounded_broadcast(learned.groupBy("cbsa_code", "month").agg(F.avg("level").alias("usual")))
    everywhere = bounded_broadcast(measured.groupBy((F.col("day") + 1).alias("day")).agg(F.avg("level").alias("elsewhere")))
    mean = learned.agg(F.avg("level")).first()[0] or 0.0
    # One area has at most one row per day, so its window is bounded by the span of years.
    by_day = Window.partitionBy("cbsa_code").orderBy("day")
    # Sums up to a day grow row by row, while a sliding span would be summed anew for every row.
    # Levels are whole numbers, so the difference of two sums is exact.
    sums = {n: by_day.rangeBetween(Window.unboundedPreceding, -n) for n in (1, *[n + 1 for n in SPANS])}
    summed = measured.select(
        "*", F.lag("level").over(by_day).alias("last"),
        *[F.coalesce(F.sum("level").over(w), F.lit(0.0)).alias(f"sum_{n}") for n, w in sums.items()],
        *[F.count("level").over(w).alias(f"count_{n}") for n, w in sums.items()])
    rows_in = {n: F.col("count_1") - F.col(f"count_{n + 1}") for n in SPANS}
    seen = summed.select(*measured.columns, "last", *[
        F.when(held > 0, (F.col("sum_1") - F.col(f"sum_{n + 1}")) / held).alias(f"mean_{n}") for n, held in rows_in.items()])
    seen = seen.join(usual, ["cbsa_code", "month"], "left").join(everywhere, "day", "left")
    longer = [f"mean_{n}" for n in SPANS]
    return seen.select(
        "cbsa_code", "date", "aqi", "level", F.coalesce("last", "usual", F.lit(mean)).alias("last"),
        *[F.coalesce(*longer[k:], "last", "usual", F.lit(mean)).alias(name) for k, name in enumerate(longer)],
        F.coalesce("usual", longer[-1], "last", F.lit(mean)).alias("usual"), F.coalesce("elsewhere", F.lit(mean)).alias("elsewhere"))


def _predicted(weights: list[float], base: float) -> Column:
    return sum((F.col(c) * w for c, w in zip(FEATURES, weights)), F.lit(base))


def next_day_forecast(rows: DataFrame, learn_before: dt.date = LEARN_BEFORE) -> DataFrame:
    """``predicted`` for every measured row from ``learn_before`` on.

    The features go once to the shared checkpoint folder, since both learning
    and forecasting read them.
    """
    spark = rows.sparkSession
    where = fresh_folder(checkpoint_dir(spark), "forecast")
    known_before(rows, learn_before).write.parquet(where)
    stored = spark.read.parquet(where)
    learned = stored.where(F.col("date") < F.lit(learn_before))
    weights, base = [1 / len(FEATURES)] * len(FEATURES), 0.0
    if not learned.isEmpty():
        inputs = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(learned)
        model = LinearRegression(featuresCol="features", labelCol="level", weightCol="weight", solver="normal", regParam=1e-3)
        for _ in range(ROUNDS):
            missed = F.abs(F.col("level") - _predicted(weights, base))
            fitted = model.fit(inputs.withColumn("weight", 1 / F.greatest(missed, F.lit(1.0))))
            # Sums over many rows differ in their last digits from run to run; forecasts shouldn't.
            weights, base = [round(float(w), 6) for w in fitted.coefficients], round(float(fitted.intercept), 4)
    return stored.where(F.col("date") >= F.lit(learn_before)).select(
        "cbsa_code", "date", "aqi", _predicted(weights, base).alias("predicted"))
