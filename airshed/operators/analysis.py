"""Profiling, statistics and chart tables over the final observation table.

Every statistic is an aggregation with a partial (map-side) phase, so a hot
area that holds a large share of the rows is reduced inside each map task
before anything is shuffled.  Exact quantiles use ``percentile``, which keeps
one count per distinct value: the daily index is a whole number, so that map
stays small however many rows there are.  Per-decade figures work from one
``(decade, aqi, count)`` table, aggregated once.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions import display as disp
from ..schema import OBSERVATION_COLUMNS
from ..session import checkpoint_dir
from ..settings import DEFAULT, Charts
from .common import bounded_broadcast

log = logging.getLogger(__name__)

NUMBERED_COLUMNS = ("row_id", *OBSERVATION_COLUMNS)


def null_profile(final: DataFrame, columns=NUMBERED_COLUMNS) -> DataFrame:
    """Nulls per column, listing only the columns that have some; one pass over the table."""
    counts = final.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in columns])
    return counts.select(F.inline(pairs)).where(F.col("n_null") > 0)


def aqi_summary(final: DataFrame, col: str = "aqi") -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of the non-null index; no row if none."""
    x = F.col(col)
    qs = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    row = final.agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), qs.alias("__q"), F.max(x).alias("max"),
    )
    return row.where(F.col("n") > 0).select(
        F.col("n").cast("long"), "mean", "std", "min",
        F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"), "max",
    )


def aqi_quantiles(final: DataFrame, col: str = "aqi", probs=(0.5, 0.999), names=("median", "p999")) -> DataFrame:
    """Exact, linearly interpolated quantiles of the non-null index; no row if none."""
    x = F.col(col)
    row = final.agg(F.count(x).alias("__n"), F.percentile(x, F.array(*[F.lit(p) for p in probs])).alias("__q"))
    return row.where(F.col("__n") > 0).select(*[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def aqi_quantiles_approx(
    final: DataFrame, col: str = "aqi", probs=(0.5, 0.999), names=("median", "p999"),
    rank_error: float = DEFAULT.quantile_rank_error,
) -> DataFrame:
    """Quantiles within ``rank_error * n`` ranks, from mergeable sketches.

    ``percentile_approx`` keeps a fixed-size summary per task whatever the
    number of distinct values, so this scales where the exact form's value
    map would not.  The sketch is asked for ten times the stated accuracy.
    """
    x = F.col(col)
    accuracy = int(10 / rank_error)
    row = final.agg(
        F.count(x).alias("__n"),
        F.percentile_approx(x, [float(p) for p in probs], accuracy).alias("__q"))
    return row.where(F.col("__n") > 0).select(*[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def calendar_columns(final: DataFrame) -> DataFrame:
    """Year, month, decade and decade label of each reading; all null for a null date."""
    d = F.col("date")
    return final.select(
        "row_id", cal.year(d).alias("year"), cal.month(d).alias("month"),
        cal.decade(d).alias("decade"), cal.decade_label(d).alias("decade_label"),
    )


def yearly_trend(final: DataFrame) -> DataFrame:
    """Mean index per calendar year, every row weighted alike."""
    dated = final.where(F.col("date").isNotNull())
    return dated.groupBy(cal.year(F.col("date")).alias("year")).agg(F.avg("aqi").alias("avg_aqi"))


def seasonal_pattern(final: DataFrame) -> DataFrame:
    """Mean index per calendar month over all years, with the month's initial.

    ``complete`` tells whether all twelve months occur; it is computed over the
    at most twelve result rows.
    """
    dated = final.where(F.col("date").isNotNull())
    per_month = dated.groupBy(cal.month(F.col("date")).alias("month")).agg(F.avg("aqi").alias("avg_aqi"))
    n_months = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    return per_month.select(
        "month", cal.month_label(F.col("month")).alias("label"), "avg_aqi", (n_months == 12).alias("complete"))


def _bin_of(x, charts: Charts):
    """Bin index 0 to bins-1 of a value in [lo, hi]; hi itself goes to the last bin.

    The product is taken before the division, so whole-number values land in
    their bin exactly (87 of 0-300 in 100 bins is bin 29, not 28).
    """
    width = charts.hi - charts.lo
    raw = F.floor((x - F.lit(charts.lo)) * F.lit(float(charts.bins)) / F.lit(width)).cast("int")
    return F.least(raw, F.lit(charts.bins - 1))


def aqi_histogram(final: DataFrame, charts: Charts = DEFAULT.charts) -> DataFrame:
    """Counts in equal bins over [lo, hi], empty bins included, with category marks."""
    x = F.col("aqi")
    in_range = final.where(x.isNotNull() & (x >= charts.lo) & (x <= charts.hi))
    counts = in_range.groupBy(_bin_of(x, charts).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spark = final.sparkSession
    width = (charts.hi - charts.lo) / charts.bins
    bins = spark.range(charts.bins).select(F.col("id").cast("int").alias("bin"))
    mark = F.lit(None).cast("string")
    for value, label in reversed(charts.marks):
        mark = F.when(F.col("bin") == _bin_of(F.lit(value), charts), F.lit(label)).otherwise(mark)
    return bins.join(counts, "bin", "left").select(
        "bin",
        (F.lit(charts.lo) + F.col("bin") * F.lit(width)).alias("lo"),
        (F.lit(charts.lo) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        mark.alias("mark"),
    )


def decade_value_counts(final: DataFrame) -> DataFrame:
    """Rows per (decade_label, aqi) over rows with a date and an index.

    The box figures and outlier fences are computed from this table, whose
    size is bounded by decades times distinct index values.
    """
    rows = final.where(F.col("date").isNotNull() & F.col("aqi").isNotNull())
    return rows.groupBy(cal.decade_label(F.col("date")).alias("decade_label"), "aqi").agg(
        F.count(F.lit(1)).alias("cnt"))


def decade_box_stats(value_counts: DataFrame, whis: float = DEFAULT.charts.whisker_reach) -> DataFrame:
    """Quartiles and whiskers per decade.

    Whiskers reach the furthest values within ``whis`` interquartile ranges
    of the box and never end inside it.
    """
    qs = value_counts.groupBy("decade_label").agg(
        F.sum("cnt").cast("long").alias("n"),
        F.percentile(F.col("aqi"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("cnt")).alias("__q"),
    ).select("decade_label", "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
             F.col("__q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = qs.select("*", (F.col("q1") - whis * iqr).alias("__lo"), (F.col("q3") + whis * iqr).alias("__hi"))
    x = F.col("aqi")
    # One fence row per decade: a date's year lies in 1..9999, so at most 1000 rows.
    reach = value_counts.join(F.broadcast(fences.select("decade_label", "__lo", "__hi")), "decade_label").groupBy(
        "decade_label").agg(
        F.min(F.when(x >= F.col("__lo"), x)).alias("__wlo"),
        F.max(F.when(x <= F.col("__hi"), x)).alias("__whi"),
    )
    return qs.join(reach, "decade_label").select(
        "decade_label", "n", "q1", "median", "q3",
        F.least(F.col("__wlo").cast("double"), F.col("q1")).alias("whisker_lo"),
        F.greatest(F.col("__whi").cast("double"), F.col("q3")).alias("whisker_hi"),
    )


def decade_outliers(final: DataFrame, box: DataFrame) -> DataFrame:
    """Readings strictly beyond their decade's whiskers.

    One row per decade on the small side, so it is broadcast after a size check.
    """
    rows = final.where(F.col("date").isNotNull() & F.col("aqi").isNotNull()).select(
        "row_id", cal.decade_label(F.col("date")).alias("decade_label"), "aqi")
    fences = bounded_broadcast(box.select("decade_label", "whisker_lo", "whisker_hi"))
    out = rows.join(fences, "decade_label").where(
        (F.col("aqi") < F.col("whisker_lo")) | (F.col("aqi") > F.col("whisker_hi")))
    return out.select("row_id", "decade_label", "aqi")


def decade_quartiles_approx(
    final: DataFrame, rank_error: float = DEFAULT.quantile_rank_error,
) -> DataFrame:
    """Exact row counts and sketched quartiles per decade, within ``rank_error * n`` ranks."""
    rows = final.where(F.col("date").isNotNull() & F.col("aqi").isNotNull())
    accuracy = int(10 / rank_error)
    agg = rows.groupBy(cal.decade_label(F.col("date")).alias("decade_label")).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("aqi", [0.25, 0.5, 0.75], accuracy).alias("__q"))
    return agg.select("decade_label", "n", *[F.col("__q")[i].alias(c) for i, c in enumerate(("q1", "median", "q3"))])


def _points(final: DataFrame) -> DataFrame:
    return final.where(F.col("population").isNotNull() & F.col("aqi").isNotNull())


def _point_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "row_id", "population", cal.log_population(F.col("population")).alias("log_population"), "aqi",
        cal.year(F.col("date")).alias("year"))


def population_points(final: DataFrame) -> DataFrame:
    """Every point of the population against index chart: rows with both values."""
    return _point_columns(_points(final))


# Fraction of headroom when choosing sample candidates, so one pass nearly always suffices.
_SAMPLE_HEADROOM = 0.05
_HASH_SPAN = float(2 ** 64)
_HASH_MIN = -(2 ** 63)


def seeded_sample(rows: DataFrame, n: int, seed: int, key: str = "row_id") -> DataFrame:
    """``min(n, rows)`` distinct rows, equally likely, fixed by ``seed``.

    Each row gets a 64-bit hash of the seed and its unique key; the sample is
    the ``n`` rows of least hash.  Rather than sorting every row, a threshold
    on the hash keeps about ``n`` candidates (plus headroom), and only those
    are ordered.  If too few pass, the threshold widens; the result is the
    same rows either way.
    """
    h = F.xxhash64(F.lit(seed), F.col(key)).alias("__h")
    hashed = rows.select("*", h)
    total = rows.count()
    if total == 0 or n <= 0:
        return rows.limit(0)
    if n >= total:
        return rows
    frac = min(1.0, n / total * (1.0 + _SAMPLE_HEADROOM) + 64.0 / total)
    while True:
        cut = _HASH_MIN + int(frac * _HASH_SPAN)
        candidates = hashed.where(F.col("__h") < F.lit(cut)) if frac < 1.0 else hashed
        if frac >= 1.0 or candidates.count() >= n:
            break
        frac = min(1.0, frac * 2)
    return candidates.orderBy("__h", key).limit(n).drop("__h")


def population_scatter(final: DataFrame, charts: Charts = DEFAULT.charts) -> DataFrame:
    """A seeded sample of ``min(sample_size, eligible)`` chart points.

    The sample reads the eligible points several times (count, candidates,
    pick), so their four columns are stored once in the checkpoint folder
    and the table they come from is computed only once.
    """
    checkpoint_dir(final.sparkSession)
    points = _points(final).select("row_id", "population", "aqi", "date").checkpoint(eager=True)
    sample = seeded_sample(points, charts.sample_size, charts.sample_seed)
    return _point_columns(sample)


def summary_display(summary: DataFrame) -> DataFrame:
    """The summary row as printed text: grouped count, two-decimal mean and std, whole figures."""
    return summary.select(
        disp.thousands(F.col("n")).alias("n"),
        disp.fixed(F.col("mean"), 2).alias("mean"),
        disp.fixed(F.col("std"), 2).alias("std"),
        *[disp.fixed(F.col(c).cast("double"), 0).alias(c) for c in ("min", "q1", "median", "q3", "max")],
    )


# Category bands of the daily index, in order: (lowest value, category name).
# These are the published US AQI bands; values above 300 are Hazardous.
AQI_BANDS = (
    (0, "Good"),
    (51, "Moderate"),
    (101, "Unhealthy for Sensitive Groups"),
    (151, "Unhealthy"),
    (201, "Very Unhealthy"),
    (301, "Hazardous"),
)


def expected_category(aqi: Column) -> Column:
    """The category band of a whole-number index; null for a null or negative value."""
    out = F.lit(None).cast("string")
    for lowest, name in AQI_BANDS:
        out = F.when(aqi >= lowest, F.lit(name)).otherwise(out)
    return out


def band_floor(aqi: Column) -> Column:
    """The lowest index of the band a whole-number index falls in; null for a null or negative value."""
    out = F.lit(None).cast("int")
    for lowest, _ in AQI_BANDS:
        out = F.when(aqi >= lowest, F.lit(lowest)).otherwise(out)
    return out


def category_days_by_year(final: DataFrame) -> DataFrame:
    """Per year and AQI band of the index, the measured area-days and their share of the year.

    Bands come from the index, not the delivered label, so the table does not
    depend on label quality.  A negative index has no band and is kept as a
    null band rather than dropped.  The share is a window over the year's at
    most seven result rows.
    """
    measured = final.where(F.col("date").isNotNull() & F.col("aqi").isNotNull())
    per_band = measured.groupBy(cal.year(F.col("date")).alias("year"), band_floor(F.col("aqi")).alias("band_floor")).agg(
        F.count(F.lit(1)).cast("long").alias("n_days"))
    year_total = F.sum("n_days").over(Window.partitionBy("year"))
    return per_band.select(
        "year", expected_category(F.col("band_floor")).alias("band"), "band_floor", "n_days",
        (F.col("n_days") / year_total).alias("share"))


def worst_days_by_year(final: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the area-days with the ``k`` highest indexes, ties at the cut all kept.

    ``rank() <= k`` over the year plans as a window group limit that also runs
    inside each map task, so a year holding most of the rows ships at most its
    top candidates per task to the shuffle, never the whole year.
    """
    measured = final.where(F.col("date").isNotNull() & F.col("aqi").isNotNull())
    worst_first = Window.partitionBy("year").orderBy(F.col("aqi").desc())
    ranked = measured.select(
        cal.year(F.col("date")).alias("year"), "cbsa_code", "date", "aqi", "category", "defining_parameter")
    ranked = ranked.withColumn("rank", F.rank().over(worst_first))
    return ranked.where(F.col("rank") <= k).select(
        "year", "rank", "cbsa_code", "date", "aqi", "category", "defining_parameter")


def area_yearly_change(final: DataFrame) -> DataFrame:
    """Per area and year, the mean of the measured days and its change from the area's previous measured year.

    The previous year is the latest earlier year in which the area has a
    measured day, so a year without data is skipped rather than compared
    with nothing.  The lag runs over the aggregated rows, at most one per
    area and year.
    """
    measured = final.where(F.col("cbsa_code").isNotNull() & F.col("date").isNotNull() & F.col("aqi").isNotNull())
    per_year = measured.groupBy("cbsa_code", cal.year(F.col("date")).alias("year")).agg(
        F.count(F.lit(1)).cast("long").alias("n_days"), F.avg("aqi").alias("avg_aqi"))
    by_year = Window.partitionBy("cbsa_code").orderBy("year")
    steps = per_year.select(
        "cbsa_code", "year", "n_days", "avg_aqi",
        F.lag("year").over(by_year).alias("previous_year"),
        F.lag("avg_aqi").over(by_year).alias("previous_avg_aqi"))
    return steps.withColumn("change", F.col("avg_aqi") - F.col("previous_avg_aqi"))


def category_consistency(final: DataFrame) -> DataFrame:
    """Readings whose delivered category is not their index's band.

    Labels are compared without case and surrounding spaces, so "good " agrees
    with Good; a missing label or index is not judged.
    """
    expected = expected_category(F.col("aqi"))
    judged = final.where(F.col("aqi").isNotNull() & F.col("category").isNotNull()).select(
        "row_id", "cbsa_code", "date", "aqi", "category", expected.alias("expected_category"))
    return judged.where(
        F.col("expected_category").isNull()
        | (F.lower(F.trim(F.col("category"))) != F.lower(F.col("expected_category"))))


def area_decade_trend(final: DataFrame) -> DataFrame:
    """Mean index per area and decade, every row weighted alike, with row and index counts."""
    rows = final.where(F.col("cbsa_code").isNotNull() & F.col("date").isNotNull())
    return rows.groupBy("cbsa_code", cal.decade_label(F.col("date")).alias("decade_label")).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count("aqi").cast("long").alias("n_aqi"),
        F.avg("aqi").alias("avg_aqi"),
    )


def seasonal_pattern_by_area(final: DataFrame) -> DataFrame:
    """Mean index per area and calendar month pooled over all years, with the month's initial.

    ``complete`` tells whether the area has rows in all twelve months; it is a
    window over the area's at most twelve result rows, partitioned by area.
    """
    rows = final.where(F.col("cbsa_code").isNotNull() & F.col("date").isNotNull())
    per_month = rows.groupBy("cbsa_code", cal.month(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count("aqi").cast("long").alias("n_aqi"),
        F.avg("aqi").alias("avg_aqi"),
    )
    n_months = F.count(F.lit(1)).over(Window.partitionBy("cbsa_code"))
    return per_month.select(
        "cbsa_code", "month", cal.month_label(F.col("month")).alias("label"),
        "n_rows", "n_aqi", "avg_aqi", (n_months == 12).alias("complete"))


def source_category_drift(history_kept: DataFrame, annual_kept: DataFrame, live: DataFrame) -> DataFrame:
    """Per source (history, each extract year, live): labelled readings and how many disagree with their band."""
    def judged(df: DataFrame, source) -> DataFrame:
        return df.select(source.alias("source"), "aqi", "category")

    rows = (
        judged(history_kept, F.lit("history"))
        .unionByName(judged(annual_kept, F.concat(F.lit("extract_"), F.col("source_year").cast("string"))))
        .unionByName(judged(live, F.lit("live")))
        .where(F.col("aqi").isNotNull() & F.col("category").isNotNull())
    )
    expected = expected_category(F.col("aqi"))
    mismatch = expected.isNull() | (F.lower(F.trim(F.col("category"))) != F.lower(expected))
    per_source = rows.groupBy("source").agg(
        F.count(F.lit(1)).cast("long").alias("n_labelled"),
        F.count_if(mismatch).cast("long").alias("n_mismatch"),
    )
    return per_source.withColumn("mismatch_share", F.col("n_mismatch") / F.col("n_labelled"))


def area_data_gaps(final: DataFrame) -> DataFrame:
    """Per area, each run of missing days between two consecutive readings.

    The final table has one row per area and day, so an area's window holds at
    most one row per calendar day of its span, however hot the area is.
    """
    dated = final.where(F.col("cbsa_code").isNotNull() & F.col("date").isNotNull()).select("cbsa_code", "date")
    prev = F.lag("date").over(Window.partitionBy("cbsa_code").orderBy("date"))
    steps = dated.select("cbsa_code", "date", prev.alias("__prev"))
    gaps = steps.where(F.datediff("date", "__prev") > 1)
    return gaps.select(
        "cbsa_code",
        F.date_add("__prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "__prev") - 1).alias("n_days"),
    )


def pollutant_mix(final: DataFrame) -> DataFrame:
    """Per area and year, the days each defining parameter set the index, and their share.

    A missing parameter is its own group.  The share is taken over the small
    per-(area, year, parameter) table, after the aggregation.
    """
    dated = final.where(F.col("cbsa_code").isNotNull() & F.col("date").isNotNull())
    per_param = dated.groupBy("cbsa_code", cal.year(F.col("date")).alias("year"), "defining_parameter").agg(
        F.count(F.lit(1)).cast("long").alias("n_days"))
    total = F.sum("n_days").over(Window.partitionBy("cbsa_code", "year"))
    return per_param.select("cbsa_code", "year", "defining_parameter", "n_days",
                            (F.col("n_days") / total).alias("share"))


def exceedance_days(final: DataFrame, threshold: int = 101) -> DataFrame:
    """Per area and year, days with an index at or above ``threshold``.

    The default, 101, is where "Unhealthy for Sensitive Groups" begins, the
    usual count for regulatory reporting.  Days without an index are counted
    apart, so a low count from missing data can be told from clean air.
    """
    dated = final.where(F.col("cbsa_code").isNotNull() & F.col("date").isNotNull())
    return dated.groupBy("cbsa_code", cal.year(F.col("date")).alias("year")).agg(
        F.count_if(F.col("aqi") >= threshold).cast("long").alias("n_exceed"),
        F.count("aqi").cast("long").alias("n_days"),
        F.count_if(F.col("aqi").isNull()).cast("long").alias("n_missing"),
        F.max("aqi").alias("max_aqi"),
    )


def area_rank_by_year(final: DataFrame, min_days: int = 183) -> DataFrame:
    """Per year, every area's mean index, and its rank among the ``eligible`` ones, worst first.

    Eligible are areas with at least ``min_days`` measured days; the others
    have no rank.  Ties share a rank.  The ranking window runs over the per-(area, year)
    table, one row per area and year, not over the readings.
    """
    dated = final.where(F.col("cbsa_code").isNotNull() & F.col("date").isNotNull())
    per_area = dated.groupBy(cal.year(F.col("date")).alias("year"), "cbsa_code").agg(
        F.count("aqi").cast("long").alias("n_days"), F.avg("aqi").alias("avg_aqi"))
    judged = per_area.withColumn("eligible", F.col("n_days") >= min_days)
    worst_first = Window.partitionBy("year", "eligible").orderBy(F.col("avg_aqi").desc())
    return judged.select(
        "year", "cbsa_code", "n_days", "avg_aqi", "eligible", F.when(F.col("eligible"), F.rank().over(worst_first)).alias("rank"))


def category_transition_days(final: DataFrame) -> DataFrame:
    """Per area, each measured day whose category differs from the previous measured day's.

    Labels are compared without case and surrounding spaces; days without a
    category are skipped.  One row per area and day at most enters each
    area's window, so a hot area costs no more than its calendar span.
    """
    labelled = final.where(
        F.col("cbsa_code").isNotNull() & F.col("date").isNotNull() & F.col("category").isNotNull()
    ).select("cbsa_code", "date", "category", F.lower(F.trim(F.col("category"))).alias("__label"))
    by_day = Window.partitionBy("cbsa_code").orderBy("date")
    steps = labelled.select(
        "cbsa_code", "date", "category", "__label",
        F.lag("date").over(by_day).alias("previous_date"),
        F.lag("category").over(by_day).alias("previous_category"),
        F.lag("__label").over(by_day).alias("__previous_label"),
    )
    return steps.where(F.col("__previous_label").isNotNull() & (F.col("__label") != F.col("__previous_label"))).select(
        "cbsa_code", "date", "previous_date", "previous_category", "category")


def site_coverage_trend(final: DataFrame) -> DataFrame:
    """Per area and year, the monitoring sites behind the readings.

    A change in the number of reporting sites can move an area's index as much
    as a change in the air, so this sits beside the yearly trends.
    """
    dated = final.where(F.col("cbsa_code").isNotNull() & F.col("date").isNotNull())
    return dated.groupBy("cbsa_code", cal.year(F.col("date")).alias("year")).agg(
        F.count("sites_reporting").cast("long").alias("n_days"),
        F.avg("sites_reporting").alias("avg_sites"),
        F.min("sites_reporting").alias("min_sites"),
        F.max("sites_reporting").alias("max_sites"),
    )
