"""Building the base table: cutover, area dimension, location lookup, splice.

The history file runs until the cutover day; the yearly extracts take over
from the day after.  Areas get their attributes from their first history row,
and the extract rows, which carry no location, look them up by area code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import AREA_ATTRIBUTES, MEASUREMENTS, OBSERVATION_COLUMNS
from ..settings import DEFAULT, Cutover
from .common import LINE_BLOCK, bounded_broadcast, keep_last, null_safe_join, number_rows

# Load order of the sources: history first, then the extracts by file year.
HISTORY_RANK = 0
EXTRACT_RANK = 1


def _lit_date(d) -> Column:
    return F.lit(d).cast("date")


def history_window(history: DataFrame, cutover: Cutover = DEFAULT.cutover) -> DataFrame:
    """History rows dated on or before the last history day; null dates drop."""
    return history.where(F.col("date") <= _lit_date(cutover.history_last_day))


def _extract_dropped(cutover: Cutover) -> Column:
    return (F.col("source_year") == F.lit(cutover.first_extract_year)) & (
        F.col("date") < _lit_date(cutover.extract_first_day))


def extract_window(annual: DataFrame, cutover: Cutover = DEFAULT.cutover) -> DataFrame:
    """Extract rows kept by the cutover: only the first extract file is bounded below."""
    return annual.where(~F.coalesce(_extract_dropped(cutover), F.lit(False)))


def annual_stack(annual: DataFrame, cutover: Cutover = DEFAULT.cutover) -> DataFrame:
    """The kept extract rows with line_no, source_year and the measurement columns."""
    return extract_window(annual, cutover).select("line_no", "source_year", *MEASUREMENTS)


def area_dimension(history_kept: DataFrame) -> DataFrame:
    """One row per area code (null codes form one group) from its first history row.

    All eight attributes come from the row with the least line_no, nulls
    included, so they always describe one and the same row.  The first line
    per area is a hash aggregation with one row per area; those lines (line_no
    is unique) then select their rows in a broadcast semi-join, so the history
    is never sorted.
    """
    firsts = history_kept.groupBy("cbsa_code").agg(F.min("line_no").alias("line_no")).select("line_no")
    rows = history_kept.join(bounded_broadcast(firsts), "line_no", "left_semi")
    return rows.select("cbsa_code", *AREA_ATTRIBUTES)


def attach_location(rows: DataFrame, areas: DataFrame, how: str = "left") -> DataFrame:
    """Give rows the attributes of their area; a null code matches the null-code area.

    The dimension has one row per area, so it is broadcast after a size check.
    """
    return null_safe_join(rows, bounded_broadcast(areas), ["cbsa_code"], how)


def annual_with_location(annual: DataFrame, areas: DataFrame, cutover: Cutover = DEFAULT.cutover) -> DataFrame:
    """Kept extract rows conformed to the observation columns, with area attributes."""
    located = attach_location(annual_stack(annual, cutover), areas)
    return located.select("line_no", "source_year", *OBSERVATION_COLUMNS)


def spliced_rows(history_kept: DataFrame, annual_located: DataFrame) -> DataFrame:
    """History rows, then extract rows, with their load-order keys.

    ``__src``, ``__year`` and ``line_no`` order the rows as they were loaded:
    history by line, then extracts by file year and line.
    """
    h = history_kept.select(
        F.lit(HISTORY_RANK).alias("__src"), F.lit(0).alias("__year"), "line_no", *OBSERVATION_COLUMNS)
    a = annual_located.select(
        F.lit(EXTRACT_RANK).alias("__src"), F.col("source_year").alias("__year"), "line_no", *OBSERVATION_COLUMNS)
    return h.unionByName(a)


LOAD_ORDER = ("__src", "__year", "line_no")


def load_order() -> Column:
    return F.struct(*LOAD_ORDER)


def base_table(spliced: DataFrame) -> DataFrame:
    """The numbered base table: row_id 0 to n-1 in load order."""
    numbered = number_rows(
        spliced,
        blocks=["__src", "__year", F.floor(F.col("line_no") / F.lit(LINE_BLOCK))],
        order=["line_no"],
        null_blocks=False,
    )
    return numbered.select("row_id", *OBSERVATION_COLUMNS)


def base_unique_keys(base: DataFrame) -> DataFrame:
    """One row per (cbsa_code, date), nulls counting as values: the largest row_id."""
    cols = ["row_id", *[c for c in OBSERVATION_COLUMNS if c not in ("cbsa_code", "date")]]
    kept = keep_last(base, ["cbsa_code", "date"], F.col("row_id"), cols, near=F.trunc("date", "month"))
    return kept.select("row_id", *OBSERVATION_COLUMNS)


def duplicate_keys(base: DataFrame) -> DataFrame:
    """Keys held by two or more base rows, the row kept and how many AQI values differ.

    Most keys have one row.  These are sorted out first, as counting all keys
    by hash would fill a task's memory with them.
    """
    of_key = F.count(F.lit(1)).over(Window.partitionBy("cbsa_code", "date"))
    return (
        base.select("cbsa_code", "date", "row_id", "aqi", of_key.alias("held")).where("held >= 2").groupBy("cbsa_code", "date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.max("row_id").alias("kept_row_id"),
            F.count_distinct("aqi").alias("n_aqi"),
        )
    )


def cutover_dropped_rows(history: DataFrame, annual: DataFrame, cutover: Cutover = DEFAULT.cutover) -> DataFrame:
    """Every input row the cutover removes, with the rule that removed it."""
    last = _lit_date(cutover.history_last_day)
    h = history.where(F.col("date").isNull() | (F.col("date") > last)).select(
        F.lit("history").alias("source"), "line_no", "cbsa_code", "date",
        F.when(F.col("date").isNull(), F.lit("null_date")).otherwise(F.lit("after_cutover")).alias("rule"))
    a = annual.where(F.coalesce(_extract_dropped(cutover), F.lit(False))).select(
        F.lit("annual").alias("source"), "line_no", "cbsa_code", "date", F.lit("before_cutover").alias("rule"))
    return h.unionByName(a)


def _within_dates_of(history: DataFrame, extract: DataFrame) -> DataFrame:
    """History rows between the first and last day of an extract; the scan skips what lies outside."""
    first, last = extract.agg(F.min("date"), F.max("date")).first()
    return history.where(F.col("date").between(_lit_date(first), _lit_date(last)))


def annual_overlap_keys(history: DataFrame, annual: DataFrame, cutover: Cutover = DEFAULT.cutover) -> DataFrame:
    """Area-day keys held by both the history and the first extract file, with counts."""
    keys_ok = F.col("cbsa_code").isNotNull() & F.col("date").isNotNull()
    first_file = annual.where((F.col("source_year") == cutover.first_extract_year) & keys_ok)
    a = first_file.groupBy("cbsa_code", "date").agg(F.count(F.lit(1)).alias("n_annual"))
    h = _within_dates_of(history, first_file).where(keys_ok).groupBy("cbsa_code", "date").agg(F.count(F.lit(1)).alias("n_history"))
    both = h.join(a, ["cbsa_code", "date"], "inner")
    side = F.when(F.col("date") <= _lit_date(cutover.history_last_day), F.lit("history")).otherwise(F.lit("annual"))
    return both.select("cbsa_code", "date", "n_history", "n_annual", side.alias("side"))


def annual_file_report(annual: DataFrame, cutover: Cutover = DEFAULT.cutover) -> DataFrame:
    """Rows per expected extract year, and one row for rows of any other year."""
    years = list(cutover.expected_years)
    expected = F.col("source_year").isin(years)
    per_year = annual.groupBy("source_year").agg(F.count(F.lit(1)).alias("n"))
    # One aggregate row carries the expected years' counts and the rest.
    counts = per_year.agg(
        *[F.sum(F.when(F.col("source_year") == y, F.col("n"))).alias(f"y{y}") for y in years],
        F.sum(F.when(~F.coalesce(expected, F.lit(False)), F.col("n"))).alias("other"),
    )
    rows = F.array(
        *[F.struct(F.lit(y).alias("source_year"), F.coalesce(F.col(f"y{y}"), F.lit(0)).alias("n_rows"),
                   (F.coalesce(F.col(f"y{y}"), F.lit(0)) > 0).alias("present")) for y in years],
        F.struct(F.lit(None).cast("int").alias("source_year"), F.col("other").alias("n_rows"),
                 F.lit(None).cast("boolean").alias("present")),
    )
    out = counts.select(F.inline(rows)).where(F.col("n_rows").isNotNull())
    return out.select(F.col("source_year").cast("int"), F.col("n_rows").cast("long"), "present")


def area_dimension_conflicts(history_kept: DataFrame, areas: DataFrame) -> DataFrame:
    """Areas whose window rows carry two or more distinct attribute tuples."""
    rows = history_kept.where(F.col("cbsa_code").isNotNull())
    # Distinct tuples per area first, so a hot area collapses before its count.
    tuples = rows.groupBy("cbsa_code", *AREA_ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"))
    per_area = tuples.groupBy("cbsa_code").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_variants")).where(F.col("n_variants") >= 2)
    any_null = F.lit(False)
    for c in AREA_ATTRIBUTES:
        any_null = any_null | F.col(c).isNull()
    first = areas.where(F.col("cbsa_code").isNotNull()).select("cbsa_code", any_null.alias("first_has_null"))
    return per_area.join(first, "cbsa_code", "left").select(
        "cbsa_code", F.col("n_rows").cast("long"), "n_variants", "first_has_null")


def namesake_cities(areas: DataFrame) -> DataFrame:
    """City names held by two or more areas, with the area codes in order."""
    held = areas.where(F.col("cbsa_code").isNotNull() & F.col("city_ascii").isNotNull())
    return (
        held.groupBy(F.col("city_ascii").alias("city"))
        .agg(F.count(F.lit(1)).alias("n_areas"), F.sort_array(F.collect_list("cbsa_code")).alias("codes"))
        .where(F.col("n_areas") >= 2)
    )


def unmatched_annual_areas(annual: DataFrame, areas: DataFrame, cutover: Cutover = DEFAULT.cutover) -> DataFrame:
    """Extract areas with no row in the area dimension."""
    kept = extract_window(annual, cutover)
    known = bounded_broadcast(areas).where(F.col("cbsa_code").isNotNull()).select("cbsa_code")
    unknown = kept.join(known, "cbsa_code", "left_anti")
    return unknown.groupBy("cbsa_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("cbsa_name", F.struct("source_year", "line_no")).alias("cbsa_name"),
    )


def annual_vs_history_agreement(history: DataFrame, annual: DataFrame, cutover: Cutover = DEFAULT.cutover) -> DataFrame:
    """Per area, over days both the history and the first extract file hold: how often they agree.

    Each side's value for a day is that of its last-loaded row (largest
    line_no).  Values agree when equal, both missing counting as equal.
    mean_abs_diff is over days where both have a value.  Both sides are
    reduced to one row per key before they meet.
    """
    keys_ok = F.col("cbsa_code").isNotNull() & F.col("date").isNotNull()
    first_file = annual.where((F.col("source_year") == cutover.first_extract_year) & keys_ok)
    h = _within_dates_of(history, first_file).where(keys_ok).groupBy("cbsa_code", "date").agg(F.max_by("aqi", "line_no").alias("h_aqi"))
    a = first_file.groupBy("cbsa_code", "date").agg(F.max_by("aqi", "line_no").alias("a_aqi"))
    both = h.join(a, ["cbsa_code", "date"], "inner")
    return both.groupBy("cbsa_code").agg(
        F.count(F.lit(1)).cast("long").alias("n_days"),
        F.count_if(F.col("h_aqi").eqNullSafe(F.col("a_aqi"))).cast("long").alias("n_agree"),
        F.avg(F.abs(F.col("h_aqi") - F.col("a_aqi"))).alias("mean_abs_diff"),
    ).withColumn("agree_share", F.col("n_agree") / F.col("n_days"))
