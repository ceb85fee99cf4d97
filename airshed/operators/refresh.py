"""Upserting live rows into the base table and numbering the result.

A live row replaces every base row of its area and day; areas and days with
no live row keep their last-loaded base row.  The result has one row per
(cbsa_code, date), nulls counting as values, numbered by area, then date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import OBSERVATION_COLUMNS
from .common import bounded_broadcast, keep_last, number_by_place, number_rows
from .consolidate import LOAD_ORDER, load_order

# Load rank of live rows: above every base row.
LIVE_RANK = 2

# Bits of a place that count rows within their partition; those above number the partition.
_PLACE_BITS = 33

_KEYS = ("cbsa_code", "date")
_VALUES = tuple(c for c in OBSERVATION_COLUMNS if c not in _KEYS)


def _all_rows(spliced: DataFrame, live: DataFrame) -> DataFrame:
    base = spliced.select(*OBSERVATION_COLUMNS, *LOAD_ORDER)
    fresh = live.select(
        *OBSERVATION_COLUMNS, F.lit(LIVE_RANK).alias("__src"), F.lit(0).alias("__year"), F.lit(0).cast("long").alias("line_no"))
    return base.unionByName(fresh)


def upsert(spliced: DataFrame, live: DataFrame) -> DataFrame:
    """One row per key: the live row if any, else the last-loaded base row.

    ``spliced`` carries the load-order columns of ``consolidate.spliced_rows``.
    ``__live`` tells which rows came from the live answers.
    """
    last = keep_last(_all_rows(spliced, live), _KEYS, [F.col(c) for c in LOAD_ORDER], [*_VALUES, "__src"],
                     near=F.trunc("date", "month"))
    return last.select(*OBSERVATION_COLUMNS, (F.col("__src") == LIVE_RANK).alias("__live"))


def upsert_in_order(spliced: DataFrame, live: DataFrame) -> DataFrame:
    """The rows of ``upsert`` by cbsa_code, then date, nulls last, to be stored and then numbered by ``number_stored``.

    ``__place`` keeps the order, so numbering needs no second shuffle.
    """
    keyed = _all_rows(spliced, live).withColumn("__key", key_order())
    last = keep_last(keyed, ["__key"], [F.col(c) for c in LOAD_ORDER], [*OBSERVATION_COLUMNS, "__src"], in_order=True)
    return last.select(*OBSERVATION_COLUMNS, (F.col("__src") == LIVE_RANK).alias("__live"), F.monotonically_increasing_id().alias("__place"))


def key_order() -> Column:
    """A sort key equal to the final row order: cbsa_code, then date, ascending, nulls last.

    The final table has one row per key, so this orders its rows exactly as
    ``row_id`` does, without numbering them.  Area and day are packed into one
    long, which lets aggregations that compare it stay hash-based.
    """
    bits = 24  # room for 22,000 years before and after 1970
    day = F.coalesce(F.unix_date("date") + (1 << bits - 1), F.lit((1 << bits) - 1))
    return F.shiftleft(F.coalesce(F.col("cbsa_code").cast("long"), F.lit(1 << 31)), bits) + day


def number_by_key(rows: DataFrame) -> DataFrame:
    """row_id 0 to n-1 by cbsa_code, then date, ascending, nulls last.  The rows come in this order.

    Blocks are (area, decade), packed into one number: after the upsert a block
    holds at most 3,653 rows, however many rows its area had before, and there
    are few enough blocks to broadcast where each begins.
    """
    bits = 24
    decade = F.coalesce(F.floor(F.year("date") / 10), F.lit((1 << bits - 1) - 1)) + (1 << bits - 1)
    block = F.shiftleft(F.coalesce(F.col("cbsa_code").cast("long"), F.lit(1 << 31)), bits) + decade
    numbered = number_rows(rows, blocks=[block], order=["date"], null_blocks=False, in_order=True)
    return numbered.select("row_id", *OBSERVATION_COLUMNS)


def number_stored(rows: DataFrame) -> DataFrame:
    """row_id as ``number_by_key`` gives it, for a stored copy of ``upsert_in_order``, whose rows stay where they are."""
    parted = rows.withColumn("__part", F.shiftright("__place", _PLACE_BITS))
    return number_by_place(parted, ["__part"], "__place", "row_id").select("row_id", *OBSERVATION_COLUMNS)


def refresh_changes(live: DataFrame, spliced: DataFrame) -> DataFrame:
    """Per live row: did it replace base rows or add a new key, and the AQI before and after.

    Only base rows whose key has a live row are aggregated; the live keys are
    bounded by areas times days of the window, so they are broadcast after a
    size check.
    """
    keys = bounded_broadcast(live.select(*_KEYS))
    touched = spliced.join(keys, list(_KEYS), "left_semi").groupBy(*_KEYS).agg(
        F.count(F.lit(1)).alias("base_rows"), F.max_by("aqi", load_order()).alias("old_aqi"))
    out = live.select(*_KEYS, F.col("aqi").alias("new_aqi")).join(touched, list(_KEYS), "left")
    return out.select(
        *_KEYS,
        F.when(F.col("base_rows").isNotNull(), F.lit("replaced")).otherwise(F.lit("added")).alias("change"),
        F.coalesce(F.col("base_rows"), F.lit(0)).cast("long").alias("base_rows"),
        "old_aqi", "new_aqi",
    )


def load_summary(spliced: DataFrame, final_rows: DataFrame, live: DataFrame) -> DataFrame:
    """Base rows, final rows, accepted live rows and the latest final date, in one row."""
    parts = (
        spliced.select(F.lit("base").alias("k"), F.lit(None).cast("date").alias("d"))
        .unionByName(final_rows.select(F.lit("final").alias("k"), F.col("date").alias("d")))
        .unionByName(live.select(F.lit("live").alias("k"), F.lit(None).cast("date").alias("d")))
    )
    return parts.agg(
        F.count_if(F.col("k") == "base").alias("base_rows"),
        F.count_if(F.col("k") == "final").alias("final_rows"),
        F.count_if(F.col("k") == "live").alias("live_rows"),
        F.max(F.when(F.col("k") == "final", F.col("d"))).alias("latest_date"),
    )


def live_vs_extract_overlap(live: DataFrame, annual_kept: DataFrame) -> DataFrame:
    """Area-days with both an accepted live row and kept extract rows, and both index values.

    The extract value is that of the last-loaded extract row of the key (by
    file year, then line).  Only extract rows whose key has a live row are
    aggregated; the live keys are bounded by areas times days of the window
    and are broadcast after a size check.
    """
    keys = bounded_broadcast(live.select(*_KEYS))
    touched = annual_kept.join(keys, list(_KEYS), "left_semi").groupBy(*_KEYS).agg(
        F.count(F.lit(1)).cast("long").alias("n_extract_rows"),
        F.max_by("aqi", F.struct("source_year", "line_no")).alias("extract_aqi"),
        F.max("source_year").alias("last_source_year"),
    )
    return touched.join(live.select(*_KEYS, F.col("aqi").alias("live_aqi")), list(_KEYS), "inner").select(
        *_KEYS, "n_extract_rows", "last_source_year", "extract_aqi", "live_aqi",
        (F.col("live_aqi") - F.col("extract_aqi")).alias("aqi_change"))
