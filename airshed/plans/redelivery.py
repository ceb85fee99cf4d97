"""Replacing one yearly extract by its corrected delivery in a stored, refreshed table.

Only the area-days at which the two deliveries differ are worked out again, and
only calendar years in which a day really changed are written again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import consolidate as con
from ..operators import refresh as ref
from ..operators.common import bounded_broadcast, null_safe_join
from ..schema import OBSERVATION_COLUMNS
from ..session import checkpoint_dir, fresh_folder
from ..settings import DEFAULT, Cutover
from ..sources import yearly

log = logging.getLogger(__name__)

_KEYS = ["cbsa_code", "date"]


def differing_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Area-days of rows that only one of two deliveries has, or has more often."""
    columns = old.columns
    both = old.withColumn("side", F.lit(-1)).unionByName(new.withColumn("side", F.lit(1)))
    return both.groupBy(*columns).agg(F.sum("side").alias("more")).where("more <> 0").select(*_KEYS).distinct()


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days at which two versions of a table differ in any column: ``change``, the index before and after, and the new row."""
    row = F.struct(*OBSERVATION_COLUMNS)
    old = before.select(*[F.col(k).alias(f"old_{k}") for k in _KEYS], row.alias("old"))
    new = after.select(*_KEYS, row.alias("new"))
    same_day = F.col("old_cbsa_code").eqNullSafe(F.col("cbsa_code")) & F.col("old_date").eqNullSafe(F.col("date"))
    both = old.join(new, same_day, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    some = F.coalesce("new", "old")
    return both.select(
        some["cbsa_code"].alias("cbsa_code"), some["date"].alias("date"), change.alias("change"),
        F.col("old.aqi").alias("old_aqi"), F.col("new.aqi").alias("new_aqi"), "new")


def replace_extract(name: str, history_kept: DataFrame, other_extracts: DataFrame, old: DataFrame, new: DataFrame,
                    areas: DataFrame, live: DataFrame, cutover: Cutover = DEFAULT.cutover) -> DataFrame:
    """Bring the table stored by year under ``name`` from extract ``old`` to its corrected delivery ``new``.

    Returns the area-days that changed: ``change`` (added, removed or changed)
    and the index before and after.
    """
    spark = new.sparkSession
    touched = bounded_broadcast(differing_days(con.extract_window(old, cutover), con.extract_window(new, cutover)))
    of_days = lambda rows: null_safe_join(rows, touched, _KEYS, "left_semi")
    extracts = con.annual_with_location(of_days(other_extracts.unionByName(new)), areas, cutover)
    after = ref.upsert(con.spliced_rows(of_days(history_kept), extracts), of_days(live))
    columns = StructType([after.schema[c] for c in OBSERVATION_COLUMNS])
    before = of_days(yearly.read_years(spark, name, columns))
    where = fresh_folder(checkpoint_dir(spark), "redelivery")
    changed_days(before, after).write.parquet(where)
    changes = spark.read.parquet(where)
    years = sorted(r["year"] for r in changes.select(yearly.year_of().alias("year")).distinct().collect())
    if years:
        unchanged = null_safe_join(yearly.read_years(spark, name, columns, years), changes.select(*_KEYS), _KEYS, "left_anti")
        yearly.write_years(unchanged.unionByName(changes.where("new is not null").select("new.*")), name, years)
    counts = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
    log.info("corrected extract: %s; years written: %s", ", ".join(
        f"{counts.get(c, 0)} days {c}" for c in ("added", "removed", "changed")), years)
    return changes.drop("new")
