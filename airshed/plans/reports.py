"""Jobs with several outputs: chart tables, the analysis report and the whole run.

Each writes its tables as Parquet under an output folder, which must not
exist yet (nothing is written over), and returns a manifest DataFrame
(output name, folder, rows).  The observation table they
analyse is written once and read back, so every output reads the stored copy
rather than recomputing the build and refresh, and a lost executor costs a
re-read, not a re-run.
"""

from __future__ import annotations

import logging
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators import analysis as an
from ..operators import answers as ans
from ..operators import clustering as cl
from ..operators import refresh as ref
from ..settings import DEFAULT, Settings
from ..sources import csv_files
from .pipeline import Pipeline

log = logging.getLogger(__name__)

MANIFEST = T.StructType([
    T.StructField("output", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("n_rows", T.LongType()),
])


def _write(df: DataFrame, out: str, name: str) -> tuple[str, str, int]:
    path = os.path.join(out, name)
    df.write.parquet(path)
    n = df.sparkSession.read.parquet(path).count()
    return name, path, n


def _manifest(spark: SparkSession, rows: list[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, MANIFEST)


def materialise(df: DataFrame, out: str, name: str) -> DataFrame:
    """Write ``df`` once under ``out`` and return the stored copy."""
    path = os.path.join(out, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def chart_frames(final: DataFrame, settings: Settings = DEFAULT) -> dict[str, DataFrame]:
    """The tables behind the five charts, keyed by chart."""
    counts = an.decade_value_counts(final)
    return {
        "yearly_trend": an.yearly_trend(final),
        "seasonal_pattern": an.seasonal_pattern(final),
        "aqi_histogram": an.aqi_histogram(final, settings.charts),
        "decade_box_stats": an.decade_box_stats(counts, settings.charts.whisker_reach),
        "population_scatter": an.population_scatter(final, settings.charts),
    }


def write_chart_tables(final: DataFrame, out: str, settings: Settings = DEFAULT) -> list[tuple[str, str, int]]:
    frames = chart_frames(final, settings)
    rows = [_write(df, out, name) for name, df in frames.items()]
    box = final.sparkSession.read.parquet(os.path.join(out, "decade_box_stats"))
    rows.append(_write(an.decade_outliers(final, box), out, "decade_outliers"))
    return rows


def write_analysis(final: DataFrame, out: str, settings: Settings = DEFAULT) -> list[tuple[str, str, int]]:
    """Profile, statistics, chart tables and city clusters of one stored observation table."""
    spark = final.sparkSession
    rows = [_write(an.null_profile(final), out, "null_profile")]
    rows.append(_write(an.aqi_summary(final), out, "aqi_summary"))
    summary = spark.read.parquet(os.path.join(out, "aqi_summary"))
    rows.append(_write(an.summary_display(summary), out, "summary_display"))
    rows.append(_write(an.aqi_quantiles(final), out, "aqi_quantiles"))
    rows += write_chart_tables(final, out, settings)
    profiles = materialise(cl.city_profiles(final), out, "city_profiles")
    rows.append(("city_profiles", os.path.join(out, "city_profiles"), profiles.count()))
    gate = cl.enough_cities(profiles, settings.clustering.k)
    rows.append(_write(gate, out, "cluster_gate"))
    if spark.read.parquet(os.path.join(out, "cluster_gate")).first()["clustered"]:
        features = materialise(cl.scaled_features(profiles), out, "scaled_city_features")
        clusters = materialise(cl.city_clusters(profiles, features, settings.clustering), out, "city_clusters")
        rows.append(("city_clusters", os.path.join(out, "city_clusters"), clusters.count()))
        rows.append(_write(cl.cluster_summary(clusters, features), out, "cluster_summary"))
    else:
        log.warning("fewer than %d cities; clustering skipped", settings.clustering.k)
    return rows


def full_run(spark: SparkSession, folder: str, out: str, settings: Settings = DEFAULT,
             csv_snapshots: bool = True) -> DataFrame:
    """Build, refresh and analyse once.

    Writes the area dimension, the base table, rejected answers, the final
    table (Parquet, and a headed CSV snapshot in row order), the load
    summary and every analysis output under ``out``.
    """
    p = Pipeline(spark, folder, settings)
    rows = [_write(p.areas, out, "area_dimension")]
    base = materialise(p.base, out, "base_table")
    rows.append(("base_table", os.path.join(out, "base_table"), base.count()))
    rows.append(_write(ans.response_rejects(p.judged), out, "response_rejects"))
    live = materialise(p.live, out, "live_observations")
    rows.append(("live_observations", os.path.join(out, "live_observations"), live.count()))
    refreshed = materialise(ref.upsert(p.spliced, live), out, "refreshed_rows")
    # Kept in order on the executors' disks for both forms of the final table, so that it is numbered once.
    numbered = ref.number_by_key(refreshed).persist(StorageLevel.DISK_ONLY)
    final = materialise(numbered, out, "final_table")
    rows.append(("final_table", os.path.join(out, "final_table"), final.count()))
    if csv_snapshots:
        csv_files.write_snapshot(numbered, os.path.join(out, "final_snapshot_csv"), in_order=True)
    numbered.unpersist()
    rows.append(_write(ref.load_summary(p.spliced, final, live), out, "load_summary"))
    rows += write_analysis(final, os.path.join(out, "analysis"), settings)
    return _manifest(spark, rows)


def analysis_report(spark: SparkSession, folder: str, out: str, settings: Settings = DEFAULT) -> DataFrame:
    """The whole analysis over the refreshed table of ``folder``."""
    final = materialise(Pipeline(spark, folder, settings).final, out, "final_table")
    return _manifest(spark, write_analysis(final, os.path.join(out, "analysis"), settings))


def chart_tables(spark: SparkSession, folder: str, out: str, settings: Settings = DEFAULT) -> DataFrame:
    """The five chart tables (and the box-plot outliers) of the refreshed table of ``folder``."""
    final = materialise(Pipeline(spark, folder, settings).final, out, "final_table")
    return _manifest(spark, write_chart_tables(final, os.path.join(out, "charts"), settings))


def snapshot_roundtrip(spark: SparkSession, folder: str, out: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write the final table as a headed CSV snapshot and read it back."""
    path = os.path.join(out, "final_snapshot_csv")
    # Reading a stored copy mixes its parts, and the snapshot's files are to be in order.
    csv_files.write_snapshot(ref.number_by_key(Pipeline(spark, folder, settings).stored_rows), path, in_order=True)
    return csv_files.read_snapshot(spark, path)
