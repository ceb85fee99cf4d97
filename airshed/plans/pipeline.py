"""The pipeline over one folder of input tables, as lazily built DataFrames.

``Pipeline`` reads the four input tables once and exposes every intermediate
table of the build, refresh and analysis as a property.  Nothing runs until a
result is written or collected, except the size checks of the small sides
(the area dimension, live keys and numbering offsets), which materialise
those sides once in the shared checkpoint folder.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import answers as ans
from ..operators import clustering as cl
from ..operators import consolidate as con
from ..operators import refresh as ref
from ..operators.common import bounded_broadcast
from ..session import checkpoint_dir, fresh_folder
from ..settings import DEFAULT, Settings
from ..sources import tables


class Pipeline:
    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULT):
        self.spark = spark
        self.folder = folder
        self.settings = settings

    # Inputs -----------------------------------------------------------------
    @cached_property
    def history(self) -> DataFrame:
        return tables.read_history(self.spark, self.folder)

    @cached_property
    def annual(self) -> DataFrame:
        return tables.read_annual(self.spark, self.folder)

    @cached_property
    def responses(self) -> DataFrame:
        return tables.read_responses(self.spark, self.folder)

    @cached_property
    def refresh_scope(self) -> DataFrame:
        return tables.read_refresh_scope(self.spark, self.folder)

    # Build ------------------------------------------------------------------
    @cached_property
    def history_kept(self) -> DataFrame:
        return con.history_window(self.history, self.settings.cutover)

    @cached_property
    def areas(self) -> DataFrame:
        """The area dimension, materialised once and broadcast if small."""
        return bounded_broadcast(con.area_dimension(self.history_kept), self.settings.broadcast_max_rows)

    @cached_property
    def annual_located(self) -> DataFrame:
        return con.annual_with_location(self.annual, self.areas, self.settings.cutover)

    @cached_property
    def spliced(self) -> DataFrame:
        return con.spliced_rows(self.history_kept, self.annual_located)

    @cached_property
    def base(self) -> DataFrame:
        return con.base_table(self.spliced)

    # Refresh ----------------------------------------------------------------
    @cached_property
    def considered(self) -> DataFrame:
        return ans.considered_answers(self.responses, self.areas, self.settings.live)

    @cached_property
    def judged(self) -> DataFrame:
        return ans.judge(ans.latest_answers(self.considered))

    @cached_property
    def live(self) -> DataFrame:
        return ans.live_observations(self.judged, self.areas)

    @cached_property
    def final_rows(self) -> DataFrame:
        """The upserted rows before numbering, with the ``__live`` flag."""
        return ref.upsert(self.spliced, self.live)

    @cached_property
    def stored_rows(self) -> DataFrame:
        """The upserted rows written once to the shared folder in final order, for results that read them more than once."""
        where = fresh_folder(checkpoint_dir(self.spark), "refreshed")
        ref.upsert_in_order(self.spliced, self.live).write.parquet(where)
        return self.spark.read.parquet(where)

    @cached_property
    def final(self) -> DataFrame:
        """The numbered table, from the stored copy."""
        return ref.number_stored(self.stored_rows)

    @cached_property
    def grid(self) -> DataFrame:
        return ans.request_grid(self.areas, self.settings.live)

    # Cities -----------------------------------------------------------------
    @cached_property
    def city_profiles(self) -> DataFrame:
        """One row per city, stored once: scaling, gating and clustering all read it."""
        checkpoint_dir(self.spark)
        return cl.city_profiles(self.final_rows).checkpoint(eager=True)

    @cached_property
    def city_features(self) -> DataFrame:
        """Scaled features, checkpointed: k-means reads them many times."""
        return cl.scaled_features(self.city_profiles).checkpoint(eager=True)

    @cached_property
    def city_clusters(self) -> DataFrame:
        return cl.city_clusters(self.city_profiles, self.city_features, self.settings.clustering)
