"""City profiles and k-means groupings of cities.

Profiles are grouped aggregations over the final table (partial aggregation
reduces a hot area inside each map task).  The profile table has one row per
city, which is small; k-means runs on it with MLlib, best of several seeded
runs, then Lloyd steps run until no city changes cluster, so the result is a
fixed point: every city sits with its nearest cluster mean.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from ..settings import DEFAULT, Clustering
from .refresh import key_order

log = logging.getLogger(__name__)

# Profile values taken as the first non-null value of the column in row order.
FIRST_VALUES = ("population", "density", "lat", "lng")
# Clustering features, in order: the scaled columns are these with a z_ prefix.
FEATURES = ("avg_aqi", "max_aqi", "population", "density")
Z_FEATURES = tuple(f"z_{c}" for c in FEATURES)

# Seeded runs fitted at the same time.
_PARALLEL_FITS = 10
# Decimal places of the cluster means compared when numbering clusters.
_ORDER_DECIMALS = 9
# Relative difference of two squared distances that summing in another order can make.
_ROUNDING = 1e-13


def _first_non_null(c: str, order: Column) -> Column:
    """The value of ``c`` on the row of least ``order`` among rows where it is not null."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order))


def _profile_aggs(order: Column) -> list[Column]:
    return [
        F.avg("aqi").alias("avg_aqi"),
        F.max("aqi").alias("max_aqi"),
        *[_first_non_null(c, order).alias(c) for c in FIRST_VALUES],
    ]


def city_profiles(final: DataFrame, keys: Sequence[str] = ("city_ascii",), order: Column | None = None) -> DataFrame:
    """Per city (by ``keys``, all non-null): mean and max index, first non-null size and place.

    "First" follows ``order``, by default the final row order (area, then
    date), so the table need not be numbered first.
    """
    order = key_order() if order is None else order
    held = final
    for k in keys:
        held = held.where(F.col(k).isNotNull())
    names = ["city" if k == "city_ascii" else k for k in keys]
    grouped = held.groupBy(*[F.col(k).alias(n) for k, n in zip(keys, names)]).agg(*_profile_aggs(order))
    return grouped.select(*names, "avg_aqi", "max_aqi", *FIRST_VALUES)


def area_profiles(final: DataFrame, order: Column | None = None) -> DataFrame:
    """Per area code: its first non-null city and the same profile values as a city."""
    order = key_order() if order is None else order
    held = final.where(F.col("cbsa_code").isNotNull())
    return held.groupBy("cbsa_code").agg(
        _first_non_null("city_ascii", order).alias("city"), *_profile_aggs(order)).select(
        "cbsa_code", "city", "avg_aqi", "max_aqi", *FIRST_VALUES)


def scaled_features(profiles: DataFrame, key: str = "city") -> DataFrame:
    """Z-scores of the features over all cities, nulls read as 0, population std.

    The means and deviations are one aggregate row, read once; a constant
    feature scales to 0.
    """
    raw = profiles.select(key, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])
    stats = raw.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]).first()
    cols = []
    for c in FEATURES:
        mu, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mu is None or sd is None or sd == 0.0:
            cols.append(F.lit(0.0).alias(f"z_{c}"))
        else:
            cols.append(((F.col(c) - F.lit(mu)) / F.lit(sd)).alias(f"z_{c}"))
    return raw.select(key, *cols)


def enough_cities(profiles: DataFrame, k: int = DEFAULT.clustering.k) -> DataFrame:
    """One row: the number of cities and whether there are at least ``k`` to cluster."""
    gate = profiles.agg(F.count(F.lit(1)).cast("long").alias("n_cities")).select(
        "n_cities", (F.col("n_cities") >= k).alias("clustered"))
    return gate


def _nearest(means: list[tuple[int, tuple[float, ...]]]) -> Column:
    """The cluster with the nearest mean; a city stays in its own unless another is nearer by more than rounding."""
    dists = [(cid, sum(((F.col(z) - F.lit(c)) ** 2 for z, c in zip(Z_FEATURES, centre)), F.lit(0.0))) for cid, centre in means]
    least = F.least(*[d for _, d in dists]) if len(dists) > 1 else dists[0][1]
    own = F.coalesce(*[F.when(F.col("cluster") == cid, d) for cid, d in dists])
    nearest = F.coalesce(*[F.when(d == least, F.lit(cid)) for cid, d in dists])
    return F.when(own * (1 - _ROUNDING) <= least, F.col("cluster")).otherwise(nearest).cast("int")


def _means(assigned: DataFrame) -> list[tuple[int, tuple[float, ...]]]:
    """Per cluster, the mean of each scaled feature: at most k rows."""
    rows = assigned.groupBy("cluster").agg(*[F.avg(z).alias(z) for z in Z_FEATURES]).collect()
    return sorted((r["cluster"], tuple(r[z] for z in Z_FEATURES)) for r in rows)


def kmeans_clusters(features: DataFrame, settings: Clustering = DEFAULT.clustering, key: str = "city") -> DataFrame:
    """(key, cluster, z features) for the best of ``restarts`` k-means runs.

    Runs are seeded ``seed`` to ``seed + restarts - 1`` and the least cost
    wins.  Lloyd steps then run to a fixed point.  Clusters are numbered by
    ascending mean of the scaled features, in feature order, comparing means
    rounded to ``_ORDER_DECIMALS`` places so that the numbering does not hang
    on the summation order of the means.
    """
    checkpoint_dir(features.sparkSession)
    vec = VectorAssembler(inputCols=list(Z_FEATURES), outputCol="features").transform(features)
    # A fixed hash partitioning by the key, sorted inside each partition, and a
    # cut lineage make every run see the same input on any cluster size, so the
    # chosen run is reproducible without sending all cities through one task.
    vec = vec.repartition(settings.partitions, key).sortWithinPartitions(key).checkpoint(eager=True).cache()

    def fit(seed: int):
        km = KMeans(k=settings.k, seed=seed, maxIter=settings.max_iter, tol=settings.tol,
                    initMode="k-means||", featuresCol="features", predictionCol="cluster")
        model = km.fit(vec)
        return model.summary.trainingCost, seed, model

    # The runs are independent jobs over one cached input, submitted together
    # as model selection does; the least cost wins, ties to the lower seed.
    seeds = [settings.seed + i for i in range(settings.restarts)]
    with ThreadPoolExecutor(max_workers=min(len(seeds), _PARALLEL_FITS)) as pool:
        runs = list(pool.map(fit, seeds))
    best = min(runs, key=lambda r: (r[0], r[1]))
    best = (best[0], best[2])
    assigned = best[1].transform(vec).select(key, *Z_FEATURES, F.col("cluster").cast("int"))
    while True:  # each step lowers the cost, so the steps come to an end
        step = assigned.withColumn("__old", F.col("cluster")).withColumn("cluster", _nearest(_means(assigned))).checkpoint(eager=True)
        changed = step.where(F.col("cluster") != F.col("__old")).count()
        assigned = step.drop("__old")
        if changed == 0:
            break
    vec.unpersist()
    means = _means(assigned)
    order = sorted(means, key=lambda m: (tuple(round(v, _ORDER_DECIMALS) for v in m[1]), m[1]))
    mapping = {cid: rank for rank, (cid, _) in enumerate(order)}
    relabel = F.element_at(F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv]), F.col("cluster"))
    return assigned.withColumn("cluster", relabel.cast("int"))


def city_clusters(profiles: DataFrame, features: DataFrame,
                  settings: Clustering = DEFAULT.clustering, key: str = "city") -> DataFrame:
    """Each city's profile and cluster; empty, with a warning, below ``k`` cities."""
    n = profiles.limit(settings.k).count()
    if n < settings.k:
        log.warning("only %d cities; at least %d are needed, clustering skipped", n, settings.k)
        return profiles.withColumn("cluster", F.lit(None).cast("int")).limit(0)
    labels = kmeans_clusters(features, settings, key).select(key, "cluster")
    return profiles.join(labels, key, "inner")


def cluster_summary(clusters: DataFrame, features: DataFrame, key: str = "city") -> DataFrame:
    """Per cluster with members: its size and the mean of each scaled feature."""
    joined = clusters.select(key, "cluster").join(features, key, "inner")
    return joined.groupBy("cluster").agg(
        F.count(F.lit(1)).cast("long").alias("n_cities"),
        *[F.avg(z).alias(f"mean_{z}") for z in Z_FEATURES],
    )
