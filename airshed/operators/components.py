"""Connected components of a link table, found by Spark jobs alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node it is linked with, over any number of steps) per linked node.

    ``links`` has columns ``a`` and ``b`` of one type.  Each round every node
    hands the least node it knows to its larger neighbours, then to its
    smaller ones, which at least halves the longest chains; it ends when a
    round changes nothing.  Both steps combine before they shuffle, so a node
    with very many links is no burden to one task.  Each round is cut off by a
    checkpoint in the shared folder.
    """
    checkpoint_dir(links.sparkSession)
    ordered = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = links.where("a <> b").select(*ordered).distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a")
        edges = smaller.select("a", F.col("low").alias("b")).unionByName(
            smaller.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
