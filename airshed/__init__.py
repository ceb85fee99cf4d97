"""airshed: daily air-quality index analytics on Spark.

The package consolidates a long history file, yearly bulk extracts and stored
answers of a live observation service into one deduplicated, location-enriched
observation table, and computes data-quality profiles, exact and approximate
statistics, chart tables and k-means groupings of cities from it.

Every operator is a function from DataFrames to a DataFrame, so each step stays
a lazy Catalyst plan; ``airshed.plans.jobs`` wires them to table folders.
"""

__all__ = ["settings", "schema", "session"]
