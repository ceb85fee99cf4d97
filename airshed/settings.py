"""Parameters of the pipeline, with the values the workload uses by default."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Cutover:
    """Where the history file hands over to the yearly extracts.

    History rows are kept up to and including ``history_last_day``.  Only the
    extract file of ``first_extract_year`` is bounded below, by
    ``extract_first_day``; the other extract files are kept whatever their dates.
    """

    history_last_day: dt.date = dt.date(2022, 5, 31)
    first_extract_year: int = 2022
    extract_first_day: dt.date = dt.date(2022, 6, 1)
    expected_years: tuple[int, ...] = (2022, 2023, 2024, 2025)


@dataclass(frozen=True)
class LiveWindow:
    """The days for which the live observation service is asked, both ends included."""

    start: dt.date = dt.date(2025, 11, 1)
    end: dt.date = dt.date(2025, 12, 11)
    distance_miles: int = 25
    timeout_seconds: float = 8.0
    max_concurrent_requests: int = 15


@dataclass(frozen=True)
class Charts:
    """Chart parameters: histogram bins and range, box-plot reach, sample size."""

    bins: int = 100
    lo: float = 0.0
    hi: float = 300.0
    # AQI thresholds marked on the histogram, with the category each one starts.
    marks: tuple[tuple[float, str], ...] = ((50.0, "Good"), (100.0, "Moderate"), (150.0, "Unhealthy"))
    whisker_reach: float = 1.5
    sample_size: int = 100_000
    sample_seed: int = 42


@dataclass(frozen=True)
class Clustering:
    """k-means over the city profiles: k clusters, best of ``restarts`` seeded runs."""

    k: int = 4
    seed: int = 42
    restarts: int = 10
    max_iter: int = 300
    tol: float = 1e-4
    # Fixed partition count of the clustering input; results depend on it, not on the cluster.
    partitions: int = 8


@dataclass(frozen=True)
class Settings:
    cutover: Cutover = field(default_factory=Cutover)
    live: LiveWindow = field(default_factory=LiveWindow)
    charts: Charts = field(default_factory=Charts)
    clustering: Clustering = field(default_factory=Clustering)
    # Rank error allowed by the approximate quantiles, as a fraction of n.
    quantile_rank_error: float = 0.001
    # Most rows and bytes a small side (dimension, block offsets, live keys) may
    # have to be broadcast; above either the join falls back to a shuffle join.
    broadcast_max_rows: int = 2_000_000
    broadcast_max_bytes: int = 256 << 20


DEFAULT = Settings()
