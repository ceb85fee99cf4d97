"""Stored answers of the live observation service: which answer counts, and what it says.

A refresh asks the service once per area and day of the live window.  After a
stop and restart some requests were made again, so each area and day can have
several stored answers; the one fetched last (ties: the larger request id)
counts and the others are superseded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import answers as A
from ..functions.calendar import days_between, request_date
from ..schema import AREA_ATTRIBUTES
from ..settings import DEFAULT, LiveWindow
from .common import bounded_broadcast

ANSWER_FIELDS = ("request_id", "status", "body", "error", "fetched_at")


def latest_answers(responses: DataFrame) -> DataFrame:
    """Per (cbsa_code, date) the answer fetched last, and how many answers the pair has."""
    picked = responses.groupBy("cbsa_code", "date").agg(
        F.max_by(F.struct(*ANSWER_FIELDS), F.struct("fetched_at", "request_id")).alias("__a"),
        F.count(F.lit(1)).alias("n_answers"),
    )
    return picked.select("cbsa_code", "date", *[F.col(f"__a.{c}").alias(c) for c in ANSWER_FIELDS], "n_answers")


def known_area_codes(areas: DataFrame) -> DataFrame:
    return areas.where(F.col("cbsa_code").isNotNull()).select("cbsa_code")


def considered_answers(responses: DataFrame, areas: DataFrame, window: LiveWindow = DEFAULT.live) -> DataFrame:
    """Answers for known areas and days of the live window; other answers are ignored."""
    return in_window(responses, areas, window)


def in_window(answers: DataFrame, areas: DataFrame, window: LiveWindow = DEFAULT.live) -> DataFrame:
    """Rows of known areas and days of the live window.

    The test is on the key alone, so it can run before or after picking the
    latest answer per key with the same result.
    """
    dated = answers.where(
        (F.col("date") >= F.lit(window.start).cast("date")) & (F.col("date") <= F.lit(window.end).cast("date")))
    return dated.join(known_area_codes(bounded_broadcast(areas)), "cbsa_code", "left_semi")


def judge(answers: DataFrame) -> DataFrame:
    """Add the answer's ``outcome`` and its decoded first reading ``__first``."""
    return answers.withColumn("outcome", A.outcome(F.col("status"), F.col("body"), F.col("error"))).withColumn(
        "__first", A.first_reading(F.col("body")))


def counting_answers(responses: DataFrame, areas: DataFrame, window: LiveWindow = DEFAULT.live) -> DataFrame:
    """The counting answer per area and day of the window, judged."""
    return judge(latest_answers(considered_answers(responses, areas, window)))


def first_readings(latest: DataFrame) -> DataFrame:
    """The first reading of each readable counting answer beside the spread of all readings."""
    readable = latest.where(
        F.col("error").isNull() & (F.col("status") < 400) & A.array_length(F.col("body")).isNotNull())
    first = A.first_reading(F.col("body"))
    aqi = first["AQI"]
    n = A.array_length(F.col("body"))
    return readable.select(
        "cbsa_code", "date", "request_id",
        n.cast("int").alias("n_readings"),
        aqi.alias("first_aqi"),
        first["ParameterName"].alias("first_parameter"),
        first["Category"]["Name"].alias("first_category"),
        A.max_valid_aqi(F.col("body")).alias("max_aqi"),
        ((n > 0) & aqi.isNotNull() & (aqi != A.NO_READING)).alias("first_valid"),
    )


def ignored_readings(first: DataFrame) -> DataFrame:
    """Answers where a later valid reading beats the first one.

    ``max_aqi`` over all elements exceeds the first AQI only through a later
    element, since the first one cannot exceed itself.
    """
    first_value = F.when(F.col("first_aqi") != A.NO_READING, F.col("first_aqi"))
    passed = F.col("max_aqi").isNotNull() & (first_value.isNull() | (F.col("max_aqi") > first_value))
    reason = F.when(F.col("first_valid"), F.lit("higher_later")).otherwise(F.lit("first_invalid"))
    return first.where(passed).select("cbsa_code", "date", "request_id", "first_aqi", "max_aqi", reason.alias("reason"))


def response_rejects(judged: DataFrame) -> DataFrame:
    """Counting answers that lose their day: the request failed or the body is unreadable."""
    rejected = judged.where(F.col("outcome").isin(A.REQUEST_FAILED, A.UNPARSABLE))
    return rejected.select("cbsa_code", "date", "request_id", F.col("outcome").alias("reason"))


def answer_rejects(answers: DataFrame) -> DataFrame:
    """Every rejected answer, superseded or not, keyed by request id."""
    judged = answers.withColumn("reason", A.outcome(F.col("status"), F.col("body"), F.col("error")))
    return judged.where(F.col("reason").isin(A.REQUEST_FAILED, A.UNPARSABLE)).select(
        "request_id", "cbsa_code", "date", "fetched_at", "reason")


def live_observations(judged: DataFrame, areas: DataFrame) -> DataFrame:
    """Accepted counting answers shaped as observation rows with the area's attributes.

    The date is the requested day; the reading is the first one of the list.
    """
    accepted = judged.where(F.col("outcome") == A.ACCEPTED).select(
        "cbsa_code", "date",
        F.col("__first.AQI").alias("aqi"),
        F.col("__first.Category.Name").alias("category"),
        F.col("__first.ParameterName").alias("defining_parameter"),
        F.lit(1).alias("sites_reporting"),
    )
    attrs = bounded_broadcast(areas).where(F.col("cbsa_code").isNotNull())
    return accepted.join(attrs, "cbsa_code", "inner").select(
        "cbsa_code", "date", "aqi", "category", "defining_parameter", "sites_reporting", *AREA_ATTRIBUTES)


def response_outcomes(considered: DataFrame) -> DataFrame:
    """Totals of the considered answers by outcome; all five outcomes always appear."""
    return judged_outcomes(judge(latest_answers(considered)))


def judged_outcomes(judged: DataFrame) -> DataFrame:
    """Five outcome totals from judged counting answers carrying ``n_answers``."""
    per_outcome = judged.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("n_answers") - 1).alias("superseded"))
    return outcome_totals(per_outcome)


def outcome_totals(per_outcome: DataFrame) -> DataFrame:
    """Five rows from per-outcome counts of counting answers and their superseded answers."""
    row = per_outcome.agg(
        F.sum("superseded").alias(A.SUPERSEDED),
        *[F.sum(F.when(F.col("outcome") == o, F.col("n"))).alias(o) for o in A.OUTCOMES[1:]],
    )
    pairs = F.array(*[F.struct(F.lit(o).alias("outcome"), F.coalesce(F.col(o), F.lit(0)).cast("long").alias("n"))
                      for o in A.OUTCOMES])
    return row.select(F.inline(pairs))


def request_grid(areas: DataFrame, window: LiveWindow = DEFAULT.live) -> DataFrame:
    """Every known area paired with every day of the live window.

    Each area row expands to its days with a generator, so the grid is built
    where the area rows are, with no join.
    """
    days = days_between(F.lit(window.start).cast("date"), F.lit(window.end).cast("date"))
    grid = areas.where(F.col("cbsa_code").isNotNull()).select(
        "cbsa_code", F.explode(days).alias("date"), F.col("lat").alias("latitude"), F.col("lng").alias("longitude"))
    return grid.select("cbsa_code", "date", "latitude", "longitude", request_date(F.col("date")).alias("request_date"))


def unknown_scope_codes(scope: DataFrame, areas: DataFrame) -> DataFrame:
    """Listed refresh codes that the area dimension lacks, with how often each is listed."""
    unknown = scope.join(known_area_codes(bounded_broadcast(areas)), "cbsa_code", "left_anti")
    return unknown.groupBy("cbsa_code").agg(F.count(F.lit(1)).alias("n_requests"))


def require_known_scope(scope: DataFrame, areas: DataFrame) -> DataFrame:
    """The distinct listed codes; fails, naming them, if any is not a known area."""
    unknown = [r["cbsa_code"] for r in unknown_scope_codes(scope, areas).select("cbsa_code").collect()]
    if unknown:
        raise ValueError(f"refresh scope lists area codes missing from the area dimension: {sorted(unknown)}")
    return scope.select("cbsa_code").distinct()


def scoped_request_grid(areas: DataFrame, scope: DataFrame, window: LiveWindow = DEFAULT.live) -> DataFrame:
    """The request grid for the listed areas only."""
    listed = bounded_broadcast(require_known_scope(scope, areas))
    return request_grid(areas.join(listed, "cbsa_code", "left_semi"), window)


def pending_requests(grid: DataFrame, responses: DataFrame) -> DataFrame:
    """Grid cells with no stored answer at all; failed answers are not asked again."""
    answered = responses.select("cbsa_code", "date")
    return grid.join(answered, ["cbsa_code", "date"], "left_anti")


def refresh_coverage(grid_areas: DataFrame, judged: DataFrame, window: LiveWindow = DEFAULT.live) -> DataFrame:
    """Per area of the grid: accepted, no-data, rejected and unanswered days of the window."""
    n_days = F.greatest(F.datediff(F.lit(window.end).cast("date"), F.lit(window.start).cast("date")) + 1, F.lit(0))
    per_area = judged.groupBy("cbsa_code").agg(
        F.count_if(F.col("outcome") == A.ACCEPTED).alias("accepted"),
        F.count_if(F.col("outcome") == A.NO_DATA).alias("no_data"),
        F.count_if(F.col("outcome").isin(A.REQUEST_FAILED, A.UNPARSABLE)).alias("rejected"),
    )
    areas = grid_areas.where(F.col("cbsa_code").isNotNull()).select("cbsa_code").distinct()
    out = areas.join(per_area, "cbsa_code", "left").select(
        "cbsa_code",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("accepted", "no_data", "rejected")],
    )
    return out.withColumn(
        "missing", (n_days - F.col("accepted") - F.col("no_data") - F.col("rejected")).cast("long"))
