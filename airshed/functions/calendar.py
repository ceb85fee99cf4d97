"""Calendar parts of a reading's date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English initials of the twelve months, January first.
MONTH_INITIALS = ("J", "F", "M", "A", "M", "J", "J", "A", "S", "O", "N", "D")


def year(date: Column) -> Column:
    return F.year(date)


def month(date: Column) -> Column:
    return F.month(date)


def decade(date: Column) -> Column:
    """The year rounded down to a multiple of ten (null for a null date)."""
    y = F.year(date)
    return (y - F.pmod(y, F.lit(10))).cast("int")


def decade_label(date: Column) -> Column:
    """The decade followed by ``s``, e.g. ``1990s``."""
    return F.concat(decade(date).cast("string"), F.lit("s"))


def month_label(month_number: Column) -> Column:
    """The month's initial; it repeats, so it is a label and never a key."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_INITIALS]), month_number)


def days_between(start: Column, end: Column) -> Column:
    """Every day from ``start`` to ``end``, both included; empty when reversed."""
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>")
    )


def request_date(date: Column) -> Column:
    """The date text the live service expects: ``yyyy-MM-dd`` then ``T00-0000``."""
    return F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit("T00-0000"))


def log_population(population: Column) -> Column:
    """Base-10 logarithm of population, null when it is zero or less."""
    return F.when(population > 0, F.log10(population))
