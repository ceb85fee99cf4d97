"""Text forms of statistics as a report prints them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1, the constant that splits a double into two 26-bit halves.
_SPLITTER = 134217729.0


def thousands(n: Column) -> Column:
    """A whole number with a comma every three digits: 1,234,567."""
    return F.format_number(n.cast("long"), 0)


def _scaled_half_even(x: Column, scale: float) -> Column:
    """round-half-even of the exact product ``x * scale``, as a double.

    ``x * scale`` is computed with its rounding error (Dekker's error-free
    product), so a product that lands on a .5 in floating point is resolved by
    the sign of the error: the exact binary value of ``x`` decides, not its
    shortest decimal form.  2.675 is 2.67499999999999982236431605997495353221893310546875,
    so at two decimals it rounds down.
    """
    p = x * F.lit(scale)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    at_half = (p - F.floor(p)) == F.lit(0.5)
    return (
        F.when(at_half & (err > 0), F.ceil(p).cast("double"))
        .when(at_half & (err < 0), F.floor(p).cast("double"))
        .otherwise(F.rint(p))
    )


def fixed(x: Column, decimals: int) -> Column:
    """``x`` with exactly ``decimals`` decimals and no thousands separator.

    Rounds the exact binary value to the nearest, exact ties to the even
    digit; a null or NaN value shows as ``nan``.
    """
    scale = 10.0 ** decimals
    n = F.abs(_scaled_half_even(x, scale)).cast("decimal(38,0)")
    if decimals:
        whole = F.floor(n / F.lit(int(scale))).cast("decimal(38,0)")
        frac = F.lpad(F.pmod(n, F.lit(int(scale)).cast("decimal(38,0)")).cast("string"), decimals, "0")
        body = F.concat(whole.cast("string"), F.lit("."), frac)
    else:
        body = n.cast("string")
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(x.isNull() | F.isnan(x), F.lit("nan")).otherwise(F.concat(sign, body))
