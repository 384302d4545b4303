"""Exact rounding and two-decimal formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_rate(issues, delivered, places: int = 6) -> Column:
    """issues / delivered rounded half up to `places` decimals from the exact ratio.

    Computed in integers as floor((2 * 10^p * i + n) / (2 * n)) / 10^p, so no
    binary rounding error can move a tie. NULL when delivered is 0 or NULL.
    Counts are non-negative.
    """
    i = _col(issues).cast("long")
    n = _col(delivered).cast("long")
    scale = 10**places
    numerator = F.lit(2 * scale) * i + n
    denominator = F.lit(2) * n
    # numerator - pmod(...) is an exact multiple of the denominator, so the
    # quotient is an exact integer; dividing it by 10^p rounds once, correctly.
    quotient = (numerator - F.pmod(numerator, denominator)) / denominator
    return F.when(n != F.lit(0), quotient / F.lit(float(scale)))


def two_decimals(x) -> Column:
    """x with exactly two decimals, the exact binary value rounded half up.

    An exact tie at the third decimal exists only when 8x is whole; there the
    shortest decimal form is exact and format_string rounds it half up.
    Elsewhere format_number rounds the exact binary value, and no tie occurs.
    """
    x = _col(x).cast("double")
    tie_possible = (x * F.lit(8.0)) == F.floor(x * F.lit(8.0))
    return F.when(tie_possible, F.format_string("%.2f", x)).otherwise(F.call_function("format_number", x, F.lit("0.00")))


def percent_text(rate) -> Column:
    """rate x 100 with two decimals plus '%'; NULL gives '0%'."""
    r = _col(rate).cast("double")
    return F.when(r.isNull(), F.lit("0%")).otherwise(F.concat(two_decimals(r * F.lit(100.0)), F.lit("%")))


def ratio_percent_text(part, whole) -> Column:
    """part / whole x 100 as percent text; '0%' when whole is 0."""
    p = _col(part).cast("double")
    w = _col(whole).cast("double")
    return F.when(w == F.lit(0.0), F.lit("0%")).otherwise(F.concat(two_decimals(p / w * F.lit(100.0)), F.lit("%")))
