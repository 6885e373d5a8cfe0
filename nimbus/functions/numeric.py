"""Numeric helpers.

Means that are rounded for display are computed exactly. Inputs are widened to
decimals with six places (exact for the provider's two-decimal readings) and
summed without float error. The quotient is taken with a sum of precision 25
and a count of precision 12, which makes Spark keep 19 decimals in the
division; that is far below the distance of any such mean from a rounding
boundary for groups of up to 10^11 rows, so rounding half away from zero to 2
or 3 places is exact and no float noise decides a ranking.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_DECIMAL = "decimal(30,6)"
_SUM_DECIMAL = "decimal(25,6)"
_COUNT_DECIMAL = "decimal(12,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c) -> Column:
    """A numeric column as an exact decimal, for sums and subtractions that feed rankings."""
    return _col(c).cast(EXACT_DECIMAL)


def exact_sum(c) -> Column:
    """Aggregate: exact decimal sum of the non-null values."""
    return F.sum(exact(c))


def exact_quotient(num, den) -> Column:
    """``num / den`` as a decimal with 19 places; null when ``den`` is 0 or null."""
    d = _col(den)
    return _col(num).cast(_SUM_DECIMAL) / F.when(d > 0, d).cast(_COUNT_DECIMAL)


def exact_mean(c) -> Column:
    """Aggregate: mean of the non-null values as a 19-place decimal (null when none)."""
    return exact_quotient(exact_sum(c), F.count(_col(c)))


def rounded_ratio(num, den, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places``, as a double."""
    return F.round(exact_quotient(num, den), places).cast("double")


def rounded_mean(c, places: int = 2) -> Column:
    """Aggregate: exact mean rounded half away from zero, as a double."""
    return F.round(exact_mean(c), places).cast("double")


def to_int_or_null(c) -> Column:
    """Narrow to int; values outside the int range become null instead of failing."""
    return _col(c).try_cast("int")
