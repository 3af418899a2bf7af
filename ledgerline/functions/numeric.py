"""Money and time arithmetic on doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_money(col: Column | str, scale: int = 2) -> Column:
    """Round half away from zero; NaN and Infinity pass through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, scale)


def is_finite(col: Column | str) -> Column:
    """True for a number that is neither NaN nor infinite (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return ~F.isnan(c) & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf")))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two timestamps in seconds, to the microsecond."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1_000_000.0)
