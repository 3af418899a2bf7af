"""Tests on text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(col: Column | str) -> Column:
    """True for the empty string or one made only of white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_like(c, F.lit(r"^\s*$"))


def has_digit(col: Column | str) -> Column:
    """True when the text holds at least one ASCII digit."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_like(c, F.lit("[0-9]"))
