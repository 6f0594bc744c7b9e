"""Parsing of hand-typed flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values, after trimming and lower-casing, that mean "active".
ACTIVE_WORDS = ("true", "1", "yes")


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def is_active_flag(col: Column | str) -> Column:
    """True when the text is an 'active' word; false otherwise, nulls included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(strip_whitespace(c)).isin(*ACTIVE_WORDS), F.lit(False))
