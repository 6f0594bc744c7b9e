"""Number formats for export-ready reports.

``format_number`` rounds the exact binary value of a double half to even,
like Python's format specifiers; its thousands separators are removed where
the format has none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _plain(value: Column, decimals: int) -> Column:
    return F.regexp_replace(F.format_number(value, decimals), ",", "")


def short_number(value: Column) -> Column:
    """1.5K / 2.3M / 7.7B by absolute value before rounding; under 1,000 no decimals."""
    a = F.abs(value)
    return (F.when(a >= 1e9, F.concat(_plain(value / F.lit(1e9), 1), F.lit("B")))
             .when(a >= 1e6, F.concat(_plain(value / F.lit(1e6), 1), F.lit("M")))
             .when(a >= 1e3, F.concat(_plain(value / F.lit(1e3), 1), F.lit("K")))
             .otherwise(_plain(value, 0)))


def with_thousands(value: Column) -> Column:
    """An integer with comma thousands separators."""
    return F.format_number(value, 0)


def currency(value: Column) -> Column:
    """'$' then the amount with comma separators and two decimals."""
    return F.concat(F.lit("$"), F.format_number(value, 2))


def percent(value: Column) -> Column:
    """One decimal and a percent sign, no separators."""
    return F.concat(_plain(value, 1), F.lit("%"))
