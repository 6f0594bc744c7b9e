"""Rounding to a grid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def snap_to_grid(value: Column, low: float, high: float, step: float = 1) -> Column:
    """Round to the nearest multiple of ``step`` (ties to even), then clamp to [low, high].

    ``least`` and ``greatest`` skip nulls, so a null input is kept null here
    instead of being turned into a bound.
    """
    snapped = F.bround(value / F.lit(step)) * F.lit(step)
    clamped = F.greatest(F.lit(low), F.least(F.lit(high), snapped))
    return F.when(value.isNull(), F.lit(None)).otherwise(clamped)
