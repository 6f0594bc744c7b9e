"""The traffic model's time-of-day and weekend weight."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Traffic model constants: daily sine peaking at 12:30, a night dip from 02:00
# to 05:00 scaled by 0.15, weekend days scaled by 0.6.
PEAK_SHIFT_HOURS = 6.5
NIGHT_START, NIGHT_END, NIGHT_FACTOR = 2.0, 5.0, 0.15
WEEKEND_FACTOR = 0.6


def seasonality_weight(ts: Column | str) -> Column:
    """Weight in [0, 1] of a timestamp; seconds are ignored, 0 at 00:30."""
    c = F.col(ts) if isinstance(ts, str) else ts
    t = F.hour(c) + F.minute(c) / F.lit(60.0)
    base = F.lit(0.5) + F.lit(0.5) * F.sin(F.lit(2 * math.pi) * (t - F.lit(PEAK_SHIFT_HOURS)) / F.lit(24.0))
    night = F.when((t >= NIGHT_START) & (t < NIGHT_END), F.lit(NIGHT_FACTOR)).otherwise(F.lit(1.0))
    # weekday(): Monday = 0 ... Sunday = 6
    weekend = F.when(F.weekday(c) >= 5, F.lit(WEEKEND_FACTOR)).otherwise(F.lit(1.0))
    return base * night * weekend
