"""Zone-free arithmetic on wall-clock (timestamp_ntz) values.

Request times are UTC wall-clock values without a zone.  These helpers never
go through the session time zone, so results are the same whatever zone a
session is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), c)
