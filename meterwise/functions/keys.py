"""Surrogate and date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(col: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 text of a natural key."""
    return F.md5(F.col(col) if isinstance(col, str) else col)


def date_key(ts: Column | str) -> Column:
    """Integer ``yyyymmdd`` of a timestamp or date, by arithmetic (no string formatting)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")
