"""Reproducible per-row random numbers.

``rand(seed)`` depends on how rows are split into partitions.  These draws
are a hash of (seed, stream tag, row key) instead, so a row gets the same
number however the data is laid out, and different tags give independent
streams for the same row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2 ** 52)


def uniform(seed: int, tag: str, *key: Column | str) -> Column:
    """A uniform draw in (0, 1) from 52 bits of a 64-bit hash of seed, tag and key."""
    cols = [F.col(k) if isinstance(k, str) else k for k in key]
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *cols)
    return (F.shiftrightunsigned(h, 12).cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def standard_normal(seed: int, tag: str, *key: Column | str) -> Column:
    """A standard normal draw by the Box-Muller transform of two uniforms."""
    u1 = uniform(seed, tag + ":a", *key)
    u2 = uniform(seed, tag + ":b", *key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def lognormal(seed: int, tag: str, mean: float, sigma: float, *key: Column | str) -> Column:
    """exp(mean + sigma * z) for a standard normal z."""
    return F.exp(F.lit(mean) + F.lit(sigma) * standard_normal(seed, tag, *key))


def pareto_scaled(seed: int, tag: str, scale: float, shape: float, *key: Column | str) -> Column:
    """scale * u^(-1/shape): a Pareto draw with minimum ``scale``."""
    return F.lit(scale) * F.pow(uniform(seed, tag, *key), F.lit(-1.0 / shape))
