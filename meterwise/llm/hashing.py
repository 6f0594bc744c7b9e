"""Vectorised 64-bit hashing for numpy arrays; arithmetic wraps around."""

from __future__ import annotations

import numpy as np


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread unsigned 64-bit values evenly over all bits (one-to-one for a given seed)."""
    x = values.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
