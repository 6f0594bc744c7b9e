"""Exact decimal money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_cost(tokens_input: Column, tokens_output: Column,
              price_input: Column, price_output: Column) -> Column:
    """Unrounded cost of one request: input x input price + output x output price.

    With integer tokens and decimal(12,10) prices the result is an exact
    decimal(24,10); it is null when any operand is null.
    """
    return (tokens_input * price_input + tokens_output * price_output).cast("decimal(24,10)")


def round_money(amount: Column, scale: int = 6, precision: int = 12) -> Column:
    """Round a decimal half up to ``scale`` places and store it as decimal(precision, scale)."""
    return F.round(amount, scale).cast(f"decimal({precision},{scale})")
