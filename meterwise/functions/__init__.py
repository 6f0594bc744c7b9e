"""Column expressions shared by the operators; all are Spark built-ins."""

from meterwise.functions.flags import is_active_flag
from meterwise.functions.keys import date_key, surrogate_key
from meterwise.functions.money import line_cost, round_money
from meterwise.functions.rounding import snap_to_grid

__all__ = ["date_key", "is_active_flag", "line_cost", "round_money", "snap_to_grid", "surrogate_key"]
