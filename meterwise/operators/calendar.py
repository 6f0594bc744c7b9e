"""Date dimension generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions.keys import date_key


def calendar_rows(full_date: Column) -> list[Column]:
    """The eight calendar columns of a date column."""
    return [
        date_key(full_date).alias("date_key"),
        full_date.alias("full_date"),
        F.date_format(full_date, "EEEE").alias("day_of_week"),
        (F.weekday(full_date) >= 5).alias("is_weekend"),
        F.weekofyear(full_date).cast("smallint").alias("week_of_year"),
        F.date_format(full_date, "MMMM").alias("month_name"),
        F.concat(F.lit("Q"), F.quarter(full_date).cast("string")).alias("quarter"),
        F.year(full_date).cast("smallint").alias("year"),
    ]


def generate_calendar(bounds: DataFrame, start_col: str = "start", end_col: str = "end") -> DataFrame:
    """One row per day from start to end, both included, for each bounds row."""
    days = bounds.select(F.explode(F.sequence(F.col(start_col), F.col(end_col))).alias("full_date"))
    return days.select(*calendar_rows(F.col("full_date")))


def calendar_for_span(calendar_days: DataFrame) -> DataFrame:
    """Regenerate the date dimension over the span of an existing calendar table."""
    bounds = calendar_days.agg(F.min("full_date").alias("start"), F.max("full_date").alias("end"))
    return generate_calendar(bounds)
