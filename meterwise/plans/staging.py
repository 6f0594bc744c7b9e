"""Staging views, the two facts and raw row counts, each as a job of (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.plans.build import STAGING_VIEWS
from meterwise.plans.exchange import RAW_FILES
from meterwise.plans.marts import SnowflakeMart, StarMart
from meterwise.sources.tables import RawTables

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_FILES)


def _staging(spark: SparkSession, base_dir: str, view: str) -> DataFrame:
    table, cols = STAGING_VIEWS[view]
    return RawTables(spark, base_dir).table(table).select(*cols)


def stg_api_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The request log's twelve warehouse columns, every delivery kept."""
    return _staging(spark, base_dir, "stg_api_requests")


def stg_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user export as delivered."""
    return _staging(spark, base_dir, "stg_users")


def stg_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog's six warehouse columns, the active flag as typed."""
    return _staging(spark, base_dir, "stg_models")


def stg_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """The endpoint lookup."""
    return _staging(spark, base_dir, "stg_endpoints")


def stg_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The calendar lookup."""
    return _staging(spark, base_dir, "stg_dates")


def fct_api_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The star fact, computed without publishing."""
    return StarMart.from_folder(spark, base_dir).fact


def fct_api_requests_sf(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snowflake fact, computed without publishing."""
    return SnowflakeMart.from_folder(spark, base_dir).fact


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in each raw table, as loaded."""
    raw = RawTables(spark, base_dir)
    frames = [raw.table(t).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in RAW_FILES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
