"""Reading the raw tables of a warehouse folder with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from meterwise import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table by name with its declared schema (no inference)."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(base_dir, name))


class RawTables:
    """Lazily read raw tables of one folder; each is read once per instance."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def api_requests(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "api_requests")

    @cached_property
    def users(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "users")

    @cached_property
    def model_catalog(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "model_catalog")

    @cached_property
    def endpoints(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "endpoints")

    @cached_property
    def calendar_days(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "calendar_days")

    @cached_property
    def risk_weights(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "risk_weights")

    @cached_property
    def scenarios(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "scenarios")
