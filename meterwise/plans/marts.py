"""The star and snowflake marts as lazy DataFrames over the raw tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from meterwise.operators import dimensions as dims
from meterwise.operators.facts import build_fact
from meterwise.operators.requests import current_requests
from meterwise.sources.tables import RawTables


class StarMart:
    """Four dimensions and the request fact, built from one set of raw tables."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @classmethod
    def from_folder(cls, spark: SparkSession, base_dir: str) -> "StarMart":
        return cls(RawTables(spark, base_dir))

    @cached_property
    def current_requests(self) -> DataFrame:
        return current_requests(self.raw.api_requests)

    @cached_property
    def dim_users(self) -> DataFrame:
        return dims.dim_users(self.raw.users)

    @cached_property
    def dim_models(self) -> DataFrame:
        return dims.dim_models(self.raw.model_catalog)

    @cached_property
    def dim_endpoints(self) -> DataFrame:
        return dims.dim_endpoints(self.raw.endpoints)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.raw.calendar_days)

    @cached_property
    def fact(self) -> DataFrame:
        return build_fact(self.current_requests, dims.user_keys(self.raw.users),
                          self.dim_models, self.dim_endpoints, self.dim_date)

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_users": self.dim_users, "dim_models": self.dim_models,
                "dim_endpoints": self.dim_endpoints, "dim_date": self.dim_date,
                "fct_api_requests": self.fact}


class SnowflakeMart:
    """Companies, billing tiers, normalised users and the request fact.

    The model, endpoint and date dimensions are the star's.
    """

    def __init__(self, star: StarMart):
        self.star = star
        self.raw = star.raw

    @classmethod
    def from_folder(cls, spark: SparkSession, base_dir: str) -> "SnowflakeMart":
        return cls(StarMart.from_folder(spark, base_dir))

    @cached_property
    def dim_companies(self) -> DataFrame:
        return dims.dim_companies(self.raw.users)

    @cached_property
    def dim_billing_tiers(self) -> DataFrame:
        return dims.dim_billing_tiers(self.raw.spark)

    @cached_property
    def dim_users_sf(self) -> DataFrame:
        return dims.dim_users_sf(self.raw.users)

    @cached_property
    def fact(self) -> DataFrame:
        return build_fact(self.star.current_requests, self.dim_users_sf,
                          self.star.dim_models, self.star.dim_endpoints, self.star.dim_date)

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_companies": self.dim_companies, "dim_billing_tiers": self.dim_billing_tiers,
                "dim_users_sf": self.dim_users_sf, "fct_api_requests_sf": self.fact}
