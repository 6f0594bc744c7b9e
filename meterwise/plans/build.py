"""Building, checking and publishing the marts.

``build_star_mart`` and ``build_snowflake_mart`` write their tables as one
build each (see ``sources.publish``): contracts are checked first, the fact
is written partitioned by date_key, and the build becomes current only once
every table is complete.  ``materialize_marts`` publishes both marts as a single
build and registers them and the staging views in the session catalog.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.plans.marts import SnowflakeMart, StarMart
from meterwise.session import checkpoint_root
from meterwise.sources.publish import Build, commit_build, publish, read_published, read_snapshot, stage_build
from meterwise.sources.tables import table_path

STAGING_VIEWS = {
    "stg_api_requests": ("api_requests", [f.name for f in schemas.REQUEST_CONTRACT.fields]),
    "stg_users": ("users", [f.name for f in schemas.USERS.fields]),
    "stg_models": ("model_catalog", ["model_id", "model_family", "cost_per_input_token",
                                     "cost_per_output_token", "context_window_k", "is_active"]),
    "stg_endpoints": ("endpoints", [f.name for f in schemas.ENDPOINTS.fields]),
    "stg_dates": ("calendar_days", [f.name for f in schemas.CALENDAR_DAYS.fields]),
}


# The marts' own tables by namespace; the snowflake shares the star's model, endpoint and date dimensions.
NAMESPACES = {
    "star": ["dim_users", "dim_models", "dim_endpoints", "dim_date", "fct_api_requests"],
    "snowflake": ["dim_companies", "dim_billing_tiers", "dim_users_sf", "fct_api_requests_sf"],
}
FACTS = ["fct_api_requests", "fct_api_requests_sf"]


def default_mart_root(spark: SparkSession, base_dir: str, layer: str) -> str:
    """A publish folder under the shared checkpoint root, one per source folder."""
    tag = hashlib.sha1(base_dir.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/meterwise/{layer}/{tag}"


def spread_by_date(fact: DataFrame) -> DataFrame:
    """Group fact rows by date for a date-partitioned write.

    The rebalance hint lets adaptive execution size the writer tasks: small
    dates share a task (few files), and a date holding a large share of the
    rows is split across several tasks instead of landing on one.
    """
    return fact.hint("rebalance", "date_key")


def publish_star(spark: SparkSession, star: StarMart, root: str) -> str:
    tables = dict(star.tables())
    tables["fct_api_requests"] = spread_by_date(tables["fct_api_requests"])
    return publish(spark, root, tables, partition_by={"fct_api_requests": "date_key"},
                   contracts=schemas.MART_CONTRACTS)


def publish_snowflake(spark: SparkSession, sf: SnowflakeMart, root: str) -> str:
    tables = dict(sf.tables())
    tables["fct_api_requests_sf"] = spread_by_date(tables["fct_api_requests_sf"])
    return publish(spark, root, tables, partition_by={"fct_api_requests_sf": "date_key"},
                   contracts=schemas.MART_CONTRACTS)


def build_star_mart(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Build, check and publish the star mart; return the published fact."""
    root = root or default_mart_root(spark, base_dir, "star")
    publish_star(spark, StarMart.from_folder(spark, base_dir), root)
    return read_published(spark, root, "fct_api_requests", schemas.FACT)


def build_snowflake_mart(spark: SparkSession, base_dir: str, root: str | None = None,
                         star_root: str | None = None) -> DataFrame:
    """Build, check and publish the snowflake mart; return the published fact.

    The model, endpoint and date dimensions are read from the published star
    mart when ``star_root`` is given, so both marts share them.
    """
    root = root or default_mart_root(spark, base_dir, "snowflake")
    star = StarMart.from_folder(spark, base_dir)
    if star_root:
        star.__dict__["dim_models"] = read_published(spark, star_root, "dim_models", schemas.DIM_MODELS)
        star.__dict__["dim_endpoints"] = read_published(spark, star_root, "dim_endpoints", schemas.DIM_ENDPOINTS)
        star.__dict__["dim_date"] = read_published(spark, star_root, "dim_date", schemas.DIM_DATE)
    publish_snowflake(spark, SnowflakeMart(star), root)
    return read_published(spark, root, "fct_api_requests_sf", schemas.FACT)


def stage_marts(spark: SparkSession, star: StarMart, root: str) -> Build:
    """Write the tables of both marts as one build that is not current yet."""
    tables = {**star.tables(), **SnowflakeMart(star).tables()}
    tables |= {name: spread_by_date(tables[name]) for name in FACTS}
    return stage_build(spark, root, tables, dict.fromkeys(FACTS, "date_key"), schemas.MART_CONTRACTS)


def open_marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of both marts by name, all from one build."""
    return read_snapshot(spark, root, schemas.MART_CONTRACTS)


def _register_table(spark: SparkSession, qualified: str, path: str, partitioned: bool) -> None:
    if spark.catalog.tableExists(qualified):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
    if partitioned:
        spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {qualified}")


def register_marts(spark: SparkSession, base_dir: str, build: Build) -> None:
    """Staging views and a build's tables in the session catalog, for analysts who name tables in SQL."""
    for namespace in ("staging", *NAMESPACES):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    for view, (table, cols) in STAGING_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW staging.{view} AS SELECT {', '.join(cols)} "
                  f"FROM parquet.`{table_path(base_dir, table)}`")
    paths = build.paths()
    for namespace, names in NAMESPACES.items():
        for name in names:
            _register_table(spark, f"{namespace}.{name}", paths[name], name in FACTS)


def materialize_marts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish staging views and both marts in the namespaces staging, star and snowflake.

    One manifest entry makes all tables of both marts current, and
    ``open_marts`` reads them as of one build.  The catalog's tables are then
    pointed at the new version one by one; each is whole at any time, but a reader who
    joins several by name in that moment may mix two builds.
    Returns one row per object with its row count.
    """
    root = root or default_mart_root(spark, base_dir, "marts")
    star = StarMart.from_folder(spark, base_dir)
    build = stage_marts(spark, star, root)
    commit_build(spark, build)
    register_marts(spark, base_dir, build)
    objects = [("staging", view, "view", spark.table(f"staging.{view}")) for view in STAGING_VIEWS]
    marts = open_marts(spark, root)
    objects += [(namespace, name, "table", marts[name]) for namespace, names in NAMESPACES.items() for name in names]
    return reduce(DataFrame.unionByName, [
        table.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(namespace).alias("namespace"), F.lit(name).alias("object_name"), F.lit(kind).alias("kind"), "row_count")
        for namespace, name, kind, table in objects])
