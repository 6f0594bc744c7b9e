"""The full quality suite: every declared check, and a publication gate.

Both marts are first written as one staged build; the checks run on the
written tables (so the marts are computed once, not once per check) and on
the raw tables behind the staging views.  The build becomes current only if
every check passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise import schemas
from meterwise.operators import quality
from meterwise.plans.build import default_mart_root, stage_marts
from meterwise.plans.checks import TABLE_KEYS, WAREHOUSE_TABLES
from meterwise.plans.marts import StarMart
from meterwise.sources.publish import commit_build

REPORT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("n_failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("published", T.BooleanType()),
])

# Unique keys of the mart tables.
MART_KEYS = {
    "fct_api_requests": ["request_id"], "dim_users": ["user_key", "user_id"],
    "dim_models": ["model_key", "model_id"], "dim_endpoints": ["endpoint_key", "endpoint_path"],
    "dim_date": ["date_key"], "fct_api_requests_sf": ["request_id"],
    "dim_companies": ["company_key", "company_name"], "dim_billing_tiers": ["billing_tier_key", "tier_name"],
    "dim_users_sf": ["user_key", "user_id"],
}

# Foreign keys: (child table, column, parent table, column).
MART_RELATIONSHIPS = [
    ("fct_api_requests", "user_key", "dim_users", "user_key"),
    ("fct_api_requests", "model_key", "dim_models", "model_key"),
    ("fct_api_requests", "date_key", "dim_date", "date_key"),
    ("fct_api_requests", "endpoint_key", "dim_endpoints", "endpoint_key"),
    ("fct_api_requests_sf", "user_key", "dim_users_sf", "user_key"),
    ("fct_api_requests_sf", "model_key", "dim_models", "model_key"),
    ("fct_api_requests_sf", "date_key", "dim_date", "date_key"),
    ("fct_api_requests_sf", "endpoint_key", "dim_endpoints", "endpoint_key"),
    ("dim_users_sf", "company_key", "dim_companies", "company_key"),
    ("dim_users_sf", "billing_tier_key", "dim_billing_tiers", "billing_tier_key"),
]


# Allowed values: (table, column) -> list.
RAW_VALUES = {("api_requests", "http_status"): quality.ACCEPTED_HTTP_STATUS, ("users", "billing_tier"): quality.ACCEPTED_BILLING_TIERS,
              ("users", "region"): quality.ACCEPTED_REGIONS}
MART_VALUES = {
    ("fct_api_requests", "http_status"): quality.ACCEPTED_HTTP_STATUS, ("fct_api_requests_sf", "http_status"): quality.ACCEPTED_HTTP_STATUS,
    ("dim_users", "billing_tier"): quality.ACCEPTED_BILLING_TIERS, ("dim_users", "region"): quality.ACCEPTED_REGIONS,
    ("dim_users_sf", "region"): quality.ACCEPTED_REGIONS, ("dim_billing_tiers", "tier_name"): quality.ACCEPTED_BILLING_TIERS,
    ("dim_companies", "company_size_band"): quality.ACCEPTED_SIZE_BANDS}


def _count_row(layer: str, check: str, table: str, column: str | None, violations: DataFrame) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).alias("n_failures")).select(
        F.lit(layer).alias("layer"), F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
        F.lit(column).cast("string").alias("column_name"), "n_failures")


def row_rules(layer: str, name: str, table: DataFrame, allowed: dict[tuple[str, str], list]) -> DataFrame:
    """Failures of every null and accepted-value rule of a table, counted in one pass over it."""
    rules = {("not_null", column): F.col(column).isNull() for column in table.columns}
    rules |= {("accepted_values", column): ~F.col(column).isin(*values) for (owner, column), values in allowed.items() if owner == name}
    counts = table.agg(F.array(*[
        F.struct(F.lit(check).alias("check_name"), F.lit(column).alias("column_name"), F.count_if(broken).alias("n_failures"))
        for (check, column), broken in rules.items()]).alias("counts"))
    return counts.select(F.inline("counts")).select(F.lit(layer).alias("layer"), "check_name", F.lit(name).alias("table_name"),
                                                    "column_name", "n_failures")


def _unique_rows(layer: str, tables: dict[str, DataFrame], keys: dict[str, list[str]]) -> list[DataFrame]:
    out = []
    for t, cols in keys.items():
        for c in cols:
            dup = (tables[t].filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
                   .filter(F.col("n") > 1))
            out.append(_count_row(layer, "unique", t, c, dup))
    return out


def _orphan_row(table: DataFrame, name: str, column: str, parents: DataFrame) -> DataFrame:
    """Rows without a parent; they are counted per key first, so that keys are shuffled and not rows."""
    per_key = table.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return per_key.join(parents, column, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_failures")).select(
        F.lit("marts").alias("layer"), F.lit("relationships").alias("check_name"), F.lit(name).alias("table_name"),
        F.lit(column).alias("column_name"), "n_failures")


def run_checks(spark: SparkSession, raw: dict[str, DataFrame], marts: dict[str, DataFrame]) -> DataFrame:
    """One row per declared check with its failure count."""
    frames = [row_rules("staging", name, table, RAW_VALUES) for name, table in raw.items()]
    frames += [row_rules("marts", name, table, MART_VALUES) for name, table in marts.items()]
    frames += _unique_rows("staging", raw, {t: [k] for t, k in TABLE_KEYS.items()})
    frames += _unique_rows("marts", marts, MART_KEYS)
    for child, ccol, parent, pcol in MART_RELATIONSHIPS:
        frames.append(_orphan_row(marts[child], child, ccol, marts[parent].select(F.col(pcol).alias(ccol))))
    frames.append(_count_row("marts", "reconcile_cost", "fct_api_requests", "cost_usd",
                             quality.reconcile_cost(marts["fct_api_requests"], marts["dim_models"])))
    frames.append(_count_row("marts", "reconcile_marts", "fct_api_requests_sf", None,
                             quality.reconcile_marts(marts["fct_api_requests"], marts["fct_api_requests_sf"])))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def quality_suite(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run every check; publish both marts in one step if all pass; return the report."""
    root = root or default_mart_root(spark, base_dir, "gated")
    star = StarMart.from_folder(spark, base_dir)
    build = stage_marts(spark, star, root)
    written = {name: spark.read.parquet(path) for name, path in build.paths().items()}
    rows = run_checks(spark, {t: star.raw.table(t) for t in WAREHOUSE_TABLES}, written).collect()
    all_passed = all(r.n_failures == 0 for r in rows)
    if all_passed:
        commit_build(spark, build)
    report = [(r.layer, r.check_name, r.table_name, r.column_name, r.n_failures, r.n_failures == 0, all_passed)
              for r in rows]
    return spark.createDataFrame(report, REPORT_SCHEMA)
