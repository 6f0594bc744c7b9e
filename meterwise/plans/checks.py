"""Data-quality jobs over the raw tables and the marts, each of (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwise import schemas
from meterwise.operators import quality
from meterwise.operators.dimensions import dim_companies
from meterwise.operators.facts import unresolved_requests
from meterwise.plans.marts import SnowflakeMart, StarMart
from meterwise.plans.reports import STAR_FACT_SQL
from meterwise.session import run_folder
from meterwise.sources.tables import RawTables

WAREHOUSE_TABLES = ["api_requests", "users", "model_catalog", "endpoints", "calendar_days"]
TABLE_KEYS = {"api_requests": "request_id", "users": "user_id", "model_catalog": "model_id",
              "endpoints": "endpoint_path", "calendar_days": "date_key"}

CURRENT_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ingested_at DESC) AS rn
    FROM api_requests) WHERE rn = 1
)
"""

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS n_rows "
    f"FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in TABLE_KEYS.items())

CHECK_ACCEPTED_VALUES_SQL = """
SELECT 'api_requests' AS table_name, 'http_status' AS column_name, CAST(http_status AS VARCHAR) AS value,
       count(*) AS n_rows
FROM api_requests WHERE http_status IS NOT NULL AND http_status NOT IN (200, 429, 500, 401) GROUP BY http_status
UNION ALL
SELECT 'users', 'billing_tier', billing_tier, count(*) FROM users
WHERE billing_tier IS NOT NULL AND billing_tier NOT IN ('Free', 'Starter', 'Pro', 'Enterprise') GROUP BY billing_tier
UNION ALL
SELECT 'users', 'region', region, count(*) FROM users
WHERE region IS NOT NULL AND region NOT IN ('us-east', 'us-west', 'eu-west', 'eu-central', 'ap-south', 'ap-east')
GROUP BY region
"""

CHECK_RELATIONSHIPS_SQL = CURRENT_SQL + """
SELECT request_id, 'user' AS relationship, user_id AS orphan_value FROM cur
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION ALL
SELECT request_id, 'model', model_id FROM cur
WHERE model_id IS NOT NULL AND model_id NOT IN (SELECT model_id FROM model_catalog WHERE model_id IS NOT NULL)
UNION ALL
SELECT request_id, 'endpoint', endpoint_path FROM cur
WHERE endpoint_path IS NOT NULL
  AND endpoint_path NOT IN (SELECT endpoint_path FROM endpoints WHERE endpoint_path IS NOT NULL)
UNION ALL
SELECT request_id, 'date', strftime(request_timestamp, '%Y%m%d') FROM cur
WHERE request_timestamp IS NOT NULL
  AND CAST(strftime(request_timestamp, '%Y%m%d') AS INTEGER) NOT IN (SELECT date_key FROM calendar_days)
"""

RECONCILE_COST_SQL = STAR_FACT_SQL + """
SELECT f.request_id, f.cost_usd,
       CAST(f.tokens_input * m.cost_per_input_token + f.tokens_output * m.cost_per_output_token
            AS DECIMAL(24,10)) AS expected_cost_usd
FROM fact f JOIN model_catalog m ON f.model_id = m.model_id
WHERE abs(f.cost_usd - (f.tokens_input * m.cost_per_input_token + f.tokens_output * m.cost_per_output_token))
      > 0.000001
"""

UNMATCHED_REQUESTS_SQL = CURRENT_SQL + """
SELECT request_id,
       user_id IS NULL OR user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) AS missing_user,
       model_id IS NULL OR model_id NOT IN (SELECT model_id FROM model_catalog) AS missing_model,
       endpoint_path IS NULL OR endpoint_path NOT IN (SELECT endpoint_path FROM endpoints) AS missing_endpoint,
       request_timestamp IS NULL
         OR CAST(strftime(request_timestamp, '%Y%m%d') AS INTEGER) NOT IN (SELECT date_key FROM calendar_days)
         AS missing_date,
       cost_usd
FROM cur
WHERE (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL))
   OR (model_id IS NULL OR model_id NOT IN (SELECT model_id FROM model_catalog))
   OR (endpoint_path IS NULL OR endpoint_path NOT IN (SELECT endpoint_path FROM endpoints))
   OR (request_timestamp IS NULL
       OR CAST(strftime(request_timestamp, '%Y%m%d') AS INTEGER) NOT IN (SELECT date_key FROM calendar_days))
"""

CHECK_INVARIANTS_SQL = CURRENT_SQL + """
SELECT 'tokens_total' AS rule, request_id AS subject FROM cur
WHERE tokens_input IS NOT NULL AND tokens_output IS NOT NULL AND tokens_total IS NOT NULL
  AND CAST(tokens_total AS BIGINT) <> CAST(tokens_input AS BIGINT) + tokens_output
UNION ALL
SELECT 'price_order', model_id FROM model_catalog
WHERE NOT coalesce(cost_per_output_token > cost_per_input_token AND cost_per_input_token > 0, false)
UNION ALL
SELECT 'weights_sum', 'model_catalog' FROM (SELECT sum(traffic_weight) AS w FROM model_catalog)
WHERE coalesce(abs(w - 1.0) > 1e-9, true)
"""


def _warehouse_tables(raw: RawTables) -> dict[str, DataFrame]:
    return {name: raw.table(name) for name in WAREHOUSE_TABLES}


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null count of every column of the five warehouse tables."""
    return quality.check_not_null(_warehouse_tables(RawTables(spark, base_dir)))


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated key values of the five warehouse tables."""
    raw = RawTables(spark, base_dir)
    return quality.check_unique({t: (raw.table(t), k) for t, k in TABLE_KEYS.items()})


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status, tier, region and size-band values outside their lists."""
    raw = RawTables(spark, base_dir)
    return quality.check_accepted_values([
        ("api_requests", raw.api_requests, "http_status", quality.ACCEPTED_HTTP_STATUS),
        ("users", raw.users, "billing_tier", quality.ACCEPTED_BILLING_TIERS),
        ("users", raw.users, "region", quality.ACCEPTED_REGIONS),
        ("dim_companies", dim_companies(raw.users), "company_size_band", quality.ACCEPTED_SIZE_BANDS),
    ])


def check_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current requests whose user, model, endpoint or date has no parent."""
    star = StarMart.from_folder(spark, base_dir)
    raw = star.raw
    return quality.check_relationships(star.current_requests, raw.users, raw.model_catalog,
                                       raw.endpoints, raw.calendar_days)


def check_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The request table's columns and types against the declared contract."""
    schema = spark.read.parquet(f"{base_dir.rstrip('/')}/api_requests.parquet").schema
    return quality.check_contract(spark, schema, schemas.REQUEST_CONTRACT)


def reconcile_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows billed more than a millionth of a dollar off the catalog price."""
    star = StarMart.from_folder(spark, base_dir)
    return quality.reconcile_cost(star.fact, star.dim_models)


def reconcile_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """A row when the star and snowflake facts disagree in rows or cents."""
    sf = SnowflakeMart.from_folder(spark, base_dir)
    return quality.reconcile_marts(sf.star.fact, sf.fact)


def check_distributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic shape of the star fact against expected ranges."""
    return quality.check_distributions(StarMart.from_folder(spark, base_dir).fact)


def check_invariants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token totals, price order and catalog weight sum."""
    star = StarMart.from_folder(spark, base_dir)
    return quality.check_invariants(star.current_requests, star.raw.model_catalog)


def unmatched_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current requests the marts drop, with the reasons."""
    star = StarMart.from_folder(spark, base_dir)
    raw = star.raw
    return unresolved_requests(star.current_requests, raw.users.select("user_id").distinct(),
                               raw.model_catalog.select("model_id").distinct(),
                               raw.endpoints.select("endpoint_path").distinct(),
                               raw.calendar_days.select("date_key").distinct())


def load_constraint_violations(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every raw row breaking a load constraint, with its rule, written to a quarantine folder.

    The rows are written partitioned by table and read back from there.
    """
    raw = RawTables(spark, base_dir)
    frames = [quality.constraint_violations(t, raw.table(t)) for t in WAREHOUSE_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    quarantine_dir = quarantine_dir or run_folder(spark, "quarantine")
    out.write.mode("errorifexists").partitionBy("table_name").parquet(quarantine_dir)
    return spark.read.schema(out.schema).parquet(quarantine_dir).select("table_name", "row_key", "rule")
