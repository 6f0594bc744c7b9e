"""Dimension, catalog, calendar, pricing and delivery jobs, each of (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwise.operators import deliveries
from meterwise.operators import dimensions as dims
from meterwise.operators.calendar import calendar_for_span
from meterwise.operators.pricing import price_requests as price
from meterwise.operators.requests import current_requests
from meterwise.plans.checks import CURRENT_SQL
from meterwise.session import ensure_checkpoint_dir
from meterwise.sources import catalog as cat
from meterwise.sources.tables import RawTables, table_path

DIM_USERS_SQL = """
SELECT md5(user_id) AS user_key, user_id, max(billing_tier) AS billing_tier, max(company_name) AS company_name,
       max(industry) AS industry, max(signup_date) AS signup_date, max(region) AS region
FROM users GROUP BY user_id
"""

DIM_MODELS_SQL = """
SELECT md5(model_id) AS model_key, model_id, model_family, cost_per_input_token, cost_per_output_token,
       context_window_k, coalesce(lower(trim(is_active)) IN ('true', '1', 'yes'), false) AS is_active
FROM model_catalog
"""

DIM_ENDPOINTS_SQL = """
SELECT md5(endpoint_path) AS endpoint_key, endpoint_path, api_version, is_deprecated FROM endpoints
"""

DIM_DATE_SQL = "SELECT * FROM calendar_days"

DIM_BILLING_TIERS_SQL = """
SELECT md5(tier_name) AS billing_tier_key, tier_name, CAST(price AS DECIMAL(10,2)) AS monthly_price_usd,
       CAST(rpm AS INTEGER) AS rate_limit_rpm, prio AS has_priority_access
FROM (VALUES ('Free', 0.00, 60, false), ('Starter', 25.00, 300, false), ('Pro', 100.00, 1000, true),
             ('Enterprise', 500.00, 5000, true)) t(tier_name, price, rpm, prio)
"""

DIM_USERS_SF_SQL = """
SELECT md5(user_id) AS user_key, user_id, md5(max(company_name)) AS company_key,
       md5(max(billing_tier)) AS billing_tier_key, max(signup_date) AS signup_date, max(region) AS region
FROM users WHERE billing_tier IN ('Free', 'Starter', 'Pro', 'Enterprise') GROUP BY user_id
"""

DIM_COMPANIES_SQL = """
WITH counts AS (
  SELECT company_name, industry, count(*) AS n
  FROM (SELECT DISTINCT company_name, industry, user_id FROM users WHERE industry IS NOT NULL)
  GROUP BY company_name, industry
), best AS (
  SELECT company_name, industry FROM (
    SELECT *, row_number() OVER (PARTITION BY company_name ORDER BY n DESC, industry) AS rn FROM counts)
  WHERE rn = 1
)
SELECT md5(c.company_name) AS company_key, c.company_name, b.industry,
       CASE WHEN length(c.company_name) < 15 THEN 'Small' WHEN length(c.company_name) < 25 THEN 'Medium'
            ELSE 'Large' END AS company_size_band,
       'US' AS hq_country
FROM (SELECT DISTINCT company_name FROM users) c LEFT JOIN best b ON c.company_name = b.company_name
"""

PRICE_CATALOG_SQL = """
SELECT model_id, model_family, cost_per_input_token, cost_per_output_token, context_window_k,
       coalesce(lower(trim(is_active)) IN ('true', '1', 'yes'), false) AS is_active
FROM model_catalog
"""

ACTIVE_CATALOG_SQL = """
SELECT model_id, model_family, cost_per_input_token, cost_per_output_token, display_label
FROM model_catalog WHERE lower(trim(is_active)) IN ('true', '1', 'yes')
"""

PRICE_REQUESTS_SQL = CURRENT_SQL + """
SELECT c.request_id, c.model_id, c.tokens_input, c.tokens_output, c.tokens_input + c.tokens_output AS tokens_total,
       CAST(round(c.tokens_input * m.cost_per_input_token + c.tokens_output * m.cost_per_output_token, 6)
            AS DECIMAL(12,6)) AS cost_usd
FROM cur c LEFT JOIN model_catalog m ON c.model_id = m.model_id
"""

LATE_ARRIVALS_REPORT_SQL = """
WITH per_request AS (
  SELECT request_id, arg_max(request_timestamp, ingested_at) AS request_timestamp,
         min(ingested_at) AS first_ingested_at
  FROM api_requests GROUP BY request_id
)
SELECT CAST(strftime(request_timestamp, '%Y%m%d') AS INTEGER) AS date_key, count(*) AS n_requests,
       count_if(first_ingested_at > request_timestamp + INTERVAL 1 HOUR) AS n_late,
       CAST(max(floor((epoch_us(first_ingested_at) - epoch_us(request_timestamp)) / 1000000)) AS BIGINT)
         AS max_delay_seconds
FROM per_request GROUP BY 1
"""

DUPLICATE_DELIVERIES_REPORT_SQL = """
SELECT request_id, count(*) AS n_deliveries,
       count(DISTINCT (user_id, model_id, endpoint_path, request_timestamp, latency_ms, tokens_input,
                       tokens_output, tokens_total, cost_usd, http_status, safety_flag, ingested_at)) AS n_versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(DISTINCT coalesce(CAST(http_status AS INTEGER), -1048576)) > 1 AS status_changed
FROM api_requests GROUP BY request_id HAVING count(*) > 1
"""


def dim_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat user dimension of the star mart."""
    return dims.dim_users(RawTables(spark, base_dir).users)


def dim_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model dimension with parsed active flag."""
    return dims.dim_models(RawTables(spark, base_dir).model_catalog)


def dim_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Endpoint dimension."""
    return dims.dim_endpoints(RawTables(spark, base_dir).endpoints)


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date dimension copied from the calendar table."""
    return dims.dim_date(RawTables(spark, base_dir).calendar_days)


def dim_billing_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four billing tiers."""
    return dims.dim_billing_tiers(spark)


def dim_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per company with modal industry and size band."""
    return dims.dim_companies(RawTables(spark, base_dir).users)


def dim_users_sf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised users of the snowflake mart."""
    return dims.dim_users_sf(RawTables(spark, base_dir).users)


def price_catalog(spark: SparkSession, base_dir: str, catalog_file: str | None = None) -> DataFrame:
    """All catalog models as the six warehouse columns; fails on a repeated id.  ``catalog_file`` may be a CSV file."""
    return cat.price_catalog(cat.read_catalog(spark, catalog_file or table_path(base_dir, "model_catalog")))


def active_catalog(spark: SparkSession, base_dir: str, catalog_file: str | None = None) -> DataFrame:
    """Active models for forecasting; fails on a bad catalog.  ``catalog_file`` may be a CSV file."""
    return cat.active_catalog(cat.read_catalog(spark, catalog_file or table_path(base_dir, "model_catalog")))


def calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """The date dimension regenerated over the calendar table's span."""
    return calendar_for_span(RawTables(spark, base_dir).calendar_days)


def price_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total tokens and catalog cost of every current request."""
    raw = RawTables(spark, base_dir)
    return price(current_requests(raw.api_requests), raw.model_catalog)


def late_arrivals_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late first deliveries and worst delay per request date."""
    return deliveries.late_arrivals_report(RawTables(spark, base_dir).api_requests)


def duplicate_deliveries_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests delivered more than once."""
    return deliveries.duplicate_deliveries_report(RawTables(spark, base_dir).api_requests)


def heavy_hitter_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users sending at least one percent of current requests."""
    ensure_checkpoint_dir(spark)
    return deliveries.heavy_hitter_users(current_requests(RawTables(spark, base_dir).api_requests))
