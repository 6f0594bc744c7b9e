"""User behaviour and demand jobs, each of (spark, base_dir).

Each ``*_SQL`` constant states the same result in plain SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwise.operators import demand, metrics, usage
from meterwise.plans.marts import SnowflakeMart, StarMart
from meterwise.plans.reports import SNOWFLAKE_FACT_SQL, STAR_FACT_SQL
from meterwise.session import ensure_checkpoint_dir

WEEKLY_RETENTION_SQL = STAR_FACT_SQL + """
, weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', request_timestamp) AS DATE) AS week FROM fact),
cohorts AS (SELECT week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM weeks),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts WHERE week = cohort_week GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_number, cohort_size, count(*) AS active_users,
       count(*) / cohort_size AS retention
FROM cohorts JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""

# The tier prices and limits of users with a valid tier; the highest tier counts, and the lowest company name.
TIER_OF_USER_SQL = """
, tier_of_user AS (
  SELECT user_id, min(company_name) AS company_name, arg_max(tier_name, price) AS tier_name, max(price) AS price,
         arg_max(rpm, price) AS rpm
  FROM users JOIN (VALUES ('Free', 0, 60), ('Starter', 25, 300), ('Pro', 100, 1000), ('Enterprise', 500, 5000))
    AS t(tier_name, price, rpm) ON billing_tier = tier_name
  GROUP BY user_id
)
"""

RATE_LIMIT_HEADROOM_SQL = SNOWFLAKE_FACT_SQL + TIER_OF_USER_SQL + """
, minutes AS (
  SELECT user_id, date_trunc('minute', request_timestamp) AS minute, count(*) AS n, count(*) FILTER (http_status = 429) AS throttled
  FROM fact_sf GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, minute) AS place,
         sum(throttled) OVER (PARTITION BY user_id) AS n_throttled
  FROM minutes
)
SELECT user_id, tier_name, rpm AS rate_limit_rpm, minute AS peak_minute, n AS peak_rpm, n / rpm AS utilisation,
       CAST(n_throttled AS BIGINT) AS n_throttled
FROM ranked JOIN tier_of_user USING (user_id) WHERE place = 1
"""

COMPANY_MARGIN_BY_MONTH_SQL = SNOWFLAKE_FACT_SQL + TIER_OF_USER_SQL + """
, months AS (
  SELECT user_id, CAST(date_trunc('month', request_timestamp) AS DATE) AS month, sum(cost_usd) AS cost FROM fact_sf GROUP BY ALL
), totals AS (
  SELECT month, company_name, count(*) AS active_users, CAST(sum(price) AS DECIMAL(20,2)) AS revenue_usd,
         CAST(coalesce(sum(cost), 0) AS DECIMAL(22,6)) AS cost_usd
  FROM months JOIN tier_of_user USING (user_id) GROUP BY ALL
)
SELECT *, CAST(revenue_usd - cost_usd AS DECIMAL(22,6)) AS gross_margin_usd,
       CASE WHEN revenue_usd > 0 THEN (revenue_usd - cost_usd)::DOUBLE / revenue_usd::DOUBLE * 100 ELSE 0 END AS gross_margin_pct
FROM totals
"""

MODEL_SWITCH_COSTS_SQL = STAR_FACT_SQL + """
, costs AS (
  SELECT f.model_id, t.model_id AS target_model_id, count(*) AS n_requests,
         sum(tokens_input * m.cost_per_input_token + tokens_output * m.cost_per_output_token) AS own,
         sum(tokens_input * t.cost_per_input_token + tokens_output * t.cost_per_output_token) AS other,
         count_if(tokens_input + tokens_output > t.context_window_k * 1000) AS n_over_context
  FROM fact f JOIN model_catalog m ON f.model_id = m.model_id
  JOIN model_catalog t ON lower(trim(t.is_active)) IN ('true', '1', 'yes')
  WHERE tokens_input IS NOT NULL AND tokens_output IS NOT NULL GROUP BY ALL
)
SELECT model_id, target_model_id, n_requests, CAST(round(own, 6) AS DECIMAL(22,6)) AS current_cost_usd,
       CAST(round(other, 6) AS DECIMAL(22,6)) AS target_cost_usd,
       CAST(round(own, 6) - round(other, 6) AS DECIMAL(22,6)) AS saving_usd, n_over_context
FROM costs
"""

COST_BY_TIER_STAR_SQL = STAR_FACT_SQL + """
SELECT CAST(date_trunc('month', request_timestamp) AS DATE) AS month, billing_tier, count(DISTINCT user_id) AS active_users,
       count(*) AS n_requests, CAST(sum(cost_usd) AS DECIMAL(22,6)) AS total_cost_usd
FROM fact JOIN (SELECT user_id, min(billing_tier) AS billing_tier FROM users GROUP BY user_id) USING (user_id) GROUP BY ALL
"""

ENDPOINT_LATENCY_BY_VERSION_SQL = STAR_FACT_SQL + """
SELECT api_version, endpoint_path, is_deprecated, count(*) AS n_requests, quantile_cont(latency_ms::DOUBLE, 0.5) AS latency_p50,
       quantile_cont(latency_ms::DOUBLE, 0.95) AS latency_p95, quantile_cont(latency_ms::DOUBLE, 0.99) AS latency_p99
FROM fact JOIN endpoints USING (endpoint_path) GROUP BY ALL
"""

USAGE_CUBE_SQL = STAR_FACT_SQL + """
, named AS (
  SELECT *, CAST(date_trunc('month', request_timestamp) AS DATE) AS month
  FROM fact JOIN endpoints USING (endpoint_path)
  JOIN (SELECT user_id, min(billing_tier) AS billing_tier, min(region) AS region FROM users GROUP BY user_id) USING (user_id)
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(model_id) = 0 THEN 'model_id' END,
                 CASE WHEN grouping(api_version) = 0 THEN 'api_version' END,
                 CASE WHEN grouping(billing_tier) = 0 THEN 'billing_tier' END, CASE WHEN grouping(region) = 0 THEN 'region' END) AS level,
       month, model_id, api_version, billing_tier, region, count(*) AS n_requests, count(DISTINCT user_id) AS active_users,
       CAST(sum(tokens_total) AS BIGINT) AS tokens_total, CAST(sum(cost_usd) AS DECIMAL(22,6)) AS total_cost_usd,
       count(*) FILTER (http_status <> 200) AS n_failed
FROM named GROUP BY CUBE (month, model_id, api_version, billing_tier, region)
"""

USER_SESSIONS_SQL = STAR_FACT_SQL + """
, marked AS (
  SELECT *, coalesce(request_timestamp - lag(request_timestamp) OVER (PARTITION BY user_id ORDER BY request_timestamp)
                     > INTERVAL 30 MINUTES, true) AS starts FROM fact
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY request_timestamp ROWS UNBOUNDED PRECEDING) AS session_number FROM marked
), ends AS (SELECT *, max(request_timestamp) OVER (PARTITION BY user_id, session_number) AS session_end FROM numbered)
SELECT user_id, CAST(session_number AS BIGINT) AS session_number, min(request_timestamp) AS session_start, session_end,
       count(*) AS n_requests, count(*) FILTER (http_status <> 200) AS n_failed, CAST(sum(tokens_total) AS BIGINT) AS tokens_total,
       CAST(sum(cost_usd) AS DECIMAL(22,6)) AS total_cost_usd,
       count(*) FILTER (http_status <> 200 AND request_timestamp = session_end) > 0 AS ended_in_failure
FROM ends GROUP BY user_id, session_number, session_end
"""


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's sessions of continuous use, and which of them end in a failure."""
    star = StarMart.from_folder(spark, base_dir)
    return usage.user_sessions(star.fact, star.raw.users)


def cost_by_tier_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly users, requests and cost per billing tier on the star mart, beside ``monthly_cost_by_tier``."""
    star = StarMart.from_folder(spark, base_dir)
    return usage.cost_by_tier_star(star.fact, star.raw.users)


def endpoint_latency_by_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latency percentiles of every endpoint, the service-level view of deprecated paths."""
    star = StarMart.from_folder(spark, base_dir)
    return metrics.endpoint_latency_by_version(star.fact, star.dim_endpoints)


def usage_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's table: usage by month, model, API version, tier and region, with all subtotals."""
    star = StarMart.from_folder(spark, base_dir)
    return usage.usage_cube(star.fact, star.dim_models, star.dim_endpoints, star.raw.users)


def weekly_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each weekly cohort of new users that sends requests in later weeks."""
    return usage.weekly_retention(StarMart.from_folder(spark, base_dir).fact)


def rate_limit_headroom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's busiest minute against their tier's rate limit."""
    sf = SnowflakeMart.from_folder(spark, base_dir)
    return usage.rate_limit_headroom(sf.fact, sf.raw.users, sf.dim_billing_tiers)


def company_margin_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed revenue, cost and gross margin per company and month."""
    sf = SnowflakeMart.from_folder(spark, base_dir)
    return usage.company_margin_by_month(sf.fact, sf.raw.users, sf.dim_billing_tiers)


def model_switch_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each model's traffic priced on every active model."""
    star = StarMart.from_folder(spark, base_dir)
    return usage.model_switch_costs(star.fact, star.dim_models)


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily requests per model for the next 30 days, and a two-week backtest."""
    ensure_checkpoint_dir(spark)
    star = StarMart.from_folder(spark, base_dir)
    return demand.demand_forecast(star.fact, star.dim_models)
