"""Cost and usage reports over the marts, each as a job of (spark, base_dir).

Each ``*_SQL`` constant states the same result in plain SQL over the raw
tables (registered as views under their own names); the tests run it on
DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwise.operators import metrics
from meterwise.plans.marts import SnowflakeMart, StarMart
from meterwise.session import ensure_checkpoint_dir

# The star fact in SQL: latest delivery per request, kept when user, model,
# endpoint and date all resolve exactly.
STAR_FACT_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ingested_at DESC) AS rn
    FROM api_requests) WHERE rn = 1
), fact AS (
  SELECT request_id, md5(user_id) AS user_key, md5(model_id) AS model_key,
         CAST(strftime(request_timestamp, '%Y%m%d') AS INTEGER) AS date_key,
         md5(endpoint_path) AS endpoint_key, latency_ms, tokens_input, tokens_output,
         tokens_total, cost_usd, http_status, safety_flag, request_timestamp,
         user_id, model_id, endpoint_path
  FROM cur
  WHERE user_id IN (SELECT user_id FROM users)
    AND model_id IN (SELECT model_id FROM model_catalog)
    AND endpoint_path IN (SELECT endpoint_path FROM endpoints)
    AND CAST(strftime(request_timestamp, '%Y%m%d') AS INTEGER) IN (SELECT date_key FROM calendar_days)
)
"""

# The snowflake fact adds: the user has a row with an exactly valid tier.
SNOWFLAKE_FACT_SQL = STAR_FACT_SQL + """
, fact_sf AS (
  SELECT * FROM fact WHERE user_id IN (
    SELECT user_id FROM users WHERE billing_tier IN ('Free', 'Starter', 'Pro', 'Enterprise'))
), company_counts AS (
  SELECT company_name, industry, count(*) AS n
  FROM (SELECT DISTINCT company_name, industry, user_id FROM users WHERE industry IS NOT NULL)
  GROUP BY company_name, industry
), company_industry AS (
  SELECT c.company_name, m.industry FROM (SELECT DISTINCT company_name FROM users) c
  LEFT JOIN (SELECT company_name, industry FROM (
      SELECT *, row_number() OVER (PARTITION BY company_name ORDER BY n DESC, industry) AS rn
      FROM company_counts) WHERE rn = 1) m ON c.company_name = m.company_name
), user_company AS (
  SELECT user_id, max(company_name) AS company_name, max(billing_tier) AS billing_tier
  FROM users WHERE billing_tier IN ('Free', 'Starter', 'Pro', 'Enterprise') GROUP BY user_id
)
"""

COST_BY_MODEL_SQL = STAR_FACT_SQL + """
SELECT model_id, CAST(sum(cost_usd) AS DECIMAL(22,6)) AS total_cost_usd FROM fact GROUP BY model_id
"""

COST_BY_INDUSTRY_STAR_SQL = STAR_FACT_SQL + """
SELECT u.industry, CAST(sum(f.cost_usd) AS DECIMAL(22,6)) AS total_cost_usd
FROM fact f JOIN (SELECT user_id, max(industry) AS industry FROM users GROUP BY user_id) u
  ON f.user_id = u.user_id
GROUP BY u.industry
"""

COST_BY_INDUSTRY_SNOWFLAKE_SQL = SNOWFLAKE_FACT_SQL + """
SELECT ci.industry, CAST(sum(f.cost_usd) AS DECIMAL(22,6)) AS total_cost_usd
FROM fact_sf f JOIN user_company uc ON f.user_id = uc.user_id
JOIN company_industry ci ON uc.company_name = ci.company_name
GROUP BY ci.industry
"""

USAGE_STATS_SQL = STAR_FACT_SQL + """
SELECT count(*) AS n_requests, count(DISTINCT user_id) AS mau,
       count(DISTINCT CAST(request_timestamp AS DATE)) AS window_days,
       avg(tokens_input)::DOUBLE AS avg_input_tokens, avg(tokens_output)::DOUBLE AS avg_output_tokens
FROM fact
"""

REQUESTS_BY_MODEL_SQL = STAR_FACT_SQL + """
SELECT model_id, count(*) AS n_requests FROM fact GROUP BY model_id
"""

DISTRIBUTION_PROFILE_SQL = STAR_FACT_SQL + """
SELECT quantile_cont(latency_ms::DOUBLE, 0.5) AS latency_p50,
       quantile_cont(latency_ms::DOUBLE, 0.95) AS latency_p95,
       quantile_cont(latency_ms::DOUBLE, 0.99) AS latency_p99,
       quantile_cont(tokens_input::DOUBLE, 0.5) AS tokens_input_p50,
       avg(tokens_input)::DOUBLE AS tokens_input_mean,
       count_if(safety_flag)::DOUBLE / count(safety_flag) AS safety_rate
FROM fact
"""

STATUS_SHARES_SQL = STAR_FACT_SQL + """
SELECT http_status, count(*) AS n_requests, count(*)::DOUBLE / (SELECT count(*) FROM fact) AS share
FROM fact GROUP BY http_status
"""

DAILY_COST_BY_MODEL_SQL = STAR_FACT_SQL + """
SELECT date_key, model_id, count(*) AS n_requests,
       count_if(http_status IS DISTINCT FROM 200) AS n_errors,
       CAST(sum(tokens_total) AS BIGINT) AS tokens_total,
       CAST(sum(cost_usd) AS DECIMAL(22,6)) AS total_cost_usd
FROM fact GROUP BY date_key, model_id
"""

TOP_USERS_BY_COST_SQL = STAR_FACT_SQL + """
, per_user AS (
  SELECT user_id, sum(cost_usd) AS total_cost_usd, count(*) AS n_requests
  FROM fact GROUP BY user_id HAVING sum(cost_usd) IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY total_cost_usd DESC, user_id) AS rnk FROM per_user
)
SELECT CAST(r.rnk AS INTEGER) AS rank, r.user_id, u.company_name, u.billing_tier, r.n_requests,
       CAST(r.total_cost_usd AS DECIMAL(22,6)) AS total_cost_usd,
       r.total_cost_usd::DOUBLE / (SELECT sum(total_cost_usd) FROM per_user)::DOUBLE AS cost_share
FROM ranked r JOIN (SELECT user_id, max(company_name) AS company_name, max(billing_tier) AS billing_tier
                    FROM users GROUP BY user_id) u ON r.user_id = u.user_id
WHERE r.rnk <= 100
"""

LATENCY_PERCENTILES_BY_MODEL_SQL = STAR_FACT_SQL + """
SELECT model_id, count(*) AS n_requests,
       quantile_cont(latency_ms::DOUBLE, 0.5) AS latency_p50,
       quantile_cont(latency_ms::DOUBLE, 0.95) AS latency_p95,
       quantile_cont(latency_ms::DOUBLE, 0.99) AS latency_p99
FROM fact GROUP BY model_id
"""

SAFETY_RATE_BY_MODEL_SQL = STAR_FACT_SQL + """
SELECT model_id, endpoint_path, count(*) AS n_requests, count_if(safety_flag) AS n_flagged,
       count_if(safety_flag IS NULL) AS n_unknown,
       CASE WHEN count(safety_flag) > 0 THEN count_if(safety_flag)::DOUBLE / count(safety_flag) END AS safety_rate
FROM fact GROUP BY model_id, endpoint_path
"""

MONTHLY_COST_BY_TIER_SQL = SNOWFLAKE_FACT_SQL + """
SELECT CAST(date_trunc('month', f.request_timestamp) AS DATE) AS month, uc.billing_tier AS tier_name,
       count(DISTINCT f.user_id) AS active_users, count(*) AS n_requests,
       CAST(sum(f.cost_usd) AS DECIMAL(22,6)) AS total_cost_usd
FROM fact_sf f JOIN user_company uc ON f.user_id = uc.user_id
GROUP BY 1, 2
"""

COMPANY_USAGE_ROLLUP_SQL = SNOWFLAKE_FACT_SQL + """
, per_user AS (
  SELECT user_id, count(*) AS n, sum(tokens_total) AS tokens, sum(cost_usd) AS cost FROM fact_sf GROUP BY user_id
), per_company AS (
  SELECT uc.company_name, count(*) AS n_users, count(p.n) AS active_users,
         coalesce(sum(p.n), 0) AS n_requests, sum(p.tokens) AS tokens_total, sum(p.cost) AS total_cost_usd
  FROM user_company uc LEFT JOIN per_user p ON uc.user_id = p.user_id GROUP BY uc.company_name
)
SELECT ci.company_name, ci.industry,
       CASE WHEN length(ci.company_name) < 15 THEN 'Small' WHEN length(ci.company_name) < 25 THEN 'Medium'
            ELSE 'Large' END AS company_size_band,
       CAST(coalesce(pc.n_users, 0) AS BIGINT) AS n_users,
       CAST(coalesce(pc.active_users, 0) AS BIGINT) AS active_users,
       CAST(coalesce(pc.n_requests, 0) AS BIGINT) AS n_requests,
       CAST(pc.tokens_total AS BIGINT) AS tokens_total,
       CAST(pc.total_cost_usd AS DECIMAL(22,6)) AS total_cost_usd
FROM company_industry ci LEFT JOIN per_company pc ON ci.company_name = pc.company_name
"""

COST_BY_REGION_ENDPOINT_SQL = STAR_FACT_SQL + """
SELECT u.region, e.api_version, e.is_deprecated, count(*) AS n_requests,
       CAST(sum(f.cost_usd) AS DECIMAL(22,6)) AS total_cost_usd
FROM fact f JOIN (SELECT user_id, max(region) AS region FROM users GROUP BY user_id) u ON f.user_id = u.user_id
JOIN endpoints e ON f.endpoint_path = e.endpoint_path
GROUP BY 1, 2, 3
"""

HOURLY_TRAFFIC_PROFILE_SQL = STAR_FACT_SQL + """
, per_hour AS (
  SELECT isodow(request_timestamp) >= 6 AS is_weekend, CAST(hour(request_timestamp) AS INTEGER) AS hour,
         count(*) AS n_requests
  FROM fact GROUP BY 1, 2
)
SELECT p.is_weekend, p.hour, p.n_requests,
       p.n_requests::DOUBLE / (SELECT count(*) FROM calendar_days c WHERE c.is_weekend = p.is_weekend)
         AS requests_per_day,
       p.n_requests::DOUBLE / (SELECT count(*) FROM fact) AS share
FROM per_hour p
"""

STATUS_SHARES_BY_ENDPOINT_SQL = STAR_FACT_SQL + """
SELECT date_key, endpoint_path, http_status, count(*) AS n_requests,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY date_key, endpoint_path) AS share
FROM fact GROUP BY date_key, endpoint_path, http_status
"""


def cost_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total billed cost per model over the star fact."""
    star = StarMart.from_folder(spark, base_dir)
    return metrics.cost_by_model(star.fact, star.dim_models)


def cost_by_industry_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total billed cost per user industry on the star mart."""
    star = StarMart.from_folder(spark, base_dir)
    return metrics.cost_by_industry_star(star.fact, star.dim_users)


def cost_by_industry_snowflake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total billed cost per company industry on the snowflake mart."""
    sf = SnowflakeMart.from_folder(spark, base_dir)
    return metrics.cost_by_industry_snowflake(sf.fact, sf.dim_users_sf, sf.dim_companies)


def usage_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, distinct users, active days and mean tokens of the star fact."""
    return metrics.usage_stats(StarMart.from_folder(spark, base_dir).fact)


def requests_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request count per model with traffic."""
    star = StarMart.from_folder(spark, base_dir)
    return metrics.requests_by_model(star.fact, star.dim_models)


def distribution_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latency percentiles, input-token median and mean, safety rate."""
    return metrics.distribution_profile(StarMart.from_folder(spark, base_dir).fact)


def status_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of requests per HTTP status."""
    return metrics.status_shares(StarMart.from_folder(spark, base_dir).fact)


def daily_cost_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily requests, errors, tokens and cost per model."""
    star = StarMart.from_folder(spark, base_dir)
    return metrics.daily_cost_by_model(star.fact, star.dim_models)


def top_users_by_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 users with the highest billed cost."""
    ensure_checkpoint_dir(spark)
    star = StarMart.from_folder(spark, base_dir)
    return metrics.top_users_by_cost(star.fact, star.dim_users, 100)


def latency_percentiles_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact latency percentiles per model."""
    star = StarMart.from_folder(spark, base_dir)
    return metrics.latency_percentiles_by_model(star.fact, star.dim_models)


def approx_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate latency percentiles per day and model."""
    star = StarMart.from_folder(spark, base_dir)
    return metrics.approx_latency_percentiles(star.fact, star.dim_models)


def approx_distinct_users_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated daily active users per day and tier on the snowflake mart."""
    sf = SnowflakeMart.from_folder(spark, base_dir)
    return metrics.approx_distinct_users_by_day(sf.fact, sf.dim_users_sf, sf.dim_billing_tiers)


def safety_rate_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Safety-flag rate per model and endpoint."""
    star = StarMart.from_folder(spark, base_dir)
    return metrics.safety_rate_by_model(star.fact, star.dim_models, star.dim_endpoints)


def monthly_cost_by_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly users, requests and cost per billing tier on the snowflake mart."""
    sf = SnowflakeMart.from_folder(spark, base_dir)
    return metrics.monthly_cost_by_tier(sf.fact, sf.dim_users_sf, sf.dim_billing_tiers)


def company_usage_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-company usage on the snowflake mart."""
    sf = SnowflakeMart.from_folder(spark, base_dir)
    return metrics.company_usage_rollup(sf.fact, sf.dim_users_sf, sf.dim_companies)


def cost_by_region_endpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost and requests per user region and API version."""
    star = StarMart.from_folder(spark, base_dir)
    return metrics.cost_by_region_endpoint(star.fact, star.dim_users, star.dim_endpoints)


def hourly_traffic_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests by hour of day, weekday versus weekend."""
    star = StarMart.from_folder(spark, base_dir)
    return metrics.hourly_traffic_profile(star.fact, star.raw.calendar_days)


def status_shares_by_endpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each status per endpoint and day."""
    star = StarMart.from_folder(spark, base_dir)
    return metrics.status_shares_by_endpoint(star.fact, star.dim_endpoints)
