"""Declared schemas of the raw tables and the mart contracts.

Readers apply these schemas instead of inferring them, and the publish
steps compare a DataFrame against them before any write.
"""

from __future__ import annotations

from pyspark.sql import types as T

API_REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("endpoint_path", T.StringType()),
    T.StructField("request_timestamp", T.TimestampNTZType()),
    T.StructField("latency_ms", T.DecimalType(10, 1)),
    T.StructField("tokens_input", T.IntegerType()),
    T.StructField("tokens_output", T.IntegerType()),
    T.StructField("tokens_total", T.IntegerType()),
    T.StructField("cost_usd", T.DecimalType(12, 6)),
    T.StructField("http_status", T.ShortType()),
    T.StructField("safety_flag", T.BooleanType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("billing_tier", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("region", T.StringType()),
])

MODEL_CATALOG = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("model_family", T.StringType()),
    T.StructField("cost_per_input_token", T.DecimalType(12, 10)),
    T.StructField("cost_per_output_token", T.DecimalType(12, 10)),
    T.StructField("context_window_k", T.IntegerType()),
    T.StructField("is_active", T.StringType()),
    T.StructField("traffic_weight", T.DoubleType()),
    T.StructField("display_label", T.StringType()),
])

ENDPOINTS = T.StructType([
    T.StructField("endpoint_path", T.StringType()),
    T.StructField("api_version", T.StringType()),
    T.StructField("is_deprecated", T.BooleanType()),
])

CALENDAR_DAYS = T.StructType([
    T.StructField("date_key", T.IntegerType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("week_of_year", T.ShortType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("quarter", T.StringType()),
    T.StructField("year", T.ShortType()),
])

RISK_WEIGHTS = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("risk_weight", T.DoubleType()),
])

MIX_ENTRY = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("pct", T.DoubleType()),
])

SCENARIOS = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("scenario_name", T.StringType()),
    T.StructField("mau", T.LongType()),
    T.StructField("requests_per_user_day", T.IntegerType()),
    T.StructField("avg_input_tokens", T.IntegerType()),
    T.StructField("avg_output_tokens", T.IntegerType()),
    T.StructField("model_mix", T.ArrayType(MIX_ENTRY)),
    T.StructField("revenue_per_user_month", T.DoubleType()),
    T.StructField("infra_overhead", T.DoubleType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

RAW_TABLES = {
    "api_requests": API_REQUESTS,
    "users": USERS,
    "model_catalog": MODEL_CATALOG,
    "endpoints": ENDPOINTS,
    "calendar_days": CALENDAR_DAYS,
    "risk_weights": RISK_WEIGHTS,
    "scenarios": SCENARIOS,
}

# Longest allowed value, in characters, of each length-limited string column.
STRING_LIMITS = {
    "request_id": 20, "user_id": 20, "model_id": 50, "endpoint_path": 100,
    "billing_tier": 20, "company_name": 200, "industry": 100, "region": 50,
    "model_family": 50, "api_version": 10, "day_of_week": 10, "month_name": 10,
    "quarter": 5,
}

# The request table as the warehouse declares it (no arrival time).
REQUEST_CONTRACT = T.StructType([f for f in API_REQUESTS.fields if f.name != "ingested_at"])

FACT = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("user_key", T.StringType()),
    T.StructField("model_key", T.StringType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("endpoint_key", T.StringType()),
    T.StructField("latency_ms", T.DecimalType(10, 1)),
    T.StructField("tokens_input", T.IntegerType()),
    T.StructField("tokens_output", T.IntegerType()),
    T.StructField("tokens_total", T.IntegerType()),
    T.StructField("cost_usd", T.DecimalType(12, 6)),
    T.StructField("http_status", T.ShortType()),
    T.StructField("safety_flag", T.BooleanType()),
    T.StructField("request_timestamp", T.TimestampNTZType()),
])

DIM_USERS = T.StructType([T.StructField("user_key", T.StringType())] + list(USERS.fields))

DIM_MODELS = T.StructType([
    T.StructField("model_key", T.StringType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("model_family", T.StringType()),
    T.StructField("cost_per_input_token", T.DecimalType(12, 10)),
    T.StructField("cost_per_output_token", T.DecimalType(12, 10)),
    T.StructField("context_window_k", T.IntegerType()),
    T.StructField("is_active", T.BooleanType()),
])

DIM_ENDPOINTS = T.StructType([T.StructField("endpoint_key", T.StringType())] + list(ENDPOINTS.fields))

DIM_DATE = CALENDAR_DAYS

DIM_BILLING_TIERS = T.StructType([
    T.StructField("billing_tier_key", T.StringType()),
    T.StructField("tier_name", T.StringType()),
    T.StructField("monthly_price_usd", T.DecimalType(10, 2)),
    T.StructField("rate_limit_rpm", T.IntegerType()),
    T.StructField("has_priority_access", T.BooleanType()),
])

DIM_COMPANIES = T.StructType([
    T.StructField("company_key", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("company_size_band", T.StringType()),
    T.StructField("hq_country", T.StringType()),
])

DIM_USERS_SF = T.StructType([
    T.StructField("user_key", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("company_key", T.StringType()),
    T.StructField("billing_tier_key", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("region", T.StringType()),
])

MART_CONTRACTS = {
    "fct_api_requests": FACT,
    "fct_api_requests_sf": FACT,
    "dim_users": DIM_USERS,
    "dim_models": DIM_MODELS,
    "dim_endpoints": DIM_ENDPOINTS,
    "dim_date": DIM_DATE,
    "dim_billing_tiers": DIM_BILLING_TIERS,
    "dim_companies": DIM_COMPANIES,
    "dim_users_sf": DIM_USERS_SF,
}
