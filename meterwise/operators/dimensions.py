"""Dimension tables of the star and snowflake marts.

Every surrogate key is the MD5 of one natural key, so both marts share
``user_key`` values and a key can be recomputed from the natural value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.functions.flags import is_active_flag
from meterwise.functions.keys import surrogate_key

# The billing tiers: name, monthly price (USD), rate limit (requests per
# minute), priority access.
BILLING_TIERS = [
    ("Free", "0.00", 60, False),
    ("Starter", "25.00", 300, False),
    ("Pro", "100.00", 1000, True),
    ("Enterprise", "500.00", 5000, True),
]
TIER_NAMES = [t[0] for t in BILLING_TIERS]

# Company size band by the length of the company name, in characters:
# under 15 Small, under 25 Medium, otherwise Large.  Every company is US-based.
SMALL_NAME_LIMIT, MEDIUM_NAME_LIMIT = 15, 25
HQ_COUNTRY = "US"


def dim_users(users: DataFrame) -> DataFrame:
    """Flat user dimension: one row per distinct user_id with its attributes.

    Repeated export rows collapse to one; where they disagree the column takes
    its largest value, so the result does not depend on row order.
    """
    attrs = ["billing_tier", "company_name", "industry", "signup_date", "region"]
    return (users.groupBy("user_id")
            .agg(*[F.max(c).alias(c) for c in attrs])
            .select(surrogate_key("user_id").alias("user_key"), "user_id", *attrs))


def user_keys(users: DataFrame) -> DataFrame:
    """Distinct user_id with its key: all the star fact needs from users."""
    return users.select("user_id").distinct().select("user_id", surrogate_key("user_id").alias("user_key"))


def dim_models(catalog: DataFrame) -> DataFrame:
    """Every catalog model, retired ones included, with key and parsed active flag."""
    return catalog.select(
        surrogate_key("model_id").alias("model_key"), "model_id", "model_family",
        "cost_per_input_token", "cost_per_output_token", "context_window_k",
        is_active_flag("is_active").alias("is_active"))


def dim_endpoints(endpoints: DataFrame) -> DataFrame:
    """Every endpoint, deprecated ones included, with its key."""
    return endpoints.select(surrogate_key("endpoint_path").alias("endpoint_key"),
                            "endpoint_path", "api_version", "is_deprecated")


def dim_date(calendar_days: DataFrame) -> DataFrame:
    """The calendar as the date dimension; the key is the integer yyyymmdd."""
    return calendar_days.select(*[f.name for f in schemas.DIM_DATE.fields])


def dim_billing_tiers(spark: SparkSession) -> DataFrame:
    """The four billing tiers from fixed values, with their keys."""
    rows = ", ".join(
        f"('{name}', CAST({price} AS DECIMAL(10,2)), {rpm}, {str(prio).lower()})"
        for name, price, rpm, prio in BILLING_TIERS)
    tiers = spark.sql(
        f"SELECT * FROM VALUES {rows} AS t(tier_name, monthly_price_usd, rate_limit_rpm, has_priority_access)")
    return tiers.select(surrogate_key("tier_name").alias("billing_tier_key"), "tier_name",
                        F.col("monthly_price_usd").cast("decimal(10,2)").alias("monthly_price_usd"),
                        F.col("rate_limit_rpm").cast("int").alias("rate_limit_rpm"),
                        F.col("has_priority_access").cast("boolean").alias("has_priority_access"))


def company_industry(users: DataFrame) -> DataFrame:
    """Most common industry per exact company_name.

    An industry's weight is the number of distinct users of the company that
    hold it; nulls never win over a value, ties go to the lowest value in
    binary order, and a company whose users all lack an industry gets null.
    The first step de-duplicates (company, industry, user) triples with a
    partial aggregation, so a company with very many users or export copies
    is spread over tasks before the per-company pick.
    """
    per_value = (users.select("company_name", "industry", "user_id").distinct()
                 .groupBy("company_name", "industry").agg(F.count("user_id").alias("n_users")))
    order = F.struct(F.col("industry").isNull(), -F.col("n_users"), F.col("industry"))
    return per_value.groupBy("company_name").agg(F.min_by("industry", order).alias("industry"))


def size_band(name: F.Column) -> F.Column:
    n = F.length(name)
    return (F.when(n < SMALL_NAME_LIMIT, "Small")
             .when(n < MEDIUM_NAME_LIMIT, "Medium").otherwise("Large"))


def dim_companies(users: DataFrame) -> DataFrame:
    """One row per company name: modal industry, size band, country and key."""
    return company_industry(users).select(
        surrogate_key("company_name").alias("company_key"), "company_name", "industry",
        size_band(F.col("company_name")).alias("company_size_band"),
        F.lit(HQ_COUNTRY).alias("hq_country"))


def valid_tier_users(users: DataFrame) -> DataFrame:
    """Users rows whose billing_tier is exactly one of the tier names."""
    return users.filter(F.col("billing_tier").isin(*TIER_NAMES))


def dim_users_sf(users: DataFrame) -> DataFrame:
    """Normalised users pointing at company and tier keys; unknown tiers dropped.

    Only the rows with a valid tier count; where they disagree a column takes
    its largest value.
    """
    attrs = ["company_name", "billing_tier", "signup_date", "region"]
    per_user = valid_tier_users(users).groupBy("user_id").agg(*[F.max(c).alias(c) for c in attrs])
    return per_user.select(
        surrogate_key("user_id").alias("user_key"), "user_id",
        surrogate_key("company_name").alias("company_key"),
        surrogate_key("billing_tier").alias("billing_tier_key"),
        "signup_date", "region")
