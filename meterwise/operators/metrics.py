"""Aggregations over the request fact.

The fact carries surrogate keys only.  Each metric first aggregates the fact
on the keys it needs (a partial aggregation, so a hot user or model is
combined inside each task before any shuffle) and joins the much smaller
result to the dimensions afterwards.  Shares divide by a one-row total that
Spark evaluates once as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.keys import date_key

COST_SUM_TYPE = "decimal(22,6)"


def _sum_cost(col: str = "cost_usd") -> F.Column:
    return F.sum(col).cast(COST_SUM_TYPE)


def _share_of_all(count: str) -> F.Column:
    """A count's share of the sum over all rows; for grouped results of a few rows."""
    return F.col(count) / F.sum(count).over(Window.partitionBy())


def cost_by_model(fact: DataFrame, models: DataFrame) -> DataFrame:
    """Total billed cost per model with traffic."""
    per_key = fact.groupBy("model_key").agg(_sum_cost().alias("total_cost_usd"))
    return per_key.join(models.select("model_key", "model_id"), "model_key").select("model_id", "total_cost_usd")


def requests_by_model(fact: DataFrame, models: DataFrame) -> DataFrame:
    """Request count per model with traffic."""
    per_key = fact.groupBy("model_key").agg(F.count(F.lit(1)).alias("n_requests"))
    return per_key.join(models.select("model_key", "model_id"), "model_key").select("model_id", "n_requests")


def cost_by_user_attribute(fact: DataFrame, user_attr: DataFrame, attr: str) -> DataFrame:
    """Total cost per value of a user attribute (``user_attr``: user_key, attr)."""
    per_user = fact.groupBy("user_key").agg(F.sum("cost_usd").alias("_cost"))
    return (per_user.join(user_attr.select("user_key", attr), "user_key")
            .groupBy(attr).agg(_sum_cost("_cost").alias("total_cost_usd")))


def cost_by_industry_star(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Total cost per user industry, the industry taken from the star's user dimension."""
    return cost_by_user_attribute(fact, users, "industry")


def company_industry_of_user(users_sf: DataFrame, companies: DataFrame) -> DataFrame:
    """user_key -> the industry of the user's company (snowflake path)."""
    return users_sf.select("user_key", "company_key").join(
        companies.select("company_key", "industry"), "company_key")


def cost_by_industry_snowflake(fact: DataFrame, users_sf: DataFrame, companies: DataFrame) -> DataFrame:
    """Total cost per company industry through the normalised user dimension."""
    return cost_by_user_attribute(fact, company_industry_of_user(users_sf, companies), "industry")


def usage_stats(fact: DataFrame, segment: list[str] | None = None) -> DataFrame:
    """Requests, distinct users, active days and mean token counts.

    The fact is first reduced to one row per (segment, user, day) with
    partial sums, so the two distinct counts run over that reduced table.
    """
    seg = list(segment or [])
    daily = fact.groupBy(*seg, "user_key", "date_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("tokens_input").alias("_in_sum"), F.count("tokens_input").alias("_in_n"),
        F.sum("tokens_output").alias("_out_sum"), F.count("tokens_output").alias("_out_n"))
    agg = daily.groupBy(*seg).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_requests"),
        F.count_distinct("user_key").alias("mau"),
        F.count_distinct("date_key").alias("window_days"),
        (F.sum("_in_sum").cast("double") / F.sum("_in_n")).alias("avg_input_tokens"),
        (F.sum("_out_sum").cast("double") / F.sum("_out_n")).alias("avg_output_tokens"))
    if not seg:
        agg = agg.select(
            "n_requests", "mau", "window_days",
            F.when(F.col("n_requests") > 0, F.col("avg_input_tokens")).alias("avg_input_tokens"),
            F.when(F.col("n_requests") > 0, F.col("avg_output_tokens")).alias("avg_output_tokens"))
    return agg


def distribution_profile(fact: DataFrame) -> DataFrame:
    """Exact latency percentiles, input-token median and mean, safety-flag rate.

    ``percentile`` keeps one counter per distinct value (partially merged per
    task), so its memory follows the number of distinct latencies, not rows.
    """
    return fact.agg(
        F.percentile(F.col("latency_ms").cast("double"), 0.5).alias("latency_p50"),
        F.percentile(F.col("latency_ms").cast("double"), 0.95).alias("latency_p95"),
        F.percentile(F.col("latency_ms").cast("double"), 0.99).alias("latency_p99"),
        F.percentile(F.col("tokens_input").cast("double"), 0.5).alias("tokens_input_p50"),
        F.avg(F.col("tokens_input").cast("double")).alias("tokens_input_mean"),
        F.try_divide(F.count_if(F.col("safety_flag")), F.count("safety_flag")).alias("safety_rate"))


def status_shares(fact: DataFrame) -> DataFrame:
    """Share of requests per HTTP status (null status is its own group)."""
    return (fact.groupBy("http_status").agg(F.count(F.lit(1)).alias("n_requests"))
            .select("http_status", "n_requests", _share_of_all("n_requests").alias("share")))


def daily_cost_by_model(fact: DataFrame, models: DataFrame) -> DataFrame:
    """Daily requests, errors, tokens and cost per model."""
    per_key = fact.groupBy("date_key", "model_key").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(~F.coalesce(F.col("http_status") == 200, F.lit(False))).alias("n_errors"),
        F.sum("tokens_total").cast("bigint").alias("tokens_total"),
        _sum_cost().alias("total_cost_usd"))
    return per_key.join(models.select("model_key", "model_id"), "model_key").select(
        "date_key", "model_id", "n_requests", "n_errors", "tokens_total", "total_cost_usd")


def top_users_by_cost(fact: DataFrame, users: DataFrame, k: int = 100) -> DataFrame:
    """The k users with the largest billed cost, ranked, with their share of all cost.

    The ranking is a top-k (each task keeps its own k best before the merge);
    the share divides by the total over all users.  The totals per user are
    kept in the checkpoint folder, so the fact is read once.
    """
    per_user = (fact.groupBy("user_key")
                .agg(F.sum("cost_usd").alias("total_cost_usd"), F.count(F.lit(1)).alias("n_requests"))
                .filter(F.col("total_cost_usd").isNotNull()).checkpoint())
    named = per_user.join(users.select("user_key", "user_id", "company_name", "billing_tier"), "user_key")
    total = per_user.select(F.sum("total_cost_usd")).scalar()
    top = named.orderBy(F.col("total_cost_usd").desc(), F.col("user_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("total_cost_usd").desc(), F.col("user_id").asc())))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "user_id", "company_name", "billing_tier", "n_requests",
        F.col("total_cost_usd").cast(COST_SUM_TYPE).alias("total_cost_usd"),
        (F.col("total_cost_usd").cast("double") / total.cast("double")).alias("cost_share"))


def latency_percentiles_by_model(fact: DataFrame, models: DataFrame) -> DataFrame:
    """Exact latency median, p95 and p99 per model."""
    lat = F.col("latency_ms").cast("double")
    per_key = fact.groupBy("model_key").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.percentile(lat, 0.5).alias("latency_p50"),
        F.percentile(lat, 0.95).alias("latency_p95"),
        F.percentile(lat, 0.99).alias("latency_p99"))
    return per_key.join(models.select("model_key", "model_id"), "model_key").select(
        "model_id", "n_requests", "latency_p50", "latency_p95", "latency_p99")


def approx_latency_percentiles(fact: DataFrame, models: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate latency p50/p95/p99 per day and model from a bounded-size sketch."""
    lat = F.col("latency_ms").cast("double")
    per_key = (fact.filter(F.col("latency_ms").isNotNull())
               .groupBy("date_key", "model_key").agg(
                   F.count(F.lit(1)).alias("n_values"),
                   F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy).alias("_q")))
    return per_key.join(models.select("model_key", "model_id"), "model_key").select(
        "date_key", "model_id", "n_values",
        F.col("_q")[0].alias("latency_p50"), F.col("_q")[1].alias("latency_p95"),
        F.col("_q")[2].alias("latency_p99"))


def approx_distinct_users_by_day(fact: DataFrame, users_sf: DataFrame, tiers: DataFrame,
                                 rsd: float = 0.01) -> DataFrame:
    """Estimated daily active users per day and billing tier (HyperLogLog++)."""
    tier_of_user = users_sf.select("user_key", "billing_tier_key").join(
        tiers.select("billing_tier_key", "tier_name"), "billing_tier_key")
    per_user_day = fact.groupBy("date_key", "user_key").agg(F.count(F.lit(1)).alias("_n"))
    return (per_user_day.join(tier_of_user, "user_key")
            .groupBy("date_key", "tier_name").agg(
                F.sum("_n").cast("bigint").alias("n_requests"),
                F.approx_count_distinct("user_key", rsd).cast("double").alias("active_users_estimate")))


def safety_rate_by_model(fact: DataFrame, models: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Safety-flag rate per model and endpoint."""
    per_key = fact.groupBy("model_key", "endpoint_key").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("safety_flag")).alias("n_flagged"),
        F.count_if(F.col("safety_flag").isNull()).alias("n_unknown"))
    named = (per_key.join(models.select("model_key", "model_id"), "model_key")
             .join(endpoints.select("endpoint_key", "endpoint_path"), "endpoint_key"))
    known = F.col("n_requests") - F.col("n_unknown")
    return named.select("model_id", "endpoint_path", "n_requests", "n_flagged", "n_unknown",
                        F.when(known > 0, F.col("n_flagged") / known).alias("safety_rate"))


def monthly_cost_by_tier(fact: DataFrame, users_sf: DataFrame, tiers: DataFrame) -> DataFrame:
    """Monthly active users, requests and cost per billing tier (snowflake)."""
    per_user_month = fact.groupBy(
        F.trunc(F.to_date("request_timestamp"), "month").alias("month"), "user_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("cost_usd").alias("_cost"))
    tier_of_user = users_sf.select("user_key", "billing_tier_key").join(
        tiers.select("billing_tier_key", "tier_name"), "billing_tier_key")
    return (per_user_month.join(tier_of_user, "user_key")
            .groupBy("month", "tier_name").agg(
                F.count(F.lit(1)).alias("active_users"),
                F.sum("_n").cast("bigint").alias("n_requests"),
                _sum_cost("_cost").alias("total_cost_usd")))


def company_usage_rollup(fact: DataFrame, users_sf: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company: users, active users, requests, tokens and cost (snowflake)."""
    per_user = fact.groupBy("user_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("tokens_total").alias("_tokens"), F.sum("cost_usd").alias("_cost"))
    per_company = (users_sf.select("user_key", "company_key").join(per_user, "user_key", "left")
                   .groupBy("company_key").agg(
                       F.count(F.lit(1)).alias("n_users"),
                       F.count("_n").alias("active_users"),
                       F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_requests"),
                       F.sum("_tokens").cast("bigint").alias("tokens_total"),
                       _sum_cost("_cost").alias("total_cost_usd")))
    out = companies.select("company_key", "company_name", "industry", "company_size_band").join(
        per_company, "company_key", "left")
    return out.select(
        "company_name", "industry", "company_size_band",
        F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
        F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
        F.coalesce("n_requests", F.lit(0)).cast("bigint").alias("n_requests"),
        "tokens_total", "total_cost_usd")


def cost_by_region_endpoint(fact: DataFrame, users: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Billed cost and requests per user region and API version."""
    per_key = fact.groupBy("user_key", "endpoint_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("cost_usd").alias("_cost"))
    named = (per_key.join(users.select("user_key", "region"), "user_key")
             .join(endpoints.select("endpoint_key", "api_version", "is_deprecated"), "endpoint_key"))
    return named.groupBy("region", "api_version", "is_deprecated").agg(
        F.sum("_n").cast("bigint").alias("n_requests"), _sum_cost("_cost").alias("total_cost_usd"))


def hourly_traffic_profile(fact: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Requests by hour of day, weekday versus weekend, against calendar day counts."""
    per_hour = fact.groupBy(
        (F.weekday("request_timestamp") >= 5).alias("is_weekend"),
        F.hour("request_timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("n_requests"))
    days = calendar_days.groupBy("is_weekend").agg(F.count(F.lit(1)).alias("_days"))
    return (per_hour.join(days, "is_weekend", "left")
            .select("is_weekend", F.col("hour").cast("int").alias("hour"), "n_requests",
                    (F.col("n_requests") / F.col("_days")).alias("requests_per_day"),
                    _share_of_all("n_requests").alias("share")))


def status_shares_by_endpoint(fact: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Share of each status per endpoint and day; shares within a day and endpoint sum to 1."""
    per_key = fact.groupBy("date_key", "endpoint_key", "http_status").agg(
        F.count(F.lit(1)).alias("n_requests"))
    w = Window.partitionBy("date_key", "endpoint_key")
    return (per_key.join(endpoints.select("endpoint_key", "endpoint_path"), "endpoint_key")
            .select("date_key", "endpoint_path", "http_status", "n_requests",
                    (F.col("n_requests") / F.sum("n_requests").over(w)).alias("share")))


def request_date_key(col: str = "request_timestamp") -> F.Column:
    return date_key(col)


def endpoint_latency_by_version(fact: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Exact latency percentiles per API version and endpoint, deprecated ones marked."""
    latency = F.col("latency_ms").cast("double")
    per_key = fact.groupBy("endpoint_key").agg(
        F.count(F.lit(1)).alias("n_requests"), *[F.percentile(latency, p / 100).alias(f"latency_p{p}") for p in (50, 95, 99)])
    return per_key.join(endpoints, "endpoint_key").select(
        "api_version", "endpoint_path", "is_deprecated", "n_requests", "latency_p50", "latency_p95", "latency_p99")
