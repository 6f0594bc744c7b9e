"""How users behave over time: retention, request rates, margins, and what other models would cost.

Each operator first reduces the fact to one row per user and week, minute or
month inside the tasks that read it, so a user holding a large share of the
traffic costs no more than any other from there on.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.operators.dimensions import valid_tier_users


CUBE = ["month", "model_id", "api_version", "billing_tier", "region"]


def lowest_of_user(users: DataFrame, *columns: str) -> DataFrame:
    """One row per user with each column's lowest value in binary order, nulls aside."""
    return (users.groupBy("user_id").agg(*[F.min(c).alias(c) for c in columns])
            .select(F.md5("user_id").alias("user_key"), *columns))


def cost_by_tier_star(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Active users, requests and cost per month and billing tier as stored, unknown tiers included."""
    months = fact.groupBy("user_key", F.trunc("request_timestamp", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("cost_usd").alias("cost"))
    return months.join(lowest_of_user(users, "billing_tier"), "user_key").groupBy("month", "billing_tier").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("n").alias("n_requests"), F.sum("cost").cast("decimal(22,6)").alias("total_cost_usd"))


def subsets(columns: list[str]) -> list[list[str]]:
    return [list(some) for size in range(len(columns) + 1) for some in combinations(columns, size)]


def usage_cube(fact: DataFrame, models: DataFrame, endpoints: DataFrame, users: DataFrame) -> DataFrame:
    """Requests, users, tokens, cost and failures for every subset of month, model, API version, tier and region.

    A user has one tier and one region, so users are never counted as distinct
    values: the subsets of the first three dimensions give one row per user,
    and those of the last two count such rows.
    """
    sums = {"n_requests": F.sum("n_requests"), "tokens_total": F.sum("tokens_total"), "total_cost_usd": F.sum("total_cost_usd"),
            "n_failed": F.sum("n_failed")}
    totals = [total.alias(name) for name, total in sums.items()]

    def levels(columns: list[str]) -> list:
        return [(F.grouping(c) == 0).alias(f"by_{c}") for c in columns]

    of_request, of_user = CUBE[:3], CUBE[3:]
    reduced = fact.groupBy("user_key", F.trunc("request_timestamp", "month").alias("month"), "model_key", "endpoint_key").agg(
        F.count(F.lit(1)).alias("n_requests"), F.sum("tokens_total").alias("tokens_total"), F.sum("cost_usd").alias("total_cost_usd"),
        F.count_if(F.col("http_status") != 200).alias("n_failed"))
    named = reduced.join(models.select("model_key", "model_id"), "model_key").join(endpoints.select("endpoint_key", "api_version"), "endpoint_key")
    per_user = named.groupingSets([[*some, "user_key"] for some in subsets(of_request)], *of_request, "user_key").agg(
        *totals, *levels(of_request))
    known = [*of_request, *[f"by_{c}" for c in of_request]]
    cube = (per_user.join(lowest_of_user(users, *of_user), "user_key")
            .groupingSets([[*known, *some] for some in subsets(of_user)], *known, *of_user)
            .agg(F.count(F.lit(1)).alias("active_users"), *totals, *levels(of_user)))
    level = F.concat_ws(",", *[F.when(F.col(f"by_{c}"), F.lit(c)) for c in CUBE])
    return cube.select(level.alias("level"), *CUBE, "n_requests", "active_users", "tokens_total",
                       F.col("total_cost_usd").cast("decimal(22,6)").alias("total_cost_usd"), "n_failed")


def weekly_retention(fact: DataFrame) -> DataFrame:
    """Active users of every weekly cohort, by whole weeks since the week of their first request."""
    week = F.date_trunc("week", "request_timestamp").cast("date")
    weeks = fact.groupBy("user_key", week.alias("week")).agg(F.count(F.lit(1)).alias("n_requests"))
    cohort = F.min("week").over(Window.partitionBy("user_key"))
    active = (weeks.select(cohort.alias("cohort_week"), "week").groupBy("cohort_week", "week")
              .agg(F.count(F.lit(1)).alias("active_users")))
    size = F.first("active_users").over(Window.partitionBy("cohort_week").orderBy("week"))
    return (active.withColumn("cohort_size", size)
            .select("cohort_week", F.expr("datediff(week, cohort_week) div 7").cast("int").alias("week_number"), "cohort_size",
                    "active_users", (F.col("active_users") / F.col("cohort_size")).alias("retention")))


def user_sessions(fact: DataFrame, users: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Each user's sessions: requests that follow one another at most ``pause`` apart, numbered from 1.

    Sessions are first formed within each clock hour and then joined across
    hours, so the requests of one busy user are spread over many tasks.
    """
    def joined(parts: DataFrame, *keys: str) -> DataFrame:
        return parts.groupBy(*keys, "session_number").agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
            F.sum("n_requests").alias("n_requests"), F.sum("n_failed").alias("n_failed"), F.sum("tokens_total").alias("tokens_total"),
            F.sum("total_cost_usd").cast("decimal(22,6)").alias("total_cost_usd"),
            F.max(F.struct("session_end", "ended_in_failure"))["ended_in_failure"].alias("ended_in_failure"))

    def count_up(parts: DataFrame, *keys: str) -> DataFrame:
        in_order = Window.partitionBy(*keys).orderBy("session_start")
        starts = F.coalesce(F.col("session_start") - F.expr(f"INTERVAL {pause}") > F.lag("session_end").over(in_order), F.lit(True))
        return parts.withColumn("starts", starts.cast("bigint")).withColumn(
            "session_number", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).drop("starts")

    failed = F.coalesce(F.col("http_status") != 200, F.lit(False))
    requests = fact.select(
        "user_key", F.date_trunc("hour", "request_timestamp").alias("hour"), F.col("request_timestamp").alias("session_start"),
        F.col("request_timestamp").alias("session_end"), F.lit(1).alias("n_requests"), failed.cast("int").alias("n_failed"),
        "tokens_total", F.col("cost_usd").alias("total_cost_usd"), failed.alias("ended_in_failure"))
    hourly = joined(count_up(requests, "user_key", "hour"), "user_key", "hour").drop("session_number")
    whole = joined(count_up(hourly, "user_key"), "user_key")
    names = users.select("user_id").distinct().withColumn("user_key", F.md5("user_id"))
    return whole.join(names, "user_key").select(
        "user_id", "session_number", "session_start", "session_end", "n_requests", "n_failed", "tokens_total", "total_cost_usd",
        "ended_in_failure")


def tier_of_user(users: DataFrame, tiers: DataFrame) -> DataFrame:
    """Each user's highest-priced valid tier and lowest company name, from rows with a valid tier."""
    return (valid_tier_users(users).join(tiers, F.col("billing_tier") == F.col("tier_name")).groupBy("user_id")
            .agg(F.max_by(F.struct("tier_name", "monthly_price_usd", "rate_limit_rpm"), "monthly_price_usd").alias("tier"),
                 F.min("company_name").alias("company_name"))
            .select("user_id", F.md5("user_id").alias("user_key"), "company_name", "tier.*"))


def rate_limit_headroom(fact: DataFrame, users: DataFrame, tiers: DataFrame) -> DataFrame:
    """Each user's busiest clock minute (the earliest on a tie) against the rate of their tier."""
    minutes = fact.groupBy("user_key", F.date_trunc("minute", "request_timestamp").cast("timestamp_ntz").alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("http_status") == 429).alias("throttled"))
    peaks = minutes.groupBy("user_key").agg(
        F.min_by("minute", F.struct(-F.col("n"), "minute")).alias("peak_minute"), F.max("n").alias("peak_rpm"),
        F.sum("throttled").alias("n_throttled"))
    return peaks.join(tier_of_user(users, tiers), "user_key").select(
        "user_id", "tier_name", "rate_limit_rpm", "peak_minute", "peak_rpm",
        (F.col("peak_rpm") / F.col("rate_limit_rpm")).alias("utilisation"), "n_throttled")


def company_margin_by_month(fact: DataFrame, users: DataFrame, tiers: DataFrame) -> DataFrame:
    """Subscription revenue, billed cost and gross margin per month and company.

    A user pays their tier's price once in each month with requests.
    """
    months = fact.groupBy("user_key", F.trunc("request_timestamp", "month").alias("month")).agg(F.sum("cost_usd").alias("cost"))
    totals = months.join(tier_of_user(users, tiers), "user_key").groupBy("month", "company_name").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("monthly_price_usd").cast("decimal(20,2)").alias("revenue_usd"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(22,6)").alias("cost_usd"))
    margin = F.col("revenue_usd") - F.col("cost_usd")
    share = F.when(F.col("revenue_usd") > 0, margin.cast("double") / F.col("revenue_usd").cast("double") * 100).otherwise(0.0)
    return totals.select("*", margin.cast("decimal(22,6)").alias("gross_margin_usd"), share.alias("gross_margin_pct"))


def model_switch_costs(fact: DataFrame, models: DataFrame) -> DataFrame:
    """What each model's traffic costs at its own and at every active model's prices.

    The fact is reduced to token totals per model and number of context sizes
    exceeded.  Within such a group the least request tells for every target
    whether all of them are too long, so requests are never paired with targets.
    """
    active = models.where("is_active")
    targets = active.select(F.array_agg(F.struct(
        F.col("model_id").alias("target_model_id"), F.col("cost_per_input_token").alias("input_price"),
        F.col("cost_per_output_token").alias("output_price"), (F.col("context_window_k") * 1000).alias("context")))).scalar()
    tokens = F.col("tokens_input").cast("bigint") + F.col("tokens_output")
    totals = (fact.where("tokens_input IS NOT NULL AND tokens_output IS NOT NULL")
              .select("model_key", "tokens_input", "tokens_output", tokens.alias("tokens"), targets.alias("targets"))
              .groupBy("model_key", F.size(F.filter("targets", lambda t: F.col("tokens") > t["context"])).alias("exceeded"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("tokens_input").cast("decimal(20,0)").alias("input"),
                   F.sum("tokens_output").cast("decimal(20,0)").alias("output"), F.min("tokens").alias("least")))
    paired = (totals.join(models.select("model_key", "model_id", "cost_per_input_token", "cost_per_output_token"), "model_key")
              .select("*", F.inline(targets)))
    costs = paired.groupBy("model_id", "target_model_id").agg(
        F.sum("n").alias("n_requests"),
        F.round(F.sum(F.col("input") * F.col("cost_per_input_token") + F.col("output") * F.col("cost_per_output_token")), 6)
        .cast("decimal(22,6)").alias("current_cost_usd"),
        F.round(F.sum(F.col("input") * F.col("input_price") + F.col("output") * F.col("output_price")), 6)
        .cast("decimal(22,6)").alias("target_cost_usd"),
        F.coalesce(F.sum(F.when(F.col("least") > F.col("context"), F.col("n"))), F.lit(0)).alias("n_over_context"))
    saving = (F.col("current_cost_usd") - F.col("target_cost_usd")).cast("decimal(22,6)")
    return costs.select("model_id", "target_model_id", "n_requests", "current_cost_usd", "target_cost_usd",
                        saving.alias("saving_usd"), "n_over_context")
