"""Scenario validation, twelve-month projection, latency risk and report formats.

Scenarios are rows; the mix is exploded into (scenario, model) rows, joined to
the active catalog, crossed with the month numbers of each scenario by
``explode(sequence(1, months))`` and summed back per (scenario, month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions import formatting as fmt
from meterwise.functions.flags import is_active_flag

# Projection constants: active users grow 5% a month, a month has 30 days,
# the fixed overhead grows 10% every 3 months, 12 months are projected.
MONTHLY_GROWTH = 1.05
DAYS_PER_MONTH = 30
OVERHEAD_STEP = 1.10
OVERHEAD_STEP_MONTHS = 3
MONTHS = 12

# Latency risk: unlisted models weigh 1.0; full volume at 50 requests per
# user per day; the score is capped at 100.
NEUTRAL_RISK_WEIGHT = 1.0
RISK_VOLUME_DAY = 50.0
RISK_CAP = 100.0

# Planning presets: name, users, requests per user per day, input tokens,
# output tokens, shares of (orca-xl-4, orca-m-4, orca-s-4) in percent,
# revenue per user per month, monthly overhead.
PRESET_MODELS = ("orca-xl-4", "orca-m-4", "orca-s-4")
PRESETS = [
    ("STARTUP", 500, 5, 200, 150, (5, 25, 70), 29, 2000),
    ("MID-MARKET", 5000, 15, 500, 350, (10, 40, 50), 49, 8000),
    ("ENTERPRISE", 25000, 30, 1000, 600, (20, 50, 30), 99, 25000),
    ("HYPERSCALE", 200000, 50, 2000, 1200, (30, 45, 25), 149, 75000),
]
DEFAULT_PRESET = "MID-MARKET"
OBSERVED_NAME = "OBSERVED"
OBSERVED_REVENUE_PER_USER = 49.0
OBSERVED_OVERHEAD = 8000.0

# What a planner can enter.
SCENARIO_LIMITS = {
    "mau": (10, 1_000_000),
    "requests_per_user_day": (1, 100),
    "avg_input_tokens": (50, 10_000),
    "avg_output_tokens": (50, 10_000),
    "revenue": (0, 1_000),
    "overhead": (0, 500_000),
}

SCENARIO_INPUTS = ["mau", "requests_per_user_day", "avg_input_tokens", "avg_output_tokens",
                   "model_mix", "revenue_per_user_month", "infra_overhead"]

FORECAST_COLUMNS = ["month", "active_users", "monthly_requests", "total_tokens", "total_input_tokens",
                    "total_output_tokens", "cost_usd", "revenue_usd", "gross_margin_pct"]


def distinct_scenarios(scenarios: DataFrame, key: list[str]) -> DataFrame:
    """Scenario rows once per key (repeated rows of one key are copies)."""
    return scenarios.dropDuplicates(key)


def _mix_entries(scenarios: DataFrame, columns: list[str]) -> DataFrame:
    """One row per mix entry with the scenario's ``columns``; a scenario without entries keeps one row."""
    return scenarios.select(*columns, F.explode_outer("model_mix").alias("_e")).select(
        *columns, F.col("_e.model_id").alias("model_id"), F.col("_e.pct").cast("double").alias("pct"),
        F.col("_e").isNull().alias("_no_entry"))


def forecast(scenarios: DataFrame, catalog: DataFrame, key: list[str] | None = None,
             months: int = MONTHS) -> DataFrame:
    """Monthly users, requests, tokens, cost, revenue and margin per scenario.

    Scenarios with a null input, or whose mix names a model that is not
    active in the catalog, give no rows.  Shares are used as given.
    """
    key = list(key or ["scenario_id"])
    s = distinct_scenarios(scenarios, key)
    complete = F.lit(True)
    for c in SCENARIO_INPUTS:
        complete = complete & F.col(c).isNotNull()
    s = s.filter(complete)
    prices = catalog.filter(is_active_flag("is_active")).select(
        "model_id", F.col("cost_per_input_token").cast("double").alias("_pin"),
        F.col("cost_per_output_token").cast("double").alias("_pout"))
    # The inputs travel with the mix entries, so a null key needs no join to find them again.
    inputs = [c for c in SCENARIO_INPUTS if c != "model_mix"]
    entries = _mix_entries(s, [*key, *inputs]).join(prices, "model_id", "left")
    unknown = ~F.col("_no_entry") & (F.col("_pin").isNull() | F.col("pct").isNull())
    active_users = F.floor(F.col("mau") * F.pow(F.lit(MONTHLY_GROWTH), F.col("month") - 1)).cast("bigint")
    per_entry = (entries.withColumn("_unknown", unknown)
                 .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(months))))
                 .withColumn("active_users", active_users)
                 .withColumn("monthly_requests", F.col("active_users") * F.col("requests_per_user_day").cast("bigint")
                             * F.lit(DAYS_PER_MONTH)))
    model_requests = F.col("monthly_requests") * (F.col("pct") / F.lit(100.0))
    tin = model_requests * F.col("avg_input_tokens")
    tout = model_requests * F.col("avg_output_tokens")
    summed = per_entry.groupBy(*key, "month").agg(
        F.max("active_users").alias("active_users"),
        F.max("monthly_requests").alias("monthly_requests"),
        F.max("revenue_per_user_month").alias("_rev_per_user"),
        F.max("infra_overhead").alias("_overhead"),
        F.coalesce(F.sum(tin), F.lit(0.0)).alias("total_input_tokens"),
        F.coalesce(F.sum(tout), F.lit(0.0)).alias("total_output_tokens"),
        F.coalesce(F.sum(tin * F.col("_pin") + tout * F.col("_pout")), F.lit(0.0)).alias("_variable_cost"),
        F.bool_or("_unknown").alias("_unknown")).where(~F.col("_unknown"))
    overhead = F.col("_overhead") * F.pow(F.lit(OVERHEAD_STEP),
                                          F.floor((F.col("month") - 1) / OVERHEAD_STEP_MONTHS))
    cost = F.col("_variable_cost") + overhead
    revenue = F.col("active_users") * F.col("_rev_per_user")
    out = summed.select(*key, F.col("month").cast("int").alias("month"), "active_users", "monthly_requests",
                        (F.col("total_input_tokens") + F.col("total_output_tokens")).alias("total_tokens"),
                        "total_input_tokens", "total_output_tokens",
                        cost.alias("cost_usd"), revenue.alias("revenue_usd"))
    margin = F.when(F.col("revenue_usd") > 0,
                    (F.col("revenue_usd") - F.col("cost_usd")) / F.col("revenue_usd") * 100).otherwise(F.lit(0.0))
    return out.withColumn("gross_margin_pct", margin)


def latency_risk(scenarios: DataFrame, risk_weights: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Risk score 0..100 from the mix's weighted model burden and the request volume."""
    key = list(key or ["scenario_id"])
    s = distinct_scenarios(scenarios, key).filter(F.col("requests_per_user_day").isNotNull())
    entries = _mix_entries(s, [*key, "requests_per_user_day"]).join(
        risk_weights.select("model_id", "risk_weight"), "model_id", "left")
    share = F.when(~F.col("_no_entry"),
                   F.col("pct") / F.lit(100.0) * F.coalesce(F.col("risk_weight"), F.lit(NEUTRAL_RISK_WEIGHT)))
    volume = F.least(F.max("requests_per_user_day") / F.lit(RISK_VOLUME_DAY), F.lit(1.0))
    raw = F.coalesce(F.sum(share), F.lit(0.0)) * volume * F.lit(100) / F.lit(3.0)
    return entries.groupBy(*key).agg(F.least(raw, F.lit(RISK_CAP)).alias("risk_score"))


def risk_band(score: F.Column) -> F.Column:
    return F.when(score < 33, "low").when(score < 66, "medium").otherwise("high")


def forecast_snapshot(forecast_rows: DataFrame, risk: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Month-one figures per scenario with its latency risk score and band."""
    key = list(key or ["scenario_id"])
    first = forecast_rows.filter(F.col("month") == 1).select(
        *key, "total_tokens", "cost_usd", "revenue_usd", "gross_margin_pct")
    return first.join(risk, key, "left").select(*key, "total_tokens", "cost_usd", "revenue_usd",
                                                "gross_margin_pct", "risk_score",
                                                risk_band(F.col("risk_score")).alias("risk_band"))


def margin_bands(forecast_rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Each forecast month classed by gross margin."""
    key = list(key or ["scenario_id"])
    m = F.col("gross_margin_pct")
    band = F.when(m > 50, "high").when(m > 20, "medium").otherwise("low")
    return forecast_rows.select(*key, "month", "gross_margin_pct", band.alias("margin_band"))


def labelled_mix(scenarios: DataFrame, catalog: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Each scenario's mix entries with the catalog display label (null when unknown)."""
    key = list(key or ["scenario_id"])
    s = distinct_scenarios(scenarios, key)
    entries = s.select(*key, F.explode("model_mix").alias("_e")).select(
        *key, F.col("_e.model_id").alias("model_id"), F.col("_e.pct").alias("pct"))
    return entries.join(catalog.select("model_id", "display_label"), "model_id", "left").select(
        *key, "model_id", "display_label", "pct")


def forecast_report(forecast_rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Export-ready strings: separators, K/M/B suffixes, currency and percent."""
    key = list(key or ["scenario_id"])
    return forecast_rows.select(
        *key, "month",
        fmt.with_thousands(F.col("active_users")).alias("active_users"),
        fmt.short_number(F.col("monthly_requests").cast("double")).alias("monthly_requests"),
        fmt.short_number(F.col("total_tokens")).alias("total_tokens"),
        fmt.short_number(F.col("total_input_tokens")).alias("total_input_tokens"),
        fmt.short_number(F.col("total_output_tokens")).alias("total_output_tokens"),
        fmt.currency(F.col("cost_usd")).alias("cost_usd"),
        fmt.currency(F.col("revenue_usd")).alias("revenue_usd"),
        fmt.percent(F.col("gross_margin_pct")).alias("gross_margin_pct"))


def validate_scenarios(scenarios: DataFrame, catalog: DataFrame) -> DataFrame:
    """(scenario, rule) pairs a planner could not have entered; nulls break their rule."""
    s = distinct_scenarios(scenarios, ["scenario_id"])
    mix_sum = F.aggregate(F.coalesce(F.col("model_mix"), F.array()), F.lit(0.0),
                          lambda acc, e: acc + e["pct"])

    def outside(col: F.Column, lo, hi) -> F.Column:
        return F.coalesce(~col.between(lo, hi), F.lit(True))

    bad_share = F.coalesce(F.exists(F.col("model_mix"),
                                    lambda e: F.coalesce(~e["pct"].between(0, 100), F.lit(True))), F.lit(True))
    checks = [
        ("mix_sum", F.coalesce(mix_sum != 100, F.lit(True))),
        ("mau", outside(F.col("mau"), *SCENARIO_LIMITS["mau"])),
        ("requests_per_user_day", outside(F.col("requests_per_user_day"), *SCENARIO_LIMITS["requests_per_user_day"])),
        ("avg_input_tokens", outside(F.col("avg_input_tokens"), *SCENARIO_LIMITS["avg_input_tokens"])),
        ("avg_output_tokens", outside(F.col("avg_output_tokens"), *SCENARIO_LIMITS["avg_output_tokens"])),
        ("revenue", outside(F.col("revenue_per_user_month"), *SCENARIO_LIMITS["revenue"])),
        ("overhead", outside(F.col("infra_overhead"), *SCENARIO_LIMITS["overhead"])),
        ("share", bad_share),
    ]
    rules = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull())
    scalar_rules = s.select("scenario_id", F.explode(rules).alias("rule"))
    active = catalog.filter(is_active_flag("is_active")).select("model_id")
    entries = s.select("scenario_id", F.explode("model_mix").alias("_e")).select(
        "scenario_id", F.col("_e.model_id").alias("model_id"))
    unknown = (entries.join(active, "model_id", "left_anti").select("scenario_id").distinct()
               .select("scenario_id", F.lit("unknown_model").alias("rule")))
    return scalar_rules.unionByName(unknown)


def preset_scenarios(spark: SparkSession) -> DataFrame:
    """The four planning presets as scenario rows, mix sorted by model_id."""
    rows = []
    for name, users, rpd, tin, tout, shares, rev, over in PRESETS:
        mix = ", ".join(f"named_struct('model_id', '{m}', 'pct', CAST({p} AS DOUBLE))"
                        for m, p in zip(PRESET_MODELS, shares))
        rows.append(f"SELECT '{name}' AS scenario_name, CAST({users} AS BIGINT) AS mau, "
                    f"{rpd} AS requests_per_user_day, {tin} AS avg_input_tokens, {tout} AS avg_output_tokens, "
                    f"array_sort(array({mix})) AS model_mix, CAST({rev} AS DOUBLE) AS revenue_per_user_month, "
                    f"CAST({over} AS DOUBLE) AS infra_overhead")
    return spark.sql(" UNION ALL ".join(rows))


def observed_scenario(baseline: DataFrame) -> DataFrame:
    """A calibrated baseline as a scenario with the default revenue and overhead."""
    return baseline.select(
        F.lit(OBSERVED_NAME).alias("scenario_name"), F.col("mau").cast("bigint").alias("mau"),
        "requests_per_user_day", "avg_input_tokens", "avg_output_tokens",
        F.transform("model_mix", lambda e: F.struct(e["model_id"].alias("model_id"),
                                                    e["pct"].cast("double").alias("pct"))).alias("model_mix"),
        F.lit(OBSERVED_REVENUE_PER_USER).alias("revenue_per_user_month"),
        F.lit(OBSERVED_OVERHEAD).alias("infra_overhead"))


def scenario_table(spark: SparkSession, baseline: DataFrame) -> DataFrame:
    """The presets plus the observed scenario, which falls back to the default preset.

    ``baseline`` has at most one row.  Both candidates are unioned with a
    priority and the lowest priority wins in a single-group aggregation.
    """
    presets = preset_scenarios(spark)
    observed = observed_scenario(baseline).withColumn("_priority", F.lit(0))
    fallback = presets.filter(F.col("scenario_name") == DEFAULT_PRESET).withColumn(
        "scenario_name", F.lit(OBSERVED_NAME)).withColumn("_priority", F.lit(1))
    cols = [c for c in presets.columns]
    chosen = observed.unionByName(fallback).agg(
        F.min_by(F.struct(*cols), F.col("_priority")).alias("_s")).select("_s.*")
    return presets.unionByName(chosen)
