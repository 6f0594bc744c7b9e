"""Calibration and forecasting jobs, each of (spark, base_dir)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators import calibration as cal
from meterwise.operators import forecasting as fc
from meterwise.plans.marts import StarMart
from meterwise.plans.reports import STAR_FACT_SQL
from meterwise.session import ensure_checkpoint_dir
from meterwise.sources.catalog import active_catalog, read_catalog
from meterwise.sources.tables import RawTables

MODEL_MIX_PERCENT_SQL = STAR_FACT_SQL + """
, counts AS (
  SELECT f.model_id, count(*) AS n_requests FROM fact f
  JOIN model_catalog m ON f.model_id = m.model_id
  WHERE lower(trim(m.is_active)) IN ('true', '1', 'yes') GROUP BY f.model_id
), parts AS (
  SELECT model_id, n_requests, (100 * n_requests) // sum(n_requests) OVER () AS fl,
         (100 * n_requests) % sum(n_requests) OVER () AS rem FROM counts
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY rem DESC, model_id) AS rk,
         100 - sum(fl) OVER () AS short FROM parts
)
SELECT model_id, n_requests, CAST(fl + CASE WHEN rk <= short THEN 1 ELSE 0 END AS INTEGER) AS pct FROM ranked
"""

FORECAST_SQL = """
WITH s AS (SELECT DISTINCT ON (scenario_id) * FROM scenarios),
active AS (
  SELECT model_id, cost_per_input_token::DOUBLE AS pin, cost_per_output_token::DOUBLE AS pout
  FROM model_catalog WHERE lower(trim(is_active)) IN ('true', '1', 'yes')
),
entries AS (SELECT scenario_id, unnest(model_mix, recursive := true) FROM s),
bad AS (
  SELECT DISTINCT e.scenario_id FROM entries e LEFT JOIN active a ON e.model_id = a.model_id
  WHERE a.model_id IS NULL OR e.pct IS NULL
),
good AS (
  SELECT * FROM s WHERE mau IS NOT NULL AND requests_per_user_day IS NOT NULL AND avg_input_tokens IS NOT NULL
    AND avg_output_tokens IS NOT NULL AND revenue_per_user_month IS NOT NULL AND infra_overhead IS NOT NULL
    AND scenario_id NOT IN (SELECT scenario_id FROM bad)
),
months AS (
  SELECT g.*, m.month, CAST(floor(g.mau * pow(1.05, m.month - 1)) AS BIGINT) AS active_users
  FROM good g CROSS JOIN (SELECT range AS month FROM range(1, 13)) m
),
mr AS (SELECT *, active_users * requests_per_user_day * 30 AS monthly_requests FROM months),
per_entry AS (
  SELECT mr.scenario_id, mr.month, mr.monthly_requests * (e.pct / 100.0) * mr.avg_input_tokens AS tin,
         mr.monthly_requests * (e.pct / 100.0) * mr.avg_output_tokens AS tout, a.pin, a.pout
  FROM mr JOIN entries e ON mr.scenario_id = e.scenario_id JOIN active a ON e.model_id = a.model_id
),
sums AS (
  SELECT scenario_id, month, sum(tin) AS tin, sum(tout) AS tout, sum(tin * pin + tout * pout) AS vc
  FROM per_entry GROUP BY scenario_id, month
),
rows AS (
  SELECT mr.scenario_id, CAST(mr.month AS INTEGER) AS month, mr.active_users,
         CAST(mr.monthly_requests AS BIGINT) AS monthly_requests,
         coalesce(s.tin, 0) + coalesce(s.tout, 0) AS total_tokens,
         coalesce(s.tin, 0)::DOUBLE AS total_input_tokens, coalesce(s.tout, 0)::DOUBLE AS total_output_tokens,
         coalesce(s.vc, 0) + mr.infra_overhead * pow(1.10, (mr.month - 1) // 3) AS cost_usd,
         mr.active_users * mr.revenue_per_user_month AS revenue_usd
  FROM mr LEFT JOIN sums s ON mr.scenario_id = s.scenario_id AND mr.month = s.month
)
SELECT *, CASE WHEN revenue_usd > 0 THEN (revenue_usd - cost_usd) / revenue_usd * 100 ELSE 0.0 END
  AS gross_margin_pct
FROM rows
"""

LATENCY_RISK_SQL = """
WITH s AS (SELECT DISTINCT ON (scenario_id) * FROM scenarios WHERE requests_per_user_day IS NOT NULL),
entries AS (SELECT scenario_id, unnest(model_mix, recursive := true) FROM s),
w AS (
  SELECT e.scenario_id, sum(e.pct / 100.0 * coalesce(r.risk_weight, 1.0)) AS weighted
  FROM entries e LEFT JOIN risk_weights r ON e.model_id = r.model_id GROUP BY e.scenario_id
)
SELECT s.scenario_id,
       least(coalesce(w.weighted, 0.0) * least(s.requests_per_user_day / 50.0, 1.0) * 100 / 3.0, 100.0)
         AS risk_score
FROM s LEFT JOIN w ON s.scenario_id = w.scenario_id
"""

LABELLED_MIX_SQL = """
WITH s AS (SELECT DISTINCT ON (scenario_id) * FROM scenarios),
entries AS (SELECT scenario_id, unnest(model_mix, recursive := true) FROM s)
SELECT e.scenario_id, e.model_id, m.display_label, e.pct
FROM entries e LEFT JOIN model_catalog m ON e.model_id = m.model_id
"""

VALIDATE_SCENARIOS_SQL = """
WITH s AS (SELECT DISTINCT ON (scenario_id) * FROM scenarios),
r AS (
  SELECT scenario_id, 'mix_sum' AS rule FROM s
  WHERE coalesce(list_sum([e.pct FOR e IN model_mix]), 0) IS DISTINCT FROM 100
     OR list_count([e.pct FOR e IN model_mix]) < len(model_mix)
  UNION ALL SELECT scenario_id, 'mau' FROM s WHERE NOT coalesce(mau BETWEEN 10 AND 1000000, false)
  UNION ALL SELECT scenario_id, 'requests_per_user_day' FROM s
    WHERE NOT coalesce(requests_per_user_day BETWEEN 1 AND 100, false)
  UNION ALL SELECT scenario_id, 'avg_input_tokens' FROM s
    WHERE NOT coalesce(avg_input_tokens BETWEEN 50 AND 10000, false)
  UNION ALL SELECT scenario_id, 'avg_output_tokens' FROM s
    WHERE NOT coalesce(avg_output_tokens BETWEEN 50 AND 10000, false)
  UNION ALL SELECT scenario_id, 'revenue' FROM s
    WHERE NOT coalesce(revenue_per_user_month BETWEEN 0 AND 1000, false)
  UNION ALL SELECT scenario_id, 'overhead' FROM s WHERE NOT coalesce(infra_overhead BETWEEN 0 AND 500000, false)
  UNION ALL SELECT scenario_id, 'share' FROM s
    WHERE len(list_filter(model_mix, lambda e: NOT coalesce(e.pct BETWEEN 0 AND 100, false))) > 0
  UNION ALL SELECT DISTINCT scenario_id, 'unknown_model' FROM (
    SELECT scenario_id, unnest(model_mix, recursive := true) FROM s) e
    WHERE e.model_id IS NULL OR e.model_id NOT IN (
      SELECT model_id FROM model_catalog WHERE lower(trim(is_active)) IN ('true', '1', 'yes'))
)
SELECT * FROM r
"""


def _industry_of_user(star: StarMart) -> DataFrame:
    return star.dim_users.select("user_key", "industry")


def model_mix_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed traffic share per active model, integer percentages summing to 100."""
    star = StarMart.from_folder(spark, base_dir)
    return cal.model_mix_percent(star.fact, star.dim_models)


def calibrate_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """One forecast scenario calibrated from the whole star fact."""
    star = StarMart.from_folder(spark, base_dir)
    return cal.calibrate(star.fact, star.dim_models)


def calibrate_by_industry(spark: SparkSession, base_dir: str) -> DataFrame:
    """A calibrated scenario per user industry, in one job."""
    star = StarMart.from_folder(spark, base_dir)
    return cal.calibrate(star.fact, star.dim_models, _industry_of_user(star), ["industry"])


def calibrate_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """A calibrated scenario for every billing tier, company and user, in one job."""
    star = StarMart.from_folder(spark, base_dir)
    return cal.calibrate(star.fact, star.dim_models, cal.user_segments(star.raw.users), ["segment_type", "segment"])


def scenario_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four presets plus the observed scenario; the default preset without traffic or without a warehouse."""
    try:
        baseline = calibrate_baseline(spark, base_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        baseline = fc.preset_scenarios(spark).limit(0)
    return fc.scenario_table(spark, baseline)


def standalone_forecast(spark: SparkSession, catalog_file: str) -> DataFrame:
    """Twelve months of the presets and a default scenario from a price catalog alone, where no warehouse exists."""
    catalog = read_catalog(spark, catalog_file)
    active_catalog(catalog)
    presets = fc.preset_scenarios(spark)
    custom = presets.where(F.col("scenario_name") == fc.DEFAULT_PRESET).withColumn("scenario_name", F.lit("Custom"))
    return fc.forecast(presets.unionByName(custom), catalog, key=["scenario_name"])


def forecast_vs_actual(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last month's requests and cost beside the first projected month of the observed scenario."""
    ensure_checkpoint_dir(spark)
    star = StarMart.from_folder(spark, base_dir)
    partials = cal.traffic_partials(star.fact).checkpoint()
    month = F.to_date(F.expr("date_key div 100 * 100 + 1").cast("string"), "yyyyMMdd")
    observed = (partials.groupBy(month.alias("month")).agg(F.sum("_n").alias("n"), F.sum("_cost").cast("decimal(22,6)").alias("cost"))
                .agg(F.max(F.struct("month", "n", "cost")).alias("last")).select(
                    F.lit("OBSERVED").alias("scenario_name"), "last.month", F.col("last.n").alias("observed_requests"),
                    F.col("last.cost").alias("observed_cost_usd")))
    scenario = fc.observed_scenario(cal.calibrate_partials(partials, star.dim_models)).withColumn("infra_overhead", F.lit(0.0))
    projected = fc.forecast(scenario, star.raw.model_catalog, key=["scenario_name"]).where("month = 1").select(
        "scenario_name", F.col("monthly_requests").alias("projected_requests"), F.col("cost_usd").alias("projected_model_cost_usd"))

    def deviation(actual: str, expected: str) -> F.Column:
        return (F.try_divide(F.col(actual).cast("double"), F.col(expected).cast("double")) - 1) * 100

    return observed.join(projected, "scenario_name").select(
        "month", "observed_requests", "projected_requests", deviation("observed_requests", "projected_requests").alias("requests_deviation_pct"),
        "observed_cost_usd", "projected_model_cost_usd", (F.col("projected_model_cost_usd") + fc.OBSERVED_OVERHEAD).alias("projected_cost_usd"),
        deviation("observed_cost_usd", "projected_model_cost_usd").alias("cost_deviation_pct"))


def validate_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scenario inputs a planner could not have entered."""
    raw = RawTables(spark, base_dir)
    return fc.validate_scenarios(raw.scenarios, raw.model_catalog)


def forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve-month projection of every scenario."""
    raw = RawTables(spark, base_dir)
    return fc.forecast(raw.scenarios, raw.model_catalog)


def latency_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latency risk score of every scenario."""
    raw = RawTables(spark, base_dir)
    return fc.latency_risk(raw.scenarios, raw.risk_weights)


def forecast_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-one figures with latency risk score and band."""
    raw = RawTables(spark, base_dir)
    return fc.forecast_snapshot(fc.forecast(raw.scenarios, raw.model_catalog),
                                fc.latency_risk(raw.scenarios, raw.risk_weights))


def margin_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every forecast month classed by gross margin."""
    return fc.margin_bands(forecast(spark, base_dir))


def labelled_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scenario mixes with catalog display labels."""
    raw = RawTables(spark, base_dir)
    return fc.labelled_mix(raw.scenarios, raw.model_catalog)


def forecast_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The forecast as export-ready strings."""
    return fc.forecast_report(forecast(spark, base_dir))


def forecast_by_industry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve-month projection per industry from its own calibrated traffic."""
    raw = RawTables(spark, base_dir)
    baselines = calibrate_by_industry(spark, base_dir)
    scenarios = baselines.select(
        "industry", "mau", "requests_per_user_day", "avg_input_tokens", "avg_output_tokens",
        F.transform("model_mix", lambda e: F.struct(e["model_id"].alias("model_id"),
                                                    e["pct"].cast("double").alias("pct"))).alias("model_mix"),
        F.lit(fc.OBSERVED_REVENUE_PER_USER).alias("revenue_per_user_month"),
        F.lit(fc.OBSERVED_OVERHEAD).alias("infra_overhead"))
    return fc.forecast(scenarios, raw.model_catalog, key=["industry"])


def calibrate_and_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed scenario plus presets, projected twelve months, with risk, formatted for export.

    The catalog is validated first (required columns, unique ids, at least
    one active model), so a bad price list stops the job before projecting.
    """
    raw = RawTables(spark, base_dir)
    catalog = raw.model_catalog
    active_catalog(catalog)
    scenarios = scenario_table(spark, base_dir)
    key = ["scenario_name"]
    rows = fc.forecast(scenarios, catalog, key=key)
    risk = fc.latency_risk(scenarios, raw.risk_weights, key=key)
    report = fc.forecast_report(rows, key=key)
    bands = fc.margin_bands(rows, key=key).select(*key, "month", "margin_band")
    return (report.join(bands, key + ["month"]).join(risk, key, "left")
            .withColumn("risk_band", fc.risk_band(F.col("risk_score"))))
