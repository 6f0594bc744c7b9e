"""Reports over the marts against their SQL statements on DuckDB."""

from __future__ import annotations

import pytest

from meterwise.plans import reports
from tests.oracle import assert_matches

CASES = [
    (reports.cost_by_model, reports.COST_BY_MODEL_SQL),
    (reports.cost_by_industry_star, reports.COST_BY_INDUSTRY_STAR_SQL),
    (reports.cost_by_industry_snowflake, reports.COST_BY_INDUSTRY_SNOWFLAKE_SQL),
    (reports.usage_stats, reports.USAGE_STATS_SQL),
    (reports.requests_by_model, reports.REQUESTS_BY_MODEL_SQL),
    (reports.distribution_profile, reports.DISTRIBUTION_PROFILE_SQL),
    (reports.status_shares, reports.STATUS_SHARES_SQL),
    (reports.daily_cost_by_model, reports.DAILY_COST_BY_MODEL_SQL),
    (reports.top_users_by_cost, reports.TOP_USERS_BY_COST_SQL),
    (reports.latency_percentiles_by_model, reports.LATENCY_PERCENTILES_BY_MODEL_SQL),
    (reports.safety_rate_by_model, reports.SAFETY_RATE_BY_MODEL_SQL),
    (reports.monthly_cost_by_tier, reports.MONTHLY_COST_BY_TIER_SQL),
    (reports.company_usage_rollup, reports.COMPANY_USAGE_ROLLUP_SQL),
    (reports.cost_by_region_endpoint, reports.COST_BY_REGION_ENDPOINT_SQL),
    (reports.hourly_traffic_profile, reports.HOURLY_TRAFFIC_PROFILE_SQL),
    (reports.status_shares_by_endpoint, reports.STATUS_SHARES_BY_ENDPOINT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, sql, folder, sf001, odd_dir):
    base = sf001 if folder == "sf0.01" else odd_dir
    assert_matches(job(spark, base), base, sql)


def test_fact_and_row_counts_match_sql(spark, odd_dir):
    from meterwise.plans import staging
    assert_matches(staging.fct_api_requests(spark, odd_dir), odd_dir,
                   reports.STAR_FACT_SQL + " SELECT * EXCLUDE (user_id, model_id, endpoint_path) FROM fact")
    assert_matches(staging.table_row_counts(spark, odd_dir), odd_dir, staging.TABLE_ROW_COUNTS_SQL)


@pytest.mark.parametrize("job", [c[0] for c in CASES], ids=[c[0].__name__ for c in CASES])
def test_plans_stay_in_the_jvm_without_pairwise_joins(spark, job, sf0001, capsys):
    job(spark, sf0001).explain()
    plan = capsys.readouterr().out
    for banned in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert banned not in plan, banned
