"""Checks, staging and planning figures on a few rows whose results can be worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from meterwise import schemas
from meterwise.operators import forecasting, quality
from meterwise.plans import build, checks, lookups, planning, reports, staging
from tests.warehouse import request, user, write_warehouse


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    requests = [request(i, "a" if i < 150 else f"u{i}", "2025-09-01 10:00", status=429 if i % 4 == 0 else 200) for i in range(200)]
    requests += [request(0, "a", "2025-09-01 10:00", status=429),  # delivered twice
                 request(900, "a", "2025-09-02 10:00", "gone", status=503, latency_ms=None), request(901, "x", "2026-01-01 10:00")]
    users = [user("a", "free"), user("b", None, region="mars"), *[user(f"u{i}") for i in range(150, 200)]]
    return write_warehouse(spark, str(tmp_path_factory.mktemp("small") / "raw"), requests, users)


def test_nulls_and_unlisted_values(spark, small):
    nulls = {(r.table_name, r.column_name): r.n_nulls for r in checks.check_not_null(spark, small).where("NOT passed").collect()}
    assert nulls == {("api_requests", "latency_ms"): 1, ("users", "billing_tier"): 1}
    found = {tuple(r) for r in checks.check_accepted_values(spark, small).collect()}
    assert found == {("api_requests", "http_status", "503", 1), ("users", "billing_tier", "free", 1), ("users", "region", "mars", 1)}


def test_missing_parents_are_found_in_one_pass(spark, small):
    found = checks.check_relationships(spark, small)
    assert {tuple(r) for r in found.collect()} == {
        ("req_900", "model", "gone"), ("req_901", "user", "x"), ("req_901", "date", "20260101")}
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert len([line for line in plan if "Relation" in line and "ingested_at" in line]) == 1


def test_shares_and_heavy_users(spark, small):
    shares = {r.http_status: (r.n_requests, r.share) for r in reports.status_shares(spark, small).collect()}
    assert shares == {200: (150, 0.75), 429: (50, 0.25)}
    heavy = lookups.heavy_hitter_users(spark, small).collect()
    assert [(r.user_id, r.share_estimate) for r in heavy] == [("a", pytest.approx(151 / 202))]


def test_staging_keeps_every_row_and_column_order(spark, small):
    for view, (table, columns) in build.STAGING_VIEWS.items():
        staged = getattr(staging, view)(spark, small)
        raw = spark.read.parquet(f"{small}/{table}.parquet").select(columns)
        assert staged.columns == columns and staged.exceptAll(raw).count() == 0 and raw.exceptAll(staged).count() == 0
    assert "ingested_at" not in staging.stg_api_requests(spark, small).columns


def test_distribution_bounds_tell_good_from_bad_traffic(spark):
    rows = [request(i, "a", "2025-09-01 10:00", latency_ms=Decimal(60 + i * 2), tokens=(i + 1, 1)) for i in range(100)]
    fact = spark.createDataFrame([tuple(r) for r in rows], schemas.API_REQUESTS)
    found = {r.metric: (r.observed, r.passed) for r in quality.check_distributions(fact).collect()}
    assert found["latency_p50"] == (159.0, False) and found["latency_min"] == (60.0, True)
    assert found["share_200"] == (1.0, False) and found["safety_rate"] == (0.0, False)


def test_snapshot_and_margin_bands(spark, small):
    scenario = spark.createDataFrame(
        [(1, "s", 100, 50, 100, 50, [("big", 100.0)], 10.0, 1000.0, datetime.datetime(2025, 12, 1))], schemas.SCENARIOS)
    catalog = spark.read.parquet(f"{small}/model_catalog.parquet")
    months = forecasting.forecast(scenario, catalog)
    weights = spark.createDataFrame([("big", 1.5)], schemas.RISK_WEIGHTS)
    snapshot = forecasting.forecast_snapshot(months, forecasting.latency_risk(scenario, weights)).first()
    # 150,000 requests at 0.0025 dollars and 1,000 of overhead, against 1,000 of revenue
    assert (snapshot.scenario_id, snapshot.risk_score) == (1, 50.0) and snapshot.cost_usd == pytest.approx(1375.0)
    bands = forecasting.margin_bands(months).where("month = 1").first()
    assert bands.gross_margin_pct == pytest.approx(-37.5)
    levels = spark.createDataFrame([(i, 1, m) for i, m in enumerate([20.0, 20.1, 50.0, 50.1])], "scenario_id int, month int, gross_margin_pct double")
    assert [r.margin_band for r in forecasting.margin_bands(levels).orderBy("scenario_id").collect()] == ["low", "medium", "medium", "high"]
    assert planning.calibrate_baseline(spark, small).first().mau == 51
