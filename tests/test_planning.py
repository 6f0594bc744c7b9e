"""Calibration and forecasting against SQL on DuckDB and hand-computed values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterwise.operators import calibration as cal
from meterwise.operators import forecasting as fc
from meterwise.plans import planning
from tests.oracle import assert_matches

CASES = [
    (planning.model_mix_percent, planning.MODEL_MIX_PERCENT_SQL),
    (planning.forecast, planning.FORECAST_SQL),
    (planning.latency_risk, planning.LATENCY_RISK_SQL),
    (planning.labelled_mix, planning.LABELLED_MIX_SQL),
    (planning.validate_scenarios, planning.VALIDATE_SCENARIOS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_planning_matches_sql(spark, job, sql, folder, sf001, odd_dir):
    base = sf001 if folder == "sf0.01" else odd_dir
    assert_matches(job(spark, base), base, sql, rel=1e-9, abs_tol=1e-6)


CATALOG_DDL = ("model_id string, model_family string, cost_per_input_token decimal(12,10), "
               "cost_per_output_token decimal(12,10), context_window_k int, is_active string, "
               "traffic_weight double, display_label string")
SCENARIO_DDL = ("scenario_id bigint, mau bigint, requests_per_user_day int, avg_input_tokens int, "
                "avg_output_tokens int, model_mix array<struct<model_id:string,pct:double>>, "
                "revenue_per_user_month double, infra_overhead double")


@pytest.fixture()
def toy_catalog(spark):
    from decimal import Decimal as D
    return spark.createDataFrame([
        ("cheap", "f", D("0.000001"), D("0.000002"), 100, "true", 0.5, "Cheap"),
        ("dear", "f", D("0.00001"), D("0.00002"), 100, " Yes", 0.5, "Dear"),
        ("old", "f", D("0.00001"), D("0.00002"), 100, "no", 0.0, "Old"),
    ], CATALOG_DDL)


def _scenario(sid, mau=100, rpd=10, tin=100, tout=50, mix=(("cheap", 100.0),), rev=10.0, over=1000.0):
    return (sid, mau, rpd, tin, tout, [{"model_id": m, "pct": p} for m, p in mix], rev, over)


def test_forecast_golden_values(spark, toy_catalog):
    rows = [_scenario(1), _scenario(2, mix=(("cheap", 50.0), ("dear", 50.0))), _scenario(3, mau=1000),
            _scenario(4, tin=0, tout=0), _scenario(5, rev=0.0), _scenario(6, mix=(("nope", 100.0),)),
            _scenario(7, mix=(("old", 100.0),)), _scenario(8, mau=None)]
    out = {(r.scenario_id, r.month): r for r in
           fc.forecast(spark.createDataFrame(rows, SCENARIO_DDL), toy_catalog).collect()}
    assert out[(1, 1)].monthly_requests == 30000
    assert out[(1, 1)].cost_usd == pytest.approx(1006.0)
    assert out[(2, 1)].cost_usd == pytest.approx(1033.0)
    assert out[(3, 2)].active_users == 1050 and out[(3, 4)].active_users == 1157
    assert [out[(4, m)].cost_usd for m in (1, 3, 4, 7)] == pytest.approx([1000, 1000, 1100, 1210])
    assert out[(5, 1)].gross_margin_pct == 0.0
    assert not any(k[0] in (6, 7, 8) for k in out)
    assert len([k for k in out if k[0] == 1]) == 12


def test_a_null_segment_is_projected_like_any_other(spark, toy_catalog):
    rows = spark.createDataFrame([_scenario(None, rpd=50), _scenario(1, rpd=50)], SCENARIO_DDL)
    null, one = (fc.forecast(rows, toy_catalog).where(cond).drop("scenario_id").orderBy("month").collect()
                 for cond in ("scenario_id IS NULL", "scenario_id = 1"))
    assert len(null) == 12 and null == one and null[0].total_tokens > 0
    weights = spark.createDataFrame([("cheap", 3.0)], "model_id string, risk_weight double")
    assert {r.scenario_id: r.risk_score for r in fc.latency_risk(rows, weights).collect()} == {None: 100.0, 1: 100.0}


def test_latency_risk_golden_values(spark):
    weights = spark.createDataFrame([("orca-xl-4", 3.0), ("orca-m-4", 1.5)], "model_id string, risk_weight double")
    rows = [_scenario(1, rpd=50, mix=(("orca-xl-4", 100.0),)), _scenario(2, rpd=50, mix=(("unknown", 100.0),)),
            _scenario(3, rpd=100, mix=(("unknown", 100.0),)), _scenario(4, mix=())]
    out = {r.scenario_id: r.risk_score for r in
           fc.latency_risk(spark.createDataFrame(rows, SCENARIO_DDL), weights).collect()}
    assert out[1] == pytest.approx(100.0)
    assert out[2] == pytest.approx(100 / 3)
    assert out[3] == pytest.approx(100 / 3)
    assert out[4] == 0.0


def test_short_number_format(spark):
    from meterwise.functions.formatting import short_number
    values = [0.0, 999.0, 1500.0, 999999.0, 2340000.0, 7654000000.0, -1500.0, 1250.0, 2.5]
    expected = ["0", "999", "1.5K", "1000.0K", "2.3M", "7.7B", "-1.5K", "1.2K", "2"]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(short_number(F.col("v"))).collect()]
    assert got == expected


def test_mix_percent_ties_and_sum(spark):
    counts = spark.createDataFrame([("b", 1), ("a", 1), ("c", 1)], "model_id string, n_requests bigint")
    got = {r.model_id: r.pct for r in cal.mix_percent(counts, []).collect()}
    assert got == {"a": 34, "b": 33, "c": 33}
    counts = spark.createDataFrame([("x", 4500), ("y", 15750), ("z", 24750)], "model_id string, n_requests bigint")
    got = {r.model_id: r.pct for r in cal.mix_percent(counts, []).collect()}
    assert got == {"x": 10, "y": 35, "z": 55}


def test_snap_ties_to_even(spark):
    from meterwise.functions.rounding import snap_to_grid
    df = spark.createDataFrame([(125.0,), (175.0,), (3.2,), (None,), (20000.0,)], "v double")
    got = [r[0] for r in df.select(snap_to_grid(F.col("v"), 50, 10000, 50)).collect()]
    assert got == [100, 200, 50, None, 10000]


def test_scenario_table_falls_back_without_baseline(spark, sf001):
    empty = planning.calibrate_baseline(spark, sf001).limit(0)
    rows = {r.scenario_name: r for r in fc.scenario_table(spark, empty).collect()}
    assert set(rows) == {"STARTUP", "MID-MARKET", "ENTERPRISE", "HYPERSCALE", "OBSERVED"}
    assert rows["OBSERVED"].mau == 5000 and rows["OBSERVED"].revenue_per_user_month == 49.0
    assert [e.model_id for e in rows["STARTUP"].model_mix] == ["orca-m-4", "orca-s-4", "orca-xl-4"]


def test_scenarios_of_tiers_companies_and_users(spark, scratch_dir):
    from tests.warehouse import request, user, write_warehouse
    requests = [request(i, "a", f"2025-09-{1 + i % 2:02} 10:00", tokens=(125, 175)) for i in range(6)]
    requests += [request(10, "b", "2025-09-03 10:00", "small", tokens=(None, None)), request(11, "b", "2025-09-03 11:00", "big", tokens=(None, None)),
                 request(12, "b", "2025-09-03 12:00", "old", tokens=(None, None)), request(13, "c", "2025-09-03 10:00", "old")]
    users = [user("a"), user("a", "Enterprise", "Zeta"), user("b", None), user("c", "Free", "Birch")]
    base = write_warehouse(spark, f"{scratch_dir}/raw", requests, users)
    rows = {(r.segment_type, r.segment): tuple(r)[2:] for r in planning.calibrate_by_segment(spark, base).collect()}
    only_big, both = [("big", 100)], [("big", 50), ("small", 50)]
    assert rows == {
        ("tier", "Enterprise"): (1, 3, 100, 200, only_big, 6, 2), ("tier", None): (1, 3, 50, 50, both, 3, 1),
        ("company", "Acme"): (2, 2, 100, 200, [("big", 88), ("small", 12)], 9, 3),
        ("user", "a"): (1, 3, 100, 200, only_big, 6, 2), ("user", "b"): (1, 3, 50, 50, both, 3, 1)}
    baseline = planning.calibrate_baseline(spark, base).first()
    assert (baseline.mau, baseline.requests_per_user_day, baseline.n_requests, baseline.window_days) == (3, 1, 10, 3)
    assert baseline.model_mix == [("big", 88), ("small", 12)]
    no_traffic = write_warehouse(spark, f"{scratch_dir}/none", [], users)
    assert planning.calibrate_baseline(spark, no_traffic).count() == 0


CATALOG_CSV = """display_label,is_active,model_id,cost_per_output_token,cost_per_input_token,model_family
XL,true,orca-xl-4,0.0000000002,0.0000000001,f
M, Yes,orca-m-4,0.0000000002,0.0000000001,f
S,1,orca-s-4,0.0000000002,0.0000000001,f
"""


def test_forecast_from_a_catalog_file_alone(spark, scratch_dir):
    from pyspark.errors import AnalysisException

    from meterwise.plans import lookups
    from meterwise.sources.catalog import CatalogError
    files = {"good": CATALOG_CSV, "twice": CATALOG_CSV + "S,1,orca-s-4,1,1,f\n", "idle": CATALOG_CSV.replace("S,1,", "S,0,"),
             "short": CATALOG_CSV.replace("display_label", "label")}
    for name, text in files.items():
        with open(f"{scratch_dir}/{name}.csv", "w", encoding="utf-8") as file:
            file.write(text)
    rows = {(r.scenario_name, r.month): r for r in planning.standalone_forecast(spark, f"{scratch_dir}/good.csv").collect()}
    assert len(rows) == 60 and {name for name, _ in rows} == {"STARTUP", "MID-MARKET", "ENTERPRISE", "HYPERSCALE", "Custom"}
    assert tuple(rows["Custom", 5])[1:] == tuple(rows["MID-MARKET", 5])[1:]
    startup = rows["STARTUP", 1]  # 500 users, 5 requests a day, 200 + 150 tokens
    assert (startup.monthly_requests, startup.revenue_usd) == (75_000, 14_500)
    assert startup.cost_usd == pytest.approx(2000 + 75_000 * (200 * 1e-10 + 150 * 2e-10))
    assert planning.standalone_forecast(spark, f"{scratch_dir}/idle.csv").count() == 0  # every preset uses the retired model
    for name in ("twice", "short"):
        with pytest.raises(CatalogError):
            planning.standalone_forecast(spark, f"{scratch_dir}/{name}.csv")
    with pytest.raises(AnalysisException):
        planning.standalone_forecast(spark, f"{scratch_dir}/none.csv")
    assert lookups.active_catalog(spark, scratch_dir, f"{scratch_dir}/good.csv").count() == 3
    observed = planning.scenario_table(spark, f"{scratch_dir}/no_warehouse").where("scenario_name = 'OBSERVED'").first()
    assert (observed.mau, observed.avg_input_tokens) == (5000, 500)


def test_last_month_beside_its_projection(spark, scratch_dir):
    from tests.warehouse import request, user, write_warehouse
    requests = [request(i, "a", f"2025-{9 + i // 40:02}-{1 + i % 20:02} 10:00", tokens=(1000, 500)) for i in range(60)]
    base = write_warehouse(spark, f"{scratch_dir}/raw", requests, [user("a")])
    row = planning.forecast_vs_actual(spark, base).first()  # 40 requests in September, 20 in October, on 40 days
    assert (row.month.month, row.observed_requests, row.projected_requests) == (10, 20, 60)
    assert row.requests_deviation_pct == pytest.approx(-200 / 3) and float(row.observed_cost_usd) == pytest.approx(0.5)
    assert row.projected_model_cost_usd == pytest.approx(1.5) and row.projected_cost_usd == pytest.approx(8001.5)
    assert row.cost_deviation_pct == pytest.approx(-200 / 3)
    assert planning.forecast_vs_actual(spark, write_warehouse(spark, f"{scratch_dir}/none", [], [user("a")])).count() == 0
