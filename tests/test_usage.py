"""User behaviour and demand, against SQL on DuckDB and values worked out by hand."""

from __future__ import annotations

import datetime
from collections import defaultdict
from decimal import Decimal

import pytest

from meterwise.plans import usage
from tests.oracle import assert_matches
from tests.warehouse import request, user, write_warehouse

CASES = [
    (usage.weekly_retention, usage.WEEKLY_RETENTION_SQL),
    (usage.rate_limit_headroom, usage.RATE_LIMIT_HEADROOM_SQL),
    (usage.company_margin_by_month, usage.COMPANY_MARGIN_BY_MONTH_SQL),
    (usage.model_switch_costs, usage.MODEL_SWITCH_COSTS_SQL),
    (usage.cost_by_tier_star, usage.COST_BY_TIER_STAR_SQL),
    (usage.endpoint_latency_by_version, usage.ENDPOINT_LATENCY_BY_VERSION_SQL),
    (usage.usage_cube, usage.USAGE_CUBE_SQL),
    (usage.user_sessions, usage.USER_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_usage_matches_sql(spark, job, sql, folder, sf001, odd_dir):
    base = sf001 if folder == "sf0.01" else odd_dir
    assert_matches(job(spark, base), base, sql)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    requests = [
        request(1, "a", "2025-09-01 10:00:10"), request(2, "a", "2025-09-01 10:00:50", status=429),
        request(3, "a", "2025-09-14 23:00:00", "small", (7000, 2000)),  # Sunday of the second week
        request(4, "a", "2025-10-01 09:00:00", "old"), request(5, "b", "2025-09-10 10:00:00"),
        request(5, "b", "2025-09-10 10:00:00", ingested_at=datetime.datetime(2025, 9, 11)),  # delivered again
        request(6, "b", "2025-09-10 10:01:00", tokens=(None, 5))]
    users = [user("a"), user("a", "Starter", "Zeta"), user("b", "Free", "Birch")]
    return write_warehouse(spark, str(tmp_path_factory.mktemp("small") / "raw"), requests, users)


def test_retention_of_two_cohorts(spark, small):
    monday = datetime.date(2025, 9, 1)
    assert sorted(tuple(r) for r in usage.weekly_retention(spark, small).collect()) == [
        (monday, 0, 1, 1, 1.0), (monday, 1, 1, 1, 1.0), (monday, 4, 1, 1, 1.0), (datetime.date(2025, 9, 8), 0, 1, 1, 1.0)]


def test_busiest_minutes(spark, small):
    rows = {r.user_id: tuple(r)[1:] for r in usage.rate_limit_headroom(spark, small).collect()}
    assert rows == {"a": ("Pro", 1000, datetime.datetime(2025, 9, 1, 10, 0), 2, 0.002, 1),
                    "b": ("Free", 60, datetime.datetime(2025, 9, 10, 10, 0), 1, 1 / 60, 0)}


def test_margins_count_a_subscription_once_a_month(spark, small):
    rows = {(r.month.month, r.company_name): r for r in usage.company_margin_by_month(spark, small).collect()}
    assert rows.keys() == {(9, "Acme"), (10, "Acme"), (9, "Birch")}
    september = rows[9, "Acme"]
    assert (september.active_users, september.revenue_usd, september.cost_usd) == (1, 100, Decimal("0.016"))
    assert (september.gross_margin_usd, september.gross_margin_pct) == (Decimal("99.984"), pytest.approx(99.984))
    assert rows[9, "Birch"].gross_margin_pct == 0


def test_switching_models_keeps_tokens_and_counts_long_requests(spark, small):
    rows = {(r.model_id, r.target_model_id): tuple(r)[2:] for r in usage.model_switch_costs(spark, small).collect()}
    assert len(rows) == 6  # three models with traffic, two active targets
    assert rows["small", "big"] == (1, Decimal("0.011"), Decimal("0.13"), Decimal("-0.119"), 0)
    assert rows["small", "small"] == (1, Decimal("0.011"), Decimal("0.011"), 0, 1)
    assert rows["big", "big"][:2] == (3, Decimal("0.0075"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_the_flat_mean(spark, folder, sf001, odd_dir):
    base = sf001 if folder == "sf0.01" else odd_dir
    rows = usage.demand_forecast(spark, base).collect()
    fact = usage.StarMart.from_folder(spark, base).fact.selectExpr("to_date(request_timestamp) AS day").groupBy("day").count().collect()
    observed = {r.day: r["count"] for r in fact}
    last, first = max(observed), min(observed)
    tested = defaultdict(float)
    for r in rows:
        assert r.predicted_requests >= 0 and (r.observed_requests is None) == (not r.is_backtest)
        if r.is_backtest:
            tested[r.request_date] += r.predicted_requests
    days = [last - datetime.timedelta(days=i) for i in range(14)]
    flat = sum(n for d, n in observed.items() if d < days[-1]) / (days[-1] - first).days
    assert set(tested) == set(days)
    assert sum(abs(tested[d] - observed.get(d, 0)) for d in days) < sum(abs(flat - observed.get(d, 0)) for d in days)
    future = {r.request_date for r in rows if not r.is_backtest}
    assert (min(future), max(future)) == (last + datetime.timedelta(days=1), last + datetime.timedelta(days=30))


def test_forecast_of_short_and_empty_logs(spark, small, scratch_dir):
    assert usage.demand_forecast(spark, small).where("is_backtest").count() == 14 * 2  # two models before the last two weeks
    assert usage.demand_forecast(spark, write_warehouse(spark, f"{scratch_dir}/none", [], [user("a")])).count() == 0


def test_sessions_cross_hours_and_end_after_a_pause(spark, scratch_dir):
    times = ["09:10", "09:40", "10:10", "10:40:00.000001", "23:50", "23:59"]
    requests = [request(i, "a", f"2025-09-01 {t}", status=500 if i == 5 else 200) for i, t in enumerate(times)]
    requests.append(request(9, "a", "2025-09-02 00:20"))
    base = write_warehouse(spark, f"{scratch_dir}/raw", requests, [user("a")])
    rows = usage.user_sessions(spark, base).orderBy("session_number").collect()
    assert [(r.session_number, r.n_requests, r.n_failed, r.ended_in_failure) for r in rows] == [
        (1, 3, 0, False), (2, 1, 0, False), (3, 3, 1, False)]
    assert (rows[0].session_start.hour, rows[0].session_end.hour, rows[2].session_end.day) == (9, 10, 2)
