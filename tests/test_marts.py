"""Publishing both marts in one step, with and without failing checks."""

from __future__ import annotations

import os

import pytest

from meterwise.plans import build, suite
from meterwise.sources.publish import current_paths
from tests.warehouse import request, user, write_warehouse

USERS = [user("a"), user("b", "Free", "Birch", "Legal"), user("c", "Enterprise")]
REQUESTS = [request(1, "a", "2025-09-01 10:00"), request(2, "b", "2025-09-02 10:00", "small", status=429), request(3, "c", "2025-10-01 10:00", "old")]


@pytest.fixture()
def clean(spark, scratch_dir):
    return write_warehouse(spark, os.path.join(scratch_dir, "clean"), REQUESTS, USERS)


def test_one_read_sees_one_build_of_both_marts(spark, scratch_dir, clean):
    root = f"{scratch_dir}/marts"
    assert build.open_marts(spark, root) == {}
    report = {(r.namespace, r.object_name): (r.kind, r.row_count) for r in build.materialize_marts(spark, clean, root).collect()}
    assert len(report) == 14
    assert report["staging", "stg_api_requests"] == ("view", 3) and report["snowflake", "fct_api_requests_sf"] == ("table", 3)
    assert report["star", "dim_date"] == ("table", 91) and report["snowflake", "dim_companies"] == ("table", 2)

    before = build.open_marts(spark, root)
    more = write_warehouse(spark, f"{scratch_dir}/more", [*REQUESTS, request(4, "d", "2025-09-03 10:00")], [*USERS, user("d")])
    build.materialize_marts(spark, more, root)
    after = build.open_marts(spark, root)
    for marts, rows in ((before, 3), (after, 4)):  # an opened build stays as it was
        assert [marts[name].count() for name in ("fct_api_requests", "fct_api_requests_sf", "dim_users")] == [rows] * 3
    assert after["fct_api_requests"].columns[3] == "date_key"
    assert spark.table("star.fct_api_requests").count() == 4
    assert len({path.rsplit("/", 1)[1] for path in current_paths(spark, root).values()}) == 1


def test_suite_publishes_clean_marts_and_blocks_bad_ones(spark, scratch_dir, clean):
    root = f"{scratch_dir}/gated"
    report = suite.quality_suite(spark, clean, root).collect()
    assert all(r.passed and r.published for r in report) and len(report) > 100
    published = current_paths(spark, root)
    assert len(published) == 9

    bad = write_warehouse(spark, f"{scratch_dir}/bad", [*REQUESTS, request(4, "b", "2025-09-03 10:00", status=503, latency_ms=None)],
                          [*USERS, user("c", "Enterprise")])
    failed = {(r.layer, r.check_name, r.table_name, r.column_name): r.n_failures
              for r in suite.quality_suite(spark, bad, root).collect() if not r.passed}
    assert failed == {
        ("staging", "not_null", "api_requests", "latency_ms"): 1, ("marts", "not_null", "fct_api_requests", "latency_ms"): 1,
        ("marts", "not_null", "fct_api_requests_sf", "latency_ms"): 1, ("staging", "unique", "users", "user_id"): 1,
        ("staging", "accepted_values", "api_requests", "http_status"): 1, ("marts", "accepted_values", "fct_api_requests", "http_status"): 1,
        ("marts", "accepted_values", "fct_api_requests_sf", "http_status"): 1}
    assert current_paths(spark, root) == published


def test_suite_reads_each_table_once_for_row_rules(spark, clean):
    table = spark.read.parquet(f"{clean}/users.parquet")
    plan = suite.row_rules("staging", "users", table, suite.RAW_VALUES)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1
