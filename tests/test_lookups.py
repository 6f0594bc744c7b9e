"""Dimensions, catalog, calendar, pricing and delivery reports against SQL on DuckDB."""

from __future__ import annotations

import pytest

from meterwise.plans import lookups
from tests.oracle import assert_matches

CASES = [
    (lookups.dim_users, lookups.DIM_USERS_SQL),
    (lookups.dim_models, lookups.DIM_MODELS_SQL),
    (lookups.dim_endpoints, lookups.DIM_ENDPOINTS_SQL),
    (lookups.dim_date, lookups.DIM_DATE_SQL),
    (lookups.dim_billing_tiers, lookups.DIM_BILLING_TIERS_SQL),
    (lookups.dim_users_sf, lookups.DIM_USERS_SF_SQL),
    (lookups.dim_companies, lookups.DIM_COMPANIES_SQL),
    (lookups.price_catalog, lookups.PRICE_CATALOG_SQL),
    (lookups.active_catalog, lookups.ACTIVE_CATALOG_SQL),
    (lookups.calendar, lookups.DIM_DATE_SQL),
    (lookups.price_requests, lookups.PRICE_REQUESTS_SQL),
    (lookups.late_arrivals_report, lookups.LATE_ARRIVALS_REPORT_SQL),
    (lookups.duplicate_deliveries_report, lookups.DUPLICATE_DELIVERIES_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lookup_matches_sql(spark, job, sql, folder, sf001, odd_dir):
    base = sf001 if folder == "sf0.01" else odd_dir
    assert_matches(job(spark, base), base, sql)


def test_late_arrivals_do_not_depend_on_session_zone(spark, sf001):
    before = lookups.late_arrivals_report(spark, sf001).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = lookups.late_arrivals_report(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(before) == sorted(after)
