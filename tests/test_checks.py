"""Quality checks against their SQL statements on DuckDB, on clean and dirty tables."""

from __future__ import annotations

import pytest

from meterwise.plans import checks, suite
from tests.oracle import assert_matches

CASES = [
    (checks.check_unique, checks.CHECK_UNIQUE_SQL),
    (checks.check_relationships, checks.CHECK_RELATIONSHIPS_SQL),
    (checks.reconcile_cost, checks.RECONCILE_COST_SQL),
    (checks.unmatched_requests, checks.UNMATCHED_REQUESTS_SQL),
    (checks.check_invariants, checks.CHECK_INVARIANTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_check_matches_sql(spark, job, sql, folder, sf001, odd_dir):
    base = sf001 if folder == "sf0.01" else odd_dir
    assert_matches(job(spark, base), base, sql)


def test_constraint_violations_on_built_rows(spark, scratch_dir):
    import datetime

    from meterwise import schemas
    from meterwise.operators.quality import constraint_summary, constraint_violations
    d = datetime.date(2024, 1, 1)
    # made-up users: a repeated key (twice, identical), a null tier, an over-long id
    rows = [("u1", "Free", "A", "Media", d, "us-east"), ("u1", "Free", "A", "Media", d, "us-east"),
            ("u2", None, "B", "Retail", d, "us-west"), ("u" * 21, "Pro", "C", "Legal", d, "eu-west")]
    df = spark.createDataFrame(rows, schemas.USERS)
    got = sorted((r.row_key, r.rule) for r in constraint_violations("users", df).collect())
    assert got == [("u1", "unique"), ("u1", "unique"), ("u2", "not_null:billing_tier"),
                   ("u" * 21, "length:user_id")]
    s = constraint_summary("users", df).first()
    assert (s.rows_read, s.null_violations, s.key_violations, s.length_violations) == (4, 1, 2, 1)


def test_clean_tables_have_no_constraint_violations(spark, scratch_dir):
    from meterwise import schemas
    for name, schema in schemas.RAW_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert checks.load_constraint_violations(spark, scratch_dir).collect() == []


def test_reconcile_marts_fires_on_difference(spark):
    from decimal import Decimal as D

    from meterwise.operators.quality import reconcile_marts
    ddl = "request_id string, cost_usd decimal(12,6)"
    star = spark.createDataFrame([("a", D("1.000001")), ("b", D("2"))], ddl)
    same = spark.createDataFrame([("a", D("1.000002")), ("b", D("2"))], ddl)
    fewer = spark.createDataFrame([("a", D("1.000001"))], ddl)
    assert reconcile_marts(star, same).count() == 0
    assert reconcile_marts(star, fewer).count() == 1


def test_rows_without_a_parent_are_counted_after_their_keys_are(spark):
    rows = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), (None,)], "k string")
    counted = suite._orphan_row(rows, "t", "k", rows.where("k = 'a'"))
    assert counted.first().n_failures == 3
    assert suite._orphan_row(rows, "t", "k", rows).first().n_failures == 0
