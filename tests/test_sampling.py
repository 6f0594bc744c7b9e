"""Sampling: oracles, independence from layout, and statistical bounds on built data."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from meterwise.operators import sampling as smp
from meterwise.plans import sampling
from tests.oracle import assert_matches


@pytest.mark.parametrize("job,sql", [(sampling.seasonality_weight, sampling.SEASONALITY_WEIGHT_SQL),
                                     (sampling.ordered_row_ids, sampling.ORDERED_ROW_IDS_SQL)],
                         ids=["seasonality_weight", "ordered_row_ids"])
def test_sampling_matches_sql(spark, job, sql, sf001):
    assert_matches(job(spark, sf001), sf001, sql)


def test_global_row_number_matches_brute_force(spark):
    rows = [(i, (i * 7919) % 1000, f"id{i:05d}") for i in range(5000)]
    df = spark.createDataFrame(rows, "i int, t int, k string").repartition(13)
    got = {r.k: r.seq for r in smp.global_row_number(df, [F.col("t"), F.col("k")]).collect()}
    expected = {k: n + 1 for n, (_, _, k) in enumerate(sorted(rows, key=lambda r: (r[1], r[2])))}
    assert got == expected


def test_labels_do_not_depend_on_layout_and_follow_weights(spark):
    users = spark.createDataFrame([(f"user_{i:09d}",) for i in range(20000)], "user_id string")
    a = smp.assign_weighted_category(users.repartition(3), "user_id", smp.TIER_SHARES, 7)
    b = smp.assign_weighted_category(users.repartition(11).orderBy(F.rand()), "user_id", smp.TIER_SHARES, 7)
    assert a.exceptAll(b).count() == 0
    other = smp.assign_weighted_category(users, "user_id", smp.TIER_SHARES, 8)
    assert a.exceptAll(other).count() > 0
    n = 20000
    shares = {r.label: r["count"] / n for r in a.groupBy("label").count().collect()}
    for label, w in smp.TIER_SHARES:
        assert abs(shares[label] - w) <= 3 * math.sqrt(w * (1 - w) / n) + 0.005


def test_sample_with_replacement_shares(spark):
    cand = spark.createDataFrame(
        [(f"u{i}", w, w) for i, w in enumerate([1] * 500 + [3] * 300 + [8] * 150 + [20] * 50)],
        "user_id string, weight int, weight_class int")
    n = 30000
    drawn = smp.weighted_sample_with_replacement(spark, n, cand, 3)
    assert drawn.count() == n and drawn.select("sample_id").distinct().count() == n
    per_class = {r.weight: r["count"] / n for r in drawn.join(cand, "user_id").groupBy("weight").count().collect()}
    total = 500 * 1 + 300 * 3 + 150 * 8 + 50 * 20
    for w, members in [(1, 500), (3, 300), (8, 150), (20, 50)]:
        p = w * members / total
        assert abs(per_class[w] - p) <= 3 * math.sqrt(p * (1 - p) / n) + 0.005


def test_sample_without_replacement_exact_size_and_bias(spark):
    base = datetime.datetime(2025, 9, 1)
    rows = [(f"r{i}", base + datetime.timedelta(minutes=7 * i)) for i in range(6000)]
    reqs = spark.createDataFrame(rows, "request_id string, request_timestamp timestamp_ntz")
    pop = smp.seasonality(reqs)
    picked = smp.weighted_sample_without_replacement(pop, 1000, 5)
    assert picked.count() == 1000 and picked.select("request_id").distinct().count() == 1000
    assert picked.filter("weight <= 0").count() == 0
    mean_pick = picked.agg(F.avg("weight")).first()[0]
    mean_pop = pop.filter("weight > 0").agg(F.avg("weight")).first()[0]
    assert mean_pick > mean_pop
    everything = smp.weighted_sample_without_replacement(pop, 100000, 5)
    assert everything.count() == pop.filter("weight > 0").count()


def test_smallest_rows_are_exact_without_sorting_them_all(spark, monkeypatch):
    monkeypatch.setattr(smp, "SORTED_ROWS", 20)
    monkeypatch.setattr(smp, "STEPS", 8)
    values = [float(i % 500) ** 3 for i in range(3000)] + [7.5] * 200  # ties, and values far apart
    rows = spark.createDataFrame(list(enumerate(values)), "id long, value double").repartition(5)
    expected = sorted((value, i) for i, value in enumerate(values))
    for k in (0, 1, 7, 20, 150, 1700, 3199, 3200, 9999):
        found = smp.smallest_rows(rows, k, "value", "id").collect()
        assert sorted((r.value, r.id) for r in found) == expected[:k]
    assert smp.smallest_rows(rows.limit(0), 5, "value", "id").count() == 0


def test_seeded_columns_distributions(spark):
    reqs = spark.createDataFrame([(f"req_{i:011d}",) for i in range(20000)], "request_id string")
    out = smp.seeded_columns(reqs, 42)
    s = out.agg(F.percentile(F.col("latency_ms").cast("double"), 0.5).alias("p50"),
                F.percentile(F.col("latency_ms").cast("double"), 0.95).alias("p95"),
                F.percentile("tokens_input", 0.5).alias("t50"), F.percentile("tokens_input", 0.99).alias("t99"),
                F.min("latency_ms").alias("lmin"), F.max("latency_ms").alias("lmax"),
                F.min("tokens_output").alias("omin")).first()
    assert 500 <= s.p50 <= 800 and s.p95 > 2 * s.p50
    assert 70 <= s.t50 <= 90 and s.t99 > 8 * s.t50
    assert float(s.lmin) >= 50 and float(s.lmax) <= 30000 and s.omin >= 1
    again = smp.seeded_columns(reqs.repartition(7), 42)
    assert out.exceptAll(again).count() == 0


def test_generated_traffic_follows_the_model(spark, sf001):
    from meterwise.plans import sampling
    log = sampling.generate_traffic(spark, sf001)
    n = spark.read.parquet(f"{sf001}/api_requests.parquet").select("request_id").distinct().count()
    found = log.selectExpr(
        "count(*) AS n", "count(DISTINCT request_id) AS ids", "min(request_id) AS first", "min(request_timestamp) AS start",
        "max(request_timestamp) AS end", "avg(int(hour(request_timestamp) BETWEEN 2 AND 4)) AS night",
        "avg(int(weekday(request_timestamp) > 4)) AS weekend", "avg(int(http_status = 200)) AS ok",
        "avg(int(model_id = 'orca-s-4')) AS model", "bool_and(tokens_total = tokens_input + tokens_output) AS totals").first()
    assert (found.n, found.ids, found.first, found.totals) == (n, n, "req_0000001", True)
    assert found.start >= datetime.datetime(2025, 9, 1) and found.end < datetime.datetime(2025, 11, 30)
    assert found.night < 0.05 and 0.12 < found.weekend < 0.25 and abs(found.ok - 0.94) < 0.01
    weight = spark.read.parquet(f"{sf001}/model_catalog.parquet").where("model_id = 'orca-s-4'").first().traffic_weight
    assert abs(found.model - weight) < 0.02
    assert log.select([F.count_if(F.col(c).isNull()).alias(c) for c in log.columns]).first() == tuple([0] * len(log.columns))
    order = log.orderBy("request_id").select("request_timestamp").collect()
    assert order == sorted(order)
    assert sampling.generate_traffic(spark, sf001).exceptAll(log).count() == 0
