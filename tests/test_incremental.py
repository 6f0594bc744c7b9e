"""Incremental merges on small request logs built here (made-up records)."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal as D

import pytest
from pyspark.errors import StreamingQueryException

from meterwise import schemas
from meterwise.operators import deliveries, metrics, quality
from meterwise.plans.incremental import FactRefresher, arrival_batches
from meterwise.plans.marts import StarMart
from meterwise.sources.store import RequestStore
from meterwise.sources.tables import RawTables
from meterwise.streaming import jobs

T0 = datetime.datetime(2025, 9, 2, 10, 0, 0)
DAY = datetime.timedelta(days=1)


def _req(rid, user, ts, ingested, status=200, cost="0.000100", model="orca-s-4"):
    return (rid, user, model, "/v1/chat", ts, D("100.0"), 10, 20, 30, D(cost), status, False, ingested)


def _raw_folder(spark, sf0001, folder, requests):
    for name in ["users", "model_catalog", "endpoints", "calendar_days"]:
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame(requests, schemas.API_REQUESTS).write.parquet(f"{folder}/api_requests.parquet")
    return RawTables(spark, folder)


def test_store_merge_is_idempotent_and_order_free(spark, scratch_dir):
    rows = [_req("r1", "u", T0, T0), _req("r1", "u", T0, T0 + datetime.timedelta(days=1), status=500),
            _req("r2", "u", T0, T0)]
    b1 = spark.createDataFrame(rows[:1], schemas.API_REQUESTS)
    b2 = spark.createDataFrame(rows[1:], schemas.API_REQUESTS)
    a = RequestStore(spark, f"{scratch_dir}/a")
    b = RequestStore(spark, f"{scratch_dir}/b")
    for batch in (b1, b2, b2):
        a.merge(batch)
    for batch in (b2, b1):
        b.merge(batch)
    got_a = {r.request_id: r.http_status for r in a.read().collect()}
    got_b = {r.request_id: r.http_status for r in b.read().collect()}
    assert got_a == got_b == {"r1": 500, "r2": 200}


def test_replay_moving_a_request_to_another_date(spark, sf0001, scratch_dir):
    users = spark.read.parquet(os.path.join(sf0001, "users.parquet")).select("user_id").first().user_id
    later = T0 + datetime.timedelta(days=3)
    first = [_req("r1", users, T0, T0), _req("r2", users, T0, T0), _req("r3", "nobody", T0, T0)]
    # a re-delivery that moves r1 to a later date and one that makes r2 unresolvable
    replay = [_req("r1", users, later, later), _req("r2", users, T0, later, model="ORCA-S-4")]
    raw = _raw_folder(spark, sf0001, f"{scratch_dir}/raw", first + replay)
    refresher = FactRefresher(spark, raw, f"{scratch_dir}/fact", f"{scratch_dir}/req", f"{scratch_dir}/stg")
    refresher.apply(spark.createDataFrame(first, schemas.API_REQUESTS))
    assert sorted(r.request_id for r in refresher.read_fact().collect()) == ["r1", "r2"]
    replay_df = spark.createDataFrame(replay, schemas.API_REQUESTS)
    refresher.apply(replay_df)
    refresher.apply(replay_df)
    fact = refresher.read_fact()
    full = StarMart(raw).fact
    assert fact.exceptAll(full).count() == 0 and full.exceptAll(fact).count() == 0
    assert [(r.request_id, r.date_key) for r in fact.collect()] == [("r1", 20250905)]


def test_store_survives_a_changed_partition_count(spark, scratch_dir):
    store = RequestStore(spark, f"{scratch_dir}/store")
    store.merge(spark.createDataFrame([_req(f"r{i}", "u", T0, T0) for i in range(200)], schemas.API_REQUESTS))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        store.merge(spark.createDataFrame([_req("r5", "u", T0, T0 + DAY, status=500)], schemas.API_REQUESTS))
        compacted = store.compact_into(f"{scratch_dir}/compacted")
        for found in (store.read().collect(), compacted.read().collect()):
            assert len(found) == 200 and {r.request_id: r.http_status for r in found}["r5"] == 500
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_older_delivery_after_a_newer_one_leaves_its_day_empty(spark, scratch_dir):
    store = RequestStore(spark, f"{scratch_dir}/store")
    newer, older = _req("r1", "u", T0 + DAY, T0 + DAY), _req("r1", "u", T0, T0)
    assert store.merge_by_day(spark.createDataFrame([newer], schemas.API_REQUESTS), f"{scratch_dir}/s") == [20250903]
    assert store.merge_by_day(spark.createDataFrame([older], schemas.API_REQUESTS), f"{scratch_dir}/s") == [20250902, 20250903]
    assert store.read_days([20250902]).isEmpty() and store.read_days([20250903]).count() == 1


def test_requests_that_keep_their_day_are_filed_without_a_shuffle_of_whole_rows(spark, scratch_dir):
    store = RequestStore(spark, f"{scratch_dir}/store")
    rows = spark.createDataFrame([_req(f"r{i}", "u", T0 + (i % 20) * DAY, T0 + (i % 20) * DAY) for i in range(200)], schemas.API_REQUESTS)
    days = store.merge_by_day(rows.coalesce(1), f"{scratch_dir}/s")
    files = spark.read.parquet(f"{scratch_dir}/store").inputFiles()
    assert len(days) == len(files) == 20  # one task wrote them all
    assert store.merge_by_day(rows.where("request_id = 'r1'"), f"{scratch_dir}/s") == days[1:2]
    assert store.read_days(days).count() == 200


def test_stream_takes_many_small_files_in_one_batch(spark, scratch_dir):
    rows = spark.createDataFrame([_req(f"r{i}", "u", T0, T0) for i in range(12)], schemas.API_REQUESTS)
    rows.repartition(6).write.parquet(f"{scratch_dir}/landing/many")
    query = jobs.start_request_ingest(jobs.request_stream(spark, f"{scratch_dir}/landing"), f"{scratch_dir}/req", f"{scratch_dir}/checkpoint")
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 0 and RequestStore(spark, f"{scratch_dir}/req").read().count() == 12


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.API_REQUESTS).coalesce(1).write.parquet(f"{folder}/landing/{name}")
    return jobs.request_stream(spark, f"{folder}/landing")


def test_usage_counts_a_moved_request_once_after_a_stop_between_writes(spark, scratch_dir, monkeypatch):
    def start(stream):
        jobs.start_user_daily_usage(stream, f"{scratch_dir}/req", f"{scratch_dir}/usage", f"{scratch_dir}/stg",
                                    f"{scratch_dir}/checkpoint").awaitTermination()

    def stopped(*_):
        raise RuntimeError("stopped before the usage table was written")

    start(_land(spark, scratch_dir, "a", [_req("r1", "u", T0, T0), _req("r2", "u", T0, T0)]))
    moved = _land(spark, scratch_dir, "b", [_req("r1", "u", T0 + DAY, T0 + DAY)])
    with monkeypatch.context() as patch:
        patch.setattr(jobs, "overwrite_partitions", stopped)
        with pytest.raises(StreamingQueryException):
            start(moved)
    start(moved)
    usage = jobs.read_user_daily_usage(spark, f"{scratch_dir}/usage").collect()
    assert {r.usage_date.day: r.n_requests for r in usage} == {2: 1, 3: 1}


def test_usage_stores_only_the_columns_it_is_made_of(spark, scratch_dir):
    stream = _land(spark, scratch_dir, "a", [_req("r1", "u", T0, T0), _req("r1", "u", T0, T0 + DAY, cost="0.000200")])
    jobs.start_user_daily_usage(stream, f"{scratch_dir}/req", f"{scratch_dir}/usage", f"{scratch_dir}/stg",
                                f"{scratch_dir}/checkpoint").awaitTermination()
    assert set(spark.read.parquet(f"{scratch_dir}/req").columns) == {*jobs.USAGE_STATE.names, "filed"}
    assert not {"latency_ms", "endpoint_path", "model_id"} & set(jobs.USAGE_STATE.names)
    found = jobs.read_user_daily_usage(spark, f"{scratch_dir}/usage").collect()
    assert [tuple(r) for r in found] == [("u", T0.date(), 1, 30, D("0.000200"))]


def test_arrival_batches_hold_every_row_once_and_let_the_reader_skip_rows(spark, scratch_dir):
    arrived = [T0 + datetime.timedelta(microseconds=i // 2) for i in range(40)]
    rows = [_req(f"r{i}", "u", T0, at) for i, at in enumerate(arrived)]
    spark.createDataFrame(rows, schemas.API_REQUESTS).write.parquet(f"{scratch_dir}/log")
    batches = arrival_batches(spark.read.schema(schemas.API_REQUESTS).parquet(f"{scratch_dir}/log"), 4)
    found = [sorted(r.ingested_at for r in batch.collect()) for batch in batches]
    assert len(found) == 4 and all(found) and sum(found, []) == arrived
    assert "GreaterThanOrEqual(ingested_at" in batches[1]._jdf.queryExecution().executedPlan().toString()


def test_quality_monitor_counts_records_that_land_newest_first(spark, sf0001, scratch_dir):
    catalog = spark.read.parquet(os.path.join(sf0001, "model_catalog.parquet"))
    for name, days in [("a", 5), ("b", 0), ("c", 5)]:
        rows = [_req(name, "u", T0 + days * DAY, T0 + days * DAY, status=503)]
        jobs.start_quality_monitor(_land(spark, scratch_dir, name, rows), catalog, f"{scratch_dir}/monitor",
                                   f"{scratch_dir}/checkpoint").awaitTermination()
    found = jobs.read_quality_monitor(spark, f"{scratch_dir}/monitor").collect()
    assert {r.arrival_hour: (r.n_records, r.n_bad_status, r.n_late) for r in found} == {T0: (1, 1, 0), T0 + 5 * DAY: (2, 2, 0)}


def test_traffic_statistics_of_an_empty_fact_are_null(spark):
    empty = spark.createDataFrame([], "latency_ms decimal(10,1), tokens_input int, http_status int, safety_flag boolean")
    assert set(metrics.distribution_profile(empty).first()) == {None}
    assert not any(r.passed for r in quality.check_distributions(empty).collect())


def test_versions_of_a_request_differ_by_where_a_null_is_and_hold_no_whole_rows(spark):
    rows = [("r1", 5, None, T0), ("r1", None, 5, T0), ("r1", None, 5, T0), ("r2", 1, 1, T0)]
    log = spark.createDataFrame(rows, "request_id string, tokens_input int, http_status int, ingested_at timestamp_ntz")
    report = deliveries.duplicate_deliveries_report(log)
    assert [(r.request_id, r.n_deliveries, r.n_versions, r.status_changed) for r in report.collect()] == [("r1", 3, 2, True)]
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "struct(" not in plan
