"""Publishing, loading, CSV and JDBC round trips on small tables built here."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.sources import csv_io
from meterwise.sources.loader import load_raw_tables
from meterwise.sources.publish import ContractError, publish, read_published


def _users(spark, rows):
    return spark.createDataFrame(rows, schemas.USERS)


def test_csv_round_trip_keeps_every_value(spark, scratch_dir):
    d = datetime.date(2024, 2, 29)
    rows = [
        ("u1", "Free", " padded name ", "Media", d, "us-east"),
        ("u2", "Pro ", 'quote "inside", comma', None, None, "EU-WEST"),
        ("u3", None, "Café Lines\nbreak", "Retail", d, None),
        ("u3", None, "Café Lines\nbreak", "Retail", d, None),
        ("u4", "Trial", "x" * 230, "Legal", d, "ap-east"),
    ]
    df = _users(spark, rows)
    back = csv_io.csv_round_trip(df, os.path.join(scratch_dir, "users_csv"))
    assert back.count() == 5
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_publish_checks_contract_and_keeps_old_build(spark, scratch_dir):
    root = os.path.join(scratch_dir, "mart")
    good = spark.createDataFrame([(1, "a")], "date_key int, day_of_week string")
    publish(spark, root, {"t": good})
    bad = spark.createDataFrame([("x",)], "date_key string")
    contract = schemas.CALENDAR_DAYS
    with pytest.raises(ContractError):
        publish(spark, root, {"t": bad}, contracts={"t": contract})
    assert read_published(spark, root, "t").collect()[0].day_of_week == "a"
    publish(spark, root, {"t": good.withColumn("day_of_week", F.lit("b"))})
    assert read_published(spark, root, "t").collect()[0].day_of_week == "b"


def test_loader_refuses_dirty_table_and_keeps_previous(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    target = os.path.join(scratch_dir, "raw")
    d = datetime.date(2024, 1, 1)
    _users(spark, [("u1", "Free", "A", "Media", d, "us-east")]).write.parquet(f"{src}/v1/users.parquet")
    first = load_raw_tables(spark, {"users": f"{src}/v1/users.parquet"}, target).collect()[0]
    assert first.published and first.rows_read == 1
    # a repeated key, a null and a 21-character id: refused
    dirty = [("u1", "Free", "A", "Media", d, "us-east"), ("u1", "Pro", "B", None, d, "us-east"),
             ("u" * 21, "Free", "C", "Media", d, "us-east")]
    _users(spark, dirty).write.parquet(f"{src}/v2/users.parquet")
    second = load_raw_tables(spark, {"users": f"{src}/v2/users.parquet"}, target).collect()[0]
    assert not second.published
    assert (second.key_violations, second.null_violations, second.length_violations) == (2, 1, 1)
    kept = read_published(spark, target, "users").collect()
    assert [r.company_name for r in kept] == ["A"]


def test_a_missing_file_leaves_its_table_empty(spark, scratch_dir):
    target = f"{scratch_dir}/raw"
    report = load_raw_tables(spark, {"endpoints": f"{scratch_dir}/none.parquet"}, target).first()
    assert (report.rows_read, report.published) == (0, True)
    assert read_published(spark, target, "endpoints").count() == 0


def test_csv_files_are_kept_short(spark, scratch_dir):
    rows = spark.range(10).coalesce(1)
    csv_io.write_csv(rows, f"{scratch_dir}/short", rows_per_file=3)
    back = csv_io.read_csv(spark, f"{scratch_dir}/short", rows.schema)
    assert len(back.inputFiles()) == 4 and sorted(r.id for r in back.collect()) == list(range(10))
