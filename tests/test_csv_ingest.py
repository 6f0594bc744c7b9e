"""CSV loads: exact values, and files that must fail as a whole."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from meterwise.sources.csv_ingest import ingest_csv, loaded_table

ORDERS = {"name": T.StringType(), "n": T.IntegerType(), "price": T.DecimalType(6, 2), "paid": T.BooleanType(), "day": T.DateType(),
          "at": T.TimestampNTZType(), "share": T.DoubleType()}
CONTRACTS = {"orders": T.StructType([T.StructField(*field) for field in ORDERS.items()]),
             "other": T.StructType([T.StructField("x", T.ShortType())])}
HEADER = "name,n,price,paid,day,at,share\n"
GOOD = '"a ""quoted"", name\nin two lines", 7,1.50,true,2025-09-01,2025-09-01T10:00:00.123456,0.1\n  é ,,,,,,\n'


@pytest.fixture()
def load(spark, scratch_dir):
    def run(text: str | None, other: str = "x\n1\n") -> tuple:
        for name, content in (("orders", text), ("other", other)):
            path = os.path.join(scratch_dir, f"{name}{len(os.listdir(scratch_dir))}.csv")
            if content is not None:
                with open(path, "w", encoding="utf-8", newline="") as file:
                    file.write(content)
            files[name] = path
        report = {r.table_name: r for r in ingest_csv(spark, files, f"{scratch_dir}/tables", CONTRACTS).collect()}
        return report, loaded_table(spark, f"{scratch_dir}/tables", "orders", CONTRACTS).collect()

    files = {}
    return run


def test_values_keep_type_precision_and_line_breaks(load):
    report, rows = load(HEADER + GOOD)
    assert {tuple(r) for r in rows} == {
        ('a "quoted", name\nin two lines', 7, Decimal("1.50"), True, datetime.date(2025, 9, 1),
         datetime.datetime(2025, 9, 1, 10, 0, 0, 123456), 0.1), ("  é ", *[None] * 6)}
    assert (report["orders"].rows_read, report["orders"].loaded, report["orders"].problem) == (2, True, None)
    assert load(HEADER + GOOD)[1] == rows  # not doubled


@pytest.mark.parametrize("bad", ["b,x,,,,,", "b,1.5,,,,,", "b,3000000000,,,,,", "b,,1.505,,,,", "b,,10000,,,,", "b,,,maybe,,,",
                                 "b,,,,2025,,", "b,,,,2025-02-30,,", "b,,,,,2025-09-01,", "b,,,,,,much", "b,1", "b,,,,,,,extra"])
def test_one_malformed_value_keeps_the_previous_table(load, bad):
    before = load(HEADER + GOOD)[1]
    report, rows = load(HEADER + GOOD + bad + "\n", other="x\n2\n")
    assert rows == before and len(rows) == 2
    assert not report["orders"].loaded and report["orders"].problem and report["other"].loaded


def test_missing_columns_and_files(load):
    report, rows = load("name,n\na,1\n")
    assert not report["orders"].loaded and rows == []
    assert not load("name,n\n")[0]["orders"].loaded
    assert len(load(HEADER + GOOD)[1]) == 2
    report, rows = load(None)
    assert (report["orders"].loaded, report["orders"].problem, rows) == (True, "no file", [])
    assert load(HEADER)[0]["orders"].rows_read == 0
