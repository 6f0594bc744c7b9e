"""Publishing tables so readers never see a half-written build.

A build writes every table to a fresh version folder, then appends one
manifest file naming all of them.  Spark's file committer makes that file
appear whole, so readers, who take the newest manifest entry per table, see
either the previous build or the complete new one.  Old versions are left in
place for readers still using them.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise.operators.quality import check_contract

MANIFEST_SCHEMA = T.StructType([
    T.StructField("build_id", T.StringType()),
    T.StructField("published_at", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("partition_by", T.StringType()),
])


class ContractError(ValueError):
    """A table's columns or types differ from its declared contract."""


def require_contract(spark: SparkSession, name: str, df: DataFrame, contract: T.StructType) -> None:
    """Raise unless ``df`` has exactly the contract's columns and types (metadata only)."""
    problems = check_contract(spark, df.schema, contract).collect()
    if problems:
        raise ContractError(f"{name}: " + "; ".join(f"{p.column_name} {p.problem}" for p in problems))


def new_build_id() -> str:
    return datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class Build:
    """Tables written under a build id but not yet current."""

    def __init__(self, root: str, build_id: str, entries: list[tuple]):
        self.root, self.build_id, self.entries = root, build_id, entries

    def paths(self) -> dict[str, str]:
        return {e[2]: e[3] for e in self.entries}


def stage_build(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                partition_by: dict[str, str] | None = None,
                contracts: dict[str, T.StructType] | None = None) -> Build:
    """Check contracts, then write every table to a fresh version folder.

    Nothing becomes visible to readers until ``commit_build``.
    """
    partition_by = partition_by or {}
    for name, df in tables.items():
        if contracts and name in contracts:
            require_contract(spark, name, df, contracts[name])
    build_id = new_build_id()
    entries = []
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}/{build_id}"
        writer = df.write.mode("errorifexists")
        part = partition_by.get(name)
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(path)
        entries.append((build_id, datetime.datetime.now(datetime.timezone.utc).isoformat(), name, path, part))
    return Build(root, build_id, entries)


def commit_build(spark: SparkSession, build: Build) -> str:
    """Make a staged build current by appending its manifest file in one write."""
    (spark.createDataFrame(build.entries, MANIFEST_SCHEMA).coalesce(1)
     .write.mode("append").json(f"{build.root.rstrip('/')}/_manifest"))
    return build.build_id


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame],
            partition_by: dict[str, str] | None = None,
            contracts: dict[str, T.StructType] | None = None) -> str:
    """Write all ``tables`` as one build under ``root`` and make it current atomically.

    Contracts are checked before anything is written, so a failed check
    leaves the previous build current.
    """
    return commit_build(spark, stage_build(spark, root, tables, partition_by, contracts))


def current_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """Table name -> folder of its newest published version (a few rows, read on the driver); empty before any build."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).json(f"{root.rstrip('/')}/_manifest")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    latest = manifest.groupBy("table_name").agg(F.max_by("path", "build_id").alias("path"))
    return {r.table_name: r.path for r in latest.collect()}


def read_snapshot(spark: SparkSession, root: str, contracts: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """All published tables as of one moment, in contract column order.

    The manifest is read once, so tables that were published together are
    always seen together, whatever is published while they are in use.
    """
    return {name: _in_contract_order(spark.read.parquet(path), contracts[name])
            for name, path in current_paths(spark, root).items() if name in contracts}


def _in_contract_order(df: DataFrame, contract: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in contract.fields])


def read_published(spark: SparkSession, root: str, name: str,
                   contract: T.StructType | None = None) -> DataFrame:
    """Read the current version of a published table, in contract column order."""
    df = spark.read.parquet(current_paths(spark, root)[name])
    return df if contract is None else _in_contract_order(df, contract)
