"""Append-only request deliveries, and replacing the partitions derived from them.

Deliveries are only ever added, and readers pick the latest one of each request.
A write that stops half way therefore loses nothing: applying its batch again
completes it, and the copies it leaves behind have no effect.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise import schemas
from meterwise.functions.keys import date_key
from meterwise.operators.requests import current_requests


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Unable to infer schema" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


def overwrite_partitions(spark: SparkSession, rows: DataFrame, path: str, part_col: str,
                         touched: list, staging_root: str) -> None:
    """Replace partitions ``touched`` of the table at ``path`` with ``rows``, which must not read that table."""
    stage = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(stage)
    staged = spark.read.schema(rows.schema).parquet(stage)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part_col).parquet(path))
    present = {r[0] for r in staged.select(part_col).distinct().collect()}
    emptied = (spark.read.schema(rows.schema).parquet(path)
               .where(F.col(part_col).isin([day for day in touched if day not in present])).select(part_col).distinct())
    nothing = spark.createDataFrame([], T.StructType([f for f in rows.schema.fields if f.name != part_col]))
    for row in emptied.collect():
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{part_col}={row[0]}")


def day_of(event_time: str) -> Column:
    """Integer ``yyyymmdd`` of the column ``event_time``, 0 if it is null."""
    return F.coalesce(date_key(event_time), F.lit(0))


class RequestStore:
    """Deliveries of requests, filed by day; ``read`` gives the latest one of each request.

    Batches may be merged in any order and more than once.  Tables kept per
    day are fed through ``merge_by_day``, which also files a request's latest
    delivery under every day the request has had, so one day's files tell which
    requests belong to it.  A store is fed by one of the two methods only.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType = schemas.API_REQUESTS,
                 event_time: str = "request_timestamp"):
        self.spark, self.path, self.schema, self.event_time = spark, path, schema, event_time

    def _deliveries(self) -> DataFrame:
        filed = T.StructType([*self.schema.fields, T.StructField("filed", T.IntegerType())])
        if not table_exists(self.spark, self.path):
            return self.spark.createDataFrame([], filed)
        return self.spark.read.schema(filed).parquet(self.path)

    def read(self) -> DataFrame:
        return current_requests(self._deliveries().drop("filed"))

    def read_days(self, days: list[int]) -> DataFrame:
        """Latest deliveries of the requests made on ``days``, from the files of those days."""
        return (current_requests(self._deliveries().where(F.col("filed").isin(days)).drop("filed"))
                .where(day_of(self.event_time).isin(days)))

    def merge(self, batch: DataFrame) -> None:
        """Add a batch; stored rows are neither read nor rewritten."""
        filed = batch.select(self.schema.names).withColumn("filed", day_of(self.event_time))
        filed.write.mode("append").partitionBy("filed").parquet(self.path)

    def merge_by_day(self, batch: DataFrame, staging_root: str) -> list[int]:
        """Add a batch and return every day that its requests have, or had before."""
        incoming = batch.select(self.schema.names).withColumn("filed", day_of(self.event_time))
        stored = self._deliveries()
        stage = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"

        # Few requests ever change their day.  They are found by hashes alone, so whole rows stay where they are.
        hashed = F.xxhash64("request_id").alias("hashed")
        several_days = (stored.select(hashed, "filed", F.lit(False).alias("new"))
                        .unionByName(incoming.select(hashed, "filed", F.lit(True).alias("new")))
                        .groupBy("hashed").agg(F.min("filed").alias("least"), F.max("filed").alias("most"), F.max("new").alias("new"))
                        .where("new AND least < most").select("hashed"))
        several_days.write.parquet(f"{stage}/requests")
        requests = self.spark.read.schema(several_days.schema).parquet(f"{stage}/requests")

        of_request = Window.partitionBy("request_id")
        moved = (stored.unionByName(incoming).join(requests, F.xxhash64("request_id") == F.col("hashed"), "left_semi")
                 .withColumn("days", F.collect_set("filed").over(of_request))
                 .withColumn("rank", F.row_number().over(of_request.orderBy(F.col("ingested_at").desc())))
                 .where("rank = 1").select(*self.schema.names, F.explode("days").alias("filed")))
        moved.write.parquet(f"{stage}/moved")
        added = incoming.unionByName(self.spark.read.schema(moved.schema).parquet(f"{stage}/moved"))
        added.write.mode("append").partitionBy("filed").parquet(self.path)
        return sorted(row.filed for row in added.select("filed").distinct().collect())

    def compact_into(self, path: str) -> RequestStore:
        """A new store at ``path`` with one delivery of each request; this one stays as it is."""
        compacted = RequestStore(self.spark, path, self.schema, self.event_time)
        compacted.merge(self.read())
        return compacted
