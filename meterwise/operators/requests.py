"""Request-level operators: the current version of each delivered request."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: the delivery with the greatest ``ingested_at``.

    Deliveries with equal request_id and ingested_at are identical, so ties
    do not matter.  The row_number = 1 filter lets Spark insert a partial
    per-partition group limit before the shuffle, so repeated deliveries of
    one request (however many) are collapsed map-side and the shuffle moves
    at most one row per request and input split.
    """
    w = Window.partitionBy("request_id").orderBy(F.col("ingested_at").desc())
    return (requests.withColumn("_delivery_rank", F.row_number().over(w))
            .filter(F.col("_delivery_rank") == 1)
            .drop("_delivery_rank"))


def first_deliveries(requests: DataFrame) -> DataFrame:
    """One row per request_id with its first and last arrival times and copy count."""
    return requests.groupBy("request_id").agg(
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count(F.lit(1)).alias("n_deliveries"),
    )
