"""How request records arrive: lateness, repeats and heavy senders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions.keys import date_key
from meterwise.functions.times import ntz_micros

LATE_AFTER_SECONDS = 3600


def late_arrivals_report(requests: DataFrame) -> DataFrame:
    """Per request date: current requests, late first deliveries and the worst delay.

    One aggregation per request_id gives the latest record's timestamp (via
    max_by) and the first arrival; the per-date counts follow.
    """
    per_request = requests.groupBy("request_id").agg(
        F.max_by("request_timestamp", "ingested_at").alias("request_timestamp"),
        F.min("ingested_at").alias("first_ingested_at"))
    micros = ntz_micros("first_ingested_at") - ntz_micros("request_timestamp")
    delay = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    with_delay = per_request.select(date_key("request_timestamp").alias("date_key"), delay.alias("_delay"),
                                    "first_ingested_at", "request_timestamp")
    late = F.col("first_ingested_at") > F.col("request_timestamp") + F.expr(f"INTERVAL {LATE_AFTER_SECONDS} SECONDS")
    return with_delay.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(late).alias("n_late"),
        F.max("_delay").alias("max_delay_seconds"))


def duplicate_deliveries_report(requests: DataFrame) -> DataFrame:
    """Requests delivered two or more times, with copies, versions and status changes.

    Versions are distinct whole rows, nulls comparing equal.  They are told apart
    by a 64-bit hash within their request, so tasks hold no whole rows.
    """
    version = F.xxhash64(*requests.columns, *[F.col(name).isNull() for name in requests.columns])
    status = F.coalesce(F.col("http_status").cast("int"), F.lit(-1 << 20))
    per_request = requests.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count_distinct(version).alias("n_versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        (F.min(status) != F.max(status)).alias("status_changed"))
    return per_request.filter(F.col("n_deliveries") > 1)


def heavy_hitter_users(current: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users sending at least ``min_share`` of current requests, with their share.

    Counts per user are combined inside each task before the shuffle, so the
    shuffle carries at most one row per user and task.  The counts are kept in
    the checkpoint folder, so the requests are read once.  Shares are exact.
    """
    per_user = current.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    total = per_user.select(F.sum("_n")).scalar()
    share = F.col("_n") / total
    return per_user.filter(share >= F.lit(min_share)).select("user_id", share.alias("share_estimate"))
