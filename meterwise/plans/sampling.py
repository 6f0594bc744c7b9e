"""Sampling and seeded-column jobs, each of (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.operators import sampling as smp
from meterwise.operators.dimensions import valid_tier_users
from meterwise.operators.requests import current_requests
from meterwise.session import ensure_checkpoint_dir, run_folder
from meterwise.sources.csv_io import csv_round_trip
from meterwise.sources.tables import RawTables

DEFAULT_SEED = 42
SAMPLE_SIZE = 10_000

SEASONALITY_WEIGHT_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ingested_at DESC) AS rn
                 FROM api_requests) WHERE rn = 1
), t AS (
  SELECT request_id, hour(request_timestamp) + minute(request_timestamp) / 60.0 AS t,
         isodow(request_timestamp) >= 6 AS weekend FROM cur
)
SELECT request_id,
       (0.5 + 0.5 * sin(2 * pi() * (t - 6.5) / 24)) * CASE WHEN t >= 2 AND t < 5 THEN 0.15 ELSE 1.0 END
         * CASE WHEN weekend THEN 0.6 ELSE 1.0 END AS weight
FROM t
"""

ORDERED_ROW_IDS_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ingested_at DESC) AS rn
                 FROM api_requests) WHERE rn = 1
), n AS (SELECT request_id, row_number() OVER (ORDER BY request_timestamp, request_id) AS seq FROM cur)
SELECT request_id, seq, 'req_' || printf('%07d', seq)
  AS new_id
FROM n
"""


def seasonality_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic-model weight of every current request's time."""
    return smp.seasonality(current_requests(RawTables(spark, base_dir).api_requests))


def ordered_row_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequential ids of current requests in time order."""
    ensure_checkpoint_dir(spark)
    return smp.ordered_row_ids(current_requests(RawTables(spark, base_dir).api_requests))


def assign_weighted_category(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A reproducible tier label per user, by the tier shares."""
    return smp.assign_weighted_category(RawTables(spark, base_dir).users, "user_id", smp.TIER_SHARES, seed)


def _senders(users: DataFrame) -> DataFrame:
    """Users with a valid tier, weighted by the requests that the tier sends."""
    weights = F.create_map(*[x for t, w in smp.TIER_REQUEST_WEIGHTS for x in (F.lit(t), F.lit(w))])
    return (valid_tier_users(users).groupBy("user_id").agg(F.max(weights[F.col("billing_tier")]).alias("weight"))
            .withColumn("weight_class", F.col("weight")))


def weighted_sample_with_replacement(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A user per synthetic request, drawn with replacement and weighted by tier."""
    ensure_checkpoint_dir(spark)
    raw = RawTables(spark, base_dir)
    n = raw.api_requests.select("request_id").distinct().count()
    return smp.weighted_sample_with_replacement(spark, n, _senders(raw.users), seed)


def generate_traffic(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """A synthetic request log as large as the observed one, written as headered CSV for load tests and demos."""
    ensure_checkpoint_dir(spark)
    raw = RawTables(spark, base_dir)
    n = raw.api_requests.select("request_id").distinct().count()
    first, last = raw.calendar_days.agg(F.min("full_date"), F.max("full_date")).first()
    log = smp.generate_traffic(n, _senders(raw.users), raw.model_catalog, raw.endpoints, first, last, seed)
    return csv_round_trip(log, out_dir or run_folder(spark, "generated_traffic"))


def weighted_sample_without_replacement(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED,
                                        k: int = SAMPLE_SIZE) -> DataFrame:
    """Exactly k distinct requests, more likely the higher their seasonality weight."""
    ensure_checkpoint_dir(spark)
    return smp.weighted_sample_without_replacement(seasonality_weight(spark, base_dir), k, seed)


def seeded_columns(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Synthetic latency and token columns for every request."""
    return smp.seeded_columns(RawTables(spark, base_dir).api_requests, seed)
