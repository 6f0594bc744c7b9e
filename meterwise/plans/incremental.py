"""Keeping the request table and the star fact current from batches of records.

``FactRefresher.apply`` adds a batch to the stored deliveries, which tells every
date its requests have or had, and rebuilds only those dates of the fact from
the deliveries.  A batch that fails part way can be applied again at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.operators import dimensions as dims
from meterwise.operators.facts import FACT_COLUMNS, build_fact
from meterwise.session import run_folder
from meterwise.sources.store import RequestStore, overwrite_partitions
from meterwise.sources.tables import RawTables

REQUEST_COLUMNS = [f.name for f in schemas.API_REQUESTS.fields]

# The merged request table: the latest delivery of every request_id.
UPSERT_REQUESTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ingested_at DESC) AS rn FROM api_requests)
WHERE rn = 1
"""


def arrival_batches(requests: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a request table into ``n_batches`` consecutive ranges of ingested_at.

    The boundaries are approximate quantiles of the arrival time (a few
    scalars); every row falls in exactly one batch.  They are compared with the
    column as it is stored, so a reader can skip what lies outside a batch.
    """
    if n_batches <= 1:
        return [requests]
    arrived = F.col("ingested_at")
    probs = [i / n_batches for i in range(1, n_batches)]
    cuts = requests.select(F.percentile_approx(arrived, probs, 10000).alias("q")).first().q or []
    bounds = [None] + [F.lit(str(cut)).cast("timestamp_ntz") for cut in sorted(set(cuts))] + [None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (arrived >= lo)
        if hi is not None:
            cond = cond & (arrived < hi)
        out.append(requests.filter(cond))
    return out


class FactRefresher:
    """Incremental maintenance of a date-partitioned star fact."""

    def __init__(self, spark: SparkSession, raw: RawTables, fact_path: str, store_path: str, staging_root: str):
        self.spark = spark
        self.fact_path = fact_path
        self.staging_root = staging_root
        self.store = RequestStore(spark, store_path)
        self.user_keys = dims.user_keys(raw.users)
        self.models = dims.dim_models(raw.model_catalog)
        self.endpoints = dims.dim_endpoints(raw.endpoints)
        self.dates = dims.dim_date(raw.calendar_days)

    def read_fact(self) -> DataFrame:
        return self.spark.read.parquet(self.fact_path).select(*FACT_COLUMNS)

    def apply(self, batch: DataFrame) -> None:
        days = self.store.merge_by_day(batch, self.staging_root)
        if days:
            rows = build_fact(self.store.read_days(days), self.user_keys, self.models, self.endpoints, self.dates)
            overwrite_partitions(self.spark, rows.select(*FACT_COLUMNS), self.fact_path, "date_key", days, self.staging_root)


def upsert_requests(spark: SparkSession, base_dir: str, n_batches: int = 3) -> DataFrame:
    """Merge the request log into a table keyed by request_id, batch by batch.

    The batches are merged newest first and the first one twice, which gives
    the same table as merging them once in arrival order.
    """
    work = run_folder(spark, "upsert_requests")
    store = RequestStore(spark, f"{work}/requests")
    batches = arrival_batches(RawTables(spark, base_dir).api_requests, n_batches)
    for b in reversed(batches):
        store.merge(b)
    store.merge(batches[-1])
    return store.read().select(*REQUEST_COLUMNS)


def incremental_fact_refresh(spark: SparkSession, base_dir: str, n_batches: int = 4) -> DataFrame:
    """Apply the request log to the star fact in arrival batches; return the fact.

    The last batch is applied twice to show that a replay changes nothing.
    """
    work = run_folder(spark, "incremental_fact_refresh")
    raw = RawTables(spark, base_dir)
    refresher = FactRefresher(spark, raw, f"{work}/fact", f"{work}/requests", f"{work}/staging")
    batches = arrival_batches(raw.api_requests, n_batches)
    for b in batches:
        refresher.apply(b)
    refresher.apply(batches[-1])
    return refresher.read_fact()
