"""Streaming ingest, star fact, hourly cost, quality monitor and user daily usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterwise import schemas
from meterwise.operators.quality import ACCEPTED_HTTP_STATUS
from meterwise.plans.incremental import FactRefresher
from meterwise.sources.store import RequestStore, day_of, overwrite_partitions
from meterwise.sources.tables import RawTables

# Records count for an event-time hour only if they arrive within six hours
# of the hour's end; a record arriving over an hour after its request is late.
LATENESS_LIMIT = "6 hours"
LATE_ARRIVAL_SECONDS = 3600

HOURLY_STATE = T.StructType([
    *(schemas.API_REQUESTS[name] for name in ["request_id", "ingested_at", "model_id", "cost_usd"]),
    T.StructField("window_start", T.TimestampNTZType())])
# What daily usage is made of; the other columns of a request are not stored for it.
USAGE_STATE = T.StructType([schemas.API_REQUESTS[name] for name in [
    "request_id", "ingested_at", "user_id", "request_timestamp", "tokens_total", "cost_usd"]])
QUALITY_COUNTS = ["n_records", "n_null_cost", "n_unknown_model", "n_bad_status", "n_late"]


def request_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Request records landing as Parquet files, read with the declared schema.

    A micro-batch takes up to 1 GB of files, or ``files_per_trigger`` of them: its
    fixed costs are then paid per amount of data, not per file.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", 1 << 30)
    return (spark.readStream.schema(schemas.API_REQUESTS)
            .option(*limit)
            .option("recursiveFileLookup", True)
            .parquet(landing_dir))


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_request_ingest(stream: DataFrame, table_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Add every micro-batch to the request store at ``table_path``."""
    store = RequestStore(stream.sparkSession, table_path)
    return _run(stream, lambda df, _epoch: store.merge(df), checkpoint, available_now)


def start_star_fact(stream: DataFrame, raw: RawTables, fact_path: str, store_path: str,
                    staging_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the star fact current: each micro-batch rewrites the dates it touches."""
    refresher = FactRefresher(stream.sparkSession, raw, fact_path, store_path, staging_root)
    return _run(stream, lambda df, _epoch: refresher.apply(df), checkpoint, available_now)


def _on_time_versions(df: DataFrame) -> DataFrame:
    w = F.window("request_timestamp", "1 hour")
    framed = df.select("request_id", "ingested_at", "model_id", "cost_usd", w.start.alias("window_start"),
                       w.end.alias("_window_end"))
    on_time = framed.filter(F.col("ingested_at") <= F.col("_window_end") + F.expr(f"INTERVAL {LATENESS_LIMIT}"))
    return on_time.drop("_window_end")


def hourly_state(spark: SparkSession, state_path: str) -> RequestStore:
    return RequestStore(spark, state_path, HOURLY_STATE, "window_start")


def start_hourly_cost(stream: DataFrame, state_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Track the latest on-time record of each request in hourly event-time windows.

    A record is on time if it arrives within the lateness limit after its
    window ends; later records are dropped.  The state keeps one on-time
    version per request, so ``hourly_cost`` over it never double counts.
    """
    store = hourly_state(stream.sparkSession, state_path)
    return _run(stream, lambda df, _epoch: store.merge(_on_time_versions(df)), checkpoint, available_now)


def hourly_cost(state: DataFrame) -> DataFrame:
    """Requests and cost per event-time hour and model from the on-time request state."""
    return state.groupBy("window_start", "model_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum("cost_usd").cast("decimal(22,6)").alias("total_cost_usd"))


def quality_counts(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per arrival hour: records, null costs, unknown models, bad statuses and late arrivals."""
    known = catalog.select("model_id").distinct().withColumn("_known", F.lit(True))
    bad_status = F.col("http_status").isNull() | ~F.col("http_status").isin(*ACCEPTED_HTTP_STATUS)
    late = F.col("ingested_at") > F.col("request_timestamp") + F.expr(f"INTERVAL {LATE_ARRIVAL_SECONDS} SECONDS")
    hour = F.expr("ingested_at - make_dt_interval(0, 0, minute(ingested_at), extract(SECOND FROM ingested_at))")
    return records.join(known, "model_id", "left").groupBy(hour.alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("cost_usd").isNull()).alias("n_null_cost"),
        F.count_if(F.col("_known").isNull()).alias("n_unknown_model"),
        F.count_if(bad_status).alias("n_bad_status"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("n_late"))


def start_quality_monitor(stream: DataFrame, catalog: DataFrame, out_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's counts under its batch id, so a repeated batch replaces its own counts only."""

    def handle(df: DataFrame, epoch: int) -> None:
        quality_counts(df, catalog).write.mode("overwrite").parquet(f"{out_path}/batch={epoch}")

    return _run(stream, handle, checkpoint, available_now)


def read_quality_monitor(spark: SparkSession, out_path: str) -> DataFrame:
    """Counts per arrival hour over all batches, in whatever order records arrived."""
    schema = ", ".join(["arrival_hour timestamp_ntz", *(f"{name} bigint" for name in QUALITY_COUNTS)])
    return (spark.read.schema(schema).parquet(out_path).groupBy("arrival_hour")
            .agg(*[F.sum(name).alias(name) for name in QUALITY_COUNTS]))


def start_user_daily_usage(stream: DataFrame, store_path: str, out_path: str, staging_root: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-user daily usage current: each micro-batch rebuilds the days its requests have or had."""
    spark = stream.sparkSession
    store = RequestStore(spark, store_path, USAGE_STATE)

    def handle(df: DataFrame, _epoch: int) -> None:
        days = store.merge_by_day(df, staging_root)
        if days:
            usage = user_daily_usage(store.read_days(days)).withColumn("day", day_of("usage_date"))
            overwrite_partitions(spark, usage, out_path, "day", days, staging_root)

    return _run(stream, handle, checkpoint, available_now)


def user_daily_usage(requests: DataFrame) -> DataFrame:
    return requests.groupBy("user_id", F.to_date("request_timestamp").alias("usage_date")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum("tokens_total").cast("bigint").alias("tokens_total"),
        F.sum("cost_usd").cast("decimal(22,6)").alias("total_cost_usd"))


def read_user_daily_usage(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select("user_id", "usage_date", "n_requests", "tokens_total",
                                               "total_cost_usd")
