"""The request fact: current requests with surrogate keys.

The joins are filters as well as lookups: a request whose user, model,
endpoint or date has no dimension row is left out, as the marts define it
(``unmatched_requests`` lists those).  The model, endpoint and date
dimensions are fixed-size lookups and are joined first so the fact shrinks
before the user join.  Spark broadcasts a side only when its measured size is
under the broadcast threshold; otherwise the user join is a shuffle join
whose hot user partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.functions.keys import date_key

FACT_COLUMNS = [f.name for f in schemas.FACT.fields]


def build_fact(current: DataFrame, user_dim: DataFrame, models: DataFrame,
               endpoints: DataFrame, dates: DataFrame) -> DataFrame:
    """Join current requests to the dimensions and keep the 13 fact columns.

    ``user_dim`` must be unique on user_id and carry ``user_key``; the other
    dimensions must be unique on their natural keys.
    """
    with_date = current.withColumn("date_key", date_key("request_timestamp"))
    resolved = (with_date
                .join(models.select("model_id", "model_key"), "model_id")
                .join(endpoints.select("endpoint_path", "endpoint_key"), "endpoint_path")
                .join(dates.select("date_key"), "date_key")
                .join(user_dim.select("user_id", "user_key"), "user_id"))
    return resolved.select(*FACT_COLUMNS)


def unresolved_requests(current: DataFrame, user_ids: DataFrame, model_ids: DataFrame,
                        endpoint_paths: DataFrame, date_keys: DataFrame) -> DataFrame:
    """Current requests the fact drops, with one flag per missing parent.

    Each parent is matched by a left outer join against its distinct keys, so
    a null key never matches and counts as missing.
    """
    r = current.withColumn("_date_key", date_key("request_timestamp"))
    r = r.join(model_ids.select(F.col("model_id"), F.lit(True).alias("_has_model")), "model_id", "left")
    r = r.join(endpoint_paths.select(F.col("endpoint_path"), F.lit(True).alias("_has_endpoint")),
               "endpoint_path", "left")
    r = r.join(date_keys.select(F.col("date_key").alias("_date_key"), F.lit(True).alias("_has_date")),
               "_date_key", "left")
    r = r.join(user_ids.select(F.col("user_id"), F.lit(True).alias("_has_user")), "user_id", "left")
    out = r.select(
        "request_id",
        F.col("_has_user").isNull().alias("missing_user"),
        F.col("_has_model").isNull().alias("missing_model"),
        F.col("_has_endpoint").isNull().alias("missing_endpoint"),
        F.col("_has_date").isNull().alias("missing_date"),
        "cost_usd")
    return out.filter(F.col("missing_user") | F.col("missing_model")
                      | F.col("missing_endpoint") | F.col("missing_date"))
