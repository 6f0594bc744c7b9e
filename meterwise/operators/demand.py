"""Daily demand per model: a fitted level and weekday pattern, with a backtest.

A model's level is a mean of its days in which recent ones weigh more, after
taking the weekday pattern out; the pattern is shared by all models and is drawn
towards even days while there are few requests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BACKTEST_DAYS, FUTURE_DAYS = 14, 30

# Days after which a day counts half for a model's level, and requests of even weekdays mixed into the pattern.
HALF_LIFE = 28
EVEN_REQUESTS = 20


def predict(daily: DataFrame, first: datetime.date, last: datetime.date, days: int) -> DataFrame:
    """Expected requests per model on each of the ``days`` after ``last``, from the days ``first`` to ``last``.

    ``daily`` has request_date, model_key and observed_requests; days without rows count as zero.
    """
    spark = daily.sparkSession
    length = (last - first).days + 1
    recency = F.pow(F.lit(0.5), F.datediff(F.lit(last), F.col("request_date")) / HALF_LIFE)
    calendar = spark.range(length + days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("request_date"))
    calendar = calendar.withColumn("weekday", F.weekday("request_date"))
    known = daily.where(F.col("request_date") <= F.lit(last)).withColumn("weekday", F.weekday("request_date"))

    mean = known.select(F.sum("observed_requests") / length).scalar()
    counted = known.groupBy("weekday").agg(F.sum("observed_requests").alias("n"))
    pattern = (calendar.where(F.col("request_date") <= F.lit(last)).groupBy("weekday").agg(F.count(F.lit(1)).alias("dates"))
               .join(counted, "weekday", "left")
               .select("weekday", ((F.coalesce("n", F.lit(0)) + EVEN_REQUESTS) / (F.col("dates") * mean + EVEN_REQUESTS)).alias("factor")))
    calendar = calendar.join(pattern, "weekday", "left").withColumn("factor", F.coalesce("factor", F.lit(1.0)))

    weight = calendar.where(F.col("request_date") <= F.lit(last)).select(F.sum(recency * F.col("factor"))).scalar()
    levels = known.groupBy("model_key").agg((F.sum(recency * F.col("observed_requests")) / weight).alias("level"))
    ahead = calendar.where(F.col("request_date") > F.lit(last)).select(F.array_agg(F.struct("request_date", "factor"))).scalar()
    return (levels.select("model_key", "level", F.inline(ahead))
            .select("request_date", "model_key", (F.col("level") * F.col("factor")).alias("predicted_requests")))


def demand_forecast(fact: DataFrame, models: DataFrame) -> DataFrame:
    """Predicted requests per day and model: the last two weeks from the days before, then the next 30 days."""
    daily = (fact.groupBy(F.to_date("request_timestamp").alias("request_date"), "model_key")
             .agg(F.count(F.lit(1)).alias("observed_requests")).checkpoint())
    first, last = daily.agg(F.min("request_date"), F.max("request_date")).first()
    columns = ["request_date", "model_id", "is_backtest", "observed_requests", "predicted_requests"]
    if first is None:
        return daily.select("request_date", F.lit("").alias("model_id"), F.lit(True).alias("is_backtest"), "observed_requests",
                            F.lit(0.0).alias("predicted_requests"))
    future = predict(daily, first, last, FUTURE_DAYS).withColumns({"is_backtest": F.lit(False), "observed_requests": F.lit(None).cast("bigint")})
    known_until = last - datetime.timedelta(days=BACKTEST_DAYS)
    found = future
    if known_until >= first:
        tested = predict(daily, first, known_until, BACKTEST_DAYS).join(daily, ["request_date", "model_key"], "left")
        found = found.unionByName(tested.withColumns({"is_backtest": F.lit(True), "observed_requests": F.coalesce("observed_requests", F.lit(0))}))
    return found.join(models.select("model_key", "model_id"), "model_key").select(columns)
