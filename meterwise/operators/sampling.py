"""Reproducible weighted draws, seeded columns and global numbering.

Every random number is a hash of (seed, stream tag, row key) (see
``functions.random``), so results depend only on the seed and the data
values, never on partitioning.  Nothing here runs a window over a whole
table in one task: global positions come from a range-partitioned sort plus
per-partition offsets.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.functions import random as rnd
from meterwise.functions.money import line_cost, round_money
from meterwise.functions.seasonality import seasonality_weight

# Billing-tier labels and their shares of users.
TIER_SHARES = [("Free", 0.50), ("Starter", 0.30), ("Pro", 0.15), ("Enterprise", 0.05)]
# Requests drawn per user, relative, by billing tier.
TIER_REQUEST_WEIGHTS = [("Free", 1), ("Starter", 3), ("Pro", 8), ("Enterprise", 20)]

# Synthetic column distributions: latency log-normal(6.5, 0.8) ms in
# 50..30,000 with one decimal; input tokens 50 * u^(-1/1.5) in 10..100,000;
# output tokens 0.6 * input + log-normal(4.0, 0.8) in 1..50,000.
LATENCY_LOG_MEAN, LATENCY_LOG_SD, LATENCY_RANGE = 6.5, 0.8, (50.0, 30000.0)
INPUT_SCALE, INPUT_SHAPE, INPUT_RANGE = 50.0, 1.5, (10, 100000)
OUTPUT_RATIO, OUTPUT_LOG_MEAN, OUTPUT_LOG_SD, OUTPUT_RANGE = 0.6, 4.0, 0.8, (1, 50000)

# Shares of the HTTP statuses and of flagged requests in synthetic traffic.
STATUS_SHARES = [("200", 0.94), ("429", 0.03), ("500", 0.02), ("401", 0.01)]
SAFETY_SHARE = 0.008

# Steps of equal weight that synthetic times are drawn from, at most.
TIME_STEPS = 4096

_POS_BITS = 33

# Steps that a range of values is counted in, and rows that may be sorted in one place.
STEPS, SORTED_ROWS = 1024, 100_000


def global_row_number(df: DataFrame, order: list, name: str = "seq") -> DataFrame:
    """Number rows 1..n in ``order`` without gathering them in one partition.

    The rows are range-partitioned and sorted, tagged with their partition and
    position, and checkpointed to the shared checkpoint folder so the tags
    are fixed; each partition's start offset comes from the per-partition
    counts (one row per partition).
    """
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_mid"), _POS_BITS)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg((F.max(pos) + 1).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return (tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + pos + 1).cast("bigint"))
            .drop("_mid", "_part", "_offset"))


def seasonality(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", seasonality_weight("request_timestamp").alias("weight"))


def ordered_row_ids(requests: DataFrame, prefix: str = "req_", digits: int = 7) -> DataFrame:
    """Sequence numbers by request time (ties by request_id) and formatted ids."""
    numbered = global_row_number(requests.select("request_id", "request_timestamp"),
                                 [F.col("request_timestamp").asc(), F.col("request_id").asc()])
    return numbered.select("request_id", "seq",
                           F.format_string(f"{prefix}%0{digits}d", F.col("seq")).alias("new_id"))


def weighted_label(u: F.Column, labels: list[tuple[str, float]]) -> F.Column:
    """The label whose cumulative-weight interval holds u in [0, 1)."""
    total = float(sum(w for _, w in labels))
    expr, acc = None, 0.0
    for label, weight in labels[:-1]:
        acc += weight / total
        expr = F.when(u < acc, label) if expr is None else expr.when(u < acc, label)
    last = labels[-1][0]
    return F.lit(last) if expr is None else expr.otherwise(last)


def assign_weighted_category(df: DataFrame, key: str, labels: list[tuple[str, float]], seed: int,
                             tag: str = "category") -> DataFrame:
    """One label per distinct key, drawn by fixed weights."""
    keys = df.select(key).distinct()
    return keys.select(key, weighted_label(rnd.uniform(seed, tag, key), labels).alias("label"))


def weighted_sample_with_replacement(spark, n: int, candidates: DataFrame, seed: int,
                                     key: str = "user_id") -> DataFrame:
    """``n`` independent draws from ``candidates`` (key, weight_class, weight).

    A draw first picks a weight class with probability proportional to the
    class's total weight, then a candidate uniformly within the class, so
    each candidate is drawn with probability weight / total weight.  The
    second step is an equi-join on (class, global index), so no draw is
    matched against more than one candidate.
    """
    indexed = global_row_number(candidates.select(key, "weight_class", "weight"),
                                [F.col("weight_class").asc(), F.col(key).asc()], "_g")
    # One row per weight class (a handful): read on the driver to build the
    # class thresholds as plain expressions.
    classes = (indexed.groupBy("weight_class")
               .agg(F.min("_g").alias("start"), F.count(F.lit(1)).alias("members"), F.max("weight").alias("weight"))
               .orderBy("weight_class").collect())
    total = float(sum(c.weight * c.members for c in classes))
    samples = spark.range(1, n + 1).withColumnRenamed("id", "sample_id")
    if not classes or n == 0:
        return samples.select("sample_id", F.lit(None).cast("string").alias(key)).limit(0)
    u1 = rnd.uniform(seed, "class", "sample_id")
    u2 = rnd.uniform(seed, "member", "sample_id")
    chosen_start, chosen_count, chosen_class, acc = None, None, None, 0.0
    for c in classes[:-1]:
        acc += c.weight * c.members / total
        cond = u1 < F.lit(acc)
        chosen_start = F.when(cond, F.lit(c.start)) if chosen_start is None else chosen_start.when(cond, F.lit(c.start))
        chosen_count = F.when(cond, F.lit(c.members)) if chosen_count is None else chosen_count.when(cond, F.lit(c.members))
        chosen_class = (F.when(cond, F.lit(c.weight_class)) if chosen_class is None
                        else chosen_class.when(cond, F.lit(c.weight_class)))
    last = classes[-1]
    chosen_start = F.lit(last.start) if chosen_start is None else chosen_start.otherwise(F.lit(last.start))
    chosen_count = F.lit(last.members) if chosen_count is None else chosen_count.otherwise(F.lit(last.members))
    chosen_class = (F.lit(last.weight_class) if chosen_class is None
                    else chosen_class.otherwise(F.lit(last.weight_class)))
    picked = samples.select("sample_id", chosen_class.alias("weight_class"),
                            (chosen_start + F.floor(u2 * chosen_count)).cast("bigint").alias("_g"))
    return picked.join(indexed.select("weight_class", "_g", key), ["weight_class", "_g"]).select("sample_id", key)


def smallest_rows(rows: DataFrame, k: int, value: str, key: str) -> DataFrame:
    """The ``k`` rows of smallest ``value`` (a finite double; ties by ``key``), or all if there are fewer.

    The range that holds the k-th value is narrowed by counting rows in equal
    steps, until few rows are left in it.  Only those are sorted; all rows
    below them are taken as they are, so no task gathers ``k`` rows.
    """
    n, low, high = rows.agg(F.count(F.lit(1)), F.min(value), F.max(value)).first()
    if n <= k:
        return rows
    below = 0  # rows under ``low``, all of them among the smallest
    while n > SORTED_ROWS and low < high:
        width = (high - low) / STEPS
        if low + width == low:
            break
        inside = rows.where(F.col(value).between(low, high))
        step = F.least(F.floor((F.col(value) - low) / width), F.lit(STEPS - 1))
        counts = inside.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for found in counts.orderBy("step").collect():  # at most STEPS rows
            if below + found.n >= k:
                break
            below += found.n
        n, low, high = found.n, found.low, found.high
    rest = rows.where(F.col(value).between(low, high)).orderBy(value, key).limit(k - below)
    return rows.where(F.col(value) < low).unionByName(rest)


def weighted_sample_without_replacement(population: DataFrame, k: int, seed: int,
                                        key: str = "request_id", weight: str = "weight") -> DataFrame:
    """Exactly min(k, n) distinct rows by successive weighted draws (Efraimidis-Spirakis).

    Each row gets the value -ln(u) / w and the k smallest win.  The values are
    computed once and kept in the checkpoint folder.
    """
    drawn = (population.filter(F.col(weight) > 0)
             .select(key, weight, (-F.log(rnd.uniform(seed, "without", key)) / F.col(weight)).alias("_draw")).checkpoint())
    return smallest_rows(drawn, k, "_draw", key).select(key, weight)


def with_seeded_columns(rows: DataFrame, seed: int, key: str) -> DataFrame:
    """Add latency and token columns with the traffic model's distributions, drawn by ``key``."""
    lat = rnd.lognormal(seed, "latency", LATENCY_LOG_MEAN, LATENCY_LOG_SD, key)
    lat = F.bround(F.least(F.greatest(lat, F.lit(LATENCY_RANGE[0])), F.lit(LATENCY_RANGE[1])), 1)
    tin = F.bround(rnd.pareto_scaled(seed, "tokens_input", INPUT_SCALE, INPUT_SHAPE, key))
    tin = F.least(F.greatest(tin, F.lit(INPUT_RANGE[0])), F.lit(INPUT_RANGE[1])).cast("int")
    tout = F.bround(F.lit(OUTPUT_RATIO) * F.col("tokens_input")
                    + rnd.lognormal(seed, "tokens_output", OUTPUT_LOG_MEAN, OUTPUT_LOG_SD, key))
    tout = F.least(F.greatest(tout, F.lit(OUTPUT_RANGE[0])), F.lit(OUTPUT_RANGE[1])).cast("int")
    return (rows.withColumns({"latency_ms": lat.cast("decimal(10,1)"), "tokens_input": tin})
            .withColumn("tokens_output", tout))


def seeded_columns(requests: DataFrame, seed: int, key: str = "request_id") -> DataFrame:
    """Synthetic latency and token columns for every distinct key."""
    return with_seeded_columns(requests.select(key).distinct(), seed, key)


def seasonal_time(spark: SparkSession, first: datetime.date, last: datetime.date, u: F.Column) -> F.Column:
    """The time from ``first`` up to ``last`` below which a share ``u`` of the seasonality weight lies.

    The days are cut into steps of equal weight, about 48 a day up to a fixed
    number; their edges, in minutes, are read on the driver.
    """
    minutes = (last - first).days * 1440
    steps = min(TIME_STEPS, minutes // 30)
    start = F.lit(datetime.datetime.combine(first, datetime.time())).cast("timestamp_ntz")
    weighted = spark.range(minutes).select("id", seasonality_weight(start + F.make_dt_interval(mins=F.col("id"))).alias("weight"))
    until = F.sum("weight").over(Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("weight").over(Window.partitionBy())
    step = F.floor(F.coalesce(until, F.lit(0.0)) / total * steps)
    found = weighted.select("id", step.alias("step")).groupBy("step").agg(F.min("id").alias("edge")).orderBy("step").collect()
    edges = [row.edge for row in found]
    table = F.split(F.lit(",".join(map(str, [*edges[:steps], minutes]))), ",").cast("array<bigint>")
    place = u * steps
    low, high = table[F.floor(place).cast("int")], table[F.floor(place).cast("int") + 1]
    seconds = (low + (place - F.floor(place)) * (high - low)) * 60
    return start + F.make_dt_interval(secs=F.floor(seconds * 1000) / F.lit(1000))


def generate_traffic(n: int, candidates: DataFrame, catalog: DataFrame, endpoints: DataFrame,
                     first: datetime.date, last: datetime.date, seed: int) -> DataFrame:
    """``n`` synthetic requests with the users, times, sizes, prices and failures of the traffic model.

    Users come from ``candidates`` as in ``weighted_sample_with_replacement``;
    the other columns are drawn by request, so a seed gives the same log however it is laid out.
    """
    spark = catalog.sparkSession
    sent = weighted_sample_with_replacement(spark, n, candidates, seed)
    timed = sent.withColumn("request_timestamp", seasonal_time(spark, first, last, rnd.uniform(seed, "time", "sample_id")))
    numbered = global_row_number(timed, [F.col("request_timestamp").asc(), F.col("sample_id").asc()])
    # The catalog and the endpoints are short lists kept by hand.
    models = [(r.model_id, r.traffic_weight) for r in catalog.orderBy("model_id").collect() if r.traffic_weight > 0]
    paths = [(r.endpoint_path, 1.0) for r in endpoints.orderBy("endpoint_path").collect()]
    drawn = with_seeded_columns(numbered.select(
        F.format_string("req_%07d", "seq").alias("request_id"), "user_id", "request_timestamp",
        weighted_label(rnd.uniform(seed, "model", "seq"), models).alias("model_id"),
        weighted_label(rnd.uniform(seed, "endpoint", "seq"), paths).alias("endpoint_path"),
        weighted_label(rnd.uniform(seed, "status", "seq"), STATUS_SHARES).cast("smallint").alias("http_status"),
        (rnd.uniform(seed, "safety", "seq") < SAFETY_SHARE).alias("safety_flag")), seed, "request_id")
    prices = catalog.select("model_id", "cost_per_input_token", "cost_per_output_token")
    cost = line_cost(F.col("tokens_input"), F.col("tokens_output"), F.col("cost_per_input_token"), F.col("cost_per_output_token"))
    return (drawn.join(prices, "model_id")
            .withColumns({"tokens_total": F.col("tokens_input") + F.col("tokens_output"), "cost_usd": round_money(cost)})
            .select(*[f.name for f in schemas.REQUEST_CONTRACT.fields]))
