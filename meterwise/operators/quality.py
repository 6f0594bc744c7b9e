"""Data-quality checks.  Each returns its violating rows; no rows means it passes.

Checks that scan one table fuse all of their column tests into a single
aggregation, so a table is read once per check however many columns it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise.functions.keys import date_key
from meterwise.functions.money import line_cost
from meterwise.schemas import STRING_LIMITS

# Allowed values of the categorical columns.
ACCEPTED_HTTP_STATUS = [200, 429, 500, 401]
ACCEPTED_BILLING_TIERS = ["Free", "Starter", "Pro", "Enterprise"]
ACCEPTED_REGIONS = ["us-east", "us-west", "eu-west", "eu-central", "ap-south", "ap-east"]
ACCEPTED_SIZE_BANDS = ["Small", "Medium", "Large"]

# Billed cost may differ from the recomputed catalog price by at most this.
COST_TOLERANCE = "0.000001"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count of every column of every table, one row per column."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        stacked = counts.unpivot([], df.columns, "column_name", "n_nulls")
        frames.append(stacked.select(F.lit(name).alias("table_name"), "column_name",
                                     F.col("n_nulls").cast("bigint").alias("n_nulls"),
                                     (F.col("n_nulls") == 0).alias("passed")))
    return _union(frames)


def check_unique(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values occurring in two or more rows (nulls ignored); tables map to (df, key)."""
    frames = []
    for name, (df, key) in tables.items():
        dup = (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
               .filter(F.col("n_rows") > 1))
        frames.append(dup.select(F.lit(name).alias("table_name"),
                                 F.col(key).cast("string").alias("key_value"), "n_rows"))
    return _union(frames)


def check_accepted_values(columns: list[tuple[str, DataFrame, str, list]]) -> DataFrame:
    """Distinct values outside their allowed list, with row counts; nulls ignored.

    ``columns`` lists (table name, DataFrame, column, allowed values).
    """
    frames = []
    for table, df, col, allowed in columns:
        bad = (df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*allowed))
               .groupBy(col).agg(F.count(F.lit(1)).alias("n_rows")))
        frames.append(bad.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                 F.col(col).cast("string").alias("value"), "n_rows"))
    return _union(frames)


def check_relationships(current: DataFrame, users: DataFrame, catalog: DataFrame,
                        endpoints: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """(request, relationship) pairs whose parent row is missing; null keys ignored.

    The requests are read once: each is marked with the parents it has.
    """
    marked = current.select("request_id", "user_id", "model_id", "endpoint_path", date_key("request_timestamp").alias("date_key"))
    links = [("model", "model_id", catalog), ("endpoint", "endpoint_path", endpoints), ("date", "date_key", calendar_days),
             ("user", "user_id", users)]
    for relationship, key, parent in links:
        marked = marked.join(parent.select(key).distinct().withColumn(f"has_{relationship}", F.lit(True)), key, "left")
    missing = F.array(*[
        F.when(F.col(key).isNotNull() & F.col(f"has_{relationship}").isNull(),
               F.struct(F.lit(relationship).alias("relationship"), F.col(key).cast("string").alias("orphan_value")))
        for relationship, key, _ in links])
    return marked.select("request_id", F.inline(F.filter(missing, lambda m: m.isNotNull())))


def check_contract(spark: SparkSession, schema: T.StructType, contract: T.StructType) -> DataFrame:
    """Missing, extra and mistyped columns of a schema against its contract.

    Names compare case-insensitively and order does not matter.  This looks
    at schema metadata only, never at rows.
    """
    actual = {f.name.lower(): f for f in schema.fields}
    expected = {f.name.lower(): f for f in contract.fields}
    rows = []
    for name, f in expected.items():
        if name not in actual:
            rows.append((f.name, "missing", f.dataType.simpleString(), None))
        elif actual[name].dataType != f.dataType:
            rows.append((f.name, "type", f.dataType.simpleString(), actual[name].dataType.simpleString()))
    for name, f in actual.items():
        if name not in expected:
            rows.append((f.name, "extra", None, f.dataType.simpleString()))
    out_schema = "column_name string, problem string, expected_type string, actual_type string"
    return spark.createDataFrame(rows, out_schema)


def reconcile_cost(fact: DataFrame, models: DataFrame) -> DataFrame:
    """Fact rows whose billed cost is more than the tolerance from the catalog price."""
    priced = fact.join(models.select("model_key", "cost_per_input_token", "cost_per_output_token"), "model_key")
    expected = line_cost(F.col("tokens_input"), F.col("tokens_output"),
                         F.col("cost_per_input_token"), F.col("cost_per_output_token"))
    out = priced.select("request_id", "cost_usd", expected.alias("expected_cost_usd"))
    return out.filter(F.abs(F.col("cost_usd") - F.col("expected_cost_usd")) > F.lit(COST_TOLERANCE).cast("decimal(7,6)"))


def reconcile_marts(star_fact: DataFrame, snowflake_fact: DataFrame) -> DataFrame:
    """One row when the facts differ in row count or in total cost to the cent.

    Both facts are reduced to one row each, then folded into a single row,
    so no join between the facts is needed.
    """
    def totals(df: DataFrame, side: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows"), F.sum("cost_usd").cast("decimal(22,6)").alias("cost")) \
                 .withColumn("side", F.lit(side))

    both = totals(star_fact, "star").unionByName(totals(snowflake_fact, "snowflake"))
    one = both.agg(
        F.max(F.when(F.col("side") == "star", F.col("rows"))).alias("star_rows"),
        F.max(F.when(F.col("side") == "snowflake", F.col("rows"))).alias("snowflake_rows"),
        F.max(F.when(F.col("side") == "star", F.col("cost"))).alias("star_cost"),
        F.max(F.when(F.col("side") == "snowflake", F.col("cost"))).alias("snowflake_cost"))
    cost_differs = F.coalesce(F.round("star_cost", 2) != F.round("snowflake_cost", 2), F.lit(False))
    return one.filter((F.col("star_rows") != F.col("snowflake_rows")) | cost_differs)


# Expected traffic shape: (metric, low, high, strict lower bound).
DISTRIBUTION_BOUNDS = [
    ("latency_p50", 500.0, 800.0, False),
    ("latency_p95_over_p50", 2.0, None, True),
    ("latency_min", 50.0, None, False),
    ("latency_max", None, 30000.0, False),
    ("tokens_input_p99_over_p50", 8.0, None, True),
    ("share_200", 0.925, 0.955, False),
    ("share_429", 0.02, 0.04, False),
    ("share_500", 0.01, 0.03, False),
    ("share_401", 0.0, 0.02, False),
    ("safety_rate", 0.004, 0.012, False),
]


def check_distributions(fact: DataFrame) -> DataFrame:
    """Observed traffic shape against expected ranges, one row per metric."""
    lat = F.col("latency_ms").cast("double")
    tok = F.col("tokens_input").cast("double")
    n = F.count(F.lit(1))
    observed = fact.agg(
        F.percentile(lat, 0.5).alias("latency_p50"),
        F.try_divide(F.percentile(lat, 0.95), F.percentile(lat, 0.5)).alias("latency_p95_over_p50"),
        F.min(lat).alias("latency_min"),
        F.max(lat).alias("latency_max"),
        F.try_divide(F.percentile(tok, 0.99), F.percentile(tok, 0.5)).alias("tokens_input_p99_over_p50"),
        *[F.try_divide(F.count_if(F.col("http_status") == s), n).alias(f"share_{s}") for s in ACCEPTED_HTTP_STATUS],
        F.try_divide(F.count_if(F.col("safety_flag")), F.count("safety_flag")).alias("safety_rate"))
    metrics = [m for m, *_ in DISTRIBUTION_BOUNDS]
    long = observed.select([F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        [], metrics, "metric", "observed")
    bounds_sql = ", ".join(
        f"('{m}', {'NULL' if lo is None else lo}, {'NULL' if hi is None else hi}, {str(strict).lower()})"
        for m, lo, hi, strict in DISTRIBUTION_BOUNDS)
    bounds = fact.sparkSession.sql(
        f"SELECT metric, CAST(low AS DOUBLE) AS low, CAST(high AS DOUBLE) AS high, strict "
        f"FROM VALUES {bounds_sql} AS t(metric, low, high, strict)")
    o, lo, hi = F.col("observed"), F.col("low"), F.col("high")
    low_ok = lo.isNull() | F.when(F.col("strict"), o > lo).otherwise(o >= lo)
    high_ok = hi.isNull() | (o <= hi)
    passed = F.coalesce(o.isNotNull() & low_ok & high_ok, F.lit(False))
    return long.join(F.broadcast(bounds), "metric").select("metric", "observed", "low", "high",
                                                           passed.alias("passed"))


WEIGHT_TOLERANCE = 1e-9


def check_invariants(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Token totals that are not input + output, prices out of order, weights not summing to 1."""
    tokens = (current.filter(F.col("tokens_input").isNotNull() & F.col("tokens_output").isNotNull()
                             & F.col("tokens_total").isNotNull())
              .filter(F.col("tokens_total").cast("bigint")
                      != F.col("tokens_input").cast("bigint") + F.col("tokens_output").cast("bigint"))
              .select(F.lit("tokens_total").alias("rule"), F.col("request_id").alias("subject")))
    ordered = (F.col("cost_per_output_token") > F.col("cost_per_input_token")) & (F.col("cost_per_input_token") > 0)
    prices = catalog.filter(~F.coalesce(ordered, F.lit(False))).select(
        F.lit("price_order").alias("rule"), F.col("model_id").alias("subject"))
    weights = (catalog.agg(F.sum("traffic_weight").alias("w"))
               .filter(F.coalesce(F.abs(F.col("w") - 1.0) > WEIGHT_TOLERANCE, F.lit(True)))
               .select(F.lit("weights_sum").alias("rule"), F.lit("model_catalog").alias("subject")))
    return tokens.unionByName(prices).unionByName(weights)


def constraint_violations(name: str, df: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """Every (row, broken rule) of one raw table: nulls, repeated first-column keys, over-long strings.

    Repeated keys are found by a partial aggregation on the key and joined
    back, so a key held by very many rows never gathers in one window.
    """
    limits = STRING_LIMITS if limits is None else limits
    key = df.columns[0]
    dup_keys = (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).select(key, F.lit(True).alias("_dup")))
    marked = df.join(dup_keys, key, "left")
    string_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in df.columns]
    rules.append(F.when(F.col("_dup"), F.lit("unique")))
    rules += [F.when(F.length(c) > limits[c], F.lit(f"length:{c}")) for c in string_cols if c in limits]
    broken = marked.select(F.col(key).cast("string").alias("row_key"),
                           F.filter(F.array(*rules), lambda r: r.isNotNull()).alias("_rules"))
    return (broken.filter(F.size("_rules") > 0)
            .select(F.lit(name).alias("table_name"), "row_key", F.explode("_rules").alias("rule")))


def constraint_summary(name: str, df: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """Per-table counts of rows read and rows breaking each kind of load constraint."""
    limits = STRING_LIMITS if limits is None else limits
    key = df.columns[0]
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns])).alias("_nulls"),
        F.count_if(reduce(lambda a, b: a | b,
                          [F.coalesce(F.length(c) > limits[c], F.lit(False))
                           for c in df.columns
                           if c in limits and isinstance(df.schema[c].dataType, T.StringType)]
                          or [F.lit(False)])).alias("_long"))
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).cast("bigint").alias("null_violations"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("_rows") > 1), F.col("_rows"))), F.lit(0))
         .cast("bigint").alias("key_violations"),
        F.coalesce(F.sum("_long"), F.lit(0)).cast("bigint").alias("length_violations"))
