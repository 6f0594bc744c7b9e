"""Calibrating forecast scenarios from observed traffic.

Every segment (an industry, a tier, or the whole fact when no segment is
given) is calibrated in the same job.  The fact is first reduced to one row
per (user, day, model) with partial sums; segment attributes are joined to
that reduced table, and all statistics come from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.keys import surrogate_key
from meterwise.functions.rounding import snap_to_grid

# Calibrated scenario bounds: requests per user per day 1..100 in steps of 1,
# token means 50..10,000 in steps of 50.
REQUESTS_PER_DAY_RANGE = (1, 100, 1)
TOKENS_RANGE = (50, 10000, 50)


def traffic_partials(fact: DataFrame) -> DataFrame:
    """One row per (user, day, model) with request count and token sums."""
    return fact.groupBy("user_key", "date_key", "model_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("tokens_input").alias("_in_sum"), F.count("tokens_input").alias("_in_n"),
        F.sum("tokens_output").alias("_out_sum"), F.count("tokens_output").alias("_out_n"), F.sum("cost_usd").alias("_cost"))


def mix_percent(counts: DataFrame, segment: list[str]) -> DataFrame:
    """Integer shares summing to 100 per segment, by largest remainder.

    ``counts`` has the segment columns, model_id and n_requests.  Each share
    is floor(100 * n / total); the models with the largest remainders get one
    more point until the segment sums to 100, ties by model_id ascending.  The
    windows span one segment's models only.
    """
    w = Window.partitionBy(*segment)
    total = F.sum("n_requests").over(w)
    with_floor = counts.select(*segment, "model_id", "n_requests",
                               (F.col("n_requests") * 100).alias("_scaled"), total.alias("_total"))
    with_floor = with_floor.select(*segment, "model_id", "n_requests",
                                   F.expr("_scaled div _total").alias("_floor"),
                                   (F.col("_scaled") % F.col("_total")).alias("_rem"))
    short = F.lit(100) - F.sum("_floor").over(w)
    order = Window.partitionBy(*segment).orderBy(F.col("_rem").desc(), F.col("model_id").asc())
    bonus = F.when(F.row_number().over(order) <= short, 1).otherwise(0)
    return with_floor.select(*segment, "model_id", "n_requests",
                             (F.col("_floor") + bonus).cast("int").alias("pct"))


def model_mix_percent(fact: DataFrame, models: DataFrame, segment_of_user: DataFrame | None = None,
                      segment: list[str] | None = None) -> DataFrame:
    """Observed share per active model, as integer percentages summing to 100."""
    seg = list(segment or [])
    per_model = fact.groupBy("user_key", "model_key").agg(F.count(F.lit(1)).alias("_n")) if seg else \
        fact.groupBy("model_key").agg(F.count(F.lit(1)).alias("_n"))
    if seg:
        per_model = per_model.join(segment_of_user.select("user_key", *seg), "user_key")
    active = models.filter(F.col("is_active")).select("model_key", "model_id")
    counts = (per_model.join(active, "model_key")
              .groupBy(*seg, "model_id").agg(F.sum("_n").cast("bigint").alias("n_requests")))
    return mix_percent(counts, seg)


def largest_remainder(counts: F.Column) -> F.Column:
    """Integer shares summing to 100 of an array of (model_id, n), sorted by model_id; as ``mix_percent``."""
    total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, c: acc + c["n"])
    shares = F.array_sort(F.transform(counts, lambda c: F.struct(
        (-(c["n"] * 100 % total)).alias("remainder"), c["model_id"].alias("model_id"),
        ((c["n"] * 100 - c["n"] * 100 % total) / total).cast("int").alias("floor"))))
    short = 100 - F.aggregate(shares, F.lit(0), lambda acc, s: acc + s["floor"])
    return F.array_sort(F.transform(shares, lambda s, i: F.struct(
        s["model_id"].alias("model_id"), (s["floor"] + F.when(i < short, 1).otherwise(0)).alias("pct"))))


def calibrate(fact: DataFrame, models: DataFrame, segment_of_user: DataFrame | None = None,
              segment: list[str] | None = None) -> DataFrame:
    """One scenario row per segment with traffic on an active model.

    mau is distinct users over the whole window, window_days the dates with
    traffic; requests per user per day and token means are snapped to their
    grids (ties to even) and clamped; a token mean without values counts as 0;
    the mix covers active models only.  ``segment_of_user`` may give a user several segments.

    The fact is read once: grouping sets give each segment one row per user, per
    date and per model, and everything is counted from those.
    """
    return calibrate_partials(traffic_partials(fact), models, segment_of_user, segment)


def calibrate_partials(partials: DataFrame, models: DataFrame, segment_of_user: DataFrame | None = None,
                       segment: list[str] | None = None) -> DataFrame:
    """``calibrate`` from the rows of ``traffic_partials``."""
    seg = list(segment or [])
    active = models.select("model_key", F.when(F.col("is_active"), F.col("model_id")).alias("model_id"))
    partials = partials.join(active, "model_key")
    if seg:
        partials = partials.join(segment_of_user.select("user_key", *seg), "user_key")
    kinds = ["user_key", "date_key", "model_id"]
    parts = partials.groupingSets([[*seg, kind] for kind in kinds], *seg, *kinds).agg(
        F.sum("_n").alias("n"), *[F.sum(c).alias(c) for c in ("_in_sum", "_in_n", "_out_sum", "_out_n")],
        *[(F.grouping(kind) == 0).alias(f"_per_{kind}") for kind in kinds])
    per_user, per_date, per_model = (F.col(f"_per_{kind}") for kind in kinds)

    def mean(tokens: str) -> F.Column:
        total, n = (F.sum(F.when(per_user, F.col(f"_{tokens}_{part}"))) for part in ("sum", "n"))
        return F.coalesce(F.try_divide(total.cast("double"), n), F.lit(0.0))

    stats = parts.groupBy(*seg).agg(
        F.sum(F.when(per_user, F.col("n"))).alias("n_requests"), F.count_if(per_user).alias("mau"),
        F.count_if(per_date).alias("window_days"), mean("in").alias("_avg_in"), mean("out").alias("_avg_out"),
        F.collect_list(F.when(per_model & F.col("model_id").isNotNull(), F.struct("model_id", "n"))).alias("_models"))
    lo, hi, step = REQUESTS_PER_DAY_RANGE
    tlo, thi, tstep = TOKENS_RANGE
    per_day = F.col("n_requests") / F.col("mau") / F.col("window_days")
    return stats.where(F.size("_models") > 0).select(
        *seg, "mau",
        snap_to_grid(per_day, lo, hi, step).cast("int").alias("requests_per_user_day"),
        snap_to_grid(F.col("_avg_in"), tlo, thi, tstep).cast("int").alias("avg_input_tokens"),
        snap_to_grid(F.col("_avg_out"), tlo, thi, tstep).cast("int").alias("avg_output_tokens"),
        largest_remainder(F.col("_models")).alias("model_mix"), "n_requests", "window_days")


def user_segments(users: DataFrame) -> DataFrame:
    """Each user's billing tier, company and own id as rows of (segment_type, segment).

    Where a user's rows disagree, the lowest value in binary order counts.
    """
    one = users.groupBy("user_id").agg(F.min("billing_tier").alias("tier"), F.min("company_name").alias("company"))
    return one.select(surrogate_key("user_id").alias("user_key"), F.inline(F.array(*[
        F.struct(F.lit(kind).alias("segment_type"), F.col(value).alias("segment"))
        for kind, value in (("tier", "tier"), ("company", "company"), ("user", "user_id"))])))
