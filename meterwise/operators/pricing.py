"""Pricing of requests from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions.money import line_cost, round_money


def price_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Recompute total tokens and the cost to six places, half up, from the catalog.

    The catalog is a fixed-size lookup joined by exact model_id; a model not
    in it leaves the cost null.  Failed requests are priced like any other.
    """
    prices = catalog.select("model_id", "cost_per_input_token", "cost_per_output_token")
    joined = requests.join(prices, "model_id", "left")
    cost = line_cost(F.col("tokens_input"), F.col("tokens_output"),
                     F.col("cost_per_input_token"), F.col("cost_per_output_token"))
    return joined.select(
        "request_id", "model_id", "tokens_input", "tokens_output",
        (F.col("tokens_input") + F.col("tokens_output")).alias("tokens_total"),
        round_money(cost).alias("cost_usd"))
