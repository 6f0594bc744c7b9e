"""Small, clean raw tables made up for tests, so that results can be worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

from meterwise import schemas

# model_id: (input price, output price, context in thousands, active)
MODELS = {"big": ("0.0000100000", "0.0000300000", 128, "true"), "small": ("0.0000010000", "0.0000020000", 8, "yes"),
          "old": ("0.0000200000", "0.0000600000", 32, "no")}


def request(number: int, user: str, at: str, model: str = "big", tokens: tuple = (100, 50), status: int = 200, **changed) -> tuple:
    """One delivered request, billed at the catalog's prices unless ``changed``."""
    at = datetime.datetime.fromisoformat(at)
    prices = [Decimal(p) for p in MODELS.get(model, MODELS["big"])[:2]]
    row = {"request_id": f"req_{number}", "user_id": user, "model_id": model, "endpoint_path": "/v1/chat", "request_timestamp": at,
           "latency_ms": Decimal("700.0"), "tokens_input": tokens[0], "tokens_output": tokens[1],
           "tokens_total": None if None in tokens else sum(tokens),
           "cost_usd": None if None in tokens else tokens[0] * prices[0] + tokens[1] * prices[1], "http_status": status,
           "safety_flag": False, "ingested_at": at + datetime.timedelta(seconds=5)}
    return tuple((row | changed)[f.name] for f in schemas.API_REQUESTS.fields)


def user(name: str, tier: str = "Pro", company: str = "Acme", industry: str = "Media", region: str = "us-east") -> tuple:
    return name, tier, company, industry, datetime.date(2025, 1, 1), region


def write_warehouse(spark, folder: str, requests: list[tuple], users: list[tuple], days: int = 91) -> str:
    """Write the five warehouse tables as Parquet to ``folder``; the calendar starts on 2025-09-01."""
    dates = [datetime.date(2025, 9, 1) + datetime.timedelta(days=i) for i in range(days)]
    tables = {
        "api_requests": requests, "users": users,
        "model_catalog": [(m, "family", Decimal(pin), Decimal(pout), context, active, 0.0, m.title())
                          for m, (pin, pout, context, active) in MODELS.items()],
        "endpoints": [("/v1/chat", "v1", False)],
        "calendar_days": [(int(f"{d:%Y%m%d}"), d, f"{d:%A}", d.weekday() > 4, d.isocalendar().week, f"{d:%B}", f"Q{(d.month + 2) // 3}", d.year)
                          for d in dates]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.RAW_TABLES[name]).write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    return folder
