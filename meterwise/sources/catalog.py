"""The hand-kept model price catalog.

Both readers validate eagerly: the checks run on the catalog alone (a few
rows), and a bad catalog must stop a job before any fact is priced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.functions.flags import is_active_flag

REQUIRED_ACTIVE_COLUMNS = ["model_id", "model_family", "cost_per_input_token",
                           "cost_per_output_token", "is_active", "display_label"]
WAREHOUSE_COLUMNS = ["model_id", "model_family", "cost_per_input_token", "cost_per_output_token",
                     "context_window_k", "is_active"]


class CatalogError(ValueError):
    """The catalog cannot be used as a price list."""


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog file as it is: Parquet, or ``*.csv`` by header name with prices as exact decimals."""
    if path.endswith(".csv"):
        raw = spark.read.option("header", True).option("escape", '"').csv(path)
        casts = {f.name: f.dataType for f in schemas.MODEL_CATALOG.fields}
        return raw.select([F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in raw.columns])
    return spark.read.parquet(path)


def _require_unique_ids(catalog: DataFrame) -> None:
    if not catalog.groupBy("model_id").count().filter(F.col("count") > 1).isEmpty():
        raise CatalogError("model_id occurs more than once in the catalog")


def price_catalog(catalog: DataFrame) -> DataFrame:
    """All catalog models, retired included, as the six warehouse columns."""
    _require_unique_ids(catalog)
    return catalog.select(*[is_active_flag("is_active").alias("is_active") if c == "is_active" else F.col(c)
                            for c in WAREHOUSE_COLUMNS])


def active_catalog(catalog: DataFrame) -> DataFrame:
    """Active models with family, prices and display label, for forecasting."""
    missing = [c for c in REQUIRED_ACTIVE_COLUMNS if c not in catalog.columns]
    if missing:
        raise CatalogError(f"catalog lacks required columns: {', '.join(missing)}")
    _require_unique_ids(catalog)
    active = catalog.filter(is_active_flag("is_active")).select(
        "model_id", "model_family", "cost_per_input_token", "cost_per_output_token", "display_label")
    if active.isEmpty():
        raise CatalogError("no model in the catalog is active")
    return active


def active_model_ids(catalog: DataFrame) -> DataFrame:
    """model_id of every active catalog row (no validation; for joins)."""
    return catalog.filter(is_active_flag("is_active")).select("model_id")
