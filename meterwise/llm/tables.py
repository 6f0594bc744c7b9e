"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.session import run_folder


def saved(frame: DataFrame, job: str) -> DataFrame:
    """``frame``, computed once, written to a fresh shared folder and read from there.

    Later steps then read columns of it as they need them, and a lost
    executor costs none of the work before it.
    """
    path = run_folder(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def beside_own_columns(docs: DataFrame, names: Iterable[str], operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``operator``'s rows with only the columns of ``docs``, also where the operator uses some of their ``names`` for its own."""
    aside = {name: f"given_{name}" for name in names if name in docs.columns}
    found = operator(docs.withColumnsRenamed(aside))
    return found.select(*[F.col(aside.get(name, name)).alias(name) for name in docs.columns])


def in_small_batches(docs: DataFrame, rows: int = 1000) -> DataFrame:
    """``docs``, after telling the session to pass rows to Python so many at a time.

    Whole texts are long, and several copies of a batch exist at once on both sides.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    return docs
