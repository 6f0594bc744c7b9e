"""Headered UTF-8 CSV export and typed read-back.

Values are written exactly: white space is kept, fields holding commas,
quotes or line breaks are quoted with doubled quotes, and dates use ISO
form.  Reading binds columns by position to a declared schema and fails on
a malformed value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# A file whose values may hold line breaks is read by one task, so files are kept short.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    (df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).option("header", True).option("encoding", "UTF-8")
     .option("quote", '"').option("escape", '"').option("escapeQuotes", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd").option("timestampNTZFormat", TIMESTAMP_FORMAT)
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", True)
            .option("encoding", "UTF-8").option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("dateFormat", "yyyy-MM-dd").option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .csv(path))


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV files under ``path`` and read them back with its schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)
