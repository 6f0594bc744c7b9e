"""Loading raw files into validated, published raw tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meterwise import schemas
from meterwise.operators.quality import constraint_summary
from meterwise.sources.publish import publish

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("null_violations", T.LongType()),
    T.StructField("key_violations", T.LongType()),
    T.StructField("length_violations", T.LongType()),
    T.StructField("published", T.BooleanType()),
])


def read_raw_file(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw Parquet file with its declared schema; a missing file counts as an empty table."""
    schema = schemas.RAW_TABLES[name]
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def load_raw_tables(spark: SparkSession, sources: dict[str, str], target_root: str) -> DataFrame:
    """Validate every source file, publish the clean ones, and report per table.

    All tables are validated in one job before anything is written.  Clean
    tables are published together as one build; a table that fails keeps its
    previously published version.  Rerunning on the same files publishes the
    same rows again.  A missing file leaves its table empty.  CSV files go
    through ``csv_ingest`` first.
    """
    frames = {name: read_raw_file(spark, path, name) for name, path in sources.items()}
    summaries = [constraint_summary(name, df) for name, df in frames.items()]
    union = summaries[0]
    for s in summaries[1:]:
        union = union.unionByName(s)
    rows = union.collect()
    report = []
    clean = {}
    for r in rows:
        ok = r.null_violations == 0 and r.key_violations == 0 and r.length_violations == 0
        report.append((r.table_name, r.rows_read, r.null_violations, r.key_violations, r.length_violations, ok))
        if ok:
            clean[r.table_name] = frames[r.table_name]
    if clean:
        publish(spark, target_root, clean)
    return spark.createDataFrame(report, REPORT_SCHEMA)
