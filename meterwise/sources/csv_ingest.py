"""All-or-nothing loads of CSV files into typed tables.

Files are read as text and every value of every column is converted while the
table is written to a fresh version folder.  The same pass counts what does not
fit.  Only tables without a misfit become current, all in one step; the others
keep their previous version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise import schemas
from meterwise.sources.publish import Build, commit_build, current_paths, new_build_id, read_published, stage_build

MISFIT_RECORD = "_misfit_record"

REPORT = "table_name string, rows_read long, malformed_values long, problem string, loaded boolean"

# Shapes that a date and a time of day must have; casts alone would also take a bare year.
DATE = r"\s*\d{4}-\d{2}-\d{2}\s*"
TIMESTAMP = r"\s*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?\s*"


def typed(text: Column, kind: T.DataType) -> Column:
    """``text`` as a value of ``kind``; null where it does not fit without loss."""
    value = text.try_cast(kind)
    if isinstance(kind, T.DecimalType):
        return F.when(text.try_cast(T.DecimalType(38, 18)) == value, value)
    if isinstance(kind, T.DateType):
        return F.when(text.rlike(f"^{DATE}$"), value)
    if isinstance(kind, (T.TimestampNTZType, T.TimestampType)):
        return F.when(text.rlike(f"^{TIMESTAMP}$"), value)
    return value


def read_as_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The file's columns by position, as text; records with another number of fields are kept in ``MISFIT_RECORD``."""
    columns = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields] + [T.StructField(MISFIT_RECORD, T.StringType())])
    return (spark.read.schema(columns).option("header", True).option("enforceSchema", True).option("encoding", "UTF-8")
            .option("quote", '"').option("escape", '"').option("multiLine", True).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", MISFIT_RECORD)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def header_width(spark: SparkSession, path: str) -> int | None:
    """Columns that the header names; None if there is no file."""
    try:
        return len(spark.read.option("header", True).option("quote", '"').option("escape", '"').csv(path).columns)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _load_one(spark: SparkSession, root: str, name: str, path: str, schema: T.StructType) -> tuple[tuple, Build | None]:
    width = header_width(spark, path)
    if width is None:
        return (name, 0, 0, "no file", True), stage_build(spark, root, {name: spark.createDataFrame([], schema)})
    if width != len(schema.fields):
        return (name, None, None, f"{width} columns in place of {len(schema.fields)}", False), None
    text = read_as_text(spark, path, schema)
    misfits = {f.name: F.col(f.name).isNotNull() & typed(F.col(f.name), f.dataType).isNull()
               for f in schema.fields if not isinstance(f.dataType, T.StringType)}
    seen = Observation()
    table = (text.observe(seen, F.count(F.lit(1)).alias("rows"), F.count(MISFIT_RECORD).alias("records"),
                          *[F.count_if(misfit).alias(column) for column, misfit in misfits.items()])
             .select(*[typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields]))
    build = stage_build(spark, root, {name: table})
    counts = seen.get
    bad = {column: counts[column] for column in misfits if counts[column]}
    problems = [f"{n} malformed values in {column}" for column, n in bad.items()]
    if counts["records"]:
        problems.insert(0, f"{counts['records']} records with missing or extra fields")
    return ((name, counts["rows"], sum(bad.values()), "; ".join(problems) or None, not problems), None if problems else build)


def ingest_csv(spark: SparkSession, files: dict[str, str], root: str, contracts: dict[str, T.StructType] | None = None) -> DataFrame:
    """Load each table's CSV file or folder below ``root`` and report per table.

    Files are UTF-8 with a header row and bind to their contract by position.
    An unquoted empty field is null.  A value that does not fit its column's type, or a missing or extra
    column, fails that table: its previous version stays current.  A
    table without a file becomes empty, as after a full refresh.  Tables that loaded
    become current together, and loading the same files again gives the same tables.
    """
    contracts = contracts or schemas.RAW_TABLES
    results = [_load_one(spark, root, name, path, contracts[name]) for name, path in files.items()]
    entries = reduce(lambda found, build: found + build.entries, [build for _, build in results if build], [])
    if entries:
        build_id = new_build_id()
        commit_build(spark, Build(root, build_id, [(build_id, *entry[1:]) for entry in entries]))
    return spark.createDataFrame([row for row, _ in results], REPORT)


def loaded_table(spark: SparkSession, root: str, name: str, contracts: dict[str, T.StructType] | None = None) -> DataFrame:
    """The current version of a loaded table; empty if no load of it has succeeded yet."""
    contract = (contracts or schemas.RAW_TABLES)[name]
    if name not in current_paths(spark, root):
        return spark.createDataFrame([], contract)
    return read_published(spark, root, name, contract)
