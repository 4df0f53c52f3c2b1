"""Readers for Parquet and CSV inputs, always with an explicit schema."""

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from millrace.schemas import TABLE_SCHEMAS
from millrace.sinks.folders import HadoopPath, Versions
from millrace.sinks.point_table import PointTable
from millrace.sources.files import list_hidden_files, read_hidden_files

# Jobs accept their input as a path, or as a DataFrame that the caller read from any other source.
Source = str | DataFrame

# These options let timestamps, infinities and padded strings round-trip through CSV; malformed values fail the read.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}
CSV_READ_OPTIONS = {**_CSV_DIALECT, "enforceSchema": False, "mode": "FAILFAST"}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a standard table from ``<data_dir>/<table>.parquet``."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read rows with a standard table's schema, from plain Parquet or from a versioned table written by another job."""
    if isinstance(source, DataFrame):
        return source
    if Versions(spark, source).latest():
        return PointTable.open(spark, source).read()
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(source)


def read_csv(spark: SparkSession, source: Source, schema: str) -> DataFrame:
    """Read the schema's columns from CSV files that share a header, matching by name regardless of order and case.

    Other columns are ignored. Timestamps may use any ISO format, and are UTC unless they have an offset. Files that end
    in ``.csv`` are read even if they start with ``_`` or ``.``.
    """
    if isinstance(source, DataFrame):
        return source
    fields_by_name = {field.name.lower(): field for field in StructType.fromDDL(schema)}
    hidden = (
        list_hidden_files(spark, source, ".csv")
        if HadoopPath(spark, source).exists()
        else []
    )

    def read(**options: object) -> list[DataFrame]:
        visible_df = spark.read.load(source, format="csv", **options)
        return (
            [visible_df, read_hidden_files(spark, hidden, {"format": "csv", **options})]
            if hidden
            else [visible_df]
        )

    sample = (
        read_hidden_files(spark, hidden[:1], {"format": "csv", **_CSV_DIALECT})
        if hidden
        else read(**_CSV_DIALECT)[0]
    )
    file_schema = StructType(
        [
            fields_by_name.get(name.lower(), StructField(name, StringType()))
            for name in sample.columns
        ]
    )
    columns = [field.name for field in fields_by_name.values()]
    return reduce(
        DataFrame.union,
        [df.select(*columns) for df in read(schema=file_schema, **CSV_READ_OPTIONS)],
    )


def stream_table(
    spark: SparkSession, source: Source, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, oldest first and at most ``max_files`` per micro-batch."""
    if isinstance(source, DataFrame):
        return source
    if HadoopPath(spark, source).is_file():
        # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
        source = re.sub(r"[^/]+$", r"{\g<0>}", source)
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(source)
