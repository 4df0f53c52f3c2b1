"""Quarantine for rejected input, stored as a separate table under the job's target directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from millrace.sinks.point_table import PointTable, TableSpec

CELL_QUARANTINE = TableSpec(
    "kind string, mill_id bigint, file_name string, line_no bigint, cell_no int, reason string, text string",
    keys=["kind", "mill_id", "file_name", "line_no", "cell_no"],
    time=None,
)


def get_quarantine_table(
    spark: SparkSession, target: str, spec: TableSpec | None = None
) -> PointTable:
    """Return the quarantine table for ``target``. ``spec`` can be omitted if the table already exists."""
    path = f"{target.rstrip('/')}/quarantine"
    return PointTable(spark, path, spec) if spec else PointTable.open(spark, path)


def quarantine_cells(
    target: str, kind: str, cells_df: DataFrame, is_bad_value: Column | None = None
) -> None:
    """Quarantine the ``text`` of cells with a null ``ts`` or an invalid value, keyed by file, line and cell."""
    reason = when(isnull("ts"), "bad_time")
    if is_bad_value is not None:
        reason = reason.when(is_bad_value, "bad_value")
    rejected_df = cells_df.withColumns({"kind": lit(kind), "reason": reason}).where(
        isnotnull("reason")
    )
    get_quarantine_table(cells_df.sparkSession, target, CELL_QUARANTINE).put(
        rejected_df
    )


def quarantine_files(target: str, kind: str, corrupt_df: DataFrame) -> None:
    """Record the name and ``error`` of each unreadable file in the quarantine table."""
    literals = {
        "kind": kind,
        "reason": "unreadable_file",
        "line_no": None,
        "cell_no": None,
    }
    rejected_df = corrupt_df.withColumns(
        {"text": col("error"), **{name: lit(value) for name, value in literals.items()}}
    )
    get_quarantine_table(corrupt_df.sparkSession, target, CELL_QUARANTINE).put(
        rejected_df
    )
