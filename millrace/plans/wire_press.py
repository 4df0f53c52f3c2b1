"""Ingest the manually entered wire-press sample sheet.

Rows with missing cells are dropped. A doubled decimal point is repaired; other typos invalidate only the affected cell,
which is quarantined. Rows with the same timestamp are deduplicated by keeping the last valid value of each column.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from millrace.functions.numbers import any_not_null, repair_decimal_point, parse_number
from millrace.functions.times import SECOND, parse_time
from millrace.operators.columns import evaluate_once, to_wide
from millrace.schemas import PRESS_FIELDS, columns_ddl
from millrace.session import broadcast_if_small, cached, new_scratch_path
from millrace.sinks.point_table import PointTable, TableSpec
from millrace.sinks.quarantine import quarantine_cells, get_quarantine_table
from millrace.sources.lines import FILE_KEYS
from millrace.sources.sheets import read_rows, with_timestamp
from millrace.sources.tables import Source, read_table, table_path

PRESS_SAMPLES = TableSpec(
    f"mill_id bigint, ts timestamp, row_id bigint, {columns_ddl(PRESS_FIELDS)}",
    keys=["mill_id", "ts"],
    precedence=["row_id"],
    per_field=True,
)

# Samples loaded from files, and the source cell of each value, stored to resolve precedence against later loads.
FILE_SAMPLES = TableSpec(
    f"mill_id bigint, ts timestamp, {columns_ddl(PRESS_FIELDS)}", keys=["mill_id", "ts"]
)
FILE_CELLS = TableSpec(
    "mill_id bigint, ts timestamp, field_name string, reading double, file_name string, line_no bigint",
    keys=["mill_id", "ts", "field_name"],
    precedence=["file_name", "line_no"],
)

PRESS_QUARANTINE = TableSpec(
    "mill_id bigint, row_id bigint, column_name string, reason string, text string",
    keys=["mill_id", "row_id", "column_name"],
    time=None,
)


def parse_samples(sheet: DataFrame) -> DataFrame:
    """Parse the values, repairing doubled decimal points, and keep rows with a timestamp and at least one number."""
    values = struct(
        *[parse_number(repair_decimal_point(name)).alias(name) for name in PRESS_FIELDS]
    )
    samples = evaluate_once(sheet.where(isnotnull("ts")), values=values)
    return samples.select("mill_id", "ts", "row_id", "values.*").where(
        any_not_null(PRESS_FIELDS)
    )


def find_parse_errors(sheet: DataFrame) -> DataFrame:
    """Return cells with an invalid timestamp or a value that is not numeric even after decimal point repair."""
    cells = sheet.unpivot(
        ["mill_id", "row_id", "ts"],
        ["sample_time", *PRESS_FIELDS],
        "column_name",
        "text",
    )
    is_time = col("column_name") == "sample_time"
    is_invalid = when(is_time, isnull("ts")).otherwise(
        isnull(parse_number(repair_decimal_point("text")))
    )
    return cells.where(is_invalid).withColumn(
        "reason", when(is_time, "bad_time").otherwise("bad_value")
    )


def ingest_press_sheet(
    spark: SparkSession, source: Source, target: str, time_zone: str = "UTC"
) -> DataFrame:
    """Upsert the samples from a ``press_sheet`` table, and return all stored samples."""
    sheet = read_table(spark, source, "press_sheet").withColumn(
        "ts", parse_time("sample_time", time_zone)
    )
    complete_rows = sheet.dropna(subset=list(PRESS_FIELDS))
    get_quarantine_table(spark, target, PRESS_QUARANTINE).put(
        find_parse_errors(complete_rows)
    )
    table = PointTable(spark, target, PRESS_SAMPLES)
    table.upsert(parse_samples(complete_rows))
    return table.read()


def ingest_press_files(
    spark: SparkSession,
    source: Source,
    target: str,
    ranges: Source | None = None,
    first_line: int = 0,
    last_line: int | None = None,
    time_zone: str = "UTC",
    sheet: int | str | None = None,
) -> DataFrame:
    """Upsert the samples from a line range of CSV files or workbooks, and return all stored samples.

    Each file's range comes from the ``ranges`` table, defaulting to ``first_line`` through ``last_line``. The first ten
    cells map by position to the timestamp and the nine fields, regardless of headers. Each field takes the last valid
    value ordered by file name, then line number, so loads are idempotent and independent of load order.
    """
    rows = read_rows(spark, source, sheet)
    range_start = lit(first_line)
    range_end = lit(last_line)
    if ranges is not None:
        rows = rows.join(
            broadcast_if_small(read_table(spark, ranges, "press_ranges")),
            list(FILE_KEYS),
            "left",
        )
        range_start = coalesce("first_line", range_start)
        range_end = coalesce("last_line", range_end)
    rows = rows.where(
        col("line_no").between(range_start, coalesce(range_end, "line_no"))
    )

    cell_table = PointTable(spark, f"{target.rstrip('/')}/cells", FILE_CELLS)
    with cached(_extract_sample_cells(rows, time_zone)) as cells:
        quarantine_cells(target, "press", cells, isnull("reading"))
        cell_table.upsert(cells.where(isnotnull("ts") & isnotnull("reading")))
    sample_table = PointTable(spark, target, FILE_SAMPLES)
    sample_table.put(
        to_wide(
            cell_table.read_touched(["mill_id"], SECOND),
            FILE_SAMPLES.keys,
            PRESS_FIELDS,
        )
    )
    return sample_table.read()


def _extract_sample_cells(rows: DataFrame, time_zone: str) -> DataFrame:
    """Explode each complete row into its value cells, or only its timestamp cell if that is invalid."""
    sample_cells = F.slice("cells", 1, 1 + len(PRESS_FIELDS))
    complete_rows = rows.where(size(array_remove(sample_cells, "")) > len(PRESS_FIELDS))
    timestamped = with_timestamp(
        complete_rows.withColumn("time_cell", lit(0)), parse_time, time_zone
    )
    cells = timestamped.select(
        *FILE_KEYS, "line_no", "ts", posexplode(sample_cells).alias("cell_no", "text")
    )
    return cells.where((col("cell_no") == 0) == isnull("ts")).withColumns(
        {
            "field_name": get(lit(list(PRESS_FIELDS)), col("cell_no") - 1),
            "reading": parse_number(repair_decimal_point("text")),
        }
    )


def wire_press_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the wire-press sheet and return the stored samples, one row per mill and sample time."""
    return ingest_press_sheet(
        spark,
        table_path(data_dir, "press_sheet"),
        new_scratch_path(spark, "press-samples"),
    )
