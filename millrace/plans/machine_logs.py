"""Load per-minute paper machine logs: tab-separated files in local time, and sheets with serial date timestamps.

A log should have a value in every column on every line, so an invalid or missing cell is forward-filled from the
column's last numeric value in the same file and flagged ``is_carried``.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from millrace.functions.numbers import floor_div
from millrace.functions.times import parse_minute, parse_serial_day
from millrace.operators.latest import get_latest_rows
from millrace.operators.running import BLOCK_ROWS, last_non_null, with_running_columns
from millrace.plans.historian import TAG_POINTS
from millrace.session import cached, new_scratch_path
from millrace.sinks.point_table import PointTable, TableSpec
from millrace.sinks.quarantine import quarantine_cells
from millrace.sources.lines import FILE_KEYS, load_lines
from millrace.sources.sheets import SheetLayout, parse_cells, read_timestamped_rows
from millrace.sources.tables import Source
from millrace.sources.workbooks import read_workbook_cells

LogKind = Literal["tab", "sheet"]

MILL_ZONE = "+09:00"

LAYOUTS: dict[LogKind, SheetLayout] = {
    "tab": SheetLayout(
        header_line=0,
        time_cell=0,
        parse_time=parse_minute,
        separator="\t",
        strip_return=True,
    ),
    "sheet": SheetLayout(header_line=2, time_cell=0, parse_time=parse_serial_day),
}

LOG_POINTS = TableSpec(
    f"{TAG_POINTS.schema}, is_carried boolean", TAG_POINTS.keys, TAG_POINTS.precedence
)

MACHINE_POINTS = TableSpec(
    "mill_id bigint, tag_id string, ts timestamp, reading double, tab_reading double, sheet_reading double, "
    "source_rank bigint",
    keys=TAG_POINTS.keys,
    precedence=["source_rank"],
    per_field=True,
)

WORKBOOK_CELLS = TableSpec(
    "mill_id bigint, file_name string, row_no bigint, col_no int, cell_number double, cell_text string",
    keys=[*FILE_KEYS, "row_no", "col_no"],
    time=None,
)


@contextmanager
def log_points(rows: DataFrame, target: str, kind: LogKind) -> Iterator[DataFrame]:
    """Forward-fill each column in file order, and yield the readings deduplicated by mill, tag and timestamp.

    The rows are parsed once, and those with invalid timestamps are quarantined under ``target``.
    """
    with cached(parse_cells(rows, LAYOUTS[kind])) as parsed:
        quarantine_cells(target, kind, parsed)
        cells = (
            parsed.where(isnotnull("ts"))
            .drop("text")
            .withColumn("is_carried", isnull("reading"))
        )
        block_id = floor_div("line_no", BLOCK_ROWS)
        filled = with_running_columns(
            cells,
            [*FILE_KEYS, "cell_no"],
            ["line_no"],
            {"reading": last_non_null("reading")},
            block_id,
        )
        yield get_latest_rows(
            filled.where(isnotnull("reading")), LOG_POINTS.keys, LOG_POINTS.precedence
        )


def ingest_tab_logs(
    spark: SparkSession, source: Source, target: str, zone: str = MILL_ZONE
) -> DataFrame:
    """Load tab-separated logs with timestamps in time zone ``zone``, and return all stored points."""
    return _store_log_points(
        read_timestamped_rows(spark, source, LAYOUTS["tab"], zone), target, "tab"
    )


def ingest_serial_sheets(
    spark: SparkSession,
    source: Source,
    target: str,
    zone: str = "UTC",
    sheet: int | str | None = None,
) -> DataFrame:
    """Load log sheets with serial date timestamps, and return all stored points.

    Sheets are read as CSV files, or from workbooks if ``sheet`` gives a sheet index or name.
    """
    return _store_log_points(
        read_timestamped_rows(spark, source, LAYOUTS["sheet"], zone, sheet),
        target,
        "sheet",
    )


def ingest_workbook_cells(
    spark: SparkSession, source: str, target: str, sheet: int | str = 1
) -> DataFrame:
    """Store the cells of one sheet of every workbook in a folder, and return the stored cells."""
    table = PointTable(spark, target, WORKBOOK_CELLS)
    table.put(read_workbook_cells(spark, source, sheet))
    return table.read()


def merge_logs(
    spark: SparkSession,
    tab_source: Source,
    sheet_source: Source,
    target: str,
    tab_zone: str = MILL_ZONE,
) -> DataFrame:
    """Merge tab logs and sheets into one table, with sheets taking precedence, and flag overlaps and conflicts."""
    table = PointTable(spark, target, MACHINE_POINTS)
    sources = [("tab", tab_source, tab_zone), ("sheet", sheet_source, "UTC")]
    for rank, (kind, source, zone) in enumerate(sources):
        with log_points(
            read_timestamped_rows(spark, source, LAYOUTS[kind], zone), target, kind
        ) as points:
            table.put(
                points.withColumns(
                    {f"{kind}_reading": col("reading"), "source_rank": lit(rank)}
                )
            )
    tab_reading = col("tab_reading")
    sheet_reading = col("sheet_reading")
    return table.read().select(
        *MACHINE_POINTS.keys,
        "reading",
        when(tab_reading.isNull(), "sheet")
        .when(sheet_reading.isNull(), "tab")
        .otherwise("both")
        .alias("found_in"),
        coalesce(tab_reading != sheet_reading, lit(False)).alias("changed"),
    )


def _store_log_points(rows: DataFrame, target: str, kind: LogKind) -> DataFrame:
    table = PointTable(rows.sparkSession, target, LOG_POINTS)
    with log_points(rows, target, kind) as points:
        table.put(points)
    return table.read().drop(*LOG_POINTS.precedence)


def log_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both machine log formats into one table that identifies the source of each point."""
    tab_lines, sheet_lines = (
        load_lines(spark, data_dir, "log_files", folder) for folder in ("tab", "sheet")
    )
    return merge_logs(
        spark, tab_lines, sheet_lines, new_scratch_path(spark, "machine-points")
    )
