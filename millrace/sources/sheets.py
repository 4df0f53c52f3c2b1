"""Read tabular files (delimited text or workbooks) in which each file has its own header.

Rows have the schema ``mill_id, file_name, line_no, cells``. Headers are joined to the rows instead of grouping the rows
by file, so a file of any size stays distributed across the tasks that read it.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    exists,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    split,
    transform,
    when,
)

from millrace.functions.numbers import parse_number
from millrace.functions.times import LAST_SERIAL_DAY, from_serial_day, parse_time
from millrace.operators.columns import evaluate_once
from millrace.session import broadcast_if_small, materialize
from millrace.sources.files import Files
from millrace.sources.lines import FILE_KEYS, Outlined, read_lines_with_boundaries
from millrace.sources.workbooks import DAYS_1900_TO_1904, read_workbook_rows

TIME_HEADER = "time"

TimeParser = Callable[[str, str], Column]

# Called with ``mill_id, file_name, error`` for unreadable workbooks. Without a handler, they fail the job.
CorruptFileHandler = Callable[[DataFrame], None]


@dataclass(frozen=True)
class SheetLayout:
    """Positions of the header, timestamps and values in a file format. Line and cell indexes are zero-based.

    Attributes:
        header_line: Index of the header line, or -1 if there is none; data follows it.
        time_cell: Index of the timestamp cell; tag columns are to its right. None selects the first column named
            "time", with tag columns on either side.
        parse_time: Parses a timestamp cell, given its column name and time zone.
        last_cell: Index of the last cell of the data block, for files that may have notes next to it. When set,
            lines that are empty from the timestamp cell through this cell are skipped.
        has_trailer: Whether the last line is a summary or is truncated, and so is not data.
        blanks: Cell values treated as missing.
        suffix: Only text files with this suffix are read.
        separator: The field delimiter for text files. Quoting is not supported.
        strip_return: Whether to strip a trailing carriage return from each line.
        text_headings: Whether only text cells count as column names in a workbook.
    """

    header_line: int
    time_cell: int | None = None
    parse_time: TimeParser = parse_time
    last_cell: int | None = None
    has_trailer: bool = False
    blanks: tuple[str, ...] = ("",)
    suffix: str = ""
    separator: str = ","
    strip_return: bool = False
    text_headings: bool = False


def read_rows(
    spark: SparkSession, source: Files | DataFrame, sheet: int | str | None = None
) -> DataFrame:
    """Read rows from comma-separated files, or from workbooks if a ``sheet`` index or name is given."""
    return read_sheets(spark, source, SheetLayout(header_line=-1), sheet).rows


def read_sheets(
    spark: SparkSession,
    source: Files | DataFrame,
    layout: SheetLayout,
    sheet: int | str | None = None,
    on_corrupt_files: CorruptFileHandler | None = None,
) -> Outlined:
    """Read rows and boundary rows from text files or a workbook ``sheet``, trimmed to the layout's data block."""

    def has_data(cells: Column) -> Column:
        first_cell = layout.time_cell or 0
        return (
            array_join(
                F.slice(cells, first_cell + 1, layout.last_cell + 1 - first_cell), ""
            )
            != ""
        )

    if sheet is None:
        text = (
            regexp_replace("line_text", r"\r\z", "")
            if layout.strip_return
            else col("line_text")
        )
        cells = split(text, re.escape(layout.separator))
        is_filled = None if layout.last_cell is None else has_data(cells)
        lines = read_lines_with_boundaries(
            spark, source, layout.suffix, layout.header_line + 1, is_filled
        )
        sheets = lines.transform(
            lambda df: df.select(*FILE_KEYS, "line_no", cells.alias("cells"))
        )
    else:
        rows = _load_workbook_rows(spark, source, layout, sheet, on_corrupt_files)
        sheets = Outlined(rows, rows)
    if layout.last_cell is None:
        return sheets
    data_cells = F.slice("cells", 1, layout.last_cell + 1)
    return sheets.transform(
        lambda df: df.where(has_data(col("cells"))).withColumn("cells", data_cells)
    )


def _load_workbook_rows(
    spark: SparkSession,
    source: Files,
    layout: SheetLayout,
    sheet: int | str,
    on_corrupt_files: CorruptFileHandler | None,
) -> DataFrame:
    """Load the non-empty workbook rows. Decoding is expensive, so the decoded rows are checkpointed."""
    rows = materialize(
        read_workbook_rows(spark, source, sheet, strict=on_corrupt_files is None)
    )
    if on_corrupt_files:
        corrupt_files = broadcast_if_small(
            rows.where(isnotnull("error")).select(*FILE_KEYS, "error")
        )
        on_corrupt_files(corrupt_files)
        rows = rows.join(corrupt_files, list(FILE_KEYS), "left_anti")
    cells = transform(
        "values",
        lambda v: coalesce(v["text"], v["number"].cast("string"), v["other"], lit("")),
    )
    rows = rows.select(
        *FILE_KEYS,
        col("row_no").alias("line_no"),
        cells.alias("cells"),
        "values",
        "serial_shift"
    )
    rows = rows.where(
        exists(
            "values",
            lambda v: v["number"].isNotNull() | (coalesce(v["text"], v["other"]) != ""),
        )
    )
    if not layout.text_headings:
        return rows
    text_cells = transform("values", lambda value: coalesce(value["text"], lit("")))
    return rows.withColumn(
        "cells",
        when(col("line_no") == layout.header_line, text_cells).otherwise(col("cells")),
    )


def read_timestamped_rows(
    spark: SparkSession,
    source: Files | DataFrame,
    layout: SheetLayout,
    time_zone: str = "UTC",
    sheet: int | str | None = None,
    on_corrupt_files: CorruptFileHandler | None = None,
) -> DataFrame:
    """Read data rows using a layout, adding ``header, time_cell, time_text`` and ``ts`` (null if invalid)."""
    sheets = read_sheets(spark, source, layout, sheet, on_corrupt_files)
    rows = with_header(sheets, layout.header_line, drop_last=layout.has_trailer)
    if layout.time_cell is None:
        rows = rows.withColumn("time_cell", heading_cell(TIME_HEADER)).where(
            col("time_cell") >= 0
        )
    else:
        rows = rows.withColumn("time_cell", lit(layout.time_cell))
    return with_timestamp(rows, layout.parse_time, time_zone).drop("values")


def with_header(
    sheets: Outlined, header_line: int, drop_last: bool = False, **file_columns: Column
) -> DataFrame:
    """Join the rows after the header line to their file's ``header`` and any ``file_columns`` derived from it.

    Files without a header line produce no rows.
    """
    body = sheets.rows.where(col("line_no") > header_line)
    is_header = col("line_no") == header_line
    if not drop_last:
        headers = sheets.outline.where(is_header).select(
            *FILE_KEYS, col("cells").alias("header")
        )
        return body.join(
            broadcast_if_small(headers.withColumns(file_columns)), list(FILE_KEYS)
        )
    # Pre-aggregating by header leaves two rows per file and avoids sorting or even splitting the other lines.
    header = when(is_header, col("cells")).alias("header")
    last_lines = sheets.outline.groupBy(*FILE_KEYS, header).agg(
        F.max("line_no").alias("end")
    )
    headers = last_lines.groupBy(*FILE_KEYS).agg(
        F.max("header").alias("header"), F.max("end").alias("last_line")
    )
    body = body.join(
        broadcast_if_small(
            headers.where(isnotnull("header")).withColumns(file_columns)
        ),
        list(FILE_KEYS),
    )
    return body.where(col("line_no") < col("last_line")).drop("last_line")


def with_timestamp(
    rows: DataFrame, time_parser: TimeParser, time_zone: str
) -> DataFrame:
    """Add ``time_text`` and ``ts`` from the ``time_cell``. Workbooks may also store timestamps as serial dates."""
    ts = time_parser("time_text", time_zone)
    if "serial_shift" in rows.columns:
        serial = get("values", "time_cell")["number"]
        serial_in_range = when(serial <= LAST_SERIAL_DAY - DAYS_1900_TO_1904, serial)
        ts = coalesce(
            from_serial_day(serial_in_range, time_zone, col("serial_shift")), ts
        )
    return evaluate_once(rows.withColumn("time_text", get("cells", "time_cell")), ts=ts)


def heading_cell(heading: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of ``heading`` in ``header``, or -1 if absent."""
    return (array_position("header", lit(heading)) - 1).cast("int")


def unpivot_tag_cells(rows: DataFrame, layout: SheetLayout) -> DataFrame:
    """Unpivot the named tag columns to one row per cell: ``cell_no``, ``tag_id`` and ``text`` (null if missing)."""
    return _explode_cells(rows).where(_is_tag_cell(layout))


def parse_cells(rows: DataFrame, layout: SheetLayout) -> DataFrame:
    """Parse all cells that a load stores or quarantines, in a single pass over the rows.

    Returns the tag cells of rows with a valid timestamp, and the timestamp cell of all other rows. Numeric cells in
    rows with a valid timestamp get a ``reading``; all other cells keep their raw ``text``.
    """
    has_ts = isnotnull("ts")
    cells = _explode_cells(rows).where(
        when(has_ts, _is_tag_cell(layout)).otherwise(col("cell_no") == col("time_cell"))
    )
    cells = evaluate_once(cells, reading=when(has_ts, parse_number("text")))
    text = when(isnull("reading"), col("text")).alias("text")
    return cells.select(
        *FILE_KEYS, "line_no", "cell_no", "tag_id", "ts", "reading", text
    )


def _explode_cells(rows: DataFrame) -> DataFrame:
    pairs = posexplode(arrays_zip("header", "cells")).alias("cell_no", "pair")
    cells = rows.select(
        *[name for name in rows.columns if name not in ("header", "cells")], pairs
    )
    return cells.withColumns(
        {"tag_id": col("pair.header"), "text": col("pair.cells")}
    ).drop("pair")


def _is_tag_cell(layout: SheetLayout) -> Column:
    cell_no = col("cell_no")
    time_cell = col("time_cell")
    return (
        cell_no != time_cell if layout.time_cell is None else cell_no > time_cell
    ) & (col("tag_id") != "")
