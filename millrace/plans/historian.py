"""Load historian exports into the point store and audit their cell contents.

Each numeric cell produces a point. Status codes and blanks are skipped. Any other text, and every line with an invalid
timestamp, is quarantined. Where exports overlap, workbooks take precedence over banner-style exports, and those over
plain ones; ties go to the last file name, line and cell. The result does not depend on load order.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, isnull, lit, when

from millrace.functions.numbers import parse_number
from millrace.schemas import STATUS_CODES
from millrace.session import bounded_tasks, cached, materialize
from millrace.sinks.point_table import PointTable, TableSpec
from millrace.sinks.quarantine import quarantine_cells, quarantine_files
from millrace.sources.files import Files
from millrace.sources.lines import FILE_KEYS, load_lines
from millrace.sources.sheets import (
    CorruptFileHandler,
    SheetLayout,
    parse_cells,
    read_timestamped_rows,
    unpivot_tag_cells,
)
from millrace.sources.tables import Source

ExportKind = Literal["refiner", "line", "plain"]

_export_layout = partial(SheetLayout, suffix=".csv", text_headings=True)

LAYOUTS: dict[ExportKind, SheetLayout] = {
    "refiner": _export_layout(header_line=3, time_cell=2, has_trailer=True),
    "line": _export_layout(
        header_line=3, time_cell=2, last_cell=5, has_trailer=True, blanks=("", " ")
    ),
    "plain": _export_layout(header_line=0, time_cell=None, blanks=("", " ")),
}

PLAIN_RANK, BANNER_RANK, WORKBOOK_RANK = range(3)

TAG_POINTS = TableSpec(
    "mill_id bigint, tag_id string, ts timestamp, reading double, file_name string, line_no bigint, cell_no int",
    keys=["mill_id", "tag_id", "ts"],
    precedence=["file_name", "line_no", "cell_no"],
)

POINT_STORE = TableSpec(
    f"{TAG_POINTS.schema}, source_rank int",
    keys=TAG_POINTS.keys,
    precedence=["source_rank", *TAG_POINTS.precedence],
)


class RejectedCellsError(ValueError):
    """Raised when a strict audit finds a cell that is not a number, a blank or a status code."""


def classify_cell(layout: SheetLayout) -> Column:
    """Classify a cell as the first match of ``bad_time``, ``empty``, its status code, ``number`` or ``rejected``."""
    text = col("text")
    return (
        when(isnull("ts"), "bad_time")
        .when(text.isNull() | text.isin(*layout.blanks), "empty")
        .when(text.isin(*STATUS_CODES), text)
        .when(isnotnull("reading"), "number")
        .otherwise("rejected")
    )


@contextmanager
def export_points(
    spark: SparkSession,
    source: Files | DataFrame,
    target: str,
    kind: ExportKind,
    zone: str,
    sheet: int | str | None,
    report_damage: CorruptFileHandler = lambda corrupt_files: None,
) -> Iterator[DataFrame]:
    """Parse and cache exports, quarantine invalid input under ``target``, and yield the valid points."""

    def handle_corrupt_files(corrupt_files: DataFrame) -> None:
        quarantine_files(target, kind, corrupt_files)
        report_damage(corrupt_files)

    layout = LAYOUTS[kind]
    rows = read_timestamped_rows(
        spark, source, layout, zone, sheet, handle_corrupt_files
    )
    with cached(parse_cells(rows, layout)) as cells:
        quarantine_cells(target, kind, cells, classify_cell(layout) == "rejected")
        yield cells.where(isnotnull("reading"))


def ingest_exports(
    spark: SparkSession,
    source: Source,
    target: str,
    kind: ExportKind,
    zone: str = "UTC",
    sheet: int | str | None = None,
) -> DataFrame:
    """Load a folder of historian exports into the point store at ``target``, and return all stored points.

    Exports are read as CSV files, or as workbooks if ``sheet`` gives a sheet index or name. A corrupt workbook
    produces no points, and its file name is recorded in the quarantine table.
    """
    with export_points(spark, source, target, kind, zone, sheet) as points:
        upsert_points(points, target, kind, sheet)
    return open_point_store(spark, target).read().drop(*POINT_STORE.precedence)


def upsert_points(
    points: DataFrame,
    target: str,
    kind: ExportKind,
    sheet: int | str | None,
    n_rows: int | None = None,
) -> None:
    """Upsert the points yielded by :func:`export_points`, with the ``source_rank`` of their export type.

    Pass ``n_rows`` if the row count is already known, to avoid an extra pass over the data.
    """
    rank = (
        WORKBOOK_RANK
        if sheet is not None
        else PLAIN_RANK if kind == "plain" else BANNER_RANK
    )
    with bounded_tasks(
        points.sparkSession, points.count() if n_rows is None else n_rows
    ):
        open_point_store(points.sparkSession, target).upsert(
            points.withColumn("source_rank", lit(rank))
        )


def open_point_store(spark: SparkSession, path: str) -> PointTable:
    """Open the table that stores the points of all tags and export types."""
    return PointTable(spark, path, POINT_STORE, few_repeats=True)


def audit_exports(
    spark: SparkSession,
    source: Source,
    kind: ExportKind = "refiner",
    strict: bool = False,
) -> DataFrame:
    """Count cells and files per mill, tag and outcome; with ``strict``, fail if any cell would be rejected."""
    layout = LAYOUTS[kind]
    cells = unpivot_tag_cells(
        read_timestamped_rows(spark, source, layout), layout
    ).withColumn("reading", parse_number("text"))
    file_counts = cells.groupBy(
        *FILE_KEYS, "tag_id", classify_cell(layout).alias("outcome")
    ).count()
    audit = file_counts.groupBy("mill_id", "tag_id", "outcome").agg(
        F.sum("count").alias("n_cells"), count("*").alias("n_files")
    )
    if strict:
        audit = materialize(audit)
        if (
            top_rejected := audit.where(col("outcome") == "rejected")
            .orderBy(desc("n_cells"))
            .first()
        ):
            raise RejectedCellsError(
                f"tag {top_rejected.tag_id!r} of mill {top_rejected.mill_id}: {top_rejected.n_cells} unreadable cells"
            )
    return audit


def historian_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the refiner exports' cells by outcome: numeric, each status code, empty or invalid."""
    return audit_exports(
        spark, load_lines(spark, data_dir, "historian_files", "refiner")
    )
