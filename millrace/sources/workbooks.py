"""Read ``.xlsx`` workbooks from the directory layout described in :mod:`millrace.sources.files`.

A workbook is a zip archive and is not splittable, but the format limits a sheet to about a million rows. Spark
distributes the workbooks across tasks, and each task streams a sheet's rows without loading the sheet into memory.
"""

import io
import itertools
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from functools import lru_cache
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources.files import Files, file_key_columns, read_files
from millrace.sources.lines import FILE_KEYS

WORKBOOK_SUFFIX = ".xlsx"

# Serial dates in Excel's 1904 date system are this many days smaller than in the 1900 date system.
DAYS_1900_TO_1904 = 1_462

_ROWS_PER_BATCH = 4_096
_MAX_COLUMNS = 16_384
_ROW_SCHEMA = (
    "mill_id bigint, file_name string, error string, serial_shift int, row_no bigint, "
    "values array<struct<number: double, text: string, other: string>>"
)
# Exceptions raised when decoding a truncated, encrypted or non-xlsx file.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)

CellValue = tuple[float | None, str | None, str | None]


def read_workbook_rows(
    spark: SparkSession, source: Files, sheet: int | str, strict: bool = True
) -> DataFrame:
    """Read the rows of one sheet from each workbook, selected by zero-based index or by name.

    ``values`` is indexed by column. Each cell is a ``number``, ``text`` or ``other``, such as an error or a boolean.
    Adding ``serial_shift`` to a date cell gives its serial date in the 1900 date system.

    An unreadable sheet fails the job if ``strict``; otherwise the workbook's output ends with an ``error`` row.
    """
    files = read_files(spark, source, WORKBOOK_SUFFIX, {"format": "binaryFile"})
    files = files.select(*file_key_columns(spark, source, col("path")), "content")
    # The scan packs the largest files into one task. Repartitioning to avoid skew costs far less than decoding them.
    files = files.repartition(max(files.rdd.getNumPartitions(), 1))
    schema = StructType.fromDDL(_ROW_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def decode_workbook(
        mill_id: int, file_name: str, content: bytes
    ) -> Iterator[tuple]:
        try:
            for row in iter_sheet_rows(content, sheet):
                yield mill_id, file_name, None, *row
        except _CORRUPT_FILE_ERRORS as error:
            if strict:
                raise ValueError(
                    f"cannot read sheet {sheet!r} of {file_name}: {error!r}"
                ) from error
            yield mill_id, file_name, repr(error), None, None, None

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in decode_workbook(**file)
        )
        for chunk in itertools.batched(rows, _ROWS_PER_BATCH):
            yield pa.record_batch(
                list(map(list, zip(*chunk, strict=True))), schema=arrow_schema
            )

    return files.mapInArrow(decode_batches, schema)


def read_workbook_cells(
    spark: SparkSession, folder: str, sheet: int | str
) -> DataFrame:
    """Return one row per non-null cell: ``mill_id, file_name, row_no, col_no, cell_number, cell_text``."""
    rows = read_workbook_rows(spark, folder, sheet)
    cells = rows.select(
        *FILE_KEYS, "row_no", posexplode("values").alias("col_no", "cell")
    ).where(isnotnull("cell"))
    text = coalesce("cell.text", "cell.other")
    return cells.withColumns(
        {"cell_number": col("cell.number"), "cell_text": text}
    ).drop("cell")


def iter_sheet_rows(
    content: bytes, sheet: int | str
) -> Iterator[tuple[int, int, list[CellValue | None]]]:
    """Yield ``serial_shift, row_no, values`` for each row of one sheet in a workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        relationships = list(
            ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
        )
        uses_1904_dates = any(
            item.get("date1904") in ("1", "true")
            for item in workbook.iterfind("{*}workbookPr")
        )
        shared_strings = [
            _extract_rich_text(item)
            for relationship in relationships
            if relationship.attrib["Type"].endswith("/sharedStrings")
            for item in _iter_elements(archive, relationship, "si")
        ]
        row_no = -1
        for row in _iter_elements(
            archive, _find_sheet_relationship(workbook, relationships, sheet), "row"
        ):
            row_no = int(row.get("r", row_no + 2)) - 1
            yield DAYS_1900_TO_1904 * uses_1904_dates, row_no, _parse_row_values(
                row, shared_strings
            )


def _find_sheet_relationship(
    workbook: Element, relationships: list[Element], sheet: int | str
) -> Element:
    sheets = workbook.findall("{*}sheets/{*}sheet")
    sheet_element = (
        sheets[sheet]
        if isinstance(sheet, int)
        else {item.get("name"): item for item in sheets}[sheet]
    )
    attributes = {
        name.rpartition("}")[2]: value for name, value in sheet_element.items()
    }
    return {relationship.get("Id"): relationship for relationship in relationships}[
        attributes["id"]
    ]


def _iter_elements(
    archive: zipfile.ZipFile, relationship: Element, tag: str
) -> Iterator[Element]:
    """Stream the elements with the given tag from the XML part that a relationship targets."""
    with archive.open(
        posixpath.normpath(posixpath.join("/xl", relationship.attrib["Target"]))[1:]
    ) as part:
        for _, element in ElementTree.iterparse(part):
            if element.tag.endswith("}" + tag):
                yield element
                element.clear()


def _parse_row_values(
    row: Element, shared_strings: list[str]
) -> list[CellValue | None]:
    values: dict[int, CellValue | None] = {}
    col_no = -1
    for cell in row.iterfind("{*}c"):
        address = cell.get("r")
        col_no = (
            _parse_column_index(address.rstrip("0123456789")) if address else col_no + 1
        )
        values[col_no] = _parse_cell_value(cell, shared_strings)
    return [values.get(position) for position in range(max(values, default=-1) + 1)]


def _parse_cell_value(cell: Element, shared_strings: list[str]) -> CellValue | None:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(cell.tag[:-1] + "v")
    if cell_type == "inlineStr":
        return next(
            ((None, _extract_rich_text(item), None) for item in cell.iterfind("{*}is")),
            None,
        )
    if not raw_value:
        return None
    if cell_type == "n":
        return float(raw_value), None, None
    if cell_type in ("s", "str"):
        return (
            None,
            (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else _unescape(raw_value)
            ),
            None,
        )
    return None, None, str(raw_value != "0").upper() if cell_type == "b" else raw_value


@lru_cache(_MAX_COLUMNS)
def _parse_column_index(letters: str) -> int:
    """Convert column letters such as ``AB`` to a zero-based index."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def _extract_rich_text(item: Element) -> str:
    """Return the text of a string item, concatenating rich text runs and skipping phonetic hints."""
    return "".join(
        _unescape(node.text or "")
        for node in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )


def _unescape(text: str) -> str:
    """Decode the ``_xHHHH_`` escapes that workbooks use for characters not allowed in XML."""
    return re.sub(r"_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)
