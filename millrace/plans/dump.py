"""Sort, split, load and downsample dumps from the disperser's distributed control system (DCS)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_position,
    coalesce,
    col,
    exists,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    transform,
    unix_micros,
    when,
)

from millrace.functions.numbers import all_finite, floor_div, parse_number
from millrace.functions.times import MINUTE, TimestampLike, parse_time
from millrace.operators.columns import evaluate_once, round_columns
from millrace.operators.latest import get_latest_rows
from millrace.operators.running import with_row_numbers
from millrace.operators.series import bucket_means
from millrace.schemas import DCS_SIGNALS, TABLE_SCHEMAS, columns_ddl
from millrace.session import cached, materialize, new_scratch_path
from millrace.sinks.exports import export_csv
from millrace.sinks.point_table import PointTable, TableSpec
from millrace.sinks.quarantine import quarantine_cells
from millrace.sources.lines import FILE_KEYS, Outlined
from millrace.sources.sheets import SheetLayout, read_sheets, with_header
from millrace.sources.tables import Source, load_table, read_csv, read_table, table_path

# Minimum press inflow and disperser power for the production line to count as running.
RUNNING_THRESHOLDS = {"wp_in_m": 100, "disp_pwr_m": 100}

# Maximum number of file boundary keys that a sorted split collects to the driver.
MAX_FILE_BOUNDARIES = 10_000

DUMP_POINTS = TableSpec(
    f"mill_id bigint, ts timestamp, row_id bigint, {columns_ddl(DCS_SIGNALS)}",
    keys=["mill_id", "ts"],
    precedence=["row_id"],
)

# Raw exports from the plant database have no IDs, so a row's line number in its file is used as its row_id.
RAW_DUMP_POINTS = TableSpec(
    f"{DUMP_POINTS.schema}, file_name string", DUMP_POINTS.keys, ["file_name", "row_id"]
)
RAW_HEADERS = ["TIMESTAMP", *(name.upper() for name in DCS_SIGNALS)]

# Strings that represent a missing value in a raw dump.
_MISSING_VALUE_PATTERN = r"(?i)\A(|nan|[+-]?inf(inity)?)\z"


class IncompleteHeaderError(ValueError):
    """Raised when a dump's header is missing the timestamp column or a signal column."""


def is_running() -> Column:
    """Return a predicate for complete rows recorded while both the press and the disperser were running."""
    condition = isnotnull("ts") & all_finite(DCS_SIGNALS)
    for name, threshold in RUNNING_THRESHOLDS.items():
        condition &= col(name) >= threshold
    return condition


def running_points(dump: DataFrame) -> DataFrame:
    """Filter to running rows and deduplicate by mill and timestamp, keeping the highest ``row_id``."""
    running_df = dump.where(is_running()).select(
        *DUMP_POINTS.keys, "row_id", *DCS_SIGNALS
    )
    return get_latest_rows(running_df, DUMP_POINTS.keys, DUMP_POINTS.precedence)


def minute_matrix(dump: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """Build the feature matrix for correlation and forecasting from the running rows, by default one row per minute."""
    return round_columns(
        bucket_means(running_points(dump), sorted(DCS_SIGNALS), seconds).drop("n_rows"),
        DCS_SIGNALS,
    )


def downsample(
    points: DataFrame, seconds: int = MINUTE, origin: TimestampLike | None = None
) -> DataFrame:
    """Return ``minute_start``, ``n_rows`` and ``mean_<signal>`` (sorted by name) for each non-empty time bucket."""
    means = bucket_means(points, sorted(DCS_SIGNALS), seconds, origin=origin)
    return means.withColumnsRenamed(
        {"ts": "minute_start", **{name: f"mean_{name}" for name in DCS_SIGNALS}}
    )


def assign_load_slices(dump: DataFrame, num_slices: int = 5) -> DataFrame:
    """Split the running rows into equal-sized load slices by ``row_id`` order, with the remainder in the last slice."""
    numbered_df = with_row_numbers(
        dump.where(is_running()).select("row_id"), [], ["row_id"]
    )
    slice_size = floor_div("n_rows", num_slices)
    slice_no = when(
        col("row_no") < slice_size * (num_slices - 1), floor_div("row_no", slice_size)
    ).otherwise(num_slices - 1)
    return numbered_df.select(
        "row_id", "row_no", slice_no.cast("int").alias("slice_no")
    )


def split_sorted(
    spark: SparkSession,
    source: Source,
    target: str,
    rows_per_file: int = 1_000_000,
    max_borders: int = MAX_FILE_BOUNDARIES,
) -> DataFrame:
    """Sort a CSV dump by timestamp into files of ``rows_per_file`` rows, and return each row's file and position.

    File ``n`` is named ``part-0000n-*.csv``. A rerun overwrites the export. Row numbers are computed on the key columns
    only; the full rows are range-partitioned by each file's first key, so they are shuffled once. With more than
    ``max_borders`` files, the full rows are numbered directly instead. This produces the same files and avoids
    collecting keys to the driver, at the cost of a second shuffle.
    """
    dump = read_csv(spark, source, TABLE_SCHEMAS["dcs_dump"]).drop("arrived_at")
    sort_order = [col("ts").asc_nulls_last(), col("row_id")]
    positions_df = with_row_numbers(
        materialize(dump.select("row_id", "mill_id", "ts")), [], sort_order
    ).withColumns(
        {
            "file_no": floor_div("row_no", rows_per_file),
            "row_in_file": col("row_no") % rows_per_file,
        }
    )
    sort_key = array(coalesce(unix_micros("ts"), lit(2**63 - 1)), "row_id")
    [(n_rows,)] = positions_df.select("n_rows").take(1) or [(1,)]
    n_files = -(-n_rows // rows_per_file)
    if n_files <= max_borders:
        boundaries = sorted(
            first_key
            for (first_key,) in positions_df.where(col("row_in_file") == 0)
            .select(sort_key)
            .collect()
        )
        partitioned_df = dump.repartitionById(
            n_files, _last_not_after(boundaries, sort_key)
        )
    else:
        partitioned_df = with_row_numbers(dump, [], sort_order).repartitionById(
            n_files, floor_div("row_no", rows_per_file).cast("int")
        )
    export_csv(
        partitioned_df.sortWithinPartitions(*sort_order).select(
            "mill_id", "ts", *DCS_SIGNALS
        ),
        target,
    )
    return positions_df.drop("row_no", "n_rows")


def _last_not_after(boundaries: list[list[int]], key: Column) -> Column:
    """Binary-search the sorted ``boundaries`` for the index of the last one that is less than or equal to ``key``."""
    if len(boundaries) < 2:
        return lit(0)
    boundary_array = expr(
        f"array({', '.join(f'array({micros}L, {row_id}L)' for micros, row_id in boundaries)})"
    )
    steps = lit([1 << power for power in reversed(range(len(boundaries).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda idx, step: idx
        + when(get(boundary_array, idx + step) <= key, step).otherwise(0),
    )


def load_dump(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Load the running rows of a CSV dump into the point table, and return all stored points."""
    table = PointTable(spark, target, DUMP_POINTS)
    table.put(running_points(read_csv(spark, source, TABLE_SCHEMAS["dcs_dump"])))
    return table.read().drop(*DUMP_POINTS.precedence)


def load_raw_dumps(
    spark: SparkSession,
    source: Source,
    target: str,
    mill: int | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Upsert the complete running rows of raw CSV exports from the plant database, and return all stored points.

    Each file is parsed using its own header. If any header is missing TIMESTAMP or an upper-case signal name, nothing
    is loaded. ``mill`` overrides the mill ID derived from the file path. Rows are deduplicated by mill and timestamp,
    keeping the last by file name and line number. Invalid timestamps and non-numeric values are quarantined.
    ``target`` can be used as the source for downsampling, correlation and forecasting.
    """
    sheets = read_sheets(spark, source, SheetLayout(header_line=0, strip_return=True))
    missing_columns = array_except(lit(RAW_HEADERS), "cells").alias("missing")
    headers = sheets.outline.where(col("line_no") == 0).select(
        *FILE_KEYS, missing_columns
    )
    if bad_header := headers.where(size("missing") > 0).orderBy(*FILE_KEYS).first():
        raise IncompleteHeaderError(
            f"{bad_header.file_name} of mill {bad_header.mill_id} lacks {', '.join(bad_header.missing)}"
        )

    table = PointTable(spark, target, RAW_DUMP_POINTS)
    mill_id = coalesce(lit(mill), "mill_id")
    with cached(
        _parse_raw_dump(sheets, zone).withColumn("mill_id", mill_id)
    ) as parsed_df:
        unparsed_df = parsed_df.select(*FILE_KEYS, "line_no", "ts", inline("unread"))
        quarantine_cells(
            target,
            "dump",
            unparsed_df.where(~col("text").rlike(_MISSING_VALUE_PATTERN)),
            lit(True),
        )
        table.upsert(
            parsed_df.where(col("is_filled") & is_running()).withColumnRenamed(
                "line_no", "row_id"
            )
        )
    return table.read().drop("file_name").withColumnRenamed("row_id", "line_no")


def _parse_raw_dump(sheets: Outlined, zone: str) -> DataFrame:
    """Parse data rows into ``ts``, signals, a completeness flag (``is_filled``) and any unparsed cells (``unread``)."""
    columns = ["ts", *DCS_SIGNALS]
    positions = transform(
        lit(RAW_HEADERS),
        lambda header_name: (array_position("header", header_name) - 1).cast("int"),
    )
    rows = with_header(sheets, 0, positions=positions, width=size("header"))
    cell_nos = [col("positions")[i] for i in range(len(columns))]
    raw_values = [get("cells", cell_no) for cell_no in cell_nos]
    # Parse all signals in one transform: one expression per signal generates a method too large for the JVM to compile.
    signal_values = transform(
        F.slice("positions", 2, len(DCS_SIGNALS)),
        lambda cell_no: parse_number(get("cells", cell_no)),
    )
    parsed_df = evaluate_once(
        rows, ts=parse_time(raw_values[0], zone, fraction=True), numbers=signal_values
    )
    parsed_df = parsed_df.withColumns(
        {name: col("numbers")[i] for i, name in enumerate(DCS_SIGNALS)}
    )
    is_filled = (size("cells") >= col("width")) & ~array_position("cells", "").between(
        1, col("width")
    )
    parse_failures = [
        when(isnull(name), struct(cell_no.alias("cell_no"), raw_value.alias("text")))
        for name, cell_no, raw_value in zip(columns, cell_nos, raw_values, strict=True)
    ]
    unparsed_cells = when(
        isnull("ts") | exists("numbers", isnull), array_compact(array(*parse_failures))
    )
    return parsed_df.select(
        *FILE_KEYS,
        "line_no",
        *columns,
        is_filled.alias("is_filled"),
        unparsed_cells.alias("unread"),
    )


def export_downsampled(
    spark: SparkSession,
    source: Source,
    target: str,
    seconds: int = MINUTE,
    origin: TimestampLike | None = None,
) -> DataFrame:
    """Downsample the running rows of a Parquet dump, export the bucket means as CSV, and return them."""
    means = downsample(
        running_points(read_table(spark, source, "dcs_dump")), seconds, origin
    )
    return export_csv(means, target, order_by=["mill_id", "minute_start"])


def dcs_minute_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 60-second means of all signals as forecasting input, and return them."""
    return export_downsampled(
        spark, table_path(data_dir, "dcs_dump"), new_scratch_path(spark, "minute-means")
    )


def dcs_positional_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each running row of the dump to one of five load slices."""
    return assign_load_slices(load_table(spark, data_dir, "dcs_dump"))
