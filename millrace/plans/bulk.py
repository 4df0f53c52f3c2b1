"""Bulk loads of headerless time-keyed datasets, and of analysis sheets without timestamps and their statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    substring_index,
    timestamp_seconds,
    transform,
    transform_values,
    when,
)

from millrace.functions.numbers import any_not_null, floor_div, parse_number
from millrace.functions.times import parse_epoch_seconds
from millrace.operators.columns import evaluate_once
from millrace.operators.running import BLOCK_ROWS, running_sum, with_running_columns
from millrace.operators.sampling import exact_sample
from millrace.session import broadcast_if_small, cached, materialize, new_scratch_path
from millrace.sinks.folders import Versions
from millrace.sinks.point_table import PointTable, TableSpec
from millrace.sinks.quarantine import quarantine_cells
from millrace.sources.lines import FILE_KEYS, Outlined, load_lines
from millrace.sources.sheets import (
    SheetLayout,
    heading_cell,
    read_rows,
    read_sheets,
    with_header,
)
from millrace.sources.tables import Source

DATASETS = tuple(f"dataSet_{number}" for number in range(10))

# Expected columns of a headerless file. They are read as strings so that a malformed cell does not affect the others.
DATASET_FILE_COLUMNS = ("time_text", *DATASETS)

ANALYSIS_LAYOUT = SheetLayout(header_line=0)
ANALYSIS_FIELDS = ("A1", "B1", "C1")
FILE_ORDER_COLUMNS = (*FILE_KEYS, "line_no")

# Synthetic timestamp, in epoch seconds, assigned to the first row of the analysis sheets.
FIRST_ROW_EPOCH_SECONDS = 1_462_028_400

DATASET_POINTS = TableSpec(
    "dataset string, ts timestamp, reading double, file_name string, line_no bigint",
    keys=["dataset", "ts"],
    precedence=["file_name", "line_no"],
    split_by="dataset",
)

ANALYSIS_TABLES = TableSpec(
    "ts timestamp, table_name string, file_name string, line_no bigint, fields map<string, double>",
    keys=["table_name", "ts"],
    split_by="table_name",
)


def load_datasets(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Load files with a time key and ten value columns, upsert each column as a dataset, and return all datasets."""
    rows_df = evaluate_once(
        read_rows(spark, source), ts=parse_epoch_seconds(get("cells", 0))
    )
    # For lines with an invalid timestamp, keep only the timestamp cell.
    selected_cells = F.slice(
        "cells", 1, when(isnull("ts"), 1).otherwise(len(DATASET_FILE_COLUMNS))
    )
    cells_df = rows_df.select(
        *FILE_KEYS, "line_no", "ts", posexplode(selected_cells).alias("cell_no", "text")
    )
    table = PointTable(spark, target, DATASET_POINTS)
    dataset = get(lit(list(DATASET_FILE_COLUMNS)), "cell_no")
    with cached(
        cells_df.withColumn("reading", when(col("cell_no") > 0, parse_number("text")))
    ) as parsed_df:
        is_malformed = (col("cell_no") > 0) & isnull("reading") & (col("text") != "")
        quarantine_cells(target, "datasets", parsed_df, is_malformed)
        table.upsert(
            parsed_df.where(isnotnull("reading")).withColumn("dataset", dataset)
        )
    return table.read().drop(*DATASET_POINTS.precedence)


def parse_analysis_rows(sheets: Outlined) -> DataFrame:
    """Return each sheet's data rows with ``table_name`` and ``columns``, a map from heading to its first cell index."""
    headings = array_distinct(array_remove("header", ""))
    column_indexes = map_from_arrays(headings, transform(headings, heading_cell))
    table_name = substring_index("file_name", ".", 1)
    return with_header(
        sheets, header_line=0, columns=column_indexes, table_name=table_name
    ).drop("header")


def field_value(heading: str) -> Column:
    """Parse the cell under ``heading`` as a number; null if the sheet has no such heading."""
    return parse_number(get("cells", col("columns")[heading]))


def with_field_sum(df: DataFrame, headings: Sequence[str]) -> DataFrame:
    """Add ``calc``, the sum of the values under ``headings``, or null if all of them are null."""
    terms = {f"term_{i}": field_value(heading) for i, heading in enumerate(headings)}
    total = sum(coalesce(name, lit(0.0)) for name in terms)
    return (
        evaluate_once(df, **terms)
        .withColumn("calc", when(any_not_null(terms), total))
        .drop(*terms)
    )


def load_analysis_tables(
    spark: SparkSession,
    source: Source,
    target: str,
    first_second: int = FIRST_ROW_EPOCH_SECONDS,
    sheet: int | str | None = None,
) -> DataFrame:
    """Load CSV files or workbook sheets that have no timestamps, and return the standard fields.

    Rows are assigned consecutive seconds across all files. The stored ``fields`` map holds every named column of a
    sheet. Adding a file shifts the timestamps of later files, so every run overwrites the table. Timestamps are derived
    from the line number and the lengths of the preceding files, which avoids sorting the rows.
    """
    sheets = read_sheets(spark, source, ANALYSIS_LAYOUT, sheet)
    lengths_df = sheets.outline.groupBy(*FILE_KEYS).agg(
        F.max("line_no").alias("earlier")
    )
    offsets_df = with_running_columns(
        lengths_df, [], FILE_KEYS, {"earlier": running_sum("earlier", inclusive=False)}
    )
    rows_df = parse_analysis_rows(sheets).join(
        broadcast_if_small(offsets_df), list(FILE_KEYS)
    )
    ts = timestamp_seconds(first_second + col("earlier") + col("line_no") - 1)
    fields = transform_values(
        "columns", lambda _, cell_no: parse_number(get("cells", cell_no))
    )
    table = PointTable(spark, target, ANALYSIS_TABLES)
    table.replace(rows_df.withColumns({"ts": ts, "fields": fields}))
    standard_columns = {name.lower(): col("fields")[name] for name in ANALYSIS_FIELDS}
    return table.read().withColumns(standard_columns).drop("fields")


def table_means(
    spark: SparkSession, source: Source, fields: Sequence[str] = ANALYSIS_FIELDS
) -> DataFrame:
    """Return the row count and the means of the given fields for each analysis table."""
    means = [avg(field_value(name)).alias(f"{name.lower()}_avg") for name in fields]
    rows_df = parse_analysis_rows(read_sheets(spark, source, ANALYSIS_LAYOUT))
    return rows_df.groupBy("table_name").agg(count("*").alias("n_rows"), *means)


def sample_sums(
    spark: SparkSession,
    source: Source,
    target: str,
    fields: Sequence[str] = ("A1", "B1"),
    first_points: int = 150_000,
    size: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Sum ``fields`` for each table's first points, then write and return a random sample of exactly ``size`` sums.

    Each run overwrites the ``sample`` and ``too_small`` tables at ``target``; the latter lists the tables with too
    few points to sample.
    """
    df = parse_analysis_rows(read_sheets(spark, source, ANALYSIS_LAYOUT))
    df = df.withColumn("block", floor_div("line_no", BLOCK_ROWS))
    block_keys = ["table_name", *FILE_KEYS, "block"]
    sizes_df = materialize(
        with_field_sum(df, fields)
        .groupBy(*block_keys)
        .agg(count("calc").alias("n_points"))
    )

    # Reparse and sort only the few blocks that contain each table's first points.
    offset = F.sum("n_points").over(
        Window.partitionBy("table_name").orderBy(*block_keys)
    ) - col("n_points")
    first_blocks_df = broadcast_if_small(
        sizes_df.withColumn("earlier", offset).where(col("earlier") < first_points)
    )
    points_df = with_field_sum(df.join(first_blocks_df, block_keys), fields).where(
        isnotnull("calc")
    )
    point_no = col("earlier") + row_number().over(
        Window.partitionBy(*block_keys).orderBy("line_no")
    )
    candidates_df = points_df.withColumn("point_no", point_no).where(
        col("point_no") <= first_points
    )

    sample_df = exact_sample(
        candidates_df, ["table_name"], FILE_ORDER_COLUMNS, size, seed
    )
    sample_df = sample_df.select("file_name", "line_no", "table_name", "calc")
    counts = sizes_df.groupBy("table_name").agg(
        least(F.sum("n_points"), lit(first_points)).alias("n_candidates")
    )
    too_small_df = counts.where(col("n_candidates") < size)
    return Versions(spark, target).publish_tables(
        sample=sample_df, too_small=too_small_df
    )["sample"]


def analysis_table_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the means of A1, B1 and C1 for each analysis table."""
    return table_means(spark, load_lines(spark, data_dir, "bulk_files", "analysis"))


def analysis_sum_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 1,000 sums of A1 and B1 from the first 150,000 points of each analysis table."""
    lines = load_lines(spark, data_dir, "bulk_files", "analysis")
    return sample_sums(spark, lines, new_scratch_path(spark, "sum-sample"))
