"""Jobs that load the refiner table from historian exports or point writes, fill its gaps, and add energy metrics.

Every job upserts individual fields into the same table, so it can be rerun for any refiners and period. A historian
load overwrites the values stored at the time it runs, including logged writes, and is itself overwritten by logged
writes newer than those. Interpolated values never overwrite a measurement, and any measurement overwrites them.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    unix_seconds,
    when,
)

from millrace.functions.energy import (
    compute_production_rate,
    get_pulp_consistency,
    compute_unit_power,
)
from millrace.functions.numbers import any_not_null, round_float_noise, truncate_to_long
from millrace.functions.times import (
    ALL_TIME,
    DAY,
    HOUR,
    SECOND,
    TimestampLike,
    Period,
    bucket_start,
    month_start,
)
from millrace.operators.columns import drop_empty_rows, to_wide, round_columns
from millrace.operators.interpolation import (
    find_anchor_months,
    get_covered_months,
    interpolate_grid,
    compute_grid_coverage,
    select_period_with_anchors,
)
from millrace.operators.latest import get_latest_fields, stamp_of
from millrace.operators.series import union_series
from millrace.plans.historian import TAG_POINTS, export_points, open_point_store
from millrace.plans.tag_merge import DICTIONARY_FEED
from millrace.schemas import REFINER_FIELDS, columns_ddl
from millrace.session import bounded_tasks, broadcast_if_small, new_scratch_path
from millrace.sinks.folders import Versions
from millrace.sinks.point_table import PointTable, TableSpec
from millrace.sources.lines import load_lines
from millrace.sources.tables import Source, load_table, read_table, table_path

SERIES_KEYS = ("mill_id", "refiner")
POINT_KEYS = (*SERIES_KEYS, "ts")
GRID_SECONDS = 15

# Refiners with meters on their flow and both motors, and the fields required to compute unit power.
METERED_REFINERS = ("LB_A", "LB_B", "LB_C", "NB_A", "NB_C")
METERED_FIELDS = ("flow_m", "kw1", "kw2")

# Maps each unit-power field to the motor power field it is derived from.
UNIT_POWER_FIELDS = {"kw_bu1": "kw1", "kw_bu2": "kw2"}

# Maps each field that is truncated to an integer in gap-filled rows to the column that preserves the original measurement.
UNTRUNCATED_FIELDS = {"am2": "am2_uncut", "flow_s": "flow_s_uncut"}

# Minimum write_id for values that a job loads or derives; among these, the latest run wins. Interpolated values have none.
JOB_WRITE_ID = 0

REFINER_TABLE = TableSpec(
    f"mill_id bigint, refiner string, ts timestamp, write_id bigint, {columns_ddl(REFINER_FIELDS)}, "
    f"prod double, {columns_ddl(UNIT_POWER_FIELDS)}, {columns_ddl(UNTRUNCATED_FIELDS.values())}",
    keys=POINT_KEYS,
    precedence=["write_id"],
    per_field=True,
    split_by="refiner",
)

WRITE_LEDGER = TableSpec(
    "mill_id bigint, refiner string, ts timestamp, write_id bigint",
    keys=[*POINT_KEYS, "write_id"],
)

# Index of the months with measurements per series and field, used to find interpolation anchors without a full scan.
MONTH_INDEX = TableSpec(
    "mill_id bigint, refiner string, signal_name string, month timestamp",
    [*SERIES_KEYS, "signal_name", "month"],
    time=None,
)


def merge_writes(
    writes: DataFrame, fields: Sequence[str] = REFINER_FIELDS
) -> DataFrame:
    """Merge writes into one row per point with the latest finite value of each field, dropping empty points."""
    return get_latest_fields(
        drop_empty_rows(writes, fields), POINT_KEYS, "write_id", fields
    )


def filter_refiner_entries(
    dictionary: DataFrame, refiners: Sequence[str] | None = None
) -> DataFrame:
    """Return the tag dictionary entries that map to a field of the given refiners (default: all refiners)."""
    entries = dictionary.where(
        (col("machine") != DICTIONARY_FEED) & col("field_name").isin(*REFINER_FIELDS)
    )
    return (
        entries if refiners is None else entries.where(col("machine").isin(*refiners))
    )


def map_tags_to_fields(
    tag_points: DataFrame, entries: DataFrame, may_have_ties: bool = True
) -> DataFrame:
    """Pivot tag points into refiner points. If two tags map to the same field, the first dictionary entry wins.

    Ties are resolved in favour of the last file, line and cell. They cannot occur if every point and every ``entry_id``
    is unique; in that case, ``may_have_ties=False`` replaces two sorts and two shuffles with one hash aggregate.
    """
    joined = tag_points.join(entries, col("tag_id") == col("raw_tag")).withColumn(
        "refiner", col("machine")
    )
    if not may_have_ties:
        field_cols = {
            name: when(col("field_name") == name, col("reading"))
            for name in REFINER_FIELDS
        }
        return get_latest_fields(
            joined.withColumns(field_cols),
            POINT_KEYS,
            bitwise_not("entry_id"),
            REFINER_FIELDS,
        )
    precedence = struct(bitwise_not("entry_id"), *TAG_POINTS.precedence)
    grouped = joined.groupBy("ts", *SERIES_KEYS, "field_name")
    return to_wide(
        grouped.agg(max_by("reading", precedence).alias("reading")),
        POINT_KEYS,
        REFINER_FIELDS,
    )


def with_production(points: DataFrame) -> DataFrame:
    """Add the production rate ``prod``, computed from the measured flow and the fixed pulp consistency."""
    return points.withColumn(
        "prod", compute_production_rate(get_pulp_consistency("refiner"), "flow_m")
    )


def with_unit_power(points: DataFrame) -> DataFrame:
    """Add ``prod`` and both motors' power per ton, ``kw_bu1`` and ``kw_bu2``."""
    unit_power_cols = {
        name: compute_unit_power(power_field, "prod")
        for name, power_field in UNIT_POWER_FIELDS.items()
    }
    return with_production(points).withColumns(unit_power_cols)


def is_metered() -> Column:
    """Return a predicate for points of metered refiners that have a flow or power reading."""
    return col("refiner").isin(*METERED_REFINERS) & any_not_null(METERED_FIELDS)


def build_energy_report(
    points: DataFrame, seconds: int, bucket_name: str, count_name: str = "n_points"
) -> DataFrame:
    """Compute mean production and unit power per refiner and time bucket."""
    means = [avg(name).alias(f"mean_{name}") for name in ("prod", *UNIT_POWER_FIELDS)]
    grouped = points.groupBy(
        *SERIES_KEYS, bucket_start("ts", seconds).alias(bucket_name)
    )
    return grouped.agg(count("*").alias(count_name), *means)


def restore_measured_values(stamped_points: DataFrame) -> DataFrame:
    """Recover the original measurements by removing interpolated values and restoring truncated ones."""
    measured_cols = {
        name: when(isnotnull(stamp_of(name)), col(name)) for name in REFINER_FIELDS
    }
    for name, untruncated in UNTRUNCATED_FIELDS.items():
        was_truncated = (col(stamp_of(untruncated)) == col(stamp_of(name))) & (
            truncate_to_long(round_float_noise(untruncated)) == col(name)
        )
        measured_cols[name] = when(was_truncated, col(untruncated)).otherwise(
            measured_cols[name]
        )
    return stamped_points.withColumns(measured_cols).where(any_not_null(REFINER_FIELDS))


def interpolate_gaps(points: DataFrame, period: Period) -> DataFrame:
    """Interpolate a period and return the grid rows that had missing values, with all their fields."""
    points_with_anchors = select_period_with_anchors(
        points, SERIES_KEYS, REFINER_FIELDS, GRID_SECONDS, period
    )
    grid = interpolate_grid(
        points_with_anchors, SERIES_KEYS, REFINER_FIELDS, GRID_SECONDS
    )
    filled = grid.where(col("had_hole") & period.holds("ts")).drop("had_hole")
    return round_columns(filled, REFINER_FIELDS).withColumns(
        {name: truncate_to_long(name) for name in UNTRUNCATED_FIELDS}
    )


def open_refiner_table(spark: SparkSession, path: str) -> PointTable:
    """Open the refiner table, which is partitioned by refiner."""
    return PointTable(spark, path, REFINER_TABLE)


def load_writes(
    spark: SparkSession, source: Source, target: str, keep_ledger: bool = False
) -> None:
    """Upsert a batch of partial point writes into the refiner table. Batches may overlap and arrive in any order.

    If ``keep_ledger`` is true, also record the write IDs for :func:`read_with_write_counts`.
    """
    writes = drop_empty_rows(
        read_table(spark, source, "refiner_points"), REFINER_FIELDS
    )
    if keep_ledger:
        _ledger(spark, target).upsert(writes)
    _update_month_index(open_refiner_table(spark, target).upsert(writes), target)


def read_with_write_counts(spark: SparkSession, table: str) -> DataFrame:
    """Read the measured fields of the stored points, with the number of distinct writes per point."""
    write_counts = _ledger(spark, table).read().groupBy(*POINT_KEYS).count()
    points = (
        open_refiner_table(spark, table)
        .read()
        .join(write_counts, list(POINT_KEYS), "left")
    )
    return points.select(
        *POINT_KEYS, coalesce("count", lit(0)).alias("n_writes"), *REFINER_FIELDS
    )


def split_exports(
    spark: SparkSession,
    source: Source,
    dictionary: Source,
    target: str,
    refiners: Sequence[str] | None = None,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    sheet: int | str | None = None,
) -> DataFrame:
    """Load refiner exports into the refiner table under the canonical field names, and return the written rows."""
    entries = filter_refiner_entries(
        read_table(spark, dictionary, "tag_dictionary"), refiners
    )
    with export_points(spark, source, target, "refiner", "UTC", sheet) as tag_points:
        return _store_refiner_points(
            map_tags_to_fields(
                tag_points.where(Period(start, end).holds("ts")), entries
            ),
            target,
            refiners,
        )


def split_store(
    spark: SparkSession,
    store_path: str,
    dictionary: Source,
    target: str,
    refiners: Sequence[str] | None = None,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Load the refiner table from the historian point store, and return the written rows.

    Only the requested months and tags are read from the store, and no export is reread. Refiners and periods can be
    loaded in separate batches (e.g. two months at a time), in any order and more than once.
    """
    entries = filter_refiner_entries(
        read_table(spark, dictionary, "tag_dictionary"), refiners
    )
    tags = entries.select("entry_id", "raw_tag").distinct().collect()
    may_have_ties = len({entry_id for entry_id, _ in tags}) < len(tags)
    point_store = open_point_store(spark, store_path)
    period = Period(start, end)
    points = point_store.read(period, together=["mill_id", "ts"]).where(
        col("tag_id").isin([tag for _, tag in tags])
    )
    with bounded_tasks(spark, point_store.count_unmerged(period)):
        return _store_refiner_points(
            map_tags_to_fields(points, entries, may_have_ties), target, refiners
        )


def fill_gaps(
    spark: SparkSession,
    table: str,
    refiners: Sequence[str] | None = None,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Interpolate the stored series on the 15-second grid, then write back and return the gap-filled rows.

    Only measured values, including those outside the period, are used as interpolation anchors. Reruns are therefore
    idempotent for any period unless a late write has arrived, in which case they correct the earlier interpolation.

    A run for a bounded period reads only that period's months and the months containing its nearest anchors. These are
    looked up in the month index, which the first such run builds from the whole table and later loads keep up to date.
    """
    refiner_table = open_refiner_table(spark, table)
    period = Period(start, end)
    measured = restore_measured_values(
        _read_period_with_anchors(refiner_table, table, period, refiners)
    )
    # A truncated measurement is written back with its original precedence, and its original value is stored alongside.
    has_fraction = greatest(*[col(name) % 1 != 0 for name in UNTRUNCATED_FIELDS])
    originals = measured.where(period.holds("ts") & has_fraction).select(
        *POINT_KEYS,
        *map(stamp_of, UNTRUNCATED_FIELDS),
        *[
            col(name).alias(untruncated)
            for name, untruncated in UNTRUNCATED_FIELDS.items()
        ],
    )
    stamps = {
        field: col(stamp_of(name))
        for name, untruncated in UNTRUNCATED_FIELDS.items()
        for field in (name, untruncated)
    }
    written = refiner_table.put(
        interpolate_gaps(measured, period).join(originals, list(POINT_KEYS), "left"),
        stamps,
    )
    return written.select(*POINT_KEYS, *REFINER_FIELDS).withColumns(
        {name: truncate_to_long(name) for name in UNTRUNCATED_FIELDS}
    )


def add_production(
    spark: SparkSession,
    table: str,
    refiners: Sequence[str] | None = None,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Upsert the production rate for stored points with a flow reading and a known pulp type, and return those points."""
    refiner_table = open_refiner_table(spark, table)
    points = with_production(refiner_table.read(Period(start, end), refiners)).where(
        isnotnull("prod")
    )
    refiner_table.put(_with_job_write_id(points.select(*POINT_KEYS, "prod")))
    return points.select(*POINT_KEYS, "flow_m", "prod")


def add_unit_power(
    spark: SparkSession,
    table: str,
    refiners: Sequence[str] = METERED_REFINERS,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Upsert both motors' power per ton for stored points with a flow or power reading, and return those points."""
    refiner_table = open_refiner_table(spark, table)
    points = with_unit_power(
        refiner_table.read(Period(start, end), refiners).where(
            any_not_null(METERED_FIELDS)
        )
    )
    refiner_table.put(
        _with_job_write_id(points.select(*POINT_KEYS, *UNIT_POWER_FIELDS))
    )
    return points.select(*POINT_KEYS, "prod", *UNIT_POWER_FIELDS)


def energy_from_exports(
    spark: SparkSession,
    source: Source,
    dictionary: Source,
    target: str,
    sheet: int | str | None = None,
) -> DataFrame:
    """Load a directory of refiner exports, upsert their energy metrics, and return the hourly report.

    The metrics are computed from the stored points, which may include fields that are missing from these exports.
    """
    split_exports(spark, source, dictionary, target, sheet=sheet)
    refiner_table = open_refiner_table(spark, target)
    points = with_unit_power(refiner_table.read_touched(SERIES_KEYS, SECOND))
    unit_power_cols = [
        when(is_metered(), col(name)).alias(name) for name in UNIT_POWER_FIELDS
    ]
    refiner_table.put(
        _with_job_write_id(points.select(*POINT_KEYS, "prod", *unit_power_cols))
    )
    return build_energy_report(points.where(is_metered()), HOUR, "hour_start")


def _store_refiner_points(
    points: DataFrame, target: str, refiners: Sequence[str] | None = None
) -> DataFrame:
    written = open_refiner_table(points.sparkSession, target).override(
        _with_job_write_id(points), refiners
    )
    _update_month_index(written, target)
    return written.select(*POINT_KEYS, *REFINER_FIELDS)


def _read_period_with_anchors(
    refiner_table: PointTable,
    table: str,
    period: Period,
    refiners: Sequence[str] | None,
) -> DataFrame:
    """Read points and their version stamps for a period's months and the months with each series' nearest anchors."""
    months = period.whole_months()
    period_points = refiner_table.read(months, refiners, stamps=True)
    if period == ALL_TIME:
        return period_points
    index = PointTable(refiner_table.spark, _month_index_path(table), MONTH_INDEX)
    if not Versions(refiner_table.spark, _month_index_path(table)).latest():
        index.put(
            get_covered_months(
                restore_measured_values(refiner_table.read(stamps=True)),
                SERIES_KEYS,
                REFINER_FIELDS,
                GRID_SECONDS,
            )
        )
    covered_months = (
        index.read()
        if refiners is None
        else index.read().where(col("refiner").isin(*refiners))
    )
    anchor_months = broadcast_if_small(
        find_anchor_months(covered_months, SERIES_KEYS, months)
    )

    def read_anchor_month(month: datetime) -> DataFrame:
        points = refiner_table.read(
            Period(month, month).whole_months(), refiners, stamps=True
        )
        return (
            points.withColumn("month", month_start("ts"))
            .join(anchor_months, anchor_months.columns, "left_semi")
            .drop("month")
        )

    month_starts = anchor_months.select(unix_seconds("month")).distinct().collect()
    return union_series(
        period_points,
        *[
            read_anchor_month(datetime.fromtimestamp(start, UTC))
            for (start,) in month_starts
        ],
    )


def _update_month_index(written: DataFrame, table: str) -> None:
    """Add newly loaded measurements to the month index, if it exists."""
    if Versions(written.sparkSession, _month_index_path(table)).latest():
        index = PointTable(written.sparkSession, _month_index_path(table), MONTH_INDEX)
        index.put(
            get_covered_months(written, SERIES_KEYS, REFINER_FIELDS, GRID_SECONDS)
        )


def _month_index_path(table: str) -> str:
    return f"{table.rstrip('/')}/months"


def _with_job_write_id(points: DataFrame) -> DataFrame:
    return points.withColumn("write_id", lit(JOB_WRITE_ID))


def _ledger(spark: SparkSession, table: str) -> PointTable:
    return PointTable(spark, f"{table.rstrip('/')}/ledger", WRITE_LEDGER)


def _load_refiner_table(spark: SparkSession, data_dir: str) -> str:
    table = new_scratch_path(spark, "refiners")
    load_writes(spark, table_path(data_dir, "refiner_points"), table)
    return table


def _load_exports_and_dictionary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, str]:
    return load_lines(spark, data_dir, "historian_files", "refiner"), table_path(
        data_dir, "tag_dictionary"
    )


def refiner_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historian points per refiner, mapped to the nine canonical field names."""
    return split_exports(
        spark,
        *_load_exports_and_dictionary(spark, data_dir),
        new_scratch_path(spark, "refiners"),
    )


def refiner_energy_from_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly production and power per ton for each metered refiner from the raw exports."""
    return energy_from_exports(
        spark,
        *_load_exports_and_dictionary(spark, data_dir),
        new_scratch_path(spark, "refiners"),
    )


def refiner_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled rows that interpolation writes back to the refiner table."""
    return fill_gaps(spark, _load_refiner_table(spark, data_dir))


def refiner_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each refiner's production rate, as written to the refiner table."""
    return add_production(spark, _load_refiner_table(spark, data_dir))


def refiner_unit_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metered refiner's power per ton, as written to the refiner table."""
    return add_unit_power(spark, _load_refiner_table(spark, data_dir))


def multi_field_scan(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2023-11-01 00:10:00",
    end: TimestampLike = "2024-02-29 23:59:59",
) -> DataFrame:
    """Return both motor power fields over an inclusive time range, for points that have at least one of them."""
    writes = load_table(spark, data_dir, "refiner_points").where(
        Period(start, end).holds("ts")
    )
    return merge_writes(writes, ["kw1", "kw2"])


def refiner_grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed, missing and off-grid values per refiner and field, relative to the 15-second grid."""
    points = merge_writes(load_table(spark, data_dir, "refiner_points"))
    return compute_grid_coverage(points, SERIES_KEYS, REFINER_FIELDS, GRID_SECONDS)


def filled_unit_power_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily production and power per ton on the interpolated grid, so that gaps do not bias the means."""
    points = merge_writes(
        load_table(spark, data_dir, "refiner_points").where(
            col("refiner").isin(*METERED_REFINERS)
        )
    )
    grid = interpolate_grid(points, SERIES_KEYS, METERED_FIELDS, GRID_SECONDS)
    return build_energy_report(
        with_unit_power(grid), DAY, "day_start", count_name="n_grid"
    )
