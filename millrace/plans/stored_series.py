"""Store line signals as bucketed series partitioned by month, and join them without a shuffle."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from millrace.functions.energy import energy_per_ton
from millrace.functions.times import TimestampLike, Period
from millrace.operators.series import join_on_timestamp, scan_fields, union_series
from millrace.plans.line import filter_before_mismatch, find_first_count_mismatch
from millrace.session import new_scratch_path
from millrace.sinks.series_store import StoredSeries, store_series
from millrace.sources.tables import Source, read_table, table_path


def store_signals(
    spark: SparkSession,
    source: Source,
    target: str,
    signals: Sequence[str],
    buckets: int | None = None,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Store the finite values of the given line signals, or of ``production``, as a series and return the stored points.

    Whole months from ``start`` (inclusive) to ``end`` (exclusive) are read and overwritten; other months are unchanged.
    Series that will be joined need the same number of ``buckets``, which defaults to the number of shuffle partitions
    on the first write. Each bucket of a month is read by one task, so choose enough to keep each under a few gigabytes.
    """
    points = read_table(
        spark, source, "production_points" if "production" in signals else "line_points"
    )
    period = (
        Period(start, end, closed="start").whole_months() if start or end else Period()
    )
    return store_series(scan_fields(points, signals), target, buckets, period).read(
        period
    )


def align_stored(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    how: Literal["full", "left", "inner"] = "full",
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Join two stored series on exact timestamps, using a bucketed sort-merge join for each month."""
    left_series = StoredSeries(spark, left_path)
    right_series = StoredSeries(spark, right_path)
    period = Period(start, end)

    def join_month(month: int | None) -> DataFrame:
        month_dfs = [
            series.read_month(month).where(period.holds("ts"))
            for series in (left_series, right_series)
        ]
        return join_on_timestamp(month_dfs[0].hint("merge"), month_dfs[1], how)

    return union_series(
        *map(
            join_month,
            sorted({*left_series.months(period), *right_series.months(period)})
            or [None],
        )
    )


def energy_from_stored(
    spark: SparkSession, power_path: str, production_path: str
) -> DataFrame:
    """Compute kWh per ton for each point of a stored power series, defaulting to 0 where undefined.

    Each mill's results end before its first two-month period in which the power and production point counts differ,
    since a mismatch means that one series is incomplete. Only those counts are shuffled.
    """
    mismatches = find_first_count_mismatch(
        StoredSeries(spark, power_path).read(),
        StoredSeries(spark, production_path).read(),
    )
    points = filter_before_mismatch(
        align_stored(spark, power_path, production_path, "left"), mismatches
    )
    energy = coalesce(energy_per_ton("power_m", "production"), lit(0.0))
    return points.select("mill_id", "ts", energy.alias("kwh_per_ton"))


def stored_series_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored power and production series on exact timestamps, and add energy per ton where it is defined."""
    power_path, production_path = (
        new_scratch_path(spark, f"{name}-series") for name in ("power", "production")
    )
    store_signals(spark, table_path(data_dir, "line_points"), power_path, ["power_m"])
    store_signals(
        spark,
        table_path(data_dir, "production_points"),
        production_path,
        ["production"],
    )
    return align_stored(spark, power_path, production_path).withColumn(
        "kwh_per_ton", energy_per_ton("power_m", "production")
    )


def stored_series_energy(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01"
) -> DataFrame:
    """Compute energy per ton, with the point count check, from series stored in two incremental loads split at ``cutoff``."""
    power_path, production_path = (
        new_scratch_path(spark, f"{name}-series") for name in ("power", "production")
    )
    for bounds in ({"end": cutoff}, {"start": cutoff}):
        store_signals(
            spark,
            table_path(data_dir, "line_points"),
            power_path,
            ["power_m"],
            **bounds,
        )
        store_signals(
            spark,
            table_path(data_dir, "production_points"),
            production_path,
            ["production"],
            **bounds,
        )
    return energy_from_stored(spark, power_path, production_path)
