"""De-inking line metrics: production, energy per ton, and hourly and monthly statistics.

``line`` holds the historian signals and ``production`` the separately metered production, both with one row per
mill and timestamp. Non-finite values are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    percentile_approx,
    struct,
)

from millrace.functions.energy import (
    energy_per_ton,
    compute_production_rate,
    tons_per_hour,
)
from millrace.functions.numbers import finite_or_null, is_finite, round_float_noise
from millrace.functions.times import (
    ALL_TIME,
    HOUR,
    TimestampLike,
    Period,
    bucket_start,
    month_start,
)
from millrace.operators.columns import to_long
from millrace.operators.median import compute_exact_profile
from millrace.operators.series import (
    join_on_timestamp,
    bucket_means,
    scan_fields,
    union_series,
)
from millrace.schemas import LINE_SIGNALS
from millrace.session import broadcast_if_small, new_scratch_path
from millrace.sinks.exports import export_csv
from millrace.sinks.point_table import PointTable, TableSpec
from millrace.sources.tables import Source, load_table, read_table

KEY_SIGNALS = ("production", "temp_m", "power_m")

# Power and production counts are compared over periods of this many months.
COUNT_CHECK_MONTHS = 2

ENERGY_POINTS = TableSpec(
    "mill_id bigint, ts timestamp, kwh_per_ton double", keys=["mill_id", "ts"]
)

MONTHLY_PROFILE = TableSpec(
    "mill_id bigint, signal_name string, month_start timestamp, n_points bigint, mean_value double, "
    "median_value double, min_value double, min_ts timestamp, max_value double, max_ts timestamp",
    keys=["mill_id", "signal_name", "month_start"],
    time=None,
    split_by="signal_name",
)


def unpivot_signals(
    line: DataFrame,
    production: DataFrame,
    signals: Sequence[str],
    period: Period = ALL_TIME,
) -> DataFrame:
    """Unpivot signals from either table into ``mill_id, ts, signal_name, value`` rows."""
    line_signals = [name for name in signals if name != "production"]
    long_dfs = [to_long(line, ["mill_id", "ts"], line_signals)] if line_signals else []
    if "production" in signals:
        long_dfs.append(to_long(production, ["mill_id", "ts"], ["production"]))
    return union_series(*long_dfs).where(period.holds("ts"))


def scan_power_and_production(
    line: DataFrame, production: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the finite points of the power and production series."""
    return scan_fields(line, ["power_m"]), scan_fields(production, ["production"])


def measured_production(line: DataFrame) -> DataFrame:
    """Compute the production rate from measured consistency and flow, where both are finite."""
    rate = compute_production_rate("cons_m", "flow_m")
    points = line.where(is_finite("cons_m") & is_finite("flow_m"))
    return points.select(
        "mill_id",
        "ts",
        rate.alias("production"),
        tons_per_hour(rate).alias("tons_per_hour"),
    )


def count_points_by_period(points: DataFrame) -> DataFrame:
    """Count power and production points per mill and period of ``COUNT_CHECK_MONTHS`` months.

    The ``_only`` counts are meaningful only if the two series in ``points`` are joined on timestamp.
    """
    n_power = count("power_m")
    n_production = count("production")
    return points.groupBy(
        "mill_id", month_start("ts", COUNT_CHECK_MONTHS).alias("period_start")
    ).agg(
        n_power.alias("n_power"),
        n_production.alias("n_production"),
        (n_power == n_production).alias("counts_match"),
        count_if(isnull("production")).alias("n_power_only"),
        count_if(isnull("power_m")).alias("n_production_only"),
    )


def hourly_sums(values: DataFrame) -> DataFrame:
    """Count and sum the values per mill, signal and non-empty hour."""
    by_hour = values.groupBy(
        "mill_id", "signal_name", bucket_start("ts", HOUR).alias("hour_start")
    )
    return by_hour.agg(count("*").alias("n_points"), F.sum("value").alias("sum_value"))


def profile_by_month(values: DataFrame) -> DataFrame:
    """Compute count, mean, exact median, and min and max with their earliest timestamps, per mill, signal and month."""
    return compute_exact_profile(
        values.withColumn("month_start", month_start("ts")), MONTHLY_PROFILE.keys
    ).drop("n_null")


def energy_by_month(line: DataFrame, production: DataFrame) -> DataFrame:
    """Compute the monthly mean, exact median and maximum energy per ton over the power points where it is defined."""
    points = join_on_timestamp(
        *scan_power_and_production(line, production), how="left"
    ).withColumns(
        {
            "month_start": month_start("ts"),
            "value": round_float_noise(energy_per_ton("power_m", "production")),
        }
    )
    counts = col("n_points").alias("n_defined"), col("n_null").alias("n_undefined")
    profile = compute_exact_profile(points, ["mill_id", "month_start"])
    return profile.select(
        "mill_id",
        "month_start",
        *counts,
        "mean_value",
        "median_value",
        "max_value",
        "max_ts",
    )


def approximate_monthly_medians(
    line: DataFrame, signals: Sequence[str] = LINE_SIGNALS, accuracy: int = 5_000
) -> DataFrame:
    """Approximate monthly medians in one pass, with relative rank error at most ``1 / accuracy``.

    The count, min and max are exact.
    """
    signal_stats = [
        struct(
            lit(name).alias("signal_name"),
            count(finite_or_null(name)).alias("n_points"),
            F.min(finite_or_null(name)).alias("min_value"),
            F.max(finite_or_null(name)).alias("max_value"),
            percentile_approx(finite_or_null(name), 0.5, accuracy).alias(
                "median_approx"
            ),
        )
        for name in signals
    ]
    monthly = line.groupBy("mill_id", month_start("ts").alias("month_start")).agg(
        array(*signal_stats).alias("signals")
    )
    rows = monthly.select("mill_id", "month_start", inline("signals")).where(
        col("n_points") > 0
    )
    return rows.select(
        "mill_id",
        "signal_name",
        "month_start",
        "n_points",
        "min_value",
        "max_value",
        "median_approx",
    )


def find_first_count_mismatch(
    power_points: DataFrame, production_points: DataFrame
) -> DataFrame:
    """Return each mill's first period, if any, in which the power and production point counts differ."""
    mismatches = count_points_by_period(
        union_series(power_points, production_points)
    ).where(~col("counts_match"))
    first_mismatch = F.min(struct("period_start", "n_power", "n_production")).alias(
        "first"
    )
    return broadcast_if_small(
        mismatches.groupBy("mill_id").agg(first_mismatch).select("mill_id", "first.*")
    )


def filter_before_mismatch(points: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Keep the points before each mill's first mismatch, if any, as returned by :func:`find_first_count_mismatch`."""
    is_valid = isnull("period_start") | (col("ts") < col("period_start"))
    return (
        points.join(mismatches, "mill_id", "left")
        .where(is_valid)
        .select(*points.columns)
    )


def store_energy_per_ton(
    spark: SparkSession, line: Source, production: Source, target: str
) -> DataFrame:
    """Store kWh per ton for every power point (0 where undefined), and return the table.

    A mismatch between power and production point counts means that one series is incomplete. Each mill's output ends
    before its first mismatched period, which is exported to ``<target>/stopped``.
    """
    power_points, production_points = scan_power_and_production(
        *_read_inputs(spark, line, production)
    )
    mismatches = find_first_count_mismatch(power_points, production_points)
    export_csv(mismatches, f"{target.rstrip('/')}/stopped")

    points = join_on_timestamp(
        filter_before_mismatch(power_points, mismatches),
        filter_before_mismatch(production_points, mismatches),
        how="left",
    )
    table = PointTable(spark, target, ENERGY_POINTS)
    table.put(
        points.withColumn(
            "kwh_per_ton", coalesce(energy_per_ton("power_m", "production"), lit(0.0))
        )
    )
    return table.read()


def store_monthly_profile(
    spark: SparkSession,
    line: Source,
    production: Source,
    target: str,
    signals: Sequence[str] = KEY_SIGNALS,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Profile signals over every calendar month that overlaps the period, and return the stored table."""
    table = PointTable(spark, target, MONTHLY_PROFILE)
    period = Period(start, end).whole_months()
    table.put(
        profile_by_month(
            unpivot_signals(*_read_inputs(spark, line, production), signals, period)
        )
    )
    return table.read()


def export_hourly_with_production(
    spark: SparkSession,
    line: Source,
    production: Source,
    target: str,
    signal: str = "power_m",
    label: str | None = None,
) -> DataFrame:
    """Export and return the hourly means of a line signal (as column ``label``) and of production."""
    line, production = _read_inputs(spark, line, production)
    points = union_series(
        scan_fields(line, [signal]), scan_fields(production, ["production"])
    )
    hourly = bucket_means(points, [signal, "production"], HOUR)
    hourly = hourly.select(
        "mill_id",
        col("ts").alias("hour_start"),
        col(signal).alias(label or signal),
        "production",
    )
    return export_csv(hourly, target, order_by=["mill_id", "hour_start"])


def _read_inputs(
    spark: SparkSession, line: Source, production: Source
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, line, "line_points"), read_table(
        spark, production, "production_points"
    )


def _load_standard_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "line_points"), load_table(
        spark, data_dir, "production_points"
    )


def field_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2023-03-01",
    end: TimestampLike = "2023-05-01",
) -> DataFrame:
    """Return the motor power points between ``start`` and ``end``, inclusive."""
    return scan_fields(
        load_table(spark, data_dir, "line_points"), ["power_m"], Period(start, end)
    )


def series_outer_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join power and production on mill and exact timestamp."""
    return join_on_timestamp(
        *scan_power_and_production(*_load_standard_inputs(spark, data_dir))
    )


def row_count_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare power and production point counts per two-month period, and count the unmatched points."""
    return count_points_by_period(series_outer_align(spark, data_dir))


def production_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the line's production rate from its measured consistency and flow."""
    return measured_production(load_table(spark, data_dir, "line_points"))


def line_kwh_per_ton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy per ton at every power point before each mill's first count mismatch."""
    return store_energy_per_ton(
        spark,
        *_load_standard_inputs(spark, data_dir),
        new_scratch_path(spark, "energy-per-ton"),
    )


def kwh_per_ton_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly profile of energy per ton."""
    return energy_by_month(*_load_standard_inputs(spark, data_dir))


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly profile of production, temperature and power."""
    return store_monthly_profile(
        spark,
        *_load_standard_inputs(spark, data_dir),
        new_scratch_path(spark, "monthly-profile"),
    )


def monthly_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly medians of all line signals."""
    return approximate_monthly_medians(load_table(spark, data_dir, "line_points"))


def hourly_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly sums and counts of production, temperature and power."""
    return hourly_sums(
        unpivot_signals(*_load_standard_inputs(spark, data_dir), KEY_SIGNALS)
    )


def hourly_power_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the hourly means of power and production."""
    target = new_scratch_path(spark, "hourly-power")
    return export_hourly_with_production(
        spark, *_load_standard_inputs(spark, data_dir), target, "power_m", "power"
    )


def hourly_temperature_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the hourly means of temperature and production."""
    target = new_scratch_path(spark, "hourly-temperature")
    return export_hourly_with_production(
        spark, *_load_standard_inputs(spark, data_dir), target, "temp_m", "temperature"
    )
