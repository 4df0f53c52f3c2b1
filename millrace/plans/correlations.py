"""Correlation of signals with the line's motor power and with the disperser's steam and power."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from millrace.functions.statistics import correlation_p_value
from millrace.functions.times import HOUR, MINUTE
from millrace.operators.correlation import (
    approximate_spearman,
    compute_correlation_matrix,
    build_correlation_report,
    pearson_with_target,
    rank_by_abs_coefficient,
)
from millrace.operators.series import MILL_KEYS, feature_matrix
from millrace.plans.dump import minute_matrix, running_points
from millrace.schemas import DCS_SIGNALS, LINE_SIGNALS
from millrace.session import new_scratch_path
from millrace.sinks.exports import export_csv
from millrace.sources.tables import Source, load_table, read_table, table_path

SIGNIFICANCE_LEVEL = 0.05


def exclude_target(signals: Sequence[str], target_signal: str) -> list[str]:
    """Return all signals except the target signal."""
    return [name for name in signals if name != target_signal]


def top_correlated_signals(
    matrix: DataFrame, signals: Sequence[str], target_signal: str, count: int
) -> DataFrame:
    """Return each mill's top ``count`` signals by absolute Pearson coefficient, with their ``feature_rank``."""
    coefficients_df = pearson_with_target(
        matrix, MILL_KEYS, exclude_target(signals, target_signal), target_signal
    )
    rank = rank_by_abs_coefficient("pearson", MILL_KEYS).alias("feature_rank")
    return coefficients_df.select("mill_id", rank, "signal_name", "pearson").where(
        col("feature_rank") <= count
    )


def with_significance(
    coefficients_df: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Add the two-sided ``p_value`` of each Pearson coefficient and a ``significant`` flag."""
    p_values_df = coefficients_df.withColumn(
        "p_value", F.round(correlation_p_value("pearson", "n_pairs"), 6)
    )
    return p_values_df.withColumn("significant", col("p_value") < alpha)


def report_line_correlation(
    spark: SparkSession,
    source: Source,
    target: str,
    target_signal: str = "power_m",
    signals: Sequence[str] = LINE_SIGNALS,
    seconds: int = HOUR,
) -> DataFrame:
    """Export and return the correlation of each line signal with ``target_signal``, using time bucket means."""
    columns = [target_signal, *exclude_target(signals, target_signal)]
    matrix = feature_matrix(read_table(spark, source, "line_points"), columns, seconds)
    return _export_report(matrix, target, target_signal, signals)


def report_dump_correlation(
    spark: SparkSession,
    source: Source,
    target: str,
    target_signal: str = "hs_stm",
    signals: Sequence[str] = DCS_SIGNALS,
    seconds: int = MINUTE,
) -> DataFrame:
    """Export and return correlations with ``target_signal``, using time bucket means of a dump's running periods."""
    return _export_report(
        minute_matrix(read_table(spark, source, "dcs_dump"), seconds),
        target,
        target_signal,
        signals,
    )


def _export_report(
    matrix: DataFrame, target: str, target_signal: str, signals: Sequence[str]
) -> DataFrame:
    report_df = build_correlation_report(
        matrix, MILL_KEYS, exclude_target(signals, target_signal), target_signal
    )
    return export_csv(report_df, target, order_by=["mill_id", "pearson_rank"])


def _hourly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_matrix(
        load_table(spark, data_dir, "line_points"), LINE_SIGNALS, HOUR
    )


def feature_matrix_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly means of all line signals, for hours with non-null motor power."""
    return (
        _hourly_matrix(spark, data_dir)
        .where(isnotnull("power_m"))
        .withColumnRenamed("ts", "hour_start")
    )


def line_power_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlation of the hourly line signals with motor power."""
    return report_line_correlation(
        spark,
        table_path(data_dir, "line_points"),
        new_scratch_path(spark, "correlation"),
    )


def dcs_steam_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlation of the control-system minute means with heating steam."""
    return report_dump_correlation(
        spark, table_path(data_dir, "dcs_dump"), new_scratch_path(spark, "correlation")
    )


def top_features(spark: SparkSession, data_dir: str, count: int = 4) -> DataFrame:
    """Select the line signals most correlated with motor power as features for each mill's power forecast."""
    return top_correlated_signals(
        _hourly_matrix(spark, data_dir), LINE_SIGNALS, "power_m", count
    )


def correlation_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each line signal's correlation with motor power for statistical significance."""
    matrix = _hourly_matrix(spark, data_dir)
    return with_significance(
        pearson_with_target(
            matrix, MILL_KEYS, exclude_target(LINE_SIGNALS, "power_m"), "power_m"
        )
    )


def dcs_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the control-system signals, ranked per target signal."""
    return compute_correlation_matrix(
        minute_matrix(load_table(spark, data_dir, "dcs_dump")), MILL_KEYS, DCS_SIGNALS
    )


def dcs_spearman_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the Spearman correlation of each signal with disperser power, at full time resolution."""
    points_df = running_points(load_table(spark, data_dir, "dcs_dump"))
    return approximate_spearman(
        points_df, MILL_KEYS, exclude_target(DCS_SIGNALS, "disp_pwr_m"), "disp_pwr_m"
    )
