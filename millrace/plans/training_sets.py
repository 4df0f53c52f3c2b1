"""Scaled, split and windowed datasets for forecasting steam (by minute) and motor power (by hour)."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
)

from millrace.functions.numbers import round_float_noise
from millrace.functions.times import HOUR, MINUTE
from millrace.operators.scaling import MinMaxScale
from millrace.operators.series import MILL_KEYS, complete_feature_matrix
from millrace.operators.windows import (
    WindowBatch,
    is_last_of_subset,
    is_training,
    lag_name,
    lag_names,
    map_windows,
    sequence_records,
    chronological_split,
    with_lags,
    with_sequences,
    with_window_arrays,
)
from millrace.plans.dump import minute_matrix
from millrace.schemas import DCS_SIGNALS
from millrace.session import new_scratch_path
from millrace.sinks.exports import export_csv
from millrace.sinks.folders import Versions
from millrace.sources.tables import Source, load_table, read_table, table_path

# Window partition keys: a window never spans two mills or the train/test boundary.
SUBSET_KEYS = ("mill_id", "subset")

STEAM_SIGNAL = "hs_stm"
STEAM_SIGNALS = tuple(sorted(DCS_SIGNALS))

POWER_SIGNAL = "power_m"
POWER_INPUTS = ("flow_m", "speed_m", "valve_o", "energy_m")
POWER_SIGNALS = (*POWER_INPUTS, POWER_SIGNAL)

LONG_LOOK_BACK, SHORT_LOOK_BACK = 300, 3
SEQUENCE_LENGTH = 10

# Added to the min-max denominator when scaling sequences.
SEQUENCE_EPSILON = 1e-7


def build_minute_rows(dump: DataFrame) -> DataFrame:
    """Return a dump's running minutes with row numbers and a chronological train/test split."""
    return chronological_split(minute_matrix(dump), MINUTE)


def complete_hourly_means(
    line_points: DataFrame, signals: Sequence[str] = POWER_SIGNALS
) -> DataFrame:
    """Return the hourly means of the given signals, dropping hours where any signal is missing."""
    return complete_feature_matrix(line_points, signals, HOUR)


def build_hour_rows(
    line_points: DataFrame, signals: Sequence[str] = POWER_SIGNALS
) -> DataFrame:
    """Return the complete hourly means with row numbers and a chronological train/test split."""
    return chronological_split(complete_hourly_means(line_points, signals), HOUR)


def scale_by_full_range(
    df: DataFrame, signals: Sequence[str], epsilon: float = 0.0
) -> DataFrame:
    """Min-max scale the signals, fitting on each mill's full series, including the test period."""
    return MinMaxScale.fit(df, signals, epsilon=epsilon).transform(df)


def compute_window_checksums(
    df: DataFrame, signals: Sequence[str], target_signal: str, look_back: int
) -> DataFrame:
    """Return one audit row per sample, with its target, window bounds and two window checksums.

    ``weighted_sum`` weights each value by its row and signal position, so it detects reordering along either axis.
    """

    def compute_checksums(batch: WindowBatch) -> dict[str, np.ndarray]:
        inputs = batch.inputs
        weights = np.outer(
            np.arange(1.0, inputs.shape[1] + 1), np.arange(1.0, inputs.shape[2] + 1)
        )
        return {
            "window_sum": inputs.sum(axis=(1, 2)),
            "weighted_sum": np.einsum("srf,rf->s", inputs, weights),
        }

    samples = map_windows(
        df,
        SUBSET_KEYS,
        signals,
        look_back,
        compute_checksums,
        "window_sum double, weighted_sum double",
    )
    target = col(target_signal).alias("target")
    return samples.select(
        "mill_id",
        "ts",
        "subset",
        "first_ts",
        "last_ts",
        target,
        "window_sum",
        "weighted_sum",
    )


def build_power_sequences(
    line_points: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assign the scaled hourly rows to fixed-length sequences, dropping leftover rows."""
    return with_sequences(
        scale_by_full_range(
            build_hour_rows(line_points), POWER_SIGNALS, SEQUENCE_EPSILON
        ),
        length,
    )


def compute_persistence_errors(df: DataFrame, signal: str) -> DataFrame:
    """Compute the RMSE and scaled MSE of a persistence (last-value) forecast per mill and subset."""
    samples = with_lags(df, SUBSET_KEYS, [signal], 1)
    error = col(lag_name(signal, 1)) - col(signal)
    metrics = samples.groupBy(*SUBSET_KEYS).agg(
        count("*").alias("n_samples"), avg(error * error).alias("mse")
    )
    value_range = col(f"{signal}_max") - col(f"{signal}_min")
    scaled_mse = coalesce(try_divide("mse", value_range * value_range), lit(0.0))
    metrics = MinMaxScale.fit(df, [signal]).attach(metrics)
    return metrics.select(
        *SUBSET_KEYS,
        "n_samples",
        sqrt("mse").alias("rmse"),
        scaled_mse.alias("scaled_mse"),
    )


def export_power_table(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Export the hourly power training table to CSV, and return the data read back from the export."""
    hourly = build_hour_rows(read_table(spark, source, "line_points")).select(
        "mill_id", "ts", "row_no", *POWER_SIGNALS
    )
    return export_csv(hourly, target, order_by=["mill_id", "ts"])


def store_steam_windows(
    spark: SparkSession,
    source: Source,
    target: str,
    target_signal: str = STEAM_SIGNAL,
    look_back: int = LONG_LOOK_BACK,
) -> DataFrame:
    """Store each sample's ordered window of scaled signals with its target, for an external training job."""
    scaled = scale_by_full_range(
        build_minute_rows(read_table(spark, source, "dcs_dump")), STEAM_SIGNALS
    )
    samples = with_window_arrays(scaled, SUBSET_KEYS, STEAM_SIGNALS, look_back)
    samples = samples.select(
        "mill_id", "ts", "subset", "window", col(target_signal).alias("target")
    )
    return Versions(spark, target).publish_tables(samples=samples)["samples"]


def store_power_sequences(
    spark: SparkSession, source: Source, target: str, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Store each sequence as one ordered record of inputs and power targets, for an external training job."""
    steps = build_power_sequences(read_table(spark, source, "line_points"), length)
    records = sequence_records(steps, MILL_KEYS, POWER_INPUTS, POWER_SIGNAL)
    return Versions(spark, target).publish_tables(sequences=records)["sequences"]


def fit_power_scale(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Store each mill's training min and max, and return every hourly value scaled and inverse-transformed."""
    hourly = build_hour_rows(read_table(spark, source, "line_points"))
    scaler = MinMaxScale.fit(hourly.where(is_training()), POWER_SIGNALS)
    Versions(spark, target).publish_tables(extremes=scaler.extremes)
    signal_structs = [
        struct(
            lit(name).alias("signal_name"),
            "subset",
            col(f"{name}_min").alias("fit_min"),
            col(f"{name}_max").alias("fit_max"),
            scaler.scaled(name).alias("scaled"),
            round_float_noise(scaler.restored(name, scaler.scaled(name))).alias(
                "restored"
            ),
        )
        for name in POWER_SIGNALS
    ]
    return scaler.attach(hourly).select("mill_id", "ts", inline(array(*signal_structs)))


def power_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly table of four input signals and motor power after a CSV round trip."""
    return export_power_table(
        spark,
        table_path(data_dir, "line_points"),
        new_scratch_path(spark, "power-table"),
    )


def minmax_scale_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minute matrix scaled to [0, 1], with a chronological 70/30 train/test split."""
    scaled = scale_by_full_range(
        build_minute_rows(load_table(spark, data_dir, "dcs_dump")), STEAM_SIGNALS
    )
    return scaled.select("mill_id", "ts", "row_no", "subset", *STEAM_SIGNALS)


def minmax_train_fit_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the hourly signals, fitting on the training period only, and inverse-transform them to original units."""
    return fit_power_scale(
        spark,
        table_path(data_dir, "line_points"),
        new_scratch_path(spark, "power-scale"),
    )


def lookback_windows(
    spark: SparkSession,
    data_dir: str,
    target_signal: str = STEAM_SIGNAL,
    look_back: int = LONG_LOOK_BACK,
) -> DataFrame:
    """Return the steam training set with checksums of the exact windows used for training."""
    return compute_window_checksums(
        minmax_scale_split(spark, data_dir), STEAM_SIGNALS, target_signal, look_back
    )


def lookback_windows_short(
    spark: SparkSession, data_dir: str, look_back: int = SHORT_LOOK_BACK
) -> DataFrame:
    """Return the short look-back power training set as lag columns, excluding each subset's last window."""
    scaled = scale_by_full_range(
        build_hour_rows(load_table(spark, data_dir, "line_points")), POWER_SIGNALS
    )
    samples = with_lags(scaled, SUBSET_KEYS, POWER_SIGNALS, look_back).where(
        ~is_last_of_subset()
    )
    return samples.select(
        "mill_id",
        "ts",
        "subset",
        *lag_names(POWER_SIGNALS, look_back),
        col(POWER_SIGNAL).alias("target"),
    )


def tumbling_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ten-hour sequences and return them exploded into one row per step."""
    records = store_power_sequences(
        spark, table_path(data_dir, "line_points"), new_scratch_path(spark, "sequences")
    )
    step = posexplode(arrays_zip("times", "inputs", "targets")).alias("step_no", "step")
    inputs = [
        col("step.inputs")[position].alias(name)
        for position, name in enumerate(POWER_INPUTS)
    ]
    return records.select("*", step).select(
        "mill_id",
        "sequence_no",
        "step_no",
        col("step.times").alias("ts"),
        "subset",
        *inputs,
        col("step.targets").alias(POWER_SIGNAL),
    )


def persistence_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the persistence forecast of motor power, the baseline for the trained models."""
    return compute_persistence_errors(
        build_hour_rows(load_table(spark, data_dir, "line_points")), POWER_SIGNAL
    )
