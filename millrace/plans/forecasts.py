"""Forecasting models for heating steam and motor power.

Signals are min-max scaled per mill using that mill's training range, which makes mills comparable, and a single model
is trained on the training samples of all mills. The model predicts the delta from a ``baseline``, normally the
target's previous value, so with little training data it falls back to a naive last-value forecast.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    col,
    collect_list,
    count_if,
    isnotnull,
    lit,
    map_from_arrays,
    row_number,
    signum,
    sort_array,
    sqrt,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from millrace.functions.times import HOUR
from millrace.learning.features import (
    EMA_LOOK_BACK_ROWS,
    build_feature_vector,
    build_lag_features,
    build_window_features,
)
from millrace.learning.linear import LinearModel, fit_ridge
from millrace.learning.passes import (
    EpochLoss,
    fit_by_conjugate_gradients,
    fit_online_sgd,
)
from millrace.operators.scaling import MinMaxScale
from millrace.operators.series import MILL_KEYS, complete_feature_matrix, feature_matrix
from millrace.operators.windows import (
    WindowBatch,
    is_last_of_subset,
    is_training,
    lag_name,
    map_windows,
    chronological_split,
    training_size,
    with_lags,
    with_sequences,
)
from millrace.plans.correlations import exclude_target, top_correlated_signals
from millrace.plans.training_sets import (
    LONG_LOOK_BACK,
    POWER_SIGNAL,
    POWER_INPUTS,
    POWER_SIGNALS,
    SEQUENCE_LENGTH,
    SHORT_LOOK_BACK,
    STEAM_SIGNAL,
    STEAM_SIGNALS,
    SUBSET_KEYS,
    export_power_table,
    build_hour_rows,
    build_minute_rows,
    scale_by_full_range,
)
from millrace.schemas import LINE_SIGNALS, columns_ddl
from millrace.session import broadcast_if_small, materialize, new_scratch_path
from millrace.sinks.folders import Versions
from millrace.sources.tables import Source, load_table, read_csv, read_table, table_path

STATEFUL_LOOK_BACK, STATEFUL_PASSES = 60, 20
LOSS_CURVE_PASSES = 10
MIN_ROWS_FOR_FEATURE_SELECTION = 30

LOSS_CURVE_SCHEMA = (
    "epoch_no int, n_train bigint, n_test bigint, train_loss double, test_loss double"
)


@dataclass(frozen=True)
class Forecast:
    """A trained model, its fitted scaler, and the scored samples with ``actual`` and ``predicted`` values."""

    model: LinearModel
    scale: MinMaxScale
    scored: DataFrame
    history: Sequence[EpochLoss] = ()

    @classmethod
    def train(
        cls,
        samples: DataFrame,
        scaler: MinMaxScale,
        target_signal: str,
        passes: int | None = None,
    ) -> "Forecast":
        """Fit a model on the training subset and score all samples.

        ``samples`` must contain the scaled signals, ``features`` and ``baseline``. Uses ridge regression by default,
        or online SGD in time order for ``passes`` epochs if given.
        """
        samples = samples.withColumn("label", col(target_signal) - col("baseline"))
        samples = materialize(samples.drop(*scaler.signals))
        if passes is None:
            model = fit_ridge(samples.where(is_training()))
            history = ()
        else:
            model, history = fit_online_sgd(samples, passes)
        scored = scaler.attach(samples.withColumn("step", model.predict())).select(
            *[
                name
                for name in samples.columns
                if name not in ("features", "baseline", "label")
            ],
            scaler.restored(target_signal, col("baseline") + col("step")).alias(
                "predicted"
            ),
            (col("step") - col("label")).alias("scaled_error"),
        )
        return cls(model, scaler, scored, history)

    def test_predictions(self, *extra_columns: str | Column) -> DataFrame:
        return self.scored.where(~is_training()).select(
            "mill_id", "ts", *extra_columns, "actual", "predicted"
        )

    def store(self, target: str) -> DataFrame:
        """Publish the model with its ``extremes``, ``losses`` and ``predictions`` tables, and return ``predictions``.

        Iteratively trained models also get a ``loss_curve`` table with the losses after each epoch.
        """
        spark = self.scored.sparkSession
        losses = compute_subset_losses(self.scored)
        tables = {
            "extremes": self.scale.extremes,
            "losses": losses,
            "predictions": self.test_predictions(),
        }
        if self.history:
            tables["loss_curve"] = spark.createDataFrame(
                self.history, LOSS_CURVE_SCHEMA
            ).coalesce(1)
        return Versions(spark, target).publish_tables(
            {"model": asdict(self.model)}, **tables
        )["predictions"]


def rmse(only: Column | None = None) -> Column:
    """Return an aggregate expression for the RMSE of ``predicted`` against ``actual``, optionally filtered by ``only``."""
    squared_error = (col("predicted") - col("actual")) ** 2
    return sqrt(avg(squared_error if only is None else when(only, squared_error)))


def compute_subset_losses(scored: DataFrame) -> DataFrame:
    """Compute each subset's mean squared error on the scaled target and its RMSE in original units."""
    loss = avg(col("scaled_error") ** 2).alias("loss")
    return scored.groupBy("subset").agg(
        F.count("*").alias("n_samples"), loss, rmse().alias("rmse")
    )


def scale_by_training_range(
    rows: DataFrame, signals: Sequence[str], target_signal: str
) -> tuple[DataFrame, MinMaxScale]:
    """Min-max scale the signals using the training rows' range, keeping the unscaled target as ``actual``."""
    scaler = MinMaxScale.fit(rows.where(is_training()), signals)
    return scaler.transform(rows.withColumn("actual", col(target_signal))), scaler


def build_lag_samples(
    rows: DataFrame,
    keys: Sequence[str],
    signals: Sequence[str],
    target_signal: str,
    look_back: int,
) -> DataFrame:
    """Build samples for a short look-back from lag columns, using only native Spark expressions."""
    features = build_lag_features(signals, look_back)
    baseline = col(lag_name(target_signal, 1))
    lagged = with_lags(rows, keys, signals, look_back)
    return lagged.select(
        *rows.columns, features.alias("features"), baseline.alias("baseline")
    )


def build_window_samples(
    rows: DataFrame,
    signals: Sequence[str],
    target_signal: str,
    look_back: int,
    with_memory: bool = False,
) -> DataFrame:
    """Build samples for a long look-back from sliding windows."""
    target_index = list(signals).index(target_signal)

    def extract_features(windows: WindowBatch) -> dict[str, np.ndarray]:
        return {
            "features": build_window_features(windows, with_memory),
            "baseline": windows.inputs[:, -1, target_index],
        }

    schema = "features array<double>, baseline double"
    history_rows = EMA_LOOK_BACK_ROWS if with_memory else 0
    return map_windows(
        rows, SUBSET_KEYS, signals, look_back, extract_features, schema, history_rows
    )


def long_look_back_forecast(
    rows: DataFrame, signals: Sequence[str], target_signal: str, look_back: int
) -> Forecast:
    """Predict each row's target from the preceding ``look_back`` rows."""
    scaled, scaler = scale_by_training_range(rows, signals, target_signal)
    return Forecast.train(
        build_window_samples(scaled, signals, target_signal, look_back),
        scaler,
        target_signal,
    )


def stateful_forecast(
    line: DataFrame, look_back: int = STATEFUL_LOOK_BACK, passes: int = STATEFUL_PASSES
) -> Forecast:
    """Predict power from a look-back window and exponential moving averages (EMAs), using online SGD in time order."""
    scaled, scaler = scale_by_training_range(
        build_hour_rows(line), POWER_SIGNALS, POWER_SIGNAL
    )
    samples = build_window_samples(
        scaled, POWER_SIGNALS, POWER_SIGNAL, look_back, with_memory=True
    )
    return Forecast.train(samples, scaler, POWER_SIGNAL, passes)


def short_look_back_forecast(
    rows: DataFrame, signals: Sequence[str], look_back: int
) -> Forecast:
    """Predict power from a few lagged rows. The last row of each subset is excluded from the samples."""
    scaled, scaler = scale_by_training_range(rows, signals, POWER_SIGNAL)
    samples = build_lag_samples(
        scaled, SUBSET_KEYS, signals, POWER_SIGNAL, look_back
    ).where(~is_last_of_subset())
    return Forecast.train(samples, scaler, POWER_SIGNAL)


def next_hour_forecast(line: DataFrame) -> DataFrame:
    """Predict each mill's next-hour power from its latest hour only, and include the model's test RMSE."""
    rows = build_hour_rows(line, [POWER_SIGNAL])
    forecast = short_look_back_forecast(rows, [POWER_SIGNAL], look_back=1)
    metrics = forecast.scored.groupBy("mill_id").agg(
        count_if(is_training()).alias("n_train"),
        count_if(~is_training()).alias("n_test"),
        rmse(only=~is_training()).alias("test_rmse"),
    )
    scaler = forecast.scale
    lag_col = lag_name(POWER_SIGNAL, 1)
    latest_df = scaler.attach(
        rows.where(col("row_no") == col("n_rows") - 1)
    ).withColumn(lag_col, scaler.scaled(POWER_SIGNAL))
    return latest_df.join(
        metrics.where((col("n_train") > 0) & (col("n_test") > 0)), "mill_id"
    ).select(
        "mill_id",
        timestamp_seconds(unix_seconds("ts") + HOUR).alias("forecast_ts"),
        col(POWER_SIGNAL).alias("last_power"),
        "n_train",
        "n_test",
        scaler.restored(
            POWER_SIGNAL,
            col(lag_col)
            + forecast.model.predict(build_lag_features([POWER_SIGNAL], 1)),
        ).alias("predicted"),
        "test_rmse",
    )


def sequence_regression(line: DataFrame, length: int = SEQUENCE_LENGTH) -> Forecast:
    """Estimate hourly power from the process signals of the hour and its sequence, without using power as a feature."""
    sequences_df = with_sequences(build_hour_rows(line), length)
    # A mill with a single sequence has no training rows, so it falls back to the min and max across the other mills.
    scaler = MinMaxScale.fit(sequences_df.where(is_training()), POWER_SIGNALS).covering(
        sequences_df
    )
    scaled = scaler.transform(sequences_df.withColumn("actual", col(POWER_SIGNAL)))
    sequence_window = Window.partitionBy("mill_id", "sequence_no")
    centered_inputs = [col(name) - 0.5 for name in POWER_INPUTS]
    sequence_mean_diffs = [
        avg(name).over(sequence_window) - col(name) for name in POWER_INPUTS
    ]
    samples = scaled.withColumns(
        {
            "features": build_feature_vector(centered_inputs + sequence_mean_diffs),
            "baseline": lit(0.0),
        }
    )
    return Forecast.train(samples, scaler, POWER_SIGNAL)


def selected_forecast(
    line: DataFrame, count: int = 4, look_back: int = SHORT_LOOK_BACK
) -> Forecast:
    """Predict power from its own lags and those of each mill's ``count`` most correlated signals (``selection``).

    Signals are ordered by rank and multiplied by the sign of their correlation, so one model can serve mills with
    different selections. Missing values contribute nothing to the prediction.
    """
    rows = chronological_split(
        feature_matrix(line, LINE_SIGNALS, HOUR).where(isnotnull(POWER_SIGNAL)), HOUR
    )
    rows = rows.where(training_size("n_rows") >= MIN_ROWS_FOR_FEATURE_SELECTION)
    ranking = sort_array(collect_list(struct("feature_rank", "signal_name", "pearson")))
    selected_df = top_correlated_signals(
        rows.where(is_training()), LINE_SIGNALS, POWER_SIGNAL, count
    )
    selected_df = broadcast_if_small(
        selected_df.groupBy("mill_id").agg(ranking.alias("chosen"))
    )

    signal_values = map_from_arrays(lit(list(LINE_SIGNALS)), array(*LINE_SIGNALS))
    ranked_features = {f"input_{rank}": col("chosen")[rank] for rank in range(count)}
    inputs = {
        name: signal_values[feature["signal_name"]] * signum(feature["pearson"])
        for name, feature in ranked_features.items()
    }
    rows = rows.join(selected_df, "mill_id").withColumns(
        {**inputs, "selection": array_join("chosen.signal_name", ",")}
    )
    signals = [*inputs, POWER_SIGNAL]
    rows = rows.select("mill_id", "ts", "row_no", "subset", "selection", *signals)
    scaled, scaler = scale_by_training_range(rows, signals, POWER_SIGNAL)
    return Forecast.train(
        build_lag_samples(scaled, MILL_KEYS, signals, POWER_SIGNAL, look_back),
        scaler,
        POWER_SIGNAL,
    )


def forecast_dump_signal(
    spark: SparkSession,
    source: Source,
    target: str,
    target_signal: str = STEAM_SIGNAL,
    look_back: int = LONG_LOOK_BACK,
) -> DataFrame:
    """Train a next-minute model for a DCS signal, store it with its losses, and return the test predictions."""
    rows = build_minute_rows(read_table(spark, source, "dcs_dump"))
    return long_look_back_forecast(rows, STEAM_SIGNALS, target_signal, look_back).store(
        target
    )


def forecast_power(
    spark: SparkSession, source: Source, target: str, look_back: int = LONG_LOOK_BACK
) -> DataFrame:
    """Train a next-hour model for motor power, store it with its losses, and return the test predictions."""
    rows = build_hour_rows(read_table(spark, source, "line_points"))
    return long_look_back_forecast(rows, POWER_SIGNALS, POWER_SIGNAL, look_back).store(
        target
    )


def forecast_power_with_memory(
    spark: SparkSession,
    source: Source,
    target: str,
    look_back: int = STATEFUL_LOOK_BACK,
    passes: int = STATEFUL_PASSES,
) -> DataFrame:
    """Train the stateful power model in time order, store it with its losses, and return the test predictions."""
    return stateful_forecast(
        read_table(spark, source, "line_points"), look_back, passes
    ).store(target)


def forecast_from_csv(
    spark: SparkSession,
    source: Source,
    target: str,
    signals: Sequence[str],
    target_signal: str,
    time_column: str = "ts",
    seconds: int = HOUR,
    look_back: int = LONG_LOOK_BACK,
) -> DataFrame:
    """Train a model on any CSV of ``mill_id``, a timestamp and signals, store it, and return the test predictions."""
    columns = [*exclude_target(signals, target_signal), target_signal]
    table = read_csv(
        spark,
        source,
        f"mill_id bigint, {time_column} timestamp, {columns_ddl(columns)}",
    )
    rows = chronological_split(
        complete_feature_matrix(
            table.withColumnRenamed(time_column, "ts"), columns, seconds
        ),
        seconds,
    )
    return long_look_back_forecast(rows, columns, target_signal, look_back).store(
        target
    )


def preview_forecast(
    spark: SparkSession, forecast_path: str, count: int = 300
) -> DataFrame:
    """Return each mill's first ``count`` stored predictions and actual values, numbered by ``step_no`` for plotting."""
    step_no = row_number().over(Window.partitionBy("mill_id").orderBy("ts"))
    predictions = Versions(spark, forecast_path).read_table("predictions")
    return predictions.withColumn("step_no", step_no).where(col("step_no") <= count)


def trace_training(
    spark: SparkSession,
    source: Source,
    target_signal: str = STEAM_SIGNAL,
    look_back: int = LONG_LOOK_BACK,
    passes: int = LOSS_CURVE_PASSES,
) -> DataFrame:
    """Train a next-minute model iteratively, and return the training and test loss after each epoch."""
    rows = scale_by_full_range(
        build_minute_rows(read_table(spark, source, "dcs_dump")), STEAM_SIGNALS
    )
    samples = build_window_samples(rows, STEAM_SIGNALS, target_signal, look_back)
    _, history = fit_by_conjugate_gradients(
        samples.withColumn("label", col(target_signal)), passes
    )
    return spark.createDataFrame(history, LOSS_CURVE_SCHEMA)


def steam_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions of next-minute heating steam, based on the last 300 minutes of all signals."""
    return forecast_dump_signal(
        spark,
        table_path(data_dir, "dcs_dump"),
        new_scratch_path(spark, "steam-forecast"),
    )


def steam_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steam model's loss curve over ten epochs, to check convergence and overfitting."""
    return trace_training(spark, table_path(data_dir, "dcs_dump"))


def power_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions of next-hour motor power, based on the last 300 hours of five signals."""
    return forecast_power(
        spark,
        table_path(data_dir, "line_points"),
        new_scratch_path(spark, "power-forecast"),
    )


def power_forecast_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce ``power_forecast`` from the exported CSV table alone, as a downstream team would."""
    export_path = new_scratch_path(spark, "power-table")
    export_power_table(spark, table_path(data_dir, "line_points"), export_path)
    return forecast_from_csv(
        spark,
        export_path,
        new_scratch_path(spark, "power-forecast"),
        POWER_SIGNALS,
        POWER_SIGNAL,
    )


def power_forecast_stateful(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions of next-hour motor power from the stateful model with EMA features."""
    target = new_scratch_path(spark, "power-forecast")
    return forecast_power_with_memory(
        spark, table_path(data_dir, "line_points"), target
    )


def power_forecast_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions of next-hour motor power, based on the last three hours, with each mill's test RMSE."""
    rows = build_hour_rows(load_table(spark, data_dir, "line_points"))
    predictions = short_look_back_forecast(
        rows, POWER_SIGNALS, SHORT_LOOK_BACK
    ).test_predictions()
    rmse_by_mill = predictions.groupBy("mill_id").agg(rmse().alias("test_rmse"))
    return predictions.join(broadcast_if_small(rmse_by_mill), "mill_id")


def power_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each mill's motor power for the hour after its latest reading."""
    return next_hour_forecast(load_table(spark, data_dir, "line_points"))


def power_sequence_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate motor power for the test sequences without using power readings as features."""
    return sequence_regression(
        load_table(spark, data_dir, "line_points")
    ).test_predictions("sequence_no")


def selected_feature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions of next-hour motor power, based on each mill's most correlated signals."""
    forecast = selected_forecast(load_table(spark, data_dir, "line_points"))
    return forecast.test_predictions(col("selection").alias("features"))
