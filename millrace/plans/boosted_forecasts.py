"""Non-linear forecasts of a control-system signal, trained on the exported minute means.

    <target>/model/version=N/     trees, per-mill min/max values, and a manifest with the remaining model parameters
    <target>/version=N/           predictions, training_predictions and losses computed with the reloaded model

As in :mod:`millrace.plans.forecasts`, one model serves all mills and predicts the scaled delta from the last value.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from millrace.functions.numbers import all_finite
from millrace.functions.times import MINUTE
from millrace.learning.boosting import DEPTH, TREES, BoostedModel
from millrace.operators.columns import round_columns
from millrace.operators.scaling import MinMaxScale
from millrace.operators.series import bucket_means
from millrace.operators.windows import (
    TEST,
    is_training,
    with_time_row_numbers,
    chronological_split,
    training_size,
)
from millrace.plans.dump import export_downsampled
from millrace.plans.forecasts import compute_subset_losses, build_window_samples
from millrace.plans.training_sets import LONG_LOOK_BACK, STEAM_SIGNAL, STEAM_SIGNALS
from millrace.schemas import columns_ddl
from millrace.session import broadcast_if_small, materialize, new_scratch_path
from millrace.sinks.folders import Versions
from millrace.sources.tables import Source, read_csv, table_path

PREVIEW_SAMPLES = 1_000


@dataclass(frozen=True)
class Forecaster:
    """A trained model with the scaler, target signal and look-back length required for scoring."""

    model: BoostedModel
    scale: MinMaxScale
    target_signal: str
    look_back: int

    def save(self, target: str) -> None:
        def write_artifacts(path: str) -> dict:
            self.scale.extremes.write.parquet(f"{path}/extremes")
            return self.model.save(path)

        params = {
            "signals": list(self.scale.signals),
            "target_signal": self.target_signal,
            "look_back": self.look_back,
        }
        _model_versions(self.scale.extremes.sparkSession, target).publish(
            write_artifacts, **params
        )

    @classmethod
    def load(cls, spark: SparkSession, target: str) -> "Forecaster":
        version = _model_versions(spark, target).current()
        manifest = version.manifest
        min_max_df = broadcast_if_small(spark.read.parquet(f"{version.path}/extremes"))
        scaler = MinMaxScale(min_max_df, manifest["signals"])
        return cls(
            BoostedModel.load(version.path, manifest),
            scaler,
            manifest["target_signal"],
            manifest["look_back"],
        )

    def score(self, samples_df: DataFrame) -> DataFrame:
        """Score samples, replacing their features with ``predicted`` (in original units) and ``scaled_error``."""
        scored_df = self.scale.attach(self.model.with_prediction(samples_df, "step"))
        return scored_df.select(
            *[
                name
                for name in samples_df.columns
                if name not in ("features", "baseline", "label")
            ],
            self.scale.restored(
                self.target_signal, col("baseline") + col("step")
            ).alias("predicted"),
            (col("step") - col("label")).alias("scaled_error"),
        )


def train_boosted_forecast(
    spark: SparkSession,
    source: Source,
    target: str,
    target_signal: str = STEAM_SIGNAL,
    look_back: int = LONG_LOOK_BACK,
    signals: Sequence[str] = STEAM_SIGNALS,
    trees: int = TREES,
    depth: int = DEPTH,
) -> DataFrame:
    """Train on a CSV export of minute means, save the model, and score the test period with the reloaded model.

    The first 70% of each mill's minutes form the training set. Returns the test predictions, numbered from 0 per mill.
    Training and test losses are written to the ``losses`` table.
    """
    if target_signal not in signals:
        raise ValueError(f"{target_signal} is not among the signals {list(signals)}")
    split_df = chronological_split(
        _read_minute_means(spark, source, signals, target_signal), MINUTE
    )
    scaler = MinMaxScale.fit(split_df.where(is_training()), signals)
    samples_df = materialize(_samples(split_df, scaler, target_signal, look_back))
    model = BoostedModel.fit(samples_df.where(is_training()), trees, depth)
    Forecaster(model, scaler, target_signal, look_back).save(target)

    sample_no = (
        col("row_no")
        - look_back
        - when(is_training(), 0).otherwise(training_size("n_rows"))
    )
    scored_df = materialize(
        Forecaster.load(spark, target)
        .score(samples_df)
        .withColumn("sample_no", sample_no)
    )
    columns = ["mill_id", "ts", "sample_no", "actual", "predicted"]
    return Versions(spark, target).publish_tables(
        predictions=scored_df.where(~is_training()).select(*columns),
        training_predictions=scored_df.where(is_training()).select(*columns),
        losses=compute_subset_losses(scored_df),
    )["predictions"]


def score_boosted_forecast(
    spark: SparkSession, source: Source, model: str
) -> DataFrame:
    """Score another export with a saved model, predicting every minute that has a full look-back window.

    Mills not seen during training are scaled with the min and max across all training mills.
    """
    loaded = Forecaster.load(spark, model)
    minutes_df = materialize(
        _read_minute_means(spark, source, loaded.scale.signals, loaded.target_signal)
    )
    forecaster = replace(loaded, scale=loaded.scale.covering(minutes_df))
    numbered_df = with_time_row_numbers(minutes_df, MINUTE).withColumn(
        "subset", lit(TEST)
    )
    samples_df = _samples(
        numbered_df, forecaster.scale, forecaster.target_signal, forecaster.look_back
    )
    return forecaster.score(samples_df).select("mill_id", "ts", "actual", "predicted")


def preview_boosted_forecast(
    spark: SparkSession, model: str, count: int = PREVIEW_SAMPLES
) -> DataFrame:
    """Return each mill's first ``count`` saved test predictions with the actual values, for plotting."""
    return (
        Versions(spark, model).read_table("predictions").where(col("sample_no") < count)
    )


def _model_versions(spark: SparkSession, target: str) -> Versions:
    return Versions(spark, f"{target.rstrip('/')}/model")


def _read_minute_means(
    spark: SparkSession, source: Source, signals: Sequence[str], target_signal: str
) -> DataFrame:
    """Read one complete row per mill and minute. Signals are rounded so constant ones stay constant when scaled."""
    renames = {f"mean_{name}": name for name in signals}
    raw_df = read_csv(
        spark, source, f"mill_id bigint, minute_start timestamp, {columns_ddl(renames)}"
    )
    df = raw_df.withColumnsRenamed({"minute_start": "ts", **renames}).where(
        isnotnull("ts") & all_finite(signals)
    )
    minutes_df = bucket_means(df, signals, MINUTE).drop("n_rows")
    return round_columns(minutes_df.withColumn("actual", col(target_signal)), signals)


def _samples(
    df: DataFrame, scaler: MinMaxScale, target_signal: str, look_back: int
) -> DataFrame:
    samples_df = build_window_samples(
        scaler.transform(df), scaler.signals, target_signal, look_back
    )
    return samples_df.withColumn("label", col(target_signal) - col("baseline")).drop(
        *scaler.signals
    )


def _train_from_export(spark: SparkSession, data_dir: str) -> str:
    export_path = new_scratch_path(spark, "minute-means")
    model_path = new_scratch_path(spark, "steam-model")
    export_downsampled(spark, table_path(data_dir, "dcs_dump"), export_path)
    train_boosted_forecast(spark, export_path, model_path)
    return model_path


def steam_forecast_nonlinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-minute heating steam over the test period, using boosted trees on the previous 300 minutes."""
    return Versions(spark, _train_from_export(spark, data_dir)).read_table(
        "predictions"
    )


def steam_forecast_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 test minutes of the steam forecast per mill, for operators to plot."""
    return preview_boosted_forecast(spark, _train_from_export(spark, data_dir))
