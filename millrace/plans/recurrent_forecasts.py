"""Recurrent neural network (RNN) models for forecasting and estimating a signal.

    <target>/model/version=N/     per-mill min/max values, and a manifest with the network and its task spec
    <target>/version=N/           predictions, losses and loss_curve computed with the reloaded model

A sliding window per sample would duplicate every row ``look_back`` times. Instead, each series is split into chunks,
and the hidden state carries over between samples within a chunk. The state is warmed up on the ``look_back`` rows
before the chunk, so an epoch reads every row twice regardless of the look-back, and a long series is distributed over
many tasks.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    flatten,
    inline,
    lit,
    size,
    struct,
    transform,
)

from millrace.functions.times import HOUR, MINUTE
from millrace.learning.recurrent import PASSES, UNITS, Network, fit_network
from millrace.operators.scaling import MinMaxScale
from millrace.operators.series import complete_feature_matrix
from millrace.operators.windows import (
    TEST,
    is_training,
    with_time_row_numbers,
    chronological_split,
    chunk_series,
    with_sequences,
)
from millrace.plans.correlations import exclude_target
from millrace.plans.dump import minute_matrix
from millrace.plans.forecasts import (
    LOSS_CURVE_SCHEMA,
    STATEFUL_LOOK_BACK,
    compute_subset_losses,
)
from millrace.plans.training_sets import (
    LONG_LOOK_BACK,
    POWER_SIGNAL,
    POWER_SIGNALS,
    SEQUENCE_LENGTH,
    STEAM_SIGNAL,
    STEAM_SIGNALS,
    SUBSET_KEYS,
)
from millrace.schemas import columns_ddl
from millrace.session import broadcast_if_small, materialize, new_scratch_path
from millrace.sinks.folders import Versions
from millrace.sources.tables import Source, load_table, read_csv


@dataclass(frozen=True)
class TaskSpec:
    """A network's prediction task and the layout of its input table.

    Attributes:
        signals: The columns to read, with the target last.
        time_column: The name of the timestamp column.
        seconds: The bucket size for mean resampling. Buckets without a finite value for every signal are dropped.
        length: The look-back for a forecast, or the sequence length for an estimate.
        is_forecast: If true, predict the next row's target from all signals. Otherwise, predict the current row's
            target from the other signals.
    """

    signals: Sequence[str]
    time_column: str
    seconds: int
    length: int
    is_forecast: bool

    def __post_init__(self):
        if not self.inputs or self.length < 1:
            raise ValueError(
                "a network needs an input signal, and a row at least to read"
            )

    @property
    def inputs(self) -> Sequence[str]:
        return self.signals if self.is_forecast else self.signals[:-1]

    def read(self, spark: SparkSession, source: Source) -> DataFrame:
        raw_df = read_csv(
            spark,
            source,
            f"mill_id bigint, {self.time_column} timestamp, {columns_ddl(self.signals)}",
        )
        points = raw_df.select(
            "mill_id", col(self.time_column).alias("ts"), *self.signals
        )
        return complete_feature_matrix(points, self.signals, self.seconds)

    def sequences(self, df: DataFrame, scaler: MinMaxScale) -> DataFrame:
        """Convert numbered rows to network input sequences, with a ``samples`` entry for each label."""
        target = self.signals[-1]
        centred_inputs = array(
            *[2 * scaler.scaled(name) - 1 for name in self.inputs]
        ).alias("inputs")
        target_cols = col(target).alias("actual"), scaler.scaled(target).alias("scaled")
        timesteps = scaler.attach(df).select(
            *SUBSET_KEYS, "row_no", "ts", centred_inputs, *target_cols
        )
        warmup_rows = self.length if self.is_forecast else 0
        chunk_size = size("rows")

        def build_sample(row: Column, index: Column) -> Column:
            baseline = (
                col("rows")[index + warmup_rows - 1]["scaled"]
                if self.is_forecast
                else lit(0.5)
            )
            label = (row["scaled"] - baseline).alias("label")
            return struct(
                row["ts"].alias("ts"),
                row["actual"].alias("actual"),
                baseline.alias("baseline"),
                label,
            )

        # A forecast predicts each row from the preceding rows, so the last row is never an input.
        inputs = flatten(
            F.slice("rows.inputs", 1, chunk_size - int(self.is_forecast))
        ).alias("inputs")
        samples = transform(
            F.slice("rows", warmup_rows + 1, chunk_size), build_sample
        ).alias("samples")
        chunks = chunk_series(timesteps, SUBSET_KEYS, self.length, warmup_rows).select(
            *SUBSET_KEYS, inputs, samples
        )
        return chunks.withColumn("labels", col("samples.label"))


@dataclass(frozen=True)
class RecurrentModel:
    """A trained network with the scaler and task spec needed for scoring."""

    network: Network
    scale: MinMaxScale
    task: TaskSpec

    def save(self, target: str) -> None:
        manifest = {"network": asdict(self.network), "task": asdict(self.task)}
        min_max_df = self.scale.extremes
        _model_versions(min_max_df.sparkSession, target).publish_tables(
            manifest, extremes=min_max_df
        )

    @classmethod
    def load(cls, spark: SparkSession, target: str) -> "RecurrentModel":
        version = _model_versions(spark, target).current()
        task = TaskSpec(**version.manifest["task"])
        min_max_df = spark.read.parquet(f"{version.path}/extremes")
        return cls(
            Network(**version.manifest["network"]),
            MinMaxScale(broadcast_if_small(min_max_df), task.signals),
            task,
        )

    def score(self, sequences: DataFrame) -> DataFrame:
        """Return one row per sample, with ``actual`` and ``predicted`` in original units and the ``scaled_error``."""
        outputs = sequences.select(
            *SUBSET_KEYS, "samples", self.network.answers().alias("step")
        )
        exploded = outputs.select(*SUBSET_KEYS, inline(arrays_zip("samples", "step")))
        samples = exploded.select(*SUBSET_KEYS, "samples.*", "step")
        predicted = self.scale.restored(
            self.task.signals[-1], col("baseline") + col("step")
        ).alias("predicted")
        error = (col("step") - col("label")).alias("scaled_error")
        return self.scale.attach(samples).select(
            *SUBSET_KEYS, "ts", "actual", predicted, error
        )


def train_recurrent_forecast(
    spark: SparkSession,
    source: Source,
    target: str,
    signals: Sequence[str] = POWER_SIGNALS,
    target_signal: str = POWER_SIGNAL,
    time_column: str = "ts",
    seconds: int = HOUR,
    look_back: int = STATEFUL_LOOK_BACK,
    units: int = UNITS,
    passes: int = PASSES,
) -> DataFrame:
    """Train a network to predict a signal's next value from a CSV table, save it, and score the test period.

    The first 70 percent of each mill's rows form the training set. A sample is a row preceded by ``look_back`` rows in
    the same subset. Its prediction uses at least ``look_back`` and fewer than ``2 * look_back`` preceding rows.
    """
    task = TaskSpec(
        [*exclude_target(signals, target_signal), target_signal],
        time_column,
        seconds,
        look_back,
        is_forecast=True,
    )
    return _train_and_publish(
        chronological_split(task.read(spark, source), seconds),
        task,
        target,
        units,
        passes,
    )


def train_recurrent_estimate(
    spark: SparkSession,
    source: Source,
    target: str,
    signals: Sequence[str] = POWER_SIGNALS,
    target_signal: str = POWER_SIGNAL,
    time_column: str = "ts",
    seconds: int = HOUR,
    length: int = SEQUENCE_LENGTH,
    units: int = UNITS,
    passes: int = PASSES,
) -> DataFrame:
    """Train a network to estimate a signal from the others in a CSV table, save it, and score the test sequences.

    Rows are split into non-overlapping sequences, and each mill's first 70 percent form the training set. An estimate
    uses the current row and the earlier rows of its sequence. The target signal is never an input.
    """
    task = TaskSpec(
        [*exclude_target(signals, target_signal), target_signal],
        time_column,
        seconds,
        length,
        is_forecast=False,
    )
    return _train_and_publish(
        with_sequences(chronological_split(task.read(spark, source), seconds), length),
        task,
        target,
        units,
        passes,
    )


def score_recurrent_model(spark: SparkSession, source: Source, model: str) -> DataFrame:
    """Return actual values and a saved model's predictions for all samples of a table with the training schema.

    Mills not seen during training are scaled with the global min/max of the training mills.
    """
    saved_model = RecurrentModel.load(spark, model)
    features = materialize(saved_model.task.read(spark, source))
    scaler = saved_model.scale.covering(features)
    numbered_df = with_time_row_numbers(features, saved_model.task.seconds)
    sequences = saved_model.task.sequences(
        numbered_df.withColumn("subset", lit(TEST)), scaler
    )
    return (
        RecurrentModel(saved_model.network, scaler, saved_model.task)
        .score(sequences)
        .drop("subset", "scaled_error")
    )


def _train_and_publish(
    df: DataFrame, task: TaskSpec, target: str, units: int, passes: int
) -> DataFrame:
    spark = df.sparkSession
    scaler = MinMaxScale.fit(df.where(is_training()), task.signals).covering(df)
    sequences = materialize(task.sequences(df, scaler))
    network, history = fit_network(sequences, len(task.inputs), units, passes)
    RecurrentModel(network, scaler, task).save(target)

    scored = materialize(RecurrentModel.load(spark, target).score(sequences))
    return Versions(spark, target).publish_tables(
        predictions=scored.where(~is_training()).drop("subset", "scaled_error"),
        losses=compute_subset_losses(scored),
        loss_curve=spark.createDataFrame(history, LOSS_CURVE_SCHEMA).coalesce(1),
    )["predictions"]


def _model_versions(spark: SparkSession, target: str) -> Versions:
    return Versions(spark, f"{target.rstrip('/')}/model")


def steam_forecast_recurrent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast heating steam one minute ahead over the test period, using an RNN with a 300-minute look-back."""
    minute_df = minute_matrix(load_table(spark, data_dir, "dcs_dump"))
    target = new_scratch_path(spark, "steam-network")
    return train_recurrent_forecast(
        spark,
        minute_df,
        target,
        STEAM_SIGNALS,
        STEAM_SIGNAL,
        "ts",
        MINUTE,
        LONG_LOOK_BACK,
    )


def power_forecast_recurrent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast motor power one hour ahead over the test period, using an RNN with a 60-hour look-back."""
    line_points = load_table(spark, data_dir, "line_points")
    return train_recurrent_forecast(
        spark, line_points, new_scratch_path(spark, "power-network")
    )


def power_estimate_recurrent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate motor power over the ten-hour test sequences, using an RNN with only the four process signals as inputs."""
    line_points = load_table(spark, data_dir, "line_points")
    return train_recurrent_estimate(
        spark, line_points, new_scratch_path(spark, "power-network")
    )
