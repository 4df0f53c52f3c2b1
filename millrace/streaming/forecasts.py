"""Score streaming line points with a saved power model."""

from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, desc, row_number, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import (
    HOUR,
    TimestampLike,
    Period,
    as_utc,
    timestamp_literal,
)
from millrace.learning.linear import LinearModel, fit_ridge
from millrace.operators.columns import drop_empty_rows
from millrace.operators.series import MILL_KEYS
from millrace.operators.windows import with_time_row_numbers
from millrace.plans.forecasts import build_lag_samples
from millrace.plans.training_sets import (
    POWER_SIGNAL,
    POWER_SIGNALS,
    SHORT_LOOK_BACK,
    complete_hourly_means,
)
from millrace.schemas import columns_ddl
from millrace.session import broadcast_if_small, materialize, new_scratch_path
from millrace.sinks.folders import Versions
from millrace.sinks.point_table import PointTable, TableSpec
from millrace.sources.tables import Source, read_table, stream_table, table_path
from millrace.streaming.runner import start

# Shared by two tables: the ingested points and their complete hourly means.
POWER_SERIES = TableSpec(
    f"mill_id bigint, ts timestamp, {columns_ddl(POWER_SIGNALS)}",
    keys=["mill_id", "ts"],
)

PREDICTIONS = TableSpec(
    "mill_id bigint, ts timestamp, actual double, predicted double",
    keys=["mill_id", "ts"],
)


@dataclass(frozen=True)
class PowerModel:
    """A short look-back model shared by all mills. Min-max scaling is global too, so it can score unseen mills."""

    linear: LinearModel
    lows: dict[str, float]
    widths: dict[str, float]
    trained_until: str

    @classmethod
    def train(cls, hourly_means: DataFrame, until: TimestampLike) -> "PowerModel":
        hourly_means = materialize(
            hourly_means.where(col("ts") < timestamp_literal(until))
        )
        min_max = hourly_means.agg(
            *[array(F.min(name), F.max(name)).alias(name) for name in POWER_SIGNALS]
        ).first()
        minimums = {name: min_max[name][0] or 0.0 for name in POWER_SIGNALS}
        ranges = {
            name: (min_max[name][1] or 0.0) - minimums[name] or 1.0
            for name in POWER_SIGNALS
        }
        untrained = cls(LinearModel(), minimums, ranges, as_utc(until).isoformat())
        samples = untrained._samples(hourly_means).select(
            "features", (col(POWER_SIGNAL) - col("baseline")).alias("label")
        )
        return replace(untrained, linear=fit_ridge(materialize(samples)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PowerModel":
        manifest = Versions(spark, path).current().manifest
        return cls(**{**manifest, "linear": LinearModel(**manifest["linear"])})

    def save(self, spark: SparkSession, path: str) -> None:
        Versions(spark, path).publish_tables(asdict(self))

    def score(self, hourly_means: DataFrame) -> DataFrame:
        """Return predictions for the hours after the training period, or no rows if there was no training data."""
        samples = self._samples(hourly_means).where(
            (col("ts") >= timestamp_literal(self.trained_until))
            & self.linear.is_trained
        )
        predicted = (col("baseline") + self.linear.predict()) * self.widths[
            POWER_SIGNAL
        ] + self.lows[POWER_SIGNAL]
        return samples.select("mill_id", "ts", "actual", predicted.alias("predicted"))

    def _samples(self, hourly_means: DataFrame) -> DataFrame:
        scaled = {
            name: (col(name) - self.lows[name]) / self.widths[name]
            for name in POWER_SIGNALS
        }
        rows = with_time_row_numbers(hourly_means, HOUR).withColumns(
            {"actual": col(POWER_SIGNAL), **scaled}
        )
        return build_lag_samples(
            rows, MILL_KEYS, POWER_SIGNALS, POWER_SIGNAL, SHORT_LOOK_BACK
        )


def train_power_model(
    spark: SparkSession, source: Source, target: str, until: TimestampLike
) -> None:
    """Train the streaming power model on the hourly means before ``until`` and save it."""
    PowerModel.train(
        complete_hourly_means(read_table(spark, source, "line_points")), until
    ).save(spark, target)


def select_hours_to_score(
    hourly_table: PointTable, start_times: DataFrame
) -> DataFrame:
    """Return each mill's hourly rows from its ``since`` time in ``start_times`` onward, plus the look-back window.

    Older history is read only for mills whose look-back window spans a gap.
    """
    earliest_start = start_times.agg(F.min(unix_seconds("since"))).first()[0] or 0
    cutoff = datetime.fromtimestamp(earliest_start - SHORT_LOOK_BACK * HOUR, UTC)
    recent = hourly_table.read(Period(start=cutoff)).join(start_times, "mill_id")
    look_back_counts = recent.groupBy("mill_id").agg(
        count_if(col("ts") < col("since")).alias("n_before")
    )
    incomplete_mills = look_back_counts.where(col("n_before") < SHORT_LOOK_BACK)
    if incomplete_mills.isEmpty():
        return recent.drop("since")
    older = hourly_table.read(Period(end=cutoff, closed="start")).join(
        incomplete_mills, "mill_id", "left_semi"
    )
    recency_rank = row_number().over(Window.partitionBy("mill_id").orderBy(desc("ts")))
    look_back_rows = older.withColumn("age", recency_rank).where(
        col("age") <= SHORT_LOOK_BACK
    )
    return recent.drop("since").unionByName(look_back_rows.drop("age"))


def start_power_scoring(
    spark: SparkSession,
    source: Source,
    model: str,
    target: str,
    poll_seconds: float | None = 60,
    max_files: int | None = None,
) -> StreamingQuery:
    """Maintain a table of predicted and actual hourly power.

    A late point changes its own hour and therefore the look-back window of later hours, so each mill is rescored from
    the earliest hour affected by the micro-batch.
    """
    power_model = PowerModel.load(spark, model)

    def process_batch(batch: DataFrame, _: int) -> None:
        points_table = PointTable(batch.sparkSession, f"{target}/points", POWER_SERIES)
        hourly_table = PointTable(batch.sparkSession, f"{target}/hours", POWER_SERIES)
        points_table.upsert(batch)
        updated_hours = hourly_table.put(
            complete_hourly_means(points_table.read_touched(MILL_KEYS, HOUR))
        )
        start_times = broadcast_if_small(
            updated_hours.groupBy("mill_id").agg(F.min("ts").alias("since"))
        )
        scored = power_model.score(
            select_hours_to_score(hourly_table, start_times)
        ).join(start_times, "mill_id")
        PointTable(batch.sparkSession, target, PREDICTIONS).put(
            scored.where(col("ts") >= col("since"))
        )

    line_points = stream_table(spark, source, "line_points", max_files).select(
        "mill_id", "ts", *POWER_SIGNALS
    )
    return start(
        drop_empty_rows(line_points, POWER_SIGNALS), process_batch, target, poll_seconds
    )


def power_forecast_stream(
    spark: SparkSession, data_dir: str, trained_until: TimestampLike = "2024-01-01"
) -> DataFrame:
    """Train a model on the hours before ``trained_until``, process all line points and return the predictions."""
    source = table_path(data_dir, "line_points")
    model_path = new_scratch_path(spark, "power-model")
    target = new_scratch_path(spark, "power-predictions")
    train_power_model(spark, source, model_path, trained_until)
    start_power_scoring(
        spark, source, model_path, target, poll_seconds=None
    ).awaitTermination()
    return PointTable(spark, target, PREDICTIONS).read()
