"""Monitor the ingestion lag of the streaming tag feeds.

A reading's *lag* is its arrival time minus its event time. It is *late* if the lag exceeds its feed's poll interval.
Every delivered row is counted, including duplicates. :func:`start_lag_monitor` is a standalone job with exact metrics;
:func:`lag_recorded` adds per-batch metrics to any other job on the readings, without an extra scan.
"""

import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from millrace.functions.numbers import parse_number
from millrace.functions.times import HOUR, Period, bucket_start
from millrace.operators.series import union_series
from millrace.plans.tag_merge import (
    DICTIONARY_FEED,
    DICTIONARY_POLL_SECONDS,
    RAW_POLL_SECONDS,
)
from millrace.session import measured, new_scratch_path
from millrace.sinks.point_table import PointTable, TableSpec
from millrace.sources.tables import Source, stream_table, table_path
from millrace.streaming.runner import start
from millrace.streaming.tags import start_tag_merge

BATCH_LAGS = TableSpec(
    "batch_id bigint, n_rows bigint, n_late bigint, max_lag_seconds double, duration_seconds double",
    keys=["batch_id"],
    time=None,
)

# Lags are summed as integer microseconds so that the mean does not depend on micro-batch boundaries.
HOURLY_LAGS = TableSpec(
    "mill_id bigint, feed string, hour_start timestamp, n_rows bigint, n_unusable bigint, n_late bigint, "
    "mean_lag_seconds double, max_lag_seconds double, n_lags bigint, lag_micros decimal(38,0), batch_id bigint",
    keys=["mill_id", "feed", "hour_start"],
    time="hour_start",
    period="day",
)

_SUM_COLUMNS = ("n_rows", "n_unusable", "n_late", "n_lags", "lag_micros")
_MICROS_PER_SECOND = 1_000_000
_DRAIN_TIMEOUT_SECONDS = 120


def lag_aggregates() -> dict[str, Column]:
    """Return the ``n_rows``, ``n_late`` and ``max_lag_seconds`` aggregate expressions for readings."""
    poll_interval = when(
        col("feed") == DICTIONARY_FEED, DICTIONARY_POLL_SECONDS
    ).otherwise(RAW_POLL_SECONDS)
    return {
        "n_rows": count("*"),
        "n_late": count_if(_lag_micros() > poll_interval * _MICROS_PER_SECOND),
        "max_lag_seconds": F.max(_lag_micros()) / _MICROS_PER_SECOND,
    }


def start_lag_monitor(
    spark: SparkSession,
    source: Source,
    target: str,
    poll_seconds: float | None = 10,
    max_files: int | None = None,
) -> StreamingQuery:
    """Maintain hourly lag metrics per mill and feed, and record per-batch metrics in ``<target>/batches``.

    Each batch is scanned once and pre-aggregated by hour before the shuffle. Each hourly row stores the ID of the last
    batch it includes, so a batch replayed after a restart is not double-counted. Readings may arrive in any order.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        hour_epoch = unix_seconds("hour_start")
        aggregates = _rollup_aggregates("n_rows", "n_late")
        hourly_lags, metrics = measured(
            _aggregate_hourly_lags(batch),
            **aggregates,
            first=F.min(hour_epoch),
            last=F.max(hour_epoch),
        )
        if metrics["n_rows"]:
            period = Period(
                *[
                    datetime.fromtimestamp(metrics[bound], UTC)
                    for bound in ("first", "last")
                ]
            )
            _upsert_hourly_lags(
                PointTable(batch.sparkSession, target, HOURLY_LAGS),
                hourly_lags,
                period,
                batch_id,
            )
        counts = {name: metrics[name] or 0 for name in ("n_rows", "n_late")}
        _record_batch_metrics(
            batch.sparkSession,
            f"{target}/batches",
            {**metrics, **counts, "batch_id": batch_id},
        )

    return start(
        stream_table(spark, source, "tag_readings", max_files),
        process_batch,
        target,
        poll_seconds,
    )


def read_hourly_lags(spark: SparkSession, target: str) -> DataFrame:
    """Return the total, unusable and late row counts and the mean and maximum lag per mill, feed and arrival hour."""
    return (
        PointTable(spark, target, HOURLY_LAGS)
        .read()
        .drop("n_lags", "lag_micros", "batch_id")
    )


def read_batch_lags(spark: SparkSession, table: str) -> DataFrame:
    """Return each batch's total and late row counts and maximum lag, plus its duration if recorded by a listener."""
    return PointTable(spark, table, BATCH_LAGS).read()


@contextmanager
def lag_recorded(readings: DataFrame, table: str) -> Iterator[DataFrame]:
    """Yield an observed stream of readings, for use by a single job, and record its per-batch metrics in ``table``.

    The executors compute the metrics while the job reads, and a listener stores them from each progress event. On exit,
    the context manager waits for the final events of terminated queries. A driver failure between a batch and its
    progress event leaves a gap, and a job that scans its batch twice double-counts it.
    """
    streams = readings.sparkSession.streams
    listener = _LagListener(readings.sparkSession, table)
    streams.addListener(listener)
    try:
        yield readings.observe(
            listener.name,
            *[expr.alias(name) for name, expr in lag_aggregates().items()],
        )
        listener.drain()
    finally:
        streams.removeListener(listener)


class _LagListener(StreamingQueryListener):
    def __init__(self, spark: SparkSession, table: str):
        self.name = f"lag-{uuid.uuid4().hex}"
        self._spark, self._table = spark, table
        self._ended: dict[str, threading.Event] = {}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self._ended[str(event.runId)] = threading.Event()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if metrics := progress.observedMetrics.get(self.name):
            timing = {
                "batch_id": progress.batchId,
                "duration_seconds": progress.batchDuration / 1_000,
            }
            _record_batch_metrics(
                self._spark, self._table, {**metrics.asDict(), **timing}
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        self._ended.setdefault(str(event.runId), threading.Event()).set()

    def drain(self) -> None:
        """Wait for each stopped query's termination event, which is delivered after all of its progress events."""
        active_run_ids = {str(query.runId) for query in self._spark.streams.active}
        if not all(
            terminated.wait(_DRAIN_TIMEOUT_SECONDS)
            for run_id, terminated in list(self._ended.items())
            if run_id not in active_run_ids
        ):
            raise TimeoutError(f"the last batches were not recorded in {self._table}")


def _lag_micros() -> Column:
    return unix_micros("arrived_at") - unix_micros("ts")


def _aggregate_hourly_lags(readings: DataFrame) -> DataFrame:
    is_unusable = isnull("ts") | isnull("tag_id") | isnull(parse_number("tag_value"))
    return readings.groupBy(
        "mill_id", "feed", bucket_start("arrived_at", HOUR).alias("hour_start")
    ).agg(
        *[expr.alias(name) for name, expr in lag_aggregates().items()],
        count_if(is_unusable).alias("n_unusable"),
        count("ts").alias("n_lags"),
        F.sum(_lag_micros().cast("decimal(20,0)")).alias("lag_micros"),
    )


def _rollup_aggregates(*sum_columns: str) -> dict[str, Column]:
    return {
        **{name: F.sum(name) for name in sum_columns},
        "max_lag_seconds": F.max("max_lag_seconds"),
    }


def _upsert_hourly_lags(
    table: PointTable, hourly_lags: DataFrame, period: Period, batch_id: int
) -> None:
    """Merge a batch's aggregates into the stored hourly rows, skipping rows that already include the batch."""
    totals = (
        union_series(hourly_lags, table.read(period))
        .groupBy(*HOURLY_LAGS.keys)
        .agg(
            *[
                expr.alias(name)
                for name, expr in _rollup_aggregates(*_SUM_COLUMNS).items()
            ],
            (
                bool_or(isnull("batch_id"))
                & (count_if(col("batch_id") >= batch_id) == 0)
            ).alias("is_changed"),
        )
    )
    mean_lag = (
        try_divide(col("lag_micros").cast("double"), "n_lags") / _MICROS_PER_SECOND
    )
    table.put(
        totals.where("is_changed").withColumns(
            {"mean_lag_seconds": mean_lag, "batch_id": lit(batch_id)}
        )
    )


def _record_batch_metrics(
    spark: SparkSession, table: str, metrics: Mapping[str, object]
) -> None:
    row = spark.range(1, numPartitions=1).withColumns(
        {name: lit(value) for name, value in metrics.items()}
    )
    PointTable(spark, table, BATCH_LAGS).put(row)


def feed_lag_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available readings and return the hourly lag metrics per mill and feed."""
    target = new_scratch_path(spark, "feed-lag")
    start_lag_monitor(
        spark, table_path(data_dir, "tag_readings"), target, poll_seconds=None
    ).awaitTermination()
    return read_hourly_lags(spark, target)


def tag_merge_lag_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming same-second tag merge on all readings and return the batch metrics recorded by its listener."""
    source = table_path(data_dir, "tag_readings")
    target = new_scratch_path(spark, "merged-tags")
    with lag_recorded(
        stream_table(spark, source, "tag_readings"), f"{target}/lag"
    ) as observed:
        start_tag_merge(
            spark, observed, table_path(data_dir, "tag_dictionary"), target, None
        ).awaitTermination()
    return read_batch_lags(spark, f"{target}/lag")
