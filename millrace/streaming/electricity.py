"""Streaming jobs for power gateway notifications and power meter reports.

If ``topic_filter`` is set, a notification job reads from that subscription (see :mod:`millrace.streaming.subscriptions`).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.numbers import floor_div
from millrace.functions.times import HOUR, bucket_start
from millrace.operators.columns import drop_empty_rows
from millrace.operators.latest import get_latest_rows
from millrace.operators.running import (
    BLOCK_ROWS,
    last_non_null,
    with_row_numbers,
    with_running_columns,
)
from millrace.operators.series import union_series
from millrace.schemas import METER_FIELDS, TABLE_SCHEMAS, columns_ddl
from millrace.session import broadcast_if_small, materialize, new_scratch_path
from millrace.sinks.point_table import PointTable, TableSpec
from millrace.sinks.quarantine import get_quarantine_table
from millrace.sources.notifications import (
    IGNORED_REASONS,
    build_acknowledgements,
    is_main_load,
    parse_messages,
    filter_valid_notifications,
)
from millrace.sources.tables import Source, stream_table, table_path
from millrace.streaming.runner import BatchStateTable, append_batch, read_batches, start
from millrace.streaming.subscriptions import stream_messages

LOAD_KEYS = ("gateway", "load_name")
RECEIPT_ORDER = ("received_at", "message_id")

# Number of loads a gateway reports per cycle, starting with the main load.
LOADS_PER_CYCLE = 66

LOAD_POINTS = TableSpec(
    "gateway string, load_name string, ts timestamp, current_avg double, kw_avg double, message_id bigint",
    keys=[*LOAD_KEYS, "ts"],
    precedence=["message_id"],
    split_by="gateway",
    buckets=8,
)

MESSAGE_QUARANTINE = TableSpec(
    f"{TABLE_SCHEMAS['bus_messages']}, reason string", keys=["message_id"], time=None
)

HOURLY_LOAD_STATS = TableSpec(
    "gateway string, load_name string, hour_start timestamp, n_points bigint, mean_current double, mean_kw double",
    keys=[*LOAD_KEYS, "hour_start"],
    time="hour_start",
)

CYCLES = TableSpec(
    "gateway string, start_message_id bigint, started_at timestamp, n_messages bigint, elapsed_us bigint",
    keys=["gateway", "started_at", "start_message_id"],
    time="started_at",
)

METER_POINTS = TableSpec(
    f"meter_id bigint, equip string, factory string, ts timestamp, report_id bigint, {columns_ddl(METER_FIELDS)}",
    keys=["meter_id", "equip", "factory", "ts"],
    precedence=["report_id"],
    per_field=True,
)

# A cycle's start message holds the number of messages it represents and, if known, the cycle's elapsed time.
CYCLE_MESSAGES_SCHEMA = "gateway string, received_at timestamp, message_id bigint, n_messages bigint, elapsed_us bigint"

OUTBOX_SCHEMA = (
    "message_id bigint, reply_topic string, rqi string, rsc int, body string"
)


def store_notifications(messages: DataFrame, target: str) -> DataFrame:
    """Upsert the points from a batch of messages, quarantine malformed messages and return the valid ones."""
    spark = messages.sparkSession
    is_malformed = ~col("reason").isin(*IGNORED_REASONS)
    parsed = materialize(
        parse_messages(messages).withColumn(
            "payload", when(is_malformed, col("payload"))
        )
    )
    get_quarantine_table(spark, target, MESSAGE_QUARANTINE).put(
        parsed.where(is_malformed)
    )
    valid = parsed.where(isnull("reason"))
    PointTable(spark, target, LOAD_POINTS).upsert(valid)
    return valid


def measure_cycles(
    notifications: DataFrame, previous_state: DataFrame, loads: int = LOADS_PER_CYCLE
) -> tuple[DataFrame, DataFrame]:
    """Return the cycles that a batch of notifications starts or continues, and the state for the next batch.

    Messages with the same receipt time may be split across batches in any order. Each gateway's latest messages are
    therefore kept in the state and re-sorted with the next batch, along with the cycle that was open before them. That
    cycle is stored as its start message, with a count of the messages it has so far.
    """
    new_messages = notifications.select(
        "gateway", *RECEIPT_ORDER, when(is_main_load(), 1).alias("n_messages")
    )
    rows = with_row_numbers(
        materialize(union_series(new_messages, previous_state)),
        ["gateway"],
        RECEIPT_ORDER,
    )
    latest_receipts = broadcast_if_small(
        rows.groupBy("gateway").agg(F.max("received_at").alias("latest"))
    )
    rows = rows.join(latest_receipts, "gateway").withColumn(
        "is_settled", col("received_at") < col("latest")
    )

    cycle_start = struct(
        *RECEIPT_ORDER, (col("row_no") - col("n_messages")).alias("before_first")
    )
    running_columns = {
        "cycle": last_non_null(when(isnotnull("n_messages"), cycle_start))
    }
    cycle_messages = with_running_columns(
        rows, ["gateway"], ["row_no"], running_columns, floor_div("row_no", BLOCK_ROWS)
    )

    position = col("row_no") - col("cycle.before_first")
    elapsed_us = when(
        position == loads, unix_micros("received_at") - unix_micros("cycle.received_at")
    )
    aggregates = F.max(position).alias("n_messages"), F.max(
        coalesce("elapsed_us", elapsed_us)
    ).alias("elapsed_us")
    group_keys = ["gateway", "cycle.received_at", "cycle.message_id", "is_settled"]
    partial_cycles = materialize(
        cycle_messages.where(isnotnull("cycle")).groupBy(*group_keys).agg(*aggregates)
    )

    start_columns = col("message_id").alias("start_message_id"), col(
        "received_at"
    ).alias("started_at")
    cycles = partial_cycles.groupBy("gateway", *start_columns).agg(
        *[F.max(name).alias(name) for name in ("n_messages", "elapsed_us")]
    )
    open_cycles = get_latest_rows(
        partial_cycles.where("is_settled"), ["gateway"], RECEIPT_ORDER
    )
    return cycles, union_series(open_cycles, rows.where(~col("is_settled"))).select(
        *previous_state.columns
    )


def start_notification_ingest(
    spark: SparkSession,
    source: Source,
    target: str,
    outbox: str | None = None,
    poll_seconds: float | None = 1,
    max_files: int | None = None,
    topic_filter: str | None = None,
) -> StreamingQuery:
    """Upsert notification points and, if ``outbox`` is set, acknowledge each notification after its point is stored.

    Each micro-batch writes one ``stream=<id>/batch=<n>`` directory to the outbox, even if replayed, so a publisher
    that sends each directory once acknowledges each message exactly once. It may delete all but the latest directory.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        stored = store_notifications(batch, target)
        if outbox is not None:
            append_batch(build_acknowledgements(stored), outbox, target, batch_id)

    return start(
        stream_messages(spark, source, topic_filter, max_files),
        process_batch,
        target,
        poll_seconds,
    )


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    """Return all acknowledgements written so far."""
    return read_batches(spark, outbox, OUTBOX_SCHEMA)


def start_load_hourly_means(
    spark: SparkSession,
    source: Source,
    target: str,
    poll_seconds: float | None = 10,
    max_files: int | None = None,
    topic_filter: str | None = None,
) -> StreamingQuery:
    """Maintain hourly mean current and power per load. Redeliveries are deduplicated; corrections replace old values."""

    def process_batch(batch: DataFrame, _: int) -> None:
        points_table = PointTable(batch.sparkSession, f"{target}/points", LOAD_POINTS)
        points_table.upsert(filter_valid_notifications(batch))
        hourly_groups = points_table.read_touched(LOAD_KEYS, HOUR).groupBy(
            *LOAD_KEYS, bucket_start("ts", HOUR).alias("hour_start")
        )
        hourly_means = hourly_groups.agg(
            count("*").alias("n_points"),
            avg("current_avg").alias("mean_current"),
            avg("kw_avg").alias("mean_kw"),
        )
        PointTable(batch.sparkSession, target, HOURLY_LOAD_STATS).put(hourly_means)

    return start(
        stream_messages(spark, source, topic_filter, max_files),
        process_batch,
        target,
        poll_seconds,
    )


def start_cycle_latency(
    spark: SparkSession,
    source: Source,
    target: str,
    poll_seconds: float | None = 1,
    max_files: int | None = None,
    loads: int = LOADS_PER_CYCLE,
    topic_filter: str | None = None,
) -> StreamingQuery:
    """Measure each gateway's cycle latency from its main load to its last load. Files must arrive in order of receipt."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        state = BatchStateTable(batch.sparkSession, target, batch_id)
        cycles, next_state = measure_cycles(
            filter_valid_notifications(batch), state.load(CYCLE_MESSAGES_SCHEMA), loads
        )
        PointTable(batch.sparkSession, target, CYCLES).put(cycles)
        state.save(next_state)

    return start(
        stream_messages(spark, source, topic_filter, max_files),
        process_batch,
        target,
        poll_seconds,
    )


def start_meter_store(
    spark: SparkSession,
    source: Source,
    target: str,
    poll_seconds: float | None = 1,
    max_files: int | None = None,
) -> StreamingQuery:
    """Upsert meter reports as points, using the receipt time because meters do not send a timestamp."""

    def process_batch(batch: DataFrame, _: int) -> None:
        reports = drop_empty_rows(batch, METER_FIELDS).withColumnRenamed(
            "received_at", "ts"
        )
        PointTable(batch.sparkSession, target, METER_POINTS).upsert(reports)

    return start(
        stream_table(spark, source, "meter_reports", max_files),
        process_batch,
        target,
        poll_seconds,
    )


def notification_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available messages and return the stored current and power points."""
    target = new_scratch_path(spark, "load-points")
    start_notification_ingest(
        spark, table_path(data_dir, "bus_messages"), target, poll_seconds=None
    ).awaitTermination()
    return PointTable(spark, target, LOAD_POINTS).read().drop(*LOAD_POINTS.precedence)


def notification_ack_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available messages and return the acknowledgements in the outbox."""
    source = table_path(data_dir, "bus_messages")
    target = new_scratch_path(spark, "load-points")
    start_notification_ingest(
        spark, source, target, f"{target}/outbox", poll_seconds=None
    ).awaitTermination()
    return read_outbox(spark, f"{target}/outbox")


def load_hourly_means_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available messages and return the hourly means per load."""
    target = new_scratch_path(spark, "load-hours")
    start_load_hourly_means(
        spark, table_path(data_dir, "bus_messages"), target, poll_seconds=None
    ).awaitTermination()
    return PointTable(spark, target, HOURLY_LOAD_STATS).read()


def device_cycle_latency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available messages and return each gateway's reporting cycles."""
    target = new_scratch_path(spark, "cycles")
    start_cycle_latency(
        spark, table_path(data_dir, "bus_messages"), target, poll_seconds=None
    ).awaitTermination()
    return PointTable(spark, target, CYCLES).read()


def meter_point_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available reports and return the stored power meter points."""
    target = new_scratch_path(spark, "meter-points")
    start_meter_store(
        spark, table_path(data_dir, "meter_reports"), target, poll_seconds=None
    ).awaitTermination()
    return PointTable(spark, target, METER_POINTS).read()
