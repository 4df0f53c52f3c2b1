"""Write each power point exactly once to an append-only table, for consumers that cannot handle updates.

    <target>/points/       the first on-time message for each gateway, load and timestamp
    <target>/kept_apart/   quarantined messages that arrived too early or too late to be deduplicated

Both are plain Parquet with one immutable directory per micro-batch. A message is *on time* if it was received within
the allowed delay of its point's timestamp. All on-time messages for a point therefore arrive within twice that delay,
after which Spark can evict the point from the state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import HOUR
from millrace.operators.series import union_series
from millrace.session import measured, new_scratch_path
from millrace.sources.notifications import filter_valid_notifications
from millrace.sources.tables import Source, table_path
from millrace.streaming.runner import BatchStateTable, append_batch, read_batches, start
from millrace.streaming.subscriptions import stream_messages

POINT_KEYS = ["gateway", "load_name", "ts"]

OUTCOME_SCHEMA = (
    "message_id bigint, gateway string, load_name string, ts timestamp, current_avg double, kw_avg double, "
    "outcome string"
)

_MICROS_PER_SECOND = 1_000_000
_OUTCOME_COLUMNS = ["message_id", *POINT_KEYS, "current_avg", "kw_avg", "outcome"]


def start_append_once(
    spark: SparkSession,
    source: Source,
    target: str,
    allowed_delay: int = HOUR,
    poll_seconds: float | None = 1,
    max_files: int | None = None,
    topic_filter: str | None = None,
) -> StreamingQuery:
    """Append the first on-time message for each point, and quarantine ``late`` and ``future`` messages.

    Files should arrive in order of receipt. An on-time message that lags the stream by more than twice ``allowed_delay``
    seconds may belong to a point already evicted from the state store, and is quarantined as ``out_of_order``.
    """
    state_ttl_seconds = 2 * allowed_delay + 1
    delay_us = unix_micros("received_at") - unix_micros("ts")
    max_delay_us = allowed_delay * _MICROS_PER_SECOND
    outcome = when(delay_us > max_delay_us, "late").when(
        delay_us < -max_delay_us, "future"
    )
    valid = filter_valid_notifications(
        stream_messages(spark, source, topic_filter, max_files)
    )
    messages = valid.withColumn("outcome", outcome).select(
        *_OUTCOME_COLUMNS, "received_at"
    )

    # Streaming deduplication keeps an arbitrary message per point, not necessarily the first, so it is only used to flag
    # new points and is unioned with all messages. The event time is shifted to stay after the initial watermark (epoch).
    event_time = timestamp_micros(
        unix_micros("received_at") + state_ttl_seconds * _MICROS_PER_SECOND
    ).alias("event_time")
    on_time = messages.where(isnull("outcome")).select(*POINT_KEYS, event_time)
    new_points = on_time.withWatermark(
        "event_time", f"{state_ttl_seconds} seconds"
    ).dropDuplicatesWithinWatermark(POINT_KEYS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _store_batch(batch, batch_id, target, state_ttl_seconds)

    return start(
        union_series(
            messages, new_points.select(*POINT_KEYS, lit(True).alias("is_new"))
        ),
        process_batch,
        target,
        poll_seconds,
    )


def read_appended(spark: SparkSession, target: str) -> DataFrame:
    """Return the appended points and the quarantined messages, each with its ``outcome``."""
    return union_series(
        *[
            read_batches(spark, f"{target}/{table}", OUTCOME_SCHEMA)
            for table in ("points", "kept_apart")
        ]
    )


def _store_batch(
    batch: DataFrame, batch_id: int, target: str, state_ttl_seconds: int
) -> None:
    """Write a batch that contains the messages plus one ``is_new`` marker row for each previously unseen point."""
    received_us = when(isnull("outcome"), unix_micros("received_at"))
    rows, metrics = measured(batch, n_rows=count("*"), newest=F.max(received_us))
    if not metrics["n_rows"]:
        return
    first_message = F.min(
        when(
            isnull("is_new"),
            struct("received_at", "message_id", "current_avg", "kw_avg"),
        )
    )
    points = (
        rows.where(isnull("outcome"))
        .groupBy(*POINT_KEYS)
        .agg(first_message.alias("first"), F.max("is_new").alias("is_new"))
    )
    appended = points.where("is_new").select(
        *POINT_KEYS, "first.*", lit("appended").alias("outcome")
    )
    append_batch(
        appended.select(*_OUTCOME_COLUMNS), f"{target}/points", target, batch_id
    )

    state = BatchStateTable(batch.sparkSession, target, batch_id)
    high_water_mark = state.load("newest bigint").agg(F.max("newest")).first()[0]
    out_of_order = rows.where(
        received_us <= lit(high_water_mark) - state_ttl_seconds * _MICROS_PER_SECOND
    ).join(rows.where("is_new"), POINT_KEYS, "left_anti")
    quarantined = union_series(
        rows.where(isnotnull("outcome")),
        out_of_order.withColumn("outcome", lit("out_of_order")),
    )
    append_batch(
        quarantined.select(*_OUTCOME_COLUMNS).hint("rebalance"),
        f"{target}/kept_apart",
        target,
        batch_id,
    )
    new_high_water_mark = greatest(lit(high_water_mark), lit(metrics["newest"])).cast(
        "bigint"
    )
    state.save(batch.sparkSession.range(1).select(new_high_water_mark.alias("newest")))


def notification_append_once_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available messages and return the appended points and the quarantined messages."""
    target = new_scratch_path(spark, "appended-points")
    start_append_once(
        spark, table_path(data_dir, "bus_messages"), target, poll_seconds=None
    ).awaitTermination()
    return read_appended(spark, target)
