"""Route bus messages from JSON Lines files to subscriptions by topic filter, without a message broker.

    {"message_id": 7, "received_at": "2024-03-01T00:00:01.5Z", "topic": "/oneM2M/req/hub/gw1/json", "payload": "..."}

Spark's file sink writes one partition per subscription, and its metadata log makes each delivery visible exactly once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from millrace.functions.topics import matches_topic_filter, split_topic_levels
from millrace.operators.columns import evaluate_once
from millrace.schemas import TABLE_SCHEMAS
from millrace.sources.tables import Source, stream_table
from millrace.streaming.runner import configure_stream_writer

# Gateway notifications are sent to the subscriber as oneM2M requests.
REQUEST_TOPIC_FILTER = "/oneM2M/req/#"

# Dead-letter subscription for malformed lines. The name is not a valid topic filter, so it cannot collide with one.
UNREADABLE_TOPIC_FILTER = "#unreadable"

_MESSAGE_SCHEMA = TABLE_SCHEMAS["bus_messages"]
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "columnNameOfCorruptRecord": "line",
    "maxStringLen": 2**31 - 1,
}


def start_subscriptions(
    spark: SparkSession,
    source: Source,
    target: str,
    topic_filters: Sequence[str] = (REQUEST_TOPIC_FILTER,),
    poll_seconds: float | None = 1,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append each message once to every subscription whose filter matches its topic, resuming from the checkpoint.

    No shuffle is needed. A filter added on restart only receives messages from then on. A line that is not a JSON
    message with an ID and a topic is stored as a payload in the ``#unreadable`` subscription. The source may be a
    directory or any stream of bus messages, such as Kafka records converted with ``from_broker_records``.
    """
    lines = _stream_json_lines(spark, source, max_files)
    filter_matches = [
        when(matches_topic_filter(col("levels"), topic_filter), topic_filter)
        for topic_filter in dict.fromkeys(topic_filters)
    ]
    is_valid = isnull("line") & isnotnull("message_id") & isnotnull("topic")
    subscriptions = when(is_valid, array_compact(array(*filter_matches))).otherwise(
        lit([UNREADABLE_TOPIC_FILTER])
    )
    deliveries = evaluate_once(lines, levels=split_topic_levels("topic")).withColumn(
        "topic_filter", explode(subscriptions)
    )
    rows = deliveries.withColumn("payload", coalesce("line", "payload")).drop(
        "line", "levels"
    )
    writer = rows.writeStream.format("parquet").partitionBy("topic_filter")
    return configure_stream_writer(writer, target, poll_seconds).start(
        _deliveries_path(target)
    )


def read_deliveries(
    spark: SparkSession, target: str, topic_filter: str | None = None
) -> DataFrame:
    """Return the messages delivered so far to all subscriptions, or to a single one using partition pruning."""
    deliveries = _load(spark.read, target)
    filter_col = col("topic_filter")
    return deliveries.where(
        filter_col != UNREADABLE_TOPIC_FILTER
        if topic_filter is None
        else filter_col == topic_filter
    )


def stream_messages(
    spark: SparkSession,
    source: Source,
    topic_filter: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Stream bus messages from Parquet files or, if ``topic_filter`` is set, from that subscription under ``source``."""
    if topic_filter is None:
        return stream_table(spark, source, "bus_messages", max_files)
    reader = (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )
    return (
        _load(reader, source)
        .where(col("topic_filter") == topic_filter)
        .drop("topic_filter")
    )


def _stream_json_lines(
    spark: SparkSession, source: Source, max_files: int | None
) -> DataFrame:
    """Stream the messages, with the raw text of any corrupt record in the ``line`` column."""
    if isinstance(source, DataFrame):
        return source.select(
            *StructType.fromDDL(_MESSAGE_SCHEMA).names,
            lit(None).cast("string").alias("line"),
        )
    reader = spark.readStream.schema(f"{_MESSAGE_SCHEMA}, line string").options(
        **_JSON_OPTIONS
    )
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).json(source)


def _deliveries_path(target: str) -> str:
    return f"{target.rstrip('/')}/deliveries"


def _load(reader: DataFrameReader | DataStreamReader, target: str) -> DataFrame:
    deliveries = reader.schema(f"{_MESSAGE_SCHEMA}, topic_filter string").parquet(
        _deliveries_path(target)
    )
    return deliveries.select("topic_filter", *deliveries.columns[:-1])
