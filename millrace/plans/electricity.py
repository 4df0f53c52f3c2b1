"""Batch reports on power gateway messages, and JSON export of power meter reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    isnotnull,
    lit,
    size,
    struct,
    to_json,
    unix_micros,
)

from millrace.operators.columns import drop_empty_rows
from millrace.schemas import METER_FIELDS
from millrace.sources.notifications import (
    is_main_load,
    parse_messages,
    filter_valid_notifications,
)
from millrace.sources.tables import load_table

METER_MEASUREMENT = "power"
POINT_DOCUMENT_SCHEMA = (
    "measurement string, tags map<string, string>, fields map<string, double>"
)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that cannot be parsed into a point, with the rejection reason."""
    return (
        parse_messages(messages)
        .where(isnotnull("reason"))
        .select("message_id", "received_at", "reason")
    )


def heartbeats(messages: DataFrame) -> DataFrame:
    """Return the valid main-load notifications with their delivery latency in microseconds."""
    delay_us = (unix_micros("received_at") - unix_micros("ts")).alias("delay_us")
    main_load_df = filter_valid_notifications(messages).where(is_main_load())
    return main_load_df.select(
        "message_id", "gateway", "load_name", "ts", "kw_avg", delay_us
    )


def build_point_documents(reports: DataFrame) -> DataFrame:
    """Return ``report_id`` and a JSON ``body`` with the measurement, tags and fields, omitting null values."""
    reports = drop_empty_rows(reports.drop("received_at"), METER_FIELDS).distinct()
    document = struct(
        lit(METER_MEASUREMENT).alias("measurement"),
        struct(col("meter_id").cast("string").alias("id"), "equip", "factory").alias(
            "tags"
        ),
        struct(*METER_FIELDS).alias("fields"),
    )
    return reports.select(
        "report_id", to_json(document, {"ignoreNullFields": "true"}).alias("body")
    )


def notification_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bus messages that are malformed or are not notifications."""
    return rejected_messages(load_table(spark, data_dir, "bus_messages"))


def main_load_heartbeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main-load notifications that serve as the subscriber's heartbeat."""
    return heartbeats(load_table(spark, data_dir, "bus_messages"))


def meter_points_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize meter reports as JSON point documents, and parse a few values back as a round-trip check."""
    documents = build_point_documents(load_table(spark, data_dir, "meter_reports"))
    return documents.withColumn(
        "decoded", from_json("body", POINT_DOCUMENT_SCHEMA)
    ).select(
        "report_id",
        "body",
        col("decoded.tags")["equip"].alias("equip"),
        size("decoded.fields").alias("n_fields"),
        col("decoded.fields")["active_power"].alias("active_power"),
    )
