"""Parse and validate JSON notifications from the power gateways, and build their acknowledgements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    nullif,
    schema_of_variant,
    split,
    struct,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from millrace.functions.numbers import parse_number
from millrace.functions.times import parse_epoch_millis
from millrace.operators.columns import evaluate_once

# Fields are declared as variants where the JSON type (quoted or unquoted) matters.
NOTIFICATION_SCHEMA = """struct<
    op: variant,
    rqi: variant,
    pc: struct<`m2m:sgn`: struct<
        sur: variant,
        nev: struct<rep: struct<`m2m:cin`: struct<
            rn: variant,
            con: struct<C_I_3PM_AVG: string, C_KW_TOT_AVG: string>
        >>>
    >>
>"""

MAX_TOPIC_PARTITIONS = 65_536
NOTIFY_OPERATION = 5
MAIN_LOAD_PREFIX = "31HT-MAIN"

# Rejection reasons that indicate unrelated bus traffic rather than a malformed notification.
IGNORED_REASONS = ("no_op", "other_op")

# Destination topic and constant fields of an acknowledgement; status code 2001 means "created".
REPLY_TOPIC = "/oneM2M/resp/hub/material/json"
REPLY_FIELDS = {"rsc": 2001, "to": "/hub", "fr": "material", "pc": ""}


def from_broker_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to bus messages. Key the topic by gateway so that ids increase per gateway."""
    return records.select(
        (col("offset") * MAX_TOPIC_PARTITIONS + col("partition")).alias("message_id"),
        col("timestamp").alias("received_at"),
        "topic",
        make_valid_utf8(col("value").cast("string")).alias("payload"),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``gateway, load_name, ts, current_avg, kw_avg, rqi`` and ``reason`` to bus messages.

    ``reason`` names the first check that a message fails, and is null for a valid notification.
    """
    # JSON may contain duplicate keys, which Spark only allows through this session setting; the last value is kept.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    framed = evaluate_once(messages, framed=_parse_json_strict(col("payload")))
    is_valid_json = try_variant_get("framed", "$[1]", "bigint") == xxhash64("payload")
    decoded = evaluate_once(
        framed,
        message=when(
            is_valid_json, try_variant_get("framed", "$[0]", NOTIFICATION_SCHEMA)
        ),
    )

    operation = col("message.op")
    notification = col("message.pc.`m2m:sgn`")
    content = notification["nev"]["rep"]["m2m:cin"]
    path_segments = split(_variant_to_string(notification["sur"], "STRING"), "/")
    is_notification = (
        _variant_to_string(operation, "BIGINT", "DECIMAL", "DOUBLE").try_cast("double")
        == NOTIFY_OPERATION
    )
    parsed = evaluate_once(
        decoded,
        is_notification=coalesce(is_notification, lit(False)),
        gateway=nullif(get(path_segments, 3), lit("")),
        load_name=nullif(get(path_segments, 4), lit("")),
        ts=parse_epoch_millis(_variant_to_string(content["rn"], "STRING", "BIGINT")),
        current_avg=parse_number(content["con"]["C_I_3PM_AVG"]),
        kw_avg=parse_number(content["con"]["C_KW_TOT_AVG"]),
        rqi=_variant_to_string(col("message.rqi"), "STRING"),
    )
    reason = (
        when(isnull("message"), "not_json")
        .when(operation.isNull() | is_variant_null(operation), "no_op")
        .when(~col("is_notification"), "other_op")
        .when(isnull("gateway") | isnull("load_name"), "bad_path")
        .when(isnull("ts"), "bad_time")
        .when(isnull("current_avg") | isnull("kw_avg"), "bad_value")
    )
    return parsed.withColumn("reason", reason).drop(
        "framed", "message", "is_notification"
    )


def filter_valid_notifications(messages: DataFrame) -> DataFrame:
    """Parse messages and keep the valid notifications, each of which yields a data point."""
    return parse_messages(messages).where(isnull("reason"))


def is_main_load() -> Column:
    """Return whether a notification is for the main incoming load, which starts every reporting cycle."""
    return col("load_name").startswith(MAIN_LOAD_PREFIX)


def build_acknowledgements(notifications: DataFrame) -> DataFrame:
    """Build an acknowledgement for each valid notification that has a request id."""
    body = struct(
        *[lit(value).alias(name) for name, value in REPLY_FIELDS.items()], "rqi"
    )
    return notifications.where(isnotnull("rqi")).select(
        "message_id",
        lit(REPLY_TOPIC).alias("reply_topic"),
        "rqi",
        lit(REPLY_FIELDS["rsc"]).alias("rsc"),
        to_json(body).alias("body"),
    )


def _parse_json_strict(payload: Column) -> Column:
    """Parse the payload wrapped as ``[payload, hash of payload]`` so that trailing content can be detected.

    Spark's JSON parsers ignore anything after the first value. The hash is the second element only if the
    payload was exactly one complete value.
    """
    return try_parse_json(
        concat(lit("["), payload, lit(","), xxhash64(payload).cast("string"), lit("]"))
    )


def _variant_to_string(variant: Column, *allowed_types: str) -> Column:
    """Cast a variant to a string if it has one of the allowed types; otherwise return null."""
    return when(
        substring_index(schema_of_variant(variant), "(", 1).isin(*allowed_types),
        variant.cast("string"),
    )
