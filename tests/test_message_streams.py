"""Tests for topic subscriptions and the append-only points table. All messages are synthetic."""

import json
from pathlib import Path

import pytest

from millrace.functions.times import HOUR
from millrace.functions.topics import matches_topic_filter, split_topic_levels
from millrace.plans.maintenance import read_stored
from millrace.streaming.append_once import (
    notification_append_once_stream,
    read_appended,
    start_append_once,
)
from millrace.streaming.append_once_sql import MESSAGE_OUTCOMES
from millrace.streaming.electricity import RECEIPT_ORDER, start_notification_ingest
from millrace.streaming.subscriptions import (
    REQUEST_TOPIC_FILTER,
    UNREADABLE_TOPIC_FILTER,
    read_deliveries,
    start_subscriptions,
    stream_messages,
)
from tests.odd_tables import make_notification
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    data_dir,
    write_input_file,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_files,
)

TOPICS = [
    "",
    "/",
    "a",
    "A",
    "a/",
    "a/b",
    "a/b/c",
    "a//c",
    "a /b",
    "/a",
    "$SYS/b",
    "a/$b",
    "a/+",
    "a/b\n",
]
EXPECTED_MATCHES = {
    "#": set(TOPICS) - {"$SYS/b"},
    "+": {"", "a", "A"},
    "a/#": {"a", "a/", "a/b", "a/b/c", "a//c", "a/$b", "a/+", "a/b\n"},
    "a/+": {"a/", "a/b", "a/$b", "a/+", "a/b\n"},
    "a/+/c": {"a/b/c", "a//c"},
    "+/b": {"a/b", "a /b"},
    "/+": {"/", "/a"},
    "/#": {"", "/", "/a"},
    "+/+/+/#": {"a/b/c", "a//c"},
    "$SYS/#": {"$SYS/b"},
}


def make_point_payload(second: float, amps: int = 1) -> str:
    return make_notification(
        millis=str(round(at(second).timestamp() * 1_000)), amps=str(amps)
    )


def messages(*rows: tuple[int, float, str]):
    """Build a bus_messages table from (message id, receipt time in seconds, payload) tuples."""
    return make_arrow_table(
        "bus_messages",
        [
            (message_id, at(second), "t", payload)
            for message_id, second, payload in rows
        ],
    )


def to_json_lines(*rows: tuple[int, str, str | None]) -> str:
    records = [
        dict(zip(("message_id", "topic", "payload"), row, strict=True)) for row in rows
    ]
    return "".join(
        json.dumps({**message, "received_at": str(at(1e-6))}) + "\n"
        for message in records
    )


def test_topic_filters_match_level_by_level(spark):
    topics_df = make_df(spark, "topic string", [(topic,) for topic in TOPICS])
    actual = {
        pattern: collect_sorted_rows(
            topics_df.where(matches_topic_filter(split_topic_levels("topic"), pattern))
        )
        for pattern in EXPECTED_MATCHES
    }
    assert actual == {
        pattern: sorted((topic,) for topic in matching)
        for pattern, matching in EXPECTED_MATCHES.items()
    }


@pytest.mark.parametrize("name", ["", "a/#/b", "a#", "a/b+", UNREADABLE_TOPIC_FILTER])
def test_rejects_invalid_topic_filter(spark, name):
    with pytest.raises(ValueError, match="no topic filter"):
        matches_topic_filter(split_topic_levels("topic"), name)


def test_batch_replay_is_idempotent_and_subscription_read_prunes_partitions(
    spark, inbox, target, plan_of
):
    def ingest_file(file_name: str, text: str) -> None:
        write_files(inbox, {file_name: text})
        start_subscriptions(
            spark, str(inbox), target, ["a/+", "#", "a/+"], poll_seconds=None
        ).awaitTermination()

    ingest_file(
        "1.json",
        to_json_lines((1, "a/b", None), (2, "c", "")) + '{"message_id": 9, "cut off\n',
    )
    # Simulate a crash between the sink commit and the checkpoint commit.
    for commit in Path(target).glob("checkpoint/commits/*"):
        commit.unlink()
    ingest_file("2.json", to_json_lines((3, "a/", 'line\n"é"\0'), (4, "$a/b", "x")))
    assert collect_sorted_rows(read_deliveries(spark, target).drop("received_at")) == [
        ("#", 1, "a/b", None),
        ("#", 2, "c", ""),
        ("#", 3, "a/", 'line\n"é"\0'),
        ("a/+", 1, "a/b", None),
        ("a/+", 3, "a/", 'line\n"é"\0'),
    ]
    subscription_df = read_deliveries(spark, target, "a/+")
    assert collect_sorted_rows(subscription_df, "message_id", "received_at") == [
        (1, at(1e-6)),
        (3, at(1e-6)),
    ]
    assert "= a/+)]" in plan_of(subscription_df).partition("PartitionFilters:")[2]
    assert collect_sorted_rows(
        read_deliveries(spark, target, UNREADABLE_TOPIC_FILTER), "payload"
    ) == [('{"message_id": 9, "cut off',)]


def test_subscriptions_accept_streaming_dataframe_source(spark, inbox, target):
    write_input_file(
        inbox,
        make_arrow_table(
            "bus_messages",
            [(1, at(0), "/oneM2M/req", "x"), (2, at(0), "/oneM2M/Req", "y")],
        ),
    )
    start_subscriptions(
        spark, stream_messages(spark, str(inbox)), target, poll_seconds=None
    ).awaitTermination()
    assert collect_sorted_rows(read_deliveries(spark, target)) == [
        (REQUEST_TOPIC_FILTER, 1, at(0), "/oneM2M/req", "x")
    ]


def test_notification_ingest_consumes_subscription(spark, inbox, target, tmp_path):
    points_path = str(tmp_path / "points")
    for message_id in (0, 2):
        lines = to_json_lines(
            (message_id, "/oneM2M/req/hub", make_point_payload(message_id)),
            (message_id + 1, "/oneM2M/resp/hub", make_point_payload(9)),
        )
        write_files(inbox, {f"{message_id}.json": lines})
        start_subscriptions(
            spark, str(inbox), target, [REQUEST_TOPIC_FILTER, "#"], poll_seconds=None
        ).awaitTermination()
        start_notification_ingest(
            spark,
            target,
            points_path,
            poll_seconds=None,
            topic_filter=REQUEST_TOPIC_FILTER,
        ).awaitTermination()
    assert collect_sorted_rows(read_stored(spark, points_path), "ts") == [
        (at(0),),
        (at(2),),
    ]


def test_appended_points_match_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    assert_same_rows(
        notification_append_once_stream(spark, input_dir),
        run_sql(MESSAGE_OUTCOMES, input_dir),
    )


def test_appends_no_duplicates_across_batches_and_crash_recovery(
    spark, odd_dir, target, run_with_interruptions
):
    run_with_interruptions(start_append_once, "bus_messages", RECEIPT_ORDER)
    assert_same_rows(read_appended(spark, target), run_sql(MESSAGE_OUTCOMES, odd_dir))


def test_keeps_first_message_within_inclusive_delay_bounds(spark, inbox, target):
    epoch_offset = -at(0).timestamp()
    batches = [
        messages(
            (0, epoch_offset - HOUR, make_point_payload(epoch_offset)),
            (3, -HOUR, make_point_payload(0, 3)),
            (2, -HOUR, make_point_payload(0, 2)),
        ),
        messages(
            (1, -HOUR - 1e-6, make_point_payload(0)),
            (4, HOUR, make_point_payload(HOUR)),
        ),
        messages(
            (5, HOUR, make_point_payload(0, 5)),
            (6, HOUR + 1e-6, make_point_payload(0, 6)),
        ),
    ]
    for batch in batches:
        write_input_file(inbox, batch)
        start_append_once(
            spark, str(inbox), target, poll_seconds=None
        ).awaitTermination()
    expected_outcomes = [
        (0, "appended"),
        (1, "future"),
        (2, "appended"),
        (4, "appended"),
        (6, "late"),
    ]
    assert (
        collect_sorted_rows(read_appended(spark, target), "message_id", "outcome")
        == expected_outcomes
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{target}/points"), "current_avg"
    ) == [(1,), (1,), (2,)]


def test_evicts_expired_state_and_quarantines_out_of_order_messages(
    spark, inbox, target
):
    for hour in range(4):
        write_input_file(
            inbox,
            messages(
                *[
                    (
                        10 * hour + n,
                        hour * HOUR + n,
                        make_point_payload(hour * HOUR + n),
                    )
                    for n in range(10)
                ]
            ),
        )
    write_input_file(
        inbox,
        messages((100, 5, make_point_payload(0)), (101, 30, make_point_payload(30))),
    )
    query = start_append_once(
        spark, str(inbox), target, allowed_delay=60, poll_seconds=None, max_files=1
    )
    query.awaitTermination()
    assert (
        max(
            progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
        )
        <= 20
    )
    assert collect_sorted_rows(
        read_appended(spark, target).groupBy("outcome").count()
    ) == [("appended", 40), ("out_of_order", 2)]
