"""Tests that streaming queries match their batch results regardless of micro-batch boundaries and restarts.

Each interrupted stream receives its input as three files, restarts between them, and replays one micro-batch to
simulate crash recovery.
"""

import json
import os
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from millrace.functions.times import DAY
from millrace.plans import electricity_sql as messages_sql
from millrace.plans.maintenance import read_quarantine, read_stored
from millrace.plans.training_sets import complete_hourly_means
from millrace.sinks.point_table import PointTable
from millrace.sources.tables import load_table, table_path
from millrace.streaming import (
    electricity,
    electricity_sql,
    forecasts,
    refiners,
    refiners_sql,
    tags,
    tags_sql,
)
from millrace.streaming.historian import start_folder_watch
from tests.odd_tables import make_notification
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    await_next_batch,
    data_dir,
    write_input_file,
    collect_sorted_rows,
    run_sql,
    write_files,
)

REFERENCE_SQL = {
    tags.tag_merge_stream: tags_sql.MERGED_SECONDS,
    tags.raw_tag_merge_stream: tags_sql.RAW_FEED_CELLS,
    tags.tag_minute_means_stream: tags_sql.TAG_MINUTE_MEANS,
    tags.settled_minute_means_stream: tags_sql.FINALIZED_MINUTE_MEANS,
    tags.carry_last_good_stream: tags_sql.FORWARD_FILLED_READINGS,
    electricity.notification_ingest_stream: electricity_sql.LOAD_POINTS,
    electricity.load_hourly_means_stream: electricity_sql.LOAD_HOURLY_MEANS,
    electricity.device_cycle_latency_stream: electricity_sql.REPORTING_CYCLES,
    electricity.meter_point_store: electricity_sql.METER_POINTS,
    refiners.refiner_unit_power_stream: refiners_sql.HOURLY_UNIT_POWER,
}


def assert_stored_matches_sql(spark, target: str, sql: str, input_dir: str) -> None:
    expected = run_sql(sql, input_dir)
    assert expected.num_rows > 0
    assert_same_rows(
        read_stored(spark, target).select(*expected.column_names), expected
    )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_uninterrupted_stream_matches_reference_sql(spark, query):
    assert_same_rows(
        query(spark, data_dir("sf0.001")),
        run_sql(REFERENCE_SQL[query], data_dir("sf0.001")),
    )


@pytest.mark.parametrize(
    "start, table, order, sql",
    [
        (tags.start_minute_means, "tag_readings", (), tags_sql.TAG_MINUTE_MEANS),
        (
            tags.start_carry_last_good,
            "tag_readings",
            tags.ARRIVAL_ORDER,
            tags_sql.FORWARD_FILLED_READINGS,
        ),
        (
            electricity.start_load_hourly_means,
            "bus_messages",
            (),
            electricity_sql.LOAD_HOURLY_MEANS,
        ),
        (
            electricity.start_cycle_latency,
            "bus_messages",
            ("received_at",),
            electricity_sql.REPORTING_CYCLES,
        ),
        (
            electricity.start_meter_store,
            "meter_reports",
            (),
            electricity_sql.METER_POINTS,
        ),
        (
            refiners.start_unit_power,
            "refiner_points",
            (),
            refiners_sql.HOURLY_UNIT_POWER,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_interrupted_stream_matches_reference_sql(
    spark, odd_dir, target, run_with_interruptions, start, table, order, sql
):
    run_with_interruptions(start, table, order)
    assert_stored_matches_sql(spark, target, sql, odd_dir)


def test_tag_merge_includes_late_readings_and_buffers_latest_second(
    spark, odd_dir, target, run_with_interruptions
):
    dictionary_path = table_path(odd_dir, "tag_dictionary")
    run_with_interruptions(
        partial(tags.start_tag_merge, dictionary=dictionary_path), "tag_readings"
    )
    assert_stored_matches_sql(spark, target, tags_sql.MERGED_SECONDS, odd_dir)
    assert ("Twin", "unknown_tag") in collect_sorted_rows(
        read_quarantine(spark, target), "tag_id", "reason"
    )


def test_raw_tag_merge_includes_late_readings(
    spark, odd_dir, target, run_with_interruptions
):
    run_with_interruptions(tags.start_raw_tag_merge, "tag_readings")
    cells_df = read_stored(spark, target).selectExpr(
        "mill_id", "feed", "ts", "explode(cells) AS (tag_id, reading)"
    )
    assert_same_rows(cells_df, run_sql(tags_sql.RAW_FEED_CELLS, odd_dir))


def test_latest_second_stays_buffered_while_mill_is_idle(spark, inbox, target):
    for reading_id, (mill_id, second) in enumerate([(1, 0), (2, 5), (1, 40 * DAY)]):
        write_input_file(
            inbox,
            make_arrow_table(
                "tag_readings",
                [(reading_id, mill_id, "LB", at(second), "a", "1", at(0))],
            ),
        )
    tags.start_raw_tag_merge(
        spark, str(inbox), target, poll_seconds=None, max_files=1
    ).awaitTermination()
    assert collect_sorted_rows(read_stored(spark, target), "mill_id", "ts") == [
        (1, at(0))
    ]


def test_wide_feed_adds_column_for_each_new_tag(spark, inbox, target):
    def ingest_and_read(*readings):
        rows = [
            (reading_id, 1, "OMG", at(second), tag, value, at(0))
            for reading_id, second, tag, value in readings
        ]
        write_input_file(inbox, make_arrow_table("tag_readings", rows))
        tags.start_raw_tag_merge(
            spark, str(inbox), target, poll_seconds=None
        ).awaitTermination()
        wide_df = tags.read_wide_feed(spark, target, "OMG")
        wide_df.write.parquet(copy_path := f"{target}-{len(wide_df.columns)}")
        return [*map(tags.column_tag, wide_df.columns[2:])], [
            row[2:] for row in collect_sorted_rows(spark.read.parquet(copy_path))
        ]

    assert ingest_and_read((5, 0.5, "a.b", "1"), (6, 1, "a.b", "2")) == (
        ["a.b"],
        [(1.0,)],
    )
    late_and_new_readings = (
        (7, 0.25, "a.b", "9"),
        (8, 1, "A.b", "3"),
        (9, 2, "newest", "4"),
        (10, 1, "ts", "5"),
    )
    assert ingest_and_read(*late_and_new_readings) == (
        ["A.b", "a.b", "ts"],
        [(None, 1.0, None), (3.0, 2.0, 5.0)],
    )
    with pytest.raises(ValueError, match="more than 2 different tags"):
        tags.read_wide_feed(spark, target, "OMG", max_tags=2)
    assert tags.read_wide_feed(spark, target, "OMG", ["ts"], max_tags=2).count() == 2


def test_stored_messages_are_acknowledged_exactly_once(
    spark, odd_dir, target, tmp_path, run_with_interruptions
):
    outbox = str(tmp_path / "outbox")
    run_with_interruptions(
        partial(electricity.start_notification_ingest, outbox=outbox), "bus_messages"
    )
    assert_stored_matches_sql(spark, target, electricity_sql.LOAD_POINTS, odd_dir)
    malformed_sql = (
        f"{messages_sql.REJECTED_MESSAGES} AND reason NOT IN ('no_op', 'other_op')"
    )
    assert_stored_matches_sql(spark, f"{target}/quarantine", malformed_sql, odd_dir)

    for acks_df in (
        electricity.read_outbox(spark, outbox),
        electricity.notification_ack_stream(spark, odd_dir),
    ):
        assert_same_rows(
            acks_df.drop("body"),
            run_sql(electricity_sql.ACKNOWLEDGED_REQUESTS, odd_dir),
        )
        for rqi, body in collect_sorted_rows(acks_df, "rqi", "body"):
            assert json.loads(body) == {
                "rsc": 2001,
                "to": "/hub",
                "fr": "material",
                "rqi": rqi,
                "pc": "",
            }


def test_messages_are_not_acknowledged_when_upsert_fails(
    spark, odd_dir, target, monkeypatch
):
    monkeypatch.setattr(PointTable, "upsert", lambda *_: 1 / 0)
    source = table_path(odd_dir, "bus_messages")
    outbox = f"{target}/outbox"
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        electricity.start_notification_ingest(
            spark, source, target, outbox, poll_seconds=None
        ).awaitTermination()
    assert electricity.read_outbox(spark, outbox).isEmpty()


def test_finalized_means_are_written_once_and_late_or_future_readings_are_quarantined(
    spark, inbox, target
):
    # Each tuple is (reading ID, event time, arrival time). The ID is also used as the value.
    batches = [
        [(1, 0, 0), (1, 0, 0), (9, 365 * DAY, 0)],
        [(1, 0, 0), (2, 1, 1), (3, 3 * DAY, 3 * DAY)],
        [(4, 2, 3 * DAY), (5, 6 * DAY, 6 * DAY)],
    ]
    for readings in batches:
        rows = [
            (n, 1, "LB", at(event_time), "a", str(n), at(arrival_time))
            for n, event_time, arrival_time in readings
        ]
        write_input_file(inbox, make_arrow_table("tag_readings", rows))
        tags.start_settled_means(
            spark, str(inbox), target, poll_seconds=None
        ).awaitTermination()
    means_df = spark.read.parquet(f"{target}/means")
    assert collect_sorted_rows(
        means_df, "bucket_start", "n_readings", "mean_value"
    ) == [(at(0), 2, 1.5), (at(3 * DAY), 1, 3.0)]
    assert collect_sorted_rows(
        read_quarantine(spark, target), "reading_id", "reason"
    ) == [(4, "too_late"), (9, "future_dated")]


def test_finalized_means_include_lagging_mill(spark, inbox, target):
    batches = [
        [(1, 0), (1, 20 * DAY)],
        [(2, 0), (2, 30)],
        [(2, 3 * DAY), (1, 30)],
        [(2, 59)],
    ]
    for batch_id, readings in enumerate(batches):
        rows = [
            (10 * batch_id + n, mill_id, "LB", at(ts), "a", "1", at(20 * DAY))
            for n, (mill_id, ts) in enumerate(readings)
        ]
        write_input_file(inbox, make_arrow_table("tag_readings", rows))
    tags.start_settled_means(
        spark, str(inbox), target, poll_seconds=None, max_files=1
    ).awaitTermination()
    means = collect_sorted_rows(
        tags.read_finalized_means(spark, target),
        "mill_id",
        "bucket_start",
        "n_readings",
    )
    assert means == [(1, at(0), 1), (2, at(0), 2)]
    assert collect_sorted_rows(read_quarantine(spark, target), "mill_id", "ts") == [
        (1, at(30)),
        (2, at(59)),
    ]


def test_cycles_are_unchanged_when_equal_timestamps_span_micro_batches(
    spark, inbox, target
):
    main_payload = make_notification(load="31HT-MAIN")
    other_payload = make_notification()
    for messages in (
        [(1, 0, main_payload), (2, 1, other_payload), (4, 2, main_payload)],
        [(5, 2, other_payload)],
        [(3, 2, other_payload)],
        [(6, 7, other_payload)],
    ):
        write_input_file(
            inbox,
            make_arrow_table(
                "bus_messages",
                [(n, at(second), "t", payload) for n, second, payload in messages],
            ),
        )
    electricity.start_cycle_latency(
        spark, str(inbox), target, None, max_files=1, loads=3
    ).awaitTermination()
    cycles = collect_sorted_rows(
        read_stored(spark, target), "start_message_id", "n_messages", "elapsed_us"
    )
    assert cycles == [(1, 3, 2_000_000), (4, 3, 5_000_000)]


def test_streaming_predictions_match_batch_scoring_of_complete_hours(
    spark, odd_dir, target, tmp_path, run_with_interruptions
):
    model_path = str(tmp_path / "model")
    forecasts.train_power_model(
        spark, table_path(odd_dir, "line_points"), model_path, until="2023-05-01"
    )
    run_with_interruptions(
        partial(forecasts.start_power_scoring, model=model_path), "line_points"
    )
    expected_df = forecasts.PowerModel.load(spark, model_path).score(
        complete_hourly_means(load_table(spark, odd_dir, "line_points"))
    )
    assert_same_rows(read_stored(spark, target), expected_df)
    assert read_stored(spark, target).count() > 30


def test_folder_watch_ingests_each_file_once_regardless_of_order(spark, inbox, target):
    write_files(
        inbox,
        {
            "mill_id=1/b.csv": "time,x\n2024-03-12 00:00:00,1\n",
            "mill_id=1/c.txt": "time,z\n",
        },
    )
    query = start_folder_watch(spark, str(inbox), target, poll_seconds=0.2)
    await_next_batch(query)
    query.stop()
    write_files(inbox, {"mill_id=1/b.csv": "time,x\n2024-03-12 00:00:00,7\n"})
    write_files(inbox, {"mill_id=1/a.csv": "y,time,x,z\n2,2024-03-12 00:00:00,3,?\n"})
    write_files(inbox, {"mill_id=1/_d.csv": "time,w\n2024-03-12 00:00:00,4\n"})
    os.utime(inbox / "mill_id=1/a.csv", (1e9, 1e9))
    start_folder_watch(spark, str(inbox), target, poll_seconds=None).awaitTermination()
    points = collect_sorted_rows(
        read_stored(spark, target), "tag_id", "reading", "file_name"
    )
    assert points == [("w", 4, "_d.csv"), ("x", 1, "b.csv"), ("y", 2, "a.csv")]
    assert collect_sorted_rows(read_quarantine(spark, target), "text") == [("?",)]
