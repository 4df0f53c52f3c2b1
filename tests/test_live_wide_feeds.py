"""Tests for streaming wide tables: schema evolution, buffering, late and future readings, and restarts."""

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from millrace.functions.times import DAY
from millrace.plans.wide_feeds import load_wide_period, report_wide_columns
from millrace.sinks.wide_table import WideTable
from millrace.streaming.wide_feeds import (
    read_rejected_readings,
    read_wide_cells,
    start_wide_feeds,
    wide_feed_stream,
)
from millrace.streaming.wide_feeds_sql import FINALIZED_CELLS
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    data_dir,
    write_input_file,
    collect_sorted_rows,
    run_sql,
)


def readings(*rows: tuple):
    """Build a tag_readings table from (id, mill, feed, second, tag) tuples, using the id as the value too."""
    key_fields = [
        {"reading_id": n, "mill_id": mill, "feed": feed, "tag_id": tag}
        for n, mill, feed, _, tag in rows
    ]
    event_fields = [
        {"ts": at(second), "arrived_at": at(100), "tag_value": str(n)}
        for n, _, _, second, _ in rows
    ]
    return make_arrow_table("tag_readings", map(dict.__or__, key_fields, event_fields))


def run(spark, input_dir, target, **options) -> None:
    start_wide_feeds(
        spark, str(input_dir), target, poll_seconds=None, max_files=1, **options
    ).awaitTermination()


def test_stored_cells_match_reference_sql(spark, odd_dir):
    for input_dir in (data_dir("sf0.001"), odd_dir):
        assert_same_rows(
            wide_feed_stream(spark, input_dir), run_sql(FINALIZED_CELLS, input_dir)
        )


def test_buffers_readings_per_mill_and_adds_columns_for_new_tags(spark, inbox, target):
    write_input_file(
        inbox,
        readings((1, 1, "LB", 0, "A"), (2, 1, "LB", 10.5, "A"), (3, 1, "LB", DAY, "A")),
    )
    lagging_rows = [(7, 2, "LB", -DAY, "A"), (8, 2, "LB", 5 - DAY, "A")]
    write_input_file(
        inbox,
        readings(
            (4, 1, "LB", 5, "A"),
            (5, 1, "LB", 10.2, "A"),
            (6, 1, "LB", 10, "B"),
            *lagging_rows,
        ),
    )
    write_input_file(
        inbox,
        readings((9, 1, "LB", 15, "C"), (10, 1, "LB", 11, "A"), (11, 1, "LB", 6, "B")),
    )
    run(spark, inbox, target, hold_seconds=5)

    scan_sql = (
        f"read_parquet('{target}/feed=LB/load=*/*.parquet', union_by_name = true)"
    )
    stored = duckdb.sql(f"SELECT mill_id, ts, a, b FROM {scan_sql}").to_arrow_table()
    assert collect_sorted_rows(stored) == [
        (1, at(0), 1, None),
        (1, at(6), None, 11),
        (1, at(10), 2, 6),
        (2, at(-DAY), 7, None),
    ]
    assert collect_sorted_rows(
        read_rejected_readings(spark, target), "reading_id", "reason"
    ) == [(3, "future"), (4, "late")]
    assert collect_sorted_rows(
        report_wide_columns(spark, target), "tag_id", "added_in_load"
    ) == [("A", 1), ("B", 3)]
    with pytest.raises(ValueError, match="hold of 5 seconds"):
        run(spark, inbox, target, hold_seconds=60)


def test_crash_between_feed_appends_writes_no_duplicates(
    spark, inbox, target, monkeypatch
):
    original_append = WideTable.append

    def append_then_fail(table, *args):
        original_append(table, *args)
        raise OSError("made-up crash")

    write_input_file(
        inbox,
        readings(
            *[(n, 1, feed, n, "A") for n, feed in enumerate(["LB", "OMG", "LB", "OMG"])]
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(WideTable, "append", append_then_fail)
        run(spark, inbox, target)
    write_input_file(inbox, readings((4, 1, "LB", 4, "A")))
    run(spark, inbox, target)
    assert collect_sorted_rows(read_wide_cells(spark, target), "feed", "reading") == [
        ("LB", 0),
        ("LB", 2),
        ("OMG", 1),
    ]
    assert read_rejected_readings(spark, target).isEmpty()


def test_rejects_tables_written_by_another_job(spark, inbox, target):
    load_wide_period(
        spark, spark.createDataFrame(readings((1, 1, "LB", 0, "A"))), target
    )
    with pytest.raises(FileExistsError, match="no checkpoint"):
        run(spark, inbox, target)
