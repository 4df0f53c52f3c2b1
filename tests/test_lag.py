"""Tests for the lag monitor and the listener that records another job's lag."""

from millrace.plans.maintenance import read_stored
from millrace.sources.tables import load_table, stream_table, table_path
from millrace.streaming import lag
from millrace.streaming.lag_sql import HOURLY_LAGS
from millrace.streaming.tags import start_raw_tag_merge
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    with_read_counter,
    data_dir,
    write_input_file,
    collect_sorted_rows,
    run_sql,
)

TOTALS_SQL = (
    "SELECT sum(n_rows)::BIGINT, sum(n_late)::BIGINT, max(max_lag_seconds) FROM"
)


def test_hourly_and_tag_merge_lag_metrics_match_reference_sql(spark):
    input_dir = data_dir("sf0.001")
    assert_same_rows(
        lag.feed_lag_monitor_stream(spark, input_dir), run_sql(HOURLY_LAGS, input_dir)
    )
    totals = run_sql(
        f"{TOTALS_SQL} batches",
        input_dir,
        batches=lag.tag_merge_lag_stream(spark, input_dir),
    )
    assert_same_rows(totals, run_sql(f"{TOTALS_SQL} ({HOURLY_LAGS})", input_dir))


def test_replayed_batch_is_counted_once_regardless_of_arrival_order(
    spark, odd_dir, target, run_with_interruptions
):
    run_with_interruptions(lag.start_lag_monitor, "tag_readings")
    assert_same_rows(lag.read_hourly_lags(spark, target), run_sql(HOURLY_LAGS, odd_dir))
    batches_df = lag.read_batch_lags(spark, f"{target}/batches")
    assert collect_sorted_rows(batches_df, "batch_id") == [(0,), (1,), (2,)]
    totals = run_sql(f"{TOTALS_SQL} batches", odd_dir, batches=batches_df)
    assert_same_rows(totals, run_sql(f"{TOTALS_SQL} ({HOURLY_LAGS})", odd_dir))


def test_monitor_scans_each_batch_once(spark, odd_dir, target):
    source_df, rows_read = with_read_counter(
        stream_table(spark, table_path(odd_dir, "tag_readings"), "tag_readings")
    )
    lag.start_lag_monitor(
        spark, source_df, target, poll_seconds=None
    ).awaitTermination()
    assert rows_read.value == load_table(spark, odd_dir, "tag_readings").count()


def test_listener_records_every_batch_without_rescanning_source(spark, inbox, target):
    batches = [
        [("LB", 0, 10), ("LB", 1, 11.5), ("ONP", 0, 3.5), ("LB", None, 99)],
        [("LB", 20, 19.75)],
    ]
    for readings in batches:
        rows = [
            (1, 1, feed, None if ts is None else at(ts), "a", "1", at(arrival))
            for feed, ts, arrival in readings
        ]
        write_input_file(inbox, make_arrow_table("tag_readings", rows))
    source_df, rows_read = with_read_counter(
        stream_table(spark, str(inbox), "tag_readings", max_files=1)
    )
    with lag.lag_recorded(source_df, f"{target}/lag") as observed_df:
        start_raw_tag_merge(
            spark, observed_df, target, poll_seconds=None
        ).awaitTermination()
    metrics_df = (
        lag.read_batch_lags(spark, f"{target}/lag")
        .where("duration_seconds > 0")
        .drop("duration_seconds")
    )
    assert collect_sorted_rows(metrics_df) == [(0, 4, 2, 10.5), (1, 1, 0, -0.25)]
    assert rows_read.value == 5 and read_stored(spark, target).count() == 2
