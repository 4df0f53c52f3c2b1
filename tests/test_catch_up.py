"""Tests for feed catch-up: parity with a polling reference and the streaming merges, and pruning of input reads."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from millrace.functions.times import DAY
from millrace.operators.ranges import filter_by_time_ranges
from millrace.operators.rounds import RangeConfig, iter_rounds
from millrace.operators.series import union_series
from millrace.plans.catch_up import (
    catch_up_feeds,
    read_catch_up_log,
    tag_merge_catch_up,
)
from millrace.plans.catch_up_sql import CATCH_UP_LOG
from millrace.plans.tag_merge import RAW_FEEDS, load_standard_inputs
from millrace.session import materialize
from millrace.sinks.folders import HadoopPath
from millrace.sinks.wide_table import WideTable
from millrace.streaming.tags_sql import MERGED_SECONDS, RAW_FEED_CELLS
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    data_dir,
    write_input_file,
    make_df,
    collect_sorted_rows,
    run_sql,
)


def simulate_polling_rounds(
    seconds: list[int], pace: RangeConfig
) -> list[tuple[int, int, int, int]]:
    """Compute the expected rounds by scanning each time range in order, as a polling job would."""
    rounds, watermark = [], seconds[0] - 1
    while len(pending := [second for second in seconds if second > watermark]) > 1:
        end = watermark + pace.length
        while len(in_range := [second for second in pending if second <= end]) < 2:
            end += pace.length if in_range else pace.step
        rounds.append((watermark, in_range[0], in_range[-2], end))
        watermark = in_range[-2]
    return rounds


@given(
    st.sets(st.integers(-200, 400), min_size=1),
    st.integers(1, 40),
    st.integers(1, 12),
    st.integers(1, 5),
)
def test_iter_rounds_matches_polling_reference(seconds, length, step, block_size):
    blocks = map(np.array, itertools.batched(sorted(seconds), block_size))
    assert list(
        iter_rounds(blocks, None, RangeConfig(length, step))
    ) == simulate_polling_rounds(sorted(seconds), RangeConfig(length, step))


def test_catch_up_log_matches_reference_sql(spark):
    assert_same_rows(
        tag_merge_catch_up(spark, data_dir("sf0.001")),
        run_sql(CATCH_UP_LOG, data_dir("sf0.001")),
    )


def test_resuming_after_partial_and_failed_runs_matches_streaming_merges(
    spark, odd_dir, target, monkeypatch
):
    inputs = load_standard_inputs(spark, odd_dir)
    log_sql = f"SELECT * FROM ({CATCH_UP_LOG})"
    catch_up_feeds(spark, *inputs, target, rounds=2)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HadoopPath, "move_to", lambda *_: 1 / 0)
        catch_up_feeds(spark, *inputs, target, rounds=1)
    assert_same_rows(
        read_catch_up_log(spark, target),
        run_sql(f"{log_sql} WHERE round_no <= 2", odd_dir),
    )
    for _ in range(2):
        assert_same_rows(
            catch_up_feeds(spark, *inputs, target), run_sql(log_sql, odd_dir)
        )

    assert_same_rows(
        WideTable.of_feed(spark, target, "ONP").read(), run_sql(MERGED_SECONDS, odd_dir)
    )
    tag_dfs = [
        table.read([tag])
        .toDF("mill_id", "ts", "reading")
        .withColumns({"feed": lit(feed), "tag_id": lit(tag)})
        for feed, table in (
            (feed, WideTable.of_feed(spark, target, feed)) for feed in RAW_FEEDS
        )
        for tag, *_ in table.columns
    ]
    expected = run_sql(RAW_FEED_CELLS, odd_dir)
    assert_same_rows(
        union_series(*tag_dfs).dropna().select(expected.column_names), expected
    )


@pytest.mark.parametrize("length", [4, 45])
def test_row_counts_per_round_with_custom_range_length_across_epoch(
    spark, target, length
):
    seconds = sorted(random.Random(length).sample(range(-2_000, 2_000), 300))
    start = int(at(0).timestamp())
    source_df = make_df(
        spark,
        "tag_readings",
        [(n, 1, "LB", at(n - start + 0.5), "a", "1", at(0)) for n in seconds],
    )
    log_df = catch_up_feeds(
        spark,
        source_df,
        make_df(spark, "tag_dictionary", []),
        target,
        range_seconds=length,
    )
    expected = [
        (
            at(end - start),
            at(watermark - start),
            sum(first <= n <= watermark for n in seconds),
        )
        for _, first, watermark, end in simulate_polling_rounds(
            seconds, RangeConfig(length, 10)
        )
    ]
    assert collect_sorted_rows(log_df, "range_end", "new_mark", "n_rows") == sorted(
        expected
    )


def test_idle_mill_does_not_force_rereading_historical_values_of_other_mills(
    spark, inbox, target
):
    def make_readings(mill: int, *seconds: int):
        return make_arrow_table(
            "tag_readings",
            [(1, mill, "LB", at(second), "a", "1", at(0)) for second in seconds],
        )

    dictionary_df = make_df(spark, "tag_dictionary", [])
    history = make_readings(1, -9 * DAY, -8 * DAY)
    for table in (
        history,
        make_readings(1, 0, 1),
        make_readings(2, -900 * DAY, -900 * DAY + 1),
    ):
        write_input_file(inbox, table)
    catch_up_feeds(spark, str(inbox), dictionary_df, target)

    # Rewrite mill 1's history with an incompatible tag_value type, so reading those values fails the job.
    pq.write_table(
        history.set_column(5, "tag_value", [[1.0, 1.0]]), inbox / "0.parquet"
    )
    write_input_file(
        inbox,
        pa.concat_tables(
            [
                make_readings(1, 2),
                make_readings(2, 5),
                make_readings(3, -2_000 * DAY, -1_999 * DAY),
            ]
        ),
    )
    log_df = catch_up_feeds(spark, str(inbox), dictionary_df, target)
    watermarks = collect_sorted_rows(log_df.groupBy("mill_id").agg(F.max("new_mark")))
    assert watermarks == [(1, at(1)), (2, at(-900 * DAY + 1)), (3, at(-2_000 * DAY))]


def test_time_range_filter_is_exact_and_keeps_plan_small_for_many_series(
    spark, plan_of
):
    rng = random.Random(0)
    start = int(at(0).timestamp())
    ranges = [
        (mill, rng.choice([None, *range(start, start + 8)]), start + 5 + mill % 5)
        for mill in range(6_000)
    ]
    rows = [
        (mill, at(second + 0.5)) for mill in range(0, 6_010, 7) for second in range(12)
    ]
    source_df = materialize(make_df(spark, "mill_id long, ts timestamp", rows))
    result_df = filter_by_time_ranges(
        source_df, make_df(spark, "mill_id long, after long, until long", ranges)
    )
    expected = [
        (m, ts)
        for m, ts in rows
        if m < 6_000 and (ranges[m][1] or 0) < int(ts.timestamp()) <= ranges[m][2]
    ]
    assert (
        collect_sorted_rows(result_df) == expected and len(plan_of(result_df)) < 10_000
    )
