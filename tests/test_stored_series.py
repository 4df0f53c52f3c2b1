"""Tests for bucketed time series: alignment results, query plans, and file layout."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millrace.functions.times import DAY, as_utc
from millrace.plans.line_sql import ENERGY_PER_TON
from millrace.plans.stored_series import (
    align_stored,
    energy_from_stored,
    store_signals,
    stored_series_align,
    stored_series_energy,
)
from millrace.plans.stored_series_sql import ALIGNED_WITH_ENERGY
from millrace.sinks.series_store import StoredSeries
from tests.support import (
    assert_same_rows,
    at,
    data_dir,
    make_df,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def series(spark, tmp_path_factory) -> list[str]:
    """Store one mill's power (sampled every second) and production (every two seconds), and return their paths."""
    base_dir = tmp_path_factory.mktemp("series")
    paths = [str(base_dir / "the mill's power"), str(base_dir / "production")]
    for path, signal, step in zip(
        paths, ("power_m", "production"), (1, 2), strict=True
    ):
        points = [
            (1, at(second), float(second)) for second in range(0, 2_000 * step, step)
        ]
        store_signals(
            spark,
            make_df(spark, f"mill_id long, ts timestamp, {signal} double", points),
            path,
            [signal],
            5,
        )
    return paths


def test_alignment_matches_reference_sql(spark, odd_dir):
    for input_dir in (data_dir("sf0.001"), odd_dir):
        assert_same_rows(
            stored_series_align(spark, input_dir),
            run_sql(ALIGNED_WITH_ENERGY, input_dir),
        )


@pytest.mark.parametrize(
    "how, count", [("full", 3_000), ("left", 2_000), ("inner", 1_000)]
)
def test_bucketed_join_avoids_shuffle_and_sort(spark, series, plan_of, how, count):
    aligned_df = align_stored(spark, *series, how)
    plan = plan_of(aligned_df)
    assert "SortMergeJoin" in plan and "Exchange" not in plan and ") Sort\n" not in plan
    assert len(aligned_df.collect()) == count and not spark.catalog.listTables()


def test_time_range_is_pushed_down_to_both_scans(spark, series, plan_of):
    aligned_df = align_stored(spark, *series, start=at(1), end=at(2))
    assert collect_sorted_rows(aligned_df) == [(1, at(1), 1, None), (1, at(2), 2, 2)]
    assert plan_of(aligned_df).count("GreaterThanOrEqual(ts,") == 2


def test_single_mill_is_evenly_distributed_across_time_sorted_buckets(series):
    bucket_timestamps = [
        pq.ParquetFile(path).read()["ts"].to_pylist()
        for path in Path(series[0]).rglob("*.parquet")
    ]
    assert len(bucket_timestamps) == 5 and all(
        300 < len(bucket) < 500 and bucket == sorted(bucket)
        for bucket in bucket_timestamps
    )


def test_energy_per_ton_across_two_loads_matches_reference_sql(spark, odd_dir):
    for input_dir in (data_dir("sf0.001"), odd_dir):
        assert_same_rows(
            stored_series_energy(spark, input_dir), run_sql(ENERGY_PER_TON, input_dir)
        )


def test_load_overwrites_only_month_partitions_in_its_range(spark, target):
    march = as_utc("2024-03-31 23:59:59.999999")
    april = as_utc("2024-04-01")
    may = as_utc("2024-05-01")

    def store_and_read(timestamps, value, **options):
        points_df = make_df(
            spark,
            "mill_id long, ts timestamp, power_m double",
            [(1, ts, value) for ts in timestamps],
        )
        store_signals(spark, points_df, target, ["power_m"], **options)
        return collect_sorted_rows(StoredSeries(spark, target).read(), "ts", "power_m")

    store_and_read([march, april, may, None], 1.0, buckets=3)
    assert store_and_read([march, april, may], 2.0, start="2024-04-20", end=may) == [
        (march, 1),
        (april, 2),
        (may, 1),
    ]
    assert [path.name for path in Path(target).glob("version=000002/month=*")] == [
        "month=202404"
    ]
    assert store_and_read([], 3.0, start=may) == [(march, 1), (april, 2)]
    with pytest.raises(ValueError, match="have 3 buckets"):
        store_and_read([may], 4.0, start=may, buckets=2)


def test_alignment_and_energy_avoid_shuffle_across_separately_loaded_months(
    spark, tmp_path, plan_of
):
    paths = {signal: str(tmp_path / signal) for signal in ("power_m", "production")}
    for signal, days in (("power_m", (0, 30, 60)), ("production", (0, 31))):
        points_df = make_df(
            spark,
            f"mill_id long, ts timestamp, {signal} double",
            [(1, at(day * DAY), 50.0) for day in days],
        )
        for time_range in ({"end": "2024-04-01"}, {"start": "2024-04-01"}):
            store_signals(spark, points_df, paths[signal], [signal], **time_range)
    aligned_df = align_stored(spark, *paths.values())
    energy_df = energy_from_stored(spark, *paths.values())
    for plan in map(plan_of, (aligned_df, energy_df)):
        assert (
            "SortMergeJoin" in plan
            and ") Exchange" not in plan
            and ") Sort\n" not in plan
        )
    assert aligned_df.count() == 4
    assert collect_sorted_rows(energy_df) == [
        (1, at(0), pytest.approx(50 / 3)),
        (1, at(30 * DAY), 0),
    ]
    april_df = align_stored(
        spark, *paths.values(), start=at(30 * DAY), end=at(31 * DAY)
    )
    assert {Path(path).parent.name for path in april_df.inputFiles()} == {
        "month=202404"
    }
