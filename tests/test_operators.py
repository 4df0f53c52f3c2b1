"""Test distributed operators against single-node references, using small blocks to exercise block boundaries."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, last, lit, when

from millrace.functions.numbers import floor_div
from millrace.learning.features import (
    EMA_HALF_LIVES,
    EMA_LOOK_BACK_ROWS,
    get_lag_ranges,
    compute_ema_states,
)
from millrace.operators.correlation import (
    approximate_spearman,
    compute_correlation_matrix,
    build_correlation_report,
)
from millrace.operators.interpolation import interpolate_grid, compute_grid_coverage
from millrace.operators.median import compute_exact_profile
from millrace.operators.running import (
    last_non_null,
    next_non_null,
    with_row_numbers,
    running_max,
    running_sum,
    series_total,
    with_running_columns,
)
from millrace.operators.sampling import exact_sample
from millrace.operators.scaling import MinMaxScale
from millrace.operators.windows import map_windows, with_lags, with_window_arrays
from tests.support import assert_same_rows, at, make_df, collect_sorted_rows


@pytest.fixture
def series(spark):
    """Return mostly null values for a long series, a null-key series and a single-row series."""
    rng = random.Random(3)
    keys = ["hot"] * 300 + [None] * 30 + ["single"]
    positions = rng.sample(range(-500, 500), len(keys))
    values = [rng.choice([None] * 9 + [rng.randint(-9, 9)]) for _ in keys]
    rows = zip(keys, positions, values, strict=True)
    return make_df(spark, "key string, position bigint, value bigint", rows)


@pytest.mark.parametrize("by_range", [False, True])
def test_running_columns_match_native_window_functions(series, by_range):
    columns = {
        "sum": running_sum("value"),
        "max": running_max("value", inclusive=False),
        "last": last_non_null("value"),
        "next": next_non_null("value", inclusive=False),
        "total": series_total("value"),
    }
    asc_window, desc_window = (
        Window.partitionBy("key").orderBy(order)
        for order in ("position", desc("position"))
    )
    expected = {
        "sum": coalesce(F.sum("value").over(asc_window), lit(0)),
        "max": F.max("value").over(
            asc_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "last": last("value", ignorenulls=True).over(asc_window),
        "next": last("value", ignorenulls=True).over(
            desc_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "total": F.sum("value").over(Window.partitionBy("key")),
    }
    block = None if by_range else floor_div("position", 7)
    assert_same_rows(
        with_running_columns(series, ["key"], ["position"], columns, block),
        series.withColumns(expected),
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("by_range", [False, True])
def test_row_numbers_match_native_window_functions(series, keys, by_range):
    window = Window.partitionBy(*keys)
    expected = {
        "row_no": F.count("*").over(window.orderBy("position")) - 1,
        "n_rows": F.count("*").over(window),
    }
    block = None if by_range else floor_div("position", 7)
    assert_same_rows(
        with_row_numbers(series, keys, ["position"], block),
        series.withColumns(expected),
    )


def test_exact_profile(spark):
    values = {
        "even": [9.0, 1.0, 4.0, 2.0],
        "tied": [5.0, 1.0, 5.0, 1.0, 5.0, None],
        "empty": [None],
    }
    values["long"] = np.random.default_rng(0).normal(size=2_000).tolist()
    rows = [
        (key, at(second), value)
        for key, group in values.items()
        for second, value in enumerate(group)
    ]
    profile_df = compute_exact_profile(
        make_df(spark, "key string, ts timestamp, value double", rows), ["key"]
    )
    long_series = values["long"]
    assert collect_sorted_rows(
        profile_df, "key", "n_points", "n_null", "median_value", "min_ts", "max_ts"
    ) == [
        ("empty", 0, 1, None, None, None),
        ("even", 4, 0, 3.0, at(1), at(0)),
        (
            "long",
            2_000,
            0,
            np.median(long_series),
            at(long_series.index(min(long_series))),
            at(long_series.index(max(long_series))),
        ),
        ("tied", 5, 1, 5.0, at(1), at(0)),
    ]


@pytest.fixture
def gappy(spark):
    a = {15: 1.0, 45: 3.0, 52: 99.0, 1_545: 103.0}
    b = {0: 7.0, 1_590: 7.0}
    points = [(1, at(second), a.get(second), b.get(second), None) for second in a | b]
    return make_df(spark, "key int, ts timestamp, a double, b double, c double", points)


def test_interpolates_across_empty_blocks(gappy):
    expected_a = [None, *map(float, range(1, 104)), 103.0, 103.0, 103.0]
    filled = collect_sorted_rows(
        interpolate_grid(gappy, ["key"], ["a", "b", "c"], 15, block_rows=4),
        "ts",
        "a",
        "b",
        "c",
    )
    assert filled == [
        (at(15 * slot), pytest.approx(value), 7.0, None)
        for slot, value in enumerate(expected_a)
    ]


def test_all_null_field_is_not_flagged_as_gap(gappy):
    complete_df = interpolate_grid(gappy, ["key"], ["a", "c"], 15, block_rows=4).where(
        "NOT had_hole"
    )
    assert collect_sorted_rows(complete_df, "ts") == [
        (at(15),),
        (at(45),),
        (at(1_545),),
    ]


def test_grid_coverage(gappy):
    assert collect_sorted_rows(
        compute_grid_coverage(gappy, ["key"], ["a", "b", "c"], 15, block_rows=4)
    ) == [
        (1, "a", 107, 3, 104, 1, 99),
        (1, "b", 107, 2, 105, 0, 105),
    ]


@pytest.fixture
def numbered(spark):
    rows = [
        (key, row_no, at(row_no), 100.0 * key + row_no)
        for key in (1, 2)
        for row_no in range(3, 30 // key**2)
    ]
    return make_df(
        spark, "key int, row_no bigint, ts timestamp, x double", rows
    ).withColumn("y", -col("x"))


@pytest.mark.parametrize("block_rows", [2, 7])
def test_windows_are_complete_and_ordered_across_blocks(numbered, block_rows):
    expected = [
        (row, [[100.0 + r, -100.0 - r] for r in range(row - 5, row)])
        for row in range(8, 30)
    ]
    expected_flat = [(row, sum(window, [])) for row, window in expected]
    assert (
        collect_sorted_rows(
            with_window_arrays(numbered, ["key"], ["x", "y"], 5, block_rows),
            "row_no",
            "window",
        )
        == expected
    )

    lags_df = with_lags(numbered, ["key"], ["x", "y"], 5, block_rows)
    assert (
        collect_sorted_rows(lags_df.select("row_no", array(*lags_df.columns[-10:])))
        == expected_flat
    )

    def flatten(windows):
        return {"flat": windows.inputs.reshape(len(windows.inputs), -1)}

    mapped_df = map_windows(
        numbered,
        ["key"],
        ["x", "y"],
        5,
        flatten,
        "flat array<double>",
        block_rows=block_rows,
    )
    assert collect_sorted_rows(mapped_df, "row_no", "flat", "first_ts", "last_ts") == [
        (r, f, at(r - 5), at(r - 1)) for r, f in expected_flat
    ]


def test_blockwise_ema_matches_sequential_ema(spark):
    values = np.random.default_rng(1).random(2 * EMA_LOOK_BACK_ROWS)
    df = make_df(
        spark,
        "row_no bigint, ts timestamp, x double",
        [(n, at(n), x) for n, x in enumerate(values)],
    )

    def compute_slowest_ema(windows):
        return {"state": compute_ema_states(windows)[-1][:, 0]}

    states_df = map_windows(
        df,
        [],
        ["x"],
        1,
        compute_slowest_ema,
        "state double",
        EMA_LOOK_BACK_ROWS,
        block_rows=1_000,
    )
    decay = 0.5 ** (1 / EMA_HALF_LIVES[-1])
    expected = [values[0]]
    for value in values[1:-1]:
        expected.append(decay * expected[-1] + (1 - decay) * value)
    assert [
        state for _, state in collect_sorted_rows(states_df, "row_no", "state")
    ] == pytest.approx(expected, abs=1e-13)


@pytest.mark.parametrize("look_back", [1, 2, 3, 4, 13, 60, 300])
def test_lag_ranges_cover_every_row_once(look_back):
    assert [
        lag for start, end in get_lag_ranges(look_back) for lag in range(start, end)
    ] == list(range(look_back))


def make_correlated_signals(n_rows: int) -> pd.DataFrame:
    rng = np.random.default_rng(2)
    y = rng.normal(size=n_rows)
    signals = {
        "noisy": y + rng.normal(size=n_rows),
        "wild": np.exp(-9 * y) + rng.standard_cauchy(n_rows),
        "steps": np.round(y + rng.normal(size=n_rows)),
        "rare": (y > np.sort(y)[-4]).astype(float),
        "constant": 0.1,
    }
    return pd.DataFrame({"key": 1, "y": y, **signals})


def test_correlations_use_pairwise_complete_observations(spark):
    pdf = make_correlated_signals(300).round(1)
    pdf.loc[::3, "noisy"] = pdf.loc[::7, "y"] = None
    signals = list(pdf.columns[2:])
    report_df = build_correlation_report(
        spark.createDataFrame(pdf).replace(np.nan, None), ["key"], signals, "y"
    )
    for method in ("pearson", "spearman"):
        expected = pdf.corr(method)["y"][signals].fillna(0).to_dict()
        assert dict(
            collect_sorted_rows(report_df, "signal_name", method)
        ) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("count", [5, 6])
def test_correlation_matrix_has_every_ordered_pair_once(spark, count):
    pdf = make_correlated_signals(200)
    signals = list(pdf.columns[-count:])
    expected = pdf[signals].corr().fillna(0)
    matrix_df = compute_correlation_matrix(spark.createDataFrame(pdf), ["key"], signals)
    actual = collect_sorted_rows(matrix_df, "target_name", "signal_name", "pearson")
    names = sorted(signals)
    assert actual == [
        (a, b, pytest.approx(expected[a][b], abs=1e-9))
        for a in names
        for b in names
        if a != b
    ]


@pytest.mark.parametrize("target_signal", ["y", "rare"])
def test_approximate_spearman_is_within_error_bound_with_outliers_and_ties(
    spark, target_signal
):
    pdf = make_correlated_signals(30_000)
    signals = [name for name in pdf.columns[1:] if name != target_signal]
    df = spark.createDataFrame(pdf).union(spark.createDataFrame(pdf[:1].assign(key=2)))
    actual = collect_sorted_rows(
        approximate_spearman(df, ["key"], signals, target_signal, rows_per_shard=4_000)
    )
    exact = pdf.corr("spearman")[target_signal]
    expected = {
        name: 0.0 if name == "constant" else pytest.approx(exact[name], abs=0.01)
        for name in sorted(signals)
    }
    assert actual == [(1, name, 30_000, value) for name, value in expected.items()] + [
        (2, name, 1, 0.0) for name in expected
    ]


def test_exact_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(1_059).withColumn(
        "key", when(col("id") < 1_000, "big").when(col("id") < 1_030, "exact")
    )
    sample = collect_sorted_rows(exact_sample(df, ["key"], ["id"], 30, seed=1))
    assert [key for _, key in sample] == ["big"] * 30 + ["exact"] * 30
    reordered_df = df.repartition(7).sortWithinPartitions(desc("id"))
    assert (
        collect_sorted_rows(exact_sample(reordered_df, ["key"], ["id"], 30, seed=1))
        == sample
    )
    assert collect_sorted_rows(exact_sample(df, ["key"], ["id"], 30, seed=2)) != sample


def test_unseen_series_can_fall_back_to_global_min_max(spark):
    df = make_df(
        spark, "mill_id int, x double", [(1, 0.0), (1, 2.0), (2, 8.0), (3, 4.0)]
    )
    scaler = MinMaxScale.fit(df.where("mill_id < 3"), ["x"])
    assert collect_sorted_rows(scaler.transform(df)) == [(1, 0.0), (1, 1.0), (2, 0.0)]
    assert collect_sorted_rows(scaler.covering(df).transform(df))[-1] == (3, 0.5)
