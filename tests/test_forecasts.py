"""Tests for the forecasts: test set selection, test accuracy and absence of look-ahead leakage."""

import math

import numpy as np
import pandas as pd
import pytest

from millrace.functions.times import HOUR, MINUTE
from millrace.learning.passes import (
    SAMPLES_PER_BLOCK,
    fit_by_conjugate_gradients,
    fit_online_sgd,
)
from millrace.plans import forecasts, forecasts_sql
from millrace.plans.training_sets import (
    POWER_SIGNAL,
    POWER_SIGNALS,
    STEAM_SIGNAL,
    complete_hourly_means,
    export_power_table,
    build_hour_rows,
)
from millrace.schemas import DCS_SIGNALS
from millrace.sinks.folders import Versions
from millrace.streaming.forecasts import power_forecast_stream
from millrace.streaming.forecasts_sql import SCORED_HOURS
from tests.support import (
    assert_same_rows,
    at,
    data_dir,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

TEST_ROWS_SQL = {
    forecasts.steam_forecast: forecasts_sql.STEAM_TEST_ROWS,
    forecasts.power_forecast: forecasts_sql.POWER_TEST_ROWS,
    forecasts.power_forecast_from_export: forecasts_sql.POWER_TEST_ROWS,
    forecasts.power_forecast_stateful: forecasts_sql.STATEFUL_TEST_ROWS,
    forecasts.power_forecast_short: forecasts_sql.SHORT_TEST_ROWS,
    forecasts.power_sequence_regression: forecasts_sql.SEQUENCE_TEST_ROWS,
    forecasts.selected_feature_forecast: forecasts_sql.SELECTED_TEST_ROWS,
    power_forecast_stream: SCORED_HOURS,
}


def rms(errors) -> float:
    return math.sqrt(np.mean(np.square(errors.to_numpy())))


def make_hourly_points(hours: int, disturbed_from: float = math.inf) -> list[dict]:
    """Generate hourly points where power is proportional to the previous hour's flow, plus a large offset from hour `disturbed_from` on."""
    values = np.random.default_rng(4).random((hours + 1, len(POWER_SIGNALS)))
    rows = [dict(zip(POWER_SIGNALS, row, strict=True)) for row in values]
    return [
        {
            **rows[hour + 1],
            "mill_id": 1,
            "ts": at(hour * HOUR),
            POWER_SIGNAL: 100 * flow + 1e4 * (hour >= disturbed_from),
        }
        for hour, flow in enumerate(values[:-1, 0])
    ]


@pytest.mark.parametrize("query", TEST_ROWS_SQL, ids=lambda query: query.__name__)
def test_forecast_covers_test_set_and_beats_training_mean_baseline(spark, query):
    result = query(spark, data_dir("sf0.01")).toArrow()
    expected = run_sql(TEST_ROWS_SQL[query], data_dir("sf0.01"))
    expected_rows = expected.drop_columns("training_mean")
    assert_same_rows(result.select(expected_rows.column_names), expected_rows)
    result = result.to_pandas()
    expected = expected.to_pandas()
    assert len(result) >= 250
    assert rms(result.predicted - result.actual) < rms(
        expected.training_mean - expected.actual
    )
    if "test_rmse" in result:
        assert np.allclose(
            result.test_rmse,
            (result.predicted - result.actual).groupby(result.mill_id).transform(rms),
        )


def test_plan_constraints_grow_at_most_linearly_with_signal_count(spark):
    signals = DCS_SIGNALS[:10]
    hourly_df = complete_hourly_means(
        spark.read.parquet(f"{data_dir('sf0.001')}/dcs_dump.parquet"), signals
    )
    assert (
        hourly_df._jdf.queryExecution().optimizedPlan().constraints().size()
        <= 4 * len(signals)
    )


def test_forecast_from_csv_supports_all_dcs_signals(spark, tmp_path, target):
    minutes_pdf = pd.DataFrame(
        np.random.default_rng(6).random((400, len(DCS_SIGNALS))), columns=DCS_SIGNALS
    )
    minutes_pdf = minutes_pdf.assign(
        mill_id=1,
        ts=[at(n * MINUTE) for n in range(400)],
        **{STEAM_SIGNAL: minutes_pdf.dc1_lev.shift(1)},
    )
    minutes_pdf.to_csv(source := str(tmp_path / "minutes.csv"), index=False)
    result = forecasts.forecast_from_csv(
        spark, source, target, DCS_SIGNALS, STEAM_SIGNAL, "ts", MINUTE, look_back=1
    ).toPandas()
    assert len(result) == 119 and rms(result.predicted - result.actual) < 0.01


def test_next_hour_forecast_matches_sql_stats_and_beats_baseline(spark):
    folder = data_dir("sf0.01")
    result = forecasts.power_next_hour(spark, folder).toArrow()
    assert_same_rows(
        result.drop_columns(["predicted", "test_rmse"]),
        run_sql(forecasts_sql.NEXT_HOUR_STATS, folder),
    )
    result = result.to_pandas()
    test_rows = run_sql(forecasts_sql.NEXT_HOUR_TEST_ROWS, folder).to_pandas()
    assert np.isfinite(result.predicted).all()
    assert math.sqrt(np.average(result.test_rmse**2, weights=result.n_test)) < rms(
        test_rows.training_mean - test_rows.actual
    )


def test_loss_curve_decreases_below_label_variance(spark):
    curve = collect_sorted_rows(forecasts.steam_loss_curve(spark, data_dir("sf0.01")))
    [(n_train, n_test, variance)] = collect_sorted_rows(
        run_sql(forecasts_sql.STEAM_SAMPLE_STATS, data_dir("sf0.01"))
    )
    assert [row[:3] for row in curve] == [
        (epoch, n_train, n_test) for epoch in range(1, 11)
    ]
    losses = [variance] + [row[3] for row in curve]
    assert losses == sorted(losses, reverse=True)
    assert curve[-1][4] < curve[0][4]


@pytest.mark.parametrize(
    "train",
    [
        lambda line_df: forecasts.long_look_back_forecast(
            build_hour_rows(line_df), POWER_SIGNALS, POWER_SIGNAL, look_back=20
        ),
        lambda line_df: forecasts.stateful_forecast(line_df, look_back=5, passes=2),
        forecasts.selected_forecast,
    ],
    ids=["long", "stateful", "selected"],
)
def test_predictions_do_not_leak_current_or_future_rows(spark, train):
    baseline, perturbed = (
        dict(
            collect_sorted_rows(
                train(make_df(spark, "line_points", points)).test_predictions(),
                "ts",
                "predicted",
            )
        )
        for points in (
            make_hourly_points(200),
            make_hourly_points(200, disturbed_from=180),
        )
    )
    changed_timestamps = [
        ts for ts in baseline if perturbed[ts] != pytest.approx(baseline[ts])
    ]
    assert min(changed_timestamps) == at(181 * HOUR)


def test_sequence_regression_does_not_leak_test_labels(spark):
    baseline_df, perturbed_df = (
        forecasts.sequence_regression(
            make_df(spark, "line_points", make_hourly_points(101, hour))
        ).test_predictions()
        for hour in (math.inf, 70)
    )
    assert baseline_df.count() == 30
    assert_same_rows(baseline_df.drop("actual"), perturbed_df.drop("actual"))


def test_saved_forecast_learns_synthetic_pattern(spark, target):
    predictions_df = forecasts.forecast_power(
        spark,
        make_df(spark, "line_points", make_hourly_points(400)),
        target,
        look_back=20,
    )
    assert all(
        abs(predicted - actual) < 3
        for actual, predicted in collect_sorted_rows(
            predictions_df, "actual", "predicted"
        )
    )
    version = Versions(spark, target).current()
    losses = collect_sorted_rows(
        spark.read.parquet(f"{version.path}/losses"), "subset", "n_samples", "loss"
    )
    assert losses == [
        ("test", 100, pytest.approx(0, abs=1e-3)),
        ("train", 260, pytest.approx(0, abs=1e-3)),
    ]
    assert len(version.manifest["model"]["weights"]) == 5 * len(POWER_SIGNALS)


def test_forecast_from_exported_csv_matches_direct_training(spark, tmp_path, target):
    line_df = make_df(spark, "line_points", make_hourly_points(100))
    export_path = str(tmp_path / "export")
    export_power_table(spark, line_df, export_path)
    predictions_df = forecasts.forecast_from_csv(
        spark, export_path, target, POWER_SIGNALS, POWER_SIGNAL, look_back=3
    )
    assert_same_rows(
        predictions_df,
        forecasts.long_look_back_forecast(
            build_hour_rows(line_df), POWER_SIGNALS, POWER_SIGNAL, 3
        ).test_predictions(),
    )
    preview_df = forecasts.preview_forecast(spark, target, count=2)
    assert collect_sorted_rows(preview_df, "step_no", "ts") == [
        (1, at(73 * HOUR)),
        (2, at(74 * HOUR)),
    ]


def test_insufficient_training_data_does_not_raise(spark, tmp_path):
    folder = write_tables(tmp_path, line_points=make_hourly_points(11))
    assert forecasts.power_forecast(spark, folder).isEmpty()
    assert power_forecast_stream(spark, folder).isEmpty()
    assert collect_sorted_rows(forecasts.steam_loss_curve(spark, folder)) == [
        (epoch, 0, 0, None, None) for epoch in range(1, 11)
    ]
    assert (
        collect_sorted_rows(
            forecasts.power_sequence_regression(spark, folder), "predicted"
        )
        == [(0.0,)] * 10
    )


def test_constant_signals_are_forecast_as_constant(spark, tmp_path):
    points = [
        {"mill_id": 1, "ts": at(hour * HOUR), **dict.fromkeys(POWER_SIGNALS, 7.0)}
        for hour in range(30)
    ]
    result_df = forecasts.power_forecast_short(
        spark, write_tables(tmp_path, line_points=points)
    )
    assert collect_sorted_rows(result_df, "predicted", "test_rmse") == [(7.0, 0.0)] * 5


def test_both_optimizers_converge_to_least_squares_fit_and_ignore_test_samples(spark):
    features = np.random.default_rng(6).normal(size=(6_000, 3))
    train_mask = np.arange(6_000) < 5_000
    labels = np.where(train_mask, features @ [1.0, -2.0, 0.5] + 3, 1e3)
    subsets = np.where(train_mask, "train", "test")
    samples = {
        "mill_id": 1,
        "row_no": range(6_000),
        "subset": subsets,
        "features": features.tolist(),
        "label": labels,
    }
    samples = spark.createDataFrame(pd.DataFrame(samples))
    model, history = fit_by_conjugate_gradients(samples, passes=4)
    assert history[-1].test_loss == pytest.approx(
        np.mean((features[5_000:] @ model.weights + 3 - 1e3) ** 2)
    )
    for fitted_model in (model, fit_online_sgd(samples, passes=4)[0]):
        assert [*fitted_model.weights, fitted_model.intercept] == pytest.approx(
            [1.0, -2.0, 0.5, 3.0], abs=1e-6
        )


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    """Write synthetic tables where power and steam alternate around their mean, so a last-value baseline performs worst.

    One signal determines power. The amplitude grows fivefold late in the test period, far beyond the training range.
    """
    rng = np.random.default_rng(8)
    steps = np.arange(1_500)
    oscillation = (-1.0) ** steps * (1 + 4 * np.clip((steps - 1_100) / 250, 0, 1))
    line_pdf = pd.DataFrame(
        rng.random((len(steps), len(POWER_SIGNALS))), columns=POWER_SIGNALS
    )
    line_pdf = line_pdf.assign(
        mill_id=1, ts=[at((step - 2_750) * HOUR) for step in steps.tolist()]
    )
    line_pdf[POWER_SIGNAL], line_pdf[POWER_SIGNALS[0]] = (
        1_000 + 100 * oscillation,
        oscillation,
    )
    dump_pdf = pd.DataFrame(
        200 + rng.random((len(steps), len(DCS_SIGNALS))), columns=DCS_SIGNALS
    )
    dump_pdf = dump_pdf.assign(
        mill_id=1, row_id=steps, ts=[at(step * MINUTE) for step in steps.tolist()]
    )
    dump_pdf[STEAM_SIGNAL] = 1_000 + 100 * oscillation
    tables = {
        "line_points": line_pdf.to_dict("records"),
        "dcs_dump": dump_pdf.to_dict("records"),
    }
    return write_tables(tmp_path_factory.mktemp("planted"), **tables)


@pytest.mark.parametrize("query", TEST_ROWS_SQL, ids=lambda query: query.__name__)
def test_forecast_extrapolates_synthetic_pattern_beyond_training_range(
    spark, planted_dir, query
):
    result = query(spark, planted_dir).toPandas()
    assert result.actual.max() == 1_500
    assert rms(result.predicted - result.actual) < 10


def test_next_hour_forecast_and_loss_curve_fit_synthetic_pattern(spark, planted_dir):
    [next_hour] = forecasts.power_next_hour(spark, planted_dir).collect()
    assert (next_hour.last_power, next_hour.predicted) == (
        500,
        pytest.approx(1_500, abs=10),
    )
    first_epoch, *_, last_epoch = collect_sorted_rows(
        forecasts.steam_loss_curve(spark, planted_dir), "epoch_no", "test_loss"
    )
    assert last_epoch[1] < first_epoch[1] / 10


@pytest.mark.parametrize("late_weight", [-1.0, 1.0])
def test_online_sgd_preserves_time_order_across_blocks(spark, late_weight):
    row_numbers = np.arange(2 * SAMPLES_PER_BLOCK)
    features = np.random.default_rng(9).normal(size=(len(row_numbers), 1))
    labels = features[:, 0] * np.where(
        row_numbers < SAMPLES_PER_BLOCK, -late_weight, late_weight
    )
    samples = {
        "mill_id": 1,
        "row_no": row_numbers,
        "subset": "train",
        "features": features.tolist(),
        "label": labels,
    }
    model, history = fit_online_sgd(
        spark.createDataFrame(pd.DataFrame(samples)), passes=2
    )
    assert model.weights == pytest.approx([late_weight])
    assert history[-1] == (
        2,
        len(row_numbers),
        0,
        pytest.approx(np.mean((late_weight * features[:, 0] - labels) ** 2)),
        None,
    )


def test_stateful_forecast_saves_loss_per_epoch(spark, target):
    forecasts.forecast_power_with_memory(
        spark,
        make_df(spark, "line_points", make_hourly_points(300)),
        target,
        5,
        passes=3,
    )
    curve = collect_sorted_rows(
        Versions(spark, target).read_table("loss_curve"), "epoch_no", "test_loss"
    )
    assert [epoch for epoch, _ in curve] == [1, 2, 3] and curve[2][1] < curve[0][1]
