"""Tests for the recurrent network: gradients, test set coverage, learning lagged dependencies, and saved models."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from millrace.functions.times import HOUR
from millrace.learning.recurrent import Network, fit_network
from millrace.operators.windows import chunk_series
from millrace.plans import forecasts_sql, recurrent_forecasts
from millrace.plans.maintenance import read_result
from millrace.plans.recurrent_forecasts import (
    score_recurrent_model,
    train_recurrent_estimate,
    train_recurrent_forecast,
)
from tests.support import (
    assert_same_rows,
    at,
    data_dir,
    make_df,
    collect_sorted_rows,
    run_sql,
)
from tests.test_forecasts import rms

TEST_ROWS_SQL = {
    recurrent_forecasts.steam_forecast_recurrent: forecasts_sql.STEAM_TEST_ROWS,
    recurrent_forecasts.power_forecast_recurrent: forecasts_sql.STATEFUL_TEST_ROWS,
    recurrent_forecasts.power_estimate_recurrent: forecasts_sql.SEQUENCE_TEST_ROWS,
}
SIGNALS = ["flow_m", "speed_m", "power_m"]
LOOK_BACK = 10
SEQUENCE_SCHEMA = "subset string, inputs array<double>, labels array<double>"


def make_synthetic_hours(count: int = 3_000) -> pd.DataFrame:
    """Generate hourly data where power is the product of flow lagged by two hours and speed lagged by one."""
    flow, speed = np.random.default_rng(3).uniform(-1, 1, (2, count + 2))
    hourly_pdf = pd.DataFrame(
        {"mill_id": 1, "ts": [at(n * HOUR) for n in range(count)]}
    )
    return hourly_pdf.assign(
        flow_m=flow[2:], speed_m=speed[2:], power_m=flow[:-2] * speed[1:-1]
    )


def make_random_network() -> Network:
    network = Network.untrained(width=2, units=3)
    parameters = np.random.default_rng(1).normal(0, 0.5, len(network.parameters))
    return replace(network, parameters=parameters.tolist(), output_scale=0.7)


def make_ragged_sequences(subset: str, count: int) -> list[tuple]:
    rng = np.random.default_rng(count)
    lengths = rng.integers(1, 9, count).tolist()
    return [
        (subset, rng.normal(size=2 * n).tolist(), rng.normal(size=n // 2 + 1).tolist())
        for n in lengths
    ]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("recurrent")
    source = str(base_dir / "hours.csv")
    target = str(base_dir / "model")
    make_synthetic_hours().to_csv(source, index=False)
    train_recurrent_forecast(spark, source, target, SIGNALS, look_back=LOOK_BACK)
    return target


def test_gradient_matches_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(2)
    inputs = rng.normal(size=(7, 4, 2))
    output_grads = rng.normal(size=(7, 4))

    def loss(delta: np.ndarray) -> float:
        return np.sum(
            replace(network, parameters=network.parameters + delta).run(inputs).outputs
            * output_grads
        )

    expected = [
        (loss(delta) - loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(network.parameters))
    ]
    np.testing.assert_allclose(
        network.gradient(network.run(inputs), output_grads), expected, atol=1e-7
    )


def test_batched_inference_on_ragged_sequences_matches_single_sequence_inference(spark):
    network = make_random_network()
    sequences_df = make_df(
        spark, SEQUENCE_SCHEMA, make_ragged_sequences("test", 5_000)
    ).coalesce(1)
    for inputs, labels, predictions in sequences_df.select(
        "inputs", "labels", network.answers()
    ).collect()[::37]:
        expected = network.run(np.reshape(inputs, (-1, 1, 2))).outputs[:, 0]
        np.testing.assert_allclose(predictions, expected[-len(labels) :], atol=1e-12)


def test_training_is_invariant_to_partitioning_replication_and_test_sequences(spark):
    train_rows = make_ragged_sequences("train", 40)
    baseline, _ = fit_network(
        make_df(spark, SEQUENCE_SCHEMA, train_rows).coalesce(1),
        width=2,
        units=3,
        passes=4,
    )
    mixed_df = make_df(
        spark, SEQUENCE_SCHEMA, 3 * train_rows + make_ragged_sequences("test", 30)
    ).repartition(5)
    distributed, history = fit_network(mixed_df, width=2, units=3, passes=4)
    np.testing.assert_allclose(distributed.parameters, baseline.parameters, atol=1e-9)
    assert history[-1].train_loss < history[0].train_loss
    assert history[-1].n_train == 3 * sum(len(labels) for _, _, labels in train_rows)


@pytest.mark.parametrize("lead_in", [0, 4])
def test_chunk_series_assigns_each_row_with_full_lead_in_to_one_bounded_chunk(
    spark, lead_in
):
    df = make_df(
        spark,
        "mill_id bigint, row_no bigint",
        [(1, n) for n in range(7, 30)] + [(2, n) for n in range(3)],
    )
    chunks = collect_sorted_rows(
        chunk_series(df, ["mill_id"], 4, lead_in).select("mill_id", "rows.row_no")
    )
    assert all(
        row_nos == list(range(row_nos[0], row_nos[-1] + 1)) for _, row_nos in chunks
    )
    assert all(lead_in < len(row_nos) <= lead_in + 4 for _, row_nos in chunks)
    assigned_rows = [
        (mill_id, row_no) for mill_id, row_nos in chunks for row_no in row_nos[lead_in:]
    ]
    assert assigned_rows == [(1, n) for n in range(7 + lead_in, 30)] + [
        (2, n) for n in range(lead_in, 3)
    ]


@pytest.mark.parametrize("query", TEST_ROWS_SQL, ids=lambda query: query.__name__)
def test_network_covers_test_set_and_beats_training_mean_baseline(spark, query):
    result = query(spark, data_dir("sf0.01")).toArrow()
    expected = run_sql(TEST_ROWS_SQL[query], data_dir("sf0.01"))
    assert_same_rows(
        result.drop_columns("predicted"), expected.select(["mill_id", "ts", "actual"])
    )
    result = result.to_pandas()
    expected = expected.to_pandas()
    assert len(result) >= 250
    assert rms(result.predicted - result.actual) < rms(
        expected.training_mean - expected.actual
    )


def test_network_learns_product_of_lagged_signals(spark, model):
    result = read_result(spark, model, "predictions").toPandas().sort_values("ts")
    hourly_pdf = make_synthetic_hours()
    lags = np.hstack(
        [
            hourly_pdf[["mill_id", *SIGNALS]].shift(lag)[-len(result) :]
            for lag in range(1, LOOK_BACK + 1)
        ]
    )
    linear_baseline = lags @ np.linalg.lstsq(lags, result.actual)[0]
    assert (
        rms(result.predicted - result.actual) < rms(linear_baseline - result.actual) / 3
    )

    loss_curve = collect_sorted_rows(read_result(spark, model, "loss_curve"))
    assert [row[:3] for row in loss_curve] == [
        (epoch, 2_090, 890) for epoch in range(1, 51)
    ]
    stored_losses = collect_sorted_rows(
        read_result(spark, model, "losses"), "subset", "loss"
    )
    assert stored_losses == [
        ("test", pytest.approx(loss_curve[-1][4])),
        ("train", pytest.approx(loss_curve[-1][3])),
    ]


def test_saved_model_scores_unseen_mills_without_lookahead(spark, model, tmp_path):
    hourly_pdf = make_synthetic_hours()[2_100:2_200].copy()
    hourly_pdf.iloc[55:, 2:] += 0.25
    pd.concat([hourly_pdf, hourly_pdf.assign(mill_id=9)]).to_csv(
        tmp_path / "new.csv", index=False
    )
    scored = (
        score_recurrent_model(spark, str(tmp_path), model)
        .toPandas()
        .pivot(index="ts", columns="mill_id")
    )
    stored = (
        read_result(spark, model, "predictions")
        .toPandas()
        .sort_values("ts")[: len(scored)]
    )
    for mill_id in (1, 9):
        assert (
            np.isclose(scored.predicted[mill_id], stored.predicted)
            .tolist()
            .index(False)
            == 56 - LOOK_BACK
        )


def test_estimate_does_not_leak_test_period_power(spark, target):
    def train_and_predict(hourly_pdf: pd.DataFrame) -> pd.Series:
        result_df = train_recurrent_estimate(
            spark, spark.createDataFrame(hourly_pdf), target, SIGNALS, passes=3
        )
        return result_df.toPandas().sort_values("ts").predicted

    hourly_pdf = make_synthetic_hours(101)
    baseline = train_and_predict(hourly_pdf)
    perturbed = train_and_predict(
        hourly_pdf.assign(power_m=hourly_pdf.power_m + 1e4 * (hourly_pdf.index >= 70))
    )
    assert (
        len(baseline) == 30
        and baseline.nunique() == 30
        and np.allclose(baseline, perturbed)
    )


def test_training_handles_duplicate_non_finite_and_insufficient_rows(spark, target):
    hourly_pdf = make_synthetic_hours(12).assign(power_m=7.5)
    hourly_pdf.loc[[0, 1], "flow_m"] = [np.nan, np.inf]
    duplicated_df = spark.createDataFrame(pd.concat([hourly_pdf, hourly_pdf]))
    assert collect_sorted_rows(
        train_recurrent_forecast(spark, duplicated_df, target, SIGNALS, look_back=2)
    ) == [(1, at(11 * HOUR), 7.5, 7.5)]
    assert train_recurrent_forecast(
        spark, duplicated_df, target, SIGNALS, look_back=20
    ).isEmpty()
    with pytest.raises(ValueError, match="needs an input signal"):
        train_recurrent_estimate(spark, duplicated_df, target, ["power_m"])
