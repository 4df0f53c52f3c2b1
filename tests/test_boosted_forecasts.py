"""Tests for the boosted forecast: test set coverage, a synthetic feature interaction and model persistence."""

import numpy as np
import pandas as pd
import pytest

from millrace.functions.times import MINUTE
from millrace.plans import boosted_forecasts
from millrace.plans.boosted_forecasts import (
    preview_boosted_forecast,
    score_boosted_forecast,
    train_boosted_forecast,
)
from millrace.plans.forecasts_sql import NUMBERED_STEAM_ROWS
from millrace.plans.maintenance import read_result
from millrace.schemas import DCS_SIGNALS
from tests.support import assert_same_rows, at, data_dir, collect_sorted_rows, run_sql
from tests.test_forecasts import rms

ROWS, TRAINING_ROWS = 7_572, 5_300


def make_synthetic_minutes() -> pd.DataFrame:
    """Build minute means where steam is the product of two random signals at lag 1; other signals are constant."""
    level, speed = np.random.default_rng(3).uniform(-1, 1, (2, ROWS + 1))
    minutes = pd.DataFrame(
        {"mill_id": 1, "minute_start": [at(n * MINUTE) for n in range(ROWS)]}
    )
    minutes = minutes.assign(**{f"mean_{name}": 200.0 for name in DCS_SIGNALS})
    return minutes.assign(
        mean_dc1_lev=level[1:],
        mean_wp_spd_m=speed[1:],
        mean_hs_stm=level[:-1] * speed[:-1],
    )


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("boosted")
    make_synthetic_minutes().to_csv(folder / "minutes.csv", index=False)
    train_boosted_forecast(spark, str(folder / "minutes.csv"), str(folder / "model"))
    return str(folder / "model")


def test_forecast_covers_test_set_and_beats_mean_baseline(spark):
    result = boosted_forecasts.steam_forecast_nonlinear(
        spark, data_dir("sf0.01")
    ).toArrow()
    expected = run_sql(NUMBERED_STEAM_ROWS, data_dir("sf0.01"))
    exact_columns = ["mill_id", "ts", "sample_no", "actual"]
    assert_same_rows(result.drop_columns("predicted"), expected.select(exact_columns))
    result = result.to_pandas()
    expected = expected.to_pandas()
    assert rms(result.predicted - result.actual) < rms(
        expected.training_mean - expected.actual
    )


def test_learns_feature_interaction_that_linear_model_misses(spark, model):
    result = read_result(spark, model, "predictions").toPandas().sort_values("ts")
    lagged_features = make_synthetic_minutes()[
        ["mean_dc1_lev", "mean_wp_spd_m", "mean_hs_stm", "mean_dc2_lev"]
    ][-len(result) - 1 : -1]
    linear_predictions = (
        lagged_features.to_numpy() @ np.linalg.lstsq(lagged_features, result.actual)[0]
    )
    assert (
        rms(result.predicted - result.actual)
        < rms(linear_predictions - result.actual) / 3
    )

    losses = collect_sorted_rows(
        read_result(spark, model, "losses"), "subset", "n_samples", "rmse"
    )
    assert [row[:2] for row in losses] == [("test", len(result)), ("train", 5_000)]
    assert losses[0][2] == pytest.approx(rms(result.predicted - result.actual))


def test_saved_model_scores_new_files_without_look_ahead_leakage(
    spark, model, tmp_path
):
    minutes = make_synthetic_minutes()[TRAINING_ROWS : TRAINING_ROWS + 400].copy()
    minutes.iloc[350:, 2:] += 0.25
    pd.concat([minutes, minutes.assign(mill_id=9)]).to_csv(
        tmp_path / "_new.csv", index=False
    )
    scored = (
        score_boosted_forecast(spark, str(tmp_path), model)
        .toPandas()
        .pivot(index="ts", columns="mill_id")
    )
    preview = (
        preview_boosted_forecast(spark, model, count=100)
        .toPandas()
        .sort_values("sample_no")
    )
    assert preview.sample_no.tolist() == list(range(100))
    for mill in (1, 9):
        assert (
            np.isclose(scored.predicted[mill], preview.predicted).tolist().index(False)
            == 51
        )


def test_supports_custom_target_signal_and_look_back(spark, tmp_path, target):
    minutes = make_synthetic_minutes()[:200].assign(
        mean_disp_gap=lambda df: 5 + 2 * df.mean_dc1_lev.shift(2)
    )
    minutes.to_csv(tmp_path / "minutes.csv", index=False)
    options = {
        "target_signal": "disp_gap",
        "look_back": 2,
        "signals": ["dc1_lev", "disp_gap"],
        "trees": 2,
    }
    result = train_boosted_forecast(
        spark, str(tmp_path / "minutes.csv"), target, **options
    ).toPandas()
    assert len(result) == 58 and rms(result.predicted - result.actual) < 0.05


def test_handles_single_training_sample_and_constant_signals(spark, target):
    minutes = make_synthetic_minutes().assign(mean_hs_stm=7.5)
    options = {"look_back": 2, "signals": ["hs_stm"], "trees": 2}
    assert train_boosted_forecast(
        spark, spark.createDataFrame(minutes[:5]), target, **options
    ).isEmpty()
    result_df = train_boosted_forecast(
        spark, spark.createDataFrame(minutes[:10]), target, **options
    )
    assert collect_sorted_rows(result_df, "sample_no", "predicted") == [(0, 7.5)]
