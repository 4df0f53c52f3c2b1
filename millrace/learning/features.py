"""Build each sample's feature vector from the scaled rows that precede it.

The first features are the latest row's values, centred on 0. The rest are differences between historical values and
that row.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit

from millrace.operators.windows import WindowBatch, lag_name

# Half-lives, in rows, of the exponential moving averages (EMAs) that the stateful model carries across samples.
EMA_HALF_LIVES = (2, 8, 24, 72)

# After 53 half-lives a row's weight is below double precision. A block that replays this many earlier rows therefore
# starts from the same state as a single pass over the whole series.
EMA_LOOK_BACK_ROWS = 53 * max(EMA_HALF_LIVES)


def build_feature_vector(values: Sequence[Column]) -> Column:
    """Assemble columns into a feature array, filling nulls with 0."""
    return array(*[coalesce(value, lit(0.0)) for value in values])


def build_lag_features(signals: Sequence[str], look_back: int) -> Column:
    """Build features for a short look-back window from the columns added by ``with_lags``."""
    latest = {name: col(lag_name(name, 1)) for name in signals}
    lag_diffs = [
        col(lag_name(name, lag)) - latest[name]
        for lag in range(2, look_back + 1)
        for name in signals
    ]
    return build_feature_vector([value - 0.5 for value in latest.values()] + lag_diffs)


def get_lag_ranges(look_back: int) -> list[tuple[int, int]]:
    """Split a window into lag ranges: one for each of the latest three rows, then ranges that grow by a factor of 4."""
    edges = [0, 1, 2] + [
        3 * 4**power for power in range(math.ceil(math.log(look_back, 4)))
    ]
    return list(pairwise([edge for edge in edges if edge < look_back] + [look_back]))


def build_window_features(
    windows: WindowBatch, include_ema: bool = False
) -> np.ndarray:
    """Build features for a long look-back window. Every row contributes through the mean of its lag range."""
    inputs, length = windows.inputs, windows.look_back
    latest, *lagged = (
        inputs[:, length - end : length - start].mean(axis=1)
        for start, end in get_lag_ranges(length)
    )
    if include_ema:
        lagged += compute_ema_states(windows)
    return np.hstack([latest - 0.5, *(values - latest for values in lagged)])


def compute_ema_states(windows: WindowBatch) -> list[np.ndarray]:
    """Compute the exponential moving average for each half-life, as of the row preceding each sample."""
    history = pd.DataFrame(windows.history)
    states = (
        history.ewm(halflife=half_life, adjust=False).mean()
        for half_life in EMA_HALF_LIVES
    )
    return [state.to_numpy()[windows.first - 1 : -1] for state in states]
