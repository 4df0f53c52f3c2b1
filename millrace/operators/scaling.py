"""Min-max scaling per series, with the fitted bounds stored in a DataFrame."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from millrace.functions.numbers import ColumnOrName, as_column
from millrace.operators.series import MILL_KEYS
from millrace.session import broadcast_if_small


@dataclass(frozen=True)
class MinMaxScale:
    """Scales each signal's fitted range to [0, 1], and a constant signal to 0. Values are not clipped.

    Attributes:
        extremes: One row per key with ``<signal>_min`` and ``<signal>_max``. Save it to inverse-transform predictions.
        signals: The columns to scale.
        keys: Columns that identify a series.
        epsilon: Added to the width of every range.
    """

    extremes: DataFrame
    signals: Sequence[str]
    keys: Sequence[str] = MILL_KEYS
    epsilon: float = 0.0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        signals: Sequence[str],
        keys: Sequence[str] = MILL_KEYS,
        epsilon: float = 0.0,
    ) -> "MinMaxScale":
        min_aggs = [F.min(name).alias(f"{name}_min") for name in signals]
        max_aggs = [F.max(name).alias(f"{name}_max") for name in signals]
        return cls(
            broadcast_if_small(df.groupBy(*keys).agg(*min_aggs, *max_aggs)),
            signals,
            keys,
            epsilon,
        )

    def covering(self, df: DataFrame) -> "MinMaxScale":
        """Return a scaler for all series in ``df``; unfitted series fall back to the global min and max."""
        min_aggs = [F.min(f"{name}_min").alias(f"{name}_min") for name in self.signals]
        max_aggs = [F.max(f"{name}_max").alias(f"{name}_max") for name in self.signals]
        global_bounds = (
            self.extremes.agg(*min_aggs, *max_aggs).fillna(0.0).first().asDict()
        )
        bounds = (
            df.select(*self.keys)
            .distinct()
            .join(self.extremes, list(self.keys), "left")
            .fillna(global_bounds)
        )
        return replace(self, extremes=broadcast_if_small(bounds))

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the min and max columns that :meth:`scaled` and :meth:`restored` need. Unfitted series are dropped."""
        return df.join(self.extremes, list(self.keys))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each signal column with its scaled values."""
        columns = [
            self.scaled(name).alias(name) if name in self.signals else name
            for name in df.columns
        ]
        return self.attach(df).select(*columns)

    def scaled(self, signal: str) -> Column:
        return (col(signal) - col(f"{signal}_min")) / self._range(signal)

    def restored(self, signal: str, value: ColumnOrName) -> Column:
        """Inverse-transform a scaled value to the signal's original units."""
        return as_column(value) * self._range(signal) + col(f"{signal}_min")

    def _range(self, signal: str) -> Column:
        width = col(f"{signal}_max") - col(f"{signal}_min") + self.epsilon
        return when(width == 0, 1.0).otherwise(width)
