"""The linear model used by all forecasts. Samples have a ``features`` array and a ``label``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, lit, zip_with

from millrace.functions.numbers import ColumnOrName, double_array_literal

RIDGE_PENALTY = 0.001


@dataclass(frozen=True)
class LinearModel:
    """Coefficients stored as plain floats for JSON serialization and JVM scoring. The default model predicts 0."""

    weights: Sequence[float] = ()
    intercept: float = 0.0

    @property
    def is_trained(self) -> bool:
        return len(self.weights) > 0

    def predict(self, features: ColumnOrName = "features") -> Column:
        if not self.is_trained:
            return lit(self.intercept)
        terms = zip_with(
            features,
            double_array_literal(self.weights),
            lambda value, weight: value * weight,
        )
        return aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)


def fit_ridge(samples: DataFrame, penalty: float = RIDGE_PENALTY) -> LinearModel:
    """Fit a ridge regression on all samples using MLlib's distributed normal equation solver."""
    if samples.isEmpty():
        return LinearModel()
    train_df = samples.select(array_to_vector("features").alias("features"), "label")
    model = LinearRegression(solver="normal", regParam=penalty).fit(train_df)
    return LinearModel(model.coefficients.toArray().tolist(), model.intercept)
