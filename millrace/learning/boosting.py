"""A non-linear model: gradient-boosted trees fitted to the residuals of a ridge regression.

Trees capture thresholds and interactions but predict a constant outside their training range. The linear component
extrapolates when a signal drifts beyond that range. Samples have a ``features`` array and a ``label``.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.learning.linear import LinearModel, fit_ridge

TREES, DEPTH = 12, 5

_STEP_SIZE = 0.15
_MIN_LEAF_SAMPLES = 20


@dataclass(frozen=True)
class BoostedModel:
    """Ridge regression plus boosted trees. With no training samples, ``trees`` is None and the model predicts 0."""

    linear: LinearModel
    trees: GBTRegressionModel | None = None

    @classmethod
    def fit(
        cls, samples: DataFrame, num_trees: int = TREES, max_depth: int = DEPTH
    ) -> "BoostedModel":
        """Fit both components on all samples. MLlib builds each tree level from histograms aggregated on executors."""
        linear = fit_ridge(samples)
        if not linear.is_trained or not num_trees:
            return cls(linear)
        residual = (col("label") - linear.predict()).alias("label")
        booster = GBTRegressor(
            featuresCol="vector",
            predictionCol="correction",
            maxIter=num_trees,
            maxDepth=max_depth,
            stepSize=_STEP_SIZE,
            minInstancesPerNode=_MIN_LEAF_SAMPLES,
            seed=0,
        )
        return cls(
            linear,
            booster.fit(
                samples.select(array_to_vector("features").alias("vector"), residual)
            ),
        )

    def with_prediction(self, samples: DataFrame, output_col: str) -> DataFrame:
        """Add the model's prediction as ``output_col``. Scoring runs entirely in the JVM."""
        if self.trees is None:
            return samples.withColumn(output_col, self.linear.predict())
        scored = self.trees.transform(
            samples.withColumn("vector", array_to_vector("features"))
        )
        return scored.withColumn(
            output_col, self.linear.predict() + col("correction")
        ).drop("vector", "correction")

    def save(self, folder: str) -> dict[str, Any]:
        """Save the trees in MLlib's native format and return the remaining model parameters for the manifest."""
        if self.trees is not None:
            self.trees.save(f"{folder}/trees")
        return {"linear": asdict(self.linear), "has_trees": self.trees is not None}

    @classmethod
    def load(cls, folder: str, manifest: Mapping[str, Any]) -> "BoostedModel":
        trees = (
            GBTRegressionModel.load(f"{folder}/trees")
            if manifest["has_trees"]
            else None
        )
        return cls(LinearModel(**manifest["linear"]), trees)
