"""Deterministic fixed-size sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, xxhash64


def exact_sample(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per group, uniformly and without replacement. Smaller groups are dropped.

    The sample depends only on the seed and on ``id_cols``, which uniquely identify a row within its group. Spark
    applies the rank limit in each task before the shuffle.
    """
    window = Window.partitionBy(*keys)
    rank = row_number().over(window.orderBy(xxhash64(lit(seed), *id_cols), *id_cols))
    sample = df.withColumn("_draw", rank).where(col("_draw") <= size)
    return (
        sample.withColumn("_drawn", F.max("_draw").over(window))
        .where(col("_drawn") == size)
        .drop("_draw", "_drawn")
    )
