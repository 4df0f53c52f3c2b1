"""Exact summary statistics, including the median, for groups of any size.

Spark's built-in ``median`` collects all values of a group in one task. This module first counts rows per distinct
value, which greatly reduces sensor data before the shuffle, then locates the median with a distributed running sum.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, try_divide, when

from millrace.functions.numbers import floor_div
from millrace.operators.running import running_sum, series_total, with_running_columns


def compute_exact_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Profile the ``value`` column of timestamped rows per key.

    Returns ``n_points``, ``n_null``, ``mean_value``, ``median_value``, ``min_value`` and ``max_value``, plus ``min_ts``
    and ``max_ts``, the earliest timestamps at which the minimum and maximum occur.
    """
    value, frequency = col("value"), col("points")
    value_counts = df.groupBy(*keys, "value").agg(
        count("value").alias("points"),
        count("*").alias("rows"),
        F.min("ts").alias("first_ts"),
    )
    running_counts = {
        "below": running_sum(frequency, inclusive=False),
        "total": series_total(frequency),
    }
    value_counts = with_running_columns(value_counts, keys, ["value"], running_counts)

    lower_index = floor_div(col("total") - 1, 2)
    upper_index = floor_div("total", 2)
    middle_value = when(
        (col("below") <= upper_index) & (col("below") + frequency > lower_index), value
    )
    return value_counts.groupBy(*keys).agg(
        F.sum(frequency).alias("n_points"),
        F.sum(col("rows") - frequency).alias("n_null"),
        try_divide(F.sum(value * frequency), F.sum(frequency)).alias("mean_value"),
        (F.min(middle_value) / 2 + F.max(middle_value) / 2).alias("median_value"),
        F.min(value).alias("min_value"),
        min_by("first_ts", value).alias("min_ts"),
        F.max(value).alias("max_value"),
        max_by("first_ts", value).alias("max_ts"),
    )
