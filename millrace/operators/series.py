"""Range scans, timestamp joins and bucket means for time series with the schema ``keys, ts, fields``."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from millrace.functions.numbers import all_finite, is_finite
from millrace.functions.times import ALL_TIME, TimestampLike, Period, bucket_start
from millrace.operators.columns import nullify_non_finite, round_columns

MILL_KEYS = ("mill_id",)


def scan_fields(
    points: DataFrame,
    fields: Sequence[str],
    period: Period = ALL_TIME,
    keys: Sequence[str] = MILL_KEYS,
) -> DataFrame:
    """Select the points in a period that have at least one finite field, replacing non-finite values with null."""
    any_finite = reduce(operator.or_, map(is_finite, fields))
    return nullify_non_finite(
        points.where(period.holds("ts") & any_finite).select(*keys, "ts", *fields),
        fields,
    )


def join_on_timestamp(
    left: DataFrame,
    right: DataFrame,
    how: str = "full",
    keys: Sequence[str] = MILL_KEYS,
) -> DataFrame:
    """Join two series on their keys and exact timestamp. Each must have one row per key and timestamp."""
    return left.join(right, [*keys, "ts"], how)


def union_series(*series: DataFrame) -> DataFrame:
    """Union series with different fields by name. Aggregating the result aligns them by bucket without a join."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), series
    )


def bucket_means(
    points: DataFrame,
    fields: Sequence[str],
    bucket_seconds: int,
    keys: Sequence[str] = MILL_KEYS,
    origin: TimestampLike | None = None,
) -> DataFrame:
    """Return one row per key and non-empty time bucket with its start ``ts``, ``n_rows`` and the mean of each field."""
    means = [avg(name).alias(name) for name in fields]
    buckets = points.groupBy(
        *keys, bucket_start("ts", bucket_seconds, origin).alias("ts")
    )
    return buckets.agg(count("*").alias("n_rows"), *means)


def feature_matrix(
    points: DataFrame,
    signals: Sequence[str],
    bucket_seconds: int,
    keys: Sequence[str] = MILL_KEYS,
) -> DataFrame:
    """Compute bucket means of finite values, rounding off floating-point error so equal means rank and scale alike."""
    return round_columns(
        bucket_means(
            nullify_non_finite(points, signals), signals, bucket_seconds, keys
        ).drop("n_rows"),
        signals,
    )


def complete_feature_matrix(
    points: DataFrame, signals: Sequence[str], bucket_seconds: int
) -> DataFrame:
    """Return the rows of the :func:`feature_matrix` that have a value for every signal."""
    # Avoid dropna: it is a single predicate on all columns, from which Catalyst infers a constraint for every subset.
    return feature_matrix(points, signals, bucket_seconds).where(all_finite(signals))
