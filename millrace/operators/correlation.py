"""Pearson and Spearman correlation between the signal columns of a feature matrix, per key."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from millrace.functions.numbers import double_array_literal, floor_div
from millrace.functions.statistics import pearson_from_moments, pearson, spread
from millrace.operators.running import running_sum, series_total, with_running_columns
from millrace.session import broadcast_if_small, materialize

# Number of quantiles per signal for approximate ranks, and the accuracy of the quantile sketch. The rank error is at
# most d = 1 / (2 * NUM_QUANTILES) + 1 / SKETCH_ACCURACY as a fraction of the row count. Tied values share the same
# error, so regardless of ties the coefficient error is at most 2 * sqrt(24) * d, which is under 0.01.
NUM_QUANTILES = 2_000
SKETCH_ACCURACY = 1_500
ROWS_PER_SHARD = 100_000


def build_signal_target_pairs(
    matrix: DataFrame, keys: Sequence[str], signals: Sequence[str], target: str
) -> DataFrame:
    """Unpivot to ``signal_name``, signal value ``x`` and target value ``y``; both values are null if either is."""
    long_df = matrix.unpivot(
        [*keys, col(target).alias("y")], list(signals), "signal_name", "x"
    )
    is_complete = isnotnull("x") & isnotnull("y")
    return long_df.withColumns({name: when(is_complete, col(name)) for name in "xy"})


def pearson_with_target(
    matrix: DataFrame, keys: Sequence[str], signals: Sequence[str], target: str
) -> DataFrame:
    """Compute ``signal_name, n_pairs, pearson`` per key and signal, over rows where both values are non-null."""
    pairs = build_signal_target_pairs(matrix, keys, signals, target)
    return pairs.groupBy(*keys, "signal_name").agg(
        count("x").alias("n_pairs"), pearson("x", "y").alias("pearson")
    )


def spearman_with_target(
    matrix: DataFrame, keys: Sequence[str], signals: Sequence[str], target: str
) -> DataFrame:
    """Compute ``signal_name, spearman`` per key and signal with non-null pairs; ties get their average rank.

    Only distinct values are sorted, never the full rows. Ranks are centred on a mean of 0, so the coefficient needs
    just three sums.
    """
    df = matrix.where(isnotnull(target))
    # Rank the target separately for each signal, because signals may be null in different rows.
    target_counts = df.groupBy(*keys, target).agg(
        *[count(name).alias(f"{name}_count") for name in signals]
    )
    target_counts = _with_centred_ranks(target_counts, keys, target, signals)
    df = df.join(
        target_counts.select(*keys, target, *[f"{name}_rank" for name in signals]),
        [*keys, target],
    )

    pairs = [
        expr(f"struct('{name}' AS signal_name, {name} AS x, {name}_rank AS y_rank)")
        for name in signals
    ]
    pairs = df.select(*keys, inline(array(*pairs))).where(isnotnull("x"))
    group_keys = [*keys, "signal_name"]
    x_rank = col("x_rank")
    y_rank = col("y_rank")
    value_stats = pairs.groupBy(*group_keys, "x").agg(
        count("*").alias("x_count"),
        F.sum(y_rank).alias("y_sum"),
        F.sum(y_rank * y_rank).alias("y_squares"),
    )
    sum_xy = F.sum(x_rank * col("y_sum"))
    sum_xx = F.sum(x_rank * x_rank * col("x_count"))
    corr = pearson_from_moments(sum_xy, sqrt(sum_xx), sqrt(F.sum("y_squares")))
    return (
        _with_centred_ranks(value_stats, group_keys, "x", ["x"])
        .groupBy(*group_keys)
        .agg(corr.alias("spearman"))
    )


def build_correlation_report(
    matrix: DataFrame, keys: Sequence[str], signals: Sequence[str], target: str
) -> DataFrame:
    """Compute and rank each signal's exact Pearson and Spearman correlation with the target. Keys must be non-null."""
    args = materialize(matrix.select(*keys, target, *signals)), keys, signals, target
    report = pearson_with_target(*args).join(
        spearman_with_target(*args), [*keys, "signal_name"], "left"
    )
    ranks = {
        f"{name}_rank": rank_by_abs_coefficient(name, keys)
        for name in ("pearson", "spearman")
    }
    return report.fillna({"spearman": 0.0}).withColumns(ranks)


def rank_by_abs_coefficient(coefficient_name: str, keys: Sequence[str]) -> Column:
    """Rank each key's signals from 1 by descending absolute coefficient, breaking ties by name."""
    return row_number().over(
        Window.partitionBy(*keys).orderBy(F.abs(coefficient_name).desc(), "signal_name")
    )


def compute_correlation_matrix(
    matrix: DataFrame, keys: Sequence[str], signals: Sequence[str]
) -> DataFrame:
    """Compute ``target_name, signal_name, pearson, pearson_rank`` for all signal pairs in one pass.

    The matrix must not contain nulls. The ``n`` signals are treated as a circular array, and each is paired with the
    next ``n // 2``. This covers every pair with few aggregates, and mirroring the result makes it exactly symmetric.
    """
    num_signals = len(signals)
    offsets = range(1, num_signals // 2 + 1)
    df = matrix.select(*keys, array(*signals, *signals).alias("circle"))
    df = df.select(
        "*", posexplode(F.slice("circle", 1, num_signals)).alias("place", "x")
    )
    moments = df.groupBy(*keys, "place").agg(
        spread("x").alias("spread"),
        array(
            *[covar_pop("x", col("circle")[col("place") + k]) for k in offsets]
        ).alias("covariances"),
    )
    stddevs = map_from_entries(
        collect_list(struct("place", "spread")).over(Window.partitionBy(*keys))
    )
    moments = moments.withColumn("spreads", stddevs).select(
        "*", posexplode("covariances").alias("skipped", "cov")
    )

    index = col("place")
    offset = col("skipped") + 1
    other_index = (index + offset) % num_signals
    names = lit(list(signals))
    mirrored_pairs = [
        struct(
            names[target_index].alias("target_name"),
            names[signal_index].alias("signal_name"),
        )
        for target_index, signal_index in ((index, other_index), (other_index, index))
    ]
    corr = pearson_from_moments(col("cov"), col("spread"), col("spreads")[other_index])
    # With an even number of signals, pairs at offset n / 2 appear twice, so deduplicate them.
    unique_pairs = moments.where((offset * 2 < num_signals) | (index < other_index))
    result = unique_pairs.select(
        *keys, inline(array(*mirrored_pairs)), corr.alias("pearson")
    )
    return result.withColumn(
        "pearson_rank", rank_by_abs_coefficient("pearson", [*keys, "target_name"])
    )


def approximate_spearman(
    matrix: DataFrame,
    keys: Sequence[str],
    signals: Sequence[str],
    target: str,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Compute ``signal_name, n_pairs, spearman_approx`` to within 0.01 of the exact value, for a matrix without nulls.

    Avoids sorting by value. Quantiles are computed per key and signal, rows are hashed into shards of bounded size,
    and each shard looks up its ranks in the quantiles and returns partial sums.
    """
    columns, keys = [target, *signals], list(keys)
    df = materialize(
        matrix.select(
            *keys, *columns, xxhash64(monotonically_increasing_id()).alias("shard")
        )
    )
    probabilities = double_array_literal(
        (np.arange(NUM_QUANTILES) + 0.5) / NUM_QUANTILES
    )
    quantiles = df.groupBy(*keys).agg(
        (floor_div(count("*"), rows_per_shard) + 1).alias("n_shards"),
        *[
            percentile_approx(name, probabilities, SKETCH_ACCURACY).alias(name)
            for name in columns
        ],
    )
    quantiles = materialize(quantiles)
    df = df.join(broadcast_if_small(quantiles.select(*keys, "n_shards")), keys)
    df = df.select(*keys, pmod("shard", "n_shards").alias("shard"), *columns)
    lookup = quantiles.select(
        *keys, explode(sequence(lit(0), col("n_shards") - 1)).alias("shard"), *columns
    )
    # Re-alias the columns: the two sides of a cogroup need distinct attributes, even when they share lineage.
    lookup = lookup.toDF(*lookup.columns)

    def compute_rank_sums(shard: pa.Table, cut_points: pa.Table) -> pa.Table:
        y, *xs = (
            _ranks(shard[name].to_numpy(), cut_points[name][0].values.to_numpy())
            for name in columns
        )
        sums = np.array(
            [
                [len(y), x.sum(), y.sum(), (x * x).sum(), (y * y).sum(), (x * y).sum()]
                for x in xs
            ]
        )
        result = (
            cut_points.select(keys)
            .take([0] * len(xs))
            .append_column("signal_name", pa.array(columns[1:]))
        )
        return result.append_column("sums", pa.array(sums.tolist()))

    schema = StructType(
        [
            *df.select(*keys).schema,
            *StructType.fromDDL("signal_name string, sums array<double>"),
        ]
    )
    sums_df = (
        df.groupBy(*keys, "shard")
        .cogroup(lookup.groupBy(*keys, "shard"))
        .applyInArrow(compute_rank_sums, schema)
    )
    n = F.sum(col("sums")[0])
    x, y, xx, yy, xy = (F.sum(col("sums")[i]) / n for i in range(1, 6))
    return sums_df.groupBy(*keys, "signal_name").agg(
        n.cast("bigint").alias("n_pairs"),
        pearson_from_moments(xy - x * y, sqrt(xx - x * x), sqrt(yy - y * y)).alias(
            "spearman_approx"
        ),
    )


def _ranks(values: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
    """Return twice each value's average rank among the quantiles, centred on the median so a constant maps to 0."""

    def doubled_rank(value: np.ndarray) -> np.ndarray:
        return np.searchsorted(quantiles, value, "left") + np.searchsorted(
            quantiles, value, "right"
        )

    return (doubled_rank(values) - doubled_rank(quantiles[len(quantiles) // 2])).astype(
        np.float64
    )


def _with_centred_ranks(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, names: Sequence[str]
) -> DataFrame:
    """Add ``<name>_rank`` (average rank minus mean rank) to distinct values with frequency ``<name>_count``."""
    sums = {
        f"{name}_below": running_sum(f"{name}_count", inclusive=False) for name in names
    }
    sums |= {f"{name}_total": series_total(f"{name}_count") for name in names}
    ranks = {
        f"{name}_rank": expr(f"{name}_below + ({name}_count - {name}_total) / 2")
        for name in names
    }
    return with_running_columns(counts_df, keys, [value_col], sums).withColumns(ranks)
