"""Running aggregates and row numbers for series of any length.

A window over a whole series sorts that series in one task, so this module splits each series into blocks. Each block is
aggregated to one summary row, a window over the summaries computes each block's carry-over from the other blocks, and
that carry-over is added to the block as a seed row. The window over the data rows then spans only one block.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    first,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from millrace.functions.numbers import ColumnOrName, as_column
from millrace.operators.series import union_series
from millrace.session import broadcast_if_small, materialize, pinned

# Block size for rows with distinct integer positions, such as line numbers or grid slots.
BLOCK_ROWS = 32_768

BLOCK, _SEED = "_block", "_seed"
_AGG_FUNCTIONS = {
    "sum": F.sum,
    "max": F.max,
    "nearest": lambda value: last(value, ignorenulls=True),
}


@dataclass(frozen=True)
class RunningAggregate:
    """A column spec for :func:`with_running_columns`. ``inclusive`` controls whether the current row is included."""

    kind: Literal["sum", "max", "nearest", "total"]
    value: Column
    inclusive: bool = True
    backwards: bool = False


def running_sum(value: ColumnOrName, inclusive: bool = True) -> RunningAggregate:
    """Define a cumulative sum, starting from 0."""
    return RunningAggregate("sum", as_column(value), inclusive)


def running_max(value: ColumnOrName, inclusive: bool = True) -> RunningAggregate:
    """Define a cumulative maximum, which is null before the first value."""
    return RunningAggregate("max", as_column(value), inclusive)


def last_non_null(value: ColumnOrName, inclusive: bool = True) -> RunningAggregate:
    """Define a forward fill: the nearest preceding non-null value, with unbounded lookback."""
    return RunningAggregate("nearest", as_column(value), inclusive)


def next_non_null(value: ColumnOrName, inclusive: bool = True) -> RunningAggregate:
    """Define a backward fill: the nearest following non-null value, with unbounded lookahead."""
    return RunningAggregate("nearest", as_column(value), inclusive, backwards=True)


def series_total(value: ColumnOrName) -> RunningAggregate:
    """Define a sum over the whole series, repeated on every row."""
    return RunningAggregate("total", as_column(value))


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
    block: Column | None = None,
) -> DataFrame:
    """Add running aggregate columns to every series of ``df``.

    Args:
        df: The input rows. They are read twice, so materialize them first if they are expensive to compute.
        keys: Columns that identify a series.
        order_by: Columns that order a series without ties.
        aggs: The aggregates to add, keyed by output column name.
        block: A block id expression, non-decreasing along ``order_by``, with a bounded row count per series and id.
            If omitted, Spark's range partitioning creates evenly sized blocks regardless of the data distribution.
    """
    block_df = (
        with_range_partitions(df, keys, order_by)
        if block is None
        else df.withColumn(BLOCK, block)
    )
    block_df = block_df.withColumns({name: agg.value for name, agg in aggs.items()})

    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    summaries = block_df.groupBy(*keys, BLOCK).agg(
        *[
            _block_aggregate(name, agg, sort_key).alias(name)
            for name, agg in aggs.items()
        ]
    )
    series_window = Window.partitionBy(*keys)
    summary_windows = {
        False: series_window.orderBy(BLOCK),
        True: series_window.orderBy(desc(BLOCK)),
    }
    seeds = summaries.withColumns(
        {
            name: _preceding_blocks_aggregate(name, agg, summary_windows[agg.backwards])
            for name, agg in aggs.items()
        }
    )
    seeded_df = union_series(
        block_df.withColumn(_SEED, lit(False)), seeds.withColumn(_SEED, lit(True))
    )

    block_window = Window.partitionBy(*keys, BLOCK)
    seed_first = desc(_SEED)
    row_windows = {
        False: block_window.orderBy(seed_first, *order_by),
        True: block_window.orderBy(seed_first, *map(desc, order_by)),
    }
    result = seeded_df.withColumns(
        {
            name: _within_block_aggregate(name, agg, row_windows[agg.backwards])
            for name, agg in aggs.items()
        }
    )
    result = result.where(~col(_SEED)).drop(_SEED)
    return result if BLOCK in df.columns else result.drop(BLOCK)


def with_range_partitions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the ``BLOCK`` column by range partitioning.

    Partition boundaries are sampled, so the result is pinned: every pass reads the same shuffle output, and lost
    partitions are recomputed with the same boundaries.
    """
    return pinned(
        df.repartitionByRange(*keys, *order_by).withColumn(BLOCK, spark_partition_id())
    )


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    block: Column | None = None,
) -> DataFrame:
    """Add ``row_no``, the zero-based position in the series, and ``n_rows``, the length of the series.

    Arguments are as for :func:`with_running_columns`; without ``block``, ``order_by`` may contain sort expressions.
    """
    if block is not None:
        aggs = {
            "row_no": running_sum(lit(1), inclusive=False),
            "n_rows": series_total(lit(1)),
        }
        return with_running_columns(df, keys, order_by, aggs, block)

    # After a range sort, ids are consecutive within a partition and only need an offset.
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    sorted_df = materialize(
        sorted_df.withColumns(
            {BLOCK: spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    block_stats = sorted_df.groupBy(*keys, BLOCK).agg(
        F.min("_id").alias("first_id"), count("*").alias("size")
    )
    series_window = Window.partitionBy(*keys)
    join_key = struct(*keys, BLOCK)
    offsets = block_stats.select(
        join_key.alias("_piece"),
        (
            F.sum("size").over(series_window.orderBy(BLOCK))
            - col("size")
            - col("first_id")
        ).alias("_shift"),
        F.sum("size").over(series_window).alias("n_rows"),
    )
    joined = sorted_df.join(broadcast_if_small(offsets), join_key == col("_piece"))
    return joined.select(
        *df.columns, (col("_id") + col("_shift")).alias("row_no"), "n_rows"
    )


def _block_aggregate(name: str, agg: RunningAggregate, sort_key: Column) -> Column:
    if agg.kind == "nearest":
        return (min_by if agg.backwards else max_by)(
            name, when(isnotnull(name), sort_key)
        )
    return F.max(name) if agg.kind == "max" else F.sum(name)


def _preceding_blocks_aggregate(
    name: str, agg: RunningAggregate, window: WindowSpec
) -> Column:
    if agg.kind == "total":
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
    return _AGG_FUNCTIONS[agg.kind](name).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _within_block_aggregate(
    name: str, agg: RunningAggregate, window: WindowSpec
) -> Column:
    frame = window.rowsBetween(Window.unboundedPreceding, 0 if agg.inclusive else -1)
    if agg.kind == "total":
        return first(name).over(frame)
    value = _AGG_FUNCTIONS[agg.kind](name).over(frame)
    return coalesce(value, lit(0)) if agg.kind == "sum" else value
