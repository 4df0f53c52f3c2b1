"""Filter each series to its own time range, with predicate pushdown.

A join with the ranges is exact, but requires a full scan. A single filter on the earliest start would let a mill that
stopped reporting years ago widen the scan for all others. Instead, series are grouped into tiers by lag, doubling from
one tier to the next, and each tier contributes one literal predicate restricted to its own mills.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    every,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    row_number,
    sort_array,
    timestamp_seconds,
    unix_seconds,
    when,
)

from millrace.operators.series import MILL_KEYS
from millrace.session import broadcast_if_small

# Larger tiers use BETWEEN on their min and max mill id to keep the predicate small. The join keeps the result exact.
MAX_IN_LIST_MILLS = 256


def filter_by_time_ranges(
    df: DataFrame, ranges: DataFrame, keys: Sequence[str] = MILL_KEYS
) -> DataFrame:
    """Return the rows whose ``ts``, truncated to seconds, is within their series' range ``(after, until]``.

    Args:
        df: Rows with the ``keys`` and ``ts``. Series without a range are dropped.
        ranges: One row per series: the ``keys``, ``after`` and ``until``, in epoch seconds. Null means unbounded.
        keys: ``mill_id`` and any additional low-cardinality columns.
    """
    ranges = broadcast_if_small(ranges.select(*keys, "after", "until"))
    other_keys = [name for name in keys if name != "mill_id"]
    predicates = [
        _build_tier_predicate(tier, other_keys)
        for tier in _group_ranges_into_tiers(ranges, other_keys)
    ]
    ts_sec = unix_seconds("ts")
    in_range = (isnull("after") | (ts_sec > col("after"))) & (
        isnull("until") | (ts_sec <= col("until"))
    )
    prefiltered_df = df.where(reduce(operator.or_, predicates, lit(False)))
    return prefiltered_df.join(ranges, list(keys)).where(in_range).select(*df.columns)


def _group_ranges_into_tiers(ranges: DataFrame, other_keys: Sequence[str]) -> list[Row]:
    """Collect one row per log2 lag bucket and ``other_keys`` value, most recent first and unbounded starts last."""
    latest_start = ranges.agg(F.max("after")).first()[0]
    tiered = ranges.withColumn("age", floor(log2(1 + lit(latest_start) - col("after"))))
    rank = row_number().over(Window.partitionBy("age", *other_keys).orderBy("mill_id"))
    tiers = tiered.withColumn(
        "listed", when(rank <= MAX_IN_LIST_MILLS, col("mill_id"))
    ).groupBy("age", *other_keys)
    summaries = tiers.agg(
        F.min("after").alias("after"),
        when(every(isnotnull("until")), F.max("until")).alias("until"),
        sort_array(collect_list("listed")).alias("mills"),
        F.max("mill_id").alias("last_mill"),
    )
    return sorted(
        summaries.collect(), key=lambda tier: (tier.age is None, tier.age or 0)
    )


def _build_tier_predicate(tier: Row, other_keys: Sequence[str]) -> Column:
    conditions = [col(name) == tier[name] for name in other_keys]
    if tier.after is not None:
        conditions.append(col("ts") >= timestamp_seconds(lit(tier.after + 1)))
    if tier.until is not None:
        conditions.append(col("ts") < timestamp_seconds(lit(tier.until + 1)))
    # The tier with the latest start cannot extend another tier's scan backwards, so it needs no mill filter.
    if tier.age != 0:
        mill_id = col("mill_id")
        fits_in_list = tier.mills[-1] == tier.last_mill
        conditions.append(
            mill_id.isin(tier.mills)
            if fits_in_list
            else mill_id.between(tier.mills[0], tier.last_mill)
        )
    return reduce(operator.and_, conditions)
