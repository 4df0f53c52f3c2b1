"""Gap detection and linear interpolation for series on a regular time grid.

A series' grid spans its first to its last point whose timestamp is a multiple of the step. Input must have one row per
series and timestamp. A *slot* is the index of a grid timestamp, in steps since the epoch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from millrace.functions.numbers import floor_div
from millrace.functions.times import (
    ALL_TIME,
    Period,
    time_bucket_index,
    timestamp_literal,
    is_on_grid,
    month_start,
)
from millrace.operators.columns import to_long
from millrace.operators.running import (
    BLOCK_ROWS,
    last_non_null,
    next_non_null,
    with_running_columns,
)
from millrace.session import materialize


def interpolate_grid(
    points: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    step: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row per grid timestamp, linearly interpolating each field between its nearest non-null values.

    Trailing nulls are forward-filled and leading nulls stay null. ``had_hole`` flags timestamps that were missing a
    field present elsewhere in the series. Off-grid points are ignored.

    Neighbours are looked up among the observed points only. Each point is then exploded into the slots up to the next
    point, so the grid, which may be far larger than the input, is never sorted or shuffled.
    """
    on_grid = points.where(is_on_grid("ts", step))
    slots = materialize(
        on_grid.select(*keys, time_bucket_index("ts", step).alias("slot"), *fields)
    )
    neighbours = {"next_slot": next_non_null("slot", inclusive=False)}
    for name in fields:
        observation = when(isnotnull(name), struct("slot", col(name).alias("value")))
        neighbours[f"{name}_before"] = last_non_null(observation)
        neighbours[f"{name}_after"] = next_non_null(observation, inclusive=False)
    spans = with_running_columns(
        slots, keys, ["slot"], neighbours, floor_div("slot", block_rows)
    ).drop(*fields)

    # Split long gaps into chunks that are filled by different tasks. The partition count is explicit because adaptive
    # query execution would coalesce the chunks, which are small until they are exploded.
    spans = spans.withColumn("last_slot", coalesce(col("next_slot") - 1, "slot"))
    chunks = spans.withColumn(
        "piece", explode(sequence("slot", "last_slot", lit(block_rows)))
    )
    chunks = chunks.repartition(
        int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *keys,
        "piece",
    )
    chunk_end = least(col("piece") + (block_rows - 1), col("last_slot"))
    grid = chunks.withColumn("slot", explode(sequence("piece", chunk_end)))
    return grid.select(
        *keys,
        timestamp_seconds(col("slot") * step).alias("ts"),
        *[_interpolate_field(name).alias(name) for name in fields],
        greatest(lit(False), *map(_is_gap, fields)).alias("had_hole"),
    )


def select_period_with_anchors(
    points: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    step: int,
    period: Period,
) -> DataFrame:
    """Select a period's grid points plus its anchors: the nearest non-null point on either side, per field.

    Within the period, interpolating these points gives the same rows as interpolating the whole series.
    """
    on_grid = points.where(is_on_grid("ts", step)).select(*keys, "ts", *fields)
    if period == ALL_TIME:
        return on_grid
    offset = unix_micros("ts") - unix_micros(
        timestamp_literal(period.start or period.end)
    )
    nearest = [
        min_by(struct("ts", *fields), when(isnotnull(name), F.abs(offset)))
        for name in fields
    ]
    by_side = on_grid.where(~period.holds("ts")).groupBy(*keys, offset > 0)
    anchors = by_side.agg(
        array_distinct(array_compact(array(*nearest))).alias("anchors")
    )
    return on_grid.where(period.holds("ts")).union(
        anchors.select(*keys, inline("anchors"))
    )


def get_covered_months(
    points: DataFrame, keys: Sequence[str], fields: Sequence[str], step: int
) -> DataFrame:
    """Return each series' distinct ``signal_name`` and ``month`` pairs that have a value usable as an anchor."""
    long_df = to_long(points.where(is_on_grid("ts", step)), [*keys, "ts"], fields)
    return long_df.select(
        *keys, "signal_name", month_start("ts").alias("month")
    ).distinct()


def find_anchor_months(
    covered_months: DataFrame, keys: Sequence[str], period: Period
) -> DataFrame:
    """Find the nearest ``month`` with data on either side of a month-aligned ``period``, per series and field."""
    offset = unix_seconds("month") - unix_seconds(
        timestamp_literal(period.start or period.end)
    )
    by_side = covered_months.where(~period.holds("month")).groupBy(
        *keys, "signal_name", offset >= 0
    )
    return (
        by_side.agg(min_by("month", F.abs(offset)).alias("month"))
        .select(*keys, "month")
        .distinct()
    )


def compute_grid_coverage(
    points: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    step: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute ``n_grid, n_observed, n_missing, n_off_grid, longest_gap`` per series and non-empty field.

    The metrics are derived from the distances between observed slots, without building the grid.
    """
    slot = when(is_on_grid("ts", step), time_bucket_index("ts", step))
    slots = materialize(
        points.select(
            *keys, "ts", slot.alias("slot"), *[isnotnull(n).alias(n) for n in fields]
        )
    )
    observed = {name: when(col(name), col("slot")) for name in fields}
    previous = {
        f"{name}_before": last_non_null(observed[name], inclusive=False)
        for name in fields
    }
    slots = with_running_columns(
        slots, keys, ["ts"], previous, time_bucket_index("ts", step * block_rows)
    )

    field_aggs = [
        struct(
            lit(name).alias("field_name"),
            count(observed[name]).alias("n_observed"),
            count_if(col(name) & isnull("slot")).alias("n_off_grid"),
            coalesce(F.min(observed[name]), F.max("slot") + 1).alias("first_seen"),
            F.max(observed[name]).alias("last_seen"),
            F.max(observed[name] - col(f"{name}_before") - 1).alias("inner_gap"),
        )
        for name in fields
    ]
    series_stats = slots.groupBy(*keys).agg(
        F.min("slot").alias("start"),
        F.max("slot").alias("end"),
        array(*field_aggs).alias("fields"),
    )
    field_stats = series_stats.where(isnotnull("start")).select(
        *keys, "start", "end", inline("fields")
    )
    n_grid = col("end") - col("start") + 1
    longest_gap = greatest(
        col("first_seen") - col("start"), "inner_gap", col("end") - col("last_seen")
    )
    return field_stats.where(col("n_observed") + col("n_off_grid") > 0).select(
        *keys,
        "field_name",
        n_grid.alias("n_grid"),
        "n_observed",
        (n_grid - col("n_observed")).alias("n_missing"),
        "n_off_grid",
        longest_gap.alias("longest_gap"),
    )


def _interpolate_field(name: str) -> Column:
    before = col(f"{name}_before")
    after = col(f"{name}_after")
    slot = col("slot")
    delta = (after["value"] - before["value"]) * (
        (slot - before["slot"]) / (after["slot"] - before["slot"])
    )
    return when(after.isNull() | (before["slot"] == slot), before["value"]).otherwise(
        before["value"] + delta
    )


def _is_gap(name: str) -> Column:
    return coalesce(
        col(f"{name}_before.slot") != col("slot"), isnotnull(f"{name}_after")
    )
