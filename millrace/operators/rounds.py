"""Split each feed's backlog into merge rounds: bounded time ranges that are extended across gaps in the data.

Each round's start depends on the previous round, so a series must be planned sequentially. The planner never sees raw
readings. Spark reduces them to a bitmap index with one bit per second, stored only for non-empty nine-hour blocks.
A year of one series takes at most 4 MB regardless of row count, and is streamed through its task.
"""

import itertools
from collections.abc import Iterator, Mapping
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitmap_construct_agg,
    col,
    explode,
    lit,
    pmod,
    unix_seconds,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.functions.numbers import floor_div

SERIES_KEYS = ("mill_id", "feed")

# The number of bits in a Spark bitmap.
_BLOCK_SECONDS = 32_768
_ROUNDS_PER_BATCH = 10_000
_PLAN_SCHEMA = "mill_id bigint, feed string, round_no bigint, range_start bigint, first bigint, new_mark bigint, range_end bigint"


class RangeConfig(NamedTuple):
    """A range's initial length and the step it is extended by while empty, both in seconds."""

    length: int
    step: int


class MergeRound(NamedTuple):
    """A time range (start exclusive) and the first and last second it merges, all in epoch seconds."""

    range_start: int
    first: int
    new_mark: int
    range_end: int


def build_bitmap_index(readings: DataFrame) -> DataFrame:
    """Build a ``bitmap`` of the seconds that have a reading, per series and time ``block``."""
    ts_sec = unix_seconds("ts")
    blocks = readings.groupBy(
        *SERIES_KEYS, floor_div(ts_sec, _BLOCK_SECONDS).alias("block")
    )
    return blocks.agg(
        bitmap_construct_agg(pmod(ts_sec, lit(_BLOCK_SECONDS))).alias("bitmap")
    )


def plan_rounds(
    index: DataFrame,
    marks: DataFrame,
    range_configs: Mapping[str, RangeConfig],
    limit: int | None = None,
) -> DataFrame:
    """Plan the next rounds of each series, as rows with ``round_no`` and the fields of a :class:`MergeRound`.

    Args:
        index: The output of :func:`build_bitmap_index` for the readings after the watermarks.
        marks: The ``round_no`` and watermark ``ts`` of the last round, for each series that had one.
        range_configs: The range configuration of each feed.
        limit: The maximum number of rounds per series, or None for all.
    """
    schema = StructType.fromDDL(_PLAN_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def iter_plan_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (mill_id, feed, last_round_no, watermark), blocks in itertools.groupby(
            rows, itemgetter(*SERIES_KEYS, "round_no", "mark")
        ):
            rounds = itertools.islice(
                iter_rounds(
                    map(_decode_bitmap_seconds, blocks), watermark, range_configs[feed]
                ),
                limit,
            )
            yield from (
                (mill_id, feed, round_no, *bounds)
                for round_no, bounds in enumerate(rounds, (last_round_no or 0) + 1)
            )

    def plan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in itertools.batched(iter_plan_rows(batches), _ROUNDS_PER_BATCH):
            yield pa.record_batch(
                list(map(list, zip(*chunk, strict=True))), schema=arrow_schema
            )

    joined = index.join(
        marks.select(*SERIES_KEYS, "round_no", unix_seconds("ts").alias("mark")),
        list(SERIES_KEYS),
        "left",
    )
    return (
        joined.repartition(*SERIES_KEYS)
        .sortWithinPartitions(*SERIES_KEYS, "block")
        .mapInArrow(plan_partition, schema)
    )


def iter_rounds(
    blocks: Iterator[np.ndarray], watermark: int | None, pace: RangeConfig
) -> Iterator[MergeRound]:
    """Yield rounds over ascending blocks of seconds with data. Without a watermark, start just before the first second.

    A range is extended by ``pace.step`` until it contains one such second, then by ``pace.length`` until it contains
    two. Its latest second may still be incomplete and is deferred to the next round.
    """
    pending = np.empty(0, np.int64)
    while True:
        while len(pending) < 2:
            if (block := next(blocks, None)) is None:
                return
            pending = np.append(pending, block)
        first_ts, next_ts = pending[:2].tolist()
        start = first_ts - 1 if watermark is None else watermark
        end = _extend_range_end(
            _extend_range_end(start + pace.length, first_ts, pace.step),
            next_ts,
            pace.length,
        )
        while pending[-1] < end and (block := next(blocks, None)) is not None:
            pending = np.append(pending, block)
        latest_index = np.searchsorted(pending, end, side="right") - 1
        watermark = int(pending[latest_index - 1])
        pending = pending[latest_index:]
        yield MergeRound(start, first_ts, watermark, end)


def with_round_columns(
    df: DataFrame, rounds: DataFrame, pace: RangeConfig
) -> DataFrame:
    """Join each merged row of one feed to the round that covers its ``ts``.

    A range may span a gap of months, but all its readings after the first second lie close to its end. Three time
    buckets therefore cover a round, which turns the range join into an equi-join.
    """
    bucket_width = max(pace)
    ts_sec = unix_seconds("ts")
    buckets = [
        floor_div(bound, bucket_width)
        for bound in ("first", col("range_end") - bucket_width, "range_end")
    ]
    bucketed_rounds = rounds.withColumn(
        "bucket", explode(array_distinct(array(*buckets)))
    )
    joined = df.withColumn("bucket", floor_div(ts_sec, bucket_width)).join(
        bucketed_rounds, ["mill_id", "bucket"]
    )
    return joined.where(ts_sec.between(col("first"), col("new_mark"))).drop("bucket")


def _extend_range_end(end: int, min_end: int, step: int) -> int:
    return end if end >= min_end else min_end + (end - min_end) % step


def _decode_bitmap_seconds(entry: Mapping) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(entry["bitmap"], np.uint8), bitorder="little")
    return entry["block"] * _BLOCK_SECONDS + np.flatnonzero(bits)
