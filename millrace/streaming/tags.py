"""Streaming jobs on the tag readings: per-second merges, minute means, and forward fill of invalid values."""

import re
from collections.abc import Sequence
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    map_from_entries,
    map_keys,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.numbers import round_float_noise, parse_number
from millrace.functions.times import DAY, HOUR, MINUTE, SECOND, Period, bucket_start
from millrace.operators.latest import get_latest_rows
from millrace.operators.ranges import filter_by_time_ranges
from millrace.operators.running import (
    BLOCK,
    with_range_partitions,
    last_non_null,
    with_running_columns,
)
from millrace.operators.series import union_series
from millrace.plans.tag_merge import (
    DICTIONARY_FEED,
    DICTIONARY_POLL_SECONDS,
    RAW_FEEDS,
    RAW_POLL_SECONDS,
    classify_readings,
    get_feed_entries,
    get_latest_timestamps,
    quarantine_readings,
    filter_valid_readings,
    pivot_readings,
)
from millrace.plans.wide_feeds import MAX_TAGS, collect_tags_by_feed
from millrace.schemas import DCS_SIGNALS, columns_ddl
from millrace.session import (
    bounded_tasks,
    broadcast_if_small,
    cached,
    measured,
    new_scratch_path,
)
from millrace.sinks.point_table import PointTable, TableSpec
from millrace.sources.tables import Source, read_table, stream_table, table_path
from millrace.streaming.runner import BatchStateTable, append_batch, read_batches, start

FEED_KEYS = ("mill_id", "feed")
SERIES_KEYS = (*FEED_KEYS, "tag_id")
ARRIVAL_ORDER = ("arrived_at", "reading_id")

TAG_COLUMN_PREFIX = "tag_"

# The highest-precedence reading for each cell of the wide tables, stored to compare with late-arriving readings.
FIELD_CELLS = TableSpec(
    "mill_id bigint, second timestamp, field_name string, reading double, priority bigint, ts timestamp, "
    "reading_id bigint",
    keys=["mill_id", "second", "field_name"],
    precedence=["priority", "ts", "reading_id"],
    time="second",
    period="day",
)
TAG_CELLS = TableSpec(
    "mill_id bigint, feed string, second timestamp, tag_id string, reading double, ts timestamp, reading_id bigint",
    keys=["mill_id", "feed", "second", "tag_id"],
    precedence=["ts", "reading_id"],
    time="second",
    period="day",
)

MERGED_SECONDS = TableSpec(
    f"mill_id bigint, ts timestamp, {columns_ddl(DCS_SIGNALS)}", ["mill_id", "ts"]
)

RAW_SECONDS = TableSpec(
    "mill_id bigint, feed string, ts timestamp, cells map<string, double>",
    ["mill_id", "feed", "ts"],
    split_by="feed",
)

DISTINCT_READINGS = TableSpec(
    "mill_id bigint, feed string, tag_id string, ts timestamp, reading_id bigint, reading double",
    keys=[*SERIES_KEYS, "ts", "reading_id", "reading"],
    period="day",
)

MINUTE_MEANS = TableSpec(
    "mill_id bigint, feed string, tag_id string, minute_start timestamp, n_readings bigint, mean_value double",
    keys=[*SERIES_KEYS, "minute_start"],
    time="minute_start",
)

FINALIZED_MEANS_SCHEMA = MINUTE_MEANS.schema.replace("minute_start", "bucket_start")

FORWARD_FILLED_READINGS = TableSpec(
    "reading_id bigint, mill_id bigint, feed string, tag_id string, ts timestamp, reading double, is_carried boolean",
    keys=["ts", "reading_id"],
    period="day",
)


def start_tag_merge(
    spark: SparkSession,
    source: Source,
    dictionary: Source,
    target: str,
    poll_seconds: float | None = DICTIONARY_POLL_SECONDS,
    max_files: int | None = None,
    feed: str = DICTIONARY_FEED,
) -> StreamingQuery:
    """Maintain the wide table of a feed that has a tag dictionary. A late reading updates the row for its second."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        entries = get_feed_entries(
            read_table(batch.sparkSession, dictionary, "tag_dictionary"), feed
        )
        cells = _upsert_cells(
            classify_readings(batch, entries),
            FIELD_CELLS,
            ["mill_id"],
            target,
            batch_id,
        )
        PointTable(batch.sparkSession, target, MERGED_SECONDS).put(
            pivot_readings(cells)
        )

    readings = stream_table(spark, source, "tag_readings", max_files).where(
        col("feed") == feed
    )
    return start(readings, process_batch, target, poll_seconds)


def start_raw_tag_merge(
    spark: SparkSession,
    source: Source,
    target: str,
    poll_seconds: float | None = RAW_POLL_SECONDS,
    max_files: int | None = None,
    feeds: Sequence[str] = RAW_FEEDS,
) -> StreamingQuery:
    """Maintain a wide table for each feed without a tag dictionary; read one with :func:`read_wide_feed`.

    Each row stores its cells as a map from tag to value, so a new tag needs no schema change, and tags are
    preserved verbatim even when they differ only in case or punctuation.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        cells = _upsert_cells(
            classify_readings(batch), TAG_CELLS, ["mill_id", "feed"], target, batch_id
        )
        readings_by_tag = map_from_entries(collect_list(struct("tag_id", "reading")))
        rows = cells.groupBy("mill_id", "feed", col("second").alias("ts")).agg(
            readings_by_tag.alias("cells")
        )
        PointTable(batch.sparkSession, target, RAW_SECONDS).put(rows)

    readings = stream_table(spark, source, "tag_readings", max_files).where(
        col("feed").isin(*feeds)
    )
    return start(readings, process_batch, target, poll_seconds)


def read_wide_feed(
    spark: SparkSession,
    table: str,
    feed: str,
    tags: Sequence[str] | None = None,
    max_tags: int = MAX_TAGS,
) -> DataFrame:
    """Read a feed's wide table with one column per tag, by default for all tags seen so far.

    A tag's column is null in rows that predate the tag. Columns are named by :func:`tag_column_name`. A feed with more
    than ``max_tags`` tags raises an error unless ``tags`` selects which ones to read.
    """
    rows = PointTable(spark, table, RAW_SECONDS).read(only=[feed])
    if tags is None:
        tags = collect_tags_by_feed(
            rows.select("feed", explode(map_keys("cells")).alias("tag_id")), max_tags
        ).get(feed, [])
    return rows.select(
        "mill_id",
        "ts",
        *[col("cells")[tag].alias(tag_column_name(tag)) for tag in tags],
    )


def tag_column_name(tag: str) -> str:
    """Return the column name for a tag.

    Special characters are percent-encoded, as are lowercase letters because Spark column names are case-insensitive.
    """
    return TAG_COLUMN_PREFIX + re.sub(
        r"[^A-Z0-9_:-]", lambda match: "%" + match[0].encode().hex("%").upper(), tag
    )


def column_tag(column: str) -> str:
    """Decode a wide table's column name back to its tag."""
    return unquote(column.removeprefix(TAG_COLUMN_PREFIX))


def start_minute_means(
    spark: SparkSession,
    source: Source,
    target: str,
    poll_seconds: float | None = 10,
    max_files: int | None = None,
) -> StreamingQuery:
    """Maintain the 60-second mean of every raw tag, recomputing only the minutes that receive new readings."""

    def process_batch(batch: DataFrame, _: int) -> None:
        readings_table = PointTable(
            batch.sparkSession, f"{target}/readings", DISTINCT_READINGS
        )
        with bounded_tasks(batch.sparkSession, batch.count()):
            readings_table.upsert(filter_valid_readings(batch))
            means = _aggregate_tag_means(
                readings_table.read_touched(SERIES_KEYS, MINUTE), MINUTE, "minute_start"
            )
            PointTable(batch.sparkSession, target, MINUTE_MEANS).put(means)

    return start(
        stream_table(spark, source, "tag_readings", max_files),
        process_batch,
        target,
        poll_seconds,
    )


def start_settled_means(
    spark: SparkSession,
    source: Source,
    target: str,
    seconds: int = MINUTE,
    max_delay: int = 2 * DAY,
    max_lead: int = HOUR,
    poll_seconds: float | None = 10,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append each tag's finalized bucket means to plain Parquet in ``<target>/means``, exactly once per bucket.

    This is for consumers that cannot handle updates. Watermarks are tracked per mill and feed, so a lagging mill loses
    no data: a bucket is finalized once its mill and feed have sent a reading ``max_delay`` seconds past its end.
    Readings for a finalized bucket are quarantined as ``too_late``. Those timestamped more than ``max_lead`` seconds
    after their arrival are quarantined as ``future_dated``, so that clock skew cannot advance the watermark.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        event_second = unix_seconds("ts")
        readings_table = PointTable(session, f"{target}/readings", DISTINCT_READINGS)
        watermark_state = BatchStateTable(session, target, batch_id)
        watermarks = broadcast_if_small(
            watermark_state.load("mill_id bigint, feed string, settled bigint")
        )
        timing_reason = when(
            event_second > unix_seconds("arrived_at") + max_lead, "future_dated"
        )
        reason = coalesce(
            "reason", timing_reason.when(event_second <= col("settled"), "too_late")
        )
        readings = (
            classify_readings(batch)
            .join(watermarks, list(FEED_KEYS), "left")
            .withColumn("reason", reason)
        )
        with cached(readings) as classified, bounded_tasks(session, classified.count()):
            accepted = readings_table.upsert(quarantine_readings(classified, target))

        new_watermark = (
            unix_seconds(
                bucket_start(
                    timestamp_seconds(F.max(event_second) - max_delay), seconds
                )
            )
            - 1
        )
        batch_bounds = accepted.groupBy(*FEED_KEYS).agg(
            new_watermark.alias("until"), (F.min(event_second) - 1).alias("after")
        )
        ranges = batch_bounds.join(watermarks, list(FEED_KEYS), "left").withColumn(
            "after", coalesce("settled", "after")
        )
        finalized_ranges, bounds = measured(
            ranges.where("until > after"), first=F.min("after"), last=F.max("until")
        )
        if bounds["first"] is not None:
            period = Period(
                *[
                    datetime.fromtimestamp(bounds[name] + 1, UTC)
                    for name in ("first", "last")
                ],
                "start",
            )
            means = _aggregate_tag_means(
                filter_by_time_ranges(
                    readings_table.read(period), finalized_ranges, FEED_KEYS
                ),
                seconds,
                "bucket_start",
            )
            append_batch(means, f"{target}/means", target, batch_id)
        all_watermarks = union_series(
            watermarks, batch_bounds.select(*FEED_KEYS, col("until").alias("settled"))
        )
        watermark_state.save(
            all_watermarks.groupBy(*FEED_KEYS).agg(F.max("settled").alias("settled"))
        )

    return start(
        stream_table(spark, source, "tag_readings", max_files),
        process_batch,
        target,
        poll_seconds,
    )


def read_finalized_means(spark: SparkSession, target: str) -> DataFrame:
    """Read all means finalized so far."""
    return read_batches(spark, f"{target}/means", FINALIZED_MEANS_SCHEMA)


def _aggregate_tag_means(
    readings: DataFrame, seconds: int, bucket_column: str
) -> DataFrame:
    buckets = readings.groupBy(
        *SERIES_KEYS, bucket_start("ts", seconds).alias(bucket_column)
    )
    return buckets.agg(
        count("*").alias("n_readings"),
        round_float_noise(avg("reading")).alias("mean_value"),
    )


def start_carry_last_good(
    spark: SparkSession,
    source: Source,
    target: str,
    poll_seconds: float | None = 10,
    max_files: int | None = None,
) -> StreamingQuery:
    """Store the readings, forward-filling invalid values within each series. Input files must be in arrival order."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        readings = batch.where(isnotnull("ts") & isnotnull("tag_id"))
        readings = readings.select(
            *SERIES_KEYS, *ARRIVAL_ORDER, "ts", parse_number("tag_value").alias("own")
        )
        last_valid_state = BatchStateTable(batch.sparkSession, target, batch_id)
        # Readings loaded from state have a null ts, which excludes them from the output.
        combined = union_series(
            readings, last_valid_state.load(readings.drop("ts").schema)
        )
        with bounded_tasks(batch.sparkSession, batch.count()):
            # The aggregates below need this sort order, and sorted rows compress far better in the window's shuffle.
            combined = with_range_partitions(
                combined, SERIES_KEYS, ARRIVAL_ORDER
            ).sortWithinPartitions(*SERIES_KEYS, BLOCK, *ARRIVAL_ORDER)
            filled = with_running_columns(
                combined,
                SERIES_KEYS,
                ARRIVAL_ORDER,
                {"reading": last_non_null("own")},
                col(BLOCK),
            )
            filled = filled.where(isnotnull("ts") & isnotnull("reading")).withColumn(
                "is_carried", isnull("own")
            )
            # Duplicates share a block and get the same value, so deduplicating here needs no shuffle.
            PointTable(batch.sparkSession, target, FORWARD_FILLED_READINGS).put(
                filled.drop("own").distinct()
            )
            last_valid_state.save(
                get_latest_rows(
                    combined.where(isnotnull("own")).drop("ts", BLOCK),
                    SERIES_KEYS,
                    ARRIVAL_ORDER,
                )
            )

    return start(
        stream_table(spark, source, "tag_readings", max_files),
        process_batch,
        target,
        poll_seconds,
    )


def _upsert_cells(
    batch: DataFrame, spec: TableSpec, feed: Sequence[str], target: str, batch_id: int
) -> DataFrame:
    """Quarantine a classified batch's rejects and upsert its cells in one scan; return all cells of affected seconds.

    Each feed's latest second may be incomplete, so it is buffered in state until a later second arrives.
    """
    pending_state = BatchStateTable(batch.sparkSession, target, batch_id)
    table = PointTable(batch.sparkSession, f"{target}/cells", spec)
    with cached(batch) as classified:
        readings = quarantine_readings(classified, target).select(
            *spec.keys, "reading", *spec.precedence
        )
        pending = pending_state.load(readings.schema)
        active_pending = pending.join(
            readings.select(*feed).distinct(), list(feed), "left_semi"
        )
        upserted = table.upsert(readings.unionByName(active_pending))
    latest_seconds = get_latest_timestamps(upserted, feed, "second")
    idle_pending = pending.join(latest_seconds, list(feed), "left_anti")
    pending_state.save(
        upserted.join(latest_seconds, latest_seconds.columns, "left_semi").unionByName(
            idle_pending
        )
    )
    return table.read_touched(feed, SECOND).join(
        latest_seconds, latest_seconds.columns, "left_anti"
    )


def tag_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available readings and return the dictionary feed's wide table."""
    source = table_path(data_dir, "tag_readings")
    target = new_scratch_path(spark, "merged-tags")
    start_tag_merge(
        spark, source, table_path(data_dir, "tag_dictionary"), target, poll_seconds=None
    ).awaitTermination()
    return PointTable(spark, target, MERGED_SECONDS).read()


def raw_tag_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available readings and return the non-null cells of the raw feeds' wide tables."""
    target = new_scratch_path(spark, "raw-tags")
    start_raw_tag_merge(
        spark, table_path(data_dir, "tag_readings"), target, poll_seconds=None
    ).awaitTermination()
    rows = PointTable(spark, target, RAW_SECONDS).read()
    return rows.select(*RAW_SECONDS.keys, explode("cells").alias("tag_id", "reading"))


def tag_minute_means_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available readings and return the minute means of every tag."""
    target = new_scratch_path(spark, "minute-means")
    start_minute_means(
        spark, table_path(data_dir, "tag_readings"), target, poll_seconds=None
    ).awaitTermination()
    return PointTable(spark, target, MINUTE_MEANS).read()


def settled_minute_means_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available readings and return the finalized minute means."""
    target = new_scratch_path(spark, "settled-means")
    start_settled_means(
        spark, table_path(data_dir, "tag_readings"), target, poll_seconds=None
    ).awaitTermination()
    return read_finalized_means(spark, target)


def carry_last_good_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available readings and return them with invalid values forward-filled and flagged."""
    target = new_scratch_path(spark, "carried-readings")
    start_carry_last_good(
        spark, table_path(data_dir, "tag_readings"), target, poll_seconds=None
    ).awaitTermination()
    return PointTable(spark, target, FORWARD_FILLED_READINGS).read()
