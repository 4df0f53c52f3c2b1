"""Backfill each feed's backlog of tag readings in rounds of bounded length, for example after an outage.

Each mill and feed has a *watermark*, its last merged second. A run plans the next
:mod:`rounds <millrace.operators.rounds>` from an index of the seconds after the watermarks, then reads and merges only
those time ranges, processing all rounds in parallel. Rows are committed to the feed's
:mod:`wide table <millrace.sinks.wide_table>` in the same atomic rename as the log and the new watermarks, so a run can
be interrupted at any point. Stored rows are immutable: late readings for an already merged second are ignored.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    size,
    struct,
    timestamp_seconds,
)

from millrace.functions.times import TimestampLike, Period
from millrace.operators.latest import get_latest_rows
from millrace.operators.ranges import filter_by_time_ranges
from millrace.operators.rounds import (
    SERIES_KEYS,
    RangeConfig,
    build_bitmap_index,
    plan_rounds,
    with_round_columns,
)
from millrace.operators.series import union_series
from millrace.plans.tag_merge import (
    DICTIONARY_FEED,
    DICTIONARY_POLL_SECONDS,
    RAW_FEEDS,
    RAW_POLL_SECONDS,
    filter_after_watermarks,
    get_feed_entries,
    load_standard_inputs,
    filter_valid_readings,
)
from millrace.plans.wide_feeds import collect_tags_by_feed
from millrace.schemas import DCS_SIGNALS
from millrace.session import cached, materialize, new_scratch_path
from millrace.sinks.wide_table import ROW_KEYS, WideTable
from millrace.sources.tables import Source, read_table

FEEDS = (DICTIONARY_FEED, *RAW_FEEDS)

DICTIONARY_PACE = RangeConfig(1_800, DICTIONARY_POLL_SECONDS)
RAW_PACE = RangeConfig(300, RAW_POLL_SECONDS)

LOG_SCHEMA = (
    "mill_id bigint, feed string, round_no bigint, range_start timestamp, range_end timestamp, new_mark timestamp, "
    "n_rows bigint, n_cells bigint"
)
MARK_SCHEMA = "mill_id bigint, feed string, round_no bigint, ts timestamp"


def catch_up_feeds(
    spark: SparkSession,
    source: Source,
    dictionary: Source,
    target: str,
    range_seconds: int | None = None,
    rounds: int | None = None,
    feeds: Sequence[str] = FEEDS,
    start: TimestampLike | None = None,
) -> DataFrame:
    """Merge up to ``rounds`` more rounds per mill and feed (all by default) and return the full log.

    ``range_seconds`` overrides each feed's default initial range length. For readings at or before a watermark, only
    the mill and feed are read, to detect new mills with an older backlog. Readings before ``start`` are not read.
    """
    if (range_seconds is not None and range_seconds < 1) or (
        rounds is not None and rounds < 0
    ):
        raise ValueError(
            "a range must span a second at least, and the number of rounds cannot be negative"
        )
    range_configs = {feed: _resolve_pace(feed, range_seconds) for feed in feeds}
    tables = {feed: WideTable.of_feed(spark, target, feed) for feed in feeds}
    watermarks = union_series(
        *[
            table.read_beside("marks", MARK_SCHEMA, last_only=True)
            for table in tables.values()
        ]
    )
    readings = read_table(spark, source, "tag_readings").where(
        col("feed").isin(*feeds) & Period(start).holds("ts")
    )
    prepare_readings = partial(
        _prepare_readings_for_merge,
        dictionary=read_table(spark, dictionary, "tag_dictionary"),
    )

    is_resumed = any(table.last_load for table in tables.values())
    backlog = prepare_readings(
        filter_after_watermarks(readings, watermarks, SERIES_KEYS)
        if is_resumed
        else readings
    )
    plan = materialize(
        plan_rounds(build_bitmap_index(backlog), watermarks, range_configs, rounds)
    )
    ranges_df = plan.groupBy(*SERIES_KEYS).agg(
        F.min("range_start").alias("after"), F.max("new_mark").alias("until")
    )
    with cached(
        prepare_readings(filter_by_time_ranges(readings, ranges_df, SERIES_KEYS))
    ) as batch_df:
        for feed, tags in collect_tags_by_feed(batch_df).items():
            in_feed = col("feed") == feed
            build_metadata = partial(
                _build_log_and_watermarks,
                plan=plan.where(in_feed),
                marks=watermarks.where(in_feed),
                pace=range_configs[feed],
            )
            tables[feed].append(
                batch_df.where(in_feed),
                DCS_SIGNALS if feed == DICTIONARY_FEED else tags,
                beside=build_metadata,
            )
    return read_catch_up_log(spark, target, feeds)


def read_catch_up_log(
    spark: SparkSession, target: str, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Return each completed round's time range (start exclusive), new watermark, and written row and cell counts."""
    return union_series(
        *[
            WideTable.of_feed(spark, target, feed).read_beside("log", LOG_SCHEMA)
            for feed in feeds
        ]
    )


def _resolve_pace(feed: str, range_seconds: int | None) -> RangeConfig:
    default_config = DICTIONARY_PACE if feed == DICTIONARY_FEED else RAW_PACE
    return RangeConfig(range_seconds or default_config.length, default_config.step)


def _prepare_readings_for_merge(
    readings: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return valid readings in the wide table's input schema. The dictionary feed uses field names as ``tag_id``."""
    entries_df = get_feed_entries(dictionary, DICTIONARY_FEED).withColumn(
        "feed", lit(DICTIONARY_FEED)
    )
    joined_df = readings.join(entries_df, ["feed", "tag_id"], "left")
    valid_df = filter_valid_readings(
        joined_df.where((col("feed") != DICTIONARY_FEED) | isnotnull("field_name"))
    )
    tag = coalesce("field_name", "tag_id")
    rank = struct("priority", "ts", "reading_id")
    return valid_df.select(
        *SERIES_KEYS, "ts", "second", tag.alias("tag_id"), "reading", rank.alias("rank")
    )


def _build_log_and_watermarks(
    rows: DataFrame, plan: DataFrame, marks: DataFrame, pace: RangeConfig
) -> Mapping[str, DataFrame]:
    """Build the log of one feed's new rounds, with counts from the written rows, and its full set of watermarks."""
    cell_count = size(array_compact(array(*rows.drop(*ROW_KEYS).columns)))
    ts_columns = [
        timestamp_seconds(name).alias(name)
        for name in ("range_start", "range_end", "new_mark")
    ]
    by_round = with_round_columns(
        rows.select(*ROW_KEYS, cell_count.alias("cells")), plan, pace
    ).groupBy(*SERIES_KEYS, "round_no", *ts_columns)
    new_watermarks = plan.select(
        *SERIES_KEYS, "round_no", timestamp_seconds("new_mark").alias("ts")
    )
    return {
        "log": by_round.agg(
            count("*").alias("n_rows"), F.sum("cells").alias("n_cells")
        ),
        "marks": get_latest_rows(
            union_series(marks, new_watermarks), SERIES_KEYS, ["round_no"]
        ),
    }


def tag_merge_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full backlog of all feeds and return the log of rounds."""
    return catch_up_feeds(
        spark,
        *load_standard_inputs(spark, data_dir),
        new_scratch_path(spark, "caught-up"),
    )
