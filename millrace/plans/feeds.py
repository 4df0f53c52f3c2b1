"""Health reports on the raw tag feeds: high-water marks, gaps, late readings, and unknown or colliding tags.

Readings with the same ``reading_id`` are duplicates and are counted once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    isnotnull,
    lit,
    position,
    row_number,
    substr,
    translate,
    unix_seconds,
    when,
)

from millrace.functions.numbers import ColumnOrName, floor_div
from millrace.functions.times import (
    SECOND,
    TimestampLike,
    Period,
    time_bucket_index,
    bucket_start,
)
from millrace.operators.running import (
    BLOCK_ROWS,
    last_non_null,
    with_row_numbers,
    running_max,
    with_running_columns,
)
from millrace.operators.series import union_series
from millrace.plans.tag_merge import (
    DICTIONARY_FEED,
    get_feed_entries,
    load_standard_inputs,
)
from millrace.session import broadcast_if_small, materialize
from millrace.sources.tables import load_table

FEED_KEYS = ("mill_id", "feed")

# Seconds of data covered by one poll of a feed; a longer gap results in an empty poll.
POLLING_RANGES = {"ONP": 1_800}
DEFAULT_POLLING_RANGE = 300

# Characters in raw tags that are not allowed in column names.
TAG_PUNCTUATION = ":_."


def scan_readings(
    readings: DataFrame, after: TimestampLike, until: TimestampLike
) -> DataFrame:
    """Return the readings in ``(after, until]``, with a 1-based ``scan_no`` per feed in timestamp order."""
    rows = (
        readings.where(Period(after, until, closed="end").holds("ts"))
        .drop("arrived_at")
        .distinct()
    )
    return with_row_numbers(rows, FEED_KEYS, ["ts", "reading_id"]).select(
        *rows.columns, (col("row_no") + 1).alias("scan_no")
    )


def high_water_marks(readings: DataFrame) -> DataFrame:
    """Return each feed's earliest and latest second, and its ``resume_mark``.

    ``resume_mark`` is the penultimate second with data, which is as far as a merge may advance.
    """
    seconds_df = _with_second_bucket(readings).select(*FEED_KEYS, "second").distinct()
    # Spark pushes the rank limit down to each task, so the window receives only two rows per feed and task.
    recency_rank = row_number().over(
        Window.partitionBy(*FEED_KEYS).orderBy(desc("second"))
    )
    resume_marks_df = (
        seconds_df.withColumn("recency", recency_rank)
        .where(col("recency") == 2)
        .withColumnRenamed("second", "mark")
    )
    by_feed = union_series(seconds_df, resume_marks_df).groupBy(*FEED_KEYS)
    return by_feed.agg(
        F.min("second").alias("first_second"),
        F.max("second").alias("newest_second"),
        F.max("mark").alias("resume_mark"),
        _seconds_between(F.min("second"), F.max("second")).alias("span_seconds"),
        count("second").alias("n_seconds"),
    )


def find_gaps(
    readings: DataFrame,
    polling_ranges: Mapping[str, int] = POLLING_RANGES,
    default_range: int = DEFAULT_POLLING_RANGE,
) -> DataFrame:
    """Find gaps between consecutive readings that exceed the feed's polling range.

    Such a gap cannot fit inside a bucket as wide as the range, so only each bucket's first and last second are needed.
    """
    range_overrides = [
        when(col("feed") == feed, seconds) for feed, seconds in polling_ranges.items()
    ]
    polling_range = coalesce(*range_overrides, lit(default_range))
    buckets = _with_second_bucket(readings).groupBy(
        *FEED_KEYS, time_bucket_index("ts", polling_range).alias("bucket")
    )
    buckets = materialize(
        buckets.agg(
            F.min("second").alias("gap_end"), F.max("second").alias("last_second")
        )
    )
    gap_start_spec = {"gap_start": last_non_null("last_second", inclusive=False)}
    intervals = with_running_columns(
        buckets, FEED_KEYS, ["bucket"], gap_start_spec, floor_div("bucket", BLOCK_ROWS)
    )
    gaps = intervals.select(
        *FEED_KEYS,
        "gap_start",
        "gap_end",
        _seconds_between("gap_start", "gap_end").alias("gap_seconds"),
    )
    return gaps.where(col("gap_seconds") > polling_range)


def find_late_readings(readings: DataFrame) -> DataFrame:
    """Find readings that arrived after their feed's high-water mark (``front_second``) had reached a later second.

    A first pass aggregates by arrival second, so only the few buckets that may contain late readings need sorting.
    """
    bucketed_df = (
        _with_second_bucket(readings)
        .drop("tag_id", "tag_value")
        .withColumn("arrival", time_bucket_index("arrived_at", SECOND))
    )
    arrivals = bucketed_df.groupBy(*FEED_KEYS, "arrival").agg(
        F.min("second").alias("oldest"), F.max("second").alias("newest")
    )
    prior_max_spec = {"reached": running_max("newest", inclusive=False)}
    arrivals = with_running_columns(
        materialize(arrivals),
        FEED_KEYS,
        ["arrival"],
        prior_max_spec,
        floor_div("arrival", BLOCK_ROWS),
    )
    candidate_buckets = arrivals.where(
        col("oldest") < greatest("reached", "newest")
    ).drop("oldest", "newest")

    # Break arrival-time ties by event time, so readings that arrive together do not mark each other as late.
    candidates = bucketed_df.join(
        broadcast_if_small(candidate_buckets), [*FEED_KEYS, "arrival"]
    ).distinct()
    high_water_spec = {"front_second": running_max(greatest("reached", "second"))}
    candidates = with_running_columns(
        candidates, FEED_KEYS, ["arrived_at", "second", "reading_id"], high_water_spec
    )
    lag = _seconds_between("second", "front_second")
    return candidates.where(lag > 0).select(
        "reading_id", *FEED_KEYS, "ts", "front_second", lag.alias("behind_seconds")
    )


def find_unknown_tags(
    readings: DataFrame, dictionary: DataFrame, feed: str = DICTIONARY_FEED
) -> DataFrame:
    """Find the tags in a feed that are missing from its dictionary, including null tags."""
    unmatched_df = readings.where(col("feed") == feed).join(
        get_feed_entries(dictionary, feed), "tag_id", "left_anti"
    )
    return unmatched_df.groupBy("mill_id", "tag_id").agg(
        count_distinct("reading_id").alias("n_readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def derive_tag_names(readings: DataFrame) -> DataFrame:
    """Derive a column name for each raw tag, and count the tags in the feed that map to the same name.

    The name is the part of the tag starting at the feed name, with punctuation removed.
    """
    tags = readings.where(isnotnull("tag_id")).groupBy("feed", "tag_id")
    feed_position = position("feed", "tag_id")
    clean_name = when(
        feed_position > 0,
        translate(substr("tag_id", feed_position), TAG_PUNCTUATION, ""),
    )
    tags = materialize(
        tags.agg(count_distinct("reading_id").alias("n_readings")).withColumn(
            "clean_name", clean_name
        )
    )
    name_counts = tags.groupBy("feed", "clean_name").count()
    return tags.join(name_counts, ["feed", "clean_name"], "left").select(
        "feed",
        "tag_id",
        "clean_name",
        coalesce("count", lit(0)).alias("n_sharing"),
        "n_readings",
    )


def _with_second_bucket(readings: DataFrame) -> DataFrame:
    return readings.where(isnotnull("ts")).withColumn(
        "second", bucket_start("ts", SECOND)
    )


def _seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_seconds(end) - unix_seconds(start)


def tag_range_scan(
    spark: SparkSession,
    data_dir: str,
    after: TimestampLike = "2024-03-11",
    until: TimestampLike = "2024-03-21",
) -> DataFrame:
    """Return each feed's raw readings in ``(after, until]``, numbered in timestamp order."""
    return scan_readings(load_table(spark, data_dir, "tag_readings"), after, until)


def feed_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's time range and high-water mark."""
    return high_water_marks(load_table(spark, data_dir, "tag_readings"))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed gaps that an incremental merge has to skip."""
    return find_gaps(load_table(spark, data_dir, "tag_readings"))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late-arriving readings that a forward-only merge may miss."""
    return find_late_readings(load_table(spark, data_dir, "tag_readings"))


def unknown_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tags that need to be added to the dictionary before merging."""
    return find_unknown_tags(*load_standard_inputs(spark, data_dir))


def tag_name_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the column names derived from the raw tags, and any name collisions."""
    return derive_tag_names(load_table(spark, data_dir, "tag_readings"))
