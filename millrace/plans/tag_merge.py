"""Merge tag-value readings into one wide row per second, mapping tags to columns with the tag dictionary.

When a field has several readings in one second, precedence goes to the tag listed first in the dictionary, then the
latest timestamp, then the latest write. A feed's latest second may still be incomplete, so the live merges exclude it.

The dictionary is joined without a hint: Spark broadcasts it when its file is under the broadcast threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from millrace.functions.numbers import parse_number, truncate_to_long
from millrace.functions.times import (
    SECOND,
    TimestampLike,
    Period,
    bucket_start,
    timestamp_literal,
)
from millrace.operators.columns import evaluate_once, to_wide
from millrace.operators.ranges import filter_by_time_ranges
from millrace.operators.series import MILL_KEYS, union_series
from millrace.plans.dump import downsample, is_running
from millrace.schemas import DCS_SIGNALS, TABLE_SCHEMAS, columns_ddl
from millrace.session import broadcast_if_small, cached, materialize, new_scratch_path
from millrace.sinks.folders import Versions
from millrace.sinks.point_table import PointTable, TableSpec
from millrace.sinks.quarantine import get_quarantine_table
from millrace.sources.tables import Source, load_table, read_table

DICTIONARY_FEED = "ONP"
RAW_FEEDS = ("OMG", "OCC", "LB")

# Polling intervals of the feeds.
DICTIONARY_POLL_SECONDS, RAW_POLL_SECONDS = 3, 10

ARCHIVE = TableSpec(
    f"mill_id bigint, ts timestamp, {columns_ddl(DCS_SIGNALS, 'bigint')}",
    ["mill_id", "ts"],
    period="day",
)

READING_QUARANTINE = TableSpec(
    f"{TABLE_SCHEMAS['tag_readings']}, reason string", keys=["reading_id"], time=None
)

INCREMENT_SCHEMA = (
    f"mill_id bigint, ts timestamp, run_no int, {columns_ddl(DCS_SIGNALS)}"
)


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a timestamp, a tag and a numeric value, adding ``reading`` and ``second`` columns."""
    parsed = evaluate_once(
        readings.where(isnotnull("ts") & isnotnull("tag_id")),
        reading=parse_number("tag_value"),
    )
    return parsed.where(isnotnull("reading")).withColumn(
        "second", bucket_start("ts", SECOND)
    )


def get_feed_entries(dictionary: DataFrame, feed: str) -> DataFrame:
    """Return ``tag_id``, ``field_name`` and ``priority`` for a feed's tags. The first entry has the highest priority."""
    entries = dictionary.where(col("machine") == feed)
    return entries.select(
        col("raw_tag").alias("tag_id"),
        "field_name",
        bitwise_not("entry_id").alias("priority"),
    )


def map_readings_to_fields(
    readings: DataFrame, dictionary: DataFrame, feed: str = DICTIONARY_FEED
) -> DataFrame:
    """Inner-join a feed's valid readings to the dictionary, adding ``field_name`` and ``priority``."""
    return filter_valid_readings(
        readings.where(col("feed") == feed).join(
            get_feed_entries(dictionary, feed), "tag_id"
        )
    )


def merge_readings_by_second(mapped_readings: DataFrame) -> DataFrame:
    """Merge mapped readings into one row per mill and second (``ts``), with a column per signal."""
    top_reading = max_by("reading", struct("priority", "ts", "reading_id"))
    return pivot_readings(
        mapped_readings.groupBy("mill_id", "second", "field_name").agg(
            top_reading.alias("reading")
        )
    )


def pivot_readings(readings: DataFrame) -> DataFrame:
    """Pivot deduplicated readings (one per mill, second and field) into wide rows."""
    return to_wide(readings, ["mill_id", "second"], DCS_SIGNALS).withColumnRenamed(
        "second", "ts"
    )


def get_latest_timestamps(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return the maximum ``time_col`` per key, with a broadcast hint if small, for joining back to ``df``."""
    return broadcast_if_small(df.groupBy(*keys).agg(F.max(time_col).alias(time_col)))


def merge_complete_seconds(mapped_readings: DataFrame) -> DataFrame:
    """Merge readings by second, excluding each mill's latest second."""
    merged = materialize(merge_readings_by_second(mapped_readings))
    return merged.join(
        get_latest_timestamps(merged, ["mill_id"], "ts"), ["mill_id", "ts"], "left_anti"
    )


def classify_readings(
    readings: DataFrame, entries: DataFrame | None = None
) -> DataFrame:
    """Add ``reading``, ``second`` and a rejection ``reason``, which is null for valid rows.

    If dictionary entries are given, their columns are added too, and unknown tags are rejected.
    """
    reason = (
        when(isnull("ts"), "no_time")
        .when(isnull("tag_id"), "no_tag")
        .when(isnull("reading"), "bad_value")
    )
    if entries is not None:
        readings = readings.join(entries, "tag_id", "left")
        reason = reason.when(isnull("field_name"), "unknown_tag")
    parsed = evaluate_once(readings, reading=parse_number("tag_value"))
    return parsed.withColumns({"second": bucket_start("ts", SECOND), "reason": reason})


def quarantine_readings(classified: DataFrame, target: str) -> DataFrame:
    """Upsert readings with a rejection ``reason`` into the target's quarantine table, and return the valid ones."""
    rejected = classified.where(isnotnull("reason"))
    get_quarantine_table(classified.sparkSession, target, READING_QUARANTINE).upsert(
        rejected
    )
    return classified.where(isnull("reason"))


def find_tag_collisions(
    readings: DataFrame, dictionary: DataFrame, feed: str = DICTIONARY_FEED
) -> DataFrame:
    """Find seconds where several tags map to one field, reporting the tag kept and whether the values conflict."""
    tags_per_field = get_feed_entries(dictionary, feed).groupBy("field_name").count()
    multi_tag_entries = dictionary.join(
        tags_per_field.where(col("count") > 1), "field_name", "left_semi"
    )
    per_tag = map_readings_to_fields(readings, multi_tag_entries, feed).groupBy(
        "mill_id", "second", "field_name", "tag_id"
    )
    per_tag = per_tag.agg(
        F.max("priority").alias("priority"),
        max_by("reading", struct("ts", "reading_id")).alias("value"),
    )
    per_field = per_tag.groupBy("mill_id", col("second").alias("ts"), "field_name").agg(
        count("*").cast("int").alias("n_tags"),
        max_by("tag_id", "priority").alias("kept_tag"),
        max_by("value", "priority").alias("kept_value"),
        (F.min("value") != F.max("value")).alias("conflicting"),
    )
    return per_field.where(col("n_tags") > 1)


def merge_increment(
    spark: SparkSession,
    source: Source,
    dictionary: Source,
    target: str,
    arrived_before: TimestampLike | None = None,
    start: TimestampLike | None = None,
    feed: str = DICTIONARY_FEED,
) -> DataFrame:
    """Append the complete seconds after each mill's watermark (its latest stored second), and return the full table.

    The table is append-only, so late readings for a stored second are dropped; ``late_readings`` lists those at risk
    and the streaming merge includes them. Each run commits its rows and watermarks atomically. For readings up to the
    watermark, only the mill and feed are read, to discover new mills. Readings before ``start`` are not read at
    all.
    """
    run_log = Versions(spark, target)
    previous_run = run_log.latest()
    has_arrived = Period(end=arrived_before, closed="start").holds("arrived_at")
    readings = read_table(spark, source, "tag_readings").where(
        has_arrived & Period(start).holds("ts")
    )
    watermarks = [run_log.read_table("marks")] if previous_run else []
    if previous_run:
        readings = filter_after_watermarks(
            readings.where(col("feed") == feed), *watermarks
        )
    merged = merge_complete_seconds(
        map_readings_to_fields(
            readings, read_table(spark, dictionary, "tag_dictionary"), feed
        )
    )
    run_no = previous_run.manifest["run_no"] + 1 if previous_run else 1

    def write_run(folder: str) -> None:
        merged.select(
            "mill_id", "ts", lit(run_no).alias("run_no"), *DCS_SIGNALS
        ).write.parquet(f"{folder}/rows")
        union_series(merged, *watermarks).groupBy("mill_id").agg(
            F.max("ts").alias("ts")
        ).write.parquet(f"{folder}/marks")

    run_log.publish(write_run, based_on=previous_run, run_no=run_no)
    return run_log.read_all("rows", INCREMENT_SCHEMA)


def filter_after_watermarks(
    readings: DataFrame, marks: DataFrame, keys: Sequence[str] = MILL_KEYS
) -> DataFrame:
    """Keep readings after each series' watermark second (``ts``). Series without a watermark are kept in full."""
    ranges = readings.select(*keys).distinct().join(marks, list(keys), "left")
    bounds = {"after": unix_seconds("ts"), "until": lit(None).cast("bigint")}
    return filter_by_time_ranges(readings, ranges.withColumns(bounds), keys)


def backfill_archive(
    spark: SparkSession,
    source: Source,
    dictionary: Source,
    target: str,
    start: TimestampLike,
    end: TimestampLike,
    feed: str = DICTIONARY_FEED,
) -> DataFrame:
    """Merge the seconds in ``(start, end]`` into the integer-valued archive, and return the archive."""
    # Express the period as a range on the raw timestamp so that the predicate is pushed down to the scan.
    lower, upper = (
        timestamp_seconds(unix_seconds(timestamp_literal(bound)) + 1)
        for bound in (start, end)
    )
    in_period = (col("ts") >= lower) & (col("ts") < upper)
    readings = read_table(spark, source, "tag_readings").where(col("feed") == feed)
    entries = get_feed_entries(read_table(spark, dictionary, "tag_dictionary"), feed)
    table = PointTable(spark, target, ARCHIVE)
    with cached(
        classify_readings(readings.where(in_period | isnull("ts")), entries)
    ) as classified:
        merged = merge_readings_by_second(quarantine_readings(classified, target))
        table.put(
            merged.withColumns({name: truncate_to_long(name) for name in DCS_SIGNALS})
        )
    return table.read()


def load_standard_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the tag readings and the tag dictionary from a data directory."""
    return load_table(spark, data_dir, "tag_readings"), load_table(
        spark, data_dir, "tag_dictionary"
    )


def tag_merge_resume(
    spark: SparkSession, data_dir: str, first_run_at: TimestampLike = "2024-03-11"
) -> DataFrame:
    """Return the wide table after two incremental runs: on data that arrived before ``first_run_at``, then on all."""
    inputs = load_standard_inputs(spark, data_dir)
    target = new_scratch_path(spark, "merged-tags")
    merge_increment(spark, *inputs, target, arrived_before=first_run_at)
    return merge_increment(spark, *inputs, target)


def tag_merge_backfill(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2024-03-11",
    end: TimestampLike = "2024-03-21",
) -> DataFrame:
    """Backfill one historical period and return the archive."""
    return backfill_archive(
        spark,
        *load_standard_inputs(spark, data_dir),
        new_scratch_path(spark, "tag-archive"),
        start,
        end,
    )


def tag_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the seconds where several raw tags of the dictionary feed map to the same merged column."""
    return find_tag_collisions(*load_standard_inputs(spark, data_dir))


def tags_to_minute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecasting input from raw readings: merge by second, keep complete running rows, average by minute."""
    return downsample(
        merge_complete_seconds(
            map_readings_to_fields(*load_standard_inputs(spark, data_dir))
        ).where(is_running())
    )
