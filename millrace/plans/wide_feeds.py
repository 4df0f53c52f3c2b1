"""Store raw tag feeds as wide tables with schema evolution: each new tag adds a physical column.

Each feed has a :mod:`wide table <millrace.sinks.wide_table>` in ``<target>/feed=<name>``. A cell holds the latest
reading in its second, with ties broken by the latest write. ``<target>/_loads`` is the load log shared by all feeds.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct

from millrace.functions.times import TimestampLike, Period, as_utc
from millrace.operators.series import union_series
from millrace.plans.tag_merge import filter_valid_readings
from millrace.session import broadcast_if_small, cached, new_scratch_path
from millrace.sinks.folders import Versions
from millrace.sinks.wide_table import WideTable
from millrace.sources.tables import Source, read_table, table_path

# Tags become schema fields, which must fit in driver memory. Exceeding this suggests a feed embeds data in tag names.
MAX_TAGS = 50_000

_GROWTH_SCHEMA = "feed string, tag_id string, added_in_load int, n_filled bigint, n_null bigint, mean_value double"


class TooManyTagsError(ValueError):
    """Raised before anything is written when a load has too many distinct tags to store as columns."""


def collect_tags_by_feed(
    readings: DataFrame, max_tags: int = MAX_TAGS
) -> dict[str, list[str]]:
    """Collect the sorted distinct tags of each feed present in the readings."""
    feed_tag_pairs = (
        readings.select("feed", "tag_id").distinct().limit(max_tags + 1).collect()
    )
    if len(feed_tag_pairs) > max_tags:
        raise TooManyTagsError(f"the readings have more than {max_tags} different tags")
    tags_by_feed = defaultdict(list)
    for feed, tag in sorted(feed_tag_pairs):
        tags_by_feed[feed].append(tag)
    return dict(tags_by_feed)


def load_wide_period(
    spark: SparkSession,
    source: Source,
    target: str,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    max_tags: int = MAX_TAGS,
) -> None:
    """Append the seconds in ``[start, end)`` to each feed's wide table as the next load.

    The tables are append-only and seconds already stored are skipped, so periods may overlap. Retrying an interrupted
    load completes it under its original load number. A rerun that adds no rows does not allocate a load number.
    """
    period = Period(start, end, closed="start").whole_seconds()
    load_log = get_wide_load_versions(spark, target)
    bounds = [
        bound and as_utc(bound).isoformat() for bound in (period.start, period.end)
    ]
    previous_load = load_log.latest()
    tables = get_wide_tables(spark, target)

    readings = filter_valid_readings(
        read_table(spark, source, "tag_readings").where(period.holds("ts"))
    )
    rank = struct("ts", "reading_id").alias("rank")
    readings = readings.select("feed", "mill_id", "second", "tag_id", "reading", rank)
    if tables:
        existing_keys = union_series(
            *[
                table.read([]).withColumn("feed", lit(feed))
                for feed, table in tables.items()
            ]
        )
        existing_keys = existing_keys.where(period.holds("ts")).withColumnRenamed(
            "ts", "second"
        )
        readings = readings.join(
            broadcast_if_small(existing_keys), existing_keys.columns, "left_anti"
        )
    with cached(readings) as new_readings:
        tags_by_feed = collect_tags_by_feed(new_readings, max_tags)
        if not tags_by_feed and any(
            load.manifest["period"] == bounds for load in load_log.newest_first()
        ):
            return
        is_retry = (
            previous_load
            and previous_load.manifest["period"] == bounds
            and tags_by_feed.keys() <= tables.keys()
        )
        if is_retry and all(
            tables[feed].last_load < previous_load.number for feed in tags_by_feed
        ):
            load = previous_load
        else:
            load = load_log.publish(
                lambda _: None,
                based_on=previous_load,
                period=bounds,
                feeds=sorted({*tables, *tags_by_feed}),
            )
        for feed, tags in tags_by_feed.items():
            WideTable.of_feed(spark, target, feed).append(
                new_readings.where(col("feed") == feed), tags, load.number
            )


def read_wide_table(
    spark: SparkSession, target: str, feed: str, tags: Sequence[str] | None = None
) -> DataFrame:
    """Read a feed's wide table, selecting the given tags (all by default). Each column's comment holds its tag."""
    return WideTable.of_feed(spark, target, feed).read(tags)


def report_wide_columns(spark: SparkSession, target: str) -> DataFrame:
    """Report, per feed and tag, the load that added the column, its non-null and null counts, and its mean."""
    reports = [spark.createDataFrame([], _GROWTH_SCHEMA)]
    for feed, table in get_wide_tables(spark, target).items():
        column_stats = [
            struct(
                lit(tag).alias("tag_id"),
                lit(added_in_load).alias("added_in_load"),
                count(column_name).alias("n_filled"),
                (count("*") - count(column_name)).alias("n_null"),
                avg(column_name).alias("mean_value"),
            )
            for tag, column_name, added_in_load in table.columns
        ]
        if column_stats:
            summary = table.read().agg(array(*column_stats).alias("facts"))
            reports.append(summary.select(lit(feed).alias("feed"), inline("facts")))
    return union_series(*reports)


def get_wide_load_versions(spark: SparkSession, target: str) -> Versions:
    return Versions(spark, f"{target.rstrip('/')}/_loads")


def get_wide_tables(spark: SparkSession, target: str) -> dict[str, WideTable]:
    latest_load = get_wide_load_versions(spark, target).latest()
    return {
        feed: WideTable.of_feed(spark, target, feed)
        for feed in (latest_load.manifest["feeds"] if latest_load else ())
    }


def wide_table_growth(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[str] = ("2024-03-11", "2024-03-18"),
) -> DataFrame:
    """Load all readings in periods split at ``cutoffs``, and report when each column was added and its statistics."""
    target = new_scratch_path(spark, "wide-feeds")
    for start, end in pairwise([None, *cutoffs, None]):
        load_wide_period(
            spark, table_path(data_dir, "tag_readings"), target, start, end
        )
    return report_wide_columns(spark, target)
