"""Merge streaming tag feeds into plain Parquet tables whose schema evolves to add a column for each new tag.

    <target>/feed=<name>/    the wide tables of :mod:`millrace.plans.wide_feeds`, with one load per micro-batch
    <target>/kept_apart/     quarantined readings that arrived behind the watermark or are future-dated

The tables are append-only, so each second is buffered until the watermark reaches it. Watermarks are tracked per mill
and feed, so a lagging mill loses no data. Only the latest reading of each pending cell is kept in state between batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import HOUR, SECOND
from millrace.operators.series import union_series
from millrace.plans.tag_merge import filter_valid_readings
from millrace.plans.wide_feeds import (
    MAX_TAGS,
    collect_tags_by_feed,
    get_wide_load_versions,
    get_wide_tables,
)
from millrace.session import broadcast_if_small, materialize, measured, new_scratch_path
from millrace.sinks.folders import HadoopPath
from millrace.sinks.wide_table import WideTable
from millrace.sources.tables import Source, stream_table, table_path
from millrace.streaming.runner import (
    BatchStateTable,
    append_batch,
    checkpoint_path,
    read_batches,
    start,
)

REJECTED_READINGS_SCHEMA = "reading_id bigint, mill_id bigint, feed string, ts timestamp, tag_id string, reading double, reason string"

_FEED_KEYS = ["mill_id", "feed"]
_CELL_KEYS = [*_FEED_KEYS, "second", "tag_id"]
_PENDING_CELLS_SCHEMA = (
    "mill_id bigint, feed string, second timestamp, tag_id string, reading double, "
    "rank struct<ts: timestamp, reading_id: bigint>"
)
_CELLS_SCHEMA = (
    "mill_id bigint, feed string, ts timestamp, tag_id string, reading double"
)


def start_wide_feeds(
    spark: SparkSession,
    source: Source,
    target: str,
    hold_seconds: int = SECOND,
    allowed_lead: int = HOUR,
    poll_seconds: float | None = 10,
    max_files: int | None = None,
    max_tags: int = MAX_TAGS,
) -> StreamingQuery:
    """Append each second to its feed's wide table once that mill and feed have a reading ``hold_seconds`` later.

    Readings that arrive after that are quarantined as ``late``. Those timestamped more than ``allowed_lead`` seconds
    after their arrival are quarantined as ``future``, because one skewed clock would otherwise advance the watermark
    and make all subsequent readings late. Readings without a timestamp, tag or numeric value are skipped.
    ``hold_seconds`` cannot be changed once rows have been written.
    """
    if hold_seconds < SECOND:
        raise ValueError(
            f"the newest second is incomplete, so the hold must be 1 at least, not {hold_seconds}"
        )
    if latest_load := get_wide_load_versions(spark, target).latest():
        if not HadoopPath(spark, checkpoint_path(target)).exists():
            raise FileExistsError(
                f"{target} holds wide tables but no checkpoint; their seconds would be stored twice"
            )
        if latest_load.manifest.get("hold_seconds", hold_seconds) != hold_seconds:
            raise ValueError(
                f"{target} was written with a hold of {latest_load.manifest['hold_seconds']} seconds"
            )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_future = (
            unix_micros("ts") - unix_micros("arrived_at") > allowed_lead * 1_000_000
        )
        readings = filter_valid_readings(batch).select(
            *_CELL_KEYS, "reading", "ts", "reading_id", is_future.alias("is_future")
        )
        readings, metrics = measured(
            readings.fillna({"is_future": False}), n_rows=count("*")
        )
        if metrics["n_rows"]:
            _store_batch(readings, batch_id, target, hold_seconds, max_tags)

    return start(
        stream_table(spark, source, "tag_readings", max_files),
        process_batch,
        target,
        poll_seconds,
    )


def read_rejected_readings(spark: SparkSession, target: str) -> DataFrame:
    """Read the readings quarantined by the stream, each with its ``reason``."""
    return read_batches(spark, f"{target}/kept_apart", REJECTED_READINGS_SCHEMA)


def read_wide_cells(spark: SparkSession, target: str) -> DataFrame:
    """Unpivot the wide tables of all feeds into one row per non-null cell."""
    feed_dfs = [spark.createDataFrame([], _CELLS_SCHEMA)]
    for feed, table in get_wide_tables(spark, target).items():
        cells = [
            struct(lit(tag).alias("tag_id"), col(name).alias("reading"))
            for tag, name, _ in table.columns
        ]
        if cells:
            feed_dfs.append(
                table.read().select(
                    "mill_id", lit(feed).alias("feed"), "ts", inline(array(*cells))
                )
            )
    return union_series(*feed_dfs).where(isnotnull("reading"))


def _store_batch(
    readings: DataFrame, batch_id: int, target: str, hold_seconds: int, max_tags: int
) -> None:
    pending_state = BatchStateTable(readings.sparkSession, target, batch_id)
    is_finalized = unix_seconds("second") <= col("due")

    def with_watermark(df: DataFrame, observed: DataFrame) -> DataFrame:
        watermarks = observed.groupBy(*_FEED_KEYS).agg(
            (unix_seconds(F.max("second")) - hold_seconds).alias("due")
        )
        return df.join(broadcast_if_small(watermarks), _FEED_KEYS, "left")

    # A feed's latest second is always pending, so its previous watermark can be derived from the pending cells.
    pending = pending_state.load(_PENDING_CELLS_SCHEMA)
    classified = with_watermark(readings, pending).withColumn(
        "reason", when(col("is_future"), "future").when(is_finalized, "late")
    )
    rejected = classified.where(isnotnull("reason")).select(
        "reading_id", *_FEED_KEYS, "ts", "tag_id", "reading", "reason"
    )
    append_batch(rejected.hint("rebalance"), f"{target}/kept_apart", target, batch_id)

    accepted = classified.where(isnull("reason")).select(
        *_CELL_KEYS, "reading", struct("ts", "reading_id").alias("rank")
    )
    cells = with_watermark(
        union_series(pending, accepted), union_series(pending, accepted)
    )
    _append_load(cells.where(is_finalized), batch_id, target, hold_seconds, max_tags)
    latest_reading_aggs = max_by("reading", "rank").alias("reading"), F.max(
        "rank"
    ).alias("rank")
    pending_state.save(
        cells.where(~is_finalized).groupBy(*_CELL_KEYS).agg(*latest_reading_aggs)
    )


def _append_load(
    finalized_cells: DataFrame,
    batch_id: int,
    target: str,
    hold_seconds: int,
    max_tags: int,
) -> None:
    """Append cells idempotently: a replayed micro-batch reuses its load number and skips feeds already written."""
    spark = finalized_cells.sparkSession
    tags_by_feed = collect_tags_by_feed(finalized_cells, max_tags)
    load_versions = get_wide_load_versions(spark, target)
    load = load_versions.latest()
    if tags_by_feed and not (load and load.manifest.get("batch_id") == batch_id):
        feeds = sorted({*tags_by_feed, *(load.manifest["feeds"] if load else ())})
        manifest = {
            "period": None,
            "feeds": feeds,
            "batch_id": batch_id,
            "hold_seconds": hold_seconds,
        }
        load = load_versions.publish(lambda _: None, based_on=load, **manifest)
    for feed, tags in tags_by_feed.items():
        table = WideTable.of_feed(spark, target, feed)
        if table.last_load < load.number:
            table.append(finalized_cells.where(col("feed") == feed), tags, load.number)


def wide_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available readings into wide tables and return their non-null cells, unpivoted."""
    target = new_scratch_path(spark, "live-wide-feeds")
    start_wide_feeds(
        spark, table_path(data_dir, "tag_readings"), target, poll_seconds=None
    ).awaitTermination()
    return read_wide_cells(spark, target)
