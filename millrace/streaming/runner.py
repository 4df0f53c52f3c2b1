"""Shared helpers for starting streaming queries and persisting state across micro-batches.

Sensor data can arrive days late and must still be included, so no watermark could close a window and Spark's state
store would grow without bound. Most jobs therefore upsert each micro-batch into tables. These writes are idempotent:
a micro-batch replayed after a failure writes the same rows again.
"""

from collections.abc import Callable, Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from millrace.sinks.folders import HadoopPath, Version, Versions, write_once


def checkpoint_path(target: str) -> str:
    return f"{target.rstrip('/')}/checkpoint"


def get_stream_id(spark: SparkSession, target: str) -> str:
    """Return the streaming query ID, which is stable across restarts unless the checkpoint is deleted."""
    return HadoopPath(spark, f"{checkpoint_path(target)}/metadata").read_json()["id"]


def configure_stream_writer(
    writer: DataStreamWriter, target: str, poll_seconds: float | None
) -> DataStreamWriter:
    """Set the checkpoint location and trigger interval. If ``poll_seconds`` is None, process available data and stop."""
    writer = writer.option("checkpointLocation", checkpoint_path(target))
    if poll_seconds is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{poll_seconds} seconds")


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    target: str,
    poll_seconds: float | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch, batch_id)`` per micro-batch. See :func:`configure_stream_writer`."""
    return configure_stream_writer(
        stream.writeStream.foreachBatch(process_batch), target, poll_seconds
    ).start()


def append_batch(df: DataFrame, table_dir: str, target: str, batch_id: int) -> None:
    """Write the ``stream=<id>/batch=<n>`` directory of an append-only table. Replaying a micro-batch is a no-op."""
    write_once(
        df,
        f"{table_dir}/stream={get_stream_id(df.sparkSession, target)}/batch={batch_id}",
    )


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """Return all rows written to a table by :func:`append_batch`."""
    return spark.read.schema(schema).parquet(
        *[table_dir] * HadoopPath(spark, table_dir).exists(), recursiveFileLookup=True
    )


class BatchStateTable:
    """A table of state persisted between micro-batches, such as the last valid value of each series.

    Unlike a stateful operator, which sends all rows for a key to one task, it can be combined with the batch using any
    distributed operator. It is stored in the checkpoint directory because batch IDs are scoped to a checkpoint.
    """

    def __init__(self, spark: SparkSession, target: str, batch_id: int):
        self._snapshots = Versions(spark, f"{checkpoint_path(target)}/carry-over")
        self._batch_id = batch_id

    def load(self, schema: StructType | str) -> DataFrame:
        """Return the state saved by the previous micro-batch, ignoring failed attempts at the current one."""
        reader = self._snapshots.spark.read.schema(schema)
        previous = next(self._earlier(), None)
        return reader.parquet(previous.path) if previous else reader.parquet().limit(0)

    def save(self, state: DataFrame) -> None:
        self._snapshots.publish(
            state.hint("rebalance").write.parquet, batch_id=self._batch_id
        )
        # Keep the previous snapshot in case this micro-batch is replayed, and expire the one before it.
        self._snapshots.retire(list(islice(self._earlier(), 1, 2)))

    def _earlier(self) -> Iterator[Version]:
        return (
            version
            for version in self._snapshots.newest_first()
            if version.manifest["batch_id"] < self._batch_id
        )
