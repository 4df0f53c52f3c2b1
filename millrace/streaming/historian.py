"""Ingest historian exports as they arrive in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.plans.historian import ExportKind
from millrace.plans.inbox import Inbox, FolderSpec
from millrace.streaming.runner import start


def start_folder_watch(
    spark: SparkSession,
    source: str,
    target: str,
    kind: ExportKind = "plain",
    time_zone: str = "UTC",
    poll_seconds: float | None = 15,
    max_files: int | None = None,
    sheet: int | str | None = None,
) -> StreamingQuery:
    """Incrementally load the exports in a folder into the point store, reading each file once.

    Files must be moved in atomically. They may arrive in any order: a late file with an earlier name overwrites nothing.
    Each trigger compares the folder listing with the ingestion ledger in ``<target>/ledger``. Spark's file source is not
    used because it skips names starting with ``_`` or ``.`` and would keep all other names in driver memory indefinitely.
    """

    def ingest_new_files(trigger_batch: DataFrame, _: int) -> None:
        Inbox(
            trigger_batch.sparkSession,
            source,
            target,
            f"{target}/ledger",
            {"": FolderSpec(kind, sheet)},
            time_zone,
        ).sweep(max_files)

    trigger_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return start(trigger_stream, ingest_new_files, f"{target}/ledger", poll_seconds)
