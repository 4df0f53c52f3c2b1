"""Distributed recursive file listing that includes hidden files.

Spark's built-in listing collects its result on the driver and skips names that start with ``_`` or ``.``. This listing
is a DataFrame, so a job can join it against previously loaded files and collect only the new names.
"""

import itertools
import logging
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from millrace.sinks.folders import HadoopPath

log = logging.getLogger(__name__)

# Writer artifacts: checksums, the success marker, uncommitted output and superseded exports.
_IGNORED_FILES_PATTERN = r"/(\.[^/]*\.crc|_SUCCESS|(_temporary|_superseded|_draft-[^/]*)/.*|[^/]*\._COPYING_)\z"

_BATCH_ROWS = 10_000
_ENTRY_SCHEMA = "place string, size bigint"


def list_files(spark: SparkSession, folder: str, spread_levels: int = 1) -> DataFrame:
    """Recursively list the files under a directory as ``uri``, ``size`` and ``place`` (the URI relative to it).

    Directories in the first ``spread_levels`` levels are distributed across tasks, which list the last of those levels
    recursively. File systems that Arrow cannot open, such as mount tables, fall back to the driver's Hadoop client.
    """
    root = HadoopPath(spark, folder)
    if not root.exists():
        raise FileNotFoundError(
            f"{folder} is no folder or file; a pattern would leave the file names ambiguous"
        )
    root_uri = root.uri().rstrip("/")
    try:
        entries = _list_on_executors(
            spark, *FileSystem.from_uri(quote(root_uri, safe="%/:@")), spread_levels
        )
    except (pa.ArrowException, OSError) as error:
        log.info("listing %s on the driver: %s", folder, error)
        entries = spark.createDataFrame(
            [(quote(rel_path), size) for rel_path, size in root.files()], _ENTRY_SCHEMA
        )
    files = entries.where(~col("place").rlike(_IGNORED_FILES_PATTERN))
    return files.withColumn("uri", concat(lit(root_uri), "place"))


def _list_on_executors(
    spark: SparkSession, file_system: FileSystem, root: str, spread_levels: int
) -> DataFrame:
    """Traverse the tree from the root, replacing each directory (an entry with a null size) with its contents."""
    root = root.rstrip("/")

    def list_directory(
        rel_path: str, recursive: bool
    ) -> Iterator[tuple[str, int | None]]:
        selector = FileSelector(
            root + unquote(rel_path), allow_not_found=True, recursive=recursive
        )
        for info in file_system.get_file_info(selector):
            if info.is_file or (info.type == FileType.Directory and not recursive):
                yield quote(info.path[len(root) :]), info.size if info.is_file else None

    def expand_directories(entries: DataFrame, recursive: bool) -> DataFrame:
        def expand_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(batch["size"].is_valid())
                directories = batch["place"].filter(batch["size"].is_null()).to_pylist()
                children = (
                    entry
                    for rel_path in directories
                    for entry in list_directory(rel_path, recursive)
                )
                for chunk in itertools.batched(children, _BATCH_ROWS):
                    yield pa.record_batch(
                        list(map(list, zip(*chunk, strict=True))), schema=batch.schema
                    )

        return entries.mapInArrow(expand_batches, _ENTRY_SCHEMA)

    root_info = file_system.get_file_info(root)
    size = lit(root_info.size if root_info.is_file else None).cast("bigint")
    entries = spark.range(1, numPartitions=1).select(
        lit("").alias("place"), size.alias("size")
    )
    for _ in range(spread_levels):
        entries = expand_directories(entries, recursive=False).repartition(
            spark.sparkContext.defaultParallelism, "place"
        )
    return expand_directories(entries, recursive=True)
