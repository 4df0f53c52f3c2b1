"""Spark session setup, the shared working directory, and checkpointing and caching helpers."""

import atexit
import json
import math
import os
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    count,
    lit,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when the next operator could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Stored series are sorted within each bucket, so joining them needs no extra sort.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Jobs over dozens of signals build thousands of expressions and reuse many generated classes.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Fixed overhead dominates runtime in local mode. These settings reduce time spent on garbage collection, recompiling
# the same code for every stream, rendering unused query plans, and writing checksum files.
LOCAL_DEFAULTS = {
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+DisplayVMOutputToStderr "
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    # Use all cores even for small inputs.
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.openCostInBytes": "256k",
}

BROADCAST_LIMIT_SETTING = "spark.millrace.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20

# Target shuffle partition size. The byte size is compressed; sensor rows are about ten times larger in memory.
TASK_ROWS = 1_000_000
TASK_SHUFFLE_BYTES = 16 << 20

_WORD_BYTES = 8


def build_session(
    app_name: str = "millrace",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's default config. ``master`` is normally set by ``spark-submit``.

    If a session is already running, it is reused and only settings that can change at runtime are applied.
    """
    local_conf = LOCAL_DEFAULTS if master and _is_local(master) else {}
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **local_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder that goes when Python exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="millrace-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, for runs that have no output target."""
    return f"{get_shared_dir(spark)}/millrace/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so later reads return the same rows even after executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def measured(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and collect aggregate metrics during the write, without running an extra job."""
    # An Observation would make the session unserializable, along with every MLlib model that has a training summary.
    observed_df = df.observe(
        "measured", *[value.alias(name) for name, value in aggregates.items()]
    )
    materialized_df = materialize(observed_df)
    return materialized_df, json.loads(
        observed_df._jdf.queryExecution().observedMetrics().apply("measured").json()
    )


def summarized(
    rows: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int]:
    """Materialize ``aggregate_fn(rows)`` and count the input rows in the same pass."""
    summary_df = aggregate_fn(rows.observe("summarized", count("*")))
    materialized_df = materialize(summary_df)
    count_metric = summary_df._jdf.queryExecution().observedMetrics().get("summarized")
    # Adaptive query execution (AQE) removes empty stages from the plan, along with their metrics.
    return materialized_df, (
        count_metric.get().getLong(0) if count_metric.isDefined() else 0
    )


def pinned(scan_df: DataFrame) -> DataFrame:
    """Freeze the file splits of ``scan_df``, so that each partition contains the same rows on every pass.

    Otherwise Spark recomputes the splits for each query from the cores available at that time. No data is persisted.
    Shuffles are frozen too: they run once and keep their partitions and partition boundaries.
    """
    spark = scan_df.sparkSession
    internal_rdd = scan_df._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            internal_rdd, scan_df._jdf.schema(), False
        ),
        spark,
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the block so that several outputs can reuse it. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def bounded_tasks(spark: SparkSession, n_rows: int = 0) -> Iterator[None]:
    """Temporarily size shuffle partitions so that up to ``n_rows`` rows can be sorted or hashed in task memory.

    AQE coalesces small partitions but cannot split those of an aggregation or a window, so the initial partition count
    must be high enough. Settings that already give smaller partitions are kept; overridden ones are restored on exit.
    """
    partitions_key = "spark.sql.shuffle.partitions"
    size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    overrides = {}
    if (min_partitions := math.ceil(n_rows / TASK_ROWS)) > int(
        spark.conf.get(partitions_key)
    ):
        overrides[partitions_key] = min_partitions
    if _parse_bytes(spark.conf.get(size_key)) > TASK_SHUFFLE_BYTES:
        overrides[size_key] = TASK_SHUFFLE_BYTES
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a join input of unbounded size, and broadcast it only if its measured size is within the limit.

    Spark overestimates the size of aggregates over large inputs and would shuffle the other side before it has runtime
    statistics. Above the limit, the join is a regular shuffle join and AQE handles skewed keys.
    """
    df, metrics = measured(df, size=F.sum(_estimate_bytes(struct("*"), df.schema)))
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return broadcast(df) if (metrics["size"] or 0) <= limit else df


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of a value in Spark's row format: one word plus any variable-length payload."""
    match data_type:
        case StructType(fields=fields):
            payload_bytes = sum(
                (
                    _estimate_bytes(value[field.name], field.dataType)
                    for field in fields
                ),
                lit(0),
            )
        case StringType() | BinaryType():
            payload_bytes = octet_length(value)
        case ArrayType(elementType=element_type):
            payload_bytes = aggregate(
                value, lit(0), lambda acc, x: acc + _estimate_bytes(x, element_type)
            )
        case MapType():
            payload_bytes = octet_length(to_json(value))
        case _:
            return lit(_WORD_BYTES)
    return coalesce(payload_bytes, lit(0)) + _WORD_BYTES


def _parse_bytes(size: str) -> int:
    """Convert a size string such as ``64MB``, ``16m`` or ``1024`` to bytes."""
    number, unit = re.match(r"\s*([0-9]+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _is_local(master: str) -> bool:
    return master == "local" or master.startswith("local[")
