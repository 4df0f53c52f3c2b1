"""CSV exports for external consumers. The current files are stored directly in the target directory.

Each run writes to a hidden staging directory, archives the previous files under ``_superseded`` (which readers
ignore), and then moves the new files into place. ``_SUCCESS`` is moved out first and moved in last, so its presence
marks a complete export. An interrupted run can safely be retried.
"""

import posixpath
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.sinks.folders import HadoopPath
from millrace.sources.tables import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS

_MARKER = "_SUCCESS"
_FILES = "part-*.csv"
_SUPERSEDED = "_superseded"


def export_csv(df: DataFrame, target: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the export at ``target`` and read it back with the schema of ``df``.

    Every file has a header. With ``order_by``, rows are globally sorted when the files are read in name order.
    """
    spark = df.sparkSession
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_dir = f"{target}/_draft-{run_id}"
    (df.orderBy(*order_by) if order_by else df).write.options(**CSV_WRITE_OPTIONS).csv(
        staging_dir
    )
    _move_files(spark, target, [_MARKER, _FILES], f"{target}/{_SUPERSEDED}/{run_id}")
    _move_files(spark, staging_dir, [_FILES, _MARKER], target)
    HadoopPath(spark, staging_dir).remove()
    return read_export(spark, target, df.schema)


def read_export(
    spark: SparkSession, target: str, schema: StructType | str
) -> DataFrame:
    """Read the current export. The read fails if a header does not match the schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(target)


def list_superseded_exports(spark: SparkSession, target: str) -> list[str]:
    """List the directories of archived exports, which are eligible for cleanup."""
    return HadoopPath(spark, target).glob(f"{_SUPERSEDED}/*")


def _move_files(
    spark: SparkSession, source: str, patterns: Sequence[str], destination: str
) -> None:
    for path in [
        path for pattern in patterns for path in HadoopPath(spark, source).glob(pattern)
    ]:
        HadoopPath(spark, path).move_to(f"{destination}/{posixpath.basename(path)}")
