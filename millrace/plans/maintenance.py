"""Inspect and compact the tables written by jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.times import TimestampLike, Period
from millrace.sinks.exports import list_superseded_exports
from millrace.sinks.folders import HadoopPath, Versions
from millrace.sinks.point_table import PointTable
from millrace.sinks.quarantine import get_quarantine_table


def read_stored(
    spark: SparkSession,
    table: str,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table's current rows, optionally filtered to a period or ``only`` some refiners, datasets or gateways."""
    return PointTable.open(spark, table).read(Period(start, end), only)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Read the input records quarantined by the jobs that write to a table."""
    return get_quarantine_table(spark, table).read()


def read_result(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read one of the tables published together by a job's latest run, such as a forecast's ``losses``."""
    return Versions(spark, target).read_table(name)


def compact_table(spark: SparkSession, table: str, whole: bool = False) -> DataFrame:
    """Compact the periods touched by multiple writes, and list the folders that can be deleted once no reader uses them.

    With ``whole``, compact the entire table into one version. Exports need no compaction, so their superseded copies
    are only listed.
    """
    if Versions(spark, table).latest():
        point_table = PointTable.open(spark, table)
        point_table.compact(whole)
        folders = point_table.superseded()
    elif HadoopPath(spark, table).exists():
        folders = list_superseded_exports(spark, table)
    else:
        raise FileNotFoundError(f"nothing has been stored at {table}")
    return spark.createDataFrame(
        [(folder,) for folder in folders], "superseded_folder string"
    )
