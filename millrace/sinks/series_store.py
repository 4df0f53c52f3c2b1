"""Time series partitioned by month and bucketed by mill and timestamp, so any two can be joined without a shuffle.

    <series>/version=000003/month=202403/*.parquet    one sorted file per bucket
    <series>/version=000003/_manifest.json            maps each month to its version

The bucket key includes the timestamp, which spreads a large mill across all buckets and avoids skew. Reads and writes
touch only the months in the requested period. Spark gets bucketing metadata only from its catalog, so the files are
temporarily registered as an external table while being written or opened; no session depends on another's catalog.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, year

from millrace.functions.times import ALL_TIME, Period, to_utc_date
from millrace.operators.series import union_series
from millrace.sinks.folders import HadoopPath, Versions

POINT_KEYS = ("ts", "mill_id")

_MONTH_COLUMN = "month"


class StoredSeries:
    """A snapshot of a series, taken when it is opened. Months are ``yyyyMM`` integers such as 202403."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = Versions(spark, path)
        manifest = self._versions.current().manifest
        if "months" not in manifest:
            raise ValueError(f"{path} holds no series in monthly buckets")
        self.buckets = manifest["buckets"]
        self.schema = manifest["schema"]
        self.version_of_month = dict(manifest["months"])

    def months(self, period: Period = ALL_TIME) -> list[int]:
        """Return the non-empty months that overlap ``period``."""
        month_range = period.whole_months()
        start_month = (
            month_range.start.year * 100 + month_range.start.month
            if month_range.start
            else -math.inf
        )
        end_month = (
            month_range.end.year * 100 + month_range.end.month
            if month_range.end
            else math.inf
        )
        return sorted(
            month for month in self.version_of_month if start_month <= month < end_month
        )

    def read_month(self, month: int | None) -> DataFrame:
        """Read one month as a bucketed table, or return an empty DataFrame if it has no data.

        Joining on mill and timestamp with another month that has the same bucket count requires no shuffle.
        """
        if month not in self.version_of_month:
            return self.spark.read.schema(self.schema).parquet().limit(0)
        folder = f"{self._versions.folder(self.version_of_month[month])}/{_MONTH_COLUMN}={month}"
        keys = ", ".join(POINT_KEYS)
        bucket_clause = (
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets:d} BUCKETS"
        )
        with _temp_table_name(self.spark) as table_name:
            ddl = f"CREATE TABLE {table_name} ({self.schema}) USING parquet {bucket_clause} LOCATION :folder"
            self.spark.sql(ddl, {"folder": folder})
            return self.spark.table(table_name)

    def read(self, period: Period = ALL_TIME) -> DataFrame:
        return union_series(*map(self.read_month, self.months(period) or [None])).where(
            period.holds("ts")
        )


def store_series(
    points: DataFrame,
    target: str,
    buckets: int | None = None,
    period: Period = ALL_TIME,
) -> StoredSeries:
    """Atomically overwrite every month partition that overlaps ``period`` with ``points``. Other months are retained.

    Rows with a null timestamp are dropped. ``buckets`` defaults to the stored bucket count for a partial overwrite, and
    otherwise to the number of shuffle partitions. The bucket count and schema cannot change if any month is retained.
    """
    spark = points.sparkSession
    schema = points.schema.toNullable().toDDL()
    version_log, retained_months = Versions(spark, target), {}
    previous_version = version_log.latest()
    if previous_version and period != ALL_TIME:
        existing = StoredSeries(spark, target)
        retained_months = {
            month: existing.version_of_month[month]
            for month in {*existing.months()} - {*existing.months(period)}
        }
        buckets = buckets or existing.buckets
        if retained_months and (buckets, schema) != (existing.buckets, existing.schema):
            raise ValueError(
                f"the other months of {target} have {existing.buckets} buckets of ({existing.schema})"
            )
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write_version(folder: str) -> dict:
        df = points.where(isnotnull("ts") & period.whole_months().holds("ts"))
        df = df.withColumn(
            _MONTH_COLUMN, year(to_utc_date("ts")) * 100 + F.month(to_utc_date("ts"))
        )
        writer = (
            df.repartition(buckets, *POINT_KEYS)
            .write.partitionBy(_MONTH_COLUMN)
            .bucketBy(buckets, *POINT_KEYS)
            .sortBy(*POINT_KEYS)
        )
        with _temp_table_name(spark) as table_name:
            writer.saveAsTable(table_name, format="parquet", path=folder)
        written_months = HadoopPath(spark, folder).partition_values(_MONTH_COLUMN)
        version_number = int(folder.rpartition("=")[2])
        return {
            "months": sorted(
                (
                    retained_months
                    | dict.fromkeys(map(int, written_months), version_number)
                ).items()
            )
        }

    version_log.publish(
        write_version, based_on=previous_version, buckets=buckets, schema=schema
    )
    return StoredSeries(spark, target)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Dropping an external table keeps its files, and DataFrames already created from it remain valid.
    """
    table_name = f"millrace_series_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
