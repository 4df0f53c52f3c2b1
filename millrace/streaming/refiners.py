"""Streaming job for refiner unit power (power per ton)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import HOUR
from millrace.operators.columns import drop_empty_rows
from millrace.plans.refiners import (
    METERED_FIELDS,
    METERED_REFINERS,
    POINT_KEYS,
    SERIES_KEYS,
    build_energy_report,
    with_unit_power,
)
from millrace.schemas import columns_ddl
from millrace.session import new_scratch_path
from millrace.sinks.point_table import PointTable, TableSpec
from millrace.sources.tables import Source, stream_table, table_path
from millrace.streaming.runner import start

METERED_POINTS = TableSpec(
    f"mill_id bigint, refiner string, ts timestamp, write_id bigint, {columns_ddl(METERED_FIELDS)}",
    keys=POINT_KEYS,
    precedence=["write_id"],
    per_field=True,
    period="day",
)

UNIT_POWER_HOURS = TableSpec(
    "mill_id bigint, refiner string, hour_start timestamp, n_points bigint, mean_kw_bu1 double, mean_kw_bu2 double",
    keys=[*SERIES_KEYS, "hour_start"],
    time="hour_start",
)


def start_unit_power(
    spark: SparkSession,
    source: Source,
    target: str,
    poll_seconds: float | None = 15,
    max_files: int | None = None,
) -> StreamingQuery:
    """Maintain hourly power per ton. A late write, even to a single field, causes its hour to be recomputed."""

    def process_batch(batch: DataFrame, _: int) -> None:
        points_table = PointTable(
            batch.sparkSession, f"{target}/points", METERED_POINTS
        )
        points_table.upsert(batch)
        hourly_report = build_energy_report(
            with_unit_power(points_table.read_touched(SERIES_KEYS, HOUR)),
            HOUR,
            "hour_start",
        )
        PointTable(batch.sparkSession, target, UNIT_POWER_HOURS).put(hourly_report)

    writes = stream_table(spark, source, "refiner_points", max_files).where(
        col("refiner").isin(*METERED_REFINERS)
    )
    writes = drop_empty_rows(
        writes.select(*POINT_KEYS, "write_id", *METERED_FIELDS), METERED_FIELDS
    )
    return start(writes, process_batch, target, poll_seconds)


def refiner_unit_power_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available writes and return the hourly power per ton of the metered refiners."""
    target = new_scratch_path(spark, "unit-power-hours")
    start_unit_power(
        spark, table_path(data_dir, "refiner_points"), target, poll_seconds=None
    ).awaitTermination()
    return PointTable(spark, target, UNIT_POWER_HOURS).read()
