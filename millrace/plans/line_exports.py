"""Build the input tables for the de-inking line's reports, correlations and forecasts from historian exports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from millrace.functions.energy import energy_per_ton, compute_production_rate
from millrace.functions.numbers import finite_or_null, round_float_noise
from millrace.functions.times import TimestampLike, Period
from millrace.operators.columns import to_long
from millrace.plans.historian import ingest_exports, open_point_store
from millrace.plans.line import MONTHLY_PROFILE, profile_by_month
from millrace.schemas import LINE_SIGNALS, LINE_TAGS, TABLE_SCHEMAS, columns_ddl
from millrace.session import new_scratch_path
from millrace.sinks.point_table import PointTable, TableSpec
from millrace.sources.lines import load_lines
from millrace.sources.tables import Source

POINT_KEYS = ("mill_id", "ts")
PROFILE_INPUTS = ("power_m", "temp_m", "cons_m", "flow_m")
PROFILED_SIGNALS = ("power_m", "temp_m", "production", "kwh_per_ton")

LINE_POINTS = TableSpec(TABLE_SCHEMAS["line_points"], POINT_KEYS)
LINE_METRICS = TableSpec(
    f"mill_id bigint, ts timestamp, {columns_ddl(PROFILED_SIGNALS)}", POINT_KEYS
)


def pivot_tags_to_signals(points: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Pivot tag readings into one row per mill and exact timestamp, with one column per signal."""
    columns = [
        F.max(when(col("tag_id") == tag, col("reading"))).alias(name)
        for name, tag in tags.items()
    ]
    return (
        points.where(col("tag_id").isin(*tags.values()))
        .groupBy(*POINT_KEYS)
        .agg(*columns)
    )


def with_energy_metrics(line: DataFrame) -> DataFrame:
    """Add ``production`` from measured consistency and flow, and ``kwh_per_ton``; both are null where undefined."""
    production = finite_or_null(compute_production_rate("cons_m", "flow_m"))
    return line.withColumns(
        {
            "production": round_float_noise(production),
            "kwh_per_ton": round_float_noise(energy_per_ton("power_m", production)),
        }
    )


def build_line_points(
    spark: SparkSession,
    store: str,
    target: str,
    tags: Mapping[str, str] = LINE_TAGS,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Pivot the point store's tags into a wide table of line signals, and return the full table.

    ``tags`` maps each signal to its tag; unmapped signals are null. Only the given period is read and rewritten. Any
    job that reads line points accepts ``target`` as its source.
    """
    if unknown_signals := sorted(tags.keys() - set(LINE_SIGNALS)):
        raise ValueError(f"the line has no signals {unknown_signals}")
    table = PointTable(spark, target, LINE_POINTS)
    table.put(
        pivot_tags_to_signals(
            open_point_store(spark, store).read(Period(start, end)), tags
        )
    )
    return table.read()


def profile_line_exports(
    spark: SparkSession,
    plain_source: Source,
    line_source: Source,
    target: str,
    tags: Mapping[str, str] = LINE_TAGS,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Ingest raw exports and return the monthly profile of power, temperature, production and energy per ton.

    The points are stored in ``<target>/points``, the four metrics in ``<target>/figures`` and the profile in
    ``target`` itself. The period is expanded to whole months to avoid profiling a partial month.
    """
    store = _load_plain_and_line_exports(
        spark, plain_source, line_source, f"{target.rstrip('/')}/points"
    )
    points = open_point_store(spark, store).read(Period(start, end).whole_months())
    line = pivot_tags_to_signals(points, {name: tags[name] for name in PROFILE_INPUTS})
    metrics = PointTable(spark, f"{target.rstrip('/')}/figures", LINE_METRICS).put(
        with_energy_metrics(line)
    )
    profile_table = PointTable(spark, target, MONTHLY_PROFILE)
    profile_table.put(profile_by_month(to_long(metrics, POINT_KEYS, PROFILED_SIGNALS)))
    return profile_table.read()


def _load_plain_and_line_exports(
    spark: SparkSession, plain_source: Source, line_source: Source, store: str
) -> str:
    ingest_exports(spark, plain_source, store, "plain")
    ingest_exports(spark, line_source, store, "line")
    return store


def line_points_from_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the plain and line exports into a point store, and return the line's 17 signals as a wide table."""
    sources = [
        load_lines(spark, data_dir, "historian_files", folder)
        for folder in ("plain", "line")
    ]
    store = _load_plain_and_line_exports(
        spark, *sources, new_scratch_path(spark, "points")
    )
    return build_line_points(spark, store, new_scratch_path(spark, "line-points"))
