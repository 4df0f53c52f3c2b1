"""DuckDB SQL equivalents of the refiner queries, using a fully materialized time grid."""

from millrace.plans.common_sql import expand_template
from millrace.plans.historian_sql import REFINER_EXPORT_POINTS
from millrace.schemas import REFINER_FIELDS

_IS_METERED = "refiner IN ('LB_A', 'LB_B', 'LB_C', 'NB_A', 'NB_C')"
_PRODUCTION_RATE = "(CASE WHEN refiner LIKE '%LB%' THEN 4.0 WHEN refiner LIKE '%NB%' THEN 4.3 END)::DOUBLE / 100 * flow_m"
_IS_ON_GRID = "epoch_us(ts) % 15000000 = 0"

MERGED_POINTS = f"""
    SELECT mill_id, refiner, ts, count(*) AS n_writes,
           {expand_template("arg_max(@, write_id) FILTER (isfinite(@)) AS @", REFINER_FIELDS)}
    FROM refiner_points WHERE {expand_template("isfinite(refiner_points.@)", REFINER_FIELDS, " OR ")}
    GROUP BY mill_id, refiner, ts
"""

_GRID = f"""
    WITH points AS (SELECT * FROM ({MERGED_POINTS}) WHERE {_IS_ON_GRID})
    SELECT * FROM (
        SELECT mill_id, refiner, unnest(generate_series(min(ts), max(ts), INTERVAL 15 SECOND)) AS ts
        FROM points GROUP BY mill_id, refiner
    ) LEFT JOIN points USING (mill_id, refiner, ts)
"""

_NEIGHBOURS = """
    last_value(@ IGNORE NULLS) OVER forth AS @_0, max(epoch(ts)) FILTER (@ IS NOT NULL) OVER forth AS @_t0,
    last_value(@ IGNORE NULLS) OVER back AS @_1, min(epoch(ts)) FILTER (@ IS NOT NULL) OVER back AS @_t1
"""

_FILLED_GRID = f"""
    SELECT mill_id, refiner, ts,
           {expand_template("(g.@ IS NULL AND coalesce(@_0, @_1) IS NOT NULL)", REFINER_FIELDS, " OR ")} AS had_hole,
           {expand_template("coalesce(g.@, @_0 + (@_1 - @_0) * ((epoch(ts) - @_t0) / (@_t1 - @_t0)), @_0) AS @", REFINER_FIELDS)}
    FROM (
        SELECT *, {expand_template(_NEIGHBOURS, REFINER_FIELDS)} FROM ({_GRID})
        WINDOW forth AS (PARTITION BY mill_id, refiner ORDER BY ts),
               back AS (PARTITION BY mill_id, refiner ORDER BY ts DESC)
    ) AS g
"""


def _unit_power_sql(
    points_sql: str, condition: str = "coalesce(flow_m, kw1, kw2) IS NOT NULL"
) -> str:
    ratio = "round(kw@ / (prod * 60 / 1000), 9)"
    return f"""
        SELECT mill_id, refiner, ts, {_PRODUCTION_RATE} AS prod,
               {expand_template(f"CASE WHEN isfinite({ratio}) AND {ratio} <= 200 THEN {ratio} ELSE 0 END AS kw_bu@", "12")}
        FROM ({points_sql}) WHERE {_IS_METERED} AND {condition}
    """


def energy_report_sql(points_sql: str, time_unit: str, count_name: str) -> str:
    return f"""
        SELECT mill_id, refiner, date_trunc('{time_unit}', ts) AS {time_unit}_start, count(*) AS {count_name},
               avg(prod) AS mean_prod, avg(kw_bu1) AS mean_kw_bu1, avg(kw_bu2) AS mean_kw_bu2
        FROM ({points_sql}) GROUP BY 1, 2, 3
    """


def refiner_rows_sql(tag_points_sql: str) -> str:
    """Build a query that pivots tag points into refiner points with the canonical field names."""
    return f"""
        SELECT mill_id, machine AS refiner, ts,
               {expand_template("arg_min(reading, entry_id) FILTER (field_name = '@') AS @", REFINER_FIELDS)}
        FROM ({tag_points_sql}) JOIN tag_dictionary ON tag_id = raw_tag
        WHERE machine <> 'ONP' AND field_name IN ({expand_template("'@'", REFINER_FIELDS)})
        GROUP BY 1, 2, 3
    """


REFINER_SPLIT = refiner_rows_sql(REFINER_EXPORT_POINTS)

INTERPOLATED_GAPS = f"""
    SELECT * REPLACE (TRY_CAST(trunc(am2) AS BIGINT) AS am2, TRY_CAST(trunc(flow_s) AS BIGINT) AS flow_s)
    FROM (SELECT mill_id, refiner, ts, {expand_template("round(@, 9) AS @", REFINER_FIELDS)} FROM ({_FILLED_GRID}) WHERE had_hole)
"""

PRODUCTION = f"SELECT mill_id, refiner, ts, flow_m, {_PRODUCTION_RATE} AS prod FROM ({MERGED_POINTS}) WHERE prod IS NOT NULL"

UNIT_POWER = _unit_power_sql(MERGED_POINTS)

HOURLY_ENERGY_FROM_EXPORTS = energy_report_sql(
    _unit_power_sql(REFINER_SPLIT), "hour", "n_points"
)

DAILY_ENERGY_ON_FILLED_GRID = energy_report_sql(
    _unit_power_sql(_FILLED_GRID, "true"), "day", "n_grid"
)

MOTOR_POWER_SCAN = f"""
    SELECT mill_id, refiner, ts, kw1, kw2 FROM ({MERGED_POINTS})
    WHERE ts BETWEEN '2023-11-01 00:10:00' AND '2024-02-29 23:59:59' AND coalesce(kw1, kw2) IS NOT NULL
"""

GRID_COVERAGE = f"""
    WITH cells AS (
        SELECT *, count(value) OVER (PARTITION BY mill_id, refiner, field_name ORDER BY ts) AS seen
        FROM ({_GRID}) UNPIVOT INCLUDE NULLS (value FOR field_name IN ({expand_template("@", REFINER_FIELDS)}))
    ), runs AS (
        SELECT mill_id, refiner, field_name, count(value) AS observed, count(*) - count(value) AS missing
        FROM cells GROUP BY mill_id, refiner, field_name, seen
    ), present AS (
        SELECT mill_id, refiner, field_name, count(*) FILTER (NOT {_IS_ON_GRID}) AS n_off_grid
        FROM ({MERGED_POINTS}) UNPIVOT (value FOR field_name IN ({expand_template("@", REFINER_FIELDS)})) GROUP BY 1, 2, 3
    )
    SELECT mill_id, refiner, field_name, sum(observed + missing)::BIGINT AS n_grid, sum(observed)::BIGINT AS n_observed,
           sum(missing)::BIGINT AS n_missing, n_off_grid, max(missing) AS longest_gap
    FROM runs JOIN present USING (mill_id, refiner, field_name) GROUP BY mill_id, refiner, field_name, n_off_grid
"""
