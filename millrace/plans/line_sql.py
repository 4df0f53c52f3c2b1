"""DuckDB SQL for the de-inking line queries."""

from millrace.plans.common_sql import expand_template
from millrace.schemas import LINE_SIGNALS

_POWER = "SELECT mill_id, ts, power_m FROM line_points WHERE isfinite(power_m)"
_PRODUCTION = (
    "SELECT mill_id, ts, production FROM production_points WHERE isfinite(production)"
)
_PERIOD_START = "make_date(year(ts), (month(ts) - 1) // 2 * 2 + 1, 1)::TIMESTAMPTZ"

_KEY_SIGNAL_VALUES = """
    SELECT * FROM (
        SELECT mill_id, ts, 'production' AS signal_name, production AS value FROM production_points
        UNION ALL SELECT mill_id, ts, 'temp_m', temp_m FROM line_points
        UNION ALL SELECT mill_id, ts, 'power_m', power_m FROM line_points
    ) WHERE isfinite(value)
"""

_ENERGY = f"""
    SELECT mill_id, ts, power_m / (production * 60 * 0.001) AS ratio, CASE WHEN isfinite(ratio) THEN ratio END AS energy
    FROM ({_POWER}) LEFT JOIN ({_PRODUCTION}) USING (mill_id, ts)
"""


def _hourly_with_production_sql(signal: str, label: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT mill_id, date_trunc('hour', ts) AS hour_start, avg({signal}) AS {label}
            FROM line_points WHERE isfinite({signal}) GROUP BY 1, 2
        ) FULL JOIN (
            SELECT mill_id, date_trunc('hour', ts) AS hour_start, avg(production) AS production
            FROM ({_PRODUCTION}) GROUP BY 1, 2
        ) USING (mill_id, hour_start)
    """


HOURLY_POWER_PRODUCTION = _hourly_with_production_sql("power_m", "power")

HOURLY_TEMPERATURE_PRODUCTION = _hourly_with_production_sql("temp_m", "temperature")

POWER_RANGE_SCAN = f"{_POWER} AND ts BETWEEN '2023-03-01' AND '2023-05-01'"

POWER_PRODUCTION_JOIN = (
    f"SELECT * FROM ({_POWER}) FULL JOIN ({_PRODUCTION}) USING (mill_id, ts)"
)

PERIOD_COUNTS = f"""
    SELECT mill_id, {_PERIOD_START} AS period_start, count(power_m) AS n_power, count(production) AS n_production,
           n_power = n_production AS counts_match,
           count(*) - n_production AS n_power_only, count(*) - n_power AS n_production_only
    FROM ({POWER_PRODUCTION_JOIN}) GROUP BY 1, 2
"""

MEASURED_PRODUCTION = """
    SELECT mill_id, ts, cons_m / 100 * flow_m AS production, production * 60 * 0.001 AS tons_per_hour
    FROM line_points WHERE isfinite(cons_m) AND isfinite(flow_m)
"""

ENERGY_PER_TON = f"""
    SELECT mill_id, ts, coalesce(energy, 0) AS kwh_per_ton FROM ({_ENERGY}) AS point
    WHERE NOT EXISTS (
        SELECT 1 FROM ({PERIOD_COUNTS}) AS period
        WHERE period.mill_id = point.mill_id AND period_start <= point.ts AND NOT counts_match
    )
"""

MONTHLY_ENERGY_PER_TON = f"""
    SELECT mill_id, date_trunc('month', ts) AS month_start, count(value) AS n_defined,
           count(*) - count(value) AS n_undefined, avg(value) AS mean_value, median(value) AS median_value,
           max(value) AS max_value, first(ts ORDER BY value DESC, ts) FILTER (value IS NOT NULL) AS max_ts
    FROM (SELECT *, round(energy, 9) AS value FROM ({_ENERGY})) GROUP BY 1, 2
"""


def monthly_profile(values_sql: str) -> str:
    """Build the monthly profile query over a subquery with columns ``mill_id, signal_name, ts, value``."""
    return f"""
        SELECT mill_id, signal_name, date_trunc('month', ts) AS month_start, count(*) AS n_points,
               avg(value) AS mean_value, median(value) AS median_value,
               min(value) AS min_value, first(ts ORDER BY value, ts) AS min_ts,
               max(value) AS max_value, first(ts ORDER BY value DESC, ts) AS max_ts
        FROM ({values_sql}) GROUP BY 1, 2, 3
    """


MONTHLY_PROFILE = monthly_profile(_KEY_SIGNAL_VALUES)

HOURLY_SUMS = f"""
    SELECT mill_id, signal_name, date_trunc('hour', ts) AS hour_start, count(*) AS n_points, sum(value) AS sum_value
    FROM ({_KEY_SIGNAL_VALUES}) GROUP BY 1, 2, 3
"""

MONTHLY_VALUES = f"""
    SELECT mill_id, signal_name, date_trunc('month', ts) AS month_start, value
    FROM line_points UNPIVOT (value FOR signal_name IN ({expand_template("@", LINE_SIGNALS)})) WHERE isfinite(value)
"""
