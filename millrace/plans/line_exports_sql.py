"""DuckDB SQL for building the line's wide table and monthly profile from historian exports."""

from millrace.plans.historian_sql import LINE_EXPORT_POINTS, PLAIN_EXPORT_POINTS
from millrace.plans.line_sql import monthly_profile
from millrace.schemas import LINE_TAGS

_SIGNAL_COLUMNS = ", ".join(
    f"arg_max(reading, load) FILTER (tag_id = '{tag}') AS {name}"
    for name, tag in LINE_TAGS.items()
)

NAMED_LINE_POINTS = f"""
    SELECT mill_id, ts, {_SIGNAL_COLUMNS}
    FROM (SELECT *, 1 AS load FROM ({PLAIN_EXPORT_POINTS}) UNION ALL SELECT *, 2 FROM ({LINE_EXPORT_POINTS}))
    WHERE tag_id IN {tuple(LINE_TAGS.values())} GROUP BY mill_id, ts
"""

EXPORTS_MONTHLY_PROFILE = monthly_profile(f"""
    SELECT * FROM (
        SELECT mill_id, ts, power_m, temp_m, round(rate, 9) AS production,
               CASE WHEN isfinite(rate) THEN round(power_m / (rate * 60 * 0.001::DOUBLE), 9) END AS kwh_per_ton
        FROM (SELECT *, cons_m / 100 * flow_m AS rate FROM ({NAMED_LINE_POINTS}))
    ) UNPIVOT (value FOR signal_name IN (power_m, temp_m, production, kwh_per_ton)) WHERE isfinite(value)
""")
