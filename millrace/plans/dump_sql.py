"""DuckDB SQL equivalents of the DCS dump queries."""

from millrace.plans.common_sql import expand_template
from millrace.schemas import DCS_SIGNALS

IS_RUNNING = f"ts IS NOT NULL AND {expand_template('isfinite(@)', DCS_SIGNALS, ' AND ')} AND wp_in_m >= 100 AND disp_pwr_m >= 100"

RUNNING_POINTS = f"""
    SELECT mill_id, ts, {expand_template("@", DCS_SIGNALS)} FROM dcs_dump WHERE {IS_RUNNING}
    QUALIFY row_id = max(row_id) OVER (PARTITION BY mill_id, ts)
"""

MINUTE_MATRIX = f"""
    SELECT mill_id, date_trunc('minute', ts) AS ts, {expand_template("round(avg(@), 9) AS @", sorted(DCS_SIGNALS))}
    FROM ({RUNNING_POINTS}) GROUP BY 1, 2
"""


def minute_means(points_sql: str) -> str:
    return f"""
        SELECT mill_id, date_trunc('minute', ts) AS minute_start, count(*) AS n_rows,
               {expand_template("avg(@) AS mean_@", sorted(DCS_SIGNALS))}
        FROM ({points_sql}) GROUP BY 1, 2
    """


MINUTE_DOWNSAMPLE = minute_means(RUNNING_POINTS)

POSITIONAL_SLICES = f"""
    WITH numbered AS (
        SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_no, count(*) OVER () // 5 AS size
        FROM dcs_dump WHERE {IS_RUNNING}
    )
    SELECT row_id, row_no, (CASE WHEN size = 0 THEN 4 ELSE least(row_no // size, 4) END)::INT AS slice_no FROM numbered
"""
