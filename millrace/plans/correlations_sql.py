"""DuckDB SQL reference queries for the correlation reports."""

from collections.abc import Sequence

from millrace.plans.common_sql import expand_template, pearson
from millrace.plans.dump_sql import MINUTE_MATRIX, RUNNING_POINTS
from millrace.schemas import DCS_SIGNALS, LINE_SIGNALS

HOURLY_MEANS = f"""
    SELECT mill_id, date_trunc('hour', ts) AS ts, {expand_template("round(avg(@) FILTER (isfinite(@)), 9) AS @", LINE_SIGNALS)}
    FROM line_points GROUP BY 1, 2
"""


def correlation_report_sql(matrix: str, signals: Sequence[str], target: str) -> str:
    """Return SQL for the Pearson and Spearman correlation of every other signal with the target, and their ranks."""
    partition = "PARTITION BY mill_id, signal_name"
    average_rank = f"rank() OVER ({partition} ORDER BY @) + (count(*) OVER ({partition}, @) - 1) / 2 AS @_rank"
    coefficient_rank = "(row_number() OVER (PARTITION BY mill_id ORDER BY abs(@) DESC, signal_name))::INT AS @_rank"
    return f"""
        WITH cells AS (
            SELECT mill_id, signal_name, x, {target} AS y FROM ({matrix})
            UNPIVOT INCLUDE NULLS (x FOR signal_name IN ({expand_template("@", [name for name in signals if name != target])}))
        ), pairs AS (
            SELECT *, {expand_template(average_rank, "xy")} FROM cells WHERE x IS NOT NULL AND y IS NOT NULL
        )
        SELECT *, {expand_template(coefficient_rank, ["pearson", "spearman"])} FROM (
            SELECT mill_id, signal_name, count(x) AS n_pairs,
                   {pearson("x", "y")} AS pearson, {pearson("x_rank", "y_rank")} AS spearman
            FROM (SELECT DISTINCT mill_id, signal_name FROM cells) LEFT JOIN pairs USING (mill_id, signal_name)
            GROUP BY 1, 2
        )
    """


HOURLY_FEATURE_MATRIX = f"SELECT * RENAME (ts AS hour_start) FROM ({HOURLY_MEANS}) WHERE power_m IS NOT NULL"

LINE_POWER_CORRELATION = correlation_report_sql(HOURLY_MEANS, LINE_SIGNALS, "power_m")

STEAM_CORRELATION = correlation_report_sql(MINUTE_MATRIX, DCS_SIGNALS, "hs_stm")

FULL_RESOLUTION_POWER_CORRELATION = correlation_report_sql(
    RUNNING_POINTS, DCS_SIGNALS, "disp_pwr_m"
)

TOP_FEATURES = f"""
    SELECT mill_id, pearson_rank AS feature_rank, signal_name, pearson
    FROM ({LINE_POWER_CORRELATION}) WHERE pearson_rank <= 4
"""

# Evaluate Student's t-distribution as a finite series in cos(asin(r)); it differs for odd and even degrees of freedom.
CORRELATION_SIGNIFICANCE = f"""
    WITH coefficients AS (
        SELECT mill_id, signal_name, n_pairs, pearson, abs(pearson) AS r FROM ({LINE_POWER_CORRELATION})
    ), terms AS (
        SELECT mill_id, signal_name, pow(sqrt(1 - r * r), k) * exp(sum(CASE WHEN k > 1 THEN ln((k - 1) / k) ELSE 0 END)
               OVER (PARTITION BY mill_id, signal_name ORDER BY k)) AS term
        FROM (SELECT *, unnest(range(n_pairs % 2, n_pairs - 3, 2)) AS k FROM coefficients)
    )
    SELECT mill_id, signal_name, n_pairs, pearson,
           abs(round(CASE WHEN n_pairs < 3 THEN 1
                          WHEN n_pairs % 2 = 0 THEN 1 - r * total
                          ELSE 1 - 2 / pi() * (asin(r) + r * coalesce(total, 0)) END, 6)) AS p_value,
           p_value < 0.05 AS significant
    FROM coefficients
    LEFT JOIN (SELECT mill_id, signal_name, sum(term) AS total FROM terms GROUP BY 1, 2) USING (mill_id, signal_name)
"""

CORRELATION_MATRIX = f"""
    WITH cells AS (SELECT * FROM ({MINUTE_MATRIX}) UNPIVOT (value FOR name IN ({expand_template("@", DCS_SIGNALS)})))
    SELECT *, (row_number() OVER (PARTITION BY mill_id, target_name ORDER BY abs(pearson) DESC, signal_name))::INT
              AS pearson_rank
    FROM (
        SELECT mill_id, y.name AS target_name, x.name AS signal_name, {pearson("x.value", "y.value")} AS pearson
        FROM cells AS x JOIN cells AS y USING (mill_id, ts) WHERE x.name <> y.name GROUP BY 1, 2, 3
    )
"""
