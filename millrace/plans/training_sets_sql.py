"""DuckDB SQL equivalents of the training set queries."""

from collections.abc import Sequence

from millrace.plans.common_sql import expand_template
from millrace.plans.correlations_sql import HOURLY_MEANS
from millrace.plans.dump_sql import MINUTE_MATRIX
from millrace.schemas import DCS_SIGNALS

_POWER_SIGNALS = ("flow_m", "speed_m", "valve_o", "energy_m", "power_m")
_SORTED_DCS_SIGNALS = sorted(DCS_SIGNALS)
_SUBSET_WINDOW = "PARTITION BY mill_id, subset ORDER BY ts"


def split(query: str) -> str:
    """Build SQL for a chronological 70/30 train/test split.

    Adds ``row_no``, ``n`` and ``subset``, plus the counts of ``earlier`` and ``later`` rows within the subset.
    """
    return f"""
        SELECT *, row_number() OVER ({_SUBSET_WINDOW}) - 1 AS earlier, row_number() OVER ({_SUBSET_WINDOW} DESC) - 1 AS later
        FROM (
            SELECT *, row_number() OVER (PARTITION BY mill_id ORDER BY ts) - 1 AS row_no,
                   count(*) OVER (PARTITION BY mill_id) AS n,
                   CASE WHEN row_no < 7 * n // 10 THEN 'train' ELSE 'test' END AS subset
            FROM ({query})
        )
    """


def _min_max_scale_sql(query: str, signals: Sequence[str], epsilon: str = "0") -> str:
    template = f"coalesce((@ - min(@) OVER mill) / nullif(max(@) OVER mill - min(@) OVER mill + {epsilon}, 0), 0) AS @"
    return f"SELECT * REPLACE ({expand_template(template, signals)}) FROM ({query}) WINDOW mill AS (PARTITION BY mill_id)"


def sequence_rows_sql(query: str) -> str:
    """Build SQL that assigns rows to ten-row sequences, drops leftovers, and splits 70/30 on sequence boundaries."""
    return f"""
        SELECT mill_id, row_no // 10 AS sequence_no, (row_no % 10)::INT AS step_no, ts,
               CASE WHEN sequence_no < 7 * (count(*) OVER (PARTITION BY mill_id) // 10) // 10
                    THEN 'train' ELSE 'test' END AS subset,
               {expand_template("@", _POWER_SIGNALS)}
        FROM ({query}) WHERE row_no // 10 * 10 < n - 10
    """


HOUR_ROWS = split(
    f"SELECT mill_id, ts, {expand_template('@', _POWER_SIGNALS)} FROM ({HOURLY_MEANS}) WHERE {expand_template('@ IS NOT NULL', _POWER_SIGNALS, ' AND ')}"
)

MINUTE_ROWS = split(MINUTE_MATRIX)

POWER_TRAINING_TABLE = f"SELECT mill_id, ts, row_no, {expand_template('@', _POWER_SIGNALS)} FROM ({HOUR_ROWS})"

SCALED_MINUTES = f"SELECT mill_id, ts, row_no, subset, {expand_template('@', _SORTED_DCS_SIGNALS)} FROM ({_min_max_scale_sql(MINUTE_ROWS, _SORTED_DCS_SIGNALS)})"

HOURS_SCALED_BY_TRAINING = f"""
    WITH cells AS (SELECT * FROM ({HOUR_ROWS}) UNPIVOT (x FOR signal_name IN ({expand_template("@", _POWER_SIGNALS)})))
    SELECT mill_id, ts, signal_name, subset, fit_min, fit_max, (x - fit_min) / width AS scaled,
           round(scaled * width + fit_min, 9) AS restored
    FROM cells JOIN (
        SELECT mill_id, signal_name, min(x) AS fit_min, max(x) AS fit_max,
               coalesce(nullif(max(x) - min(x), 0), 1) AS width
        FROM cells WHERE subset = 'train' GROUP BY 1, 2
    ) USING (mill_id, signal_name)
"""

_WEIGHTED_ROW = " + ".join(
    f"{position} * {name}" for position, name in enumerate(_SORTED_DCS_SIGNALS, 1)
)

STEAM_WINDOW_CHECKSUMS = f"""
    SELECT mill_id, ts, subset, first_ts, last_ts, target, window_sum,
           list_dot_product(weighted_rows, range(1, 301)::DOUBLE[]) AS weighted_sum
    FROM (
        SELECT mill_id, ts, subset, hs_stm AS target, min(ts) OVER past AS first_ts, max(ts) OVER past AS last_ts,
               sum({expand_template("@", _SORTED_DCS_SIGNALS, " + ")}) OVER past AS window_sum,
               list({_WEIGHTED_ROW}) OVER past AS weighted_rows
        FROM ({SCALED_MINUTES}) WINDOW past AS ({_SUBSET_WINDOW} ROWS BETWEEN 300 PRECEDING AND 1 PRECEDING)
    ) WHERE len(weighted_rows) = 300
"""

_LAG_COLUMNS = ", ".join(
    expand_template(
        f"lag(@, {lag}) OVER ({_SUBSET_WINDOW}) AS @_lag{lag}", _POWER_SIGNALS
    )
    for lag in (3, 2, 1)
)

SHORT_POWER_WINDOWS = f"""
    SELECT mill_id, ts, subset, {_LAG_COLUMNS}, power_m AS target FROM ({_min_max_scale_sql(HOUR_ROWS, _POWER_SIGNALS)})
    QUALIFY earlier >= 3 AND later > 0
"""

POWER_SEQUENCES = sequence_rows_sql(
    _min_max_scale_sql(HOUR_ROWS, _POWER_SIGNALS, "1e-7")
)

PERSISTENCE_ERRORS = f"""
    SELECT mill_id, subset, count(*) AS n_samples, sqrt(avg(miss * miss)) AS rmse,
           CASE WHEN width = 0 THEN 0 ELSE avg(miss * miss) / (width * width) END AS scaled_mse
    FROM (
        SELECT mill_id, subset, lag(power_m) OVER ({_SUBSET_WINDOW}) - power_m AS miss,
               max(power_m) OVER (PARTITION BY mill_id) - min(power_m) OVER (PARTITION BY mill_id) AS width
        FROM ({HOUR_ROWS})
    ) WHERE miss IS NOT NULL GROUP BY mill_id, subset, width
"""
