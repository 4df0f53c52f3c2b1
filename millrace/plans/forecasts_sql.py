"""DuckDB SQL for the model-independent parts of the forecasts: test rows and the training-mean baseline to beat."""

from millrace.plans.correlations_sql import HOURLY_MEANS, correlation_report_sql
from millrace.plans.training_sets_sql import (
    HOUR_ROWS,
    MINUTE_ROWS,
    STEAM_WINDOW_CHECKSUMS,
    sequence_rows_sql,
    split,
)
from millrace.schemas import LINE_SIGNALS

_POWER_HOURS = split(f"SELECT * FROM ({HOURLY_MEANS}) WHERE power_m IS NOT NULL")


def _test_rows_sql(rows_sql: str, target: str, condition: str, extra: str = "") -> str:
    return f"""
        SELECT mill_id, ts, {extra} {target} AS actual,
               avg({target}) FILTER (subset = 'train') OVER (PARTITION BY mill_id) AS training_mean
        FROM ({rows_sql}) QUALIFY subset = 'test' AND {condition}
    """


STEAM_TEST_ROWS = _test_rows_sql(MINUTE_ROWS, "hs_stm", "earlier >= 300")

NUMBERED_STEAM_ROWS = f"""
    SELECT *, row_number() OVER (PARTITION BY mill_id ORDER BY ts) - 1 AS sample_no FROM ({STEAM_TEST_ROWS})
"""

POWER_TEST_ROWS = _test_rows_sql(HOUR_ROWS, "power_m", "earlier >= 300")

STATEFUL_TEST_ROWS = _test_rows_sql(HOUR_ROWS, "power_m", "earlier >= 60")

SHORT_TEST_ROWS = _test_rows_sql(HOUR_ROWS, "power_m", "earlier >= 3 AND later > 0")

SEQUENCE_TEST_ROWS = _test_rows_sql(
    sequence_rows_sql(HOUR_ROWS), "power_m", "true", extra="sequence_no,"
)

_TRAINING_CORRELATION = correlation_report_sql(
    f"SELECT * FROM ({_POWER_HOURS}) WHERE subset = 'train'", LINE_SIGNALS, "power_m"
)

SELECTED_TEST_ROWS = f"""
    SELECT mill_id, ts, features, actual, training_mean
    FROM ({_test_rows_sql(_POWER_HOURS, "power_m", "7 * n // 10 >= 30")}) JOIN (
        SELECT mill_id, string_agg(signal_name, ',' ORDER BY pearson_rank) AS features
        FROM ({_TRAINING_CORRELATION}) WHERE pearson_rank <= 4 GROUP BY mill_id
    ) USING (mill_id)
"""

NEXT_HOUR_TEST_ROWS = _test_rows_sql(
    _POWER_HOURS, "power_m", "earlier > 0 AND later > 0"
)

NEXT_HOUR_STATS = f"""
    SELECT mill_id, max(ts) + INTERVAL 1 HOUR AS forecast_ts, arg_max(power_m, ts) AS last_power,
           count(*) FILTER (subset = 'train' AND earlier > 0 AND later > 0) AS n_train,
           count(*) FILTER (subset = 'test' AND earlier > 0 AND later > 0) AS n_test
    FROM ({_POWER_HOURS}) GROUP BY mill_id HAVING n_train > 0 AND n_test > 0
"""

STEAM_SAMPLE_STATS = f"""
    SELECT count(*) FILTER (subset = 'train') AS n_train, count(*) FILTER (subset = 'test') AS n_test,
           var_pop(target) FILTER (subset = 'train') AS training_variance
    FROM ({STEAM_WINDOW_CHECKSUMS})
"""
