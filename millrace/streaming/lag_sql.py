"""DuckDB reference SQL for the final result of the lag monitor."""

from millrace.plans.common_sql import number

HOURLY_LAGS = f"""
    SELECT mill_id, feed, date_trunc('hour', arrived_at) AS hour_start, count(*) AS n_rows,
           count(*) FILTER (ts IS NULL OR tag_id IS NULL OR {number("tag_value")} IS NULL) AS n_unusable,
           count(*) FILTER (micros > if(feed = 'ONP', 3, 10) * 1000000) AS n_late,
           avg(micros) / 1e6 AS mean_lag_seconds, max(micros) / 1e6 AS max_lag_seconds
    FROM (SELECT *, epoch_us(arrived_at) - epoch_us(ts) AS micros FROM tag_readings) GROUP BY ALL
"""
