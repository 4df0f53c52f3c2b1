"""DuckDB reference SQL for the final result of the append-only point stream."""

from millrace.plans.electricity_sql import VALID_NOTIFICATIONS

MESSAGE_OUTCOMES = f"""
    SELECT message_id, gateway, load_name, ts, current_avg, kw_avg,
           CASE WHEN received_at > ts + INTERVAL 1 HOUR THEN 'late'
                WHEN received_at < ts - INTERVAL 1 HOUR THEN 'future' ELSE 'appended' END AS outcome
    FROM ({VALID_NOTIFICATIONS})
    QUALIFY outcome <> 'appended'
        OR row_number() OVER (PARTITION BY gateway, load_name, ts, outcome ORDER BY received_at, message_id) = 1
"""
