"""DuckDB reference SQL for the hours scored by the streaming power model, with the training mean as a baseline."""

from millrace.plans.training_sets_sql import HOUR_ROWS

SCORED_HOURS = f"""
    SELECT mill_id, ts, power_m AS actual, avg(power_m) FILTER (ts < '2024-01-01') OVER () AS training_mean
    FROM ({HOUR_ROWS}) WHERE row_no >= 3 QUALIFY ts >= '2024-01-01' AND training_mean IS NOT NULL
"""
