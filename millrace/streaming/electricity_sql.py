"""DuckDB reference SQL for the final results of the streaming electricity jobs."""

from millrace.plans.common_sql import expand_template
from millrace.plans.electricity_sql import FINITE_METER_REPORTS, VALID_NOTIFICATIONS
from millrace.schemas import METER_FIELDS

LOAD_POINTS = f"""
    SELECT gateway, load_name, ts, current_avg, kw_avg FROM ({VALID_NOTIFICATIONS})
    QUALIFY message_id = max(message_id) OVER (PARTITION BY gateway, load_name, ts)
"""

ACKNOWLEDGED_REQUESTS = f"""
    SELECT message_id, '/oneM2M/resp/hub/material/json' AS reply_topic, rqi, 2001 AS rsc
    FROM ({VALID_NOTIFICATIONS}) WHERE rqi IS NOT NULL
"""

LOAD_HOURLY_MEANS = f"""
    SELECT gateway, load_name, date_trunc('hour', ts) AS hour_start, count(*) AS n_points,
           avg(current_avg) AS mean_current, avg(kw_avg) AS mean_kw
    FROM ({LOAD_POINTS}) GROUP BY ALL
"""

REPORTING_CYCLES = f"""
    SELECT gateway, first(message_id ORDER BY received_at, message_id) AS start_message_id,
           min(received_at) AS started_at, count(*) AS n_messages,
           list_sort(list(epoch_us(received_at)))[66] - epoch_us(min(received_at)) AS elapsed_us
    FROM (
        SELECT *, count(*) FILTER (starts_with(load_name, '31HT-MAIN'))
                  OVER (PARTITION BY gateway ORDER BY received_at, message_id) AS cycle_no
        FROM ({VALID_NOTIFICATIONS})
    ) WHERE cycle_no > 0 GROUP BY gateway, cycle_no
"""

METER_POINTS = f"""
    SELECT meter_id, equip, factory, received_at AS ts,
           {expand_template("arg_max(@, report_id) FILTER (@ IS NOT NULL) AS @", METER_FIELDS)}
    FROM ({FINITE_METER_REPORTS}) GROUP BY 1, 2, 3, 4
"""
