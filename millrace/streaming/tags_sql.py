"""DuckDB reference queries for the final results of the streaming tag jobs."""

from millrace.plans.common_sql import number
from millrace.plans.tag_merge_sql import COMPLETE_SECONDS, VALID_READINGS

MERGED_SECONDS = COMPLETE_SECONDS

RAW_FEED_CELLS = f"""
    SELECT mill_id, feed, sec AS ts, tag_id, reading FROM ({VALID_READINGS}) AS r WHERE feed IN ('OMG', 'OCC', 'LB')
    QUALIFY row_number() OVER (PARTITION BY mill_id, feed, sec, tag_id ORDER BY r.ts DESC, reading_id DESC) = 1
        AND sec < max(sec) OVER (PARTITION BY mill_id, feed)
"""

_MEAN_AGGREGATES = "count(*) AS n_readings, round(avg(reading), 9) AS mean_value"

TAG_MINUTE_MEANS = f"""
    SELECT mill_id, feed, tag_id, date_trunc('minute', ts) AS minute_start, {_MEAN_AGGREGATES}
    FROM ({VALID_READINGS}) GROUP BY ALL
"""

FINALIZED_MINUTE_MEANS = f"""
    WITH timely AS (
        SELECT *, max(ts) OVER (PARTITION BY mill_id, feed) AS newest
        FROM ({VALID_READINGS}) WHERE sec <= arrived_at + INTERVAL 1 HOUR
    )
    SELECT mill_id, feed, tag_id, date_trunc('minute', ts) AS bucket_start, {_MEAN_AGGREGATES} FROM timely
    WHERE bucket_start + INTERVAL 1 MINUTE <= newest - INTERVAL 2 DAY GROUP BY ALL
"""

FORWARD_FILLED_READINGS = f"""
    SELECT reading_id, mill_id, feed, tag_id, ts,
           last_value(own IGNORE NULLS)
               OVER (PARTITION BY mill_id, feed, tag_id ORDER BY arrived_at, reading_id) AS reading,
           own IS NULL AS is_carried
    FROM (SELECT DISTINCT *, {number("tag_value")} AS own FROM tag_readings WHERE ts IS NOT NULL AND tag_id IS NOT NULL)
    QUALIFY reading IS NOT NULL
"""
