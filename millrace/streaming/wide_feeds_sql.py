"""DuckDB reference query for the streaming wide tables' cells, assuming all readings arrive in one micro-batch."""

from millrace.plans.tag_merge_sql import VALID_READINGS

FINALIZED_CELLS = f"""
    SELECT mill_id, feed, sec AS ts, tag_id, reading FROM ({VALID_READINGS}) AS usable
    WHERE usable.ts <= arrived_at + INTERVAL 1 HOUR
    QUALIFY sec < max(sec) OVER (PARTITION BY mill_id, feed)
        AND row_number() OVER (PARTITION BY mill_id, feed, sec, tag_id ORDER BY usable.ts DESC, reading_id DESC) = 1
"""
