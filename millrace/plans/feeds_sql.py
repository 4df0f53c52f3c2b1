"""DuckDB SQL equivalents of the feed health reports."""

_DISTINCT_SECONDS = "SELECT DISTINCT mill_id, feed, date_trunc('second', ts) AS sec FROM tag_readings WHERE ts IS NOT NULL"

_SECONDS_WITH_PREVIOUS = f"SELECT *, lag(sec) OVER (PARTITION BY mill_id, feed ORDER BY sec) AS previous FROM ({_DISTINCT_SECONDS})"

TAG_RANGE_SCAN = """
    SELECT reading_id, mill_id, feed, ts, tag_id, tag_value,
           row_number() OVER (PARTITION BY mill_id, feed ORDER BY ts, reading_id) AS scan_no
    FROM (SELECT DISTINCT * FROM tag_readings) WHERE ts > '2024-03-11' AND ts <= '2024-03-21'
"""

HIGH_WATER_MARKS = f"""
    SELECT mill_id, feed, min(sec) AS first_second, max(sec) AS newest_second, max(previous) AS resume_mark,
           (epoch(max(sec)) - epoch(min(sec)))::BIGINT AS span_seconds, count(*) AS n_seconds
    FROM ({_SECONDS_WITH_PREVIOUS}) GROUP BY mill_id, feed
"""

FEED_GAPS = f"""
    SELECT mill_id, feed, previous AS gap_start, sec AS gap_end, (epoch(sec) - epoch(previous))::BIGINT AS gap_seconds
    FROM ({_SECONDS_WITH_PREVIOUS}) WHERE gap_seconds > CASE feed WHEN 'ONP' THEN 1800 ELSE 300 END
"""

LATE_READINGS = """
    SELECT reading_id, mill_id, feed, ts, front_second, (epoch(front_second) - epoch(sec))::BIGINT AS behind_seconds
    FROM (
        SELECT *, max(sec) OVER (
            PARTITION BY mill_id, feed ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS front_second
        FROM (SELECT DISTINCT *, date_trunc('second', ts) AS sec FROM tag_readings WHERE ts IS NOT NULL)
    ) WHERE sec < front_second
"""

UNKNOWN_TAGS = """
    SELECT mill_id, tag_id, count(DISTINCT reading_id) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts
    FROM tag_readings
    WHERE feed = 'ONP' AND NOT EXISTS (SELECT 1 FROM tag_dictionary WHERE machine = 'ONP' AND raw_tag = tag_id)
    GROUP BY mill_id, tag_id
"""

CLEAN_TAG_NAMES = """
    SELECT feed, tag_id, clean_name, count(clean_name) OVER (PARTITION BY feed, clean_name) AS n_sharing, n_readings
    FROM (
        SELECT feed, tag_id, count(DISTINCT reading_id) AS n_readings,
               CASE WHEN contains(tag_id, feed)
                    THEN regexp_replace(substr(tag_id, strpos(tag_id, feed)), '[:_.]', '', 'g') END AS clean_name
        FROM tag_readings WHERE tag_id IS NOT NULL GROUP BY feed, tag_id
    )
"""
