"""DuckDB SQL equivalents of the per-second tag merge."""

from millrace.plans.common_sql import expand_template, number
from millrace.plans.dump_sql import IS_RUNNING, minute_means
from millrace.schemas import DCS_SIGNALS

VALID_READINGS = f"""
    SELECT DISTINCT *, date_trunc('second', ts) AS sec, {number("tag_value")} AS reading FROM tag_readings
    WHERE ts IS NOT NULL AND tag_id IS NOT NULL AND reading IS NOT NULL
"""

_MAPPED_READINGS = f"""
    SELECT * FROM ({VALID_READINGS}) JOIN tag_dictionary ON tag_id = raw_tag WHERE feed = 'ONP' AND machine = 'ONP'
"""


def _merged_seconds_sql(condition: str = "true") -> str:
    return f"""
        SELECT mill_id, sec AS ts, {expand_template("max(reading) FILTER (field_name = '@') AS @", DCS_SIGNALS)}
        FROM (
            SELECT * FROM ({_MAPPED_READINGS}) WHERE {condition}
            QUALIFY 1 = row_number() OVER (
                PARTITION BY mill_id, sec, field_name ORDER BY entry_id, ts DESC, reading_id DESC)
        ) GROUP BY mill_id, sec
    """


def _exclude_latest_second_sql(query: str) -> str:
    return f"SELECT * FROM ({query}) QUALIFY ts < max(ts) OVER (PARTITION BY mill_id)"


ALL_SECONDS = _merged_seconds_sql()

COMPLETE_SECONDS = _exclude_latest_second_sql(ALL_SECONDS)

TWO_INCREMENTAL_RUNS = f"""
    WITH first_run AS ({_exclude_latest_second_sql(_merged_seconds_sql("arrived_at < '2024-03-11'"))})
    SELECT mill_id, ts, 1 AS run_no, {expand_template("@", DCS_SIGNALS)} FROM first_run
    UNION ALL
    SELECT mill_id, ts, 2, {expand_template("@", DCS_SIGNALS)}
    FROM ({COMPLETE_SECONDS}) LEFT JOIN (SELECT mill_id, max(ts) AS mark FROM first_run GROUP BY 1) USING (mill_id)
    WHERE mark IS NULL OR ts > mark
"""

BACKFILLED_ARCHIVE = f"""
    SELECT mill_id, ts, {expand_template("TRY_CAST(trunc(@) AS BIGINT) AS @", DCS_SIGNALS)}
    FROM ({_merged_seconds_sql("sec > '2024-03-11' AND sec <= '2024-03-21'")})
"""

TAG_COLLISIONS = f"""
    SELECT mill_id, sec AS ts, field_name, count(*)::INT AS n_tags, arg_min(tag_id, entry_id) AS kept_tag,
           arg_min(reading, entry_id) AS kept_value, count(DISTINCT reading) > 1 AS conflicting
    FROM (
        SELECT * FROM ({_MAPPED_READINGS})
        QUALIFY 1 = row_number() OVER (
            PARTITION BY mill_id, sec, field_name, tag_id ORDER BY ts DESC, reading_id DESC, entry_id)
    ) GROUP BY mill_id, sec, field_name HAVING count(*) > 1
"""

TAGS_TO_MINUTE_MEANS = minute_means(
    f"SELECT * FROM ({COMPLETE_SECONDS}) WHERE {IS_RUNNING}"
)
