"""DuckDB SQL equivalents of the notification and meter queries."""

from millrace.plans.common_sql import expand_template, number
from millrace.schemas import METER_FIELDS

_NOTIFICATION_PATH = '$.pc."m2m:sgn"'
_CONTENT_PATH = f'{_NOTIFICATION_PATH}.nev.rep."m2m:cin"'

_PARSED_MESSAGES = f"""
    WITH documents AS (
        SELECT message_id, received_at, CASE WHEN json_valid(payload) THEN payload END AS doc FROM bus_messages
    ), members AS (
        SELECT *, json_type(doc, '$.op') AS op_type, json_extract_string(doc, '{_CONTENT_PATH}.rn') AS rn,
               CASE WHEN json_type(doc, '{_NOTIFICATION_PATH}.sur') = 'VARCHAR'
                    THEN string_split(json_extract_string(doc, '{_NOTIFICATION_PATH}.sur'), '/') END AS path,
               json_extract_string(doc, '{_CONTENT_PATH}.con.C_I_3PM_AVG') AS amps,
               json_extract_string(doc, '{_CONTENT_PATH}.con.C_KW_TOT_AVG') AS kilowatts
        FROM documents
    )
    SELECT message_id, received_at, path[4] AS gateway, path[5] AS load_name,
           CASE WHEN regexp_full_match(rn, '[0-9]{{1,13}}') THEN epoch_ms(rn::BIGINT)::TIMESTAMPTZ END AS ts,
           {number("amps")} AS current_avg, {number("kilowatts")} AS kw_avg,
           CASE WHEN json_type(doc, '$.rqi') = 'VARCHAR' THEN json_extract_string(doc, '$.rqi') END AS rqi,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
                WHEN coalesce(op_type, 'NULL') = 'NULL' THEN 'no_op'
                WHEN op_type NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                     OR TRY_CAST(json_extract_string(doc, '$.op') AS DOUBLE) <> 5 THEN 'other_op'
                WHEN coalesce(gateway, '') = '' OR coalesce(load_name, '') = '' THEN 'bad_path'
                WHEN ts IS NULL THEN 'bad_time'
                WHEN current_avg IS NULL OR kw_avg IS NULL THEN 'bad_value' END AS reason
    FROM members
"""

VALID_NOTIFICATIONS = f"SELECT * FROM ({_PARSED_MESSAGES}) WHERE reason IS NULL"

REJECTED_MESSAGES = f"SELECT message_id, received_at, reason FROM ({_PARSED_MESSAGES}) WHERE reason IS NOT NULL"

HEARTBEATS = f"""
    SELECT message_id, gateway, load_name, ts, kw_avg, epoch_us(received_at) - epoch_us(ts) AS delay_us
    FROM ({VALID_NOTIFICATIONS}) WHERE starts_with(load_name, '31HT-MAIN')
"""

FINITE_METER_REPORTS = f"""
    SELECT DISTINCT * REPLACE ({expand_template("CASE WHEN isfinite(@) THEN @ END AS @", METER_FIELDS)})
    FROM meter_reports WHERE {expand_template("isfinite(meter_reports.@)", METER_FIELDS, " OR ")}
"""
