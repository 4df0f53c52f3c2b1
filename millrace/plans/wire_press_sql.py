"""DuckDB SQL equivalents of the wire-press sample ingestion."""

from millrace.plans.common_sql import expand_template, number, parse_timestamp_sql
from millrace.schemas import PRESS_FIELDS

_REPAIRED_NUMBER = number("replace(@, '..', '.')")

WIRE_PRESS_SAMPLES = f"""
    WITH samples AS (
        SELECT row_id, mill_id, {parse_timestamp_sql("sample_time")} AS ts, {expand_template(f"{_REPAIRED_NUMBER} AS @", PRESS_FIELDS)}
        FROM press_sheet WHERE {expand_template("press_sheet.@ IS NOT NULL", PRESS_FIELDS, " AND ")}
    )
    SELECT mill_id, ts, {expand_template("arg_max(@, row_id) FILTER (@ IS NOT NULL) AS @", PRESS_FIELDS)}
    FROM samples WHERE ts IS NOT NULL AND coalesce({expand_template("samples.@", PRESS_FIELDS)}) IS NOT NULL
    GROUP BY mill_id, ts
"""

_POSITIONAL_COLUMNS = ", ".join(
    f"cells[{position}] AS {name}" for position, name in enumerate(PRESS_FIELDS, 2)
)

PRESS_FILE_SAMPLES = f"""
    WITH lines AS (
        SELECT *, string_split(line_text, ',') AS cells, {_POSITIONAL_COLUMNS}
        FROM press_files LEFT JOIN press_ranges USING (mill_id, file_name)
        WHERE coalesce(line_no BETWEEN first_line AND last_line, true)
    ), samples AS (
        SELECT mill_id, (file_name, line_no) AS place, {parse_timestamp_sql("cells[1]")} AS ts,
               {expand_template(f"{_REPAIRED_NUMBER} AS @", PRESS_FIELDS)}
        FROM lines WHERE {expand_template("lines.@ <> ''", PRESS_FIELDS, " AND ")}
    )
    SELECT mill_id, ts, {expand_template("arg_max(@, place) FILTER (@ IS NOT NULL) AS @", PRESS_FIELDS)}
    FROM samples WHERE ts IS NOT NULL AND coalesce({expand_template("samples.@", PRESS_FIELDS)}) IS NOT NULL
    GROUP BY mill_id, ts
"""
