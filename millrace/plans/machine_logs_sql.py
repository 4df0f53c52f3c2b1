"""DuckDB SQL for parsing machine logs into points."""

from millrace.plans.common_sql import number, parse_timestamp_sql


def _log_points_sql(folder: str, cells: str, header_line: int, time: str) -> str:
    return f"""
        WITH lines AS (
            SELECT mill_id, file_name, line_no, {cells} AS cells FROM log_files WHERE folder = '{folder}'
        ), headings AS (
            SELECT mill_id, file_name, unnest(cells) AS tag_id, generate_subscripts(cells, 1) AS cell
            FROM lines WHERE line_no = {header_line}
        ), own AS (
            SELECT mill_id, file_name, line_no, cell, tag_id, {time} AS ts, {number("cells[cell]")} AS own
            FROM lines JOIN headings USING (mill_id, file_name)
            WHERE line_no > {header_line} AND cell > 1 AND tag_id <> ''
        ), carried AS (
            SELECT *, own IS NULL AS is_carried,
                   last_value(own IGNORE NULLS) OVER (PARTITION BY mill_id, file_name, cell ORDER BY line_no) AS reading
            FROM own WHERE ts IS NOT NULL
        )
        SELECT mill_id, tag_id, ts, reading, is_carried FROM carried WHERE reading IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY mill_id, tag_id, ts ORDER BY file_name DESC, line_no DESC, cell DESC)
    """


TAB_LOG_POINTS = _log_points_sql(
    "tab",
    cells=r"string_split(regexp_replace(line_text, '\r$', ''), chr(9))",
    header_line=0,
    time=f"{parse_timestamp_sql('cells[1]', '%Y-%m-%d %H:%M')} - INTERVAL 9 HOUR",
)

SERIAL_SHEET_POINTS = _log_points_sql(
    "sheet",
    cells="string_split(line_text, ',')",
    header_line=2,
    time=f"""CASE WHEN {number("cells[1]")} BETWEEN 61 AND 2958465
             THEN to_timestamp(floor((TRY_CAST(cells[1] AS DECIMAL(23, 15)) - 25569) * 86400 + 0.5)::BIGINT) END""",
)

LOG_STORE_MERGE = f"""
    SELECT mill_id, tag_id, ts, coalesce(sheet.reading, tab.reading) AS reading,
           CASE WHEN tab.reading IS NULL THEN 'sheet' WHEN sheet.reading IS NULL THEN 'tab' ELSE 'both' END AS found_in,
           coalesce(tab.reading <> sheet.reading, false) AS changed
    FROM ({TAB_LOG_POINTS}) AS tab FULL JOIN ({SERIAL_SHEET_POINTS}) AS sheet USING (mill_id, tag_id, ts)
"""
