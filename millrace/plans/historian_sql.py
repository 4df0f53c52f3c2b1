"""DuckDB SQL for parsing historian exports into cells and points."""

from millrace.plans.common_sql import expand_template, number, parse_timestamp_sql
from millrace.schemas import STATUS_CODES


def export_cells_sql(
    folder: str,
    header_line: int,
    time_cell: str,
    tags: str,
    kept: str = "true",
    last: str = "true",
) -> str:
    """Build a query for the cells of a folder's exports that have a column header.

    List indexes are 1-based. ``kept`` filters the data lines, and each file's last remaining line is included only
    if the ``last`` predicate holds.
    """
    return f"""
        WITH lines AS (
            SELECT mill_id, file_name, line_no, string_split(line_text, ',') AS cells
            FROM historian_files WHERE folder = '{folder}' AND ends_with(file_name, '.csv')
        ), headings AS (
            SELECT mill_id, file_name, unnest(cells) AS tag_id, generate_subscripts(cells, 1) AS cell,
                   {time_cell} AS time_cell
            FROM lines WHERE line_no = {header_line}
        ), body AS (
            SELECT * FROM lines WHERE line_no > {header_line} AND {kept}
            QUALIFY line_no < max(line_no) OVER (PARTITION BY mill_id, file_name) OR {last}
        )
        SELECT mill_id, file_name, line_no, cell, tag_id, cells[cell] AS text,
               {parse_timestamp_sql("cells[time_cell]")} AS ts, {number("cells[cell]")} AS reading
        FROM body JOIN headings USING (mill_id, file_name)
        WHERE tag_id <> '' AND {tags}
    """


def deduplicate_points_sql(cells_sql: str) -> str:
    """Build a query that keeps the last numeric reading, in file order, for each mill, tag and timestamp."""
    return f"""
        SELECT mill_id, tag_id, ts, reading, file_name, line_no FROM ({cells_sql})
        WHERE ts IS NOT NULL AND reading IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY mill_id, tag_id, ts ORDER BY file_name DESC, line_no DESC, cell DESC)
    """


REFINER_EXPORT_CELLS = export_cells_sql(
    "refiner", header_line=3, time_cell="3", tags="cell > 3", last="false"
)

REFINER_EXPORT_POINTS = deduplicate_points_sql(REFINER_EXPORT_CELLS)

_HAS_DATA = "array_to_string(cells[3:6], '') <> ''"
LINE_EXPORT_CELLS = export_cells_sql(
    "line", 3, time_cell="3", tags="cell BETWEEN 4 AND 6", kept=_HAS_DATA, last="false"
)

LINE_EXPORT_POINTS = deduplicate_points_sql(LINE_EXPORT_CELLS)

PLAIN_EXPORT_CELLS = export_cells_sql(
    "plain", 0, time_cell="list_position(cells, 'time')", tags="cell <> time_cell"
)

PLAIN_EXPORT_POINTS = deduplicate_points_sql(PLAIN_EXPORT_CELLS)

HISTORIAN_CELL_AUDIT = f"""
    SELECT mill_id, tag_id,
           CASE WHEN ts IS NULL THEN 'bad_time'
                WHEN coalesce(text, '') = '' THEN 'empty'
                WHEN text IN ({expand_template("'@'", STATUS_CODES)}) THEN text
                WHEN reading IS NOT NULL THEN 'number'
                ELSE 'rejected' END AS outcome,
           count(*) AS n_cells, count(DISTINCT file_name) AS n_files
    FROM ({REFINER_EXPORT_CELLS}) GROUP BY ALL
"""
