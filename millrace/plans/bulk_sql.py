"""DuckDB SQL reference queries for the analysis sheets."""

from millrace.plans.common_sql import number

ANALYSIS_ROWS = f"""
    WITH lines AS (
        SELECT file_name, line_no, string_split(line_text, ',') AS cells FROM bulk_files WHERE folder = 'analysis'
    )
    SELECT split_part(file_name, '.', 1) AS table_name, file_name, line_no,
           {number("cells[list_position(header, 'A1')]")} AS a1,
           {number("cells[list_position(header, 'B1')]")} AS b1,
           {number("cells[list_position(header, 'C1')]")} AS c1
    FROM lines JOIN (SELECT file_name, cells AS header FROM lines WHERE line_no = 0) USING (file_name)
    WHERE line_no > 0
"""

ANALYSIS_TABLE_MEANS = f"""
    SELECT table_name, count(*) AS n_rows, avg(a1) AS a1_avg, avg(b1) AS b1_avg, avg(c1) AS c1_avg
    FROM ({ANALYSIS_ROWS}) GROUP BY table_name
"""

SAMPLE_CANDIDATES = f"""
    SELECT file_name, line_no, table_name, coalesce(a1, 0) + coalesce(b1, 0) AS calc,
           row_number() OVER (PARTITION BY table_name ORDER BY file_name, line_no) - 1 AS position
    FROM ({ANALYSIS_ROWS}) WHERE a1 IS NOT NULL OR b1 IS NOT NULL
    QUALIFY position < 150000
"""
