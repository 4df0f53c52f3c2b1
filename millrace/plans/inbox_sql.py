"""DuckDB SQL for the ledger entries of text exports."""

from millrace.plans.historian_sql import (
    LINE_EXPORT_CELLS,
    PLAIN_EXPORT_CELLS,
    REFINER_EXPORT_CELLS,
)

TEXT_FILE_LEDGER = f"""
    WITH cells AS (
        SELECT 'refiner' AS folder, * FROM ({REFINER_EXPORT_CELLS})
        UNION ALL SELECT 'line', * FROM ({LINE_EXPORT_CELLS})
        UNION ALL SELECT 'plain', * FROM ({PLAIN_EXPORT_CELLS})
    )
    SELECT mill_id, folder, file_name, if(ends_with(file_name, '.csv'), 'loaded', 'skipped') AS status,
           count(ts) AS n_points, min(ts) AS first_ts, max(ts) AS last_ts
    FROM (SELECT DISTINCT mill_id, folder, file_name FROM historian_files WHERE folder IN ('refiner', 'line', 'plain'))
    LEFT JOIN (SELECT DISTINCT mill_id, folder, file_name, tag_id, ts FROM cells WHERE reading IS NOT NULL)
    USING (mill_id, folder, file_name) GROUP BY ALL
"""
