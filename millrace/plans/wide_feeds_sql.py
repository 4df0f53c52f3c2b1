"""DuckDB SQL equivalent of the wide tables' schema evolution report."""

from millrace.plans.tag_merge_sql import VALID_READINGS

DEDUPLICATED_CELLS = f"""
    SELECT mill_id, feed, sec, tag_id, reading FROM ({VALID_READINGS})
    QUALIFY row_number() OVER (PARTITION BY mill_id, feed, sec, tag_id ORDER BY ts DESC, reading_id DESC) = 1
"""

COLUMN_GROWTH = f"""
    WITH cells AS ({DEDUPLICATED_CELLS}),
    sizes AS (SELECT feed, count(DISTINCT (mill_id, sec)) AS n_rows FROM cells GROUP BY feed)
    SELECT feed, tag_id, 1 + (min(sec) >= '2024-03-11')::INT + (min(sec) >= '2024-03-18')::INT AS added_in_load,
           count(*) AS n_filled, n_rows - count(*) AS n_null, avg(reading) AS mean_value
    FROM cells JOIN sizes USING (feed) GROUP BY feed, tag_id, n_rows
"""
