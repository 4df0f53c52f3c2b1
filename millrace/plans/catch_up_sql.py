"""DuckDB SQL reference query for the full catch-up log.

Computes the next round for every possible watermark, then chains the rounds with a recursive CTE.
"""

from millrace.plans.common_sql import expand_template
from millrace.plans.tag_merge_sql import ALL_SECONDS
from millrace.plans.wide_feeds_sql import DEDUPLICATED_CELLS
from millrace.schemas import DCS_SIGNALS

CATCH_UP_LOG = f"""
    WITH RECURSIVE filled AS (
        SELECT mill_id, 'ONP' AS feed, epoch(ts)::BIGINT AS s,
               {expand_template("(@ IS NOT NULL)::INT", DCS_SIGNALS, " + ")} AS cells
        FROM ({ALL_SECONDS})
        UNION ALL
        SELECT mill_id, feed, epoch(sec)::BIGINT, count(*) FROM ({DEDUPLICATED_CELLS})
        WHERE feed IN ('OMG', 'OCC', 'LB') GROUP BY mill_id, feed, sec
    ), marks AS (
        SELECT mill_id, feed, s, lag(s) OVER series AS before,
               lead(s) OVER series AS one, lead(s, 2) OVER series AS two,
               if(feed = 'ONP', 1800, 300) AS span, if(feed = 'ONP', 3, 10) AS step
        FROM (SELECT mill_id, feed, s FROM filled UNION ALL SELECT mill_id, feed, min(s) - 1 FROM filled GROUP BY ALL)
        WINDOW series AS (PARTITION BY mill_id, feed ORDER BY s)
    ), ranges AS (
        SELECT mill_id, feed, s, before, s + span + step * ceil(greatest(one - s - span, 0) / step)::BIGINT AS reach,
               reach + span * ceil(greatest(two - reach, 0) / span)::BIGINT AS stop
        FROM marks WHERE two IS NOT NULL
    ), moves AS MATERIALIZED (
        SELECT r.*, newest.before AS mark FROM ranges r
        ASOF JOIN marks newest ON r.mill_id = newest.mill_id AND r.feed = newest.feed AND r.stop >= newest.s
    ), taken AS (
        SELECT *, 1::BIGINT AS round_no FROM moves WHERE before IS NULL
        UNION ALL
        SELECT m.*, round_no + 1 FROM taken t JOIN moves m ON m.mill_id = t.mill_id AND m.feed = t.feed AND m.s = t.mark
    )
    SELECT mill_id, feed, round_no, to_timestamp(t.s) AS range_start, to_timestamp(stop) AS range_end,
           to_timestamp(mark) AS new_mark, count(*) AS n_rows, sum(cells)::BIGINT AS n_cells
    FROM taken t JOIN filled USING (mill_id, feed) WHERE filled.s > t.s AND filled.s <= mark GROUP BY ALL
"""
