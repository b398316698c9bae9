"""DuckDB reference SQL for change history across batches."""

from gridlake.queries.common_sql import (
    ORDER_BY_POINTS,
    FACT_KEY,
    HISTORY_CTES,
    RESULT_KEY,
    load_order_cte,
)

MERGE_OUTCOME_COUNTS = f"""
WITH {HISTORY_CTES}, {load_order_cte("raw_results")},
    offers AS (
        SELECT batch_id, row_number() OVER loads = 1 AS is_new,
               max(batch_id) OVER loads > batch_id AS is_stale
        FROM versions_results JOIN load_order USING (batch_id)
        WINDOW loads AS (PARTITION BY {RESULT_KEY} ORDER BY load_number))
SELECT *, sum(inserted) OVER (ORDER BY load_number)::BIGINT AS rows_after
FROM (SELECT batch_id, load_number, count(*) FILTER (is_new) AS inserted,
             count(*) FILTER (NOT is_new AND NOT is_stale) AS updated,
             count(*) FILTER (is_stale) AS skipped_stale
      FROM load_order LEFT JOIN offers USING (batch_id) GROUP BY ALL)
"""

STANDINGS_AFTER_EACH_BATCH = f"""
WITH {HISTORY_CTES}, {load_order_cte("raw_results", "raw_sprints")},
    versions AS (
        FROM (SELECT *, 'RACE' AS session_type FROM versions_results
              UNION ALL SELECT *, 'SPRINT' FROM versions_sprints)
        JOIN load_order USING (batch_id)),
    replayed AS (
        SELECT l.batch_id, l.load_number, season, constructor_id, points, finish_position
        FROM load_order l JOIN versions v ON v.load_number <= l.load_number
        QUALIFY v.batch_id = max(v.batch_id) OVER (PARTITION BY l.load_number, {FACT_KEY})),
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY batch_id, season {ORDER_BY_POINTS})::INT AS standing
        FROM (SELECT batch_id, load_number, season, constructor_id, sum(points) AS total_points,
                     count(*) FILTER (finish_position = 1) AS number_of_wins
              FROM replayed GROUP BY ALL))
SELECT now.* EXCLUDE (load_number), earlier.standing AS previous_standing
FROM ranked now LEFT JOIN ranked earlier
  ON earlier.load_number = now.load_number - 1 AND earlier.season = now.season
 AND earlier.constructor_id = now.constructor_id
"""

RESULT_CHANGE_FEED = f"""
WITH {HISTORY_CTES}
SELECT {RESULT_KEY}, batch_id, lag(batch_id) OVER w AS previous_batch_id,
       concat_ws(',',
           if(grid_position IS DISTINCT FROM lag(grid_position) OVER w, 'grid', NULL),
           if(completed_laps IS DISTINCT FROM lag(completed_laps) OVER w, 'laps', NULL),
           if(points IS DISTINCT FROM lag(points) OVER w, 'points', NULL),
           if(finish_position IS DISTINCT FROM lag(finish_position) OVER w, 'position', NULL),
           if(status IS DISTINCT FROM lag(status) OVER w, 'status', NULL)) AS changed_fields,
       lag(points) OVER w AS old_points, points AS new_points,
       lag(finish_position) OVER w AS old_position, finish_position AS new_position
FROM versions_results
WINDOW w AS (PARTITION BY {RESULT_KEY} ORDER BY batch_id)
QUALIFY previous_batch_id IS NOT NULL AND changed_fields != ''
"""

DRIVER_ATTRIBUTE_HISTORY = f"""
WITH {HISTORY_CTES},
    changes AS (
        FROM versions_drivers
        WINDOW w AS (PARTITION BY driver_id ORDER BY batch_id)
        QUALIFY driver_name IS DISTINCT FROM lag(driver_name) OVER w
             OR date_of_birth IS DISTINCT FROM lag(date_of_birth) OVER w
             OR nationality IS DISTINCT FROM lag(nationality) OVER w)
SELECT driver_id, batch_id AS from_batch_id,
       lead(batch_id) OVER (PARTITION BY driver_id ORDER BY batch_id) AS to_batch_id,
       to_batch_id IS NULL AS is_current, driver_name, date_of_birth, nationality
FROM changes
"""
