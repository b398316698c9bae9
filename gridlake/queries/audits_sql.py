"""DuckDB reference queries for the data quality audits."""

from gridlake.queries.common_sql import (
    FACT_KEY,
    RESULT_KEY_NOT_NULL,
    HISTORY_CTES,
    LANDING_CTES,
    RAW_RESULT_KEY,
    build_post_load_ctes,
)

LANDING_VALIDATION_REPORT = f"WITH {LANDING_CTES} FROM loads"

LANDING_FIELD_DRIFT = f"""
WITH {LANDING_CTES},
    objects AS (
        SELECT *, count(*) OVER (PARTITION BY batch_id, entity) AS total
        FROM json_records WHERE object IS NOT NULL),
    fields AS (SELECT *, unnest(list_distinct(json_keys(object))) AS field_name FROM objects),
    typed AS (SELECT *, json_type(object, '/' || field_name) = 'NULL' AS is_null FROM fields)
SELECT batch_id, entity, field_name,
       CASE entity
           WHEN 'constructors' THEN field_name IN ('constructorId', 'name', 'nationality', 'url')
           WHEN 'drivers'
               THEN field_name IN ('driverId', 'name', 'dateOfBirth', 'nationality', 'url')
           ELSE field_name IN ('date', 'raceName', 'round', 'season', 'url', 'constructorId',
                               'driverId', 'grid', 'laps', 'number', 'points', 'position',
                               'positionText', 'status')
       END AS is_declared,
       count(*) FILTER (NOT is_null) AS with_value, count(*) FILTER (is_null) AS with_null,
       max(total) - count(*) AS absent
FROM typed GROUP BY batch_id, entity, field_name
"""

RESULTS_PER_SEASON = (
    "SELECT season, count(*) AS row_count FROM raw_results GROUP BY season"
)

CONFORM_LOSS_COUNTS = f"""
WITH keyed(entity, batch_id, business_key) AS (
    SELECT 'circuits', batch_id, circuitId FROM raw_circuits
    UNION ALL SELECT 'races', batch_id, if(circuitId IS NULL, NULL, season || '/' || round)
              FROM raw_races
    UNION ALL SELECT 'constructors', batch_id, constructorId FROM raw_constructors
    UNION ALL SELECT 'drivers', batch_id, driverId FROM raw_drivers
    UNION ALL SELECT entity, batch_id,
                     if({RESULT_KEY_NOT_NULL}, json_array({RAW_RESULT_KEY})::TEXT, NULL)
              FROM (SELECT 'results' AS entity, * FROM raw_results
                    UNION ALL SELECT 'sprints', * FROM raw_sprints))
SELECT entity, batch_id, count(*) AS raw_rows, count(*) - count(business_key) AS rejected_rows,
       count(business_key) - count(DISTINCT business_key) AS duplicate_rows,
       count(DISTINCT business_key) AS kept_rows
FROM keyed GROUP BY ALL
"""

CONFLICTING_DUPLICATES = f"""
SELECT session_type, batch_id, season, round, constructorId AS constructor_id,
       driverId AS driver_id, count(*) AS row_count,
       count(DISTINCT (grid, laps, number, points, position, positionText, status)) AS versions,
       min(points) AS lowest_points, max(points) AS highest_points
FROM (SELECT 'RACE' AS session_type, * FROM raw_results
      UNION ALL SELECT 'SPRINT', * FROM raw_sprints)
WHERE {RESULT_KEY_NOT_NULL} GROUP BY ALL HAVING versions > 1
"""

ORPHAN_FACT_KEYS = f"""
WITH {HISTORY_CTES},
    orphans(dimension, missing_key, points) AS (
        SELECT 'driver', driver_id, points FROM facts ANTI JOIN silver_drivers USING (driver_id)
        UNION ALL SELECT 'constructor', constructor_id, points
                  FROM facts ANTI JOIN silver_constructors USING (constructor_id)
        UNION ALL SELECT 'race', season || '/' || round, points
                  FROM facts ANTI JOIN silver_races USING (season, round))
SELECT dimension, missing_key, count(*) AS facts, sum(points) AS total_points
FROM orphans GROUP BY ALL
"""

LAYER_RECONCILIATION = f"""
WITH {HISTORY_CTES},
    layers(layer, season, starts, points) AS (
        SELECT 'bronze', season, 1, 0 FROM (FROM raw_results UNION ALL FROM raw_sprints)
        UNION ALL SELECT 'fact', season, 1, coalesce(points, 0) FROM facts
        UNION ALL SELECT kind, season, race_starts, coalesce(total_points, 0) FROM standings)
SELECT season, sum(if(layer = 'bronze', starts, 0))::BIGINT AS bronze_rows,
       sum(if(layer = 'fact', starts, 0))::BIGINT AS fact_rows,
       sum(if(layer = 'fact', points, 0)) AS fact_points,
       sum(if(layer = 'driver', starts, 0))::BIGINT AS driver_view_starts,
       sum(if(layer = 'driver', points, 0)) AS driver_view_points,
       sum(if(layer = 'constructor', starts, 0))::BIGINT AS constructor_view_starts,
       sum(if(layer = 'constructor', points, 0)) AS constructor_view_points
FROM layers WHERE season IS NOT NULL GROUP BY season
"""

INCREMENTAL_VERSUS_FULL_DRIFT = f"""
WITH {build_post_load_ctes("SELECT '2025-07-28' AS batch_id")},
    rebuilt AS (
        SELECT * RENAME (constructorId AS constructor_id, driverId AS driver_id)
        FROM (SELECT 'RACE' AS session_type, * FROM bronze_results
              UNION ALL SELECT 'SPRINT', * FROM bronze_sprints)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY {RAW_RESULT_KEY}, session_type
            ORDER BY batch_id DESC, date DESC, raceName DESC, grid DESC, laps DESC, number DESC,
                     points DESC, position DESC, positionText DESC, status DESC))
SELECT {FACT_KEY}, if(r.batch_id IS NULL, 'only_incremental', 'values') AS difference,
       f.points AS incremental_points, r.points AS rebuilt_points
FROM facts f LEFT JOIN rebuilt r USING ({FACT_KEY})
WHERE r.batch_id IS NULL
   OR (grid_position, completed_laps, car_number, f.points, finish_position, finish_position_text,
       f.status) IS DISTINCT FROM (grid, laps, number, r.points, position, positionText, r.status)
"""

SESSION_CONSISTENCY_CHECKS = f"""
WITH {HISTORY_CTES},
    counted AS (
        SELECT *,
               count(*) OVER (PARTITION BY season, round, session_type, finish_position) AS placed,
               count(*) OVER (PARTITION BY season, round, session_type, driver_id) AS entered
        FROM facts)
SELECT season, round, session_type, count(*) AS entries, count(*) FILTER (is_win) AS winners,
       count(DISTINCT finish_position) FILTER (placed > 1) AS shared_positions,
       count(DISTINCT driver_id) FILTER (entered > 1) AS repeated_drivers
FROM counted GROUP BY ALL HAVING winners != 1 OR shared_positions > 0 OR repeated_drivers > 0
"""

UNMAPPED_NATIONALITIES = f"""
WITH {HISTORY_CTES}
SELECT nationality, count(driver_id) AS drivers, count(constructor_id) AS constructors
FROM (FROM dim_drivers UNION ALL BY NAME FROM dim_constructors)
WHERE nationality IS NOT NULL AND nationality_region IS NULL GROUP BY ALL
"""

NAMESAKE_DRIVERS = f"""
WITH {HISTORY_CTES}
SELECT driver_id, driver_name, nationality,
       count(*) OVER (PARTITION BY driver_name, nationality) AS group_size,
       count(date_of_birth) OVER (PARTITION BY driver_name, nationality, date_of_birth) > 1
           AS shares_birth_date
FROM silver_drivers QUALIFY group_size > 1
"""
