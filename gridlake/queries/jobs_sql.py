"""DuckDB reference SQL for the expected output of the end-to-end jobs."""

from gridlake.queries.common_sql import (
    ENTITY_NAMES,
    FACT_KEY,
    RESULT_KEY_NOT_NULL,
    HISTORY_CTES,
    LANDING_CTES,
    RAW_RESULT_KEY,
    build_post_load_ctes,
    render_per_entity,
    build_layer_ctes,
    load_order_cte,
)

_NEXT_PENDING_BATCH_SQL = "FROM pending ORDER BY batch_id LIMIT 1"

_BATCH_SUMMARY_SQL = f"""
    ledger AS (
        SELECT batch_id, coalesce(state, 'untracked') AS status
        FROM states ANTI JOIN processed USING (batch_id)
        UNION ALL
        SELECT batch_id, if(count(entity) = 6, 'completed', 'in_progress')
        FROM processed LEFT JOIN accepted USING (batch_id) GROUP BY batch_id),
    stored AS (
        {render_per_entity("SELECT batch_id, '@' AS entity, 'bronze' AS layer FROM bronze_@")}
        UNION ALL {render_per_entity("SELECT batch_id, '@', 'silver' FROM silver_@")})
SELECT batch_id, entity, status, count(*) FILTER (layer = 'bronze') AS bronze_rows,
       count(*) FILTER (layer = 'silver') AS silver_rows
FROM (SELECT *, unnest({list(ENTITY_NAMES)}) AS entity FROM ledger)
LEFT JOIN stored USING (batch_id, entity) GROUP BY ALL
"""

ORCHESTRATE_NEXT_BATCH = (
    f"WITH {build_post_load_ctes(_NEXT_PENDING_BATCH_SQL)}, {_BATCH_SUMMARY_SQL}"
)

DRAIN_PENDING_BATCHES = (
    f"WITH {build_post_load_ctes('FROM pending')}, {_BATCH_SUMMARY_SQL}"
)

INCREMENTAL_REFRESH = f"""
WITH {build_post_load_ctes("SELECT '2025-09-08' AS batch_id")}
SELECT {FACT_KEY}, finish_position, points, is_podium,
       driver_name, d.nationality_region AS driver_region,
       constructor_name, c.nationality_region AS constructor_region, r.race_name, circuit_name
FROM facts
LEFT JOIN dim_drivers d USING (driver_id)
LEFT JOIN dim_constructors c USING (constructor_id)
LEFT JOIN dim_races r USING (season, round)
"""

FULL_REFRESH = f"""
WITH {build_post_load_ctes("SELECT DISTINCT batch_id FROM landing_records", rebuilt=True)}
FROM standings
"""

RESUME_STOPPED_BATCH = f"""
WITH {build_post_load_ctes("SELECT batch_id FROM states WHERE state = 'in_progress'")},
    completed AS (
        SELECT batch_id FROM states WHERE state = 'completed'
        UNION ALL
        SELECT batch_id FROM processed JOIN accepted USING (batch_id)
        GROUP BY batch_id HAVING count(*) = 6)
SELECT {FACT_KEY}, finish_position, points, batch_id,
       batch_id IN (FROM completed) AS batch_completed
FROM facts
"""

RERUN_REDELIVERED_BATCH = f"""
WITH {build_post_load_ctes("SELECT '2025-07-28' AS batch_id")},
    held({FACT_KEY}, batch_id, found) AS (
        SELECT {RAW_RESULT_KEY}, 'RACE', batch_id, true FROM bronze_results
        UNION SELECT {RAW_RESULT_KEY}, 'SPRINT', batch_id, true FROM bronze_sprints)
SELECT {FACT_KEY}, grid_position, finish_position, points, batch_id, found IS NOT NULL AS in_bronze
FROM facts LEFT JOIN held USING ({FACT_KEY}, batch_id)
"""

_RESCUED_RESULTS_SQL = """
    SELECT *, 0 AS delivery FROM raw_results
    UNION ALL BY NAME
    SELECT *, 1 AS delivery FROM parsed_results WHERE batch_id = '2025-11-10' AND NOT is_malformed
"""

RESCUE_DAMAGED_BATCH = f"""
WITH {LANDING_CTES}, {build_layer_ctes(results=_RESCUED_RESULTS_SQL)}
SELECT {FACT_KEY}, finish_position, points FROM facts
"""

_REMAINING_ROWS_SQL = {
    entity: f"SELECT *, 0 AS delivery FROM raw_{entity} WHERE batch_id != '2025-07-28'"
    for entity in ("results", "sprints")
}

WITHDRAW_LOADED_BATCH = f"""
WITH {build_layer_ctes(**_REMAINING_ROWS_SQL)}
SELECT {FACT_KEY}, finish_position, points FROM facts
"""

_IS_INT_TEMPLATE = """coalesce(json_type(lap, '$.@') = 'NULL' OR (
    json_type(lap, '$.@') IN ('BIGINT', 'UBIGINT') AND try_cast(lap ->> '$.@' AS INT) IS NOT NULL
) OR json_type(lap, '$.@') IS NULL, true)"""

ADOPT_NEW_RESULT_FIELD = f"""
WITH {LANDING_CTES},
    widened AS (
        SELECT *, coalesce(json_type(lap) = 'OBJECT', false) AS has_lap,
               try_cast(lap ->> '$.lap' AS INT) AS fastest_lap,
               try_cast(lap ->> '$.rank' AS INT) AS fastest_lap_rank,
               NOT is_malformed AND coalesce(json_type(lap), 'NULL') IN ('NULL', 'OBJECT')
               AND {_IS_INT_TEMPLATE.replace("@", "lap")} AND {_IS_INT_TEMPLATE.replace("@", "rank")} AS is_sound
        FROM parsed_results
        JOIN (SELECT record_no, object -> '$.fastestLap' AS lap FROM json_records)
        USING (record_no)),
    delivered AS (
        SELECT *, 0 AS delivery FROM raw_results
        UNION ALL BY NAME
        SELECT *, 1 AS delivery FROM widened
        WHERE batch_id NOT IN (SELECT batch_id FROM widened WHERE NOT is_sound))
SELECT season, round, constructorId AS constructor_id, driverId AS driver_id,
       position AS finish_position, points, fastest_lap, fastest_lap_rank, batch_id
FROM delivered WHERE {RESULT_KEY_NOT_NULL}
QUALIFY 1 = row_number() OVER (
    PARTITION BY {RAW_RESULT_KEY}
    ORDER BY batch_id DESC, delivery DESC, date DESC, raceName DESC, grid DESC, laps DESC,
             number DESC, points DESC, position DESC, positionText DESC, status DESC,
             has_lap DESC, fastest_lap DESC, fastest_lap_rank DESC)
"""

COMPACT_UPSERTED_TABLES = f"""
WITH {HISTORY_CTES}, {load_order_cte("raw_results", "raw_sprints")},
    audit AS (
        SELECT {FACT_KEY}, min(loaded_at) AS created_timestamp,
               arg_max(loaded_at, batch_id) AS updated_timestamp
        FROM (SELECT *, 'RACE' AS session_type FROM versions_results
              UNION ALL SELECT *, 'SPRINT' FROM versions_sprints)
        JOIN load_order USING (batch_id) GROUP BY ALL)
SELECT {FACT_KEY}, finish_position, points, batch_id, created_timestamp, updated_timestamp
FROM facts JOIN audit USING ({FACT_KEY})
"""

_FIRST_BATCH_SQL = "SELECT batch_id FROM folders ORDER BY batch_id LIMIT 1"

SET_UP_AND_FIRST_LOAD = f"""
WITH {build_post_load_ctes(_FIRST_BATCH_SQL, with_history=False)}
SELECT 'control' AS layer, 'batch_control' AS table_name, count(*) AS row_count FROM processed
UNION ALL {render_per_entity("SELECT 'bronze', '@', count(*) FROM bronze_@")}
UNION ALL {render_per_entity("SELECT 'silver', '@', count(*) FROM silver_@")}
UNION ALL SELECT 'gold', 'ref_nationality_region', count(*) FROM nationality_regions
          WHERE EXISTS (FROM processed)
UNION ALL SELECT 'gold', 'dim_races', count(*) FROM dim_races
UNION ALL SELECT 'gold', 'dim_constructors', count(*) FROM dim_constructors
UNION ALL SELECT 'gold', 'dim_drivers', count(*) FROM dim_drivers
UNION ALL SELECT 'gold', 'fact_session_results', count(*) FROM facts
"""
