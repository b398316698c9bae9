"""DuckDB reference SQL for the expected silver tables after the upserts."""

from gridlake.queries.common_sql import HISTORY_CTES, RESULT_KEY, load_order_cte

SILVER_CIRCUITS = f"WITH {HISTORY_CTES} FROM silver_circuits"
SILVER_RACES = f"WITH {HISTORY_CTES} FROM silver_races"
SILVER_CONSTRUCTORS = f"WITH {HISTORY_CTES} FROM silver_constructors"
SILVER_DRIVERS = f"WITH {HISTORY_CTES} FROM silver_drivers"
SILVER_RESULTS = f"WITH {HISTORY_CTES} FROM silver_results"
SILVER_SPRINTS = f"WITH {HISTORY_CTES} FROM silver_sprints"

UPSERT_AUDIT_TIMESTAMPS = f"""
WITH {HISTORY_CTES}, {load_order_cte("raw_results")}
SELECT {RESULT_KEY}, max(batch_id) AS batch_id, min(loaded_at) AS created_timestamp,
       arg_max(loaded_at, batch_id) AS updated_timestamp
FROM versions_results JOIN load_order USING (batch_id)
GROUP BY {RESULT_KEY}
"""

UPSERT_LISTED_COLUMNS = f"""
WITH {HISTORY_CTES}, {load_order_cte("raw_results")}
SELECT {RESULT_KEY}, points, finish_position, status, batch_id AS last_batch_id,
       first_value(grid_position) OVER loads AS grid_position,
       first_value(completed_laps) OVER loads AS completed_laps,
       first_value(batch_id) OVER loads AS first_batch_id
FROM versions_results JOIN load_order USING (batch_id)
WINDOW loads AS (PARTITION BY {RESULT_KEY} ORDER BY load_number)
QUALIFY lead(load_number) OVER loads IS NULL
"""
