"""DuckDB reference queries for bronze ingestion."""

from gridlake.queries.common_sql import LANDING_CTES, build_post_load_ctes

INGEST_CIRCUITS = f"WITH {LANDING_CTES} FROM loaded_circuits"
INGEST_RACES = f"WITH {LANDING_CTES} FROM loaded_races"
INGEST_CONSTRUCTORS = f"WITH {LANDING_CTES} FROM loaded_constructors"
INGEST_DRIVERS = f"WITH {LANDING_CTES} FROM loaded_drivers"
INGEST_RESULTS = f"WITH {LANDING_CTES} FROM loaded_results"
INGEST_SPRINTS = f"WITH {LANDING_CTES} FROM loaded_sprints"

BRONZE_REPLACE_BATCH = f"""
WITH {build_post_load_ctes("SELECT '2025-07-28' AS batch_id")}
SELECT entity, batch_id, source_file, count(*) AS row_count, sum(points) AS total_points
FROM (SELECT 'results' AS entity, * FROM bronze_results
      UNION ALL SELECT 'sprints', * FROM bronze_sprints)
GROUP BY ALL
"""

QUARANTINE_MALFORMED_RESULTS = f"""
WITH {LANDING_CTES}
SELECT batch_id, file_name, body, if(object IS NULL, 'syntax', 'type') AS reason
FROM json_records JOIN judged USING (record_no)
WHERE entity = 'results' AND is_malformed
"""
