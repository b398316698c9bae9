"""DuckDB reference SQL for batch ledger operations and the landing folder queue."""

from gridlake.queries.common_sql import LEDGER_CTES

IDENTIFY_NEXT_BATCH = f"""
WITH {LEDGER_CTES}
SELECT coalesce(min(batch_id), '') AS batch_id, count(*) > 0 AS has_batch FROM pending
"""

OPEN_BATCH = """
FROM batch_control
UNION ALL SELECT '2025-09-08', 'in_progress', TIMESTAMP '2026-01-05', TIMESTAMP '2026-01-05'
"""

COMPLETE_BATCH = """
SELECT batch_id, if(is_open, 'completed', status) AS status, created_timestamp,
       if(is_open, TIMESTAMP '2026-01-05', updated_timestamp) AS updated_timestamp
FROM (SELECT *, batch_id = '2025-10-20' AND status = 'in_progress' AS is_open FROM batch_control)
"""

RESET_LEDGER = f"""
WITH {LEDGER_CTES}
SELECT batch_id, row_number() OVER (ORDER BY batch_id)::INT AS queue_position,
       state IS NOT NULL AS was_tracked
FROM folders
"""

REQUEUE_STOPPED_BATCHES = f"{RESET_LEDGER} WHERE state IS DISTINCT FROM 'completed'"

BATCH_BACKLOG = rf"""
WITH {LEDGER_CTES}
SELECT f.batch_id, coalesce(f.state, 'pending') AS state,
       if(f.state IS NULL, (SELECT count(*) FROM pending p WHERE p.batch_id <= f.batch_id),
          NULL)::INT AS queue_position,
       (SELECT count(DISTINCT file_name) FROM landing_records r
        WHERE r.batch_id = f.batch_id) AS files,
       (SELECT count(*) FROM landing_records r
        WHERE r.batch_id = f.batch_id AND regexp_matches(body, '\S')) AS records,
       f.state IS NULL AND EXISTS (
           FROM states s WHERE s.state = 'completed' AND s.batch_id > f.batch_id) AS is_late
FROM folders f
"""
