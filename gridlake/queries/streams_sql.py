"""DuckDB reference SQL for the expected final output of the streaming queries."""

from gridlake.queries.common_sql import FACT_KEY, HISTORY_CTES, LANDING_CTES, RESULT_KEY

STREAM_INGEST_RESULTS = f"""
WITH {LANDING_CTES}
SELECT batch_id, file_name, count(*) FILTER (NOT is_malformed) AS loaded_rows,
       count(*) FILTER (is_malformed) AS quarantined_rows,
       sum(points) FILTER (NOT is_malformed) AS total_points
FROM parsed_results JOIN records USING (batch_id, record_no) GROUP BY ALL
"""

STREAM_SILVER_RESULTS = f"""
WITH {HISTORY_CTES}
SELECT {RESULT_KEY}, grid_position, finish_position, points, status, batch_id FROM silver_results
"""

STREAM_GOLD_FACTS = f"""
WITH {HISTORY_CTES}
SELECT {FACT_KEY}, finish_position, points, is_win, is_podium, has_points FROM facts
"""

STREAM_CONSTRUCTOR_STANDINGS = f"""
WITH {HISTORY_CTES}
SELECT * EXCLUDE (constructor_name, nationality) FROM constructor_standings
"""

STREAM_DELIVERY_LAG = """
SELECT date_trunc('month', date)::DATE AS race_month, count(*) AS row_count,
       count(*) FILTER (days > 30) AS late_rows, max(days)::INT AS max_lag_days,
       avg(days) AS mean_lag_days
FROM (SELECT date, ingestion_timestamp::DATE - date AS days FROM raw_results WHERE date IS NOT NULL)
GROUP BY ALL
"""
