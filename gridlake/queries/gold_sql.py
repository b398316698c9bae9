"""DuckDB reference SQL for the expected gold tables after the upserts."""

from gridlake.queries.common_sql import FACT_KEY, HISTORY_CTES, load_order_cte

GOLD_NATIONALITY_REGIONS = """
SELECT m.region, count(*) AS nationalities, min(nationality) AS first_nationality,
       max(nationality) AS last_nationality
FROM nationality_regions m GROUP BY ALL
"""

# A version's batch id is written to silver only if no higher batch with that key was loaded first.
GOLD_DIM_RACES = f"""
WITH {HISTORY_CTES}, {load_order_cte("raw_races", "raw_circuits")},
    stored_races AS (
        FROM versions_races JOIN load_order USING (batch_id)
        QUALIFY batch_id = max(batch_id) OVER (PARTITION BY season, round ORDER BY load_number)),
    stored_circuits AS (
        FROM versions_circuits JOIN load_order USING (batch_id)
        QUALIFY batch_id = max(batch_id) OVER (PARTITION BY circuit_id ORDER BY load_number))
SELECT season, round, race_name, race_date, circuit_name, locality, country
FROM stored_races JOIN stored_circuits USING (circuit_id, load_number)
QUALIFY load_number = max(load_number) OVER (PARTITION BY season, round)
"""

GOLD_DIM_RACES_ANY_BATCH = f"WITH {HISTORY_CTES} FROM dim_races"
GOLD_DIM_CONSTRUCTORS = f"WITH {HISTORY_CTES} FROM dim_constructors"
GOLD_DIM_DRIVERS = f"WITH {HISTORY_CTES} FROM dim_drivers"

GOLD_FACT_SESSION_RESULTS = f"""
WITH {HISTORY_CTES}
SELECT {FACT_KEY}, grid_position, completed_laps, car_number, points, finish_position,
       finish_position_text, status, is_win, is_podium, has_points
FROM facts
"""
