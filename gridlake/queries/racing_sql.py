"""DuckDB reference SQL for the region, circuit, career and teammate reports."""

from gridlake.queries.common_sql import HISTORY_CTES

REGION_POINTS_ROLLUP = f"""
WITH {HISTORY_CTES},
    by_driver AS (
        SELECT facts.*, unnest([coalesce(nationality_region, '(none)'), '(all)']) AS driver_region
        FROM facts LEFT JOIN dim_drivers USING (driver_id)),
    by_both AS (
        SELECT by_driver.*,
               unnest([coalesce(nationality_region, '(none)'), '(all)']) AS constructor_region
        FROM by_driver LEFT JOIN dim_constructors USING (constructor_id))
SELECT season, driver_region, constructor_region, count(*) AS starts,
       count(*) FILTER (is_win) AS wins, count(DISTINCT driver_id) AS drivers,
       sum(points) AS total_points
FROM by_both GROUP BY ALL
"""

CIRCUIT_WIN_LEADERS = f"""
WITH {HISTORY_CTES}
SELECT *, rank() OVER (PARTITION BY circuit_id ORDER BY wins DESC, podiums DESC)::INT
          AS circuit_rank
FROM (SELECT circuit_id, driver_id, circuit_name, count(*) FILTER (finish_position = 1) AS wins,
             count(*) FILTER (finish_position IN (1, 2, 3)) AS podiums
      FROM silver_results JOIN silver_races USING (season, round)
      JOIN silver_circuits USING (circuit_id) GROUP BY ALL)
WHERE wins > 0 QUALIFY circuit_rank <= 3
"""

YOUNGEST_RACE_WINNERS = f"""
WITH {HISTORY_CTES}
SELECT *, rank() OVER (PARTITION BY season ORDER BY age_days)::INT AS age_rank
FROM (SELECT season, driver_id, driver_name, round, (r.race_date - date_of_birth)::INT AS age_days
      FROM silver_results JOIN silver_races r USING (season, round)
      JOIN silver_drivers USING (driver_id)
      WHERE finish_position = 1 AND age_days > 0
      QUALIFY row_number() OVER (PARTITION BY season, driver_id ORDER BY age_days, round) = 1)
QUALIFY age_rank <= 3
"""

DRIVER_POINTS_PROGRESSION = f"""
WITH {HISTORY_CTES},
    rounds AS (
        SELECT season, driver_id, round, sum(coalesce(points, 0)) AS round_points
        FROM facts GROUP BY ALL),
    running AS (
        SELECT *, sum(round_points) OVER (PARTITION BY season, driver_id ORDER BY round)
                  AS running_points
        FROM rounds)
SELECT *, max(running_points) OVER (PARTITION BY season ORDER BY round) - running_points
          AS gap_to_best
FROM running
"""

CONSTRUCTOR_RELIABILITY = f"""
WITH {HISTORY_CTES},
    failures AS (
        SELECT season, constructor_id, lower(trim(status, ' ')) AS top_failure
        FROM silver_results WHERE finish_position IS NULL AND status IS NOT NULL
        GROUP BY season, constructor_id, top_failure
        QUALIFY row_number() OVER (
            PARTITION BY season, constructor_id ORDER BY count(*) DESC, top_failure) = 1)
SELECT season, constructor_id, count(*) AS entries,
       count(finish_position) / count(*) AS finish_rate, top_failure,
       avg(grid_position::BIGINT - finish_position) FILTER (grid_position > 0) AS mean_places_gained
FROM silver_results LEFT JOIN failures USING (season, constructor_id) GROUP BY ALL
"""

LONGEST_POINTS_STREAKS = f"""
WITH {HISTORY_CTES},
    entered AS (
        SELECT driver_id, season, round, coalesce(bool_or(points > 0), false) AS scored
        FROM silver_results GROUP BY ALL),
    numbered AS (
        SELECT *, count(*) FILTER (NOT scored) OVER (PARTITION BY driver_id ORDER BY season, round)
                  AS misses
        FROM entered)
SELECT driver_id, count(*) AS streak_races,
       min(season) AS first_season, first(round ORDER BY season, round) AS first_round,
       max(season) AS last_season, last(round ORDER BY season, round) AS last_round
FROM numbered WHERE scored GROUP BY driver_id, misses
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY count(*) DESC, misses) = 1
"""

DRIVER_TEAM_STINTS = f"""
WITH {HISTORY_CTES},
    moves AS (
        SELECT *, row_number() OVER career AS entry,
               constructor_id IS DISTINCT FROM lag(constructor_id) OVER career AS has_moved
        FROM silver_results
        WINDOW career AS (PARTITION BY driver_id ORDER BY season, round, constructor_id)),
    numbered AS (
        SELECT *, sum(has_moved::INT) OVER (PARTITION BY driver_id ORDER BY entry) AS stint
        FROM moves)
SELECT driver_id, stint::INT AS stint_number, constructor_id, min(season) AS first_season,
       max(season) AS last_season, count(*) AS races, sum(points) AS total_points
FROM numbered GROUP BY ALL
"""

TEAMMATE_HEAD_TO_HEAD = f"""
WITH {HISTORY_CTES},
    cars AS (
        SELECT season, round, constructor_id, driver_id, coalesce(points, 0) AS points,
               coalesce(finish_position::DOUBLE, 'infinity') AS place
        FROM silver_results)
SELECT season, constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS races,
       count(*) FILTER (a.place < b.place) AS a_ahead,
       count(*) FILTER (b.place < a.place) AS b_ahead,
       sum(a.points) - sum(b.points) AS points_gap
FROM cars a JOIN cars b USING (season, round, constructor_id)
WHERE a.driver_id < b.driver_id GROUP BY ALL
"""
