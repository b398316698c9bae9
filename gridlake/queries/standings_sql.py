"""DuckDB reference SQL for standings, all-time rankings and dashboard datasets."""

from gridlake.queries.common_sql import ORDER_BY_POINTS, HISTORY_CTES, MEASURES

_CAREER_AGGREGATES = """
    sum(race_starts)::BIGINT AS race_starts, sum(number_of_wins)::BIGINT AS total_wins,
    sum(number_of_podiums)::BIGINT AS total_podiums, sum(total_points) AS total_points,
    count(*) FILTER (standing = 1) AS total_championships,
    100 * total_championships + 10 * total_wins + 3 * total_podiums AS greatness_score
"""

DRIVER_STANDINGS = f"WITH {HISTORY_CTES} FROM driver_standings"

CONSTRUCTOR_STANDINGS = f"WITH {HISTORY_CTES} FROM constructor_standings"

RACE_ONLY_STANDINGS = f"""
WITH {HISTORY_CTES}
SELECT * EXCLUDE (overall), rank() OVER (PARTITION BY season {ORDER_BY_POINTS})::INT AS standing,
       overall AS standing_with_sprints
FROM (SELECT season, driver_id, {MEASURES} FROM silver_results GROUP BY ALL)
JOIN (SELECT season, driver_id, standing AS overall FROM driver_standings) USING (season, driver_id)
"""

DOMINANT_DRIVERS = f"""
WITH {HISTORY_CTES}
SELECT driver_name, nationality, {_CAREER_AGGREGATES}
FROM driver_standings GROUP BY driver_name, nationality HAVING min(standing) = 1
ORDER BY greatness_score DESC, driver_name, nationality NULLS LAST LIMIT 10
"""

SEASON_CHAMPIONS = f"""
WITH {HISTORY_CTES}
SELECT kind, season, entity_id, entity_name, total_points, number_of_wins,
       total_points - (SELECT max(o.total_points) FROM standings o
                       WHERE o.kind = c.kind AND o.season = c.season AND o.standing > 1) AS margin,
       row_number() OVER (PARTITION BY kind, entity_id ORDER BY season)::INT AS title_number
FROM standings c WHERE standing = 1
"""

CAREER_TOTALS = f"""
WITH {HISTORY_CTES}
SELECT *, rank() OVER (PARTITION BY kind ORDER BY greatness_score DESC) AS all_time_rank
FROM (SELECT kind, entity_id, entity_name, count(*) AS seasons, min(standing) AS best_standing,
             {_CAREER_AGGREGATES}
      FROM standings GROUP BY kind, entity_id, entity_name)
"""

DASHBOARD_DOMINANT_CHARTS = f"""
SELECT driver_name, titles AS total_championships,
       titles / sum(titles) OVER () AS championship_share,
       score AS greatness_score,
       row_number() OVER (ORDER BY score DESC, driver_name)::INT AS bar_order
FROM (SELECT driver_name, sum(total_championships)::BIGINT AS titles,
             sum(greatness_score)::BIGINT AS score
      FROM ({DOMINANT_DRIVERS}) GROUP BY ALL)
"""

DASHBOARD_DRIVER_TABLE = f"""
WITH {HISTORY_CTES}
SELECT driver_id, season, standing, driver_name, nationality, total_points, number_of_wins,
       row_number() OVER (ORDER BY total_points DESC NULLS LAST, driver_id)::INT AS bar_order
FROM driver_standings WHERE season = 2025
"""

DASHBOARD_DRIVER_WINS = f"""
WITH {HISTORY_CTES}
SELECT *, wins / nullif(sum(wins) OVER (), 0) AS wins_share
FROM (SELECT driver_name, sum(number_of_wins)::BIGINT AS wins
      FROM driver_standings WHERE season = 2025 GROUP BY ALL)
"""

DASHBOARD_CONSTRUCTOR_TABLE = f"""
WITH {HISTORY_CTES}
SELECT constructor_id, season, standing, constructor_name, nationality, total_points, number_of_wins
FROM constructor_standings WHERE season = 2025
"""

DASHBOARD_CONSTRUCTOR_CHARTS = f"""
WITH {HISTORY_CTES}
SELECT *, wins / nullif(sum(wins) OVER (), 0) AS wins_share,
       row_number() OVER (ORDER BY total_points DESC NULLS LAST, constructor_name NULLS LAST)::INT
           AS bar_order
FROM (SELECT constructor_name, sum(total_points) AS total_points,
             sum(number_of_wins)::BIGINT AS wins
      FROM constructor_standings WHERE season = 2025 GROUP BY ALL)
"""

DASHBOARD_SEASON_OPTIONS = f"""
WITH {HISTORY_CTES}
SELECT *, sum(season_rows) OVER (PARTITION BY kind)::BIGINT AS dataset_rows,
       row_number() OVER (PARTITION BY kind ORDER BY season DESC)::INT AS option_order,
       season = 2025 AS is_default
FROM (SELECT kind, season, count(*) AS season_rows FROM standings GROUP BY ALL)
"""
