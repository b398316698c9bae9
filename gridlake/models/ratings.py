"""Elo ratings from teammate head-to-head results, which control for car performance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from gridlake.operators.joins import union_all
from gridlake.reports.teammates import build_teammate_pairs
from gridlake.scratch import materialize

INITIAL_RATING = 1500
SEASON_K_FACTOR = 200
ELO_SCALE = 400

# Computes all ratings after one season. Driver a's wins above expectation count against driver b.
# Drivers with no duels that season keep their rating and get a null duel count.
_SEASON_UPDATE_SQL = """
    WITH rated AS (
        SELECT pair.*,
               coalesce(of_a.rating, :initial) AS a_rating,
               coalesce(of_b.rating, :initial) AS b_rating
        FROM {pairs} AS pair
        LEFT JOIN {before} AS of_a ON of_a.driver_id = pair.a
        LEFT JOIN {before} AS of_b ON of_b.driver_id = pair.b
        WHERE pair.season = :season
    ),
    judged AS (
        SELECT *, a_wins - duels / (1 + pow(10, (b_rating - a_rating) / :gap)) AS a_surplus
        FROM rated
    ),
    sides (driver_id, rating, duels, surplus) AS (
        SELECT stack(2, a, a_rating, duels, a_surplus, b, b_rating, duels, -a_surplus) FROM judged
        UNION ALL
        SELECT driver_id, rating, NULL, NULL FROM {before}
    )
    SELECT driver_id,
           sum(duels) AS duels,
           max(rating) + coalesce(:step * sum(surplus) / sum(duels), 0) AS rating
    FROM sides
    GROUP BY driver_id
"""


def compute_season_ratings(race_facts: DataFrame) -> DataFrame:
    """Return the number of ``duels`` and the end-of-season ``rating`` per driver and season.

    A duel is a race in which two teammates were classified in different positions. Expected scores
    use start-of-season ratings, so seasons are processed sequentially while all duels within a
    season are scored in parallel.
    """
    pairs = materialize(_count_duels_per_pair(race_facts), cluster_by="season")
    seasons = sorted(
        season for (season,) in pairs.select("season").distinct().collect()
    )
    elo_params = {"initial": INITIAL_RATING, "step": SEASON_K_FACTOR, "gap": ELO_SCALE}

    snapshots = [
        pairs.limit(0).selectExpr(
            "season", "a AS driver_id", "duels", "double(0) AS rating"
        )
    ]
    for season in seasons:
        sql_args = elo_params | {"season": season}
        ratings = pairs.sparkSession.sql(
            _SEASON_UPDATE_SQL, sql_args, pairs=pairs, before=snapshots[-1]
        )
        snapshots.append(materialize(ratings).withColumn("season", lit(season)))
    return union_all(snapshots).filter(col("duels").isNotNull())


def _count_duels_per_pair(race_facts: DataFrame) -> DataFrame:
    drivers = (col("a.driver_id").alias("a"), col("b.driver_id").alias("b"))
    a_won = col("a.finish_position") < col("b.finish_position")
    return (
        build_teammate_pairs(race_facts.filter(col("finish_position").isNotNull()))
        .filter("a.finish_position != b.finish_position")
        .select("season", *drivers, a_won.alias("a_won"))
        .groupBy("season", "a", "b")
        .agg(count("*").alias("duels"), count_if("a_won").alias("a_wins"))
    )
