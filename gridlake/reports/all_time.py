"""Reports across all seasons, computed from standings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc, row_number

from gridlake.functions.racing import GreatnessWeights
from gridlake.operators.joins import lookup
from gridlake.operators.ranking import with_rank

DEFAULT_WEIGHTS = GreatnessWeights()


def dominant_drivers(
    standings_df: DataFrame,
    top_n: int = 10,
    group_columns: Sequence[str] = ("driver_name", "nationality"),
    weights: GreatnessWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Return the top champions by greatness score, breaking ties by ``group_columns`` ascending.

    By default, drivers with the same name and nationality are grouped together. Add ``driver_id``
    to ``group_columns`` to separate them. The leader of an ongoing season counts as its champion.
    """
    return (
        standings_df.groupBy(*group_columns)
        .agg(*_career_aggregates())
        .filter(col("total_championships") > 0)
        .withColumn("greatness_score", weights.score())
        .orderBy(desc("greatness_score"), *map(asc_nulls_last, group_columns))
        .limit(top_n)
    )


def career_totals(
    combined_standings_df: DataFrame, weights: GreatnessWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Aggregate totals by driver or constructor id, ranked by greatness score within each kind."""
    careers_df = combined_standings_df.groupBy("kind", "entity_id", "entity_name").agg(
        count("*").alias("seasons"),
        F.min("standing").alias("best_standing"),
        *_career_aggregates()
    )
    scored_df = careers_df.withColumn("greatness_score", weights.score())
    return with_rank(
        scored_df, "all_time_rank", ["kind"], ["greatness_score"], rank_type="bigint"
    )


def season_champions(combined_standings_df: DataFrame) -> DataFrame:
    """Return each title with the margin over the runner-up and the winner's running title count."""
    runners_up_df = (
        combined_standings_df.filter(col("standing") > 1)
        .groupBy("kind", "season")
        .agg(F.max("total_points").alias("next_points"))
    )
    title_window = Window.partitionBy("kind", "entity_id").orderBy("season")
    champions_df = combined_standings_df.filter(col("standing") == 1)
    return lookup(champions_df, runners_up_df, ["kind", "season"]).select(
        "kind",
        "season",
        "entity_id",
        "entity_name",
        "total_points",
        "number_of_wins",
        (col("total_points") - col("next_points")).alias("margin"),
        row_number().over(title_window).alias("title_number"),
    )


def _career_aggregates() -> list[Column]:
    return [
        F.sum("race_starts").alias("race_starts"),
        F.sum("number_of_wins").alias("total_wins"),
        F.sum("number_of_podiums").alias("total_podiums"),
        F.sum("total_points").alias("total_points"),
        count_if(col("standing") == 1).alias("total_championships"),
    ]
