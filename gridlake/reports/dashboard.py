"""Datasets for the dashboard's drivers, constructors and all-time pages.

The functions take the rows of a standings view. Those that do not output a rank also accept season
totals, and the season filter needs only the key columns.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, count, desc, row_number

from gridlake.operators.ranking import with_row_number, with_share
from gridlake.scratch import materialize

DEFAULT_SEASON = 2025


def driver_table(standings_df: DataFrame, season: int = DEFAULT_SEASON) -> DataFrame:
    """Return one season's driver standings, with ``bar_order`` for the points chart."""
    season_df = _build_season_table(standings_df, season, "driver_id", "driver_name")
    return with_row_number(
        season_df, "bar_order", desc("total_points"), asc("driver_id")
    )


def constructor_table(
    standings_df: DataFrame, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Return one season's constructor standings."""
    return _build_season_table(
        standings_df, season, "constructor_id", "constructor_name"
    )


def driver_wins(totals_df: DataFrame, season: int = DEFAULT_SEASON) -> DataFrame:
    """Aggregate one season's wins and win share by driver name."""
    grouped_by_name = totals_df.filter(col("season") == season).groupBy("driver_name")
    wins_df = materialize(grouped_by_name.agg(F.sum("number_of_wins").alias("wins")))
    return with_share(wins_df, "wins_share", of="wins")


def constructor_charts(totals_df: DataFrame, season: int = DEFAULT_SEASON) -> DataFrame:
    """Aggregate one season's points, wins and win share by constructor name."""
    grouped_by_name = totals_df.filter(col("season") == season).groupBy(
        "constructor_name"
    )
    aggregated_df = grouped_by_name.agg(
        F.sum("total_points").alias("total_points"),
        F.sum("number_of_wins").alias("wins"),
    )
    sort_order = (desc("total_points"), asc_nulls_last("constructor_name"))
    chart_df = with_share(
        with_row_number(aggregated_df, "bar_order", *sort_order),
        "wins_share",
        of="wins",
    )
    return chart_df.select(*aggregated_df.columns, "wins_share", "bar_order")


def dominant_charts(top_drivers_df: DataFrame) -> DataFrame:
    """Aggregate the all-time top drivers by name and compute their championship share.

    The input has only a few rows, so an unpartitioned window is safe.
    """
    aggregated_df = top_drivers_df.groupBy("driver_name").agg(
        F.sum("total_championships").alias("total_championships"),
        F.sum("greatness_score").alias("greatness_score"),
    )
    rank_window = Window.orderBy(desc("greatness_score"), "driver_name")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = col("total_championships") / F.sum("total_championships").over(
        unbounded_window
    )
    return aggregated_df.select(
        "driver_name",
        "total_championships",
        share.alias("championship_share"),
        "greatness_score",
        row_number().over(rank_window).alias("bar_order"),
    )


def season_options(
    standings_keys_df: DataFrame, default_season: int = DEFAULT_SEASON
) -> DataFrame:
    """Return each page's season filter options, numbered newest first, with their row counts."""
    seasons_df = standings_keys_df.groupBy("kind", "season").agg(
        count("*").alias("season_rows")
    )
    kind_window = Window.partitionBy("kind")
    return seasons_df.select(
        "*",
        F.sum("season_rows").over(kind_window).alias("dataset_rows"),
        row_number().over(kind_window.orderBy(desc("season"))).alias("option_order"),
        (col("season") == default_season).alias("is_default"),
    )


def _build_season_table(
    standings_df: DataFrame, season: int, id_column: str, name_column: str
) -> DataFrame:
    output_columns = (
        "season",
        "standing",
        name_column,
        "nationality",
        "total_points",
        "number_of_wins",
    )
    return standings_df.filter(col("season") == season).select(
        id_column, *output_columns
    )
