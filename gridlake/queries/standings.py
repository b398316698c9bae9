"""Queries for championship standings, all-time rankings and dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession

from gridlake.plans.snapshot import Snapshot
from gridlake.reports import all_time, dashboard, standings
from gridlake.reports.dashboard import DEFAULT_SEASON
from gridlake.reports.standings import CONSTRUCTOR_CHAMPIONSHIP, DRIVER_CHAMPIONSHIP
from gridlake.schema import CONSTRUCTORS, DRIVERS, SESSION_ENTITIES


def driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Create and read the drivers' view: starts, points, wins, podiums and rank per season."""
    snapshot = Snapshot.of_archive(spark, folder)
    return standings.define_temporary_view(
        snapshot.facts(), snapshot.silver(DRIVERS), DRIVER_CHAMPIONSHIP
    )


def constructor_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Create and read the constructors' view: cars, points, wins, podiums and rank per season."""
    snapshot = Snapshot.of_archive(spark, folder)
    return standings.define_temporary_view(
        snapshot.facts(), snapshot.silver(CONSTRUCTORS), CONSTRUCTOR_CHAMPIONSHIP
    )


def race_only_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank drivers on race results only, alongside their standing with sprints included."""
    snapshot = Snapshot.of_archive(spark, folder)
    return standings.race_only_standings(snapshot.facts(), snapshot.silver(DRIVERS))


def dominant_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten champions by a weighted score of titles, wins and podiums.

    A title scores 100, a win 10 and a podium 3. Drivers are grouped by name and nationality.
    """
    return all_time.dominant_drivers(driver_standings(spark, folder))


def season_champions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each season's champion driver and constructor, with margin and running title count.

    There is one row per title; joint champions each get a row. The margin is the points lead over
    the best non-champion.
    """
    return all_time.season_champions(_load_combined_standings(spark, folder))


def career_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return all-time totals and rank for every driver and constructor.

    Totals are grouped by id, so entities that share a name are not merged.
    """
    return all_time.career_totals(_load_combined_standings(spark, folder))


def dashboard_dominant_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each top driver's championship share and greatness score for the all-time page."""
    return dashboard.dominant_charts(dominant_drivers(spark, folder))


def dashboard_driver_table(
    spark: SparkSession, folder: str, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Return one season's standings table and points chart data for the drivers page."""
    return dashboard.driver_table(driver_standings(spark, folder), season)


def dashboard_driver_wins(
    spark: SparkSession, folder: str, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Return one season's wins and win share by name for the drivers page."""
    snapshot = Snapshot.of_archive(spark, folder)
    totals_df = standings.compute_season_totals(
        snapshot.facts(), snapshot.silver(DRIVERS), DRIVER_CHAMPIONSHIP
    )
    return dashboard.driver_wins(totals_df, season)


def dashboard_constructor_table(
    spark: SparkSession, folder: str, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Return one season's standings table for the constructors page."""
    return dashboard.constructor_table(constructor_standings(spark, folder), season)


def dashboard_constructor_charts(
    spark: SparkSession, folder: str, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Return one season's points, wins and win share by name for the constructors page."""
    snapshot = Snapshot.of_archive(spark, folder)
    totals_df = standings.compute_season_totals(
        snapshot.facts(), snapshot.silver(CONSTRUCTORS), CONSTRUCTOR_CHAMPIONSHIP
    )
    return dashboard.constructor_charts(totals_df, season)


def dashboard_season_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the driver and constructor season filter options, with row counts and default flag."""
    snapshot = Snapshot.of_archive(spark, folder)
    dimension_dfs = snapshot.silver(DRIVERS), snapshot.silver(CONSTRUCTORS)
    return dashboard.season_options(
        standings.get_standings_keys(
            snapshot.entries(*SESSION_ENTITIES), *dimension_dfs
        )
    )


def _load_combined_standings(spark: SparkSession, folder: str) -> DataFrame:
    snapshot = Snapshot.of_archive(spark, folder)
    return standings.compute_combined_standings(
        snapshot.facts(), snapshot.silver(DRIVERS), snapshot.silver(CONSTRUCTORS)
    )
