"""Sketch-based estimates, driver ratings and fitted models."""

from pyspark.sql import DataFrame, SparkSession

from gridlake.lake import Lake
from gridlake.models import forecast, podium, profiles, ratings
from gridlake.plans.snapshot import Snapshot
from gridlake.quality import sketches
from gridlake.schema import RESULTS
from gridlake.sources.archive import Archive


def approx_distinct_entrants(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct driver and constructor counts per season from per-batch HLL sketches.

    The period ``all`` covers every season. Row counts are exact, and the estimates have a relative
    error of about 1%.
    """
    lake = Lake.scratch(spark)
    sketches.store_entrant_summaries(lake, Archive(spark, folder).bronze(RESULTS))
    return sketches.estimate_distinct_entrants(lake)


def approx_season_points_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of drivers' total points in each season."""
    return sketches.estimate_season_points_quantiles(
        Snapshot.of_archive(spark, folder).facts()
    )


def approx_heavy_constructors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the constructors that account for an estimated 1% or more of a batch's rows."""
    return sketches.find_heavy_hitter_constructors(
        Archive(spark, folder).bronze(RESULTS)
    )


def driver_season_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute driver ratings season by season from head-to-head results against teammates.

    One row per season and driver with a head-to-head result, giving the end-of-season rating. The
    initial rating is 1500.
    """
    return ratings.compute_season_ratings(
        Snapshot.of_archive(spark, folder).race_facts()
    )


def predict_podium(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the podium probability of each race entry in recent seasons.

    The model is trained on seasons before 2023. One row per race fact from 2023 onwards.
    """
    return podium.predict_podium_probabilities(
        Snapshot.of_archive(spark, folder).race_facts("grid_position")
    )


def forecast_season_points(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each returning driver's points per race in recent seasons.

    The model is trained on seasons before 2023. One row per season from 2023 onwards and driver
    who also raced in the previous season.
    """
    return forecast.forecast_points(Snapshot.of_archive(spark, folder).race_facts())


def cluster_driver_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster drivers into five career profiles.

    One row per driver with at least five races, giving the finish, points-scoring and podium rates
    and the assigned cluster.
    """
    return profiles.cluster_driver_careers(
        Snapshot.of_archive(spark, folder).race_facts()
    )
