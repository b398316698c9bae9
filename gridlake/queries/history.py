"""Queries for change history across batches."""

from pyspark.sql import DataFrame, SparkSession

from gridlake.reports import history
from gridlake.schema import DRIVERS, RESULTS, SPRINTS
from gridlake.sources.archive import Archive


def merge_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the result keys that each batch inserted, updated or skipped as stale.

    Returns one row per batch in load order, with the silver table's row count after the merge.
    """
    return history.count_merge_outcomes(Archive(spark, folder).bronze(RESULTS), RESULTS)


def standings_after_each_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the constructor standings after each batch's inserts and corrections.

    Returns one row per batch, season and constructor with facts as of that batch, including the
    previous standing.
    """
    archive = Archive(spark, folder)
    return history.standings_after_each_batch(
        archive.bronze(RESULTS), archive.bronze(SPRINTS)
    )


def result_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the corrections that later batches made to race results, with old and new values.

    There is one row per result and batch that changed its grid, laps, points, position or status.
    """
    return history.get_result_changes(Archive(spark, folder).bronze(RESULTS))


def driver_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of each driver's name, birth date and nationality.

    Returns one row per driver and validity range of batches. The current row has a null
    ``to_batch_id``.
    """
    return history.build_attribute_history(
        Archive(spark, folder).bronze(DRIVERS), DRIVERS
    )
