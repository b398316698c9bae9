"""Gold tables, updated incrementally as each archived batch is merged into silver."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gridlake.lake import Lake
from gridlake.plans import gold, replay
from gridlake.schema import (
    AUDIT_COLUMNS,
    DIM_CONSTRUCTORS,
    DIM_DRIVERS,
    DIM_RACES,
    FACTS,
    REGIONS,
    TableSpec,
)
from gridlake.sources.archive import Archive


def gold_nationality_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the region mapping twice, overwriting the first write, and summarise each region."""
    regions = Archive(spark, folder).regions()
    lake = Lake.scratch(spark)
    gold.publish_regions(lake, regions)
    gold.publish_regions(lake, regions)
    by_region = lake[REGIONS].read().groupBy("region")
    return by_region.agg(
        count("*").alias("nationalities"),
        F.min("nationality").alias("first_nationality"),
        F.max("nationality").alias("last_nationality"),
    )


def gold_dim_races(spark: SparkSession, folder: str) -> DataFrame:
    """Build the races dimension, joining only races and circuits from the same batch.

    One row per season and round. A race with no matching circuit in its batch is skipped, and a
    circuit change alone does not trigger an update.
    """
    return _build_gold_table(
        Archive(spark, folder), DIM_RACES, gold.update_races_within_batch
    )


def gold_dim_races_any_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Build the races dimension, including races and circuits that arrive or change separately."""
    return _build_gold_table(Archive(spark, folder), DIM_RACES, gold.update_races)


def gold_dim_constructors(spark: SparkSession, folder: str) -> DataFrame:
    """Build the constructors dimension, enriched with the region of each nationality."""
    return _build_gold_table(
        Archive(spark, folder), DIM_CONSTRUCTORS, gold.update_constructors
    )


def gold_dim_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the drivers dimension, enriched with the region of each nationality."""
    return _build_gold_table(Archive(spark, folder), DIM_DRIVERS, gold.update_drivers)


def gold_fact_session_results(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table of race and sprint results, with win, podium and points flags.

    One row per season, round, constructor, driver and session type, including keys that have no
    matching dimension row.
    """
    return _build_gold_table(Archive(spark, folder), FACTS, gold.update_facts)


def _build_gold_table(
    archive: Archive,
    spec: TableSpec,
    update_table: Callable[[Lake, str, datetime], None],
) -> DataFrame:
    lake = replay.create_empty_lake(archive)
    if gold.needs_regions(gold.SOURCES[spec]):
        gold.publish_regions(lake, archive.regions())
    replay.merge_all_batches(lake, archive, gold.SOURCES[spec], after_each=update_table)
    return lake[spec].read().drop(*AUDIT_COLUMNS)
