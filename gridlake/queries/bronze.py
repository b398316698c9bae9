"""Ingestion of landing files into bronze. Rejected loads are logged and produce no rows."""

from pyspark.sql import DataFrame, SparkSession

from gridlake.concurrency import map_concurrently, run_concurrently
from gridlake.lake import Lake
from gridlake.plans import bronze, replay
from gridlake.quality import inventory
from gridlake.queries.jobs import REDELIVERED_BATCH
from gridlake.schema import (
    CIRCUITS,
    CONSTRUCTORS,
    DRIVERS,
    RACES,
    RESULTS,
    SESSION_ENTITIES,
    SPRINTS,
    Entity,
)
from gridlake.sources.archive import Archive


def ingest_circuits(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each batch's circuits CSV in permissive mode, keeping rows and nulling bad values."""
    return _ingest_entity(Archive(spark, folder), CIRCUITS)


def ingest_races(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each batch's races CSV in strict mode."""
    return _ingest_entity(Archive(spark, folder), RACES)


def ingest_constructors(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each batch's constructors JSON Lines file in strict mode."""
    return _ingest_entity(Archive(spark, folder), CONSTRUCTORS)


def ingest_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each batch's drivers in strict mode, preserving the nested name struct."""
    return _ingest_entity(Archive(spark, folder), DRIVERS)


def ingest_results(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each batch's results files in strict mode."""
    return _ingest_entity(Archive(spark, folder), RESULTS)


def ingest_sprints(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each batch's multi-line sprints files in strict mode."""
    return _ingest_entity(Archive(spark, folder), SPRINTS)


def bronze_replace_batch(
    spark: SparkSession, folder: str, batch_id: str = REDELIVERED_BATCH
) -> DataFrame:
    """Overwrite one batch of results and sprints with its redelivery and return per-file totals."""
    archive = Archive(spark, folder)
    lake = Lake.scratch(spark)
    run_concurrently(
        spark,
        lambda: bronze.restore(lake, RESULTS, archive.bronze(RESULTS)),
        lambda: bronze.restore(lake, SPRINTS, archive.bronze(SPRINTS)),
        lambda: replay.stage_landing_files(lake, archive, [batch_id], SESSION_ENTITIES),
    )
    map_concurrently(
        spark, SESSION_ENTITIES, lambda entity: bronze.ingest(lake, entity, batch_id)
    )
    return inventory.summarize_session_files(lake)


def quarantine_malformed_results(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the well-formed results of every batch and return the quarantined records.

    One row per malformed record, with its raw text. The ``reason`` is ``syntax`` if it is not a
    single JSON object, and ``type`` if a value does not match its field's type.
    """
    lake = replay.load_all_deliveries(Archive(spark, folder), RESULTS, bronze.rescue)
    quarantine = lake[bronze.get_quarantine_spec(RESULTS)].read()
    return quarantine.select("batch_id", "file_name", "body", "reason")


def _ingest_entity(archive: Archive, entity: Entity) -> DataFrame:
    lake = replay.load_all_deliveries(archive, entity, bronze.ingest)
    return lake.bronze(entity).drop("ingestion_timestamp")
