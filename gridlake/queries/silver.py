"""Queries that build silver tables by upserting archived batches sequentially in load order."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridlake.plans import replay
from gridlake.plans.bronze import load_order
from gridlake.plans.silver import deduplicate_by_precedence
from gridlake.plans.upsert import upsert
from gridlake.schema import (
    AUDIT_COLUMNS,
    CIRCUITS,
    CONSTRUCTORS,
    DRIVERS,
    RACES,
    RESULT_KEY,
    RESULTS,
    SPRINTS,
    Entity,
)
from gridlake.sources.archive import Archive


def silver_circuits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current circuits, with name and locality in title case."""
    return _build_silver_table(Archive(spark, folder), CIRCUITS).drop(*AUDIT_COLUMNS)


def silver_races(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current races. Season, round and circuit id are required."""
    return _build_silver_table(Archive(spark, folder), RACES).drop(*AUDIT_COLUMNS)


def silver_constructors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current constructors, preserving the source casing of their names."""
    return _build_silver_table(Archive(spark, folder), CONSTRUCTORS).drop(
        *AUDIT_COLUMNS
    )


def silver_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current drivers, with the nested name flattened."""
    return _build_silver_table(Archive(spark, folder), DRIVERS).drop(*AUDIT_COLUMNS)


def silver_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current race results, one row per season, round, constructor and driver."""
    return _build_silver_table(Archive(spark, folder), RESULTS).drop(*AUDIT_COLUMNS)


def silver_sprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current sprint results, one row per season, round, constructor and driver."""
    return _build_silver_table(Archive(spark, folder), SPRINTS).drop(*AUDIT_COLUMNS)


def upsert_audit_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each silver result's created and updated timestamps, based on batch load time."""
    return _build_silver_table(Archive(spark, folder), RESULTS).select(
        *RESULT_KEY, "batch_id", *AUDIT_COLUMNS
    )


def upsert_listed_columns(
    spark: SparkSession,
    folder: str,
    key: Sequence[str] = RESULT_KEY,
    update_columns: Sequence[str] = ("points", "finish_position", "status"),
    insert_only_columns: Sequence[str] = ("grid_position", "completed_laps"),
) -> DataFrame:
    """Upsert the selected result columns without checking for stale batches.

    ``update_columns`` take the last loaded value and ``insert_only_columns`` keep the first.
    """
    archive = Archive(spark, folder)
    types_of = RESULTS.silver.types_of
    columns = types_of(*key, *update_columns) | {"last_batch_id": "string"}
    columns |= (
        types_of(*insert_only_columns) | {"first_batch_id": "string"} | AUDIT_COLUMNS
    )
    spec = replace(
        RESULTS.silver, name="amended_results", columns=columns, key=tuple(key)
    )
    results_df = archive.bronze(RESULTS)
    table = replay.create_empty_lake(archive)[spec]
    for batch_id in load_order(results_df):
        batch_df = results_df.filter(col("batch_id") == batch_id)
        lineage_columns = dict.fromkeys(
            ("first_batch_id", "last_batch_id"), lit(batch_id)
        )
        source_df = deduplicate_by_precedence(
            batch_df, RESULTS, key, [*update_columns, *insert_only_columns]
        ).withColumns(lineage_columns)
        upsert(table, source_df, update=[*update_columns, "last_batch_id"])
    return table.read().drop(*AUDIT_COLUMNS)


def _build_silver_table(archive: Archive, entity: Entity) -> DataFrame:
    lake = replay.create_empty_lake(archive)
    replay.merge_all_batches(lake, archive, [entity])
    return lake[entity.silver].read()
