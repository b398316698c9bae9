"""Data quality audits, from the landing files to the standings."""

from pyspark.sql import DataFrame, SparkSession

from gridlake.plans import jobs, replay
from gridlake.plans.snapshot import Snapshot
from gridlake.quality import consistency, deliveries, identities, inventory, losses
from gridlake.queries.jobs import REDELIVERED_BATCH
from gridlake.reports.standings import DRIVER_CHAMPIONSHIP, compute_standings
from gridlake.schema import (
    CONSTRUCTORS,
    DRIVERS,
    ENTITIES,
    FACTS,
    OUTCOME_COLUMNS,
    RACES,
    RESULTS,
    SESSION_ENTITIES,
)
from gridlake.scratch import materialize
from gridlake.sources.archive import Archive


def landing_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every landing batch against the schemas and report which loads would be rejected.

    One row per batch and entity, with the verdict ``accepted``, ``missing`` or ``malformed``.
    """
    return deliveries.build_validation_report(Archive(spark, folder).landing_records())


def landing_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift by listing the declared and undeclared JSON fields in each batch.

    One row per batch, entity and top-level field. Ingestion silently drops undeclared fields, so
    use this report to detect new ones.
    """
    return deliveries.detect_schema_drift(Archive(spark, folder).landing_records())


def results_per_season(spark: SparkSession, folder: str) -> DataFrame:
    """Count bronze result rows per season as an initial post-load check."""
    return inventory.count_rows_per_season(
        Archive(spark, folder).bronze(RESULTS)
    ).orderBy("season")


def conform_loss_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows dropped between bronze and silver for each entity and batch.

    The raw row count is the sum of rejected (null key), duplicate and kept rows.
    """
    archive = Archive(spark, folder)
    return losses.count_dropped_rows(
        {entity: archive.bronze(entity) for entity in ENTITIES}
    )


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """List the result keys that have conflicting values within a batch.

    Silver keeps only one version per key, so deduplication may have picked the wrong one.
    """
    return losses.find_conflicting_duplicates(
        *map(Archive(spark, folder).bronze, SESSION_ENTITIES)
    )


def orphan_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the drivers, constructors and races referenced by facts but missing from silver.

    One row per missing key, with the fact count and points that reports lose when joining on it.
    """
    snapshot = Snapshot.of_archive(spark, folder)
    return losses.find_orphan_keys(
        snapshot.facts(), *map(snapshot.silver, (DRIVERS, CONSTRUCTORS, RACES))
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts and points per season across bronze, facts and both standings views."""
    archive = Archive(spark, folder)
    snapshot = Snapshot(archive)
    return losses.reconcile_layers(
        *map(archive.bronze, SESSION_ENTITIES),
        snapshot.facts(),
        snapshot.silver(DRIVERS),
        snapshot.silver(CONSTRUCTORS)
    )


def incremental_versus_full_drift(
    spark: SparkSession, folder: str, batch_id: str = REDELIVERED_BATCH
) -> DataFrame:
    """Load a redelivered batch and find the facts that a full rebuild would change or drop."""
    lake = replay.create_populated_lake(
        Archive(spark, folder), [batch_id], SESSION_ENTITIES
    )
    jobs.refresh_batch(lake, batch_id, entities=SESSION_ENTITIES)
    rebuilt_facts = Snapshot(lake, lake[FACTS].layout()).facts(*OUTCOME_COLUMNS)
    return losses.detect_fact_drift(lake[FACTS].read(), rebuilt_facts)


def session_consistency_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the sessions whose merged results are inconsistent.

    These have no winner, multiple winners, a duplicate finish position or a duplicate driver.
    """
    return consistency.find_inconsistent_sessions(
        Snapshot.of_archive(spark, folder).facts()
    )


def unmapped_nationalities(spark: SparkSession, folder: str) -> DataFrame:
    """List the driver and constructor nationalities missing from the region mapping."""
    archive = Archive(spark, folder)
    competitors = map(Snapshot(archive).silver, (DRIVERS, CONSTRUCTORS))
    return consistency.find_unmapped_nationalities(*competitors, archive.regions())


def namesake_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """List driver ids that share a name and nationality, which the all-time top ten would merge."""
    return consistency.find_same_name_drivers(
        Snapshot.of_archive(spark, folder).silver(DRIVERS)
    )


def resolve_driver_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Map misspelt and duplicate driver ids to a canonical person id.

    One row per id in the facts or the drivers table. See ``quality.identities`` for matching rules.
    """
    snapshot = Snapshot.of_archive(spark, folder)
    return identities.resolve_identities(snapshot.facts(), snapshot.silver(DRIVERS))


def resolved_driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute driver standings after remapping misspelt and duplicate ids to canonical ids."""
    snapshot = Snapshot.of_archive(spark, folder)
    facts = materialize(snapshot.facts(), compression="zstd")
    drivers = snapshot.silver(DRIVERS)
    resolved_facts = identities.remap_to_person_ids(
        facts, identities.resolve_identities(facts, drivers)
    )
    return compute_standings(resolved_facts, drivers, DRIVER_CHAMPIONSHIP)
