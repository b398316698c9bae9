"""Queries for batch ledger operations and the landing folder queue."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridlake.lake import Lake
from gridlake.plans import ledger
from gridlake.schema import LEDGER
from gridlake.sources.archive import Archive, restore_folders

# Default batch ids and timestamp for the ledger operations.
NEW_BATCH_ID = "2025-09-08"
RUNNING_BATCH_ID = "2025-10-20"
DEFAULT_TIMESTAMP = datetime(2026, 1, 5)


def identify_next_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Find the earliest landing folder that the ledger does not track.

    Always returns one row. If nothing is pending, ``batch_id`` is empty and ``has_batch`` is false.
    """
    archive = Archive(spark, folder)
    lake = _create_lake_with_ledger(archive)
    restore_folders(lake.landing, archive.landing_folders())
    return ledger.get_first_pending_batch(lake.landing.folders(), lake[LEDGER].read())


def open_batch(
    spark: SparkSession,
    folder: str,
    batch_id: str = NEW_BATCH_ID,
    timestamp: datetime = DEFAULT_TIMESTAMP,
) -> DataFrame:
    """Mark a batch as in progress and return the updated ledger."""
    lake = _create_lake_with_ledger(Archive(spark, folder))
    ledger.open_batch(lake, batch_id, timestamp)
    return lake[LEDGER].read()


def complete_batch(
    spark: SparkSession,
    folder: str,
    batch_id: str = RUNNING_BATCH_ID,
    timestamp: datetime = DEFAULT_TIMESTAMP,
) -> DataFrame:
    """Mark an in-progress batch as completed and return the updated ledger."""
    lake = _create_lake_with_ledger(Archive(spark, folder))
    ledger.complete_batch(lake, batch_id, timestamp)
    return lake[LEDGER].read()


def requeue_stopped_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Requeue all incomplete batches by marking them as failed, and return the updated queue."""
    archive = Archive(spark, folder)
    lake = _create_lake_with_ledger(archive)
    for batch_id in ledger.get_incomplete_batches(lake):
        ledger.requeue_batch(lake, batch_id)
    return _get_updated_queue(lake, archive)


def reset_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate the ledger and return the queue, which then contains every landing folder.

    ``was_tracked`` flags the folders that were in progress or completed and will be reprocessed.
    """
    archive = Archive(spark, folder)
    lake = _create_lake_with_ledger(archive)
    ledger.reset(lake)
    return _get_updated_queue(lake, archive)


def batch_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landing folder's state, size, queue position and late-arrival flag."""
    archive = Archive(spark, folder)
    return ledger.summarize_backlog(
        archive.landing_folders(), archive.ledger(), archive.landing_records()
    )


def _create_lake_with_ledger(archive: Archive) -> Lake:
    lake = Lake.scratch(archive.spark)
    lake[LEDGER].append(archive.ledger())
    return lake


def _get_updated_queue(lake: Lake, archive: Archive) -> DataFrame:
    return (
        ledger.get_folder_states(archive.landing_folders(), lake[LEDGER].read())
        .filter(col("state") == ledger.PENDING)
        .drop("state")
        .join(ledger.get_batch_states(archive.ledger()), "batch_id", "left")
        .select(
            "batch_id", "queue_position", col("state").isNotNull().alias("was_tracked")
        )
    )
