"""The batch ledger: a control table that records which batches were started and completed.

Only the statuses ``in_progress`` and ``completed`` mark a batch as tracked. Any other, whether set
manually or by ``requeue_batch``, leaves its folder pending. A batch may have multiple rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)

from gridlake.functions.clock import timestamp_literal
from gridlake.functions.text import is_blank
from gridlake.lake import Lake
from gridlake.plans.upsert import with_audit_times
from gridlake.schema import LEDGER
from gridlake.sources.landing import validate_batch_id

PENDING = "pending"
IN_PROGRESS = "in_progress"
COMPLETED = "completed"
FAILED = "failed"


def get_batch_states(ledger: DataFrame) -> DataFrame:
    """Return each batch's ``state``: completed, in progress or null, in order of precedence."""
    status = col("status")
    state = when(bool_or(status == COMPLETED), COMPLETED).when(
        bool_or(status == IN_PROGRESS), IN_PROGRESS
    )
    return ledger.groupBy("batch_id").agg(state.alias("state"))


def get_pending_folders(folders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the landing folders with no in-progress or completed ledger row."""
    tracked_batches = ledger.filter(col("status").isin(IN_PROGRESS, COMPLETED))
    return folders.join(tracked_batches, "batch_id", "anti")


def get_first_pending_batch(folders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row with the lowest pending ``batch_id`` ("" if none) and a ``has_batch`` flag."""
    min_batch_id = F.min("batch_id")
    return get_pending_folders(folders, ledger).agg(
        coalesce(min_batch_id, lit("")).alias("batch_id"),
        min_batch_id.isNotNull().alias("has_batch"),
    )


def get_folder_states(folders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each landing folder's ``state`` and, if pending, its 1-based ``queue_position``.

    ``is_late`` flags pending folders whose batch id is lower than that of a completed batch.
    """
    is_pending = col("state").isNull()
    # An unpartitioned window is safe here: there is one row per batch, regardless of batch size.
    running_pending_count = count_if(is_pending).over(Window.orderBy("batch_id"))
    max_completed_id = (
        ledger.filter(col("status") == COMPLETED).select(F.max("batch_id")).scalar()
    )
    return folders.join(get_batch_states(ledger), "batch_id", "left").select(
        "batch_id",
        coalesce("state", lit(PENDING)).alias("state"),
        when(is_pending, running_pending_count).cast("int").alias("queue_position"),
        (is_pending & (col("batch_id") < max_completed_id).eqNullSafe(True)).alias(
            "is_late"
        ),
    )


def summarize_backlog(
    folders: DataFrame, ledger: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the folder states with each batch's counts of ``files`` and non-blank ``records``."""
    batch_counts = records.groupBy("batch_id").agg(
        count_distinct("file_name").alias("files"),
        count_if(~is_blank(col("body"))).alias("records"),
    )
    backlog_df = get_folder_states(folders, ledger).join(
        batch_counts, "batch_id", "left"
    )
    count_exprs = (zeroifnull(name).alias(name) for name in ("files", "records"))
    return backlog_df.select(
        "batch_id", "state", "queue_position", *count_exprs, "is_late"
    )


def get_next_batch_id(lake: Lake) -> str | None:
    """Return the lowest pending batch id, or None. A missing ledger is treated as empty."""
    row = get_first_pending_batch(lake.landing.folders(), lake[LEDGER].read()).first()
    return row.batch_id if row.has_batch else None


def get_incomplete_batches(lake: Lake) -> list[str]:
    """Return the ids of the batches still in progress, in ascending order."""
    in_progress_df = get_batch_states(lake[LEDGER].read()).filter(
        col("state") == IN_PROGRESS
    )
    return sorted(batch.batch_id for batch in in_progress_df.collect())


def open_batch(lake: Lake, batch_id: str, at: datetime | None = None) -> None:
    """Append an ``in_progress`` row for the batch, even if it already has ledger rows."""
    validate_batch_id(batch_id)
    entry_df = lake.spark.range(1, numPartitions=1).select(
        lit(batch_id).alias("batch_id"), lit(IN_PROGRESS).alias("status")
    )
    lake[LEDGER].append(with_audit_times(entry_df, at))


def complete_batch(lake: Lake, batch_id: str, at: datetime | None = None) -> None:
    """Mark the batch's ``in_progress`` rows as ``completed``. Never inserts a row."""
    _close_batch(lake, batch_id, COMPLETED, at)


def requeue_batch(lake: Lake, batch_id: str, at: datetime | None = None) -> None:
    """Mark the batch's ``in_progress`` rows as ``failed``, which makes it pending again."""
    _close_batch(lake, batch_id, FAILED, at)


def reset(lake: Lake) -> None:
    """Truncate the ledger so that every landing folder is pending again. Not called by any job."""
    lake[LEDGER].clear()


def _close_batch(lake: Lake, batch_id: str, status: str, at: datetime | None) -> None:
    validate_batch_id(batch_id)
    is_open = (col("batch_id") == batch_id) & (col("status") == IN_PROGRESS)
    new_values = {"status": lit(status), "updated_timestamp": timestamp_literal(at)}
    update_exprs = {
        name: when(is_open, value).otherwise(col(name))
        for name, value in new_values.items()
    }
    lake[LEDGER].overwrite(lake[LEDGER].read().withColumns(update_exprs))
