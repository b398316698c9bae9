"""Upserts for silver and gold: insert new keys, update existing ones, maintain audit timestamps."""

from collections.abc import Collection, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, fields, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, struct, when

from gridlake.functions.clock import timestamp_literal
from gridlake.operators.dedupe import PartitionLayout
from gridlake.operators.merge import ACTION_COLUMN, INSERTED, STALE, UPDATED, merge
from gridlake.schema import AUDIT_COLUMNS
from gridlake.sources.keyed_tables import (
    HIGHEST_BATCH,
    IS_DELETED,
    REVISION,
    KeyedTable,
)

# Up to this many source rows per bucket, use a hash join with the source as the build side.
# A larger hash table might not fit in task memory, so fall back to a sort-merge join.
MAX_HASHED_ROWS = 1_000_000
# Up to this many rows, a second shuffle is cheaper than the extra pass needed to avoid it.
FEW_ROWS = 100_000
# Rows shuffled in packed chunks are staged to disk before a join. Below these total and per-bucket
# row counts, the overhead of chunk and file headers outweighs the savings.
MIN_SET_DOWN_ROWS = 500_000
MIN_SET_DOWN_BUCKET_ROWS = 4_000


@dataclass(frozen=True)
class MergeCounts:
    """Source row counts by merge action. Deletes are counted as updates."""

    inserted: int = 0
    updated: int = 0
    stale: int = 0

    @property
    def offered(self) -> int:
        return self.inserted + self.updated + self.stale


def upsert(
    table: KeyedTable,
    df: DataFrame,
    *,
    update: Collection[str] | None = None,
    guard: Sequence[str] = (),
    delete_when: Column | None = None,
    at: datetime | None = None,
    extent: Row | None = None,
    dealt_as: PartitionLayout | None = None,
) -> MergeCounts:
    """Merge ``df`` into ``table`` on the table's key, creating the table if it does not exist.

    Only changed rows are written. The target scan is limited to the source's range of the first key
    column, and to the key, guard and preserved columns. Inserts set both audit timestamps; updates
    set only ``updated_timestamp``. The upsert is idempotent apart from that timestamp.

    Args:
        df: Source rows with unique, non-null keys. If in doubt, use ``dedupe.require_unique``.
        update: Columns to overwrite on a match. Defaults to all.
        guard: Version columns. A source row that compares lower than the target row is skipped.
        delete_when: A condition on ``df``. Matching keys are deleted instead of upserted.
        at: The audit timestamp. Defaults to the current time.
        extent: Precomputed ``key_range_stats`` for ``df`` or a superset. Avoids an extra pass.
        dealt_as: The layout from ``choose_partition_layout``, if ``df`` is already partitioned
            that way. Avoids another shuffle.
    """
    columns = [name for name in table.spec.columns if name not in AUDIT_COLUMNS]
    update = columns if update is None else update
    if unknown := set(update) - set(columns):
        raise ValueError(f"{table.name} has no columns {sorted(unknown)} to update")
    if missing := set(columns) - set(df.columns):
        raise ValueError(
            f"the rows for {table.name} lack the columns {sorted(missing)}"
        )

    key = table.spec.key
    target_df = table.latest_versions()
    join_hint = "shuffle_hash"
    skip_bucketing = (
        dealt_as is not None and not table.exists() and dealt_as == table.layout()
    )
    revision = lit(0) if skip_bucketing else table.first_revision()
    if table.exists():
        revision = expr(f"coalesce({REVISION} + 1, 0)")
        extent = extent or df.agg(key_range_stats(key)).first()[0]
        target_df = target_df.filter(col(key[0]).between(extent.lowest, extent.highest))
        if extent.rows > MAX_HASHED_ROWS * table.versions.buckets:
            join_hint = "merge"
    is_deleted = lit(False) if delete_when is None else delete_when.eqNullSafe(True)
    source_df = df.select(*columns, is_deleted.alias(IS_DELETED))
    needs_staging = dealt_as is not None and dealt_as.is_final and table.exists()

    now = timestamp_literal(at)
    is_insert = col(ACTION_COLUMN) == INSERTED
    metadata_exprs = {
        "created_timestamp": when(is_insert, now).otherwise(col("created_timestamp")),
        "updated_timestamp": now,
        REVISION: revision,
    }
    if table.has_batches:
        target_df = target_df.withColumn(HIGHEST_BATCH, col("batch_id"))
        metadata_exprs[HIGHEST_BATCH] = greatest(HIGHEST_BATCH, "batch_id")
    is_active = f"NOT {IS_DELETED}"
    bucket_columns = table.layout().columns

    observation = Observation()
    count_exprs = (
        expr(f"count_if({ACTION_COLUMN} = '{f.name}') AS {f.name}")
        for f in fields(MergeCounts)
    )
    with (table.set_down if needs_staging else nullcontext)(source_df) as staged_df:
        bucketed_df = (
            staged_df if skip_bucketing else table.bucketed(staged_df).hint(join_hint)
        )
        merged_df = merge(
            target_df,
            bucketed_df,
            key,
            [*update, IS_DELETED],
            guard,
            is_active,
            bucket_columns,
        )
        changes_df = merged_df.filter(
            f"{ACTION_COLUMN} = '{UPDATED}' OR NOT {IS_DELETED}"
        ).withColumns(metadata_exprs)
        accepted_df = changes_df.observe(observation, *count_exprs).filter(
            col(ACTION_COLUMN) != STALE
        )
        table.add_versions(accepted_df)
    return MergeCounts(**observation.get)


def key_range_stats(key: Sequence[str]) -> Column:
    """Aggregate the row count (``rows``) and first key column's range (``lowest``, ``highest``)."""
    bounds = F.min(key[0]).alias("lowest"), F.max(key[0]).alias("highest")
    return struct(count("*").alias("rows"), *bounds)


def choose_partition_layout(
    table: KeyedTable, key_stats: Row
) -> PartitionLayout | None:
    """Choose a deduplication layout that avoids a reshuffle on upsert, or None for small inputs."""
    if key_stats.rows <= FEW_ROWS:
        return None
    layout = table.layout()
    is_large = key_stats.rows >= max(
        MIN_SET_DOWN_ROWS, MIN_SET_DOWN_BUCKET_ROWS * layout.tasks
    )
    return replace(layout, is_final=is_large or not table.exists())


def with_audit_times(df: DataFrame, at: datetime | None = None) -> DataFrame:
    return df.withColumns(dict.fromkeys(AUDIT_COLUMNS, timestamp_literal(at)))
