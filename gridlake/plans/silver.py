"""Silver layer: one cleaned, current row per business key.

A key's current row is its valid row with the highest batch id, regardless of load order. Ties
within a batch are broken by the greatest raw values, so results do not depend on row order.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr

from gridlake.lake import Lake
from gridlake.operators.dedupe import PartitionLayout, get_max_row_per_key
from gridlake.operators.joins import prefilter_by_keys
from gridlake.plans.upsert import (
    MergeCounts,
    key_range_stats,
    choose_partition_layout,
    upsert,
    with_audit_times,
)
from gridlake.schema import LINEAGE_COLUMNS, Entity
from gridlake.sources.landing import validate_batch_id

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeResult:
    """Row counts by outcome from merging one bronze batch of an entity."""

    entity: str
    batch_id: str
    raw_rows: int
    rejected_rows: int
    duplicate_rows: int
    outcome: MergeCounts


def merge_batch(
    lake: Lake,
    entity: Entity,
    batch_id: str,
    at: datetime | None = None,
    bronze: DataFrame | None = None,
) -> MergeResult:
    """Clean one bronze batch and upsert it into silver, preserving rows with a higher batch id.

    Pass ``bronze`` to read from a DataFrame instead of the lake's bronze table.
    """
    validate_batch_id(batch_id)
    entity = lake.declared(entity)
    bronze = lake.bronze(entity) if bronze is None else bronze
    batch_df = bronze.filter(col("batch_id") == batch_id)

    # This count reads only the key columns. Unlike a metric observed before the shuffle, it stays
    # exact when tasks are retried.
    stats_df = rename_columns(batch_df, entity).agg(
        key_range_stats(entity.key), count_if(is_valid(entity))
    )
    key_stats, valid_count = stats_df.first()
    table = lake[entity.silver]
    raw_count = key_stats.rows
    table.make_room(valid_count)
    layout = choose_partition_layout(table, key_stats)
    current_df = get_current_rows(batch_df, entity, layout=layout)
    counts = upsert(
        table, current_df, guard=["batch_id"], at=at, extent=key_stats, dealt_as=layout
    )
    result = MergeResult(
        entity.name,
        batch_id,
        raw_count,
        raw_count - valid_count,
        valid_count - counts.offered,
        counts,
    )
    log.info("%s", result)
    return result


def rebuild(
    lake: Lake,
    entity: Entity,
    at: datetime | None = None,
    bronze: DataFrame | None = None,
) -> None:
    """Overwrite an entity's silver table with the current rows from its full bronze history."""
    bronze = lake.bronze(entity) if bronze is None else bronze
    target_layout = lake[entity.silver].wanted_layout()
    layout = replace(target_layout, is_final=True) if target_layout.tasks > 1 else None
    current_df = get_current_rows(bronze, lake.declared(entity), layout=layout)
    lake[entity.silver].overwrite(with_audit_times(current_df, at), layout)


def get_rows_from_batch(lake: Lake, entity: Entity, batch_id: str) -> DataFrame:
    """Return the silver rows whose current version was written by the given batch."""
    validate_batch_id(batch_id)
    return lake[entity.silver].read(batch_id)


def recompute_without_batch(lake: Lake, entity: Entity, batch_id: str) -> DataFrame:
    """Recompute the batch's current silver rows from all other bronze batches.

    For keys found in no other batch, ``batch_id`` and all value columns are null.
    """
    key = list(entity.key)
    keys_df = get_rows_from_batch(lake, entity, batch_id).select(key)
    source_names = {
        field.silver: field.source for field in entity.fields if field.silver in key
    }
    other_batches = lake.bronze(entity).filter(col("batch_id") != batch_id)
    candidates_df = prefilter_by_keys(
        other_batches,
        keys_df.withColumnsRenamed(source_names),
        list(source_names.values()),
    )
    restored_df = get_current_rows(
        candidates_df, lake.declared(entity), layout=lake[entity.silver].layout()
    )
    return keys_df.join(restored_df, key, "left")


def get_current_rows(
    bronze: DataFrame,
    entity: Entity,
    columns: Sequence[str] = (),
    layout: PartitionLayout | None = None,
) -> DataFrame:
    """Return each valid key's cleaned, current row with the key and ``columns`` (default: all)."""
    return deduplicate_by_precedence(bronze, entity, entity.key, columns, layout)


def get_batch_versions(
    bronze: DataFrame, entity: Entity, columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate like ``get_current_rows``, but return one row per key and batch."""
    return deduplicate_by_precedence(bronze, entity, (*entity.key, "batch_id"), columns)


def deduplicate_by_precedence(
    bronze: DataFrame,
    entity: Entity,
    key: Sequence[str],
    columns: Sequence[str] = (),
    layout: PartitionLayout | None = None,
) -> DataFrame:
    """Keep the valid row with the highest precedence for each ``key``, then clean it."""
    precedence = [name for name in get_precedence_columns(entity) if name not in key]
    columns = list(dict.fromkeys(columns)) or precedence
    # Columns after the last requested one only break ties between rows with identical output, so
    # prune them to avoid reading and shuffling them.
    order_columns = precedence[: max(map(precedence.index, columns)) + 1]
    # Shuffle data compresses better when columns that rarely change between rows are adjacent.
    valid_df = get_valid_rows(bronze, entity)
    reordered_df = valid_df.select(
        *dict.fromkeys([*LINEAGE_COLUMNS, key[0], *valid_df.columns])
    )
    deduplicated_df = get_max_row_per_key(reordered_df, key, order_columns, layout)
    return clean_columns(deduplicated_df.selectExpr(*key, *columns), entity)


def get_precedence_columns(entity: Entity) -> tuple[str, ...]:
    """Return the columns used to rank rows with the same key, most significant first."""
    return ("batch_id", *entity.values, "ingestion_timestamp", "source_file")


def rename_columns(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Select bronze columns under their silver names, leaving values unchanged."""
    select_exprs = (
        f"`{field.source}` AS {field.silver}" for field in entity.fields if field.silver
    )
    return bronze.selectExpr(*select_exprs, *LINEAGE_COLUMNS)


def is_valid(entity: Entity) -> Column:
    """Build a not-null check on the required silver columns. Empty strings are valid."""
    return expr(
        " AND ".join(
            f"{name} IS NOT NULL" for name in entity.key + entity.also_required
        )
    )


def get_valid_rows(bronze: DataFrame, entity: Entity) -> DataFrame:
    return rename_columns(bronze, entity).filter(is_valid(entity))


def clean_columns(df: DataFrame, entity: Entity) -> DataFrame:
    """Apply the entity's cleaning functions to the columns present in ``df``."""
    fields_to_clean = [
        field for field in entity.fields if field.clean and field.silver in df.columns
    ]
    return df.withColumns(
        {field.silver: field.clean(col(field.silver)) for field in fields_to_clean}
    )
