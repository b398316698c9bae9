"""Deterministic deduplication and key uniqueness checks."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    assert_true,
    col,
    concat,
    count,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from gridlake.operators import parcels
from gridlake.operators.crowds import census

# Number of rows that one task can sort in memory.
ROWS_PER_TASK = 600_000
# Below this row count, packing costs more than the smaller shuffle saves.
MIN_PACKED_ROWS = 200_000


@dataclass(frozen=True)
class PartitionLayout:
    """Hash partitioning on ``columns`` into ``tasks`` partitions, sized by row count if unset.

    ``is_final`` means the result is only written, with no downstream join or aggregation. Spark
    then does not need to track the output partitioning, so the packed shuffle can be used.
    """

    columns: tuple[str, ...]
    tasks: int | None = None
    is_final: bool = field(default=False, compare=False)


def get_max_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    layout: PartitionLayout | None = None,
) -> DataFrame:
    """Return the key and ``order_by`` columns of the maximum row for each key.

    Rows are compared lexicographically, with nulls lowest. Partial aggregation reduces each key to
    one row per task before the shuffle, regardless of the number of duplicates.

    That requires each task to sort its whole input, which spills and gains nothing when duplicates
    are rare. For large inputs, pass a ``layout`` on some or all key columns. Rows are then counted
    eagerly, only skewed buckets are pre-aggregated, and the rest is sorted after the shuffle in
    evenly sized partitions. The result follows the layout, except that distinct keys in a skewed
    bucket are salted across partitions.
    """
    deduped_df = (
        _repartition_and_deduplicate(rows, key, order_by, layout)
        if layout
        else _greatest(rows, key, order_by)
    )
    return deduped_df.select(*key, "_greatest.*")


def require_unique(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``rows`` with a lazy assertion that fails on duplicate keys or null key columns."""
    is_valid = count("*").over(Window.partitionBy(*key)) == 1
    for name in key:
        is_valid &= col(name).isNotNull()
    error_message = concat(lit("repeated or incomplete key "), to_json(struct(*key)))
    flagged_df = rows.withColumn("_is_sound", is_valid)
    return flagged_df.filter(assert_true("_is_sound", error_message).isNull()).drop(
        "_is_sound"
    )


def _greatest(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return rows.groupBy(*group_cols).agg(F.max(struct(*order_by)).alias("_greatest"))


def _repartition_and_deduplicate(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    layout: PartitionLayout,
) -> DataFrame:
    """Repartition by ``layout``, then return each key with its maximum row as ``_greatest``."""
    rows = rows.select(*(name for name in rows.columns if name in {*key, *order_by}))
    profile = census(rows, layout.columns)
    partition_cols = list(layout.columns)
    if profile.has_crowds:
        preaggregated_df = get_max_row_per_key(
            rows.filter(profile.is_crowded), key, order_by
        )
        rows = rows.filter(~profile.is_crowded).unionByName(preaggregated_df)
        if set(partition_cols) != set(key):
            rows = rows.withColumn("_spread", when(profile.is_crowded, xxhash64(*key)))
            partition_cols.append("_spread")
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = layout.tasks or max(
        1, cores * ceil(profile.rows / ROWS_PER_TASK / cores)
    )
    if layout.is_final and profile.rows >= MIN_PACKED_ROWS:
        # Payloads are unpacked in memory, so split partitions that would be too large.
        num_packed_partitions = num_partitions * ceil(
            profile.rows / ROWS_PER_TASK / num_partitions
        )
        if parcels.supports_packed_shuffle(rows, key, num_packed_partitions):
            grouped_df = parcels.collect_rows_by_key(
                rows, key, order_by, partition_cols, num_packed_partitions
            )
            return grouped_df.withColumn("_greatest", array_max(parcels.ROWS))
    group_cols = list(dict.fromkeys([*partition_cols, *key]))
    return _greatest(
        rows.repartition(num_partitions, *partition_cols), group_cols, order_by
    )
