"""Ranks and row numbers that avoid the single-task sort of a whole window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    try_divide,
)

from gridlake.scratch import materialize


def rank_sql(
    source: str,
    name: str,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    *,
    ascending: bool = False,
    rank_type: str = "int",
) -> str:
    """Build a ``SELECT`` that adds column ``name``, equivalent to ``RANK()``, to ``source``.

    A row's rank is one plus the number of rows ranked ahead of it. Rows are counted per distinct
    score, the window runs over only those counts, and the ranks are joined back. This suits
    low-cardinality scores such as points, counts and days. Null scores sort last; ``partition_by``
    values must not be null. ``source`` is read twice, so its scores must be deterministic.
    """
    group_sql = ", ".join(partition_by)
    score_sql = ", ".join(order_by)
    order_sql = ", ".join(
        f"{column} {'ASC' if ascending else 'DESC'} NULLS LAST" for column in order_by
    )
    running_count = (
        f"sum(count(*)) OVER (PARTITION BY {group_sql} ORDER BY {order_sql})"
    )
    group_conditions = [f"ranked.{column} = scores.{column}" for column in partition_by]
    score_conditions = [f"ranked.{column} <=> scores.{column}" for column in order_by]
    return f"""
        SELECT ranked.*, scores.{name}
        FROM {source} AS ranked
        JOIN (
            SELECT {group_sql}, {score_sql}, cast({running_count} - count(*) + 1 AS {rank_type}) AS {name}
            FROM {source}
            GROUP BY {group_sql}, {score_sql}
        ) AS scores ON {" AND ".join(group_conditions + score_conditions)}
    """


def with_rank(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    **options,
) -> DataFrame:
    """Add each row's rank in its group. Ties share a rank and leave gaps; see ``rank_sql``."""
    query = rank_sql("{rows}", name, partition_by, order_by, **options)
    return df.sparkSession.sql(query, rows=materialize(df))


def with_row_number(df: DataFrame, name: str, *order_by: Column) -> DataFrame:
    """Add a global row number, starting at 1, in the given order.

    A distributed sort range-partitions the rows, and each partition is numbered locally. Offsets
    computed from the partition row counts then convert the local numbers to global ones.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_slice").agg(F.min("_serial"), count("*")).collect()
    )
    offsets, rows_before = [], 0
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets += [0] * (partition_id - len(offsets)) + [
            rows_before + 1 - first_row_id
        ]
        rows_before += row_count
    offset = lit(offsets).cast("array<bigint>")[col("_slice")]
    numbered_df = sorted_df.withColumn(name, (col("_serial") + offset).cast("int"))
    return numbered_df.drop("_slice", "_serial")


def with_share(df: DataFrame, name: str, of: str) -> DataFrame:
    """Add each row's share of the column total, or null if the total is 0. Reads ``df`` twice."""
    return df.withColumn(name, try_divide(col(of), df.select(F.sum(of)).scalar()))
