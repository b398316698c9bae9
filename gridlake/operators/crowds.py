"""Detect hot keys, so that skew handling is applied only to the rows that need it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

SLOTS = 4096
# A hash bucket is skewed if it exceeds the mean bucket size by more than this many rows.
CROWD_ROWS = 100_000


@dataclass(frozen=True)
class SkewProfile:
    """The total row count and a non-null predicate that matches rows in skewed hash buckets."""

    rows: int
    has_crowds: bool
    is_crowded: Column


def census(rows: DataFrame, columns: Sequence[str]) -> SkewProfile:
    """Profile skew by counting rows per hash bucket of ``columns``, scanning only those columns.

    Only per-bucket counts are shuffled and collected. Skew is flagged per bucket, so rows with
    equal ``columns`` always get the same flag, as do any other rows that hash to their bucket.
    """
    bucket = pmod(xxhash64(*columns), lit(SLOTS))
    counts = dict(rows.groupBy(bucket).count().collect())
    total = sum(counts.values())
    skewed = [
        bucket_id
        for bucket_id, count in counts.items()
        if count > total / SLOTS + CROWD_ROWS
    ]
    return SkewProfile(
        total, bool(skewed), bucket.isin(skewed) if skewed else lit(False)
    )
