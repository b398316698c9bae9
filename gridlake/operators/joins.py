"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

FILTER_WORDS = 2**20


def lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` to ``rows`` with a null-safe many-to-one join.

    Use this for skewed join keys. Spark broadcasts ``lookup_df`` if it is small enough, and
    otherwise splits hot keys across tasks (AQE skew join). Splitting requires both sides to come
    directly from a shuffle, which is not the case for a table just grouped by the same key. A
    null-safe join hashes on different expressions, so it always gets its own shuffles.
    """
    key_aliases = {name: f"_lookup_{name}" for name in on}
    join_condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items())
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def key_join_condition_sql(
    left: str, right: str, key: Sequence[str], partition_cols: Sequence[str]
) -> str:
    """Build a SQL join condition on ``key`` for relations co-partitioned by ``partition_cols``.

    An equi-join on additional columns would reshuffle both sides, so the remaining key columns use
    range predicates. These are evaluated for every candidate pair, so only a few rows should share
    the same ``partition_cols`` values on both sides.
    """
    return " AND ".join(
        f"{left}.`{name}` {comparison} {right}.`{name}`"
        for name in key
        for comparison in (["="] if name in partition_cols else [">=", "<="])
    )


def join_copartitioned(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    partition_cols: Sequence[str],
    how: str,
) -> DataFrame:
    """Join on ``key`` (inner, left or full) without a shuffle; see ``key_join_condition_sql``."""
    join_condition = expr(key_join_condition_sql("ours", "theirs", key, partition_cols))
    key_template = (
        "coalesce(ours.`{0}`, theirs.`{0}`) AS `{0}`" if how == "full" else "ours.`{0}`"
    )
    joined = left.alias("ours").join(right.alias("theirs"), join_condition, how)
    return joined.selectExpr(
        *map(key_template.format, key),
        *(f"ours.`{name}`" for name in left.columns if name not in key),
        *(f"theirs.`{name}`" for name in right.columns if name not in key),
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter ``rows`` to those matching ``keys``, plus false positives, without shuffling ``rows``.

    Use this before a selective join on a large input. As in a Bloom filter, each key sets three
    bits in one of a fixed number of words, so the broadcast size is bounded for any ``keys``.
    """
    key_hash = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in on)
    )
    word_index = pmod("_digest", lit(FILTER_WORDS))
    mask = expr(
        " | ".join(f"shiftleft(1L, int((_digest >> {n}) & 63))" for n in (32, 40, 48))
    )
    hashes_by_word = keys.select(key_hash.alias("_digest")).groupBy(
        word_index.alias("_word")
    )
    bloom_filter = broadcast(hashes_by_word.agg(bit_or(mask).alias("_taken")))
    might_match = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_taken")) == mask
    )
    return (
        rows.withColumn("_digest", key_hash)
        .join(bloom_filter, might_match, "semi")
        .drop("_digest")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
