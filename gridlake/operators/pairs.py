"""Skew-tolerant self-join that generates row pairs within each group, for pairwise metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from gridlake.operators.joins import lookup
from gridlake.scratch import materialize

ROWS_PER_TILE = 256


def pair_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return the group columns and structs ``a`` and ``b``, with the lower ``member_col`` in ``a``.

    Groups are expected to be small, such as one team's cars in one race. Larger groups are hashed
    into tiles, and each pair of tiles gets its own join key. All pairs are preserved, and no key
    holds more than about two tiles. Reachability does not require pairs; see ``operators.graph``.
    """
    df = materialize(df)
    large_groups = materialize(
        df.groupBy(*group_cols)
        .agg(ceil(count("*") / rows_per_tile).alias("_tiles"))
        .filter(col("_tiles") > 1)
    )
    num_tiles = coalesce("_tiles", lit(1))
    tiled_df = (
        lookup(df, large_groups, group_cols)
        .select(
            *group_cols,
            struct(*(name for name in df.columns if name not in group_cols)).alias(
                "row"
            ),
            pmod(xxhash64(member_col), num_tiles).alias("own"),
            explode(sequence(lit(0), num_tiles - 1)).alias("other"),
        )
        .withColumns({"low": least("own", "other"), "high": greatest("own", "other")})
    )
    return (
        tiled_df.alias("a")
        .join(tiled_df.alias("b").hint("merge"), [*group_cols, "low", "high"])
        .filter(
            f"(low = high OR a.own != b.own) AND a.row.`{member_col}` < b.row.`{member_col}`"
        )
        .select(*group_cols, col("a.row").alias("a"), col("b.row").alias("b"))
    )
