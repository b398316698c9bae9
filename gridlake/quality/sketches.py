"""Estimates from fixed-size, mergeable sketches, which shuffle kilobytes instead of every key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from gridlake.config import CONTROL
from gridlake.functions.racing import points_or_zero
from gridlake.lake import Lake
from gridlake.schema import TableSpec

ENTRANT_SUMMARIES = TableSpec(
    CONTROL,
    "entrant_summaries",
    {
        "batch_id": "string",
        "season": "int",
        "row_count": "bigint",
        "drivers": "binary",
        "constructors": "binary",
    },
    partition_by=("batch_id",),
)

# 2**14 HyperLogLog registers: 8 kB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14

# Enough counters to keep the frequent-items sketch's error below 0.1% of the row count.
_TRACKED_ITEMS = 3_000

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def store_entrant_summaries(lake: Lake, results: DataFrame) -> None:
    """Write per-season HLL sketches for complete bronze batches, overwriting their partitions."""

    def build_hll_sketch(column: str) -> Column:
        # Prefix the ids because the sketch would otherwise skip empty strings.
        return hll_sketch_agg(concat(lit(":"), column), _REGISTER_BITS)

    summaries = (
        results.filter(col("season").isNotNull())
        .groupBy("batch_id", "season")
        .agg(
            count("*").alias("row_count"),
            build_hll_sketch("driverId").alias("drivers"),
            build_hll_sketch("constructorId").alias("constructors"),
        )
    )
    lake[ENTRANT_SUMMARIES].replace_partitions(summaries)


def estimate_distinct_entrants(lake: Lake) -> DataFrame:
    """Merge stored summaries into row counts and distinct id estimates per season and for ``all``."""
    periods = explode(array(col("season").cast("string"), lit("all")))
    summaries = lake[ENTRANT_SUMMARIES].read().withColumn("period", periods)
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("drivers", "constructors")
    )
    return summaries.groupBy("period").agg(
        F.sum("row_count").alias("row_count"), *estimates
    )


def find_heavy_hitter_constructors(
    results: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find constructors with at least ``min_share`` of a bronze batch's rows, in a single pass.

    The threshold is lowered by the sketch's error bound, so there are no false negatives, but
    constructors just below ``min_share`` may be included.
    """
    threshold = min_share - 3 / _TRACKED_ITEMS
    if threshold * _TRACKED_ITEMS <= 2:
        raise ValueError(
            f"a share of {min_share} is too small for the sketch to resolve"
        )
    frequent_items = expr(
        f"approx_top_k(constructorId, {int(1 / threshold) + 1}, {_TRACKED_ITEMS})"
    )
    return (
        results.filter(col("constructorId").isNotNull())
        .groupBy("batch_id")
        .agg(count("*").alias("batch_rows"), frequent_items.alias("frequent"))
        .select("*", inline("frequent").alias("constructor_id", "estimated_rows"))
        .filter(col("estimated_rows") >= threshold * col("batch_rows"))
        .select("batch_id", "constructor_id", "batch_rows", "estimated_rows")
    )


def estimate_season_points_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the ``p50``, ``p90`` and ``p99`` of drivers' total points in each season."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    totals = facts.groupBy("season", "driver_id").agg(
        F.sum(points_or_zero()).alias("points")
    )
    estimates = percentile_approx(
        "points", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return totals.groupBy("season").agg(
        count("*").alias("drivers"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )
