"""Reports on teammates: distinct drivers who drove for the same constructor in the same race."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    struct,
    when,
)

from gridlake.concurrency import run_concurrently
from gridlake.functions.racing import points_or_zero
from gridlake.operators.crowds import census
from gridlake.operators.graph import connected_components, nearest_sources
from gridlake.operators.joins import lookup
from gridlake.operators.pairs import pair_within_groups
from gridlake.schema import RACE_KEY
from gridlake.scratch import materialize

_LINEUP_KEY = (*RACE_KEY, "constructor_id")


def build_teammate_pairs(race_facts: DataFrame) -> DataFrame:
    """Return one row per race and teammate pair; ``a`` and ``b`` hold ID, position and points."""
    points = points_or_zero().alias("points")
    entries = race_facts.select(*_LINEUP_KEY, "driver_id", "finish_position", points)
    return pair_within_groups(entries, _LINEUP_KEY, "driver_id")


def compute_head_to_head(race_facts: DataFrame) -> DataFrame:
    """Compute the head-to-head record and points gap per season, constructor and teammate pair."""
    driver_columns = (
        col("a.driver_id").alias("driver_a"),
        col("b.driver_id").alias("driver_b"),
    )
    grouped_pairs = build_teammate_pairs(race_facts).groupBy(
        "season", "constructor_id", *driver_columns
    )
    return grouped_pairs.agg(
        count("*").alias("races"),
        count_if(_is_ahead("a", "b")).alias("a_ahead"),
        count_if(_is_ahead("b", "a")).alias("b_ahead"),
        F.sum(col("a.points") - col("b.points")).alias("points_gap"),
    )


def find_teammate_components(entries: DataFrame) -> DataFrame:
    """Return each driver's connected component in the teammate graph, labeled by its lowest ID.

    ``entries`` can be race facts or just their keys. Duplicates do not affect the result.
    """
    return connected_components(_build_lineup_memberships(entries)).toDF(
        "driver_id", "group_id", "group_size"
    )


def compute_distance_to_champion(
    entries: DataFrame, driver_standings: DataFrame
) -> DataFrame:
    """Return each driver's shortest teammate-graph distance to a champion; null if unreachable."""
    champion_nodes = driver_standings.filter("standing = 1").select(
        col("driver_id").alias("node")
    )
    memberships, champions = run_concurrently(
        entries.sparkSession,
        lambda: _build_lineup_memberships(entries),
        lambda: materialize(champion_nodes),
    )
    distances = nearest_sources(memberships, champions)
    drivers = memberships.select("node").distinct().join(distances, "node", "left")
    return drivers.selectExpr(
        "node AS driver_id", "distance", "source AS nearest_champion"
    )


def _build_lineup_memberships(entries: DataFrame) -> DataFrame:
    """Map each driver (``node``) to their lineups (``group``).

    Most teams field the same two drivers in every race, so keying a group by the lineup's min and
    max driver IDs deduplicates those races into one group. Only a driver whose ID lies between the
    two needs a race-specific group, which also includes the min and max drivers.
    """
    driver_id = col("driver_id")
    min_id = col("low")
    max_id = col("high")
    is_between = ~driver_id.isin(min_id, max_id)
    nodes = when(is_between, array(driver_id, min_id, max_id)).otherwise(
        array(driver_id)
    )
    group = struct(
        min_id, max_id, when(is_between, concat_ws("/", *_LINEUP_KEY)).alias("race")
    )
    entries_with_bounds = _add_min_max_driver_ids(
        entries.select(*_LINEUP_KEY, "driver_id")
    )
    memberships = entries_with_bounds.select(
        explode(nodes).alias("node"), group.alias("group")
    )
    return materialize(memberships.distinct(), compression="zstd")


def _add_min_max_driver_ids(entries: DataFrame) -> DataFrame:
    """Add the min (``low``) and max (``high``) driver ID of each entry's lineup.

    Rows are partitioned by season and constructor so that identical lineups can be deduplicated
    before the next shuffle. Skewed team seasons are further split by round, and skewed lineups use
    an aggregate and a join instead of a window.
    """
    team_key = ("season", "constructor_id")
    is_skewed_team = census(entries, team_key).is_crowded
    is_skewed_lineup = census(entries.filter(is_skewed_team), _LINEUP_KEY).is_crowded
    bounds = {"low": F.min("driver_id"), "high": F.max("driver_id")}

    skewed_entries = entries.filter(is_skewed_lineup)
    skewed_bounds = skewed_entries.groupBy(*_LINEUP_KEY).agg(
        *(bound.alias(name) for name, bound in bounds.items())
    )
    lineup_window = Window.partitionBy(*team_key, "_spread", "round")
    return (
        entries.filter(~is_skewed_lineup)
        .withColumn(
            "_spread", when(is_skewed_team, col("round")).otherwise(col("season"))
        )
        .repartition(*team_key, "_spread")
        .withColumns(
            {name: bound.over(lineup_window) for name, bound in bounds.items()}
        )
        .drop("_spread")
        .unionByName(
            lookup(skewed_entries.distinct(), skewed_bounds.hint("merge"), _LINEUP_KEY)
        )
    )


def _is_ahead(driver: str, teammate: str) -> Column:
    """Check whether the driver was classified and the teammate finished behind or unclassified."""
    position = col(f"{driver}.finish_position")
    teammate_position = col(f"{teammate}.finish_position")
    return position.isNotNull() & (
        teammate_position.isNull() | (position < teammate_position)
    )
