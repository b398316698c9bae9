"""Connected components and breadth-first search over nodes linked by shared group membership.

The input is a membership table with ``node`` and ``group`` columns. It is read many times and
should be materialized. Groups are never expanded into pairs, so the work is linear in the number
of memberships regardless of group size. Each iteration is written to scratch, and both algorithms
run to convergence with no iteration limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    struct,
    xxhash64,
)

from gridlake.operators.joins import prefilter_by_keys, lookup, union_all
from gridlake.scratch import materialize


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the minimum node id) and ``component_size``."""
    hubs = memberships.groupBy("group").agg(F.min("node").alias("hub"))
    linked_labels = component_labels(
        lookup(memberships, hubs, ["group"]).select("node", "hub")
    )
    nodes = memberships.select("node").distinct().withColumn("label", col("node"))
    labels = materialize(relabel(nodes, "label", linked_labels))

    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return lookup(labels, components, ["label"]).select(
        "node", "component", "component_size"
    )


def component_labels(edge_list: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with a representative of its component as ``label``.

    Applies the randomised contraction of Bögeholz, Brand and Todor (2020) to a two-column edge
    list: each node merges into a nearby node chosen by hash. The graph shrinks by a constant factor
    per iteration, so even long chains take O(log n) iterations, each cheaper than the last.
    """
    edges = _undirected(edge_list.toDF("node", "neighbour"))
    mappings = []
    while not edges.isEmpty():
        mapping = _contract(edges, seed=len(mappings))
        mappings.append(mapping)
        edges = _undirected(
            relabel(relabel(edges, "node", mapping), "neighbour", mapping)
        )

    # Compose the mappings in reverse, so each join is only as large as that iteration's graph.
    labels = mappings[-1] if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings[:-1]):
        labels = relabel(mapping, "label", labels)
    return materialize(labels) if len(mappings) > 1 else labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``label``, if it has one."""
    relabelled = lookup(
        df, labels.selectExpr(f"node AS `{column}`", "label AS _label"), [column]
    )
    return relabelled.withColumn(column, coalesce("_label", column)).drop("_label")


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``sources`` with its nearest ``source`` and ``distance``.

    Runs a multi-source breadth-first search in which nodes sharing a group are one hop apart. Ties
    go to the lowest source. Each level scans all memberships but shuffles only those of the
    frontier nodes and their groups, so a membership is shuffled about three times in total.
    """

    def expand_frontier(frontier: DataFrame, from_col: str, to_col: str) -> DataFrame:
        matched = lookup(
            prefilter_by_keys(memberships, frontier, [from_col]),
            frontier,
            [from_col],
            "inner",
        )
        return matched.groupBy(to_col).agg(F.min("source").alias("source"))

    levels = [
        materialize(sources.select("node", col("node").alias("source")).distinct())
    ]
    while not levels[-1].isEmpty():
        groups = materialize(
            expand_frontier(levels[-1], "node", "group").filter("source IS NOT NULL")
        )
        # A visited neighbour of the frontier can only be in the current or previous level.
        visited = union_all(levels[-2:]).selectExpr("node AS known")
        neighbours = expand_frontier(groups, "group", "node")
        levels.append(
            materialize(neighbours.join(visited, expr("node <=> known"), "anti"))
        )
    return union_all(
        level.withColumn("distance", lit(distance))
        for distance, level in enumerate(levels)
    )


def _contract(edges: DataFrame, seed: int) -> DataFrame:
    """Run one contraction round, mapping each ``node`` to a ``label``.

    The label is the node's minimum-hash neighbour or that neighbour's own minimum-hash neighbour,
    whichever hashes lower. This collapses a star graph in a single round.
    """
    hashed_neighbour = struct(
        xxhash64(lit(seed), "neighbour").alias("draw"), "neighbour"
    )
    first_hop = edges.groupBy("node").agg(F.min(hashed_neighbour).alias("pick"))
    second_hop = first_hop.toDF("via", "next_pick")
    joined = lookup(
        first_hop.withColumn("via", col("pick.neighbour")), second_hop, ["via"], "inner"
    )
    label = least("pick", "next_pick")["neighbour"]
    return materialize(joined.select("node", label.alias("label")))


def _undirected(edges: DataFrame) -> DataFrame:
    """Return the distinct edges in both directions, excluding self-loops."""
    both_directions = "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    return materialize(
        edges.filter("node != neighbour").selectExpr(both_directions).distinct()
    )
