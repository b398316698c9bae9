"""Compare the skew-resistant operators, which avoid one task per group, with naive versions."""

from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    desc,
    desc_nulls_last,
    rank,
    row_number,
)

from gridlake.operators.dedupe import require_unique
from gridlake.operators.graph import connected_components, nearest_sources
from gridlake.operators.joins import lookup
from gridlake.operators.pairs import pair_within_groups
from gridlake.operators.ranking import with_rank, with_row_number, with_share
from tests import brute_force
from tests.rows import make_df, values


@pytest.fixture(scope="module")
def scores(spark):
    """Scores skewed towards one group, with many ties, nulls, NaNs and signed zeros."""
    rng = Random(1)
    edge_values = [None, float("nan"), -0.0, 0.0, -1.5, 2.0, 25.0]
    rows = [
        (n, rng.choice("aaaabc"), rng.choice(edge_values), rng.choice([None, 0, 1]))
        for n in range(300)
    ]
    return make_df(spark, "id int, team string, points double, wins int", rows)


@pytest.fixture(scope="module")
def series(spark):
    rng = Random(2)
    rows = [
        (
            rng.choice("aaab"),
            step,
            step // 7,
            rng.choice(["x", "x", "x", "y", None]),
            gain,
        )
        for step, gain in enumerate(rng.choices(range(-5, 6), k=200))
    ]
    rows += [("steady", step, step // 2, "x", 1) for step in range(9)]
    return make_df(
        spark, "team string, step int, block int, kind string, gain int", rows
    )


@pytest.fixture(scope="module")
def memberships():
    """(node, group) pairs forming a chain, a large clique, an isolated node and a sparse graph."""
    rng = Random(3)
    chain = [(f"c{n + offset}", f"link {n}") for n in range(12) for offset in (0, 1)]
    clique = [(f"m{n}", "crowd") for n in range(200)]
    sparse = [(f"r{rng.randrange(60)}", f"g{rng.randrange(70)}") for _ in range(70)]
    return [*chain, *clique, ("", "alone"), *sparse]


@pytest.mark.parametrize("ascending", [False, True])
def test_rank_matches_window_function(scores, ascending):
    direction = asc_nulls_last if ascending else desc_nulls_last
    window_rank = rank().over(
        Window.partitionBy("team").orderBy(*map(direction, ["points", "wins"]))
    )
    ranked = with_rank(
        scores, "place", ["team"], ["points", "wins"], ascending=ascending
    )
    assert values(ranked, "id", "place") == values(scores, "id", window_rank)


def test_row_numbers_are_consecutive_across_partitions(spark, scores):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    order = (desc("points"), asc("id"))
    numbered = with_row_number(
        session.createDataFrame(scores.toArrow()), "place", *order
    )
    window_row_number = row_number().over(Window.orderBy(*order))
    assert len(numbered.inputFiles()) > 1
    assert values(numbered, "id", "place") == values(scores, "id", window_row_number)


@pytest.mark.parametrize(
    ("wins", "shares"), [([1, 3], [0.25, 0.75]), ([0, 0], [None, None])]
)
def test_with_share_computes_fraction_of_total(spark, wins, shares):
    df = make_df(spark, "wins int", list(zip(wins)))
    assert values(with_share(df, "share", of="wins")) == list(
        zip(wins, shares, strict=True)
    )


def test_tiled_group_emits_each_pair_once(spark):
    teams = {"solo": range(1), "duo": range(2), "crowd": range(40)}
    df = make_df(
        spark,
        "team string, car int",
        [(t, n) for t, cars in teams.items() for n in cars],
    )
    pairs = pair_within_groups(df, ["team"], "car", rows_per_tile=8)
    expected = [
        (team, *pair) for team, cars in teams.items() for pair in combinations(cars, 2)
    ]
    assert values(pairs, "team", "a.car", "b.car") == sorted(expected)


@pytest.mark.parametrize("culprit", [("a", 1), ("a", None)])
def test_require_unique_raises_on_duplicate_or_null_key(spark, culprit):
    def validate(rows):
        return values(
            require_unique(
                make_df(spark, "team string, car int", rows), ["team", "car"]
            )
        )

    valid_rows = [("", 1), ("a", 1), ("a", 2)]
    assert validate(valid_rows) == valid_rows
    with pytest.raises(SparkRuntimeException, match='"team":"a"'):
        validate([*valid_rows, culprit])


def test_lookup_is_null_safe_and_keeps_unmatched_rows(spark):
    df = make_df(spark, "key string", [("a",), ("",), (None,)])
    lookup_df = make_df(spark, "key string, found int", [("a", 1), (None, 2)])
    assert values(lookup(df, lookup_df, ["key"])) == [(None, 2), ("", None), ("a", 1)]


def test_connected_components_match_brute_force(spark, memberships):
    actual = connected_components(
        make_df(spark, "node string, group string", memberships)
    )
    assert values(actual) == brute_force.find_connected_components(
        brute_force.build_adjacency(memberships)
    )


def test_nearest_sources_match_brute_force(spark, memberships):
    sources = ["c0", "c12", "m7", "m3", memberships[-1][0]]
    memberships_df = make_df(spark, "node string, group string", memberships)
    actual = nearest_sources(
        memberships_df, make_df(spark, "node string", list(zip(sources)))
    )
    expected = brute_force.find_nearest_sources(
        brute_force.build_adjacency(memberships), sources
    )
    reachable = [row for row in expected if row[1] is not None]
    assert values(actual, "node", "distance", "source") == reachable


def test_each_bfs_level_reads_fewer_memberships(spark, monkeypatch):
    row_counts = []

    def counting_lookup(df, lookup_df, on, *how):
        if on == ["node"]:
            row_counts.append(df.count())
        return lookup(df, lookup_df, on, *how)

    monkeypatch.setattr("gridlake.operators.graph.lookup", counting_lookup)
    chain = [(edge + offset, edge) for edge in range(3) for offset in (0, 1)]
    nearest_sources(
        make_df(spark, "node int, group int", chain), make_df(spark, "node int", [(0,)])
    )
    assert row_counts == [1, 2, 2, 1]
