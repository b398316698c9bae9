"""Compare teammate chains and ratings with brute force on the edge-case and sample archives."""

import pytest

from gridlake.models.ratings import compute_season_ratings
from gridlake.plans.snapshot import Snapshot
from gridlake.queries import estimates, standings
from gridlake.schema import RESULT_KEY
from tests import brute_force
from tests.rows import race_facts, values


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def archive(request, archives):
    return str(archives[request.param])


@pytest.fixture(scope="module")
def facts(spark, archive):
    return values(
        Snapshot.of_archive(spark, archive).race_facts(), *RESULT_KEY, "finish_position"
    )


@pytest.fixture(scope="module")
def teammates(facts):
    return brute_force.build_adjacency((fact[3], fact[:3]) for fact in facts)


def test_ratings_match_brute_force(spark, archive, facts):
    expected = [
        (*key, matchup_count, pytest.approx(rating, abs=1e-9))
        for key, (matchup_count, rating) in sorted(
            brute_force.compute_ratings(facts).items()
        )
    ]
    assert values(estimates.driver_season_ratings(spark, archive)) == expected


def test_rating_carries_over_seasons_without_matchups(spark):
    positions_by_season = {2020: (1, 2), 2021: (1, None), 2022: (3, 3), 2023: (2, 1)}
    rows = [
        (season, 1, "arrow", driver, position, 0.0)
        for season, positions in positions_by_season.items()
        for driver, position in zip(("ada", "bo"), positions, strict=True)
    ]
    rating_delta = 200 / (1 + 10**-0.5)
    assert values(compute_season_ratings(race_facts(spark, rows))) == [
        (2020, "ada", 1, 1600.0),
        (2020, "bo", 1, 1400.0),
        (2023, "ada", 1, pytest.approx(1600 - rating_delta)),
        (2023, "bo", 1, pytest.approx(1400 + rating_delta)),
    ]
