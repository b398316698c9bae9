import pytest

from gridlake.functions.racing import GreatnessWeights
from gridlake.reports import all_time, dashboard
from gridlake.reports.standings import (
    DRIVER_CHAMPIONSHIP,
    define_temporary_view,
    compute_standings,
)
from tests.rows import make_df, race_facts, values


@pytest.fixture(scope="module")
def drivers(spark):
    names = {
        "ames": "Ada Ames",
        "ames_jr": "Ada Ames",
        "berg": "Bo Berg",
        "cole": "",
        "dunn": "Di",
    }
    schema = "driver_id string, driver_name string, nationality string"
    return make_df(spark, schema, [(*driver, None) for driver in names.items()])


def make_season_facts(spark, season, **outcomes):
    rows = [
        (season, round_number, "team", driver, position, points)
        for driver, races in outcomes.items()
        for round_number, (position, points) in enumerate(races)
    ]
    return race_facts(spark, rows)


def test_standings_rank_by_points_then_wins_with_gaps_after_ties(spark, drivers):
    facts = make_season_facts(
        spark,
        2024,
        unknown=[(1, 99.0)],
        ames=[(1, 25.0)],
        ames_jr=[(1, 30.0), (None, -5.0)],
        berg=[(2, 25.0)],
        cole=[(None, None)],
        dunn=[(9, -1.0)],
    )
    standings_df = compute_standings(facts, drivers, DRIVER_CHAMPIONSHIP)
    assert values(standings_df, "standing", "driver_id", "total_points") == [
        (1, "ames", 25.0),
        (1, "ames_jr", 25.0),
        (3, "berg", 25.0),
        (4, "dunn", -1.0),
        (5, "cole", None),
    ]


def test_totals_are_independent_of_summation_order(spark, drivers):
    tenths = [(5, 0.1), (5, 0.2), (5, 0.3)]
    facts = make_season_facts(
        spark, 2024, ames=tenths, berg=tenths[::-1], cole=[(5, float("inf"))]
    )
    assert values(
        compute_standings(facts, drivers, DRIVER_CHAMPIONSHIP),
        "standing",
        "total_points",
    ) == [
        (1, float("inf")),
        (2, 0.6),
        (2, 0.6),
    ]


def test_totals_preserve_precision(spark, drivers):
    outcomes = {"ames": [(5, 1 / 3)] * 3, "berg": [(5, 1.0)], "cole": [(5, 1e300)]}
    facts = make_season_facts(spark, 2024, **outcomes, dunn=[(5, 1e-300)])
    assert values(
        compute_standings(facts, drivers, DRIVER_CHAMPIONSHIP),
        "standing",
        "total_points",
    ) == [
        (1, 1e300),
        (2, 1.0),
        (2, 1.0),
        (4, 1e-300),
    ]


def test_redefining_view_replaces_it(spark, drivers):
    for season in (2023, 2024):
        define_temporary_view(
            make_season_facts(spark, season, ames=[(1, 25.0)]),
            drivers,
            DRIVER_CHAMPIONSHIP,
        )
    assert values(spark.table(DRIVER_CHAMPIONSHIP.view), "season") == [(2024,)]


@pytest.fixture(scope="module")
def two_seasons(spark, drivers):
    facts_2023 = make_season_facts(
        spark, 2023, ames=[(1, 25.0), (1, 25.0)], berg=[(2, 18.0)]
    )
    facts_2024 = make_season_facts(spark, 2024, ames_jr=[(2, 18.0)], berg=[(3, 15.0)])
    return compute_standings(facts_2023.union(facts_2024), drivers, DRIVER_CHAMPIONSHIP)


def test_drivers_with_same_name_are_merged_unless_grouped_by_id(two_seasons):
    by_name = all_time.dominant_drivers(two_seasons)
    assert values(by_name, "driver_name", "total_championships", "greatness_score") == [
        ("Ada Ames", 2, 229)
    ]
    by_id = all_time.dominant_drivers(
        two_seasons, 5, ["driver_id"], GreatnessWeights(1, 1, 0)
    )
    assert values(by_id, "driver_id", "greatness_score") == [
        ("ames", 3),
        ("ames_jr", 1),
    ]


def test_dashboard_datasets_filter_by_season(two_seasons):
    def get_wins(season):
        return values(dashboard.driver_wins(two_seasons, season))

    assert get_wins(2023) == [("Ada Ames", 2, 1.0), ("Bo Berg", 0, 0.0)]
    assert get_wins(2024) == [("Ada Ames", 0, None), ("Bo Berg", 0, None)]
    assert get_wins(1950) == values(dashboard.driver_table(two_seasons, 1950)) == []
