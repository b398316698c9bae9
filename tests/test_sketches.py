"""Compare sketch estimates with exact results on large and edge-case inputs."""

from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pytest

from gridlake.plans.snapshot import Snapshot
from gridlake.quality import sketches
from gridlake.queries import estimates
from gridlake.schema import RESULTS
from gridlake.sources.archive import Archive
from tests.rows import FEBRUARY, JANUARY, make_bronze_df, result, values


def test_distinct_entrant_estimates_are_within_five_percent(spark, lake):
    results = spark.range(300_000).selectExpr(
        "string(id % 7) AS batch_id",
        "int(2020 + id div 150000) AS season",
        "string(id % 200000) AS driverId",
        "string(id % 1000) AS constructorId",
    )
    sketches.store_entrant_summaries(lake, results)
    exact_counts = [
        ("2020", 150_000, 150_000),
        ("2021", 150_000, 150_000),
        ("all", 300_000, 200_000),
    ]
    assert values(sketches.estimate_distinct_entrants(lake)) == [
        (
            period,
            row_count,
            pytest.approx(driver_count, rel=0.05),
            pytest.approx(1000, rel=0.05),
        )
        for period, row_count, driver_count in exact_counts
    ]


def test_new_summary_overwrites_its_batch_and_counts_blank_ids(spark, lake):
    edge_cases = [result(name, None) for name in ("", " ", "ada", "ada", None)] + [
        result(season=None)
    ]
    initial_df = make_bronze_df(
        spark, RESULTS, {JANUARY: edge_cases, FEBRUARY: [result("bo"), result("cy")]}
    )
    sketches.store_entrant_summaries(lake, initial_df)
    replacement_df = make_bronze_df(spark, RESULTS, {FEBRUARY: [result("ada", None)]})
    sketches.store_entrant_summaries(lake, replacement_df)
    assert values(sketches.estimate_distinct_entrants(lake)) == [
        ("2024", 6, 3, 0),
        ("all", 6, 3, 0),
    ]


def test_finds_heavy_hitters_among_many_rare_constructors(spark):
    constructor_expr = """
        CASE WHEN id % 1000 < 333 THEN 'hot' WHEN id % 1000 < 343 THEN ''
             WHEN id % 1000 < 347 THEN 'too light' ELSE string(id) END
    """
    results = spark.range(110_000).selectExpr(
        "'batch' AS batch_id",
        f"if(id < 100000, {constructor_expr}, NULL) AS constructorId",
    )
    assert values(sketches.find_heavy_hitter_constructors(results)) == [
        ("batch", "", 100_000, pytest.approx(1_000, abs=500)),
        ("batch", "hot", 100_000, pytest.approx(33_300, abs=500)),
    ]


def test_quantiles_are_season_totals_within_rank_tolerance(spark):
    facts = spark.range(200_000).selectExpr(
        "2024 AS season",
        "string(id div 2) AS driver_id",
        "double(nullif(id div 2, 0)) AS points",
    )
    (actual,) = sketches.estimate_season_points_quantiles(facts).collect()
    assert actual.drivers == 100_000
    for total, probability in (
        (actual.p50, 0.5),
        (actual.p90, 0.9),
        (actual.p99, 0.99),
    ):
        assert total % 2 == 0 and total / 200_000 == pytest.approx(
            probability, abs=0.005
        )


@pytest.mark.parametrize("archive", ["odd", "empty"])
def test_estimates_are_exact_on_small_edge_case_inputs(spark, archives, archive):
    archive_path = str(archives[archive])
    rows_by_period = defaultdict(list)
    counts_by_batch = defaultdict(Counter)
    for row in Archive(spark, archive_path).bronze(RESULTS).collect():
        for period in () if row.season is None else (str(row.season), "all"):
            rows_by_period[period].append(row)
        if row.constructorId is not None:
            counts_by_batch[row.batch_id][row.constructorId] += 1

    def count_distinct(rows, column):
        return len({row[column] for row in rows} - {None})

    assert values(estimates.approx_distinct_entrants(spark, archive_path)) == sorted(
        (
            period,
            len(rows),
            count_distinct(rows, "driverId"),
            count_distinct(rows, "constructorId"),
        )
        for period, rows in rows_by_period.items()
    )
    assert values(estimates.approx_heavy_constructors(spark, archive_path)) == sorted(
        (batch_id, team, team_counts.total(), row_count)
        for batch_id, team_counts in counts_by_batch.items()
        for team, row_count in team_counts.items()
        if row_count >= 0.01 * team_counts.total()
    )


@pytest.mark.parametrize("archive", ["odd", "empty"])
def test_quantiles_are_exact_on_small_edge_case_inputs(spark, archives, archive):
    archive_path = str(archives[archive])
    points_by_season = defaultdict(Counter)
    for fact in Snapshot.of_archive(spark, archive_path).facts().collect():
        points_by_season[fact.season][fact.driver_id] += fact.points or 0.0

    expected = []
    for season, points_by_driver in sorted(points_by_season.items()):
        totals = np.sort(list(points_by_driver.values()))
        quantiles = (
            totals[ceil(probability * len(totals)) - 1]
            for probability in (0.5, 0.9, 0.99)
        )
        expected.append((season, len(totals), *quantiles))
    actual = estimates.approx_season_points_quantiles(spark, archive_path)
    np.testing.assert_equal(values(actual), expected)
