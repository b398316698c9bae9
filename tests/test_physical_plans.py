"""Tests for the physical plan properties that matter at scale: shuffles, pushdown and skew."""

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from gridlake import Lake
from gridlake.config import MB
from gridlake.operators.dedupe import get_max_row_per_key
from gridlake.operators.joins import lookup
from gridlake.operators.ranking import with_rank
from gridlake.plans import gold, silver
from gridlake.plans.upsert import MergeCounts
from gridlake.queries import standings
from gridlake.reports.standings import DRIVER_CHAMPIONSHIP, define_views, view_name
from gridlake.schema import DRIVERS, RESULT_KEY, RESULTS
from gridlake.sources.keyed_tables import KeyedTable
from tests.rows import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_bronze_df,
    make_driver,
    result,
    values,
)


@pytest.fixture
def session(spark):
    """A session with automatic broadcast joins disabled to simulate large tables."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    new_session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return new_session


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return run_and_explain


@pytest.fixture
def corrected(session, lake):
    """A multi-bucket lake loaded with a two-season batch followed by a correction batch."""
    lake = Lake(session, replace(lake.config, expected_bytes={RESULTS.name: MB}))
    batches = {JANUARY: [result(season=2020), result()], FEBRUARY: [result(points=1.0)]}
    for batch_id in batches:
        silver.merge_batch(
            lake, RESULTS, batch_id, bronze=make_bronze_df(session, RESULTS, batches)
        )
        gold.update_facts(lake, batch_id)
    return lake


@pytest.fixture
def skew_splitting(session):
    session.conf.set("spark.sql.shuffle.partitions", 30)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return session


def test_upsert_does_not_shuffle_or_sort_target_rows(
    corrected, final_plan, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        KeyedTable, "add_versions", lambda _, df: plans.append(final_plan(df))
    )
    bronze = make_bronze_df(corrected.spark, RESULTS, {MARCH: [result(), result("bo")]})
    assert silver.merge_batch(
        corrected, RESULTS, MARCH, bronze=bronze
    ).outcome == MergeCounts(1, 1)
    (plan,) = plans

    # Only the incoming rows are shuffled: once to deduplicate and once to repartition by bucket.
    assert plan.count("Exchange") == 2 and plan.count("Bucketed: true") == 2
    assert (
        "Sort" not in plan.partition("Exchange")[0]
        and plan.count("ShuffledHashJoin") == 2
    )
    assert plan.count("GreaterThanOrEqual(season,2024)") == 2
    scanned_columns = set(
        re.findall(r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )
    assert scanned_columns == {
        *RESULT_KEY,
        "created_timestamp",
        "batch_id",
        "revision",
        "is_deleted",
    }


def test_gold_prunes_partitions_of_earlier_batches(corrected, final_plan):
    changed_df = silver.get_rows_from_batch(corrected, RESULTS, FEBRUARY)
    filters = re.findall(r"PartitionFilters: (.*?), Pushed", final_plan(changed_df))
    assert len(filters) == 2 and all(
        f">= {FEBRUARY}" in predicate for predicate in filters
    )
    assert values(changed_df, "season", "points") == [(2024, 1.0)]
    assert values(
        silver.get_rows_from_batch(corrected, RESULTS, JANUARY), "season"
    ) == [(2020,)]


def test_season_filter_on_persistent_view_is_pushed_down_to_fact_scan(
    corrected, final_plan
):
    drivers = make_bronze_df(
        corrected.spark, DRIVERS, {JANUARY: [make_driver("ada", "ada", "ames")]}
    )
    silver.merge_batch(corrected, DRIVERS, JANUARY, bronze=drivers)
    gold.update_drivers(corrected, JANUARY)
    define_views(corrected)
    season_df = corrected.spark.table(view_name(corrected, DRIVER_CHAMPIONSHIP)).filter(
        "season = 2024"
    )
    (scan,) = [
        line
        for line in final_plan(season_df).splitlines()
        if "fact_session_results" in line
    ]
    assert "EqualTo(season,2024)" in scan and "Bucketed: true" in scan
    assert values(season_df, "race_starts", "total_points") == [(1, 1.0)]


def test_standings_view_scans_and_aggregates_facts_once(session, archives, final_plan):
    plan = final_plan(standings.driver_standings(session, str(archives["sample"])))
    assert plan.count("raw_results.parquet") == 1
    assert plan.count("partial_sum((points") == 1


def test_season_filter_on_view_is_pushed_down_to_scan(session, archives, final_plan):
    plan = final_plan(
        standings.dashboard_constructor_table(session, str(archives["sample"]), 2020)
    )
    (scan,) = [line for line in plan.splitlines() if "raw_results.parquet" in line]
    assert "EqualTo(season,2020)" in scan
    assert "url" not in scan and "status" not in scan


def test_deduplication_uses_partial_aggregation_before_shuffle(session, final_plan):
    df = session.range(1000).withColumn("key", col("id") % 2)
    map_side_plan = final_plan(get_max_row_per_key(df, ["key"], ["id"])).partition(
        "Exchange"
    )[2]
    assert "partial_max" in map_side_plan


def test_lookup_uses_skew_join_against_unmaterialized_aggregate(
    skew_splitting, final_plan
):
    numbers = skew_splitting.range(30_000)
    df = numbers.selectExpr("if(id % 3 = 0, 0, id) AS key", "md5(string(id))")
    key_counts = df.groupBy("key").count()
    assert "skew=true" in final_plan(lookup(df, key_counts, ["key"]))


def test_ranking_uses_skew_join_when_most_scores_are_tied(skew_splitting, final_plan):
    numbers = skew_splitting.range(30_000)
    df = numbers.selectExpr(
        "1 AS season", "if(id % 3 = 0, id, 0) AS points", "uuid() AS name"
    )
    assert "skew=true" in final_plan(with_rank(df, "standing", ["season"], ["points"]))
