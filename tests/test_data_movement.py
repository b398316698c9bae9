"""Tests for the shuffles and sorts in each job, which determine disk and memory usage at scale."""

from contextlib import redirect_stdout
from dataclasses import replace
from io import StringIO
from threading import Lock

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    spark_partition_id,
)

from gridlake import Lake
from gridlake.config import MB
from gridlake.models.podium import predict_podium_probabilities
from gridlake.operators import crowds, graph, joins
from gridlake.operators.dedupe import PartitionLayout, get_max_row_per_key
from gridlake.plans import gold, silver
from gridlake.quality import identities
from gridlake.reports import teammates
from gridlake.schema import FACT_KEY, FACTS, RESULTS, SESSION_ENTITIES, SPRINTS
from gridlake.sources.tables import Table
from gridlake.streaming import live_tables
from tests.rows import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_bronze_df,
    write_landing_batch,
    make_df,
    race_facts,
    reopen_lake,
    result,
    values,
)

_PRINT_LOCK = Lock()


def get_query_plan(df):
    with _PRINT_LOCK, redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def shuffles(plan):
    return plan.count("Exchange hashpartitioning")


def is_sorted_only_after_one_shuffle(plan):
    return shuffles(plan) == 1 and "Sort" not in plan.partition("Exchange")[2]


@pytest.fixture
def session(spark, monkeypatch):
    """Return a Spark session in which small inputs take the large-data code paths."""
    monkeypatch.setattr("gridlake.plans.upsert.FEW_ROWS", 0)
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return new_session


@pytest.fixture
def loaded(session, lake):
    """Return a two-bucket lake with a duplicate, a correction and a sprint result in bronze."""
    lake = Lake(session, replace(lake.config, expected_bytes={RESULTS.name: MB // 3}))
    results = {
        JANUARY: [result(), result(), result("bo")],
        FEBRUARY: [result(points=1.0)],
    }
    lake[RESULTS.bronze].append(make_bronze_df(session, RESULTS, results))
    lake[SPRINTS.bronze].append(
        make_bronze_df(session, SPRINTS, {JANUARY: [result(points=8.0)]})
    )
    return lake


@pytest.fixture
def writes(monkeypatch):
    """Capture the query plans of subsequent keyed-table writes and return a lookup by spec."""
    plans, original_insert = [], Table._insert

    def spy_insert(table, rows, overwrite):
        plans.append((table.name, get_query_plan(rows)))
        original_insert(table, rows, overwrite)

    monkeypatch.setattr(Table, "_insert", spy_insert)
    return lambda spec: [
        plan for name, plan in plans if f".{spec.name}_versions" in name
    ]


def points(lake, spec=FACTS):
    return [value for (value,) in values(lake[spec].read(), "points")]


def test_session_tables_share_task_sized_bucket_layout(lake):
    lake = Lake(
        lake.spark, replace(lake.config, expected_bytes={RESULTS.name: 960 * MB})
    )
    layouts = {lake[spec].layout() for spec in (RESULTS.silver, SPRINTS.silver, FACTS)}
    assert layouts == {PartitionLayout(RESULTS.key, 160)}


@pytest.mark.parametrize("columns", [("team",), ("team", "car")])
def test_partition_layout_preaggregates_and_distributes_skewed_keys(
    session, monkeypatch, columns
):
    monkeypatch.setattr(crowds, "CROWD_ROWS", 100)
    teams_df = session.range(900).selectExpr("if(id % 9 = 0, id, NULL) AS team", "id")
    df = teams_df.selectExpr("*", "if(id % 2 = 0, id, 0) AS car")
    key = ["team", "car"]
    deduped_df = get_max_row_per_key(df, key, ["id"], PartitionLayout(columns, 4))
    assert values(deduped_df) == values(get_max_row_per_key(df, key, ["id"]))
    assert "partial_max" in get_query_plan(deduped_df).rpartition("Exchange")[2]
    assert max(values(deduped_df.groupBy(spark_partition_id()).count(), "count")) < (
        200,
    )


def test_facts_bucketed_by_full_key_remain_compatible(loaded):
    loaded[replace(FACTS, bucket_by=())].create()
    lake = reopen_lake(loaded)
    for batch_id in (JANUARY, FEBRUARY):
        silver.merge_batch(lake, RESULTS, batch_id)
        gold.update_facts(lake, batch_id)
    assert (lake[FACTS].layout().columns, points(lake)) == (FACT_KEY, [1.0, 25.0])
    lake[FACTS].compact()
    assert (lake[FACTS].layout().columns, points(reopen_lake(lake))) == (
        RESULTS.key,
        [1.0, 25.0],
    )


@pytest.mark.parametrize(("words", "most"), [(1, 2001), (joins.FILTER_WORDS, 110)])
def test_key_prefilter_has_no_false_negatives(session, monkeypatch, words, most):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    keys = [(None,), *((n,) for n in range(0, 2000, 20))]
    df = session.range(-1, 2000).selectExpr("nullif(id, -1) AS id")
    candidates = values(
        joins.prefilter_by_keys(df, make_df(session, "id int", keys * 2), ["id"])
    )
    assert (
        set(keys) <= set(candidates) and len(set(candidates)) == len(candidates) <= most
    )


def test_podium_model_fits_on_materialized_training_data(session, monkeypatch):
    plans, original_fit = [], LogisticRegression.fit

    def spy_fit(estimator, training_df):
        plans.append(get_query_plan(training_df))
        return original_fit(estimator, training_df)

    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    rows = [
        (season, 1, "arrow", f"d{n}", n, 0.0)
        for season in (2022, 2023)
        for n in range(1, 7)
    ]
    facts_df = race_facts(session, rows).withColumn(
        "grid_position", col("finish_position")
    )
    assert predict_podium_probabilities(facts_df).count() == 6
    assert list(map(shuffles, plans)) == [0]


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the query plans of subsequent Parquet writes to scratch storage."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


def test_live_standings_preaggregate_facts_before_shuffle(loaded, stored_plans):
    schema = "constructor_id string, constructor_name string, nationality string"
    constructors_df = make_df(loaded.spark, schema, [("arrow", "Arrow", "Swiss")])
    live_tables.start_facts(loaded, constructors=constructors_df).awaitTermination()
    loaded[RESULTS.bronze].append(
        make_bronze_df(loaded.spark, RESULTS, {MARCH: [result(points=2.0)]})
    )
    live_tables.start_facts(loaded, constructors=constructors_df).awaitTermination()

    aggregation_plan = [plan for plan in stored_plans if "partial_sum((points" in plan][
        -1
    ]
    pre_agg_plan = aggregation_plan.partition("partial_sum((points")[2].partition(
        "FileScan"
    )[0]
    assert shuffles(pre_agg_plan) == 0
    assert values(loaded[live_tables.LIVE_STANDINGS].read(), "total_points") == [
        (35.0,)
    ]


def test_fact_updates_use_bucketed_scans_without_shuffle_from_first_batch(
    loaded, writes
):
    for batch_id in (JANUARY, FEBRUARY):
        for entity in SESSION_ENTITIES:
            silver.merge_batch(loaded, entity, batch_id)
        gold.update_facts(loaded, batch_id)
    assert list(map(shuffles, writes(FACTS))) == [0, 0]
    assert not any("Bucketed: false" in plan for plan in writes(FACTS))
    assert points(loaded) == [1.0, 8.0, 25.0]


def test_facts_micro_batch_is_not_sorted_before_shuffle(loaded, writes):
    live_tables.start_facts(loaded).awaitTermination()
    (plan,) = writes(live_tables.LIVE_FACTS)
    assert is_sorted_only_after_one_shuffle(plan)
    assert points(loaded, live_tables.LIVE_FACTS) == [1.0, 8.0, 25.0]


def test_graph_search_semi_joins_memberships_before_shuffle(session, stored_plans):
    memberships_df = session.range(6).selectExpr(
        "(id + 1) div 2 AS node", "id div 2 AS group"
    )
    distances_df = graph.nearest_sources(
        memberships_df, make_df(session, "node bigint", [(0,)])
    )
    assert values(distances_df, "node", "distance") == [(n, n) for n in range(4)]
    for plan in stored_plans[1:]:
        pre_shuffle_plan = plan.partition("Range")[0].rpartition(
            "Exchange hashpartitioning"
        )[2]
        assert "LeftSemi" in pre_shuffle_plan


@pytest.mark.parametrize("crowd", [0, 3, 100])
def test_lineups_are_independent_of_skew_threshold(session, monkeypatch, crowd):
    monkeypatch.setattr(crowds, "CROWD_ROWS", crowd)
    lineups = {
        (1, "arrow"): "abbc",
        (2, "arrow"): "cd",
        (3, "arrow"): "cd",
        (1, "bolt"): "e",
    }
    rows = [
        (2024, *key, driver_id, 1, 0.0)
        for key, ids in lineups.items()
        for driver_id in ids
    ]
    memberships_df = teammates._build_lineup_memberships(race_facts(session, rows))
    groups_df = memberships_df.groupBy("group").agg(
        array_join(array_sort(collect_list("node")), "")
    )
    assert sorted(ids for _, ids in groups_df.collect()) == ["abc", "ac", "cd", "e"]


def test_results_micro_batch_is_shuffled_once(loaded, writes):
    live_tables.start_silver_results(loaded).awaitTermination()
    (plan,) = writes(live_tables.LIVE_RESULTS)
    assert is_sorted_only_after_one_shuffle(plan)
    assert points(loaded, live_tables.LIVE_RESULTS) == [1.0, 25.0]


def test_remapped_facts_are_not_deduplicated_before_shuffle(session):
    rows = [(2024, 1, "arrow", "ada", 1, 25.0), (2024, 1, "arrow", "Ada", 2, 18.0)]
    facts_df = race_facts(session, [*rows, (2024, 2, "arrow", "Ada", 3, 15.0)])
    id_mapping_df = make_df(
        session, "driver_id string, person_id string", [("Ada", "ada")]
    )
    remapped_df = identities.remap_to_person_ids(facts_df, id_mapping_df)
    assert "partial_max" not in get_query_plan(remapped_df).partition("Exchange")[2]
    assert values(remapped_df, "driver_id", "points") == [("ada", 15.0), ("ada", 25.0)]


def test_large_batch_is_not_sorted_before_shuffle(loaded, writes):
    merges = [
        silver.merge_batch(loaded, RESULTS, batch_id)
        for batch_id in (JANUARY, FEBRUARY)
    ]
    assert list(map(is_sorted_only_after_one_shuffle, writes(RESULTS.silver))) == [
        True,
        True,
    ]
    assert [(merge.duplicate_rows, merge.outcome.updated) for merge in merges] == [
        (1, 0),
        (0, 1),
    ]
    assert points(loaded, RESULTS.silver) == [1.0, 25.0]
