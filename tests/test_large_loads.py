"""Tests that large loads write to bronze without sorting and shuffle to silver compressed."""

import gzip
from dataclasses import replace
from datetime import datetime
from itertools import product
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, struct, to_json, when

from gridlake import Lake
from gridlake.config import MB
from gridlake.operators import crowds, dedupe, parcels
from gridlake.operators.dedupe import PartitionLayout, get_max_row_per_key
from gridlake.plans import bronze, gold, replay, silver
from gridlake.plans.upsert import MergeCounts
from gridlake.queries import streams
from gridlake.schema import (
    AUDIT_COLUMNS,
    FACTS,
    REGIONS,
    RESULTS,
    SESSION_ENTITIES,
    SPRINTS,
    to_ddl,
)
from gridlake.sources.archive import Archive, restore_files
from gridlake.sources.tables import Table
from gridlake.streaming import live_tables
from tests.rows import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_bronze_df,
    write_landing_batch,
    files,
    make_df,
    result,
    values,
)

BATCH_HISTORY = {
    RESULTS: {
        JANUARY: [result(), result(), result("bo")],
        FEBRUARY: [result(points=1.0)],
    },
    SPRINTS: {JANUARY: [result(points=8.0)]},
}
RECORDS_SCHEMA = "record_no bigint, batch_id string, file_name string, body string"


@pytest.fixture
def session(spark, monkeypatch):
    """Return a Spark session in which small inputs take the large-data code paths."""
    monkeypatch.setattr("gridlake.plans.upsert.FEW_ROWS", 0)
    monkeypatch.setattr(dedupe, "MIN_PACKED_ROWS", 1)
    monkeypatch.setattr(bronze, "MAX_SORTED_ROWS", 1)
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return new_session


@pytest.fixture
def loaded(session, lake):
    """Return a two-bucket lake with a duplicate, a correction and a sprint result in bronze."""
    lake = Lake(session, replace(lake.config, expected_bytes={RESULTS.name: MB // 3}))
    for entity, batches in BATCH_HISTORY.items():
        lake[entity.bronze].append(make_bronze_df(session, entity, batches))
    return lake


@pytest.fixture
def inserts(monkeypatch):
    """Capture subsequent insert plans, including sorts Spark adds, and return a lookup by spec."""
    plans = []
    original_insert = DataFrameWriter.insertInto

    def spy_insert(writer, name, overwrite):
        statement = f"EXPLAIN INSERT INTO {name} SELECT * FROM {{rows}}"
        plan = writer._spark.sql(statement, rows=writer._df).first()[0]
        plans.append((name.partition("_versions")[0], plan))
        original_insert(writer, name, overwrite)

    monkeypatch.setattr(DataFrameWriter, "insertInto", spy_insert)
    return lambda spec: [
        plan for name, plan in plans if name.endswith(f"{spec.layer}.{spec.name}")
    ]


def shuffles_only_parcels(plan):
    _, *upstream = plan.split("Exchange")
    return (
        len(upstream) == 1
        and "MapInArrow _pack" in upstream[0]
        and "Sort" not in upstream[0]
    )


def is_unsorted(plan):
    return "WriteFiles" in plan and "Sort " not in plan


def points(df):
    return [value for (value,) in values(df, "points")]


@pytest.mark.parametrize(
    ("columns", "crowd"), [(("team", "car"), 1000), (("team",), 40)]
)
def test_packed_deduplication_matches_row_based_deduplication(
    session, monkeypatch, columns, crowd
):
    monkeypatch.setattr(crowds, "CROWD_ROWS", crowd)
    monkeypatch.setattr(parcels, "BLOCK_BYTES", 500)
    monkeypatch.setattr(parcels, "KEYS_PER_BATCH", 3)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    timestamps = [None, datetime(1, 1, 1), datetime(2024, 1, 1, microsecond=1)]
    edge_cases = list(
        product([None, -inf, 0.1, nan], [None, {"n": None}, {"n": 2}], timestamps)
    )
    teams = [None, "", "é", "É", "arrow", "arrow", "arrow"]
    rows = [
        (teams[n % 7], n % 11 or None, *edge_cases[n * 5 % len(edge_cases)])
        for n in range(150)
    ]
    schema = (
        "team string, car bigint, points double, lap struct<n:int>, at timestamp_ntz"
    )
    df = make_df(session, schema, rows)
    key = ["team", "car"]
    order_by = ["points", "lap", "at"]
    deduped_df = get_max_row_per_key(
        df, key, order_by, PartitionLayout(columns, 5, is_final=True)
    )
    row_json = to_json(struct("*"))
    assert values(deduped_df, row_json) == values(
        get_max_row_per_key(df, key, order_by), row_json
    )


def test_float_keys_use_row_shuffle_so_signed_zeros_match(session):
    df = make_df(session, "gap double, lap int", [(0.0, 1), (-0.0, 2)])
    layout = PartitionLayout(("gap",), 2, is_final=True)
    assert values(get_max_row_per_key(df, ["gap"], ["lap"], layout)) == [(0.0, 2)]


def test_packed_block_compresses_and_round_trips():
    table = pa.Table.from_pylist(
        [result(f"driver {n}", round=n // 20) for n in range(2000)]
    )
    payload = parcels._serialize_parquet(table)
    assert len(payload) < table.nbytes / 10
    assert parcels._deserialize_parquet(pa.scalar(payload)) == table


def create_archive(session, archive_dir, history):
    tables = {
        f"raw_{e.name}": make_bronze_df(session, e, batches)
        for e, batches in history.items()
    }
    tables["landing_records"] = make_df(session, RECORDS_SCHEMA, [])
    tables["nationality_regions"] = make_df(session, to_ddl(REGIONS.columns), [])
    for name, df in tables.items():
        df.write.parquet(f"{archive_dir}/{name}.parquet")
    return Archive(session, str(archive_dir))


def test_history_is_copied_to_bronze_without_sorting(session, tmp_path, inserts):
    archive = create_archive(session, tmp_path, BATCH_HISTORY)
    lake = replay.create_populated_lake(archive, [], [RESULTS])
    assert list(map(is_unsorted, inserts(RESULTS.bronze))) == [True, True]
    assert values(lake.bronze(RESULTS)) == values(archive.bronze(RESULTS))


def test_restore_groups_small_batches_and_drops_stale_batches(
    loaded, inserts, monkeypatch, tmp_path
):
    monkeypatch.setattr(bronze, "MAX_SORTED_ROWS", 2)
    batches = {FEBRUARY: [result()], MARCH: [result()], "2024-04-01": [result()] * 3}
    archived_df = create_archive(loaded.spark, tmp_path, {RESULTS: batches}).bronze(
        RESULTS
    )
    bronze.restore(loaded, RESULTS, archived_df)
    assert sorted(map(is_unsorted, inserts(RESULTS.bronze))) == [False, True]
    assert values(loaded.bronze(RESULTS)) == values(archived_df)


def test_restore_keeps_rows_without_batch_id(loaded):
    bronze_df = make_bronze_df(loaded.spark, RESULTS, BATCH_HISTORY[RESULTS])
    missing_id_df = bronze_df.withColumn(
        "batch_id", when(col("batch_id") == JANUARY, "")
    )
    bronze.restore(loaded, RESULTS, missing_id_df)
    assert values(loaded.bronze(RESULTS), "batch_id") == [(None,)] * 4


def test_restored_files_are_split_into_bounded_gzip_parts(spark, lake, landing):
    lines = [f'{{"round": {n}}}' for n in range(10)]
    records_df = make_df(
        spark,
        RECORDS_SCHEMA,
        [(n, MARCH, "results_1.json", lines[n]) for n in range(10)],
    )
    restore_files(lake.landing, records_df.coalesce(1), records_per_piece=4)
    parts = [
        gzip.decompress(path.read_bytes()).decode() for path in landing.rglob("part-*")
    ]
    assert sorted(map(str.splitlines, parts)) == [lines[:4], lines[4:8], lines[8:]]
    assert bronze.ingest(lake, RESULTS, MARCH).rows == 10
    assert set(values(lake.bronze(RESULTS), "source_file")) == {
        (f"{MARCH}/results_1.json",)
    }


def test_initial_fact_load_uses_single_packed_shuffle(loaded, inserts):
    for entity in SESSION_ENTITIES:
        silver.merge_batch(loaded, entity, JANUARY)
        assert list(map(shuffles_only_parcels, inserts(entity.silver))) == [True]
    gold.update_facts(loaded, JANUARY)
    assert ["Exchange" in plan for plan in inserts(FACTS)] == [False]
    assert points(loaded[FACTS].read()) == [8.0, 25.0, 25.0]


def test_multi_batch_replay_writes_bronze_without_sorting(session, tmp_path, inserts):
    results = {f"2024-0{n}-01": [result(points=float(n))] for n in range(1, 5)}
    archive = create_archive(
        session, tmp_path, {RESULTS: results, SPRINTS: BATCH_HISTORY[SPRINTS]}
    )
    assert points(streams.stream_gold_facts(session, archive.folder)) == [4.0, 8.0]
    assert list(map(is_unsorted, inserts(RESULTS.bronze))) == [True] * 4


def test_first_micro_batch_uses_packed_shuffle(loaded, inserts):
    live_tables.start_silver_results(loaded).awaitTermination()
    assert list(map(shuffles_only_parcels, inserts(live_tables.LIVE_RESULTS))) == [True]
    loaded[RESULTS.bronze].append(
        make_bronze_df(loaded.spark, RESULTS, {MARCH: [result(points=2.0)]})
    )
    live_tables.start_silver_results(loaded).awaitTermination()
    assert points(loaded[live_tables.LIVE_RESULTS].read()) == [2.0, 25.0]


def test_oversized_initial_batch_uses_more_tasks_than_buckets(loaded, monkeypatch):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 50)
    records = [result(f"driver {n}") for n in range(150)]
    batches = {
        JANUARY: records * 2,
        FEBRUARY: [record | {"points": 1.0} for record in records],
    }
    df = make_bronze_df(loaded.spark, RESULTS, batches)
    table = loaded[RESULTS.silver]
    assert silver.merge_batch(loaded, RESULTS, JANUARY, bronze=df).duplicate_rows == 150
    assert (table.versions.buckets, len(files(table))) == (2, 6)
    assert (
        silver.merge_batch(loaded, RESULTS, FEBRUARY, bronze=df).outcome.updated == 150
    )
    assert points(table.read()) == [1.0] * 150


def with_bronze_size(lake, size_bytes):
    """Return the same lake, configured as if its bronze results had grown to ``size_bytes``."""
    return Lake(
        lake.spark, replace(lake.config, expected_bytes={RESULTS.name: size_bytes})
    )


def get_session_bucket_counts(lake):
    return [
        lake[spec].layout().tasks for spec in (RESULTS.silver, SPRINTS.silver, FACTS)
    ]


def test_facts_do_not_inherit_undersized_bucket_count(loaded):
    loaded[RESULTS.silver].create()
    assert get_session_bucket_counts(with_bronze_size(loaded, 4 * MB)) == [2, 8, 8]


def test_rebuild_shuffles_once_when_bronze_grows_concurrently(
    loaded, inserts, monkeypatch
):
    def count_while_bronze_grows(df, columns):
        loaded.config.expected_bytes[RESULTS.name] = 2 * MB // 3
        return crowds.census(df, columns)

    monkeypatch.setattr(dedupe, "census", count_while_bronze_grows)
    silver.rebuild(loaded, RESULTS)
    assert list(map(shuffles_only_parcels, inserts(RESULTS.silver))) == [True]
    assert silver.merge_batch(loaded, RESULTS, FEBRUARY).outcome.updated == 1
    assert points(loaded[RESULTS.silver].read()) == [1.0, 25.0]


@pytest.fixture
def large_batches(monkeypatch):
    """Force every upsert into an existing table to take the large-batch code path."""
    monkeypatch.setattr("gridlake.plans.upsert.MIN_SET_DOWN_ROWS", 0)
    monkeypatch.setattr("gridlake.plans.upsert.MIN_SET_DOWN_BUCKET_ROWS", 0)


def test_packed_upsert_handles_late_and_all_invalid_batches(loaded, large_batches):
    first_ts, second_ts = map(datetime.fromisoformat, (FEBRUARY, MARCH))
    silver.merge_batch(loaded, RESULTS, FEBRUARY, first_ts)
    assert silver.merge_batch(
        loaded, RESULTS, JANUARY, second_ts
    ).outcome == MergeCounts(1, 0, 1)
    invalid_df = make_bronze_df(loaded.spark, RESULTS, {MARCH: [result(None)]})
    assert (
        silver.merge_batch(loaded, RESULTS, MARCH, bronze=invalid_df).outcome
        == MergeCounts()
    )
    silver_rows = values(loaded[RESULTS.silver].read(), "points", *AUDIT_COLUMNS)
    assert silver_rows == [(1.0, first_ts, first_ts), (25.0, second_ts, second_ts)]


def test_subsequent_micro_batch_avoids_row_shuffle(loaded, inserts, large_batches):
    live_tables.start_facts(loaded).awaitTermination()
    loaded[RESULTS.bronze].append(
        make_bronze_df(loaded.spark, RESULTS, {MARCH: [result(points=2.0)]})
    )
    live_tables.start_facts(loaded).awaitTermination()
    assert ["Exchange" in plan for plan in inserts(live_tables.LIVE_FACTS)] == [
        True,
        False,
    ]
    assert points(loaded[live_tables.LIVE_FACTS].read()) == [2.0, 8.0, 25.0]


def test_oversized_incremental_batch_increases_bucket_count(loaded, monkeypatch):
    monkeypatch.setattr("gridlake.sources.keyed_tables.MAX_BATCH_ROWS", 50)
    first_ts, second_ts = map(datetime.fromisoformat, (JANUARY, MARCH))
    silver.merge_batch(loaded, RESULTS, JANUARY, first_ts)
    records = [
        result(driver, points=1.0)
        for driver in ("ada", *(f"driver {n}" for n in range(149)))
    ]
    df = make_bronze_df(loaded.spark, RESULTS, {MARCH: records})
    table = loaded[RESULTS.silver]
    assert silver.merge_batch(
        loaded, RESULTS, MARCH, second_ts, df
    ).outcome == MergeCounts(149, 1)
    assert max(pq.read_metadata(path).num_rows for path in files(table)) <= 50
    assert (table.versions.buckets, table.read().count()) == (12, 151)
    existing_df = table.read().filter("driver_id IN ('ada', 'bo')")
    assert values(existing_df, "points", *AUDIT_COLUMNS) == [
        (1.0, first_ts, second_ts),
        (25.0, first_ts, first_ts),
    ]


def test_oversized_micro_batch_increases_bucket_count(loaded, monkeypatch):
    monkeypatch.setattr("gridlake.sources.keyed_tables.MAX_BATCH_ROWS", 2)
    live_tables.start_silver_results(loaded).awaitTermination()
    records = [
        result(driver, points=2.0) for driver in ("ada", "cy", "di", "ed", "flo")
    ]
    loaded[RESULTS.bronze].append(
        make_bronze_df(loaded.spark, RESULTS, {MARCH: records})
    )
    live_tables.start_silver_results(loaded).awaitTermination()
    table = loaded[live_tables.LIVE_RESULTS]
    assert (table.versions.buckets, points(table.read())) == (10, [2.0] * 5 + [25.0])
