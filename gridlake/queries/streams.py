"""Streaming queries that replay an archive.

Archived batches are split into a few arrival groups. After each group arrives, the stream starts,
processes the new data and stops, so every run after the first resumes from a checkpoint.
"""

from collections.abc import Callable, Sequence
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gridlake.concurrency import map_concurrently
from gridlake.lake import Lake
from gridlake.plans import replay
from gridlake.plans.bronze import copy_batches, load_order
from gridlake.plans.snapshot import Snapshot
from gridlake.schema import (
    AUDIT_COLUMNS,
    CONSTRUCTORS,
    FACT_KEY,
    RESULT_KEY,
    RESULTS,
    SESSION_ENTITIES,
    Entity,
)
from gridlake.sources.archive import Archive
from gridlake.streaming import delivery_lag, ingest, live_tables

NUM_ARRIVAL_GROUPS = 3


def stream_ingest_results(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest results files as they arrive, and count each file's loaded and quarantined records."""
    archive = Archive(spark, folder)
    lake = Lake.scratch(spark)
    for batch_ids in _split_into_arrival_groups(
        replay.batch_ids(archive.landing_records(RESULTS))
    ):
        replay.stage_landing_files(lake, archive, batch_ids, [RESULTS])
        ingest.start_results_ingest(lake).awaitTermination()
    return ingest.compute_file_totals(lake)


def stream_silver_results(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update silver results from a stream of bronze rows."""
    lake = _run_stream(
        Archive(spark, folder), [RESULTS], live_tables.start_silver_results
    )
    output_columns = (
        "grid_position",
        "finish_position",
        "points",
        "status",
        "batch_id",
    )
    return lake[live_tables.LIVE_RESULTS].read().select(*RESULT_KEY, *output_columns)


def stream_gold_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the fact table from the race and sprint result streams."""
    lake = _run_stream(
        Archive(spark, folder), SESSION_ENTITIES, live_tables.start_facts
    )
    output_columns = ("finish_position", "points", "is_win", "is_podium", "has_points")
    return lake[live_tables.LIVE_FACTS].read().select(*FACT_KEY, *output_columns)


def stream_constructor_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Update the constructor standings table as results and corrections stream in."""
    archive = Archive(spark, folder)
    start_query = partial(
        live_tables.start_facts, constructors=Snapshot(archive).silver(CONSTRUCTORS)
    )
    return (
        _run_stream(archive, SESSION_ENTITIES, start_query)[live_tables.LIVE_STANDINGS]
        .read()
        .drop(*AUDIT_COLUMNS)
    )


def stream_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Track result counts and the lag from race date to ingestion for each race month.

    A row is late if it was ingested more than 30 days after its race.
    """
    lake = _run_stream(
        Archive(spark, folder), [RESULTS], delivery_lag.start_lag_monitor
    )
    return lake[delivery_lag.DELIVERY_LAG].read().drop(*AUDIT_COLUMNS)


def _run_stream(
    archive: Archive,
    entities: Sequence[Entity],
    start_query: Callable[[Lake], StreamingQuery],
) -> Lake:
    lake = replay.create_empty_lake(archive)

    def copy_to_bronze(batch_ids: list[str], entity: Entity) -> None:
        copy_batches(
            lake, entity, archive.bronze(entity).filter(col("batch_id").isin(batch_ids))
        )

    for batch_ids in _split_into_arrival_groups(
        list(load_order(*map(archive.bronze, entities)))
    ):
        map_concurrently(lake.spark, entities, partial(copy_to_bronze, batch_ids))
        start_query(lake).awaitTermination()
    return lake


def _split_into_arrival_groups(batch_ids: list[str]) -> list[list[str]]:
    group_size = max(1, ceil(len(batch_ids) / NUM_ARRIVAL_GROUPS))
    return [
        batch_ids[start : start + group_size]
        for start in range(0, len(batch_ids), group_size)
    ]
