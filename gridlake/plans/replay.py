"""Build scratch lakes from an archive to replay its loads or test a job against its data."""

from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridlake.concurrency import map_concurrently, run_concurrently
from gridlake.lake import Lake
from gridlake.operators.joins import union_all
from gridlake.plans import bronze, gold, jobs, silver
from gridlake.reports.standings import CHAMPIONSHIPS
from gridlake.schema import CONSTRUCTORS, DRIVERS, ENTITIES, Entity
from gridlake.scratch import materialize
from gridlake.sources.archive import Archive, restore_files, restore_folders


def batch_ids(df: DataFrame) -> list[str]:
    """Return the distinct batch ids in ``df``, in ascending order."""
    return sorted(
        batch_id for (batch_id,) in df.select("batch_id").distinct().collect()
    )


def create_empty_lake(archive: Archive) -> Lake:
    """Create an empty scratch lake with table layouts sized for the archived data."""
    return Lake.scratch(archive.spark, archive.sizes())


def stage_landing_files(
    lake: Lake,
    archive: Archive,
    batches: Collection[str],
    entities: Collection[Entity] = ENTITIES,
) -> None:
    """Restore the archived files of the given batches and entities to the lake's landing zone."""
    records = archive.landing_records(*entities).filter(
        col("batch_id").isin(list(batches))
    )
    restore_files(lake.landing, records)


def create_populated_lake(
    archive: Archive, batches: Collection[str], entities: Collection[Entity] = ENTITIES
) -> Lake:
    """Create a lake with the archived history in all layers and ``batches`` staged for loading."""
    lake = create_empty_lake(archive)
    run_concurrently(
        lake.spark,
        lambda: jobs.rebuild(lake, archive.regions(), entities, source=archive),
        lambda: stage_landing_files(lake, archive, batches, entities),
        *(
            partial(bronze.restore, lake, entity, archive.bronze(entity))
            for entity in entities
        ),
    )
    return lake


def load_all_deliveries(
    archive: Archive,
    entity: Entity,
    load_fn: Callable[[Lake, Entity, str], bronze.Load],
) -> Lake:
    """Create a scratch lake and run ``load_fn`` for the entity on every archived batch."""
    lake = Lake.scratch(archive.spark)
    run_concurrently(
        lake.spark,
        lambda: restore_folders(lake.landing, archive.landing_records()),
        lambda: restore_files(lake.landing, archive.landing_records(entity)),
    )
    map_concurrently(
        lake.spark, lake.landing.batch_ids(), partial(load_fn, lake, entity)
    )
    return lake


def merge_all_batches(
    lake: Lake,
    archive: Archive,
    entities: Sequence[Entity],
    after_each: Callable[[Lake, str, datetime], None] | None = None,
) -> None:
    """Merge the archived batches into silver in load order, using load times as audit timestamps.

    ``after_each`` is called with the lake, batch id and load time once a batch has been merged for
    all entities.
    """
    bronze_dfs = {entity: archive.bronze(entity) for entity in entities}
    for batch_id, loaded_at in bronze.load_order(*bronze_dfs.values()).items():
        merge_tasks = (
            partial(silver.merge_batch, lake, entity, batch_id, loaded_at, df)
            for entity, df in bronze_dfs.items()
        )
        run_concurrently(lake.spark, *merge_tasks)
        if after_each:
            after_each(lake, batch_id, loaded_at)


def diff_region_update(archive: Archive, regions: DataFrame) -> DataFrame:
    """Compare the driver and constructor dimensions before and after applying ``regions``.

    The baseline uses the archive's region lookup. Returns one row per ``kind`` and ``entity_id``
    with its ``previous_region``, its current region and a ``was_updated`` flag.
    """
    lake = create_empty_lake(archive)
    jobs.rebuild(lake, archive.regions(), [DRIVERS, CONSTRUCTORS], source=archive)

    def read_dimensions(*columns: str) -> DataFrame:
        return union_all(
            lake[championship.dimension]
            .read()
            .selectExpr(
                f"'{championship.kind}' AS kind",
                f"{championship.id} AS entity_id",
                *columns,
            )
            for championship in CHAMPIONSHIPS
        )

    before_df = materialize(
        read_dimensions("nationality_region previous_region", "updated_timestamp seen")
    )
    gold.apply_regions(lake, regions)
    after_df = read_dimensions("nationality", "nationality_region", "updated_timestamp")
    return after_df.join(before_df, ["kind", "entity_id"]).selectExpr(
        "kind",
        "entity_id",
        "nationality",
        "previous_region",
        "nationality_region",
        "updated_timestamp != seen AS was_updated",
    )
