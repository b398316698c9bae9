"""Gold layer: a star schema with one fact table, three dimensions and the region lookup table.

Incremental updates read only the silver rows with the current batch id. When silver skips rows of a
late batch as stale, the stored rows keep their higher batch id and are not selected, so gold needs
no version check of its own.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gridlake.concurrency import run_concurrently
from gridlake.functions.racing import result_flags
from gridlake.lake import Lake
from gridlake.operators.dedupe import require_unique
from gridlake.operators.joins import lookup, union_all
from gridlake.plans.silver import get_rows_from_batch
from gridlake.plans.upsert import upsert, with_audit_times
from gridlake.schema import (
    AUDIT_COLUMNS,
    CIRCUITS,
    CONSTRUCTORS,
    DIM_CONSTRUCTORS,
    DIM_DRIVERS,
    DIM_RACES,
    DRIVERS,
    ENTITIES,
    FACTS,
    RACE,
    RACE_KEY,
    RACES,
    REGIONS,
    RESULTS,
    SESSION_ENTITIES,
    SPRINT,
    SPRINTS,
    Entity,
    TableSpec,
)

log = logging.getLogger(__name__)

SOURCES = {
    FACTS: SESSION_ENTITIES,
    DIM_RACES: (RACES, CIRCUITS),
    DIM_DRIVERS: (DRIVERS,),
    DIM_CONSTRUCTORS: (CONSTRUCTORS,),
}


def to_facts(session_df: DataFrame, session_type: str) -> DataFrame:
    """Add the session type and result flags to silver results or sprints."""
    return session_df.withColumns({"session_type": lit(session_type)} | result_flags())


def session_facts(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Union race and sprint facts so that reports can aggregate both or filter to one."""
    # A union preserves its inputs' shared bucketing only if no column has a table qualifier.
    results, sprints = (df.toDF(*df.columns) for df in (results, sprints))
    return to_facts(results, RACE).unionByName(
        to_facts(sprints, SPRINT), allowMissingColumns=True
    )


def with_region(rows: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``nationality_region``. Rows with an unmapped nationality are kept with a null region."""
    region_lookup = regions.withColumnRenamed("region", "nationality_region")
    return rows.join(region_lookup, "nationality", "left")


def with_circuit(
    races: DataFrame, circuits: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join races to their circuits. In a left join, ``has_circuit`` is null for unmatched races."""
    circuit_lookup = circuits.select(
        "circuit_id",
        "circuit_name",
        "locality",
        "country",
        lit(True).alias("has_circuit"),
    )
    return lookup(
        races.select(*RACE_KEY, *RACES.values), circuit_lookup, ["circuit_id"], how
    )


def publish_regions(lake: Lake, regions: DataFrame | None) -> None:
    """Overwrite the region lookup if ``regions`` is given; otherwise warn if none is stored."""
    if regions is not None:
        lake[REGIONS].overwrite(require_unique(regions, ["nationality"]))
    elif not lake[REGIONS].exists():
        log.warning(
            "the lake has no region map, so all regions are null until one is set"
        )


def apply_regions(lake: Lake, regions: DataFrame, at: datetime | None = None) -> None:
    """Overwrite the region lookup and update the drivers and constructors whose region changed."""
    publish_regions(lake, regions)
    for table in (lake[DIM_DRIVERS], lake[DIM_CONSTRUCTORS]):
        if table.exists():
            existing_df = table.read().withColumnRenamed(
                "nationality_region", "old_region"
            )
            remapped_df = with_region(existing_df, lake[REGIONS].read())
            upsert(
                table,
                remapped_df.filter("NOT nationality_region <=> old_region"),
                at=at,
            )


def update_facts(lake: Lake, batch_id: str, at: datetime | None = None) -> None:
    """Upsert the results and sprints that the batch wrote to silver."""
    changed_dfs = (
        get_rows_from_batch(lake, entity, batch_id) for entity in (RESULTS, SPRINTS)
    )
    upsert(lake[FACTS], session_facts(*changed_dfs), at=at)


def update_drivers(lake: Lake, batch_id: str, at: datetime | None = None) -> None:
    """Upsert the drivers that the batch wrote to silver, enriched with their region."""
    changed_df = get_rows_from_batch(lake, DRIVERS, batch_id)
    upsert(lake[DIM_DRIVERS], with_region(changed_df, lake[REGIONS].read()), at=at)


def update_constructors(lake: Lake, batch_id: str, at: datetime | None = None) -> None:
    """Upsert the constructors that the batch wrote to silver, enriched with their region."""
    changed_df = get_rows_from_batch(lake, CONSTRUCTORS, batch_id)
    upsert(lake[DIM_CONSTRUCTORS], with_region(changed_df, lake[REGIONS].read()), at=at)


def update_races(lake: Lake, batch_id: str, at: datetime | None = None) -> None:
    """Upsert the races whose silver race or circuit row was written by the batch.

    A race reassigned to an unknown circuit is deleted from the dimension until that circuit
    arrives, so the dimension always matches a full rebuild.
    """
    unchanged_races = lake[RACES.silver].read().filter(col("batch_id") != batch_id)
    changed_df = union_all(
        [
            with_circuit(
                get_rows_from_batch(lake, RACES, batch_id),
                lake[CIRCUITS.silver].read(),
                "left",
            ),
            with_circuit(
                unchanged_races, get_rows_from_batch(lake, CIRCUITS, batch_id)
            ),
        ]
    )
    upsert(lake[DIM_RACES], changed_df, delete_when=col("has_circuit").isNull(), at=at)


def update_races_within_batch(
    lake: Lake, batch_id: str, at: datetime | None = None
) -> None:
    """Upsert only the races whose race and circuit rows were both written by the batch.

    This reads less data than ``update_races`` and is sufficient if the source always sends both.
    """
    joined_df = with_circuit(
        get_rows_from_batch(lake, RACES, batch_id),
        get_rows_from_batch(lake, CIRCUITS, batch_id),
    )
    upsert(lake[DIM_RACES], joined_df, at=at)


UPDATES = {
    FACTS: update_facts,
    DIM_RACES: update_races,
    DIM_DRIVERS: update_drivers,
    DIM_CONSTRUCTORS: update_constructors,
}


def update_tables(
    lake: Lake,
    batch_id: str,
    entities: Collection[Entity] = ENTITIES,
    at: datetime | None = None,
) -> None:
    """Apply one batch to every gold table that depends on ``entities``."""
    tasks = (
        partial(UPDATES[table], lake, batch_id, at)
        for table in get_dependent_tables(entities)
    )
    run_concurrently(lake.spark, *tasks)


def roll_back_batch(
    lake: Lake,
    batch_id: str,
    restored_dfs: Mapping[Entity, DataFrame],
    at: datetime | None = None,
) -> None:
    """Apply the rows from ``silver.recompute_without_batch`` to gold, before silver stores them."""
    is_deleted = col("batch_id").isNull()

    def get_changed_rows(entity: Entity) -> DataFrame:
        return (
            restored_dfs[entity]
            if entity in restored_dfs
            else get_unchanged_rows(entity).limit(0)
        )

    def get_unchanged_rows(entity: Entity) -> DataFrame:
        df = lake[entity.silver].read().drop(*AUDIT_COLUMNS)
        return df.filter(col("batch_id") != batch_id) if entity in restored_dfs else df

    def roll_back_table(table: TableSpec) -> None:
        if table is DIM_RACES:
            circuits = union_all(
                [
                    get_unchanged_rows(CIRCUITS),
                    get_changed_rows(CIRCUITS).filter(~is_deleted),
                ]
            )
            affected_races = get_unchanged_rows(RACES).join(
                get_changed_rows(CIRCUITS), "circuit_id", "semi"
            )
            df = with_circuit(
                union_all([get_changed_rows(RACES), affected_races]), circuits, "left"
            )
            upsert(lake[table], df, delete_when=col("has_circuit").isNull(), at=at)
        else:
            df = _get_table_builders(lake)[table](
                *map(get_changed_rows, SOURCES[table])
            )
            upsert(lake[table], df, delete_when=is_deleted, at=at)

    run_concurrently(
        lake.spark,
        *(
            partial(roll_back_table, table)
            for table in get_dependent_tables(restored_dfs)
        )
    )


def rebuild(
    lake: Lake, entities: Collection[Entity] = ENTITIES, at: datetime | None = None
) -> None:
    """Rebuild every gold table that depends on ``entities`` from the full silver tables."""
    builders = _get_table_builders(lake)

    def rebuild_table(table: TableSpec) -> None:
        df = builders[table](*(lake[entity.silver].read() for entity in SOURCES[table]))
        lake[table].overwrite(with_audit_times(df, at))

    run_concurrently(
        lake.spark,
        *(partial(rebuild_table, table) for table in get_dependent_tables(entities))
    )


def group_independent_entities(entities: Collection[Entity]) -> list[list[Entity]]:
    """Split ``entities`` into groups that share no gold table and can run independently."""
    related_groups = (SESSION_ENTITIES, (RACES, CIRCUITS), (DRIVERS, CONSTRUCTORS))
    groups = [
        [entity for entity in group if entity in entities] for group in related_groups
    ]
    silver_only_groups = [
        [entity] for entity in entities if not get_dependent_tables([entity])
    ]
    return [*filter(None, groups), *silver_only_groups]


def needs_regions(entities: Collection[Entity]) -> bool:
    return DRIVERS in entities or CONSTRUCTORS in entities


def get_dependent_tables(entities: Collection[Entity]) -> list[TableSpec]:
    return [table for table, sources in SOURCES.items() if set(sources) & set(entities)]


def _get_table_builders(lake: Lake) -> dict[TableSpec, Callable[..., DataFrame]]:
    """Map each gold table to the function that builds it from its silver ``SOURCES``."""
    add_region = partial(with_region, regions=lake[REGIONS].read())
    return {
        FACTS: session_facts,
        DIM_RACES: with_circuit,
        DIM_DRIVERS: add_region,
        DIM_CONSTRUCTORS: add_region,
    }
