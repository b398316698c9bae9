"""Checks for data loss between layers: rejected rows, dropped duplicates and orphaned facts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from gridlake.operators.joins import join_copartitioned, union_all
from gridlake.plans.gold import session_facts
from gridlake.plans.silver import is_valid, rename_columns, get_valid_rows
from gridlake.quality.inventory import count_rows_per_season
from gridlake.reports.standings import (
    DRIVER_CHAMPIONSHIP,
    CHAMPIONSHIPS,
    union_competitors,
    compute_totals_by_kind,
)
from gridlake.schema import (
    FACT_KEY,
    OUTCOME_COLUMNS,
    RACE_KEY,
    RESULT_KEY,
    RESULTS,
    SPRINTS,
    Entity,
)


def count_dropped_rows(bronze_by_entity: Mapping[Entity, DataFrame]) -> DataFrame:
    """Split the raw row count of each entity and batch into rejected, duplicate and kept rows."""
    return union_all(
        _count_entity_dropped_rows(df, entity)
        for entity, df in bronze_by_entity.items()
    )


def find_conflicting_duplicates(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Find keys with conflicting outcomes within a bronze batch. Silver keeps only one version."""
    bronze_facts = session_facts(
        get_valid_rows(results, RESULTS), get_valid_rows(sprints, SPRINTS)
    )
    group_key = ("session_type", "batch_id", *RESULT_KEY)
    version_counts = bronze_facts.groupBy(*group_key, *OUTCOME_COLUMNS).count()
    key_stats = version_counts.groupBy(*group_key).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("versions"),
        F.min("points").alias("lowest_points"),
        F.max("points").alias("highest_points"),
    )
    return key_stats.filter(col("versions") > 1)


def find_orphan_keys(
    facts: DataFrame, drivers: DataFrame, constructors: DataFrame, races: DataFrame
) -> DataFrame:
    """Find driver, constructor and race keys missing from silver, with fact counts and points."""
    dimensions = {
        "driver": (drivers, col("driver_id")),
        "constructor": (constructors, col("constructor_id")),
        "race": (races, concat_ws("/", *RACE_KEY)),
    }
    key_columns = {
        name: (lit(name).alias("dimension"), key.alias("missing_key"))
        for name, (_, key) in dimensions.items()
    }
    dimension_keys = union_all(
        df.select(*key_columns[name]) for name, (df, _) in dimensions.items()
    )
    referenced_keys = (
        facts.select(
            inline(array(*(struct(*key) for key in key_columns.values()))), "points"
        )
        .groupBy("dimension", "missing_key")
        .agg(count("*").alias("facts"), F.sum("points").alias("total_points"))
    )
    return referenced_keys.join(dimension_keys, ["dimension", "missing_key"], "anti")


def reconcile_layers(
    results: DataFrame,
    sprints: DataFrame,
    facts: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
) -> DataFrame:
    """Reconcile row counts and points per season across bronze, facts and both standings views."""
    competitors = union_competitors(drivers, constructors).withColumn(
        "is_known", lit(True)
    )
    totals = compute_totals_by_kind(facts).join(
        competitors, ["kind", "entity_id"], "left"
    )

    def conditional_sums(
        condition: Column, rows_alias: str, points_alias: str
    ) -> list[Column]:
        return [
            F.sum(when(condition, col("race_starts"))).alias(rows_alias),
            F.sum(when(condition, col("total_points"))).alias(points_alias),
        ]

    aggregations = conditional_sums(
        col("kind") == DRIVER_CHAMPIONSHIP.kind, "fact_rows", "fact_points"
    )
    for championship in CHAMPIONSHIPS:
        in_view = (col("kind") == championship.kind) & col("is_known")
        aggregations += conditional_sums(
            in_view,
            f"{championship.kind}_view_starts",
            f"{championship.kind}_view_points",
        )
    downstream_totals = totals.groupBy("season").agg(*aggregations)

    bronze_counts = count_rows_per_season(
        union_all([results, sprints]).filter(col("season").isNotNull())
    )
    return bronze_counts.join(downstream_totals, "season", "left").select(
        "season",
        col("row_count").alias("bronze_rows"),
        *(zeroifnull(name).alias(name) for name in downstream_totals.columns[1:]),
    )


def detect_fact_drift(incremental: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Diff the upserted facts against a rebuild. Any difference calls for a full refresh."""

    def pack_outcomes(facts: DataFrame, alias: str) -> DataFrame:
        return facts.select(*FACT_KEY, struct(*OUTCOME_COLUMNS).alias(alias))

    join_inputs = pack_outcomes(incremental, "incremental"), pack_outcomes(
        rebuilt, "rebuilt"
    )
    joined = join_copartitioned(*join_inputs, FACT_KEY, RESULT_KEY, "full")
    difference_type = (
        when(col("rebuilt").isNull(), "only_incremental")
        .when(col("incremental").isNull(), "only_rebuilt")
        .otherwise("values")
    )
    return joined.filter("NOT incremental <=> rebuilt").select(
        *FACT_KEY,
        difference_type.alias("difference"),
        col("incremental.points").alias("incremental_points"),
        col("rebuilt.points").alias("rebuilt_points"),
    )


def _count_entity_dropped_rows(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    flagged_df = rename_columns(bronze_df, entity).withColumn(
        "is_valid", is_valid(entity)
    )
    key_counts = flagged_df.groupBy("batch_id", "is_valid", *entity.key).count()
    valid_flag = col("is_valid")
    row_count = col("count")
    return key_counts.groupBy(lit(entity.name).alias("entity"), "batch_id").agg(
        F.sum(row_count).alias("raw_rows"),
        F.sum(when(valid_flag, 0).otherwise(row_count)).alias("rejected_rows"),
        F.sum(when(valid_flag, row_count - 1).otherwise(0)).alias("duplicate_rows"),
        count_if(valid_flag).alias("kept_rows"),
    )
