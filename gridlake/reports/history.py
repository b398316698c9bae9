"""Historical reports rebuilt from bronze, which retains the versions that upserts overwrite.

Each report first deduplicates to one version per key and batch. Window partitions therefore contain
at most one row per batch, regardless of how many duplicates a key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from gridlake.functions.racing import total_sql
from gridlake.operators.merge import INSERTED, STALE, UPDATED
from gridlake.operators.ranking import with_rank
from gridlake.plans.bronze import load_order
from gridlake.plans.gold import session_facts
from gridlake.plans.silver import get_batch_versions, get_valid_rows
from gridlake.reports.standings import RANKING_COLUMNS
from gridlake.schema import FACT_KEY, RESULT_KEY, RESULTS, SPRINTS, Entity

_TRACKED_COLUMNS = (
    "grid_position",
    "completed_laps",
    "points",
    "finish_position",
    "status",
)


def get_result_changes(results: DataFrame) -> DataFrame:
    """Return each result version that differs from the previous version in batch ID order.

    ``changed_fields`` lists the changed fields by their source names.
    """
    version_window = Window.partitionBy(*RESULT_KEY).orderBy("batch_id")
    versions = get_batch_versions(results, RESULTS, _TRACKED_COLUMNS).withColumn(
        "old", lag(struct("batch_id", *_TRACKED_COLUMNS)).over(version_window)
    )
    changed_fields = (
        when(~col(field.silver).eqNullSafe(col(f"old.{field.silver}")), field.source)
        for field in RESULTS.fields
        if field.silver in _TRACKED_COLUMNS
    )
    changes = versions.filter(col("old").isNotNull()).select(
        *RESULT_KEY,
        "batch_id",
        col("old.batch_id").alias("previous_batch_id"),
        concat_ws(",", *changed_fields).alias("changed_fields"),
        col("old.points").alias("old_points"),
        col("points").alias("new_points"),
        col("old.finish_position").alias("old_position"),
        col("finish_position").alias("new_position"),
    )
    return changes.filter(col("changed_fields") != "")


def build_attribute_history(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Build an SCD Type 2 history of each key's cleaned values, with batch ID validity ranges."""
    version_window = Window.partitionBy(*entity.key).orderBy("batch_id")
    values = struct(*entity.values)
    changes = (
        get_batch_versions(bronze, entity, entity.values)
        .withColumn("is_change", ~values.eqNullSafe(lag(values).over(version_window)))
        .filter("is_change")
    )
    next_batch_id = lead("batch_id").over(version_window)
    return changes.select(
        *entity.key,
        col("batch_id").alias("from_batch_id"),
        next_batch_id.alias("to_batch_id"),
        next_batch_id.isNull().alias("is_current"),
        *entity.values,
    )


def count_merge_outcomes(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Count each batch's silver merge outcomes from the keys alone, without running the merges."""
    batch_ids = _array_literal(list(load_order(bronze)))
    prior_loads_window = (
        Window.partitionBy(*entity.key)
        .orderBy(array_position(batch_ids, col("batch_id")))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stored_batch_id = F.max("batch_id").over(prior_loads_window)
    action = when(stored_batch_id.isNull(), INSERTED).when(
        stored_batch_id > col("batch_id"), STALE
    )
    columns = {INSERTED: "inserted", UPDATED: "updated", STALE: "skipped_stale"}
    counts = (
        get_valid_rows(bronze, entity)
        .select(*entity.key, "batch_id")
        .distinct()
        .withColumn("action", action.otherwise(UPDATED))
        .groupBy("batch_id")
        .agg(
            *(
                count_if(col("action") == outcome).alias(name)
                for outcome, name in columns.items()
            )
        )
    )
    loads = bronze.sparkSession.range(1).select(
        posexplode(batch_ids).alias("place", "batch_id")
    )
    batch_counts = loads.join(counts, "batch_id", "left").fillna(0)
    return batch_counts.select(
        "batch_id",
        (col("place") + 1).alias("load_number"),
        *columns.values(),
        F.sum("inserted").over(Window.orderBy("place")).alias("rows_after"),
    )


def standings_after_each_batch(results: DataFrame, sprints: DataFrame) -> DataFrame:
    """Return the constructor standings as of each load, along with the previous standing.

    Loads are not replayed. A version is valid from its own load until the first load of a higher
    batch ID with the same key. Versions are aggregated per validity range, and only the aggregates
    are exploded to one row per load.
    """
    batch_ids = _array_literal(list(load_order(results, sprints)))
    scoring_columns = ("points", "finish_position")
    versions = session_facts(
        get_batch_versions(results, RESULTS, scoring_columns),
        get_batch_versions(sprints, SPRINTS, scoring_columns),
    ).withColumn("first_load", array_position(batch_ids, col("batch_id")).cast("int"))

    higher_batches_window = (
        Window.partitionBy(*FACT_KEY)
        .orderBy(desc("batch_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_load = coalesce(
        F.min("first_load").over(higher_batches_window) - 1, size(batch_ids)
    )
    total_points = expr(total_sql("points"))
    totals = (
        versions.withColumn("last_load", last_load)
        .filter("first_load <= last_load")
        .groupBy("season", "constructor_id", "first_load", "last_load")
        .agg(total_points.alias("points"), count_if("is_win").alias("wins"))
        .withColumn("load", explode(sequence("first_load", "last_load")))
        .groupBy("load", "season", "constructor_id")
        .agg(total_points.alias("total_points"), F.sum("wins").alias("number_of_wins"))
    )
    load_window = Window.partitionBy("season", "constructor_id").orderBy("load")
    return with_rank(totals, "standing", ["load", "season"], RANKING_COLUMNS).select(
        element_at(batch_ids, col("load")).alias("batch_id"),
        "season",
        "constructor_id",
        *RANKING_COLUMNS,
        "standing",
        lag("standing").over(load_window).alias("previous_standing"),
    )


def _array_literal(batch_ids: Sequence[str]) -> Column:
    return lit(batch_ids).cast("array<string>")
