"""Consistency checks across rows that are individually valid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from gridlake.operators.joins import lookup
from gridlake.reports.standings import (
    CONSTRUCTOR_CHAMPIONSHIP,
    DRIVER_CHAMPIONSHIP,
    union_competitors,
)
from gridlake.schema import RACE_KEY


def find_inconsistent_sessions(facts: DataFrame) -> DataFrame:
    """Find sessions with duplicate finish positions or drivers, or without exactly one winner."""
    session_key = [*RACE_KEY, "session_type"]
    grouping_sets = [[*session_key, "finish_position"], [*session_key, "driver_id"]]
    counts_df = facts.groupingSets(
        grouping_sets, *session_key, "finish_position", "driver_id"
    ).count()

    def count_duplicate_values(column: str) -> Column:
        return count_if(col(column).isNotNull() & (col("count") > 1))

    def count_entries_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    session_stats = counts_df.groupBy(*session_key).agg(
        count_entries_where(col("driver_id").isNotNull()).alias("entries"),
        count_entries_where(col("finish_position") == 1).alias("winners"),
        count_duplicate_values("finish_position").alias("shared_positions"),
        count_duplicate_values("driver_id").alias("repeated_drivers"),
    )
    return session_stats.filter(
        "winners != 1 OR shared_positions > 0 OR repeated_drivers > 0"
    )


def find_same_name_drivers(drivers: DataFrame) -> DataFrame:
    """Find drivers with the same name and nationality, flagging those who share a birth date."""
    name_key = ["driver_name", "nationality"]
    person_key = [*name_key, "date_of_birth"]
    person_counts = drivers.groupBy(*person_key).count()
    name_counts = person_counts.groupBy(*name_key).agg(
        F.sum("count").alias("group_size")
    )
    birth_date_matches = person_counts.filter("count > 1 AND date_of_birth IS NOT NULL")
    same_name_drivers = lookup(
        drivers, name_counts.filter(col("group_size") > 1), name_key, "inner"
    )
    return lookup(same_name_drivers, birth_date_matches, person_key).select(
        "driver_id",
        *name_key,
        "group_size",
        col("count").isNotNull().alias("shares_birth_date")
    )


def find_unmapped_nationalities(
    drivers: DataFrame, constructors: DataFrame, regions: DataFrame
) -> DataFrame:
    """Find nationalities missing from the region lookup, with driver and constructor counts."""
    nationality_counts = (
        union_competitors(drivers, constructors)
        .filter(col("nationality").isNotNull())
        .groupBy("nationality")
        .agg(
            count_if(col("kind") == DRIVER_CHAMPIONSHIP.kind).alias("drivers"),
            count_if(col("kind") == CONSTRUCTOR_CHAMPIONSHIP.kind).alias(
                "constructors"
            ),
        )
    )
    return nationality_counts.join(regions, "nationality", "anti")
