"""Driver and constructor championship standings, as DataFrames and catalog views.

All input facts are aggregated, so sprints are included unless the caller filters them out, and a
constructor has one start per car. Facts with no matching dimension row are dropped before ranking.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from gridlake.config import GOLD
from gridlake.functions.racing import total_sql
from gridlake.lake import Lake
from gridlake.operators.joins import union_all
from gridlake.operators.ranking import rank_sql, with_rank
from gridlake.schema import DIM_CONSTRUCTORS, DIM_DRIVERS, FACTS, RACE, TableSpec

MEASURES = {
    "race_starts": "count(*)",
    "total_points": total_sql("points"),
    "number_of_wins": "count_if(is_win)",
    "number_of_podiums": "count_if(is_podium)",
}
RANKING_COLUMNS = ("total_points", "number_of_wins")


@dataclass(frozen=True)
class Championship:
    """A championship type (driver or constructor) and its dimension table."""

    kind: str
    dimension: TableSpec

    @property
    def id(self) -> str:
        return f"{self.kind}_id"

    @property
    def name(self) -> str:
        return f"{self.kind}_name"

    @property
    def view(self) -> str:
        return f"vw_{self.kind}_standings"


DRIVER_CHAMPIONSHIP = Championship("driver", DIM_DRIVERS)
CONSTRUCTOR_CHAMPIONSHIP = Championship("constructor", DIM_CONSTRUCTORS)
CHAMPIONSHIPS = (DRIVER_CHAMPIONSHIP, CONSTRUCTOR_CHAMPIONSHIP)


def compute_season_totals(
    facts: DataFrame, dimension: DataFrame, championship: Championship
) -> DataFrame:
    """Aggregate starts, points, wins and podiums by season for each competitor in the dimension."""
    query = _totals_sql(championship, "{facts}", "{dimension}")
    return facts.sparkSession.sql(query, facts=facts, dimension=dimension)


def compute_standings(
    facts: DataFrame, dimension: DataFrame, championship: Championship
) -> DataFrame:
    """Return the season totals with a ``standing`` column, ranked by points and then wins.

    A filter on the season is pushed down to the fact table scan.
    """
    query = _standings_sql(championship, "{facts}", "{dimension}")
    return facts.sparkSession.sql(query, facts=facts, dimension=dimension)


def compute_totals_by_kind(facts: DataFrame) -> DataFrame:
    """Aggregate by ``kind``, season and ``entity_id`` in one scan, including unmatched IDs."""
    return (
        _explode_by_championship(facts)
        .groupBy("kind", "season", "entity_id")
        .agg(*_measure_columns())
    )


def union_competitors(drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Union both dimensions as ``kind``, ``entity_id``, ``entity_name`` and ``nationality``."""
    return union_all(
        _to_common_schema(dimension, championship).select(
            "kind", "entity_id", "entity_name", "nationality"
        )
        for championship, dimension in zip(
            CHAMPIONSHIPS, (drivers, constructors), strict=True
        )
    )


def get_standings_keys(
    entries: DataFrame, drivers: DataFrame, constructors: DataFrame
) -> DataFrame:
    """Return each standings row's ``kind``, season and ``entity_id``, using only the fact keys."""
    entry_keys = (
        _explode_by_championship(entries)
        .select("kind", "season", "entity_id")
        .distinct()
    )
    return entry_keys.join(
        union_competitors(drivers, constructors), ["kind", "entity_id"], "semi"
    )


def compute_combined_standings(
    facts: DataFrame, drivers: DataFrame, constructors: DataFrame
) -> DataFrame:
    """Return the standings of both championships, with ``kind`` as the discriminator column."""
    totals = compute_totals_by_kind(facts).join(
        union_competitors(drivers, constructors), ["kind", "entity_id"]
    )
    return with_rank(totals, "standing", ["kind", "season"], RANKING_COLUMNS)


def race_only_standings(facts: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return driver standings excluding sprints, with ``standing_with_sprints`` for comparison."""
    is_race = f"session_type = '{RACE}'"
    race_measures = {
        "race_starts": f"count_if({is_race})",
        "total_points": total_sql(f"if({is_race}, points, NULL)"),
        "number_of_wins": f"count_if({is_race} AND is_win)",
        "number_of_podiums": f"count_if({is_race} AND is_podium)",
    }
    overall_measures = {f"overall_{name}": MEASURES[name] for name in RANKING_COLUMNS}
    totals = facts.groupBy("season", "driver_id").agg(
        *_measure_columns(race_measures | overall_measures)
    )
    matched_totals = totals.join(drivers, "driver_id", "semi")
    overall_standings = with_rank(
        matched_totals, "standing_with_sprints", ["season"], list(overall_measures)
    )
    ranked = with_rank(
        overall_standings.filter("race_starts > 0"),
        "standing",
        ["season"],
        RANKING_COLUMNS,
    )
    return ranked.select(
        "season", "driver_id", *MEASURES, "standing", "standing_with_sprints"
    )


def define_views(lake: Lake) -> None:
    """Create or replace both gold standings views, which always reflect the current table data."""
    for table in (FACTS, DIM_DRIVERS, DIM_CONSTRUCTORS):
        lake[table].create()
    for championship in CHAMPIONSHIPS:
        query = _standings_sql(
            championship, lake[FACTS].name, lake[championship.dimension].name
        )
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name(lake, championship)} AS {query}"
        )


def define_temporary_view(
    facts: DataFrame, dimension: DataFrame, championship: Championship
) -> DataFrame:
    """Create or replace a temporary standings view over the given DataFrames and return it."""
    compute_standings(facts, dimension, championship).createOrReplaceTempView(
        championship.view
    )
    return facts.sparkSession.table(championship.view)


def view_name(lake: Lake, championship: Championship) -> str:
    return lake.config.table_name(GOLD, championship.view)


def read_views(lake: Lake) -> DataFrame:
    """Union both gold views, with ``kind`` as the discriminator column."""
    return union_all(
        _to_common_schema(lake.spark.table(view_name(lake, championship)), championship)
        for championship in CHAMPIONSHIPS
    )


def _totals_sql(
    championship: Championship, fact_table: str, dimension_table: str
) -> str:
    """Build the season totals query.

    Facts are aggregated before the join, so even a hot key contributes only one row per season.

    The ``WHERE`` and ``HAVING`` predicates are always true. They stop Spark from planning the totals
    differently when the ranking reads them a second time, so both reads share one scan of the facts.
    """
    measures = ", ".join(f"{sql} AS {name}" for name, sql in MEASURES.items())
    return f"""
        SELECT season, {championship.id}, {championship.name}, nationality, {", ".join(MEASURES)}
        FROM (
            SELECT season, {championship.id}, {measures}
            FROM {fact_table}
            WHERE season IS NOT NULL AND {championship.id} IS NOT NULL
            GROUP BY season, {championship.id}
            HAVING race_starts >= number_of_podiums
        )
        JOIN {dimension_table} USING ({championship.id})
    """


def _standings_sql(
    championship: Championship, fact_table: str, dimension_table: str
) -> str:
    rank_query = rank_sql("totals", "standing", ["season"], RANKING_COLUMNS)
    return f"WITH totals AS ({_totals_sql(championship, fact_table, dimension_table)}) {rank_query}"


def _measure_columns(measures: dict[str, str] = MEASURES) -> list[Column]:
    return [expr(sql).alias(name) for name, sql in measures.items()]


def _explode_by_championship(facts: DataFrame) -> DataFrame:
    """Explode each fact into one row per championship, adding ``kind`` and ``entity_id``."""
    stack_args = ", ".join(
        f"'{championship.kind}', {championship.id}" for championship in CHAMPIONSHIPS
    )
    return facts.selectExpr(
        "*", f"stack({len(CHAMPIONSHIPS)}, {stack_args}) AS (kind, entity_id)"
    )


def _to_common_schema(df: DataFrame, championship: Championship) -> DataFrame:
    renamed = df.withColumnsRenamed(
        {championship.id: "entity_id", championship.name: "entity_name"}
    )
    return renamed.select(lit(championship.kind).alias("kind"), "*")
