"""Results, facts and standings that are updated incrementally from the bronze tables.

A batch job sees all rows for a key at once, but a stream may get them in different micro-batches.
The live tables therefore store every precedence column, including the raw race name, and make their
upserts conditional on all of them. The highest-precedence row is kept regardless of arrival order
or replays. The tables are the only state, so there is no watermark and late rows are never dropped.

Micro-batches only append. Periodically stop the streams and run ``jobs.compact`` on the
``LIVE_TABLES`` to merge their files and rebucket them for their current size.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from gridlake.config import GOLD
from gridlake.functions.racing import result_flags
from gridlake.lake import Lake
from gridlake.operators.dedupe import get_max_row_per_key
from gridlake.operators.joins import prefilter_by_keys, union_all
from gridlake.operators.ranking import with_rank
from gridlake.plans.silver import clean_columns, get_precedence_columns, get_valid_rows
from gridlake.plans.upsert import key_range_stats, choose_partition_layout, upsert
from gridlake.reports.standings import (
    CONSTRUCTOR_CHAMPIONSHIP,
    MEASURES,
    RANKING_COLUMNS,
    compute_season_totals,
)
from gridlake.schema import (
    AUDIT_COLUMNS,
    CONSTRUCTORS,
    FACTS,
    RACE,
    RESULTS,
    SPRINT,
    SPRINTS,
    TableSpec,
)
from gridlake.scratch import materialize
from gridlake.sources.keyed_tables import KeyedTable
from gridlake.streaming.runner import CATCH_UP_CONFIG, MicroBatchConfig, start

_RAW_RACE_NAME_COLUMN = "delivered_race_name"

LIVE_RESULTS = replace(
    RESULTS.silver,
    name="live_results",
    columns=RESULTS.silver.columns | {_RAW_RACE_NAME_COLUMN: "string"},
)
LIVE_FACTS = replace(
    FACTS,
    name="live_session_results",
    columns=FACTS.columns
    | LIVE_RESULTS.types_of("batch_id", "race_date", _RAW_RACE_NAME_COLUMN),
    follows=(),
)
LIVE_STANDINGS = TableSpec(
    GOLD,
    "live_constructor_standings",
    {
        "season": "int",
        "constructor_id": "string",
        "race_starts": "bigint",
        "total_points": "double",
        "number_of_wins": "bigint",
        "number_of_podiums": "bigint",
        "standing": "int",
    }
    | AUDIT_COLUMNS,
    key=("season", "constructor_id"),
    grows_with=(CONSTRUCTORS.bronze,),
)
LIVE_TABLES = (LIVE_RESULTS, LIVE_FACTS, LIVE_STANDINGS)


def start_silver_results(
    lake: Lake,
    pace: MicroBatchConfig = CATCH_UP_CONFIG,
    results: TableSpec = RESULTS.bronze,
) -> StreamingQuery:
    """Start a stream that upserts the bronze table ``results`` into ``LIVE_RESULTS``.

    To process files as they land, pass the table that ``streaming.ingest`` writes.
    """

    def write_micro_batch(micro_batch_df: DataFrame, _micro_batch_id: int) -> None:
        _upsert_micro_batch(lake[LIVE_RESULTS], micro_batch_df)

    return start(
        lake,
        "silver_results",
        _read_valid_stream(lake, results, pace),
        write_micro_batch,
        pace,
    )


def start_facts(
    lake: Lake,
    pace: MicroBatchConfig = CATCH_UP_CONFIG,
    results: TableSpec = RESULTS.bronze,
    constructors: DataFrame | None = None,
) -> StreamingQuery:
    """Start a stream that upserts bronze ``results`` and sprints into ``LIVE_FACTS``.

    If ``constructors`` is provided, also maintain ``LIVE_STANDINGS``.
    """

    def write_micro_batch(micro_batch_df: DataFrame, _micro_batch_id: int) -> None:
        _upsert_micro_batch(lake[LIVE_FACTS], micro_batch_df)
        if constructors is not None:
            _refresh_standings(lake, micro_batch_df, constructors)

    sessions_df = union_all(
        _read_valid_stream(lake, spec, pace).withColumn(
            "session_type", lit(session_type)
        )
        for session_type, spec in ((RACE, results), (SPRINT, SPRINTS.bronze))
    )
    return start(
        lake,
        "facts",
        sessions_df.drop("ingestion_timestamp", "source_file"),
        write_micro_batch,
        pace,
    )


def _read_valid_stream(
    lake: Lake, spec: TableSpec, pace: MicroBatchConfig
) -> DataFrame:
    bronze_df = lake[spec].read_stream(**pace.source_options)
    return get_valid_rows(bronze_df, RESULTS).withColumnRenamed(
        "race_name", _RAW_RACE_NAME_COLUMN
    )


def _refresh_standings(lake: Lake, piece: DataFrame, constructors: DataFrame) -> None:
    """Recompute totals for the constructors in a micro-batch, so corrections replace old values.

    Other constructors' totals come from the stored standings, and only changed rows are written.
    """
    table = lake[LIVE_STANDINGS]
    key = list(LIVE_STANDINGS.key)
    facts_df, existing_df = lake[LIVE_FACTS].read(), table.read().drop(*AUDIT_COLUMNS)
    affected_keys_df = materialize(piece.select(key).distinct())
    if table.exists():
        seasons = [
            season
            for (season,) in affected_keys_df.select("season").distinct().collect()
        ]
        facts_df, existing_df = (
            df.filter(col("season").isin(seasons)) for df in (facts_df, existing_df)
        )
        facts_df = prefilter_by_keys(facts_df, affected_keys_df, key)
    season_totals_df = compute_season_totals(
        facts_df, constructors, CONSTRUCTOR_CHAMPIONSHIP
    ).select(*key, *MEASURES)
    updated_totals_df = season_totals_df.join(affected_keys_df, key)
    all_totals_df = union_all(
        [
            updated_totals_df,
            existing_df.drop("standing").join(affected_keys_df, key, "anti"),
        ]
    )
    ranked_df = with_rank(all_totals_df, "standing", ["season"], RANKING_COLUMNS)
    upsert(
        table, materialize(ranked_df.select(existing_df.columns).subtract(existing_df))
    )


def _upsert_micro_batch(table: KeyedTable, piece: DataFrame) -> None:
    """Deduplicate a micro-batch of session rows by precedence and upsert the result."""
    precedence_columns = [
        _RAW_RACE_NAME_COLUMN if name == "race_name" else name
        for name in get_precedence_columns(RESULTS)
    ]
    guard_columns = [name for name in precedence_columns if name in table.spec.columns]
    key_stats = piece.agg(key_range_stats(table.spec.key)).first()[0]
    table.make_room(key_stats.rows)
    layout = choose_partition_layout(table, key_stats)
    deduplicated_df = get_max_row_per_key(piece, table.spec.key, guard_columns, layout)
    derived_columns = {"race_name": col(_RAW_RACE_NAME_COLUMN)} | result_flags()
    cleaned_df = clean_columns(deduplicated_df.withColumns(derived_columns), RESULTS)
    upsert(table, cleaned_df, guard=guard_columns, extent=key_stats, dealt_as=layout)
