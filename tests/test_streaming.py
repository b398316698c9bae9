import json
import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from gridlake.plans import bronze
from gridlake.schema import RESULTS, SPRINTS
from gridlake.sources.tables import Table
from gridlake.streaming import delivery_lag, ingest, live_tables, runner
from gridlake.streaming.runner import MicroBatchConfig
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


def append_to_bronze(lake, entity, batch_id, *records):
    bronze_df = make_bronze_df(lake.spark, entity, {batch_id: records})
    lake[entity.bronze].append(bronze_df.coalesce(1))


def crash_before_checkpoint(monkeypatch, module, start_stream):
    """Run a stream that fails between writing its next micro-batch and committing the checkpoint."""

    def start_failing_stream(lake, name, stream, write, batch_config):
        def write_and_fail(micro_batch_df, micro_batch_id):
            write(micro_batch_df, micro_batch_id)
            raise ConnectionError("the cluster is gone")

        return runner.start(lake, name, stream, write_and_fail, batch_config)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is gone"
    ):
        patch.setattr(module, "start", start_failing_stream)
        start_stream().awaitTermination()


def test_duplicates_across_micro_batches_are_resolved_by_raw_values(lake):
    # The raw value "alpha" sorts after "Zulu"; title-casing reverses that order.
    winner = {"raceName": "alpha", "points": 1.0}
    loser = {"raceName": "Zulu", "points": 2.0}
    append_to_bronze(
        lake,
        RESULTS,
        FEBRUARY,
        result("ada", **winner),
        result("bo", **loser),
        result(None),
    )
    append_to_bronze(
        lake, RESULTS, FEBRUARY, result("ada", **loser), result("bo", **winner)
    )
    append_to_bronze(lake, RESULTS, JANUARY, result("ada", raceName="zulu"))

    query = live_tables.start_silver_results(lake, MicroBatchConfig(files_per_piece=1))
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    assert values(
        lake[live_tables.LIVE_RESULTS].read(), "driver_id", "race_name", "points"
    ) == [
        ("ada", "Alpha", 1.0),
        ("bo", "Alpha", 1.0),
    ]


def test_running_stream_reads_new_rows_from_initially_empty_tables(lake):
    query = live_tables.start_facts(lake, MicroBatchConfig(interval="200 milliseconds"))
    try:
        query.processAllAvailable()
        append_to_bronze(lake, SPRINTS, JANUARY, result())
        query.processAllAvailable()
    finally:
        query.stop()
    facts = lake[live_tables.LIVE_FACTS].read()
    assert values(facts, "session_type", "is_win", "batch_id") == [
        ("SPRINT", True, JANUARY)
    ]


def test_standings_retract_corrected_points_after_crash_recovery(
    spark, lake, monkeypatch
):
    schema = "constructor_id string, constructor_name string, nationality string"
    constructors_df = make_df(
        spark, schema, [("arrow", "Arrow", None), ("bolt", "Bolt", None)]
    )

    def start_stream():
        return live_tables.start_facts(lake, constructors=constructors_df)

    def read_standings():
        columns = (
            "season",
            "constructor_id",
            "race_starts",
            "total_points",
            "standing",
        )
        return values(lake[live_tables.LIVE_STANDINGS].read(), *columns)

    initial_results = [
        result("ada", "arrow"),
        result("bo", "bolt", 2, 18.0),
        result("cy", "unknown"),
    ]
    append_to_bronze(lake, RESULTS, JANUARY, *initial_results, result(season=2023))
    start_stream().awaitTermination()
    row_2023 = (2023, "arrow", 1, 25.0, 1)
    assert read_standings() == [
        row_2023,
        (2024, "arrow", 1, 25.0, 1),
        (2024, "bolt", 1, 18.0, 2),
    ]

    append_to_bronze(lake, RESULTS, FEBRUARY, result("ada", "arrow", None, None))
    append_to_bronze(
        lake,
        SPRINTS,
        FEBRUARY,
        result("bo", "bolt", 1, 8.0),
        result("bo", "bolt", 1, 8.0),
    )
    crash_before_checkpoint(monkeypatch, live_tables, start_stream)
    start_stream().awaitTermination()
    assert read_standings() == [
        row_2023,
        (2024, "arrow", 1, None, 2),
        (2024, "bolt", 2, 26.0, 1),
    ]


def test_files_are_ingested_exactly_once_after_crash_and_feed_silver(
    lake, landing, monkeypatch
):
    def write_landing_file(batch_id, filename, driver):
        (landing / batch_id).mkdir(exist_ok=True)
        # The second line is a deliberately malformed record.
        (landing / batch_id / filename).write_text(
            json.dumps(result(driver), default=str) + "\n{\n\n"
        )

    write_landing_file(JANUARY, "results_1.json", "ada")
    write_landing_file(JANUARY, "old_results_1.json", "stray")
    crash_before_checkpoint(
        monkeypatch, ingest, lambda: ingest.start_results_ingest(lake)
    )
    write_landing_file(JANUARY, "results_2.json", "bo")
    write_landing_file(FEBRUARY, "results_1.json", "bo")
    # A late-arriving file may have been written long before it was moved into place.
    os.utime(landing / JANUARY / "results_2.json", (1e9, 1e9))
    ingest.start_results_ingest(lake).awaitTermination()
    assert values(ingest.compute_file_totals(lake)) == [
        (JANUARY, "results_1.json", 1, 1, 25.0),
        (JANUARY, "results_2.json", 1, 1, 25.0),
        (FEBRUARY, "results_1.json", 1, 1, 25.0),
    ]

    live_tables.start_silver_results(
        lake, results=ingest.STREAMED_RESULTS
    ).awaitTermination()
    current_rows = values(
        lake[live_tables.LIVE_RESULTS].read(), "driver_id", "batch_id"
    )
    assert current_rows == [("ada", JANUARY), ("bo", FEBRUARY)]


def test_lag_monitor_counts_each_row_once_including_late_arrivals(lake, monkeypatch):
    append_to_bronze(
        lake, RESULTS, JANUARY, result(date=date(2024, 1, 10)), result(date=None)
    )
    crash_before_checkpoint(
        monkeypatch, delivery_lag, lambda: delivery_lag.start_lag_monitor(lake)
    )
    append_to_bronze(
        lake,
        RESULTS,
        MARCH,
        result(None, date=date(2024, 1, 4)),
        result(date=date(2024, 2, 3)),
    )
    delivery_lag.start_lag_monitor(lake).awaitTermination()
    assert values(lake[delivery_lag.DELIVERY_LAG].read()) == [
        (date(2024, 1, 1), 2, 1, 60, 29.0),
        (date(2024, 2, 1), 1, 0, 30, 30.0),
    ]


def test_lag_monitor_reflects_reloaded_batch(lake, landing, monkeypatch):
    def load_batch(row_count):
        write_landing_batch(landing, FEBRUARY, results=[result()] * row_count)
        bronze.ingest(lake, RESULTS, FEBRUARY)

    append_to_bronze(lake, RESULTS, JANUARY, result())
    load_batch(5)
    crash_before_checkpoint(
        monkeypatch, delivery_lag, lambda: delivery_lag.start_lag_monitor(lake)
    )
    for row_count in (2, 2, 1, 0):
        load_batch(row_count)
        delivery_lag.start_lag_monitor(lake).awaitTermination()
        assert values(lake[delivery_lag.DELIVERY_LAG].read(), "row_count") == [
            (1 + row_count,)
        ]


def test_micro_batches_do_not_rewrite_live_table_or_compute_bronze_size(
    lake, monkeypatch
):
    append_to_bronze(lake, RESULTS, JANUARY, result())
    live_tables.start_silver_results(lake).awaitTermination()
    table = lake[live_tables.LIVE_RESULTS]
    files_before = files(table)

    monkeypatch.delattr(Table, "size")
    for points in range(4):
        append_to_bronze(lake, RESULTS, FEBRUARY, result(points=float(points)))
    live_tables.start_silver_results(
        lake, MicroBatchConfig(files_per_piece=1)
    ).awaitTermination()
    assert files(table) > files_before and values(table.read(), "points") == [(3.0,)]
