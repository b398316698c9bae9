from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from gridlake.functions.text import title_case
from gridlake.plans import gold, silver
from gridlake.plans.upsert import MergeCounts
from gridlake.schema import (
    AUDIT_COLUMNS,
    CIRCUITS,
    DIM_DRIVERS,
    DIM_RACES,
    DRIVERS,
    RACES,
    REGIONS,
    RESULTS,
)
from tests.rows import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_bronze_df,
    make_driver,
    files,
    make_df,
    race_facts,
    make_region_df,
    result,
    values,
)


def merge(lake, entity, batch_id, *records):
    bronze_df = make_bronze_df(lake.spark, entity, {batch_id: records})
    return silver.merge_batch(lake, entity, batch_id, bronze=bronze_df)


def make_race(round_number, circuit_id):
    return {"season": 2024, "round": round_number, "circuitId": circuit_id}


def test_title_case_treats_only_spaces_as_word_boundaries(spark):
    expected = {
        "lunar-MARTIAN": "Lunar-martian",
        "o'kel-VAR  éxa": "O'kel-var  Éxa",
        " outer\tlunar ": " Outer\tlunar ",
        "северная ТРАССА": "Северная Трасса",
        "": "",
        None: None,
    }
    df = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(values(df, "text", title_case(df.text))) == expected


def test_driver_name_concatenates_non_null_parts(spark):
    drivers = [
        make_driver("a", "ada", "AMES"),
        make_driver("b", None, "berg"),
        make_driver("c", None, None),
    ]
    bronze_df = make_bronze_df(spark, DRIVERS, {JANUARY: [*drivers, {"driverId": "d"}]})
    names = values(silver.get_current_rows(bronze_df, DRIVERS, ["driver_name"]))
    assert names == [("a", "Ada Ames"), ("b", "Berg"), ("c", ""), ("d", "")]


def test_deduplication_keeps_entire_max_raw_row_from_latest_batch(spark):
    duplicates = [
        result(raceName="Zulu", points=1.0, url="z"),
        result(raceName="alpha", points=None, grid=2, url="a"),
        result(raceName="alpha", points=9.0, grid=None),
    ]
    older = [result(date=date(2030, 1, 1), points=99.0)]
    for records in (duplicates, duplicates[::-1]):
        bronze_df = make_bronze_df(spark, RESULTS, {JANUARY: older, FEBRUARY: records})
        current_df = silver.get_current_rows(bronze_df, RESULTS)
        assert values(current_df, "race_name", "grid_position", "points") == [
            ("Alpha", 2, None)
        ]


def test_merge_report_accounts_for_every_input_row(lake):
    merge(lake, RESULTS, JANUARY, result("ada"))
    merge(lake, RESULTS, MARCH, result("bo"))
    incoming = [result(name) for name in ("ada", "bo", "", "", "", None)] + [
        result(season=None)
    ]
    report = merge(lake, RESULTS, FEBRUARY, *incoming)
    assert (report.raw_rows, report.rejected_rows, report.duplicate_rows) == (7, 2, 2)
    assert report.outcome == MergeCounts(inserted=1, updated=1, stale=1)
    assert merge(lake, RESULTS, FEBRUARY).outcome == MergeCounts()
    assert lake[RESULTS.silver].read().count() == 3


def test_flags_propagate_null_inputs(spark):
    outcomes = [(1, 25.0), (3, 0.5), (4, 0.0), (0, -1.0), (None, None)]
    facts = race_facts(
        spark, [(2024, n, "t", "d", *outcome) for n, outcome in enumerate(outcomes)]
    )
    assert values(facts, "round", "is_win", "is_podium", "has_points") == [
        (0, True, True, True),
        (1, False, True, True),
        (2, False, False, False),
        (3, False, False, False),
        (4, None, None, None),
    ]


def test_race_dimension_reflects_late_arriving_and_updated_circuits(lake):
    def apply_batch(batch_id, races, circuits):
        merge(lake, RACES, batch_id, *races)
        merge(
            lake,
            CIRCUITS,
            batch_id,
            *({"circuitId": c, "circuitName": n} for c, n in circuits)
        )
        gold.update_races(lake, batch_id)
        return values(lake[DIM_RACES].read(), "round", "circuit_name")

    calendar = [make_race(1, "hill"), make_race(2, "lake")]
    assert apply_batch(JANUARY, calendar, [("hill", "old hill")]) == [(1, "Old Hill")]
    circuits = [("hill", "new hill"), ("lake", "lake")]
    assert apply_batch(FEBRUARY, [], circuits) == [(1, "New Hill"), (2, "Lake")]
    race_updates = [make_race(1, "unknown"), make_race(3, "hill")]
    files_before = files(lake[DIM_RACES])
    assert apply_batch(MARCH, race_updates, []) == [(2, "Lake"), (3, "New Hill")]
    assert files(lake[DIM_RACES]) > files_before


def test_gold_updates_only_rows_in_current_batch(lake):
    first_run = datetime(2024, 1, 8)
    second_run = datetime(2024, 2, 5)
    gold.publish_regions(
        lake, make_region_df(lake.spark, Lunar="Moons", Jovian="Giants")
    )
    merge(
        lake,
        DRIVERS,
        JANUARY,
        make_driver("a", "", "", "lunar"),
        make_driver("b", "", "", "JOVIAN"),
    )
    gold.update_drivers(lake, JANUARY, first_run)
    merge(lake, DRIVERS, FEBRUARY, make_driver("a", "", "", "martian"))
    gold.update_drivers(lake, FEBRUARY, second_run)
    assert values(
        lake[DIM_DRIVERS].read(), "driver_id", "nationality_region", *AUDIT_COLUMNS
    ) == [
        ("a", None, first_run, second_run),
        ("b", "Giants", first_run, first_run),
    ]


def test_new_region_map_updates_only_affected_rows(spark, lake):
    first_run = datetime(2024, 1, 8)
    second_run = datetime(2024, 2, 5)
    gold.publish_regions(lake, make_region_df(spark, Solar="Stars", Titan="Moons"))
    merge(
        lake,
        DRIVERS,
        JANUARY,
        *(make_driver(n, "", "", n) for n in ("martian", "solar", "titan"))
    )
    gold.update_drivers(lake, JANUARY, first_run)

    for timestamp in (second_run, datetime(2024, 3, 4)):
        gold.apply_regions(
            lake, make_region_df(spark, Martian="Space", Solar="Stars"), timestamp
        )
    assert values(
        lake[DIM_DRIVERS].read(), "driver_id", "nationality_region", *AUDIT_COLUMNS
    ) == [
        ("martian", "Space", first_run, second_run),
        ("solar", "Stars", first_run, first_run),
        ("titan", None, first_run, second_run),
    ]


def test_publish_regions_logs_missing_map_and_preserves_existing_map(
    spark, lake, caplog
):
    gold.publish_regions(lake, None)
    assert not lake[REGIONS].exists()

    regions_df = make_region_df(spark, Martian="Space")
    gold.publish_regions(lake, regions_df)
    gold.publish_regions(lake, None)
    assert caplog.text.count("no region map") == 1
    with pytest.raises(SparkRuntimeException, match="Martian"):
        gold.publish_regions(lake, regions_df.union(regions_df))
    assert values(lake[REGIONS].read()) == [("Martian", "Space")]
