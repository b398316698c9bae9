from collections import Counter
from datetime import date

import pytest

from gridlake.plans.snapshot import Snapshot
from gridlake.quality import identities
from gridlake.queries import audits
from gridlake.schema import DRIVERS
from tests import brute_force
from tests.rows import make_df, race_facts, values

BORN = date(2000, 1, 1)
BORN_LATER = date(2001, 1, 1)


@pytest.fixture(scope="module")
def drivers(spark):
    rows = [
        ("ames", "Ada Ames", BORN),
        ("ames_2", "Ada  Ames ", BORN),
        ("ames_jr", "Ada Ames", BORN_LATER),
        ("berg", "Bo Berg", None),
        ("Berg", "Bo Berg", None),
        ("cole", "Cole", BORN),
        ("cole_2", "Cole", BORN),
    ]
    return make_df(
        spark, "driver_id string, driver_name string, date_of_birth date", rows
    )


@pytest.fixture(scope="module")
def facts(spark):
    rounds_by_driver = {
        "ames": [1, 2],
        "ames_2": [2],
        " AMES_2": [3],
        "BERG": [1],
        "dunn": [1, 2],
        "Dunn ": [3],
        "": [1],
        " ": [1],
    }
    rows = [
        (2024, n, "t", driver_id, 5, float(len(driver_id)))
        for driver_id, rounds in rounds_by_driver.items()
        for n in rounds
    ]
    return race_facts(spark, rows)


def test_links_only_unambiguous_matches(facts, drivers):
    resolved = values(
        identities.resolve_identities(facts, drivers),
        "driver_id",
        "person_id",
        "matched_by",
    )
    assert len(resolved) == 13
    assert [row for row in resolved if row[1:] != (row[0], identities.OWN_ID)] == [
        (" AMES_2", "ames", identities.SAME_SPELLING),
        ("Dunn ", "dunn", identities.SAME_SPELLING),
        ("ames_2", "ames", identities.SAME_PERSON),
    ]


def test_deduplicates_result_recorded_under_two_driver_ids(facts, drivers):
    remapped_df = identities.remap_to_person_ids(
        facts, identities.resolve_identities(facts, drivers)
    )
    driver_results = values(remapped_df.filter("driver_id = 'ames'"), "round", "points")
    assert driver_results == [(1, 4.0), (2, 4.0), (3, 7.0)]


@pytest.mark.parametrize("archive", ["sample", "odd", "empty"])
def test_resolved_identities_and_standings_match_brute_force(spark, archives, archive):
    archive_dir = str(archives[archive])
    snapshot = Snapshot.of_archive(spark, archive_dir)
    facts = snapshot.facts().collect()
    drivers = values(snapshot.silver(DRIVERS, "driver_name", "date_of_birth"))
    person_ids = brute_force.resolve_driver_identities(
        drivers, Counter(fact.driver_id for fact in facts)
    )
    resolved_df = audits.resolve_driver_identities(spark, archive_dir)
    assert values(resolved_df, "driver_id", "person_id") == sorted(person_ids.items())

    facts_by_key = {
        (
            f.season,
            person_ids[f.driver_id],
            f.round,
            f.constructor_id,
            f.session_type,
        ): f
        for f in sorted(
            facts, key=lambda f: (person_ids[f.driver_id] == f.driver_id, f.driver_id)
        )
    }
    starts = Counter(key[:2] for key in facts_by_key)
    wins = Counter(key[:2] for key, fact in facts_by_key.items() if fact.is_win)
    known_driver_ids = {driver[0] for driver in drivers}
    standings_df = audits.resolved_driver_standings(spark, archive_dir)
    assert values(
        standings_df, "season", "driver_id", "race_starts", "number_of_wins"
    ) == sorted(
        (*key, starts[key], wins[key]) for key in starts if key[1] in known_driver_ids
    )
