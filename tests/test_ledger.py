from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest

from gridlake import Lake
from gridlake.plans import ledger
from gridlake.schema import LEDGER
from tests.rows import FEBRUARY, JANUARY, MARCH, reopen_lake, values

MORNING = datetime(2024, 3, 4, 8)
EVENING = datetime(2024, 3, 4, 20)


def test_landing_folders_are_pending_until_tracked_in_ledger(lake, landing):
    assert ledger.get_next_batch_id(lake) is None
    (landing / "2023-12-31.zip").touch()
    for batch_id in (FEBRUARY, JANUARY):
        (landing / batch_id).mkdir()
    assert ledger.get_next_batch_id(lake) == JANUARY
    assert not lake[LEDGER].exists()

    ledger.open_batch(lake, JANUARY)
    assert (ledger.get_next_batch_id(lake), ledger.get_incomplete_batches(lake)) == (
        FEBRUARY,
        [JANUARY],
    )

    ledger.open_batch(lake, FEBRUARY)
    ledger.complete_batch(lake, FEBRUARY)
    assert ledger.get_next_batch_id(lake) is None

    ledger.requeue_batch(lake, JANUARY)
    assert values(
        ledger.get_folder_states(lake.landing.folders(), lake[LEDGER].read())
    ) == [
        (JANUARY, "pending", 1, True),
        (FEBRUARY, "completed", None, False),
    ]


def test_complete_batch_updates_all_open_rows_once_without_inserting(lake):
    for batch_id in (JANUARY, JANUARY, FEBRUARY):
        ledger.open_batch(lake, batch_id, MORNING)
    ledger.complete_batch(lake, JANUARY, EVENING)
    ledger.complete_batch(lake, JANUARY)
    ledger.complete_batch(lake, MARCH)
    assert values(reopen_lake(lake).set_up()[LEDGER].read()) == [
        (JANUARY, "completed", MORNING, EVENING),
        (JANUARY, "completed", MORNING, EVENING),
        (FEBRUARY, "in_progress", MORNING, MORNING),
    ]


def test_timestamps_are_stored_as_utc(lake):
    ledger.open_batch(
        lake, JANUARY, EVENING.replace(tzinfo=timezone(timedelta(hours=12)))
    )
    assert values(lake[LEDGER].read(), "created_timestamp") == [(MORNING,)]


def test_reset_truncates_ledger_and_preserves_schema(lake):
    ledger.open_batch(lake, JANUARY)
    ledger.reset(lake)
    ledger_table = reopen_lake(lake)[LEDGER]
    assert ledger_table.exists() and ledger_table.read().isEmpty()
    assert dict(ledger_table.read().dtypes) == LEDGER.columns


def test_two_lakes_cannot_share_a_name(lake, tmp_path):
    def set_up_lake(dir_name):
        Lake(lake.spark, replace(lake.config, root=str(tmp_path / dir_name))).set_up()

    set_up_lake("our lake 100%")
    set_up_lake("our lake 100%")
    with pytest.raises(ValueError, match="another name"):
        set_up_lake("their lake")


@pytest.mark.parametrize(
    "step", [ledger.open_batch, ledger.complete_batch, ledger.requeue_batch]
)
def test_empty_batch_id_is_rejected_without_writing(lake, step):
    with pytest.raises(ValueError, match="empty"):
        step(lake, "")
    assert not lake[LEDGER].exists()
