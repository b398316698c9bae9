"""End-to-end job tests, from hand-written landing files to standings."""

import pytest

from gridlake import cli
from gridlake.plans import bronze, ledger
from gridlake.reports import standings
from gridlake.schema import AUDIT_COLUMNS, CORE_TABLES, DIM_DRIVERS, FACTS, LEDGER
from tests.rows import (
    JANUARY,
    write_landing_batch,
    make_driver,
    files,
    result,
    values,
)


def deliver_first_race_batch(landing):
    return write_landing_batch(
        landing,
        JANUARY,
        circuits=[{"circuitId": "harbour", "circuitName": "harbour ring"}],
        races=[{"season": 2024, "round": 1, "circuitId": "harbour"}],
        constructors=[
            {"constructorId": "arrow", "name": "ARROW gp", "nationality": "swiss"}
        ],
        drivers=[
            make_driver("ada", "ada", "ames"),
            make_driver("bo", "bo", "berg", "danish"),
        ],
        results=[
            result("ada"),
            result("bo", position=2, points=18.0),
            result("cy", position=3),
        ],
    )


def snapshot_tables(lake):
    """Collect the rows of all data tables, excluding audit and ingestion timestamps."""
    tables = (lake[spec] for spec in CORE_TABLES if spec is not LEDGER)
    return [
        values(table.read().drop(*AUDIT_COLUMNS, "ingestion_timestamp"))
        for table in tables
    ]


def raise_connection_error(*_args, **_kwargs):
    raise ConnectionError("the cluster is gone")


def points(lake):
    return values(lake[FACTS].read(), "driver_id", "points")


def test_cli_reports_and_rescues_malformed_batch(lake, landing, capsys):
    def run_cli(*command):
        config = lake.config
        lake_args = [
            "--name",
            config.name,
            "--root",
            config.root,
            "--landing",
            config.landing,
        ]
        return cli.main([*lake_args, *command]), capsys.readouterr().out

    # Add a synthetic malformed file to the batch.
    (deliver_first_race_batch(landing) / "results_2.json").write_text(
        '{"laps": "many"}'
    )
    expected_error = f"{JANUARY} results: malformed ({JANUARY}/results_2.json)"

    assert run_cli("set-up") == (cli.OK, "")
    for command in (["check", JANUARY], ["run-next"]):
        exit_code, output = run_cli(*command)
        assert exit_code == cli.REFUSED and expected_error in output
    assert "in_progress" in run_cli("status")[1]
    assert run_cli("rescue", JANUARY) == (
        cli.OK,
        f"{JANUARY} results: accepted (3 rows)\n",
    )
    (landing / "regions.csv").write_text("nationality,region\nSwiss,Alps\n")
    run_cli("set-regions", str(landing / "regions.csv"))
    assert values(lake[DIM_DRIVERS].read(), "nationality_region") == [
        (None,),
        ("Alps",),
    ]
    assert run_cli("compact") == run_cli("drain") == (cli.OK, "")
    assert "Ada Ames" in run_cli("show-standings", "2024")[1]
    run_cli("requeue", JANUARY)
    assert "pending" in run_cli("status")[1]
