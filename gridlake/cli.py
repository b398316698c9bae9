"""Command-line interface for schedulers. Exits with code 1 if a load is or would be rejected."""

import json
import logging
from argparse import ArgumentParser
from collections.abc import Iterable, Sequence
from inspect import signature

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from gridlake.config import LakeConfig
from gridlake.lake import Lake
from gridlake.plans import bronze, gold, jobs, ledger
from gridlake.quality import deliveries
from gridlake.reports import standings
from gridlake.schema import ENTITIES, FACTS, LEDGER, REGIONS, RESULTS, to_ddl
from gridlake.session import get_job_session
from gridlake.streaming.live_tables import LIVE_TABLES

OK, REFUSED = 0, 1

MAX_DISPLAY_ROWS = 100


def set_up(lake: Lake) -> int:
    """Create the layer databases and the ledger if they do not exist."""
    lake.set_up()
    return OK


def status(lake: Lake) -> int:
    """Show the status and queue position of the latest landing folders."""
    states_df = ledger.get_folder_states(lake.landing.folders(), lake[LEDGER].read())
    return _show_rows(states_df.orderBy(desc("batch_id")))


def check(lake: Lake, batch_id: str) -> int:
    """Dry-run a batch and report which loads would be rejected."""
    return _report_loads(
        deliveries.dry_run(lake.landing, batch_id, map(lake.declared, ENTITIES))
    )


def run_next(lake: Lake) -> int:
    """Process the pending batch with the lowest id, if any."""
    run = jobs.run_next_batch(lake)
    return _report_loads(run.loads if run else ())


def drain(lake: Lake) -> int:
    """Process all pending batches in ascending id order."""
    return _report_loads(load for run in jobs.drain(lake) for load in run.loads)


def resume(lake: Lake) -> int:
    """Rerun all batches that are still marked as in progress."""
    return _report_loads(
        load for run in jobs.resume_stopped(lake) for load in run.loads
    )


def refresh(lake: Lake, batch_id: str) -> int:
    """Process one batch, such as a redelivery, without updating the ledger."""
    return _report_loads(jobs.refresh_batch(lake, batch_id).loads)


def rescue(lake: Lake, batch_id: str) -> int:
    """Process the valid results in a corrupt batch and quarantine the malformed ones."""
    return _report_loads([jobs.rescue_batch(lake, RESULTS, batch_id)])


def withdraw(lake: Lake, batch_id: str) -> int:
    """Delete a loaded batch from all layers. It can only be restored from its landing files."""
    try:
        jobs.withdraw_batch(lake, batch_id)
    except jobs.UnknownBatch as error:
        print(error)
        return REFUSED
    return OK


def set_regions(lake: Lake, csv_file: str) -> int:
    """Replace the region mapping from a CSV file (header: nationality,region) and apply it."""
    csv_options = {"header": True, "enforceSchema": False, "mode": "FAILFAST"}
    reader = lake.spark.read.schema(to_ddl(REGIONS.columns)).options(**csv_options)
    gold.apply_regions(lake, reader.csv(csv_file))
    return OK


def full_refresh(lake: Lake) -> int:
    """Reload every landing folder, rebuild silver and gold, and create the views."""
    return _report_loads(jobs.full_refresh(lake))


def compact(lake: Lake) -> int:
    """Compact silver and gold, removing superseded row versions."""
    jobs.compact(lake)
    return OK


def compact_live(lake: Lake) -> int:
    """Compact the tables written by streaming queries. Stop the streams first."""
    jobs.compact(lake, LIVE_TABLES)
    return OK


def complete(lake: Lake, batch_id: str) -> int:
    """Mark an in-progress batch as complete, such as a rescued or results-only batch."""
    ledger.complete_batch(lake, batch_id)
    return OK


def requeue(lake: Lake, batch_id: str) -> int:
    """Mark an in-progress batch as failed so that it becomes pending again."""
    ledger.requeue_batch(lake, batch_id)
    return OK


def reset_ledger(lake: Lake) -> int:
    """Truncate the ledger so that every landing folder becomes pending again."""
    ledger.reset(lake)
    return OK


def define_views(lake: Lake) -> int:
    """Create or replace both standings views in the catalog."""
    standings.define_views(lake)
    return OK


def show_standings(lake: Lake, season: int) -> int:
    """Show the top standings in both championships for a season."""
    for championship in standings.CHAMPIONSHIPS:
        df = standings.compute_standings(
            lake[FACTS].read(), lake[championship.dimension].read(), championship
        )
        _show_rows(
            df.filter(col("season") == season).orderBy("standing", championship.id)
        )
    return OK


COMMANDS = (
    set_up,
    status,
    check,
    run_next,
    drain,
    resume,
    refresh,
    rescue,
    withdraw,
    set_regions,
    full_refresh,
    compact,
    compact_live,
    complete,
    requeue,
    reset_ledger,
    define_views,
    show_standings,
)


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gridlake").setLevel(logging.INFO)

    config_keys = ("name", "root", "landing", "added_fields")
    config = LakeConfig(**{name: options.pop(name) for name in config_keys})
    command = options.pop("command")
    return command(Lake(get_job_session(), config), **options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gridlake", description=__doc__)
    parser.add_argument(
        "--root", required=True, help="folder or URI of the lake's tables"
    )
    parser.add_argument(
        "--landing", required=True, help="folder or URI in which batches arrive"
    )
    parser.add_argument(
        "--name", default="racing", help="prefix of the lake's databases"
    )
    parser.add_argument(
        "--added-fields",
        type=json.loads,
        default={},
        help='further source fields with their types, such as {"results": {"pitStops": "int"}}',
    )

    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        _lake, *parameters = signature(command).parameters.values()
        for parameter in parameters:
            subparser.add_argument(parameter.name, type=parameter.annotation)
    return parser


def _report_loads(loads: Iterable[bronze.Load]) -> int:
    exit_code = OK
    for load in loads:
        detail = load.bad_file or f"{load.rows} rows"
        print(f"{load.batch_id} {load.entity}: {load.verdict} ({detail})")
        if load.refused:
            exit_code = REFUSED
    return exit_code


def _show_rows(df: DataFrame) -> int:
    df.show(MAX_DISPLAY_ROWS, truncate=40)
    return OK
