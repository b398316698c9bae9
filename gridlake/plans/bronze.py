"""Bronze layer: raw records with lineage columns, partitioned by batch."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, substring_index, when

from gridlake.concurrency import map_concurrently
from gridlake.config import BRONZE
from gridlake.functions.clock import timestamp_literal
from gridlake.lake import Lake
from gridlake.operators.joins import union_all
from gridlake.schema import LINEAGE_COLUMNS, Entity, FileFormat, TableSpec
from gridlake.scratch import cached
from gridlake.sources.formats import MALFORMED_COLUMN, READ_ERRORS, parse_json_fields

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
REFUSED_MISSING = "missing"
REFUSED_MALFORMED = "malformed"

QUARANTINE_COLUMNS = {
    "file_name": "string",
    "body": "string",
    "reason": "string",
} | LINEAGE_COLUMNS

# Maximum total rows in a multi-batch write, which requires a sort.
MAX_SORTED_ROWS = 600_000


@dataclass(frozen=True)
class Load:
    """The result of loading one entity's files for one batch.

    Attributes:
        rows: Number of rows written to bronze.
        quarantined: Number of malformed records quarantined by ``rescue``.
        bad_file: A file containing a malformed record, if that caused the load to be rejected.
    """

    entity: str
    batch_id: str
    verdict: str
    rows: int = 0
    quarantined: int = 0
    bad_file: str | None = None

    @property
    def refused(self) -> bool:
        return self.verdict != ACCEPTED


def ingest(
    lake: Lake, entity: Entity, batch_id: str, at: datetime | None = None
) -> Load:
    """Overwrite one batch of an entity's bronze table with the records from its landing files.

    The load is rejected, leaving the table unchanged, if there are no files or if a record is
    malformed in strict mode. Files with no records are valid and produce an empty batch.

    Files are parsed once, during the write. A malformed record aborts that write.
    """
    if not lake.landing.has_files(entity, batch_id):
        return _report_load(Load(entity.name, batch_id, REFUSED_MISSING))

    records = with_ingestion_time(
        lake.landing.read(lake.declared(entity), batch_id), at
    )
    if entity.strict:
        source_file_or_error = expr(
            f"if({MALFORMED_COLUMN}, raise_error(source_file), source_file)"
        )
        records = records.withColumn("source_file", source_file_or_error)
    try:
        row_count = lake[entity.bronze].replace({"batch_id": batch_id}, records)
    except READ_ERRORS as error:
        if not (
            bad_file := _extract_raise_error_message(error)
            or lake.landing.malformed_file(error)
        ):
            raise
        return _report_load(
            Load(entity.name, batch_id, REFUSED_MALFORMED, bad_file=bad_file)
        )
    return _report_load(Load(entity.name, batch_id, ACCEPTED, row_count))


def rescue(
    lake: Lake, entity: Entity, batch_id: str, at: datetime | None = None
) -> Load:
    """Load a batch's valid records and quarantine the malformed ones with their raw text.

    Overwrites the batch in both the bronze and quarantine tables. Requires JSON Lines input.
    """
    if entity.format is not FileFormat.JSON_LINES:
        raise ValueError(f"{entity.name} are not delivered as JSON lines")
    if not lake.landing.has_files(entity, batch_id):
        return _report_load(Load(entity.name, batch_id, REFUSED_MISSING))

    with cached(lake.landing.read(lake.declared(entity), batch_id)) as records:
        valid_df, malformed_df = split_malformed(with_ingestion_time(records, at))
        quarantined_count = lake[get_quarantine_spec(entity)].replace(
            {"batch_id": batch_id}, malformed_df
        )
        row_count = lake[entity.bronze].replace({"batch_id": batch_id}, valid_df)
    return _report_load(
        Load(entity.name, batch_id, ACCEPTED, row_count, quarantined_count)
    )


def copy_batches(lake: Lake, entity: Entity, rows: DataFrame) -> None:
    """Write rows ingested elsewhere to bronze, overwriting only the batches present in ``rows``.

    A multi-batch write makes each task sort its whole input, which spills. Large batches are
    therefore written separately with a literal batch id, so they stream to files without a sort.
    Each batch is replaced atomically.
    """
    batch_id = col("batch_id")
    # Null and empty ids map to the same partition directory, so they must be written together.
    row_counts = dict(rows.groupBy(coalesce(batch_id, lit(""))).count().collect())

    def write_batches(ids: list[str]) -> None:
        group_df = rows.filter(
            batch_id.isin(ids) | (batch_id.isNull() & lit("" in ids))
        )
        batch_id_expr = lit(ids[0]) if len(ids) == 1 else batch_id
        lake[entity.bronze].replace_partitions(
            group_df.withColumn("batch_id", batch_id_expr)
        )

    map_concurrently(lake.spark, _group_batches_for_write(row_counts), write_batches)


def restore(lake: Lake, entity: Entity, rows: DataFrame) -> None:
    """Overwrite batches as ``copy_batches`` does, then delete those not present in ``rows``."""
    table = lake[entity.bronze]
    obsolete_partitions = table.partitions_without(rows)
    copy_batches(lake, entity, rows)
    for partition in obsolete_partitions:
        table.clear_partition(partition)


def get_quarantine_spec(entity: Entity) -> TableSpec:
    name = f"{entity.name}_quarantine"
    return TableSpec(BRONZE, name, QUARANTINE_COLUMNS, partition_by=("batch_id",))


def split_malformed(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into valid and malformed, the latter with reason ``syntax`` or ``type``."""
    reason = when(parse_json_fields(col("body")).isNull(), "syntax").otherwise("type")
    file_name = substring_index("source_file", "/", -1)
    malformed_df = records.filter(MALFORMED_COLUMN).withColumns(
        {"reason": reason, "file_name": file_name}
    )
    return records.filter(~col(MALFORMED_COLUMN)), malformed_df


def with_ingestion_time(records: DataFrame, at: datetime | None = None) -> DataFrame:
    return records.withColumn("ingestion_timestamp", timestamp_literal(at))


def load_order(*bronze: DataFrame) -> dict[str, datetime]:
    """Return each batch's earliest ingestion timestamp, in load order."""
    timestamps = union_all(
        df.select("batch_id", "ingestion_timestamp") for df in bronze
    )
    loads = (
        timestamps.groupBy("batch_id")
        .agg(F.min("ingestion_timestamp").alias("at"))
        .collect()
    )
    return dict(sorted(loads, key=lambda load: (load.at, load.batch_id)))


def _group_batches_for_write(row_counts: Mapping[str, int]) -> list[list[str]]:
    """Group batch ids so that each write has a single batch or at most ``MAX_SORTED_ROWS`` rows.

    Returns one empty group if there are no batches.
    """
    groups, group_row_count = [[]], 0
    for batch_id in sorted(row_counts):
        if group_row_count and group_row_count + row_counts[batch_id] > MAX_SORTED_ROWS:
            groups.append([])
            group_row_count = 0
        groups[-1].append(batch_id)
        group_row_count += row_counts[batch_id]
    return groups


def _extract_raise_error_message(error: Exception) -> str | None:
    """Return the message of the ``raise_error`` call that caused ``error``, if any."""
    if (
        isinstance(error, SparkRuntimeException)
        and error.getCondition() == "USER_RAISED_EXCEPTION"
    ):
        return error.getMessageParameters()["errorMessage"]
    return None


def _report_load(result: Load) -> Load:
    log.log(logging.WARNING if result.refused else logging.INFO, "%s", result)
    return result
