"""Helpers for building small test inputs and collecting results."""

import csv
import json
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridlake import Lake
from gridlake.plans.gold import to_facts
from gridlake.schema import ENTITIES, RACE, FileFormat, to_ddl

JANUARY = "2024-01-08"
FEBRUARY = "2024-02-05"
MARCH = "2024-03-04"


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples in ``schema`` order or dicts that may omit null fields."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        r if isinstance(r, dict) else dict(zip(fields.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, fields)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def values(df, *columns):
    """Collect rows as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_counts = _to_row_counter(actual)
    expected_counts = _to_row_counter(expected)
    extra = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert (extra, missing) == ([], [])


def result(driver="ada", constructor="arrow", position=1, points=25.0, **fields):
    """Build a source record for a race or sprint result."""
    return {
        "date": date(2024, 1, 7),
        "raceName": "harbour cup",
        "round": 1,
        "season": 2024,
        "constructorId": constructor,
        "driverId": driver,
        "points": points,
        "position": position,
    } | fields


def make_driver(
    driver_id, given_name, family_name, nationality="swiss", birth_date=date(2000, 1, 1)
):
    name = {"givenName": given_name, "familyName": family_name}
    return {
        "driverId": driver_id,
        "name": name,
        "dateOfBirth": birth_date,
        "nationality": nationality,
    }


def make_bronze_df(spark, entity, batches):
    """Build a bronze DataFrame from source records keyed by batch ID."""
    rows = [
        record | make_lineage(batch_id, datetime.fromisoformat(batch_id))
        for batch_id, records in batches.items()
        for record in records
    ]
    return make_df(spark, to_ddl(entity.bronze.columns), rows)


def make_lineage(batch_id, ingested_at):
    return {
        "ingestion_timestamp": ingested_at,
        "source_file": f"{batch_id}/file",
        "batch_id": batch_id,
    }


def race_facts(spark, rows):
    """Build race facts from (season, round, constructor, driver, position, points) tuples."""
    key_ddl = "season int, round bigint, constructor_id string, driver_id string"
    return to_facts(
        make_df(spark, f"{key_ddl}, finish_position int, points double", rows), RACE
    )


def write_landing_batch(landing, batch_id, **records):
    """Write all six landing files for a batch. Omitted entities get a file with no records."""
    batch_dir = landing / batch_id
    batch_dir.mkdir(exist_ok=True)
    for entity in ENTITIES:
        entity_records = records.get(entity.name, [])
        with open(
            batch_dir / make_file_name(entity), "w", encoding="utf-8", newline=""
        ) as file:
            if entity.format is FileFormat.CSV:
                writer = csv.DictWriter(file, list(entity.source_columns))
                writer.writeheader()
                writer.writerows(entity_records)
            elif entity.format is FileFormat.JSON_LINES:
                file.writelines(
                    f"{json.dumps(record, default=str)}\n" for record in entity_records
                )
            else:
                json.dump(entity_records, file, default=str, indent=2)
    return batch_dir


def make_file_name(entity, part_number=1):
    return entity.files.replace("*", f"{part_number}.json")


def reopen_lake(lake):
    """Reopen the lake's storage under an unregistered catalog name to simulate a new session."""
    return Lake(lake.spark, replace(lake.config, name=f"test_{uuid4().hex}"))


def files(table):
    """Return the Parquet files of an upserted table across all of its directories."""
    return set(Path(table.versions.location).parent.rglob("*.parquet"))


def make_region_df(spark, **regions):
    return make_df(spark, "nationality string, region string", list(regions.items()))


def _to_row_counter(table):
    def normalize(value):
        return repr(round(value, 9) + 0.0 if isinstance(value, float) else value)

    return Counter(tuple(map(normalize, row.values())) for row in table.to_pylist())
