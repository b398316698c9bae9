"""Schema definitions for the six source entities and every table in the lake."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from enum import Enum
from functools import cached_property

from pyspark.sql import Column

from gridlake.config import BRONZE, CONTROL, GOLD, MB, SILVER
from gridlake.functions.text import full_name, title_case

LINEAGE_COLUMNS = {
    "ingestion_timestamp": "timestamp_ntz",
    "source_file": "string",
    "batch_id": "string",
}
AUDIT_COLUMNS = {
    "created_timestamp": "timestamp_ntz",
    "updated_timestamp": "timestamp_ntz",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a schema string for Spark readers and DDL statements."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def to_snake_case(name: str) -> str:
    """Convert a source field name such as ``fastestLap`` to snake_case for silver and gold."""
    return re.sub(r"\W+|(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The definition of a stored table.

    Attributes:
        key: Primary key columns. If set, the table supports upserts and requires the audit columns.
        partition_by: Partition columns, for a table without a key.
        grows_with: Bronze tables used to estimate this table's size.
        bucket_by: Key prefix to bucket by instead of the full key. Only a few rows may share the
            same prefix value.
        bucket_bytes: Estimated bytes per bucket, overriding the default.
        follows: Upstream tables that feed this one without a shuffle, provided the bucketing matches.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    grows_with: tuple["TableSpec", ...] = ()
    bucket_by: tuple[str, ...] = ()
    bucket_bytes: int | None = None
    follows: tuple["TableSpec", ...] = ()

    @property
    def bucket_key(self) -> tuple[str, ...]:
        is_key_prefix = (
            self.bucket_by and self.key[: len(self.bucket_by)] == self.bucket_by
        )
        return self.bucket_by if is_key_prefix else self.key

    def types_of(self, *names: str) -> dict[str, str]:
        """Return the types of the named columns, for use in a derived table's schema."""
        return {name: self.columns[name] for name in names}


class FileFormat(Enum):
    CSV = "a header line, then one record per line"
    JSON_LINES = "one object per line"
    JSON_ARRAY = "one array of objects that may span lines"


@dataclass(frozen=True)
class Field:
    """A source field with its silver name and cleaning function. Dropped if ``silver`` is unset."""

    source: str
    type: str
    silver: str | None = None
    clean: Callable[[Column], Column] | None = None


@dataclass(frozen=True, eq=False)
class Entity:
    """A source record type and the rules for reading and cleaning it.

    Attributes:
        files: File name within a batch folder; a trailing ``*`` matches multiple files.
        key: Silver columns that identify a row.
        also_required: Required non-key silver columns. Rows missing any of them are rejected.
        strict: Whether a malformed record fails the load. If false, invalid values become null.
    """

    name: str
    files: str
    format: FileFormat
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    also_required: tuple[str, ...] = ()
    strict: bool = True

    @cached_property
    def source_columns(self) -> dict[str, str]:
        return {field.source: field.type for field in self.fields}

    @cached_property
    def values(self) -> tuple[str, ...]:
        """The non-key silver columns, in source order."""
        return tuple(
            f.silver for f in self.fields if f.silver and f.silver not in self.key
        )

    @cached_property
    def bronze(self) -> TableSpec:
        columns = self.source_columns | LINEAGE_COLUMNS
        return TableSpec(BRONZE, self.name, columns, partition_by=("batch_id",))

    @cached_property
    def silver(self) -> TableSpec:
        types = {
            field.silver: "string" if field.clean else field.type
            for field in self.fields
        }
        columns = (
            {name: types[name] for name in self.key + self.values}
            | LINEAGE_COLUMNS
            | AUDIT_COLUMNS
        )
        spec = TableSpec(
            SILVER, self.name, columns, self.key, grows_with=(self.bronze,)
        )
        is_session = self.name in (session.name for session in SESSION_ENTITIES)
        return _with_session_bucketing(spec) if is_session else spec

    def with_fields(self, field_types: Mapping[str, str]) -> "Entity":
        """Return the entity with any new fields from ``field_types`` appended to its schema."""
        new_names = [name for name in field_types if name not in self.source_columns]
        new_fields = tuple(
            Field(name, field_types[name], to_snake_case(name)) for name in new_names
        )
        return replace(self, fields=self.fields + new_fields) if new_fields else self


RACE_KEY = ("season", "round")
RESULT_KEY = (*RACE_KEY, "constructor_id", "driver_id")
FACT_KEY = (*RESULT_KEY, "session_type")

CIRCUITS = Entity(
    name="circuits",
    files="circuits.csv",
    format=FileFormat.CSV,
    fields=(
        Field("circuitId", "string", "circuit_id"),
        Field("url", "string"),
        Field("circuitName", "string", "circuit_name", title_case),
        Field("lat", "double", "latitude"),
        Field("long", "double", "longitude"),
        Field("locality", "string", "locality", title_case),
        Field("country", "string", "country"),
    ),
    key=("circuit_id",),
    strict=False,
)

RACES = Entity(
    name="races",
    files="races.csv",
    format=FileFormat.CSV,
    fields=(
        Field("season", "int", "season"),
        Field("round", "bigint", "round"),
        Field("url", "string"),
        Field("raceName", "string", "race_name", title_case),
        Field("date", "date", "race_date"),
        Field("circuitId", "string", "circuit_id"),
    ),
    key=RACE_KEY,
    also_required=("circuit_id",),
)

CONSTRUCTORS = Entity(
    name="constructors",
    files="constructors.json",
    format=FileFormat.JSON_LINES,
    fields=(
        Field("constructorId", "string", "constructor_id"),
        Field("name", "string", "constructor_name"),
        Field("nationality", "string", "nationality", title_case),
        Field("url", "string"),
    ),
    key=("constructor_id",),
)

DRIVERS = Entity(
    name="drivers",
    files="drivers.json",
    format=FileFormat.JSON_LINES,
    fields=(
        Field("driverId", "string", "driver_id"),
        Field(
            "name",
            "struct<givenName:string,familyName:string>",
            "driver_name",
            full_name,
        ),
        Field("dateOfBirth", "date", "date_of_birth"),
        Field("nationality", "string", "nationality", title_case),
        Field("url", "string"),
    ),
    key=("driver_id",),
)

_SESSION_FIELDS = (
    Field("date", "date", "race_date"),
    Field("raceName", "string", "race_name", title_case),
    Field("round", "bigint", "round"),
    Field("season", "int", "season"),
    Field("url", "string"),
    Field("constructorId", "string", "constructor_id"),
    Field("driverId", "string", "driver_id"),
    Field("grid", "int", "grid_position"),
    Field("laps", "int", "completed_laps"),
    Field("number", "int", "car_number"),
    Field("points", "double", "points"),
    Field("position", "int", "finish_position"),
    Field("positionText", "string", "finish_position_text"),
    Field("status", "string", "status"),
)

RESULTS = Entity(
    "results", "results_*", FileFormat.JSON_LINES, _SESSION_FIELDS, RESULT_KEY
)
SPRINTS = Entity(
    "sprints", "sprints_*", FileFormat.JSON_ARRAY, _SESSION_FIELDS, RESULT_KEY
)

ENTITIES = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, SPRINTS)

RACE, SPRINT = "RACE", "SPRINT"
SESSION_ENTITIES = (RESULTS, SPRINTS)

# Car-level columns of a session result, excluding race-level attributes.
OUTCOME_COLUMNS = tuple(
    name for name in RESULTS.values if name not in ("race_date", "race_name")
)


def _with_session_bucketing(spec: TableSpec) -> TableSpec:
    """Apply the bucketing shared by results, sprints and facts to avoid shuffles between them.

    A session row takes about 10 bytes in bronze and about 300 bytes of task memory to sort.
    """
    sources = tuple(session.bronze for session in SESSION_ENTITIES)
    return replace(spec, grows_with=sources, bucket_by=RESULT_KEY, bucket_bytes=6 * MB)


def _dimension_with_region(entity: Entity) -> TableSpec:
    columns = entity.silver.types_of(*entity.key, *entity.values) | {
        "nationality_region": "string"
    }
    return replace(
        entity.silver,
        layer=GOLD,
        name=f"dim_{entity.name}",
        columns=columns | AUDIT_COLUMNS,
    )


REGIONS = TableSpec(
    GOLD, "ref_nationality_region", {"nationality": "string", "region": "string"}
)
DIM_CONSTRUCTORS = _dimension_with_region(CONSTRUCTORS)
DIM_DRIVERS = _dimension_with_region(DRIVERS)

DIM_RACES = TableSpec(
    GOLD,
    "dim_races",
    RACES.silver.types_of(*RACE_KEY, "race_name", "race_date")
    | CIRCUITS.silver.types_of("circuit_name", "locality", "country")
    | AUDIT_COLUMNS,
    key=RACE_KEY,
    grows_with=(RACES.bronze,),
)

FACTS = _with_session_bucketing(
    TableSpec(
        GOLD,
        "fact_session_results",
        RESULTS.silver.types_of(*RESULT_KEY)
        | {"session_type": "string"}
        | RESULTS.silver.types_of(*OUTCOME_COLUMNS)
        | {"is_win": "boolean", "is_podium": "boolean", "has_points": "boolean"}
        | AUDIT_COLUMNS,
        key=FACT_KEY,
        follows=tuple(session.silver for session in SESSION_ENTITIES),
    )
)

LEDGER = TableSpec(
    CONTROL, "batch_control", {"batch_id": "string", "status": "string"} | AUDIT_COLUMNS
)

CORE_TABLES = (
    *(entity.bronze for entity in ENTITIES),
    *(entity.silver for entity in ENTITIES),
    REGIONS,
    DIM_RACES,
    DIM_CONSTRUCTORS,
    DIM_DRIVERS,
    FACTS,
    LEDGER,
)
