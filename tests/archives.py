"""Small synthetic archives with far more data quality issues than any real batch."""

import csv
import io
import json
from datetime import date, datetime, timedelta
from random import Random

import pyarrow.parquet as pq

from gridlake.schema import (
    ENTITIES,
    LEDGER,
    REGIONS,
    RESULTS,
    SESSION_ENTITIES,
    SPRINTS,
    FileFormat,
    to_ddl,
)
from tests.rows import make_arrow_table, make_file_name, make_lineage

_SCHEMAS = {
    f"raw_{entity.name}": to_ddl(entity.bronze.columns) for entity in ENTITIES
} | {
    "landing_records": "record_no bigint, batch_id string, file_name string, body string",
    "landing_listing": "name string, is_dir boolean, arrived_at timestamp_ntz",
    "batch_control": to_ddl(LEDGER.columns),
    "nationality_regions": to_ddl(REGIONS.columns),
}

# Low cardinality per field forces duplicate keys, ties and shared names.
_EDGE_CASE_TEXTS = [
    "harbour cup",
    "HARBOUR cup",
    "o'kel-VAR  éxa",
    "",
    " ",
    "север, 北",
    "x" * 5000,
]
_FIELD_VALUES = {
    "season": [2022, 2024, 2025, 2025],
    "round": [-1, 1, 2, 20_000, 2**40],
    "driverId": ["ada", "ADA", " ada", "", "bo", "cy", "dé", "eli", "\U0001f3ce", "ｚ"],
    "constructorId": ["arrow", "arrow", "Arrow", "", "bolt", "comet"],
    "circuitId": ["harbour", "Harbour", "hill", "lake", ""],
    "nationality": ["swiss", "SWISS", "outer lunar", "martian", " swiss", ""],
    "date": [date(2022, 3, 6), date(2025, 5, 31), date(2025, 6, 1), date(2026, 1, 1)],
    "dateOfBirth": [
        date(2000, 2, 29),
        date(2000, 2, 29),
        date(1990, 1, 1),
        date(2025, 6, 1),
    ],
    "grid": [0, 1, 2, 20],
    "position": [1, 1, 2, 3, 4, 0],
    "points": [25.0, 18.0, 0.5, 0.0, 0.0, -2.0] * 12 + [float("nan")],
    "status": ["Finished", "Engine", " engine ", "Gearbox", ""],
    "int": [1, 55],
    "double": [-33.5, 0.0, 151.25],
    "string": _EDGE_CASE_TEXTS,
}
_NAME_PARTS = ["ana", "ANA", "van  der-berg", "", None]

_LOAD_ORDER = ["2025-01-06", "2025-07-28", "2025-05-05", "2025-09-29"]
_MALFORMED_BATCH_ID = "2025-11-10"
_ENTITIES_BY_BATCH = {
    "2025-07-28": ENTITIES,
    "2025-09-08": ENTITIES,
    "2025-10-20": ENTITIES[1:],
    _MALFORMED_BATCH_ID: ENTITIES,
    "2025-12-22": [RESULTS],
}

# Synthetic records, deliberately malformed for the tests.
_MALFORMED_CSV_RECORDS = [
    "too,few",
    "1,2,3,4,5,6,7,8",
    "x,1.5,u,n,2025-02-30,c",
    "c,u,n,north,1,l,c",
]
_MALFORMED_CSV_RECORDS += ["d,u,n,12f,1e1,l,c"]
_MALFORMED_JSON_RECORDS = [
    '{"season": 2025, "driverId": "cut',
    '[{"driverId": "listed"}]',
    '{"driverId": "a"} {"driverId": "b"}',
    '{"driverId": "a"}, {"driverId": "b"}',
    '{"driverId": "a"}],"x":[1',
    '{"driverId": "b"}],"complete":true} junk',
    "null",
    '{"season": "2025", "dateOfBirth": "soon"}',
    '{"grid": 1.5, "name": "plain"}',
    '{"points": "12.5", "date": "2025-13-01"}',
    '{"laps": 3000000000, "dateOfBirth": 20000101}',
]


def write_empty_archive(folder):
    _write_tables(folder, {})


def write_edge_case_archive(folder, seed=1):
    rng = Random(seed)
    tables = {
        f"raw_{entity.name}": _generate_history(rng, entity) for entity in ENTITIES
    }
    noon = datetime(2025, 12, 31, 12)
    tables["landing_records"] = [
        (7 * n, *line) for n, line in enumerate(_generate_landing_lines(rng))
    ]
    tables["landing_listing"] = [
        (name, True, noon) for name in [*_ENTITIES_BY_BATCH, "2025-12-29"]
    ]
    tables["landing_listing"].append(("2025-01-01.zip", False, noon))
    tables["batch_control"] = [
        (batch_id, "completed", noon, noon) for batch_id in _LOAD_ORDER
    ] + [
        ("2025-07-28", "in_progress", noon, None),
        ("2025-10-20", "in_progress", noon, noon),
        ("2025-10-20", "in_progress", None, None),
        ("2025-10-20", None, noon, noon),
        ("2025-11-10", "Completed", noon, noon),
        ("2026-02-02", None, None, None),
    ]
    tables["nationality_regions"] = [("Swiss", "Peaks"), ("Outer Lunar", "Moons")]
    _write_tables(folder, tables)


def _write_tables(folder, tables):
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )


def _generate_history(rng, entity):
    rows = [
        record
        | make_lineage(batch_id, datetime(2025, 6, 1) + timedelta(days=20 * load_index))
        for load_index, batch_id in enumerate(_LOAD_ORDER)
        for record in _generate_records(rng, entity)
    ]
    rng.shuffle(rows)
    return rows


def _generate_records(rng, entity):
    def generate_value(field):
        if rng.random() < 0.1:
            return None
        if field.type.startswith("struct"):
            return {
                part: rng.choice(_NAME_PARTS) for part in ("givenName", "familyName")
            }
        return rng.choice(_FIELD_VALUES.get(field.source) or _FIELD_VALUES[field.type])

    count = 150 if entity in SESSION_ENTITIES else 4 * len(entity.key) ** 2
    records = [
        {field.source: generate_value(field) for field in entity.fields}
        for _ in range(count)
    ]
    return records + records[:2]


def _generate_landing_lines(rng):
    for batch_id, entities in _ENTITIES_BY_BATCH.items():
        yield batch_id, "old_results_1.json", '{"season": "stray"}'
        for entity in entities:
            bodies = [
                _serialize_record(record, entity)
                for record in _generate_records(rng, entity)
            ]
            if batch_id == _MALFORMED_BATCH_ID:
                bodies += (
                    _MALFORMED_CSV_RECORDS
                    if entity.format is FileFormat.CSV
                    else _MALFORMED_JSON_RECORDS
                )
            if (batch_id, entity) == ("2025-07-28", SPRINTS):
                bodies = []
            for body in ["", *bodies, " \t"]:
                yield batch_id, make_file_name(entity, rng.choice([1, 2])), body


def _serialize_record(record, entity):
    # Drop NaN (the only value not equal to itself), which JSON cannot represent.
    fields = {name: value for name, value in record.items() if value == value}
    if entity.format is FileFormat.CSV:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields.values())
        return buffer.getvalue()
    if fields["url"] == "":
        fields = {"Url": {"nested": [1]}} | {
            k: v for k, v in fields.items() if k != "url"
        }
    if entity is RESULTS and record["grid"]:
        fields["fastestLap"] = {"lap": record["laps"], "rank": record["grid"]}
    indent = 2 if entity.format is FileFormat.JSON_ARRAY else None
    return json.dumps(fields, default=str, indent=indent)
