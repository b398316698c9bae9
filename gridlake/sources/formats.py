"""Parses source files with an entity's declared schema and flags malformed records.

A record is malformed if it is not exactly one JSON object (CSV: has the wrong number of cells), or
if a declared number, date or struct holds a value of another type. Batch loads, streams and audits
all validate with the expressions here, so their results are consistent.

JSON lines are read as text and parsed with ``from_json``, because Spark's file reader would accept
a line that contains an array or trailing text.
"""

import re
from collections.abc import Callable
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    expr,
    from_csv,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    size,
    when,
    zeroifnull,
)

from gridlake.functions.text import is_blank
from gridlake.schema import ENTITIES, Entity, FileFormat, to_ddl

MALFORMED_COLUMN = "is_malformed"

# The two exception types that a failed Spark job can raise in Python.
READ_ERRORS = (PySparkException, Py4JJavaError)

_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_COMMON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": "false",
}
_CSV_OPTIONS = _COMMON_OPTIONS | {"escape": '"'}
_JSON_OPTIONS = _COMMON_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Stricter than Spark, which also accepts Java literals such as 12f and 0x1p3.
_NUMBER_PATTERN = (
    r"^\s*(?:[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|[+-]?Inf(?:inity)?|NaN)\s*$"
)

# Randomized so that it cannot collide with a field in the source data.
_SENTINEL_FIELD = f"seal_{uuid4().hex}"


def is_entity_file(file_name: Column, entity: Entity) -> Column:
    """Return whether a file in a batch folder belongs to the entity."""
    if entity.files.endswith("*"):
        return file_name.startswith(entity.files.removesuffix("*"))
    return file_name == entity.files


def get_entity_name(file_name: Column) -> Column:
    """Return the name of the entity that a file belongs to, or null if none matches."""
    return coalesce(*(when(is_entity_file(file_name, e), e.name) for e in ENTITIES))


def parse_json_fields(body: Column) -> Column:
    """Parse a record's top-level fields into a map; null if it is not exactly one JSON object."""
    return _parse_single_json_object(body, "map<string,string>", lambda item: item)


def is_malformed(body: Column, entity: Entity) -> Column:
    """Return whether the raw text of a single record is malformed."""
    if entity.format is FileFormat.CSV:
        parsed = array(from_csv(body, _csv_schema(entity), _CSV_OPTIONS))
        return exists(parsed, lambda row: _has_invalid_cells(row.getField, entity))
    return _parse_json_record(body, entity).isNull()


def read_records(reader, pattern: str, entity: Entity) -> DataFrame:
    """Read files matching ``pattern`` with a batch or stream reader (JSON arrays are batch only).

    Returns the source fields, ``file_path`` and ``is_malformed``; for JSON lines also ``body``, the
    raw text of a malformed record. A malformed CSV record keeps the cells that could be parsed. A
    malformed record in a JSON array fails the read; see ``get_malformed_file_url``.
    """
    reader = reader.option("recursiveFileLookup", "true")
    path = col("_metadata.file_path")
    if entity.format is FileFormat.CSV:
        csv_df = reader.options(header="true", **_CSV_OPTIONS).csv(
            pattern, _csv_schema(entity)
        )
        malformed = _has_invalid_cells(col, entity).alias(MALFORMED_COLUMN)
        double_columns = {
            name: _parse_double(col(name)) for name in _get_double_columns(entity)
        }
        return csv_df.select(*entity.source_columns, path, malformed).withColumns(
            double_columns
        )

    if entity.format is FileFormat.JSON_ARRAY:
        strict_options = _JSON_OPTIONS | {"mode": "FAILFAST", "multiLine": "true"}
        json_df = reader.options(**strict_options).json(
            pattern, to_ddl(entity.source_columns)
        )
        malformed_df = _find_files_with_trailing_content(reader, pattern).withColumn(
            MALFORMED_COLUMN, lit(True)
        )
        valid_df = json_df.select("*", path, lit(False).alias(MALFORMED_COLUMN))
        return valid_df.unionByName(malformed_df, allowMissingColumns=True)

    text = col("value")
    malformed = col("record").isNull()
    body = when(malformed, text).alias("body")
    return (
        reader.text(pattern)
        .filter(~is_blank(text))
        # explode() prevents Spark from re-parsing the line for every reference to the record.
        .select(
            explode(array(_parse_json_record(text, entity))).alias("record"), path, text
        )
        .select("record.*", "file_path", malformed.alias(MALFORMED_COLUMN), body)
    )


def get_malformed_file_url(error: Exception) -> str | None:
    """Return the file URL from a malformed-record error, or None for any other error."""
    match = re.search(r"while reading file (\S+)\.\s", message := str(error))
    return match[1] if match and "MALFORMED_RECORD_IN_PARSING" in message else None


def _get_double_columns(entity: Entity) -> list[str]:
    return [
        name
        for name, data_type in entity.source_columns.items()
        if data_type == "double"
    ]


def _csv_schema(entity: Entity) -> str:
    return to_ddl(
        entity.source_columns
        | dict.fromkeys(
            [*_get_double_columns(entity), _CORRUPT_RECORD_COLUMN], "string"
        )
    )


def _parse_double(cell: Column) -> Column:
    return when(cell.rlike(_NUMBER_PATTERN), cell.cast("double"))


def _has_invalid_cells(get_cell: Callable[[str], Column], entity: Entity) -> Column:
    invalid_numbers = (
        when(~get_cell(name).rlike(_NUMBER_PATTERN), get_cell(name))
        for name in _get_double_columns(entity)
    )
    return coalesce(get_cell(_CORRUPT_RECORD_COLUMN), *invalid_numbers).isNotNull()


def _parse_json_record(text: Column, entity: Entity) -> Column:
    item_type = f"struct<{to_ddl(entity.source_columns | {_SENTINEL_FIELD: 'string'})}>"
    return _parse_single_json_object(
        text, item_type, lambda item: item.dropFields(_SENTINEL_FIELD)
    )


def _parse_single_json_object(
    text: Column, item_type: str, transform: Callable[[Column], Column]
) -> Column:
    """Parse exactly one JSON object of ``item_type`` and apply ``transform``; null if invalid.

    The parser stops at the end of the first value and reports errors only for objects, so the text
    is wrapped in an array inside an object and followed by a sentinel. The sentinel is the second
    of two elements only if the text is a single balanced value that does not close the wrapper.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['),
        text,
        lit(f',{{"{_SENTINEL_FIELD}":"intact"}}]}}'),
    )
    parsed = from_json(
        wrapped,
        f"{_SENTINEL_FIELD} array<{item_type}>, {_CORRUPT_RECORD_COLUMN} string",
        _JSON_OPTIONS,
    )

    def unwrap(wrapper: Column) -> Column:
        items = wrapper[_SENTINEL_FIELD]
        has_sentinel = (size(items) == 2) & get(items, 1)[_SENTINEL_FIELD].isNotNull()
        return when(
            has_sentinel & wrapper[_CORRUPT_RECORD_COLUMN].isNull(),
            transform(get(items, 0)),
        )

    # Bind the result to a lambda variable so that Spark does not re-parse it for every reference.
    return F.transform(array(parsed), unwrap)[0]


def _find_files_with_trailing_content(reader, pattern: str) -> DataFrame:
    """Return the ``file_path`` of JSON files with content after the first top-level value.

    Spark's JSON reader ignores such content. Files are split into chunks at each opening brace, and
    each chunk is reduced to its bracket structure twice: once assuming that it starts outside a
    string literal and once assuming that it starts inside one.
    """

    def extract_structure(text: Column) -> Column:
        return regexp_replace(text, r'(?:"[^"]*+"?|[^"\[\]}]++)++', "x")

    def get_depth_change(text: Column) -> Column:
        return regexp_count(text, lit(r"[\[{]")) - regexp_count(text, lit(r"[\]}]"))

    text = regexp_replace("value", r"\\.|\s+", "")
    chunks_df = (
        reader.schema("value string")
        .text(pattern, lineSep="{")
        .select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("serial"),
            regexp_count(text, lit('"')).alias("quotes"),
            array(
                extract_structure(text), extract_structure(concat(lit('"'), text))
            ).alias("outlines"),
        )
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start", "serial")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    in_string = F.sum("quotes").over(preceding_window) % 2
    chunk_structure = concat_ws(
        "", when(in_string == 0, "{"), col("outlines")[zeroifnull(in_string)]
    )
    depth_df = chunks_df.withColumn("outline", chunk_structure).withColumn(
        "depth",
        zeroifnull(F.sum(get_depth_change(col("outline"))).over(preceding_window)),
    )
    top_level_count_sql = """
        aggregate(
            regexp_extract_all(outline, '.', 0),
            struct(depth, 0L AS seen),
            (s, c) -> struct(
                s.depth + int(c IN ('[', '{')) - int(c IN (']', '}')) AS depth,
                s.seen + int(s.depth <= 0) AS seen)
        ).seen
    """
    counts_df = depth_df.groupBy("file_path").agg(
        expr(f"sum({top_level_count_sql}) AS found")
    )
    return counts_df.filter("found > 1").drop("found")
