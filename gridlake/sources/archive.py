"""Read and restore archives, which store all of a lake's inputs as a folder of Parquet tables.

``raw_<entity>``         all ingested rows of the entity, as in bronze
``landing_records``      the raw text of the landing zone files, one row per record
``landing_listing``      the listing of the landing zone's root folder
``batch_control``        the batch ledger
``nationality_regions``  the curated nationality-to-region mapping

A lake can be bootstrapped from an archive, and every report can be computed directly from one.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    count_if,
    lag,
    lead,
    pmod,
    when,
    xxhash64,
)

from gridlake.functions.text import is_blank
from gridlake.operators.joins import lookup
from gridlake.schema import ENTITIES, LEDGER, REGIONS, Entity, FileFormat, to_ddl
from gridlake.scratch import scratch_path
from gridlake.sources import filesystem
from gridlake.sources.formats import is_entity_file
from gridlake.sources.landing import LandingZone, validate_batch_id

RECORDS_PER_PART_FILE = 20_000

_FILE_KEY = ("batch_id", "file_name")


class Archive:
    """Reads the tables of an archive with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def bronze(self, entity: Entity) -> DataFrame:
        return self._read(f"raw_{entity.name}", to_ddl(entity.bronze.columns))

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each raw table, keyed by entity name."""
        paths = {entity.name: self._path(f"raw_{entity.name}") for entity in ENTITIES}
        return {
            name: filesystem.get_disk_usage(self.spark, path).size
            for name, path in paths.items()
        }

    def landing_records(self, *entities: Entity) -> DataFrame:
        """Return the landing file records, optionally filtered to the given entities."""
        schema = "record_no bigint, batch_id string, file_name string, body string"
        records = self._read("landing_records", schema)
        return records.filter(_belongs_to_any(entities)) if entities else records

    def landing_folders(self) -> DataFrame:
        """Return the ``batch_id`` of every landing folder, ignoring top-level files."""
        listing = self._read("landing_listing", "name string, is_dir boolean")
        return listing.filter("is_dir").select(col("name").alias("batch_id"))

    def ledger(self) -> DataFrame:
        return self._read("batch_control", to_ddl(LEDGER.columns))

    def regions(self) -> DataFrame:
        return self._read("nationality_regions", to_ddl(REGIONS.columns))

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


def restore_folders(landing: LandingZone, folders: DataFrame) -> None:
    """Create the landing zone, with a folder for each distinct ``batch_id``."""
    filesystem.make_folder(landing.spark, landing.root)
    for (batch_id,) in folders.select("batch_id").distinct().collect():
        validate_batch_id(batch_id)
        filesystem.make_folder(landing.spark, f"{landing.root}/{batch_id}")


def restore_files(
    landing: LandingZone,
    records: DataFrame,
    records_per_piece: int = RECORDS_PER_PART_FILE,
) -> None:
    """Restore the original source files from archived landing records.

    Executors write each file as a folder of self-contained, gzipped CSV or JSON part files, so
    files of any size can be written and read in parallel. Parts are staged in scratch storage, and
    each completed folder is renamed into the landing zone; both must be on the same file system.
    """
    spark = landing.spark
    needs_framing = _has_format(FileFormat.CSV, FileFormat.JSON_ARRAY)
    # Plain lines need no shuffle: each task splits its own records into part files.
    part_expr = f"monotonically_increasing_id() div {records_per_piece:d} AS piece"
    plain_lines = records.filter(~needs_framing).selectExpr(
        *_FILE_KEY, part_expr, "body AS line"
    )
    lines = plain_lines.unionByName(
        _build_part_file_lines(records.filter(needs_framing), records_per_piece)
    )

    staging_path = scratch_path(spark, "landing")
    lines.write.partitionBy(*_FILE_KEY, "piece").text(staging_path, compression="gzip")

    filesystem.make_folder(spark, landing.root)
    for batch_id, batch_path in _list_partition_folders(spark, staging_path):
        validate_batch_id(batch_id)
        filesystem.make_folder(spark, f"{landing.root}/{batch_id}")
        for file_name, file_path in _list_partition_folders(spark, batch_path):
            if "/" in file_name:
                raise ValueError(f"{file_name!r} is not a file name")
            filesystem.move(spark, file_path, f"{landing.root}/{batch_id}/{file_name}")


def _build_part_file_lines(records: DataFrame, records_per_piece: int) -> DataFrame:
    """Hash-partition each file's records into evenly sized parts, each formatted as CSV or JSON."""
    part_counts = records.groupBy(*_FILE_KEY).agg(
        ceil(count("*") / records_per_piece).alias("pieces")
    )
    part_id = pmod(xxhash64("record_no"), col("pieces"))
    assigned_records = lookup(records, part_counts, _FILE_KEY).withColumn(
        "piece", part_id
    )
    return assigned_records.select(*_FILE_KEY, "piece", _format_line().alias("line"))


def _format_line() -> Column:
    """Format a record, adding a header, brackets or a comma based on its position in the part."""
    part_window = Window.partitionBy(*_FILE_KEY, "piece").orderBy("record_no")
    is_first = lag("record_no").over(part_window).isNull()
    is_last = lead("record_no").over(part_window).isNull()

    body = col("body")
    file_name = col("file_name")
    is_json_array = _has_format(FileFormat.JSON_ARRAY)
    is_element = is_json_array & ~is_blank(body)

    prefix = when(is_json_array, "[")
    for entity in ENTITIES:
        if entity.format is FileFormat.CSV:
            header = ",".join(entity.source_columns)
            prefix = prefix.when(is_entity_file(file_name, entity), f"{header}\n")

    return concat_ws(
        "",
        when(is_first, prefix),
        when(is_element & (count_if(is_element).over(part_window) > 1), ","),
        body,
        when(is_json_array & is_last, "]"),
    )


def _has_format(*formats: FileFormat) -> Column:
    return _belongs_to_any(entity for entity in ENTITIES if entity.format in formats)


def _belongs_to_any(entities: Iterable[Entity]) -> Column:
    return reduce(
        or_, (is_entity_file(col("file_name"), entity) for entity in entities)
    )


def _list_partition_folders(
    spark: SparkSession, parent: str
) -> Iterator[tuple[str, str]]:
    """Yield the partition value and path of each ``column=value`` folder in ``parent``."""
    for entry in filesystem.list_folder(spark, parent):
        if entry.is_dir:
            yield unquote(entry.name.partition("=")[2]), f"{parent}/{entry.name}"
