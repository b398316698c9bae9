"""The landing zone: one folder of source files per batch. Loads never modify it."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    explode,
    lit,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
)

from gridlake.schema import Entity
from gridlake.sources import filesystem, formats


def validate_batch_id(batch_id: str) -> None:
    """Raise ``ValueError`` if the batch id is empty or is not a valid folder name."""
    if not batch_id or not batch_id.strip():
        raise ValueError("the batch id is empty")
    if "/" in batch_id or batch_id in (".", ".."):
        raise ValueError(f"the batch id {batch_id!r} is not a folder name")


class LandingZone:
    """Lists and reads source files. A source file may also be a folder of part files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)

    def batch_ids(self) -> list[str]:
        """Return the names of all batch folders, including empty ones, in ascending order."""
        entries = filesystem.list_folder(self.spark, self.root)
        return [entry.name for entry in entries if entry.is_dir]

    def folders(self) -> DataFrame:
        """Return the batch folder names as a DataFrame with a ``batch_id`` column."""
        names = lit(self.batch_ids()).cast("array<string>")
        return self.spark.range(1, numPartitions=1).select(
            explode(names).alias("batch_id")
        )

    def has_files(self, entity: Entity, batch_id: str) -> bool:
        return bool(
            filesystem.list_matching_names(
                self.spark, self._folder(batch_id), entity.files
            )
        )

    def read(self, entity: Entity, batch_id: str) -> DataFrame:
        """Read one batch with ``formats.read_records``, adding ``source_file`` and ``batch_id``."""
        pattern = f"{filesystem.escape_glob(self._folder(batch_id))}/{entity.files}"
        df = formats.read_records(self.spark.read, pattern, entity)
        return self._with_source_file(df).withColumn("batch_id", lit(batch_id))

    def read_stream(self, entity: Entity, **options: str) -> DataFrame:
        """Stream the entity's records from all existing and future batches."""
        pattern = f"{filesystem.escape_glob(self.root)}/*/{entity.files}"
        df = formats.read_records(
            self.spark.readStream.options(**options), pattern, entity
        )
        batch_folder = substring_index("source_file", "/", 1)
        return self._with_source_file(df).withColumn("batch_id", batch_folder)

    def malformed_file(self, error: Exception) -> str | None:
        """Return the source file from a malformed-record error, or None for any other error."""
        url = formats.get_malformed_file_url(error)
        return url and unquote(re.match(self._source_file_pattern(), url)[1])

    def _source_file_pattern(self) -> str:
        root_depth = filesystem.depth(self.spark, self.root)
        return rf"^[^:]+:(?://[^/]*)?(?:/[^/]+){{{root_depth}}}/([^/]+/[^/]+)"

    def _folder(self, batch_id: str) -> str:
        validate_batch_id(batch_id)
        return f"{self.root}/{batch_id}"

    def _with_source_file(self, df: DataFrame) -> DataFrame:
        """Shorten each file URL to ``batch id/file name``, which stays valid if the root moves."""
        encoded_path = regexp_extract("file_path", self._source_file_pattern(), 1)
        source_file = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
        return df.withColumn("source_file", source_file).drop("file_path")
