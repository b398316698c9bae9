"""Parquet tables in the session's catalog, written with ``INSERT`` and ``INSERT OVERWRITE``.

With dynamic partition overwrite, Spark replaces a partition's files only after the whole job has
succeeded. A table can therefore be rewritten from itself, and a failed job leaves it unchanged.
"""

from collections.abc import Collection, Mapping
from threading import RLock
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit

from gridlake.config import LakeConfig
from gridlake.schema import TableSpec, to_ddl
from gridlake.sources import filesystem

# Maps each partition column to its value.
Partition = Mapping[str, object]

# Dynamic overwrite requires partitions, so unpartitioned tables get this constant partition column.
_WHOLE_TABLE = "whole_table"

# The name of the data file that contains a row. Every write generates new file names.
STORED_FILE_COLUMN = "stored_file"
_STORED_FILE_SQL = f"_metadata.file_name AS {STORED_FILE_COLUMN}"


def create_database(spark: SparkSession, config: LakeConfig, layer: str) -> None:
    """Create a layer's database if missing. Raise ``ValueError`` if it belongs to another lake."""
    name = config.database(layer)
    location = filesystem.qualify_path(spark, config.folder(layer))
    if not spark.catalog.databaseExists(name):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_to_sql_literal(location)}"
        )
    elif location not in (
        existing_location := spark.catalog.getDatabase(name).locationUri,
        unquote(existing_location),
    ):
        raise ValueError(
            f"{name} is at {existing_location}; give the lake at {config.root} another name"
        )


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    null_exprs = (
        f"cast(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def format_column_list(names: Collection[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)


class Table:
    """A Parquet table in a lake. It is created on first write and reads as empty until then.

    On first use, a stored table is registered if it is missing from the catalog, as in a new
    session's in-memory catalog. Missing columns are also added and read as null from older files.
    With ``buckets``, the files are bucketed by the spec's bucket key and sorted by its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: LakeConfig,
        spec: TableSpec,
        location: str | None = None,
        buckets: int = 0,
    ):
        self.spark = spark
        self.config = config
        self.spec = spec
        self.name = config.table_name(spec.layer, spec.name)
        self.location = location or config.table_folder(spec.layer, spec.name)
        self.buckets = buckets
        self._partition_columns = spec.partition_by or (_WHOLE_TABLE,)
        self._data_columns = [
            name for name in spec.columns if name not in spec.partition_by
        ]
        self._is_registered = False
        self._lock = RLock()

    def exists(self) -> bool:
        with self._lock:
            if not self._is_registered and filesystem.exists(self.spark, self.location):
                self._register()
                self.spark.catalog.recoverPartitions(self.name)
                self._is_registered = True
            return self._is_registered

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        with self._lock:
            if not self.exists():
                filesystem.make_folder(self.spark, self.location)
                self._register()
                self._is_registered = True

    def read(self) -> DataFrame:
        """Read the table. Call again after a write: older DataFrames may reference stale files."""
        if not self.exists():
            return create_empty_df(self.spark, self.spec.columns)
        self.spark.catalog.refreshTable(self.name)
        # Spark only looks up a table's size for broadcast decisions when it prunes partitions.
        where_clause = "" if self.spec.partition_by else f"WHERE {_WHOLE_TABLE} = 0"
        return self.spark.sql(
            f"SELECT {format_column_list(self.spec.columns)} FROM {self.name} {where_clause}"
        )

    def read_stream(self, **options: str) -> DataFrame:
        """Stream rows from the table's existing and future files, adding ``stored_file``.

        Files that are replaced before the stream reads them are skipped.
        """
        self.create()
        reader = self.spark.readStream.schema(to_ddl(self.spec.columns)).options(
            **options
        )
        df = reader.option("ignoreMissingFiles", "true").parquet(self.location)
        return df.selectExpr("*", _STORED_FILE_SQL)

    def files(self) -> DataFrame:
        """Return each non-empty ``stored_file`` and its partition, without reading data columns."""
        self.create()
        self.spark.catalog.refreshTable(self.name)
        partition_columns = format_column_list(self._partition_columns)
        return self.spark.sql(
            f"SELECT DISTINCT {partition_columns}, {_STORED_FILE_SQL} FROM {self.name}"
        )

    def size(self) -> int:
        """Return the size of all partitions in bytes, excluding files staged by running writes."""
        partitions = filesystem.list_matching_names(self.spark, self.location, "*=*")
        return sum(
            filesystem.get_disk_usage(self.spark, f"{self.location}/{p}").size
            for p in partitions
        )

    def partitions_without(self, df: DataFrame) -> list[Partition]:
        """Return non-empty partitions absent from ``df``. Only partition values are collected."""
        if not self.exists():
            return []
        existing_df, incoming_df = (
            side.select(*self.spec.partition_by) for side in (self.read(), df)
        )
        obsolete_df = existing_df.distinct().subtract(incoming_df.distinct())
        return [partition.asDict() for partition in obsolete_df.collect()]

    def append(self, df: DataFrame) -> None:
        self._insert(df, overwrite=False)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` and leave all others untouched."""
        self._insert(df, overwrite=True)

    def replace(self, partition: Partition, df: DataFrame) -> int:
        """Overwrite one partition with ``df``, which may be empty, and return the row count."""
        observation = Observation()
        observed_df = df.observe(observation, expr("count(*) AS row_count"))
        # Spark sorts by partition columns unless they are constant, and observe() hides constants.
        partition_literals = {name: lit(value) for name, value in partition.items()}
        self.replace_partitions(observed_df.withColumns(partition_literals))
        row_count = observation.get["row_count"]
        if not row_count:
            self.clear_partition(partition)
        return row_count

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which may be derived from this table."""
        if not self.spec.partition_by:
            self.replace({_WHOLE_TABLE: 0}, df)
            return
        obsolete_partitions = self.partitions_without(df)
        self.replace_partitions(df)
        for partition in obsolete_partitions:
            self.clear_partition(partition)

    def clear(self) -> None:
        """Remove all rows, keeping the table and its schema."""
        self.overwrite(create_empty_df(self.spark, self.spec.columns))

    def clear_partition(self, partition: Partition) -> None:
        partition_spec = ", ".join(
            f"`{name}` = {_to_sql_literal(value)}" for name, value in partition.items()
        )
        target = f"{self.name} PARTITION ({partition_spec})"
        empty_query = f"SELECT {', '.join('NULL' for _ in self._data_columns)} LIMIT 0"
        # Unlike dynamic overwrites, static ones share a staging folder and must run serially.
        with self._lock:
            if (
                self.exists()
                and not self.spark.sql(f"SHOW PARTITIONS {target}").isEmpty()
            ):
                self.spark.sql(f"INSERT OVERWRITE {target} {empty_query}")

    def unregister(self) -> None:
        """Drop the table from the catalog without deleting its files."""
        with self._lock:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            self._is_registered = False

    def _register(self) -> None:
        columns = dict(self.spec.columns) | (
            {} if self.spec.partition_by else {_WHOLE_TABLE: "int"}
        )
        key = format_column_list(self.spec.key)
        bucket_key = format_column_list(self.spec.bucket_key)
        bucket_clause = (
            f"CLUSTERED BY ({bucket_key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS"
        )
        create_database(self.spark, self.config, self.spec.layer)
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(columns)})
            USING parquet
            OPTIONS (partitionOverwriteMode 'dynamic', compression 'zstd')
            PARTITIONED BY ({format_column_list(self._partition_columns)})
            {bucket_clause if self.buckets else ""}
            LOCATION {_to_sql_literal(filesystem.qualify_path(self.spark, self.location))}
            """)
        existing_columns = [
            c
            for c in self.spark.table(self.name).columns
            if c not in self._partition_columns
        ]
        new_columns = {
            name: columns[name]
            for name in self._data_columns
            if name not in existing_columns
        }
        if new_columns:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl(new_columns)})"
            )
        self._data_columns = [*existing_columns, *new_columns]

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        self.create()
        partition_exprs = [f"`{name}`" for name in self.spec.partition_by] or [
            f"0 AS {_WHOLE_TABLE}"
        ]
        aligned_df = df.selectExpr(
            *(f"`{name}`" for name in self._data_columns), *partition_exprs
        )
        aligned_df.write.insertInto(self.name, overwrite)


def _to_sql_literal(value: object) -> str:
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
