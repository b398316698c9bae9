"""Append-only, merge-on-read tables with one current row per key.

Corrections are spread over all seasons, so with any partitioning a batch would have to rewrite
nearly the whole table. Instead, rows are stored in an insert-only versions table. An updated or
deleted row is appended with a higher ``revision``, and a view with the table's name hides the
superseded versions. Compaction runs separately and writes the current rows to a new folder.

The versions are bucketed by key, so neither the view nor an upsert shuffles stored rows. Keys are
unique, so the buckets are not skewed however many rows one season, team or driver has. Rows that
come from a table with the same bucketing are not shuffled either.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from math import ceil
from threading import RLock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from gridlake.config import MB, LakeConfig
from gridlake.operators.dedupe import PartitionLayout
from gridlake.operators.joins import key_join_condition_sql
from gridlake.schema import TableSpec
from gridlake.scratch import scratch_path
from gridlake.sources import filesystem
from gridlake.sources.tables import Table, format_column_list, create_empty_df

REVISION, IS_DELETED = "revision", "is_deleted"
_VERSION_COLUMNS = {REVISION: "int", IS_DELETED: "boolean"}

# Versions are partitioned by origin: compaction, insert of a new key or change to an existing key.
_ORIGIN_COLUMN = "origin"
_COMPACTED = "compacted"
_ADDED = "added"
_REVISED = "revised"
# Rows with a batch id are also partitioned by the greater of their own and the previous version's.
HIGHEST_BATCH = "highest_batch"

# Target bucket size. One task processes a bucket, which takes about 20x its stored size in memory.
BUCKET_BYTES = 32 * MB
# To keep all cores busy, buckets may be as small as this.
SMALL_BUCKET_BYTES = MB // 4
# A table needs rebucketing when its target bucket count is this many times the current one.
MAX_GROWTH_FACTOR = 4
# Maximum batch rows per bucket, which a task holds in memory. Larger batches trigger rebucketing.
MAX_BATCH_ROWS = 1_000_000
# Up to this many bytes of revised rows per bucket, reads use a hash anti join instead of a sort.
MAX_HASHED_BYTES = 8 * MB

# The folder name encodes the bucket count, so its files are never read with the wrong one.
# It also encodes the number of bucket columns when they are only a prefix of the key.
_FOLDER_PATTERN = re.compile(r"(\d+)_in_(\d+)_buckets(?:_by_(\d+))?")


def compute_bucket_count(
    size_bytes: int, cores: int, max_buckets: int, bucket_bytes: int | None = None
) -> int:
    """Return the number of buckets for a table with an expected size of ``size_bytes``."""
    target_buckets = cores * ceil(size_bytes / (bucket_bytes or BUCKET_BYTES) / cores)
    max_buckets_for_size = ceil(size_bytes / SMALL_BUCKET_BYTES)
    return max(1, min(target_buckets, max_buckets_for_size, max_buckets))


class KeyedTable:
    """A silver or gold table. It is created on first write and reads as empty until then.

    ``expected_bytes`` estimates its size, which determines the bucket count. The estimate changes
    with every load, so a table derived from ``sources`` inherits their bucket count instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: LakeConfig,
        spec: TableSpec,
        expected_bytes: Callable[[], int],
        sources: Sequence["KeyedTable"] = (),
    ):
        self.spark = spark
        self.config = config
        self.spec = spec
        self.name = config.table_name(spec.layer, spec.name)
        self.has_batches = "batch_id" in spec.columns
        self._folder = config.table_folder(spec.layer, spec.name)
        self._expected_bytes = expected_bytes
        self._sources = sources
        self._versions: Table | None = None
        self._lock = RLock()

    @property
    def versions(self) -> Table:
        self.create()
        return self._versions

    def exists(self) -> bool:
        with self._lock:
            if self._versions is None and (generations := self._generations()):
                self._open(*generations[-1])
            return self._versions is not None

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        with self._lock:
            if not self.exists():
                self._open(0, self.wanted_layout())

    def read(self, batch_id: str | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by ``batch_id``.

        The filter prunes the files of lower batch ids. Call again after a write, because earlier
        DataFrames may reference replaced files.
        """
        return (
            self.latest_versions(batch_id)
            .filter(f"NOT {IS_DELETED}")
            .drop(*_VERSION_COLUMNS)
        )

    def latest_versions(self, batch_id: str | None = None) -> DataFrame:
        """Like ``read``, but include tombstones and the ``revision`` and ``is_deleted`` columns."""
        columns = {**self.spec.columns, **_VERSION_COLUMNS}
        if not self.exists():
            return create_empty_df(self.spark, columns)
        self.spark.catalog.refreshTable(self.versions.name)
        revised_usage = filesystem.get_disk_usage(
            self.spark, f"{self.versions.location}/{_ORIGIN_COLUMN}={_REVISED}"
        )
        versions_sql = self.versions.name
        predicate = "true"
        if batch_id is not None:
            partition_filter = (
                f"{_ORIGIN_COLUMN} = '{_COMPACTED}' OR {HIGHEST_BATCH} >= :batch"
            )
            versions_sql = f"(SELECT * FROM {versions_sql} WHERE {partition_filter})"
            predicate = "batch_id = :batch"
        if revised_usage.size > MAX_HASHED_BYTES * self.versions.buckets:
            versions_sql = self._latest_by_sorting(versions_sql)
        elif revised_usage.files:
            versions_sql = self._latest_by_hashing(versions_sql)
        query = f"SELECT {format_column_list(columns)} FROM {versions_sql} WHERE {predicate}"
        return self.spark.sql(query, {"batch": batch_id})

    def layout(self) -> PartitionLayout:
        """Return the current bucket layout, or the target layout if the table does not exist."""
        if not self.exists():
            return self.wanted_layout()
        return PartitionLayout(self.versions.spec.bucket_key, self.versions.buckets)

    def wanted_layout(self) -> PartitionLayout:
        """Return the target layout: the sources' bucket count, or size-based if far too low."""
        cores = self.spark.sparkContext.defaultParallelism
        max_buckets = self._most_buckets()
        buckets = compute_bucket_count(
            self._expected_bytes(), cores, max_buckets, self.spec.bucket_bytes
        )
        source_buckets = max(
            (table.layout().tasks for table in self._sources if table.exists()),
            default=0,
        )
        return PartitionLayout(
            self.spec.bucket_key,
            source_buckets if buckets < MAX_GROWTH_FACTOR * source_buckets else buckets,
        )

    def first_revision(self) -> Column:
        """Return revision 0 as a window over the bucket key, for rows written without a join.

        Spark only uses a bucketed scan when an operator requires clustering by key. Without the
        window, a task would read many buckets and have to sort them all for the write.
        """
        return expr(
            f"min(0) OVER (PARTITION BY {format_column_list(self.spec.bucket_key)})"
        )

    def bucketed(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by bucket, to join the table and write one file per bucket."""
        return df.repartition(self.versions.buckets, *self.versions.spec.bucket_key)

    @contextmanager
    def set_down(self, df: DataFrame) -> Iterator[DataFrame]:
        """Stage ``df`` in a temporary table with this table's bucketing and yield its rows.

        Spark does not know the partitioning of rows that were shuffled in packed form, and would
        shuffle them again for a join. Staging them as they are writes a fraction of those bytes.
        """
        layout = self.layout()
        column_types = {**self.spec.columns, **_VERSION_COLUMNS}
        spec = replace(
            self.spec,
            name=f"incoming_{uuid4().hex}",
            columns={name: column_types[name] for name in df.columns},
            bucket_by=layout.columns,
        )
        folder = scratch_path(self.spark, "incoming")
        staging_table = Table(self.spark, self.config, spec, folder, layout.tasks)
        try:
            staging_table.append(df)
            yield staging_table.read()
        finally:
            staging_table.unregister()
            filesystem.remove_temporary_subfolder(self.spark, folder)

    def add_versions(self, df: DataFrame) -> None:
        """Append ``bucketed`` rows whose ``revision`` exceeds the stored one (0 for a new key).

        Each row takes effect independently, so even a partial write leaves one current row per key.
        """
        origin = expr(f"if({REVISION} = 0, '{_ADDED}', '{_REVISED}')")
        self.versions.append(df.withColumn(_ORIGIN_COLUMN, origin))

    def overwrite(
        self, df: DataFrame, input_layout: PartitionLayout | None = None
    ) -> None:
        """Replace all versions with ``df``, which may be derived from this table.

        The rows are written to a new folder with the target bucket count. A single rename commits
        the write atomically, so a failure leaves either all old rows or all new ones. If ``df`` is
        already partitioned by an earlier ``wanted_layout``, pass that as ``input_layout`` to keep
        it and avoid a shuffle, even if bronze has grown since.
        """
        self._rewrite(
            df, input_layout or self.wanted_layout(), is_dealt=input_layout is not None
        )

    def compact(self) -> None:
        """Drop obsolete versions and leave one file per bucket. Current rows are unchanged."""
        if self.exists():
            self.overwrite(self.read())

    def is_outgrown(self) -> bool:
        return (
            self.exists()
            and self.wanted_layout().tasks >= MAX_GROWTH_FACTOR * self.versions.buckets
        )

    def make_room(self, row_count: int) -> None:
        """Rebucket the table if a batch of ``row_count`` rows is too large for its bucket count.

        The bucket count is based on size in bytes, which underestimates rows that compress very
        well or that come from outside the lake's bronze layer.
        """
        if self.exists() and row_count > MAX_BATCH_ROWS * self.versions.buckets:
            buckets = min(
                ceil(MAX_GROWTH_FACTOR * row_count / MAX_BATCH_ROWS),
                self._most_buckets(),
            )
            if buckets > self.versions.buckets:
                self._rewrite(
                    self.read(),
                    PartitionLayout(self.spec.bucket_key, buckets),
                    is_dealt=False,
                )

    def _most_buckets(self) -> int:
        return int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))

    def _rewrite(self, df: DataFrame, layout: PartitionLayout, is_dealt: bool) -> None:
        old_generations = self._generations()
        generation_id = old_generations[-1][0] + 1 if old_generations else 0
        staging_table = self._versions_in("staged", layout)
        partition = dict.fromkeys(staging_table.spec.partition_by, _COMPACTED)
        revision = lit(0)
        if not is_dealt:
            df = df.repartition(layout.tasks, *layout.columns)
            revision = self.first_revision()
        metadata_columns = {REVISION: revision, IS_DELETED: lit(False)}
        metadata_columns |= dict.fromkeys(partition, lit(_COMPACTED))
        staging_table.replace(partition, df.withColumns(metadata_columns))
        staging_table.unregister()

        filesystem.move(
            self.spark,
            staging_table.location,
            self._generation(generation_id, layout).location,
        )
        self._open(generation_id, layout)
        for generation in old_generations:
            if (old_table := self._generation(*generation)).size():
                old_table.clear()
            old_table.unregister()

    def _open(self, generation_id: int, layout: PartitionLayout) -> None:
        versions = self._generation(generation_id, layout)
        versions.create()
        self._versions = versions
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {self.name} AS
            SELECT {format_column_list(self.spec.columns)}
            FROM {self._latest_by_sorting(versions.name)} WHERE NOT {IS_DELETED}
            """)

    def _generations(self) -> list[tuple[int, PartitionLayout]]:
        """Return the id and layout of each committed generation. The last one is active."""
        names = filesystem.list_matching_names(self.spark, self._folder, "*")
        key = self.spec.key
        matches = filter(None, map(_FOLDER_PATTERN.fullmatch, names))
        generations = sorted(
            tuple(map(int, match.groups(len(key)))) for match in matches
        )
        return [
            (generation_id, PartitionLayout(key[:prefix_length], buckets))
            for generation_id, buckets, prefix_length in generations
        ]

    def _generation(self, generation_id: int, layout: PartitionLayout) -> Table:
        suffix = "" if layout.columns == self.spec.key else f"_by_{len(layout.columns)}"
        return self._versions_in(
            f"{generation_id}_in_{layout.tasks}_buckets{suffix}", layout
        )

    def _versions_in(self, folder: str, layout: PartitionLayout) -> Table:
        partition_by = (
            (_ORIGIN_COLUMN, HIGHEST_BATCH) if self.has_batches else (_ORIGIN_COLUMN,)
        )
        metadata_columns = _VERSION_COLUMNS | dict.fromkeys(partition_by, "string")
        spec = replace(
            self.spec,
            name=f"{self.spec.name}_versions_{folder.partition('_')[0]}_{layout.tasks}",
            columns={**self.spec.columns, **metadata_columns},
            partition_by=partition_by,
            bucket_by=layout.columns,
        )
        return Table(
            self.spark, self.config, spec, f"{self._folder}/{folder}", layout.tasks
        )

    def _latest_by_hashing(self, versions_sql: str) -> str:
        join_condition = key_join_condition_sql(
            "later", "version", self.spec.key, self.layout().columns
        )
        return f"""(
            SELECT /*+ SHUFFLE_HASH(later) */ *
            FROM {versions_sql} AS version ANTI JOIN {versions_sql} AS later
            ON later.{_ORIGIN_COLUMN} = '{_REVISED}' AND {join_condition}
                AND later.{REVISION} > version.{REVISION}
        )"""

    def _latest_by_sorting(self, versions_sql: str) -> str:
        window_sql = (
            f"PARTITION BY {format_column_list(self.spec.key)} ORDER BY {REVISION} DESC"
        )
        return f"""(
            SELECT * FROM (SELECT *, row_number() OVER ({window_sql}) AS _age FROM {versions_sql})
            WHERE _age = 1
        )"""
