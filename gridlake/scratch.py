"""Scratch storage for intermediate results that must survive executor loss.

Results are written to a per-run subfolder of the shared folder set in ``spark.checkpoint.dir``.
The subfolder is deleted when the application exits.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridlake.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Paths materialized so far within this thread's innermost ``write_and_clean_up`` call.
_intermediate_paths: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, not yet created scratch path that is accessible to all executors."""
    return f"{_get_run_folder(spark, _get_shared_folder(spark))}/{prefix}-{uuid4().hex}"


def materialize(
    rows: DataFrame, cluster_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and read them back.

    This truncates the lineage, avoids recomputation on reuse, and gives the optimizer accurate size
    statistics so that it broadcasts the data only if it is small. With ``cluster_by``, each file is
    sorted by that column to enable data skipping when filtering on it.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    output = rows.sortWithinPartitions(cluster_by) if cluster_by else rows
    output.write.parquet(path, compression=compression)
    if (tracked_paths := _intermediate_paths.get()) is not None:
        tracked_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_and_clean_up(
    compute: Callable[[], DataFrame],
    write: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Write the result of ``compute``, then delete the intermediate data that it materialized."""
    tracked_paths: list[str] = []
    token = _intermediate_paths.set(tracked_paths)
    try:
        df = compute()
    finally:
        _intermediate_paths.reset(token)
    result = write(df)
    for path in tracked_paths:
        filesystem.remove_temporary_subfolder(df.sparkSession, path)
    return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] == "local":
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


@cache
def _get_run_folder(spark: SparkSession, shared_folder: str) -> str:
    return filesystem.make_temporary_folder(spark, shared_folder, "gridlake")
