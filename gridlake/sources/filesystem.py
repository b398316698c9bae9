"""Folder operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

_temporary_folders: set[str] = set()


class FolderEntry(NamedTuple):
    name: str
    is_dir: bool


class DiskUsage(NamedTuple):
    size: int = 0
    files: int = 0


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in ``path``, counted from the file system root."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the entry names that match a glob, or an empty list if the folder does not exist."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(glob_path) or ()]


def list_folder(spark: SparkSession, path: str) -> list[FolderEntry]:
    """List a folder's direct children, including empty subfolders, sorted by name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return sorted(
        FolderEntry(s.getPath().getName(), s.isDirectory())
        for s in fs.listStatus(hadoop_path)
    )


def get_disk_usage(spark: SparkSession, path: str) -> DiskUsage:
    """Return the recursive byte and file counts of ``path``, or zeros if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return DiskUsage()
    summary = fs.getContentSummary(hadoop_path)
    return DiskUsage(summary.getLength(), summary.getFileCount())


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{parent}/{prefix}-{uuid4().hex}")
    folder = fs.makeQualified(hadoop_path).toString()
    make_folder(spark, folder)
    fs.deleteOnExit(hadoop_path)
    _temporary_folders.add(folder)
    return folder


def remove_temporary_subfolder(spark: SparkSession, path: str) -> None:
    """Delete a direct subfolder of a folder created by ``make_temporary_folder`` in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if hadoop_path.getParent().toString() not in _temporary_folders:
        raise PermissionError(f"{path} was not made by this run")
    fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename ``source`` to ``destination``, failing if the destination already exists."""
    fs, destination_path = _resolve_hadoop_path(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], destination_path):
        raise OSError(f"cannot move {source} to {destination}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects; PySpark has no public API for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
