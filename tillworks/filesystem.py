"""Directory utilities for any Hadoop-compatible file system (HDFS, object store or local disk).

These only handle metadata and empty marker files; Spark tasks read and write all data.
"""

import posixpath
import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist.

    Entries that Spark treats as hidden are excluded.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a ``_SUCCESS`` marker to signal to readers that a directory is fully written."""
    create_marker(spark, f"{folder}/{SUCCESS_MARKER}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory has a ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def set_aside(spark: SparkSession, path: str) -> None:
    """Move ``path`` to a sibling backup location, ``_replaced-<token>/<name>``, which Spark ignores.

    Previous output is never deleted, so an overwrite that fails partway causes no data loss.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    move(
        spark, path, posixpath.join(parent, f"_replaced-{uuid.uuid4().hex[:12]}", name)
    )


def prepare_output_path(
    spark: SparkSession, path: str, overwrite: bool = False
) -> None:
    """Ensure ``path`` is free. If it exists, back it up when ``overwrite`` is set and raise otherwise."""
    if not exists(spark, path):
        return
    if not overwrite:
        raise FileExistsError(f"{path} exists already")
    set_aside(spark, path)
