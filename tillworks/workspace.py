"""Where intermediate results live: the shared folder named by ``spark.checkpoint.dir``.

Everything here outlives a lost executor. Checkpoints are on shared storage, and cached tables keep
their lineage.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillworks.filesystem import resolve_hadoop_path

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Produces files of a few megabytes for narrow rows.
ROWS_PER_FILE = 250_000


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's shared directory. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillworks-")
        _delete_on_exit(spark, shared_dir)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_dir_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch directory and delete it when the ``with`` block exits."""
    scratch_dir = make_unique_dir_path(spark, label)
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, path: str, compact: bool = False) -> DataFrame:
    """Write ``rows`` as Parquet to a new directory and read them back.

    Each task writes a file, so a wide shuffle with a small result produces thousands of tiny files.
    With ``compact``, the rows are cached and counted at their original parallelism, then coalesced
    to only as many files as needed. Use it for narrow tables of unknown size.
    """
    if compact:
        with cached(rows, StorageLevel.DISK_ONLY):
            return written(rows.coalesce(estimate_file_count(rows.count())), path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def estimate_file_count(row_count: int) -> int:
    """Estimate the number of files needed for ``row_count`` narrow rows (at least one)."""
    return row_count // ROWS_PER_FILE + 1


def stored(rows: DataFrame, label: str, compact: bool = False) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared directory, deleted when Spark exits.

    Unlike a checkpoint, the table supports column pruning and has size statistics. Spark therefore
    broadcasts it only if it is small, and can split skewed partitions when joining with it.
    """
    spark = rows.sparkSession
    table_dir = make_unique_dir_path(spark, label)
    materialized_df = written(rows, table_dir, compact)
    _delete_on_exit(spark, table_dir)
    return materialized_df


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def columnar_copy(rows: DataFrame, compact: bool = False) -> Iterator[DataFrame]:
    """Materialize ``rows`` as Parquet in a scratch directory for the duration of a ``with`` block.

    Compressed JSON is then decompressed and parsed only once. Later scans can prune columns and skip
    row groups, and are not limited to one task per input file.
    """
    with scratch_folder(rows.sparkSession, "columns") as scratch_dir:
        yield written(rows, f"{scratch_dir}/rows", compact)


def _delete_on_exit(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, own_folder)
    fs.deleteOnExit(hadoop_path)
