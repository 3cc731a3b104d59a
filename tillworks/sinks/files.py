"""Report file writers. Each fails if the path already exists, unless overwrite is enabled."""

from collections.abc import Iterable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, struct, to_csv, to_json

from tillworks import filesystem
from tillworks.sources.files import CSV_DIALECT
from tillworks.workspace import checkpoint

BUCKET_COLUMN = "bucket"

# Leave the _SUCCESS marker to the caller, which has more to write or validate first.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def write_csv(
    rows: DataFrame,
    path: str,
    *,
    files: int | None = None,
    header: bool = True,
    overwrite: bool = False,
    mark_complete: bool = True,
) -> None:
    """Write a CSV directory using the existing partitioning, or as exactly ``files`` part files.

    Without ``files``, sort order is preserved when the part files are read in file name order.
    """
    spark = rows.sparkSession
    filesystem.prepare_output_path(spark, path, overwrite)
    if files is None:
        _csv_writer(rows, header).save(path)
    else:
        _csv_writer(rows.repartition(files), header).save(path)
        # Spark writes no file for an empty partition, so pad to the requested file count.
        for _ in range(files - len(filesystem.list_names(spark, path))):
            _csv_writer(rows.limit(0), header).save(path, mode="append")
    if mark_complete:
        filesystem.mark_complete(spark, path)


def write_csv_per_bucket(
    rows: DataFrame,
    path: str,
    column: str,
    buckets: Iterable[str],
    order: Sequence[Column],
) -> None:
    """Write one sorted file under ``bucket=<value>`` for each bucket, all in one Spark job.

    Intended for small outputs. ``column`` is retained in the files, and an empty bucket gets a
    header-only file.
    """
    spark = rows.sparkSession
    filesystem.prepare_output_path(spark, path)
    bucketed_df = rows.withColumn(BUCKET_COLUMN, col(column)).repartition(BUCKET_COLUMN)
    _csv_writer(bucketed_df.sortWithinPartitions(BUCKET_COLUMN, *order)).partitionBy(
        BUCKET_COLUMN
    ).save(path)
    expected_dirs = {f"{BUCKET_COLUMN}={bucket}" for bucket in buckets}
    for missing_dir in expected_dirs.difference(filesystem.list_names(spark, path)):
        _csv_writer(rows.limit(0)).save(f"{path}/{missing_dir}")
    filesystem.mark_complete(spark, path)


def write_json(rows: DataFrame, path: str, *, overwrite: bool = False) -> None:
    """Write a directory of JSON Lines files, preserving nesting. Null fields are omitted."""
    filesystem.prepare_output_path(rows.sparkSession, path, overwrite)
    rows.write.json(path)


def write_sorted(
    rows: DataFrame,
    path: str,
    order: Sequence[Column],
    file_format: Literal["json", "csv"],
    *,
    in_parts: bool = False,
    mark_complete: bool = True,
) -> None:
    """Write sorted JSON Lines or headerless CSV, as a single file or as part files ordered by name.

    A single file must be written by a single task. Rows are first computed, sorted and serialized
    in parallel, so that task only has to concatenate the range partitions in order.
    """
    spark = rows.sparkSession
    filesystem.prepare_output_path(spark, path)
    serialize, format_options = (
        (to_csv, CSV_DIALECT) if file_format == "csv" else (to_json, {})
    )
    sorted_df = rows.orderBy(*order)
    if in_parts:
        sorted_df.write.options(**format_options, **_NO_SUCCESS_MARKER_OPTIONS).save(
            path, file_format
        )
    else:
        lines = checkpoint(sorted_df.select(serialize(struct("*"), format_options)))
        lines.coalesce(1).write.options(**_NO_SUCCESS_MARKER_OPTIONS).text(path)
        (file_name,) = filesystem.list_names(spark, path)
        filesystem.move(
            spark, f"{path}/{file_name}", f"{path}/part-00000.{file_format}"
        )
    if mark_complete:
        filesystem.mark_complete(spark, path)


def write_parquet(
    rows: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    overwrite: bool = False,
) -> None:
    """Write a directory of Parquet files, partitioned by the ``partition_by`` columns."""
    filesystem.prepare_output_path(rows.sparkSession, path, overwrite)
    rows.write.partitionBy(*partition_by).parquet(path)


def _csv_writer(rows: DataFrame, header: bool = True) -> DataFrameWriter:
    return rows.write.format("csv").options(
        header=header, **CSV_DIALECT, **_NO_SUCCESS_MARKER_OPTIONS
    )
