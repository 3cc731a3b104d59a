"""CSV exports and small-file compaction."""

from pyspark.sql import DataFrame, SparkSession

from tillworks import filesystem
from tillworks.sinks.files import write_csv
from tillworks.sources import schemas
from tillworks.sources.deliveries import sound_copy
from tillworks.sources.files import ALL_SHARDS_GLOB, read_csv, read_delivery


def export_csv(
    rows: DataFrame, output: str, files: int | None = None, overwrite: bool = False
) -> DataFrame:
    """Write a flat DataFrame as CSV with a header, and return the data read back from the output."""
    write_csv(rows, output, files=files, overwrite=overwrite)
    return read_csv(rows.sparkSession, output, rows.schema.toDDL())


def compact_csv(
    spark: SparkSession, source: str, output: str, schema: str, files: int
) -> int:
    """Compact CSV data into ``files`` evenly sized files in a new directory, and return the row count.

    The output is read back and marked complete only if its row count matches the source.
    The source is not modified.
    """
    source_df = read_csv(spark, source, schema)
    write_csv(source_df, output, files=files, mark_complete=False)
    expected_count = source_df.count()
    written_count = read_csv(spark, output, schema).count()
    if written_count != expected_count:
        raise RuntimeError(
            f"{source} has {expected_count} rows, but {output} has {written_count}"
        )
    filesystem.mark_complete(spark, output)
    return written_count


def run_client_export(
    spark: SparkSession,
    clients: str,
    output: str,
    *,
    files: int = 4,
    pattern: str = ALL_SHARDS_GLOB,
    overwrite: bool = False,
) -> None:
    """Export client records to the given number of CSV files, preserving arbitrary text."""
    raw_clients = read_delivery(spark, clients, schemas.SHOP_CLIENTS, pattern)
    with sound_copy(raw_clients, output, "clients") as valid_clients:
        write_csv(valid_clients, output, files=files, overwrite=overwrite)


def run_stock_compaction(
    spark: SparkSession, source: str, output: str, *, files: int = 10
) -> None:
    """Compact small stock CSV files into a few evenly sized files in a new directory."""
    compact_csv(spark, source, output, schemas.STOCK_ORDERS, files)
