"""Benchmark write time by output file count for raw files with no declared schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.layouts.write_times import FILE_COUNTS, timed_write
from tillworks.sinks.attempts import Attempt
from tillworks.sources import inference
from tillworks.sources.deliveries import quarantine_corrupt_records
from tillworks.sources.files import (
    ALL_SHARDS_GLOB,
    read_csv_fields,
    read_lines,
    create_local_dataframe,
)
from tillworks.workspace import columnar_copy

SUMMARY_SCHEMA = (
    "asked int, field_name string, total_rows bigint, filled_rows bigint, files int, "
    "largest bigint, millis bigint"
)


def run(
    spark: SparkSession,
    feed: str,
    output: str,
    attempt: int,
    *,
    file_counts: Sequence[int] = FILE_COUNTS,
    pattern: str = ALL_SHARDS_GLOB,
) -> Attempt:
    """Infer the input schema, and benchmark writing all columns as 10, 150 and 800 CSV files.

    Lines that are not a single JSON object are quarantined. The ``schema`` report lists the inferred
    fields. ``summary`` has one row per write and field, with the duration and output statistics.
    """
    lines = read_lines(spark, feed, pattern)
    summary = []
    with Attempt(spark, output, attempt) as reports, inference.exact_names(spark):
        with columnar_copy(inference.infer_fields(lines)) as fields:
            field_names = inference.collect_field_names(fields)
            reports.write(
                "schema", fields.coalesce(1).sortWithinPartitions("field_name")
            )
        quarantine_corrupt_records(
            inference.find_malformed_lines(lines), reports.folder, "feed"
        )
        records = inference.parse_string_columns(lines, field_names)
        for requested in file_counts:
            path = reports.path(f"write_{requested}")
            elapsed_ms = timed_write(records, path, requested)
            output_df = read_csv_fields(spark, path, len(records.columns))
            total, max_rows, *non_null_counts = _compute_output_stats(output_df)
            num_files = len(output_df.inputFiles())
            summary += (
                (requested, name, total, count, num_files, max_rows, elapsed_ms)
                for name, count in zip(field_names, non_null_counts)
            )
        reports.write(
            "summary",
            create_local_dataframe(spark, summary, SUMMARY_SCHEMA).coalesce(1),
        )
    return reports


def _compute_output_stats(df: DataFrame) -> list[int]:
    """Return the total row count, the maximum rows per file, and each column's non-null count."""
    non_null_counts = (F.count(column).alias(column) for column in df.columns)
    per_file = df.groupBy("_metadata.file_path").agg(
        F.count("*").alias("rows"), *non_null_counts
    )
    counts = per_file.agg(F.sum("rows"), F.max("rows"), *map(F.sum, df.columns)).first()
    return [count or 0 for count in counts]
