"""Batch and streaming readers for directories of input files."""

import uuid
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    replace,
    url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Glob patterns for all completed uploads, and for the first shard of each delivery.
ALL_SHARDS_GLOB = "*.jsonl.gz"
FIRST_SHARDS_GLOB = "*00000.jsonl.gz"

# RFC 4180 CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
# Null is an empty field, and an empty string is a pair of quotes.
CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Lines from files above this size are repartitioned so they can be parsed in parallel.
LARGE_FILE_BYTES = 64 << 20

CORRUPT_RECORD_COLUMN = "broken_line"

Reader = DataFrameReader | DataStreamReader


def read_parquet_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_records(
    spark: SparkSession,
    folder: str,
    schema: str | None = None,
    pattern: str = ALL_SHARDS_GLOB,
) -> DataFrame:
    """Read the files under ``folder`` whose names match ``pattern``; no others are opened.

    Files are read as JSON Lines, or as Parquet if the pattern ends in ``.parquet``. JSON values that
    do not match the schema become null. Without a schema, Spark infers one in an extra pass. Raises
    FileNotFoundError if no files match, so a wrong path or pattern is not mistaken for empty input.
    """
    records = _load_records(spark.read, folder, schema, pattern)
    if records.rdd.getNumPartitions() == 0:
        raise FileNotFoundError(
            f"{folder} has nothing to read in files named {pattern}"
        )
    return records


def read_delivery(
    spark: SparkSession, folder: str, schema: str, pattern: str = ALL_SHARDS_GLOB
) -> DataFrame:
    """Like :func:`read_records`, but capture the raw text of corrupt records in ``broken_line``.

    A record is corrupt if it is not a JSON object or has a type mismatch in a column that is read.
    """
    return read_records(
        spark, folder, f"{schema}, {CORRUPT_RECORD_COLUMN} string", pattern
    )


def stream_records(
    spark: SparkSession,
    folder: str,
    schema: str,
    pattern: str = ALL_SHARDS_GLOB,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that :func:`read_records` would read as they arrive."""
    return _load_records(
        _stream_reader(spark, files_per_batch), folder, schema, pattern
    )


def stream_delivery(
    spark: SparkSession,
    folder: str,
    schema: str,
    pattern: str = ALL_SHARDS_GLOB,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Like :func:`stream_records`, but capture the raw text of corrupt records in ``broken_line``.

    Lines are validated against the full schema, so streams that select different columns agree on
    which records are corrupt.
    """
    schema = f"{schema}, {CORRUPT_RECORD_COLUMN} string"
    if pattern.endswith(".parquet"):
        return stream_records(spark, folder, schema, pattern, files_per_batch)
    lines = stream_lines(spark, folder, pattern, files_per_batch).where(
        col("raw_line").rlike(r"\S")
    )

    def parse_with_schema(read_schema: str) -> DataFrame:
        record = from_json(
            "raw_line",
            read_schema,
            {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN},
        )
        return lines.select(inline(array(record)))

    return _load_with_timestamp_alias(parse_with_schema, schema)


def read_lines(
    spark: SparkSession, folder: str, pattern: str = ALL_SHARDS_GLOB
) -> DataFrame:
    """Read the matching files under ``folder`` unparsed, as ``file_name`` and ``raw_line``.

    Gzip is not splittable, so lines from large files are rebalanced to parallelize parsing.
    """
    text = _load_text(spark.read, folder, pattern)
    is_large = col("_metadata.file_size") > LARGE_FILE_BYTES
    return _lines(text.where(~is_large)).union(
        _lines(text.where(is_large)).hint("rebalance")
    )


def stream_lines(
    spark: SparkSession,
    folder: str,
    pattern: str = ALL_SHARDS_GLOB,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that :func:`read_lines` would read as they arrive."""
    return _lines(_load_text(_stream_reader(spark, files_per_batch), folder, pattern))


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, header: bool = True
) -> DataFrame:
    """Read CSV in this library's dialect, failing on a row or header that does not match the schema.

    Without a schema, Spark infers the types in an extra pass.
    """
    if schema is None:
        return _csv_reader(spark, header).csv(path, inferSchema=True)
    return _csv_reader(spark, header).csv(path, schema=schema, enforceSchema=False)


def read_csv_fields(spark: SparkSession, path: str, count: int) -> DataFrame:
    """Read CSV as ``count`` string columns (``field_0``, ``field_1``, ...), ignoring header names."""
    schema = ", ".join(f"field_{i} string" for i in range(count))
    return _csv_reader(spark, header=True).csv(path, schema=schema)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _csv_reader(spark: SparkSession, header: bool) -> DataFrameReader:
    # Spark replaces empty fields with nullValue, then converts anything equal to nullValue to null.
    # A random sentinel therefore keeps empty strings distinct from nulls.
    return spark.read.options(
        header=header,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
        **CSV_DIALECT,
    )


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    if files_per_batch is None:
        return spark.readStream
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def _with_glob_filter(reader: Reader, pattern: str) -> Reader:
    return reader.options(pathGlobFilter=pattern, recursiveFileLookup=True)


def _load_records(
    reader: Reader, folder: str, schema: str | None, pattern: str
) -> DataFrame:
    file_format = "parquet" if pattern.endswith(".parquet") else "json"
    reader = (
        _with_glob_filter(reader, pattern)
        .format(file_format)
        .option("columnNameOfCorruptRecord", CORRUPT_RECORD_COLUMN)
    )
    if schema is None:
        return reader.load(folder)
    return _load_with_timestamp_alias(
        lambda read_schema: reader.schema(read_schema).load(folder), schema
    )


def _load_with_timestamp_alias(
    load: Callable[[str], DataFrame], schema: str
) -> DataFrame:
    if "ordered_at" not in StructType.fromDDL(schema).names:
        return load(schema)
    # The order time is named "timestamp" in the shop's raw files and "ordered_at" in its exports.
    records = load(f"{schema}, timestamp string")
    return records.withColumn("ordered_at", coalesce("ordered_at", "timestamp")).drop(
        "timestamp"
    )


def _load_text(reader: Reader, folder: str, pattern: str) -> DataFrame:
    return _with_glob_filter(reader, pattern).text(folder, lineSep="\n")


def _lines(text: DataFrame) -> DataFrame:
    escaped_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return text.select(
        url_decode(escaped_name).alias("file_name"), col("value").alias("raw_line")
    )
