"""Infer a merged schema from raw JSON lines and parse them with it."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    size,
    sort_array,
    when,
)

from tillworks.functions.evaluation import evaluate_once
from tillworks.sources.files import CORRUPT_RECORD_COLUMN
from tillworks.sources.json_lines import (
    infer_field_types,
    extract_field_strings,
    is_json_object,
)

# Spark's CSV reader column limit. Exceeding it indicates that values are being used as field names.
MAX_FIELDS = 20_480


def infer_fields(lines: DataFrame) -> DataFrame:
    """Infer top-level field types from every ``raw_line`` that is a single JSON object.

    Returns ``field_name``, ``inferred_type`` and ``filled_lines`` (the non-null count).
    A mix of integers and other numbers widens to 'double'. Any other mix of types, or an all-null
    field, falls back to 'string'.
    """
    line = col("raw_line")
    observed_types = sort_array(collect_set("kind"))
    inferred_type = when(size(observed_types) == 1, observed_types[0]).when(
        observed_types == lit(["bigint", "double"]), "double"
    )
    return (
        lines.filter(is_json_object(line))
        .select(explode(infer_field_types(line)).alias("field_name", "kind"))
        .groupBy("field_name")
        .agg(
            inferred_type.otherwise("string").alias("inferred_type"),
            count("kind").alias("filled_lines"),
        )
    )


def collect_field_names(fields: DataFrame) -> list[str]:
    """Collect the sorted names from :func:`infer_fields`. Fails if there are over ``MAX_FIELDS``."""
    names = sorted(name for (name,) in fields.select("field_name").take(MAX_FIELDS + 1))
    if len(names) > MAX_FIELDS:
        raise ValueError(f"the lines have more than {MAX_FIELDS} different fields")
    return names


def parse_string_columns(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse each line that is a single JSON object into a row with the given fields as strings.

    Mixed types lose no data: strings are unchanged and other values are kept as their JSON text.
    Names that differ only in case require :func:`exact_names`. The result is padded with null columns
    to at least two, because CSV would write a single null as a blank line, which is not a record.
    """
    line = col("raw_line")
    records = lines.filter(is_json_object(line)).select(
        evaluate_once(extract_field_strings(line)).alias("fields")
    )
    padding = (
        lit(None).cast("string").alias("".join(field_names) + "_" * i)
        for i in range(1, 3 - len(field_names))
    )
    return records.select(
        *(col("fields")[name].alias(name) for name in field_names), *padding
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines that are not a single JSON object, as ``broken_line``."""
    line = col("raw_line")
    return lines.filter(line.rlike(r"\S") & ~is_json_object(line)).select(
        line.alias(CORRUPT_RECORD_COLUMN)
    )


@contextmanager
def exact_names(spark: SparkSession) -> Iterator[None]:
    """Enable case-sensitive column names for the duration of a ``with`` block."""
    config_key = "spark.sql.caseSensitive"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)
