"""Streaming ingestion of raw profile lines into nested JSON, enriched with image metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tillworks.plans.profiles import with_image_metadata
from tillworks.sources.feeds import parse_profile_lines_permissive
from tillworks.sources.files import create_local_dataframe
from tillworks.sources.json_lines import MALFORMED, OK
from tillworks.streaming.runner import write_stream_to_files


def start(feed: DataFrame, output: str, interval: str | None = None) -> StreamingQuery:
    """Add image metadata to raw profiles as they arrive, and append them as nested JSON."""
    return write_stream_to_files(
        parse_profile_lines(feed), output, "profiles", "json", interval
    )


def read(
    spark: SparkSession, output: str, origin: str = "file_name string"
) -> DataFrame:
    """Read all profiles written so far.

    ``origin`` is the DDL schema of the input stream's columns other than ``raw_line``.
    """
    empty_df = create_local_dataframe(spark, [], f"{origin}, raw_line string")
    return spark.read.schema(parse_profile_lines(empty_df).schema).json(
        f"{output}/profiles"
    )


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``raw_line`` into a profile with image metadata or a ``parse_error``.

    A line that does not match the schema is preserved in ``raw_line``, with the reason in ``status``.
    """
    status = col("status")
    profiles = (
        parse_profile_lines_permissive(lines).select("*", "record.*").drop("record")
    )
    return with_image_metadata(profiles).withColumns(
        {
            "raw_line": when(status != OK, col("raw_line")),
            "parse_error": when(status == MALFORMED, MALFORMED).otherwise(
                col("parse_error")
            ),
        }
    )
