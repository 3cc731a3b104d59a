"""Load raw feeds into a typed table and quarantine invalid lines.

The ``<output>/outcome=accepted`` and ``<output>/outcome=quarantined`` partitions are written in a
single pass and a single commit. An invalid line never fails the load.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from tillworks.sinks.files import write_parquet
from tillworks.sources import schemas
from tillworks.sources.feeds import parse_order_lines
from tillworks.sources.files import ALL_SHARDS_GLOB, read_lines
from tillworks.sources.json_lines import parse_lines


class LoadedFeed(NamedTuple):
    """Accepted records, and quarantined raw lines with their rejection reason in ``status``."""

    accepted: DataFrame
    quarantined: DataFrame

    def all_lines(self) -> DataFrame:
        """Union the accepted and quarantined rows, filling missing columns with nulls."""
        return self.accepted.unionByName(self.quarantined, allowMissingColumns=True)


def load_order_files(
    spark: SparkSession, feed: str, output: str, *, pattern: str = ALL_SHARDS_GLOB
) -> LoadedFeed:
    """Load raw order files into a typed table; quarantine invalid lines with file name and reason."""
    return _write_feed(parse_order_lines(read_lines(spark, feed, pattern)), output)


def load_profile_files(
    spark: SparkSession, feed: str, output: str, *, pattern: str = ALL_SHARDS_GLOB
) -> LoadedFeed:
    """Load raw profile files into a nested table; quarantine invalid lines with their reason."""
    return load_profile_lines(read_lines(spark, feed, pattern), output)


def load_profile_lines(lines: DataFrame, output: str) -> LoadedFeed:
    """Load profiles from ``raw_line``. Other columns pass through to accepted and quarantined rows."""
    return _write_feed(parse_lines(lines, schemas.PROFILE_FEED), output)


def _write_feed(parsed: DataFrame, output: str) -> LoadedFeed:
    passthrough_cols = [
        name for name in parsed.columns if name not in ("record", "raw_line")
    ]
    is_rejected = isnull("record")
    rows = parsed.select(
        *passthrough_cols,
        "record.*",
        when(is_rejected, col("raw_line")).alias("raw_line"),
        when(is_rejected, "quarantined").otherwise("accepted").alias("outcome"),
    )
    write_parquet(rows, output, partition_by=["outcome"])
    written = parsed.sparkSession.read.schema(rows.schema).parquet(output)
    return LoadedFeed(
        written.filter(written.outcome == "accepted").drop("raw_line", "outcome"),
        written.filter(written.outcome == "quarantined").select(
            *passthrough_cols, "raw_line"
        ),
    )
