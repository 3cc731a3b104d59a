"""Streaming aggregation of units sold per product from raw order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillworks.sinks.store import LoadTransaction, Store, Table
from tillworks.sources import schemas
from tillworks.sources.json_lines import OK, parse_lines
from tillworks.streaming.runner import write_stream_to_store
from tillworks.workspace import cached

TOTALS = Table(
    "product_totals",
    "product_id string, orders_count bigint, line_count bigint",
    ("product_id",),
)
QUARANTINE = Table("quarantine", "file_name string, status string, raw_line string")


def start(feed: DataFrame, output: str, interval: str | None = None) -> StreamingQuery:
    """Update units sold per product as raw order files arrive, and quarantine invalid lines."""
    parsed_lines = parse_lines(feed, schemas.ORDER_FEED).select(
        "file_name",
        "status",
        when(isnull("record"), col("raw_line")).alias("raw_line"),
        "record.product_id",
        col("record.quantity").alias("orders_count"),
    )
    return write_stream_to_store(parsed_lines, output, _process_batch, interval)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the units sold (``orders_count``) and line count for each product."""
    return Store(spark, output).read(TOTALS)


def _process_batch(load: LoadTransaction, batch: DataFrame) -> None:
    with cached(batch) as lines:
        load.add(QUARANTINE, lines.filter(lines.status != OK))
        load.accumulate(
            TOTALS, lines.filter(lines.status == OK).withColumn("line_count", lit(1))
        )
