"""Rank all products by units sold, and write them to one sorted JSON-lines file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillworks import filesystem
from tillworks.operators.ranking import desc_with_tie_breaks
from tillworks.plans.sales import product_ranking
from tillworks.sinks.files import write_sorted
from tillworks.sources import schemas
from tillworks.sources.deliveries import sound_copy
from tillworks.sources.files import (
    ALL_SHARDS_GLOB,
    FIRST_SHARDS_GLOB,
    read_delivery,
    read_lines,
)
from tillworks.sources.json_lines import parse_lines


def run(
    spark: SparkSession,
    orders: str,
    output: str,
    *,
    pattern: str = ALL_SHARDS_GLOB,
    in_parts: bool = False,
) -> None:
    """Rank the products in the order files by units sold, and write one sorted JSON-lines file.

    ``output`` must not exist. ``in_parts`` writes ordered part files in parallel instead.
    """
    filesystem.prepare_output_path(spark, output)
    raw_orders = read_delivery(
        spark, orders, "product_id string, quantity bigint", pattern
    )
    sort_order = desc_with_tie_breaks("orders_count", "product_id")
    with sound_copy(raw_orders, output, "orders") as valid_orders:
        write_sorted(
            product_ranking(valid_orders),
            output,
            sort_order,
            "json",
            in_parts=in_parts,
            mark_complete=False,
        )
    filesystem.mark_complete(spark, output)


def preview_ranking(
    spark: SparkSession, feed: str, pattern: str = FIRST_SHARDS_GLOB
) -> DataFrame:
    """Preview the ranking from valid records, reading only the first shard of each delivery."""
    lines = parse_lines(read_lines(spark, feed, pattern), schemas.ORDER_FEED)
    per_file = (
        lines.dropna(subset="record")
        .groupBy("record.product_id", "file_name")
        .agg(F.sum("record.quantity").alias("units"), count("*").alias("lines"))
    )
    return per_file.groupBy("product_id").agg(
        F.sum("units").alias("orders_count"),
        F.sum("lines").alias("line_count"),
        count("*").alias("file_count"),
    )


def run_preview(
    spark: SparkSession, feed: str, output: str, *, pattern: str = FIRST_SHARDS_GLOB
) -> None:
    """Rank products from only the first shard of each delivery, and write sorted JSON lines."""
    ranking = preview_ranking(spark, feed, pattern)
    write_sorted(
        ranking,
        output,
        desc_with_tie_breaks("orders_count", "product_id"),
        "json",
        in_parts=True,
    )
