"""Streaming deduplication of resent orders."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, sha2, struct, to_json, unhex
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillworks.streaming.runner import write_stream_to_files

# Rows with a non-null id are duplicates if they match on all of these columns.
ORDER_SCHEMA = (
    "id string, client_id string, product_id string, quantity bigint, total double, "
    "ordered_at string"
)


def start(
    orders: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated orders to a table, regardless of how late duplicates arrive.

    Corrections differ in at least one column, so they are kept, as are all rows with a null id. The
    state store keeps each order's SHA-256 on disk, so a batch costs one lookup per row and never
    reads the output table.
    """
    typed_orders = orders.to(StructType.fromDDL(ORDER_SCHEMA))
    # Adding zero normalizes -0.0 to 0.0, so equal totals serialize identically.
    order_json = to_json(
        struct(*typed_orders.columns).withField("total", col("total") + 0.0)
    )
    deduplicated = (
        _deduplicate_within_batches(typed_orders.dropna(subset="id"))
        .withColumn("digest", unhex(sha2(order_json, 256)))
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    output_orders = deduplicated.union(typed_orders.filter(isnull("id")))
    return write_stream_to_files(output_orders, output, "orders", "parquet", interval)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated orders."""
    return spark.read.schema(ORDER_SCHEMA).parquet(f"{output}/orders")


def _deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch before the shuffle.

    Streaming ``dropDuplicates`` does no map-side deduplication, so every copy of a heavily
    duplicated order would otherwise be shuffled to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)
