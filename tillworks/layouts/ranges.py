"""Range partitioning by key, and a writer that range-partitions orders by product and month."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillworks.functions.times import month_name, parse_time
from tillworks.operators.sketches import estimate_range_bounds
from tillworks.sinks.files import write_parquet

PRODUCT_MONTH = ("product_id", "month")


@dataclass(frozen=True)
class KeyRanges:
    """``pieces`` key ranges, defined by a literal array of inclusive upper ``bounds``."""

    key: Sequence[str]
    pieces: int
    bounds: Column

    @classmethod
    def find(
        cls, df: DataFrame, key: Sequence[str], num_partitions: int
    ) -> "KeyRanges":
        """Estimate ranges with roughly equal row counts, without splitting any key."""
        bound_rows = sorted(
            estimate_range_bounds(df, {"key": struct(*key)}, num_partitions).collect()
        )
        bounds = array(*(struct(*map(lit, row.bound)) for row in bound_rows))
        return cls(
            key,
            num_partitions,
            bounds.cast(ArrayType(df.select(*key).schema.toNullable())),
        )

    def number(self, df: DataFrame) -> DataFrame:
        """Add each row's zero-based range index as ``piece``, using binary search and no shuffle."""
        index = col("piece")
        df = df.withColumn("piece", lit(0))
        for power in reversed(range((self.pieces - 1).bit_length())):
            candidate = index + 2**power
            exceeds_bound = struct(*self.key) > get(self.bounds, candidate - 1)
            df = df.withColumn("piece", when(exceeds_bound, candidate).otherwise(index))
        return df


def with_month(orders: DataFrame) -> DataFrame:
    """Add the order's month name as ``month``, or null if its timestamp is missing or invalid."""
    return orders.withColumn("month", month_name(parse_time(col("ordered_at"))))


def write_product_month_ranges(
    orders: DataFrame, output: str, num_partitions: int = 15
) -> None:
    """Write the orders to similarly sized ``piece=<n>`` partitions with non-overlapping key ranges.

    Each key belongs to one partition, but multiple tasks can write a partition or a hot key. Files are
    also range-partitioned and sorted, so their statistics allow data skipping when filtering by product.
    """
    df = with_month(orders)
    ranges = KeyRanges.find(df, PRODUCT_MONTH, num_partitions)
    salt = xxhash64(spark_partition_id(), "id", "ordered_at")
    repartitioned = df.withColumn("_spread", salt).repartitionByRange(
        *PRODUCT_MONTH, "_spread"
    )
    sorted_df = ranges.number(repartitioned.drop("_spread")).sortWithinPartitions(
        "piece", *PRODUCT_MONTH
    )
    write_parquet(sorted_df, output, partition_by=["piece"])


def keys_per_piece(spark: SparkSession, path: str) -> DataFrame:
    """Count rows per key and output partition."""
    df = spark.read.schema("product_id string, month string, piece int").parquet(path)
    return df.groupBy(*PRODUCT_MONTH, "piece").agg(count("*").alias("row_count"))
